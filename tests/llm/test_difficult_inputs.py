"""Very long, damaged and repeated inputs, all made up: results stay right, and time and memory bounded."""

from __future__ import annotations

import os
import time

import numpy as np
import pytest

from tillroll.llm import extraction, neighbours, packing, token_counts
from tillroll.llm.encoding import load_tokenizer

PROSE = "The wagons carry the salt across the old bridges and the river. " * 4


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_tokens_are_counted_in_texts_without_spaces():
    counter = token_counts.TokenCounter(tokenizer("word_bpe_49k.json"))
    random = np.random.default_rng(1)
    text = "".join(random.choice(list("漢字語文書日本国é1'sz"), 200_000))
    assert counter.count([text, " " * 1_000_000 + "a"]) == [len(counter.tokenizer.encode(text, add_special_tokens=False).ids), 1]
    started = time.monotonic()
    assert counter.count([text * 10])[0] > 2_000_000
    assert time.monotonic() - started < 60


def test_chunks_of_mixed_text_join_exactly():
    library = load_tokenizer(tokenizer("word_bpe_49k.json"))
    random = np.random.default_rng(2)
    words = "漢字 語 the Glass's naïve x1y2 don't é Ⅷ <|endoftext|> 'sabc İstanbul สวัสดี".split(" ")
    for between in ("", " ", "  \n", "'", "-") * 4:
        text = between.join(random.choice(words, 500)) + "y" * 700 + between + " " * 900 + "end"
        for chunk, overlap in ((300, 40), (1000, 64)):
            assert token_counts.count_long_text(library, text, chunk, overlap) == len(library.encode(text, add_special_tokens=False).ids)


def test_long_white_space_is_packed(spark):
    docs = spark.createDataFrame([(1, " " * 1_000_000), (2, "a")], "doc_id long, text string")
    found = packing.pack(packing.cut_documents(docs, tokenizer("byte_bpe_50k.json"))).groupBy("doc_id").sum("length").collect()
    assert {r[0]: r[1] for r in found} == {1: 1_000_001, 2: 2}


@pytest.mark.parametrize("damage", ["<a '", "<a '> '", "<div>", "<!-- ", "<script "])
def test_damaged_pages_take_seconds(damage):
    started = time.monotonic()
    assert extraction.main_text(f"<article><p>{PROSE}</p></article>" + damage * (1_000_000 // len(damage))).startswith(PROSE.strip())
    assert time.monotonic() - started < 40


def test_articles_keep_linked_sentences_and_harmless_names():
    linked = "See the <a href=/>full report of the river commission of last year</a>."
    page = (f"<article><p>{PROSE}</p><p>{linked}</p><p class='share-price'>It rose to ten.</p>"
            f"<div class='share-buttons'>Tweet</div><p>{PROSE}</p></article>")
    assert extraction.main_text(page).split("\n") == [
        PROSE.strip(), "See the full report of the river commission of last year.", "It rose to ten.", PROSE.strip()]


def test_repeated_vectors_count_once(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 20)
    monkeypatch.setattr(neighbours, "BATCH_QUERIES", 2)
    random = np.random.default_rng(3)
    rows = [(i, random.standard_normal(8).tolist(), "k") for i in range(50)]
    table = spark.createDataFrame(rows + rows[:20] + [(None, [1.0] * 8, "k")], "vec_id long, vec array<double>, block string")
    found = neighbours.nearest(table, table.filter("vec_id % 10 = 0"), k=60).collect()
    assert sorted((r["query_id"], r["vec_id"]) for r in found) == [(q, i) for q in range(0, 50, 10) for i in range(50) if i != q]
    distance = {(r["query_id"], r["vec_id"]): r["score"] for r in found}
    assert distance[0, 30] == pytest.approx(np.linalg.norm(np.subtract(rows[0][1], rows[30][1])))
