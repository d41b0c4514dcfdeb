"""Exact round trips of token files and of the sequences in them, on small made-up rows."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tillroll.llm import token_files
from tillroll.llm.elias_fano import EliasFano
from tillroll.llm.encoding import load_byte_bpe, load_tokenizer


@pytest.mark.parametrize("numbers", [[], [0], [7], [0, 0, 0], [5] * 600, range(1000), [3, 1 << 40], [*range(300), 10 ** 12, 10 ** 12]])
def test_sequences_come_back(numbers):
    numbers = [*numbers]
    made = EliasFano.of(np.array(numbers, dtype=np.int64))
    back = EliasFano.load(made.shape(), b"".join(p.tobytes() for p in made.parts()))
    assert [back[i] for i in range(len(numbers))] == numbers == back.between(0, len(numbers)).tolist()
    for first, last in ((1, 2), (200, 300), (255, 257), (256, 512), (3, 3)):
        assert back.between(min(first, len(numbers)), min(last, len(numbers))).tolist() == numbers[first:last]


def test_boundaries_take_few_bits():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 900, 100_000))
    assert 8 * sum(p.nbytes for p in EliasFano.of(ends).parts()) < (2.2 + np.log2(450)) * len(ends)


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_token_files_hold_every_document(spark, scratch, monkeypatch, end_id):
    monkeypatch.setattr(token_files, "READ_IDS", 500)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    random = np.random.default_rng(3)
    rows = [(int(i), " ".join(random.choice(["salt", "Glass", "naïve", "漢字", "<|endoftext|>"], i % 50))) for i in random.permutation(900) * 5 - 70]
    rows += [(9000, None), (9001, ""), (9002, "river " * 5000), (9003, "same"), (9003, "same"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, ids string").repartition(4)
    token_files.write_token_files(docs, path, f"{scratch}/tokens", end_id, file_bytes=20_000)
    found = sorted(token_files.read_token_files(spark, f"{scratch}/tokens").collect(), key=lambda r: r["start"])
    library = load_tokenizer(path)
    rows.sort(key=lambda r: (r[0] is not None, r[0]))
    start = 0
    assert len(found) == len(rows)
    for r, (doc_id, text) in zip(found, rows):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, end_id]
        assert (r["doc_id"], r["start"], r["n_tokens"], np.frombuffer(r["ids"], "<u4").tolist()) == (doc_id, start, len(ids), ids)
        start += len(ids)
    names = [n for n in os.listdir(f"{scratch}/tokens") if n.endswith(".tokens")]
    assert len(names) > 3
    with token_files.TokenFile(f"{scratch}/tokens/{names[0]}") as file:
        assert file.kind.itemsize == (2 if end_id == 0 else 4) and len(file.doc_ids(0, 2)) == 2
    token_files.write_token_files(docs.limit(0), path, f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_long_white_space_is_encoded():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "a" + " " * 1_000_000 + "b"
    assert load_byte_bpe(path)(text).tolist() == load_tokenizer(path).encode(text, add_special_tokens=False).ids
