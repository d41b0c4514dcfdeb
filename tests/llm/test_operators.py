"""The corpus operators against brute-force versions, on small made-up rows with
nulls, empty and long texts, repeats, ties and extra columns."""

from __future__ import annotations

import contextlib
import hashlib
import io
import os
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tillroll.llm import (extraction, fingerprints, hidden_markov, mixing, neighbours, packing, quality, repeats, simhash,
                          suffixes, token_counts)
from tillroll.llm.encoding import load_tokenizer

WORDS = "the of and river stone Glass café naïve 漢字 light under seven wagons carry salt across old bridges".split()


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts():
    random = np.random.default_rng(5)
    texts = [" ".join(random.choice(WORDS, n)) for n in (1, 3, 4, 5, 40, 200, 200, 900)]
    return [*texts, texts[5] + " extra", texts[5], "x " + texts[6], "", None, "  \n\t", "y" * 3000, "<|endoftext|> a  b"]


@pytest.fixture(scope="module")
def rows():
    return [(i * 3, t, f"s{i % 3}" if i % 5 else None, 1, "k") for i, t in enumerate(made_up_texts())]


SCHEMA = "doc_id long, text string, source string, size int, fingerprint string"


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_reaches_targets(docs, no_docs):
    found = mixing.count_copies(docs).toPandas()
    assert len(found) == docs.count() and found["copies"].max() <= 3
    by_source = found.groupby("source", dropna=False).agg(size=("source_size", "first"), target=("target", "first"))
    assert abs(by_source["target"].sum() - found["size"].sum()) < 1e-6
    assert (by_source["target"] <= 3 * by_source["size"] + 1e-9).all()
    mixed = Counter(r["doc_id"] for r in mixing.mix_sources(docs).collect())
    assert mixed == Counter({i: c for i, c in zip(found["doc_id"], found["copies"]) if c})
    assert mixing.mix_sources(docs).columns == docs.columns
    assert mixing.count_copies(no_docs).count() == mixing.mix_sources(no_docs).count() == 0


def test_targets_share_the_excess_of_small_sources(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1), ("c", 99)], "source string, size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 197 / 4, "b": 3.0, "c": 197 * 3 / 4})


def test_token_counts_equal_the_library(docs, no_docs, rows):
    path = tokenizer("word_bpe_49k.json")
    library = load_tokenizer(path)
    found = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(docs, path).collect()}
    assert found == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t, *_ in rows}
    long_text = " ".join(np.random.default_rng(1).choice(WORDS, 3000)) + "z" * 2000
    for chunk, overlap in ((500, 40), (3000, 64)):
        assert token_counts.count_long_text(library, long_text, chunk, overlap) == len(library.encode(long_text))
    assert token_counts.count_tokens(no_docs, path).count() == 0


def test_packing_keeps_every_token_once(docs, no_docs, rows):
    path = tokenizer("byte_bpe_50k.json")
    found = packing.pack(packing.cut_documents(docs, path, window=64), window=64).toPandas()
    library = load_tokenizer(path)
    for doc_id, text, *_ in rows:
        pieces = found[found["doc_id"] == doc_id].sort_values("start")
        ids = np.concatenate([np.frombuffer(b, "<u4") for b in pieces["ids"]])
        assert ids.tolist() == [*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    placed = found.sort_values(["sequence_id", "offset"]).groupby("sequence_id")["length"]
    assert placed.sum().max() <= 64 and placed.sum().index.max() + 1 == placed.ngroups
    assert (placed.cumsum() - found.sort_values(["sequence_id", "offset"])["length"]
            == found.sort_values(["sequence_id", "offset"])["offset"]).all()
    assert packing.pack(packing.cut_documents(no_docs, path)).count() == 0


def simple_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(docs, no_docs, rows):
    prints = {i: simple_simhash(t) for i, t, *_ in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    found = simhash.near_duplicates(docs).withColumn("hex", simhash.fingerprint_text(F.col("fingerprint"))).collect()
    assert {r["doc_id"]: (int(r["hex"], 16), r["component_id"]) for r in found} == {i: (prints[i], group[i]) for i in prints}
    assert {r["doc_id"] for r in simhash.drop_near_duplicates(docs).collect()} == set(group.values())
    assert simhash.near_duplicates(no_docs).count() == 0


def test_crowded_places_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART", 4)
    chain = [(1 << i) - 1 for i in range(0, 40, 4)]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in [*chain, 0x5555555555555555]], "fingerprint long"))
    found = {r["node"]: r["component"] for r in simhash.connected_components(links).collect()}
    assert found == {v: 0 for v in chain}


def test_suffix_order_of_random_texts():
    random = np.random.default_rng(3)
    for n in (1, 2, 3, 4, 5, 9, 60, 400):
        for letters, depth in ((1, 50), (2, 7), (4, 50)):
            text = np.tile(random.integers(0, letters, n).astype(np.uint8), 2)
            order, data = np.argsort(suffixes.suffix_ranks(text, depth)), text.tobytes()
            prefixes = [data[i:i + depth] for i in order]
            assert prefixes == sorted(prefixes)


@pytest.mark.parametrize("anchor_bytes", [repeats.ANCHOR_BYTES, 100])
def test_repeats_equal_brute_force(docs, no_docs, rows, monkeypatch, anchor_bytes):
    monkeypatch.setattr(repeats, "STRETCH", 512)
    monkeypatch.setattr(repeats, "ANCHOR_BYTES", anchor_bytes)
    first = {}
    for i, t, *_ in sorted(rows):
        data = (t or "").encode()
        for p in range(len(data) - 49):
            first.setdefault(data[p:p + 50], i)
    want = {}
    for i, t, *_ in rows:
        data = (t or "").encode()
        gone = {q for p in range(len(data) - 49) if first[data[p:p + 50]] < i for q in range(p, p + 50)}
        kept = bytes(b for q, b in enumerate(data) if q not in gone)
        want[i] = (len(data), len(gone), sum(q - 1 not in gone for q in gone), hashlib.sha256(kept).hexdigest())
    assert {r[0]: tuple(r[1:]) for r in repeats.repeat_report(docs).collect()} == want
    assert repeats.remove_repeats(docs).columns == docs.columns
    assert repeats.repeat_report(no_docs).count() == repeats.remove_repeats(no_docs).count() == 0


def test_a_common_line_is_spread_over_gatherings(spark, monkeypatch):
    monkeypatch.setattr(repeats, "GATHERED_BYTES", 4000)
    monkeypatch.setattr(repeats, "ANCHOR_BYTES", 4000)
    random = np.random.default_rng(3)
    word = lambda: "".join(random.choice(list("abcdefghijklmnop"), 40))
    docs = spark.createDataFrame([(i, f"{word()} All rights reserved by us. {word()}") for i in range(2000)], "doc_id long, text string")
    sizes = repeats.shared_stretches(docs).groupBy("gathering").agg(
        F.sum(F.aggregate("parts", F.lit(0), lambda n, p: n + F.octet_length(p))).alias("size"))
    assert sizes.agg(F.max("size")).first()[0] < 80_000


def test_a_long_shared_passage_gives_one_row_a_document(spark):
    random = np.random.default_rng(4)
    passage = "".join(random.choice(list("abcdefghijklmnop "), 3000))
    docs = spark.createDataFrame([(i, f"{i} {passage} {i}") for i in range(200)], "doc_id long, text string")
    spans = repeats._repeated_spans(repeats.shared_stretches(docs))
    assert sorted(r["doc_id"] for r in spans.collect()) == [*range(1, 200)]


def test_fingerprints_estimate_shared_wording(docs, no_docs, spark):
    found = {r["doc_id"]: r["fingerprint"] for r in fingerprints.fingerprint(docs.select("doc_id", "text"), ["doc_id"]).collect()}
    assert found[15] == found[27] and found[33] == found[36] == found[39] == ""
    likeness = lambda a, b: spark.range(1).select(fingerprints.likeness(F.lit(found[a]), F.lit(found[b]))).first()[0]
    assert likeness(15, 24) > 0.9 and likeness(15, 18) < 0.2 and likeness(33, 36) == 1 and likeness(33, 15) == 0
    assert fingerprints.fingerprint(no_docs.select("doc_id", "text"), ["doc_id"]).count() == 0


def test_neighbours_equal_brute_force(spark):
    random = np.random.default_rng(2)
    vectors = [(i, random.standard_normal(16).tolist()) for i in range(600)]
    vectors += [(600 + i, vectors[0][1]) for i in range(12)] + [(700, None), (800, [0.0] * 16), (900, [float("nan")] * 16)]
    table = spark.createDataFrame(vectors, "vec_id long, vec array<double>")
    found = {}
    for r in neighbours.nearest(table, table.filter("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    usable = {i: np.array(v) for i, v in vectors[:612]}
    want = {q: sorted((i for i in usable if i != q), key=lambda i: (np.linalg.norm(usable[i] - usable[q]), i))[:10]
            for q in range(0, 700, 100)}
    assert found.keys() == want.keys() and found[0] == want[0]
    assert sum(len({*found[q]} & {*want[q]}) for q in want) >= 0.9 * 70
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_queries_of_a_vector_search_are_not_broadcast(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(300)], "vec_id long, vec array<double>")
    found = neighbours.nearest(table, table.filter("vec_id % 100 = 0"))
    assert [r["vec_id"] for r in found.filter("query_id = 100").orderBy("rank").limit(2).collect()] == [99, 101]
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        found.explain()
    assert "SortMergeJoin" in plan.getvalue() and "Broadcast" not in plan.getvalue()


def test_page_text_leaves_out_everything_around_the_article(spark):
    # A made-up page.
    page = ("<html><head><title>No</title><style>p{}</style></head><body class='nav-open'><nav><a href=/>Home</a></nav>"
            "<div class='cookie-notice'>We set cookies</div><article><h1>Salt &amp; stone</h1><p>Wagons  carry<br>salt&nbsp;now."
            "<p>Short.</p><div class='comments'>First!</div></article><aside>More</aside><footer>&copy; us</footer>")
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in extraction.extract_text(pages).collect()} == {
        1: "Salt & stone\nWagons carry salt now.\nShort.", 2: "", 3: ""}


def test_links_do_not_take_the_article_with_them():
    # Made-up pages, one with damaged words and one in a language without listed stop words.
    linked = "<p><a href=/>Wagons carry salt</a></p>"
    short, damaged = "Seven old bridges.", " ".join(["stone%%% des%%% river### les&&&"] * 8)
    assert extraction.main_text(f"<article><p>{short}</p>{linked}<p>{short}</p></article>") == f"{short}\n{short}"
    assert extraction.main_text(f"<div>{damaged}</div>") == damaged
    foreign = "Siedem wozów wiezie sól przez stare mosty, nocą gwiazdy świecą jasno nad rzeką. "
    pages = f"<div>{linked}</div><p>{foreign}</p><p>{foreign * 4}</p>"
    assert extraction.main_text(pages) == f"{foreign.strip()}\n{(foreign * 4).strip()}"


def test_wrappers_and_teasers_do_not_take_the_article_with_them():
    # Made-up pages.
    first, second = "The wagons carry the salt across the old bridges and the river. " * 4, "It is light under the bridge in the night. " * 6
    text = f"{first.strip()}\n{second.strip()}"
    body = f"<p>{first}</p><p>{second}</p>"
    side = "<div class=sidebar>Seven of the stones</div>"
    for page in (f"<div class='content has-sidebar'><article>{body}</article>{side}</div>", f"<form id=f>{body}{side}</form>",
                 f"<div class='content has-sidebar'>{body}{side}</div>",
                 "".join(f"<div class='elementor-widget-container'><p>{p}</p></div>" for p in (first, second)),
                 f"<div id=text>{body}</div><div class=related><article><a href=/>The other bridge</a></article></div>"):
        assert extraction.main_text(page) == text


def test_classifier_rejects_what_it_has_learnt_to(spark):
    # Made-up documents: poor ones shout, toxic ones insult.
    random = np.random.default_rng(4)
    text = lambda i: " ".join([*random.choice(WORDS, 30), *(["blockhead"] if i % 5 == 0 else ["!!"] * 4 if i % 5 == 1 else [])])
    docs = spark.createDataFrame([(i, text(i), "extra") for i in range(600)] + [(600, None, "extra")], "doc_id long, text string, grade string")
    labels = spark.createDataFrame([(i, int(i % 5 != 1), int(i % 5 == 0)) for i in range(400)], "doc_id long, quality int, toxic int")
    kept = {r["doc_id"] for r in quality.keep_good(docs, labels).collect()}
    held_out = range(400, 600)
    assert sum((i in kept) == (i % 5 > 1) for i in held_out) >= 190
    assert quality.keep_good(docs.limit(0), labels).count() == 0


def test_language_model_counts_and_learns(docs, no_docs, rows):
    training = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    found = {r["doc_id"]: r for r in hidden_markov.score_documents(docs, training).collect()}
    words = {i: [*(t or "").encode().lower().split(), None] for i, t, *_ in rows}
    counts = Counter(w for i, ws in words.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in ws)
    for i, ws in words.items():
        base = sum(np.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in ws)
        assert found[i]["base_score"] == pytest.approx(base) and found[i]["n_tokens"] == len(ws)
        assert found[i]["n_known"] == sum(counts[w] > 0 for w in ws) and found[i]["score"] < 0
    assert hidden_markov.score_documents(no_docs, training).count() == 0


def test_forward_recursion_is_exact():
    random = np.random.default_rng(6)
    n = hidden_markov.STATES
    normal = lambda x, axis: x / x.sum(axis=axis, keepdims=True)
    model = hidden_markov.HiddenMarkovModel(normal(random.random(n), 0), normal(random.random((n, n)), 1), normal(random.random((3, n)), 0))
    paths = np.array(np.meshgrid(*[range(n)] * 3)).reshape(3, -1)
    shown = [2, 0, 1]
    likely = model.start[paths[0]] * model.move[paths[0], paths[1]] * model.move[paths[1], paths[2]]
    for place, word in enumerate(shown):
        likely = likely * model.emit[word, paths[place]]
    assert hidden_markov.log_likelihoods(model, [np.array([2]), np.array(shown)])[1] == pytest.approx(np.log(likely.sum()))
