"""Proofs of a dataset's rows against a tree built by hand, on small made-up rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tillroll.llm import manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes, paths):
    """The root of ``nodes``; adds to each node's path, by place, the steps up to it."""
    spans = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for at in spans[i]:
                    paths[at].append(([nodes[k] for k in run if k < i], [nodes[k] for k in run if k > i]))
        spans = [sum((spans[i] for i in run), []) for run in runs]
        nodes = [h(*(nodes[i] for i in run)) for run in runs]
    return nodes[0]


def brute_force(rows):
    """(root, {row: (subroot, digests in its proof)}) of rows (doc_id, source, text)."""
    sources = sorted({s for _, s, _ in rows}, key=lambda s: (s is not None, (s or "").encode()))
    found, subroots = {}, []
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r)))
        paths = [[] for _ in own]
        subroots.append(climb([leaf(*r) for r in own], paths))
        found[source] = list(zip(own, paths))
    above = [[] for _ in sources]
    root = climb(subroots, above)
    return root, {r: (subroot, h(*(x for before, after in path + top for x in before + after)))
                  for source, subroot, top in zip(sources, subroots, above) for r, path in found[source]}


@pytest.mark.parametrize("levels", [1, 2, manifest.LEVELS])
def test_proofs_equal_a_tree_built_by_hand(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rows = [(i * 7 % 101, "hot", f"tëxt\n{i}") for i in range(101)]
    rows += [(1000 + i, f"s{i % 4}" if i % 5 else None, None if i % 3 else "") for i in range(20)]
    rows += [(2000, "alone", "x"), (None, "odd", "x"), (3000, "odd", "twice"), (3000, "odd", "twice")]
    table = spark.createDataFrame([(*r, "k") for r in rows], "doc_id long, source string, text string, root string").repartition(5)
    proven = manifest.prove_rows(table.withColumn("leaf", manifest.row_digest(["doc_id", "source", "text"])))
    assert proven.columns == ["doc_id", "source", "text", "leaf", "subroot", "root", "proof"]
    found = proven.select("doc_id", "source", "text", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("digest"),
                          manifest.fold(F.col("leaf"), F.col("proof")).alias("folded"),
                          manifest.fold(F.sha2("leaf", 256), F.col("proof")).alias("wrong")).collect()
    root, want = brute_force(rows)
    assert len(found) == len(rows)
    for r in found:
        assert r["root"] == r["folded"] == root != r["wrong"]
        if r["doc_id"] != 3000:
            assert (r["subroot"], r["digest"]) == want[r["doc_id"], r["source"], r["text"]]


def test_small_datasets(spark):
    table = spark.createDataFrame([(1, "a", "x")], "doc_id long, source string, leaf string")
    one = manifest.prove_rows(table).first()
    assert one["leaf"] == one["subroot"] == one["root"] and one["proof"] == []
    assert manifest.prove_rows(table.limit(0)).count() == 0
