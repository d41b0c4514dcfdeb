"""The whole corpus pipeline, on documents and grades made up for the test."""

from __future__ import annotations

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, source string, lang string, n_chars int, text string"
GOOD, BAD = "river harbour bridge market garden school".split(), "qzx vkj wqp".split()


def _text(words, i):
    return " ".join(f"{words[(i * 7 + j * j) % len(words)]}{(i * 31 + j * (i + 3)) % 97}" for j in range(60))


@pytest.mark.parametrize("n", [0, 40])
def test_good_documents_are_packed_once(spark, scratch, n):
    rows = [(i, f"s{i % 2}", "en", None, _text(BAD if i % 4 == 0 else GOOD, i)) for i in range(n)]
    copies = [(i + 100, *row[1:]) for i, row in enumerate(rows) if i % 4 == 1]
    spark.createDataFrame(rows + copies, DOCUMENTS).write.parquet(f"{scratch}/documents.parquet")
    labels = [(r[0], int(r[0] % 4 != 0), 0) for r in rows]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, scratch).select("doc_id").distinct().collect()}
    assert kept <= {i for i in range(n) if i % 4}
    assert len(kept) > n / 2 or not n
