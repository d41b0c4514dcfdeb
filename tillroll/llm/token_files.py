"""Token ids of a corpus in binary files that a training job can map into memory.

A file holds the ids of its documents one after another, then where each
document ends and which document it is, both as Elias-Fano sequences, and a
short footer:

    ids | document ends | document ids | footer (JSON) | its size (4 bytes) | TOKENIDS

All numbers are little-endian. Files are cut by ranges of ``doc_id``; a table
beside them, ``index``, lists the files in order with their documents and ids.
It is written last, so that files of failed or repeated tasks are never read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.elias_fano import EliasFano
from tillroll.llm.encoding import load_byte_bpe

MAGIC = b"TOKENIDS"
# Bytes of text that one file is made of; its ids take about half of that.
FILE_BYTES = 1 << 26
# Documents and ids that a reading task takes at a time.
PART_DOCUMENTS = 1 << 14
READ_IDS = 1 << 20


def _open(path: str):
    """The file system of a path or URI, and the path there."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path)


class TokenFile:
    """One file, open for reading: any document's ids without the others'."""

    def __init__(self, path: str):
        system, place = _open(path)
        self.file = system.open_input_file(place)
        size = self.file.size()
        end = self.file.read_at(12, size - 12)
        if end[4:] != MAGIC:
            raise ValueError(f"{path} is no token file")
        length = int.from_bytes(end[:4], "little")
        footer = json.loads(self.file.read_at(length, size - 12 - length))
        self.kind, self.base, self.unnamed = np.dtype(footer["kind"]), footer["base"], footer["unnamed"]
        shapes = footer["ends"], footer["docs"]
        sizes = [sum(s[2:]) for s in shapes]
        data = self.file.read_at(sum(sizes), size - 12 - length - sum(sizes))
        self.ends, self.docs = EliasFano.load(shapes[0], data[:sizes[0]]), EliasFano.load(shapes[1], data[sizes[0]:])

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_) -> None:
        self.file.close()

    def bounds(self, first: int, last: int) -> np.ndarray:
        """Where each of the documents from place ``first`` to ``last`` starts, and where the last one ends."""
        return np.append(self.ends[first - 1] if first else 0, self.ends.between(first, last))

    def ids(self, start: int, stop: int) -> np.ndarray:
        size = self.kind.itemsize
        return np.frombuffer(self.file.read_at((stop - start) * size, start * size), self.kind)

    def doc_ids(self, first: int, last: int) -> list[int | None]:
        named = self.docs.between(max(0, first - self.unnamed), max(0, last - self.unnamed)) + self.base
        return [None] * (last - first - len(named)) + named.tolist()


def _write_file(path: str, kind: np.dtype, batches) -> tuple[int, int]:
    """Write sorted (``doc_id``, ``ids``) batches to a new file; returns its documents and ids."""
    system, place = _open(path)
    lengths, docs, unnamed = [], [], 0
    with system.open_output_stream(place) as out:
        for batch in batches:
            column = batch.column("ids")
            _, offsets, data = column.buffers()
            offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
            out.write(data.slice(int(offsets[0]), int(offsets[-1] - offsets[0])))
            lengths.append(np.diff(offsets) // kind.itemsize)
            unnamed += batch.column("doc_id").null_count
            docs.append(batch.column("doc_id").drop_null().to_numpy())
        ends, docs = np.cumsum(np.concatenate(lengths)), np.concatenate(docs)
        base = int(docs[0]) if len(docs) else 0
        sequences = EliasFano.of(ends), EliasFano.of(docs - base)
        for part in [p for s in sequences for p in s.parts()]:
            out.write(part.tobytes())
        footer = json.dumps({"kind": kind.str, "base": base, "unnamed": unnamed, "ends": sequences[0].shape(),
                             "docs": sequences[1].shape()}).encode()
        out.write(footer + len(footer).to_bytes(4, "little") + MAGIC)
    return len(ends), int(ends[-1])


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0, file_bytes: int = FILE_BYTES) -> None:
    """Tokenise whole texts, end each document with ``end_id``, and write all ids below ``folder`` by rising ``doc_id``.

    ``tokenizer`` is the path of a byte-level BPE file that every executor has;
    ``folder`` must be new and within reach of all of them. Ids take two bytes
    if ``end_id`` and all ids fit. A null text is empty. Rows with equal ids are
    ordered by a hash of their texts; those without an id come first. Other columns are
    ignored.
    """
    with open(tokenizer, encoding="utf-8") as f:
        spec = json.load(f)
    most = max(end_id, *spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"]))
    kind = np.dtype("<u2" if most < 1 << 16 else "<u4")

    def write(batches):
        import pyarrow as pa

        encode, lowest = load_byte_bpe(tokenizer), []

        def encoded():
            for batch in batches:
                for i in range(0, batch.num_rows, 512):
                    part = batch.slice(i, 512)
                    lowest.append(part.column("doc_id")[0].as_py())
                    ids = [np.append(encode(t), end_id).astype(kind).tobytes() for t in part.column("text").to_pylist()]
                    yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.large_binary())], ["doc_id", "ids"])

        rows = encoded()
        first = next(rows, None)
        if first is not None:
            name = f"{uuid.uuid4().hex}.tokens"
            documents, ids = _write_file(f"{folder}/{name}", kind, chain([first], rows))
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([documents]), pa.array([ids])], ["name", "documents", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    order = ["doc_id", F.xxhash64("text")]
    ranges = texts.repartitionByRange(total // file_bytes + 1, *order).sortWithinPartitions(*order)
    system, place = _open(folder)
    system.create_dir(place)
    files = ranges.mapInArrow(write, "name string, documents long, ids long")
    files.withColumn("part", F.spark_partition_id()).write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (32-bit) of every document in ``folder``."""
    # One row for each file.
    before = F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = spark.read.parquet(f"{folder}/index").select("name", "documents", F.coalesce(before, F.lit(0)).alias("start"))
    parts = files.select("name", "documents", "start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("documents") - 1, F.lit(PART_DOCUMENTS).cast("long"))).alias("first"))
    n = files.agg(F.sum(F.ceil(F.col("documents") / PART_DOCUMENTS))).first()[0] or 1

    def pieces(file: TokenFile, first: int, last: int) -> Iterator[tuple[int, int]]:
        """Runs of documents with about ``READ_IDS`` ids."""
        bounds = file.bounds(first, last)
        i = 0
        while i < last - first:
            k = max(i + 1, int(np.searchsorted(bounds, bounds[i] + READ_IDS, "right")) - 1)
            yield first + i, bounds[i:k + 1]
            i = k

    def read(batches):
        import pandas as pd

        for rows in batches:
            for row in rows.itertuples():
                with TokenFile(f"{folder}/{row.name}") as file:
                    for first, bounds in pieces(file, row.first, min(row.first + PART_DOCUMENTS, row.documents)):
                        ids = file.ids(int(bounds[0]), int(bounds[-1])).astype("<u4")
                        cuts = (bounds - bounds[0]).tolist()
                        yield pd.DataFrame({
                            "doc_id": pd.array(file.doc_ids(first, first + len(cuts) - 1), "Int64"), "start": row.start + bounds[:-1],
                            "n_tokens": np.diff(bounds), "ids": [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]})

    return parts.repartition(int(n)).mapInPandas(read, "doc_id long, start long, n_tokens long, ids binary")
