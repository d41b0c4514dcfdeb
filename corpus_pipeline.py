"""Turning raw documents into packed training windows.

Each stage takes the documents that the one before kept, decides, and passes on
what remains, as rows of the documents table; the last one returns the pieces of
the training windows with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import mixing, packing, quality, repeats, simhash
from tillroll.llm.queries import tokenizer_file
from tillroll.sources.landing import scan_landing
from tillroll.sources.staging import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Reject documents that a classifier trained on the labelled ones finds toxic or poor."""
    return quality.keep_good(docs, scan_landing(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages out of documents that an earlier document has too."""
    return repeats.remove_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or thin each source's documents to its share of the mix."""
    return mixing.mix_sources(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the documents and place their pieces in training windows."""
    return packing.pack(packing.cut_documents(docs, tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the folder's documents, storing what each one returns."""
    docs = scan_landing(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
