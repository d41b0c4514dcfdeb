"""The corpus operators applied to a folder of tables (``documents.parquet`` and so on).

Each job takes a Spark session and the folder and returns one row per document,
page, piece or neighbour. Tokenizer files come from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import run_dir
from tillroll.llm import (divergence, extraction, hidden_markov, mixing, neighbours, packing, quality, repeats, simhash,
                          token_counts, token_files)
from tillroll.sources.landing import scan_landing


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_words(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources by weights 1, 2, 3 takes from each document."""
    copies = mixing.count_copies(scan_landing(spark, root, "documents"))
    return copies.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                         "source", "copies")


def document_tokens(spark: SparkSession, root: str, limit: int = 2048) -> DataFrame:
    """Tokens of each whole document, and whether they exceed a model's context."""
    counts = token_counts.count_tokens(scan_landing(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash and the smallest document id in its group of near-duplicates."""
    found = simhash.near_duplicates(scan_landing(spark, root, "documents"))
    return found.withColumn("fingerprint", simhash.fingerprint_text(F.col("fingerprint")))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training windows."""
    pieces = packing.cut_documents(scan_landing(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(digests).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors to each hundredth vector."""
    vectors = scan_landing(spark, root, "embeddings")
    vectors = vectors.select("vec_id", F.col("embedding").alias("vec"))
    return neighbours.nearest(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page."""
    texts = extraction.extract_text(scan_landing(spark, root, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def document_grades(spark: SparkSession, root: str) -> DataFrame:
    """Each document's expected quality grade, chance of the highest grade, and whether it is kept."""
    docs, labels = scan_landing(spark, root, "documents"), scan_landing(spark, root, "labels")
    graded = labels.select("doc_id", quality.label_grade(F.col("quality"), F.col("toxic")).alias("grade"))
    scores = quality.grade_documents(docs, quality.train_grades(docs, graded, 3))
    return scores.withColumn("keep", F.col("top_probability") >= quality.LEAST_PROBABILITY)


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Each document's probability by a language model trained on six sevenths of all documents."""
    training = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    return hidden_markov.score_documents(scan_landing(spark, root, "documents"), training)


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What each document keeps when passages that earlier documents hold are removed."""
    return repeats.repeat_report(scan_landing(spark, root, "documents"))


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens lie in binary token files, written anew and read back."""
    folder = run_dir(spark, "token-files")
    token_files.write_token_files(scan_landing(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), folder)
    return token_files.read_token_files(spark, folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in wording, and the words that set each apart."""
    return divergence.audit_sources(scan_landing(spark, root, "documents"))
