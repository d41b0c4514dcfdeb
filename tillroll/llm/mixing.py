"""Mixing sources to target weights by repeating or thinning documents.

Sizes are totalled for each source, targets follow from the weights, and a
source's repetition rate is its target over its size. A document is taken
floor(rate) times, plus once more if a hash of its id, read as a number in
[0, 1), lies below the rate's fraction. Several seeds of that hash are tried at
once, and each source uses the one whose total comes nearest to its target.
Everything runs on built-in column functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.staging import join_stored
from tillroll.sources.staging import stored

WORD = r"[^\x20\x09-\x0D]+"
SEEDS = 24


def word_count(text: Column) -> Column:
    """Words of a text, separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _draw(seed: int) -> Column:
    """A number in [0, 1) that depends on the document's id and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(float(1 << 53))


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for each source of a table with ``source`` and ``size``.

    Sources in code point order, null last, take the weights in turn. Targets
    share the total size by weight but stop at ``most`` times the source's own
    size; what exceeds that is shared again among the others. The windows run
    over one row for each source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights) + 1
    weighed = totals.select("source", "source_size", (most * F.col("source_size")).alias("cap"),
                            F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")).alias("weight"))
    # Sources reach their cap in the order of cap over weight. One is capped if,
    # with all before it capped, an equal level for the rest would reach its cap.
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    total = F.sum("source_size").over(every)
    before = F.coalesce(F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    capped = weighed.withColumn("capped", (total - before) * F.col("weight") >= F.col("cap") * rest)
    left = F.sum("source_size").over(every) - F.sum(F.when(F.col("capped"), F.col("cap")).otherwise(0.0)).over(every)
    open_weight = F.sum(F.when(F.col("capped"), 0.0).otherwise(F.col("weight"))).over(every)
    return capped.select("source", "source_size", F.when(F.col("capped"), F.col("cap")).otherwise(
        F.least("cap", left * F.col("weight") / open_weight)).alias("target"))


def count_copies(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``source``, ``size`` (words of the whole text),
    ``source_size``, ``target`` and ``copies`` (at most ``most``). A null or
    empty text has size 0. Rows that repeat a ``doc_id`` are drawn alike. An
    empty table gives an empty result; other columns are ignored.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = stored(source_targets(sizes, weights, most).select(
        F.col("source").alias("rated_source"), "source_size", "target", F.floor(rate).alias("whole"),
        (rate - F.floor(rate)).alias("fraction")), "source-rates")
    same_source = F.col("source").eqNullSafe(F.col("rated_source"))
    drawn = join_stored(sizes, rates, same_source, "inner")
    miss = [F.abs(F.sum(F.col("size") * (F.col("whole") + (_draw(s) < F.col("fraction")).cast("long")))
                  - F.first("target")) for s in range(SEEDS)]
    seeds = stored(drawn.groupBy("rated_source").agg(F.least(*[F.struct(m.alias("miss"), F.lit(s).alias("seed"))
                                                               for s, m in enumerate(miss)]).alias("best"))
                   .select(F.col("rated_source").alias("seeded_source"), F.col("best.seed").alias("seed")), "source-seeds")
    extra = F.shiftrightunsigned(F.xxhash64("doc_id", F.col("seed")), 11) / F.lit(float(1 << 53)) < F.col("fraction")
    return (join_stored(drawn, seeds, F.col("source").eqNullSafe(F.col("seeded_source")), "inner")
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("whole") + extra.cast("long")).alias("copies")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """The documents of the mix: ``docs``' rows, each as often as ``count_copies`` says."""
    copies = count_copies(docs, weights, most).groupBy(F.col("doc_id").alias("mixed_id")).agg(
        F.max("copies").cast("int").alias("mixed_copies"))
    taken = stored(copies.filter("mixed_copies > 0"), "copies")
    rows = docs.select(F.struct("*").alias("row"))
    return (join_stored(rows, taken, F.col("row.doc_id").eqNullSafe(F.col("mixed_id")), "inner")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("mixed_copies"))).alias("copy"))
            .select("row.*"))
