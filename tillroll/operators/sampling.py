"""Exact seeded sampling that does not depend on partitioning.

Each eligible id gets the SHA-256 of ``seed:id``; the sample is the ``n`` ids
with the smallest hashes. Because the order is by hash, the leading hex
digits split the ids into equal, ordered buckets: counting per bucket (a
fixed number of rows) tells which buckets hold the first ``n`` ids and each
bucket's starting rank, and ids are then ranked inside their own bucket
only. No step sorts the whole sample in one task, so ``n`` may be large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Leading hex digits used as ordered buckets (16^4 = 65,536 buckets).
BUCKET_DIGITS = 4


def sample_exact(ids: DataFrame, n: int, seed: int = 0, id_col: str = "sale_id") -> DataFrame:
    """The ``n`` distinct ids with the smallest seeded hashes, ranked from 1."""
    keyed = (ids.select(id_col).filter(F.col(id_col).isNotNull()).distinct()
             .withColumn("_h", F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col)), 256))
             .withColumn("_b", F.substring("_h", 1, BUCKET_DIGITS)))
    counts = keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    # Window over at most 65,536 bucket rows: the rank each bucket starts after.
    before = F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    starts = (counts.withColumn("_start", F.coalesce(before, F.lit(0)))
              .filter(F.col("_start") < F.lit(n)).select("_b", "_start"))
    in_bucket = Window.partitionBy("_b").orderBy("_h", id_col)
    ranked = (keyed.join(F.broadcast(starts), "_b")
              .withColumn("sample_rank", (F.col("_start") + F.row_number().over(in_bucket)).cast("int")))
    return ranked.filter(F.col("sample_rank") <= F.lit(n)).select(id_col, "sample_rank")


def sample_sales_exact(sales: DataFrame, n: int = 1000, seed: int = 0) -> DataFrame:
    """Seeded sample of distinct sales that have a line with positive quantity."""
    return sample_exact(sales.filter(F.col("quantity") > 0), n, seed)
