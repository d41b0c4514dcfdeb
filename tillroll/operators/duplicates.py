"""Repeated deliveries of a sale, and sale ids that stand for different sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.contracts import SILVER

SALE_COLUMNS = tuple(c.name for c in SILVER["sale_records"])


def merge_repeated_sales(sales: DataFrame) -> DataFrame:
    """One row per sale id: its ``sale``, whether its rows differ (``in_conflict``) and their number.

    Rows are the same if all cleaned sale columns agree, NULL with NULL. Then
    the smallest and the greatest row are equal, which needs no list of rows.
    """
    sale = F.struct(*SALE_COLUMNS)
    return (sales.groupBy(F.col("sale_id").alias("_id")).agg(F.min(sale).alias("sale"), F.max(sale).alias("_other"),
                                                             F.count(F.lit(1)).alias("deliveries"))
            .select("sale", (~F.col("sale").eqNullSafe(F.col("_other"))).alias("in_conflict"), "deliveries"))


def conflicting_sales(sales: DataFrame, merged: DataFrame) -> DataFrame:
    """Every distinct row of the sale ids in conflict."""
    ids = merged.filter("in_conflict").select(F.col("sale.sale_id").alias("_id"))
    return sales.select(*SALE_COLUMNS).join(ids, F.col("sale_id").eqNullSafe(F.col("_id")), "left_semi").distinct()
