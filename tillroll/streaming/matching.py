"""Daily sales with refunds, from sales and returns that stream in apart.

The state holds the sums of each sale id's lines by date and channel, and its refunds
so far. What a batch changes is written with its new sums; readers bring the newest
sums of lines and refunds together by sale id. So a late return corrects the day of
its sale, a late sale finds the refunds that waited for it, and arrival order, batch
sizes and restarts don't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions import round2
from tillroll.operators import clean, metrics, model
from tillroll.streaming.jobs import latest_rows, read_batches, start_batches

SALE_KEYS = ("sale_id", "sale_date", "channel", "is_return")
SALE_SUMS = ("total_orders", "effective_orders", "units_sold", "gross_sales", "discounts", "net_sales", "refund")
_SALES = latest_rows(SALE_KEYS, SALE_SUMS)


def daily_sales_stream(sales: DataFrame, returns: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                       interval: str | None = None, wait: bool = True) -> StreamingQuery:
    """Keep daily sales below ``path`` up to date from streams of landed sales and returns.

    Nothing is dropped as late, so the state grows with the sales. Returns of
    unknown sales wait there and count nowhere.
    """
    eff, now = model.is_effective(), F.current_timestamp()
    lines = clean.clean_sales(sales, now).select(
        "sale_id", "sale_date", "channel", F.lit(False).alias("is_return"), F.lit(1).alias("total_orders"),
        F.when(eff, 1).alias("effective_orders"), F.when(eff, F.col("quantity")).alias("units_sold"),
        F.col("gross_amount").alias("gross_sales"), F.col("discount_amount").alias("discounts"), F.when(eff, F.col("net_amount")).alias("net_sales"))
    refunds = clean.clean_returns(returns, now).filter("is_valid_return and sale_id is not null").select(
        "sale_id", F.lit(True).alias("is_return"), F.col("refund_amount").alias("refund"))
    changes = lines.unionByName(refunds, allowMissingColumns=True).groupBy(*SALE_KEYS).agg(*[F.sum(c).alias(c) for c in SALE_SUMS])
    return start_batches(changes, path, checkpoint, _SALES, available_now, interval, wait)


def read_daily_sales(spark: SparkSession, path: str) -> DataFrame:
    """The daily sales table as of the last finished batch; every line takes its sale's whole refund."""
    sums = read_batches(spark, path, _SALES)
    refunds = sums.filter("is_return").select("sale_id", F.col("refund").alias("_refund"))
    sales = (sums.filter("not is_return").join(refunds, "sale_id", "left")
             .fillna(0, ["effective_orders", "units_sold", "net_sales", "_refund"])
             .withColumns({"refunds": F.col("total_orders") * F.col("_refund"),
                           "net_after_returns": F.col("net_sales") - F.col("effective_orders") * F.col("_refund")}))
    totals = [F.sum(m) if m in metrics.ALL_MEASURES[:3] else round2(F.sum(m)) for m in metrics.ALL_MEASURES]
    return sales.groupBy("sale_date", "channel").agg(*[c.alias(m) for c, m in zip(totals, metrics.ALL_MEASURES)])
