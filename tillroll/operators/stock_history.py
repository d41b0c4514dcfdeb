"""Reports that follow a product's stock count through time.

Snapshots are sparse: a store counts a product on some days only. Each report
first keeps one count per store, product and day, so that the rows of one store
and product are bounded by the number of days, however often a product is
counted or sold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.metrics import one_per_key
from tillroll.operators.model import is_effective
from tillroll.operators.pricing import classify_stock

PAIR = ("store_id", "product_id")


def daily_counts(stock: DataFrame, *values: Column) -> DataFrame:
    """One dated count per store, product and day: that of the greatest inventory id."""
    last = F.max(F.struct("inventory_id", *values)).alias("_last")
    return (stock.filter(F.col("snapshot_date").isNotNull()).groupBy(*PAIR, "snapshot_date").agg(last)
            .select(*PAIR, "snapshot_date", "_last.*").drop("inventory_id"))


def daily_stock_position(stock: DataFrame) -> DataFrame:
    """Stock of every store on every calendar day, each count carried forward.

    Covers the days from a store's first snapshot to the latest one of all
    stores. A NULL count adds no units until the product is counted again.
    Only changes between counts are summed, so no grid of products and days
    is built.
    """
    counts = daily_counts(stock, F.coalesce("stock_on_hand", F.lit(0)).cast("bigint").alias("units_on_hand"),
                          F.coalesce(F.col("is_out_of_stock").cast("bigint"), F.lit(0)).alias("out_of_stock"),
                          F.coalesce(F.col("is_at_risk").cast("bigint"), F.lit(0)).alias("at_risk"),
                          F.lit(1).cast("bigint").alias("products"))
    measures = ("products", "units_on_hand", "out_of_stock", "at_risk")
    before = Window.partitionBy(*PAIR).orderBy("snapshot_date")
    changes = counts.select("store_id", "snapshot_date",
                            *[(F.col(m) - F.lag(m, 1, 0).over(before)).alias(m) for m in measures])
    days = changes.groupBy("store_id", "snapshot_date").agg(*[F.sum(m).alias(m) for m in measures])
    in_store = Window.partitionBy("store_id").orderBy("snapshot_date")
    latest = stock.select(F.max("snapshot_date")).scalar()
    held = days.select("store_id", "snapshot_date", *[F.sum(m).over(in_store).alias(m) for m in measures],
                       F.date_sub(F.lead("snapshot_date").over(in_store), 1).alias("_until"))
    until = F.coalesce("_until", latest)
    return held.select("store_id", F.explode(F.sequence("snapshot_date", until)).alias("stock_date"), *measures)


def sales_by_stock_status(sales: DataFrame, stock: DataFrame, products: DataFrame) -> DataFrame:
    """Effective sales by category and the store's last count of the product on or before the sale.

    The status is derived from the count, and NULL where there is none.
    Sales are summed per store, product and day before they meet the counts.
    """
    sold = (sales.filter(is_effective()).groupBy(*PAIR, F.col("sale_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("quantity").cast("bigint").alias("units_sold"),
                 F.sum("net_amount").alias("net_sales")))
    counted = daily_counts(stock, classify_stock().alias("status")).select(
        *PAIR, F.col("snapshot_date").alias("day"), F.struct("status").alias("count"))
    both = sold.unionByName(counted, allowMissingColumns=True)
    # A day's count comes before that day's sales; sales without a date come before all counts.
    so_far = (Window.partitionBy(*PAIR).orderBy(F.col("day").asc_nulls_first(), F.col("count").isNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    status = F.last("count", ignorenulls=True).over(so_far)["status"]
    measures = ("sales", "units_sold", "net_sales")
    by_product = (both.withColumn("stock_status", status).filter(F.col("sales").isNotNull())
                  .groupBy("product_id", "stock_status").agg(*[F.sum(m).alias(m) for m in measures]))
    return (by_product.join(one_per_key(products, "product_id", "category"), "product_id", "left")
            .groupBy("category", "stock_status")
            .agg(F.sum("sales").alias("sales"), F.sum("units_sold").alias("units_sold"),
                 F.round(F.sum("net_sales"), 2).alias("net_sales")))


def supplier_lead_time_audit(suppliers: DataFrame, products: DataFrame, stock: DataFrame) -> DataFrame:
    """Each supplier's declared lead time against the days its products stayed out of stock.

    A stock-out runs from the first count of zero to the next above zero;
    negative counts neither begin nor end one.
    """
    counts = daily_counts(stock.filter(F.col("stock_on_hand").isNotNull()), F.col("stock_on_hand")).filter("stock_on_hand >= 0")
    in_pair = Window.partitionBy(*PAIR).orderBy("snapshot_date")
    empty = F.col("stock_on_hand") == 0
    turns = (counts.select(*PAIR, "snapshot_date", empty.alias("empty"), F.lag(empty, 1, False).over(in_pair).alias("was_empty"))
             .filter(F.col("empty") != F.col("was_empty")))
    gaps = (turns.withColumn("gap", F.datediff(F.lead("snapshot_date").over(in_pair), "snapshot_date")).filter("empty")
            .groupBy("product_id", "gap").agg(F.count(F.lit(1)).alias("n")))
    declared = one_per_key(suppliers, "supplier_id", "lead_time_days")
    ended = F.col("gap").isNotNull()
    number = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")
    observed = (gaps.join(one_per_key(products, "product_id", "supplier_id"), "product_id")
                .groupBy("supplier_id", "gap").agg(F.sum("n").alias("n")))
    found = declared.join(observed, "supplier_id", "left").groupBy("supplier_id", "lead_time_days").agg(
        number(ended).alias("restocks"), (F.sum(F.col("gap") * F.col("n")) / number(ended)).alias("mean_gap_days"),
        number(F.col("gap") > F.col("lead_time_days")).alias("late_restocks"), number(~ended).alias("open_stockouts"))
    return found.select("supplier_id", "lead_time_days", "restocks", "mean_gap_days",
                        (F.col("mean_gap_days") - F.col("lead_time_days")).alias("excess_days"), "late_restocks", "open_stockouts")
