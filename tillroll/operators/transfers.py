"""Which stores can send surplus stock to stores at risk, before anything is ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stock_transfer_plan(stock: DataFrame, stores: DataFrame) -> DataFrame:
    """``product_id``, ``from_store``, ``to_store`` and ``units`` of every transfer.

    A store's latest count of a product should reach its reorder point plus safety
    stock. Active stores at or below the reorder point need what is missing; stores
    above it can give what they have beyond the target. For each product, needs
    and surpluses are laid end to end on two lines of units, largest first, and
    units at the same place change stores. Going along both lines at once finds
    these places without pairing every store with every other.
    """
    latest = (stock.filter(F.col("snapshot_date").isNotNull()).groupBy("store_id", "product_id")
              .agg(F.max(F.struct("snapshot_date", "inventory_id", "stock_on_hand", "reorder_point", "safety_stock")).alias("_l"))
              .select("store_id", "product_id", "_l.*").filter(F.col("stock_on_hand").isNotNull()))
    active = stores.filter("is_active").select("store_id").distinct().withColumn("_active", F.lit(True))
    missing = F.col("reorder_point") + F.coalesce("safety_stock", F.lit(0)) - F.col("stock_on_hand")
    at_risk = F.col("stock_on_hand") <= F.col("reorder_point")
    sides = (latest.join(active, "store_id", "left")
             .select("product_id", "store_id", at_risk.alias("needs"), F.abs(missing).cast("bigint").alias("units"))
             .filter(F.when(at_risk, F.col("_active") & (missing > 0)).otherwise(missing < 0)))
    line = Window.partitionBy("product_id", "needs").orderBy(F.desc("units"), "store_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = sides.withColumn("stop", F.sum("units").over(line)).withColumn("start", F.col("stop") - F.col("units"))
    along = Window.partitionBy("product_id").orderBy("start", "needs", "stop")
    here = lambda needs: F.last(F.when(F.col("needs") == needs, F.struct("store_id", "stop")), ignorenulls=True).over(along)
    places = placed.select("product_id", "start", F.lead("start").over(along).alias("next"), here(False).alias("giver"), here(True).alias("taker"))
    units = F.least("next", "giver.stop", "taker.stop") - F.col("start")
    return (places.filter("giver is not null and taker is not null")
            .select("product_id", F.col("giver.store_id").alias("from_store"), F.col("taker.store_id").alias("to_store"), units.alias("units"))
            .filter("units > 0"))
