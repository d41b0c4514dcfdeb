"""Products that members buy on the same day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.model import is_effective


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of products that share a basket, and their lift over chance.

    A basket holds the distinct products that one member bought on one day in
    effective sales. Repeated lines collapse before baskets meet themselves,
    so a pair costs one row for each basket that holds both.
    """
    basket = ["customer_id", "sale_date"]
    items = (sales.filter(is_effective()).select(*basket, "product_id").dropna()
             .distinct())
    a, b = (items.withColumnRenamed("product_id", f"product_{side}") for side in "ab")
    together = (a.join(b, basket).filter("product_a < product_b").groupBy("product_a", "product_b")
                .agg(F.count(F.lit(1)).alias("baskets_together")))
    held = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    of = lambda side: held.select(F.col("product_id").alias(f"product_{side}"), F.col("baskets").alias(f"baskets_{side}"))
    baskets = items.select(*basket).distinct().select(F.count(F.lit(1))).scalar()
    lift = F.col("baskets_together").cast("double") * baskets / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return together.join(of("a"), "product_a").join(of("b"), "product_b").select(
        "product_a", "product_b", "baskets_together", "baskets_a", "baskets_b", lift.alias("lift"))
