"""The star schema: return totals, the sales fact and three dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.clean import stamp_layer


def is_effective() -> Column:
    """A sale counts as revenue when it is valid and not cancelled.

    A NULL in either flag makes the sale not effective.
    """
    return F.coalesce(F.col("is_valid") & ~F.col("is_cancelled"), F.lit(False))


def returns_per_sale(returns: DataFrame) -> DataFrame:
    """Totals of the valid returns of each sale id.

    Invalid and NULL-flagged returns are ignored. Aggregating before the join
    keeps the fact at one row per sale line, and the partial (map-side)
    aggregation shrinks the shuffle to one row per sale id per task.
    """
    return (returns
            .filter(F.col("is_valid_return"))
            .groupBy("sale_id")
            .agg(F.sum("returned_quantity").cast("bigint").alias("returned_units"),
                 F.sum("refund_amount").alias("refund_total"),
                 F.count(F.lit(1)).alias("return_events")))


FACT_COLUMNS = (
    "sale_id", "sale_date", "store_id", "customer_id", "product_id", "channel",
    "quantity", "unit_price", "discount_rate", "gross_amount", "discount_amount",
    "net_amount",
)


def fact_sales(sales: DataFrame, returns_totals: DataFrame, run_ts=None) -> DataFrame:
    """Every cleaned sale line with its valid refunds and recognised revenue.

    Each line takes its sale id's full refund total, so repeated lines and
    reused ids each take it. Recognised net and net after returns are zero
    for sales that are not effective; net after returns may be negative.
    """
    totals = returns_totals.select(
        "sale_id", F.col("refund_total").alias("_refund"), F.lit(True).alias("_has_return"))
    refund = F.coalesce(F.col("_refund"), F.lit(0.0))
    eff = is_effective()
    joined = sales.join(totals, "sale_id", "left")
    fact = joined.select(
        *FACT_COLUMNS,
        refund.alias("refund_amount_total"),
        F.when(eff, F.col("net_amount")).otherwise(F.lit(0.0)).alias("net_amount_recognized"),
        F.when(eff, F.col("net_amount") - refund).otherwise(F.lit(0.0)).alias("net_amount_after_returns"),
        "payment_method", "order_status", "is_guest", "is_valid", "is_cancelled",
        F.coalesce(F.col("_has_return"), F.lit(False)).alias("has_return"),
    )
    return stamp_layer(fact, "gold", run_ts)


def dim_product(products: DataFrame, suppliers: DataFrame, run_ts=None) -> DataFrame:
    """Each cleaned product with its supplier's name and country.

    A product whose supplier id matches no supplier appears once with NULL
    supplier attributes; a supplier listed twice repeats its products.
    """
    sup = suppliers.select("supplier_id", "supplier_name",
                           F.col("country").alias("supplier_country"))
    dim = products.join(sup, "supplier_id", "left").select(
        "product_id", "sku", "product_name", "category", "subcategory", "brand",
        "supplier_id", "supplier_name", "supplier_country", "unit_cost", "unit_price",
        "launch_date", F.col("is_active").alias("product_is_active"))
    return stamp_layer(dim, "gold", run_ts)


def dim_store(stores: DataFrame, run_ts=None) -> DataFrame:
    """Every cleaned store, active or not."""
    dim = stores.select("store_id", "store_name", "city", "region", "store_format",
                        "opening_date", F.col("is_active").alias("store_is_active"))
    return stamp_layer(dim, "gold", run_ts)


def age_in_years(birth: Column, as_of: Column) -> Column:
    """Whole years between two dates, by Spark's calendar-month rule."""
    return F.floor(F.months_between(as_of, birth) / 12).cast("bigint")


def dim_customer(members: DataFrame, as_of: dt.date | None = None, run_ts=None) -> DataFrame:
    """Every cleaned member with age in whole years as of ``as_of``."""
    ref = F.lit(as_of) if as_of is not None else F.current_date()
    dim = members.select(
        "customer_id", "member_code", "first_name", "last_name", "gender", "birth_date",
        age_in_years(F.col("birth_date"), ref).alias("age"),
        "city", "loyalty_segment", "registration_date", "email_hash")
    return stamp_layer(dim, "gold", run_ts)
