"""Sales, stock and customer KPIs.

Sales measures come in two plans with the same result:

* ``fact_rollup`` groups a stored sales fact.
* ``sales_rollup`` works from cleaned sales and per-sale return totals
  without building the fact: the line measures are aggregated map-side by the
  report's keys (a tiny shuffle), and only a narrow projection of the lines —
  keys, sale id, effective flag — is joined to the return totals. At scale
  this avoids shuffling every sale line's amounts by sale id.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import PERIOD_END, PERIOD_START
from tillroll.functions import count_true, month_start, round2
from tillroll.operators.model import is_effective

ALL_MEASURES = ("total_orders", "effective_orders", "units_sold", "gross_sales",
                "discounts", "net_sales", "refunds", "net_after_returns")


def _line_aggs(eff: Column, recognized: Column) -> dict[str, Column]:
    return {
        "total_orders": F.count(F.lit(1)),
        "effective_orders": F.count_if(eff),
        "units_sold": F.sum(F.when(eff, F.col("quantity")).otherwise(F.lit(0))).cast("bigint"),
        "gross_sales": F.sum("gross_amount"),
        "discounts": F.sum("discount_amount"),
        "net_sales": F.sum(recognized),
    }


def fact_rollup(fact: DataFrame, keys: Sequence[str],
                measures: Sequence[str] = ALL_MEASURES) -> DataFrame:
    """Sales measures of a stored fact, grouped by ``keys``."""
    aggs = _line_aggs(is_effective(), F.col("net_amount_recognized"))
    aggs["refunds"] = F.sum("refund_amount_total")
    aggs["net_after_returns"] = F.sum("net_amount_after_returns")
    out = fact.groupBy(*keys).agg(*[aggs[m].alias(m) for m in measures])
    return out.select(*keys, *[_finish(m) for m in measures])


def _finish(m: str, rounded: bool = True) -> Column:
    if m in ("total_orders", "effective_orders", "units_sold") or not rounded:
        return F.col(m)
    return round2(F.col(m)).alias(m)


def sales_rollup(sales: DataFrame, returns_totals: DataFrame | None, keys: Sequence[str],
                 measures: Sequence[str] = ALL_MEASURES, rounded: bool = True) -> DataFrame:
    """Sales measures from cleaned sales and return totals, grouped by ``keys``.

    Equal to ``fact_rollup`` over ``fact_sales(sales, returns_totals)``.
    NULL key values form their own groups. With ``rounded=False`` money stays
    unrounded, for callers that sum or divide it further.
    """
    if not keys:
        raise ValueError("sales_rollup needs at least one grouping key")
    eff = is_effective()
    lines = sales.withColumn("_eff", eff)
    aggs = _line_aggs(F.col("_eff"), F.when(F.col("_eff"), F.col("net_amount")).otherwise(F.lit(0.0)))
    need_refunds = "refunds" in measures or "net_after_returns" in measures
    line_measures = [m for m in measures if m in aggs]
    if "net_after_returns" in measures and "net_sales" not in line_measures:
        line_measures.append("net_sales")
    by_key = lines.groupBy(*keys).agg(*[aggs[m].alias(m) for m in line_measures])
    if need_refunds:
        if returns_totals is None:
            raise ValueError("refund measures need the per-sale return totals")
        renamed = {k: f"_k{i}" for i, k in enumerate(keys)}
        refunded = (lines.select(*[F.col(k).alias(renamed[k]) for k in keys], "sale_id", "_eff")
                    .join(returns_totals.select("sale_id", "refund_total"), "sale_id")
                    .groupBy(*renamed.values())
                    .agg(F.sum("refund_total").alias("_refunds"),
                         F.sum(F.when(F.col("_eff"), F.col("refund_total")).otherwise(F.lit(0.0)))
                         .alias("_eff_refunds")))
        cond = [by_key[k].eqNullSafe(refunded[renamed[k]]) for k in keys]
        by_key = by_key.join(refunded, cond, "left")
        by_key = by_key.withColumns({
            "refunds": F.coalesce(F.col("_refunds"), F.lit(0.0)),
            "net_after_returns": F.col("net_sales") - F.coalesce(F.col("_eff_refunds"), F.lit(0.0)),
        })
    return by_key.select(*[by_key[k] for k in keys], *[_finish(m, rounded) for m in measures])


def daily_sales(fact: DataFrame) -> DataFrame:
    """Daily KPIs by sale date and channel from the sales fact.

    Gross, discounts and refunds cover all lines; orders, units and both net
    measures cover effective lines, so gross minus discounts need not equal
    net. Refunds belong to the sale's date and channel.
    """
    return fact_rollup(fact, ["sale_date", "channel"])


def daily_sales_from_silver(sales: DataFrame, returns_totals: DataFrame) -> DataFrame:
    """``daily_sales`` computed without materialising the fact."""
    return sales_rollup(sales, returns_totals, ["sale_date", "channel"])


def daily_inventory(stock: DataFrame) -> DataFrame:
    """Daily stock KPIs by snapshot date and store.

    The two flag measures count rows, so a recounted product counts twice;
    negative stock lowers the unit total.
    """
    return stock.groupBy("snapshot_date", "store_id").agg(
        F.count_distinct("product_id").alias("products_tracked"),
        F.sum("stock_on_hand").cast("bigint").alias("units_on_hand"),
        count_true(F.col("is_out_of_stock")).alias("out_of_stock"),
        count_true(F.col("is_at_risk")).alias("at_risk"))


def latest_sale_date(sales: DataFrame) -> Column:
    """The latest sale date over all lines, as a scalar subquery."""
    return sales.select(F.max("sale_date")).scalar()


def customer_rfm(fact: DataFrame, members: DataFrame, as_of: dt.date | None = None,
                 reference: Column | None = None) -> DataFrame:
    """Recency, frequency and monetary value of each member with an effective sale.

    The reference date is ``as_of`` or else the latest sale date of all lines
    (guests, cancelled and invalid ones included), computed once as a scalar
    subquery rather than a join. Customers are aggregated before the member
    attributes are joined, so the join sees one row per customer.
    """
    if as_of is not None:
        ref = F.lit(as_of)
    else:
        ref = reference if reference is not None else latest_sale_date(fact)
    rfm = (fact.filter(is_effective() & F.col("customer_id").isNotNull())
           .groupBy("customer_id")
           .agg(F.max("sale_date").alias("last_purchase"),
                F.count_distinct("sale_id").alias("frequency"),
                round2(F.sum("net_amount_after_returns")).alias("monetary")))
    attrs = members.select("customer_id", "loyalty_segment", "city")
    return (rfm.join(attrs, "customer_id", "left")
            .select("customer_id", "last_purchase", "frequency", "monetary",
                    ref.alias("reference_date"),
                    F.datediff(ref, F.col("last_purchase")).alias("recency_days"),
                    "loyalty_segment", "city"))


def customer_rfm_from_silver(sales: DataFrame, returns_totals: DataFrame, members: DataFrame,
                             as_of: dt.date | None = None) -> DataFrame:
    """``customer_rfm`` computed without materialising the fact.

    Recency, frequency and net come from one grouped pass over the effective
    lines; refunds join only a narrow (customer, sale id) projection to the
    per-sale return totals and are summed per customer. Both sides are then
    one row per customer, so a customer holding a third of the lines costs no
    more than any other in the join.
    """
    ref = F.lit(as_of) if as_of is not None else latest_sale_date(sales)
    eff = sales.filter(is_effective() & F.col("customer_id").isNotNull())
    lines = eff.groupBy("customer_id").agg(
        F.max("sale_date").alias("last_purchase"),
        F.count_distinct("sale_id").alias("frequency"),
        F.sum("net_amount").alias("_net"))
    refunds = (eff.select(F.col("customer_id").alias("_c"), "sale_id")
               .join(returns_totals.select("sale_id", "refund_total"), "sale_id")
               .groupBy("_c").agg(F.sum("refund_total").alias("_refund")))
    rfm = (lines.join(refunds, lines["customer_id"] == refunds["_c"], "left")
           .select("customer_id", "last_purchase", "frequency",
                   round2(F.col("_net") - F.coalesce(F.col("_refund"), F.lit(0.0))).alias("monetary")))
    attrs = members.select("customer_id", "loyalty_segment", "city")
    return (rfm.join(attrs, "customer_id", "left")
            .select("customer_id", "last_purchase", "frequency", "monetary",
                    ref.alias("reference_date"),
                    F.datediff(ref, F.col("last_purchase")).alias("recency_days"),
                    "loyalty_segment", "city"))


def sales_summary(fact: DataFrame) -> DataFrame:
    """One row: sales, valid sales (cancelled included), net, refunds, net after returns."""
    return fact.agg(
        F.count(F.lit(1)).alias("total_sales"),
        count_true(F.col("is_valid")).alias("valid_sales"),
        round2(F.sum("net_amount_recognized")).alias("net_recognized"),
        round2(F.sum("refund_amount_total")).alias("refunds"),
        round2(F.sum("net_amount_after_returns")).alias("net_after_returns"))


def daily_sales_summary(daily: DataFrame) -> DataFrame:
    """One row over the daily sales KPIs."""
    return daily.agg(
        F.count(F.lit(1)).alias("date_channel_groups"),
        round2(F.sum("net_sales")).alias("net_sales"),
        round2(F.sum("refunds")).alias("refunds"),
        round2(F.sum("net_after_returns")).alias("net_after_returns"))


def inventory_summary(daily_inv: DataFrame) -> DataFrame:
    """One row: total out-of-stock rows and total at-risk rows."""
    return daily_inv.agg(F.sum("out_of_stock").cast("bigint").alias("out_of_stock"),
                         F.sum("at_risk").cast("bigint").alias("at_risk"))


def one_per_key(df: DataFrame, key: str, *cols: str) -> DataFrame:
    """One deterministic row of attributes per key of a small master table."""
    picked = F.min(F.struct(*cols)).alias("_v")
    return df.groupBy(key).agg(picked).select(key, *[F.col(f"_v.{c}").alias(c) for c in cols])


def sales_by_attribute(sales: DataFrame, returns_totals: DataFrame, products: DataFrame,
                       stores: DataFrame, product_attr: str = "category",
                       store_attr: str = "region") -> DataFrame:
    """Daily-sales measures by a product attribute and a store attribute.

    Lines whose product or store is unknown keep a NULL attribute and still
    count, so column totals equal those of the daily report. Sales are summed
    per product and store before they meet the master tables, which are reduced
    to one row per key.
    """
    measures = ("total_orders", "effective_orders", "units_sold", "gross_sales",
                "net_sales", "refunds", "net_after_returns")
    pairs = sales_rollup(sales, returns_totals, ["product_id", "store_id"], measures, rounded=False)
    summed = (pairs
              .join(one_per_key(products, "product_id", product_attr), "product_id", "left")
              .join(one_per_key(stores, "store_id", store_attr), "store_id", "left")
              .groupBy(product_attr, store_attr).agg(*[F.sum(m).alias(m) for m in measures]))
    return summed.select(product_attr, store_attr, *[_finish(m) for m in measures])


def store_daily_performance(sales: DataFrame, returns_totals: DataFrame, stores: DataFrame) -> DataFrame:
    """Per store and sale date: orders, units, net, refunds, with city and format."""
    measures = ("total_orders", "effective_orders", "units_sold", "net_sales", "refunds",
                "net_after_returns")
    rolled = sales_rollup(sales, returns_totals, ["store_id", "sale_date"], measures)
    attrs = one_per_key(stores, "store_id", "city", "store_format")
    return rolled.join(attrs, "store_id", "left").select(
        "store_id", "sale_date", "city", "store_format", *measures)


def payment_status_mix(sales: DataFrame, returns_totals: DataFrame) -> DataFrame:
    """Rows, gross, net and refunds by payment method and order status."""
    rolled = sales_rollup(sales, returns_totals, ["payment_method", "order_status"],
                          ("total_orders", "gross_sales", "net_sales", "refunds"))
    return rolled.withColumnRenamed("total_orders", "orders")


def monthly_channel_mix(sales: DataFrame) -> DataFrame:
    """Monthly recognised net by channel and each channel's share of the month.

    Recognised net does not depend on returns, so no join is needed. The share
    window runs over the already aggregated (month, channel) rows.
    """
    eff = is_effective()
    monthly = (sales.filter(F.col("sale_date").isNotNull())
               .groupBy(month_start(F.col("sale_date")).alias("month"), "channel")
               .agg(F.sum(F.when(eff, F.col("net_amount")).otherwise(F.lit(0.0))).alias("_net"),
                    F.count_if(eff).alias("effective_orders")))
    month_total = F.sum("_net").over(Window.partitionBy("month"))
    return monthly.select(
        "month", "channel", round2(F.col("_net")).alias("net_sales"), "effective_orders",
        F.when(month_total != 0, F.col("_net") / month_total).alias("share"))


def _effective_by_product(sales: DataFrame, *extra_keys: str) -> DataFrame:
    eff = sales.filter(is_effective() & F.col("product_id").isNotNull())
    return eff.groupBy("product_id", *extra_keys).agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("net_amount").alias("net"))


def category_margin(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Gross margin by category and subcategory: recognised net minus unit cost.

    Effective lines are summed per product first (map-side combine), so only
    one row per product meets the product master.
    """
    by_product = _effective_by_product(sales)
    prod = products.select("product_id", "category", "subcategory", "unit_cost")
    joined = by_product.join(prod, "product_id")
    agg = joined.groupBy("category", "subcategory").agg(
        F.sum("units").cast("bigint").alias("units_sold"),
        F.sum("net").alias("_net"),
        F.sum(F.col("units") * F.col("unit_cost")).alias("_cost"))
    margin = F.col("_net") - F.col("_cost")
    return agg.select(
        "category", "subcategory", "units_sold",
        round2(F.col("_net")).alias("net_sales"), round2(F.col("_cost")).alias("cost"),
        round2(margin).alias("margin"),
        F.when(F.col("_net") != 0, margin / F.col("_net")).alias("margin_rate"))


def supplier_scorecard(suppliers: DataFrame, products: DataFrame, sales: DataFrame,
                       returns_totals: DataFrame) -> DataFrame:
    """Per supplier: products, effective units and net, refunds and refund rate.

    Repeated supplier rows count once; suppliers without products appear with
    zeros.
    """
    sup = one_per_key(suppliers, "supplier_id", "supplier_name", "lead_time_days",
                       "reliability_score")
    raw = sales_rollup(sales, returns_totals, ["product_id"],
                       ("units_sold", "net_sales", "refunds"), rounded=False)
    prod = products.select("product_id", "supplier_id")
    per_supplier = (prod.join(raw, "product_id", "left")
                    .groupBy("supplier_id")
                    .agg(F.count(F.lit(1)).alias("products"),
                         F.sum("units_sold").alias("units_sold"),
                         F.sum("net_sales").alias("_net"),
                         F.sum("refunds").alias("_refunds")))
    out = sup.join(per_supplier, "supplier_id", "left")
    net = F.coalesce(F.col("_net"), F.lit(0.0))
    refunds = F.coalesce(F.col("_refunds"), F.lit(0.0))
    return out.select(
        "supplier_id", "supplier_name", F.col("lead_time_days").cast("int").alias("lead_time_days"),
        "reliability_score",
        F.coalesce(F.col("products"), F.lit(0)).cast("bigint").alias("products"),
        F.coalesce(F.col("units_sold"), F.lit(0)).cast("bigint").alias("units_sold"),
        round2(net).alias("net_sales"), round2(refunds).alias("refunds"),
        F.when(net != 0, refunds / net).alias("refund_rate"))


def return_reasons_by_category(returns: DataFrame, products: DataFrame) -> DataFrame:
    """Valid returns by product category and return reason."""
    valid = returns.filter(F.col("is_valid_return"))
    by_product = valid.groupBy("product_id", "return_reason").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("returned_quantity").alias("units"),
        F.sum("refund_amount").alias("refund"))
    cat = one_per_key(products, "product_id", "category")
    return (by_product.join(cat, "product_id", "left")
            .groupBy("category", "return_reason")
            .agg(F.sum("events").cast("bigint").alias("return_events"),
                 F.sum("units").cast("bigint").alias("returned_units"),
                 round2(F.sum("refund")).alias("refunds")))


def latest_snapshots(stock: DataFrame) -> DataFrame:
    """The latest snapshot of each store and product.

    Latest means the greatest snapshot date, ties broken by the greatest
    inventory id; snapshots without a date are ignored. A max over a struct
    is an ordinary aggregate, so it combines map-side and survives a hot
    store-product pair, unlike a ranking window.
    """
    latest = F.max(F.struct("snapshot_date", "inventory_id", "stock_on_hand",
                            "reorder_point", "is_at_risk")).alias("_l")
    return (stock.filter(F.col("snapshot_date").isNotNull())
            .groupBy("store_id", "product_id").agg(latest)
            .select("store_id", "product_id", "_l.*"))


def stock_alerts(stock: DataFrame) -> DataFrame:
    """Store-product pairs whose latest snapshot is at or below the reorder point."""
    return (latest_snapshots(stock).filter(F.col("is_at_risk"))
            .select("store_id", "product_id", "snapshot_date", "inventory_id",
                    "stock_on_hand", "reorder_point",
                    (F.col("reorder_point") - F.col("stock_on_hand")).alias("shortfall")))


def stock_cover_days(stock: DataFrame, sales: DataFrame, period_start: dt.date = PERIOD_START,
                     period_end: dt.date = PERIOD_END) -> DataFrame:
    """Days of stock cover of each store and product.

    Latest stock divided by the average daily effective units sold over the
    period; NULL when nothing sold or the stock is unknown.
    """
    days = (period_end - period_start).days + 1
    sold = (sales.filter(is_effective()
                         & F.col("sale_date").between(F.lit(period_start), F.lit(period_end)))
            .groupBy("store_id", "product_id")
            .agg(F.sum("quantity").alias("_units")))
    latest = latest_snapshots(stock)
    daily_units = F.coalesce(F.col("_units"), F.lit(0)) / F.lit(float(days))
    out = latest.join(sold, ["store_id", "product_id"], "left").select(
        "store_id", "product_id", "stock_on_hand", daily_units.alias("daily_units"))
    return out.withColumn(
        "cover_days",
        F.when(F.col("daily_units") != 0, F.col("stock_on_hand") / F.col("daily_units")))


def cohort_retention(members: DataFrame, sales: DataFrame) -> DataFrame:
    """How many members of each registration-month cohort bought in each month.

    Sales are first reduced to distinct (customer, month) pairs, so a heavy
    buyer contributes one row per month before the join with members.
    """
    cohorts = (members.filter(F.col("registration_date").isNotNull())
               .select("customer_id", month_start(F.col("registration_date")).alias("cohort_month")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (sales.filter(is_effective() & F.col("customer_id").isNotNull()
                           & F.col("sale_date").isNotNull())
              .select("customer_id", month_start(F.col("sale_date")).alias("activity_month"))
              .distinct())
    counts = (active.join(cohorts, "customer_id")
              .groupBy("cohort_month", "activity_month")
              .agg(F.count(F.lit(1)).alias("active_members")))
    return (counts.join(sizes, "cohort_month")
            .select("cohort_month", "activity_month", "cohort_size", "active_members",
                    (F.col("active_members") / F.col("cohort_size")).alias("retention")))


def top_movers(sales: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` products and top ``k`` stores by effective units sold.

    Each side is a grouped sum followed by a bounded top-k, which Spark runs as
    a per-task top-k merged once; only k rows per side are ranked.
    """
    eff = sales.filter(is_effective())
    parts = []
    for dim, key in (("product", "product_id"), ("store", "store_id")):
        top = (eff.filter(F.col(key).isNotNull())
               .groupBy(F.col(key).alias("id"))
               .agg(F.sum("quantity").cast("bigint").alias("units"),
                    round2(F.sum("net_amount")).alias("net_sales"))
               .orderBy(F.col("units").desc(), F.col("id").asc())
               .limit(k))
        ranked = top.withColumn(
            "rank", F.row_number().over(Window.orderBy(F.col("units").desc(), F.col("id").asc())))
        parts.append(ranked.select(F.lit(dim).alias("dimension"), "id", "units", "net_sales",
                                   F.col("rank").cast("int").alias("rank")))
    return parts[0].unionByName(parts[1])


def channel_return_rates(sales: DataFrame, returns_totals: DataFrame) -> DataFrame:
    """How much of each channel's effective business comes back.

    Per trimmed channel: effective lines, effective lines whose sale id has a
    valid return, their share, recognised net, the refunds of those lines and
    refunds as a share of net. Line measures are aggregated map-side; only a
    narrow (channel, sale id) projection of effective lines meets the return
    totals.
    """
    eff = sales.filter(is_effective())
    lines = eff.groupBy("channel").agg(F.count(F.lit(1)).alias("effective_sales"),
                                       F.sum("net_amount").alias("_net"))
    returned = (eff.select(F.col("channel").alias("_ch"), "sale_id")
                .join(returns_totals.select("sale_id", "refund_total"), "sale_id")
                .groupBy("_ch").agg(F.count(F.lit(1)).alias("returned_sales"),
                                    F.sum("refund_total").alias("_refunds")))
    joined = lines.join(returned, lines["channel"].eqNullSafe(returned["_ch"]), "left")
    refunds = F.coalesce(F.col("_refunds"), F.lit(0.0))
    returned_sales = F.coalesce(F.col("returned_sales"), F.lit(0)).cast("bigint")
    return joined.select(
        "channel", "effective_sales", returned_sales.alias("returned_sales"),
        (returned_sales / F.col("effective_sales")).alias("return_rate"),
        round2(F.col("_net")).alias("net_sales"), round2(refunds).alias("refunds"),
        F.when(F.col("_net") != 0, refunds / F.col("_net")).alias("refund_share"))
