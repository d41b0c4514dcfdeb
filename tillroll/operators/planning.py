"""Demand forecasting and replenishment.

The forecast fits, per store and category, a least-squares trend line to the
last weeks of effective units. Weeks without sales count as zero, and the
fit is done in closed form from per-series sums, so no calendar grid of
series x weeks is ever built: the zero weeks only enter through the window
length. Everything is grouped aggregation, so a hot store is combined
map-side like any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.metrics import one_per_key
from tillroll.operators.model import is_effective


def _week_start(d: dt.date) -> dt.date:
    return d - dt.timedelta(days=d.weekday())


def sales_period(sales: DataFrame, start: dt.date | None = None,
                 end: dt.date | None = None) -> tuple[dt.date | None, dt.date | None]:
    """First and last date of the effective sales, unless given; None without any."""
    if start is None or end is None:
        first, last = sales.filter(is_effective()).agg(F.min("sale_date"), F.max("sale_date")).first()
        start, end = start or first, end or last
    return start, end


def weekly_units(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Effective units per store, category and week (weeks start on Monday).

    Lines are summed per product before they meet the products.
    """
    cat = one_per_key(products, "product_id", "category")
    eff = sales.filter(is_effective() & F.col("sale_date").isNotNull())
    return (eff.groupBy("store_id", "product_id", F.date_trunc("week", "sale_date").cast("date").alias("week_start"))
            .agg(F.sum("quantity").alias("units")).join(cat, "product_id", "left")
            .groupBy("store_id", "category", "week_start").agg(F.sum("units").cast("double").alias("units")))


def weekly_demand_forecast(sales: DataFrame, products: DataFrame, history_end: dt.date | None = None,
                           window_weeks: int | None = None, horizon: int = 4, damping: float = 0.25,
                           history_start: dt.date | None = None) -> DataFrame:
    """Forecast effective units of the next ``horizon`` weeks per store and category.

    History is the ``window_weeks`` complete weeks ending before the week of
    ``history_end`` + 1 day; by default every whole week from ``history_start`` on.
    The history starts and ends with the first and last effective sale unless
    given. Without a whole week there is no forecast. With weeks numbered t = 1..W, the level is the
    mean weekly units and the slope that of the least-squares line through all
    W weeks (missing weeks as zero). The forecast for week W + h is the level
    plus the damped trend, ``mean + damping x slope x (W + h - (W + 1) / 2)``,
    never below zero; ``damping=1`` extrapolates the fitted line itself. On
    the retail history a damped trend forecasts better than the raw line,
    whose slope over a few months is mostly noise.
    """
    if window_weeks is None or history_end is None:
        # Without sales there is nothing to forecast, whatever the dates.
        history_start, history_end = (d or dt.date(2000, 1, 1) for d in sales_period(sales, history_start, history_end))
    last_start = _week_start(history_end + dt.timedelta(days=1)) - dt.timedelta(weeks=1)
    if window_weeks is None:
        window_weeks = max(0, (last_start - _week_start(history_start + dt.timedelta(days=6))).days // 7 + 1)
    first_start = last_start - dt.timedelta(weeks=window_weeks - 1)
    w = float(window_weeks)
    sum_t = w * (w + 1) / 2
    sum_tt = w * (w + 1) * (2 * w + 1) / 6
    spread = w * sum_tt - sum_t * sum_t or 1.0  # A single week has no slope.
    weeks = (weekly_units(sales, products)
             .filter(F.col("week_start").between(F.lit(first_start), F.lit(last_start)))
             .withColumn("t", (F.datediff("week_start", F.lit(first_start)) / 7 + 1).cast("double")))
    series = weeks.groupBy("store_id", "category").agg(
        F.sum("units").alias("sum_y"), F.sum(F.col("t") * F.col("units")).alias("sum_ty"))
    slope = (F.lit(w) * F.col("sum_ty") - F.lit(sum_t) * F.col("sum_y")) / F.lit(spread)
    fitted = series.select("store_id", "category", slope.alias("slope"),
                           (F.col("sum_y") / F.lit(w)).alias("mean_units"))
    ahead = fitted.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    offset = F.lit(w) + F.col("horizon") - F.lit((w + 1) / 2)
    return ahead.select(
        "store_id", "category",
        F.date_add(F.lit(last_start), F.col("horizon") * 7).alias("week_start"),
        F.col("horizon").cast("int").alias("horizon"),
        F.greatest(F.lit(0.0), F.col("mean_units") + F.lit(damping) * F.col("slope") * offset)
        .alias("forecast_units"),
        "mean_units", "slope")


def replenishment_orders(stock: DataFrame, products: DataFrame, suppliers: DataFrame, sales: DataFrame,
                         as_of: dt.date | None = None, demand_days: int = 28, review_days: int = 7,
                         default_lead_days: int = 7) -> DataFrame:
    """Suggested reorder quantities for store-product pairs at or below the reorder point.

    Demand is the average daily effective units of the pair over the
    ``demand_days`` ending at ``as_of``, by default the date of the last
    effective sale. The order brings stock up to the
    demand over the supplier's lead time plus one review period, plus the
    safety stock: ``ceil(demand x (lead + review)) + safety - stock``, never
    below zero. Unknown suppliers use ``default_lead_days``.
    """
    as_of = as_of or sales_period(sales)[1] or dt.date(2000, 1, 1)  # Without sales any date does.
    start = as_of - dt.timedelta(days=demand_days - 1)
    demand = (sales.filter(is_effective() & F.col("sale_date").between(F.lit(start), F.lit(as_of)))
              .groupBy("store_id", "product_id")
              .agg((F.sum("quantity") / F.lit(float(demand_days))).alias("daily_demand")))
    latest = (stock.filter(F.col("snapshot_date").isNotNull())
              .groupBy("store_id", "product_id")
              .agg(F.max(F.struct("snapshot_date", "inventory_id", "stock_on_hand", "reorder_point",
                                  "safety_stock")).alias("_l"))
              .select("store_id", "product_id", "_l.*"))
    lead = (one_per_key(products, "product_id", "supplier_id")
            .join(suppliers.groupBy("supplier_id").agg(F.min("lead_time_days").alias("lead_time_days")),
                  "supplier_id", "left")
            .select("product_id", "lead_time_days"))
    need = latest.filter(F.col("stock_on_hand") <= F.col("reorder_point"))
    joined = (need.join(demand, ["store_id", "product_id"], "left")
              .join(lead, "product_id", "left"))
    lead_days = F.coalesce(F.col("lead_time_days"), F.lit(default_lead_days)).cast("int")
    daily = F.coalesce(F.col("daily_demand"), F.lit(0.0))
    up_to = (F.ceil(daily * (lead_days + F.lit(review_days))) + F.coalesce("safety_stock", F.lit(0))).cast("int")
    qty = F.greatest(F.lit(0), up_to - F.col("stock_on_hand")).cast("int")
    return joined.select(
        "store_id", "product_id", "snapshot_date", "stock_on_hand", "reorder_point", "safety_stock",
        lead_days.alias("lead_time_days"), daily.alias("daily_demand"),
        up_to.alias("order_up_to"), qty.alias("reorder_quantity"))



def store_stock_turnover(sales: DataFrame, stock: DataFrame, products: DataFrame,
                         period_start: dt.date | None = None, period_end: dt.date | None = None) -> DataFrame:
    """Stock turnover per store and category over the period.

    The period runs from the first to the last effective sale unless given.

    ``units_sold`` are the effective units sold in the period. Stock on hand
    is summed per store, category and snapshot day, then averaged over the
    days with a snapshot (``snapshot_days``); turnover is units sold over
    that average, NULL when the average is not positive. Unknown products
    fall under a NULL category. Both sides are aggregated to one row per
    (store, category) before they meet, in a full outer join.
    """
    cat = one_per_key(products, "product_id", "category")

    period_start, period_end = sales_period(sales, period_start, period_end)

    def in_period(c: str):
        # Without sales, the period is open.
        after = F.col(c) >= F.lit(period_start) if period_start else F.col(c).isNotNull()
        return after & (F.col(c) <= F.lit(period_end)) if period_end else after

    sold = (sales.filter(is_effective() & in_period("sale_date"))
            .groupBy("store_id", "product_id").agg(F.sum("quantity").alias("_units"))
            .join(cat, "product_id", "left")
            .groupBy("store_id", "category").agg(F.sum("_units").cast("bigint").alias("_units")))
    daily = (stock.filter(in_period("snapshot_date") & F.col("stock_on_hand").isNotNull())
             .join(cat, "product_id", "left")
             .groupBy("store_id", "category", "snapshot_date")
             .agg(F.sum("stock_on_hand").alias("_on_hand")))
    held = (daily.groupBy(F.col("store_id").alias("_s"), F.col("category").alias("_c"))
            .agg(F.count(F.lit(1)).alias("snapshot_days"), F.avg("_on_hand").alias("avg_units_on_hand")))
    cond = sold["store_id"].eqNullSafe(held["_s"]) & sold["category"].eqNullSafe(held["_c"])
    joined = sold.join(held, cond, "full")
    units = F.coalesce(F.col("_units"), F.lit(0)).cast("bigint")
    from_sales = F.col("_units").isNotNull()
    return joined.select(
        F.when(from_sales, sold["store_id"]).otherwise(held["_s"]).alias("store_id"),
        F.when(from_sales, sold["category"]).otherwise(held["_c"]).alias("category"),
        units.alias("units_sold"),
        F.coalesce(F.col("snapshot_days"), F.lit(0)).cast("bigint").alias("snapshot_days"),
        "avg_units_on_hand",
        F.when(F.col("avg_units_on_hand") > 0, units / F.col("avg_units_on_hand")).alias("turnover"))
