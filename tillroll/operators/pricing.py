"""Pricing and status rules of the source systems, recomputed as checks.

Sale lines and return requests are priced the way the source systems price
them, and stock snapshots are classified the way the stock system labels
them, so that landed values can be compared with what they should be.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import PERIOD_END

# Stock status labels of the stock system.
OUT_OF_STOCK = "agotado"
AT_RISK = "riesgo_quiebre"
AVAILABLE = "disponible"

# Stored and recomputed amounts agree when they differ by at most half a cent.
CENT_TOLERANCE = 0.005


def price_sale_lines(sales: DataFrame) -> DataFrame:
    """Recompute gross, discount and net of each line and flag disagreements.

    Each amount is rounded to cents, half away from zero, from the exact
    unrounded product, not from the other rounded amounts. Prices and rates are
    decimal figures stored as doubles, so the arithmetic runs in decimals: a
    product such as 1004.195 is a true half cent and rounds up, where binary
    doubles would leave it a hair below.
    """
    qty = F.col("quantity").cast("decimal(12,0)")
    price = F.col("unit_price").cast("decimal(20,6)")
    rate = F.col("discount_rate").cast("decimal(20,6)")
    gross = qty * price
    discount = gross * rate
    expected = {"gross_amount": F.round(gross, 2).cast("double"),
                "discount_amount": F.round(discount, 2).cast("double"),
                "net_amount": F.round(gross - discount, 2).cast("double")}
    within = [F.abs(F.col(stored) - exp) <= F.lit(CENT_TOLERANCE) for stored, exp in expected.items()]
    return sales.select(
        "sale_id",
        expected["gross_amount"].alias("expected_gross"),
        expected["discount_amount"].alias("expected_discount"),
        expected["net_amount"].alias("expected_net"),
        (within[0] & within[1] & within[2]).alias("amounts_match"))


def classify_stock(stock_col: str = "stock_on_hand", reorder_col: str = "reorder_point"):
    """Exclusive stock label: out of stock at 0, at risk up to the reorder point."""
    stock, reorder = F.col(stock_col), F.col(reorder_col)
    return (F.when(stock.isNull() | reorder.isNull(), F.lit(None).cast("string"))
            .when(stock == 0, F.lit(OUT_OF_STOCK))
            .when(stock <= reorder, F.lit(AT_RISK))
            .otherwise(F.lit(AVAILABLE)))


def classify_stock_status(stock: DataFrame) -> DataFrame:
    """Derived stock status of each snapshot and whether the landed one agrees."""
    derived = classify_stock()
    return stock.select("inventory_id", derived.alias("derived_status"),
                        (derived == F.col("stock_status")).alias("status_matches"))


def price_return_requests(requests: DataFrame, sales: DataFrame,
                          period_end: dt.date = PERIOD_END) -> DataFrame:
    """Price return requests against their sales.

    ``requests`` has ``request_id``, ``sale_id``, ``requested_units`` and
    ``delay_days``. Each request matches every sale line with its id, a
    positive quantity and a date; units are capped at the units sold, the
    refund is units x price x (1 - rate) rounded to cents, and the date is
    capped 30 days after the period end. A NULL request value gives NULL
    results rather than falling back to the cap.
    """
    sold = sales.filter((F.col("quantity") > 0) & F.col("sale_date").isNotNull()).select(
        "sale_id", "sale_date", "store_id", "customer_id", "product_id", "quantity",
        "unit_price", "discount_rate")
    joined = requests.join(sold, "sale_id")
    units = F.when(F.col("requested_units").isNotNull(),
                   F.least(F.col("requested_units"), F.col("quantity"))).cast("int")
    returned = F.date_add(F.col("sale_date"), F.col("delay_days").cast("int"))
    date_cap = F.lit(period_end + dt.timedelta(days=30))
    return joined.select(
        "request_id", "sale_id", "store_id", "customer_id", "product_id",
        units.alias("returned_quantity"),
        F.round(units.cast("decimal(12,0)") * F.col("unit_price").cast("decimal(20,6)")
                * (F.lit(1).cast("decimal(20,6)") - F.col("discount_rate").cast("decimal(20,6)")), 2)
        .cast("double").alias("refund_amount"),
        F.when(returned.isNotNull(), F.least(returned, date_cap)).alias("return_date"))
