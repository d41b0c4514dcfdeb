"""Cleaning: landed tables to typed, trimmed and flagged silver tables.

Every cleaner is a single ``select`` over its input (one projection, no
shuffle), keeps every row — repeats included — and flags rather than drops.
Flags follow SQL's three-valued logic: a NULL input gives a NULL flag unless
another term of the rule is already false.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.contracts import SILVER, Col
from tillroll.functions import blank_to_null, nan_to_null, strict_date, trim_spaces

# Default business thresholds of the sale and return rules.
MAX_DISCOUNT = 0.80
CANCELLED_STATUS = "cancelada"


def _timestamp(ts: dt.datetime | Column | None) -> Column:
    if ts is None:
        return F.current_timestamp()
    if isinstance(ts, Column):
        return ts
    return F.lit(ts).cast("timestamp")


def stamp_layer(df: DataFrame, layer: str, run_ts: dt.datetime | Column | None = None) -> DataFrame:
    """Append ``processed_at`` (the run's timestamp) and ``layer``."""
    return df.withColumns({"processed_at": _timestamp(run_ts), "layer": F.lit(layer)})


def add_lineage(df: DataFrame, table: str, run_ts: dt.datetime | Column | None = None,
                load_mode: str = "overwrite_full") -> DataFrame:
    """Append the five bronze lineage columns.

    ``source_file`` is the name of the file the row was read from, taken from
    the scan's hidden ``_metadata`` column, so ``df`` must be a file scan.
    """
    return df.withColumns({
        "ingested_at": _timestamp(run_ts),
        "source_table": F.lit(table),
        "layer": F.lit("bronze"),
        "source_file": F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1),
        "load_mode": F.lit(load_mode),
    })


def _clean_column(df: DataFrame, col: Col) -> Column:
    return _rule(df, col).alias(col.name)


def cleaned_value(df: DataFrame, table: str, name: str) -> Column:
    """The cleaning expression of one declared column of ``table``."""
    return _rule(df, next(c for c in SILVER[table] if c.name == name))


def _rule(df: DataFrame, col: Col) -> Column:
    src = F.col(col.src)
    if col.rule == "text":
        out = trim_spaces(src)
    elif col.rule == "id_or_guest":
        out = blank_to_null(trim_spaces(src))
    elif col.rule == "date":
        out = strict_date(src, df.schema[col.src].dataType)
    elif col.rule == "int":
        out = src.try_cast("int")
    elif col.rule == "double":
        out = src.try_cast("double")
    elif col.rule == "money":
        out = nan_to_null(src)
    elif col.rule == "bool":
        out = src.try_cast("boolean")
    elif col.rule == "email_hash":
        out = F.sha2(F.lower(trim_spaces(src)), 256)
    else:
        raise ValueError(f"unknown cleaning rule {col.rule!r}")
    return out


def project_contract(df: DataFrame, table: str) -> list[Column]:
    """The cleaned columns of ``table`` in declared order."""
    return [_clean_column(df, c) for c in SILVER[table]]


def is_malformed(df: DataFrame, table: str) -> Column:
    """Whether cleaning a landed row would lose a date or whole number that is not one."""
    lost = [F.col(c.src).isNotNull() & _rule(df, c).isNull() for c in SILVER[table] if c.rule in ("date", "int")]
    return reduce(Column.__or__, lost, F.lit(False))


def clean_suppliers(df: DataFrame, run_ts=None) -> DataFrame:
    """Trim and type suppliers; repeated suppliers are kept."""
    return stamp_layer(df.select(*project_contract(df, "suppliers")), "silver", run_ts)


def clean_products(df: DataFrame, run_ts=None) -> DataFrame:
    """Trim and type products and parse launch dates; inactive ones stay."""
    return stamp_layer(df.select(*project_contract(df, "products")), "silver", run_ts)


def clean_stores(df: DataFrame, run_ts=None) -> DataFrame:
    """Trim and type stores and parse opening dates; inactive ones stay."""
    return stamp_layer(df.select(*project_contract(df, "stores")), "silver", run_ts)


def clean_members(df: DataFrame, run_ts=None) -> DataFrame:
    """Trim members, parse dates, replace the email by its SHA-256 hash.

    The hash is unsalted over the trimmed, lower-cased email, so addresses
    differing only in case or outer spaces hash alike; NULL stays NULL and an
    empty email is hashed. This pseudonymises the address for joins; names and
    birth dates are still in clear.
    """
    return stamp_layer(df.select(*project_contract(df, "members")), "silver", run_ts)


def sale_flags(max_discount: float = MAX_DISCOUNT, cancelled: str = CANCELLED_STATUS) -> dict[str, Column]:
    """The five sale flags over cleaned sale columns."""
    q, rate, net = F.col("quantity"), F.col("discount_rate"), F.col("net_amount")
    return {
        "is_guest": F.col("customer_id").isNull(),
        "is_bad_quantity": q <= 0,
        "is_extreme_discount": rate > F.lit(max_discount),
        "is_cancelled": F.col("order_status") == F.lit(cancelled),
        "is_valid": ((q > 0)
                     & (rate >= 0) & (rate <= F.lit(max_discount))
                     & (net >= 0)
                     & F.col("store_id").isNotNull()
                     & F.col("product_id").isNotNull()),
    }


def clean_sales(df: DataFrame, run_ts=None, max_discount: float = MAX_DISCOUNT,
                cancelled: str = CANCELLED_STATUS) -> DataFrame:
    """Type, trim and flag every sale line without dropping or merging rows.

    Blank customer ids become NULL and mark guest purchases. A sale is valid
    when its quantity is positive, its discount within [0, max_discount], its
    net not negative and its store and product ids present; validity does not
    depend on the status, so a cancelled sale can be valid.
    """
    base = df.select(*project_contract(df, "sale_records"))
    return stamp_layer(base.withColumns(sale_flags(max_discount, cancelled)), "silver", run_ts)


def stock_flags() -> dict[str, Column]:
    """The three overlapping stock flags over cleaned snapshot columns."""
    stock = F.col("stock_on_hand")
    return {
        "is_negative_stock": stock < 0,
        "is_out_of_stock": stock == 0,
        "is_at_risk": stock <= F.col("reorder_point"),
    }


def clean_stock(df: DataFrame, run_ts=None) -> DataFrame:
    """Type, trim and flag every stock snapshot.

    Zero and negative stock are also at risk; negative stock is not out of
    stock. The landed ``stock_status`` is kept as it came.
    """
    base = df.select(*project_contract(df, "stock_snapshots"))
    return stamp_layer(base.withColumns(stock_flags()), "silver", run_ts)


def return_flags() -> dict[str, Column]:
    """The return validity flag over cleaned return columns."""
    return {"is_valid_return": (F.col("returned_quantity") > 0) & (F.col("refund_amount") >= 0)}


def clean_returns(df: DataFrame, run_ts=None) -> DataFrame:
    """Type, trim and flag every return event; nothing is dropped here."""
    base = df.select(*project_contract(df, "return_events"))
    return stamp_layer(base.withColumns(return_flags()), "silver", run_ts)


CLEANERS = {
    "suppliers": clean_suppliers,
    "products": clean_products,
    "stores": clean_stores,
    "members": clean_members,
    "sale_records": clean_sales,
    "stock_snapshots": clean_stock,
    "return_events": clean_returns,
}
