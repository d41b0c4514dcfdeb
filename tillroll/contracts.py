"""Declared table contracts.

Two kinds of contract live here:

* ``LANDING`` — the schema each source table has when it lands: text dates,
  counts as bigint, money as double, flags as boolean.
* ``SILVER`` — how each cleaned table is built from its landed table: the
  output columns in order, each with a cleaning rule.

The cleaning operators, the schema-conformance check, the CSV reader and the
relationship audit are all driven by these declarations, so a new column is
added in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructType

# Landing schemas, as Spark DDL, in column order.
LANDING_DDL: dict[str, str] = {
    "suppliers": (
        "supplier_id string, supplier_name string, country string, "
        "category_specialty string, lead_time_days bigint, "
        "reliability_score double, is_active boolean"),
    "stores": (
        "store_id string, store_name string, city string, region string, "
        "store_format string, opening_date string, is_active boolean"),
    "products": (
        "product_id string, sku string, product_name string, category string, "
        "subcategory string, brand string, supplier_id string, unit_cost double, "
        "unit_price double, launch_date string, is_active boolean"),
    "members": (
        "customer_id string, member_code string, first_name string, "
        "last_name string, email string, gender string, birth_date string, "
        "city string, loyalty_segment string, registration_date string"),
    "sale_records": (
        "sale_id string, sale_date string, store_id string, customer_id string, "
        "product_id string, channel string, quantity bigint, unit_price double, "
        "discount_rate double, gross_amount double, discount_amount double, "
        "net_amount double, payment_method string, order_status string"),
    "stock_snapshots": (
        "inventory_id string, snapshot_date string, store_id string, "
        "product_id string, stock_on_hand bigint, reorder_point bigint, "
        "safety_stock bigint, stock_status string"),
    "return_events": (
        "return_id string, sale_id string, return_date string, store_id string, "
        "customer_id string, product_id string, returned_quantity bigint, "
        "return_reason string, refund_amount double, return_channel string"),
}
LANDING_DDL["sale_deltas"] = LANDING_DDL["sale_records"] + ", extracted_at timestamp"

# The seven source tables of the layered pipeline, in load order.
SOURCE_TABLES: tuple[str, ...] = (
    "suppliers", "products", "stores", "members",
    "sale_records", "stock_snapshots", "return_events",
)

# Every landed table, the later sale extract included.
ALL_TABLES: tuple[str, ...] = SOURCE_TABLES + ("sale_deltas",)

# Text date columns of each landed table.
DATE_COLUMNS: dict[str, tuple[str, ...]] = {
    "suppliers": (),
    "stores": ("opening_date",),
    "products": ("launch_date",),
    "members": ("birth_date", "registration_date"),
    "sale_records": ("sale_date",),
    "stock_snapshots": ("snapshot_date",),
    "return_events": ("return_date",),
    "sale_deltas": ("sale_date",),
}


def landing_schema(table: str) -> StructType:
    """The declared landing schema of ``table`` (needs an active session)."""
    return StructType.fromDDL(LANDING_DDL[table])


def landing_columns(table: str) -> tuple[str, ...]:
    """Column names of the declared landing schema, in order."""
    return tuple(item.split()[0] for item in LANDING_DDL[table].split(","))


@dataclass(frozen=True)
class Col:
    """One cleaned column: output name, cleaning rule and source column.

    Rules: ``text`` trims outer spaces; ``id_or_guest`` also turns '' into
    NULL; ``date`` parses strict ``yyyy-MM-dd``; ``int``, ``double`` and
    ``bool`` cast; ``money`` casts to double and turns NaN into NULL;
    ``email_hash`` hashes the trimmed, lower-cased source text.
    """

    name: str
    rule: str
    source: str | None = None

    @property
    def src(self) -> str:
        return self.source or self.name


def _cols(spec: str) -> tuple[Col, ...]:
    out = []
    for item in spec.split(","):
        parts = item.split()
        out.append(Col(parts[0], parts[1], parts[2] if len(parts) > 2 else None))
    return tuple(out)


# Cleaned (silver) tables: columns in output order with their rule.
SILVER: dict[str, tuple[Col, ...]] = {
    "suppliers": _cols(
        "supplier_id text, supplier_name text, country text, "
        "category_specialty text, lead_time_days int, reliability_score double, "
        "is_active bool"),
    "products": _cols(
        "product_id text, sku text, product_name text, category text, "
        "subcategory text, brand text, supplier_id text, unit_cost double, "
        "unit_price double, launch_date date, is_active bool"),
    "stores": _cols(
        "store_id text, store_name text, city text, region text, "
        "store_format text, opening_date date, is_active bool"),
    "members": _cols(
        "customer_id text, member_code text, first_name text, last_name text, "
        "gender text, birth_date date, city text, loyalty_segment text, "
        "registration_date date, email_hash email_hash email"),
    "sale_records": _cols(
        "sale_id text, sale_date date, store_id text, customer_id id_or_guest, "
        "product_id text, channel text, quantity int, unit_price money, "
        "discount_rate double, gross_amount money, discount_amount money, "
        "net_amount money, payment_method text, order_status text"),
    "stock_snapshots": _cols(
        "inventory_id text, snapshot_date date, store_id text, product_id text, "
        "stock_on_hand int, reorder_point int, safety_stock int, "
        "stock_status text"),
    "return_events": _cols(
        "return_id text, sale_id text, return_date date, store_id text, "
        "customer_id id_or_guest, product_id text, returned_quantity int, "
        "return_reason text, refund_amount money, return_channel text"),
}


@dataclass(frozen=True)
class Relationship:
    """A documented foreign key between two source tables."""

    child: str
    column: str
    parent: str
    parent_column: str
    guests_exempt: bool = False


# The seven documented foreign keys of the source model.
RELATIONSHIPS: tuple[Relationship, ...] = (
    Relationship("products", "supplier_id", "suppliers", "supplier_id"),
    Relationship("sale_records", "product_id", "products", "product_id"),
    Relationship("sale_records", "store_id", "stores", "store_id"),
    Relationship("sale_records", "customer_id", "members", "customer_id", True),
    Relationship("return_events", "sale_id", "sale_records", "sale_id"),
    Relationship("stock_snapshots", "product_id", "products", "product_id"),
    Relationship("stock_snapshots", "store_id", "stores", "store_id"),
)

# Key column of each landed table (its first column).
KEYS: dict[str, str] = {t: LANDING_DDL[t].split()[0] for t in ALL_TABLES}
