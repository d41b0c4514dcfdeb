"""Data-quality checks and gates.

Each check returns a small report DataFrame. Gates are a separate step:
``enforce`` collects a report (one row per table or check, so bounded) and
raises naming the failed entries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, LongType, StringType, StructField,
                               StructType)

from tillroll.contracts import KEYS, RELATIONSHIPS, landing_schema
from tillroll.functions import count_true
from tillroll.operators.clean import cleaned_value


class GateError(RuntimeError):
    """A data-quality gate failed; the message names the failed entries."""


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_census(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table with its row count, in the given order.

    Every table is counted in the same job; an empty table gives 0.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), F.lit(i).alias("_pos"), "row_count")
             for i, (name, df) in enumerate(tables.items())]
    return _union(parts).orderBy("_pos").drop("_pos")


def _count_report(spark: SparkSession, tables: Mapping[str, DataFrame | None],
                  bounds: Mapping[str, int], bound_name: str, op) -> DataFrame:
    present = {n: df for n, df in tables.items() if df is not None and n in bounds}
    schema = StructType([StructField("table_name", StringType()),
                         StructField(bound_name, LongType()),
                         StructField("_pos", LongType())])
    expected = spark.createDataFrame(
        [(n, int(v), i) for i, (n, v) in enumerate(bounds.items())], schema)
    if present:
        census = table_census(present).withColumnRenamed("row_count", "actual")
        report = expected.join(census, "table_name", "left")
    else:
        report = expected.withColumn("actual", F.lit(None).cast("bigint"))
    passed = F.coalesce(op(F.col("actual"), F.col(bound_name)), F.lit(False))
    return (report.orderBy("_pos")
            .select("table_name", bound_name, "actual", passed.alias("passed")))


def check_exact_counts(spark: SparkSession, tables: Mapping[str, DataFrame | None],
                       expected: Mapping[str, int]) -> DataFrame:
    """Compare each table's row count with its expected count.

    A table missing from ``tables`` has a NULL count and fails.
    """
    return _count_report(spark, tables, expected, "expected", lambda a, b: a == b)


def check_min_counts(spark: SparkSession, tables: Mapping[str, DataFrame | None],
                     minimum: Mapping[str, int] | None = None) -> DataFrame:
    """Check each table has at least its minimum number of rows (default 1)."""
    if minimum is None:
        minimum = {name: 1 for name in tables}
    return _count_report(spark, tables, minimum, "minimum", lambda a, b: a >= b)


def check_known_counts(spark: SparkSession, actual: Mapping[str, int], bounds: Mapping[str, int],
                       exact: bool = True) -> DataFrame:
    """The exact-count or minimum-count report for counts already known.

    Layers count each table as they write it; this builds the gate report
    from those counts without reading the tables again.
    """
    name = "expected" if exact else "minimum"
    rows = []
    for table, bound in bounds.items():
        got = actual.get(table)
        ok = got is not None and (got == bound if exact else got >= bound)
        rows.append((table, int(bound), None if got is None else int(got), ok))
    return spark.createDataFrame(
        rows, f"table_name string, {name} bigint, actual bigint, passed boolean")


def enforce(report: DataFrame, what: str = "table_name") -> list:
    """Collect a gate report and raise if any row did not pass.

    Returns the collected rows so that callers can show the report.
    """
    rows = report.collect()
    failed = [r[what] for r in rows if not r["passed"]]
    if failed:
        raise GateError(f"gate failed for: {', '.join(map(str, failed))}")
    return rows


def source_rule_counts(sales: DataFrame, stock: DataFrame, max_discount: float = 0.80) -> DataFrame:
    """Raw rule breaches: non-positive quantities, extreme discounts, negative stock.

    Each table is read once; NULL values never count.
    """
    s = sales.agg(F.count_if(F.col("quantity") <= 0).alias("q"),
                  F.count_if(F.col("discount_rate") > F.lit(max_discount)).alias("d"))
    k = stock.agg(F.count_if(F.col("stock_on_hand") < 0).alias("n"))
    return _union([
        s.select(F.lit("ventas_cantidad_invalida").alias("check_name"),
                 F.lit("tolerated").alias("expectation"), F.col("q").alias("result")),
        s.select(F.lit("ventas_descuento_extremo").alias("check_name"),
                 F.lit("tolerated").alias("expectation"), F.col("d").alias("result")),
        k.select(F.lit("stock_negativo").alias("check_name"),
                 F.lit("0").alias("expectation"), F.col("n").alias("result")),
    ])


def _orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose value matches no parent value; NULL values included."""
    keys = parent.select(F.col(parent_column).alias(column)).distinct()
    return child.select(column).join(keys, column, "left_anti")


def _orphan_values(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct child values matching no parent value, with their row counts.

    Child rows are counted per value before the anti join (map-side), so a
    value held by a third of the rows reaches the join as one row. NULL is
    kept as a value: it never matches, so it is always an orphan.
    """
    counts = child.groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    keys = parent.select(F.col(parent_column).alias(column)).distinct()
    return counts.join(keys, column, "left_anti")


def orphan_counts(sales: DataFrame, products: DataFrame, stores: DataFrame,
                  returns: DataFrame) -> DataFrame:
    """Sale rows without a known product or store, return rows without a sale.

    Ids are compared exactly as stored; a NULL id is an orphan. An anti join
    keeps that rule, where ``NOT IN`` would not.
    """
    checks = [
        ("ventas_sin_producto", _orphan_values(sales, "product_id", products, "product_id")),
        ("ventas_sin_tienda", _orphan_values(sales, "store_id", stores, "store_id")),
        ("devoluciones_sin_venta", _orphan_values(returns, "sale_id", sales, "sale_id")),
    ]
    return _union([
        df.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("orphans"))
        .select(F.lit(name).alias("check_name"), F.lit(0).cast("bigint").alias("expected"), "orphans")
        for name, df in checks])


def relationship_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Orphan rows and distinct orphan keys for every documented foreign key.

    Works on cleaned tables; a NULL value is an orphan row but not a key, and
    a NULL customer id is a guest purchase and exempt.
    """
    parts = []
    for rel in RELATIONSHIPS:
        child = tables[rel.child]
        if rel.guests_exempt:
            child = child.filter(F.col(rel.column).isNotNull())
        orphans = _orphan_values(child, rel.column, tables[rel.parent], rel.parent_column)
        parts.append(orphans.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count(rel.column).alias("orphan_keys"))
            .select(F.lit(rel.child).alias("child_table"), F.lit(rel.column).alias("child_column"),
                    F.lit(rel.parent).alias("parent_table"), "orphan_rows", "orphan_keys"))
    return _union(parts)


def duplicate_keys(tables: Mapping[str, DataFrame], keys: Mapping[str, str] | None = None) -> DataFrame:
    """Key values occurring more than once per table, with their counts.

    Two passes keep the shuffle narrow: first only the key is counted, then
    only the rows of repeated keys (a small set, which adaptive execution
    broadcasts) are compared column by column. ``identical_rows`` holds when
    the smallest and largest whole row of the key are equal.
    """
    keys = keys or KEYS
    parts = []
    for name, df in tables.items():
        key = keys[name]
        repeated = (df.filter(F.col(key).isNotNull()).groupBy(key).count()
                    .filter(F.col("count") >= 2).select(key))
        row = F.struct(*[F.col(c) for c in df.columns])
        dup_rows = df.join(repeated, key, "left_semi")
        parts.append(dup_rows.groupBy(key).agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.min(row).eqNullSafe(F.max(row)).alias("identical_rows"))
            .select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key_value"),
                    "occurrences", "identical_rows"))
    return _union(parts)


def sales_quality(sales: DataFrame) -> DataFrame:
    """Counts of bad-quantity, extreme-discount, guest and cancelled sale rows."""
    return sales.agg(count_true(F.col("is_bad_quantity")).alias("bad_quantity"),
                     count_true(F.col("is_extreme_discount")).alias("extreme_discount"),
                     count_true(F.col("is_guest")).alias("guest"),
                     count_true(F.col("is_cancelled")).alias("cancelled"))


def stock_quality(stock: DataFrame) -> DataFrame:
    """Counts of negative, out-of-stock and at-risk snapshot rows (overlapping)."""
    return stock.agg(count_true(F.col("is_negative_stock")).alias("negative_rows"),
                     count_true(F.col("is_out_of_stock")).alias("out_of_stock_rows"),
                     count_true(F.col("is_at_risk")).alias("at_risk_rows"))


def hash_coverage(members: DataFrame) -> DataFrame:
    """Members, and members carrying an email hash."""
    return members.agg(F.count(F.lit(1)).alias("members"),
                       F.count("email_hash").alias("with_email_hash"))


def member_shared_emails(members: DataFrame) -> DataFrame:
    """Email hashes held by two or more distinct members.

    The id lists are built only for hashes already known to be shared, so a
    common hash never gathers every member id of the table.
    """
    pairs = members.filter(F.col("email_hash").isNotNull()).select("email_hash", "customer_id").distinct()
    shared = (pairs.groupBy("email_hash").agg(F.count(F.lit(1)).alias("members"))
              .filter(F.col("members") >= 2))
    ids = (pairs.join(shared.select("email_hash"), "email_hash", "left_semi")
           .groupBy("email_hash").agg(F.sort_array(F.collect_list("customer_id")).alias("customer_ids")))
    return shared.join(ids, "email_hash").select("email_hash", "members", "customer_ids")


def returns_exceeding_sales(sales: DataFrame, returns_totals: DataFrame) -> DataFrame:
    """Sales whose valid returns exceed the units sold or the net amount."""
    cols = ["sale_id", "sale_date", "store_id", "customer_id", "product_id", "channel",
            "quantity", "unit_price", "discount_rate", "gross_amount", "discount_amount",
            "net_amount", "payment_method", "order_status"]
    lines = sales.select(*cols).join(returns_totals, "sale_id").distinct()
    units_exceeded = F.coalesce(F.col("returned_units") > F.col("quantity"), F.lit(False))
    refund_exceeded = F.coalesce(F.col("refund_total") > F.col("net_amount") + F.lit(0.005), F.lit(False))
    return (lines.filter(units_exceeded | refund_exceeded)
            .select("sale_id", "quantity", "net_amount", "returned_units", "refund_total",
                    units_exceeded.alias("units_exceeded"), refund_exceeded.alias("refund_exceeded")))


def _spark_type_name(dt) -> str:
    return dt.simpleString()


def schema_conformance(spark: SparkSession, tables: Mapping[str, DataFrame],
                       declared: Mapping[str, StructType] | None = None) -> DataFrame:
    """Compare each landed table's columns and types with its declared schema.

    Only schemas are compared, so no data is read.
    """
    rows = []
    for name, df in tables.items():
        want = {f.name: _spark_type_name(f.dataType)
                for f in (declared[name] if declared else landing_schema(name)).fields}
        got = {f.name: _spark_type_name(f.dataType) for f in df.schema.fields}
        for col in list(want) + [c for c in got if c not in want]:
            e, f = want.get(col), got.get(col)
            status = ("ok" if e == f else "missing" if f is None else "extra" if e is None
                      else "type_mismatch")
            rows.append((name, col, e, f, status))
    schema = "table_name string, column_name string, expected_type string, found_type string, status string"
    return spark.createDataFrame(rows, schema)


# Raw date and money columns that cleaning may turn into NULL, per table.
UNPARSEABLE_COLUMNS: dict[str, tuple[tuple[str, str], ...]] = {
    "products": (("launch_date", "date"),),
    "stores": (("opening_date", "date"),),
    "members": (("birth_date", "date"), ("registration_date", "date")),
    "sale_records": (("sale_date", "date"), ("unit_price", "money"), ("gross_amount", "money"),
                     ("discount_amount", "money"), ("net_amount", "money")),
    "stock_snapshots": (("snapshot_date", "date"),),
    "return_events": (("return_date", "date"), ("refund_amount", "money")),
}


def unparseable_values(raw: Mapping[str, DataFrame], cleaned: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column, raw values that cleaning turns into NULL.

    Cleaning is a row-wise projection, so each raw value is checked against
    the same expression the cleaner uses. One aggregate per table covers all its
    columns; the example is the smallest such raw text.
    """
    parts = []
    for table, cols in UNPARSEABLE_COLUMNS.items():
        if table not in raw:
            continue
        df = raw[table]
        found = []
        for col, kind in cols:
            text = F.col(col).cast("string")
            if kind == "money":
                text = F.when(F.isnan(col), F.lit("NaN")).otherwise(text)
            lost = F.when(F.col(col).isNotNull() & cleaned_value(df, table, col).isNull(), text)
            found.append(F.struct(F.lit(col).alias("column_name"), F.count(lost).alias("bad_values"), F.min(lost).alias("example")))
        parts.append(df.agg(F.array(*found).alias("found")).select(F.lit(table).alias("table_name"), F.inline("found"))
                     .filter("bad_values > 0"))
    return _union(parts)


def audit_source(tables: Mapping[str, DataFrame], max_discount: float = 0.80) -> DataFrame:
    """The source audit: census, three orphan counts and three rule counts.

    Every check shows its expectation and result; ``passed`` is set for checks
    expecting 0 and NULL for informative or tolerated ones.
    """
    census = (table_census({n: tables[n] for n in
                            ("suppliers", "products", "stores", "members", "sale_records",
                             "stock_snapshots", "return_events")})
              .select(F.lit("conteos_por_tabla").alias("check_name"), "table_name",
                      F.lit("informativo").alias("expectation"), F.col("row_count").alias("result")))
    orphan = orphan_counts(tables["sale_records"], tables["products"], tables["stores"],
                           tables["return_events"])
    checked = F.when(F.col("check_name") == "devoluciones_sin_venta", F.lit("return_events")) \
        .otherwise(F.lit("sale_records"))
    orphan = orphan.select("check_name", checked.alias("table_name"), F.lit("0").alias("expectation"),
                           F.col("orphans").alias("result"))
    rules = source_rule_counts(tables["sale_records"], tables["stock_snapshots"], max_discount)
    rule_table = F.when(F.col("check_name") == "stock_negativo", F.lit("stock_snapshots")) \
        .otherwise(F.lit("sale_records"))
    rules = rules.select("check_name", rule_table.alias("table_name"), "expectation", "result")
    out = census.unionByName(orphan).unionByName(rules)
    return out.withColumn("passed", F.when(F.col("expectation") == "0", F.col("result") == 0)
                          .otherwise(F.lit(None).cast("boolean")))


RECONCILIATION_SCHEMA = StructType([
    StructField("check_name", StringType()), StructField("left_value", DoubleType()),
    StructField("right_value", DoubleType()), StructField("passed", BooleanType())])


def layer_reconciliation(sales_raw: DataFrame, fact: DataFrame, stock_raw: DataFrame,
                         stock_clean: DataFrame, summary: DataFrame, daily_summary: DataFrame,
                         inv_summary: DataFrame, stock_profile: DataFrame) -> DataFrame:
    """Invariants between layers, one row per check.

    Money may differ by one cent per daily-sales group (each group is rounded
    once); counts must be equal.
    """
    def one(df: DataFrame, col: str) -> Column:
        return df.select(F.col(col).cast("double")).scalar()

    tolerance = one(daily_summary, "date_channel_groups") * F.lit(0.01)
    checks = [
        ("sales_rows", one(sales_raw.agg(F.count(F.lit(1)).alias("n")), "n"),
         one(fact.agg(F.count(F.lit(1)).alias("n")), "n"), False),
        ("stock_rows", one(stock_raw.agg(F.count(F.lit(1)).alias("n")), "n"),
         one(stock_clean.agg(F.count(F.lit(1)).alias("n")), "n"), False),
        ("net_recognized", one(summary, "net_recognized"), one(daily_summary, "net_sales"), True),
        ("refunds", one(summary, "refunds"), one(daily_summary, "refunds"), True),
        ("net_after_returns", one(summary, "net_after_returns"), one(daily_summary, "net_after_returns"), True),
        ("out_of_stock", one(inv_summary, "out_of_stock"), one(stock_profile, "out_of_stock_rows"), False),
        ("at_risk", one(inv_summary, "at_risk"), one(stock_profile, "at_risk_rows"), False),
    ]
    spark = sales_raw.sparkSession
    names = spark.createDataFrame([(c[0], i) for i, c in enumerate(checks)], "check_name string, _pos int")
    left = F.lit(None).cast("double")
    right = F.lit(None).cast("double")
    money = F.lit(False)
    for name, lv, rv, is_money in checks:
        hit = F.col("check_name") == F.lit(name)
        left = F.when(hit, lv).otherwise(left)
        right = F.when(hit, rv).otherwise(right)
        if is_money:
            money = money | hit
    out = names.select("check_name", "_pos", left.alias("left_value"), right.alias("right_value"),
                       money.alias("_money"))
    passed = F.when(F.col("_money"), F.abs(F.col("left_value") - F.col("right_value")) <= tolerance) \
        .otherwise(F.col("left_value").eqNullSafe(F.col("right_value")))
    return out.orderBy("_pos").select("check_name", "left_value", "right_value",
                                      F.coalesce(passed, F.lit(False)).alias("passed"))
