"""All three layers, brought up to date from newly landed files only.

Bronze and silver keep the rows of each run as a part of their own, so earlier
ones are neither read nor written again. In gold, the sales fact and the daily
tables are stored by date, and only dates with new sales, new returns of their
sales or new stock counts are computed again; a dimension is built anew when one
of its sources got rows, and customer RFM when the fact or the members did.

The files taken in are recorded in the same commit as the tables they led to. A
run that stops, or whose gate fails, leaves no trace and is simply repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.contracts import SOURCE_TABLES
from tillroll.operators import clean, metrics, model, quality
from tillroll.plans.incremental import date_part
from tillroll.plans.layers import GOLD_TABLES
from tillroll.sources.files import audit_landing, default_manifest, enforce_landing, landed_files
from tillroll.sources.parts import Changes, TableSet

FILES = "landed_files"


def new_files(tables: TableSet, landing: str) -> DataFrame:
    """``table_name``, ``path``, ``row_count`` and ``content`` of the landed files not taken in yet.

    A file whose rows were already taken in under another name is left out.
    """
    spark = tables.spark
    listed = landed_files(spark, landing, default_manifest()).select(F.regexp_replace("file_name", r"\.parquet$", "").alias("table_name"), "path")
    known = tables.read(FILES) if FILES in tables.folders else None
    if known is not None:
        listed = listed.join(known.select("path"), "path", "left_anti")
    paths: dict[str, list[str]] = {}
    for r in listed.collect():
        paths.setdefault(r["table_name"], []).append(r["path"])
    found = spark.createDataFrame([], "table_name string, path string, row_count long, content decimal(38,0)")
    for table, own in paths.items():
        rows = spark.read.parquet(*own)
        content = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
        found = found.unionByName(rows.groupBy(F.col("_metadata.file_path").alias("path")).agg(
            F.count(F.lit(1)).alias("row_count"), content.alias("content")).withColumn("table_name", F.lit(table)))
    same = ["table_name", "row_count", "content"]
    found = found.groupBy(*same).agg(F.min("path").alias("path"))
    return (found if known is None else found.join(known.select(*same), same, "left_anti")).checkpoint()


def _dates(rows: DataFrame, column: str) -> list[str]:
    return [r[0] for r in rows.select(date_part(F.col(column))).distinct().collect()]


def _gold(tables: TableSet, changes: dict[str, Changes], new: dict[str, DataFrame], run_ts: dt.datetime | None, as_of: dt.date | None) -> None:
    """Write what the new silver rows change in gold, and add it to ``changes``."""
    silver = {t: tables.read(f"silver/{t}", changes=changes.get(f"silver/{t}")) for t in SOURCE_TABLES}

    def whole(name: str, rows: DataFrame) -> None:
        changes[f"gold/{name}"] = tables.write(f"gold/{name}", rows)

    def by_date(name: str, rows: DataFrame, column: str, dates: list[str]) -> DataFrame:
        changes[f"gold/{name}"] = tables.write(f"gold/{name}", rows, date_part(F.col(column)), replaced=dates)
        return tables.read(f"gold/{name}", [p for p, f in changes[f"gold/{name}"].items() if f], changes[f"gold/{name}"])

    if {"products", "suppliers"} & {*new}:
        whole("dim_product", model.dim_product(silver["products"], silver["suppliers"], run_ts))
    if "stores" in new:
        whole("dim_store", model.dim_store(silver["stores"], run_ts))
    if "members" in new:
        whole("dim_customer", model.dim_customer(silver["members"], as_of, run_ts))

    dates = set(_dates(new["sale_records"], "sale_date")) if "sale_records" in new else set()
    if "return_events" in new:
        returned = new["return_events"].select("sale_id").distinct()
        dates |= {*_dates(silver["sale_records"].select("sale_id", "sale_date").join(returned, "sale_id", "left_semi"), "sale_date")}
    if dates:
        lines = silver["sale_records"].filter(date_part(F.col("sale_date")).isin([*dates]))
        fact = by_date("fact_sales", model.fact_sales(lines, model.returns_per_sale(silver["return_events"]), run_ts), "sale_date", [*dates])
        by_date("daily_sales", clean.stamp_layer(metrics.daily_sales(fact), "gold", run_ts), "sale_date", [*dates])
    if "stock_snapshots" in new:
        days = _dates(new["stock_snapshots"], "snapshot_date")
        counts = silver["stock_snapshots"].filter(date_part(F.col("snapshot_date")).isin(days))
        by_date("daily_inventory", clean.stamp_layer(metrics.daily_inventory(counts), "gold", run_ts), "snapshot_date", days)
    if dates or "members" in new:
        fact = tables.read("gold/fact_sales", changes=changes.get("gold/fact_sales"))
        whole("customer_rfm", clean.stamp_layer(metrics.customer_rfm(fact, silver["members"]), "gold", run_ts))


def update_layers(tables: TableSet, landing: str, run_ts: dt.datetime | None = None, as_of: dt.date | None = None) -> int:
    """Take in the files that landed since the last run; returns their number of rows.

    ``landing`` holds each source table as a file or a folder of files. The tables
    are named ``<layer>/<table>`` in the set. Every layer is gated before anything
    becomes visible: bronze and silver must have the files' rows, gold tables some.
    """
    spark = tables.spark
    enforce_landing(audit_landing(spark, landing))
    files = new_files(tables, landing)
    paths: dict[str, list[str]] = {}
    expected: dict[str, int] = {}
    for r in files.collect():
        paths.setdefault(r["table_name"], []).append(r["path"])
        expected[r["table_name"]] = expected.get(r["table_name"], 0) + r["row_count"]
    if not paths:
        return 0
    part = F.lit(f"run-{tables.commit_number + 1}")
    changes: dict[str, Changes] = {FILES: tables.write(FILES, files, part)}
    new: dict[str, DataFrame] = {}

    def add(layer: str, rows: dict[str, DataFrame]) -> dict[str, DataFrame]:
        for t, df in rows.items():
            changes[f"{layer}/{t}"] = tables.write(f"{layer}/{t}", df, part)
        added = {t: tables.read(f"{layer}/{t}", changes[f"{layer}/{t}"], changes[f"{layer}/{t}"]) for t in rows}
        quality.enforce(quality.check_known_counts(spark, {t: df.count() for t, df in added.items()}, expected))
        return added

    bronze = add("bronze", {t: clean.add_lineage(spark.read.parquet(*own), t, run_ts) for t, own in paths.items()})
    new = add("silver", {t: clean.CLEANERS[t](df, run_ts=run_ts) for t, df in bronze.items()})
    _gold(tables, changes, new, run_ts, as_of)
    counts = {t: tables.read(f"gold/{t}", changes=changes[f"gold/{t}"]).count() for t in GOLD_TABLES if f"gold/{t}" in changes}
    quality.enforce(quality.check_known_counts(spark, counts, {t: 1 for t in counts}, exact=False))
    tables.commit(changes)
    return sum(expected.values())


def layer_totals(tables: TableSet) -> dict[str, float | int | None]:
    """Sales, money, stock and customer totals over everything taken in so far."""
    sales = metrics.sales_summary(tables.read("gold/fact_sales")).first()
    stock = metrics.inventory_summary(tables.read("gold/daily_inventory")).first()
    return {**sales.asDict(), **stock.asDict(), "customers": tables.read("gold/customer_rfm").count()}
