"""The layered pipeline: landing audit, bronze, silver and gold, each gated.

Every layer writes whole tables (replacing data and schema) below a target
folder, counts the rows it wrote (from the Parquet footers, without a scan)
and then runs its gate. A layer that passed its gate leaves a completion
record; a restarted run skips completed layers and resumes at the first
unfinished one, so a crash never doubles rows and a rerun gives equal tables.
Later layers read the stored tables of the earlier ones, which also cuts the
lineage between layers.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.contracts import SOURCE_TABLES
from tillroll.operators import clean, comparison, metrics, model, quality
from tillroll.sources.catalog import name_table, publish_table, read_table
from tillroll.sources.files import audit_landing, default_manifest, enforce_landing, landed_files
from tillroll.sources.landing import scan_landing

log = logging.getLogger(__name__)

GOLD_TABLES = ("dim_product", "dim_store", "dim_customer", "fact_sales", "daily_sales",
               "daily_inventory", "customer_rfm")


@dataclass
class LayerResult:
    """Row counts of the tables a layer wrote, plus its reported profiles."""

    layer: str
    counts: dict[str, int]
    profiles: dict[str, list] = field(default_factory=dict)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(t, int(n)) for t, n in self.counts.items()],
                                     "table_name string, row_count bigint")


def _write_counted(df: DataFrame, path: str, fmt: str) -> int:
    """Write a table and return its row count, read from the written files.

    For Parquet the count comes from the file footers, so it costs no scan.
    """
    publish_table(df, path, fmt)
    return read_table(df.sparkSession, path, fmt).count()


def landed_counts(spark: SparkSession, landing: str, tables: Sequence[str] = SOURCE_TABLES) -> dict[str, int]:
    """Row counts of the landed files, as their Parquet footers state them."""
    census = quality.table_census({t: scan_landing(spark, landing, t) for t in tables}).collect()
    return {r["table_name"]: r["row_count"] for r in census}


def land_bronze(spark: SparkSession, landing: str, target: str, expected: Mapping[str, int],
                run_ts: dt.datetime | None = None, tables: Sequence[str] = SOURCE_TABLES,
                fmt: str = "parquet") -> LayerResult:
    """Land each source table unchanged plus five lineage columns, then gate.

    The gate compares each bronze count with the expected count and raises
    after writing if any differs.
    """
    counts = {}
    for t in tables:
        df = clean.add_lineage(scan_landing(spark, landing, t), t, run_ts)
        counts[t] = _write_counted(df, f"{target}/bronze/{t}", fmt)
    quality.enforce(quality.check_known_counts(spark, counts, expected))
    return LayerResult("bronze", counts)


def build_silver(spark: SparkSession, target: str, run_ts: dt.datetime | None = None,
                 tables: Sequence[str] = SOURCE_TABLES, fmt: str = "parquet",
                 bronze_counts: Mapping[str, int] | None = None) -> LayerResult:
    """Clean every bronze table into silver, gate on equal counts, report quality.

    ``bronze_counts`` are the counts the bronze layer recorded; without them
    the bronze tables are counted here.
    """
    counts, bronze = {}, {}
    for t in tables:
        b = read_table(spark, f"{target}/bronze/{t}", fmt)
        bronze[t] = b
        counts[t] = _write_counted(clean.CLEANERS[t](b, run_ts=run_ts), f"{target}/silver/{t}", fmt)
    expected = bronze_counts or {r["table_name"]: r["row_count"]
                                 for r in quality.table_census(bronze).collect()}
    quality.enforce(quality.check_known_counts(spark, counts, {t: expected[t] for t in tables}))
    silver = {t: read_table(spark, f"{target}/silver/{t}", fmt) for t in tables}
    profiles = {}
    if "sale_records" in silver:
        profiles["sales_quality"] = quality.sales_quality(silver["sale_records"]).collect()
    if "stock_snapshots" in silver:
        profiles["stock_quality"] = quality.stock_quality(silver["stock_snapshots"]).collect()
    if "members" in silver:
        profiles["hash_coverage"] = quality.hash_coverage(silver["members"]).collect()
    for name, rows in profiles.items():
        log.info("%s: %s", name, [r.asDict() for r in rows])
    return LayerResult("silver", counts, profiles)


STRICT_SCHEMA = "table_name string, malformed_rows bigint, is_loaded boolean, rows_loaded bigint"


def load_silver_strict(spark: SparkSession, landing: str, target: str, run_ts: dt.datetime | None = None,
                       tables: Sequence[str] = SOURCE_TABLES, fmt: str = "parquet") -> DataFrame:
    """Clean landed tables into silver, but only those without malformed dates or numbers.

    What is stored of a table that fails stays as it was. Returns one row per
    table; ``require_loaded`` stops a run on it before gold.
    """
    rows = []
    for t in tables:
        df = scan_landing(spark, landing, t)
        malformed = df.agg(F.count_if(clean.is_malformed(df, t))).first()[0]
        loaded = 0 if malformed else _write_counted(clean.CLEANERS[t](df, run_ts=run_ts), f"{target}/silver/{t}", fmt)
        rows.append((t, malformed, not malformed, loaded))
    return spark.createDataFrame(rows, STRICT_SCHEMA)


def require_loaded(report: DataFrame) -> None:
    """Raise if a strict load left any table out."""
    failed = [r["table_name"] for r in report.filter("not is_loaded").collect()]
    if failed:
        raise quality.GateError(f"malformed values in {', '.join(failed)}")


def build_gold_strict(spark: SparkSession, landing: str, target: str, run_ts: dt.datetime | None = None,
                      as_of: dt.date | None = None, fmt: str = "parquet") -> LayerResult:
    """Load silver strictly, then build gold from it unless a table failed."""
    require_loaded(load_silver_strict(spark, landing, target, run_ts, fmt=fmt))
    return build_gold(spark, target, run_ts, as_of, fmt)


def name_layer_tables(spark: SparkSession, target: str, built: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Name each table that ``run_all_layers`` built ``<layer>_<table>`` and report what its name reads."""
    rows = []
    for r in built.collect():
        name = f"{r['layer']}_{r['table_name']}"
        table = name_table(spark, name, f"{target}/{r['layer']}/{r['table_name']}", fmt)
        rows.append((name, r["layer"], table.count(), len(table.columns)))
    return spark.createDataFrame(rows, "table_name string, layer string, row_count bigint, column_count int")


def build_gold(spark: SparkSession, target: str, run_ts: dt.datetime | None = None,
               as_of: dt.date | None = None, fmt: str = "parquet", gold: str | None = None,
               replaced: Mapping[str, DataFrame] | None = None) -> LayerResult:
    """Build the star schema and KPI tables from silver; gate on non-empty tables.

    The fact is stored first and read back, so the three KPI tables reuse it
    instead of re-running the sale-to-return join. To try a build out beside the
    published one, pass another folder as ``gold`` and the cleaned tables that
    differ from the stored ones as ``replaced``.
    """
    silver = {t: read_table(spark, f"{target}/silver/{t}", fmt) for t in SOURCE_TABLES} | dict(replaced or {})
    gold = gold or f"{target}/gold"
    counts = {}
    counts["dim_product"] = _write_counted(
        model.dim_product(silver["products"], silver["suppliers"], run_ts), f"{gold}/dim_product", fmt)
    counts["dim_store"] = _write_counted(model.dim_store(silver["stores"], run_ts), f"{gold}/dim_store", fmt)
    counts["dim_customer"] = _write_counted(
        model.dim_customer(silver["members"], as_of, run_ts), f"{gold}/dim_customer", fmt)
    fact = model.fact_sales(silver["sale_records"], model.returns_per_sale(silver["return_events"]), run_ts)
    counts["fact_sales"] = _write_counted(fact, f"{gold}/fact_sales", fmt)
    stored_fact = read_table(spark, f"{gold}/fact_sales", fmt)
    kpis = {
        "daily_sales": metrics.daily_sales(stored_fact),
        "daily_inventory": metrics.daily_inventory(silver["stock_snapshots"]),
        "customer_rfm": metrics.customer_rfm(stored_fact, silver["members"]),
    }
    for name, df in kpis.items():
        counts[name] = _write_counted(clean.stamp_layer(df, "gold", run_ts), f"{gold}/{name}", fmt)
    quality.enforce(quality.check_known_counts(spark, counts, {t: 1 for t in GOLD_TABLES}, exact=False))
    profiles = {
        "sales_summary": metrics.sales_summary(stored_fact).collect(),
        "inventory_summary": metrics.inventory_summary(read_table(spark, f"{gold}/daily_inventory", fmt)).collect(),
    }
    for name, rows in profiles.items():
        log.info("%s: %s", name, [r.asDict() for r in rows])
    return LayerResult("gold", counts, profiles)


COMPARISON_SCHEMA = "table_name string, rows_old bigint, rows_new bigint, only_old bigint, only_new bigint"


def compare_gold(spark: SparkSession, old: str, new: str, differences: str, fmt: str = "parquet") -> DataFrame:
    """Per gold table, the rows of the builds in folders ``old`` and ``new`` and those that only one has.

    The rows left over are stored below ``differences``, one table for each gold
    table, marked with their build. Neither build is changed.
    """
    rows = []
    for t in GOLD_TABLES:
        builds = [read_table(spark, f"{folder}/{t}", fmt) for folder in (old, new)]
        publish_table(comparison.leftover_rows(*builds), f"{differences}/{t}", fmt)
        left = read_table(spark, f"{differences}/{t}", fmt).groupBy("build").agg(F.sum("copies")).collect()
        only = {r[0]: r[1] for r in left}
        rows.append((t, *[b.count() for b in builds], only.get("old", 0), only.get("new", 0)))
    return spark.createDataFrame(rows, COMPARISON_SCHEMA)


RECORD_SCHEMA = "run_id string, at timestamp, layer string, table_name string, row_count bigint"


def _records_path(target: str) -> str:
    return f"{target}/_completed"


def run_identity(spark: SparkSession, landing: str, *settings: object) -> str:
    """A run's id: the same for the same landed files (name, size, time) and settings."""
    files = landed_files(spark, landing, default_manifest())
    seen = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return hashlib.sha256(repr([*seen, *settings]).encode()).hexdigest()[:16]


def _record(spark: SparkSession, target: str, run_id: str, rows: list[tuple[str, str | None, int | None]]) -> None:
    now = dt.datetime.now()
    (spark.createDataFrame([(run_id, now, *r) for r in rows], RECORD_SCHEMA)
     .coalesce(1).write.mode("append").parquet(_records_path(target)))


def _completed(spark: SparkSession, target: str, run_id: str) -> dict[str, LayerResult]:
    """Layers that this run completed and no other run has begun to replace since."""
    _record(spark, target, run_id, [])  # creates the record table on a first run
    records = spark.read.parquet(_records_path(target))
    others = records.filter(F.col("run_id") != run_id).agg(F.max("at")).first()[0]
    own = records.filter(F.col("run_id") == run_id)
    own = own.filter(F.col("at") > F.lit(others)) if others else own
    done: dict[str, LayerResult] = {}
    rows = own.collect()
    for r in rows:
        if r["layer"] != "started":
            done.setdefault(r["layer"], LayerResult(r["layer"], {})).counts[r["table_name"]] = r["row_count"]
    if not rows:
        _record(spark, target, run_id, [("started", None, None)])
    return done


def _mark_done(spark: SparkSession, target: str, run_id: str, result: LayerResult) -> None:
    _record(spark, target, run_id, [(result.layer, t, int(n)) for t, n in result.counts.items()])


def run_all_layers(spark: SparkSession, landing: str, target: str, expected: Mapping[str, int],
                   run_ts: dt.datetime | None = None, as_of: dt.date | None = None,
                   fmt: str = "parquet", run_id: str | None = None) -> DataFrame:
    """Landing audit, bronze, silver and gold in order, each gated.

    Stops at the first failed gate, leaving later layers unwritten. Completed
    layers are recorded under the run's id; running the same again after a
    stop or crash resumes at the first unfinished layer. By default the id
    follows from the landed files, expected counts and dates, so new data,
    or other expectations, rebuild and gate every layer. Returns (layer, table_name, row_count) for all layers.
    """
    enforce_landing(audit_landing(spark, landing))
    stages = [
        ("bronze", lambda: land_bronze(spark, landing, target, expected, run_ts, fmt=fmt)),
        ("silver", lambda: build_silver(spark, target, run_ts, fmt=fmt,
                                        bronze_counts=completed_counts("bronze"))),
        ("gold", lambda: build_gold(spark, target, run_ts, as_of, fmt=fmt)),
    ]
    run_id = run_id or run_identity(spark, landing, sorted(expected.items()), run_ts, as_of, fmt)
    completed = _completed(spark, target, run_id)

    def completed_counts(layer: str) -> dict[str, int] | None:
        done = completed.get(layer)
        return dict(done.counts) if done else None

    results = []
    for layer, run in stages:
        done = completed.get(layer)
        if done is None:
            done = run()
            _mark_done(spark, target, run_id, done)
            completed[layer] = done
        results.append(done)
    rows = [(r.layer, t, int(n)) for r in results for t, n in r.counts.items()]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")
