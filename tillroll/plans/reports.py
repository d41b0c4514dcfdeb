"""Ready-made jobs: each takes a session and a landing folder and returns the
report as a DataFrame.

The landing folder holds the source tables as ``<table>.parquet``. Every job
reads the whole tables it needs, cleans them with the silver rules and
computes its report lazily, so Spark plans the scan, the cleaning and the
aggregation as one query. Rows are stamped with ``tillroll.config.RUN_TS``
and ages use ``tillroll.config.AS_OF`` so that reruns are identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import AS_OF, OUTLOOK_CUTOFF, RUN_TS, run_dir
from tillroll.contracts import ALL_TABLES, SOURCE_TABLES
from tillroll.operators import (approx, baskets, clean, deltas, duplicates, learning, metrics, model, planning, pricing,
                                outlook, persons, quality, restatements, sampling, segments, stock_history, transfers)
from tillroll.plans import incremental, layers
from tillroll.sources import files
from tillroll.sources.catalog import publish_table, read_table
from tillroll.sources.parts import TableSet
from tillroll.sources.staging import stored
from tillroll.streaming import jobs as streaming
from tillroll.streaming import matching
from tillroll.sources.landing import scan_landing


class Landing:
    """Lazy access to the raw and cleaned tables of one landing folder."""

    def __init__(self, spark: SparkSession, root: str, run_ts=RUN_TS):
        self.spark = spark
        self.root = root
        self.run_ts = run_ts

    def raw(self, table: str) -> DataFrame:
        return scan_landing(self.spark, self.root, table)

    def clean(self, table: str) -> DataFrame:
        return clean.CLEANERS[table](self.raw(table), run_ts=self.run_ts)

    def sales(self) -> DataFrame:
        return self.clean("sale_records")

    def returns_totals(self) -> DataFrame:
        return model.returns_per_sale(self.clean("return_events"))

    def fact(self) -> DataFrame:
        return model.fact_sales(self.sales(), self.returns_totals(), run_ts=self.run_ts)

    def daily_sales(self) -> DataFrame:
        return metrics.daily_sales_from_silver(self.sales(), self.returns_totals())

    def daily_inventory(self) -> DataFrame:
        return metrics.daily_inventory(self.clean("stock_snapshots"))

    def customer_rfm(self, as_of=None) -> DataFrame:
        return metrics.customer_rfm_from_silver(self.sales(), self.returns_totals(),
                                                self.clean("members"), as_of=as_of)


# Cleaning.

def clean_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Suppliers trimmed and typed; repeated suppliers kept."""
    return Landing(spark, root).clean("suppliers")


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    """Products trimmed and typed, launch dates parsed strictly."""
    return Landing(spark, root).clean("products")


def clean_stores(spark: SparkSession, root: str) -> DataFrame:
    """Stores trimmed and typed, opening dates parsed strictly."""
    return Landing(spark, root).clean("stores")


def clean_members(spark: SparkSession, root: str) -> DataFrame:
    """Members trimmed, dates parsed, email replaced by its SHA-256 hash."""
    return Landing(spark, root).clean("members")


def clean_sales(spark: SparkSession, root: str) -> DataFrame:
    """Every sale line typed, trimmed and flagged: guest, quantity, discount, cancelled, valid."""
    return Landing(spark, root).clean("sale_records")


def clean_stock(spark: SparkSession, root: str) -> DataFrame:
    """Every stock snapshot typed and flagged (negative, out of stock, at risk)."""
    return Landing(spark, root).clean("stock_snapshots")


def clean_returns(spark: SparkSession, root: str) -> DataFrame:
    """Every return event typed and flagged as valid or not."""
    return Landing(spark, root).clean("return_events")


# Star schema.

def returns_per_sale(spark: SparkSession, root: str) -> DataFrame:
    """Units, refund and event count of the valid returns of each sale id."""
    return Landing(spark, root).returns_totals()


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact: every cleaned line with its refunds and recognised revenue."""
    return Landing(spark, root).fact()


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension with the supplier's name and country."""
    land = Landing(spark, root)
    return model.dim_product(land.clean("products"), land.clean("suppliers"), run_ts=RUN_TS)


def dim_store(spark: SparkSession, root: str) -> DataFrame:
    """Store dimension, active or not."""
    return model.dim_store(Landing(spark, root).clean("stores"), run_ts=RUN_TS)


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension with age in whole years as of the period close."""
    return model.dim_customer(Landing(spark, root).clean("members"), as_of=AS_OF, run_ts=RUN_TS)


# KPIs.

def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales KPIs by sale date and channel."""
    return Landing(spark, root).daily_sales()


def daily_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Daily inventory KPIs by snapshot date and store."""
    return Landing(spark, root).daily_inventory()


def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary value of members with an effective sale."""
    return Landing(spark, root).customer_rfm()


def sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of the sales fact."""
    return metrics.sales_summary(Landing(spark, root).fact())


def daily_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of the daily sales KPIs."""
    return metrics.daily_sales_summary(Landing(spark, root).daily_sales())


def inventory_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of the daily inventory KPIs."""
    return metrics.inventory_summary(Landing(spark, root).daily_inventory())


def sales_by_attribute(spark: SparkSession, root: str) -> DataFrame:
    """Daily-sales measures by product category and store region."""
    land = Landing(spark, root)
    return metrics.sales_by_attribute(land.sales(), land.returns_totals(),
                                      land.clean("products"), land.clean("stores"))


def store_daily_performance(spark: SparkSession, root: str) -> DataFrame:
    """Orders, units, net and refunds per store and sale date, with city and format."""
    land = Landing(spark, root)
    return metrics.store_daily_performance(land.sales(), land.returns_totals(), land.clean("stores"))


def payment_status_mix(spark: SparkSession, root: str) -> DataFrame:
    """Rows and money by payment method and order status."""
    land = Landing(spark, root)
    return metrics.payment_status_mix(land.sales(), land.returns_totals())


def channel_return_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of each channel's effective sales that come back, and refunds over net."""
    land = Landing(spark, root)
    return metrics.channel_return_rates(land.sales(), land.returns_totals())


def monthly_channel_mix(spark: SparkSession, root: str) -> DataFrame:
    """Monthly recognised net by channel and each channel's share of the month."""
    return metrics.monthly_channel_mix(Landing(spark, root).sales())


def category_margin(spark: SparkSession, root: str) -> DataFrame:
    """Gross margin by category and subcategory."""
    land = Landing(spark, root)
    return metrics.category_margin(land.sales(), land.clean("products"))


def supplier_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Products, effective units, net, refunds and refund rate per supplier."""
    land = Landing(spark, root)
    return metrics.supplier_scorecard(land.clean("suppliers"), land.clean("products"),
                                      land.sales(), land.returns_totals())


def return_reasons_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Valid returns by product category and return reason."""
    land = Landing(spark, root)
    return metrics.return_reasons_by_category(land.clean("return_events"), land.clean("products"))


def stock_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Store-product pairs whose latest snapshot is at or below the reorder point."""
    return metrics.stock_alerts(Landing(spark, root).clean("stock_snapshots"))


def stock_cover_days(spark: SparkSession, root: str) -> DataFrame:
    """Days of stock cover per store and product."""
    land = Landing(spark, root)
    return metrics.stock_cover_days(land.clean("stock_snapshots"), land.sales())


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Members of each registration-month cohort buying in each later month."""
    land = Landing(spark, root)
    return metrics.cohort_retention(land.clean("members"), land.sales())


def top_movers(spark: SparkSession, root: str) -> DataFrame:
    """Top ten products and top ten stores by effective units."""
    return metrics.top_movers(Landing(spark, root).sales(), k=10)


def daily_stock_position(spark: SparkSession, root: str) -> DataFrame:
    """Stock each store holds on every calendar day, counts carried forward."""
    return stock_history.daily_stock_position(Landing(spark, root).clean("stock_snapshots"))


def sales_by_stock_status(spark: SparkSession, root: str) -> DataFrame:
    """Effective sales by category and what the store's last count of the product said."""
    land = Landing(spark, root)
    return stock_history.sales_by_stock_status(land.sales(), land.clean("stock_snapshots"), land.clean("products"))


def supplier_lead_time_audit(spark: SparkSession, root: str) -> DataFrame:
    """Declared lead time of each supplier against observed days from stock-out to restock."""
    land = Landing(spark, root)
    return stock_history.supplier_lead_time_audit(land.clean("suppliers"), land.clean("products"), land.clean("stock_snapshots"))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that members buy on the same day, with their lift over chance."""
    return baskets.products_bought_together(Landing(spark, root).sales())


def stock_transfer_plan(spark: SparkSession, root: str) -> DataFrame:
    """Units that stores with a surplus send to stores at risk of running out."""
    land = Landing(spark, root)
    return transfers.stock_transfer_plan(land.clean("stock_snapshots"), land.clean("stores"))


def sales_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Monthly net sales before and after each later extract."""
    land = Landing(spark, root)
    return restatements.sales_restatements(land.raw("sale_records"), land.raw("sale_deltas"))


# Quality.

def deduplicate_sales(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge repeated deliveries of a sale; set aside ids that stand for different sales.

    Stores ``sales``, ``quarantine`` and a one-row ``report`` of the rows merged
    and quarantined below ``target`` (by default a new folder); returns the sales.
    """
    out = target or run_dir(spark, "deduplicate_sales")
    sales = Landing(spark, root).sales()
    publish_table(duplicates.merge_repeated_sales(sales), f"{out}/merged")
    merged = read_table(spark, f"{out}/merged")
    publish_table(merged.filter("not in_conflict").select("sale.*"), f"{out}/sales")
    publish_table(duplicates.conflicting_sales(sales, merged), f"{out}/quarantine")
    quarantined = read_table(spark, f"{out}/quarantine").count()
    publish_table(merged.agg(F.sum("deliveries").alias("rows_read"), F.count_if(~F.col("in_conflict")).alias("rows_kept")).select(
        "rows_read", (F.col("rows_read") - F.col("rows_kept") - quarantined).alias("rows_merged"),
        F.lit(quarantined).alias("rows_quarantined")), f"{out}/report")
    return read_table(spark, f"{out}/sales")


def table_census(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every landed table."""
    land = Landing(spark, root)
    return quality.table_census({t: land.raw(t) for t in ALL_TABLES})


def source_rule_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw rule breaches: non-positive quantities, extreme discounts, negative stock."""
    land = Landing(spark, root)
    return quality.source_rule_counts(land.raw("sale_records"), land.raw("stock_snapshots"))


def orphan_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sale rows without a known product or store, return rows without a sale."""
    land = Landing(spark, root)
    return quality.orphan_counts(land.raw("sale_records"), land.raw("products"),
                                 land.raw("stores"), land.raw("return_events"))


def relationship_audit(spark: SparkSession, root: str) -> DataFrame:
    """Orphan rows and keys for every documented foreign key, on cleaned data."""
    land = Landing(spark, root)
    return quality.relationship_audit({t: land.clean(t) for t in SOURCE_TABLES})


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values occurring more than once per landed table."""
    land = Landing(spark, root)
    return quality.duplicate_keys({t: land.raw(t) for t in SOURCE_TABLES})


def sales_quality(spark: SparkSession, root: str) -> DataFrame:
    """Silver sales profile: bad-quantity, extreme-discount, guest and cancelled rows."""
    return quality.sales_quality(Landing(spark, root).sales())


def stock_quality(spark: SparkSession, root: str) -> DataFrame:
    """Silver stock profile: negative, out-of-stock and at-risk rows."""
    return quality.stock_quality(Landing(spark, root).clean("stock_snapshots"))


def hash_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Members, and members carrying an email hash."""
    return quality.hash_coverage(Landing(spark, root).clean("members"))


def member_shared_emails(spark: SparkSession, root: str) -> DataFrame:
    """Email hashes shared by two or more members."""
    return quality.member_shared_emails(Landing(spark, root).clean("members"))


def returns_exceeding_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales whose valid returns exceed the units sold or the net amount."""
    land = Landing(spark, root)
    return quality.returns_exceeding_sales(land.sales(), land.returns_totals())


def schema_conformance(spark: SparkSession, root: str) -> DataFrame:
    """Landed columns and types against the declared landing schemas."""
    land = Landing(spark, root)
    return quality.schema_conformance(spark, {t: land.raw(t) for t in ALL_TABLES})


def unparseable_values(spark: SparkSession, root: str) -> DataFrame:
    """Raw dates and amounts that cleaning turns into NULL, with an example."""
    land = Landing(spark, root)
    tables = [t for t in SOURCE_TABLES if t != "suppliers"]
    return quality.unparseable_values({t: land.raw(t) for t in tables},
                                      {t: land.clean(t) for t in tables})


def audit_source(spark: SparkSession, root: str) -> DataFrame:
    """Source audit: census, orphan counts and rule counts with expectations."""
    land = Landing(spark, root)
    return quality.audit_source({t: land.raw(t) for t in SOURCE_TABLES})


def check_exact_counts(spark: SparkSession, root: str) -> DataFrame:
    """Gate: every cleaned table keeps exactly the rows that landed.

    The expected counts are the landed tables' counts; the gate raises after
    reporting if any cleaned table lost or gained a row.
    """
    land = Landing(spark, root)
    expected = {r["table_name"]: r["row_count"]
                for r in quality.table_census({t: land.raw(t) for t in SOURCE_TABLES}).collect()}
    report = quality.check_exact_counts(spark, {t: land.clean(t) for t in SOURCE_TABLES}, expected)
    rows = quality.enforce(report)
    return spark.createDataFrame(rows, report.schema)


def check_min_counts(spark: SparkSession, root: str) -> DataFrame:
    """Gate: each KPI table built from the landing has at least one row."""
    land = Landing(spark, root)
    kpis = {"daily_sales": land.daily_sales(), "daily_inventory": land.daily_inventory(),
            "customer_rfm": land.customer_rfm()}
    report = quality.check_min_counts(spark, kpis)
    rows = quality.enforce(report)
    return spark.createDataFrame(rows, report.schema)


def layer_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Invariants between the layers built from the landing; raises on failure.

    The fact is stored once, since every check on sales reads it.
    """
    land = Landing(spark, root)
    fact = stored(land.fact(), "layer_reconciliation")
    daily = metrics.daily_sales(fact)
    stock = land.clean("stock_snapshots")
    inv = metrics.daily_inventory(stock)
    report = quality.layer_reconciliation(
        land.raw("sale_records"), fact, land.raw("stock_snapshots"), stock,
        metrics.sales_summary(fact), metrics.daily_sales_summary(daily),
        metrics.inventory_summary(inv), quality.stock_quality(stock))
    rows = quality.enforce(report, what="check_name")
    return spark.createDataFrame(rows, quality.RECONCILIATION_SCHEMA)


# Segments, approximations, pricing checks, sampling and extracts.

def rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    """RFM quintile scores; the RFM table is checkpointed once, then scored."""
    rfm = Landing(spark, root).customer_rfm().checkpoint()
    return segments.rfm_segments(rfm)


def approx_distinct_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buying members per sale date and channel."""
    return approx.approx_distinct_buyers(Landing(spark, root).sales())


def approx_net_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of net per channel."""
    return approx.approx_net_quantiles(Landing(spark, root).sales())


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """The top twenty products by effective units."""
    return approx.approx_top_products(Landing(spark, root).sales())


def approx_products_tracked(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct products per snapshot date and store."""
    return approx.approx_products_tracked(Landing(spark, root).clean("stock_snapshots"))


def price_sale_lines(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed line amounts and whether the stored ones agree."""
    return pricing.price_sale_lines(Landing(spark, root).sales())


def classify_stock_status(spark: SparkSession, root: str) -> DataFrame:
    """Derived stock status and whether the landed one agrees."""
    return pricing.classify_stock_status(Landing(spark, root).clean("stock_snapshots"))


def sample_sales_exact(spark: SparkSession, root: str) -> DataFrame:
    """Seeded sample of 1,000 distinct sales with a positive quantity."""
    return sampling.sample_sales_exact(Landing(spark, root).sales(), n=1000, seed=0)


def upsert_sale_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Store the landed sales, merge the extract into them in place, read back."""
    land = Landing(spark, root)
    tables = TableSet(spark, run_dir(spark, "upsert_sale_deltas"))
    incremental.store_sales(tables, land.raw("sale_records"))
    return incremental.merge_extract(tables, land.raw("sale_deltas"))


def late_sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Per extract day: new sales, corrections and how late the new ones were."""
    land = Landing(spark, root)
    return deltas.late_sales_report(land.raw("sale_records"), land.raw("sale_deltas"))


# Layered pipeline and file exports. These write below the cluster's shared
# folder (``spark.checkpoint.dir``), in a fresh folder per run.

def audit_landing(spark: SparkSession, root: str) -> DataFrame:
    """Which expected source files have landed; raises if any is missing."""
    report = files.audit_landing(spark, root)
    rows = files.enforce_landing(report)
    return spark.createDataFrame(rows, report.schema)


def land_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Land the source tables as bronze with lineage, gated on exact counts."""
    target = run_dir(spark, "land_bronze")
    expected = layers.landed_counts(spark, root)
    return layers.land_bronze(spark, root, target, expected, RUN_TS).to_frame(spark)


def build_silver(spark: SparkSession, root: str) -> DataFrame:
    """Land bronze, then clean into silver, gated on unchanged counts."""
    target = run_dir(spark, "build_silver")
    layers.land_bronze(spark, root, target, layers.landed_counts(spark, root), RUN_TS)
    return layers.build_silver(spark, target, RUN_TS).to_frame(spark)


def build_gold(spark: SparkSession, root: str) -> DataFrame:
    """Land bronze, build silver, then the gold star schema and KPI tables."""
    target = run_dir(spark, "build_gold")
    layers.land_bronze(spark, root, target, layers.landed_counts(spark, root), RUN_TS)
    layers.build_silver(spark, target, RUN_TS)
    return layers.build_gold(spark, target, RUN_TS, AS_OF).to_frame(spark)


def compare_gold_builds(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """What merging the sale extract would change in each published gold table.

    The landed tables are published below ``target`` (by default a new folder). A
    candidate build with the extract's sales goes beside them, and so do the rows
    by which the two differ.
    """
    target = target or run_dir(spark, "compare_gold_builds")
    run_all_layers(spark, root, target)
    land = Landing(spark, root)
    merged = deltas.upsert_sale_deltas(land.raw("sale_records"), land.raw("sale_deltas"))
    layers.build_gold(spark, target, RUN_TS, AS_OF, gold=f"{target}/candidate",
                      replaced={"sale_records": clean.clean_sales(merged, RUN_TS)})
    return layers.compare_gold(spark, f"{target}/gold", f"{target}/candidate", f"{target}/differences")


def run_all_layers(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Landing audit, bronze, silver and gold in order, each gated.

    Writes to ``target``, where a stopped run resumes; by default to a new folder.
    """
    target = target or run_dir(spark, "run_all_layers")
    return layers.run_all_layers(spark, root, target, layers.landed_counts(spark, root), RUN_TS, AS_OF)


def strict_silver_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load silver, leaving out every table with a malformed date or number."""
    return layers.load_silver_strict(spark, root, target or run_dir(spark, "strict_silver_load"), RUN_TS)


def publish_named_tables(spark: SparkSession, root: str) -> DataFrame:
    """Build all layers in a new folder, then point the tables' SQL names at it."""
    target = run_dir(spark, "publish_named_tables")
    return layers.name_layer_tables(spark, target, run_all_layers(spark, root, target))


def export_portable_files(spark: SparkSession, root: str) -> DataFrame:
    """Write each cleaned table as CSV and as portable Parquet."""
    land = Landing(spark, root)
    out = run_dir(spark, "export_portable_files")
    return files.export_portable_files(spark, {t: land.clean(t) for t in SOURCE_TABLES}, out)


# Streaming jobs: the landing folder is read as a stream of files and drained.

def stream_land_sales(spark: SparkSession, root: str) -> DataFrame:
    """Land sale files as a stream into the bronze sales table."""
    out = run_dir(spark, "stream_land_sales")
    stream = streaming.read_landing_stream(spark, root, "sale_records")
    streaming.land_sales_stream(stream, f"{out}/bronze_sales", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/bronze_sales")


def stream_sales_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales KPIs kept up to date as sale lines stream in."""
    out = run_dir(spark, "stream_sales_kpis")
    stream = streaming.read_landing_stream(spark, root, "sale_records")
    streaming.sales_kpis_stream(stream, f"{out}/kpis", f"{out}/checkpoint")
    return streaming.read_sales_kpis(spark, f"{out}/kpis")


def stream_refund_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per-sale valid return totals kept up to date as returns stream in."""
    out = run_dir(spark, "stream_refund_totals")
    stream = streaming.read_landing_stream(spark, root, "return_events")
    streaming.refund_totals_stream(stream, f"{out}/totals", f"{out}/checkpoint")
    return streaming.read_refund_totals(spark, f"{out}/totals")


def stream_stock_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Current at-risk store-product pairs as snapshots stream in."""
    out = run_dir(spark, "stream_stock_alerts")
    stream = streaming.read_landing_stream(spark, root, "stock_snapshots")
    streaming.stock_alerts_stream(stream, f"{out}/latest", f"{out}/checkpoint")
    return streaming.read_stock_alerts(spark, f"{out}/latest")


def stream_apply_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Apply streamed extract batches to the stored sales table."""
    out = run_dir(spark, "stream_apply_deltas")
    incremental.store_sales(TableSet(spark, f"{out}/tables"), scan_landing(spark, root, "sale_records"))
    stream = streaming.read_landing_stream(spark, root, "sale_deltas")
    streaming.apply_deltas_stream(stream, f"{out}/tables", f"{out}/checkpoint")
    return TableSet(spark, f"{out}/tables").read("sales")


def stream_daily_sales_with_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales KPIs with refunds kept up to date as sales and returns stream in."""
    out = run_dir(spark, "stream_daily_sales_with_refunds")
    sales, returns = (streaming.read_landing_stream(spark, root, t) for t in ("sale_records", "return_events"))
    matching.daily_sales_stream(sales, returns, f"{out}/daily", f"{out}/checkpoint")
    return matching.read_daily_sales(spark, f"{out}/daily")


def refresh_sales_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Build the stored sales tables, merge the sale extract and refresh the dates that it touches."""
    land = Landing(spark, root)
    tables = TableSet(spark, run_dir(spark, "refresh_sales_incremental"))
    returns, members = land.raw("return_events"), land.raw("members")
    incremental.build_sales_tables(tables, land.raw("sale_records"), returns, members, RUN_TS)
    incremental.refresh_sales_tables(tables, land.raw("sale_deltas"), returns, members, RUN_TS)
    return tables.read("daily_sales")


def process_extract_runs(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Totals of the sales tables after each extract, kept below ``target`` (by default a new folder)."""
    land = Landing(spark, root)
    return incremental.process_extract_runs(
        spark, land.raw("sale_records"), land.raw("sale_deltas"), land.raw("return_events"), land.raw("members"),
        target or run_dir(spark, "process_extract_runs"), RUN_TS)


# Modelling and planning.

def customer_clusters(spark: SparkSession, root: str) -> DataFrame:
    """K-means clusters of the RFM customers (the RFM table is checkpointed first)."""
    rfm = Landing(spark, root).customer_rfm().checkpoint()
    return learning.customer_clusters(rfm)


def unify_members(spark: SparkSession, root: str) -> DataFrame:
    """Member records that belong to one person, with the purchases of all of them."""
    land = Landing(spark, root)
    return persons.unify_members(land.clean("members"), land.fact())


def member_purchase_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Chance that a member buys within 30 days, as of a month before the period's end, and whether they did."""
    land = Landing(spark, root)
    return outlook.member_purchase_outlook(land.sales(), land.clean("members"), OUTLOOK_CUTOFF)


def return_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Probability of a valid return for every effective sale."""
    land = Landing(spark, root)
    return learning.return_propensity(land.fact(), land.clean("products"), land.clean("members"))


def weekly_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Four-week forecast of effective units per store and category."""
    land = Landing(spark, root)
    return planning.weekly_demand_forecast(land.sales(), land.clean("products"))


def store_stock_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Units sold over average units on hand per store and category."""
    land = Landing(spark, root)
    return planning.store_stock_turnover(land.sales(), land.clean("stock_snapshots"), land.clean("products"))


def replenishment_orders(spark: SparkSession, root: str) -> DataFrame:
    """Suggested reorder quantities for pairs at or below the reorder point."""
    land = Landing(spark, root)
    return planning.replenishment_orders(land.clean("stock_snapshots"), land.clean("products"),
                                         land.clean("suppliers"), land.sales())
