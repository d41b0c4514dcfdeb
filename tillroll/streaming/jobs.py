"""The streaming jobs.

Two sink patterns are used:

* Landing appends through Spark's file sink, whose commit log makes each
  micro-batch's files visible exactly once, even when a batch is retried.
* Stateful aggregates keep their state in the checkpoint and emit, per
  micro-batch, the groups that changed. ``foreachBatch`` writes those rows to
  a folder named after the batch id, replacing it if the batch is replayed,
  so the table is idempotent; readers take each key's row from its latest
  batch. Every ``COMPACT_EVERY`` batches the stream merges all rows so far into
  one table, so readers open that table and the batches since, however long the
  stream has run.

Sale extracts are merged into the stored sales tables instead, batch by batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.contracts import landing_schema
from tillroll.functions import round2
from tillroll.operators import clean, metrics, model
from tillroll.plans import incremental
from tillroll.sources.parts import TableSet


def read_landing_stream(spark: SparkSession, folder: str, table: str,
                        file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed files of ``table`` in ``folder`` as a stream, with the declared schema.

    ``file_glob`` names the table's files, or folders of files, when a folder
    holds several tables (by default ``<table>*.parquet``).
    """
    reader = spark.readStream.schema(landing_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{file_glob or f'{table}*.parquet'}")


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


# Landing.

def land_sales_stream(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True,
                      interval: str | None = None, wait: bool = True) -> StreamingQuery:
    """Append landed sale files to the bronze sales table, with lineage.

    ``ingested_at`` is the time the row's micro-batch ran; files already
    processed are remembered in the checkpoint and never landed twice.
    """
    landed = stream.withColumns({
        "ingested_at": F.current_timestamp(),
        "source_table": F.lit("sale_records"),
        "layer": F.lit("bronze"),
        "source_file": F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1),
        "load_mode": F.lit("append_stream"),
    })
    writer = (landed.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table_path))
    return _run(_trigger(writer, available_now, interval).start(), wait)


# Keyed state tables written per micro-batch.

COMPACT_EVERY = 20

Combine = Callable[[DataFrame], DataFrame]


def latest_rows(keys: Sequence[str], columns: Sequence[str]) -> Combine:
    """Keeps each key's row from its latest batch."""
    def combine(rows: DataFrame) -> DataFrame:
        latest = F.max(F.struct("batch_id", *columns)).alias("_v")
        return rows.groupBy(*keys).agg(latest).select(*keys, "_v.*")
    return combine


def summed_rows(keys: Sequence[str], columns: Sequence[str]) -> Combine:
    """Adds up the rows of each key."""
    return lambda rows: rows.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"), *[F.sum(c).alias(c) for c in columns])


def read_batches(spark: SparkSession, path: str, combine: Combine) -> DataFrame:
    """A table written batch by batch: the last compacted table combined with the batches since."""
    compacted = spark.read.schema("batch_id long").parquet(f"{path}/compactions").agg(F.max("batch_id")).first()[0]
    rows = spark.read.parquet(f"{path}/batches")
    if compacted is not None:
        rows = rows.filter(F.col("batch_id") > compacted).unionByName(spark.read.parquet(f"{path}/compacted/{compacted}"))
    return combine(rows)


def start_batches(changes: DataFrame, path: str, checkpoint: str, combine: Combine, available_now: bool = True,
                  interval: str | None = None, wait: bool = True) -> StreamingQuery:
    """Write what each micro-batch changes below ``path``, for ``read_batches``, and compact it now and then.

    A batch that runs again after a stop replaces its own rows. A compacted table
    counts only once it is recorded, after it is complete.
    """
    record = lambda spark, ids: spark.createDataFrame([(i,) for i in ids], "batch_id long").coalesce(1).write

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{path}/batches/batch_id={batch_id}")
        if (batch_id + 1) % COMPACT_EVERY == 0:
            read_batches(spark, path, combine).write.mode("overwrite").parquet(f"{path}/compacted/{batch_id}")
            record(spark, [batch_id]).mode("append").parquet(f"{path}/compactions")

    record(changes.sparkSession, []).mode("ignore").parquet(f"{path}/compactions")
    writer = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _run(_trigger(writer, available_now, interval).start(), wait)


KPI_MEASURES = ("total_orders", "effective_orders", "units_sold", "gross_sales", "discounts", "net_sales")
_KPIS = latest_rows(["sale_date", "channel"], KPI_MEASURES)


def sales_kpis_stream(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                      interval: str | None = None, wait: bool = True) -> StreamingQuery:
    """Daily sales KPIs by date and channel, updated as sale lines arrive.

    There is no watermark on purpose: a line dated long ago still updates its
    day. The state holds one row per (date, channel), a bounded key space.
    """
    lines = clean.clean_sales(stream, run_ts=F.current_timestamp())
    eff = model.is_effective()
    agg = lines.groupBy("sale_date", "channel").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(eff).alias("effective_orders"),
        F.sum(F.when(eff, F.col("quantity")).otherwise(F.lit(0))).cast("bigint").alias("units_sold"),
        F.sum("gross_amount").alias("gross_sales"),
        F.sum("discount_amount").alias("discounts"),
        F.sum(F.when(eff, F.col("net_amount")).otherwise(F.lit(0.0))).alias("net_sales"))
    return start_batches(agg, path, checkpoint, _KPIS, available_now, interval, wait)


def read_sales_kpis(spark: SparkSession, path: str) -> DataFrame:
    cur = read_batches(spark, path, _KPIS)
    return cur.select("sale_date", "channel", "total_orders", "effective_orders", "units_sold",
                      *[round2(F.col(c)).alias(c) for c in ("gross_sales", "discounts", "net_sales")])


REFUND_TOTALS = ("returned_units", "refund_total", "return_events")
_REFUNDS = latest_rows(["sale_id"], REFUND_TOTALS)


def refund_totals_stream(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                         interval: str | None = None, wait: bool = True) -> StreamingQuery:
    """Per-sale totals of valid returns, updated as return events arrive."""
    totals = model.returns_per_sale(clean.clean_returns(stream, run_ts=F.current_timestamp()))
    return start_batches(totals, path, checkpoint, _REFUNDS, available_now, interval, wait)


def read_refund_totals(spark: SparkSession, path: str) -> DataFrame:
    return read_batches(spark, path, _REFUNDS).select("sale_id", *REFUND_TOTALS)


SNAPSHOT_FIELDS = ("snapshot_date", "inventory_id", "stock_on_hand", "reorder_point", "is_at_risk")
_SNAPSHOTS = latest_rows(["store_id", "product_id"], SNAPSHOT_FIELDS)


def stock_alerts_stream(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                        interval: str | None = None, wait: bool = True) -> StreamingQuery:
    """Latest snapshot per store and product, kept as snapshots arrive in any order.

    The state keeps the greatest (date, inventory id) per pair, so an older
    snapshot arriving late never replaces a newer one.
    """
    stock = clean.clean_stock(stream, run_ts=F.current_timestamp())
    latest = (stock.filter(F.col("snapshot_date").isNotNull())
              .groupBy("store_id", "product_id")
              .agg(F.max(F.struct(*SNAPSHOT_FIELDS)).alias("_l"))
              .select("store_id", "product_id", "_l.*"))
    return start_batches(latest, path, checkpoint, _SNAPSHOTS, available_now, interval, wait)


def read_stock_alerts(spark: SparkSession, path: str) -> DataFrame:
    cur = read_batches(spark, path, _SNAPSHOTS)
    return (cur.filter(F.col("is_at_risk"))
            .select("store_id", "product_id", "snapshot_date", "inventory_id", "stock_on_hand",
                    "reorder_point", (F.col("reorder_point") - F.col("stock_on_hand")).alias("shortfall")))


def apply_deltas_stream(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                        interval: str | None = None, wait: bool = True) -> StreamingQuery:
    """Merge extract batches into the stored ``sales`` below ``path`` as they arrive.

    Versions may arrive out of order or twice: a stored version gives way only to
    a later one, so a batch that runs again after a stop changes nothing.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        incremental.merge_extract(TableSet(batch.sparkSession, path), batch.checkpoint())

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _run(_trigger(writer, available_now, interval).start(), wait)


def sales_kpis_equal_batch(sales: DataFrame) -> DataFrame:
    """The batch form of the streamed KPIs, for checking the stream against."""
    return metrics.sales_rollup(clean.clean_sales(sales), None, ["sale_date", "channel"], KPI_MEASURES)
