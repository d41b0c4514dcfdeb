"""Streaming jobs: restarts, replays and late or out-of-order files give the
same final tables as the batch reports."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tillroll.operators import clean, metrics, model
from tillroll.sources.landing import scan_landing
from tillroll.streaming import jobs, matching


def _split(spark, src_root, table, out, parts, order_by=None):
    """Write ``table`` as several numbered files, to arrive one by one."""
    df = scan_landing(spark, src_root, table)
    if order_by is not None:
        df = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_by)))
    else:
        df = df.withColumn("_part", (F.abs(F.xxhash64("*")) % parts).cast("int") + 1)
    staged = f"{out}/_staged"
    df.write.partitionBy("_part").parquet(staged)
    files = []
    for p in range(1, parts + 1):
        folder = f"{staged}/_part={p}"
        for name in sorted(os.listdir(folder)):
            if name.endswith(".parquet"):
                files.append(os.path.join(folder, name))
    return files


def _arrive(files, landing, table, upto):
    os.makedirs(landing, exist_ok=True)
    for i, path in enumerate(files[:upto]):
        target = os.path.join(landing, f"{table}-{i:04d}.parquet")
        if not os.path.exists(target):
            os.link(path, target)


def test_kpis_survive_restart_and_late_files(spark, sf0001, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 3)
    files = _split(spark, sf0001, "sale_records", scratch, 4)
    landing, state, ckpt = f"{scratch}/in", f"{scratch}/kpis", f"{scratch}/ckpt"
    _arrive(files, landing, "sale_records", 2)
    jobs.sales_kpis_stream(jobs.read_landing_stream(spark, landing, "sale_records", max_files_per_trigger=1),
                           state, ckpt)
    _arrive(files, landing, "sale_records", len(files))
    jobs.sales_kpis_stream(jobs.read_landing_stream(spark, landing, "sale_records", max_files_per_trigger=1),
                           state, ckpt)
    got = jobs.read_sales_kpis(spark, state)
    want = jobs.sales_kpis_equal_batch(scan_landing(spark, sf0001, "sale_records"))
    assert got.columns == want.columns
    assert_same_rows(got.collect(), want.collect())
    # Batches in the compacted table are read no more.
    for batch in range(3):
        shutil.rmtree(f"{state}/batches/batch_id={batch}")
    assert_same_rows(jobs.read_sales_kpis(spark, state).collect(), want.collect())


def test_landing_is_exactly_once(spark, sf0001, scratch):
    files = _split(spark, sf0001, "sale_records", scratch, 3)
    landing, table, ckpt = f"{scratch}/in", f"{scratch}/bronze", f"{scratch}/ckpt"
    _arrive(files, landing, "sale_records", 1)
    jobs.land_sales_stream(jobs.read_landing_stream(spark, landing, "sale_records"), table, ckpt)
    _arrive(files, landing, "sale_records", len(files))
    for _ in range(2):
        jobs.land_sales_stream(jobs.read_landing_stream(spark, landing, "sale_records"), table, ckpt)
    landed = spark.read.parquet(table)
    raw = scan_landing(spark, sf0001, "sale_records")
    assert landed.count() == raw.count()
    assert landed.select(*raw.columns).exceptAll(raw).count() == 0
    assert landed.select("source_file").distinct().count() == len(files)


def test_stock_alerts_out_of_order(spark, sf0001, scratch):
    # Newest snapshots first, so older ones arrive after newer ones.
    files = _split(spark, sf0001, "stock_snapshots", scratch, 4, order_by=F.col("snapshot_date").desc())
    landing, state, ckpt = f"{scratch}/in", f"{scratch}/latest", f"{scratch}/ckpt"
    _arrive(files, landing, "stock_snapshots", len(files))
    jobs.stock_alerts_stream(jobs.read_landing_stream(spark, landing, "stock_snapshots", max_files_per_trigger=1),
                             state, ckpt)
    got = jobs.read_stock_alerts(spark, state)
    want = metrics.stock_alerts(clean.clean_stock(scan_landing(spark, sf0001, "stock_snapshots")))
    assert_same_rows(got.collect(), want.collect())


def test_refund_totals_match_batch(spark, sf0001, scratch):
    files = _split(spark, sf0001, "return_events", scratch, 3)
    landing, state, ckpt = f"{scratch}/in", f"{scratch}/totals", f"{scratch}/ckpt"
    _arrive(files, landing, "return_events", len(files))
    jobs.refund_totals_stream(jobs.read_landing_stream(spark, landing, "return_events", max_files_per_trigger=1),
                              state, ckpt)
    got = jobs.read_refund_totals(spark, state)
    want = model.returns_per_sale(clean.clean_returns(scan_landing(spark, sf0001, "return_events")))
    assert_same_rows(got.collect(), want.collect())


def test_sales_and_returns_meet_in_any_order(spark, sf0001, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 2)
    files = {t: _split(spark, sf0001, t, f"{scratch}/{t}", 3) for t in ("sale_records", "return_events")}
    landing, table, ckpt = f"{scratch}/in", f"{scratch}/daily", f"{scratch}/ckpt"
    # Most returns arrive before their sales; the job stops and starts in between.
    for sales, returns in ((1, 2), (2, 2), (3, 3)):
        _arrive(files["sale_records"], landing, "sale_records", sales)
        _arrive(files["return_events"], landing, "return_events", returns)
        matching.daily_sales_stream(*(jobs.read_landing_stream(spark, landing, t, max_files_per_trigger=1)
                                      for t in ("sale_records", "return_events")), table, ckpt)
    want = metrics.daily_sales_from_silver(clean.clean_sales(scan_landing(spark, sf0001, "sale_records")),
                                           model.returns_per_sale(clean.clean_returns(scan_landing(spark, sf0001, "return_events"))))
    got = matching.read_daily_sales(spark, table)
    assert got.columns == want.columns
    assert_same_rows(got.collect(), want.collect())


def test_daily_sales_keep_their_state_without_python(spark, sf0001, scratch, capsys):
    streams = [jobs.read_landing_stream(spark, sf0001, t) for t in ("sale_records", "return_events")]
    matching.daily_sales_stream(*streams, f"{scratch}/daily", f"{scratch}/ckpt").explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan
