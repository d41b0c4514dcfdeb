"""Jobs without a plain-SQL statement of their result, checked by brute force,
round trips, invariants and held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math
import os
import shutil

import pandas as pd
import pytest

from tests.helpers import assert_same_rows, sorted_rows
from tillroll.contracts import SOURCE_TABLES
from tillroll.operators import clean, learning, model, planning, quality, sampling
from tillroll.operators.quality import GateError
from tillroll.plans import layers, reports
from tillroll.sources.landing import scan_landing


@pytest.fixture(scope="module")
def sales001(spark, sf001):
    return clean.clean_sales(scan_landing(spark, sf001, "sale_records"))


def test_layers_rerun_restart_and_gate(spark, sf0001, scratch):
    expected = layers.landed_counts(spark, sf0001)
    target = f"{scratch}/lake"
    first = layers.run_all_layers(spark, sf0001, target, expected).collect()
    assert len(first) == 21
    counts = {(r["layer"], r["table_name"]): r["row_count"] for r in first}
    for t in SOURCE_TABLES:
        assert counts[("bronze", t)] == counts[("silver", t)] == expected[t]
    fact_before = spark.read.parquet(f"{target}/gold/fact_sales").collect()
    # The stored KPI tables (built from the stored fact) equal the standalone
    # reports (built without materialising the fact).
    for name in ("daily_sales", "customer_rfm", "daily_inventory"):
        stored = spark.read.parquet(f"{target}/gold/{name}").drop("processed_at", "layer")
        assert_same_rows(stored.collect(), getattr(reports, name)(spark, sf0001).collect())
    # A restart finds every layer complete and changes nothing.
    again = layers.run_all_layers(spark, sf0001, target, expected).collect()
    assert sorted_rows(first) == sorted_rows(again)
    # A full rerun of the layers replaces tables rather than doubling them.
    layers.land_bronze(spark, sf0001, target, expected)
    layers.build_silver(spark, target)
    layers.build_gold(spark, target)
    assert_same_rows(spark.read.parquet(f"{target}/gold/fact_sales").drop("processed_at").collect(),
                     [r[:-2] + (r[-1],) for r in fact_before])
    # A wrong expectation fails the bronze gate and leaves silver and gold unwritten.
    other = f"{scratch}/lake2"
    wrong = dict(expected, suppliers=expected["suppliers"] + 1)
    with pytest.raises(quality.GateError, match="suppliers"):
        layers.run_all_layers(spark, sf0001, other, wrong)
    assert not os.path.exists(f"{other}/silver")
    # After fixing the expectation, the run resumes and completes.
    done = layers.run_all_layers(spark, sf0001, other, expected).collect()
    assert len(done) == 21


def test_exact_sample_is_partition_independent(spark, sales001):
    a = sampling.sample_sales_exact(sales001, n=500, seed=3).collect()
    b = sampling.sample_sales_exact(sales001.repartition(13), n=500, seed=3).collect()
    assert sorted_rows(a) == sorted_rows(b)
    assert sorted(r["sample_rank"] for r in a) == list(range(1, 501))
    ids = {r["sale_id"] for r in sales001.filter("quantity > 0").select("sale_id").distinct().collect()}
    big = sampling.sample_sales_exact(sales001, n=10 ** 9, seed=3)
    assert big.count() == len(ids)


def test_forecast_matches_least_squares_and_beats_zero(spark, sf001, sales001):
    products = clean.clean_products(scan_landing(spark, sf001, "products"))
    cutoff = dt.date(2026, 8, 30)
    fc = planning.weekly_demand_forecast(sales001, products, history_end=cutoff, window_weeks=12,
                                         damping=0.25).toPandas()
    weekly = planning.weekly_units(sales001, products).toPandas()
    # Brute force for one busy series: numpy least squares over the dense window.
    key = weekly.groupby(["store_id", "category"])["units"].sum().idxmax()
    first = cutoff + dt.timedelta(days=1)
    last_start = first - dt.timedelta(days=first.weekday()) - dt.timedelta(weeks=1)
    starts = [last_start - dt.timedelta(weeks=11 - i) for i in range(12)]
    series = weekly[(weekly.store_id == key[0]) & (weekly.category == key[1])].set_index("week_start")["units"]
    y = [float(series.get(s, 0.0)) for s in starts]
    t = list(range(1, 13))
    tm, ym = sum(t) / 12, sum(y) / 12
    slope = sum((a - tm) * (b - ym) for a, b in zip(t, y)) / sum((a - tm) ** 2 for a in t)
    row = fc[(fc.store_id == key[0]) & (fc.category == key[1]) & (fc.horizon == 1)].iloc[0]
    assert row["slope"] == pytest.approx(slope)
    assert row["forecast_units"] == pytest.approx(max(0.0, ym + 0.25 * slope * (13 - tm)))
    # Held-out: squared error over the next four weeks of actual units beats
    # forecasting nothing and stays close to the plain level.
    actual = weekly[weekly.week_start > last_start]
    merged = fc.merge(actual, on=["store_id", "category", "week_start"], how="left").fillna({"units": 0.0})
    err_model = ((merged.forecast_units - merged.units) ** 2).mean()
    err_zero = (merged.units ** 2).mean()
    err_level = ((merged.mean_units - merged.units) ** 2).mean()
    assert err_model < err_zero
    assert err_model < 1.2 * err_level


def test_planning_follows_the_dates_in_the_sales(spark):
    days = [dt.date(2027, 3, 1) + dt.timedelta(days=i) for i in range(30)]  # Four whole weeks and two days.
    sales = spark.createDataFrame([("s", "p", 2, d, True, False) for d in days],
                                  "store_id string, product_id string, quantity int, sale_date date, is_valid boolean, is_cancelled boolean")
    products = spark.createDataFrame([("p", "c", "u")], "product_id string, category string, supplier_id string")
    suppliers = spark.createDataFrame([("u", 3)], "supplier_id string, lead_time_days int")
    stock = spark.createDataFrame([("s", "p", days[-1], 1, 10, 20, 5)], "store_id string, product_id string, snapshot_date date, "
                                  "inventory_id int, stock_on_hand int, reorder_point int, safety_stock int")
    ahead = planning.weekly_demand_forecast(sales, products).orderBy("week_start").collect()
    assert [(r["week_start"], r["forecast_units"]) for r in ahead] == [
        (dt.date(2027, 3, 29) + dt.timedelta(weeks=i), 14.0) for i in range(4)]
    assert planning.weekly_demand_forecast(sales.filter("sale_date < '2027-03-08'"), products).first()["forecast_units"] == 14.0
    assert planning.weekly_demand_forecast(sales.limit(0), products).count() == 0
    assert planning.replenishment_orders(stock, products, suppliers, sales).first()["daily_demand"] == 2.0
    turnover = planning.store_stock_turnover(sales, stock, products).first()
    assert (turnover["units_sold"], turnover["snapshot_days"], turnover["turnover"]) == (60, 1, 6.0)
    assert planning.store_stock_turnover(sales.limit(0), stock, products).first()["snapshot_days"] == 1


def test_replenishment_brute_force(spark, sf0001):
    land = reports.Landing(spark, sf0001)
    out = reports.replenishment_orders(spark, sf0001).toPandas()
    stock = land.clean("stock_snapshots").toPandas()
    stock = stock[stock.snapshot_date.notna()].sort_values(["snapshot_date", "inventory_id"])
    latest = stock.groupby(["store_id", "product_id"], dropna=False).tail(1)
    need = latest[latest.stock_on_hand <= latest.reorder_point]
    assert len(out) == len(need)
    sales = land.sales().toPandas()
    eff = sales[sales.is_valid.eq(True) & sales.is_cancelled.eq(False)]
    window = eff[(eff.sale_date >= dt.date(2026, 9, 3)) & (eff.sale_date <= dt.date(2026, 9, 30))]
    demand = window.groupby(["store_id", "product_id"]).quantity.sum() / 28.0
    for _, r in out.head(200).iterrows():
        d = float(demand.get((r.store_id, r.product_id), 0.0))
        assert r.daily_demand == pytest.approx(d)
        up = math.ceil(d * (r.lead_time_days + 7)) + r.safety_stock
        assert r.reorder_quantity == max(0, up - r.stock_on_hand)


def test_clusters_assign_nearest_centre(spark, sf0001):
    rfm = reports.Landing(spark, sf0001).customer_rfm()
    out = learning.customer_clusters(rfm, k=3).toPandas()
    assert len(out) == rfm.count()
    assert set(out.cluster) <= {0, 1, 2}
    means = out.groupby("cluster").monetary.mean()
    assert list(means.index[means.argsort()]) == sorted(means.index)


def test_customers_without_recency_form_their_own_cluster(spark):
    rfm = spark.createDataFrame([(f"c{i}", i if i % 5 else None, i, 10.0 * i) for i in range(1, 21)],
                                "customer_id string, recency_days int, frequency long, monetary double")
    found = {r["customer_id"]: r["cluster"] for r in learning.customer_clusters(rfm, k=3).collect()}
    assert len(found) == 20 and {c for c, group in found.items() if group == 3} == {"c5", "c10", "c15", "c20"}
    assert learning.customer_clusters(rfm.filter("recency_days is null"), k=3).count() == 4


def test_return_propensity_calibrated_on_holdout(spark, sf001):
    land = reports.Landing(spark, sf001)
    everything = learning.return_propensity(land.fact(), land.clean("products"), land.clean("members")).toPandas()
    effective = land.fact().filter(model.is_effective()).count()
    assert len(everything) == effective
    scored = everything[everything.split == "holdout"]
    assert 0.15 < len(scored) / len(everything) < 0.25
    assert scored.return_probability.between(0, 1).all()
    rate = scored.has_return.mean()
    assert abs(scored.return_probability.mean() - rate) < 0.03


def test_unparseable_and_schema(spark, sf001):
    land = reports.Landing(spark, sf001)
    bad = {(r["table_name"], r["column_name"]): r for r in reports.unparseable_values(spark, sf001).collect()}
    raw = land.raw("sale_records").toPandas()
    parsed = pd.to_datetime(raw.sale_date, format="%Y-%m-%d", errors="coerce")
    shape_ok = raw.sale_date.str.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}").fillna(False)
    expected_bad = int((raw.sale_date.notna() & ~(shape_ok & parsed.notna())).sum())
    assert bad[("sale_records", "sale_date")]["bad_values"] == expected_bad
    assert bad[("sale_records", "net_amount")]["example"] == "NaN"
    statuses = {r["status"] for r in reports.schema_conformance(spark, sf001).collect()}
    assert statuses == {"ok"}


def test_quality_reconciliation_passes(spark, sf0001):
    rows = reports.layer_reconciliation(spark, sf0001).collect()
    assert len(rows) == 7 and all(r["passed"] for r in rows)


def _land(spark, source, landing, as_folders, share=1.0):
    """Copy the source tables, each as a folder of files or as one file named like the table."""
    os.makedirs(landing, exist_ok=True)
    for t in SOURCE_TABLES:
        df = spark.read.parquet(f"{source}/{t}.parquet")
        if as_folders:
            df = df.limit(int(df.count() * share)) if share < 1 else df
            df.repartition(2).write.mode("overwrite").parquet(f"{landing}/{t}.parquet")
        else:
            shutil.copyfile(f"{source}/{t}.parquet", f"{landing}/{t}.parquet")


def test_new_landing_rebuilds_every_layer(spark, sf0001, scratch):
    landing, target = f"{scratch}/landing", f"{scratch}/target"
    _land(spark, sf0001, landing, as_folders=True, share=0.5)
    counts = lambda rows: {(r["layer"], r["table_name"]): r["row_count"] for r in rows}
    half = layers.landed_counts(spark, landing)
    first = counts(layers.run_all_layers(spark, landing, target, half).collect())
    _land(spark, sf0001, landing, as_folders=True)
    whole = layers.landed_counts(spark, landing)
    with pytest.raises(GateError):
        layers.run_all_layers(spark, landing, target, half)
    second = counts(layers.run_all_layers(spark, landing, target, whole).collect())
    assert first["bronze", "sale_records"] == half["sale_records"] < whole["sale_records"]
    assert second["bronze", "sale_records"] == second["gold", "fact_sales"] == whole["sale_records"]


def test_strict_load_leaves_malformed_tables_as_they_were(spark, sf0001, scratch):
    target = f"{scratch}/strict"
    spark.range(3).write.parquet(f"{target}/silver/products")
    found = {r["table_name"]: r for r in layers.load_silver_strict(spark, sf0001, target).collect()}
    raw = spark.read.parquet(f"{sf0001}/products.parquet")
    bad = sum(1 for r in raw.select("launch_date").collect() if r[0] is not None and not _is_date(r[0]))
    assert found["products"]["malformed_rows"] == bad > 0 and spark.read.parquet(f"{target}/silver/products").count() == 3
    assert found["suppliers"]["is_loaded"] and found["suppliers"]["rows_loaded"] == 802
    with pytest.raises(GateError, match="products"):
        layers.build_gold_strict(spark, sf0001, target)
    assert not os.path.exists(f"{target}/gold")


def _is_date(text):
    try:
        return dt.date.fromisoformat(text).isoformat() == text
    except ValueError:
        return False


def test_named_tables_are_replaced(spark, sf0001):
    spark.sql("DROP TABLE IF EXISTS gold_fact_sales")
    spark.range(2).createOrReplaceTempView("untouched")
    for _ in range(2):
        found = {r["table_name"]: r for r in reports.publish_named_tables(spark, sf0001).collect()}
    assert len(found) == 21 and spark.table("untouched").count() == 2
    assert spark.sql("SELECT count(*) FROM gold_fact_sales").first()[0] == found["gold_fact_sales"]["row_count"]
    assert found["gold_fact_sales"]["row_count"] == found["silver_sale_records"]["row_count"]
    assert found["gold_fact_sales"]["column_count"] == len(reports.fact_sales(spark, sf0001).columns)


def test_repeated_sales_merge_and_conflicts_are_set_aside(spark, sf001, scratch):
    kept = reports.deduplicate_sales(spark, sf001, scratch)
    aside = spark.read.parquet(f"{scratch}/quarantine")
    distinct = reports.clean_sales(spark, sf001).select(*kept.columns).distinct()
    assert_same_rows(kept.union(aside).collect(), distinct.collect())
    assert kept.join(aside, "sale_id").count() == 0 < aside.count()
    report = spark.read.parquet(f"{scratch}/report").first()
    assert report["rows_read"] == kept.count() + report["rows_merged"] + report["rows_quarantined"]


def test_differing_sales_without_an_id_are_set_aside(spark):
    from tillroll.operators import duplicates

    columns = duplicates.SALE_COLUMNS
    row = lambda sale, store: tuple({"sale_id": sale, "store_id": store}.get(c) for c in columns)
    sales = spark.createDataFrame([row(None, "a"), row(None, "b"), row("x", "a"), row("x", "a")], ", ".join(f"{c} string" for c in columns))
    merged = duplicates.merge_repeated_sales(sales)
    aside = duplicates.conflicting_sales(sales, merged)
    assert sorted(r["store_id"] for r in aside.collect()) == ["a", "b"]
    assert [r["sale_id"] for r in merged.filter("not in_conflict").select("sale.*").collect()] == ["x"]
