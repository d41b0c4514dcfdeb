"""Hand-built rows that pin the business rules, run through the operators.

All rows below are made up for the tests.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from tillroll.contracts import landing_schema
from tillroll.operators import clean, learning, metrics, model, quality, segments

D = "2026-01-01"


def sale(sid, date, customer, qty, rate, gross, disc, net, status, store="S1", product="P1"):
    return (sid, date, store, customer, product, "web", qty, 100.0, rate, gross, disc, net,
            "tarjeta", status)


SALES = [
    sale("s1", D, "c1", 2, 0.10, 200.0, 20.0, 180.0, "completada"),
    sale("s2", D, "c1", 1, 0.0, 100.0, 0.0, 100.0, "cancelada"),
    sale("s3", D, "  ", 1, 0.80, 100.0, 80.0, 20.0, "completada"),
    sale("s4", D, "c2", 1, 0.95, 100.0, 95.0, 5.0, "completada"),
    sale("s5", D, "c2", None, 0.0, 100.0, 0.0, 100.0, "completada"),
    sale("s6", D, "c2", 1, 0.0, 100.0, 0.0, 100.0, None),
    sale("s7", D, "c9", 1, 0.0, 100.0, 0.0, 100.0, "completada", store=""),
    sale("s8", D, "c2", 1, -0.10, 100.0, -10.0, 110.0, "completada"),
    sale("s9", "2026-01-11", None, 0, 0.0, 0.0, 0.0, 0.0, "completada"),
]

RETURNS = [
    ("r1", "s1", 1, 30.0), ("r2", "s1", 1, 20.0), ("r3", "s1", 0, 99.0), ("r4", "s2", 1, 100.0),
    ("r5", "s3", 1, 0.0), ("r6", "s7", 1, 150.0), ("r7", "unknown", 1, 10.0),
]


@pytest.fixture(scope="module")
def frames(spark):
    sales = spark.createDataFrame(SALES, landing_schema("sale_records"))
    returns = spark.createDataFrame(
        [(rid, sid, "2026-01-20", "S1", None, "P1", q, "otro", amt, "web") for rid, sid, q, amt in RETURNS],
        landing_schema("return_events"))
    members = spark.createDataFrame(
        [("c1", "M1", "Ana", "Ruiz", "a@b.test", "F", "1990-01-01", "Lima", "premium", "2024-01-01"),
         ("c2", "M2", "Luis", "Paz", None, "M", "1985-05-05", "Quito", "nuevo", "2024-02-01")],
        landing_schema("members"))
    s = clean.clean_sales(sales)
    r = clean.clean_returns(returns)
    totals = model.returns_per_sale(r)
    fact = model.fact_sales(s, totals)
    return {"sales": s, "returns": r, "totals": totals, "fact": fact,
            "members": clean.clean_members(members)}


def test_flags_are_three_valued(frames):
    rows = {r["sale_id"]: r for r in frames["sales"].collect()}
    assert rows["s3"]["is_guest"] and rows["s3"]["customer_id"] is None
    assert rows["s3"]["is_valid"] is True and rows["s3"]["is_extreme_discount"] is False
    assert rows["s4"]["is_valid"] is False and rows["s4"]["is_extreme_discount"] is True
    assert rows["s5"]["is_valid"] is None and rows["s5"]["is_bad_quantity"] is None
    assert rows["s6"]["is_cancelled"] is None and rows["s6"]["is_valid"] is True
    assert rows["s7"]["is_valid"] is True
    assert rows["s8"]["is_valid"] is False and rows["s8"]["is_extreme_discount"] is False
    assert rows["s2"]["is_valid"] is True and rows["s2"]["is_cancelled"] is True


def test_daily_sales_both_plans(frames):
    for daily in (metrics.daily_sales(frames["fact"]),
                  metrics.daily_sales_from_silver(frames["sales"], frames["totals"])):
        rows = {str(r["sale_date"]): r for r in daily.collect()}
        d = rows["2026-01-01"]
        assert (d["total_orders"], d["effective_orders"], d["units_sold"]) == (8, 3, 4)
        assert (d["gross_sales"], d["discounts"], d["net_sales"]) == (900.0, 185.0, 300.0)
        assert (d["refunds"], d["net_after_returns"]) == (300.0, 100.0)
        late = rows["2026-01-11"]
        assert late["total_orders"] == 1
        assert (late["effective_orders"], late["units_sold"], late["net_sales"], late["refunds"],
                late["net_after_returns"]) == (0, 0, 0.0, 0.0, 0.0)


def test_summary_and_has_return(frames):
    s = metrics.sales_summary(frames["fact"]).collect()[0]
    assert (s["total_sales"], s["valid_sales"], s["net_recognized"], s["refunds"],
            s["net_after_returns"]) == (9, 5, 300.0, 300.0, 100.0)
    has = {r["sale_id"] for r in frames["fact"].filter("has_return").collect()}
    assert has == {"s1", "s2", "s3", "s7"}


def test_customer_rfm(frames):
    rfm = {r["customer_id"]: r for r in metrics.customer_rfm(frames["fact"], frames["members"]).collect()}
    assert set(rfm) == {"c1", "c9"}
    assert (rfm["c1"]["recency_days"], rfm["c1"]["frequency"], rfm["c1"]["monetary"]) == (10, 1, 130.0)
    assert (rfm["c9"]["recency_days"], rfm["c9"]["frequency"], rfm["c9"]["monetary"]) == (10, 1, -50.0)
    assert rfm["c9"]["city"] is None and rfm["c1"]["city"] == "Lima"


def test_repeated_sale_takes_refund_each_time(spark, frames):
    sales = spark.createDataFrame([SALES[0], SALES[0]], landing_schema("sale_records"))
    fact = model.fact_sales(clean.clean_sales(sales), frames["totals"])
    assert [r["refund_amount_total"] for r in fact.collect()] == [50.0, 50.0]
    rfm = metrics.customer_rfm(fact, frames["members"]).collect()[0]
    assert (rfm["frequency"], rfm["monetary"]) == (1, 260.0)


def test_daily_inventory_counts_rows(spark):
    rows = [("i1", "p1", -1), ("i2", "p2", 0), ("i3", "p2", 0), ("i4", "p3", 10), ("i5", "p4", 11)]
    stock = spark.createDataFrame([(i, D, "S1", p, s, 10, 5, "x") for i, p, s in rows],
                                  landing_schema("stock_snapshots"))
    out = metrics.daily_inventory(clean.clean_stock(stock)).collect()[0]
    assert (out["products_tracked"], out["units_on_hand"], out["out_of_stock"], out["at_risk"]) == (4, 20, 2, 4)
    only_null = spark.createDataFrame([("i9", D, "S2", "p1", None, 10, 5, None)], landing_schema("stock_snapshots"))
    out = metrics.daily_inventory(clean.clean_stock(only_null)).collect()[0]
    assert out["products_tracked"] == 1
    assert out["units_on_hand"] is None and out["out_of_stock"] is None and out["at_risk"] is None


def test_email_hash_and_coverage(spark):
    # Made-up addresses.
    emails = [" A@B.test ", "a@b.test", "", None]
    members = spark.createDataFrame(
        [(f"c{i}", "m", "n", "l", e, "F", "1990-01-01", "x", "nuevo", "2024-01-01") for i, e in enumerate(emails)],
        landing_schema("members"))
    cleaned = clean.clean_members(members)
    hashes = [r["email_hash"] for r in cleaned.orderBy("customer_id").collect()]
    assert hashes[0] == hashes[1] and hashes[2] is not None and hashes[3] is None
    cov = quality.hash_coverage(cleaned).collect()[0]
    assert (cov["members"], cov["with_email_hash"]) == (4, 3)
    shared = quality.member_shared_emails(cleaned).collect()
    assert len(shared) == 1 and shared[0]["customer_ids"] == ["c0", "c1"]


def test_strict_dates_and_leap_day_age(spark):
    texts = ["2025-02-30", "2025-7-1", " 2025-07-01", "2025-07-01", "", None]
    stores = spark.createDataFrame([(f"S{i}", "n", "c", "r", "f", t, True) for i, t in enumerate(texts)],
                                   landing_schema("stores"))
    parsed = [r["opening_date"] for r in clean.clean_stores(stores).orderBy("store_id").collect()]
    assert parsed == [None, None, None, dt.date(2025, 7, 1), None, None]
    members = spark.createDataFrame(
        [("c1", "m", "n", "l", None, "F", "2000-02-29", "x", "nuevo", "2024-01-01")], landing_schema("members"))
    cm = clean.clean_members(members)
    ages = [model.dim_customer(cm, as_of=d).collect()[0]["age"] for d in (dt.date(2024, 2, 28), dt.date(2025, 2, 28))]
    assert ages == [23, 25]


def test_gates_fail_and_pass(spark):
    one = spark.range(3)
    with pytest.raises(quality.GateError):
        quality.enforce(quality.check_exact_counts(spark, {"t": one}, {"t": 2}))
    quality.enforce(quality.check_min_counts(spark, {"t": one}, {"t": 2}))
    with pytest.raises(quality.GateError):
        quality.enforce(quality.check_exact_counts(spark, {}, {"missing": 0}))


def test_orphans_count_nulls(spark):
    products = spark.createDataFrame([("P1",)], "product_id string")
    sales = spark.createDataFrame([("P1",), ("PX",), (None,)], "product_id string")
    assert quality._orphans(sales, "product_id", products, "product_id").count() == 2


def test_exact_cut_points_match_definition(spark):
    values = [1, 1, 2, 3, 3, 3, 7, 8, 9, 10, 10, 10, 10]
    df = spark.createDataFrame([(v, float(v) / 3) for v in values], "a int, b double")
    cuts = segments.exact_cut_points(df, ["a", "b"])
    n = len(values)
    srt = sorted(values)
    want = [srt[-(-k * n // 5) - 1] for k in range(1, 5)]
    assert cuts["a"] == want
    assert cuts["b"] == pytest.approx([w / 3 for w in want])
    scored = segments.rfm_segments(spark.createDataFrame(
        [(f"c{i}", v, v, float(v)) for i, v in enumerate(values)],
        "customer_id string, recency_days int, frequency bigint, monetary double"))
    by_value = {}
    for r in scored.collect():
        by_value.setdefault(r["frequency"], set()).add(r["rfm_code"])
    assert all(len(codes) == 1 for codes in by_value.values())


@pytest.mark.parametrize("accuracy", [segments.ACCURACY, 2])  # with 2, the first ranges miss most cut points
def test_exact_cut_points_of_uneven_values(spark, monkeypatch, accuracy):
    monkeypatch.setattr(segments, "ACCURACY", accuracy)
    monkeypatch.setattr(segments, "MARGIN", 0)
    uneven = F.pow(F.lit(10.0), (F.xxhash64("id") % 1000) / 50.0)
    df = spark.range(5000).select(F.when(F.col("id") % 3 == 0, F.lit(7.5)).when(F.col("id") % 7 != 0, uneven).alias("v"),
                                  F.lit(None).cast("double").alias("none"), F.lit(4).alias("same"), F.lit(float("nan")).alias("nan"))
    values = sorted(r["v"] for r in df.filter("v IS NOT NULL").collect())
    assert segments.exact_cut_points(df, ["v", "none", "same", "nan"]) == {
        "v": [values[-(-k * len(values) // 5) - 1] for k in range(1, 5)], "none": [None] * 4, "same": [4.0] * 4, "nan": [None] * 4}
    assert segments.exact_cut_points(df.limit(0), ["v"]) == {"v": [None] * 4}


def test_propensity_features_tell_guests_from_members(spark):
    fact = spark.createDataFrame(
        [("s1", "m1"), ("s2", None), ("s3", None), ("s4", "unlisted")], "sale_id string, customer_id string").selectExpr(
        "*", "'p' AS product_id", "true AS is_valid", "false AS is_cancelled", "false AS has_return", "'web' AS channel",
        "'card' AS payment_method", "0.0 AS discount_rate", "1.0 AS unit_price", "1 AS quantity", "customer_id IS NULL AS is_guest")
    products = spark.createDataFrame([("p", "toys")], "product_id string, category string")
    members = spark.createDataFrame([("m1", "gold"), ("m2", "basic"), (None, "none")], "customer_id string, loyalty_segment string")
    found = learning.propensity_features(fact, products, members)
    assert {r["sale_id"]: r["loyalty_segment"] for r in found.collect()} == {"s1": "gold", "s2": "guest", "s3": "guest", "s4": "unknown"}


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_no_cartesian_or_python_in_core_plans(frames):
    for df in (frames["fact"], metrics.daily_sales_from_silver(frames["sales"], frames["totals"]),
               metrics.customer_rfm(frames["fact"], frames["members"])):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan
        assert "ArrowEvalPython" not in plan


def test_cleaning_does_not_shuffle(frames):
    assert "Exchange" not in _plan(frames["sales"])
    assert "Exchange" not in _plan(frames["returns"])


def test_reconciliation_passes_then_fails_on_a_lost_row(spark, frames):
    raw = spark.createDataFrame(SALES, landing_schema("sale_records"))
    stock_rows = [("i1", D, "S1", "p1", 0, 10, 5, "agotado"), ("i2", D, "S1", "p2", 20, 10, 5, "disponible")]
    stock_raw = spark.createDataFrame(stock_rows, landing_schema("stock_snapshots"))
    stock = clean.clean_stock(stock_raw)

    def reconcile(fact):
        daily = metrics.daily_sales(fact)
        inv = metrics.daily_inventory(stock)
        return quality.layer_reconciliation(
            raw, fact, stock_raw, stock, metrics.sales_summary(fact), metrics.daily_sales_summary(daily),
            metrics.inventory_summary(inv), quality.stock_quality(stock))

    rows = quality.enforce(reconcile(frames["fact"]), what="check_name")
    assert len(rows) == 7
    with pytest.raises(quality.GateError, match="sales_rows"):
        quality.enforce(reconcile(frames["fact"].filter("sale_id <> 's9'")), what="check_name")


def test_source_audit_flags_orphans_and_negative_stock(spark):
    products = spark.createDataFrame([("P1",)], "product_id string")
    stores = spark.createDataFrame([("S1",)], "store_id string")
    sales = spark.createDataFrame(SALES, landing_schema("sale_records"))
    returns = spark.createDataFrame(
        [(rid, sid, "2026-01-20", "S1", None, "P1", q, "otro", amt, "web") for rid, sid, q, amt in RETURNS],
        landing_schema("return_events"))
    out = {r["check_name"]: r["orphans"] for r in quality.orphan_counts(sales, products, stores, returns).collect()}
    # s7 has store '' (unknown); 'unknown' names no sale.
    assert out == {"ventas_sin_producto": 0, "ventas_sin_tienda": 1, "devoluciones_sin_venta": 1}
    stock = spark.createDataFrame([("i1", D, "S1", "P1", -3, 10, 5, None)], landing_schema("stock_snapshots"))
    rules = {r["check_name"]: r["result"] for r in quality.source_rule_counts(sales, stock).collect()}
    assert rules == {"ventas_cantidad_invalida": 1, "ventas_descuento_extremo": 1, "stock_negativo": 1}


def test_command_line_runs_a_job(spark, sf0001, scratch, capsys):
    from tillroll import cli

    assert "daily_sales" in cli.jobs() and "run_all_layers" in cli.jobs()
    cli.main(["sales_summary", sf0001, "--output", f"{scratch}/summary"])
    assert spark.read.parquet(f"{scratch}/summary").count() == 1
