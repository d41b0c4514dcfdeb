"""Physical plans: pruning and pushdown reach the scans, and no report runs
Python per row, builds a cartesian product or a nested-loop join."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tillroll.plans import reports

# Reports that only build a lazy plan (no writes, no model fitting).
LAZY = [
    "clean_sales", "clean_stock", "clean_returns", "clean_members", "returns_per_sale", "fact_sales",
    "dim_product", "dim_store", "dim_customer", "daily_sales", "daily_inventory", "customer_rfm",
    "sales_summary", "daily_sales_summary", "inventory_summary", "sales_by_attribute",
    "store_daily_performance", "payment_status_mix", "monthly_channel_mix", "category_margin",
    "supplier_scorecard", "return_reasons_by_category", "stock_alerts", "stock_cover_days",
    "cohort_retention", "top_movers", "table_census", "source_rule_counts", "orphan_counts",
    "relationship_audit", "duplicate_keys", "sales_quality", "stock_quality", "hash_coverage",
    "member_shared_emails", "returns_exceeding_sales", "unparseable_values", "audit_source",
    "approx_distinct_buyers", "approx_net_quantiles", "approx_top_products", "approx_products_tracked",
    "price_sale_lines", "classify_stock_status", "sample_sales_exact", "upsert_sale_deltas",
    "late_sales_report", "weekly_demand_forecast", "replenishment_orders", "channel_return_rates",
]


def plan_of(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


@pytest.mark.parametrize("name", LAZY)
def test_no_python_no_cartesian(spark, sf0001, name):
    plan = plan_of(getattr(reports, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_daily_sales_prunes_columns(spark, sf0001):
    plan = plan_of(reports.daily_sales(spark, sf0001))
    for schema in _read_schemas(plan):
        assert "payment_method" not in schema and "customer_id" not in schema


def test_filters_reach_the_scan(spark, sf0001):
    plan = plan_of(reports.returns_per_sale(spark, sf0001))
    assert "PushedFilters: [IsNotNull(returned_quantity)" in plan
    alerts = plan_of(reports.stock_alerts(spark, sf0001))
    for schema in _read_schemas(alerts):
        assert "safety_stock" not in schema and "stock_status" not in schema


def test_quality_profile_reads_only_flag_inputs(spark, sf0001):
    plan = plan_of(reports.stock_quality(spark, sf0001))
    (schema,) = _read_schemas(plan)
    assert set(re.findall(r"(\w+):", schema)) == {"stock_on_hand", "reorder_point"}


def test_unparseable_values_aggregate_rows_as_they_are(spark, sf0001):
    plan = plan_of(reports.unparseable_values(spark, sf0001), "simple")
    # Each table's only generated rows are those of its one aggregate.
    assert plan.count("Generate") == plan.count("FileScan") == 6 and "Generate explode" not in plan
