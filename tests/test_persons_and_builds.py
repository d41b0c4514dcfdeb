"""Members joined into persons, purchase outlooks, and the comparison of two builds, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tillroll.config import OUTLOOK_CUTOFF
from tillroll.operators import clean, comparison, outlook, persons
from tillroll.plans import layers
from tillroll.plans.reports import Landing

BIRTH = dt.date(1990, 1, 2)


def _members(spark, rows):
    df = spark.createDataFrame(rows, "customer_id string, first_name string, last_name string, birth_date date, email string")
    return df.withColumn("email_hash", F.sha2("email", 256))


def _persons(spark, rows):
    return {r["customer_id"]: r["person_id"] for r in persons.member_persons(_members(spark, rows)).collect()}


def test_links_join_members_through_a_chain(spark):
    # m9 - m5 by email, m5 - m7 by name, m7 - m2 by email.
    found = _persons(spark, [("m9", "Ana", "Ruiz", None, "a@x"), ("m5", "Eva", "Paz", BIRTH, "a@x"),
                             ("m7", "EVA", "paz", BIRTH, "b@x"), ("m2", None, None, None, "b@x"),
                             ("m1", "Ana", "Ruiz", None, None), (None, "Eva", "Paz", BIRTH, "a@x")])
    assert found == {"m9": "m2", "m5": "m2", "m7": "m2", "m2": "m2", "m1": "m1"}


def test_a_long_chain_is_one_person(spark):
    rows = [(f"m{i:03}", f"n{i // 2}", "x", BIRTH, f"{(i + 1) // 2}@x") for i in range(200)]
    assert set(_persons(spark, rows).values()) == {"m000"}


def test_names_ignore_case_and_composition_only(spark):
    found = _persons(spark, [("a", "José", "Gil", BIRTH, ""), ("b", "JOSÉ", "GIL", BIRTH, ""),
                             ("c", "Jose", "Gil", BIRTH, ""), ("d", "José", "G il", BIRTH, "")])
    assert found == {"a": "a", "b": "a", "c": "c", "d": "d"}


def test_persons_without_members(spark):
    assert _persons(spark, []) == {}


def test_a_sale_on_two_records_of_a_person_counts_once(spark):
    members = _members(spark, [("a", None, None, None, "x"), ("b", None, None, None, "x"), ("c", None, None, None, None)])
    fact = spark.createDataFrame(
        [("s1", "a", 10.0, True, False), ("s1", "b", 5.0, True, False), ("s2", "b", 1.0, True, True), ("s3", "b", 2.5, True, False),
         ("s4", None, 9.0, True, False)],
        "sale_id string, customer_id string, net_amount_after_returns double, is_valid boolean, is_cancelled boolean")
    assert_same_rows(persons.unify_members(members, fact).collect(),
                     [("a", "a", 2, 2, 17.5), ("b", "a", 2, 2, 17.5), ("c", "c", 1, 0, 0.0)])


def test_equal_rows_cancel_one_for_one(spark):
    schema = "k string, v double, processed_at int"
    old = spark.createDataFrame([("a", 1.001, 1), ("a", 1.0, 1), ("b", None, 1), ("c", 2.0, 1)], schema)
    new = spark.createDataFrame([("a", 1.0, 2), ("b", None, 2), ("c", 2.01, 2), (None, None, 2)], schema)
    assert_same_rows(comparison.leftover_rows(old, new).collect(),
                     [("old", 1, "a", 1.0), ("old", 1, "c", 2.0), ("new", 1, "c", 2.01), ("new", 1, None, None)])
    assert comparison.leftover_rows(old, old.orderBy(F.desc("v"))).isEmpty()
    with pytest.raises(ValueError, match="columns differ"):
        comparison.leftover_rows(old, new.drop("v"))


def test_a_candidate_build_leaves_the_published_one_alone(spark, sf0001, scratch):
    stamp, as_of = dt.datetime(2026, 10, 1), dt.date(2026, 9, 30)
    layers.run_all_layers(spark, sf0001, scratch, layers.landed_counts(spark, sf0001), stamp, as_of)
    published = {t: spark.read.parquet(f"{scratch}/gold/{t}").inputFiles() for t in layers.GOLD_TABLES}
    sales = spark.read.parquet(f"{sf0001}/sale_records.parquet")
    fewer = clean.clean_sales(sales.filter("sale_date <> '2026-03-01'"), stamp)
    layers.build_gold(spark, scratch, dt.datetime(2026, 11, 1), as_of, gold=f"{scratch}/candidate", replaced={"sale_records": fewer})
    report = layers.compare_gold(spark, f"{scratch}/gold", f"{scratch}/candidate", f"{scratch}/differences")
    found = {r["table_name"]: r[1:] for r in report.collect()}
    lost = sales.filter("sale_date = '2026-03-01'").count()
    assert lost and found["fact_sales"] == (sales.count(), sales.count() - lost, lost, 0)
    assert found["dim_customer"][2:] == found["daily_inventory"][2:] == (0, 0)
    days = spark.read.parquet(f"{scratch}/differences/daily_sales")
    assert {(r["build"], str(r["sale_date"])) for r in days.collect()} == {("old", "2026-03-01")}
    assert published == {t: spark.read.parquet(f"{scratch}/gold/{t}").inputFiles() for t in layers.GOLD_TABLES}


def test_history_counts_days_up_to_each_cutoff(spark):
    day = dt.date(2026, 6, 30)
    rows = [("a", 0), ("a", 0), ("a", -100), ("a", 30), ("b", 31), ("b", -1), ("c", 1), (None, -1), ("d", None)]
    sales = spark.createDataFrame([(c, None if d is None else day + dt.timedelta(d), True, False) for c, d in rows],
                                  "customer_id string, sale_date date, is_valid boolean, is_cancelled boolean")
    found = outlook.purchase_history(sales, [day], 30).select(
        "customer_id", "has_bought", *[F.round(F.expm1(c)).cast("int") for c in outlook.FEATURES])
    assert_same_rows(found.collect(), [("a", True, 2, 1, 0, 100), ("b", False, 1, 1, 1, 1)])


def test_outlook_beats_one_chance_for_all_and_ignores_later_sales(spark, data_dir):
    land = Landing(spark, f"{data_dir}/sf0.1")
    sales, members = land.sales(), land.clean("members")
    found = outlook.member_purchase_outlook(sales, members, OUTLOOK_CUTOFF)
    hit = F.col("has_bought").cast("int")
    n, share, mean, error = found.agg(F.count("*"), F.avg(hit), F.avg("probability"), F.avg((F.col("probability") - hit) ** 2)).first()
    assert n == found.select("customer_id").distinct().count() > 9000
    assert abs(mean - share) < 0.05 and error < 0.97 * share * (1 - share)
    earlier = outlook.member_purchase_outlook(sales.filter(F.col("sale_date") <= F.lit(OUTLOOK_CUTOFF)), members, OUTLOOK_CUTOFF)
    both = found.join(earlier.withColumnRenamed("probability", "p"), "customer_id")
    assert both.count() == n and both.filter(F.abs(F.col("p") - F.col("probability")) > 1e-6).isEmpty()
    assert earlier.filter("has_bought").isEmpty()


def test_outlook_without_earlier_history(spark):
    schema = "customer_id string, sale_date date, is_valid boolean, is_cancelled boolean"
    members = spark.createDataFrame([], "customer_id string, loyalty_segment string")
    sales = spark.createDataFrame([("a", OUTLOOK_CUTOFF, True, False)], schema)
    assert outlook.member_purchase_outlook(sales, members, OUTLOOK_CUTOFF).collect() == [("a", 0.5, False)]
    assert outlook.member_purchase_outlook(sales.limit(0), members, OUTLOOK_CUTOFF).isEmpty()
