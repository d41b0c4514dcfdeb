"""Members that are one person: linked records, and what the person bought with all of them."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.operators.components import connected_components
from tillroll.operators.model import is_effective
from tillroll.sources.staging import stored


@F.pandas_udf(StringType())
def _comparable(names: pd.Series) -> pd.Series:
    """Names that differ only in case, or in how an accented letter is composed, become equal."""
    def fold(name: str | None) -> str | None:
        return name if name is None else unicodedata.normalize("NFC", unicodedata.normalize("NFD", name).casefold())
    return names.map(fold)


def member_persons(members: DataFrame) -> DataFrame:
    """``customer_id`` and ``person_id`` for every id of the cleaned ``members``.

    Two members are linked by a common email hash, or by equal first name, last
    name and birth date; links join into persons through any number of members,
    and a person is named after their smallest customer id. Members without any
    email share no hash. Rows without a customer id are left out.

    All members with one hash or name hang on the smallest of them, so a group of
    any size adds one link for each member and never meets in one task.
    """
    known = members.filter(F.col("customer_id").isNotNull())
    by_email = (known.filter(F.col("email_hash") != F.sha2(F.lit(""), 256))
                .select(F.array("email_hash").alias("shared"), "customer_id"))
    by_name = (known.filter("first_name IS NOT NULL AND last_name IS NOT NULL AND birth_date IS NOT NULL")
               .select(F.array(_comparable("first_name"), _comparable("last_name"), F.col("birth_date").cast("string"))
                       .alias("shared"), "customer_id"))
    shared = stored(by_email.union(by_name), "member_links")
    smallest = (shared.groupBy("shared").agg(F.min("customer_id").alias("b"), F.max("customer_id").alias("_last"))
                .filter("b != _last").drop("_last"))
    links = shared.join(smallest, "shared").select(F.col("customer_id").alias("a"), "b")
    persons = connected_components(links).select(F.col("node").alias("customer_id"), "component")
    return (known.select("customer_id").distinct().join(persons, "customer_id", "left")
            .select("customer_id", F.coalesce("component", "customer_id").alias("person_id")))


def unify_members(members: DataFrame, fact: DataFrame) -> DataFrame:
    """Each member with their person's number of records, distinct sales and money after returns.

    Only effective sales count, and a sale booked on several records of a person counts once.
    """
    persons = stored(member_persons(members), "member_persons")
    records = persons.groupBy("person_id").agg(F.count("*").alias("person_records"))
    # Lines shrink to one row for each member and sale before they meet the persons.
    bought = (fact.filter(is_effective() & F.col("customer_id").isNotNull())
              .groupBy("customer_id", "sale_id").agg(F.sum("net_amount_after_returns").alias("net"))
              .join(persons, "customer_id")
              .groupBy("person_id", "sale_id").agg(F.sum("net").alias("net"))
              .groupBy("person_id").agg(F.count("sale_id").alias("frequency"), F.sum("net").alias("net")))
    return persons.join(records, "person_id").join(bought, "person_id", "left").select(
        "customer_id", "person_id", "person_records",
        F.coalesce("frequency", F.lit(0)).cast("bigint").alias("person_frequency"),
        F.round(F.coalesce("net", F.lit(0.0)), 2).alias("person_monetary"))
