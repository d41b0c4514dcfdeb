"""How likely each member is to buy in the next days, learnt from earlier periods.

The chance is a logistic regression on how often and how lately a member bought
before a day. It learns from several earlier days, each with what members bought
in the days after it, all of them up to the cutoff, and is then applied to the
cutoff itself. Nothing dated later than the cutoff enters a probability.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.model import is_effective
from tillroll.sources.staging import stored

FEATURES = ("days_bought", "days_bought_lately", "days_since_last", "days_since_first")
# Purchases of the last quarter count as late ones.
LATELY_DAYS = 90


def purchase_history(sales: DataFrame, days: list[dt.date], ahead: int) -> DataFrame:
    """Per customer and day of ``days``: the purchases up to that day and whether they bought in the ``ahead`` days after.

    Counts are of days with an effective sale, so repeated lines change nothing.
    Customers who hadn't bought yet by a day have no row for it. All days come
    from one pass over the sales.
    """
    bought = (sales.filter(is_effective() & F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
              .select("customer_id", "sale_date").distinct())
    date, measures = F.col("sale_date"), []
    for i, day in enumerate(days):
        age = F.datediff(F.lit(day), date)
        past = F.when(age >= 0, age)
        measures += [F.count(past).alias(f"n{i}"), F.count_if(past < LATELY_DAYS).alias(f"l{i}"), F.min(past).alias(f"r{i}"),
                     F.max(past).alias(f"f{i}"), F.count_if((age < 0) & (age >= -ahead)).alias(f"b{i}")]
    # Measures are on a log scale: one more purchase means less the more there are.
    rows = [F.struct(F.lit(day).alias("day"), (F.col(f"b{i}") > 0).alias("has_bought"),
                     *[F.log1p(F.col(f"{m}{i}")).alias(name) for m, name in zip("nlrf", FEATURES)])
            for i, day in enumerate(days)]
    return (bought.groupBy("customer_id").agg(*measures).select("customer_id", F.explode(F.array(*rows)).alias("_r"))
            .select("customer_id", "_r.*").filter("days_bought > 0"))


def member_purchase_outlook(sales: DataFrame, members: DataFrame, cutoff: dt.date, ahead: int = 30,
                            periods: int = 3) -> DataFrame:
    """Probability that a customer buys in the ``ahead`` days after ``cutoff``, and whether they did.

    One row for each customer of cleaned ``sales`` who bought by the cutoff, known
    member or not. The model learns from the last ``periods`` stretches of
    ``ahead`` days; if nobody had bought before them, every chance is 0.5.
    """
    days = [cutoff - dt.timedelta(days=ahead * i) for i in range(periods + 1)]
    segment = members.groupBy("customer_id").agg(F.min("loyalty_segment").alias("segment"))
    history = stored(purchase_history(sales, days, ahead).join(segment, "customer_id", "left")
                     .withColumns({"segment": F.coalesce("segment", F.lit("")), "label": F.col("has_bought").cast("double")}),
                     "purchase_history")
    now, past = history.filter(F.col("day") == F.lit(cutoff)), history.filter(F.col("day") < F.lit(cutoff))
    if past.isEmpty():
        return now.select("customer_id", F.lit(0.5).alias("probability"), "has_bought")
    model = Pipeline(stages=[
        StringIndexer(inputCol="segment", outputCol="_index", handleInvalid="keep"),
        OneHotEncoder(inputCol="_index", outputCol="_segment"),
        VectorAssembler(inputCols=["_segment", *FEATURES], outputCol="features"),
        LogisticRegression(regParam=0.001, maxIter=50)]).fit(past)
    scored = model.transform(now.withColumnRenamed("has_bought", "_bought"))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("probability"), F.col("_bought").alias("has_bought"))
