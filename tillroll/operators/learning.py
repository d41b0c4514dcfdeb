"""Customer segmentation and return propensity with Spark ML.

Both models train on the cluster: k-means (k-means|| initialisation) and
logistic regression are Spark ML estimators whose iterations are distributed
aggregations over the training rows; only model parameters (k centres, one
coefficient per feature) reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.model import is_effective

RFM_FEATURES = ("recency_days", "frequency", "monetary")


def customer_clusters(rfm: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """Group RFM customers into ``k`` clusters of scaled recency, frequency and money.

    The three measures are standardised (zero mean, unit variance) so that
    money, in large units, does not dominate. Clusters are numbered by
    ascending mean monetary value, so cluster 0 is always the lowest-spending
    group whatever the random start. Also returns the distance to the centre.
    Customers without one of the measures, such as those whose sales have no
    valid date, form cluster ``k``, which has no centre.
    """
    customers = rfm.select("customer_id", *RFM_FEATURES)
    measured = F.lit(True)
    for c in RFM_FEATURES:
        measured = measured & F.col(c).isNotNull() & ~F.isnan(F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
    data = customers.filter(measured)
    others = customers.filter(~measured).select(
        "*", F.lit(k).alias("cluster"), F.lit(None).cast("double").alias("distance_to_centre"))
    if data.isEmpty():
        return others
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(RFM_FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="_cluster", k=k, seed=seed, maxIter=max_iter),
    ])
    model = pipeline.fit(data)
    centres = model.stages[-1].clusterCenters()
    scored = model.transform(data)
    # Distance of each customer to its own centre, computed from the k centres as literals.
    feats = vector_to_array("_features")
    centre_cols = [F.array(*[F.lit(float(v)) for v in c]) for c in centres]
    own = F.element_at(F.array(*centre_cols), F.col("_cluster") + 1)
    dist = F.sqrt(F.aggregate(F.zip_with(feats, own, lambda a, b: (a - b) * (a - b)),
                              F.lit(0.0), lambda acc, x: acc + x))
    # Renumber clusters by mean monetary value (k rows).
    order = (scored.groupBy("_cluster").agg(F.avg("monetary").alias("_m"))
             .orderBy("_m", "_cluster").collect())
    renumber = {r["_cluster"]: i for i, r in enumerate(order)}
    mapping = F.create_map(*[x for a, b in renumber.items() for x in (F.lit(a), F.lit(b))])
    grouped = scored.select("customer_id", *RFM_FEATURES,
                            mapping[F.col("_cluster")].cast("int").alias("cluster"),
                            dist.alias("distance_to_centre"))
    return grouped.unionByName(others)


PROPENSITY_CATEGORIES = ("channel", "payment_method", "category", "loyalty_segment")
PROPENSITY_NUMBERS = ("discount_rate", "log_price", "quantity", "is_guest_num")


def propensity_features(fact: DataFrame, products: DataFrame, members: DataFrame) -> DataFrame:
    """One row per effective sale line with its return label and features.

    Guest lines, which can be a third of all, carry their sale id into the join
    with members instead of one common NULL; it spreads them and matches nobody.
    """
    cat = products.groupBy("product_id").agg(F.min("category").alias("category"))
    seg = (members.groupBy(F.struct("customer_id", F.lit(None).cast("string").alias("guest_sale")).alias("_buyer"))
           .agg(F.min("loyalty_segment").alias("loyalty_segment")))
    buyer = F.struct("customer_id", F.when(F.col("customer_id").isNull(), F.col("sale_id")).alias("guest_sale"))
    lines = (fact.filter(is_effective()).withColumn("_buyer", buyer)
             .join(cat, "product_id", "left").join(seg, "_buyer", "left"))
    return lines.select(
        "sale_id",
        F.col("has_return").cast("double").alias("label"),
        F.coalesce("channel", F.lit("unknown")).alias("channel"),
        F.coalesce("payment_method", F.lit("unknown")).alias("payment_method"),
        F.coalesce("category", F.lit("unknown")).alias("category"),
        F.when(F.col("customer_id").isNull(), F.lit("guest"))
        .otherwise(F.coalesce("loyalty_segment", F.lit("unknown"))).alias("loyalty_segment"),
        F.col("discount_rate").cast("double").alias("discount_rate"),
        F.log1p(F.greatest(F.col("unit_price"), F.lit(0.0))).alias("log_price"),
        F.col("quantity").cast("double").alias("quantity"),
        F.col("is_guest").cast("double").alias("is_guest_num"))


def holdout_flag(seed: int = 0, holdout_share: float = 0.2):
    """Deterministic split by sale id: the same sale is always on the same side."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("sale_id")), F.lit(1000))
    return bucket < F.lit(int(holdout_share * 1000))


def return_propensity(fact: DataFrame, products: DataFrame, members: DataFrame,
                      seed: int = 0, reg: float = 0.01) -> DataFrame:
    """Probability that an effective sale gets a valid return.

    Trains a logistic regression on about 80% of sale ids (a fixed split by
    a hash of the id) and scores every effective sale line, returning
    (sale_id, has_return, return_probability, split) with split 'train' or
    'holdout', so accuracy can be measured on the sales the model did not see.
    """
    # The narrow feature table is read several times while fitting (one pass per
    # index, then the solver's iterations), so it is checkpointed once.
    data = propensity_features(fact, products, members).withColumn("_holdout", holdout_flag(seed)).checkpoint()
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
                for c in PROPENSITY_CATEGORIES]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in PROPENSITY_CATEGORIES],
                            outputCols=[f"{c}_vec" for c in PROPENSITY_CATEGORIES], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in PROPENSITY_CATEGORIES] + list(PROPENSITY_NUMBERS),
        outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50)
    model = Pipeline(stages=[*indexers, encoder, assembler, lr]).fit(data.filter(~F.col("_holdout")))
    scored = model.transform(data)
    return scored.select("sale_id", F.col("label").cast("boolean").alias("has_return"),
                         vector_to_array("probability")[1].alias("return_probability"),
                         F.when(F.col("_holdout"), F.lit("holdout")).otherwise(F.lit("train")).alias("split"))
