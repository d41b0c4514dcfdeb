"""RFM quintile scores with exact cut points.

Cut point ``c_k`` of a measure is the smallest value ``v`` such that at least
``k/5`` of the customers have a value ``<= v`` (a discrete percentile). An
exact discrete percentile normally needs every distinct value in one task;
monetary value is nearly unique per customer, so that does not scale.

Instead each cut point is searched for by counting:

1. ``percentile_approx`` (a mergeable sketch of fixed size) gives a narrow range
   of values around it.
2. Each pass counts the customers in ``SLICES`` equal slices of every open range
   and goes on with the slice that holds the wanted rank, until that slice has
   only one value.

No task ever sorts or gathers the values, and the driver gets at most
``SLICES + 1`` counts for each of the twelve cut points (three measures, four each) in
a pass. The scores are then plain ``when`` expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import nan_to_null

# Sketch accuracy: rank error at most 1/ACCURACY of the row count.
ACCURACY = 10_000
# Half-width of a first range, in units of the sketch's rank error.
MARGIN = 3
# Slices that a pass cuts a range into.
SLICES = 1000


@dataclass(frozen=True)
class Search:
    """A cut point known to lie between two values, as the ``rank``-th smallest value from ``low`` on."""

    column: str
    k: int
    rank: int
    low: float
    high: float


def exact_cut_points(df: DataFrame, columns: Sequence[str], parts: int = 5) -> dict[str, list]:
    """Exact discrete ``k/parts`` percentiles (k = 1 .. parts-1) of each column.

    NULL and NaN are ignored; a column without values has None for each cut point.
    Returns ``{column: [c_1, ..., c_{parts-1}]}``. ``df`` is read about four times,
    so it should be stored.
    """
    values = df.select(*[nan_to_null(F.col(c)).alias(c) for c in columns])
    margin = MARGIN / ACCURACY
    shares = [min(1.0, max(0.0, k / parts + side)) for k in range(1, parts) for side in (-margin, margin)]
    totals = values.agg(*[F.struct(F.count(c), F.min(c), F.max(c), F.percentile_approx(c, shares, ACCURACY)).alias(c)
                          for c in columns]).first()
    cuts: dict[str, list] = {c: [None] * (parts - 1) for c in columns}
    whole = {(c, k): Search(c, k, -(-k * totals[c][0] // parts), totals[c][1], totals[c][2])
             for c in columns if totals[c][0] for k in range(1, parts)}
    if not whole:
        return cuts
    ranges = {(c, k): totals[c][3][2 * k - 2:2 * k] for c, k in whole}
    below = values.agg(*[F.count_if(F.col(c) < low) for (c, _), (low, _) in ranges.items()]).first()
    searches = [Search(s.column, s.k, s.rank - n, *ranges[key]) for (key, s), n in zip(whole.items(), below)]
    while searches:
        still_open = []
        for s, slices in zip(searches, _count_slices(values, searches)):
            if not 0 < s.rank <= sum(r["count"] for r in slices):
                still_open.append(whole[s.column, s.k])  # the sketch was further off than it should be
                continue
            rank = s.rank
            for r in slices:
                if rank <= r["count"]:
                    break
                rank -= r["count"]
            if r["low"] == r["high"]:
                cuts[s.column][s.k - 1] = r["low"]
            else:
                still_open.append(Search(s.column, s.k, rank, r["low"], r["high"]))
        searches = still_open
    return cuts


def _count_slices(values: DataFrame, searches: Sequence[Search]) -> list[list]:
    """For each search, the non-empty slices of its range in order: number of rows, smallest and largest value."""
    entries = []
    for i, s in enumerate(searches):
        v = F.col(s.column)
        # The largest value has a slice of its own, so every pass narrows the range.
        part = F.when(v == s.high, SLICES).otherwise(F.floor((v - s.low) / ((s.high - s.low) or 1.0) * SLICES).cast("int"))
        entries.append(F.when(v.between(s.low, s.high), F.struct(F.lit(i).alias("search"), part.alias("slice"), v.alias("v"))))
    counted = (values.select(F.explode(F.array_compact(F.array(*entries))).alias("e")).select("e.*").groupBy("search", "slice")
               .agg(F.count("*").alias("count"), F.min("v").alias("low"), F.max("v").alias("high")).collect())
    found: list[list] = [[] for _ in searches]
    for r in sorted(counted, key=lambda r: r["slice"]):
        found[r["search"]].append(r)
    return found


def rfm_segments(rfm: DataFrame) -> DataFrame:
    """Score customers 1-5 on recency, frequency and monetary value.

    Scores count the cut points a value exceeds, so equal values always score
    alike; recent buyers (few days since the last purchase) score high.
    """
    cuts = exact_cut_points(rfm, ["recency_days", "frequency", "monetary"])

    def exceeded(col: str):
        terms = [F.when(F.col(col) > F.lit(c), 1).otherwise(0) for c in cuts[col] if c is not None]
        return sum(terms[1:], terms[0]) if terms else F.lit(0)

    r = (F.lit(5) - exceeded("recency_days")).cast("int")
    f = (F.lit(1) + exceeded("frequency")).cast("int")
    m = (F.lit(1) + exceeded("monetary")).cast("int")
    scored = rfm.select("customer_id", "recency_days", "frequency", "monetary",
                        r.alias("r_score"), f.alias("f_score"), m.alias("m_score"))
    return scored.withColumn(
        "rfm_code", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                             F.col("m_score").cast("string")))
