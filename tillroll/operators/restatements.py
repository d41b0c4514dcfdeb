"""How later sale extracts change the net sales that a month has already reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import month_start, round2
from tillroll.operators import clean, deltas
from tillroll.operators.model import is_effective


def sales_restatements(sales: DataFrame, extracts: DataFrame) -> DataFrame:
    """Net sales of each month before and after each extract (the rows of one UTC date of ``extracted_at``).

    Every version of a sale counts from the extract that brings it until the one
    that replaces it, so all extracts are followed in one pass: what each adds to
    and takes from a month is summed, and the months' totals run on from there.
    Only months by extracts, a small table, are ordered.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("extracted_at") / 86400).cast("int"))
    rest = [c for c in deltas.SALE_COLUMNS if c != "sale_id"]
    versions = (extracts.filter(F.col("extracted_at").isNotNull()).groupBy("sale_id", day.alias("since"))
                .agg(F.max(F.struct("extracted_at", *rest)).alias("_v")).select("sale_id", "since", *[f"_v.{c}" for c in rest]))
    by_sale = Window.partitionBy("sale_id").orderBy("since")
    first = versions.groupBy("sale_id").agg(F.min("since").alias("until"))
    known = sales.select("sale_id").join(first, "sale_id", "left_semi").distinct().withColumn("_known", F.lit(True))
    later = (versions.withColumns({"until": F.lead("since").over(by_sale), "_nth": F.row_number().over(by_sale)})
             .join(known, "sale_id", "left").withColumn("is_new", (F.col("_nth") == 1) & F.col("_known").isNull()))
    landed = sales.select(*deltas.SALE_COLUMNS).join(first, "sale_id", "left").withColumns(
        {"since": F.lit(None).cast("date"), "is_new": F.lit(False)})

    def measured(rows: DataFrame) -> DataFrame:
        values = {name: clean.cleaned_value(rows, "sale_records", name) for name in deltas.SALE_COLUMNS}
        cleaned = rows.select("since", "until", "is_new", *[c.alias(name) for name, c in values.items()]).withColumns(clean.sale_flags())
        return cleaned.select("since", "until", "is_new", month_start(F.col("sale_date")).alias("month"),
                              F.when(is_effective(), F.col("net_amount")).otherwise(0.0).alias("net"))

    rows = measured(landed).unionByName(measured(later))
    begun = rows.select(F.col("since").alias("extract_date"), "month", F.lit(1).alias("n"), "net", F.when(F.col("is_new"), F.col("net")).otherwise(0.0).alias("new"))
    ended = rows.filter("until is not null").select(F.col("until").alias("extract_date"), "month", F.lit(-1).alias("n"), (-F.col("net")).alias("net"), F.lit(0.0).alias("new"))
    changes = begun.unionByName(ended).groupBy("extract_date", "month").agg(F.sum("n").alias("n"), F.sum("net").alias("net"), F.sum("new").alias("new"))
    # Every extract shows every month that has sales by then, changed or not.
    dates = versions.agg(F.array_sort(F.collect_set("since"))).first()[0]
    grid = changes.select("month").distinct().withColumn("extract_date", F.explode(F.array(F.lit(None), *[F.lit(d) for d in dates]).cast("array<date>")))
    same = grid["month"].eqNullSafe(changes["month"]) & grid["extract_date"].eqNullSafe(changes["extract_date"])
    full = grid.join(changes, same, "left").select(grid["month"], grid["extract_date"], *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n", "net", "new")])
    so_far = Window.partitionBy("month").orderBy("extract_date")
    total = full.withColumns({"rows_after": F.sum("n").over(so_far), "after": F.sum("net").over(so_far)})
    return (total.filter("extract_date is not null and (rows_after > 0 or rows_after - n > 0)")
            .select("extract_date", "month", round2(F.col("after") - F.col("net")).alias("net_before"), round2(F.col("after")).alias("net_after"),
                    round2(F.col("new")).alias("from_new_sales"), round2(F.col("net") - F.col("new")).alias("from_corrections")))
