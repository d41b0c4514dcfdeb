"""What differs between two versions of a table, whatever the order of their rows."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def leftover_rows(old: DataFrame, new: DataFrame, ignored: Collection[str] = ("processed_at",)) -> DataFrame:
    """Rows that only one of the versions has, with ``build`` ('old' or 'new') and ``copies``.

    Rows are equal if all columns but the ``ignored`` ones agree: NULL with NULL,
    doubles rounded to 2 decimals, all else exactly. Equal rows cancel one for
    one, so ``copies`` is by how many rows that version has more. Both versions
    need the same columns. Copies combine before the one shuffle that this takes.
    """
    if set(old.columns) != set(new.columns):
        raise ValueError(f"columns differ: {sorted(set(old.columns) ^ set(new.columns))}")
    compared = [F.round(f.name, 2).alias(f.name) if isinstance(f.dataType, DoubleType) else F.col(f.name)
                for f in old.schema if f.name not in ignored]
    sides = old.select(*compared, F.lit(-1).alias("_side")).unionByName(new.select(*compared, F.lit(1).alias("_side")))
    surplus = sides.groupBy(*[c for c in sides.columns if c != "_side"]).agg(F.sum("_side").alias("_surplus"))
    return surplus.filter("_surplus != 0").select(
        F.when(F.col("_surplus") < 0, "old").otherwise("new").alias("build"), F.abs("_surplus").alias("copies"),
        *[c for c in surplus.columns if c != "_surplus"])
