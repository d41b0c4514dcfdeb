"""Joins with stored intermediate tables that check sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Stored tables up to this size are sent to every executor instead of
# shuffling the large side of a join; larger ones are joined by shuffling.
BROADCAST_BYTES = 16 << 20


def join_stored(large: DataFrame, small: DataFrame, on: Column | list[str], how: str,
                payload: Column | None = None) -> DataFrame:
    """Join ``large`` to a stored table, broadcasting that table only if it is small.

    ``payload`` gives the bytes of a row's variable-length part.
    """
    fixed = 16 * len(small.columns)
    size = small.agg(F.sum(F.lit(fixed) + (payload if payload is not None else F.lit(0)))).first()[0] or 0
    return large.join(F.broadcast(small) if size <= BROADCAST_BYTES else small, on, how)
