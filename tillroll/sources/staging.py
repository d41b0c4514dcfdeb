"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.config import run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once and read it back: later uses neither recompute it nor
    depend on the executors that made it."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
