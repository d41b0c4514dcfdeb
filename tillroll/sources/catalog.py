"""Stored layer tables: write whole tables, read them back.

Tables are addressed by path so that any shared file system works, and can be
given a name in the session's catalog for SQL users. Writes replace both data
and schema, so a rerun never doubles rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def publish_table(df: DataFrame, path: str, fmt: str = "parquet",
                  partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` with ``df`` (data and schema)."""
    writer = df.write.format(fmt).mode("overwrite").option("overwriteSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored layer table."""
    return spark.read.format(fmt).load(path)


def name_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Let SQL read the table stored at ``path`` as ``name``, instead of what had that name.

    The files stay where they are, and so do those of the table named so before.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return spark.catalog.createTable(name, path=path, source=fmt)
