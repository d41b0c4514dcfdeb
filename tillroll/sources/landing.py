"""Reading landed source tables.

A landing folder holds one Parquet file (or folder of files) per table,
named ``<table>.parquet``. Files are read with their own schema, as landed;
the cleaning operators then type them against the declared contracts.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tillroll.contracts import landing_schema
from tillroll.functions import strict_date


def table_path(root: str, table: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{table}.{fmt}"


def scan_landing(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read ``<root>/<table>.<fmt>`` with the file's own schema."""
    return spark.read.format(fmt).load(table_path(root, table, fmt))


def scan_tables(spark: SparkSession, root: str, tables: Iterable[str]) -> dict[str, DataFrame]:
    """Read several landed tables by name."""
    return {t: scan_landing(spark, root, t) for t in tables}


def holds_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether quoted values of a CSV export may hold line breaks: then some line has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    return not spark.read.text(path).filter(quotes % 2 == 1).isEmpty()


def scan_csv(spark: SparkSession, path: str, schema: StructType | str,
             date_columns: Sequence[str] = (), multi_line: bool | None = None) -> DataFrame:
    """Read a CSV export with a header and a declared schema.

    Text is read as written — outer spaces kept, an empty field read as NULL —
    and each named date column becomes a date when its text is exactly
    ``yyyy-MM-dd`` and a real date, else NULL. A missing file is an error.
    Quoted values may hold line breaks. Spark splits large files across tasks only
    if there are none, so the lines are looked through first, unless ``multi_line``
    says it.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    # Date columns are read as text and parsed strictly afterwards.
    read_schema = StructType([
        StructField(f.name, StringType() if f.name in date_columns else f.dataType, True)
        for f in schema.fields])
    raw = (spark.read
           .option("header", True)
           .option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False)
           .option("encoding", "UTF-8")
           .option("multiLine", holds_line_breaks(spark, path) if multi_line is None else multi_line)
           .schema(read_schema)
           .csv(path))
    cols = [strict_date(F.col(f.name), StringType()).alias(f.name) if f.name in date_columns
            else F.col(f.name) for f in schema.fields]
    return raw.select(*cols)


def sales_csv_schema() -> StructType:
    """The declared sale schema with ``sale_date`` as a date."""
    return StructType([
        StructField(f.name, DateType() if f.name == "sale_date" else f.dataType, True)
        for f in landing_schema("sale_records").fields])
