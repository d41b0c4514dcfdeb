"""tillroll: a retail analytics engine on Spark.

It lands a chain's source tables (suppliers, stores, products, members, sale
lines, stock snapshots, returns and a later sale extract) with lineage, cleans
and flags them against declared table contracts, and builds a star schema with
daily sales, stock-risk and customer recency/frequency/monetary metrics, with
data-quality gates between the layers.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst prunes columns, pushes filters into the
Parquet scans and keeps the work in whole-stage code generation.
"""

__version__ = "0.1.0"
