"""Run-wide defaults and the shared working folder.

Reports are reproducible: the registered jobs stamp rows with a fixed run
timestamp and compute ages as of a fixed date unless the caller passes others,
so a rerun gives byte-identical tables.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

# Business period of the source data, inclusive at both ends.
PERIOD_START = dt.date(2025, 10, 1)
PERIOD_END = dt.date(2026, 9, 30)

# Default run stamp and "as of" date of the registered reports: the close of
# the business period.
RUN_TS = dt.datetime(2026, 10, 1, 0, 0, 0)
AS_OF = dt.date(2026, 9, 30)

# Purchase outlooks start 30 days before the period's end, so that they can be checked.
OUTLOOK_CUTOFF = dt.date(2026, 8, 31)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep streaming progress write below it. The
    setting belongs to the cluster; this function never invents a local one.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/tillroll/{job}/{uuid.uuid4().hex}"
