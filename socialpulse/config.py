"""Defaults shared by the jobs, and where jobs keep their working tables."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Tumbling window sizes of the three published time scales.
HOUR = "1 hour"
DAY = "1 day"
WEEK = "7 days"

# Length of each ranking (top posts, top users).
TOP_K = 10

# Roll-up modes: "sum" adds hourly or daily values as intended; "as_coded"
# reproduces the published numbers, where the first period counts in full and
# every later period adds one.
SUM = "sum"
AS_CODED = "as_coded"

# Prefix of an hour-of-day slot label, e.g. count_h09.
HOUR_LABEL_PREFIX = "count_h"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and working tables.

    This is the setting spark.checkpoint.dir itself, which every application
    with the same setting shares; the checkpoint folder on the SparkContext is a
    new one in each application and only serves where the setting is missing. A
    single-machine session (master local[...]) without either gets a fresh
    temporary folder; on a cluster the setting is required, since executors must
    share the folder.
    """
    sc = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        found = tempfile.mkdtemp(prefix="socialpulse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(found)
    return found.rstrip("/")


def job_dir(spark: SparkSession, name: str, tables_dir: str) -> str:
    """A stable folder for what one job makes of one folder of tables.

    Reruns reuse it, also from another application, so outputs written with mode
    "overwrite" are replaced; jobs over other tables have folders of their own.
    """
    source = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/socialpulse/{name}/{source}"
