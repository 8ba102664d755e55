"""Intermediate tables that several steps of one job read."""

from __future__ import annotations

import tempfile
import uuid

from pyarrow import NativeFile, fs
from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder every executor can reach: `spark.checkpoint.dir`.

    Only a single-machine session without that setting gets a temporary folder.
    """
    found = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if found:
        return found.rstrip("/")
    if not spark.sparkContext.master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    return tempfile.mkdtemp(prefix="corpus-")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def staged(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame once and read it back.

    Its lineage ends there, so a lost executor costs no recomputation, later
    steps read only the columns they need, and Spark knows the size before it
    chooses a join. The folder stays; shared folders are cleaned by age.
    """
    path = new_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def open_file(uri: str) -> NativeFile:
    """A file in the shared folder, by the address that Spark gives for it."""
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)
