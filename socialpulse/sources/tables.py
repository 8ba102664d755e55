"""Read the typed event tables with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from socialpulse import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of `tables_dir` (stored as `<name>.parquet`) with its schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def friendships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "friendships")


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "posts")


def comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "comments")
