"""Number and parse the lines of plain text logs, at once or as files arrive.

A log is a folder of text files in the order of their paths. Its lines are numbered
from 1 across all files without sorting them: Spark reads files in blocks, so lines
are counted per block, the counts are added up, and each line's number is its
block's start plus its place in the block.

A line ends at a line feed, or where its file ends. One carriage return directly
before the line feed belongs to the line end; any other is text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from socialpulse.sources import logs

#: Only a line feed separates lines for the reader; see `number_lines` for the rest.
READ_OPTIONS = {"lineSep": "\n"}
FILE_COLUMNS = ["value", "_metadata.file_path", "_metadata.file_size", "_metadata.file_block_start"]


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(line_no, value) of all lines in a folder of text files."""
    return number_lines(spark.read.options(**READ_OPTIONS).text(folder).select(*FILE_COLUMNS))


def number_lines(lines: DataFrame, already: int = 0) -> DataFrame:
    """Number lines that were read with FILE_COLUMNS, after `already` earlier ones.

    Rows must still be in the order and the partitions in which they were read.
    """
    placed = lines.withColumn("place", F.monotonically_increasing_id())
    blocks = placed.groupBy("file_path", "file_block_start").agg(
        F.min("place").alias("first_place"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("value") + 1).alias("bytes"),
        F.first("file_size").alias("file_size"),
    )
    # One row for each block of some hundred MB.
    earlier = Window.orderBy("file_path", "file_block_start").rowsBetween(Window.unboundedPreceding, -1)
    file = Window.partitionBy("file_path")
    last = F.col("file_block_start") == F.max("file_block_start").over(file)
    # Without a last line feed, the lines seem to hold one byte more than the file
    # (or two less, where the reader skipped a byte order mark of three bytes).
    surplus = F.sum("bytes").over(file) - F.col("file_size")
    starts = blocks.select(
        "file_path",
        "file_block_start",
        "first_place",
        (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) + already + 1).alias("start"),
        F.when(last & surplus.isin(1, -2), F.col("first_place") + F.col("lines") - 1).alias("open_place"),
    )
    ended = F.col("open_place").isNull() | (F.col("place") != F.col("open_place"))
    text = F.when(ended & F.endswith("value", F.lit("\r")), F.expr("left(value, length(value) - 1)"))
    return placed.join(starts, ["file_path", "file_block_start"]).select(
        (F.col("start") + F.col("place") - F.col("first_place")).alias("line_no"),
        F.coalesce(text, "value").alias("value"),
    )


def ingest_text_files(spark: SparkSession, folders: dict[str, str], out_dir: str, mode: str = "errorifexists") -> None:
    """Parse text logs into typed tables with quarantines, `<out_dir>/<log>/batch=0`.

    folders maps 'friendships', 'posts' and 'comments' to their folders.
    """
    for source, folder in folders.items():
        logs.write_ingest(read_lines(spark, folder), source, f"{out_dir}/{source}/batch=0", mode=mode)


def ingest_batch(batch: DataFrame, source: str, out_dir: str, batch_id: int) -> None:
    """Parse one micro-batch of arrived files, numbering on from the batches before.

    Each batch has folders of its own, which a repeated batch replaces; how many lines
    it had is written last.
    """
    spark = batch.sparkSession
    counts = f"{out_dir}/{source}-lines"
    already = 0
    if batch_id:
        done = spark.read.schema("lines long, batch int").parquet(counts).where(F.col("batch") < batch_id)
        already = done.agg(F.sum("lines")).first()[0] or 0
    logs.write_ingest(number_lines(batch, already), source, f"{out_dir}/{source}/batch={batch_id}", mode="overwrite")
    batch.agg(F.count(F.lit(1)).alias("lines")).write.mode("overwrite").parquet(f"{counts}/batch={batch_id}")


def read_typed(spark: SparkSession, out_dir: str, source: str, outcome: str = "good") -> DataFrame:
    """Typed rows ('good') or quarantined lines ('bad') of all batches of a log."""
    return logs.read_ingested(spark, f"{out_dir}/{source}", source, outcome)
