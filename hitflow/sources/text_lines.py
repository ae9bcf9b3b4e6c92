"""Text files as (file, line_no, line) rows, read in parallel splits.

Spark's text reader gives lines but not line numbers. A line's number is found without
reading a file in one task: each split of a file is read contiguously by one task, so a
line's index within its split is its offset from the split's first row id; the number of
lines in the earlier splits of the same file comes from a per-split count (one row per
split) with a running sum. Lines end at LF only, so a CR before the LF stays in the line.

The text is read once and written to the shared scratch folder with its row ids. Counts and
lines then come from that copy, so they agree even if the splits of another scan would differ,
as they do when executors come or go.

The per-split table is checkpointed (a reliable checkpoint, so a lost executor does not lose
it), measured, and broadcast to the lines when it fits the bound; the lines themselves are
then numbered without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitflow.session import ensure_checkpoint_dir, scratch_path

# The per-split table is broadcast to the lines when it measures at most this many bytes.
SPLIT_BROADCAST_BYTES = 64 * 1024 * 1024


def read_text_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    glob: str | None = None,
    recursive: bool = True,
) -> DataFrame:
    """Lines of every file under ``paths``: file_path, line_no (1-based), line."""
    reader = spark.read.format("text").option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    raw = reader.load(list(paths) if not isinstance(paths, str) else paths)
    return number_lines(raw.select(
        F.col("value").alias("line"),
        file_path_col().alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
    ))


def file_path_col() -> Column:
    """The path of a scanned file as it is named; Spark's metadata holds it as an encoded URI."""
    return F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))


def number_lines(raw: DataFrame) -> DataFrame:
    """Number the lines of a scan with ``line``, ``file_path`` and ``block_start`` columns.

    ``raw`` must come straight from a file scan, so that each split is one contiguous run of
    rows in one partition.
    """
    spark = raw.sparkSession
    path = scratch_path(spark, "text_lines")
    raw.withColumn("_row_id", F.monotonically_increasing_id()).write.parquet(path)
    ided = spark.read.parquet(path)
    splits = ided.groupBy("file_path", "block_start").agg(
        F.min("_row_id").alias("_first_id"), F.count(F.lit(1)).alias("_lines")
    )
    # One row per split of a file; the running sum gives the lines before each split.
    before = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(before), F.lit(0)))
    ensure_checkpoint_dir(spark)
    splits = splits.checkpoint(eager=True)
    size = splits.select(F.coalesce(F.sum(F.octet_length("file_path") + 32), F.lit(0))).first()[0]
    if size <= SPLIT_BROADCAST_BYTES:
        splits = F.broadcast(splits)
    return ided.join(splits, ["file_path", "block_start"]).select(
        "file_path",
        (F.col("_before") + F.col("_row_id") - F.col("_first_id") + 1).cast("int").alias(
            "line_no"
        ),
        "line",
    )
