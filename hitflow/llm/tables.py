"""Intermediate tables, size-checked broadcasts and text batches shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitflow.session import scratch_path

#: A table with at most this many narrow rows may be broadcast; larger ones are shuffled.
BROADCAST_ROWS = 1_000_000
#: Texts are handled in groups of about this many bytes, so arrays over them stay small.
GROUP_BYTES = 1 << 19
GROUP_ROWS = 1024
#: Spark's limit for the bytes of one batch that a Python worker gets, and its value here.
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "8m"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a new computation.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, items: str = "1", bound: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of a saved table if it holds at most ``bound`` items; else join by shuffle.

    items: SQL for the items in one row, such as the length of an array column.
    """
    held = df.agg(F.coalesce(F.sum(F.expr(items)), F.lit(0))).first()[0]
    return F.broadcast(df) if held <= bound else df


def with_row_key(df: DataFrame, key: str) -> tuple[DataFrame, str]:
    """``df`` and a column that tells its rows apart: ``key``, or row numbers if it repeats or has nulls.

    With row numbers, the rows are saved first, so that each keeps its number. The column is then an
    additional one.
    """
    times = df.groupBy(key).agg(F.count("*").alias("times"))
    if times.where((F.col("times") > 1) | F.col(key).isNull()).isEmpty():
        return df, key
    row = free_name(df, "row")
    return saved(df.withColumn(row, F.monotonically_increasing_id()), "numbered-rows"), row


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores after it as it takes to be no column of ``df``."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def bound_batches(spark: SparkSession) -> None:
    """Let Python workers get texts in batches of BATCH_BYTES, unless the session has its own limit.

    Each running task holds its batch outside the heap, once in the JVM and once in Python.
    """
    if BATCH_LIMIT not in spark.conf.getAll:
        spark.conf.set(BATCH_LIMIT, BATCH_BYTES)


def text_groups(
    batches: Iterator[pa.RecordBatch], column: str = "text"
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with their texts as UTF-8 (null: empty).

    A slice has up to GROUP_BYTES or one longer text, and up to GROUP_ROWS rows.
    """
    for batch in batches:
        texts = batch.column(column).cast(pa.binary())
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = done = 0
        while start < len(texts):
            end = int(np.searchsorted(ends, done + GROUP_BYTES, side="right"))
            end = min(max(end, start + 1), start + GROUP_ROWS)
            count = end - start
            yield batch.slice(start, count), [t or b"" for t in texts.slice(start, count).to_pylist()]
            start, done = end, int(ends[end - 1])
    pa.default_memory_pool().release_unused()  # workers are kept for later tasks
