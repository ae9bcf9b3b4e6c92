"""Gap-free positions over a total order, computed without a single-task window.

``row_number()`` over an un-partitioned window moves every row into one task. Instead the
rows are range-partitioned and sorted by Spark, the sorted result is checkpointed to the
session's reliable checkpoint folder (so the partitioning cannot change between the two
passes), each partition's row count is taken, and a running offset over those counts, one
row per partition, turns the in-partition row index into a global position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitflow.session import ensure_checkpoint_dir


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``, 1..n in ``order``, which must be a total order over the rows."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    sorted_rows = df.orderBy(*order).checkpoint(eager=True)
    indexed = sorted_rows.withColumns(
        {"_part": F.spark_partition_id(), "_row_id": F.monotonically_increasing_id()}
    )
    # monotonically_increasing_id() holds the partition id in its upper 31 bits and the
    # record number within the partition in the lower 33 bits.
    indexed = indexed.withColumn("_index", F.col("_row_id").bitwiseAND(F.lit((1 << 33) - 1)))
    counts = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: small by construction, so the running sum and broadcast are cheap.
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_rows").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    positioned = indexed.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_index") + 1).cast("int")
    )
    return positioned.drop("_part", "_row_id", "_index", "_offset")
