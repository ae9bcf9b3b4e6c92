"""Revenue per engine and keyword kept current while hits arrive as a stream.

The attribution rules are row-local, so they run unchanged on a streaming DataFrame; the
per-key sum is Structured Streaming state kept in the checkpoint. There is no watermark: late
and repeated rows all count, and the state holds one row per (engine, keyword).

Each micro-batch writes the keys it changed, with their new totals, into its own folder
``batches/batch_id=<n>`` of the totals table, replacing that folder if the batch is replayed
after a failure; the current total of a key is its row from the latest batch. Together with
the checkpoint this makes a restart end at the same totals, with nothing lost or counted twice.

A long-running stream adds a folder per batch, so :func:`compact_totals` writes the current
totals once as ``compacted/through=<n>``; readers then take the latest complete compaction and
only the batches after it, which partition pruning keeps to the folders they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hitflow.operators.totals import KEYS, attributed_revenue
from hitflow.schema import ORDER_PAGE, OWN_SITE


def keyword_revenue_updates(
    hits: DataFrame, own_site: str = OWN_SITE, order_page: str = ORDER_PAGE
) -> DataFrame:
    """Streaming totals per (search_engine_domain, search_keyword) of a stream of hits."""
    return attributed_revenue(hits, order_page=order_page, own_site=own_site)


def start_keyword_revenue(
    hits: DataFrame,
    checkpoint_dir: str,
    table_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    own_site: str = OWN_SITE,
) -> StreamingQuery:
    """Start the stream; ``hits`` is a streaming DataFrame with the hit columns.

    ``available_now`` processes what has landed, in as many batches as the source's
    per-trigger limit asks for, and stops; otherwise the query runs every ``processing_time``.
    """
    updates = keyword_revenue_updates(hits, own_site)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{_batches_dir(table_dir)}/batch_id={batch_id}")

    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _batches_dir(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/batches"


def _compacted_dir(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/compacted"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest_compaction(spark: SparkSession, table_dir: str) -> int | None:
    """Batch id through which the latest complete compaction runs, or None."""
    root, fs = _fs(spark, _compacted_dir(table_dir))
    if not fs.exists(root):
        return None
    done = [
        int(status.getPath().getName().split("=", 1)[1])
        for status in fs.listStatus(root)
        if status.getPath().getName().startswith("through=")
        and fs.exists(status.getPath().suffix("/_SUCCESS"))
    ]
    return max(done, default=None)


def _batch_rows(spark: SparkSession, table_dir: str, after: int | None) -> DataFrame | None:
    """Rows of the batches later than ``after`` whose write has finished; None without any."""
    root, fs = _fs(spark, _batches_dir(table_dir))
    if not fs.exists(root):
        return None
    folders = [status.getPath() for status in fs.listStatus(root)]
    done = [
        folder.toString()
        for folder in folders
        if folder.getName().startswith("batch_id=")
        and (after is None or int(folder.getName().split("=", 1)[1]) > after)
        and fs.exists(folder.suffix("/_SUCCESS"))
    ]
    if not done:
        return None
    batches = spark.read.option("basePath", _batches_dir(table_dir)).parquet(*done)
    return batches.select(*KEYS, "revenue", "batch_id")


def _latest_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    through = latest_compaction(spark, table_dir)
    parts = []
    if through is not None:
        compacted = spark.read.parquet(f"{_compacted_dir(table_dir)}/through={through}")
        parts.append(compacted.select(*KEYS, "revenue", F.lit(through).alias("batch_id")))
    recent = _batch_rows(spark, table_dir, through)
    if recent is not None:
        parts.append(recent)
    if not parts:
        raise RuntimeError(f"no totals have been written to {table_dir}")
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows


def current_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current total of every key: its row from the latest batch that changed it."""
    return (
        _latest_rows(spark, table_dir)
        .groupBy(*KEYS)
        .agg(F.max_by("revenue", "batch_id").cast("bigint").alias("revenue"))
    )


def compact_totals(spark: SparkSession, table_dir: str) -> int | None:
    """Write the current totals as one compaction through the latest batch; return its id.

    Safe while the stream runs: the compaction covers exactly the batches up to the id it
    names, and it counts for readers only once its write has committed (``_SUCCESS``).
    Nothing is deleted; older batch and compaction folders stay as history.
    """
    through = latest_compaction(spark, table_dir)
    recent = _batch_rows(spark, table_dir, through)
    if recent is None:
        return through
    newest = recent.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return through
    rows = _latest_rows(spark, table_dir).where(F.col("batch_id") <= newest)
    totals = rows.groupBy(*KEYS).agg(
        F.max_by("revenue", "batch_id").cast("bigint").alias("revenue")
    )
    totals.write.mode("overwrite").parquet(f"{_compacted_dir(table_dir)}/through={newest}")
    return int(newest)
