"""Pick up hit files as they land and append their typed rows to the hits table.

The file source keeps the list of files it has taken in its checkpoint, so each '.tsv' file is
read exactly once across restarts; other objects (checksums, markers, partial uploads) never
match the file filter. Each micro-batch holds whole files, so headers bind within the batch,
and lines are numbered per file split as in the batch reader.

Writes replace the batch's own partitions (``batch_id`` under each ``hit_date``), so a batch
replayed after a failure does not append its rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hitflow.sources.feed import INPUT_GLOB, classify_lines, hit_date_col, key_under, typed_hits
from hitflow.sources.text_lines import file_path_col, number_lines


def feed_line_stream(
    spark: SparkSession, location: str, max_files_per_trigger: int = 8
) -> DataFrame:
    """Streaming lines of the '.tsv' files under ``location``, with their split offsets."""
    return (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("pathGlobFilter", INPUT_GLOB)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        # By default a file a week older than the newest one would never be read.
        .option("maxFileAge", "36500d")
        .load(location)
        .select(
            F.col("value").alias("line"),
            file_path_col().alias("file_path"),
            F.col("_metadata.file_block_start").alias("block_start"),
        )
    )


def ingest_batch(
    raw: DataFrame, batch_id: int, location: str, hits_dir: str, quarantine_dir: str
) -> None:
    """Type one micro-batch of raw lines and write its hits and quarantined lines."""
    numbered = number_lines(raw)
    lines = numbered.select(
        key_under(location, F.col("file_path")).alias("feed_file"), "line_no", "line"
    )
    # Binding the columns first measures the header rows and then joins them; kept, they are looked for once.
    headers = lines.where(F.col("line_no") == 1).persist()
    # Both writes read this, and neither needs the split fields or the header.
    classified = classify_lines(lines).drop("_fields", "_header").persist()
    try:
        hits = typed_hits(classified).withColumns(
            {"hit_date": hit_date_col(), "batch_id": F.lit(batch_id)}
        )
        hits = hits.hint("rebalance", F.col("hit_date"))
        (
            hits.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("hit_date", "batch_id")
            .parquet(hits_dir)
        )
        bad = classified.where(F.col("reason").isNotNull()).select(
            "feed_file", "line_no", "line", "reason", F.lit(batch_id).alias("batch_id")
        )
        (
            bad.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(quarantine_dir)
        )
    finally:
        classified.unpersist()
        headers.unpersist()


def start_feed_ingest(
    spark: SparkSession,
    location: str,
    checkpoint_dir: str,
    hits_dir: str,
    quarantine_dir: str,
    max_files_per_trigger: int = 8,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ingesting the feed location; returns the running query."""
    stream = feed_line_stream(spark, location, max_files_per_trigger)
    writer = (
        stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
            lambda batch, batch_id: ingest_batch(
                batch, batch_id, location, hits_dir, quarantine_dir
            )
        )
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingested_hits(spark: SparkSession, hits_dir: str) -> DataFrame:
    """The hits table written by the stream, without its partition columns."""
    return spark.read.parquet(hits_dir).drop("hit_date", "batch_id")
