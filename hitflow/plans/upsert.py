"""A standing totals table keyed by engine and keyword, kept up one day of arrivals at a time.

A batch is the hits that arrived on one UTC date (of ``received_at``). Merging writes only what the
batch adds: its revenue per key, in a new folder. A commit record, written last, names the folder
and the dates it covers. The table is the sum over the committed folders, one row per key, so a
failed merge changes nothing, a date already committed is skipped, and a restart resumes at the
first date not applied. :func:`compact_table` folds all folders into one from time to time, so
that reading does not grow with the table's age.

Only dates after the latest applied one and before a cut-off (today, by default) are read from the
hits, as a range on ``received_at`` that the scan can prune: adding a day costs that day, and a day
still under way is left for a later run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitflow.functions.dates import utc_day_col
from hitflow.operators.totals import KEYS, attributed_revenue
from hitflow.schema import OWN_SITE

# What a batch adds to each key.
SUMS_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in KEYS]
    + [T.StructField("revenue", T.LongType()), T.StructField("batch_day", T.DateType())]
)
# The name of a compaction's commit record ends like this; it replaces all records before it.
COMPACTED = ".all"


class Commit(NamedTuple):
    """A commit record: its name (the last date it covers), its folder and its dates."""

    name: str
    folder: str
    days: list[dt.date]


def _fs(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _commits(spark: SparkSession, table_dir: str) -> list[Commit]:
    """The records that make up the table, oldest first."""
    folder, fs = _fs(spark, f"{table_dir.rstrip('/')}/_commits")
    if not fs.exists(folder):
        return []
    paths = {status.getPath().getName(): status.getPath() for status in fs.listStatus(folder)}
    names = sorted(paths)
    since = max((k for k, name in enumerate(names) if name.endswith(COMPACTED)), default=0)
    found = []
    for name in names[since:]:
        stream = fs.open(paths[name])
        try:
            text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        path, *days = text.split("\n")
        found.append(Commit(name, path, [dt.date.fromisoformat(day) for day in days]))
    return found


def _commit(spark: SparkSession, table_dir: str, name: str, path: str, days: list[dt.date]) -> None:
    record, fs = _fs(spark, f"{table_dir.rstrip('/')}/_commits/{name}")
    out = fs.create(record, True)
    try:
        out.write(bytearray("\n".join([path, *(d.isoformat() for d in days)]).encode("utf-8")))
    finally:
        out.close()


def committed_batches(spark: SparkSession, table_dir: str) -> list[dt.date]:
    """Batch dates merged into the table, oldest first."""
    return sorted({day for commit in _commits(spark, table_dir) for day in commit.days})


def received_between(hits: DataFrame, first: dt.date | None, end: dt.date | None) -> DataFrame:
    """Hits received from the UTC date ``first`` up to, not including, ``end`` (None: no bound)."""
    def midnight(day: dt.date) -> F.Column:
        return F.lit(dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc))

    if first is not None:
        hits = hits.where(F.col("received_at") >= midnight(first))
    return hits if end is None else hits.where(F.col("received_at") < midnight(end))


def current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per key: revenue, and last_batch, the latest date that added to it."""
    root = table_dir.rstrip("/")
    rows = spark.createDataFrame([], SUMS_SCHEMA)
    for commit in _commits(spark, root):
        rows = rows.unionByName(spark.read.schema(SUMS_SCHEMA).parquet(f"{root}/{commit.folder}"))
    return rows.groupBy(*KEYS).agg(
        F.sum("revenue").cast("bigint").alias("revenue"), F.max("batch_day").alias("last_batch")
    )


def upsert_daily_batches(
    spark: SparkSession,
    hits: DataFrame,
    table_dir: str,
    own_site: str = OWN_SITE,
    before: dt.date | None = None,
) -> DataFrame:
    """Merge every arrival date of ``hits`` that is closed and not applied; return the table.

    before: the first date that is not closed; today in UTC by default. All pending dates are
    summed in one pass, each for itself, and committed together.
    """
    root = table_dir.rstrip("/")
    before = before or dt.datetime.now(dt.timezone.utc).date()
    applied = committed_batches(spark, root)
    first = applied[-1] + dt.timedelta(days=1) if applied else None
    pending = received_between(hits, first, before)
    pending = pending.withColumn("_seconds", F.unix_seconds("received_at"))
    sums = attributed_revenue(
        pending.withColumn("batch_day", utc_day_col("_seconds")), "batch_day", own_site=own_site
    )
    folder = f"batches/{uuid.uuid4().hex}"
    sums.select(SUMS_SCHEMA.names).write.parquet(f"{root}/{folder}")
    written = spark.read.schema(SUMS_SCHEMA).parquet(f"{root}/{folder}")
    days = sorted(row.batch_day for row in written.select("batch_day").distinct().collect())
    if days:
        _commit(spark, root, days[-1].isoformat(), folder, days)
    return current_table(spark, root)


def compact_table(spark: SparkSession, table_dir: str) -> None:
    """Fold all committed batches into one folder. Nothing is deleted; readers start from it."""
    root = table_dir.rstrip("/")
    days = committed_batches(spark, root)
    if days:
        folder = f"batches/{uuid.uuid4().hex}"
        table = current_table(spark, root).withColumnRenamed("last_batch", "batch_day")
        table.write.parquet(f"{root}/{folder}")
        _commit(spark, root, days[-1].isoformat() + COMPACTED, folder, days)
