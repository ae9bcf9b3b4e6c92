"""Checks on the landed hit log: repeats, redeliveries, late arrivals and text times.

These explain differences in the revenue totals: exact repeats and redelivered hits both count
as orders in the report, and late rows count on their hit day, not their arrival day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitflow.functions.dates import (
    date_time_format_col,
    parse_date_time_col,
    utc_day_col,
    wall_seconds_col,
)
from hitflow.operators.attribution import completed_orders
from hitflow.schema import HIT_COLUMNS, LANDING_COLUMNS, ORDER_PAGE, REDO_SUFFIX


# Distinct hit times are broadcast up to this number (8 bytes each), and joined by shuffle beyond.
BROADCAST_TIMES = 2_000_000


def duplicate_order_hits(hits: DataFrame, order_page: str = ORDER_PAGE) -> DataFrame:
    """Completed-order rows delivered more than once, identical in every column, with copies.

    Grouping treats NULLs as equal. A redelivery differs in feed_file and received_at, so it
    forms its own group.
    """
    columns = [*HIT_COLUMNS, *LANDING_COLUMNS]
    return (
        completed_orders(hits, order_page)
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("hit_time_gmt", "feed_file", "received_at", "referrer", "product_list", "copies")
    )


def is_redo_col() -> F.Column:
    return F.col("feed_file").endswith(REDO_SUFFIX)


def landing_file_stats(hits: DataFrame, order_page: str = ORDER_PAGE) -> DataFrame:
    """Per landing file: rows, orders, hit-time and arrival ranges, and whether it is a redo."""
    return hits.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("pagename") == F.lit(order_page)).alias("orders"),
        F.min("hit_time_gmt").alias("min_hit_time"),
        F.max("hit_time_gmt").alias("max_hit_time"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.first(is_redo_col()).alias("redo"),
    )


def hit_fingerprint_col() -> F.Column:
    """SHA-256 of the twelve hit columns, as 32 bytes.

    The columns are encoded as one JSON object first: strings are escaped and a NULL column
    is left out while its name marks every present one, so two rows share an encoding only
    when they are equal column by column (NULL equal to NULL).
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*HIT_COLUMNS)), 256))


def redelivered_hits(hits: DataFrame) -> DataFrame:
    """Rows of redelivery files, with whether a first delivery of the same hit is present.

    Only first deliveries with a hit time that was delivered again can match (NULL equal to NULL); the
    others are left out before anything is computed for them. Rows are matched by a fingerprint of their twelve hit columns, so the originals move
    through the shuffle as 32-byte fingerprints, reduced to distinct values in each task
    first, rather than as whole rows. The redelivery rows keep only the columns reported.
    """
    fingerprint = hit_fingerprint_col()
    redo = hits.where(is_redo_col()).select(
        "hit_time_gmt", "feed_file", "received_at", "pagename", fingerprint.alias("_fp")
    )
    times = hits.where(is_redo_col()).select(F.col("hit_time_gmt").alias("_time")).distinct()
    if times.count() <= BROADCAST_TIMES:
        times = F.broadcast(times)
    originals = (
        hits.where(~is_redo_col())
        .join(times, F.col("hit_time_gmt").eqNullSafe(F.col("_time")), "left_semi")
        .select(fingerprint.alias("_fp"))
        .distinct()
        .withColumn("_found", F.lit(True))
    )
    return redo.join(originals, "_fp", "left").select(
        "hit_time_gmt",
        "feed_file",
        "received_at",
        "pagename",
        F.coalesce(F.col("_found"), F.lit(False)).alias("original_found"),
    )


def arrival_lag_profile(hits: DataFrame) -> DataFrame:
    """Per UTC hit day: rows, rows over one hour and one day late, and the largest lag (seconds)."""
    lag = F.unix_seconds(F.col("received_at")) - F.col("hit_time_gmt")
    return (
        hits.withColumns({"day": utc_day_col("hit_time_gmt"), "_lag": lag})
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_lag") > 3600).alias("late_1h"),
            F.count_if(F.col("_lag") > 86400).alias("late_1d"),
            F.max("_lag").alias("max_lag"),
        )
    )


def parse_date_time(hits: DataFrame) -> DataFrame:
    """Each hit's text time parsed, and whether it agrees with the epoch hit time.

    The first format must agree to the second, the second format to the minute (its epoch
    time truncated to the minute); ``agrees`` is NULL when the text does not parse.
    """
    text = F.col("date_time")
    parsed = parse_date_time_col(text)
    epoch = F.col("hit_time_gmt")
    minute = epoch - F.pmod(epoch, F.lit(60))
    return hits.select(
        "hit_time_gmt",
        "date_time",
        parsed.alias("parsed"),
    ).withColumn(
        "agrees",
        F.when(
            F.col("parsed").isNotNull(),
            F.when(
                date_time_format_col(text) == "iso", wall_seconds_col(F.col("parsed")) == epoch
            ).otherwise(wall_seconds_col(F.col("parsed")) == minute),
        ),
    )
