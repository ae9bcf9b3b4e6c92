"""The whole job: from delivered hit files to the published dated report.

1. Choose the input objects (key ends '.tsv'); fail when there are none.
2. Read every chosen file, binding columns by its own header.
3. Attribute completed orders to the engine and keyword of their own referrer.
4. Sum revenue per lower-cased engine and keyword, order, number and cast to decimal(10,0).
5. Publish one dated tab-separated file, replacing an earlier one of the same date.

With ``on_error='fail'`` (the default) the first malformed order aborts the run, naming its
reason, before anything is published; ``'skip'`` leaves malformed orders out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hitflow.operators.report import report_columns
from hitflow.operators.totals import attributed_revenue
from hitflow.schema import ORDER_PAGE, OWN_SITE, REPORT_NAME
from hitflow.sources.feed import (
    is_input_key,
    list_feed_objects,
    read_feed_location,
    require_inputs,
    scan_hits_tsv,
    select_input_objects,
)
from hitflow.sources.report_files import publish_dated_report


def keyword_performance_report(
    objects: DataFrame,
    lines: DataFrame,
    own_site: str = OWN_SITE,
    order_page: str = ORDER_PAGE,
    on_error: str = "fail",
) -> DataFrame:
    """The typed, positioned report from a feed listing and the lines of its files."""
    require_inputs(select_input_objects(objects))
    hits = scan_hits_tsv(lines.where(is_input_key("feed_file")))
    totals = attributed_revenue(
        hits, order_page=order_page, own_site=own_site, on_error=on_error
    )
    return report_columns(totals)


def search_keyword_performance(
    objects: DataFrame,
    lines: DataFrame,
    out_dir: str,
    run_date: dt.date | str | None = None,
    report_name: str = REPORT_NAME,
    own_site: str = OWN_SITE,
    order_page: str = ORDER_PAGE,
    on_error: str = "fail",
) -> tuple[DataFrame, str]:
    """Build the report and publish it under ``out_dir``; return the report and the file path.

    The report is materialised once (its numbering checkpoints the sorted totals), so the
    published file and the returned rows are the same computation. A run where no order
    qualifies still publishes a header-only file.
    """
    report = keyword_performance_report(objects, lines, own_site, order_page, on_error)
    path = publish_dated_report(report, out_dir, report_name, run_date)
    return report, path


def search_keyword_performance_at(
    spark: SparkSession,
    location: str,
    out_dir: str,
    run_date: dt.date | str | None = None,
    **options,
) -> tuple[DataFrame, str]:
    """The whole job over a feed location on any Hadoop file system (HDFS, S3A, local)."""
    objects = list_feed_objects(spark, location)
    lines = read_feed_location(spark, location)
    return search_keyword_performance(objects, lines, out_dir, run_date, **options)
