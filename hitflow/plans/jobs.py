"""Every job as a function of (spark, data_dir) over the landed tables in ``data_dir``.

``data_dir`` holds ``web_hits``, ``feed_lines`` and ``feed_objects`` as Parquet. Jobs that
write files put them in a new folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitflow.functions.extract import engine_col, keyword_col, product_amounts_col, query_term_col
from hitflow.functions.extract import revenue_col
from hitflow.operators import attribution, baskets, privacy, quality, report, totals, visits
from hitflow.plans import keyword_performance
from hitflow.plans.tables import feed_lines, feed_objects, load_table, web_hits
from hitflow.session import scratch_path
from hitflow.sources import feed, report_files

ATTRIBUTED_VIEW = "revenue_data"

# The revenue question over the attributed-orders view.
REVENUE_BY_ENGINE_KEYWORD_VIEW_SQL = f"""
SELECT search_engine_domain, search_keyword, CAST(SUM(revenue) AS BIGINT) AS revenue
FROM {ATTRIBUTED_VIEW}
GROUP BY search_engine_domain, search_keyword
"""


def _totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.revenue_by_engine_keyword(web_hits(spark, data_dir))


# Extraction, one row per hit ---------------------------------------------------------------


def referrer_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hit's referrer with its engine label, case kept."""
    return web_hits(spark, data_dir).select("referrer", engine_col("referrer").alias("engine"))


def referrer_query_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hit's referrer with its first usable q/p term, still encoded."""
    return web_hits(spark, data_dir).select("referrer", query_term_col("referrer").alias("term"))


def keyword_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hit's referrer with its decoded keyword, case kept."""
    return web_hits(spark, data_dir).select("referrer", keyword_col("referrer").alias("keyword"))


def product_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product of every hit with a product list: list, position and amount text."""
    hits = web_hits(spark, data_dir).where(F.col("product_list").isNotNull())
    return hits.select(
        "product_list", F.posexplode(product_amounts_col("product_list")).alias("pos", "amount")
    )


def order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hit's product list with its integer revenue (NULL when unreadable)."""
    return web_hits(spark, data_dir).select(
        "product_list", revenue_col("product_list").alias("revenue")
    )


# Attribution ---------------------------------------------------------------------------------


def completed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.completed_orders(web_hits(spark, data_dir))


def external_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.external_orders(web_hits(spark, data_dir))


def attributed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.attributed_orders(web_hits(spark, data_dir))


def lowercase_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.lowercase_keys(web_hits(spark, data_dir))


def malformed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.malformed_orders(web_hits(spark, data_dir))


# Totals --------------------------------------------------------------------------------------


def revenue_by_engine_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    return _totals(spark, data_dir)


def sql_over_attributed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The revenue question answered in SQL over the session view ``revenue_data``."""
    attribution.attributed_orders(web_hits(spark, data_dir)).createOrReplaceTempView(
        ATTRIBUTED_VIEW
    )
    return spark.sql(REVENUE_BY_ENGINE_KEYWORD_VIEW_SQL)


def revenue_by_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.revenue_by_engine(web_hits(spark, data_dir))


def revenue_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.revenue_by_keyword(web_hits(spark, data_dir))


def keyword_revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.keyword_revenue_by_day(web_hits(spark, data_dir))


def keyword_orders_and_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.keyword_orders_and_revenue(web_hits(spark, data_dir))


def malformed_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.malformed_reason_counts(web_hits(spark, data_dir))


def top_keywords_per_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.top_keywords_per_engine(web_hits(spark, data_dir))


def keyword_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.keyword_revenue_share(web_hits(spark, data_dir))


def approx_distinct_keywords_by_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.approx_distinct_keywords_by_engine(web_hits(spark, data_dir))


def approx_order_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.approx_order_revenue_quantiles(web_hits(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.revenue_rollup(web_hits(spark, data_dir))


def keyword_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.keyword_case_variants(web_hits(spark, data_dir))


def engine_label_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.engine_label_hosts(web_hits(spark, data_dir))


def attribution_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.attribution_funnel(web_hits(spark, data_dir))


def order_outcomes_by_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.order_outcomes_by_engine(web_hits(spark, data_dir))


def keyword_revenue_by_arrival_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.keyword_revenue_by_arrival_day(web_hits(spark, data_dir))


def search_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.search_product_revenue(web_hits(spark, data_dir))


def last_search_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.last_search_revenue(web_hits(spark, data_dir))


def search_visit_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.search_visit_funnel(web_hits(spark, data_dir))


def returning_buyers_by_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.returning_buyers_by_search(web_hits(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.products_bought_together(web_hits(spark, data_dir))


def pseudonymous_hits(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """The hit log under pseudonyms. Without a secret, each run draws a new one that nobody keeps."""
    return privacy.pseudonymous_hits(web_hits(spark, data_dir), secret or secrets.token_hex())


# Report --------------------------------------------------------------------------------------


def sort_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.sort_by_revenue(_totals(spark, data_dir))


def revenue_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.revenue_decimal(_totals(spark, data_dir))


def report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.report_columns(_totals(spark, data_dir))


def top_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.top_report_rows(_totals(spark, data_dir))


def write_report_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report as part files to a new folder, and return their data lines."""
    out_dir = scratch_path(spark, "report_parts")
    report_files.write_report_tsv(report.report_columns(_totals(spark, data_dir)), out_dir)
    header = "\t".join(report_files.REPORT_HEADER)
    return spark.read.text(out_dir).where(F.col("value") != header).select(
        F.col("value").alias("line")
    )


def publish_dated_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report as one dated file in a new folder, and return its lines."""
    out_dir = scratch_path(spark, "published")
    path = report_files.publish_dated_report(
        report.report_columns(_totals(spark, data_dir)), out_dir
    )
    return report_files.published_lines(spark, path)


def read_published_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report, then read the published file back into typed rows."""
    out_dir = scratch_path(spark, "published")
    path = report_files.publish_dated_report(
        report.report_columns(_totals(spark, data_dir)), out_dir
    )
    return report_files.read_published_report(spark, path)


def late_report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the rerun of each day that late hits change; return the lines that differ."""
    reports = scratch_path(spark, "revised_reports")
    totals.revised_reports(web_hits(spark, data_dir)).write.parquet(reports)
    reports = spark.read.parquet(reports)
    revisions = totals.late_report_revisions(reports)
    changed = reports.join(revisions.select("day").distinct(), "day", "left_semi")
    report_files.publish_daily_reports(
        changed.withColumn("revenue", F.col("revised_revenue")), scratch_path(spark, "published")
    )
    return revisions


# Feed files ----------------------------------------------------------------------------------


def scan_input_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.require_inputs(feed.select_input_objects(feed_objects(spark, data_dir)))


def scan_hits_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.scan_hits_tsv(feed_lines(spark, data_dir))


def feed_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_file_summary(feed_lines(spark, data_dir))


def feed_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    feed.require_inputs(feed.select_input_objects(feed_objects(spark, data_dir)))
    return feed.feed_bad_lines(feed_lines(spark, data_dir))


def hits_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed hits and the quarantine in one pass; return the typed hits of the table."""
    feed.require_inputs(feed.select_input_objects(feed_objects(spark, data_dir)))
    table = scratch_path(spark, "ingest")
    feed.write_ingest(feed_lines(spark, data_dir), table)
    return feed.ingested_hits(spark, table)


def feed_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the list of lost lines to a new folder; return each file's counts."""
    lines, landed = feed_lines(spark, data_dir), load_table(spark, data_dir, "landed_hits")
    feed.lost_lines(lines, landed).write.parquet(scratch_path(spark, "lost_lines"))
    return feed.reconcile_files(lines, landed)


def union_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed orders of every '.tsv' file, each read by its own header, all rows kept."""
    lines = feed_lines(spark, data_dir).where(feed.is_input_key("feed_file"))
    attributed = attribution.attributed_with_raw(feed.scan_hits_tsv(lines))
    return attributed.select("feed_file", "search_engine_domain", "search_keyword", "revenue")


def search_keyword_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job over the landed feed, malformed orders skipped; publishes the dated file."""
    result, _ = keyword_performance.search_keyword_performance(
        feed_objects(spark, data_dir),
        feed_lines(spark, data_dir),
        scratch_path(spark, "published"),
        on_error="skip",
    )
    return result


# Hit-log quality -----------------------------------------------------------------------------


def duplicate_order_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_order_hits(web_hits(spark, data_dir))


def landing_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.landing_file_stats(web_hits(spark, data_dir))


def redelivered_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.redelivered_hits(web_hits(spark, data_dir))


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.arrival_lag_profile(web_hits(spark, data_dir))


def parse_date_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.parse_date_time(web_hits(spark, data_dir))


# Standing totals -----------------------------------------------------------------------------


def keyword_revenue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each arrival day of the hit log into a new totals table; return the final table."""
    from hitflow.plans.upsert import upsert_daily_batches

    return upsert_daily_batches(spark, web_hits(spark, data_dir), scratch_path(spark, "upsert"))
