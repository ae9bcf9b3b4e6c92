"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from compare import difference, duckdb_over, rows_of_duckdb, rows_of_spark
from hitflow.plans import jobs
from hitflow.plans import reference_sql as ref

# (job, its reference SQL); both read the landed tables of one folder.
CASES = [
    (jobs.referrer_engine, ref.REFERRER_ENGINE_SQL),
    (jobs.referrer_query_term, ref.REFERRER_QUERY_TERM_SQL),
    (jobs.keyword_decode, ref.KEYWORD_DECODE_SQL),
    (jobs.product_amounts, ref.PRODUCT_AMOUNTS_SQL),
    (jobs.order_revenue, ref.ORDER_REVENUE_SQL),
    (jobs.completed_orders, ref.COMPLETED_ORDERS_SQL),
    (jobs.external_orders, ref.EXTERNAL_ORDERS_SQL),
    (jobs.attributed_orders, ref.ATTRIBUTED_ORDERS_SQL),
    (jobs.lowercase_keys, ref.LOWERCASE_KEYS_SQL),
    (jobs.malformed_orders, ref.MALFORMED_ORDERS_SQL),
    (jobs.revenue_by_engine_keyword, ref.REVENUE_BY_ENGINE_KEYWORD_SQL),
    (jobs.sql_over_attributed, ref.SQL_OVER_ATTRIBUTED_SQL),
    (jobs.revenue_by_engine, ref.REVENUE_BY_ENGINE_SQL),
    (jobs.revenue_by_keyword, ref.REVENUE_BY_KEYWORD_SQL),
    (jobs.keyword_revenue_by_day, ref.KEYWORD_REVENUE_BY_DAY_SQL),
    (jobs.keyword_orders_and_revenue, ref.KEYWORD_ORDERS_AND_REVENUE_SQL),
    (jobs.malformed_reason_counts, ref.MALFORMED_REASON_COUNTS_SQL),
    (jobs.top_keywords_per_engine, ref.TOP_KEYWORDS_PER_ENGINE_SQL),
    (jobs.keyword_revenue_share, ref.KEYWORD_REVENUE_SHARE_SQL),
    (jobs.revenue_rollup, ref.REVENUE_ROLLUP_SQL),
    (jobs.keyword_case_variants, ref.KEYWORD_CASE_VARIANTS_SQL),
    (jobs.engine_label_hosts, ref.ENGINE_LABEL_HOSTS_SQL),
    (jobs.attribution_funnel, ref.ATTRIBUTION_FUNNEL_SQL),
    (jobs.order_outcomes_by_engine, ref.ORDER_OUTCOMES_BY_ENGINE_SQL),
    (jobs.keyword_revenue_by_arrival_day, ref.KEYWORD_REVENUE_BY_ARRIVAL_DAY_SQL),
    (jobs.sort_by_revenue, ref.SORT_BY_REVENUE_SQL),
    (jobs.revenue_decimal, ref.REVENUE_DECIMAL_SQL),
    (jobs.report_columns, ref.REPORT_COLUMNS_SQL),
    (jobs.top_report_rows, ref.TOP_REPORT_ROWS_SQL),
    (jobs.write_report_tsv, ref.WRITE_REPORT_TSV_SQL),
    (jobs.publish_dated_report, ref.PUBLISH_DATED_REPORT_SQL),
    (jobs.read_published_report, ref.READ_PUBLISHED_REPORT_SQL),
    (jobs.duplicate_order_hits, ref.DUPLICATE_ORDER_HITS_SQL),
    (jobs.landing_file_stats, ref.LANDING_FILE_STATS_SQL),
    (jobs.redelivered_hits, ref.REDELIVERED_HITS_SQL),
    (jobs.arrival_lag_profile, ref.ARRIVAL_LAG_PROFILE_SQL),
    (jobs.parse_date_time, ref.PARSE_DATE_TIME_SQL),
    (jobs.scan_input_location, ref.SCAN_INPUT_LOCATION_SQL),
    (jobs.scan_hits_tsv, ref.SCAN_HITS_TSV_SQL),
    (jobs.feed_bad_lines, ref.FEED_BAD_LINES_SQL),
    (jobs.feed_file_summary, ref.FEED_FILE_SUMMARY_SQL),
    (jobs.hits_ingest, ref.HITS_INGEST_SQL),
    (jobs.union_inputs, ref.UNION_INPUTS_SQL),
    (jobs.search_keyword_performance, ref.SEARCH_KEYWORD_PERFORMANCE_SQL),
    (jobs.search_product_revenue, ref.SEARCH_PRODUCT_REVENUE_SQL),
    (jobs.last_search_revenue, ref.LAST_SEARCH_REVENUE_SQL),
    (jobs.search_visit_funnel, ref.SEARCH_VISIT_FUNNEL_SQL),
    (jobs.returning_buyers_by_search, ref.RETURNING_BUYERS_BY_SEARCH_SQL),
    (jobs.products_bought_together, ref.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (jobs.late_report_revisions, ref.LATE_REPORT_REVISIONS_SQL),
    (jobs.feed_file_reconciliation, ref.FEED_FILE_RECONCILIATION_SQL),
    (jobs.keyword_revenue_upsert, ref.KEYWORD_REVENUE_UPSERT_SQL),
]

# The smallest scale, and the small copy with nulls, repeated rows and repeated keys.
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    con = duckdb_over(data_dir)
    assert not difference(rows_of_spark(job(spark, data_dir)), rows_of_duckdb(con, sql))
