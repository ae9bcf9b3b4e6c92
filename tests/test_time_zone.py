"""Jobs that work with days and times give the same rows whatever the session time zone."""

from __future__ import annotations

import pytest

from compare import difference, duckdb_over, rows_of_duckdb, rows_of_spark
from hitflow.plans import jobs
from hitflow.plans import reference_sql as ref

CASES = [
    (jobs.keyword_revenue_by_day, ref.KEYWORD_REVENUE_BY_DAY_SQL),
    (jobs.keyword_revenue_by_arrival_day, ref.KEYWORD_REVENUE_BY_ARRIVAL_DAY_SQL),
    (jobs.arrival_lag_profile, ref.ARRIVAL_LAG_PROFILE_SQL),
    (jobs.parse_date_time, ref.PARSE_DATE_TIME_SQL),
    (jobs.hits_ingest, ref.HITS_INGEST_SQL),
    (jobs.keyword_revenue_upsert, ref.KEYWORD_REVENUE_UPSERT_SQL),
]


@pytest.mark.parametrize("zone", ["Asia/Kolkata", "America/Los_Angeles"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_same_rows_in_other_zones(spark, data_root, zone, job, sql):
    data_dir = f"{data_root}/odd"
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = rows_of_spark(job(spark, data_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert not difference(got, rows_of_duckdb(duckdb_over(data_dir), sql))
