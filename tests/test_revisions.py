"""Late hits against the first report, the files of the changed days, and lost lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hitflow.operators.totals import keyword_revenue_by_day, late_report_revisions, revised_reports
from hitflow.plans.tables import feed_lines, load_table, web_hits
from hitflow.sources.feed import lost_lines, reconcile_files


def test_revisions_agree_with_the_days_totals(spark, small_dir):
    hits = web_hits(spark, small_dir)
    revised = {tuple(row[:3]): row for row in late_report_revisions(revised_reports(hits)).collect()}
    totals = {tuple(row[:3]): row.revenue for row in keyword_revenue_by_day(hits).collect()}
    assert revised and all(totals[key] == row.revised_revenue for key, row in revised.items())
    assert all(row.late_orders > 0 for row in revised.values())


def test_every_landed_row_is_accounted_for(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    lines, landed = feed_lines(spark, data_dir), load_table(spark, data_dir, "landed_hits")
    files = reconcile_files(lines, landed)
    law = "landed_rows = data_lines - bad_lines - lost_lines + repeated_rows + stray_rows"
    assert files.where(f"not ({law})").isEmpty()
    lost = lost_lines(lines, landed)
    assert lost.columns == ["feed_file", "line_no", "line"]
    assert lost.count() == files.agg(F.sum("lost_lines")).first()[0] > 0
