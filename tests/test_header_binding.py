"""Binding data lines to their file's header gives the same rows by broadcast or by shuffle."""

from __future__ import annotations

from compare import rows_of_spark
from hitflow.plans.tables import feed_lines
from hitflow.sources import feed


def test_shuffle_join_matches_broadcast(spark, data_root):
    lines = feed_lines(spark, f"{data_root}/odd")
    columns = ["feed_file", "line_no", "_fields", "_header"]
    broadcast = feed.bind_lines(lines).select(*columns)
    assert "BroadcastHashJoin" in broadcast._jdf.queryExecution().executedPlan().toString()
    expected = rows_of_spark(broadcast)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = feed.bind_lines(lines, broadcast_bytes=-1).select(*columns)
        assert "BroadcastHashJoin" not in shuffled._jdf.queryExecution().executedPlan().toString()
        assert rows_of_spark(shuffled) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert feed.header_bytes(lines) > 0
