"""The one-pass ingest table holds the typed hits and the quarantine of the same lines."""

from __future__ import annotations

from compare import rows_of_spark
from hitflow.plans.tables import feed_lines
from hitflow.sources import feed


def test_both_sides_match_the_separate_jobs(spark, data_root, workdir):
    lines = feed_lines(spark, f"{data_root}/odd")
    table = f"{workdir}/ingest"
    feed.write_ingest(lines, table)
    assert rows_of_spark(feed.ingested_hits(spark, table)) == rows_of_spark(feed.hits_ingest(lines))
    assert rows_of_spark(feed.quarantined_lines(spark, table)) == rows_of_spark(
        feed.feed_bad_lines(lines)
    )
