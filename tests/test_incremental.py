"""Restarts and reruns of the incremental jobs: each file and each batch counts exactly once.

All hits here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from compare import rows_of_spark
from hitflow.operators.totals import revenue_by_engine_keyword
from hitflow.plans.tables import web_hits
from hitflow.plans.upsert import (
    committed_batches,
    compact_table,
    current_table,
    received_between,
    upsert_daily_batches,
)
from hitflow.schema import HIT_COLUMNS
from hitflow.streaming import feed_ingest
from hitflow.streaming.feed_ingest import ingested_hits, start_feed_ingest
from hitflow.streaming.keyword_revenue import (
    compact_totals,
    current_totals,
    latest_compaction,
    start_keyword_revenue,
)
from test_end_to_end import shop_hits, write_tsv

UTC = dt.timezone.utc


def hits_frame(spark, hits, received):
    """The hits as a DataFrame with text columns and a received_at per row."""
    rows = [tuple(h[c] for c in HIT_COLUMNS) + (r,) for h, r in zip(hits, received)]
    schema = ", ".join(f"{c} string" for c in HIT_COLUMNS) + ", received_at timestamp"
    return spark.createDataFrame(rows, schema)


def test_feed_ingest_takes_each_file_once_across_restarts(spark, workdir):
    landing = f"{workdir}/landing"
    out = {
        "checkpoint_dir": f"{workdir}/checkpoint",
        "hits_dir": f"{workdir}/hits",
        "quarantine_dir": f"{workdir}/quarantine",
    }
    hits = shop_hits()
    write_tsv(f"{landing}/d1/a.tsv", hits[:10])
    write_tsv(f"{landing}/d1/b.tsv", hits[10:30])
    with open(f"{landing}/d1/a.tsv.md5", "w") as handle:
        handle.write("made-up checksum, not a hit file\n")

    def run():
        start_feed_ingest(spark, landing, max_files_per_trigger=1, **out).awaitTermination()
        return ingested_hits(spark, out["hits_dir"])

    assert run().count() == 30

    bad = dict(hits[30], hit_time_gmt="12x")
    write_tsv(f"{landing}/d2/c.tsv", hits[30:40] + [bad])
    after_restart = run()
    assert after_restart.count() == 40
    assert after_restart.select("feed_file", "line_no").distinct().count() == 40
    quarantine = spark.read.parquet(out["quarantine_dir"]).collect()
    assert [(r["feed_file"], r["line_no"], r["reason"]) for r in quarantine] == [
        ("d2/c.tsv", 12, "bad_hit_time")
    ]

    # Nothing new: a third run changes nothing.
    assert rows_of_spark(run()) == rows_of_spark(after_restart)


def test_keyword_revenue_stream_resumes_from_its_checkpoint(spark, workdir):
    hits = shop_hits()
    received = [dt.datetime(2026, 3, 4, 12, tzinfo=UTC)] * len(hits)
    head = hits_frame(spark, hits[:25], received[:25])
    landing = f"{workdir}/landing"
    head.write.parquet(f"{landing}/part=1")
    schema = head.schema

    def run():
        stream = (
            spark.readStream.schema(schema)
            .option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", 1)
            .parquet(landing)
        )
        start_keyword_revenue(
            stream, f"{workdir}/checkpoint", f"{workdir}/totals"
        ).awaitTermination()
        return current_totals(spark, f"{workdir}/totals")

    first = run()
    assert rows_of_spark(first) == rows_of_spark(revenue_by_engine_keyword(head))

    table = f"{workdir}/totals"
    through = compact_totals(spark, table)
    assert through is not None and latest_compaction(spark, table) == through
    assert rows_of_spark(current_totals(spark, table)) == rows_of_spark(first)

    rest = hits_frame(spark, hits[25:], received[25:])
    rest.write.parquet(f"{landing}/part=2")
    expected = rows_of_spark(revenue_by_engine_keyword(head.unionByName(rest)))
    assert rows_of_spark(run()) == expected

    # A second compaction covers the later batches; the totals stay the same.
    assert compact_totals(spark, table) > through
    assert rows_of_spark(current_totals(spark, table)) == expected


def test_compaction_leaves_out_an_unfinished_batch(spark, workdir):
    table = f"{workdir}/totals"
    schema = "search_engine_domain string, search_keyword string, revenue long"
    for batch, revenue in ((0, 10), (1, 25)):
        row = spark.createDataFrame([("seekly", "lamp", revenue)], schema)
        row.write.parquet(f"{table}/batches/batch_id={batch}")
    os.remove(f"{table}/batches/batch_id=1/_SUCCESS")  # as if its write were still under way
    assert compact_totals(spark, table) == 0
    assert latest_compaction(spark, table) == 0


def test_feed_ingest_stopped_within_a_batch(spark, workdir, monkeypatch):
    landing = f"{workdir}/landing"
    out = [f"{workdir}/{name}" for name in ("checkpoint", "hits", "quarantine")]
    write_tsv(f"{landing}/a b+c.tsv", shop_hits()[:20])
    write_tsv(f"{landing}/old.tsv", shop_hits()[20:30])
    ten_days = 10 * 86400
    os.utime(f"{landing}/old.tsv", (os.path.getmtime(landing) - ten_days,) * 2)
    whole = feed_ingest.ingest_batch

    def stopped(*args):
        whole(*args)
        raise RuntimeError("stopped after the write, before the batch was marked as done")

    monkeypatch.setattr(feed_ingest, "ingest_batch", stopped)
    with pytest.raises(Exception, match="stopped after the write"):
        start_feed_ingest(spark, landing, *out).awaitTermination()
    monkeypatch.setattr(feed_ingest, "ingest_batch", whole)
    start_feed_ingest(spark, landing, *out).awaitTermination()
    rows = ingested_hits(spark, out[1]).groupBy("feed_file").count().collect()
    assert {r.feed_file: r["count"] for r in rows} == {"a b+c.tsv": 20, "old.tsv": 10}


def test_feed_ingest_looks_for_headers_once(spark, workdir, monkeypatch):
    """A batch scans its lines for the headers once, and keeps nothing when it is done."""
    write_tsv(f"{workdir}/landing/a.tsv", shop_hits()[:20])
    write_tsv(f"{workdir}/landing/b.tsv", shop_hits()[20:30], columns=HIT_COLUMNS[::-1])
    open(f"{workdir}/landing/empty.tsv", "w").close()
    plans, classify = [], feed_ingest.classify_lines

    def noted(lines):
        classified = classify(lines)
        plans.append(classified._jdf.queryExecution().withCachedData().toString())
        return classified

    monkeypatch.setattr(feed_ingest, "classify_lines", noted)
    kept = spark.sparkContext._jsc.getPersistentRDDs().size()
    out = [f"{workdir}/{name}" for name in ("checkpoint", "hits", "quarantine")]
    start_feed_ingest(spark, f"{workdir}/landing", *out).awaitTermination()
    assert [plan.count("InMemoryRelation") for plan in plans] == [1]
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == kept
    rows = ingested_hits(spark, out[1]).groupBy("feed_file").count().collect()
    assert {r.feed_file: r["count"] for r in rows} == {"a.tsv": 20, "b.tsv": 10}


def test_upsert_applies_each_closed_day_once(spark, workdir):
    hits = shop_hits()
    days = [dt.datetime(2026, 3, d, 10, tzinfo=UTC) for d in (1, 2, 4)]
    frame = hits_frame(spark, hits, [days[i % 3] for i in range(len(hits))])
    expected = set(rows_of_spark(revenue_by_engine_keyword(frame)))

    # On March 2nd that day is still open: its hits so far wait for the day to end.
    table = f"{workdir}/totals"
    so_far = frame.where("received_at < '2026-03-03'").limit(20)
    upsert_daily_batches(spark, so_far, table, before=dt.date(2026, 3, 2))
    assert committed_batches(spark, table) == [dt.date(2026, 3, 1)]

    table = f"{workdir}/resumed"
    upsert_daily_batches(spark, frame, table, before=dt.date(2026, 3, 2))
    final = rows_of_spark(upsert_daily_batches(spark, frame, table))
    assert {row[:3] for row in final} == expected
    applied = [dt.date(2026, 3, 1), dt.date(2026, 3, 2), dt.date(2026, 3, 4)]
    assert committed_batches(spark, table) == applied
    assert rows_of_spark(upsert_daily_batches(spark, frame, table)) == final

    compact_table(spark, table)
    assert rows_of_spark(current_table(spark, table)) == final
    assert committed_batches(spark, table) == applied


def test_upsert_reads_only_pending_days(spark, small_dir):
    hits = received_between(web_hits(spark, small_dir), dt.date(2026, 3, 9), dt.date(2026, 3, 10))
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = hits._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(received_at" in plan and "LessThan(received_at" in plan
