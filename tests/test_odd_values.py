"""Values at the edge of the rules, all made up for the tests: each has a defined result."""

from __future__ import annotations

import pytest

from hitflow.functions.extract import engine_col
from hitflow.operators.attribution import attributed_orders
from hitflow.operators.quality import REDO_SUFFIX, redelivered_hits
from hitflow.operators.totals import revenue_rollup
from hitflow.schema import HIT_COLUMNS
from hitflow.sources import feed

ORDER = {"pagename": "Order Complete", "product_list": "Gear;A;1;5;"}
SEARCH = "http://www.seekly.example/search?q=lamp&x=1"


def orders(spark, *rows):
    names = ("pagename", "product_list", "referrer")
    values = [tuple({**ORDER, **row}[name] for name in names) for row in rows]
    return spark.createDataFrame(values, ", ".join(f"{name} string" for name in names))


def feed_file(spark, header, *rows):
    lines = ["\t".join(header), *("\t".join(row) for row in rows)]
    numbered = [("a.tsv", k, line) for k, line in enumerate(lines, 1)]
    return spark.createDataFrame(numbered, "feed_file string, line_no int, line string")


def test_hit_time_in_microseconds_lands_without_a_date(spark, workdir):
    rows = [[time] + ["x"] * 11 for time in ("1772643900", "1772643900000000")]
    feed.write_ingest(feed_file(spark, HIT_COLUMNS, *rows), workdir)
    times = {row.hit_time_gmt for row in feed.ingested_hits(spark, workdir).collect()}
    assert times == {1772643900, 1772643900000000}


def test_redelivered_hit_without_a_time_finds_its_original(spark):
    columns = ", ".join(f"{name} string" for name in HIT_COLUMNS[1:])
    rows = [
        (time, *[page] * 11, file, None)
        for time, page, file in [
            (None, "a", "1.tsv"),
            (None, "a", f"1{REDO_SUFFIX}"),
            (None, "b", f"1{REDO_SUFFIX}"),
            (5, "c", "1.tsv"),
            (5, "c", f"1{REDO_SUFFIX}"),
        ]
    ]
    kind = f"hit_time_gmt long, {columns}, feed_file string, received_at timestamp"
    found = redelivered_hits(spark.createDataFrame(rows, kind)).collect()
    assert {row.pagename: row.original_found for row in found} == {"a": True, "b": False, "c": True}


def test_quoted_header_binds(spark):
    lines = feed_file(spark, [f'"{name}"' for name in HIT_COLUMNS], [f"v{k}" for k in range(12)])
    row = feed.scan_hits_tsv(lines).first()
    assert [row[name] for name in HIT_COLUMNS] == [f"v{k}" for k in range(12)]
    assert feed.feed_file_summary(lines).first().missing_columns == []


def test_engine_across_line_terminators(spark):
    df = spark.createDataFrame([("http://www.see\nkly.example/a/",)], "referrer string")
    assert df.select(engine_col()).first()[0] == "see\nkly"


@pytest.mark.parametrize(
    ("reason", "row"),
    [
        ("bad_referrer", {"referrer": "http://localhost"}),
        ("no_keyword", {"referrer": "http://www.seekly.example/"}),
        ("bad_product_list", {"referrer": SEARCH, "product_list": "Gear;A;1;x;"}),
    ],
)
def test_fail_mode_names_the_reason(spark, reason, row):
    hits = orders(spark, {"referrer": SEARCH}, row)
    assert attributed_orders(hits).count() == 1
    with pytest.raises(Exception, match=reason):
        attributed_orders(hits, on_error="fail").collect()


def test_rollup_without_attributed_orders_has_a_total(spark):
    hits = orders(spark, {"referrer": "https://www.myshop.example/cart/"})
    assert [tuple(row) for row in revenue_rollup(hits).collect()] == [("all", None, None, 0, 0)]
