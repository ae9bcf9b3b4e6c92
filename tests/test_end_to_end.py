"""The whole job over hit files on disk: known totals, empty report, errors and reruns.

All hits here are invented for the tests, and the expected totals are worked out by hand.
"""

from __future__ import annotations

import os

import pytest

from hitflow.plans.keyword_performance import search_keyword_performance_at
from hitflow.schema import HIT_COLUMNS
from hitflow.sources.feed import NoInputError

SHOP = "https://www.myshop.example/cart/"


def _hit(pagename, amount, referrer, date_time="3/4/2026 17:05"):
    products = "" if amount is None else f"Gear;A;1;{amount};"
    values = {
        "hit_time_gmt": "1772643900",
        "date_time": date_time,
        "user_agent": '"agent (a, b)"',
        "ip": "10.0.0.1",
        "event_list": "1" if pagename == "Order Complete" else "",
        "geo_city": "Dover",
        "geo_region": "DE",
        "geo_country": "US",
        "pagename": pagename,
        "page_url": "https://www.myshop.example/",
        "product_list": products,
        "referrer": referrer,
    }
    return values


def _search(engine, term):
    return f"http://www.{engine}.example/search?q={term}&x=1"


def shop_hits():
    """43 hits; seekly sells 45 + 12 * 30 with one keyword, askwho 60 + 6 * 25 with another."""
    hits = [_hit("Order Complete", a, SHOP) for a in (75, 15, 120)]
    hits += [_hit("Home", None, "http://www.myshop.example")] * 2
    hits.append(_hit("Order Complete", 45, _search("seekly", "Desk+Fan")))
    hits += [_hit("Order Complete", 30, _search("seekly", "desk+fan"))] * 12
    hits.append(_hit("Order Complete", 60, _search("askwho", "Tea%20Kettle")))
    hits += [_hit("Order Complete", 25, _search("askwho", "tea+kettle"))] * 6
    hits.append(_hit("Order Complete", "", _search("lookabout", "rug")))
    hits += [_hit("Shopping Cart", None, _search("seekly", "lamp"))] * 17
    return hits


def unsearched_hits():
    """Orders, but none that a search engine brought."""
    return shop_hits()[:5] + [_hit("Order Complete", 40, SHOP)] * 2


def write_tsv(path, hits, columns=HIT_COLUMNS, line_end="\r\n"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    lines = ["\t".join(columns)] + ["\t".join(h[c] for c in columns) for h in hits]
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write("".join(line + line_end for line in lines))


def visible_files(folder):
    """Names in ``folder``, without the hidden checksum files of the local file system."""
    return sorted(n for n in os.listdir(folder) if not n.startswith("."))


def read_lines(path):
    with open(path, encoding="utf-8", newline="") as handle:
        return handle.read().split("\n")


HEADER = "Search Engine Domain\tSearch Keyword\tRevenue"


def test_report_of_known_hits(spark, workdir):
    feed = f"{workdir}/feed"
    write_tsv(f"{feed}/2026-03-04/hits.tsv", shop_hits())
    write_tsv(f"{feed}/2026-03-04/hits.TSV", shop_hits())  # wrong suffix: not input
    write_tsv(f"{feed}/2026-03-04/hits.tsv.txt", shop_hits())  # not input either
    open(f"{feed}/2026-03-04/hits.tsv.done", "w").close()
    report, path = search_keyword_performance_at(spark, feed, f"{workdir}/out", "2026-03-05")
    rows = [tuple(r) for r in report.orderBy("position").collect()]
    assert [(p, e, k, int(v)) for p, e, k, v in rows] == [
        (1, "seekly", "desk fan", 405),
        (2, "askwho", "tea kettle", 210),
        (3, "lookabout", "rug", 0),
    ]
    assert path.endswith("/2026-03-05_SearchKeywordPerformance.tab")
    assert read_lines(path) == [
        HEADER, "seekly\tdesk fan\t405", "askwho\ttea kettle\t210", "lookabout\trug\t0", ""
    ]
    assert visible_files(f"{workdir}/out") == ["2026-03-05_SearchKeywordPerformance.tab"]


def test_files_bind_by_their_own_header(spark, workdir):
    feed = f"{workdir}/feed"
    write_tsv(f"{feed}/a/hits.tsv", shop_hits())
    reordered = tuple(reversed(HIT_COLUMNS))
    write_tsv(f"{feed}/b/hits.tsv", shop_hits(), columns=reordered, line_end="\n")
    report, _ = search_keyword_performance_at(spark, feed, f"{workdir}/out", "2026-03-05")
    got = {(e, k): int(v) for _, e, k, v in report.collect()}
    assert got == {
        ("seekly", "desk fan"): 810, ("askwho", "tea kettle"): 420, ("lookabout", "rug"): 0
    }


def test_empty_report_is_header_only(spark, workdir):
    feed = f"{workdir}/feed"
    write_tsv(f"{feed}/hits.tsv", unsearched_hits(), line_end="\n")
    report, path = search_keyword_performance_at(spark, feed, f"{workdir}/out", "2026-03-05")
    assert report.count() == 0
    assert report.columns == ["position", "search_engine_domain", "search_keyword", "revenue"]
    assert read_lines(path) == [HEADER, ""]


def test_rerun_on_same_date_replaces_file(spark, workdir):
    feed, out = f"{workdir}/feed", f"{workdir}/out"
    write_tsv(f"{feed}/hits.tsv", unsearched_hits())
    search_keyword_performance_at(spark, feed, out, "2026-03-05")
    write_tsv(f"{feed}/hits.tsv", shop_hits())
    _, path = search_keyword_performance_at(spark, feed, out, "2026-03-05")
    assert read_lines(path)[1] == "seekly\tdesk fan\t405"
    assert visible_files(out) == ["2026-03-05_SearchKeywordPerformance.tab"]


def test_malformed_order_aborts_by_default(spark, workdir):
    feed = f"{workdir}/feed"
    write_tsv(f"{feed}/hits.tsv", shop_hits() + [_hit("Order Complete", 5, "http://localhost")])
    with pytest.raises(Exception, match="bad_referrer"):
        search_keyword_performance_at(spark, feed, f"{workdir}/out", "2026-03-05")
    assert not os.path.exists(f"{workdir}/out/2026-03-05_SearchKeywordPerformance.tab")
    report, _ = search_keyword_performance_at(
        spark, feed, f"{workdir}/out", "2026-03-05", on_error="skip"
    )
    assert report.count() == 3


def test_no_input_file_is_an_error(spark, workdir):
    feed = f"{workdir}/feed"
    write_tsv(f"{feed}/hits.tsv.md5", shop_hits())
    with open(f"{feed}/README.txt", "w") as handle:
        handle.write("not hits\n")
    with pytest.raises(NoInputError):
        search_keyword_performance_at(spark, feed, f"{workdir}/out", "2026-03-05")
