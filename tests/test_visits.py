"""Visits and last searches against a plain loop over each visitor's hits. All hits are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from hitflow.operators.totals import revenue_by_engine_keyword
from hitflow.operators.visits import (
    last_search_revenue,
    returning_buyers_by_search,
    search_visit_funnel,
)

COLUMNS = (
    "hit_time_gmt long, ip string, user_agent string, event_list string, pagename string, "
    "product_list string, referrer string"
)
SHOP = "http://www.myshop.example/cart"
SEARCH = "http://www.askwho.example/s?p=sofa&/"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """One busy visitor with half of all hits, quiet ones, and hits that belong to nobody."""
    chosen = random.Random(3)
    found = []
    for k in range(3000):
        ip, agent = ("9.9.9.9", "busy") if k % 2 else (f"1.1.1.{k % 40}", chosen.choice(["a", "b"]))
        if k % 97 == 0:
            ip = None
        time = chosen.randrange(0, 400_000, 60)
        engine, word = chosen.choice(["Seekly", "findr"]), chosen.choice(["lamp", "Lamp", "rug"])
        referrer = f"http://www.{engine}.example/s?q={word}&x=/" if k % 5 == 0 else SHOP
        referrer = None if k % 31 == 0 else referrer
        page = "Order Complete" if k % 4 == 0 else "Home"
        products = f"c;p;1;{k % 50};" if k % 12 else "c;p;1;free;"
        found.append((time, ip, agent, chosen.choice(["2", "12", "1,11", "122", None]), page, products, referrer))
    # A search just before a stretch of time ends, an order after it, and visits exactly at the gap.
    found.append((3599, "edge", "x", None, "Home", None, SEARCH))
    found += [(time, "edge", "x", "2", "Order Complete", "c;p;1;7;", SHOP) for time in (5399, 7200, 90_000)]
    return [*found, *found[:50]]


def search_of(referrer: str | None) -> tuple[str, str] | None:
    if not referrer or referrer == SHOP:
        return None
    word = referrer.split("?")[1][2:].split("&")[0]
    return referrer.split(".")[1].lower(), word.lower()


def by_visitor(rows: list[tuple]) -> dict:
    found = defaultdict(list)
    for row in rows:
        if row[1] is not None:
            found[row[1:3]].append(row)
    return {who: sorted(hits, key=lambda hit: hit[0]) for who, hits in found.items()}


def test_last_search(spark, rows):
    expected, own = defaultdict(lambda: [0, 0, 0]), by_visitor(rows)
    for time, ip, agent, _, page, products, referrer in rows:
        amount = products.split(";")[3] if products else "free"
        if page != "Order Complete" or amount == "free":
            continue
        credited = search_of(referrer)
        if credited is None and ip is not None:
            before = [hit for hit in own[ip, agent] if hit[0] <= time and search_of(hit[6])]
            latest = max((hit[0] for hit in before), default=None)
            credited = min((search_of(hit[6]) for hit in before if hit[0] == latest), default=None)
        if credited:
            sums = expected[credited]
            sums[0] += 1
            sums[1] += int(amount)
            sums[2] += int(amount) if search_of(referrer) else 0
    hits = spark.createDataFrame(rows, COLUMNS)
    found = {tuple(row[:2]): list(row[2:]) for row in last_search_revenue(hits).collect()}
    assert found == expected
    assert found["askwho", "sofa"] == [3, 21, 0]
    for row in revenue_by_engine_keyword(hits).collect():
        assert found[row.search_engine_domain, row.search_keyword][2] == row.revenue


@pytest.mark.parametrize("gap", [1800, 60, 0])
def test_visit_funnel(spark, rows, gap):
    expected = defaultdict(Counter)
    for hits in by_visitor(rows).values():
        visits = []
        for hit in hits:
            if not visits or hit[0] - visits[-1][-1][0] > gap:
                visits.append([])
            visits[-1].append(hit)
        for visit in visits:
            first = min((s for hit in visit if hit[0] == visit[0][0] and (s := search_of(hit[6]))), default=None)
            if first:
                codes = {code for hit in visit for code in (hit[3] or "").split(",")}
                expected[first].update(["visits", *(c for c in ("2", "12", "11") if c in codes)])
                expected[first]["order"] += any(hit[4] == "Order Complete" for hit in visit)
    found = search_visit_funnel(spark.createDataFrame(rows, COLUMNS), gap).collect()
    steps = ["visits", "2", "12", "11", "order"]
    assert {tuple(row[:2]): tuple(row[2:]) for row in found} == {
        search: tuple(counts[step] for step in steps) for search, counts in expected.items()
    }
    once = search_visit_funnel(spark.createDataFrame(sorted(set(rows), key=str), COLUMNS), gap).collect()
    assert sorted(once) == sorted(found)


def shuffled_rows(plan) -> list[int]:
    """Rows written by each shuffle of an executed plan, the last shuffle first."""
    own = [plan.metrics().apply("shuffleRecordsWritten").value()] if plan.nodeName() == "Exchange" else []
    below = plan.children()
    return own + [rows for k in range(below.size()) for rows in shuffled_rows(below.apply(k))]


def test_whole_visits_without_a_search_are_done(spark):
    """Only visits that a search started, or that may go on in the next stretch, are shuffled again."""
    quiet = [(10_000, f"1.1.1.{k}", "a", "2", "Home", None, SHOP) for k in range(500)]
    late = [(21_599, "late", "a", "2", "Home", None, SHOP), (21_600, "late", "a", None, "Home", None, SEARCH)]
    searched = [(21_599, "new", "a", None, "Home", None, SEARCH), (23_399, "new", "a", "12", "Home", None, SHOP)]
    odd = [(2**63 - 1, "end", "a", None, "Home", None, SEARCH), (None, "never", "a", None, "Home", None, SEARCH)]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = search_visit_funnel(spark.createDataFrame(quiet + late + searched + odd, COLUMNS))
        assert [tuple(row) for row in found.collect()] == [("askwho", "sofa", 2, 0, 1, 0, 0)]
        _, again, first = shuffled_rows(found._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert (first, again) == (505, 5)


def test_visitors_are_compared_exactly(spark):
    """The same characters, but cut elsewhere into address and agent, are another visitor."""
    rows = [(time, ip, agent, "2", "Home", None, SEARCH) for time, ip, agent in [
        (0, "1.1.1.1", "1a"), (1, "1.1.1.11", "a"), (2, "1.1.1.1", "1A"), (3, "1.1.1.1", "1a"), (4, "", "1.1.1.11a"),
    ]]
    found = search_visit_funnel(spark.createDataFrame(rows, COLUMNS)).collect()
    assert [tuple(row) for row in found] == [("askwho", "sofa", 4, 4, 0, 0, 0)]


def test_returning_buyers(spark, rows):
    expected = defaultdict(lambda: [set(), 0])
    for who, hits in by_visitor(rows).items():
        orders = [hit for hit in hits if hit[4] == "Order Complete" and hit[5].split(";")[3] != "free"]
        if not orders:
            continue
        start = orders[0][0]
        searches = [(-hit[0], search_of(hit[6])) for hit in hits if hit[0] <= start and search_of(hit[6])]
        latest = min(searches, default=(0, (None,)))[1]
        engines = [(search_of(hit[6]) or latest)[0] for hit in orders if hit[0] == start]
        if engines[0] is None:
            continue
        day = dt.date(1970, 1, 1) + dt.timedelta(days=start // 86400)
        monday = day - dt.timedelta(days=day.weekday())
        for hit in orders:
            sums = expected[monday, min(engines), (hit[0] - start) // 604_800]
            sums[0].add(who)
            sums[1] += int(hit[5].split(";")[3])
    # A year that no date can hold is left out.
    hits = spark.createDataFrame([*rows, (10**12, *rows[0][1:])], COLUMNS)
    found = {tuple(row[:3]): (row.buyers, row.revenue) for row in returning_buyers_by_search(hits).collect()}
    assert found == {key: (len(who), revenue) for key, (who, revenue) in expected.items()}
