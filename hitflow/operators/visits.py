"""What visitors did before they ordered: the last search of each order, and visits by search.

A visitor is a pair of ``ip`` and ``user_agent``, compared exactly; hits that lack one of them belong
to no visitor. A search hit comes from an engine other than the shop itself and has a keyword.

A shared proxy address can hold a large part of all hits. So each visitor's hits are cut into
stretches of time, of STRETCH seconds or more, which go to tasks of their own. What one stretch leaves for the next, a
last search or an open visit, is one small row, and only these rows meet per visitor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitflow.functions.dates import utc_day_col
from hitflow.functions.extract import engine_col, keyword_col, lower_key, revenue_col
from hitflow.operators.totals import KEYS
from hitflow.schema import ORDER_PAGE, OWN_SITE

# Seconds of one visitor's hits that are handled in one task.
STRETCH = 3600
WEEK = 604_800
# A hit more than this many seconds after the one before it starts a new visit.
VISIT_GAP = 1800

# Event codes of a hit, by the step of the funnel they mark.
STEP_EVENTS = {"product": "2", "cart": "12", "checkout": "11"}


def visitor_col() -> Column:
    """32 bytes that tell visitors apart; NULL where ip or user_agent is. The size keeps the two apart."""
    size = F.octet_length("ip").cast("string")
    return F.unhex(F.sha2(F.concat(size, F.lit(":"), F.col("ip"), F.col("user_agent")), 256))


def search_fields(own_site: str, *others: Column) -> Column:
    """Inlined: lower-cased engine and keyword (NULL unless the hit is a search), and ``others``."""
    engine, keyword = engine_col("referrer"), keyword_col("referrer")
    raw = F.array(F.struct(engine.alias("engine"), keyword.alias("keyword"), *others))

    def search(hit: Column) -> Column:
        found = (hit.engine != F.lit(own_site)) & hit.keyword.isNotNull()
        return F.struct(
            F.when(found, lower_key(hit.engine)).alias(KEYS[0]),
            F.when(found, lower_key(hit.keyword)).alias(KEYS[1]),
            *(hit[name].alias(name) for name in ("revenue",) if others),
        )

    return F.inline(F.transform(raw, search))


def last_search_revenue(
    hits: DataFrame, order_page: str = ORDER_PAGE, own_site: str = OWN_SITE
) -> DataFrame:
    """Orders and revenue per engine and keyword of the search that last brought the buyer.

    An order that comes from a search is credited to it (``direct_revenue``). Any other goes to the
    visitor's latest search up to the order's time; of several in that second, to the first by
    engine and keyword. Orders without one, or without a readable revenue, are left out.
    """
    revenue = F.when(F.col("pagename") == order_page, revenue_col("product_list")).alias("revenue")
    is_search = F.col(KEYS[0]).isNotNull()
    events = (
        hits.select("hit_time_gmt", "ip", "user_agent", search_fields(own_site, revenue))
        .where(is_search | F.col("revenue").isNotNull())
        .select(
            visitor_col().alias("visitor"),
            F.floor(F.col("hit_time_gmt") / STRETCH).alias("stretch"),
            F.col("hit_time_gmt").alias("time"),
            F.when(is_search, F.struct(*KEYS)).alias("search"),
            "revenue",
        )
    )
    # In one second, the search to choose comes last, and orders without a search after it.
    order = Window.partitionBy("visitor", "stretch").orderBy("time", F.desc_nulls_last("search"))
    latest = F.last("search", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    known = F.col("visitor").isNotNull() & F.col("time").isNotNull()
    placed = events.select(
        "*",
        F.when(known, latest).alias("latest"),
        (F.lead(F.lit(True)).over(order).isNull() & known).alias("closes"),
    )
    # Orders with a search are done and leave their visitor. Others wait for an earlier stretch,
    # and each stretch hands its last search on.
    credited = F.coalesce("search", "latest")
    waits = credited.isNull() & known
    is_order = F.col("revenue").isNotNull()

    def row(open_: Column, search: Column, counts: Column) -> Column:
        return F.struct(
            F.when(open_, F.col("visitor")).alias("visitor"),
            F.when(open_, F.col("stretch")).alias("stretch"),
            search.alias("search"),
            F.when(counts, 1).otherwise(0).alias("orders"),
            F.when(counts, F.col("revenue")).alias("revenue"),
            F.when(counts & F.col("search").isNotNull(), F.col("revenue")).alias("direct"),
        )

    rows = F.array(
        F.when(is_order & (waits | credited.isNotNull()), row(waits, credited, is_order)),
        F.when(F.col("closes") & F.col("latest").isNotNull(), row(F.lit(True), F.col("latest"), F.lit(False))),
    )
    summed = (
        placed.select(F.inline(F.filter(rows, lambda one: one.isNotNull())))
        .groupBy("visitor", "stretch", "search")
        .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"), F.sum("direct").alias("direct"))
    )
    # Rows without a visitor have their search already; they are dealt by it.
    carried = Window.partitionBy("visitor", F.when(F.col("visitor").isNull(), F.col("search"))).orderBy(
        "stretch", F.asc_nulls_first("search")
    )
    carried = carried.rowsBetween(Window.unboundedPreceding, 0)
    found = summed.withColumn("search", F.last("search", ignorenulls=True).over(carried))
    return (
        found.where("orders > 0 and search is not null")
        .groupBy(*(F.col(f"search.{key}") for key in KEYS))
        .agg(
            F.sum("orders").cast("bigint").alias("orders"),
            F.sum("revenue").cast("bigint").alias("revenue"),
            F.coalesce(F.sum("direct"), F.lit(0)).cast("bigint").alias("direct_revenue"),
        )
    )


def search_visit_funnel(
    hits: DataFrame,
    gap: int = VISIT_GAP,
    order_page: str = ORDER_PAGE,
    own_site: str = OWN_SITE,
) -> DataFrame:
    """Per engine and keyword: the visits it started, and those that reach each step up to an order.

    A visit belongs to the search in its first second; of several, to the first by engine and
    keyword. Visits that start without a search are left out. Repeated hits change nothing.
    """
    # Far more than a gap, so that few visits come near the ends of a stretch.
    stretch = max(STRETCH, 12 * gap)
    codes = F.split("event_list", ",")
    steps = {name: F.array_contains(codes, code) for name, code in STEP_EVENTS.items()}
    steps["order"] = F.col("pagename") == order_page
    events = hits.select(
        visitor_col().alias("visitor"),
        F.floor(F.col("hit_time_gmt") / stretch).alias("stretch"),
        F.col("hit_time_gmt").alias("time"),
        *(F.coalesce(step, F.lit(False)).cast("int").alias(name) for name, step in steps.items()),
        search_fields(own_site),
    ).where("visitor is not null and time is not null")
    search = F.when(F.col(KEYS[0]).isNotNull(), F.struct(*KEYS))
    events = events.withColumn("search", search).drop(*KEYS)
    reached = [F.max(name).alias(name) for name in steps]

    # Parts of visits within a stretch; the first row of one has the search of its first second.
    order = Window.partitionBy("visitor", "stretch").orderBy("time", F.asc_nulls_last("search"))
    before = F.lag("time").over(order)
    starts = (before.isNull() | (F.col("time") - before > gap)).cast("int")
    parts = (
        events.withColumn("starts", starts)
        .withColumn("part", F.sum("starts").over(order))
        .groupBy("visitor", "stretch", "part")
        .agg(
            F.min("time").alias("start"),
            F.max("time").alias("end"),
            F.max(F.when(F.col("starts") == 1, F.col("search"))).alias("search"),
            *reached,
        )
    )
    # Hits of other stretches are more than a gap away from most parts. These are whole visits, and
    # without a search they are done.
    earliest, latest = F.col("start").cast("double") - gap, F.col("end").cast("double") + gap
    whole = (F.floor(earliest / stretch) == F.col("stretch")) & (F.floor(latest / stretch) == F.col("stretch"))
    parts = parts.where(F.col("search").isNotNull() | ~whole)
    order = Window.partitionBy("visitor").orderBy("start")
    before = F.lag("end").over(order)
    starts = (before.isNull() | (F.col("start") - before > gap)).cast("int")
    visits = (
        parts.withColumn("starts", starts)
        .withColumn("visit", F.sum("starts").over(order))
        .groupBy("visitor", "visit")
        .agg(F.max(F.when(F.col("starts") == 1, F.col("search"))).alias("search"), *reached)
        .where("search is not null")
    )
    return visits.groupBy(*(F.col(f"search.{key}") for key in KEYS)).agg(
        F.count("*").alias("visits"),
        *(F.sum(name).cast("bigint").alias(f"{name}_visits") for name in steps),
    )


def returning_buyers_by_search(
    hits: DataFrame, order_page: str = ORDER_PAGE, own_site: str = OWN_SITE
) -> DataFrame:
    """Buyers and revenue per week since the first order, by its week and the engine credited with it.

    Orders are credited as in :func:`last_search_revenue`. ``week`` counts full weeks from the buyer's
    first order, and ``first_week`` is the Monday before or on its UTC day. Buyers whose first order
    has no search are left out, and so are hits outside the years 1 to 9999.
    """
    revenue = F.when(F.col("pagename") == order_page, revenue_col("product_list")).alias("revenue")
    is_order = F.col("revenue").isNotNull()
    events = (
        hits.where(F.year(utc_day_col("hit_time_gmt")).between(1, 9999))
        .select(
            visitor_col().alias("visitor"), F.col("hit_time_gmt").alias("time"), search_fields(own_site, revenue)
        )
        .where(F.col("visitor").isNotNull() & (is_order | F.col(KEYS[0]).isNotNull()))
        .withColumn("search", F.when(F.col(KEYS[0]).isNotNull(), F.struct(*KEYS)))
        .withColumn("stretch", F.floor(F.col("time") / STRETCH))
    )
    buyer = Window.partitionBy("visitor")
    # Each stretch learns the first order on its own, so a busy visitor's hits don't meet in one task.
    first = (
        events.groupBy("visitor", "stretch")
        .agg(F.min(F.when(is_order, F.col("time"))).alias("first"))
        .withColumn("first", F.min("first").over(buyer))
        .where(F.col("first").isNotNull())
    )
    # One row for each buyer and week with an order, and one for the searches before the first order.
    at_first = is_order & (F.col("time") == F.col("first"))
    before = F.col("search").isNotNull() & (F.col("time") <= F.col("first"))
    weeks = (
        events.join(first, ["visitor", "stretch"])
        .where(is_order | before)
        .groupBy("visitor", "first", F.when(is_order, F.floor((F.col("time") - F.col("first")) / WEEK)).alias("week"))
        .agg(
            F.sum("revenue").alias("revenue"),
            F.min(F.when(before, F.struct((-F.col("time")).alias("ago"), "search"))).alias("latest"),
            F.min(F.when(at_first, F.col(KEYS[0]))).alias("own"),
            F.max(at_first & F.col("search").isNull()).alias("without"),
        )
    )
    latest = F.when(F.max("without").over(buyer), F.min("latest").over(buyer).search[KEYS[0]])
    return (
        weeks.withColumn(KEYS[0], F.least(F.min("own").over(buyer), latest))
        .where(F.col("week").isNotNull() & F.col(KEYS[0]).isNotNull())
        .groupBy(F.trunc(utc_day_col("first"), "week").alias("first_week"), KEYS[0], "week")
        .agg(F.count("*").alias("buyers"), F.sum("revenue").cast("bigint").alias("revenue"))
    )
