"""Aggregates over attributed orders.

Every total here is a ``groupBy`` whose aggregate Spark splits into a partial (map-side) and a
final step, so a hot keyword such as ``lamp`` is summed inside each scan task before the
shuffle and a key holding a third of all orders still sends one row per task. Top-k queries
use ``row_number() <= k`` windows, which Spark plans with a partial group limit before the
shuffle, so an engine holding most keywords never lands whole in one task.

The revenue summaries group every completed order and let only attributed ones count (see
:func:`keyed_orders`), so each order's engine, keyword and revenue are extracted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitflow.functions.dates import utc_day_col
from hitflow.functions.extract import (
    amount_value,
    engine_col,
    keyword_col,
    lower_key,
    referrer_host_col,
    revenue_col,
)
from hitflow.operators.attribution import (
    attributed_with_raw,
    classify_orders,
    outcome_col,
    with_order_fields,
)
from hitflow.schema import (
    ATTRIBUTED,
    BAD_PRODUCT_LIST,
    BAD_REFERRER,
    NO_KEYWORD,
    ORDER_PAGE,
    OWN_SITE,
    OWN_SITE_ORDER,
)

KEYS = ["search_engine_domain", "search_keyword"]

# Sketch settings: relative standard deviation of the distinct-count sketch, and the accuracy
# of the quantile sketch (its rank error is at most n / accuracy).
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def keyed_orders(
    hits: DataFrame, order_page: str = ORDER_PAGE, own_site: str = OWN_SITE
) -> DataFrame:
    """Completed orders with their outcome and lower-cased ``search_engine_domain``/``keyword``.

    The summaries below group these and aggregate only attributed orders (``is_attributed``,
    ``if_attributed``), then drop groups without one. Filtering first would make the optimizer
    copy the extraction into the pushed-down filter and run it twice per order.
    """
    return classify_orders(hits, order_page, own_site).withColumns(
        {
            "search_engine_domain": lower_key("engine"),
            "search_keyword": lower_key("keyword"),
        }
    )


def is_attributed() -> F.Column:
    return F.col("outcome") == F.lit(ATTRIBUTED)


def if_attributed(value: F.Column) -> F.Column:
    """``value`` for an attributed order, NULL (ignored by aggregates) for any other."""
    return F.when(is_attributed(), value)


def attributed_count(name: str = "orders") -> F.Column:
    return F.count_if(is_attributed()).alias(name)


def sum_revenue(attributed: DataFrame) -> DataFrame:
    """Exact bigint revenue per (search_engine_domain, search_keyword)."""
    return attributed.groupBy(*KEYS).agg(F.sum("revenue").cast("bigint").alias("revenue"))


def attributed_revenue(
    hits: DataFrame,
    *extra_keys: str | F.Column,
    order_page: str = ORDER_PAGE,
    own_site: str = OWN_SITE,
    on_error: str = "skip",
) -> DataFrame:
    """Exact revenue of attributed orders per ``extra_keys`` and lower-cased engine and keyword.

    Equal to ``sum_revenue`` over ``attributed_with_raw``, with each order's engine,
    keyword and revenue extracted once. Filtering attributed orders before grouping would
    extract them twice, because the optimizer copies the extraction into the filter it
    pushes below the projection. Instead every completed order is grouped by its keys, only
    attributed orders add to the sum, and keys without any attributed order are dropped
    after the aggregation, where no filter can be pushed below it. With ``on_error='fail'``
    the first malformed order aborts the job with its reason.
    """
    if on_error not in ("fail", "skip"):
        raise ValueError(f"on_error must be 'fail' or 'skip', got {on_error!r}")
    outcome = F.col("outcome")
    contribution = if_attributed(F.col("revenue"))
    if on_error == "fail":
        contribution = F.when(
            outcome.isin(BAD_REFERRER, NO_KEYWORD, BAD_PRODUCT_LIST),
            F.raise_error(F.concat(F.lit("malformed order: "), outcome)).cast("bigint"),
        ).otherwise(contribution)
    return (
        keyed_orders(hits, order_page, own_site)
        .groupBy(*extra_keys, *KEYS)
        .agg(
            F.sum(contribution).cast("bigint").alias("revenue"),
            attributed_count("_orders"),
        )
        .where(F.col("_orders") > 0)
        .drop("_orders")
    )


def revenue_by_engine_keyword(hits: DataFrame, own_site: str = OWN_SITE) -> DataFrame:
    """Total revenue of attributed orders per lower-cased engine and keyword."""
    return attributed_revenue(hits, own_site=own_site)


def revenue_by_engine(hits: DataFrame, own_site: str = OWN_SITE) -> DataFrame:
    """Attributed order count and revenue per lower-cased engine."""
    return (
        keyed_orders(hits, own_site=own_site)
        .groupBy("search_engine_domain")
        .agg(
            attributed_count(),
            F.sum(if_attributed(F.col("revenue"))).cast("bigint").alias("revenue"),
        )
        .where(F.col("orders") > 0)
    )


def revenue_by_keyword(hits: DataFrame, own_site: str = OWN_SITE) -> DataFrame:
    """Revenue per lower-cased keyword across engines, with how many engines it came from.

    Summing per (keyword, engine) first keeps the distinct-engine count a two-level partial
    aggregation rather than a set collected per keyword.
    """
    per_pair = (
        keyed_orders(hits, own_site=own_site)
        .groupBy("search_keyword", "search_engine_domain")
        .agg(attributed_count(), F.sum(if_attributed(F.col("revenue"))).alias("revenue"))
        .where(F.col("orders") > 0)
    )
    return per_pair.groupBy("search_keyword").agg(
        F.count(F.lit(1)).alias("engines"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("revenue").cast("bigint").alias("revenue"),
    )


def keyword_orders_and_revenue(hits: DataFrame, own_site: str = OWN_SITE) -> DataFrame:
    """Orders, zero-revenue orders and revenue per engine and keyword."""
    return (
        keyed_orders(hits, own_site=own_site)
        .groupBy(*KEYS)
        .agg(
            attributed_count(),
            F.count_if(is_attributed() & (F.col("revenue") == 0)).alias("zero_revenue_orders"),
            F.sum(if_attributed(F.col("revenue"))).cast("bigint").alias("revenue"),
        )
        .where(F.col("orders") > 0)
    )


def keyword_revenue_by_day(hits: DataFrame, own_site: str = OWN_SITE) -> DataFrame:
    """Revenue per UTC day of the hit time (not of arrival), engine and keyword."""
    return (
        keyed_orders(hits, own_site=own_site)
        .groupBy(utc_day_col("hit_time_gmt").alias("day"), *KEYS)
        .agg(
            F.sum(if_attributed(F.col("revenue"))).cast("bigint").alias("revenue"),
            attributed_count("_orders"),
        )
        .where(F.col("_orders") > 0)
        .drop("_orders")
    )


def keyword_revenue_share(hits: DataFrame, own_site: str = OWN_SITE) -> DataFrame:
    """Each engine and keyword total with its share of all attributed revenue.

    The grand total is a scalar subquery, evaluated once and inlined as a value, so no join
    or single-partition window is needed; the share is NULL when the grand total is 0.
    """
    totals = revenue_by_engine_keyword(hits, own_site)
    grand = totals.select(F.sum("revenue")).scalar()
    # try_divide gives NULL for a zero total, so the subquery is referenced once.
    share = F.try_divide(F.col("revenue").cast("double"), grand.cast("double"))
    return totals.select(*KEYS, "revenue", share.alias("share"))


def top_keywords_per_engine(
    hits: DataFrame, n: int = 10, own_site: str = OWN_SITE
) -> DataFrame:
    """The ``n`` highest-revenue keywords of each engine, ranked 1..n, ties by keyword."""
    ranked = Window.partitionBy("search_engine_domain").orderBy(
        F.desc("revenue"), F.asc("search_keyword")
    )
    return (
        revenue_by_engine_keyword(hits, own_site)
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= n)
        .select("search_engine_domain", "rank", "search_keyword", "revenue")
    )


def search_product_revenue(hits: DataFrame, own_site: str = OWN_SITE) -> DataFrame:
    """Items and revenue of attributed orders per engine, keyword and product name as written.

    An order's item counts each time it is listed; amounts are not multiplied by the quantity.
    """
    orders = attributed_with_raw(hits, own_site=own_site)
    items = orders.select(*KEYS, F.explode(F.split("product_list", ",")).alias("_item"))
    fields = items.select(*KEYS, F.split("_item", ";").alias("_fields"))
    return (
        fields.groupBy(*KEYS, F.get("_fields", F.lit(1)).alias("product"))
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum(amount_value(F.get("_fields", F.lit(3)))).cast("bigint").alias("revenue"),
        )
    )


def revised_reports(hits: DataFrame, own_site: str = OWN_SITE) -> DataFrame:
    """Each UTC day's revenue per engine and keyword, as first published and with late hits.

    The first report of a day holds the orders that arrived before the day was over:
    ``published_revenue``, NULL for a pair that it lacks. ``late_orders`` came after it, and
    ``revised_revenue`` counts all. Hits outside the years 1 to 9999 are left out.
    """
    day = utc_day_col("hit_time_gmt").alias("day")
    day_end = (F.floor(F.col("hit_time_gmt") / 86400) + 1) * 86400
    in_time = F.coalesce(F.unix_seconds("received_at") < day_end, F.lit(False))
    return (
        keyed_orders(hits, own_site=own_site)
        .groupBy(day, *KEYS)
        .agg(
            F.sum(F.when(in_time, if_attributed(F.col("revenue")))).cast("bigint").alias("published_revenue"),
            F.sum(if_attributed(F.col("revenue"))).cast("bigint").alias("revised_revenue"),
            F.count_if(is_attributed() & ~in_time).alias("late_orders"),
        )
        .where(F.col("revised_revenue").isNotNull() & F.year("day").between(1, 9999))
    )


def late_report_revisions(reports: DataFrame) -> DataFrame:
    """The lines of :func:`revised_reports` that late orders add or change."""
    return reports.where(~F.col("published_revenue").eqNullSafe(F.col("revised_revenue")))


def revenue_rollup(hits: DataFrame, own_site: str = OWN_SITE) -> DataFrame:
    """Keyword rows, a subtotal per engine and a grand total, labelled by level.

    The grand total is there even if no order is attributed: 0 orders and revenue 0.
    """
    rolled = (
        keyed_orders(hits, own_site=own_site)
        .rollup(*KEYS)
        .agg(
            attributed_count(),
            F.coalesce(F.sum(if_attributed(F.col("revenue"))), F.lit(0))
            .cast("bigint")
            .alias("revenue"),
            F.grouping_id().alias("_gid"),
        )
        .where((F.col("orders") > 0) | (F.col("_gid") == 3))
    )
    level = (
        F.when(F.col("_gid") == 0, "keyword").when(F.col("_gid") == 1, "engine").otherwise("all")
    )
    return rolled.select(
        level.alias("level"), *KEYS, "orders", "revenue"
    )


def approx_distinct_keywords_by_engine(
    hits: DataFrame, own_site: str = OWN_SITE, rsd: float = DISTINCT_RSD
) -> DataFrame:
    """Estimated distinct keywords per engine (HyperLogLog++ sketch) and the exact order count."""
    return (
        keyed_orders(hits, own_site=own_site)
        .groupBy("search_engine_domain")
        .agg(
            F.approx_count_distinct(if_attributed(F.col("search_keyword")), rsd)
            .cast("double")
            .alias("keywords"),
            attributed_count(),
        )
        .where(F.col("orders") > 0)
    )


def approx_order_revenue_quantiles(
    hits: DataFrame, own_site: str = OWN_SITE, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate p50, p90 and p99 of per-order revenue per engine, from a mergeable sketch."""
    q = F.percentile_approx(if_attributed(F.col("revenue")), [0.5, 0.9, 0.99], accuracy)
    return (
        keyed_orders(hits, own_site=own_site)
        .groupBy("search_engine_domain")
        .agg(attributed_count(), q.alias("_q"))
        .where(F.col("orders") > 0)
        .select(
            "search_engine_domain",
            "orders",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
            F.col("_q")[2].cast("bigint").alias("p99"),
        )
    )


def keyword_case_variants(hits: DataFrame, own_site: str = OWN_SITE) -> DataFrame:
    """Raw keyword spellings behind each lower-cased engine and keyword, with their totals."""
    return (
        keyed_orders(hits, own_site=own_site)
        .groupBy(*KEYS, F.col("keyword").alias("keyword_raw"))
        .agg(
            attributed_count(),
            F.sum(if_attributed(F.col("revenue"))).cast("bigint").alias("revenue"),
        )
        .where(F.col("orders") > 0)
    )


def engine_label_hosts(
    hits: DataFrame, order_page: str = ORDER_PAGE, own_site: str = OWN_SITE
) -> DataFrame:
    """Referrer hosts that the engine rule merges into each label, with order counts."""
    return (
        classify_orders(hits, order_page, own_site)
        .where(F.col("engine").isNotNull())
        .groupBy("engine", referrer_host_col("referrer").alias("host"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("outcome") == ATTRIBUTED).alias("attributed"),
        )
    )


def malformed_reason_counts(
    hits: DataFrame, order_page: str = ORDER_PAGE, own_site: str = OWN_SITE
) -> DataFrame:
    """Completed orders that cannot be attributed, counted by reason."""
    return (
        classify_orders(hits, order_page, own_site)
        .where(F.col("outcome").isin(BAD_REFERRER, NO_KEYWORD, BAD_PRODUCT_LIST))
        .groupBy(F.col("outcome").alias("reason"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def order_outcomes_by_engine(
    hits: DataFrame, order_page: str = ORDER_PAGE, own_site: str = OWN_SITE
) -> DataFrame:
    """Completed orders per lower-cased engine label and outcome, with their readable revenue.

    Shows which engines lose orders to unreadable keywords or product lists; orders without
    an engine label form the row whose engine is NULL. ``revenue`` sums the orders whose
    product list is readable and is 0 when none is.
    """
    return (
        classify_orders(hits, order_page, own_site)
        .groupBy(lower_key("engine").alias("engine"), "outcome")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("bigint").alias("revenue"),
        )
    )


def keyword_revenue_by_arrival_day(hits: DataFrame, own_site: str = OWN_SITE) -> DataFrame:
    """Attributed revenue per UTC arrival date (of ``received_at``), engine and keyword.

    These are the sums that the daily merge of the standing totals table adds, one arrival
    date per batch, so they reconcile that table with the batch totals.
    """
    arrival_day = F.date_from_unix_date(
        F.floor(F.unix_seconds("received_at") / 86400).cast("int")
    )
    return (
        keyed_orders(hits, own_site=own_site)
        .groupBy(arrival_day.alias("arrival_day"), *KEYS)
        .agg(
            attributed_count(),
            F.sum(if_attributed(F.col("revenue"))).cast("bigint").alias("revenue"),
        )
        .where(F.col("orders") > 0)
    )


def attribution_funnel(
    hits: DataFrame, order_page: str = ORDER_PAGE, own_site: str = OWN_SITE
) -> DataFrame:
    """One row: hits, orders, each order outcome, attributed revenue and report size.

    The outcome and the lower-cased keys are computed only for completed orders; the one
    global aggregate is partial per task, and the distinct pair count is its only wide step.
    """
    is_order = F.col("pagename") == F.lit(order_page)
    # Each field is extracted only for completed orders; other hits skip the parsing.
    scanned = hits.select(
        is_order.alias("_order"),
        F.when(is_order, engine_col("referrer")).alias("engine"),
        F.when(is_order, keyword_col("referrer")).alias("keyword"),
        F.when(is_order, revenue_col("product_list")).alias("revenue"),
    ).withColumn("outcome", F.when(F.col("_order"), outcome_col(own_site)))
    is_order = F.col("_order")
    attributed = F.col("outcome") == ATTRIBUTED
    pair = F.when(
        attributed,
        F.struct(
            F.lower("engine").alias("e"), F.lower("keyword").alias("k")
        ),
    )
    return scanned.agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(is_order).alias("orders"),
        F.count_if(F.col("outcome") == BAD_REFERRER).alias("bad_referrer"),
        F.count_if(F.col("outcome") == OWN_SITE_ORDER).alias("own_site_orders"),
        F.count_if(F.col("outcome") == NO_KEYWORD).alias("no_keyword"),
        F.count_if(F.col("outcome") == BAD_PRODUCT_LIST).alias("bad_product_list"),
        F.count_if(attributed).alias("attributed"),
        F.coalesce(F.sum(F.when(attributed, F.col("revenue"))), F.lit(0))
        .cast("bigint")
        .alias("revenue"),
        F.count_distinct(pair).alias("report_rows"),
    )


__all__ = [
    "approx_distinct_keywords_by_engine",
    "approx_order_revenue_quantiles",
    "attribution_funnel",
    "engine_label_hosts",
    "keyword_case_variants",
    "keyword_orders_and_revenue",
    "keyword_revenue_by_day",
    "keyword_revenue_share",
    "keyword_revenue_by_arrival_day",
    "malformed_reason_counts",
    "order_outcomes_by_engine",
    "revenue_by_engine",
    "revenue_by_engine_keyword",
    "revenue_by_keyword",
    "revenue_rollup",
    "sum_revenue",
    "top_keywords_per_engine",
]
