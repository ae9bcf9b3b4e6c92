"""From hits to attributed orders.

An order is credited to the search engine and keyword of its *own* referrer: there are no
sessions and no look-back. Each completed-order hit has exactly one outcome, decided by the
first rule that applies:

1. the referrer has no engine label            -> ``bad_referrer``
2. the engine is the shop itself (exact, before lower-casing) -> ``own_site`` (skipped)
3. the referrer has no usable search term       -> ``no_keyword``
4. the product list cannot be summed            -> ``bad_product_list``
5. otherwise                                    -> ``attributed``

All of it is row-local: filters and projections that Catalyst fuses into the scan stage, with
the page-name test pushed into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitflow.functions.extract import engine_col, keyword_col, lower_key, revenue_col
from hitflow.schema import (
    ATTRIBUTED,
    BAD_PRODUCT_LIST,
    BAD_REFERRER,
    NO_KEYWORD,
    ORDER_PAGE,
    OWN_SITE,
    OWN_SITE_ORDER,
)

ON_ERROR_MODES = ("fail", "skip")

# Columns that identify an order hit in listings, where the input has them.
_ORDER_ID_COLUMNS = ("hit_time_gmt", "feed_file", "line_no", "received_at")


def completed_orders(hits: DataFrame, order_page: str = ORDER_PAGE) -> DataFrame:
    """Hits whose page name is exactly ``order_page``; case and spaces count, NULL is dropped."""
    return hits.where(F.col("pagename") == F.lit(order_page))


def with_order_fields(orders: DataFrame) -> DataFrame:
    """Add ``engine``, ``keyword`` and ``revenue`` (case kept) to each hit."""
    return orders.withColumns(
        {
            "engine": engine_col("referrer"),
            "keyword": keyword_col("referrer"),
            "revenue": revenue_col("product_list"),
        }
    )


def with_order_fields_once(orders: DataFrame) -> DataFrame:
    """Like :func:`with_order_fields`, for a filter on the fields to follow.

    Spark moves a filter below a projection and repeats its expressions there. It does not move one
    below a generator, so the fields come out of one and are extracted once for each order.
    """
    fields = F.array(
        F.struct(
            engine_col("referrer").alias("engine"),
            keyword_col("referrer").alias("keyword"),
            revenue_col("product_list").alias("revenue"),
        )
    )
    return orders.select("*", F.inline(fields))


def outcome_col(own_site: str = OWN_SITE) -> Column:
    """Outcome of an order with its fields extracted; the first rule that applies decides."""
    return (
        F.when(F.col("engine").isNull(), F.lit(BAD_REFERRER))
        .when(F.col("engine") == F.lit(own_site), F.lit(OWN_SITE_ORDER))
        .when(F.col("keyword").isNull(), F.lit(NO_KEYWORD))
        .when(F.col("revenue").isNull(), F.lit(BAD_PRODUCT_LIST))
        .otherwise(F.lit(ATTRIBUTED))
    )


def classify_orders(
    hits: DataFrame, order_page: str = ORDER_PAGE, own_site: str = OWN_SITE
) -> DataFrame:
    """Completed orders with ``engine``, ``keyword``, ``revenue`` and their ``outcome``."""
    return with_order_fields_once(completed_orders(hits, order_page)).withColumn(
        "outcome", outcome_col(own_site)
    )


def external_orders(
    hits: DataFrame, order_page: str = ORDER_PAGE, own_site: str = OWN_SITE
) -> DataFrame:
    """Completed orders with a known engine other than the shop: referrer, product_list, engine.

    There is no list of known engines, so news and mail sites count as external too.
    """
    engine = F.explode(F.array(engine_col("referrer"))).alias("engine")
    orders = completed_orders(hits, order_page).select("*", engine)
    return orders.where(F.col("engine") != F.lit(own_site)).select(
        "referrer", "product_list", "engine"
    )


def _malformed_guard(own_site: str) -> Column:
    """Filter condition that keeps attributed orders and aborts the job on a malformed one.

    The guard sits inside the filter so that a NULL engine is seen before the own-site test
    would silently drop it; ``when`` fixes the evaluation order.
    """
    outcome = outcome_col(own_site)
    return (
        F.when(
            outcome.isin(BAD_REFERRER, NO_KEYWORD, BAD_PRODUCT_LIST),
            F.raise_error(F.concat(F.lit("malformed order: "), outcome)),
        )
        .otherwise(outcome == F.lit(ATTRIBUTED))
        .cast("boolean")
    )


def attributed_with_raw(
    hits: DataFrame,
    order_page: str = ORDER_PAGE,
    own_site: str = OWN_SITE,
    on_error: str = "skip",
) -> DataFrame:
    """Attributed orders, keeping every hit column plus raw and lower-cased engine/keyword.

    ``engine`` and ``keyword`` are as extracted; ``search_engine_domain`` and
    ``search_keyword`` are their lower-case forms. With ``on_error='fail'`` the first malformed
    order aborts the job with its reason; with ``'skip'`` malformed orders are left out (see
    :func:`malformed_orders` to list them).
    """
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, got {on_error!r}")
    orders = with_order_fields_once(completed_orders(hits, order_page))
    if on_error == "fail":
        kept = orders.where(_malformed_guard(own_site))
    else:
        kept = orders.where(outcome_col(own_site) == F.lit(ATTRIBUTED))
    return kept.withColumns(
        {
            "search_engine_domain": lower_key("engine"),
            "search_keyword": lower_key("keyword"),
        }
    )


def attributed_orders(
    hits: DataFrame,
    order_page: str = ORDER_PAGE,
    own_site: str = OWN_SITE,
    on_error: str = "skip",
) -> DataFrame:
    """One (search_engine_domain, search_keyword, revenue) row per externally referred order.

    Repeated hits give repeated rows; zero or negative revenue and empty keywords stay.
    """
    return attributed_with_raw(hits, order_page, own_site, on_error).select(
        "search_engine_domain", "search_keyword", "revenue"
    )


def lowercase_keys(
    hits: DataFrame, order_page: str = ORDER_PAGE, own_site: str = OWN_SITE
) -> DataFrame:
    """Engine and keyword of every attributed order, as extracted and lower-cased."""
    return attributed_with_raw(hits, order_page, own_site).select(
        F.col("engine").alias("engine_raw"),
        F.col("keyword").alias("keyword_raw"),
        F.col("search_engine_domain").alias("engine"),
        F.col("search_keyword").alias("keyword"),
    )


def malformed_orders(
    hits: DataFrame, order_page: str = ORDER_PAGE, own_site: str = OWN_SITE
) -> DataFrame:
    """Completed orders that cannot be attributed, with the reason, instead of aborting."""
    return (
        classify_orders(hits, order_page, own_site)
        .where(F.col("outcome").isin(BAD_REFERRER, NO_KEYWORD, BAD_PRODUCT_LIST))
        .select(
            *[c for c in _ORDER_ID_COLUMNS if c in hits.columns],
            "referrer",
            "product_list",
            F.col("outcome").alias("reason"),
        )
    )
