"""hitflow: search-engine and keyword revenue attribution over web hit logs, on Spark.

The library is a set of DataFrame transforms. The caller owns the SparkSession; every
function here builds a lazy plan of built-in Spark expressions, so the work is spread
over the cluster by Catalyst and the shuffle service, never by the Python driver.
"""

from hitflow.functions.extract import (
    engine_col,
    keyword_col,
    query_term_col,
    revenue_col,
)
from hitflow.operators.attribution import (
    attributed_orders,
    classify_orders,
    completed_orders,
    external_orders,
    malformed_orders,
)
from hitflow.operators.totals import attributed_revenue, revenue_by_engine_keyword

__all__ = [
    "attributed_orders",
    "attributed_revenue",
    "classify_orders",
    "completed_orders",
    "engine_col",
    "external_orders",
    "keyword_col",
    "malformed_orders",
    "query_term_col",
    "revenue_by_engine_keyword",
    "revenue_col",
]
