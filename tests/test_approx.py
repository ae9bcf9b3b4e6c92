"""The sketch-based jobs stay within their stated error of the exact answers.

Exact values come from DuckDB over the same tables: distinct keyword counts, and the sorted
per-order revenues of each engine.
"""

from __future__ import annotations

import math
import os

import pytest

from compare import duckdb_over
from hitflow.plans import jobs
from hitflow.plans.reference_sql import _ORDERS_CTE

FOLDERS = ["sf0.001", "odd", "sf0.01"]

EXACT_DISTINCT_SQL = f"""
WITH {_ORDERS_CTE.strip()}
SELECT search_engine_domain, count(DISTINCT search_keyword), count(*)
FROM attributed GROUP BY ALL
"""

REVENUES_SQL = f"""
WITH {_ORDERS_CTE.strip()}
SELECT search_engine_domain, list(revenue ORDER BY revenue) FROM attributed GROUP BY ALL
"""


def folder_dir(data_root, folder):
    data_dir = f"{data_root}/{folder}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    return data_dir


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_keywords_within_five_percent(spark, data_root, folder):
    data_dir = folder_dir(data_root, folder)
    exact = {
        engine: (keywords, orders)
        for engine, keywords, orders in duckdb_over(data_dir).execute(EXACT_DISTINCT_SQL).fetchall()
    }
    got = {
        r["search_engine_domain"]: (r["keywords"], r["orders"])
        for r in jobs.approx_distinct_keywords_by_engine(spark, data_dir).collect()
    }
    assert got.keys() == exact.keys()
    for engine, (keywords, orders) in exact.items():
        estimate, counted = got[engine]
        assert counted == orders
        assert abs(estimate - keywords) <= 0.05 * keywords


def rank_ok(values, v, q):
    """Whether some position of ``v`` in sorted ``values`` is within 0.01*n of ceil(q*n)."""
    n = len(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(p - target) <= 0.01 * n for p in positions)


@pytest.mark.parametrize("folder", FOLDERS)
def test_revenue_quantiles_within_rank_error(spark, data_root, folder):
    data_dir = folder_dir(data_root, folder)
    revenues = dict(duckdb_over(data_dir).execute(REVENUES_SQL).fetchall())
    rows = jobs.approx_order_revenue_quantiles(spark, data_dir).collect()
    assert {r["search_engine_domain"] for r in rows} == revenues.keys()
    for r in rows:
        values = revenues[r["search_engine_domain"]]
        assert r["orders"] == len(values)
        for column, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert rank_ok(values, r[column], q), (r["search_engine_domain"], column)
