"""Edge cases of the engine, search-term, keyword and revenue rules, on invented values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hitflow.functions.extract import (
    engine_col,
    keyword_col,
    lower_key,
    product_amounts_col,
    query_term_col,
    revenue_col,
)

ENGINE_CASES = [
    ("http://www.seekly.example/search?q=a&", "seekly"),
    ("http://search.askwho.example/s?p=a&", "askwho"),
    ("https://www.seekly.co.example/", "seekly"),
    ("http://uk.search.askwho.example/", "search"),
    ("http://WWW.Findr.example/", "Findr"),
    ("http://findr.example/search?q=a&", "example/"),
    ("http://findr.example/a/b?q=a&", "example/a/"),
    ("http://www.myshop.example", None),
    ("http://localhost/x", None),
    ("", None),
    (None, None),
]

KEYWORD_CASES = [
    ("?q=Lamp&x=1", "Lamp"),
    ("?x=1&p=desk+fan&y=", "desk fan"),
    ("?q=desk%20fan&", "desk fan"),
    ("?q=+a++b+&", "a  b"),
    ("?q=&x=1", ""),
    ("?q=+++&x=1", ""),
    ("?aq=f&oq=z&q=lamp&", "lamp"),
    ("?p=2&q=lamp&", "2"),
    ("?q=a-b&p=lamp&", "lamp"),
    ("?q=café&", "café"),
    ("?q=ΣΟΦΑ+cover&", "ΣΟΦΑ cover"),
    ("?q=抹茶+whisk&", "抹茶 whisk"),
    ("x||=lamp&", "lamp"),
    ("?q=lamp", None),
    ("?q=a-b&", None),
    ("?q=caf%C3%A9&", None),
    ("?Q=lamp&", None),
    (None, None),
]

REVENUE_CASES = [
    ("Gear;A;1;40;", 40),
    ("Gear;A;3;40;", 40),
    ("Gear;A;1;40;,Gear;B;1;2;", 42),
    ("Gear;A;1;;", 0),
    ("Gear;A;1;40", 40),
    ("Gear;A;1;-5;", -5),
    ("Gear;A;1; +7 ;", 7),
    ("Gear;A;1;19.99;", None),
    ("Gear;A;1; ;", None),
    ("Gear;A;1;40\n;", None),
    ("Gear;A;1", None),
    ("Gear;A;1;40;,", None),
    ("Gear;A, big;1;40;", None),
    ("Gear;A;1;1_000;", None),
    ("", None),
    (None, None),
]


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r["out"] for r in df.select("i", expr(F.col("v")).alias("out")).orderBy("i").collect()]


def test_engine_label(spark):
    values = [v for v, _ in ENGINE_CASES]
    assert _one_column(spark, values, engine_col) == [e for _, e in ENGINE_CASES]


def test_keyword(spark):
    values = [v for v, _ in KEYWORD_CASES]
    assert _one_column(spark, values, keyword_col) == [k for _, k in KEYWORD_CASES]


def test_query_term_keeps_encoding(spark):
    got = _one_column(spark, ["?q=+desk+fan+&", "?q=desk%20fan&", "?q=&"], query_term_col)
    assert got == ["+desk+fan+", "desk+fan", ""]


def test_very_long_term_does_not_overflow(spark):
    term = "lamp" * 15_000
    got = _one_column(spark, [f"http://www.seekly.example/s?q={term}&x=1"], keyword_col)
    assert got == [term]


def test_revenue(spark):
    values = [v for v, _ in REVENUE_CASES]
    assert _one_column(spark, values, revenue_col) == [r for _, r in REVENUE_CASES]


def test_revenue_overflow_is_null(spark):
    big = "9223372036854775807"
    assert _one_column(spark, [f"G;A;1;{big};,G;B;1;1;"], revenue_col) == [None]


def test_product_amounts_keep_text(spark):
    got = _one_column(spark, ["G;A;1; +7 ;,G;B;1,"], product_amounts_col)
    assert got == [[" +7 ", None, None]]


@pytest.mark.parametrize(
    "raw,lowered",
    [("Seekly", "seekly"), ("ÇAY", "çay"), ("İznik", "i̇znik"), ("ΣΟΦΑ", "σοφα")],
)
def test_lower_case_is_full_unicode_mapping(spark, raw, lowered):
    assert _one_column(spark, [raw], lower_key) == [lowered]
    assert _one_column(spark, [lowered], lower_key) == [lowered]
