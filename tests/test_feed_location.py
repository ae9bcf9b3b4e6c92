"""Reading real files at a feed location, and values that a report line cannot hold. All are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from hitflow.functions.extract import lower_key
from hitflow.sources.feed import HiddenInputError, read_feed_location


def put(folder: str, key: str, text: str = "ip\n1.2.3.4\n") -> None:
    path = os.path.join(folder, key.lstrip("/"))
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as file:
        file.write(text)


def test_a_key_may_hold_the_location_again(spark, workdir):
    nested = f"old{workdir}/a.tsv"
    put(workdir, "a.tsv")
    put(workdir, nested)
    keys = {row.feed_file for row in read_feed_location(spark, workdir).select("feed_file").collect()}
    assert keys == {"a.tsv", nested}


@pytest.mark.parametrize("key", ["_c.tsv", ".d.tsv", "_late/e.tsv"])
def test_hidden_input_stops_the_job(spark, workdir, key):
    put(workdir, "a.tsv")
    put(workdir, "_note.txt")
    assert read_feed_location(spark, workdir).count() == 2
    put(workdir, key)
    with pytest.raises(HiddenInputError, match=key):
        read_feed_location(spark, workdir)


def test_keys_do_not_follow_the_locale(spark):
    locale = spark.sparkContext._jvm.java.util.Locale
    before = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        # The values come from rows, so that nothing is folded before the locale changes.
        rows = spark.createDataFrame([("ÇAY LIMON",), ("ΟΔΟΣ",), (None,)], "word string")
        found = [row[0] for row in rows.select(lower_key(F.col("word"))).collect()]
    finally:
        locale.setDefault(before)
    assert found == ["çay limon", "οδος", None]
