"""Loading the landed tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def web_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "web_hits")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "feed_lines")


def feed_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "feed_objects")
