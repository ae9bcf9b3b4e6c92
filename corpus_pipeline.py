"""From raw documents to token ids for training, in stages that each write their result.

Each stage takes (spark, docs, data_dir) and works on what the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitflow.llm.bpe import encode_decode
from hitflow.llm.language_id import identify_languages
from hitflow.llm.mixing import mixed
from hitflow.llm.near_duplicates import without_near_duplicates
from hitflow.llm.repeated_spans import cut_repeated_spans
from hitflow.llm.tables import free_name, saved
from hitflow.plans.tables import load_table

#: Passages of 50 words are nearly always longer than this.
PASSAGE = 200


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told; those without letters or between languages go."""
    name = free_name(docs, "language")
    found = identify_languages(docs, docs, into=name)
    rejected = (F.col(f"{name}.predicted") == "und") | F.col(f"{name}.ambiguous")
    return found.where(~rejected).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, Jaccard 0.8 or more."""
    return without_near_duplicates(docs, words=5, percent=80)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without the passages of PASSAGE bytes or more that occur again in the corpus."""
    name = free_name(docs, "cut")
    clean = cut_repeated_spans(docs, length=PASSAGE, into=name).withColumn("text", F.col(f"{name}.text"))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their target weights."""
    return mixed(docs)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document, and their count."""
    return encode_decode(docs).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", no_repeated_passages),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``, each written and read again."""
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
