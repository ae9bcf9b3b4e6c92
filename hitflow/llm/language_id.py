"""Language identification with error-correcting output codes.

Each language has a codeword of bits. One binary n-gram classifier for each bit predicts it from the
text, and the language whose codeword costs the least loss over all bits wins, so a few wrong bits
do not change the answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hitflow.llm.hashed_text import LETTERS, features, minimise, sample_features, sigmoid
from hitflow.llm.tables import bound_batches, text_groups

UNDETERMINED = "und"
#: Labelled documents of each language that the classifiers learn from, at most.
SAMPLE = 1000


def codewords(count: int) -> np.ndarray:
    """One row of -1 and 1 for each class, far from all others.

    Up to five classes have every way to split them as a bit; more have 10 bits for each doubling,
    the best of 200 random codes by least distance.
    """
    if count <= 5:
        splits = np.arange(1, max(2, 1 << (count - 1)))
        bits = splits[None, :] >> np.arange(count)[:, None] & 1
        return (2 * bits - 1).astype(np.float32)
    random, best, widest = np.random.default_rng(0), None, -1
    for _ in range(200):
        code = random.choice([-1, 1], (count, int(10 * np.log2(count)))).astype(np.float32)
        alike = code @ code.T - 2 * code.shape[1] * np.eye(count)
        if best is None or -alike.max() > widest:
            best, widest = code, -alike.max()
    return best


def fit_languages(docs: DataFrame, most: int = SAMPLE) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, codewords and bit weights learned from ``text`` and non-null ``lang``."""
    rows, labels = sample_features(docs, "lang", most, LETTERS)
    languages = sorted(set(labels))
    if not languages:
        return [], np.zeros((0, 0)), np.zeros((0, 0))
    code = codewords(len(languages))
    known = np.array([languages.index(label) for label in labels])
    share = (1 / np.bincount(known)[known] / len(languages)).astype(np.float32)[:, None]
    wanted = code[known]

    def gradient(weights: np.ndarray) -> np.ndarray:
        miss = -wanted * sigmoid(-wanted * (rows @ weights)) * share
        return rows.T @ miss + 1e-5 * weights

    weights = np.zeros((rows.shape[1], code.shape[1]), dtype=np.float32)
    return languages, code, minimise(gradient, weights, 4.0, 300)


def identify_languages(
    docs: DataFrame,
    labelled: DataFrame,
    most: int = SAMPLE,
    unsure: float = 0.5,
    into: str = "language",
) -> DataFrame:
    """``docs`` and a column ``into``: predicted, score (0 to 1) and ambiguous.

    A column of that name in ``docs`` is replaced.

    labelled: doc_id, text and lang to learn from, at most ``most`` documents of each language.
    docs: any table with a ``text``; the whole text counts. The score weighs the codewords by
    their loss; below ``unsure`` the language is flagged as ambiguous. A null text, or one
    without a letter, is UNDETERMINED with score 0, and so is every text if nothing is labelled.
    """
    bound_batches(docs.sparkSession)
    docs = docs.drop(into)
    languages, code, weights = fit_languages(labelled, most)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_groups(batches):
            bits = features(texts, LETTERS) @ weights
            loss = np.logaddexp(0, -bits[:, None, :] * code[None, :, :]).sum(axis=2)
            odds = np.exp(loss.min(axis=1, keepdims=True) - loss)
            score = odds.max(axis=1) / odds.sum(axis=1)
            best = [languages[k] for k in loss.argmin(axis=1)]
            found = pa.StructArray.from_arrays(
                [pa.array(best), pa.array(score, pa.float64())], ["predicted", "score"]
            )
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, into])

    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(languages))
    kind = StructType.fromDDL(f"{into} struct<predicted: string, score: double>")
    schema = StructType([*docs.schema.fields, *kind.fields])
    found = docs.mapInArrow(predict, schema) if languages else docs.withColumn(
        into, F.struct(F.lit(UNDETERMINED).alias("predicted"), F.lit(0.0).alias("score"))
    )
    language = F.struct(
        F.when(known, F.col(f"{into}.predicted")).otherwise(UNDETERMINED).alias("predicted"),
        F.when(known, F.col(f"{into}.score")).otherwise(0.0).alias("score"),
        (known & (F.col(f"{into}.score") < unsure)).alias("ambiguous"),
    )
    return found.withColumn(into, language)
