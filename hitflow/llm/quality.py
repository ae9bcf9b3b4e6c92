"""Text quality by ordinal regression on graded ratings (cumulative links).

One weight vector over hashed text features places a text on a line, and ordered thresholds cut the
line into grades: P(grade <= k) = sigmoid(threshold k - weights . text). The model gives an
expected grade and the probability of a good one, by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hitflow.llm.hashed_text import FEATURES, RAW, features, minimise, sample_features, sigmoid
from hitflow.llm.tables import text_groups

#: Rated documents of each grade that the model learns from, at most.
SAMPLE = 1000


def fit_grades(rated: DataFrame, most: int = SAMPLE) -> tuple[list[int], np.ndarray, np.ndarray]:
    """The grades in order, the weights, and one threshold under each grade but the first."""
    rows, labels = sample_features(rated, "grade", most, RAW)
    grades = sorted(set(labels))
    if len(grades) < 2:
        return grades, np.zeros(FEATURES, dtype=np.float32), np.zeros(0, dtype=np.float32)
    known = np.array([grades.index(label) for label in labels])
    cuts = len(grades) - 1
    share = 1 / np.bincount(known)[known] / len(grades)
    order = np.arange(len(rows))

    def gradient(model: np.ndarray) -> np.ndarray:
        at_most = sigmoid(model[FEATURES:] - (rows @ model[:FEATURES])[:, None])  # P(grade <= k)
        padded = np.column_stack([np.zeros(len(rows)), at_most, np.ones(len(rows))])
        chance = np.maximum(padded[order, known + 1] - padded[order, known], 1e-2)
        slope = at_most * (1 - at_most) * (share / chance)[:, None]
        # Of a text's own interval, the upper threshold should rise and the lower one fall.
        of_cut = slope * ((known[:, None] - 1 == np.arange(cuts)) * 1.0 - (known[:, None] == np.arange(cuts)))
        pull = -of_cut.sum(axis=1).astype(np.float32)
        return np.append(pull @ rows + 1e-5 * model[:FEATURES], of_cut.sum(axis=0)).astype(np.float32)

    def ordered(model: np.ndarray) -> np.ndarray:
        gaps = np.float32(0.5) * np.arange(cuts, dtype=np.float32)
        model[FEATURES:] = np.maximum.accumulate(model[FEATURES:] - gaps) + gaps
        return model

    start = ordered(np.zeros(FEATURES + cuts, dtype=np.float32))
    model = minimise(gradient, start, 1.0, 300, ordered)
    return grades, model[:FEATURES], model[FEATURES:]


def grade_documents(
    docs: DataFrame, rated: DataFrame, good: int, most: int = SAMPLE, into: str = "quality"
) -> DataFrame:
    """``docs`` and a column ``into``: expected (grade) and good, P(grade >= ``good``).

    A column of that name in ``docs`` is replaced.

    rated: doc_id, text and an integer grade (null: left out), of which at most ``most``
    documents of each grade are used. The whole text counts; a null text is read as empty. With
    ratings of one grade only, every text has that grade; without ratings, both values are null.
    """
    docs = docs.drop(into)
    grades, weights, thresholds = fit_grades(rated, most)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_groups(batches):
            line = features(texts, RAW) @ weights
            over = [np.ones(len(texts)), *(sigmoid(line - cut) for cut in thresholds), np.zeros(len(texts))]
            chances = -np.diff(np.array(over), axis=0)[: len(grades)]
            values = np.array(grades, dtype=np.float64)[:, None]
            found = [(values * chances).sum(axis=0), chances[values[:, 0] >= good].sum(axis=0)]
            missing = np.full(len(texts), not grades)
            column = pa.StructArray.from_arrays(
                [pa.array(value.astype(np.float64), mask=missing) for value in found], ["expected", "good"]
            )
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, into])

    kind = StructType.fromDDL(f"{into} struct<expected: double, good: double>")
    return docs.mapInArrow(grade, StructType([*docs.schema.fields, *kind.fields]))
