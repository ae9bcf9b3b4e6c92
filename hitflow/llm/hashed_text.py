"""Hashed n-gram features of texts, a bounded labelled sample of them, and linear fitting."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitflow.llm.tables import saved, text_groups

FEATURES = 1 << 12
#: ASCII in lower case, with all but letters as space; other bytes as they are.
LETTERS = np.arange(256, dtype=np.uint8)
LETTERS[65:91] += 32
LETTERS[:65] = LETTERS[91:97] = LETTERS[123:128] = 32
RAW = np.arange(256, dtype=np.uint8)


def features(texts: list[bytes], seen_as: np.ndarray) -> np.ndarray:
    """One row of unit length for each text: root counts of its hashed three-byte spans.

    seen_as: what each byte is read as (LETTERS or RAW). A text starts and ends with a space.
    """
    buffer = seen_as[np.frombuffer(b" " + b"  ".join(texts) + b" ", dtype=np.uint8)].astype(np.uint32)
    grams = buffer[:-2] * np.uint32(0x9E3779B1)
    grams ^= buffer[1:-1] * np.uint32(0x85EBCA77)
    grams = (grams + buffer[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F) >> np.uint32(20)
    rows = np.zeros((len(texts), FEATURES), dtype=np.float32)
    start = 0
    for row, text in zip(rows, texts, strict=True):
        end = start + len(text) + 2
        np.sqrt(np.bincount(grams[start : end - 2], minlength=FEATURES), out=row, casting="same_kind")
        start = end
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-6)


def hash_remainder(key: str, divisor: int) -> Column:
    """crc32 of a key as text, modulo ``divisor``: a split that every engine can repeat."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def labelled_sample(docs: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` rows of each non-null label, the first in the order of a hash of doc_id.

    Counts by the hash's highest bits tell how far to read, so no task sorts all rows of a label.
    """
    key = F.xxhash64("doc_id")
    chosen = docs.where(F.col(label).isNotNull()).select("doc_id", label, F.shiftright(key, 48).alias("_part"))
    before = Window.partitionBy(label).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        chosen.groupBy(label, "_part")
        .agg(F.count("*").alias("_rows"))
        .withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .where(F.col("_before") < most)
        .select(label, "_part")
    )
    order = Window.partitionBy(label).orderBy(key, "doc_id")
    few = chosen.join(F.broadcast(parts), [label, "_part"]).withColumn("_rank", F.row_number().over(order))
    return saved(few.where(F.col("_rank") <= most).select("doc_id", label), "labelled-sample")


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """doc_id, text and label of a :func:`labelled_sample` of ``labels``, a table without texts.

    The sample is bounded, so it goes to the documents and no text is shuffled.
    """
    chosen = F.broadcast(labelled_sample(labels, label, most))
    return saved(docs.select("doc_id", "text").join(chosen, "doc_id"), "labelled-texts")


def sample_features(
    docs: DataFrame, label: str, most: int, seen_as: np.ndarray
) -> tuple[np.ndarray, list]:
    """Features and labels of :func:`labelled_sample`, brought to the driver: 8 KB a row."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_groups(batches):
            found = [row.tobytes() for row in features(texts, seen_as).astype(np.float16)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(found, pa.binary())], ["label", "features"]
            )

    chosen = F.broadcast(labelled_sample(docs, label, most).withColumnRenamed(label, "label"))
    kind = dict(docs.dtypes)[label]
    table = (
        docs.select("doc_id", "text")
        .join(chosen, "doc_id")
        .mapInArrow(rows, f"label {kind}, features binary")
        .toArrow()
    )
    values = b"".join(table.column("features").to_pylist())
    return (
        np.frombuffer(values, dtype=np.float16).reshape(-1, FEATURES).astype(np.float32),
        table.column("label").to_pylist(),
    )


def minimise(
    gradient: Callable[[np.ndarray], np.ndarray],
    start: np.ndarray,
    step: float,
    rounds: int,
    allowed: Callable[[np.ndarray], np.ndarray] = lambda at: at,
) -> np.ndarray:
    """Gradient descent with Nesterov's momentum. ``allowed`` moves a point into the allowed set."""
    at = ahead = start
    for k in range(rounds):
        new = allowed(ahead - step * gradient(ahead))
        ahead = new + k / (k + 3) * (new - at)
        at = new
    return at


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * values))
