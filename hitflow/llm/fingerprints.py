"""Document fingerprints from prefix polynomial hashes.

The prefix array of a text (:mod:`hitflow.llm.polyhash`) gives the hash of any span in one step. So
two spans compare in one step, the longest common extension of two positions is found by binary
search, and a sketch of a text is the least hashes among all its short spans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from hitflow.llm.polyhash import PrefixHash
from hitflow.llm.tables import GROUP_BYTES, saved, small_side
from hitflow.session import ensure_checkpoint_dir

SPAN = 24
KEPT = 64
#: Both hash functions over one text.
Hashes = tuple[PrefixHash, PrefixHash]


def common_extension(one: Hashes, i: int, other: Hashes, j: int) -> int:
    """How far the texts agree from position i of one and j of the other, in bytes."""
    low, high = 0, min(len(one[0].prefix) - i, len(other[0].prefix) - j) - 1
    while low < high:
        middle = (low + high + 1) // 2
        if all(a.span(i, i + middle) == b.span(j, j + middle) for a, b in zip(one, other, strict=True)):
            low = middle
        else:
            high = middle - 1
    return low


class Fingerprint:
    """``text``: the hash of a whole text and the KEPT least distinct hashes of its spans, as hex.

    A text shorter than a span has itself as its one span; an empty one has none.
    """

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode(), dtype=np.uint8)
        self.hashed = PrefixHash(codes), PrefixHash(codes, 1)
        size = len(codes)
        hashes = self.hashed[0].windows(min(SPAN, size)) if size else np.zeros(0, dtype=np.uint64)
        few = hashes
        if len(hashes) > 4 * KEPT:  # enough of them lie under this bound, unless much is repeated
            few = hashes[hashes < np.uint64(((1 << 64) - 1) // len(hashes) * 3 * KEPT)]
        least = np.unique(few)[:KEPT]
        if len(least) < KEPT and len(few) < len(hashes):
            least = np.unique(hashes)[:KEPT]
        self.least = np.unique(least >> np.uint64(32)).astype(">u4")
        first, second = (one.span(0, size) for one in self.hashed)
        self.text = f"{first ^ size:016x}{second:08x}{self.least.tobytes().hex()}"


def likeness(one: Fingerprint, other: Fingerprint) -> float:
    """The Jaccard similarity of two texts' spans, estimated from the least of both; 1 if equal."""
    if one.text == other.text:
        return 1.0
    united = np.union1d(one.least, other.least)[:KEPT]
    shared = np.intersect1d(one.least, other.least, assume_unique=True)
    return float((shared <= united[-1]).sum() / len(united))


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the beginning of ``following``."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


def with_next_text(
    docs: DataFrame, use: Callable[[list[tuple]], pa.RecordBatch], kind: StructType
) -> DataFrame:
    """Apply ``use`` to lists of (doc_id, text, next text) that hold every document once.

    The next text is that of the next greater doc_id, and of the least after the greatest. Only the
    ids are sorted first; their ranges then take the texts in one shuffle, in which the first
    document of each range also goes to the range before it.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select("doc_id").distinct().repartitionByRange(parts, "doc_id").checkpoint()
    places = saved(ids.select("doc_id", F.spark_partition_id().alias("part")), "ranges")
    # One row for each range, so as many as there are shuffle partitions at most.
    firsts = places.groupBy("part").agg(F.min("doc_id").alias("doc_id")).orderBy("part").collect()
    guests = [
        (firsts[(k + 1) % len(firsts)].doc_id, row.part, True) for k, row in enumerate(firsts)
    ]
    places = saved(
        places.withColumn("guest", F.lit(False)).unionByName(
            spark.createDataFrame(guests, "doc_id long, part int, guest boolean")
        ),
        "places",
    ).withColumnRenamed("doc_id", "id")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            for doc_id, text, part, guest in zip(*(c.to_pylist() for c in batch.columns)):
                text = text or ""
                if last and last[2] == part:
                    held.append((*last[:2], text))
                    size += len(text)
                last = None if guest else (doc_id, text, part)
                if size > GROUP_BYTES:
                    yield use(held)
                    held, size = [], 0
        if held:
            yield use(held)

    return (
        docs.select("doc_id", "text")
        .join(small_side(places), F.col("doc_id").eqNullSafe(F.col("id")))
        .select("doc_id", "text", "part", "guest")
        .repartition(parts, "part")
        .sortWithinPartitions("part", "guest", "doc_id")
        .mapInArrow(rows, kind)
    )


_COMPARED = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_chars", pa.int64()),
        ("edited", pa.string()),
        ("shared_bytes", pa.int64()),
        ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()),
        ("near_next", pa.float64()),
    ]
)


def _compare(rows: list[tuple]) -> pa.RecordBatch:
    found = []
    text_before, following = None, None
    for doc_id, text, after in rows:
        own = following if text is text_before else Fingerprint(text)
        text_before, following = after, Fingerprint(after)
        changed = edited(text, after)
        new = Fingerprint(changed)
        found.append(
            (
                doc_id,
                len(text),
                changed,
                common_extension(own.hashed, 0, new.hashed, 0),
                own.text,
                new.text,
                likeness(own, new),
                likeness(own, following),
            )
        )
    columns = [pa.array(c, f.type) for c, f in zip(zip(*found), _COMPARED, strict=True)]
    return pa.RecordBatch.from_arrays(columns, schema=_COMPARED)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each document and of its edited text, to see how far they follow an edit.

    docs: doc_id and text (null: empty); other columns are ignored. :func:`edited` makes the edited text from
    the next document. Returns doc_id, n_chars (code points), edited, shared_bytes (the
    length of the beginning that both share), fingerprint, edited_fingerprint, and the likeness of
    the document's fingerprint to the edited text's and to the next document's. Rows with one
    doc_id follow each other; one document alone is next to itself.
    """
    return with_next_text(docs, _compare, from_arrow_schema(_COMPARED))
