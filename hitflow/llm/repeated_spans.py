"""Passages that occur more than once anywhere in a corpus, found to the byte.

A byte is repeated if a string of ``length`` bytes over it also starts somewhere else. The strings
are the suffixes of all texts, cut to ``length``; to compare them, prefix polynomial hashes
give any span's hash in one step. Sorting one row for each byte of the corpus would cost many
times the input, so equal strings are met in three steps of growing detail.

1. *Anchors.* Each string picks the span of ANCHOR bytes in it with the least hash. Neighbours
   mostly pick the same one and form a block. Equal strings pick equal anchors, so anchors that
   occur once are done, as are those whose blocks are all equal: these are repeated as a whole.
2. *Cores.* In the other blocks, every STEP neighbouring strings have a common core, kept with the few
   bytes to its left and right. Cores that occur once, or always with equal sides, are done.
3. *Strings.* What is left lies at the ends of repeated passages: single strings, compared by core
   and sides.

Every step is a sum over hashes that Spark merges before it shuffles, so a passage in a third of
all documents is never one group. Equality of blocks and cores takes two independent 64-bit
hashes; the sides are compared as bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hitflow.llm.polyhash import PrefixHash
from hitflow.llm.tables import (
    bound_batches,
    free_name,
    saved,
    small_side,
    text_groups,
    with_row_key,
)

STEP = 16
_PLACE = np.uint64((1 << 32) - 1)


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values, in one pass forward and one backward."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def _block_rows(length: int):
    anchor_size = length // 4

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_groups(batches):
            sizes = np.array([len(text) for text in texts])
            buffer = np.frombuffer(b"".join(texts), dtype=np.uint8)
            if sizes.max() < length:
                continue
            first, second = PrefixHash(buffer), PrefixHash(buffer, 1)
            hashes = first.windows(anchor_size)
            # The place in the low half settles ties for the leftmost span.
            ranked = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64)
            chosen = _least_in_windows(ranked, length - anchor_size + 1) & _PLACE
            chosen = chosen.astype(np.int64)
            text_of = np.repeat(np.arange(len(texts)), sizes)
            text_starts = np.cumsum(sizes) - sizes
            place = np.arange(len(chosen))
            inside = text_of[place] == text_of[place + length - 1]
            new = np.ones(len(chosen) + 1, dtype=bool)
            new[1:-1] = (chosen[1:] != chosen[:-1]) | (inside[1:] != inside[:-1])
            edges = np.flatnonzero(new)
            starts, ends = edges[:-1], edges[1:]
            starts, ends = starts[inside[starts]], ends[inside[starts]]
            anchors, owners = chosen[starts], text_of[starts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("node").take(pa.array(owners)),
                    pa.array((anchors - text_starts[owners]).astype(np.int32)),
                    pa.array((anchors - ends + 1).astype(np.int32)),
                    pa.array((anchors - starts).astype(np.int32)),
                    pa.array(hashes[anchors].view(np.int64)),
                    pa.array(first.spans(starts, ends + length - 1).view(np.int64)),
                    pa.array(second.spans(starts, ends + length - 1).view(np.int64)),
                ],
                ["node", "at", "low", "high", "anchor", "block", "block_check"],
            )

    return rows


_BLOCKS = (
    "node long, at int, low int, high int, anchor long, block long, block_check long"
)


def _core_rows(length: int):
    core_size = length - STEP + 1

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_groups(batches):
            for node, blocks, text in zip(
                batch.column("node"), batch.column("blocks"), texts, strict=True
            ):
                flat = blocks.values
                at, low, high = (flat.field(k).to_numpy() for k in range(3))
                # Strings that start ``back`` bytes before the anchor, in steps of STEP.
                steps = high // STEP - low // STEP + 1
                block = np.repeat(np.arange(len(at)), steps)
                step = np.arange(len(block)) - np.repeat(np.cumsum(steps) - steps, steps)
                back = (low[block] // STEP + step) * STEP
                nearest = np.maximum(low[block] - back, 0)
                furthest = np.minimum(high[block] - back, STEP - 1)
                core = at[block] - back
                buffer = np.frombuffer(text, dtype=np.uint8)
                left, right = core - furthest, core + core_size + STEP - 1 - nearest
                sides = [
                    text[a:b] + text[b + core_size : c]
                    for a, b, c in zip(left.tolist(), core.tolist(), right.tolist(), strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([node.as_py()] * len(core), pa.int64()),
                        pa.array(core.astype(np.int32)),
                        pa.array(nearest.astype(np.int32)),
                        pa.array(furthest.astype(np.int32)),
                        pa.array(sides, pa.binary()),
                        *(
                            pa.array(
                                PrefixHash(buffer, which)
                                .spans(core, core + core_size)
                                .view(np.int64)
                            )
                            for which in (0, 1)
                        ),
                    ],
                    ["node", "at", "low", "high", "sides", "core", "core_check"],
                )

    return rows


_CORES = "node long, at int, low int, high int, sides binary, core long, core_check long"


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted spans without overlaps or gaps of no bytes between them."""
    for batch in batches:
        spans = []
        for row in batch.column("spans"):
            starts, ends = (row.values.field(k).to_numpy() for k in range(2))
            order = np.argsort(starts, kind="stable")
            starts, ends = starts[order], np.maximum.accumulate(ends[order])
            new = np.concatenate(([True], starts[1:] > ends[:-1]))
            last = np.concatenate((new[1:], [True]))
            spans.append(
                [
                    {"start": a, "end": b}
                    for a, b in zip(starts[new].tolist(), ends[last].tolist(), strict=True)
                ]
            )
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("node"), pa.array(spans, kind)], ["node", "spans"]
        )


def repeated_spans(docs: DataFrame, key: str = "doc_id", length: int = 400) -> DataFrame:
    """``node`` and ``spans``: byte ranges of its text that occur again, for texts that have any.

    docs: an integer ``key`` without repeats or nulls, and ``text``. Spans are sorted, maximal
    and half-open. Null, empty and short texts have none.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(key).cast("long").alias("node"), "text")
    blocks = saved(texts.mapInArrow(_block_rows(length), _BLOCKS), "blocks")
    both = F.struct("block", "block_check")
    anchors = saved(
        blocks.groupBy("anchor")
        .agg(F.count("*").alias("times"), F.min(both).alias("a"), F.max(both).alias("b"))
        .where("times > 1")
        .select("anchor", F.expr("a <> b").alias("differ")),
        "anchors",
    )
    again = saved(blocks.join(small_side(anchors), "anchor"), "again")
    span = F.struct(
        (F.col("at") - F.col("high")).alias("start"),
        (F.col("at") - F.col("low") + length).alias("end"),
    )
    # Equal blocks are repeated as a whole; one of them stays to be compared with the others.
    block = ["anchor", "block", "block_check"]
    distinct = saved(
        again.where("differ")
        .groupBy(block)
        .agg(F.count("*").alias("times"), F.min(F.struct("node", "at", "low", "high")).alias("one")),
        "distinct-blocks",
    )
    equal = again.where("differ").join(distinct.where("times > 1").select(block), block)
    whole = again.where("not differ").unionByName(equal).select("node", span.alias("span"))
    by_text = saved(
        distinct.select("one.*")
        .groupBy("node")
        .agg(F.collect_list(F.struct("at", "low", "high")).alias("blocks")),
        "open-blocks",
    )
    cores = saved(
        texts.join(small_side(by_text, "size(blocks)"), "node").mapInArrow(
            _core_rows(length), _CORES
        ),
        "cores",
    )
    both = F.struct("low", "high", "sides")
    met = saved(
        cores.groupBy("core", "core_check")
        .agg(F.count("*").alias("times"), F.min(both).alias("a"), F.max(both).alias("b"))
        .where("times > 1")
        .select("core", "core_check", F.expr("a <> b").alias("differ")),
        "shared-cores",
    )
    shared = saved(cores.join(small_side(met), ["core", "core_check"]), "met-cores")
    strings = (
        shared.where("differ")
        .withColumn("back", F.explode(F.sequence("low", "high")))
        .select(
            "node",
            (F.col("at") - F.col("back")).alias("start"),
            "core",
            "core_check",
            "back",
            F.expr(f"substring(sides, high - back + 1, {STEP - 1})").alias("sides"),
        )
    )
    string = ["core", "core_check", "back", "sides"]
    twice = strings.groupBy(string).agg(F.count("*").alias("times")).where("times > 1")
    single = strings.join(twice.drop("times"), string).select(
        "node", F.struct("start", (F.col("start") + length).alias("end")).alias("span")
    )
    found = whole.unionByName(
        shared.where("not differ").select("node", span.alias("span"))
    ).unionByName(single)
    return (
        found.groupBy("node")
        .agg(F.collect_list("span").alias("spans"))
        .mapInArrow(_merged, "node long, spans array<struct<start: int, end: int>>")
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes outside the spans, and the text of the whole characters among them."""
    for batch, texts in text_groups(batches):
        kept, clean = [], []
        for spans, text in zip(batch.column(-1).to_pylist(), texts, strict=True):
            parts, at = [], 0
            for span in spans or ():
                parts.append(text[at : span["start"]])
                at = span["end"]
            parts.append(text[at:])
            kept.append(b"".join(parts))
            clean.append("".join(part.decode(errors="ignore") for part in parts))
        cut = pa.StructArray.from_arrays(
            [batch.column(-1), pa.array(kept, pa.binary()), pa.array(clean, pa.string())],
            ["spans", "kept", "text"],
        )
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], cut], batch.schema.names)


def cut_repeated_spans(
    docs: DataFrame, key: str = "doc_id", length: int = 400, into: str = "cut"
) -> DataFrame:
    """``docs`` and a new column ``into``: the repeated spans (null if none), and what is left without them.

    kept has the bytes outside the spans, text the whole characters among them: a character of
    which a part is repeated goes. docs: ``key`` and ``text``; other columns are kept. Each row is a text of
    its own, also where the key is null or repeated.
    """
    columns = docs.columns
    docs, key = with_row_key(docs, key)
    spans = saved(repeated_spans(docs, key, length), "spans")
    of = free_name(docs, "of")
    spans = small_side(spans.toDF(of, into), f"size({into})")
    joined = docs.join(spans, F.col(key) == F.col(of), "left").drop(of)
    joined = joined.select(*columns, into)
    docs = docs.select(columns)
    kind = f"{into} struct<spans: array<struct<start: int, end: int>>, kept: binary, text: string>"
    return joined.mapInArrow(
        _cut, StructType([*docs.schema.fields, *StructType.fromDDL(kind).fields])
    )
