"""Exact Jaccard join of documents on word shingles, and the groups its links form.

Every pair of documents at or over the threshold is found, in five steps.

1. *Copies.* Of documents with the same shingle set, one goes on and the others link to it.
2. *Prefixes.* A set is known by its PREFIX shingles with the least hashes, or all if it has no more. Two
   linked sets share percent of the least hashes of their union, but for chance, and these are in
   both prefixes. Only prefixes are shuffled, and a document of whose prefix less than ``needed``
   shingles occur elsewhere is done.
3. *Bands.* A common passage is no sign of a link, and would chain most of the other documents together.
   So these get a key for each of several bands of min-hashes, and are joined to the smallest document
   of each key they share, which keeps the edges as many as the rows. Unlike documents hardly ever
   share a key, and the connected components of these edges hold all links. In this step as in the
   one before, the chance to miss a link is below MISS, as small as that of equal hashes.
4. *Meetings.* Large components are cut into cells by size and hash, and cells that may hold linked
   documents meet in a task of their own, so no component has to fit one task.
5. *T-occurrence search* in each task (DivideSkip): a query needs T of its shingles in a partner.
   Its longest inverted lists are set aside, the short ones are merged by counting, and what
   reaches the lower count is probed in the long lists by binary search. A candidate that
   is connected to the query already is not probed again.

Work grows with the prefixes, and within one neighbourhood of m similar documents with m squared
over CHUNK.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitflow.llm.components import connected_components
from hitflow.llm.polyhash import mix
from hitflow.llm.shingles import shingle_sets
from hitflow.llm.tables import bound_batches, saved, small_side, text_groups

PREFIX = 128
MISS = 1e-12
#: A band has at most this many min-hashes.
BAND = 8
#: About how many documents are compared in one task.
CHUNK = 1024


@cache
def least_shared(percent: int) -> int:
    """How many shingles of a full prefix any linked set has too, but for a chance of MISS.

    By Chernoff's bound, of PREFIX draws with a chance of percent each, fewer than this many succeed
    with a probability below MISS.
    """
    chance = min(percent, 99.9) / 100

    def bound(share: float) -> float:
        rest = 1 - share
        return math.exp(-PREFIX * (share * math.log(share / chance) + rest * math.log(rest / (1 - chance))))

    fitting = (count for count in range(1, int(PREFIX * chance)) if bound(count / PREFIX) < MISS)
    return max(fitting, default=1)


def prefix_size(size: int, percent: int) -> tuple[int, int]:
    """How many of a set's least shingles it is known by, and how many of them any linked set has too."""
    if size * 100 <= percent * PREFIX:  # linked sets are known by all their shingles as well
        return size, -(-percent * size // 100)
    return min(size, PREFIX), least_shared(percent)


@cache
def band_factors(percent: int) -> np.ndarray:
    """A factor for each min-hash, with a row for each band.

    Linked sets agree in a min-hash with a chance of percent, so in a band of n with its n-th power. There
    are enough bands for them to agree in one, but for a chance of MISS.
    """
    chance = min(percent, 99.9) / 100
    size = max((n for n in range(1, BAND + 1) if chance**n >= 0.25), default=1)
    count = math.ceil(math.log(MISS) / math.log1p(-(chance**size)))
    return mix(np.arange(1, 1 + count * size, dtype=np.uint64)).reshape(count, size) | np.uint64(1)


def band_keys(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One key for each band: a hash of the least products of the shingles with its factors."""
    flat = factors.reshape(-1, 1)
    least = np.full(len(flat), np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 256):
        np.minimum(least, (flat * shingles[start : start + 256]).min(axis=1), out=least)
    keys = np.arange(len(factors), dtype=np.uint64)
    for column in least.reshape(factors.shape).T:
        keys = mix(keys * np.uint64(31) + column)
    return keys


def _signature_rows(words: int, percent: int):
    """Rows of a document: the size and a digest of its shingle set, and its prefix."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_groups(batches):
            sets = shingle_sets(texts, words)
            sizes = [prefix_size(len(one), percent) for one in sets]
            ends = np.cumsum([0, *(size for size, _ in sizes)]).astype(np.int32)
            prefixes = np.concatenate([one[:size] for one, (size, _) in zip(sets, sizes, strict=True)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("node"),
                    pa.array([len(one) for one in sets], pa.int64()),
                    pa.array([blake2b(one, digest_size=16).digest() for one in sets], pa.binary()),
                    pa.array([needed for _, needed in sizes], pa.int32()),
                    pa.ListArray.from_arrays(ends, pa.array(prefixes.view(np.int64))),
                ],
                ["node", "n_shingles", "digest", "needed", "prefix"],
            )

    return rows


def _band_rows(words: int, percent: int):
    """Rows of a document: its band keys."""
    factors = band_factors(percent)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_groups(batches):
            keys = np.concatenate([band_keys(one, factors) for one in shingle_sets(texts, words)])
            ends = np.arange(len(texts) + 1, dtype=np.int32) * np.int32(len(factors))
            bands = pa.ListArray.from_arrays(ends, pa.array(keys.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("node"), bands], ["node", "bands"])

    return rows


def _set_rows(words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_groups(batches):
            sets = [one.tobytes() for one in shingle_sets(texts, words)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("node", "cell", "meetings")), pa.array(sets, pa.binary())],
                ["node", "cell", "meetings", "shingles"],
            )

    return rows


class SetIndex:
    """Inverted lists over shingle sets, searched for sets that share T shingles (DivideSkip)."""

    def __init__(self, sets: list[np.ndarray]):
        self.count = len(sets)
        flat = np.concatenate(sets)
        owner = np.repeat(np.arange(self.count), [len(one) for one in sets])
        order = np.argsort(flat, kind="stable")
        self.owner = owner[order]
        self.keys, self.starts = np.unique(flat[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(flat))

    def search(self, query: np.ndarray, needed: int, wanted: np.ndarray) -> np.ndarray:
        """Of the ``wanted`` sets (a mask), those that share ``needed`` shingles with the query."""
        at = np.searchsorted(self.keys, query)
        at = at[at < len(self.keys)]
        at = at[np.isin(self.keys[at], query)]
        if len(at) < needed:
            return np.zeros(0, dtype=np.int64)
        at = at[np.argsort(self.ends[at] - self.starts[at], kind="stable")]
        short, long = at[: len(at) - needed + 1], at[len(at) - needed + 1 :]
        merged = np.concatenate([self.owner[self.starts[k] : self.ends[k]] for k in short])
        counts = np.bincount(merged, minlength=self.count)
        found = np.flatnonzero((counts >= needed - len(long)) & (counts > 0) & wanted)
        counts = counts[found]
        for left, k in zip(range(len(long), 0, -1), long, strict=True):
            if not len(found):
                break
            keep = counts + left >= needed
            found, counts = found[keep], counts[keep]
            entries = self.owner[self.starts[k] : self.ends[k]]
            place = np.minimum(np.searchsorted(entries, found), len(entries) - 1)
            counts = counts + (entries[place] == found)
        return found[counts >= needed]


def linking_edges(
    nodes: np.ndarray, sets: list[np.ndarray], cells: np.ndarray, percent: int
) -> list[tuple[int, int]]:
    """Edges between linked sets that connect all that links connect, over one meeting.

    Where two cells meet, only pairs across them are searched.
    """
    index = SetIndex(sets)
    sizes = np.array([len(one) for one in sets])
    group = np.arange(len(sets))
    across = len(set(cells)) > 1
    edges = []
    for one in np.argsort(-sizes, kind="stable"):
        size = int(sizes[one])
        # A partner no larger than the query has percent of its size or more; the overlap
        # needed with the smallest such partner holds for all.
        wanted = (group != group[one]) & (sizes <= size) & (100 * sizes >= percent * size)
        if across:
            wanted &= cells != cells[one]
        if not wanted.any():
            continue
        least = int(sizes[wanted].min())
        needed = max(1, -(-percent * (size + least) // (100 + percent)))
        for other in index.search(sets[one], needed, wanted):
            if group[other] == group[one]:
                continue
            shared = len(np.intersect1d(sets[one], sets[other], assume_unique=True))
            if 100 * shared >= percent * (size + int(sizes[other]) - shared):
                edges.append((int(nodes[one]), int(nodes[other])))
                group[group == group[other]] = group[one]
    return edges


def _link_cells(percent: int):
    def link(table: pa.Table) -> pa.Table:
        seen: dict[bytes, int] = {}
        edges, nodes, sets, cells = [], [], [], []
        rows = zip(*(table.column(c).to_pylist() for c in ("node", "cell", "shingles")))
        for node, cell, shingles in sorted(rows, key=lambda row: row[0]):
            first = seen.setdefault(shingles, node)
            if first != node:
                edges.append((first, node))
            else:
                nodes.append(node)
                cells.append(cell)
                sets.append(np.frombuffer(shingles, dtype=np.uint64))
        edges += linking_edges(np.array(nodes), sets, np.array(cells), percent)
        return pa.table(
            {
                "a": pa.array([a for a, _ in edges], pa.int64()),
                "b": pa.array([b for _, b in edges], pa.int64()),
            }
        )

    return link


def _copies(signed: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` from each document to the smallest one with the same shingle set."""
    known = signed.where("node is not null and n_shingles > 0").select("node", "digest")
    firsts = known.groupBy("digest").agg(F.min("node").alias("b"), F.count("*").alias("times"))
    firsts = saved(firsts.where("times > 1").drop("times"), "repeated-sets")
    return saved(
        known.join(small_side(firsts), "digest").where("node <> b").select(F.col("node").alias("a"), "b", "digest"),
        "copies",
    )


def _in_common(rows: DataFrame) -> DataFrame:
    """Of rows with ``node`` and ``part``: those whose part several nodes have, and its smallest node ``first``.

    A document has a row for each of its many parts, so even one that all documents share is a
    small portion of the rows, and the running windows hold none of them back.
    """
    order = Window.partitionBy("part").orderBy("node")
    first = F.first("node").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("first")
    following = F.lead("node").over(order).alias("following")
    shared = rows.select("*", first, following).where("first <> node or following is not null")
    return shared.drop("following")


def _sharing(signed: DataFrame) -> DataFrame:
    """``node`` of the documents that have enough of their prefix in common with others."""
    rows = signed.where("node is not null").select("node", "needed", F.explode("prefix").alias("part"))
    enough = _in_common(rows).groupBy("node", "needed").agg(F.count("*").alias("times"))
    return saved(enough.where("times >= needed").select("node").distinct(), "sharing")


def _shared_bands(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges ``a``, ``b`` from each document to the smallest one of each band key they share."""
    banded = texts.mapInArrow(_band_rows(words, percent), "node long, bands array<long>")
    edges = _in_common(banded.select("node", F.explode("bands").alias("part"))).where("first <> node")
    return edges.select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()


def _meetings(near: DataFrame, percent: int) -> DataFrame:
    """``node``, its ``cell``, and the ``meetings`` of cells in which its set is compared.

    near: node, component and n_shingles. A component of up to CHUNK documents is one cell. A larger
    one is cut by size, so that only neighbouring sizes can link, and by hash into cells of about CHUNK
    documents; every two cells that may hold linked documents meet. The tables of large components and
    of their cells have a row for many documents each, so they go to the documents.
    """
    everyone = near.groupBy("component").agg(F.count("*").alias("members"))
    large = small_side(saved(everyone.where(F.col("members") > CHUNK), "large-components"))
    whole = near.join(large, "component", "left_anti").select(
        "node", F.lit("").alias("cell"), F.array(F.col("component").cast("string")).alias("meetings")
    )
    # A little wider than the threshold, so that rounding can't part linked sizes by two steps.
    step = F.floor(F.log("n_shingles") / (1.001 * math.log(100 / percent))).cast("int")
    sized = near.join(large, "component", "left_semi").withColumn("size", step)
    cells = saved(
        sized.groupBy("component", "size").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks")),
        "cells",
    )
    each = cells.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    each = each.select("component", "size", "chunk")
    other = each.select("component", F.col("size").alias("size2"), F.col("chunk").alias("chunk2"))
    met = each.join(other, "component").where(
        "(size2 = size and chunk2 >= chunk) or size2 = size + 1"
    )
    meeting = F.concat_ws("/", "component", "size", "chunk", "size2", "chunk2").alias("meeting")
    both = met.select("component", "size", "chunk", meeting).unionByName(
        met.where("size2 <> size or chunk2 <> chunk").select(
            "component", F.col("size2").alias("size"), F.col("chunk2").alias("chunk"), meeting
        )
    )
    both = both.groupBy("component", "size", "chunk").agg(
        F.collect_list("meeting").alias("meetings")
    )
    dealt = sized.join(small_side(cells), ["component", "size"]).withColumn(
        "chunk", F.pmod(F.xxhash64("node"), "chunks").cast("int")
    )
    both = small_side(saved(both, "cell-meetings"), "size(meetings)")
    return whole.unionByName(
        dealt.join(both, ["component", "size", "chunk"]).select(
            "node", F.concat_ws("/", "size", "chunk").alias("cell"), "meetings"
        )
    )


def jaccard_groups(
    docs: DataFrame, key: str = "doc_id", words: int = 5, percent: int = 80
) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` (the smallest key reachable by links).

    docs: an integer ``key`` without repeats and a ``text``; other columns are ignored. Two documents
    link when the Jaccard similarity of their shingle sets is ``percent`` or more, compared in
    integers. A null or empty text, or one of white space, has no shingles and links with
    nothing; a text shorter than a shingle has its whole word sequence as its one shingle. A row
    with a null key is returned with a null component. An empty table gives an empty result.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(key).cast("long").alias("node"), "text")
    kind = "node long, n_shingles long, digest binary, needed int, prefix array<long>"
    signed = saved(texts.mapInArrow(_signature_rows(words, percent), kind), "signatures")
    copies = _copies(signed)
    again = small_side(copies).select(F.col("a").alias("node"), "digest")
    sizes = signed.select("node", "n_shingles")
    sharing = _sharing(signed.join(again, ["node", "digest"], "left_anti"))
    near = connected_components(_shared_bands(texts.join(small_side(sharing), "node"), words, percent))
    near = saved(near.join(sizes.distinct(), "node"), "neighbourhoods")
    members = saved(_meetings(near, percent), "meetings")
    sets = texts.join(small_side(members, "size(meetings)"), "node").mapInArrow(
        _set_rows(words),
        "node long, cell string, meetings array<string>, shingles binary",
    )
    links = (
        sets.select("node", "cell", "shingles", F.explode("meetings").alias("meeting"))
        .groupBy("meeting")
        .applyInArrow(_link_cells(percent), "a long, b long")
    )
    links = links.unionByName(copies.select("a", "b"))
    found = connected_components(links).select("node", F.col("component").alias("linked"))
    return sizes.join(found, "node", "left").select(
        F.col("node").alias(key), "n_shingles", F.coalesce("linked", "node").alias("component_id")
    )


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that link, directly or over others, to a smaller doc_id.

    Rows that share a doc_id count as one document, and all of them stay or go. Of rows that share
    both doc_id and text, one stays.
    """
    groups = jaccard_groups(docs, "doc_id", words, percent)
    others = saved(groups.where("component_id < doc_id").select("doc_id").distinct(), "copies")
    kept = docs.join(small_side(others), "doc_id", "left_anti").select(docs.columns)
    ids = docs.groupBy("doc_id").agg(F.count("*").alias("times"))
    again = saved(ids.where("times > 1").select(F.col("doc_id").alias("again")), "repeated-ids")
    if again.isEmpty():
        return kept
    # Only rows whose doc_id occurs again are compared, so other texts are not shuffled.
    again, same = small_side(again), F.col("doc_id").eqNullSafe(F.col("again"))
    once = kept.join(again, same, "left_anti")
    return once.unionByName(kept.join(again, same, "left_semi").dropDuplicates(["doc_id", "text"]))
