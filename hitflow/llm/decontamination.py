"""Test questions that leaked into training documents: found, listed and removed.

The word windows of the test items are hashed into a set that every task holds. A document's windows
are looked up in it, and what the set holds is verified by comparing the words, so no hash
collision marks a document. Documents are read in place and not shuffled, so a passage in a third
of them, or a third of them in one group of copies, makes no task larger.

A set has at most ``most`` windows, which bounds the memory of a task. Larger test sets are searched
for in parts, one scan of the documents for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hitflow.llm.polyhash import PrefixHash
from hitflow.llm.tables import BROADCAST_ROWS, saved, text_groups

#: ASCII letters in lower case, digits and all bytes of other characters; 0 for what parts words.
_WORD = np.arange(256, dtype=np.uint8)
_WORD[65:91] += 32
_WORD[:48] = _WORD[58:65] = _WORD[91:97] = _WORD[123:128] = 0

_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_FOUND = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("spans", pa.list_(_SPAN)),
        ("clean", pa.string()),
    ]
)
_FOUND_SQL = (
    "struct<n_words: bigint, n_hit: bigint, items: array<string>, "
    "spans: array<struct<start: int, end: int>>, clean: string>"
)


class Words:
    """The words of many texts: their places, and all of them in one buffer, a space after each."""

    def __init__(self, texts: list[bytes]):
        codes = _WORD[np.frombuffer(b"\0".join(texts) + b"\0", dtype=np.uint8)]
        inside = np.concatenate(([False], codes != 0))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        #: Text k has the words from entry k up to entry k + 1.
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        spaced = codes[inside[1:] | inside[:-1]]
        spaced[spaced == 0] = 32
        self.spaced = spaced.tobytes()
        self.at = np.concatenate(([0], np.cumsum(self.ends - self.starts + 1)))
        self.hash = PrefixHash(spaced)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The first words of all windows of ``size`` words in one text, and the windows' hashes."""
        counts = np.maximum(np.diff(self.bounds) - size + 1, 0)
        first = np.arange(counts.sum()) + np.repeat(self.bounds[:-1] - np.cumsum(counts) + counts, counts)
        return first, self.hash.spans(self.at[first], self.at[first + size] - 1).view(np.int64)

    def window(self, first: int, size: int) -> bytes:
        return self.spaced[self.at[first] : self.at[first + size] - 1]


def _item_windows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_groups(batches):
            words, found = Words(texts), []
            for k, (item, low, high) in enumerate(
                zip(batch.column("item").to_pylist(), words.bounds[:-1], words.bounds[1:], strict=True)
            ):
                width = min(size, int(high - low))
                if width:
                    found += [(item, width, words.window(at, width)) for at in range(low, high - width + 1)]
            items, widths, windows = zip(*found, strict=True) if found else ((), (), ())
            columns = [pa.array(items, pa.string()), pa.array(widths, pa.int32()), pa.array(windows, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["item", "words", "window"])

    return rows


class WindowSet:
    """Windows of test items, found by hash and told apart by their words."""

    def __init__(self, table: pa.Table):
        grouped = table.group_by(["words", "window"]).aggregate([("item", "distinct")])
        windows = grouped.column("window").to_pylist()
        joined = np.frombuffer(b"".join(windows), dtype=np.uint8)
        ends = np.cumsum([0, *map(len, windows)])
        hashes = PrefixHash(joined).spans(ends[:-1], ends[1:]).view(np.int64)
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.windows = pa.array(windows, pa.binary()).take(pa.array(order))
        self.items = grouped.column("item_distinct").combine_chunks().take(pa.array(order))
        self.sizes = sorted(set(grouped.column("words").to_pylist()))

    def hits(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """(first word, size, window of the set) of each window that the texts share with the set."""
        for size in self.sizes:
            first, hashes = words.windows(size)
            at = np.searchsorted(self.hashes, hashes)
            at[at == len(self.hashes)] = 0
            for k in np.flatnonzero(self.hashes[at] == hashes).tolist():
                one, row = words.window(first[k], size), int(at[k])
                while row < len(self.hashes) and self.hashes[row] == hashes[k]:
                    if self.windows[row].as_py() == one:
                        yield int(first[k]), size, row
                    row += 1


def _search(batches: Iterator[pa.RecordBatch], known: WindowSet) -> Iterator[pa.RecordBatch]:
    """Fill the last column with what is found, added to what it holds from earlier parts."""
    for batch, texts in text_groups(batches):
        words = Words(texts)
        change = np.zeros(len(words.starts) + 1, dtype=np.int64)
        rows: dict[int, set[int]] = {}
        for first, size, row in known.hits(words):
            change[first] += 1
            change[first + size] -= 1
            rows.setdefault(int(np.searchsorted(words.bounds, first, side="right")) - 1, set()).add(row)
        hit = np.cumsum(change[:-1]) > 0
        found = []
        for k, before in enumerate(batch.column(-1).to_pylist()):
            low, high, start = words.bounds[k], words.bounds[k + 1], words.text_starts[k]
            items = set(before["items"] if before else ())
            for span in before["spans"] if before else ():
                hit[np.searchsorted(words.starts, start + span["start"]) : np.searchsorted(words.ends, start + span["end"], side="right")] = True
            for row in rows.get(k, ()):
                items.update(item for item in known.items[row].as_py() if item is not None)
            one = {"n_words": int(high - low), "n_hit": int(hit[low:high].sum()), "items": sorted(items), "spans": []}
            if one["n_hit"]:
                edges = np.flatnonzero(np.diff(np.concatenate(([False], hit[low:high], [False]))))
                starts = (words.starts[low + edges[0::2]] - start).tolist()
                ends = (words.ends[low + edges[1::2] - 1] - start).tolist()
                one["spans"] = [{"start": a, "end": b} for a, b in zip(starts, ends, strict=True)]
                kept = zip([0, *ends], [*starts, len(texts[k])], strict=True)
                one["clean"] = b"".join(texts[k][a:b] for a, b in kept).decode()
            found.append(one)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, _FOUND)], batch.schema.names)


def find_leaks(
    docs: DataFrame, items: DataFrame, words: int = 10, into: str = "leak", most: int = BROADCAST_ROWS
) -> DataFrame:
    """``docs`` and a new column ``into``: where their texts repeat ``words`` words of a test item.

    docs: a ``text`` and any other columns. items: ``item_id`` and ``text``. Words are runs of ASCII letters
    and digits and of all other characters beyond ASCII, with A-Z in lower case. An item of fewer
    words counts as one window. The new column has n_words; n_hit, the words inside shared windows; items,
    the distinct ids of the items met, as sorted strings; spans, the byte ranges of hit words; and
    clean, the text without them (null if nothing is hit). Null and empty texts have no words.
    Items that share an id count as one; the words of an item without an id are hit, but it is
    not listed. Repeated documents stay.
    """
    texts = items.select(F.col("item_id").cast("string").alias("item"), "text")
    windows = saved(
        texts.mapInArrow(_item_windows(words), "item string, words int, window binary").distinct(), "windows"
    )
    parts = max(1, -(-windows.count() // most))
    found = docs.withColumn(into, F.lit(None).cast(_FOUND_SQL))
    schema = StructType(found.schema.fields)
    for part in range(parts):
        if part:
            found = saved(found, "part-searched")
        dealt = F.pmod(F.xxhash64("window", "item"), F.lit(parts)) == part
        known = docs.sparkSession.sparkContext.broadcast(WindowSet(windows.where(dealt).toArrow()))

        def search(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            return _search(batches, known.value)

        found = found.mapInArrow(search, schema)
    return found


def without_leaks(docs: DataFrame, leak: str = "leak", whole: bool = False) -> DataFrame:
    """The result of :func:`find_leaks` without what is shared: the hit words, or ``whole`` documents."""
    if whole:
        return docs.where(F.col(f"{leak}.n_hit") == 0).drop(leak)
    return docs.withColumn("text", F.coalesce(f"{leak}.clean", "text")).drop(leak)
