"""Byte-pair encoding over a table of distinct words, and decoding through the vocabulary.

A tokenizer that never joins characters across white space gives a word the same ids wherever it
stands. So Spark counts the distinct words of the corpus, and the most frequent ones are encoded
once, into a table of bounded size that every task shares. A document's ids are its words' ids,
joined back by position. The words outside the table are rare, and many occur only once; they are
encoded where they stand, once for each group of texts. No text is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitflow.llm.mixing import WORD
from hitflow.llm.polyhash import PrefixHash
from hitflow.llm.shingles import word_edges
from hitflow.llm.tables import bound_batches, saved, text_groups

#: The most words of the table that every task shares: about 30 MB.
TABLE_WORDS = 500_000
_ENCODED = "doc_id long, n_tokens long, ids binary, decoded string"


@cache
def _tokenizer(model: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@cache
def _pieces(model: str) -> pa.Array:
    tokenizer = _tokenizer(model)
    return pa.array([tokenizer.id_to_token(k) for k in range(tokenizer.get_vocab_size())])


def _hashes(words: pa.Array, which: int) -> np.ndarray:
    """Hashes of strings, equal to those that :meth:`WordTable.encode` takes of words in texts."""
    sizes = pc.binary_length(words).to_numpy()
    buffer = np.frombuffer(b"".join(words.cast(pa.binary()).to_pylist()), dtype=np.uint8)
    ends = np.cumsum(sizes)
    return PrefixHash(buffer, which).spans(ends - sizes, ends)


def _encode_words(model: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word")
            found = _tokenizer(model).encode_batch(words.to_pylist(), add_special_tokens=False)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(_hashes(words, 0).view(np.int64)),
                    pa.array(_hashes(words, 1).view(np.int64)),
                    pa.array([one.ids for one in found], pa.list_(pa.int32())),
                ],
                ["first", "second", "ids"],
            )

    return rows


def _encode(words: list[str], model: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words in order, and the number of each word's ids."""
    found = [one.ids for one in _tokenizer(model).encode_batch(words, add_special_tokens=False)]
    sizes = np.array([len(ids) for ids in found], dtype=np.int64)
    return np.array([k for ids in found for k in ids], dtype=np.int32), sizes


class WordTable:
    """The ids of frequent words, found by two hashes of the word."""

    def __init__(self, table: pa.Table, model: str):
        self.model = model
        first, second = (table.column(c).to_numpy().view(np.uint64) for c in ("first", "second"))
        # Of words with the same first hash, one stays; the others count as outside the table.
        self.first, rows = np.unique(first, return_index=True)
        self.second = second[rows]
        ids = table.column("ids").combine_chunks()
        self.ids = ids.flatten().to_numpy()
        sizes = pc.list_value_length(ids).to_numpy().astype(np.int64)
        self.starts = (np.cumsum(sizes) - sizes)[rows]
        self.sizes = sizes[rows]

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and where each text's ids end."""
        buffer, starts, ends, bounds = word_edges(texts)
        first, second = (PrefixHash(buffer, which).spans(starts, ends) for which in (0, 1))
        distinct, at, word = np.unique(first, return_index=True, return_inverse=True)
        if (second[at][word] != second).any():
            both = np.column_stack([first, second])
            _, at, word = np.unique(both, axis=0, return_index=True, return_inverse=True)
            distinct = first[at]
        row = np.searchsorted(self.first, distinct)
        known = row < len(self.first)
        known[known] = (self.first[row[known]] == distinct[known]) & (
            self.second[row[known]] == second[at[known]]
        )
        whole = buffer.tobytes()
        rare = [whole[starts[k] : ends[k]].decode() for k in at[~known]]
        rare_ids, rare_sizes = _encode(rare, self.model)

        ids = np.concatenate([self.ids, rare_ids])
        sizes = np.zeros(len(distinct), dtype=np.int64)
        places = np.zeros(len(distinct), dtype=np.int64)
        sizes[known], places[known] = self.sizes[row[known]], self.starts[row[known]]
        sizes[~known] = rare_sizes
        places[~known] = len(self.ids) + np.cumsum(rare_sizes) - rare_sizes
        total = np.concatenate(([0], np.cumsum(sizes[word])))
        place = np.repeat(places[word] - total[:-1], sizes[word]) + np.arange(total[-1])
        return ids[place], total[bounds[1:]]


def _encoded(
    batches: Iterator[pa.RecordBatch], table: WordTable, model: str
) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_groups(batches):
        ids, ends = table.encode(texts)
        starts = np.concatenate(([0], ends[:-1]))
        packed = ids.astype("<u4").tobytes()
        pieces = pa.LargeListArray.from_arrays(
            np.concatenate(([0], ends)).astype(np.int64), _pieces(model).take(pa.array(ids))
        )
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(ends - starts, pa.int64()),
                pa.array([packed[4 * a : 4 * b] for a, b in zip(starts, ends)], pa.binary()),
                pc.binary_join(pieces, " ").cast(pa.string()),
            ],
            ["doc_id", "n_tokens", "ids", "decoded"],
        )


def word_table(docs: DataFrame, model: str, most: int = TABLE_WORDS) -> DataFrame:
    """The most frequent words of the texts, at most ``most``, each with its ids, encoded once.

    All words are counted. Words are taken by powers of two of their count, as many whole powers
    as fit; those that occur once are left out, since a table saves nothing for them.
    """
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    level = F.floor(F.log2(F.count("*").cast("double"))).cast("int").alias("level")
    counted = saved(words.groupBy("word").agg(level).where("level > 0"), "word-counts")
    least, held = 64, 0
    for row in counted.groupBy("level").count().orderBy(F.desc("level")).collect():
        held += row["count"]
        if held > most:
            break
        least = row.level
    kind = "first long, second long, ids array<int>"
    chosen = counted.where(F.col("level") >= least).select("word")
    return saved(chosen.mapInArrow(_encode_words(model), kind), "word-table")


def encode_decode(
    docs: DataFrame, tokenizer_path: str | None = None, table_words: int = TABLE_WORDS
) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit) and ``decoded`` text.

    docs: doc_id and text; other columns are ignored, repeated rows stay. tokenizer_path: a file of
    the tokenizers library whose tokens never span white space; default word_bpe_49k.json in
    the folder that TOKENIZER_DIR names. Decoding joins the ids to their pieces, with a space in
    between, as the library does for a tokenizer without a decoder. A null, empty or blank text
    has no ids and decodes to an empty text.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        model = file.read()
    bound_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    table = WordTable(word_table(docs, model, table_words).toArrow(), model)
    held = docs.sparkSession.sparkContext.broadcast(table)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encoded(batches, held.value, model)

    return docs.mapInArrow(rows, _ENCODED)
