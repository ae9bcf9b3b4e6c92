"""Which tokens of two tokenizers cover the same text, and how often each pair does so in a corpus.

Both tokenizers cut a text at byte offsets. Where both cut, a group of tokens ends, and the two tokens
that end there are linked. Finding the common offsets is a merge of two sorted lists, which
merge-path partitioning divides: the d-th diagonal of the grid of both lists crosses the path of the
merge at one point, which a binary search finds without merging what comes before. So the lists of
many texts are cut into pieces of equal work, however long a single text is. All pieces advance side
by side and emit the offsets that they share; a pair that lies on both sides of a boundary and the
groups that run over it are stitched from the neighbours.

Texts are encoded once. What a document keeps for the corpus-wide counts is its distinct pairs.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitflow.llm.tables import saved, small_side, text_groups

#: How a text is split before byte-level merges: the public pattern of that kind of vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Steps of the merge in one piece.
PIECE = 256
_LAST = np.iinfo(np.int64).max
_LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int32())])
_ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, groups string, "
    "links array<struct<a: int, b: int, times: int>>"
)


class Vocabulary:
    """The bytes of each token, and its id as text with the mark that follows it in a group."""

    def __init__(self, tokens: list[bytes], between: str, after: str):
        self.tokens = pa.array(tokens, pa.large_binary())
        self.sizes = np.array([len(token) for token in tokens], dtype=np.int64)
        self.texts = [f"{k}{mark}" for mark in (between, after) for k in range(len(tokens))]

    def ends(self, ids: np.ndarray) -> np.ndarray:
        return np.cumsum(self.sizes[ids])

    def joined(self, ids: np.ndarray) -> bytes:
        """The bytes of all tokens in order."""
        data = self.tokens.take(pa.array(ids)).buffers()[2]
        return data.to_pybytes()[: int(self.sizes[ids].sum())] if data else b""


@cache
def byte_level(path: str):
    """A byte-level tokenizer from its file of token ranks: its vocabulary, and a function that encodes."""
    import tiktoken

    with open(path, "rb") as file:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    tokenizer = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token

    def encode(texts: list[str]) -> list[list[int]]:
        return [tokenizer.encode_ordinary(" " + text) for text in texts]

    return Vocabulary(tokens, ",", "|"), encode


@cache
def sentence_pieces(path: str):
    """A SentencePiece model, which puts a space before a text itself: as :func:`byte_level`."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)

    def token(k: int) -> bytes:
        piece = model.id_to_piece(k)
        return bytes([int(piece[3:5], 16)]) if model.is_byte(k) else piece.replace("▁", " ").encode()

    def encode(texts: list[str]) -> list[list[int]]:
        return model.encode(texts, num_threads=1)

    return Vocabulary([token(k) for k in range(model.get_piece_size())], ",", ";"), encode


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``a`` and in ``b`` of the values that both hold, in order.

    a and b: increasing, without repeats. Of equal values, the merge takes that of ``a`` first.
    """
    total = len(a) + len(b)
    diagonal = np.arange(0, total, piece)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (low < high).any():  # how many of the first values of the merge come from a
        middle = (low + high) // 2
        open_ = low < high
        from_a = np.zeros(len(low), dtype=bool)
        from_a[open_] = a[middle[open_]] <= b[diagonal[open_] - middle[open_] - 1]
        low, high = np.where(open_ & from_a, middle + 1, low), np.where(open_ & ~from_a, middle, high)
    i, j = low, diagonal - low
    # One value before a, so that a piece can look at its neighbour's last one, and one after both.
    a, b = np.concatenate(([-1], a, [_LAST])), np.append(b, _LAST)
    found = np.full((len(diagonal), min(piece, total)), -1, dtype=np.int64)
    places = np.zeros_like(found)
    for step in range(found.shape[1]):
        value = b[j]
        take_a = a[i + 1] <= value
        shared = ~take_a & (a[i] == value)
        found[shared, step], places[shared, step] = i[shared] - 1, j[shared]
        i = np.minimum(i + take_a, len(a) - 2)
        j = np.minimum(j + ~take_a, len(b) - 1)
    shared = found >= 0
    return found[shared], places[shared]


def _group_texts(a, b, ids_a, ids_b, last_a, last_b) -> tuple[pa.Array, np.ndarray]:
    """All ids as text, group by group, and where in that list each group ends.

    last_a and last_b: the places of the last token of each group.
    """
    size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    place_a = np.arange(len(ids_a)) + np.repeat(last_b + 1 - size_b, size_a)
    place_b = np.arange(len(ids_b)) + np.repeat(last_a + 1, size_b)
    codes_a, codes_b = ids_a.copy(), ids_b + len(a.texts)
    codes_a[last_a] += len(a.sizes)
    codes_b[last_b] += len(b.sizes)
    codes = np.empty(len(ids_a) + len(ids_b), dtype=np.int64)
    codes[place_a], codes[place_b] = codes_a, codes_b
    return pa.array(a.texts + b.texts, pa.large_string()).take(pa.array(codes)), last_a + last_b + 2


def _encoded(texts: list[bytes], coder) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids, the number of each text's ids, and whether they spell a space and the text."""
    vocabulary, encode = coder
    found = encode([text.decode() for text in texts])
    counts = np.array([len(ids) for ids in found], dtype=np.int64)
    ids = np.fromiter(chain.from_iterable(found), dtype=np.int64, count=counts.sum())
    joined, ends = vocabulary.joined(ids), np.append(0, vocabulary.ends(ids))
    last = np.cumsum(counts)
    spelled = zip(ends[last - counts].tolist(), ends[last].tolist(), texts, strict=True)
    return ids, counts, np.array([bool(t) and joined[x:y] == b" " + t for x, y, t in spelled])


def _align_texts(texts: list[bytes], coder_a, coder_b) -> dict[str, pa.Array]:
    a, b = coder_a[0], coder_b[0]
    (ids_a, counts_a, right_a), (ids_b, counts_b, right_b) = (_encoded(texts, c) for c in (coder_a, coder_b))
    right = right_a & right_b
    ids_a, ids_b = ids_a[np.repeat(right, counts_a)], ids_b[np.repeat(right, counts_b)]
    counts_a, counts_b = counts_a * right, counts_b * right
    last_a, last_b = common_ends(a.ends(ids_a), b.ends(ids_b))

    words, group_ends = _group_texts(a, b, ids_a, ids_b, last_a, last_b)
    cut = np.searchsorted(last_a, np.cumsum(counts_a) - 1, side="right") * (len(last_a) > 0)
    n_groups = np.diff(cut, prepend=0)
    offsets = np.frombuffer(words.buffers()[1], dtype=np.int64)[: len(words) + 1]
    data = words.buffers()[2].to_pybytes() if len(words) else b""
    places = offsets[np.append(0, group_ends)[np.append(0, cut)]].tolist()
    groups = [data[x : max(x, y - 1)].decode() for x, y in zip(places[:-1], places[1:], strict=True)]

    text = np.repeat(np.arange(len(texts)), n_groups)
    pairs = (text * len(a.sizes) + ids_a[last_a]) * len(b.sizes) + ids_b[last_b]
    pairs, times = np.unique(pairs, return_counts=True)
    rest, id_b = np.divmod(pairs, len(b.sizes))
    text, id_a = np.divmod(rest, len(a.sizes))
    links = pa.StructArray.from_arrays(
        [pa.array(x.astype(np.int32)) for x in (id_a, id_b, times)], fields=list(_LINK)
    )
    ends = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    return {
        "n_a": pa.array(counts_a),
        "n_b": pa.array(counts_b),
        "n_groups": pa.array(n_groups),
        "groups": pa.array(groups, pa.string()),
        "links": pa.ListArray.from_arrays(pa.array(ends), links),
    }


def align_tokens(docs: DataFrame, ranks_path: str, sentence_piece_path: str) -> DataFrame:
    """The tokens of each text by a byte-level tokenizer (a) and a SentencePiece model (b), aligned.

    docs: doc_id and text; other columns are ignored, repeated rows stay. ranks_path: a .tiktoken file of
    base64 tokens and their ranks, which are the ids. Returned: doc_id; n_a and n_b,
    the tokens; n_groups; groups, as ids in text order (``1,2|3;4|5,6``: tokens 1 and 2 of a cover
    what token 3 of b does); and links, each distinct pair of tokens that end together with how often
    they do in this text. Special tokens are not used. A text that is null or empty, or that one
    of the tokenizers changes, has no tokens, groups or links.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = byte_level(ranks_path), sentence_pieces(sentence_piece_path)
        for batch, texts in text_groups(batches):
            found = _align_texts(texts, *coders)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *found.values()], ["doc_id", *found]
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rows, _ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """a, b, ``held`` (the links that hold the pair in all texts), and ``best``: no other a has more with b."""
    pairs = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.sum("times").alias("held"))
    best = F.col("held") == F.max("held").over(Window.partitionBy("b"))
    return pairs.withColumn("best", best)


def with_pair_counts(aligned: DataFrame) -> DataFrame:
    """The result of :func:`align_tokens` with the corpus-wide counts of its links, instead of them.

    It is computed once and saved, so drop or digest ``groups`` first where the text isn't needed.
    n_links: all links; n_best: those whose pair is the most frequent one of its b; count_sum: the
    sum of their pairs' counts. A text without links has zeros.
    """
    rows = saved(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = small_side(saved(pair_counts(rows), "pair-counts"))
    sums = (
        rows.select("row", F.inline("links"))
        .join(counts, ["a", "b"])
        .groupBy("row")
        .agg(
            F.sum("times").alias("n_links"),
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("held")).alias("count_sum"),
        )
    )
    return rows.drop("links").join(sums, "row", "left").drop("row").fillna(
        0, ["n_links", "n_best", "count_sum"]
    )
