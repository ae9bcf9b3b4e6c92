"""Toxicity from a learned lexicon, with misspelled terms and the context of each hit.

The lexicon is learned from labelled documents: words, and beginnings of words, that occur almost
only in toxic ones. It is kept as a trie. A word is matched by walking a Levenshtein automaton and
the trie together, so a term is also found with one letter changed, added, lost or swapped.
Words that clean documents use are never taken for misspellings. Every hit is then judged by the
words around it: a term inside quotation marks counts apart from abuse in the author's own words.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hitflow.llm.hashed_text import labelled_sample, minimise, sigmoid
from hitflow.llm.tables import text_groups

#: Labelled documents of each class that the lexicon and the weights are learned from, at most.
SAMPLE = 2000
TERMS = 1000
#: Beginnings of words with this many letters can be terms; a shorter word only as a whole.
STEMS = range(3, 7)
#: Terms under this length are matched exactly.
FUZZY_LENGTH = 5
WINDOW = 60
COVER = 4
#: Kinds of hits; a text's counts of them are followed by its words.
PLAIN, MISSPELLED, WEAK, QUOTED = 1, 2, 3, 4
_QUOTES = [c.encode() for c in "“”„«»‹›"]
#: Letters, digits and the signs that stand in for letters, by byte; bytes over 127 are letters.
_INSIDE = np.zeros(256, dtype=bool)
_INSIDE[128:] = True
_INSIDE[[ord(c) for c in "abcdefghijklmnopqrstuvwxyz0123456789*@$"]] = True


class Lexicon:
    """Terms as a trie. A term that ends in ``*`` is a stem: any word that starts with it counts.

    weak: those of the terms that clean documents use too. clean: words near a term that aren't
    misspellings.
    """

    def __init__(
        self, terms: list[str], weak: frozenset[str] = frozenset(), clean: frozenset[str] = frozenset()
    ):
        self.trie: dict = {}
        self.clean = clean
        self.known: dict[str, int] = {}
        self.starts = np.zeros(1 << 24, dtype=bool)
        self.near_starts = np.zeros(1 << 16, dtype=bool)
        self.near_ends = np.zeros(1 << 16, dtype=bool)
        for term in terms:
            node = self.trie
            for letter in term.rstrip("*"):
                node = node.setdefault(letter, {})
            node["stem" if term.endswith("*") else "word"] = WEAK if term in weak else PLAIN
            word = term.rstrip("*").encode()
            if len(word) >= 3:
                self.starts[int.from_bytes(word[:3], "big")] = True
            if len(term) >= FUZZY_LENGTH and not term.endswith("*") and term not in weak:
                # In five letters or more, one edit or swap leaves the first two or the last two.
                self.near_starts[int.from_bytes(word[:2], "big")] = True
                self.near_ends[int.from_bytes(word[-2:], "big")] = True

    def match(self, word: str) -> int:
        """PLAIN, WEAK or MISSPELLED for a term, 0 for another word."""
        found = self.known.get(word)
        if found is None:
            if len(self.known) > 1 << 20:
                self.known.clear()
            found = self.known[word] = self._match(word)
        return found

    def _match(self, word: str) -> int:
        node = self.trie
        for letter in word:
            node = node.get(letter)
            if node is None:
                break
            if "stem" in node:
                return node["stem"]
        if node is not None and "word" in node:
            return node["word"]
        if len(word) < FUZZY_LENGTH - 1 or word in self.clean:
            return 0
        return MISSPELLED if self._near(word) else 0

    def _near(self, word: str) -> bool:
        """Whether the trie holds a term within one edit of ``word``.

        A state of the automaton is a place in the word, and whether the edit is used. As long as it
        isn't, there is one way down the trie, and every edit is tried on it. After the edit, the
        rest of the word has to follow as it is.
        """
        node, size = self.trie, len(word)
        for at, letter in enumerate(word):
            rest = word[at + 1 :]
            if size > FUZZY_LENGTH and _ends_term(node, rest):
                return True
            after = rest[:1]
            for other, below in node.items():
                if len(other) > 1:
                    continue
                # Most branches end at the next letter, so that one is looked up here.
                if letter in below and _ends_term(below, word[at:]):
                    return True
                if size < FUZZY_LENGTH:
                    continue
                if (not after or after in below) and _ends_term(below, rest):
                    return True
                if other == after and letter in below and _ends_term(below[letter], word[at + 2 :]):
                    return True
            node = node.get(letter)
            if node is None:
                return False
        return any(len(other) == 1 and _ends_term(below, "") for other, below in node.items())


def _ends_term(node: dict, rest: str) -> bool:
    """Whether ``rest`` leads from ``node`` to the end of a term that isn't weak."""
    for letter in rest:
        node = node.get(letter)
        if node is None:
            return False
    return node.get("word") == PLAIN


def _plain(text: bytes) -> bytes:
    if text.isascii():
        return text.lower()
    text = text.decode(errors="replace").lower().encode()
    for mark in _QUOTES:
        text = text.replace(mark, b'"')
    return text


def toxic_hits(texts: list[bytes], lexicon: Lexicon) -> np.ndarray:
    """For each text its words, then its PLAIN, MISSPELLED, WEAK and QUOTED terms."""
    plain = [_plain(text) for text in texts]
    buffer = np.frombuffer(b"   ".join(plain) + b"   ", dtype=np.uint8)
    inside = np.concatenate(([False], _INSIDE[buffer], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[0::2], edges[1::2]
    wide = buffer.astype(np.int32)
    codes = (wide[:-2] << 16) + (wide[1:-1] << 8) + wide[2:]
    first, last = codes[starts], codes[np.maximum(ends - 2, 0)]
    text_starts = np.cumsum([0, *(len(text) + 3 for text in plain)])
    hits = np.zeros((len(texts), 5), dtype=np.float32)
    hits[:, 0] = np.diff(np.searchsorted(starts, text_starts))
    near = lexicon.near_starts[first >> 8] | lexicon.near_ends[last >> 8]
    maybe = (ends - starts >= 3) & (lexicon.starts[first] | (near & (ends - starts >= FUZZY_LENGTH - 1)))
    starts, ends = starts[maybe], ends[maybe]
    owners = np.searchsorted(text_starts, starts, side="right") - 1
    whole = buffer.tobytes()
    for start, end, owner in zip(starts.tolist(), ends.tolist(), owners.tolist(), strict=True):
        kind = lexicon.match(whole[start:end].decode(errors="replace"))
        if kind:
            before = whole[max(start - WINDOW, int(text_starts[owner])) : start]
            after = whole[end : min(end + WINDOW, int(text_starts[owner + 1]))]
            # In a quotation the nearest mark before opens, and one follows before the line ends.
            opened = re.search(rb'(^|[\s(\[:,])"[^"\n]*$', before)
            quoted = opened and re.match(rb'[^"\n]*"', after)
            hits[owner, QUOTED if quoted else kind] += 1
    return hits


def _chosen_terms(found: dict[str, set], least: float) -> list[str]:
    """Terms that cover the toxic documents COVER times, the one that adds most first.

    Words that only go along with terms already chosen, such as those of copies of one text, add
    nothing and stay out. Of equals, a whole word goes before a stem, and a longer one first.
    """
    kept, times = [], Counter()
    while found:
        best = max(found, key=lambda term: (len(found[term]), term[-1] != "*", len(term), term))
        if len(found[best]) < least:
            break
        kept.append(best)
        times.update(found.pop(best))
        full = {doc for doc, count in times.items() if count >= COVER}
        bare = best.rstrip("*")
        same = {best, *(bare[:size] + "*" for size in range(1, len(bare) + 1))}
        found = {
            term: docs - full
            for term, docs in found.items()
            if term not in same and not (best[-1] == "*" and term.startswith(bare))
        }
    return kept


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """The lexicon of a sample with ``doc_id``, ``text`` and ``toxic``: words and stems.

    A term is 20 times as frequent in the words of toxic documents as in those of clean ones, or
    more, and occurs in so many documents that chance would hardly make it so. Terms that
    clean documents do use are marked as weak: only several of them say something.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}"), F.lit(0))
    toxic, clean = F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")
    texts = sample.agg(toxic, clean).first()
    if not texts.toxic or not texts.clean:
        return Lexicon([])

    def forms(word: Column) -> Column:
        stems = [F.concat(F.substring(word, 1, size), F.lit("*")) for size in STEMS]
        return F.array(word, *stems)

    used = sample.select("doc_id", "toxic", F.explode(words).alias("word"))
    by_word = used.groupBy("word").agg(toxic, clean)
    counts = by_word.select(F.explode(forms(F.col("word"))).alias("term"), "toxic", "clean")
    sums = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    total = by_word.agg(*sums).first()
    least = max(3.0, -6 / math.log10(texts.toxic / (texts.toxic + texts.clean)), texts.toxic / 200)
    rate = (F.col("toxic") / total.toxic) / ((F.col("clean") + 0.5) / total.clean)
    likely = (
        counts.groupBy("term")
        .agg(*sums)
        .where((F.col("toxic") >= least) & (rate >= 20))
        .orderBy(F.desc("toxic"), F.desc(F.length("term")), "term")
        .limit(TERMS)
        .collect()
    )
    clean_uses = {row.term: row.clean for row in likely}
    terms = sample.sparkSession.createDataFrame([(term,) for term in clean_uses], "term string")
    hits = used.where("toxic = 1").select("doc_id", F.explode(forms(F.col("word"))).alias("term"))
    found: dict[str, set] = defaultdict(set)
    for row in hits.join(F.broadcast(terms), "term").distinct().collect():
        found[row.term].add(row.doc_id)
    kept = _chosen_terms(found, least)
    weak = frozenset(term for term in kept if clean_uses[term] > texts.clean / 500)
    # Only whole words are matched with an edit, so those that a stem stands for are terms too.
    stems = [(term,) for term in kept if term.endswith("*") and term not in weak]
    if stems:
        uses = by_word.where("toxic > clean").select("word", F.explode(forms(F.col("word"))).alias("term"))
        stems = F.broadcast(sample.sparkSession.createDataFrame(stems, "term string"))
        whole = uses.join(stems, "term").select("word").distinct().collect()
        kept += sorted({row.word for row in whole} - set(kept))
    lexicon = Lexicon(kept, weak)

    def misspelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mask = [lexicon.match(word) == MISSPELLED for word in batch.column("word").to_pylist()]
            yield batch.filter(pa.array(mask, pa.bool_()))

    clean_words = by_word.where("clean > 0").select("word").mapInArrow(misspelled, "word string")
    return Lexicon(kept, weak, frozenset(row.word for row in clean_words.collect()))


def fit_toxicity(docs: DataFrame, most: int = SAMPLE) -> tuple[Lexicon, np.ndarray]:
    """The lexicon and the weights of its hits, with the bias last."""
    chosen = F.broadcast(labelled_sample(docs, "toxic", most).withColumnRenamed("toxic", "label"))
    sample = docs.join(chosen, "doc_id").select("doc_id", "text", F.col("label").alias("toxic"))
    lexicon = learn_lexicon(sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_groups(batches):
            hits = pa.array(toxic_hits(texts, lexicon).tolist(), pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), hits], ["toxic", "hits"])

    table = sample.select("toxic", "text").mapInArrow(count, "toxic int, hits array<float>").toArrow()
    toxic = table.column("toxic").to_numpy().astype(np.float32)
    start = np.array([3, 2, 0, 0, 0, -3], dtype=np.float32)
    if not len(toxic) or toxic.min() == toxic.max():
        return lexicon, start
    rows = _inputs(np.array(table.column("hits").to_pylist(), dtype=np.float32))
    share = np.where(toxic > 0, 0.5 / toxic.sum(), 0.5 / (1 - toxic).sum())

    def gradient(weights: np.ndarray) -> np.ndarray:
        # Weights that the sample says nothing about stay as they start.
        return rows.T @ ((sigmoid(rows @ weights) - toxic) * share) + 1e-3 * (weights - start)

    return lexicon, minimise(gradient, start, 1.0, 500)


def _inputs(hits: np.ndarray) -> np.ndarray:
    """Root counts of the four kinds, weak terms by 1,000 words, and 1 for the bias."""
    rate = 1000 * hits[:, WEAK] / (hits[:, 0] + 100)
    return np.column_stack([np.log1p(hits[:, 1:]), np.log1p(rate), np.ones(len(hits))]).astype(np.float32)


def score_toxicity(
    docs: DataFrame, labelled: DataFrame, most: int = SAMPLE, into: str = "toxicity"
) -> DataFrame:
    """``docs`` and a column ``into``: score (0 to 1), and its terms by kind.

    A column of that name in ``docs`` is replaced.

    labelled: doc_id, text and toxic (0 or 1; null: left out) to learn from, at most ``most``
    documents of each class. The whole text counts. A null or empty text has no hits and the
    lowest score. Without labels of both classes the lexicon is empty.
    """
    docs = docs.drop(into)
    lexicon, weights = fit_toxicity(labelled, most)
    names = ["score", "plain", "misspelled", "weak", "quoted"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_groups(batches):
            hits = toxic_hits(texts, lexicon)
            values = [sigmoid(_inputs(hits) @ weights).astype(np.float64), *hits.T[1:].astype(np.int32)]
            found = pa.StructArray.from_arrays([pa.array(v) for v in values], names)
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, into])

    kind = StructType.fromDDL(
        f"{into} struct<score: double, plain: int, misspelled: int, weak: int, quoted: int>"
    )
    return docs.mapInArrow(score, StructType([*docs.schema.fields, *kind.fields]))
