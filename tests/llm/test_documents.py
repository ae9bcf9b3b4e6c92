"""Operators on documents against brute-force versions and exact round trips."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from hitflow.llm import near_duplicates
from hitflow.llm.bpe import encode_decode
from hitflow.llm.fingerprints import Fingerprint, common_extension, compare_with_edits, likeness
from hitflow.llm.jobs import repeated_bytes
from hitflow.llm.mixing import document_sizes, mixed, source_rates, with_copies
from hitflow.llm.near_duplicates import jaccard_groups, without_near_duplicates
from hitflow.llm.repeated_spans import cut_repeated_spans


def groups_by_hand(texts, words, percent):
    def shingles(text):
        found = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        if len(found) < words:
            return {tuple(found)} if found else set()
        return {tuple(found[k : k + words]) for k in range(len(found) - words + 1)}

    sets = {k: shingles(text) for k, text in texts.items()}
    group = {k: k for k in sets}
    for a, b in combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k]) for k in sets}


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (2, 50)])
def test_jaccard_groups(docs, texts, words, percent):
    found = jaccard_groups(docs, words=words, percent=percent).collect()
    expected = groups_by_hand(texts, words, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected


def test_large_neighbourhoods_meet_in_cells(docs, texts, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CHUNK", 1)
    found = {r.doc_id: r.component_id for r in jaccard_groups(docs, words=3, percent=60).collect()}
    assert found == {k: group for k, (_, group) in groups_by_hand(texts, 3, 60).items()}


def test_common_passages_do_not_chain_documents(spark, monkeypatch):
    """Every two texts share a passage or none, and each passage is in seven of them."""
    passage = {(x, y): " ".join(f"p{x}{y}w{k}" for k in range(20)) for x in range(7) for y in range(7)}
    rows = [
        (7 * m + b, " ".join(passage[x, (m * x + b) % 7] for x in range(7))) for m in range(7) for b in range(7)
    ]
    rows += [(100, " ".join(f"v{k}" for k in range(150))), (101, " ".join(f"v{k}" for k in range(148)))]
    compared = []
    meetings = near_duplicates._meetings

    def watched(near, percent):
        compared.extend(row.node for row in near.collect())
        return meetings(near, percent)

    monkeypatch.setattr(near_duplicates, "_meetings", watched)
    found = jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string"), percent=80).collect()
    assert {r.doc_id: r.component_id for r in found} == {k: min(k, 100) for k, _ in rows}
    assert sorted(compared) == [100, 101]


def test_one_of_each_group_stays(docs, no_docs):
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = {row.doc_id for row in kept.collect()}
    assert {1, 4, 5, 6, 10, 11, 12} <= ids and not {2, 3, 9} & ids
    assert without_near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("length", [400, 48])
def test_repeated_bytes(docs, texts, length):
    data = {k: (text or "").encode() for k, text in texts.items()}
    strings = Counter(t[k : k + length] for t in data.values() for k in range(len(t) - length + 1))
    for row in cut_repeated_spans(docs, length=length).collect():
        text = data[row.doc_id]
        gone = np.zeros(len(text), dtype=bool)
        for k in range(len(text) - length + 1):
            if strings[text[k : k + length]] > 1:
                gone[k : k + length] = True
        assert bytes(row.cut.kept) == bytes(np.frombuffer(text, np.uint8)[~gone])
        assert sum(s.end - s.start for s in row.cut.spans or []) == gone.sum()
        assert row.cut.text.isascii() or len(row.cut.text.encode()) <= len(row.cut.kept)


def test_what_is_left_can_be_read(spark, tmp_path):
    passage = " ".join(f"w{k}" for k in range(120))
    rows = [(1, f"One {passage} end"), (2, f"Two {passage} end"), (3, passage[:399]), (4, None)]
    rows += [(5, "é" + "ab" * 250), (6, "è" + "ab" * 250)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {row.doc_id: row for row in repeated_bytes(spark, str(tmp_path)).collect()}
    left = {1: "One", 2: "Two", 3: passage[:399], 4: "", 5: "é", 6: "è"}
    assert {k: row.text for k, row in found.items()} == left
    assert all(row.kept_sha256 == sha256(row.text.encode()).hexdigest() for row in found.values())


def test_ids_and_text_are_the_tokenizers_own(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    for most in (500_000, 40, 0):  # all repeated words in the table, a part of them, none
        rows = encode_decode(docs, path, table_words=most).collect()
        assert len(rows) == len(texts)
        for row in rows:
            ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
            assert list(np.frombuffer(row.ids, "<u4")) == ids and row.n_tokens == len(ids)
            assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_mix_meets_its_targets(spark):
    rows = [(k, "w " * (k % 17 + 1), f"s{k % 4}" if k % 5 else None) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = document_sizes(docs)
    taken = with_copies(sizes, source_rates(sizes)).collect()
    total = sum(row.size for row in taken)
    targets = {row.source: row.mix.target for row in taken}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        own = [row for row in taken if row.source == source]
        assert target <= 2 * own[0].mix.source_size
        assert sum(row.size * row.mix.copies for row in own) == pytest.approx(target, rel=0.03)
        assert all(0 <= row.mix.copies <= 2 for row in own)
    assert mixed(docs).count() == sum(row.mix.copies for row in taken)


def test_mix_of_odd_documents(docs, no_docs):
    taken = mixed(docs)
    assert taken.columns == docs.columns
    assert taken.select("mix").distinct().count() == 1  # the documents' own column of that name
    assert mixed(no_docs).count() == 0


def test_fingerprints_follow_edits(docs, texts):
    found = {row.doc_id: row for row in compare_with_edits(docs).collect()}
    order = sorted(texts)
    for k, doc_id in enumerate(order):
        text, after = texts[doc_id] or "", texts[order[(k + 1) % len(order)]] or ""
        quarter = len(text) // 4
        row = found[doc_id]
        assert row.edited == text[: len(text) - quarter] + after[:quarter]
        assert row.n_chars == len(text)
        assert row.shared_bytes == len(os.path.commonprefix([text.encode(), row.edited.encode()]))
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
    assert found[1].fingerprint == found[2].fingerprint != found[3].fingerprint
    assert found[1].near_next == 1 and found[4].near_next == 0 and found[13].near_edited > 0.4


def test_common_extension():
    one, other = Fingerprint("xxabcdefyy"), Fingerprint("abcdefzz")
    assert common_extension(one.hashed, 2, other.hashed, 0) == 6
    assert common_extension(one.hashed, 0, other.hashed, 0) == 0
    assert likeness(Fingerprint(""), Fingerprint("")) == 1 and likeness(one, Fingerprint("")) == 0


def test_texts_built_to_collide(spark):
    """Thue-Morse strings and their complements have equal polynomial hashes modulo a power of two."""
    word = "a"
    while len(word) < 2048:
        word += word.translate(str.maketrans("ab", "ba"))
    texts = {1: word, 2: word.translate(str.maketrans("ab", "ba"))}
    one, other = map(Fingerprint, texts.values())
    assert one.text != other.text and common_extension(one.hashed, 0, other.hashed, 0) == 0
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {row.component_id for row in jaccard_groups(docs, words=3).collect()} == {1, 2}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Each text comes twice, so that its word is in the table of repeated ones.
    for row in encode_decode(docs.unionAll(docs)).collect():
        ids = tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert list(np.frombuffer(row.ids, "<u4")) == ids


def test_links_of_long_texts_are_found(spark):
    """Pairs at and below the threshold, of sets far larger than what is shuffled of them."""
    random = np.random.default_rng(2)
    texts = {}
    for k in range(0, 120, 2):
        words = random.integers(0, 10**9, 1500 + k).astype(str)
        texts[k] = " ".join(words)
        # Replacing a word changes five shingles.
        other = words.copy()
        other[random.choice(300, 20 + k % 60, replace=False) * 5] = "x"
        texts[k + 1] = " ".join(other)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_groups(docs, percent=80).collect()}
    assert found == groups_by_hand(texts, 5, 80)
    assert len({group for _, group in found.values()}) in range(61, 120)
