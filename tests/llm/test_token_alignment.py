"""Aligned tokens against the tokenizers themselves and plain set operations."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hitflow.llm.token_alignment import align_tokens, common_ends, with_pair_counts


def paths() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.mark.parametrize("piece", [1, 3, 64, 10_000])
@pytest.mark.parametrize("sizes", [(0, 0), (0, 5), (1, 1), (40, 3), (500, 700)])
def test_pieces_find_all_common_values(piece, sizes):
    random = np.random.default_rng(sum(sizes))
    a, b = (np.sort(random.choice(900, size, replace=False)) for size in sizes)
    in_a, in_b = common_ends(a, b, piece)
    shared, at_a, at_b = np.intersect1d(a, b, return_indices=True)
    assert list(in_a) == list(at_a) and list(in_b) == list(at_b)
    assert list(a[in_a]) == list(shared)


def groups_by_hand(text: str) -> list[tuple[list[int], list[int]]]:
    """Ids of both tokenizers between the characters where both cut; for texts in ASCII."""
    same = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    byte_level, pieces = Tokenizer.from_file(same), SentencePieceProcessor(model_file=paths()[1])
    byte_level.encode_special_tokens = True
    found = byte_level.encode(" " + text, add_special_tokens=False)
    a = dict(zip((end for _, end in found.offsets), found.ids, strict=True))
    ids = pieces.encode(text)
    sizes = [1 if pieces.is_byte(k) else len(pieces.id_to_piece(k)) for k in ids]
    b = dict(zip(np.cumsum(sizes).tolist(), ids, strict=True))
    groups, open_group = [], ([], [])
    for end in sorted(a.keys() | b.keys()):
        for ids, known in zip(open_group, (a, b), strict=True):
            ids += [known[end]] if end in known else []
        if end in a and end in b:
            groups.append(open_group)
            open_group = ([], [])
    return groups


@pytest.fixture(scope="module")
def aligned(docs):
    tagged = docs.where("doc_id = 8").withColumns(
        {"doc_id": F.lit(20), "text": F.lit("a <|endoftext|> and <s>  here")}
    )
    return align_tokens(docs.unionByName(tagged.select(docs.columns)), *paths())


def test_groups_of_odd_texts(aligned, texts):
    texts = texts | {20: "a <|endoftext|> and <s>  here"}
    rows = {row.doc_id: row for row in aligned.collect()}
    assert rows.keys() == texts.keys()
    for key, text in texts.items():
        row = rows[key]
        if not text:
            assert (row.n_a, row.n_b, row.n_groups, row.groups, row.links) == (0, 0, 0, "", [])
        elif text.isascii():
            groups = groups_by_hand(text)
            written = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
            assert row.groups == written and row.n_groups == len(groups)
            links = Counter((a[-1], b[-1]) for a, b in groups)
            assert {(x.a, x.b): x.times for x in row.links} == links
        else:
            assert row.n_groups == row.groups.count("|") > 0
            assert row.n_a + row.n_b == len(row.groups.replace("|", ",").replace(";", ",").split(","))


def test_a_text_that_a_tokenizer_changes_has_no_tokens(spark):
    docs = spark.createDataFrame([(1, "a ▁ b"), (2, "a b"), (2, "a b")], "doc_id long, text string")
    found = align_tokens(docs, *paths()).collect()
    assert [row.n_a > 0 for row in found] == [False, True, True]


def test_pair_counts(aligned, no_docs):
    rows = {row.doc_id: row for row in aligned.collect()}
    held = Counter()
    for row in rows.values():
        for link in row.links:
            held[link.a, link.b] += link.times
    most = Counter()
    for (_, b), count in held.items():
        most[b] = max(most[b], count)
    found = with_pair_counts(aligned).collect()
    assert len(found) == len(rows)
    for row in found:
        links = rows[row.doc_id].links
        assert row.n_links == row.n_groups == sum(x.times for x in links)
        assert row.count_sum == sum(x.times * held[x.a, x.b] for x in links)
        assert row.n_best == sum(x.times for x in links if held[x.a, x.b] == most[x.b])
    assert with_pair_counts(align_tokens(no_docs, *paths())).count() == 0
