"""Leaked test items against a search that compares all words."""

from __future__ import annotations

import re

import pytest

from hitflow.llm.decontamination import find_leaks, without_leaks
from hitflow.llm.jobs import benchmark_leaks
from hitflow.plans.tables import load_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def leaks_by_hand(texts: dict, items: list[tuple], size: int) -> dict:
    """(words, hit words, items) of each text."""
    windows = {}
    for item, text in items:
        words = words_of(text)
        width = min(size, len(words))
        for k in range(len(words) - width + 1 if width else 0):
            windows.setdefault(tuple(words[k : k + width]), set()).add(item)
    found = {}
    for key, text in texts.items():
        words, hit, met = words_of(text), set(), set()
        for width in {len(w) for w in windows}:
            for k in range(len(words) - width + 1):
                if owners := windows.get(tuple(words[k : k + width])):
                    hit.update(range(k, k + width))
                    met |= owners
        found[key] = (len(words), len(hit), sorted(str(item) for item in met if item is not None))
    return found


@pytest.fixture(scope="module")
def items(spark, texts):
    passage = " ".join(texts[10].split()[40:60]).upper()
    far = " ".join(texts[13].split()[19_990:])
    rows = [(1, passage), (2, f"x {passage}"), (2, far), (30, "12, 34"), (4, None), (5, " ?! "), (None, "ONE")]
    return spark.createDataFrame([*rows, (7, "日本語")], "item_id long, text string")


@pytest.mark.parametrize("most", [1_000_000, 20])
def test_hit_words_and_items(docs, texts, items, most):
    found = find_leaks(docs, items, words=10, into="leak", most=most).collect()
    expected = leaks_by_hand(texts, items.collect(), 10)
    assert {r.doc_id: (r.leak.n_words, r.leak.n_hit, r.leak["items"]) for r in found} == expected
    assert expected[10][2] == ["1", "2"] and expected[13][2] == ["2"] and expected[9][1] == 1
    for row in found:
        data = (texts[row.doc_id] or "").encode()
        parts = [data[s.start : s.end].decode() for s in row.leak.spans]
        assert sum(len(words_of(part)) for part in parts) == row.leak.n_hit
        if parts:
            assert len(words_of(row.leak.clean)) == row.leak.n_words - row.leak.n_hit


def test_leaks_are_removed(docs, texts, items, no_docs):
    found = find_leaks(docs, items, words=10)
    kept = {row.doc_id: row.text for row in without_leaks(found).collect()}
    assert kept[1] == texts[1] and kept[5] is None and len(kept[10]) < len(texts[10])
    assert without_leaks(found).columns == docs.columns
    whole = {row.doc_id for row in without_leaks(found, whole=True).collect()}
    assert 1 in whole and not {10, 13, 16} & whole
    assert find_leaks(no_docs, items).count() == 0
    assert find_leaks(docs, items.limit(0)).where("leak.n_hit > 0").isEmpty()


def test_benchmark_leaks(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text for r in load_table(spark, data_dir, "documents").collect()}
    items = [(r.item_id, r.text) for r in load_table(spark, data_dir, "benchmark").collect()]
    expected = leaks_by_hand(texts, items, 10)
    found = {r.doc_id: r for r in benchmark_leaks(spark, data_dir).collect()}
    assert {k: (r.n_words, r.n_hit, r.n_items) for k, r in found.items()} == {
        k: (words, hit, len(met)) for k, (words, hit, met) in expected.items()
    }
    assert any(r.contaminated for r in found.values())
