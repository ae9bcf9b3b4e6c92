"""Small tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, _spans string, mix int"


def sentence(random_: random.Random, words: int) -> str:
    return " ".join("".join(random_.choices("abcdefgh", k=random_.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Copies, near copies, a shared passage, and empty, blank, short, long and null texts."""
    chosen = random.Random(5)
    base, passage = sentence(chosen, 150), sentence(chosen, 90) + " é"
    words = base.split()
    near = " ".join([*words[:70], "changed", *words[71:]])
    far = " ".join(w if k % 6 else "other" for k, w in enumerate(words))
    found = {1: base, 2: base, 3: near, 4: far, 5: None, 6: "", 7: " \n ", 8: "One", 9: "one"}
    found |= {k: f"{sentence(chosen, 30)}\n{passage}\n{sentence(chosen, 40)}" for k in (10, 11, 12)}
    found |= {13: sentence(chosen, 20_000), 14: "!" * 900, 15: "日本語 🙂 " * 40, 16: "12 34"}
    return found


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents, with columns whose names the operators use themselves."""
    rows = [
        (k, text, None if k % 5 == 0 else "xx", None if k % 7 == 0 else f"s{k % 3}", None, "kept", 7)
        for k, text in texts.items()
    ]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
