"""Word shingles of many texts at once, as 64-bit hashes."""

from __future__ import annotations

import numpy as np

from hitflow.llm.polyhash import PrefixHash, mix

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def word_edges(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one buffer, the starts and ends of their words in it, and each text's words.

    The last array has one entry more than there are texts: text k has the words from entry k up
    to entry k + 1.
    """
    buffer = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    space = np.concatenate(([True], _SPACE[buffer], [True]))
    edges = np.flatnonzero(space[1:] != space[:-1])
    text_ends = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return buffer, edges[0::2], edges[1::2], np.searchsorted(edges[0::2], text_ends)


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """The sorted distinct ``words``-word shingle hashes of each text.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case. A text with
    fewer words has one shingle, its whole sequence; one without words has none.
    """
    buffer, starts, ends, bounds = word_edges(texts)
    lower = _LOWER[buffer]
    hashes = PrefixHash(lower).spans(starts, ends) ^ PrefixHash(lower, 1).spans(starts, ends)
    joined = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
    for k in range(words):
        joined = mix(joined * np.uint64(31) + hashes[k : k + len(joined)])
    out = []
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        if high - low >= words:
            out.append(np.unique(joined[low : high - words + 1]))
        else:
            whole = np.full(int(high > low), high - low, dtype=np.uint64)
            for at in range(low, high):
                whole = mix(whole * np.uint64(37) ^ hashes[at : at + 1])
            out.append(whole)
    return out
