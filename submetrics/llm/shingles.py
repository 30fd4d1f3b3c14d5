"""Word shingles of texts as sets of 64-bit hashes, computed on whole Arrow buffers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from submetrics.llm import spans

SHINGLE_WORDS = 5
_LETTERS = spans.LETTERS.copy()
_LETTERS[65:91] = _LETTERS[97:123]  # A to Z count as a to z
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the number of words before each text (one more than texts).

    Words are runs of characters other than ASCII white space, with A to Z in lower
    case; a null text has none.
    """
    data, bounds = spans.text_buffer(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    word = ~_SPACE[data]
    before, after = np.concatenate([[False], word[:-1]]), np.concatenate([word[1:], [False]])
    start = np.flatnonzero(word & (~before | edge[:-1]))
    end = np.flatnonzero(word & (~after | edge[1:])) + 1
    return spans.hashes(data, start, end, _LETTERS)[0], np.searchsorted(start, bounds)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text with fewer than ``size`` words, but at least one, has its whole word sequence
    as its only shingle; a text without words has none.
    """
    words, bounds = word_hashes(texts)
    rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        rolled = spans.join(rolled, words[k:k + len(rolled)])
    rolled = spans.mix(rolled)
    sets = []
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        if last - first >= size:
            sets.append(np.unique(rolled[first:last - size + 1]))
        else:
            whole = np.full(min(1, last - first), last - first, np.uint64)
            for word in words[first:last]:
                whole = spans.mix(spans.join(whole, word))
            sets.append(whole)
    return sets
