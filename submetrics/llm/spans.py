"""Array operations on many stretches of one buffer at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 17
LETTERS = np.random.default_rng(20240501).integers(1, 1 << 63, 256, np.uint64) | _U(1)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2 to the 64."""
    inverse = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    power = np.full(size, _BASE, np.uint64)
    power[0] = inverse[0] = 1
    return np.cumprod(power), np.cumprod(inverse)


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> _U(27))) * _U(0x94D049BB133111EB)
    return values ^ (values >> _U(31))


def join(previous: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Hash of a sequence that goes on with another element."""
    return previous * _U(_BASE) + following


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins (one more than texts). Nulls are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def gather(start: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of all elements of the stretches, one stretch after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(start - before, sizes)


def hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, letters: np.ndarray = LETTERS) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of each stretch of bytes: of its sequence, and of its letters in any order.

    Stretches are given in order and do not overlap. The work goes through the buffer in
    blocks that fit the processor's cache.
    """
    ordered, loose = np.empty(len(start), np.uint64), np.empty(len(start), np.uint64)
    first = 0
    while first < len(start):
        last = max(first + 1, int(np.searchsorted(end, start[first] + _BLOCK, side="right")))
        low, high = int(start[first]), int(end[last - 1])
        power, inverse = _powers(max(_BLOCK, 1 << (high - low).bit_length()))
        values = letters[data[low:high]]
        total = np.zeros(high - low + 1, np.uint64)
        a, b = start[first:last] - low, end[first:last] - low
        np.cumsum(values, out=total[1:])
        loose[first:last] = total[b] - total[a]
        np.cumsum(values * power[:high - low], out=total[1:])
        ordered[first:last] = mix((total[b] - total[a]) * inverse[a] + (b - a).astype(np.uint64))
        first = last
    return ordered, loose
