"""Hashing the words of many texts at once.

Texts are joined into one UTF-8 byte array, and all words get a 64-bit hash
from a few passes over it, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Space and the control characters from tab to carriage return.
BLANKS = np.array([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
SLICE_BYTES = 4 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (a bijection)."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_codes(fold: bool = True) -> np.ndarray:
    """A random value per byte; A-Z get those of a-z if ``fold``."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    if fold:
        codes[65:91] = codes[97:123]
    return codes


def word_bytes() -> np.ndarray:
    """Which bytes belong to words: all but blanks."""
    inside = np.ones(256, bool)
    inside[BLANKS] = False
    return inside


def word_spans(texts: Sequence[bytes], inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts as one byte array, the start and end of every word in it, and
    the number of the word that each text begins with (with the total at the
    end)."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    edges = np.flatnonzero(np.diff(inside[data], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    return data, starts, ends, np.searchsorted(starts, np.concatenate(([0], np.cumsum(sizes))))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """A hash of every span of bytes: equal spans have equal hashes."""
    powers = np.full(len(data), BASE, np.uint64)
    np.cumprod(powers, out=powers)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * powers, out=total[1:])
    powers[:] = pow(BASE, -1, 1 << 64)
    np.cumprod(powers, out=powers)
    return mix((total[ends] - total[starts]) * powers[starts])


def hash_words(texts: Sequence[bytes], codes: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of each text's first word."""
    data, starts, ends, begins = word_spans(texts, inside)
    return hash_spans(data, starts, ends, codes), begins


def slices(texts: Sequence[bytes], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``limit`` bytes; a longer text is
    a range of its own."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > limit:
            yield first, i
            first, held = i, 0
        held += len(text) + 1
    if first < len(texts):
        yield first, len(texts)

