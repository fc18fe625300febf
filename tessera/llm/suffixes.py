"""Sorting suffixes of a byte array by their first bytes: deep-shallow sorting.

Most suffixes differ early, so a multikey quicksort orders them by a few words
of eight bytes, going on only with those still equal.  What is left shares a
long prefix.  Each such group is put into a blind trie, which knows no text but
the places where its suffixes part and the byte that follows there.
"""

from __future__ import annotations

import numpy as np

WORD = 8
SHALLOW = 32
ROWS = 1 << 15


def _partings(data: np.ndarray, starts: np.ndarray, firsts: np.ndarray, size: int) -> np.ndarray:
    """Where each string leaves the trie path of its group's first string, as
    a number in sort order; ``size * 256`` if it never does."""
    texts = np.ndarray((len(data) - size + 1,), f"V{size}", data, strides=(1,))
    out = np.empty(len(starts), np.int32)
    for a in range(0, len(starts), ROWS):
        own = texts[starts[a : a + ROWS]].view(np.uint8).reshape(-1, size)
        first = texts[firsts[a : a + ROWS]].view(np.uint8).reshape(-1, size)
        differs = own != first
        depth = differs.argmax(1)
        row = np.arange(len(own))
        byte = own[row, depth]
        # Smaller strings come the earlier the sooner they part, larger ones
        # the later.
        key = np.where(byte < first[row, depth], depth, 2 * size - depth) * 256 + byte
        out[a : a + ROWS] = np.where(differs[row, depth], key, size * 256)
    return out


def sort_suffixes(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order the strings of ``length`` bytes at ``starts``; all lie within
    ``data``.

    Returns the starts in that order, and which of them begin a class of equal
    strings.  ``length`` must exceed ``SHALLOW``.
    """
    order = starts.astype(np.int64)
    new = np.zeros(len(order), bool)
    new[:1] = True

    def split(slots: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort groups by ``keys`` and return the slots, with their keys, of
        strings that are still in a group with others."""
        group = np.cumsum(new[slots])
        by = np.lexsort((keys, group)) if len(group) and group[-1] > 1 else np.argsort(keys)
        order[slots], keys = order[slots[by]], keys[by]
        new[slots[1:]] |= keys[1:] != keys[:-1]
        begins = new[slots]
        shared = ~(begins & np.append(begins[1:], True))
        return slots[shared], keys[shared]

    slots = np.arange(len(order))
    words = np.ndarray((max(0, len(data) - WORD + 1),), f">u{WORD}", data, strides=(1,))
    for depth in range(0, SHALLOW, WORD):
        if len(slots):
            slots, _ = split(slots, words[order[slots] + depth].astype(np.uint64))
    while len(slots):
        begins = np.flatnonzero(new[slots])
        firsts = np.repeat(order[slots[begins]], np.diff(np.append(begins, len(slots))))
        size = length - SHALLOW
        slots, keys = split(slots, _partings(data, order[slots] + SHALLOW, firsts + SHALLOW, size))
        slots = slots[keys != size * 256]
    return order, new
