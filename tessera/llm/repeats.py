"""Removing long passages that occur more than once in a corpus.

A byte is removed if it lies in a string of ``SPAN`` bytes that also starts
anywhere else, in the same document or another.  Two equal strings have the
same smallest 32-byte hash at the same place, so only strings whose smallest
hash occurs twice can repeat.  A first corpus-wide count finds those, and the
stretches of text that repeat as a whole.  The strings left, near the edges of
repeated passages, are sorted as suffixes chunk by chunk.  Those with an equal
beside them repeat; a second count, of one string per class of equals, finds
those whose equals are in other chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tessera.llm.chunks import CHUNKS, chunk_texts, pack, pack_sorted, read_totals, store_chunks, unpack, unpack_sorted, with_totals
from tessera.llm.suffixes import sort_suffixes
from tessera.llm.words import BASE, SLICE_BYTES, byte_codes, mix, slices
from tessera.session import run_dir

SPAN = 400
GRAM = 32
REMOVED = "doc_id long, n_bytes long, n_removed long, n_spans long, text binary"


@lru_cache(1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of ``BASE`` and of its inverse."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        power = np.full(size, base, np.uint64)
        power[0] = 1
        out.append(np.cumprod(power, out=power))
    return tuple(out)


class Rolling:
    """Hashes of any span of a byte array in constant time."""

    def __init__(self, data: np.ndarray):
        # Most slices need as many powers, so a task computes them once.
        power, self.back = powers(max(len(data), SLICE_BYTES) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(byte_codes(False)[data] * power[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))


def sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """Smallest or largest (by ``pick``) of each ``width`` values in a row."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[: len(values) - width + size], values[width - size :]) if width > size else values


def text_keys(text: np.ndarray, rolling: Rolling, begin: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of one text of at least ``SPAN`` bytes that begins at ``begin``: hashes
    of the places that are smallest in some span; and the stretches of spans
    that share one: its hash, the stretch's first span, and a hash of all text
    that the stretch covers."""
    at = np.arange(begin, begin + len(text) - GRAM + 1)
    grams = rolling.of(at, at + GRAM)
    width = SPAN - GRAM + 1
    least = sliding(grams, width, np.minimum)
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    places = grams[sliding(padded, width, np.maximum) == grams]
    first = np.flatnonzero(np.diff(least, prepend=~least[:1]))
    last = np.append(first[1:], len(least)) - 1
    return places, least[first], first + begin, rolling.of(first + begin, last + begin + SPAN)


def chunk_keys(sizes: np.ndarray, data: bytes) -> tuple[np.ndarray, ...]:
    """``text_keys`` of all texts in a chunk, with each stretch's end."""
    texts = chunk_texts(sizes, data)
    offset, out = 0, []
    for a, b in slices(texts):
        joined = np.frombuffer(b"".join(texts[a:b]), np.uint8)
        rolling, begin = Rolling(joined), 0
        for text in texts[a:b]:
            if len(text) >= SPAN:
                places, least, first, whole = text_keys(text, rolling, begin)
                last = np.append(first[1:], begin + len(text) - SPAN + 1)
                out.append((places, least, first + offset, last + offset, whole))
            begin += len(text)
        offset += begin
    empty = (np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    return tuple(np.concatenate(x) for x in zip(*out, empty))


def runs_to_places(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers in the ranges [first, last)."""
    size = last - first
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


def stretch_keys(row) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the first count: smallest places, and stretches as a whole."""
    places, _, _, _, whole = chunk_keys(row.sizes, row.data)
    return np.unique(np.concatenate([places, ~whole]), return_counts=True)


def joined_slices(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray]]:
    """A chunk's texts as a few byte arrays, each with its place in the chunk."""
    offset = 0
    for a, b in slices(texts):
        joined = np.frombuffer(b"".join(texts[a:b]), np.uint8)
        yield offset, joined
        offset += len(joined)


def sort_open(texts: list[bytes], open_: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort the spans at ``open_`` of a chunk's texts, slice by slice: those
    without an equal, those with one, and the first of each class of equals."""
    single, equal, firsts = ([np.zeros(0, np.int64)] for _ in range(3))
    for offset, joined in joined_slices(texts):
        at = open_[np.searchsorted(open_, offset) : np.searchsorted(open_, offset + len(joined))] - offset
        order, new = sort_suffixes(joined, at, SPAN)
        alone = new & np.append(new[1:], True)[: len(new)]
        single.append(order[alone] + offset)
        equal.append(order[~alone] + offset)
        firsts.append(order[new & ~alone] + offset)
    return tuple(np.sort(np.concatenate(x)) for x in (single, equal, firsts))


def span_hashes(row, places: np.ndarray) -> np.ndarray:
    """Hashes of the spans at sorted places of a chunk."""
    out = [np.zeros(0, np.uint64)]
    if len(places):
        for offset, joined in joined_slices(chunk_texts(row.sizes, row.data)):
            at = places[np.searchsorted(places, offset) : np.searchsorted(places, offset + len(joined))] - offset
            if len(at):
                out.append(Rolling(joined).of(at, at + SPAN))
    return np.concatenate(out)


def class_hashes(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of a chunk's single spans, and the hashes of all its classes:
    the single spans' first, and whether a class has several spans."""
    single, firsts = (unpack_sorted(x).astype(np.int64) for x in (row.single, row.firsts))
    places = np.concatenate([single, firsts])
    by = np.argsort(places, kind="stable")
    hashes = np.empty(len(places), np.uint64)
    hashes[by] = span_hashes(row, places[by])
    return single, hashes, np.arange(len(places)) >= len(single)


def class_keys(row) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the second count: the classes of equal spans; several in one
    chunk count as two."""
    _, hashes, several = class_hashes(row)
    keys, index = np.unique(hashes, return_inverse=True)
    return keys, np.bincount(index, 1 + several, len(keys))


def _settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Find a chunk's spans that repeat for sure and those still to count."""
    for batch in batches:
        for row in batch.itertuples(index=False):
            places, least, first, last, whole = chunk_keys(row.sizes, row.data)
            keys = np.unique(np.concatenate([places, ~whole]))
            totals = read_totals(row.totals)
            count = lambda x: totals[np.searchsorted(keys, x)] if len(x) else np.zeros(0, np.uint32)
            again = count(~whole) > 1
            # Unless all places with this hash lie in copies of the stretch,
            # parts of it may repeat elsewhere and each span counts.
            open_ = (count(least) > 1) & (count(least) > count(~whole))
            single, equal, firsts = sort_open(chunk_texts(row.sizes, row.data), runs_to_places(first[open_], last[open_]))
            yield pd.DataFrame(
                {
                    "chunk": [row.chunk],
                    "doc_ids": [row.doc_ids],
                    "sizes": [row.sizes],
                    "data": [row.data],
                    "repeated": [pack_sorted(np.union1d(runs_to_places(first[again], last[again]), equal).astype(np.uint64))],
                    "single": [pack_sorted(single.astype(np.uint64))],
                    "firsts": [pack_sorted(firsts.astype(np.uint64))],
                }
            )


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples(index=False):
            (found, hashes, _), totals = class_hashes(row), read_totals(row.totals)
            if len(found):
                found = found[totals[np.searchsorted(np.unique(hashes), hashes[: len(found)])] > 1]
            starts = np.concatenate([found, unpack_sorted(row.repeated).astype(np.int64)])
            texts = chunk_texts(row.sizes, row.data)
            change = np.zeros(int(row.sizes.sum()) + 1, np.int32)
            np.add.at(change, starts, 1)
            np.add.at(change, starts + SPAN, -1)
            gone = np.cumsum(change[:-1]) > 0
            out, begin = [], 0
            for doc_id, text in zip(row.doc_ids, texts):
                cut = gone[begin : begin + len(text)]
                begin += len(text)
                spans = int(np.count_nonzero(np.diff(cut, prepend=False) & cut)) if len(cut) else 0
                kept = np.frombuffer(text, np.uint8)[~cut].tobytes() if spans else text
                out.append((doc_id, len(text), len(text) - len(kept), spans, kept))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in REMOVED.split(", ")])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document without its repeated passages.

    Texts are read as UTF-8 bytes; a null text is empty, and texts shorter
    than ``SPAN`` bytes keep everything.  All strings are judged on the input,
    so each copy of a passage is removed, the first one too; repeated rows are
    copies of each other.  Returns doc_id, n_bytes, n_removed, n_spans (removed
    runs) and text, the bytes left, which may start or end inside a character.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "repeats")
    settled = f"{CHUNKS}, repeated binary, single binary, firsts binary"
    (
        with_totals(store_chunks(docs, f"{folder}/chunks"), stretch_keys)
        .select("chunk", "doc_ids", "sizes", "data", "totals")
        .mapInPandas(_settle, settled)
        .write.option("compression", "uncompressed")
        .parquet(f"{folder}/settled")
    )
    chunks = with_totals(spark.read.parquet(f"{folder}/settled"), class_keys)
    return chunks.select("doc_ids", "sizes", "data", "repeated", "single", "firsts", "totals").mapInPandas(_remove, REMOVED)
