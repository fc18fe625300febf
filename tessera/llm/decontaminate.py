"""Finding benchmark items in documents, edited copies included.

A window of an item's length is compared with the item through random walks:
each word sequence is stretched to three times its length by repeating words
at random, with the same random choices for both sides.  Sequences within a
small edit distance then agree at most places, because the walks fall back
into step after an insertion or deletion.  Samples of a few places are compared
repeatedly; pairs that agree on all places of any sample are candidates.  Now
and then two walks part for good, so several independent ones are tried, as
many as it takes to reach the wanted recall on randomly edited items of that
length.  Windows of lengths that do not reach it are all candidates.
Candidates are confirmed by their exact edit distance in words.

Windows are placed where a few consecutive words of an item occur: as many as
always survive the allowed edits, three at most.  The edits cut an item into
pieces, and the longest is never shorter, so this loses nothing.  In scripts
without blanks between words every character counts as a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import byte_codes, hash_words, mix, slices

SEED = 3  # words in a row that place a window, at most
EDITS = 0.2  # edits per word of the item, at most
STRETCH = 3
SAMPLED = 1.6  # of which this part is sampled; few walks end before it
PLACES = 2  # places per sample
SAMPLES = 64  # samples per walk
RECALL = 0.99
MAX_WALKS = 16
TRIALS = 1000  # edited items that the number of walks is measured on
BLOCK_BYTES = 16 << 20  # item text that one pass over the documents looks for
PAIRS = 50_000
CELLS = 8 << 20  # of the edit-distance tables held at a time
FILTER_BITS = 20

# Thai, Lao, Burmese, Khmer, Japanese and Chinese, and their punctuation.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
MARKS = re.compile("[\u3000-\u3004\u3008-\u303f\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")

FOUND = "doc_id long, item_id long, edits int, n_words int, similarity double"


class Items(NamedTuple):
    ids: np.ndarray
    words: np.ndarray  # of all items, one after the other
    first: np.ndarray
    size: np.ndarray
    seed_sizes: np.ndarray  # all that occur
    seeds: np.ndarray  # sorted hashes
    seed_item: np.ndarray
    seed_place: np.ndarray
    walks: np.ndarray  # of each item; 0 if its windows skip them


def word_characters() -> np.ndarray:
    """Bytes of words: letters and digits; punctuation separates."""
    inside = np.zeros(256, bool)
    inside[48:58] = inside[97:123] = inside[128:] = True
    return inside


def plain_bytes(text: str | None) -> bytes:
    """The text in lower case, with blanks around characters that are words."""
    text = (text or "").lower()
    if not text.isascii():
        text = UNSPACED.sub(r" \g<0> ", MARKS.sub(" ", text))
    return text.encode("utf-8", "surrogatepass")


def seed_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words."""
    count = max(0, len(words) - size + 1)
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out = mix(out * np.uint64(31) + words[i : i + count])
    return out


class Windows(NamedTuple):
    """Word sequences ``words[begin : begin + size]``, cut to [low, high)."""

    words: np.ndarray
    begin: np.ndarray
    size: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def of(self, rows: np.ndarray) -> Windows:
        return Windows(self.words, *(x[rows] for x in self[1:]))


def stretch(windows: Windows, walk: int) -> np.ndarray:
    """Random walk over each sequence: one column per step, 0 past its end."""
    words, begin, size, low, high = windows
    steps = STRETCH * int(size.max(initial=0))
    out = np.zeros((len(begin), steps), np.uint32)
    at = np.zeros(len(begin), np.int64)
    for j in range(steps):
        if j % 64 == 0:
            moves = mix(words ^ mix(np.array([walk << 32 | j + 1]))[0])
        place = begin + at
        valid = (at < size) & (place >= low) & (place < high)
        safe = np.where(valid, place, 0)
        out[:, j] = np.where(valid, words[safe] >> np.uint64(33), 0)
        move = (moves[safe] >> np.uint64(j % 64)) & np.uint64(1)
        at += np.where(valid, move.astype(np.int64), 1)
    return out


def agree(one: Windows, two: Windows, walk: int) -> np.ndarray:
    """Whether a walk over two sequences agrees on all places of any sample."""
    left, right = stretch(one, walk), stretch(two, walk)
    equal = (left == right) & (left != 0)
    rows = np.arange(len(equal))
    hit = np.zeros(len(equal), bool)
    for draw in np.random.default_rng(walk).random((SAMPLES, PLACES)):
        same = np.ones(len(equal), bool)
        for x in draw:
            same &= equal[rows, (x * SAMPLED * one.size).astype(np.int64)]
        hit |= same
    return hit


def candidates(one: Windows, two: Windows, walks: np.ndarray) -> np.ndarray:
    """Whether any of a pair's walks finds its two sequences alike, or it has
    none; both are given the same size."""
    found = walks == 0
    for walk in range(int(walks.max(initial=0))):
        left = np.flatnonzero(~found & (walks > walk))
        found[left] = agree(one.of(left), two.of(left), walk)
    return found


def edit_distance(words: np.ndarray, items: Items, item: np.ndarray, begin: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Fewest word edits that turn each item into some part of the text around
    its window, which may start and end earlier or later by the allowed edits."""
    size = items.size[item]
    slack = (size * EDITS).astype(np.int64) + 1
    width = int((size + 3 * slack).max(initial=0))
    column = np.arange(width + 1)
    place = (begin - slack)[:, None] + column[None, :-1]
    valid = (place >= low[:, None]) & (place < high[:, None]) & (column[None, :-1] < (size + 3 * slack)[:, None])
    text = np.where(valid, words[np.where(valid, place, 0)], 0)
    cost = np.zeros((len(item), width + 1), np.int32)
    for i in range(int(size.max(initial=0))):
        word = items.words[np.minimum(items.first[item] + i, len(items.words) - 1)]
        new = cost + 1
        new[:, 1:] = np.minimum(new[:, 1:], cost[:, :-1] + (text != word[:, None]))
        new = np.minimum.accumulate(new - column, axis=1) + column
        cost = np.where((i < size)[:, None], new, cost)
    return cost.min(axis=1)


def edited(rng: np.random.Generator, words: np.ndarray) -> np.ndarray:
    """A copy with as many random edits as are allowed."""
    out = list(words)
    for _ in range(int(len(words) * EDITS)):
        at, kind = int(rng.integers(len(out))), int(rng.integers(3))
        new = [np.uint64(rng.integers(1, 1 << 62))]
        out[at : at + (kind != 0)] = new if kind != 1 else []
    return np.array(out, np.uint64)


def walks_needed(words: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Walks for each item that find ``RECALL`` of the items of about its length
    with the most edits allowed; 0 if ``MAX_WALKS`` find fewer."""
    needed = np.zeros(len(size), np.int64)
    length = np.frexp(size)[1]  # lengths up to the next power of two
    for kind in np.unique(length[size > 0]):
        rng = np.random.default_rng(11)
        usable = np.flatnonzero(length == kind)
        picked = usable[rng.integers(len(usable), size=TRIALS)]
        copies = [edited(rng, words[first[i] : first[i] + size[i]]) for i in picked]
        ends = np.cumsum([len(c) for c in copies])
        begins = np.append(0, ends[:-1])
        one = Windows(words, first[picked], size[picked], first[picked], first[picked] + size[picked])
        two = Windows(np.concatenate(copies), begins, size[picked], begins, ends)
        found, walks = np.zeros(TRIALS, bool), 0
        while walks < MAX_WALKS and found.mean() < RECALL:
            found |= agree(one, two, walks)
            walks += 1
        needed[usable] = walks if found.mean() >= RECALL else 0
    return needed


def prepare_items(ids: list[int], texts: list[str]) -> Items:
    """Hash the items' words and index their seeds."""
    words, begins = hash_words([plain_bytes(t) for t in texts], byte_codes(False), word_characters())
    first, size = begins[:-1], np.diff(begins)
    item = np.repeat(np.arange(len(ids)), size)
    place = np.arange(len(item)) - np.repeat(first, size)
    # Edits cut an item into one piece more than there are edits.
    seed_size = np.minimum(SEED, size // ((size * EDITS).astype(np.int64) + 1))
    seed_sizes = np.unique(seed_size[size > 0])
    seeds, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for n in seed_sizes:
        starts.append(np.flatnonzero((seed_size[item] == n) & (place + n <= size[item])))
        seeds.append(seed_hashes(words, n)[starts[-1]])
    seeds, starts = np.concatenate(seeds), np.concatenate(starts)
    order = np.argsort(seeds, kind="stable")
    starts = starts[order]
    return Items(
        np.array(ids, np.int64),
        words,
        first,
        size,
        seed_sizes,
        seeds[order],
        item[starts],
        place[starts],
        walks_needed(words, first, size),
    )


def place_windows(words: np.ndarray, begins: np.ndarray, items: Items, maybe: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, item and first word of every window that a seed places."""
    found = [np.zeros((3, 0), np.int64)]
    for size in items.seed_sizes:
        hashes = seed_hashes(words, size)
        hits = np.flatnonzero(maybe[hashes & np.uint64((1 << FILTER_BITS) - 1)])
        low = np.searchsorted(items.seeds, hashes[hits], "left")
        count = np.searchsorted(items.seeds, hashes[hits], "right") - low
        seed = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        at = np.repeat(hits, count)
        text = np.searchsorted(begins, at, "right") - 1
        inside = at + size <= begins[text + 1]
        found.append(np.stack([text, items.seed_item[seed], at - items.seed_place[seed]])[:, inside])
    found = np.unique(np.concatenate(found, axis=1), axis=1)
    return found[0], found[1], found[2]


def _search(items: Items):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, inside = byte_codes(False), word_characters()
        maybe = np.zeros(1 << FILTER_BITS, bool)
        maybe[items.seeds & np.uint64((1 << FILTER_BITS) - 1)] = True
        for batch in batches:
            texts = [plain_bytes(t) for t in batch["text"]]
            doc_ids = batch["doc_id"].to_numpy()
            for a, b in slices(texts):
                words, begins = hash_words(texts[a:b], codes, inside)
                text, item, start = place_windows(words, begins, items, maybe)
                for i in range(0, len(text), PAIRS):
                    t, m, s = text[i : i + PAIRS], item[i : i + PAIRS], start[i : i + PAIRS]
                    low, high, size = begins[t], begins[t + 1], items.size[m]
                    known = Windows(items.words, items.first[m], size, items.first[m], items.first[m] + size)
                    near = candidates(Windows(words, s, size, low, high), known, items.walks[m])
                    t, m, s, low, high, size = (x[near] for x in (t, m, s, low, high, size))
                    step = max(1, CELLS // (2 * int(size.max(initial=0)) + 4))
                    parts = [slice(j, j + step) for j in range(0, len(m), step)]
                    edits = [edit_distance(words, items, m[j], s[j], low[j], high[j]) for j in parts]
                    edits = np.concatenate([np.zeros(0, np.int32), *edits])
                    good = edits <= size * EDITS
                    found = pd.DataFrame({"doc_id": doc_ids[a:b][t], "item_id": items.ids[m], "edits": edits, "n_words": size})
                    yield found[good].assign(similarity=lambda x: 1 - x["edits"] / x["n_words"])

    return search


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every (document, benchmark item) pair where the document holds the item
    with at most ``EDITS`` edits per word.

    Case and punctuation are ignored.  ``docs`` has doc_id and text,
    ``benchmark`` item_id and text; null texts hold nothing, and items
    without a word are in no document.  Items are sent to the tasks in blocks of
    about ``BLOCK_BYTES``, with one pass over the documents per block, so a
    large benchmark costs time and not memory.  Returns doc_id, item_id,
    edits, n_words and similarity of the best place, once per pair.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    size = items.select(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    found = None
    for i in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).orderBy("item_id", "text").collect()
        search = _search(prepare_items([r.item_id for r in rows], [r.text for r in rows]))
        part = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(search, FOUND)
        found = part if found is None else found.union(part)
    best = F.min(F.struct("edits", "n_words", "similarity")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")
