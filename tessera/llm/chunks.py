"""Corpus-wide counts for operators that look at every word or n-gram.

One row per word and document would shuffle many times the corpus.  Instead,
documents are stored in chunks of a few megabytes, each chunk lists its
distinct keys once, and the lists travel as packed arrays: a slice of every
chunk's keys goes to the task that owns that range of hashes, which adds up
the counts and sends each chunk its totals back.  Hash ranges are even, and a
chunk names each key once, so a very frequent key costs no more than others.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 12 << 20
CHUNKS = "chunk long, doc_ids array<long>, sizes array<int>, data binary"


def pack(values: np.ndarray) -> bytes:
    """Compress an array of integers, byte by byte position."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes, dtype) -> np.ndarray:
    """Inverse of ``pack``."""
    width = np.dtype(dtype).itemsize
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, len(planes) // width).T).view(dtype).reshape(-1)


def pack_sorted(values: np.ndarray) -> bytes:
    """Compress a sorted array of unsigned integers as its steps."""
    return pack(np.diff(values, prepend=values.dtype.type(0)))


def unpack_sorted(data: bytes, dtype=np.uint64) -> np.ndarray:
    """Inverse of ``pack_sorted``."""
    return np.cumsum(unpack(data, dtype), dtype=dtype)


def pack_counts(values: np.ndarray) -> bytes:
    """Compress 64-bit counts, led by the width in bytes that the largest needs."""
    width = 4 if values.max(initial=0) < 1 << 32 else 8
    return bytes([width]) + pack(values.astype(f"u{width}"))


def unpack_counts(data: bytes) -> np.ndarray:
    """Inverse of ``pack_counts``, in the width stored."""
    return unpack(data[1:], f"u{data[0]}")


def _pack_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    ids, texts, held = [], [], 0

    def chunk():
        return pd.DataFrame(
            {
                "chunk": [uuid.uuid4().int >> 65],
                "doc_ids": [np.array(ids, np.int64)],
                "sizes": [np.fromiter(map(len, texts), np.int32, len(texts))],
                "data": [zstandard.ZstdCompressor(level=3).compress(b"".join(texts))],
            }
        )

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            ids.append(doc_id)
            texts.append((text or "").encode("utf-8", "surrogatepass"))
            held += len(texts[-1])
            if held >= CHUNK_BYTES:
                yield chunk()
                ids, texts, held = [], [], 0
    if ids:
        yield chunk()


def store_chunks(docs: DataFrame, folder: str) -> DataFrame:
    """Store doc_id and text of all documents in chunks; null is empty."""
    docs.select("doc_id", F.col("text").cast("string")).mapInPandas(_pack_chunks, CHUNKS).write.option(
        "compression", "uncompressed"
    ).parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def chunk_texts(sizes: np.ndarray, data: bytes) -> list[bytes]:
    """The texts of a chunk."""
    joined = zstandard.ZstdDecompressor().decompress(data)
    ends = np.cumsum(sizes)
    return [joined[a:b] for a, b in zip(ends - sizes, ends)]


def with_totals(
    chunks: DataFrame,
    keys_of: Callable[..., tuple[np.ndarray, np.ndarray]],
    size: int | None = None,
    answer: Callable[[np.ndarray, np.ndarray], np.ndarray] = lambda totals, first: totals,
) -> DataFrame:
    """Add ``totals`` to stored chunks: the corpus-wide counts of its keys.

    ``keys_of(chunk row)`` returns its distinct keys, sorted, as
    64-bit hashes and how often it counts each.  ``totals`` holds the packed
    counts in pieces; ``read_totals`` joins them, in the keys' order.

    ``size``, the bytes to share out among tasks, is by default that of the
    texts.  ``answer(totals, first)`` turns the counts into what is sent back;
    ``first`` tells where a chunk is the one of smallest number with a key.
    """
    if size is None:
        size = chunks.select(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, s: a + s))).first()[0] or 0
    parts = max(1, -(-size // CHUNK_BYTES))
    edges = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                keys, counts = keys_of(row)
                cuts = [0, *np.searchsorted(keys, edges), len(keys)]
                pieces = [(p, row.chunk, pack_sorted(keys[a:b]), pack(counts[a:b].astype(np.uint32))) for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                yield pd.DataFrame(pieces, columns=["part", "chunk", "keys", "counts"])

    def add_up(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values("chunk")
        keys = [unpack_sorted(k) for k in pieces["keys"]]
        counts = np.concatenate([unpack(c, np.uint32) for c in pieces["counts"]])
        distinct, firsts, index = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        first = np.zeros(len(index), bool)
        first[firsts] = True
        totals = answer(np.bincount(index, counts, len(distinct)).astype(np.uint64)[index], first)
        ends = np.cumsum([len(k) for k in keys])
        return pd.DataFrame(
            {
                "part": pieces["part"],
                "chunk": pieces["chunk"],
                "totals": [pack_counts(totals[b - len(k) : b]) for k, b in zip(keys, ends)],
            }
        )

    totals = (
        chunks.mapInPandas(split, "part long, chunk long, keys binary, counts binary")
        .groupBy("part")
        .applyInPandas(add_up, "part long, chunk long, totals binary")
        .groupBy("chunk")
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("part", "totals"))), lambda t: t["totals"]).alias("totals"))
    )
    return chunks.join(totals, "chunk", "left")


def read_totals(pieces) -> np.ndarray:
    """The counts of a chunk's keys."""
    if pieces is None or not len(pieces):
        return np.zeros(0, np.uint32)
    return np.concatenate([unpack_counts(p) for p in pieces])
