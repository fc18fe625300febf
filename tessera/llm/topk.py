"""Exact top-k inner-product search by exhaustive term-at-a-time accumulation.

Vectors are read as sparse lists of (dimension, weight).  A block of candidate
vectors is inverted into one posting list per dimension; each query then walks
its own non-zero dimensions and adds weight times posting to a dense array of
scores, one slot per candidate.  The k best slots of each block are selected
by partition, and the block results are merged by a window per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_ROWS = 16384
VECTOR_BLOCKS = 4  # searched by one task for a query block
SCALE = 256


def quantize(vector: Column, scale: int = SCALE) -> Column:
    """Integer weights floor(scale * x), computed in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def is_finite(vector: Column) -> Column:
    """True for a vector that is not null and holds only finite components."""
    low, high = F.lit(float("-inf")), F.lit(float("inf"))
    return F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (x.cast("double") > low) & (x.cast("double") < high)),
        F.lit(False),
    )


def invert(vectors: list[np.ndarray]) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """Posting list (slots, weights) of every dimension.  A list that covers
    more than half of the block is kept in full, zeros included, which is
    smaller than slots and weights together."""
    lengths = np.fromiter(map(len, vectors), np.int64, len(vectors))
    slot = np.repeat(np.arange(len(vectors)), lengths)
    dim = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    weight = np.concatenate(vectors).astype(np.int64) if len(vectors) else np.zeros(0, np.int64)
    slot, dim, weight = (a[weight != 0] for a in (slot, dim, weight))
    order = np.argsort(dim, kind="stable")
    slot, dim, weight = slot[order], dim[order], weight[order]
    ends = np.searchsorted(dim, np.arange(lengths.max(initial=0) + 1))
    lists = []
    for a, b in zip(ends, ends[1:]):
        if 2 * (b - a) > len(vectors):
            full = np.zeros(len(vectors), np.int64)
            full[slot[a:b]] = weight[a:b]
            lists.append((slice(None), full))
        else:
            lists.append((slot[a:b], weight[a:b]))
    return lists


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Slots of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        kth = np.partition(scores, len(scores) - k)[len(scores) - k]
        slots = np.flatnonzero(scores >= kth)
    else:
        slots = np.arange(len(scores))
    return slots[np.lexsort((ids[slots], -scores[slots]))][:k]


def _search(k: int):
    def search(pairs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in pairs:
            for row in batch.itertuples(index=False):
                ids = np.asarray(row.ids, np.int64)
                postings = invert(list(row.vectors))
                out = []
                for query_id, query in zip(row.query_ids, row.queries):
                    scores = np.zeros(len(ids), np.int64)
                    for d in np.flatnonzero(query[: len(postings)]):
                        slots, weights = postings[d]
                        scores[slots] += query[d] * weights
                    other = np.flatnonzero(ids != query_id)
                    top = other[best(scores[other], ids[other], k)]
                    out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[top], "score": scores[top]}))
                if out:
                    yield pd.concat(out)

    return search


def _blocks(vectors: DataFrame, rows: int, id_name: str, vector_name: str) -> tuple[DataFrame, int]:
    """Pack vectors into blocks of about ``rows`` by a hash of their id; the
    blocks and how many there are at most."""
    count = max(1, -(-vectors.count() // rows))
    blocks = (
        vectors.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias("block"))
        .agg(F.collect_list(F.struct("vec_id", "weights")).alias("v"))
        .select("block", F.col("v.vec_id").alias(id_name), F.col("v.weights").alias(vector_name))
    )
    return blocks, count


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k vectors with the highest inner product for each query.

    ``vectors`` and ``queries`` hold vec_id and weights (array of long).  A
    query never finds vectors that carry its own id; vectors of different
    length are compared on the dimensions both have; ties go to the smaller
    id.  Repeated query ids are searched once.  Every query block meets every
    vector block, so memory per task is one block of each, at any size.
    Returns query_id, rank (from 1), vec_id and score.
    """
    base, n_base = _blocks(vectors, max(1, block_rows // 8), "ids", "vectors")
    asked, n_asked = _blocks(queries.dropDuplicates(["vec_id"]), block_rows, "query_ids", "queries")
    # With one key per query block, a small set of queries would be one task.
    # Each query block is copied for every few vector blocks instead.
    copies = -(-n_base // VECTOR_BLOCKS)
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    asked = asked.withColumnRenamed("block", "query_block").withColumn("copy", each(copies))
    pairs = (
        base.select("*", each(n_asked).alias("query_block"))
        .withColumn("copy", F.pmod("block", F.lit(copies)))
        .repartition(2 * n_asked * copies, "query_block", "copy")
        # Sizes are estimated before the copying, so Spark might broadcast all copies.
        .join(asked.hint("merge"), ["query_block", "copy"])
        .select("ids", "vectors", "query_ids", "queries")
    )
    found = pairs.mapInPandas(_search(k), "query_id long, vec_id long, score long")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(by_score))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
