"""Exact similarity join of documents on their word n-grams.

Two documents link when the Jaccard similarity of their n-gram sets reaches a
threshold.  Each set is ordered rarest n-gram first, by counts over the whole
corpus.  Linked sets must share an n-gram within a short prefix of that order,
so only prefixes are joined; documents whose prefix is unique to them take no
further part.  Candidates must also pass three bounds before their sets are
compared, once per pair: on the sizes, on the positions of the shared n-gram,
and on the difference that small histograms of the sets already prove.

Documents with equal sets are represented by one of them.  A first pass links
each document to one representative per prefix n-gram; the second compares
only documents that are not connected yet, so a large group of near copies
costs one comparison per member, not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.chunks import chunk_texts, pack_sorted, read_totals, store_chunks, unpack_sorted, with_totals
from tessera.llm.components import connected
from tessera.llm.words import byte_codes, hash_words, mix, slices, word_bytes
from tessera.session import run_dir

BINS = 64
ORDER_BITS = 24  # corpus counts look at the upper 40 bits of a hash
SET_BITS = 16  # set comparison looks at the upper 48 bits
BLOCK_ROWS = 4096  # documents with one n-gram that one key compares with all others

SETS = (
    "doc_id long, n_shingles long, low long, high long, bins array<short>, "
    "prefix array<struct<shingle:long,place:int>>, shingles binary"
)


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of n words."""
    count = max(0, len(words) - n + 1)
    hashed = np.full(count, n, np.uint64)
    for i in range(n):
        hashed = mix(hashed * np.uint64(31) + words[i : i + count])
    return hashed


def shingle_sets(texts: list[bytes], n: int, codes: np.ndarray, inside: np.ndarray) -> Iterator[np.ndarray]:
    """Distinct n-grams of each text in turn, sorted; a text with fewer than n
    words is one n-gram as a whole."""
    for a, b in slices(texts):
        words, begins = hash_words(texts[a:b], codes, inside)
        runs = shingles(words, n)
        for i, j in zip(begins, begins[1:]):
            yield np.unique(runs[i : j - n + 1]) if j - i >= n else shingles(words[i:j], j - i) if j > i else runs[:0]


def prefix_length(size: int, percent: int) -> int:
    """How many of the rarest n-grams a set must show to find all partners."""
    return size - -(-percent * size // 100) + 1


def _set_rows(n: int, percent: int):
    codes, inside = byte_codes(), word_bytes()

    def count_keys(held: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = np.unique(np.concatenate(held) >> np.uint64(ORDER_BITS), return_counts=True)
        return keys << np.uint64(ORDER_BITS), counts

    def keys_of(row) -> tuple[np.ndarray, np.ndarray]:
        return count_keys(list(shingle_sets(chunk_texts(row.sizes, row.data), n, codes, inside)))

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                held = list(shingle_sets(chunk_texts(row.sizes, row.data), n, codes, inside))
                keys, _ = count_keys(held)
                totals = read_totals(row.totals)
                out = []
                for doc_id, own in zip(row.doc_ids, held):
                    cut = own >> np.uint64(ORDER_BITS) << np.uint64(ORDER_BITS)
                    count = totals[np.searchsorted(keys, cut)]
                    order = np.lexsort((own, count))[: prefix_length(len(own), percent)]
                    shared = np.flatnonzero(count[order] > 1)
                    sums = mix(own), mix(own ^ np.uint64(1))
                    bins = np.bincount((own & np.uint64(BINS - 1)).astype(np.int64), minlength=BINS)
                    out.append(
                        (
                            doc_id,
                            len(own),
                            int(sums[0].sum(dtype=np.uint64).astype(np.int64)),
                            int(sums[1].sum(dtype=np.uint64).astype(np.int64)),
                            np.minimum(bins, 32767).astype(np.int16) if len(shared) else None,
                            [{"shingle": int(s), "place": int(p)} for s, p in zip(own[order[shared]].astype(np.int64), shared)],
                            pack_sorted(np.unique(own >> np.uint64(SET_BITS))) if len(shared) else None,
                        )
                    )
                yield pd.DataFrame(out, columns=[c.split()[0] for c in SETS.split(", ")])

    return keys_of, sets


def _compare(percent: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            linked = []
            for row in batch.itertuples(index=False):
                one, two = unpack_sorted(row.set_a), unpack_sorted(row.set_b)
                both = len(np.intersect1d(one, two, assume_unique=True))
                linked.append(100 * both >= percent * (row.n_a + row.n_b - both))
            yield batch.loc[linked, ["a", "b"]]

    return compare


def least_overlap(sizes: Column, percent: int) -> Column:
    """Smallest intersection of two linked sets with that sum of sizes."""
    return F.ceil(sizes * percent / F.lit(100.0 + percent) - F.lit(1e-9))


def may_link(n_a: str, n_b: str, bins_a: str, bins_b: str, room: Column, percent: int) -> Column:
    """Bounds that linked sets keep: on their sizes, on ``room``, the n-grams
    from the shared one on, and on what their histograms differ by."""
    a, b = F.col(n_a), F.col(n_b)
    least = least_overlap(a + b, percent)
    steps = F.zip_with(bins_a, bins_b, lambda p, q: F.abs(p.cast("int") - q.cast("int")))
    apart = F.aggregate(steps, F.lit(0), lambda total, step: total + step)
    return (100 * F.least(a, b) >= percent * F.greatest(a, b)) & (room >= least) & (apart <= a + b - 2 * least)


def similar_documents(docs: DataFrame, n: int = 3, percent: int = 90) -> DataFrame:
    """Groups of documents linked by n-gram similarity of ``percent`` or more.

    Words are separated by blanks, and A-Z equal a-z.  A text shorter than n
    words counts as one n-gram; a null text or one without words has an empty
    set and links to nothing.  Returns doc_id, n_shingles (size of the set)
    and component_id, the smallest doc_id reachable over links, for each row;
    repeated rows are copies of each other.  Other columns are ignored.  Links
    inside a component are neither listed nor counted: pairs that other links
    already connect are not compared.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "jaccard")

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    keys_of, set_rows = _set_rows(n, percent)
    chunks = with_totals(store_chunks(docs, f"{folder}/chunks"), keys_of)
    sets = store(chunks.select("doc_ids", "sizes", "data", "totals").mapInPandas(set_rows, SETS), "sets")

    same = ["n_shingles", "low", "high"]
    firsts = store(sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first")), "firsts")
    unique = (
        sets.where("shingles is not null")
        .join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
    )
    unique = store(unique.select("doc_id", "n_shingles", "bins", "prefix", "shingles"), "unique")
    prefixes = unique.select(
        F.col("doc_id").alias("doc"), F.col("n_shingles").alias("n"), "bins", F.explode("prefix").alias("p")
    ).select("doc", "n", "bins", F.col("p.shingle").alias("shingle"), F.col("p.place").alias("place"))

    def compare(pairs: DataFrame, name: str, bounds: Column) -> DataFrame:
        side = lambda x: unique.select(
            F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("bins").alias(f"bins_{x}"), F.col("shingles").alias(f"set_{x}")
        )
        found = pairs.join(side("b"), "b").join(side("a"), "a").where(bounds).select("a", "b", "n_a", "n_b", "set_a", "set_b")
        return store(found.mapInPandas(_compare(percent), "a long, b long"), name)

    # First pass: one representative per shared n-gram and class of sizes.
    band = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(100.0 / percent)))
    banded = prefixes.select("doc", "shingle", band.alias("band"), (F.col("n") - F.col("place")).alias("room"))
    heads = banded.groupBy("shingle", "band").agg(F.min("doc").alias("a"), F.max("doc").alias("last")).where("a < last")
    near = store(
        banded.join(heads, ["shingle", "band"]).where("a < doc").groupBy("a", F.col("doc").alias("b")).agg(F.max("room").alias("room")),
        "pairs-1",
    )
    links = compare(near, "links-1", may_link("n_a", "n_b", "bins_a", "bins_b", F.col("room"), percent))
    roots = connected(links, f"{folder}/roots-1")

    # Second pass: pairs whose documents are in different components so far.
    placed = store(
        prefixes.join(roots.select(F.col("node").alias("doc"), "root"), "doc", "left").withColumn("root", F.coalesce("root", "doc")),
        "placed",
    )
    # An n-gram of many documents becomes several keys, so that no task compares
    # all of them: each document on one side meets every block of the other.
    blocks = F.ceil(F.count(F.lit(1)) / F.lit(BLOCK_ROWS)).alias("blocks")
    open_ = placed.groupBy("shingle").agg(F.min("root").alias("r1"), F.max("root").alias("r2"), blocks).where("r1 < r2").drop("r1", "r2")
    rest = placed.join(open_, "shingle")
    x = rest.withColumn("block", F.pmod(F.xxhash64("doc"), "blocks")).alias("x")
    y = rest.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).alias("y")
    room = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    crossing = (
        x.join(
            y,
            (F.col("x.shingle") == F.col("y.shingle"))
            & (F.col("x.block") == F.col("y.block"))
            & (F.col("x.doc") < F.col("y.doc"))
            & (F.col("x.root") != F.col("y.root"))
            & may_link("x.n", "y.n", "x.bins", "y.bins", room, percent),
        )
        .select(F.col("x.doc").alias("a"), F.col("y.doc").alias("b"))
        .distinct()
        .join(near, ["a", "b"], "left_anti")
    )
    links = links.union(compare(crossing, "links-2", F.lit(True)))
    roots = connected(links, f"{folder}/roots-2")

    grouped = store(
        sets.join(firsts, same, "left")
        .select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first"))
        .join(roots.select(F.col("node").alias("first"), "root"), "first", "left")
        .select("doc_id", "n_shingles", F.coalesce("root", "first").alias("root")),
        "grouped",
    )
    smallest = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "root").select("doc_id", "n_shingles", "component_id")
