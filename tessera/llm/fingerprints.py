"""SimHash fingerprints of texts, and the search for near ones.

Every distinct word of a text votes on each bit with the bits of its hash; its
weight is the square root of how often it occurs.  Texts that share most of
their words differ in few bits.  For the search, the bits are cut into one more
block than may differ, so near fingerprints agree in some block.  One table per
block holds all fingerprints under that block's bits, and only those that meet
in a table are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.llm.components import connected
from tessera.llm.words import BASE, byte_codes, hash_words, mix, slices, word_bytes
from tessera.operators.skew import hot_keys, split_join
from tessera.session import run_dir

BITS = 128
HOT_PARTS = 8


def text_bits(texts: list[bytes]) -> np.ndarray:
    """The bits of each text's fingerprint, as one row of 0 and 1."""
    hashes, begins = hash_words(texts, byte_codes(), word_bytes())
    text = np.repeat(np.arange(len(texts)), np.diff(begins))
    # A word of two texts gets two keys, and either text counts its own.
    _, first, times = np.unique(hashes ^ mix(text.astype(np.uint64) * np.uint64(BASE)), return_index=True, return_counts=True)
    text, hashes, weights = text[first], hashes[first], np.sqrt(times)
    signs = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1
    votes = []
    for word in range(BITS // 64):
        spread = mix(hashes + np.uint64(word)).view(np.uint8).reshape(-1, 8)
        for byte in range(8):
            # Words with the same byte vote alike, so their weights add first.
            weight = np.bincount(text * 256 + spread[:, byte], weights, len(texts) * 256)
            votes.append(weight.reshape(-1, 256) @ signs)
    return np.concatenate(votes, axis=1) > 0


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """The fingerprint of a text as 32 hex digits.  A-Z equal a-z; a null text,
    or one without words, has only zeros."""
    data = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    rows = [np.packbits(text_bits(data[a:b]), axis=1) for a, b in slices(data)]
    return pd.Series([row.tobytes().hex() for part in rows for row in part], dtype=object)


def likeness(one: Column, two: Column) -> Column:
    """Share of the bits that two fingerprints have in common."""
    part = lambda f, i: F.conv(F.substring(f, 8 * i + 1, 8), 16, 10).cast("long")
    apart = sum((F.bit_count(part(one, i).bitwiseXOR(part(two, i))) for i in range(BITS // 32)), F.lit(0))
    return 1 - apart / F.lit(float(BITS))


def _tables(radius: int):
    edges = np.linspace(0, BITS, radius + 2).round().astype(int)

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed = np.frombuffer(bytes.fromhex("".join(batch["fingerprint"])), np.uint8).reshape(-1, BITS // 8)
            bits, halves = np.unpackbits(packed, axis=1), packed.copy().view(np.int64)
            for table, (a, b) in enumerate(zip(edges, edges[1:])):
                block = np.zeros((len(bits), 8), np.uint8)
                block[:, 8 - -(-(b - a) // 8) :] = np.packbits(bits[:, a:b], axis=1)
                slot = mix(block.view(np.uint64)[:, 0] * np.uint64(radius + 1) + np.uint64(table))
                yield pd.DataFrame({"slot": slot.view(np.int64), "doc": batch["doc"], "high": halves[:, 0], "low": halves[:, 1]})

    return keyed


def near_links(groups: np.ndarray, docs: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of documents that connect all near fingerprints of each group.
    Rows of a group lie together; pairs that others connect are left out."""
    root = np.arange(len(docs))
    rows, step, out = root, 1, [np.zeros((0, 2), np.int64)]
    while True:
        rows = rows[rows < len(docs) - step]
        rows = rows[groups[rows] == groups[rows + step]]
        if not len(rows):
            break
        open_ = rows[root[rows] != root[rows + step]]
        apart = np.bitwise_count(prints[open_] ^ prints[open_ + step]).sum(1)
        near = open_[apart <= radius]
        if len(near):
            out.append(np.stack([docs[near], docs[near + step]], axis=1))
            one, two = near, near + step
            while len(one):
                a, b = root[one], root[two]
                np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
                while (root[root] != root).any():
                    root = root[root]
                left = root[one] != root[two]
                one, two = one[left], two[left]
        step += 1
    pairs = np.concatenate(out)
    return pairs[:, 0], pairs[:, 1]


def _link(radius: int):
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def pairs(rows):
            groups = rows.groupby(["slot", "i", "j"], sort=False).ngroup().to_numpy()
            a, b = near_links(groups, rows["doc"].to_numpy(), rows[["high", "low"]].to_numpy().view(np.uint64), radius)
            return pd.DataFrame({"a": a, "b": b})

        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            # The last group may go on in the next batch.
            last = (rows[["slot", "i", "j"]] == rows[["slot", "i", "j"]].iloc[-1]).all(axis=1).to_numpy() if len(rows) else np.zeros(0, bool)
            held = rows[last]
            yield pairs(rows[~last])
        if held is not None:
            yield pairs(held)

    return link


def near_classes(prints: DataFrame, radius: int = 6) -> DataFrame:
    """Add class_id to rows of doc_id and fingerprint: the smallest doc_id
    reachable over fingerprints that differ in at most ``radius`` bits.

    Equal fingerprints are compared once.  A block that very many distinct
    fingerprints share is dealt over several tasks, each with a part of the
    pairs.  Rows without a fingerprint are a class of their own.
    """
    spark = prints.sparkSession
    folder = run_dir(spark, "fingerprints")
    firsts = prints.where("fingerprint is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("doc"))
    firsts.write.parquet(f"{folder}/firsts")
    firsts = spark.read.parquet(f"{folder}/firsts")

    keyed = firsts.mapInPandas(_tables(radius), "slot long, doc long, high long, low long")
    hot = F.xxhash64("slot").isin(hot_keys(keyed, ["slot"]))
    part = F.pmod(F.xxhash64("doc"), F.lit(HOT_PARTS)).cast("int")
    dealt = keyed.select("*", part.alias("own"), F.explode(F.when(hot, F.sequence(F.lit(0), F.lit(HOT_PARTS - 1))).otherwise(F.array(F.lit(-1)))).alias("other"))
    own = F.when(F.col("other") >= 0, F.col("own")).otherwise(-1)
    dealt = dealt.select("slot", F.least(own, "other").alias("i"), F.greatest(own, "other").alias("j"), "doc", "high", "low")
    links = dealt.repartition("slot", "i", "j").sortWithinPartitions("slot", "i", "j").mapInPandas(_link(radius), "a long, b long")
    links.write.parquet(f"{folder}/links")

    roots = connected(spark.read.parquet(f"{folder}/links"), f"{folder}/roots")
    smallest = roots.groupBy("root").agg(F.min("node").alias("class_id"))
    classes = firsts.join(split_join(roots, smallest, ["root"]).select(F.col("node").alias("doc"), "class_id"), "doc", "left")
    classes = classes.select("fingerprint", F.coalesce("class_id", "doc").alias("class_id"))
    return split_join(prints, classes, ["fingerprint"], "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
