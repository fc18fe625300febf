"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(edges: DataFrame, folder: str) -> DataFrame:
    """Component of every node that has an edge.

    ``edges`` holds pairs (a, b) of long ids.  In each round every node joins
    whichever of itself and its neighbours has the smallest hash, under a new
    hash per round, and the graph shrinks to the nodes joined; even a long
    chain shrinks by a constant factor.  Rounds are stored below ``folder``,
    so nothing is recomputed from the start.  Returns node and root, where
    root is some node of the component, the same for all its members.
    """
    spark = edges.sparkSession

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    both = lambda e: e.select("a", "b").union(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    left = store(edges.where("a != b").select("a", "b").distinct(), "edges-0")
    roots, round_ = None, 0
    while not left.isEmpty():
        rank = lambda c, r=round_: F.struct(F.xxhash64(F.lit(r), c).alias("rank"), F.col(c).alias("id"))
        joined = store(
            both(left)
            .groupBy(F.col("a").alias("node"))
            .agg(F.min(rank("b")).alias("best"))
            .select("node", F.least("best", F.struct(F.xxhash64(F.lit(round_), "node").alias("rank"), F.col("node").alias("id")))["id"].alias("next")),
            f"joined-{round_}",
        )
        if roots is None:
            roots = joined.select("node", F.col("next").alias("root"))
        else:
            moved = joined.select(F.col("node").alias("root"), "next")
            roots = roots.join(moved, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
        roots = store(roots, f"roots-{round_}")
        one = joined.select(F.col("node").alias("a"), F.col("next").alias("new_a"))
        two = joined.select(F.col("node").alias("b"), F.col("next").alias("new_b"))
        round_ += 1
        left = store(
            left.join(one, "a")
            .join(two, "b")
            .where("new_a != new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
            .distinct(),
            f"edges-{round_}",
        )
    if roots is None:
        roots = left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots
