"""The trie of conversations that begin alike.

Conversations are cut into blocks of a few turns, and every block gets one
digest of all turns up to its end.  Grouping by these digests finds which
conversations run through the same block.  Turns are looked at only in blocks
where conversations with a common start part, and there only once per distinct
block.  All other turns have the same conversations as their block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.skew import split_join
from tessera.session import run_dir

BLOCK_TURNS = 8
WORD = r"[^\x20\x09-\x0D]+"
ENDS = "depth long, a long, b long, ends_sha256 string"
# A node is named by its depth and two 64-bit digests of the turns up to it.
NODE = ["depth", "a", "b"]
UP = ["up_a", "up_b"]
NO_ENDS = hashlib.sha256(b"").hexdigest()


def conversation_blocks(turns: DataFrame) -> DataFrame:
    """One row per conversation and block: its turns, the digests before and
    after it, the words before it, and the conversation's turns and words."""
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "one", "two")
    placed = turns.where("conv_id is not null").select(
        "conv_id",
        "turn",
        F.xxhash64(text("role"), text("text")).alias("one"),
        F.xxhash64(text("text"), F.lit(1), text("role")).alias("two"),
        F.regexp_count(text("text"), F.lit(WORD)).cast("long").alias("words"),
    ).withColumn("depth", F.row_number().over(in_order).cast("long"))
    turn = F.struct("depth", F.xxhash64("one", "two", "depth").alias("a"), F.xxhash64("two", "depth", "one").alias("b"), "words")
    blocks = placed.select("conv_id", F.floor((F.col("depth") - 1) / BLOCK_TURNS).alias("block"), turn.alias("t")).groupBy("conv_id", "block")
    blocks = blocks.agg(F.sort_array(F.collect_list("t")).alias("turns"), F.bit_xor("t.a").alias("a"), F.bit_xor("t.b").alias("b"), F.sum("t.words").alias("words"))
    whole = Window.partitionBy("conv_id")
    so_far = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda f, c: F.coalesce(f(c).over(so_far), F.lit(0)).alias
    return blocks.select(
        "conv_id",
        "block",
        "turns",
        before(F.bit_xor, "a")("start_a"),
        before(F.bit_xor, "b")("start_b"),
        before(F.sum, "words")("words_before"),
        F.sum(F.size("turns")).over(whole).alias("length"),
        F.sum("words").over(whole).alias("conv_words"),
        "a",
        "b",
    ).withColumns({"a": F.col("a").bitwiseXOR(F.col("start_a")), "b": F.col("b").bitwiseXOR(F.col("start_b"))})


def turns_of_block():
    """Each turn of a block as a node below the turn before it."""
    up_to = lambda i, c: F.aggregate(F.slice("turns", 1, i), F.col(f"start_{c}"), lambda x, t: x.bitwiseXOR(t[c]))
    return F.transform(
        "turns",
        lambda t, i: F.struct(
            t["depth"].alias("depth"),
            up_to(i + 1, "a").alias("a"),
            up_to(i + 1, "b").alias("b"),
            up_to(i, "a").alias("up_a"),
            up_to(i, "b").alias("up_b"),
            F.aggregate(F.slice("turns", 1, i), F.col("words_before"), lambda x, t: x + t["words"]).alias("words_before"),
        ),
    )


def prefix_nodes(members: DataFrame, measures: dict, path: str) -> DataFrame:
    """Every distinct start of the conversations in ``members``, with measures
    over the conversations that begin so.  Each measure is an aggregate that
    can be applied to its own results."""
    totals = [f(name).alias(name) for name, f in measures.items()]
    start = ["block", "start_a", "start_b"]
    members.groupBy(*start, "a", "b").agg(F.any_value("turns").alias("turns"), F.any_value("words_before").alias("words_before"), *totals).write.parquet(path)
    blocks = members.sparkSession.read.parquet(path)
    parting = blocks.groupBy(*start).agg(F.count("*").alias("ways")).where("ways > 1")
    turns = split_join(blocks, parting, start, "left").select("ways", *measures, F.explode(turns_of_block()).alias("t")).select("ways", *measures, "t.*")
    node = [*NODE, *UP, "words_before"]
    together = turns.where("ways is null").select(*node, *measures)
    return together.union(turns.where("ways > 1").groupBy(*node).agg(*totals).select(*node, *measures))


def _hash_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hash the id lists of each node, part by part as they come."""
    node, state = None, None
    for batch in batches:
        done = []
        for *key, ids in batch[[*NODE, "ids"]].itertuples(index=False):
            if key != node:
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = key, hashlib.sha256(ids.encode())
            else:
                state.update(b"," + ids.encode())
        yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, state.hexdigest())], columns=[*NODE, "ends_sha256"])


def ending_hashes(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, in
    ascending order.  Ids are joined in parts of close ids, so that even a node
    where very many end is hashed from few rows, in constant memory."""
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    parts = ends.groupBy(*NODE, F.shiftright("conv_id", 16).alias("part")).agg(ids.alias("ids"))
    return parts.repartition(*NODE).sortWithinPartitions(*NODE, "part").mapInPandas(_hash_ends, ENDS)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct start of a conversation, the empty one included.

    ``turns`` holds conv_id, turn, role and text.  Turns are ordered by
    ``turn``, null first, ties by a hash of their content; null role or text is
    empty; rows without conv_id are left out.  ``conversations`` may name
    further conv_ids that have no turn.  Without any conversation there is no
    row.  Returns conv_id (the smallest that starts so), depth (turns),
    parent_conv_id, n_convs, n_children, n_leaves, saved_tokens (words that need
    no second reading if every start is read once, in the subtree), and
    ends_sha256 (of the conversations that end here).
    """
    spark = turns.sparkSession
    folder = run_dir(spark, "trie")

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    blocks = store(conversation_blocks(turns), "blocks")
    last = blocks.where(F.col("length") <= (F.col("block") + 1) * BLOCK_TURNS).select("conv_id", F.col("length").alias("depth"), "a", "b", "conv_words")
    if conversations is not None:
        turnless = conversations.select("conv_id").where("conv_id is not null").distinct().join(last, "conv_id", "left_anti")
        last = last.union(turnless.select("conv_id", *[F.lit(0).cast("long")] * 4))

    # A conversation owns the nodes of which it is the smallest: all from some
    # depth on.  What it has before that depth, others have read already.
    first = store(prefix_nodes(blocks.withColumn("deepest", F.col("length")), {"conv_id": F.min, "deepest": F.max}, f"{folder}/first-blocks"), "first")
    entry = F.min(F.struct("depth", "words_before", *UP)).alias("e")
    entries = first.groupBy("conv_id").agg(entry, F.max((F.col("deepest") == F.col("depth")).cast("long")).alias("n_leaves")).select("conv_id", "e.*", "n_leaves")
    parents = first.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent"))
    entries = store(split_join(entries, parents, ["depth", *UP], "left"), "entries")

    facts = entries.select("conv_id", F.col("depth").alias("from"), "parent", F.col("words_before").alias("shared"), "n_leaves")
    ended = last.withColumnRenamed("depth", "length").join(facts, "conv_id", "left")
    convs = store(
        ended.select(
            "conv_id",
            F.struct("conv_id", "length", "from", "parent", F.coalesce("shared", "conv_words").alias("shared")).alias("owner"),
            F.lit(1).cast("long").alias("n_convs"),
            F.coalesce("shared", "conv_words").alias("shared"),
            F.coalesce("n_leaves", F.lit(0)).alias("n_leaves"),
            F.col("length").alias("depth"),
            "a",
            "b",
        ),
        "convs",
    )
    measures = {"owner": F.min, "n_convs": F.sum, "shared": F.sum, "n_leaves": F.sum}
    members = blocks.select("conv_id", "block", "turns", "start_a", "start_b", "a", "b", "words_before").join(convs.select("conv_id", *measures), "conv_id")
    nodes = prefix_nodes(members, measures, f"{folder}/blocks-measured")
    none = F.lit(0).cast("long")
    root = convs.agg(*[f(name).alias(name) for name, f in measures.items()]).where("n_convs > 0")
    nodes = nodes.union(root.select(*[none] * 6, *measures))

    children = entries.groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("entering"))
    goes_on = ((F.col("depth") > 0) & (F.col("owner.length") > F.col("depth"))).cast("long")
    top = convs.agg(F.min("conv_id").alias("top"))
    return (
        nodes.join(children, NODE, "left")
        .join(ending_hashes(convs), NODE, "left")
        .crossJoin(F.broadcast(top))
        .select(
            "owner.conv_id",
            "depth",
            F.when(F.col("depth") == 1, F.col("top"))
            .when(F.col("depth") > 1, F.when(F.col("depth") == F.col("owner.from"), F.col("owner.parent")).otherwise(F.col("owner.conv_id")))
            .alias("parent_conv_id"),
            "n_convs",
            (F.coalesce("entering", F.lit(0)) + goes_on).alias("n_children"),
            F.greatest("n_leaves", F.lit(1).cast("long")).alias("n_leaves"),
            (F.col("shared") - F.col("owner.shared") - (F.col("n_convs") - 1) * F.col("words_before")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
        )
    )
