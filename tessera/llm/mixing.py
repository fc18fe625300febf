"""Mixing document sources to target weights over the course of a training run.

Each source has a target amount of words and a schedule that says how strongly
it is drawn on at each moment of training.  Integrating the schedule gives the
words a source has delivered by any time; inverting that integral gives every
document the time at which its words are due.  Sorting all documents by that
position yields the training order.

A source larger than its target is cut inside the document at which the target
is reached; a smaller one is passed over again, up to ``max_repeat`` times.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tessera.session import run_dir

WORD = r"[^\x20\x09-\x0D]+"

# (time, strength) knots; strength is linear between knots and scaled to mean 1.
Schedule = Sequence[tuple[float, float]]
EARLY: Schedule = ((0.0, 1.5), (1.0, 0.5))
STEADY: Schedule = ((0.0, 1.0), (1.0, 1.0))
LATE: Schedule = ((0.0, 0.5), (1.0, 1.5))

PLAN_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("source_size", T.LongType()),
        T.StructField("target", T.DoubleType()),
        T.StructField("buckets", T.LongType()),
        T.StructField(
            "segments",
            T.ArrayType(
                T.StructType([T.StructField(n, T.DoubleType()) for n in ("done", "time", "level", "slope")])
            ),
        ),
    ]
)


def word_count(text: Column) -> Column:
    """Number of whitespace-separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_targets(sizes: Sequence[int], weights: Sequence[float], max_repeat: float) -> list[float]:
    """Split the sum of ``sizes`` by weight, no target above ``max_repeat``
    times its source; what a full source cannot take is shared by the others,
    again by weight, until none is above its limit."""
    targets = [0.0] * len(sizes)
    open_ = [i for i, s in enumerate(sizes) if s > 0]
    left = float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / total > max_repeat * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / total
            break
        for i in full:
            targets[i] = float(max_repeat * sizes[i])
            left -= targets[i]
        open_ = [i for i in open_ if i not in full]
    return targets


def schedule_segments(schedule: Schedule) -> list[tuple[float, float, float, float]]:
    """Per linear piece: share delivered before it, its start time, and the
    strength's level and slope there, scaled so that the whole run delivers 1."""
    knots = sorted(schedule)
    area = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(knots, knots[1:]))
    done, out = 0.0, []
    for (t0, w0), (t1, w1) in zip(knots, knots[1:]):
        if t1 > t0:
            out.append((done, float(t0), w0 / area, (w1 - w0) / (t1 - t0) / area))
            done += (t1 - t0) * (w0 + w1) / 2 / area
    return out


def due_time(segments: Column, share: Column) -> Column:
    """Time by which a source has delivered ``share`` of its words: the
    inverse of the schedule's integral, a quadratic on each linear piece."""
    seg = F.element_at(F.filter(segments, lambda s: s["done"] <= share), -1)
    rest = share - seg["done"]
    root = F.sqrt(F.greatest(seg["level"] * seg["level"] + 2 * seg["slope"] * rest, F.lit(0.0)))
    step = F.when(rest <= 0, F.lit(0.0)).otherwise(2 * rest / (seg["level"] + root))
    return seg["time"] + step


def mixing_plan(
    spark: SparkSession,
    totals: Sequence[tuple[str | None, int, int]],
    weights: Sequence[float],
    schedules: Sequence[Schedule],
    max_repeat: float,
) -> DataFrame:
    """One row per source: its size, target and schedule.  ``totals`` holds
    (source, documents, words) of every source.  Sources take weights and
    schedules in turn, by code point of their name, the unnamed one last."""
    totals = sorted(totals, key=lambda r: (r[0] is None, r[0] or ""))
    w = [weights[i % len(weights)] for i in range(len(totals))]
    targets = share_targets([r[2] for r in totals], w, max_repeat)
    rows = [
        (
            name,
            size,
            target,
            # Square root of the rows: neither a bucket nor the list of
            # buckets of one source grows as fast as the source itself.
            max(1, math.isqrt(docs)),
            schedule_segments(schedules[i % len(schedules)]),
        )
        for i, ((name, docs, size), target) in enumerate(zip(totals, targets))
    ]
    return spark.createDataFrame(rows, PLAN_SCHEMA)


def assign_positions(
    docs: DataFrame,
    weights: Sequence[float],
    schedules: Sequence[Schedule],
    max_repeat: int = 3,
    size: Callable[[Column], Column] = word_count,
) -> DataFrame:
    """Training positions of every document, sorted by the first of them.

    Returns one row per row of ``docs``: doc_id, source, size, source_size,
    target (words wanted of its source), taken (words the mix takes of this
    document, repeats counted) and positions (times in [0, 1) at which its
    passes start; empty if the mix does not reach it).

    Only totals per source reach the driver.  Documents are ordered within a
    source by a hash of their id, so reruns agree; a large source is summed in
    hash buckets.  Null or empty texts have size 0 and are taken 0 words; a
    null source is a source of its own; rows that share an id are each placed;
    an empty table gives an empty result.  Other columns are ignored.
    """
    spark = docs.sparkSession
    stored = f"{run_dir(spark, 'mixing')}/sizes"
    docs.select("doc_id", F.col("source").cast("string").alias("source"), size(F.col("text")).alias("size")).write.parquet(stored)
    sized = spark.read.parquet(stored)
    totals = [tuple(r) for r in sized.groupBy("source").agg(F.count("*"), F.sum("size")).collect()]
    plan = mixing_plan(spark, totals, weights, schedules, max_repeat).alias("plan")

    order = F.xxhash64(F.lit("mix"), F.col("doc_id"))
    placed = (
        sized.alias("d")
        .join(F.broadcast(plan), F.col("d.source").eqNullSafe(F.col("plan.source")))
        .select("d.*", "source_size", "target", "segments", order.alias("order"), F.pmod(order, F.col("buckets")).alias("bucket"))
    )
    inside = Window.partitionBy("source", "bucket").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("source", "bucket")
        .agg(F.sum("size").alias("bucket_size"))
        .select("source", "bucket", F.coalesce(F.sum("bucket_size").over(before), F.lit(0)).alias("offset"))
        .alias("o")
    )
    running = placed.withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0))).alias("p")
    joined = running.join(
        offsets,
        F.col("p.source").eqNullSafe(F.col("o.source")) & (F.col("p.bucket") == F.col("o.bucket")),
    ).select("p.*", (F.col("start") + F.col("offset")).alias("first"))

    wanted = F.round("target").cast("long")
    starts = F.transform(F.sequence(F.lit(0), F.lit(max_repeat - 1)), lambda e: F.col("first") + e * F.col("source_size"))
    due = F.when(F.col("size") > 0, F.filter(starts, lambda s: s < wanted)).otherwise(F.array().cast("array<bigint>"))
    taken = F.aggregate(due, F.lit(0).cast("long"), lambda a, s: a + F.least(F.col("size"), wanted - s))
    mixed = joined.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        taken.alias("taken"),
        F.transform(due, lambda s: due_time(F.col("segments"), s / F.col("target"))).alias("positions"),
    )
    return in_training_order(mixed)


def in_training_order(mixed: DataFrame) -> DataFrame:
    """Range-sort rows by their first training position, unused ones last."""
    first = F.coalesce(F.try_element_at("positions", F.lit(1)), F.lit(1.0))
    keys = [first, F.xxhash64("doc_id")]
    return mixed.repartitionByRange(*keys).sortWithinPartitions(*keys)
