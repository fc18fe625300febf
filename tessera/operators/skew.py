"""Equi-joins whose left side has keys that hold a large share of its rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# A key is hot if it holds this share of the rows, and enough of them to keep a
# task busy.
HOT_SHARE = 1 / 400
HOT_ROWS = 10_000
TRACKED_KEYS = 8_192
PARTS = 64


def _complete(keys: Sequence[str]) -> Column:
    complete = F.lit(True)
    for k in keys:
        complete &= F.col(k).isNotNull()
    return complete


def hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Hashes of the hot keys among the rows of ``df``.

    One pass with a frequent-items summary of fixed size.  At most
    1 / ``HOT_SHARE`` keys can qualify, so the list is short however large the
    table is."""
    return hot_keys_and(df, keys)[0]


def hot_keys_and(df: DataFrame, keys: Sequence[str], **others: Column) -> tuple[list[int], Row]:
    """``hot_keys``, and a row with other aggregates that the same pass computes."""
    key = F.when(_complete(keys), F.xxhash64(*keys))
    # One more than can qualify, as NULL may be among the items.
    most = round(1 / HOT_SHARE) + 1
    found = df.withColumn("_key", key).agg(
        F.expr(f"approx_top_k(_key, {most}, {TRACKED_KEYS})").alias("_top"), F.count("_key").alias("_rows"), *[c.alias(name) for name, c in others.items()]
    ).first()
    least = max(HOT_ROWS, HOT_SHARE * found["_rows"])
    return sorted(item["item"] for item in found["_top"] or [] if item["item"] is not None and item["count"] >= least), found


def split_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner", counted: DataFrame | None = None, hot: list[int] | None = None
) -> DataFrame:
    """``left.join(right, keys, how)`` for an inner or left join, with the
    left rows of every hot key dealt over ``PARTS`` tasks.

    Only the right rows of hot keys are repeated, once per part.  Left rows
    with a NULL key match nothing and are dealt like a hot key's.  The keys are
    counted in ``counted``, if those rows are cheaper to read than ``left``, or
    not at all if the caller has their ``hot_keys``; a stream cannot be counted
    ahead and is joined as it is."""
    if how not in ("inner", "left"):
        raise ValueError(f"an inner or left join, not {how}")
    keys = list(keys)
    if left.isStreaming:
        return left.join(right, keys, how)
    found = hot_keys(counted or left, keys) if hot is None else hot
    is_hot = F.xxhash64(*keys).isin(found) & _complete(keys) if found else F.lit(False)
    slot = F.when(is_hot | ~_complete(keys), F.pmod(F.xxhash64(*left.columns), F.lit(PARTS))).otherwise(0)
    left = left.withColumn("_slot", slot.cast("int"))
    if found:
        right = right.withColumn("_slot", F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))))
    else:
        right = right.withColumn("_slot", F.lit(0))
    return left.join(right, [*keys, "_slot"], how).drop("_slot")
