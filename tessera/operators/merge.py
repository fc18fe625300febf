"""Keyed loads on plain Parquet tables: insert-once, first/last upserts,
latest-row-wins, and repeatable row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key among incoming rows.  The smallest whole row wins, so
    the choice does not depend on arrival order or partitioning."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.dropDuplicates(keys)
    return df.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_row")).select(*keys, "_row.*")


def insert_ignore(stored: DataFrame | None, incoming: DataFrame, keys: Sequence[str], unique: bool = False) -> DataFrame:
    """Rows to append so that only new keys are inserted: a stored row always
    wins, then the smallest incoming row per key.  Appending the result twice
    adds nothing the second time.

    ``unique`` says the incoming rows already hold each key once (a distinct
    or keyed derivation), which spares the per-key reduction and its shuffle."""
    fresh = incoming.where(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))
    if not unique:
        fresh = one_per_key(fresh, keys)
    if stored is None:
        return fresh
    return fresh.join(stored.select(*keys), list(keys), "left_anti")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], cols: Sequence[str]) -> DataFrame:
    """The whole row that is latest by ``order`` for each key (last write
    wins).  A hash aggregate with map-side combine, so hot keys are safe."""
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ordering = order_cols[0] if len(order_cols) == 1 else F.struct(*order_cols)
    return df.groupBy(*keys).agg(F.max_by(F.struct(*cols), ordering).alias("_row")).select(*keys, "_row.*")


def upsert_latest(stored: DataFrame | None, incoming: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The table after inserting rows by key where the latest row by
    ``order`` wins whole (a key-value store's last-write-wins insert).
    Replaying the same rows changes nothing."""
    rows = incoming if stored is None else stored.unionByName(incoming)
    cols = [c for c in rows.columns if c not in keys]
    return latest_per_key(rows, keys, list(order), cols)


def sequence_ids(
    df: DataFrame,
    order: Sequence[str],
    bucket: Column,
    out: str = "id",
    start: int = 1,
) -> DataFrame:
    """Number rows consecutively in ``order``, from ``start``.

    ``bucket`` must never decrease along ``order`` (a time bucket of the first
    order column, say).  Rows are numbered inside their bucket and shifted by
    the count of all earlier buckets, so no single task sorts all rows; only
    the per-bucket counts (one row per bucket) pass through one window.  The
    ids depend on the data alone, not on file order or partitioning.
    """
    # The join below drops rows without a bucket.  Dropping them here lets the
    # counts and the rows share one computation of ``df``.
    rows = df.withColumn("_bucket", bucket).where(F.col("_bucket").isNotNull())
    counts = rows.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_bucket").orderBy(*order)
    numbered = rows.join(offsets, "_bucket").withColumn(
        out, F.col("_off") + F.row_number().over(inside) + F.lit(start - 1)
    )
    return numbered.drop("_bucket", "_off")


def first_last_upsert(
    stored: DataFrame | None,
    batch: DataFrame,
    key: str,
    first_cols: Sequence[str],
    last_cols: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Merge a batch into a keyed table where some columns keep their first
    value and others take the latest (an ON CONFLICT ... DO UPDATE of the
    ``last_cols`` only).

    The stored table keeps the ordering key of the first and last row seen
    (``_first_at``, ``_last_at``), so merging batches in any order, or the
    same batch twice, gives the same table.
    """
    o = F.struct(*order)
    summarized = batch.groupBy(key).agg(
        F.min_by(F.struct(*first_cols), o).alias("_first"),
        F.min(o).alias("_first_at"),
        F.max_by(F.struct(*last_cols), o).alias("_last"),
        F.max(o).alias("_last_at"),
    )
    if stored is not None:
        summarized = summarized.unionByName(
            stored.select(
                key,
                F.struct(*first_cols).alias("_first"),
                "_first_at",
                F.struct(*last_cols).alias("_last"),
                "_last_at",
            )
        )
    merged = summarized.groupBy(key).agg(
        F.min_by("_first", "_first_at").alias("_first"),
        F.min("_first_at").alias("_first_at"),
        F.max_by("_last", "_last_at").alias("_last"),
        F.max("_last_at").alias("_last_at"),
    )
    return merged.select(key, "_first.*", "_last.*", "_first_at", "_last_at")
