"""Small relational building blocks shared by the domain jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_time_window(df: DataFrame, col: str, start, end) -> DataFrame:
    """Keep the half-open range [start, end) of a date or timestamp column.

    The bounds are literals, so the predicate reaches the Parquet scan."""
    c = F.col(col)
    return df.where((c >= F.lit(start)) & (c < F.lit(end)))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Stack tables by column name, keeping duplicates; missing columns are NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def stack_groups(df: DataFrame, keep: Sequence[str], label: str, groups: Mapping[str, Mapping[str, Column]]) -> DataFrame:
    """Turn column groups into rows: one output row per input row and group,
    labelled by the group's name, in one pass (``inline`` of an array of
    structs, no union of scans)."""
    structs = [F.struct(F.lit(name).alias(label), *[c.alias(f) for f, c in fields.items()]) for name, fields in groups.items()]
    return df.select(*keep, F.inline(F.array(*structs)))


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str], var: str, val: str) -> DataFrame:
    """Wide to long; NULL values are kept as rows."""
    return df.unpivot(list(ids), list(values), var, val)


def group_facts(df: DataFrame, fact: str, group: str) -> DataFrame:
    """max_<fact>, min_<fact> and average_<fact> per group (NULLs ignored)."""
    return df.groupBy(group).agg(
        F.max(fact).alias(f"max_{fact}"),
        F.min(fact).alias(f"min_{fact}"),
        F.avg(F.col(fact).cast("double")).alias(f"average_{fact}"),
    )


def count_per_key(df: DataFrame, key: str, name: str) -> DataFrame:
    """COUNT(key) per key: a NULL key forms its own row with count 0."""
    return df.groupBy(key).agg(F.count(key).alias(name))
