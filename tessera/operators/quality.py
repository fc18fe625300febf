"""Data-quality checks.

Each check returns a small report DataFrame (one row per table, column or
rule), computed with one aggregation pass per table.  ``raise_failures``
turns a report into a single error naming every failure, so all checks run
before anything fails.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class DataQualityError(ValueError):
    """Raised when one or more data-quality rules fail."""


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def has_rows_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """table_name, row_count (all rows) and passed (row_count > 0)."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return _union(frames).withColumn("passed", F.col("row_count") > 0)


def null_report(pairs: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """NULL count per (table, column); one scan per table however many of its
    columns are listed.  An empty string is not NULL."""
    by_table: dict[str, tuple[DataFrame, list[str]]] = {}
    for name, df, col in pairs:
        by_table.setdefault(name, (df, []))[1].append(col)
    frames = []
    for name, (df, cols) in by_table.items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
        stacked = F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("null_count")) for i, c in enumerate(cols)])
        )
        frames.append(counts.select(F.lit(name).alias("table_name"), stacked))
    return _union(frames).withColumn("passed", F.col("null_count") == 0)


def distinct_count_report(df: DataFrame, col: str, expected: int) -> DataFrame:
    """Number of distinct values of a column, NULL counting as one more value
    (``count_distinct`` would skip it), against an expected count."""
    distinct_values = df.select(col).distinct().agg(F.count(F.lit(1)).alias("distinct_values"))
    return distinct_values.select(
        F.col("distinct_values").alias(f"distinct_{col}s"),
        F.lit(expected).cast("long").alias("expected"),
        (F.col("distinct_values") == expected).alias("passed"),
    )


def constraint_report(
    name: str,
    df: DataFrame,
    key: str | None = None,
    not_null: Sequence[str] = (),
    max_length: Mapping[str, int] | None = None,
) -> DataFrame:
    """Violations per declared rule, in one pass over the table.

    key: rows minus distinct non-NULL key values, over rows with a non-NULL
    key.  not_null: NULL count.  max_length: non-NULL values longer than the
    limit, in Unicode characters.
    """
    max_length = dict(max_length or {})
    aggs, rules = [], []
    if key is not None:
        aggs.append((F.count(key) - F.count_distinct(key)).alias("k"))
        rules.append(("key", key, "k"))
    for i, c in enumerate(not_null):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        rules.append(("not_null", c, f"n{i}"))
    for i, (c, limit) in enumerate(max_length.items()):
        aggs.append(F.count_if(F.char_length(c) > limit).alias(f"m{i}"))
        rules.append(("max_length", c, f"m{i}"))
    counts = df.agg(*aggs)
    stacked = F.inline(
        F.array(
            *[
                F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), F.col(alias).cast("long").alias("violations"))
                for rule, col, alias in rules
            ]
        )
    )
    return counts.select(F.lit(name).alias("table_name"), stacked)


def profile(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count and the name, position and type of every column, per table.

    Column metadata comes from the schemas; the counts are one aggregate per
    table, stacked into one job."""
    meta = [
        (name, field.name, pos, field.dataType.simpleString())
        for name, df in tables.items()
        for pos, field in enumerate(df.schema.fields, start=1)
    ]
    columns = spark.createDataFrame(meta, "table_name string, column_name string, position int, data_type string")
    counts = has_rows_report(tables).drop("passed")
    return columns.join(F.broadcast(counts), "table_name").select(
        "table_name", "column_name", "position", "data_type", "row_count"
    )


def raise_failures(report: DataFrame, what: str, label_cols: Sequence[str]) -> DataFrame:
    """Raise one DataQualityError naming every failing row of a report.

    The report is small (one row per rule), so it is fetched whole.  Returns
    the report when every rule passed."""
    failed = [r for r in report.collect() if not r["passed"]]
    if failed:
        names = ", ".join(".".join(str(r[c]) for c in label_cols) for r in failed)
        raise DataQualityError(f"{what} failed for: {names}")
    return report
