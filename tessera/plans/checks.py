"""Run-time checks over the raw tables of a data folder: emptiness, NULLs in
key columns, and a profile of every table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import quality
from tessera.session import prepare
from tessera.tables import RAW_TABLES, read_table

HAS_ROWS_TABLES = ("bike_trips", "bike_stations", "cell_extract")
NULL_CHECK_PAIRS = (
    ("song_files", "song_id"),
    ("song_files", "artist_id"),
    ("listen_log", "ts"),
    ("listen_log", "userId"),
    ("listen_log", "artist"),
    ("bike_trips", "birthyear"),
    ("cell_extract", "vendor"),
)


def has_rows(spark: SparkSession, folder: str, tables: Sequence[str] = HAS_ROWS_TABLES, fail: bool = True) -> DataFrame:
    """Row count of every listed table; one error names all empty tables."""
    prepare(spark)
    report = quality.has_rows_report({t: read_table(spark, folder, t) for t in tables})
    return quality.raise_failures(report, "row count check", ["table_name"]) if fail else report


def no_nulls(spark: SparkSession, folder: str, pairs: Sequence[tuple[str, str]] = NULL_CHECK_PAIRS, fail: bool = False) -> DataFrame:
    """NULL count per (table, column), all pairs counted before any failure.

    With ``fail`` a single error names every failing pair; the report alone
    is returned otherwise."""
    prepare(spark)
    frames = {t: read_table(spark, folder, t) for t, _ in pairs}
    report = quality.null_report([(t, frames[t], c) for t, c in pairs])
    return quality.raise_failures(report, "NULL check", ["table_name", "column_name"]) if fail else report


def profile_tables(spark: SparkSession, folder: str, tables: Sequence[str] = RAW_TABLES) -> DataFrame:
    """Row count and the name, position and type of every column of each table."""
    prepare(spark)
    return quality.profile(spark, {t: read_table(spark, folder, t) for t in tables})
