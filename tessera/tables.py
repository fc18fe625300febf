"""Loading the raw tables of a data folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MUSIC_TABLES = ("song_files", "listen_log")
BIKE_TABLES = ("bike_trips", "bike_stations")
CELL_TABLES = (
    "cell_directory",
    "a_totals",
    "a_classes",
    "a_setups",
    "b_connections",
    "b_classes",
    "b_setups",
    "cell_extract",
)
RAW_TABLES = MUSIC_TABLES + BIKE_TABLES + CELL_TABLES


def table_path(folder: str, name: str) -> str:
    """Path of one table's Parquet data in a folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    """Read one Parquet table of a data folder, optionally with a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))
