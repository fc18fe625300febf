"""Declared schemas of raw inputs and published tables.

Reading with a declared schema avoids an inference pass over the data and
pins the types the jobs rely on."""

from __future__ import annotations

from pyspark.sql import types as T

CLASSES = (6, 7, 8, 9)

SONG_SCHEMA = T.StructType(
    [
        T.StructField("num_songs", T.IntegerType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_latitude", T.DoubleType()),
        T.StructField("artist_longitude", T.DoubleType()),
        T.StructField("artist_location", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
    ]
)

# The raw event log: ts is epoch milliseconds and userId is text.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("artist", T.StringType()),
        T.StructField("auth", T.StringType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("itemInSession", T.IntegerType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("level", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("registration", T.DoubleType()),
        T.StructField("sessionId", T.IntegerType()),
        T.StructField("song", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("ts", T.LongType()),
        T.StructField("userAgent", T.StringType()),
        T.StructField("userId", T.StringType()),
    ]
)

# The compact event file: eleven fields of plays, every field quoted.
COMPACT_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("artist", T.StringType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("itemInSession", T.IntegerType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("level", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("sessionId", T.IntegerType()),
        T.StructField("song", T.StringType()),
        T.StructField("userId", T.IntegerType()),
    ]
)

TRIPS_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("end_time", T.TimestampNTZType()),
        T.StructField("bikeid", T.IntegerType()),
        T.StructField("tripduration", T.DecimalType(16, 2)),
        T.StructField("from_station_id", T.LongType()),
        T.StructField("from_station_name", T.StringType()),
        T.StructField("to_station_id", T.LongType()),
        T.StructField("to_station_name", T.StringType()),
        T.StructField("usertype", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("birthyear", T.IntegerType()),
    ]
)

STATIONS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DecimalType(9, 6)),
        T.StructField("longitude", T.DecimalType(9, 6)),
        T.StructField("dpcapacity", T.IntegerType()),
        T.StructField("online_date", T.TimestampNTZType()),
    ]
)


def _cell_metric_fields(day_type: T.DataType) -> list[T.StructField]:
    fields = [
        T.StructField("day", day_type),
        T.StructField("market", T.StringType()),
        T.StructField("submarket", T.StringType()),
        T.StructField("vendor", T.StringType()),
        T.StructField("cell", T.StringType()),
        T.StructField("conn_num", T.LongType()),
        T.StructField("conn_den", T.LongType()),
        T.StructField("conn_avg", T.DoubleType()),
        T.StructField("total_num", T.DoubleType()),
        T.StructField("total_den", T.DoubleType()),
        T.StructField("total_rate", T.DoubleType()),
    ]
    for part in ("num", "den", "rate"):
        fields += [T.StructField(f"{part}_{c}", T.DoubleType()) for c in CLASSES]
    fields += [T.StructField(f"weight_{c}", T.LongType()) for c in CLASSES]
    return fields


# Daily cell metrics, one wide row per cell and day (27 columns).
CELL_METRICS_SCHEMA = T.StructType(_cell_metric_fields(T.DateType()))
CELL_METRIC_COLUMNS = [f.name for f in CELL_METRICS_SCHEMA.fields]

KPI_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("market", T.StringType()),
        T.StructField("submarket", T.StringType()),
        T.StructField("vendor", T.StringType()),
        T.StructField("qci", T.StringType()),
        T.StructField("kpi", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def ddl(schema: T.StructType) -> str:
    """The schema as a DDL string, for readers and ``from_csv``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
