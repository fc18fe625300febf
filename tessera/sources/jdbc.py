"""Relational-database edges: date-templated extracts and batched publishing.

Both use Spark's JDBC source, so reads are split across tasks (one per
predicate) and writes commit in batches from every task in parallel.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import parse_us_date
from tessera.schemas import KPI_REPORT_SCHEMA
from tessera.sources.files import read_csv
from tessera.sources.sinks import publish_jdbc


def render_day_window(template: str, run_date: dt.date, lag_days: int = 2) -> str:
    """Fill ``{start}`` and ``{end}`` of a query template with the one-day
    window ``[run_date - lag_days, run_date - lag_days + 1)``."""
    start = run_date - dt.timedelta(days=lag_days)
    return template.format(start=start.isoformat(), end=(start + dt.timedelta(days=1)).isoformat())


def extract_jdbc(spark: SparkSession, url: str, queries: Sequence[str], properties: dict | None = None, predicates: Sequence[str] | None = None) -> DataFrame:
    """Run one or more queries on a database and stack their results by
    column name (duplicates kept).  With ``predicates`` each query is read as
    one task per predicate."""
    props = dict(properties or {})
    frames = []
    for q in queries:
        table = f"({q}) extract_{len(frames)}"
        if predicates:
            frames.append(spark.read.jdbc(url, table, predicates=list(predicates), properties=props))
        else:
            frames.append(spark.read.jdbc(url, table, properties=props))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """A published KPI report CSV: day as M/d/yyyy text (one or two digits),
    value as text with three decimals (empty is NULL), typed for loading."""
    text_schema = ", ".join(f"`{f.name}` string" for f in KPI_REPORT_SCHEMA.fields)
    raw = read_csv(spark, path, spark.createDataFrame([], text_schema).schema)
    return raw.select(
        parse_us_date("day").alias("day"),
        "market",
        "submarket",
        "vendor",
        "qci",
        "kpi",
        F.col("value").cast("double").alias("value"),
    )


def publish_report_csv(spark: SparkSession, path: str, url: str, table: str, properties: dict | None = None, batchsize: int = 1000) -> None:
    """Publish a KPI report CSV to a database table, committing every
    ``batchsize`` rows; no index column is written."""
    publish_jdbc(read_report_csv(spark, path), url, table, properties, batchsize)

