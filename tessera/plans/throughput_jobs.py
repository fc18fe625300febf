"""Throughput jobs over a data folder holding the cell directory, the raw
counter feeds of both vendors and the archived daily cell extract."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import throughput as tp
from tessera.schemas import KPI_REPORT_SCHEMA
from tessera.session import prepare, run_dir
from tessera.sources.jdbc import read_report_csv
from tessera.sources.sinks import replace_table, write_csv, write_partitioned
from tessera.sources.versions import Change, publish, read_version
from tessera.tables import read_table

# Defaults of the scheduled runs: one week of counters, directory snapshots
# from February on.
WINDOW_START = dt.date(2026, 3, 1)
WINDOW_END = dt.date(2026, 3, 8)
DIRECTORY_SINCE = dt.date(2026, 2, 1)
LAGGED_RUN_DATE = dt.date(2026, 3, 5)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _feeds(spark: SparkSession, folder: str):
    prepare(spark)
    directory = _t(spark, folder, "cell_directory")
    a = tuple(_t(spark, folder, n) for n in ("a_totals", "a_classes", "a_setups"))
    b = tuple(_t(spark, folder, n) for n in ("b_connections", "b_classes", "b_setups"))
    return directory, a, b


def _extract(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return tp.parse_extract(_t(spark, folder, "cell_extract"))


def market_lookup_job(spark: SparkSession, folder: str, vendor: str = "A", since: dt.date = DIRECTORY_SINCE) -> DataFrame:
    """Market and submarket of each cell of one vendor since a cutoff."""
    return tp.market_lookup(_feeds(spark, folder)[0], vendor, since)


def cells_in_two_submarkets_job(spark: SparkSession, folder: str, since: dt.date = DIRECTORY_SINCE) -> DataFrame:
    """Cells the lookup places in more than one submarket."""
    return tp.cells_in_two_submarkets(_feeds(spark, folder)[0], since)


def normalize_feed_a_job(spark: SparkSession, folder: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END, since: dt.date = DIRECTORY_SINCE) -> DataFrame:
    """Vendor A's daily cell metrics for the window."""
    directory, a, _ = _feeds(spark, folder)
    return tp.normalize_feed_a(directory, *a, start, end, since)


def normalize_feed_b_job(spark: SparkSession, folder: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END, since: dt.date = DIRECTORY_SINCE) -> DataFrame:
    """Vendor B's daily cell metrics for the window."""
    directory, _, b = _feeds(spark, folder)
    return tp.normalize_feed_b(directory, *b, start, end, since)


def feed_join_gaps_job(spark: SparkSession, folder: str, since: dt.date = DIRECTORY_SINCE) -> DataFrame:
    """Counter rows the feed normalisation's inner joins drop."""
    directory, a, b = _feeds(spark, folder)
    return tp.feed_join_gaps(directory, {"A": a, "B": b}, since)


def cell_class_long_job(spark: SparkSession, folder: str) -> DataFrame:
    """The daily extract as one row per cell, day and service class."""
    return tp.class_rows(_extract(spark, folder)).select("day", "market", "submarket", "vendor", "cell", "qci", "num", "den", "rate", "weight")


def weighted_percentiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted rate percentiles per cell and class over all days."""
    return tp.cell_percentiles(_extract(spark, folder))


def cells_behind_p5_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cells that make up each submarket's slowest 5% of a day, per class."""
    return tp.cells_behind_p5(_extract(spark, folder))


def plain_percentiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted total-rate percentiles per market and submarket."""
    return tp.submarket_plain_percentiles(_extract(spark, folder))


def cumulative_share_job(spark: SparkSession, folder: str) -> DataFrame:
    """Running weight share of each cell-day within its submarket and day (class 9)."""
    return tp.class9_cumulative_share(_extract(spark, folder))


def check_vendor_count_job(spark: SparkSession, folder: str, expected: int = 2, fail: bool = False) -> DataFrame:
    """Distinct vendors of the extract (NULL counts), expected and passed;
    with ``fail``, another count than the expected one fails the run."""
    from tessera.operators import quality

    report = quality.distinct_count_report(_t(spark, folder, "cell_extract"), "vendor", expected)
    row = report.first() if fail else None
    if row and not row["passed"]:
        raise quality.DataQualityError(f"vendor count check failed: {row['distinct_vendors']} distinct vendors, expected {expected}")
    return report


def kpi_report_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Check the extract, reduce it to the long KPI report and write the
    report CSV (values with three decimals, no index column)."""
    metrics = _extract(spark, folder)
    tp.check_report_input(metrics)
    root = out_dir or run_dir(spark, "kpi_report")
    report = replace_table(tp.kpi_report(metrics), f"{root}/kpi_report")
    write_csv(tp.report_csv_rows(report), f"{root}/kpi_report.csv")
    return report


def kpi_report_from_feeds_job(spark: SparkSession, folder: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END, since: dt.date = DIRECTORY_SINCE) -> DataFrame:
    """Raw counters of both vendors -> stacked metrics -> checked -> report.

    The stacked metrics are stored once in the run folder, so the check and
    the report read them instead of joining the feeds twice."""
    directory, a, b = _feeds(spark, folder)
    root = run_dir(spark, "kpi_feeds")
    metrics = replace_table(tp.extract_from_feeds(directory, a, b, start, end, since), f"{root}/cell_metrics")
    tp.check_report_input(metrics)
    return tp.kpi_report(metrics)


def kpi_lagged_daily_refresh(spark: SparkSession, folder: str, store: str, run_date: dt.date = LAGGED_RUN_DATE, since: dt.date = DIRECTORY_SINCE) -> DataFrame:
    """Rebuild the report of the day two days before ``run_date`` and replace
    only that day's partition of the stored report.  Reruns, and runs in any
    order, leave each day holding exactly its own rows."""
    day = run_date - dt.timedelta(days=2)
    report = kpi_report_from_feeds_job(spark, folder, day, day + dt.timedelta(days=1), since)
    write_partitioned(report.where(F.col("day") == F.lit(day)), store, ["day"], mode="overwrite", dynamic=True)
    stored = spark.read.parquet(store).where(F.col("day") == F.lit(day))
    return stored.select("day", "market", "submarket", "vendor", "qci", "kpi", "value")


def kpi_lagged_daily_refresh_job(spark: SparkSession, folder: str, run_date: dt.date = LAGGED_RUN_DATE) -> DataFrame:
    """The lagged daily refresh into a fresh stored report; returns the day rebuilt."""
    return kpi_lagged_daily_refresh(spark, folder, f"{run_dir(spark, 'kpi_daily')}/kpi_report", run_date)


def kpi_extract_archive_job(spark: SparkSession, folder: str, out_dir: str | None = None, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END, since: dt.date = DIRECTORY_SINCE) -> DataFrame:
    """Stack both vendors' metrics for the window and archive them as one
    plain CSV and as gzip CSV with one folder per day."""
    directory, a, b = _feeds(spark, folder)
    root = out_dir or run_dir(spark, "extract")
    # Joined once and stored; both archives and the result read the stored rows.
    metrics = replace_table(tp.extract_from_feeds(directory, a, b, start, end, since), f"{root}/cell_metrics")
    write_csv(metrics, f"{root}/cell_metrics.csv")
    write_csv(metrics, f"{root}/cell_metrics_daily", single_file=False, compression="gzip", partition_by=["day"])
    return metrics


def kpi_percentiles_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    """The report's percentile KPIs from the approximate operator."""
    return tp.kpi_percentiles_approx(_extract(spark, folder))


def kpi_report_parquet_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The KPI report as a typed table partitioned by day, for downstream
    jobs, with the CSV for publishing beside it."""
    metrics = _extract(spark, folder)
    tp.check_report_input(metrics)
    root = out_dir or run_dir(spark, "kpi_report")
    write_partitioned(tp.kpi_report(metrics), f"{root}/kpi_report_daily", ["day"])
    report = _stored_report(spark, f"{root}/kpi_report_daily")
    write_csv(tp.report_csv_rows(report), f"{root}/kpi_report.csv")
    return report


def _stored_report(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(KPI_REPORT_SCHEMA).parquet(path).select(*KPI_REPORT_SCHEMA.names)


def publish_report_files(spark: SparkSession, csv: str, target: str) -> DataFrame:
    """Publish a report CSV into a table partitioned by day: the days in the
    CSV are replaced, all others stay.  Returns the whole table."""
    write_partitioned(read_report_csv(spark, csv), target, ["day"], dynamic=True)
    return _stored_report(spark, target)


def kpi_publish_files_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Build the KPI report CSV and publish it into a table of daily files."""
    root = out_dir or run_dir(spark, "kpi_publish")
    kpi_report_job(spark, folder, root)
    return publish_report_files(spark, f"{root}/kpi_report.csv", f"{root}/published")


def load_daily_summaries(spark: SparkSession, store: str, metrics: DataFrame) -> None:
    """Store the summaries of the days in ``metrics``; those of other days stay."""
    day = F.col("day")
    publish(spark, store, {name: Change(rows, day, []) for name, rows in tp.daily_summaries(metrics).items()})


def stored_weekly_report(spark: SparkSession, store: str) -> DataFrame:
    """The weekly report of all days whose summaries are stored."""
    return tp.weekly_report({name: read_version(spark, store, name) for name in ("rates", "vendors")})


def kpi_weekly_report_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Summarise each day of the extract, then report by week from the summaries."""
    store = out_dir or run_dir(spark, "kpi_daily_summaries")
    load_daily_summaries(spark, store, _extract(spark, folder))
    return stored_weekly_report(spark, store)


def feed_completeness_job(spark: SparkSession, folder: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END, since: dt.date = DIRECTORY_SINCE) -> DataFrame:
    """What share of each submarket's cells reached the KPI report, by day."""
    directory, a, b = _feeds(spark, folder)
    return tp.feed_completeness(directory, {"A": a, "B": b}, start, end, since)
