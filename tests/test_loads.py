"""Loads and checks on inputs that are uneven, empty or out of the ordinary."""

import datetime as dt
import glob

import pytest
from compare import assert_same_rows

from tessera import session
from tessera.operators.percentiles import weighted_percentiles
from tessera.plans import bikeshare, music_jobs, throughput, throughput_jobs
from tessera.plans.oracle import ORACLE_SQL
from tessera.plans.throughput_jobs import check_vendor_count_job
from tessera.operators.quality import DataQualityError
from tessera.sources.sinks import write_partitioned


def test_large_partition_value_is_written_by_many_tasks(spark, scratch):
    advisory = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(advisory)
    spark.conf.set(advisory, "64k")
    try:
        rows = spark.range(0, 400_000, 1, 32).selectExpr("id", "uuid() AS filler", "if(id < 10, 1, 2) AS month")
        write_partitioned(rows, f"{scratch}/t", ["month"])
    finally:
        spark.conf.set(advisory, before)
    assert len(glob.glob(f"{scratch}/t/month=2/*.parquet")) > 8
    assert len(glob.glob(f"{scratch}/t/month=1/*.parquet")) == 1
    assert spark.read.parquet(f"{scratch}/t").count() == 400_000


def test_fractional_weights_count(spark):
    rows = spark.createDataFrame([("g", 10.0, 0.5), ("g", 20.0, 0.5), ("g", 40.0, 1.0)], "k string, v double, w double")
    whole = spark.createDataFrame([("g", 10.0, 1), ("g", 20.0, 1), ("g", 40.0, 2)], "k string, v double, w long")
    result = lambda df: weighted_percentiles(df, ["k"], "v", "w", [25, 50, 75]).collect()
    assert [list(r) for r in result(rows)] == [list(r) for r in result(whole)]


def test_cluster_without_shared_folder_is_an_error(monkeypatch):
    class Conf:
        def get(self, key, default=None):
            return {"spark.master": "spark://host:7077"}.get(key, default)

    class Session:
        conf = Conf()

    monkeypatch.setattr(session, "_context_checkpoint_dir", lambda spark: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.work_root(Session())


def test_backfill_empties_a_month_without_rows(spark, scratch):
    template = "{root}/{year}-{month}.csv"
    header = ",".join(f.name for f in bikeshare.TRIPS_SCHEMA.fields)
    trip = "7,2025-01-02 10:00:00,2025-01-02 10:01:00,5,60.00,1,A,2,B,Subscriber,Male,1980"
    load = lambda: bikeshare.backfill_trips(spark, scratch, dt.date(2025, 1, 1), dt.date(2025, 1, 1), f"{scratch}/t", template)
    for lines, count in ([header, trip], 1), ([header], 0):
        with open(f"{scratch}/2025-1.csv", "w") as f:
            f.write("\n".join(lines) + "\n")
        assert load().count() == count


def test_rows_at_different_hours_do_not_match(spark):
    at = lambda hour: spark.createDataFrame([(dt.datetime(2026, 3, 1, hour), "s", "c")], "ts timestamp_ntz, site string, cell string")
    directory = spark.createDataFrame(
        [(dt.date(2026, 3, 1), "A", "m", "s", "c")], "as_of date, vendor string, market string, submarket string, cell string"
    )
    gaps = throughput.feed_join_gaps(directory, {"A": (at(0), at(1), at(2))}, dt.date(2026, 2, 1))
    assert gaps.count() == 3


def test_vendor_check_reports_or_fails(spark, scratch):
    spark.createDataFrame([("A",), ("B",), (None,)], "vendor string").write.parquet(f"{scratch}/cell_extract.parquet")
    row = check_vendor_count_job(spark, scratch).first()
    assert (row.distinct_vendors, row.passed) == (3, False)
    with pytest.raises(DataQualityError):
        check_vendor_count_job(spark, scratch, fail=True)


def test_report_is_stored_by_day(spark, small, scratch):
    for _ in range(2):
        report = throughput_jobs.kpi_report_parquet_job(spark, small, scratch)
        assert_same_rows(report, small, ORACLE_SQL["kpi_report"])
    assert glob.glob(f"{scratch}/kpi_report_daily/day=*") and glob.glob(f"{scratch}/kpi_report.csv/*.csv")


def test_publishing_replaces_only_its_days(spark, small, scratch):
    published = throughput_jobs.kpi_publish_files_job(spark, small, scratch)
    rows = sorted(published.collect(), key=str)
    day = rows[0].day
    one = throughput.report_csv_rows(published.where(published.day == day).limit(1))
    one.write.option("header", True).csv(f"{scratch}/one.csv")
    after = throughput_jobs.publish_report_files(spark, f"{scratch}/one.csv", f"{scratch}/published").collect()
    assert sum(r.day == day for r in after) == 1
    assert sorted((r for r in after if r.day != day), key=str) == [r for r in rows if r.day != day]
    again = throughput_jobs.publish_report_files(spark, f"{scratch}/kpi_report.csv", f"{scratch}/published")
    assert sorted(again.collect(), key=str) == rows
    assert all(r.value is None or r.value == round(r.value, 3) for r in rows)


def test_dimension_reruns_append_or_replace(spark, small, scratch):
    for _ in range(2):
        for r in music_jobs.star_dimensions_reload_job(spark, small, scratch).collect():
            assert r.loaded_rows > 0 and (r.appended_rows, r.replaced_rows) == (2 * r.loaded_rows, r.loaded_rows)
