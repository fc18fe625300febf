"""Period loads: reruns in any order leave each period holding its own rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tessera.plans import bikeshare, throughput_jobs
from tessera.schemas import TRIPS_SCHEMA


def test_lagged_refresh_any_order(spark, small, scratch):
    store = f"{scratch}/kpi"
    runs = [dt.date(2026, 3, 5), dt.date(2026, 3, 4), dt.date(2026, 3, 5), dt.date(2026, 3, 9), dt.date(2026, 3, 4)]
    for r in runs:
        throughput_jobs.kpi_lagged_daily_refresh(spark, small, store, r)
    stored = spark.read.parquet(store)
    days = sorted(r.day for r in stored.select("day").distinct().collect())
    assert days == [dt.date(2026, 3, 2), dt.date(2026, 3, 3), dt.date(2026, 3, 7)]
    for day in days:
        expected = throughput_jobs.kpi_report_from_feeds_job(spark, small, day, day + dt.timedelta(days=1))
        got = stored.where(F.col("day") == F.lit(day)).select(*expected.columns)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def _month_file(root, year, month, lines):
    os.makedirs(f"{root}/{year}/{month}/trips.csv")
    with open(f"{root}/{year}/{month}/trips.csv/part-0.csv", "w") as f:
        f.write(",".join(TRIPS_SCHEMA.names) + "\n" + "\n".join(lines) + "\n")


def _trip(i, month):
    return f"{i},2025-{month:02d}-03 08:00:00,2025-{month:02d}-03 08:10:00,7,600.00,1,A,2,B,Customer,F,1990"


def test_backfill_replaces_only_loaded_months(spark, scratch):
    src = f"{scratch}/src"
    for m in (1, 2, 3):
        _month_file(src, 2025, m, [_trip(m * 10 + k, m) for k in range(m)])
    target = f"{scratch}/trips"
    bikeshare.backfill_trips(spark, src, dt.date(2025, 1, 1), dt.date(2025, 3, 1), target)
    bikeshare.backfill_trips(spark, src, dt.date(2025, 2, 1), dt.date(2025, 2, 1), target)
    counts = {(r.year, r.month): r["count"] for r in spark.read.parquet(target).groupBy("year", "month").count().collect()}
    assert counts == {(2025, 1): 1, (2025, 2): 2, (2025, 3): 3}
    one = bikeshare.load_trips_for_month(spark, src, dt.date(2025, 3, 31)).collect()
    assert sorted(r.trip_id for r in one) == [30, 31, 32]


def test_report_csv_has_three_decimals_and_no_index(spark, small, scratch):
    import glob
    import re

    report = throughput_jobs.kpi_report_job(spark, small, out_dir=scratch)
    files = glob.glob(f"{scratch}/kpi_report.csv/*.csv")
    assert len(files) == 1
    lines = open(files[0], encoding="utf-8").read().splitlines()
    assert lines[0] == "day,market,submarket,vendor,qci,kpi,value"
    assert len(lines) - 1 == report.count()
    values = [line.rsplit(",", 1)[1] for line in lines[1:]]
    assert all(v == "" or re.fullmatch(r"-?\d+\.\d{3}", v) for v in values)
    assert all(re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}", line.split(",", 1)[0]) for line in lines[1:])


def test_extract_archive_files(spark, small, scratch):
    import glob

    rows = throughput_jobs.kpi_extract_archive_job(spark, small, out_dir=scratch)
    n = rows.count()
    plain = glob.glob(f"{scratch}/cell_metrics.csv/*.csv")
    assert len(plain) == 1
    assert len(open(plain[0], encoding="utf-8").read().splitlines()) == n + 1
    days = sorted(p.rsplit("=", 1)[1] for p in glob.glob(f"{scratch}/cell_metrics_daily/day=*"))
    assert days == sorted(str(r.day) for r in rows.select("day").distinct().collect())
    assert glob.glob(f"{scratch}/cell_metrics_daily/day=*/*.csv.gz")
    back = spark.read.option("header", True).csv(f"{scratch}/cell_metrics_daily")
    assert back.count() == n
