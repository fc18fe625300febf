"""Readers and writers round-trip the rows that went in."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.plans import bikeshare
from tessera.schemas import  TRIPS_SCHEMA
from tessera.sources.sinks import write_partitioned

# Invented text with commas, quotes, non-ASCII letters and edge spaces.
ODD_TEXT = [' lead', 'trail ', 'a, b', 'say "hi"', 'Ærø – naïve', 'é', '""', ',']


def test_stage_csv_append_and_replace(spark, scratch):
    os.makedirs(f"{scratch}/trips")
    line = "5,2025-07-01 10:00:00,2025-07-01 10:10:00,9,600.00,1,\"Dock, A\",2,B,Subscriber,,1980"
    with open(f"{scratch}/trips/t.csv", "w") as f:
        f.write("header one\nheader two\n" + line + "\n")
    target = f"{scratch}/table"
    assert bikeshare.stage_csv(spark, f"{scratch}/trips", target, TRIPS_SCHEMA, 2).count() == 1
    assert bikeshare.stage_csv(spark, f"{scratch}/trips", target, TRIPS_SCHEMA, 2).count() == 2
    rows = bikeshare.stage_csv(spark, f"{scratch}/trips", target, TRIPS_SCHEMA, 2, mode="replace").collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.trip_id, r.from_station_name, r.gender, r.tripduration) == (5, "Dock, A", None, Decimal("600.00"))
    assert r.start_time == dt.datetime(2025, 7, 1, 10, 0)


def test_report_csv_reads_back(spark, scratch):
    from tessera.plans import throughput as tp
    from tessera.sources.jdbc import read_report_csv, render_day_window
    from tessera.sources.sinks import write_csv

    report = spark.createDataFrame(
        [(dt.date(2026, 2, 1), "M", "S", "A", "QCI 6", "TRAFFIC", 12.34567), (dt.date(2026, 12, 11), "M", "ALL", None, "QCI 7", "DL Throughput Mean", None)],
        "day date, market string, submarket string, vendor string, qci string, kpi string, value double",
    )
    write_csv(tp.report_csv_rows(report), f"{scratch}/report.csv")
    rows = sorted(map(tuple, read_report_csv(spark, f"{scratch}/report.csv").collect()), key=str)
    assert rows == [(dt.date(2026, 12, 11), "M", "ALL", None, "QCI 7", "DL Throughput Mean", None), (dt.date(2026, 2, 1), "M", "S", "A", "QCI 6", "TRAFFIC", 12.346)]
    assert render_day_window("t >= '{start}' AND t < '{end}'", dt.date(2026, 3, 5)) == "t >= '2026-03-03' AND t < '2026-03-04'"


def test_bucketed_table_joins_without_shuffle(spark, scratch):
    from tessera.sources.sinks import write_bucketed

    df = spark.range(1000).select((F.col("id") % 37).alias("session_id"), F.col("id").alias("item"))
    t = write_bucketed(df, "tessera_test_session_items", f"{scratch}/bucketed", ["session_id"], ["item"], 4)
    assert t.count() == 1000
    plan = t.groupBy("session_id").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
    assert len([f for f in os.listdir(f"{scratch}/bucketed") if f.endswith(".parquet")]) <= 4 * spark.sparkContext.defaultParallelism


def test_compact_event_file_on_real_rows(spark, small, scratch):
    import glob

    from tessera.plans import music_jobs

    back = music_jobs.events_compact_csv_job(spark, small, out_dir=scratch)
    files = glob.glob(f"{scratch}/event_datafile/*.csv")
    assert len(files) == 1
    lines = open(files[0], encoding="utf-8").read().splitlines()
    assert lines[0] == '"artist","firstName","gender","itemInSession","lastName","length","level","location","sessionId","song","userId"'
    assert len(lines) - 1 == back.count()
    assert all(line.startswith('"') and line.endswith('"') for line in lines)


def test_many_small_partitions_are_written_by_many_tasks(spark, scratch):
    rows = spark.range(60).select("id", (F.col("id") % 30).alias("k"))
    write_partitioned(rows, f"{scratch}/t", ["k"], small=True)
    files = [f for _, _, names in os.walk(f"{scratch}/t") for f in names if f.startswith("part-")]
    assert len(files) == 30 and len({f.split("-")[1] for f in files}) > 1
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/t").collect())) == [(i, i % 30) for i in range(60)]
