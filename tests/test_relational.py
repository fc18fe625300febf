"""Relational helpers on small invented rows."""

import datetime as dt

from pyspark.sql import functions as F

from tessera.operators.relational import (
    count_per_key,
    filter_time_window,
    group_facts,
    melt,
    stack_groups,
    union_by_name,
)


def test_half_open_window(spark):
    days = [dt.datetime(2026, 3, d) for d in (1, 2, 8)]
    df = spark.createDataFrame([(t,) for t in days], "ts timestamp_ntz")
    got = filter_time_window(df, "ts", F.lit("2026-03-01 00:00:00").cast("timestamp_ntz"), F.lit("2026-03-08 00:00:00").cast("timestamp_ntz"))
    assert [r.ts.day for r in got.collect()] == [1, 2]


def test_reshaping_and_counts(spark):
    a = spark.createDataFrame([(1, 2.0)], "k int, x double")
    b = spark.createDataFrame([(2, "y")], "k int, y string")
    u = union_by_name(a, b)
    assert sorted(map(tuple, u.collect()), key=str) == [(1, 2.0, None), (2, None, "y")]
    wide = spark.createDataFrame([("c1", 1.0, None)], "cell string, p double, q double")
    long = melt(wide, ["cell"], ["p", "q"], "kpi", "value").collect()
    assert [(r.kpi, r.value) for r in long] == [("p", 1.0), ("q", None)]
    stacked = stack_groups(wide, ["cell"], "part", {"first": {"v": F.col("p")}, "second": {"v": F.col("q")}}).collect()
    assert [(r.part, r.v) for r in stacked] == [("first", 1.0), ("second", None)]
    keys = spark.createDataFrame([(None,), ("x",), ("x",)], "k string")
    assert {r.k: r.n for r in count_per_key(keys, "k", "n").collect()} == {None: 0, "x": 2}
    facts = group_facts(spark.createDataFrame([(1, 3), (1, 5), (2, None)], "g int, d int"), "d", "g").collect()
    assert {r.g: (r.max_d, r.min_d, r.average_d) for r in facts} == {1: (5, 3, 4.0), 2: (None, None, None)}
