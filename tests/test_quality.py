"""Checks report every rule and fail once, naming every failure."""

import pytest

from tessera.operators import quality
from tessera.plans import bikeshare, checks, throughput


def test_has_rows_names_every_empty_table(spark):
    empty = spark.createDataFrame([], "a int")
    full = spark.createDataFrame([(1,)], "a int")
    report = quality.has_rows_report({"x": empty, "y": full, "z": empty})
    assert {r.table_name: (r.row_count, r.passed) for r in report.collect()} == {"x": (0, False), "y": (1, True), "z": (0, False)}
    with pytest.raises(quality.DataQualityError, match="x, z"):
        quality.raise_failures(report, "row count check", ["table_name"])


def test_null_report_counts_all_pairs_then_fails(spark):
    df = spark.createDataFrame([(None, ""), ("a", None), (None, "b")], "k string, v string")
    report = quality.null_report([("t", df, "k"), ("t", df, "v")])
    assert {r.column_name: r.null_count for r in report.collect()} == {"k": 2, "v": 1}
    with pytest.raises(quality.DataQualityError, match="t.k, t.v"):
        quality.raise_failures(report, "NULL check", ["table_name", "column_name"])


def test_no_nulls_job_fail_mode(spark, small):
    report = checks.no_nulls(spark, small).collect()
    failing = [f"{r.table_name}.{r.column_name}" for r in report if not r.passed]
    assert failing
    with pytest.raises(quality.DataQualityError) as err:
        checks.no_nulls(spark, small, fail=True)
    for name in failing:
        assert name in str(err.value)


@pytest.mark.parametrize("vendors,expected", [(["A"], 1), (["A", "B"], 2), (["A", "B", "C"], 3), (["A", None], 2), (["A", "B", None], 3)])
def test_distinct_count_counts_null(spark, vendors, expected):
    df = spark.createDataFrame([(v,) for v in vendors], "vendor string")
    row = quality.distinct_count_report(df, "vendor", 2).collect()[0]
    assert row.distinct_vendors == expected
    assert row.passed == (expected == 2)


def test_report_precheck(spark):
    two = spark.createDataFrame([("A",), ("B",), (None,)], "vendor string")
    throughput.check_report_input(two)
    with pytest.raises(quality.DataQualityError):
        throughput.check_report_input(two, null_is_vendor=True)
    with pytest.raises(quality.DataQualityError):
        throughput.check_report_input(spark.createDataFrame([("A",)], "vendor string"))
    with pytest.raises(quality.DataQualityError):
        throughput.check_report_input(spark.createDataFrame([], "vendor string"))


def test_constraints(spark):
    trips = spark.createDataFrame(
        [(1, "x" * 101, "Subscriber"), (1, "ok", None), (None, "é" * 100, "y" * 21), (2, None, "")],
        "trip_id long, from_station_name string, usertype string",
    )
    rep = quality.constraint_report("t", trips, key="trip_id", not_null=["trip_id", "from_station_name"], max_length={"from_station_name": 100, "usertype": 20})
    got = {(r.rule, r.column_name): r.violations for r in rep.collect()}
    assert got == {
        ("key", "trip_id"): 1,
        ("not_null", "trip_id"): 1,
        ("not_null", "from_station_name"): 1,
        ("max_length", "from_station_name"): 1,
        ("max_length", "usertype"): 1,
    }


def test_cohort_edges(spark):
    trips = spark.createDataFrame([(y,) for y in (None, 0, 1945, 1946, 2000, 2001, 2003)], "birthyear int")
    got = {r.cohort: (r.trips, r.extreme_birthyear) for r in bikeshare.rider_cohorts(trips).collect()}
    assert got == {"younger": (2, 2003), "older": (1, 1945)}
    none = spark.createDataFrame([(1990,)], "birthyear int")
    got = {r.cohort: (r.trips, r.extreme_birthyear) for r in bikeshare.rider_cohorts(none).collect()}
    assert got == {"younger": (0, None), "older": (0, None)}
