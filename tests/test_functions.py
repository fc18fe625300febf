"""Column expressions on edge values."""

import datetime as dt


from tessera.functions import (
    blank_to_null,
    calendar_parts,
    epoch_millis,
    epoch_whole_seconds,
    hash_key,
    parse_us_date,
    safe_ratio,
    sum_strict,
    sum_zero_filled,
    try_int,
    weekday,
)


def test_calendar_parts_and_weekday_numberings(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 11, 25, 13, 5),), (dt.datetime(2018, 12, 31, 0, 0),)], "t timestamp_ntz")
    rows = df.select(*calendar_parts("t"), weekday("t", "sunday0").alias("s0"), weekday("t", "sunday1").alias("s1")).collect()
    sunday, new_year_eve = rows
    assert (sunday.hour, sunday.day, sunday.month, sunday.year) == (13, 25, 11, 2018)
    assert (sunday.weekday, sunday.s0, sunday.s1) == (6, 0, 1)
    assert (new_year_eve.week, new_year_eve.year) == (1, 2018)


def test_epoch_conversions_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(1541106106796,), (None,)], "ts long")
        rows = df.select(epoch_millis("ts").alias("a"), epoch_whole_seconds("ts").alias("b")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert rows[0].a == dt.datetime(2018, 11, 1, 21, 1, 46, 796000)
    assert rows[0].b == dt.datetime(2018, 11, 1, 21, 1, 46)
    assert rows[1].a is None and rows[1].b is None


def test_hash_key(spark):
    df = spark.createDataFrame([(10, dt.datetime(2018, 11, 1, 21, 1, 46)), (None, dt.datetime(2018, 11, 1)), (7, None)], "s int, t timestamp_ntz")
    keys = [r.k for r in df.select(hash_key("s", "t").alias("k")).collect()]
    import hashlib

    assert keys[0] == hashlib.md5(b"102018-11-01 21:01:46").hexdigest()
    assert keys[1] is None and keys[2] is None


def test_us_dates_and_text_typing(spark):
    df = spark.createDataFrame([("2/1/2026", " 26 "), ("02/01/2026", ""), ("12/31/2025", "  "), ("1/9/2026", "x1"), ("3/4/2026", "99999999999")], "d string, u string")
    rows = df.select(parse_us_date("d").alias("d"), try_int("u").alias("i"), blank_to_null("u").alias("b")).collect()
    assert [r.d for r in rows] == [dt.date(2026, 2, 1), dt.date(2026, 2, 1), dt.date(2025, 12, 31), dt.date(2026, 1, 9), dt.date(2026, 3, 4)]
    assert [r.i for r in rows] == [26, None, None, None, None]
    assert [r.b for r in rows] == [" 26 ", None, None, "x1", "99999999999"]


def test_null_aware_arithmetic(spark):
    df = spark.createDataFrame([(1, None, 4), (2, 3, 0), (None, None, None)], "a long, b long, c long")
    rows = df.select(safe_ratio("a", "c").alias("r"), sum_strict("a", "b").alias("s"), sum_zero_filled("a", "b").alias("z")).collect()
    assert [r.r for r in rows] == [0.25, None, None]
    assert [r.s for r in rows] == [None, 5, None]
    assert [r.z for r in rows] == [1, 5, 0]


def test_cluster_settings_apply_to_a_builder():
    from pyspark.sql import SparkSession

    from tessera.session import CLUSTER_SETTINGS, configure

    builder = configure(SparkSession.builder, shuffle_partitions=400)
    options = builder._options
    assert options["spark.sql.shuffle.partitions"] == "400"
    assert all(options[k] == v for k, v in CLUSTER_SETTINGS.items())
