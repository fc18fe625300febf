"""Keyed loads: reruns and batch order change nothing."""

import datetime as dt

from pyspark.sql import functions as F

from tessera.operators.merge import insert_ignore, sequence_ids
from tessera.plans import music, music_jobs
from tessera.schemas import LOG_SCHEMA, SONG_SCHEMA
from tessera.sources.sinks import read_stored
from tessera.sources.versions import read_version

# Invented log rows: user 7 upgrades on day 2, changes last name on day 3;
# user 8 plays once; a copy of one play arrives in the last batch.
BASE = 1_800_000_000_000
DAY = 86_400_000


def _event(sid, item, ts, uid, first, last, level, page="NextSong", song="S", artist="A", length=100.0):
    return (artist, "Logged In", first, "F", item, last, length, level, "Here", "PUT", page, 1.0, sid, song, 200, ts, "agent", uid)


ROWS = [
    _event(1, 0, BASE, "7", "Ann", "Lee", "free"),
    _event(1, 1, BASE + 1000, "7", "Ann", "Lee", "free"),
    _event(2, 0, BASE + DAY, "7", "Ann", "Lee", "paid"),
    _event(3, 0, BASE + 2 * DAY, "7", "Ann", "Park", "paid"),
    _event(4, 0, BASE + DAY, "8", "Bo", "Kim", "free"),
    _event(4, 1, BASE + DAY + 5, "", None, None, "free", page="Home"),
]


def _log(spark, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_users_merge_in_any_batch_order(spark, scratch):
    log = _log(spark, ROWS)
    whole = {r.user_id: tuple(r) for r in music.users_latest_level(log).collect()}
    assert whole[7] == (7, "Ann", "Lee", "F", "paid")
    assert whole[8] == (8, "Bo", "Kim", "F", "free")
    days = [log.where((F.col("ts") >= BASE + d * DAY) & (F.col("ts") < BASE + (d + 1) * DAY)) for d in range(3)]
    for order in ([0, 1, 2], [2, 0, 1], [1, 2, 0, 2]):
        stored = None
        for d in order:
            merged = music.merge_users(stored, days[d])
            stored = spark.createDataFrame(merged.collect(), merged.schema)
        got = {r.user_id: tuple(r[c] for c in music.USER_COLUMNS) for r in stored.collect()}
        assert got == whole


def test_users_job_rerun_is_stable(spark, small, scratch):
    first = sorted(map(tuple, music_jobs.users_latest_level_job(spark, small, out_dir=scratch).collect()))
    again = sorted(map(tuple, music_jobs.users_latest_level_job(spark, small, out_dir=scratch).collect()))
    assert first == again


def test_insert_ignore_keeps_stored_rows(spark, scratch):
    path = f"{scratch}/songs"
    first = spark.createDataFrame([("S1", "One", "A1", 2000, 1.0), ("S2", "Two", "A1", 0, 2.0)], "song_id string, title string, artist_id string, year int, duration double")
    later = spark.createDataFrame([("S1", "Other", "A9", 1999, 9.0), ("S3", "Three", "A2", 0, 3.0), ("S3", "Three b", "A2", 0, 3.5), (None, "x", "A", 0, 1.0)], first.schema)
    music_jobs.songs_insert_ignore(spark, path, first)
    music_jobs.songs_insert_ignore(spark, path, later)
    music_jobs.songs_insert_ignore(spark, path, later)
    rows = {r.song_id: r for r in spark.read.parquet(path).collect()}
    assert set(rows) == {"S1", "S2", "S3"}
    assert rows["S1"].title == "One"
    assert rows["S3"].title == "Three"


def test_insert_ignore_drops_null_keys(spark):
    df = spark.createDataFrame([(None, 1), ("a", 2), ("a", 1)], "k string, v int")
    assert [tuple(r) for r in insert_ignore(None, df, ["k"]).collect()] == [("a", 1)]


def test_star_keyed_rerun_adds_nothing(spark, small, scratch):
    catalog = spark.read.schema(SONG_SCHEMA).parquet(f"{small}/song_files.parquet")
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{small}/listen_log.parquet")
    first = music_jobs.star_keyed_load(spark, catalog, log, scratch).count()
    again = music_jobs.star_keyed_load(spark, catalog, log, scratch).count()
    assert first == again
    ids = spark.read.parquet(f"{scratch}/songplays").groupBy("songplay_id").count().where("count > 1").count()
    assert ids == 0
    for t in ("users", "songs", "artists", "time"):
        # Users are upserted by bucket, so they are read from their store.
        stored = read_version(spark, f"{scratch}/users", "users") if t == "users" else read_stored(spark, f"{scratch}/{t}")
        key = {"users": "user_id", "songs": "song_id", "artists": "artist_id", "time": "start_time"}[t]
        assert stored.groupBy(key).count().where("count > 1").count() == 0, t


def test_star_keyed_batches_equal_one_run(spark, small, scratch):
    catalog = spark.read.schema(SONG_SCHEMA).parquet(f"{small}/song_files.parquet")
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{small}/listen_log.parquet")
    whole = sorted(map(tuple, music_jobs.star_keyed_load(spark, catalog, log, f"{scratch}/one").drop("songplay_id").collect()))
    halves = [log.where(F.col("sessionId") % 2 == 1), log.where(F.col("sessionId") % 2 == 0)]
    for h in halves:
        music_jobs.star_keyed_load(spark, catalog, h, f"{scratch}/two")
    batched = sorted(map(tuple, spark.read.parquet(f"{scratch}/two/songplays").select(*music.FACT_COLUMNS).drop("songplay_id").collect()))
    assert batched == whole


def test_sequence_ids_are_consecutive_and_stable(spark):
    rows = [(t, s) for t in (5, 5, 70_000, 70_001, 200_000) for s in (2, 1)]
    df = spark.createDataFrame(rows, "t long, s int")
    ids = sequence_ids(df, ["t", "s"], F.floor(F.col("t") / 60_000), out="id").orderBy("id").collect()
    assert [r.id for r in ids] == list(range(1, len(rows) + 1))
    assert [(r.t, r.s) for r in ids] == sorted(rows)
    again = sequence_ids(df.repartition(3), ["t", "s"], F.floor(F.col("t") / 60_000), out="id").orderBy("id").collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in ids]


def test_level_changes_across_days(spark):
    log = _log(spark, ROWS)
    rows = music.level_changes(log).collect()
    assert [(r.user_id, r.from_level, r.to_level) for r in rows] == [(7, "free", "paid")]
    assert rows[0].changed_at == dt.datetime.fromtimestamp((BASE + DAY) / 1000, dt.timezone.utc).replace(tzinfo=None)


def test_upsert_latest_last_write_wins(spark):
    from tessera.operators.merge import upsert_latest

    schema = "k string, v string, t long"
    stored = spark.createDataFrame([("a", "old", 1), ("b", "keep", 5)], schema)
    incoming = spark.createDataFrame([("a", "new", 2), ("a", "older", 0), ("c", "c1", 3)], schema)
    once = upsert_latest(stored, incoming, ["k"], ["t"])
    twice = upsert_latest(once, incoming, ["k"], ["t"])
    expect = [("a", "new", 2), ("b", "keep", 5), ("c", "c1", 3)]
    assert sorted(map(tuple, once.collect())) == expect
    assert sorted(map(tuple, twice.select("k", "v", "t").collect())) == expect


def test_reset_and_load_by_position(spark, scratch):
    from pyspark.sql import types as T

    from tessera.sources.sinks import load_by_position, reset_tables

    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    reset_tables(spark, scratch, {"dim": schema})
    rows = spark.createDataFrame([(1, "x"), (2, "y")], "a int, b string")
    assert load_by_position(spark, rows, f"{scratch}/dim").count() == 2
    assert load_by_position(spark, rows, f"{scratch}/dim").count() == 4
    final = load_by_position(spark, rows, f"{scratch}/dim", overwrite=True)
    assert sorted(map(tuple, final.collect())) == [(1, "x"), (2, "y")]
    assert reset_tables(spark, scratch, {"dim": schema})["dim"].count() == 0


def test_query_tables_rerun_unchanged(spark, small, scratch):
    first = {r.table_name: r.row_count for r in music_jobs.query_tables_load_job(spark, small, out_dir=scratch).collect()}
    tables = {t: sorted(map(tuple, spark.read.parquet(f"{scratch}/{t}").collect()), key=str) for t in first}
    again = {r.table_name: r.row_count for r in music_jobs.query_tables_load_job(spark, small, out_dir=scratch).collect()}
    assert first == again
    for t, rows in tables.items():
        assert sorted(map(tuple, spark.read.parquet(f"{scratch}/{t}").collect()), key=str) == rows


def test_lake_variant_options(spark, small, scratch):
    import os

    songs = spark.read.parquet(f"{small}/song_files.parquet")
    log = spark.read.parquet(f"{small}/listen_log.parquet")
    songs.write.mode("overwrite").option("ignoreNullFields", False).json(f"{scratch}/songs_json")
    log.write.mode("overwrite").option("ignoreNullFields", False).json(f"{scratch}/log_json")
    plain = music_jobs.star_lake_load(spark, f"{scratch}/songs_json", f"{scratch}/log_json", f"{scratch}/a")
    keyed = music_jobs.star_lake_load(spark, f"{scratch}/songs_json", f"{scratch}/log_json", f"{scratch}/b", all_events=True, fact_key=True)
    assert plain.count() == keyed.count()
    ids = spark.read.parquet(f"{scratch}/b/songplays").select("songplay_id")
    assert ids.distinct().count() == ids.count()
    times_a = spark.read.parquet(f"{scratch}/a/time").count()
    times_b = spark.read.parquet(f"{scratch}/b/time").count()
    assert times_b > times_a == log.where("page = 'NextSong'").select("ts").distinct().count()
    assert os.path.isdir(f"{scratch}/a/songs")


def test_keyed_time_table_keeps_its_parts(spark, small, scratch):
    catalog = spark.read.schema(SONG_SCHEMA).parquet(f"{small}/song_files.parquet")
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{small}/listen_log.parquet")
    music_jobs.star_keyed_load(spark, catalog, log, scratch)
    time = spark.read.parquet(f"{scratch}/time")
    assert {"start_time", "hour", "day", "week", "month", "year", "weekday"} <= set(time.columns)
    assert dict(time.dtypes)["day"] == "int"
    expected = sorted(map(tuple, music.dim_time(log).collect()))
    assert sorted(map(tuple, time.select(*music.dim_time(log).columns).collect())) == expected


def test_numbered_rows_are_computed_once(spark):
    rows = spark.range(500).selectExpr("nullif(id % 50, 7) AS t").distinct()
    ids = sequence_ids(rows, ["t"], F.floor(F.col("t") / 10))
    assert sorted(map(tuple, ids.collect())) == [(t, i) for i, t in enumerate((t for t in range(50) if t != 7), 1)]
    assert "ReusedExchange" in ids._jdf.queryExecution().executedPlan().toString()
