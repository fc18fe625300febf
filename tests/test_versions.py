"""Tables that change by whole versions.  All rows are made up for the tests."""

import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tessera.operators.quality import DataQualityError
from tessera.plans import music, music_jobs, music_versions
from tessera.schemas import LOG_SCHEMA, SONG_SCHEMA
from tessera.sources import versions
from tessera.sources.sinks import replace_table

DAY = 86_400_000


def play(user, day, session, item, level="free", last="Lee", page="NextSong"):
    row = dict(userId=str(user), ts=day * DAY + session * 1000 + item, sessionId=session, itemInSession=item, level=level)
    return row | dict(lastName=last, firstName="Ann", gender="F", page=page, song="s", artist="a", length=1.5, status=200, auth="Logged In", method="PUT")


def table(spark, rows, schema=LOG_SCHEMA):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def files(root):
    return {p: p.stat().st_mtime_ns for p in Path(root).rglob("*.parquet")}


def test_upserts_leave_untouched_buckets_alone(spark, scratch):
    log = [play(u, 20000, u, 0) for u in range(200)]
    music_jobs.merge_stored_users(spark, scratch, table(spark, log))
    before = files(scratch)
    batch = [play(7, 20001, 900, 0, "paid", "New"), play(500, 20001, 901, 0), play(7, 19999, 899, 0, "paid", "Old")]
    got = music_jobs.merge_stored_users(spark, scratch, table(spark, batch))
    wanted = music.users_latest_level(table(spark, log + batch))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, wanted.collect()))
    after = files(scratch)
    assert before.items() <= after.items()
    # Two users were touched, so at most two buckets are written again.
    assert {p.parent.name for p in after.keys() - before.keys()} <= {f"_part={b}" for b in range(16)}
    assert 1 <= len(after) - len(before) <= 2


def test_failed_loads_and_earlier_versions(spark, scratch):
    rows = lambda *ids: spark.createDataFrame([(i, i // 10) for i in ids], "id int, ten int")
    read = lambda version=None: sorted(r.id for r in versions.read_version(spark, scratch, "t", version).collect())
    change = lambda *ids, replaces=None: {"t": versions.Change(rows(*ids), F.col("ten"), replaces)}
    assert versions.read_version(spark, scratch, "t") is None
    assert versions.publish(spark, scratch, change(1, 2, 11, 31)) == 1
    assert versions.publish(spark, scratch, change(12, replaces=["3"]), "second") == 2
    assert read() == [1, 2, 12] and read(1) == [1, 2, 11, 31]

    def refuse(written):
        assert [r.id for r in written["t"].collect()] == [13]
        raise DataQualityError("no")

    with pytest.raises(DataQualityError):
        versions.publish(spark, scratch, change(13, replaces=[]), check=refuse)
    assert read() == [1, 2, 12]
    versions.make_current(spark, scratch, 1)
    assert read() == [1, 2, 11, 31] and read(2) == [1, 2, 12]
    assert versions.publish(spark, scratch, {"u": versions.Change(rows(), F.col("ten"))}) == 3
    assert read(3) == [1, 2, 11, 31] and versions.read_version(spark, scratch, "u").count() == 0
    assert versions.labels(spark, scratch) == {1: "", 2: "second", 3: ""}
    sums = versions.all_versions(spark, scratch, "t", {"rows": F.count("*"), "ids": F.sum("id")})
    assert sorted((r.version, r.rows, r.ids) for r in sums.collect()) == [(1, 4, 45), (2, 3, 15), (3, 4, 45)]
    with pytest.raises(ValueError):
        versions.make_current(spark, scratch, 9)


def test_a_batch_is_published_once_and_null_keys_never(spark, scratch):
    song = dict(song_id="S1", title="s", artist_id="A1", artist_name="a", duration=1.5, year=0, num_songs=1)
    catalog = table(spark, [song], SONG_SCHEMA)
    batch = lambda *rows: music_versions.star_batch(catalog, table(spark, rows))
    assert music_versions.publish_star(spark, scratch, batch(play(1, 20000, 1, 0)), "one", catalog=catalog) == 1
    assert music_versions.publish_star(spark, scratch, batch(play(1, 20000, 1, 0)), "one") is None
    with pytest.raises(DataQualityError, match="start_time"):
        # Without a time, the play has no place in the time table.
        bad = batch(play(2, 20001, 2, 0)) | {"time": spark.createDataFrame([(None, 1)], "start_time timestamp_ntz, hour int")}
        music_versions.publish(spark, scratch, {"time": versions.Change(bad["time"], F.lit("x"))}, check=music_versions.check_keys)
    assert versions.read_version(spark, scratch, "songplays").select("song_id").collect() == [("S1",)]


def test_history_does_not_depend_on_batches(spark, scratch):
    rng = random.Random(1)
    states = [("free", "Lee"), ("paid", "Lee"), ("paid", None), ("free", "Ray")]
    log = [play(rng.randrange(3), 20000 + rng.randrange(6), s, i, *rng.choice(states[: 1 + s % 4])) for s in range(20) for i in range(3)]
    log += [play(1, 20000, 90, 0, page="Home"), play(" ", 20000, 91, 0)]
    wanted = []
    for user in range(3):
        mine = sorted((r for r in log if r["userId"] == str(user) and r["page"] == "NextSong"), key=lambda r: (r["ts"], r["sessionId"], r["itemInSession"]))
        starts = [r for i, r in enumerate(mine) if not i or any(r[c] != mine[i - 1][c] for c in ("level", "lastName"))]
        times = [dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=r["ts"]) for r in starts] + [None]
        wanted += [(user, i + 1, "Ann", r["lastName"], "F", r["level"], times[i], times[i + 1]) for i, r in enumerate(starts)]
    rng.shuffle(log)
    for rows in (log[:20], log[40:], log[20:40] * 2, log[:20]):
        got = music_versions.merge_user_history(spark, scratch, table(spark, rows))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(wanted, key=str)


def test_batches_share_a_catalog_that_was_grouped_once(spark, scratch):
    song = dict(num_songs=1, artist_name="a", title="s", duration=1.5, year=0)
    catalog = table(spark, [song | dict(song_id=s, artist_id="r") for s in ("S2", "S1", "S1")], SONG_SCHEMA)
    matches = replace_table(music.exact_matches(catalog), f"{scratch}/matches")
    batches = [table(spark, [play(1, day, day, 0), play(1, day, day, 0), play(2, day, day, 1)]) for day in (1, 2)]
    plan = music.songplays_matched(matches, batches[0])._jdf.queryExecution().executedPlan().toString()
    assert "min(struct(song_id" not in plan
    for batch in (batches[1], batches[0], batches[1]):
        music_jobs.merge_plays(spark, matches, batch, f"{scratch}/star")
    stored = spark.read.parquet(f"{scratch}/star/songplays").select(*music.FACT_COLUMNS)
    expected = music.songplays_keyed(catalog, batches[0].unionByName(batches[1]))
    assert sorted(stored.collect()) == sorted(expected.collect())
    assert {(r.song_id, r.artist_id) for r in stored.collect()} == {("S1", "r")} and stored.count() == 4


def test_each_table_reads_a_batch_once(spark, scratch):
    """One more pass finds the parts to merge.  Odd rows: no user, no song, no
    item, copies, and a batch over several days that comes again."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    no_item = play(3, 1, 8, 0) | dict(itemInSession=None)
    odd = [play(" ", 1, 7, 0), play(0, 2, 7, 1) | dict(userId=None), no_item, no_item, play(4, 2, 9, 0) | dict(song=None), play(4, 2, 9, 1, page="Home")]
    rows = [play(user, day, user, day, level) for user, day, level in ((1, 1, "free"), (1, 3, "paid"), (2, 2, "free"))] * 2 + odd
    log = table(spark, rows)
    matches = music.exact_matches(table(spark, [], SONG_SCHEMA))
    music_jobs.merge_plays(spark, matches, table(spark, rows[1:2]), scratch)
    for _ in range(2):
        before = read.value
        music_jobs.merge_plays(spark, matches, log.mapInArrow(counted, LOG_SCHEMA), scratch)
        assert read.value - before == 3 * len(rows)
    facts = spark.read.parquet(f"{scratch}/songplays").select(*music.FACT_COLUMNS)
    wanted = music.songplays_keyed(table(spark, [], SONG_SCHEMA), log).where("songplay_id IS NOT NULL")
    assert sorted(map(str, facts.collect())) == sorted(map(str, wanted.collect())) and facts.count() == 6
    users = versions.read_version(spark, f"{scratch}/users", "users").select(*music.USER_COLUMNS)
    assert sorted(map(str, users.collect())) == sorted(map(str, music.users_latest_level(log).collect()))


def test_change_of_one_part_is_written_where_it_lies(spark, scratch):
    """Rows of a single part are not shuffled: each task writes its own."""
    rows = spark.range(0, 30, 1, 3).select("id", F.lit("a").alias("day"))
    versions.publish(spark, scratch, {"t": versions.Change(rows, F.col("day"), ["a"])})
    stored = versions.read_version(spark, scratch, "t")
    assert stored.count() == 30 and stored.select(F.input_file_name()).distinct().count() == 3
