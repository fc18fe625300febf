"""Erasing users.  All rows are made up for the test."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tessera.plans import music_erasure
from tessera.schemas import LOG_SCHEMA, SONG_SCHEMA

DAY = 86_400_000


def event(user, ts, session, page="NextSong"):
    row = dict(userId=user, ts=ts, sessionId=session, itemInSession=0, page=page, level="free", song="s", artist="a", length=1.5)
    return tuple((row | dict(firstName="Ann", auth="Logged In", method="PUT", status=200)).get(c) for c in LOG_SCHEMA.names)


LOG = [
    event("1", 20000 * DAY + 1, 1),
    event("1", 20001 * DAY + 1, 2),  # the only user of that day
    event("2", 20000 * DAY + 1, 3),  # at the same time as user 1
    event("2", 20002 * DAY + 5, 4),
    event("2", 20002 * DAY + 5, 4),
    event("1", 20003 * DAY, 5, "Home"),
    event(" ", 20001 * DAY + 9, 6, "Home"),
    event(None, 20001 * DAY + 9, 7, "Home"),
]


def stored(star):
    return {name: sorted(map(str, table.read().collect())) for name, table in star.items()}


def files(star):
    return {p: p.stat().st_mtime_ns for t in star.values() for p in Path(t.path.removeprefix("file:")).rglob("*.parquet")}


def test_erased_tables_equal_a_load_without_the_users(spark):
    catalog = spark.createDataFrame([], SONG_SCHEMA)
    star = music_erasure.store_star(catalog, spark.createDataFrame(LOG, LOG_SCHEMA))
    user = LOG_SCHEMA.names.index("userId")
    wanted = music_erasure.store_star(catalog, spark.createDataFrame([r for r in LOG if r[user] != "1"], LOG_SCHEMA))
    before = files(star)
    assert before

    music_erasure.erase_users(star, F.col("user_id") == 99)
    assert files(star) == before
    music_erasure.erase_users(star, F.col("user_id") == 1)
    assert stored(star) == stored(wanted)
    after = files(star)
    # A day without the user keeps its files, and no file holds the user.
    untouched = {p: t for p, t in before.items() if "p2024-10-06" in str(p)}
    assert len(untouched) == 3 and untouched.items() <= after.items()
    for path in after:
        for column in {"user_id", "userId"} & set(pq.read_schema(path).names):
            assert "1" not in map(str, pq.ParquetFile(path).read([column])[column].to_pylist())

    music_erasure.erase_users(star, F.col("user_id") == 1)
    assert files(star) == after


def test_rows_that_stay_are_written_once(spark):
    """No copy of them is left beside the tables.  Odd rows: a play without a
    time, one without a user and one without a session."""
    odd = [event("1", None, 8), event(None, 20000 * DAY + 1, 9), event("2", 20004 * DAY, None)]
    star = music_erasure.store_star(spark.createDataFrame([], SONG_SCHEMA), spark.createDataFrame(LOG + odd, LOG_SCHEMA))
    kept = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    copies = sorted(kept.glob("rdd-*"))
    sizes = music_erasure.erase_users(star, F.when(F.col("user_id") == 1, True))
    assert sorted(kept.glob("rdd-*")) == copies
    assert sizes == {"events": (11, 7), "songplays": (7, 4), "users": (2, 1), "time": (5, 4)}
    assert music_erasure.table_sizes(star) == {name: after for name, (_, after) in sizes.items()}


def test_all_users_can_be_erased(spark):
    star = music_erasure.store_star(spark.createDataFrame([], SONG_SCHEMA), spark.createDataFrame(LOG, LOG_SCHEMA))
    music_erasure.erase_users(star, F.col("user_id") > 0)
    assert music_erasure.table_sizes(star) == {"events": 2, "songplays": 0, "users": 0, "time": 0}
