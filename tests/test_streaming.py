"""Streams: each file once, restarts resume, late copies count once."""

import os

from pyspark.sql import functions as F

from tessera.plans import music
from tessera.schemas import LOG_SCHEMA, SONG_SCHEMA
from tessera.streaming import ingest, play_counts

DAY = 86_400_000
BASE = 1_800_000_000_000


def _event(sid, item, ts, song="S", artist="A", length=100.5, page="NextSong"):
    return (artist, "Logged In", "N", "F", item, "L", length, "free", "X", "PUT", page, 1.0, sid, song, 200, ts, "agent", "3")


def _write(spark, rows, path):
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def test_play_counts_with_late_rows_and_restart(spark, scratch):
    # Invented plays: file 2 holds a late play of day 0 and a copy of a day-0
    # play; file 3 repeats that copy ten days later.
    files = [
        [_event(1, 0, BASE), _event(1, 1, BASE + 10), _event(2, 0, BASE + DAY, song="T")],
        [_event(3, 0, BASE + 2 * DAY), _event(1, 2, BASE + 20), _event(1, 0, BASE)],
        [_event(4, 0, BASE + 12 * DAY), _event(1, 0, BASE), _event(5, 0, BASE + 12 * DAY, page="Home")],
    ]
    source, checkpoint, store = f"{scratch}/src", f"{scratch}/cp", f"{scratch}/store"
    for i, rows in enumerate(files[:2]):
        _write(spark, rows, f"{scratch}/staged{i}")
        os.makedirs(source, exist_ok=True)
        part = [f for f in os.listdir(f"{scratch}/staged{i}") if f.endswith(".parquet")][0]
        os.rename(f"{scratch}/staged{i}/{part}", f"{source}/{i}.parquet")
    play_counts.run_play_counts(spark, source, checkpoint, store)
    first = {(str(r.day), r.song): r.plays for r in play_counts.current_counts(spark, store).collect()}
    _write(spark, files[2], f"{scratch}/staged2")
    part = [f for f in os.listdir(f"{scratch}/staged2") if f.endswith(".parquet")][0]
    os.rename(f"{scratch}/staged2/{part}", f"{source}/2.parquet")
    play_counts.run_play_counts(spark, source, checkpoint, store)
    play_counts.run_play_counts(spark, source, checkpoint, store)
    got = {(str(r.day), r.song): r.plays for r in play_counts.current_counts(spark, store).collect()}
    day = lambda ms: str(spark.range(1).select(F.to_date(F.timestamp_millis(F.lit(ms))).alias("d")).first().d)
    assert first[(day(BASE), "S")] == 3
    assert got == {(day(BASE), "S"): 3, (day(BASE + DAY), "T"): 1, (day(BASE + 2 * DAY), "S"): 1, (day(BASE + 12 * DAY), "S"): 1}


def test_ingest_resumes_without_duplicates(spark, scratch):
    catalog = spark.createDataFrame(
        [(1, "AR1", None, None, "", "A", "SO1", "S", 100.9, 0), (1, "AR1", None, None, "", "A", "SO1", "S", 100.9, 0)], SONG_SCHEMA
    )
    files = [[_event(1, 0, BASE), _event(1, 1, BASE + 999, song="none")], [_event(2, 0, BASE + DAY), _event(2, 0, BASE + DAY)]]
    source = f"{scratch}/src"
    os.makedirs(source)
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(f"{scratch}/j{i}")
        part = [f for f in os.listdir(f"{scratch}/j{i}") if f.endswith(".json")][0]
        os.rename(f"{scratch}/j{i}/{part}", f"{source}/{i}.json")
        ingest.run_ingest(spark, source, catalog, f"{scratch}/cp", f"{scratch}/fact")
    ingest.run_ingest(spark, source, catalog, f"{scratch}/cp", f"{scratch}/fact")
    streamed = sorted(map(tuple, ingest.ingested(spark, f"{scratch}/fact").collect()), key=str)
    log = spark.read.schema(LOG_SCHEMA).json(source)
    batch = sorted(map(tuple, music.songplays_checked(catalog, log).select(*music.FACT_COLUMNS).collect()), key=str)
    assert streamed == batch
    assert len(batch) == 2 + 1 + 2 * 2
