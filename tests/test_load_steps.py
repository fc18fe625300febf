"""What loads store and check besides the rows they return."""

import os

import pytest

from tessera.operators.quality import DataQualityError
from tessera.plans import bikeshare, checks, music, music_jobs
from tessera.schemas import LOG_SCHEMA, STATIONS_SCHEMA, TRIPS_SCHEMA


def same_rows(one, two):
    return one.exceptAll(two).isEmpty() and two.exceptAll(one).isEmpty()


def test_profile_lists_every_column_with_its_row_count(spark, small):
    rows = checks.profile_tables(spark, small, ["bike_stations", "song_files"]).collect()
    for name in ("bike_stations", "song_files"):
        df = spark.read.parquet(f"{small}/{name}.parquet")
        found = sorted((r.position, r.column_name, r.data_type, r.row_count) for r in rows if r.table_name == name)
        assert found == [(i, c, t, df.count()) for i, (c, t) in enumerate(df.dtypes, 1)]


def test_cohort_tables_are_stored(spark, small, scratch):
    bikeshare.bike_rider_cohorts_job(spark, small, scratch)
    stored = {name: spark.read.parquet(f"{scratch}/{name}") for name in os.listdir(scratch)}
    trips = spark.read.parquet(f"{small}/bike_trips.parquet")
    assert set(stored) == {"younger_riders", "older_riders", "lifetime_rides", "city_station_counts"}
    assert stored["younger_riders"].count() == trips.where("birthyear > 2000").count()
    assert stored["lifetime_rides"].count() == trips.select("bikeid").distinct().count()


def test_marts_load_fails_on_an_empty_table(spark, scratch):
    for name, schema in (("trips", TRIPS_SCHEMA), ("stations", STATIONS_SCHEMA)):
        os.makedirs(f"{scratch}/{name}")
        with open(f"{scratch}/{name}/part.csv", "w") as f:
            f.write(",".join(schema.names) + "\n")
    with pytest.raises(DataQualityError, match="(?s)trips.*stations"):
        bikeshare.marts_load(spark, f"{scratch}/trips", f"{scratch}/stations", f"{scratch}/tables")
    assert not os.path.exists(f"{scratch}/tables/station_traffic")


def test_checked_star_names_every_null_key(spark, small, scratch):
    # One made-up play without a user or a time.
    play = {"page": "NextSong", "sessionId": 1, "itemInSession": 0, "userId": "", "song": "s", "artist": "a", "length": 1.0}
    log = spark.createDataFrame([tuple(play.get(c) for c in LOG_SCHEMA.names)], LOG_SCHEMA)
    with pytest.raises(DataQualityError) as failure:
        music_jobs.star_checked_load(spark, music_jobs.load_catalog(spark, small), log, scratch)
    assert "user_id" in str(failure.value) and "start_time" in str(failure.value)


def test_warehouse_dimensions_are_stored(spark, small, scratch):
    facts = music_jobs.star_warehouse_load_job(spark, small, scratch)
    catalog, log = music_jobs.load_catalog(spark, small), music_jobs.load_log(spark, small)
    assert same_rows(spark.read.parquet(f"{scratch}/songs"), music.dim_songs(catalog))
    assert same_rows(spark.read.parquet(f"{scratch}/artists"), music.dim_artists(catalog))
    users = music.dim_users_distinct(log)
    assert same_rows(spark.read.parquet(f"{scratch}/users").select(users.columns), users)
    assert spark.read.parquet(f"{scratch}/time").count() == facts.select("start_time").distinct().count()
