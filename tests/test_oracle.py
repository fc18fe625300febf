"""Every query with reference SQL matches DuckDB on the small and medium
scales."""

import pytest

from tessera.plans import bikeshare, checks, music_erasure, music_jobs, music_versions, throughput_jobs
from tessera.plans.oracle import ORACLE_SQL

from tessera.operators.quality import DataQualityError

from compare import assert_same_rows, duckdb_rows

# Checks that fail the run (instead of returning rows) when a rule fails.
FAILING_CHECKS = {"check_has_rows"}

JOBS = {
    "plays_per_song": music_jobs.plays_per_song_job,
    "top_songs_per_day": music_jobs.top_songs_per_day_job,
    "plays_by_level_hour": music_jobs.plays_by_level_hour_job,
    "level_changes": music_jobs.level_changes_job,
    "play_match_quality": music_jobs.play_match_quality_job,
    "play_surrogate_ids": music_jobs.play_surrogate_ids_job,
    "play_hash_key_collisions": music_jobs.play_hash_key_collisions_job,
    "catalog_key_conflicts": music_jobs.catalog_key_conflicts_job,
    "dim_users_distinct": music_jobs.dim_users_distinct_job,
    "dim_songs": music_jobs.dim_songs_job,
    "dim_artists": music_jobs.dim_artists_job,
    "dim_time": music_jobs.dim_time_job,
    "users_latest_level": music_jobs.users_latest_level_job,
    "session_songs": music_jobs.session_songs_job,
    "user_session_playlist": music_jobs.user_session_playlist_job,
    "song_listeners": music_jobs.song_listeners_job,
    "session_item_lookup": music_jobs.session_item_lookup_job,
    "session_playlist_lookup": music_jobs.session_playlist_lookup_job,
    "events_compact_csv": music_jobs.events_compact_csv_job,
    "query_tables_load": music_jobs.query_tables_load_job,
    "star_checked_load": music_jobs.star_checked_load_job,
    "play_song_resolution": music_jobs.play_song_resolution_job,
    "songs_heard_together": music_jobs.songs_heard_together_job,
    "song_listening_time": music_jobs.song_listening_time_job,
    "users_history": music_versions.users_history_job,
    "star_publish_versions": music_versions.star_publish_versions_job,
    "star_erase_users": music_erasure.star_erase_users_job,
    "station_dock_balance": bikeshare.station_dock_balance_job,
    "rides_per_bike": bikeshare.rides_per_bike_job,
    "stations_per_city": bikeshare.stations_per_city_job,
    "bike_duration_facts": bikeshare.bike_duration_facts_job,
    "bike_rider_cohorts": bikeshare.bike_rider_cohorts_job,
    "trips_unknown_stations": bikeshare.trips_unknown_stations_job,
    "station_name_history": bikeshare.station_name_history_job,
    "check_constraints": bikeshare.check_constraints_job,
    "station_traffic": bikeshare.station_traffic_job,
    "check_has_rows": checks.has_rows,
    "check_no_nulls": checks.no_nulls,
    "check_vendor_count": throughput_jobs.check_vendor_count_job,
    "market_lookup": throughput_jobs.market_lookup_job,
    "cells_in_two_submarkets": throughput_jobs.cells_in_two_submarkets_job,
    "normalize_feed_a": throughput_jobs.normalize_feed_a_job,
    "normalize_feed_b": throughput_jobs.normalize_feed_b_job,
    "feed_join_gaps": throughput_jobs.feed_join_gaps_job,
    "feed_completeness": throughput_jobs.feed_completeness_job,
    "cell_class_long": throughput_jobs.cell_class_long_job,
    "weighted_percentiles": throughput_jobs.weighted_percentiles_job,
    "plain_percentiles": throughput_jobs.plain_percentiles_job,
    "cells_behind_p5": throughput_jobs.cells_behind_p5_job,
    "cumulative_share": throughput_jobs.cumulative_share_job,
    "kpi_report": throughput_jobs.kpi_report_job,
    "kpi_report_from_feeds": throughput_jobs.kpi_report_from_feeds_job,
    "kpi_lagged_daily_refresh": throughput_jobs.kpi_lagged_daily_refresh_job,
    "kpi_extract_archive": throughput_jobs.kpi_extract_archive_job,
}


def test_every_sql_has_a_job():
    assert set(ORACLE_SQL) <= set(JOBS)


# One load per day of the log takes long, so these run on one folder only.
DAILY_LOADS = {"star_publish_versions"}
CASES = [(scale, name) for scale in ("sf0.001", "sf0.01", "odd") for name in sorted(JOBS) if scale == "odd" or name not in DAILY_LOADS]


@pytest.mark.parametrize(("scale", "name"), CASES)
def test_matches_reference_sql(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    if name in FAILING_CHECKS:
        _, rows = duckdb_rows(folder, ORACLE_SQL[name])
        if not all(r[-1] for r in rows):
            with pytest.raises(DataQualityError):
                JOBS[name](spark, folder)
            return
    assert_same_rows(JOBS[name](spark, folder), folder, ORACLE_SQL[name])
