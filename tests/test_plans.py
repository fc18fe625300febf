"""Physical plans: no Python evaluation, no Cartesian products, filters and
projections reach the Parquet scans."""

import re

import pytest
from pyspark.sql import types as T

from tessera.plans import bikeshare, music, music_jobs, throughput_jobs
from tessera.plans import throughput as tp


def _report(spark, folder):
    return tp.kpi_report(throughput_jobs._extract(spark, folder))


def _keyed_facts(spark, folder):
    return music.songplays_keyed(music_jobs.load_catalog(spark, folder), music_jobs.load_log(spark, folder))


def _checked_facts(spark, folder):
    return music.songplays_checked(music_jobs.load_catalog(spark, folder), music_jobs.load_log(spark, folder))


def _warehouse_facts(spark, folder):
    return music.songplays_warehouse(music_jobs.load_catalog(spark, folder), music_jobs.stage_log_typed(music_jobs.load_log(spark, folder)))

PURE_JOBS = {
    "plays_per_song": music_jobs.plays_per_song_job,
    "top_songs_per_day": music_jobs.top_songs_per_day_job,
    "level_changes": music_jobs.level_changes_job,
    "play_match_quality": music_jobs.play_match_quality_job,
    "play_surrogate_ids": music_jobs.play_surrogate_ids_job,
    "station_name_history": bikeshare.station_name_history_job,
    "trips_unknown_stations": bikeshare.trips_unknown_stations_job,
    "normalize_feed_a": throughput_jobs.normalize_feed_a_job,
    "normalize_feed_b": throughput_jobs.normalize_feed_b_job,
    "weighted_percentiles": throughput_jobs.weighted_percentiles_job,
    "cumulative_share": throughput_jobs.cumulative_share_job,
    "kpi_percentiles_approx": throughput_jobs.kpi_percentiles_approx_job,
    "kpi_report": _report,
    "songplays_keyed": _keyed_facts,
    "songplays_checked": _checked_facts,
    "songplays_warehouse": _warehouse_facts,
    "users_latest_level": lambda spark, folder: music.users_latest_level(music_jobs.load_log(spark, folder)),
    "session_playlist_lookup": music_jobs.session_playlist_lookup_job,
}

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", sorted(PURE_JOBS))
def test_native_plan(spark, small, name):
    plan = _plan(PURE_JOBS[name](spark, small))
    for op in FORBIDDEN:
        assert op not in plan, (name, op)


def _node_blocks(text: str, kind: str) -> list[str]:
    """The detail blocks of the formatted plan for one node kind."""
    blocks = re.split(r"\n(?=\(\d+\) )", text)
    return [b for b in blocks if re.match(rf"\(\d+\) {kind}", b)]


def test_feed_window_reaches_scan(spark, small):
    text = _formatted(throughput_jobs.normalize_feed_a_job(spark, small))
    pushed = {}
    for block in _node_blocks(text, "Scan parquet"):
        lines = block.splitlines()
        location = next(line for line in lines if line.startswith("Location"))
        pushed[location.rstrip("]").split("/")[-1]] = next(line for line in lines if line.startswith("PushedFilters"))
    for table in ("a_totals.parquet", "a_classes.parquet", "a_setups.parquet"):
        assert "GreaterThanOrEqual(ts,2026-03-01T00:00)" in pushed[table], pushed[table]
        assert "LessThan(ts,2026-03-08T00:00)" in pushed[table], pushed[table]
    assert "EqualTo(vendor,A)" in pushed["cell_directory.parquet"]


def test_projection_pruned(spark, small):
    plan = _plan(bikeshare.rides_per_bike_job(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<bikeid:int>" in scan


def test_percentile_window_not_over_whole_group(spark, small):
    """Windows over rows partition by (group, value bin); only the per-bin
    table is windowed by group alone."""
    metrics = tp.parse_extract(spark.read.parquet(f"{small}/cell_extract.parquet"))
    text = _formatted(tp.kpi_report(metrics))
    args = [line for b in _node_blocks(text, "Window") for line in b.splitlines() if line.startswith("Arguments")]
    assert args
    row_level = [a for a in args if "_v#" in a]
    assert row_level
    for a in row_level:
        spec = a.split("windowspecdefinition(")[1].split(" ASC")[0]
        assert "_bin" in spec, a


def test_top_k_cut_before_shuffle(spark, small):
    plan = _plan(music_jobs.top_songs_per_day_job(spark, small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("facts", [music.songplays_keyed, music.songplays_by_artist, music.songplays_checked])
def test_fact_joins_carry_only_what_facts_need(spark, small, facts):
    scans = _node_blocks(_formatted(facts(music_jobs.load_catalog(spark, small), music_jobs.load_log(spark, small))), "Scan parquet")
    log = [line for b in scans for line in b.splitlines() if line.startswith("ReadSchema") and "sessionId" in line]
    assert log and not any(c in line for line in log for c in ("registration", "method", "firstName"))
