"""Queries whose IDs or row choice are open: everything else is checked."""

from pathlib import Path

import pytest

import tessera.plans
from tessera.plans import music_jobs

from compare import assert_same_rows, duckdb_rows

ROWS_SQL = Path(tessera.plans.__file__).with_name("sql") / "rows"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,start", [
    (music_jobs.star_keyed_load_job, "songplays_keyed_rows.sql", None),
    (music_jobs.star_warehouse_load_job, "songplays_warehouse_rows.sql", 0),
])
def test_star_facts_apart_from_ids(spark, data_root, scale, job, sql, start):
    folder = f"{data_root}/{scale}"
    df = job(spark, folder)
    ids = [r.songplay_id for r in df.select("songplay_id").collect()]
    assert len(ids) == len(set(ids))
    if start is not None:
        assert sorted(ids) == list(range(start, start + len(ids)))
    assert_same_rows(df.drop("songplay_id"), folder, (ROWS_SQL / sql).read_text())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_songs_insert_ignore_picks_catalog_rows(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = [tuple(r) for r in music_jobs.songs_insert_ignore_job(spark, folder).collect()]
    _, candidates = duckdb_rows(folder, (ROWS_SQL / "songs_insert_ignore_rows.sql").read_text())
    allowed = set(candidates)
    assert len({g[0] for g in got}) == len(got) == len({c[0] for c in candidates})
    assert all(g in allowed for g in got)
