"""Music jobs over a data folder holding ``song_files`` and ``listen_log``.

Each job takes the session and the folder, reads the raw tables with
declared schemas, and returns its result as a DataFrame.  Jobs that publish
tables write them below a fresh run folder in the shared work root (or
``out_dir``) and return what they stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import not_blank
from tessera.functions.time import epoch_millis
from tessera.operators import quality
from tessera.operators.merge import insert_ignore
from tessera.operators.skew import hot_keys_and
from tessera.plans import music
from tessera.schemas import COMPACT_EVENT_SCHEMA, LOG_SCHEMA, SONG_SCHEMA
from tessera.session import prepare, run_dir
from tessera.sources.files import read_csv
from tessera.sources.sinks import ensure_table, load_by_position, read_stored, replace_table, reset_tables, write_clustered, write_csv_quoted, write_partitioned
from tessera.sources.versions import bucket, merged_parts, publish, read_version
from tessera.tables import read_table

USER_BUCKETS = 16

SONG_TABLE_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
KEYED_STAR_COLUMNS = [
    "table_name", "songplay_id", "user_id", "level", "first_name", "last_name", "gender",
    "start_time", "song_id", "artist_id", "session_id", "location", "user_agent",
]


def load_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The song catalog table, with its declared schema."""
    return read_table(spark, folder, "song_files", SONG_SCHEMA)


def load_log(spark: SparkSession, folder: str) -> DataFrame:
    """The event log table, with its declared schema."""
    return read_table(spark, folder, "listen_log", LOG_SCHEMA)


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    return load_catalog(spark, folder), load_log(spark, folder)


# ---------------------------------------------------------------- reports


def plays_per_song_job(spark: SparkSession, folder: str) -> DataFrame:
    """What songs are users listening to: plays and listeners per song."""
    return music.plays_per_song(*_inputs(spark, folder))


def top_songs_per_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most played catalog songs of each UTC day."""
    return music.top_songs_per_day(*_inputs(spark, folder))


def plays_by_level_hour_job(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and active users per UTC day, hour and subscription level."""
    return music.plays_by_level_hour(_inputs(spark, folder)[1])


def level_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of a user's subscription level between consecutive plays."""
    return music.level_changes(_inputs(spark, folder)[1])


def play_match_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct plays per best catalog match rule."""
    return music.play_match_quality(*_inputs(spark, folder))


def play_surrogate_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable integer ID per play, in time order."""
    return music.play_surrogate_ids(_inputs(spark, folder)[1])


def play_hash_key_collisions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Session-plus-second MD5 fact keys shared by several plays."""
    return music.play_hash_key_collisions(_inputs(spark, folder)[1])


def catalog_key_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Song and artist IDs listed with differing attributes."""
    return music.catalog_key_conflicts(_inputs(spark, folder)[0])


# ---------------------------------------------------------------- dimensions


def dim_users_distinct_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (user, names, gender, level) over plays."""
    return music.dim_users_distinct(_inputs(spark, folder)[1])


def dim_songs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct catalog songs with a song_id."""
    return music.dim_songs(_inputs(spark, folder)[0])


def dim_artists_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct catalog artists with an artist_id."""
    return music.dim_artists(_inputs(spark, folder)[0])


def dim_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct play timestamp with its calendar parts (Monday = 0)."""
    return music.dim_time(_inputs(spark, folder)[1])


def users_latest_level_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merge the log into a stored users table and return it."""
    _, log = _inputs(spark, folder)
    return merge_stored_users(spark, f"{out_dir or run_dir(spark, 'users')}/users", log)


def merge_stored_users(spark: SparkSession, root: str, log: DataFrame, touched: list[str] | None = None) -> DataFrame:
    """Upsert a batch of the log into the stored users and return them all.

    Users are hashed into buckets, and only the buckets of the batch's users
    are read and written anew; readers see the table before or after.
    ``touched`` names these buckets, if known."""
    users = merged_parts(spark, root, "users", music.user_rows(log), bucket(["user_id"], USER_BUCKETS), music.upsert_users, touched)
    publish(spark, root, {"users": users})
    return read_version(spark, root, "users").select(*music.USER_COLUMNS)


def songs_insert_ignore(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    """Append the batch's songs whose song_id the stored table lacks; a stored
    row is never replaced.  Returns the stored table."""
    schema = T.StructType([SONG_SCHEMA[c] for c in SONG_TABLE_COLUMNS])
    stored = ensure_table(spark, path, schema)
    insert_ignore(stored, batch.select(*SONG_TABLE_COLUMNS), ["song_id"]).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def songs_insert_ignore_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load the catalog into an insert-once songs table and return it."""
    catalog, _ = _inputs(spark, folder)
    return songs_insert_ignore(spark, f"{out_dir or run_dir(spark, 'songs')}/songs", catalog)


# ---------------------------------------------------------------- query tables


def session_songs_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Session-item table, stored laid out by session and sorted by item."""
    _, log = _inputs(spark, folder)
    path = f"{out_dir or run_dir(spark, 'session_songs')}/session_songs"
    write_clustered(music.session_songs(log), path, ["session_id"], ["item_in_session"])
    return spark.read.parquet(path)


def user_session_playlist_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Playlist table, stored laid out by (user, session), sorted by item."""
    _, log = _inputs(spark, folder)
    path = f"{out_dir or run_dir(spark, 'user_session')}/user_session"
    write_clustered(music.user_session_playlist(log), path, ["user_id", "session_id"], ["item_in_session"])
    return spark.read.parquet(path).orderBy("user_id", "session_id", "item_in_session")


def song_listeners_job(spark: SparkSession, folder: str) -> DataFrame:
    """Who listened to each song: one row per (song, user)."""
    return music.song_listeners(_inputs(spark, folder)[1])


def session_item_lookup_job(spark: SparkSession, folder: str, session_id: int = 338, item_in_session: int = 4) -> DataFrame:
    """Artist, song and length at one (session, item): one row or none."""
    return music.session_item_lookup(_inputs(spark, folder)[1], session_id, item_in_session)


def session_playlist_lookup_job(spark: SparkSession, folder: str, user: int = 26, session_id: int | None = None) -> DataFrame:
    """One user session's playlist in item order."""
    return music.session_playlist_lookup(_inputs(spark, folder)[1], user, session_id)


def events_compact_csv_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the compact all-quoted event CSV and return it read back."""
    _, log = _inputs(spark, folder)
    path = f"{out_dir or run_dir(spark, 'compact')}/event_datafile"
    write_csv_quoted(music.compact_events(log), path)
    return read_csv(spark, path, COMPACT_EVENT_SCHEMA)


def query_tables_load_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Event log -> compact CSV -> three query tables keyed for lookups.

    The compact file also carries ts, the order that decides which row of a
    key wins.  Returns one row per table with its number of keys."""
    _, log = _inputs(spark, folder)
    root = out_dir or run_dir(spark, "query_tables")
    csv_path = f"{root}/event_datafile"
    # Written by every task in parallel, each part with its own header line.
    write_csv_quoted(music.compact_events(log, extra=("ts",)), csv_path, single_file=False)
    schema = T.StructType(COMPACT_EVENT_SCHEMA.fields + [T.StructField("ts", T.LongType())])
    # Parsed once into Parquet; the three tables read the typed columns.
    compact = replace_table(read_csv(spark, csv_path, schema), f"{root}/compact_typed")
    counts = []
    for name, (key, clustering, _) in music.QUERY_TABLES.items():
        path = f"{root}/{name}"
        partition_key = [k for k in key if k not in clustering]
        write_clustered(music.query_table(compact, name), path, partition_key, clustering)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ---------------------------------------------------------------- star schemas


def insert_new_by_day(
    spark: SparkSession, path: str, incoming: DataFrame, keys: list[str], time_col: str, unique: bool = False, days: list[dt.date] | None = None
) -> None:
    """Append incoming rows whose key the table lacks, to a table partitioned
    by the UTC day of ``time_col`` (partition column ``start_date``).

    A key always falls on the same day, so only the stored partitions of the
    days the batch touches are read for the anti-join; the cost of a batch does
    not grow with the history already stored.  ``days`` names these days, if
    known.  Otherwise they are taken from the batch, which computes it once more
    (the small set is broadcast, which lets Spark prune the other partitions)."""
    rows = incoming.withColumn("start_date", F.to_date(time_col))
    stored = read_stored(spark, path, rows.schema)
    if stored is not None and days is not None:
        stored = stored.where(F.col("start_date").isin(days))
    elif stored is not None:
        touched = F.broadcast(rows.select("start_date").distinct())
        stored = stored.join(touched, "start_date", "left_semi")
    write_partitioned(insert_ignore(stored, rows, keys, unique), path, ["start_date"], mode="append")


def merge_plays(spark: SparkSession, matches: DataFrame, log: DataFrame, root: str) -> None:
    """Merge one batch of the log into the keyed star's facts and users.

    ``matches`` are the catalog's ``music.exact_matches``; a caller with many
    batches stores them once.  The stored tables depend neither on the order of
    the batches nor on how often one is fed.

    One pass finds the batch's hot songs and the parts of both tables that it
    touches, so each table then reads the batch once."""
    by_user = bucket([music.user_id()], USER_BUCKETS)
    hot, touched = hot_keys_and(
        music.plays(log),
        music.MATCH_KEY,
        days=F.collect_set(F.to_date(epoch_millis("ts"))),
        buckets=F.collect_set(F.when(not_blank("userId"), by_user)),
    )
    facts = music.songplays_matched(matches, log, hot)
    # One fact per distinct play, so the batch already holds each key once.
    insert_new_by_day(spark, f"{root}/songplays", facts, ["songplay_id"], "start_time", unique=True, days=touched["days"])
    merge_stored_users(spark, f"{root}/users", log, [str(b) for b in touched["buckets"]])


def keyed_star_rows(spark: SparkSession, root: str) -> DataFrame:
    """The stored facts and users as one table, told apart by ``table_name``;
    columns that a table lacks are NULL."""
    facts = spark.read.parquet(f"{root}/songplays").select(F.lit("songplays").alias("table_name"), *music.FACT_COLUMNS)
    users = read_version(spark, f"{root}/users", "users").select(F.lit("users").alias("table_name"), *music.USER_COLUMNS)
    return facts.unionByName(users, allowMissingColumns=True).select(*KEYED_STAR_COLUMNS)


def star_keyed_load(spark: SparkSession, catalog: DataFrame, log: DataFrame, root: str) -> DataFrame:
    """Keyed star: songplays keyed by play, upserted users, insert-once songs,
    artists and times.  Reruns and batches in any order add nothing twice.

    Facts and times are partitioned by day, so a batch only reads the stored
    days it touches."""
    merge_plays(spark, music.exact_matches(catalog), log, root)
    insert_new_by_day(spark, f"{root}/time", music.dim_time(log, "monday0"), ["start_time"], "start_time", unique=True)

    for name, rows, key in [
        ("songs", music.dim_songs(catalog), "song_id"),
        ("artists", music.dim_artists(catalog), "artist_id"),
    ]:
        path = f"{root}/{name}"
        insert_ignore(read_stored(spark, path), rows, [key]).write.mode("append").parquet(path)
    return spark.read.parquet(f"{root}/songplays").select(*music.FACT_COLUMNS)


def star_keyed_load_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The keyed star below a fresh run folder; returns its fact table."""
    catalog, log = _inputs(spark, folder)
    return star_keyed_load(spark, catalog, log, out_dir or run_dir(spark, "star_keyed"))


def stage_log_typed(log: DataFrame) -> DataFrame:
    """The log as a typed staging table: ts a UTC timestamp, userId an INT."""
    return log.withColumn("ts", epoch_millis("ts")).withColumn("userId", music.user_id())


def star_warehouse_load(spark: SparkSession, catalog: DataFrame, log: DataFrame, root: str) -> DataFrame:
    """Warehouse star: recreate staging and star tables, stage typed inputs,
    load distinct matched plays, then the dimensions (time reads the fact)."""
    staging_events = replace_table(stage_log_typed(log), f"{root}/staging_events")
    staging_songs = replace_table(catalog, f"{root}/staging_songs")
    fact = replace_table(music.songplays_warehouse(staging_songs, staging_events), f"{root}/songplays")
    p = staging_events.where(F.col("page") == music.PLAY_PAGE)
    users = p.where(F.col("userId").isNotNull()).select(
        F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "gender", "level"
    ).distinct()
    replace_table(users, f"{root}/users")
    replace_table(music.dim_songs(staging_songs), f"{root}/songs")
    replace_table(music.dim_artists(staging_songs), f"{root}/artists")
    replace_table(music.time_parts(fact.select("start_time").distinct(), "sunday0"), f"{root}/time")
    return fact.select(*music.FACT_COLUMNS)


def star_warehouse_load_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The warehouse star below a fresh run folder; returns its fact table."""
    catalog, log = _inputs(spark, folder)
    return star_warehouse_load(spark, catalog, log, out_dir or run_dir(spark, "star_warehouse"))


STAR_KEY_CHECKS = [
    ("songplays", "songplay_id"),
    ("users", "user_id"),
    ("songs", "song_id"),
    ("artists", "artist_id"),
    ("time", "start_time"),
]


def star_checked_load(spark: SparkSession, catalog: DataFrame, log: DataFrame, root: str) -> DataFrame:
    """Checked star: stage, append the MD5-keyed fact, load the dimensions,
    then fail once, naming every key column that holds NULLs."""
    typed = log.withColumn("userId", F.expr("try_cast(nullif(userId, '') AS INT)"))
    staged_log = replace_table(typed, f"{root}/staging_events")
    staged_songs = replace_table(catalog, f"{root}/staging_songs")
    fact_path = f"{root}/songplays"
    facts = music.songplays_checked(staged_songs, staged_log)
    ensure_table(spark, fact_path, facts.schema)
    facts.write.mode("append").parquet(fact_path)
    fact = spark.read.parquet(fact_path)
    p = music.plays(staged_log)
    tables = {
        "songplays": fact,
        "users": replace_table(
            p.select(music.user_id().alias("user_id"), F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "gender", "level").distinct(),
            f"{root}/users",
        ),
        "songs": replace_table(music.dim_songs(staged_songs), f"{root}/songs"),
        "artists": replace_table(music.dim_artists(staged_songs), f"{root}/artists"),
        "time": replace_table(music.time_parts(fact.select("start_time"), "sunday0"), f"{root}/time"),
    }
    report = quality.null_report([(t, tables[t], c) for t, c in STAR_KEY_CHECKS])
    quality.raise_failures(report, "NULL check", ["table_name", "column_name"])
    return fact.select(*music.FACT_COLUMNS)


def star_checked_load_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The checked star below a fresh run folder; returns its fact table."""
    catalog, log = _inputs(spark, folder)
    return star_checked_load(spark, catalog, log, out_dir or run_dir(spark, "star_checked"))


def star_lake_load(spark: SparkSession, song_root: str, log_root: str, out_root: str, all_events: bool = False, fact_key: bool = False) -> DataFrame:
    """Lake star from JSON: five Parquet tables, plays matched to songs by
    artist name only; songs, time and plays partitioned.  Each output is
    overwritten on rerun.

    The JSON is parsed once: catalog and log are staged as Parquet and every
    output reads the staged columns.  ``all_events`` takes the users and
    time tables from all events instead of plays only; ``fact_key`` adds a
    unique (not repeatable) ``songplay_id`` to the plays."""
    from tessera.sources.files import read_json_tree

    prepare(spark)
    catalog = replace_table(read_json_tree(spark, song_root, SONG_SCHEMA), f"{out_root}/_staging/songs")
    log = replace_table(read_json_tree(spark, log_root, LOG_SCHEMA), f"{out_root}/_staging/events")
    write_partitioned(catalog.select("song_id", "title", "artist_id", "year", "duration"), f"{out_root}/songs", ["year", "artist_id"], small=True)
    music.dim_artists(catalog).write.mode("overwrite").parquet(f"{out_root}/artists")
    events = log if all_events else music.plays(log)
    events.select(
        F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "gender", "level"
    ).distinct().write.mode("overwrite").parquet(f"{out_root}/users")
    times = music.time_parts(events.select(epoch_millis("ts").alias("start_time")).distinct(), "sunday1")
    write_partitioned(times, f"{out_root}/time", ["year", "month"])
    facts = music.songplays_by_artist(catalog, log)
    if fact_key:
        facts = facts.withColumn("songplay_id", F.monotonically_increasing_id())
    write_partitioned(facts, f"{out_root}/songplays", ["year", "month"])
    stored = spark.read.parquet(f"{out_root}/songplays")
    return stored.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "start_time",
        "user_id",
        "level",
        "song_id",
        "artist_id",
        "session_id",
        "location",
        "user_agent",
    )



def play_song_resolution_job(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog song of each play, tolerant of spelling and track length."""
    return music.resolve_plays(*_inputs(spark, folder))


def songs_heard_together_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listeners of a song also played: ten songs per song, by shared sessions."""
    return music.songs_heard_together(*_inputs(spark, folder))


def star_dimensions_reload_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Recreate the four dimension tables and load them three times: first,
    again appending, again replacing.  Returns each table's rows after each
    load, which shows what a rerun of either kind leaves behind."""
    catalog, log = _inputs(spark, folder)
    root = out_dir or run_dir(spark, "star_dimensions")
    rows = {
        "users": music.dim_users_distinct(log),
        "songs": music.dim_songs(catalog),
        "artists": music.dim_artists(catalog),
        "time": music.dim_time(log),
    }
    reset_tables(spark, root, {name: df.schema for name, df in rows.items()})
    counts = [
        (name, *(load_by_position(spark, df, f"{root}/{name}", overwrite).count() for overwrite in (False, False, True)))
        for name, df in rows.items()
    ]
    return spark.createDataFrame(counts, "table_name string, loaded_rows long, appended_rows long, replaced_rows long")


def song_listening_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """Plays, listening time and skips of each catalog song."""
    return music.listening_time(*_inputs(spark, folder))
