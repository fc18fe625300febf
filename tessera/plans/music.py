"""Music-play analytics: the song catalog and the app event log become a star
schema (songplays fact; users, songs, artists and time dimensions), query
tables keyed for lookups, and reports on what users listen to.

A *play* is an event with ``page = 'NextSong'``.  The log may hold exact
repeated rows; where a job counts plays, a play is identified by
(sessionId, itemInSession) and its copies count once.

Catalog matching is done with equi-joins on deduplicated catalog keys, after
the plays have been pre-aggregated to those keys, so a popular song becomes
one pre-summed row per task instead of a hot join key.  Where the plays
themselves are joined, the rows of a popular song are split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import hash_key, not_blank, spelling_key
from tessera.functions.time import calendar_parts, epoch_millis, epoch_whole_seconds
from tessera.operators.merge import first_last_upsert, latest_per_key, sequence_ids
from tessera.operators.skew import split_join

PLAY_PAGE = "NextSong"
PLAY_ID = ["sessionId", "itemInSession"]
PLAY_ORDER = ["ts", "sessionId", "itemInSession"]


# ---------------------------------------------------------------- basics


def plays(log: DataFrame) -> DataFrame:
    """Events that are song plays."""
    return log.where(F.col("page") == PLAY_PAGE)


def distinct_plays(log: DataFrame, *columns: str) -> DataFrame:
    """One row per play: exact copies share (sessionId, itemInSession).

    Naming the columns needed besides these two keeps the others out of the
    shuffle and lets Spark remove the copies by hashing instead of sorting."""
    if not columns:
        return plays(log).dropDuplicates(PLAY_ID)
    return plays(log).select(*PLAY_ID, *columns).distinct()


def user_id(col: str = "userId") -> Column:
    """The text user ID as INT; NULL when blank."""
    t = F.trim(F.col(col))
    return F.when(t != "", t.cast("int"))


def with_artist(log: DataFrame) -> DataFrame:
    """Events with a non-empty artist (the rows the query tables keep)."""
    return log.where(F.col("artist").isNotNull() & (F.col("artist") != ""))


def catalog_keys(catalog: DataFrame, *, whole_seconds: bool = True) -> DataFrame:
    """Distinct (song, artist, length key, song_id) of the catalog, named like
    the log's columns, for matching plays; ``_len`` is the floored duration or
    the exact one."""
    length = F.floor("duration") if whole_seconds else F.col("duration")
    return catalog.select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"), length.alias("_len"), "song_id"
    ).distinct()


# ---------------------------------------------------------------- dimensions


def dim_songs(catalog: DataFrame) -> DataFrame:
    """Distinct (song_id, title, artist_id, year, duration) with a song_id."""
    return catalog.where(F.col("song_id").isNotNull()).select("song_id", "title", "artist_id", "year", "duration").distinct()


def dim_artists(catalog: DataFrame) -> DataFrame:
    """Distinct artist rows with an artist_id; a location spelled two ways
    keeps two rows."""
    return (
        catalog.where(F.col("artist_id").isNotNull())
        .select(
            "artist_id",
            F.col("artist_name").alias("name"),
            F.col("artist_location").alias("location"),
            F.col("artist_latitude").alias("latitude"),
            F.col("artist_longitude").alias("longitude"),
        )
        .distinct()
    )


def dim_users_distinct(log: DataFrame) -> DataFrame:
    """Distinct (user, names, gender, level) over plays with a user ID."""
    return (
        plays(log)
        .where(not_blank("userId"))
        .select(
            user_id().alias("user_id"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        )
        .distinct()
    )


def time_parts(start_times: DataFrame, numbering: str = "monday0") -> DataFrame:
    """start_time with hour, day, ISO week, month, year and weekday."""
    return start_times.select("start_time", *calendar_parts("start_time", numbering))


def dim_time(log: DataFrame, numbering: str = "monday0") -> DataFrame:
    """Each distinct play timestamp (milliseconds kept) with its parts."""
    return time_parts(plays(log).select(epoch_millis("ts").alias("start_time")).distinct(), numbering)


USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]


def user_rows(log: DataFrame) -> DataFrame:
    """Plays with a user: id, names, gender, level and the play's place in time."""
    return (
        plays(log)
        .where(not_blank("userId"))
        .select(
            user_id().alias("user_id"),
            *PLAY_ORDER,
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        )
    )


def merge_users(stored: DataFrame | None, log_batch: DataFrame) -> DataFrame:
    """Upsert a batch of the log into the users table: existing users keep
    names and gender, and take the level of their latest play.

    The stored table carries the (ts, sessionId, itemInSession) of each
    user's first and latest play, so batches merge the same in any order."""
    return upsert_users(stored, user_rows(log_batch))


def upsert_users(stored: DataFrame | None, rows: DataFrame) -> DataFrame:
    """``merge_users`` for a batch that ``user_rows`` has prepared."""
    return first_last_upsert(stored, rows, "user_id", ["first_name", "last_name", "gender"], ["level"], PLAY_ORDER)


def users_latest_level(log: DataFrame) -> DataFrame:
    """One row per user: first play's names and gender, latest play's level."""
    return merge_users(None, log).select(*USER_COLUMNS)


# ---------------------------------------------------------------- reports


def plays_per_song(catalog: DataFrame, log: DataFrame) -> DataFrame:
    """Plays and distinct listeners per catalog song, matching on title,
    artist and whole-second length.  Plays are first summed per
    (song, artist, length, user), so the join sees one row per listener."""
    p = distinct_plays(log, "song", "artist", "length", "userId").select("song", "artist", F.floor("length").alias("_len"), "userId")
    per_key = p.groupBy("song", "artist", "_len", "userId").agg(F.count(F.lit(1)).alias("_n"))
    matched = per_key.join(catalog_keys(catalog), ["song", "artist", "_len"])
    return matched.groupBy("song_id").agg(
        F.sum("_n").alias("plays"),
        F.count_distinct(F.when(not_blank("userId"), F.col("userId"))).alias("listeners"),
    )


def top_songs_per_day(catalog: DataFrame, log: DataFrame, k: int = 10) -> DataFrame:
    """The k most played catalog songs of each UTC day (ties by song_id).

    ``row_number() <= k`` lets Spark cut each partition to its local top k
    before the shuffle (window group limit)."""
    p = distinct_plays(log, "ts", "song", "artist", "length").select(
        F.to_date(epoch_millis("ts")).alias("day"), "song", "artist", F.floor("length").alias("_len")
    )
    per_key = p.groupBy("day", "song", "artist", "_len").agg(F.count(F.lit(1)).alias("_n"))
    per_song = per_key.join(catalog_keys(catalog), ["song", "artist", "_len"]).groupBy("day", "song_id").agg(
        F.sum("_n").alias("plays")
    )
    w = Window.partitionBy("day").orderBy(F.desc("plays"), F.asc("song_id"))
    return per_song.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select("day", "rank", "song_id", "plays")


def plays_by_level_hour(log: DataFrame) -> DataFrame:
    """Plays and active users per UTC day, hour and subscription level."""
    p = distinct_plays(log, "ts", "level", "userId").withColumn("_t", epoch_millis("ts"))
    return p.groupBy(F.to_date("_t").alias("day"), F.hour("_t").alias("hour"), "level").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.when(not_blank("userId"), F.col("userId"))).alias("users"),
    )


def level_changes(log: DataFrame) -> DataFrame:
    """Every change of a user's level between consecutive plays.

    A window over a user would put a very active user in one task.  Plays are
    instead compared within (user, day); the first play of a day is compared
    with the level the user last had on an earlier day, taken from a small
    per-(user, day) summary."""
    p = distinct_plays(log, "ts", "level", "userId").where(not_blank("userId")).select(
        user_id().alias("user_id"), "ts", "sessionId", "itemInSession", "level", F.floor(F.col("ts") / 86_400_000).alias("_day")
    )
    in_day = Window.partitionBy("user_id", "_day").orderBy(*PLAY_ORDER)
    p = p.withColumn("_prev", F.lag("level").over(in_day)).withColumn("_pos", F.row_number().over(in_day))
    days = p.groupBy("user_id", "_day").agg(F.max_by("level", F.struct(*PLAY_ORDER)).alias("_day_last"))
    days = days.withColumn("_before", F.lag("_day_last").over(Window.partitionBy("user_id").orderBy("_day")))
    joined = p.join(days.select("user_id", "_day", "_before"), ["user_id", "_day"])
    prev = F.when(F.col("_pos") == 1, F.col("_before")).otherwise(F.col("_prev"))
    return joined.where(prev.isNotNull() & ~F.col("level").eqNullSafe(prev)).select(
        "user_id", epoch_millis("ts").alias("changed_at"), prev.alias("from_level"), F.col("level").alias("to_level")
    )


def play_match_quality(catalog: DataFrame, log: DataFrame) -> DataFrame:
    """Distinct plays by the best catalog match rule that applies: exact
    (title, artist, duration), whole-second length, title and artist, artist
    only, or none.  Plays are summed per (song, artist, length) before the
    four lookups, each of which joins a deduplicated key set."""
    per_key = distinct_plays(log, "song", "artist", "length").groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("_n"))
    exact = catalog.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length")).distinct().withColumn("_exact", F.lit(True))
    whole = catalog.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.floor("duration").alias("_len")).distinct().withColumn("_whole", F.lit(True))
    pair = catalog.select(F.col("title").alias("song"), F.col("artist_name").alias("artist")).distinct().withColumn("_pair", F.lit(True))
    artist = catalog.select(F.col("artist_name").alias("artist")).distinct().withColumn("_artist", F.lit(True))
    j = (
        per_key.withColumn("_len", F.floor("length"))
        .join(exact, ["song", "artist", "length"], "left")
        .join(whole, ["song", "artist", "_len"], "left")
        .join(pair, ["song", "artist"], "left")
        .join(artist, ["artist"], "left")
    )
    cls = (
        F.when(F.col("_exact"), "exact")
        .when(F.col("_whole"), "whole_second")
        .when(F.col("_pair"), "title_artist")
        .when(F.col("_artist"), "artist_only")
        .otherwise("none")
    )
    return j.groupBy(cls.alias("match_class")).agg(F.sum("_n").alias("plays"))


def play_surrogate_ids(log: DataFrame) -> DataFrame:
    """A repeatable integer ID per play, numbering plays in (ts, sessionId,
    itemInSession) order from 1; minute buckets spread the numbering."""
    p = distinct_plays(log, "ts")
    ids = sequence_ids(p, PLAY_ORDER, F.floor(F.col("ts") / 60_000), out="songplay_id", start=1)
    return ids.select(
        "songplay_id",
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        epoch_millis("ts").alias("start_time"),
    )


def play_hash_key_collisions(log: DataFrame) -> DataFrame:
    """Session-plus-whole-second MD5 keys shared by two or more distinct plays."""
    p = distinct_plays(log, "ts").select("sessionId", epoch_whole_seconds("ts").alias("start_time"))
    keyed = p.withColumn("songplay_id", hash_key("sessionId", "start_time"))
    return (
        keyed.groupBy("songplay_id", F.col("sessionId").alias("session_id"), "start_time")
        .agg(F.count(F.lit(1)).alias("plays"))
        .where(F.col("plays") >= 2)
    )


def catalog_key_conflicts(catalog: DataFrame) -> DataFrame:
    """Catalog IDs listed with differing attributes: songs by
    (title, artist_id, year, duration), artists by name, location and
    coordinates.  NULL equals NULL; two aggregation passes, no self-join."""

    def conflicts(kind: str, key: str, attrs: list[str]) -> DataFrame:
        variants = catalog.where(F.col(key).isNotNull()).groupBy(key, *attrs).agg(F.count(F.lit(1)).alias("_rows"))
        return (
            variants.groupBy(key)
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("_rows").alias("rows"))
            .where(F.col("variants") >= 2)
            .select(F.lit(kind).alias("kind"), F.col(key).alias("id"), "variants", "rows")
        )

    return conflicts("song", "song_id", ["title", "artist_id", "year", "duration"]).unionByName(
        conflicts("artist", "artist_id", ["artist_name", "artist_location", "artist_latitude", "artist_longitude"])
    )


def listening_time(catalog: DataFrame, log: DataFrame) -> DataFrame:
    """How long each catalog song is heard, and how often it is skipped.

    A play lasts until the session's next play or logout, and no longer than
    its song.  It is skipped if more than a second of the song is left then.
    Times are summed per (song, artist, length) before the catalog is joined."""
    ends = log.where(F.col("page").isin(PLAY_PAGE, "Logout")).select(*PLAY_ID, "page", "ts", "song", "artist", "length").distinct()
    until = F.lead("ts").over(Window.partitionBy("sessionId").orderBy("ts", "itemInSession")) - F.col("ts")
    played = ends.withColumn("_until", until / F.lit(1000.0)).where(F.col("page") == PLAY_PAGE)
    per_key = played.groupBy("song", "artist", F.floor("length").alias("_len")).agg(
        F.count(F.lit(1)).alias("_plays"),
        F.sum(F.least("length", "_until")).alias("_heard"),
        F.count_if(F.col("_until") < F.col("length") - 1).alias("_skipped"),
    )
    return per_key.join(catalog_keys(catalog), ["song", "artist", "_len"]).groupBy("song_id").agg(
        F.sum("_plays").alias("plays"), F.sum("_heard").alias("heard_seconds"), F.sum("_skipped").alias("skipped")
    )


USER_STATE = ["first_name", "last_name", "gender", "level"]


def user_periods(rows: DataFrame) -> DataFrame:
    """One row per period in which a user's names, gender and level stay the
    same, from distinct plays as ``user_rows`` gives them.

    As for level changes, plays are compared within (user, day), and the first
    of a day with the state in which the user's previous day ended.  Only plays
    that start a period are then numbered per user."""
    state, at = F.struct(*USER_STATE), F.struct(*PLAY_ORDER)
    rows = rows.withColumns({"_day": F.floor(F.col("ts") / 86_400_000), "_state": state})
    rows = rows.withColumn("_before", F.lag("_state").over(Window.partitionBy("user_id", "_day").orderBy(*PLAY_ORDER)))
    days = rows.groupBy("user_id", "_day").agg(F.max_by("_state", at).alias("_last"))
    days = days.select("user_id", "_day", F.lag("_last").over(Window.partitionBy("user_id").orderBy("_day")).alias("_earlier"))
    before = F.coalesce("_before", "_earlier")
    starts = rows.join(days, ["user_id", "_day"]).where(before.isNull() | ~before.eqNullSafe(F.col("_state")))
    in_time = Window.partitionBy("user_id").orderBy(*PLAY_ORDER)
    return starts.select(
        "user_id",
        F.row_number().over(in_time).alias("period"),
        *USER_STATE,
        epoch_millis("ts").alias("valid_from"),
        F.lead(epoch_millis("ts")).over(in_time).alias("valid_to"),
    )


# ---------------------------------------------------------------- query tables


def session_songs(log: DataFrame) -> DataFrame:
    """Song at each (session, item): artist, song and length of the latest row."""
    rows = latest_per_key(with_artist(log), PLAY_ID, ["ts"], ["artist", "song", "length"])
    return rows.select(F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"), "artist", "song", "length")


def user_session_playlist(log: DataFrame) -> DataFrame:
    """Each user session's items with artist, song and listener name."""
    src = with_artist(log).where(not_blank("userId")).withColumn("user_id", user_id())
    rows = latest_per_key(src, ["user_id", *PLAY_ID], ["ts"], ["artist", "song", "firstName", "lastName"])
    return rows.select(
        "user_id",
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        "artist",
        "song",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
    ).orderBy("user_id", "session_id", "item_in_session")


def song_listeners(log: DataFrame) -> DataFrame:
    """Who listened to each song: one row per (song, user)."""
    src = with_artist(log).where(not_blank("userId")).withColumn("user_id", user_id())
    rows = latest_per_key(src, ["song", "user_id"], PLAY_ORDER, ["lastName", "firstName"])
    return rows.select("song", "user_id", F.col("lastName").alias("last_name"), F.col("firstName").alias("first_name"))


def session_item_lookup(log: DataFrame, session_id: int = 338, item_in_session: int = 4) -> DataFrame:
    """Artist, song and length at one (session, item): one row or none."""
    src = with_artist(log).where((F.col("sessionId") == session_id) & (F.col("itemInSession") == item_in_session))
    return latest_per_key(src, PLAY_ID, ["ts"], ["artist", "song", "length"]).select("artist", "song", "length")


def session_playlist_lookup(log: DataFrame, user: int = 26, session_id: int | None = None) -> DataFrame:
    """One user session's playlist in item order.  Without a session ID the
    user's lowest session is used, found by a one-row aggregate that is
    joined (broadcast: it has exactly one row)."""
    uid = F.trim(F.col("userId")).try_cast("int")
    src = with_artist(log).where(uid == user)
    if session_id is None:
        first = log.where(uid == user).agg(F.min("sessionId").alias("_sid"))
        src = src.join(F.broadcast(first), src["sessionId"] == first["_sid"])
    else:
        src = src.where(F.col("sessionId") == session_id)
    rows = latest_per_key(src, ["itemInSession"], ["ts"], ["artist", "song", "firstName", "lastName"])
    return rows.select(
        F.col("itemInSession").alias("item_in_session"),
        "artist",
        "song",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
    ).orderBy("item_in_session")


COMPACT_FIELDS = ["artist", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location", "sessionId", "song", "userId"]


def compact_events(log: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Events with a non-empty artist, reduced to the eleven compact fields
    (userId as INT), plus any ``extra`` columns."""
    return with_artist(log).select(*[user_id().alias("userId") if c == "userId" else F.col(c) for c in COMPACT_FIELDS], *extra)


QUERY_TABLES = {
    # name: (key, clustering column, value columns)
    "session_songs": (["sessionId", "itemInSession"], ["itemInSession"], ["artist", "song", "length"]),
    "user_session": (["userId", "sessionId", "itemInSession"], ["itemInSession"], ["artist", "song", "firstName", "lastName"]),
    "song_listened_by": (["song", "userId"], ["userId"], ["lastName", "firstName"]),
}


def query_table(compact: DataFrame, name: str) -> DataFrame:
    """One query table from compact rows: one row per key, the latest row by
    ts (then session and item) winning whole; NULL keys are not written."""
    key, _, values = QUERY_TABLES[name]
    src = compact.where(" AND ".join(f"`{k}` IS NOT NULL" for k in key))
    return latest_per_key(src, key, ["ts", "sessionId", "itemInSession"], values)


# ---------------------------------------------------------------- star schema


def songplay_number(session: str = "sessionId", item: str = "itemInSession") -> Column:
    """A unique BIGINT per play: the session ID in the high 32 bits and the
    item number in the low 32 bits, so reruns and reloads give equal IDs."""
    return F.col(session).cast("long") * F.lit(1 << 32) + F.col(item).cast("long").bitwiseAND(F.lit(0xFFFFFFFF))


FACT_COLUMNS = ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]


# What facts take from a play.  Joins with the catalog carry nothing else but
# their keys, as every column of a joined row is shuffled.
PLAY_FACTS = [*PLAY_ORDER, "userId", "level", "location", "userAgent"]


def _fact_columns(df: DataFrame, start_time: Column, songplay_id: Column) -> DataFrame:
    return df.select(
        songplay_id.alias("songplay_id"),
        start_time.alias("start_time"),
        user_id().alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def exact_matches(catalog: DataFrame) -> DataFrame:
    """The catalog song that a play of each (title, artist, duration) gets: the
    lowest song_id, then artist_id.  The keys are named like the log's columns."""
    best = catalog.groupBy(F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length")).agg(
        F.min(F.struct("song_id", "artist_id")).alias("_m")
    )
    return best.select("song", "artist", "length", "_m.song_id", "_m.artist_id")


MATCH_KEY = ["song", "artist", "length"]


def songplays_matched(matches: DataFrame, log: DataFrame, hot: list[int] | None = None) -> DataFrame:
    """``songplays_keyed`` for a catalog that ``exact_matches`` has prepared.
    ``hot`` are the hot keys of the plays by ``MATCH_KEY``, if known."""
    p = split_join(distinct_plays(log).select(*PLAY_FACTS, *MATCH_KEY), matches, MATCH_KEY, "left", counted=plays(log), hot=hot)
    return _fact_columns(p, epoch_millis("ts"), songplay_number())


def songplays_keyed(catalog: DataFrame, log: DataFrame) -> DataFrame:
    """One fact row per distinct play, matched exactly on (title, artist,
    duration); among several matches the lowest song_id, then artist_id."""
    return songplays_matched(exact_matches(catalog), log)


def songplays_warehouse(catalog: DataFrame, staged_log: DataFrame) -> DataFrame:
    """Distinct plays matched on title and artist (length ignored); unmatched
    plays are dropped.  IDs number the distinct rows from 0."""
    cat = catalog.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"), "song_id", "artist_id")
    p = split_join(plays(staged_log).select(*PLAY_FACTS, "song", "artist"), cat, ["song", "artist"])
    rows = p.select(
        F.col("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    ).distinct()
    bucket = F.floor(F.unix_micros(F.col("start_time").cast("timestamp")) / F.lit(60_000_000))
    numbered = sequence_ids(rows, ["start_time", "session_id", "user_id", "song_id", "artist_id", "level", "location", "user_agent"], bucket, out="songplay_id", start=0)
    return numbered.select(*FACT_COLUMNS)


def songplays_by_artist(catalog: DataFrame, log: DataFrame) -> DataFrame:
    """Plays joined to every catalog row of the same artist name (so a play
    repeats per song of its artist), with year and month of the play."""
    cat = catalog.select(F.col("artist_name").alias("artist"), "song_id", "artist_id")
    p = split_join(plays(log).select(*PLAY_FACTS, "artist"), cat, ["artist"]).withColumn("start_time", epoch_millis("ts"))
    return p.select(
        F.year("start_time").alias("year"),
        F.month("start_time").alias("month"),
        "start_time",
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def songplays_checked(catalog: DataFrame, log: DataFrame) -> DataFrame:
    """Every play (copies stay) left-matched to every catalog row with equal
    title and artist and equal whole-second length; MD5 fact key."""
    cat = catalog.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.floor("duration").alias("_len"), "song_id", "artist_id")
    p = split_join(plays(log).select(*PLAY_FACTS, "song", "artist", F.floor("length").alias("_len")), cat, ["song", "artist", "_len"], "left")
    start = epoch_whole_seconds("ts")
    return _fact_columns(p, start, hash_key("sessionId", start))


def resolve_plays(catalog: DataFrame, log: DataFrame) -> DataFrame:
    """The catalog song of each play, however title and artist are spelled:
    among equal names the one closest in length, then the lowest song_id.

    Names are compared once per distinct (song, artist, length), so a popular
    song costs one comparison; plays without a match keep their row."""
    played = distinct_plays(log, "song", "artist", "length")
    names = played.select("song", "artist", "length").distinct()
    names = names.select("*", spelling_key("song").alias("_song"), spelling_key("artist").alias("_artist"))
    songs = catalog.select("title", "artist_name", "duration", "song_id", "artist_id").distinct()
    songs = songs.select(spelling_key("title").alias("_song"), spelling_key("artist_name").alias("_artist"), "duration", "song_id", "artist_id")
    gap = F.abs(F.col("duration") - F.col("length")).alias("length_gap")
    best = names.join(songs, ["_song", "_artist"]).groupBy("song", "artist", "length").agg(F.min(F.struct(gap, "song_id", "artist_id")).alias("_m"))
    p, b = played.alias("p"), best.alias("b")
    same = (F.col("p.song") == F.col("b.song")) & (F.col("p.artist") == F.col("b.artist")) & F.col("p.length").eqNullSafe(F.col("b.length"))
    return p.join(b, same, "left").select(
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        "_m.song_id",
        "_m.artist_id",
        "_m.length_gap",
    )


def songs_heard_together(catalog: DataFrame, log: DataFrame, top: int = 10) -> DataFrame:
    """For each song the ``top`` others that share most sessions with it.

    Each pair is counted once and then listed for both of its songs."""
    length = F.floor("length").alias("_len")
    heard = plays(log).select("sessionId", "song", "artist", length).distinct().join(catalog_keys(catalog), ["song", "artist", "_len"])
    heard = heard.select("sessionId", "song_id").distinct()
    pairs = (
        heard.join(heard.withColumnRenamed("song_id", "other_song_id"), "sessionId")
        .where("song_id < other_song_id")
        .groupBy("song_id", "other_song_id")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    one_way = F.struct("song_id", "other_song_id", "sessions")
    other_way = F.struct(F.col("other_song_id").alias("song_id"), F.col("song_id").alias("other_song_id"), "sessions")
    best_first = Window.partitionBy("song_id").orderBy(F.desc("sessions"), "other_song_id")
    both = pairs.select(F.inline(F.array(one_way, other_way)))
    return both.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top).select("song_id", "rank", "other_song_id", "sessions")
