"""Deletion requests: taking users out of the stored log and the star."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import epoch_millis
from tessera.operators.quality import DataQualityError
from tessera.plans import music
from tessera.plans.music_jobs import USER_BUCKETS, load_catalog, load_log
from tessera.session import prepare
from tessera.sources.erase import GONE, ErasableTable
from tessera.sources.versions import bucket


def store_star(catalog: DataFrame, log: DataFrame) -> dict[str, ErasableTable]:
    """Store the log and what the star derives from its users: plays, users
    and times.  Users are cut by hash, the other tables by UTC day."""
    day = F.to_date("start_time")
    return {
        "events": ErasableTable("events", log, F.to_date(epoch_millis("ts"))),
        "songplays": ErasableTable("songplays", music.songplays_keyed(catalog, log), day),
        "users": ErasableTable("users", music.users_latest_level(log), bucket(["user_id"], USER_BUCKETS)),
        "time": ErasableTable("time", music.dim_time(log), day),
    }


def _with_user(events: DataFrame) -> DataFrame:
    return events.withColumn("user_id", music.user_id())


def erase_users(star: dict[str, ErasableTable], erased: Column) -> dict[str, tuple[int, int]]:
    """Erase all rows of some users from a stored star; fail if any is left.
    Returns each table's rows before and after.

    ``erased`` is a condition on ``user_id``.  Events without a user belong to
    nobody and stay.  A time stays while another user has a play at it.  The log
    comes last: until then it tells a repeated call which times to look at."""
    gone = F.coalesce(erased, F.lit(False))
    before = {name: star[name].erase(lambda rows: rows.withColumn(GONE, gone)) for name in ("songplays", "users")}

    plays = music.plays(_with_user(star["events"].read()))
    times = plays.groupBy(epoch_millis("ts").alias("start_time")).agg(F.bool_and(gone).alias(GONE))
    # Used twice, and no larger than the erased users' part of the log.
    unused = times.where(GONE).persist()
    try:
        mark = F.coalesce(GONE, F.lit(False))
        before["time"] = star["time"].erase(lambda rows: rows.join(unused, "start_time", "left").withColumn(GONE, mark), joins=True)
    finally:
        unused.unpersist()
    before["events"] = star["events"].erase(lambda rows: _with_user(rows).withColumn(GONE, gone))

    after = table_sizes(star, gone)
    return {name: (before[name], after[name]) for name in star}


def table_sizes(star: dict[str, ErasableTable], gone: Column | None = None) -> dict[str, int]:
    """Rows of each stored table.  With a condition on ``user_id``, fail if a
    table still holds rows of such users."""
    sizes = {}
    for name, table in star.items():
        rows = _with_user(table.read()) if name == "events" else table.read()
        left = F.count_if(gone) if gone is not None and "user_id" in rows.columns else F.lit(0)
        found = rows.agg(F.count(F.lit(1)).alias("held"), left.alias("left")).first()
        if found.left:
            raise DataQualityError(f"{name} still holds rows of erased users")
        sizes[name] = found.held
    return sizes


def star_erase_users_job(spark: SparkSession, folder: str, erased: Column | None = None) -> DataFrame:
    """Store the log and its star, erase users, and return each table's rows
    before and after.  Without a condition, user 26 and every fiftieth go."""
    prepare(spark)
    star = store_star(load_catalog(spark, folder), load_log(spark, folder))
    sizes = erase_users(star, (F.col("user_id") == 26) | (F.col("user_id") % 50 == 0) if erased is None else erased)
    return spark.createDataFrame([(name, *rows) for name, rows in sizes.items()], "table_name string, rows_before long, rows_after long")
