"""Music tables published as whole versions: the keyed star, one version per
day of the log, and the history of the users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import epoch_millis
from tessera.operators import quality
from tessera.operators.merge import insert_ignore
from tessera.plans import music
from tessera.plans.music_jobs import STAR_KEY_CHECKS, USER_BUCKETS, load_catalog, load_log
from tessera.session import prepare, run_dir
from tessera.sources.sinks import write_partitioned
from tessera.sources.versions import Change, all_versions, bucket, labels, merged_parts, publish, read_version

CATALOG_BUCKETS = 4


def insert_new(keys: list[str], unique: bool = False):
    """Merge that keeps stored rows and adds those with a new key; ``unique``
    batches hold each key once."""

    def merge(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
        fresh = insert_ignore(stored, batch, keys, unique)
        return fresh if stored is None else stored.unionByName(fresh)

    return merge


def check_keys(written: dict[str, DataFrame]) -> None:
    """Fail if a key column of the star's new rows holds a NULL."""
    report = quality.null_report([(t, written[t], c) for t, c in STAR_KEY_CHECKS if t in written])
    quality.raise_failures(report, "NULL check", ["table_name", "column_name"])


def star_batch(catalog: DataFrame, log: DataFrame) -> dict[str, DataFrame]:
    """What a batch of the log adds to the keyed star: facts, times and the
    users' plays."""
    return {"songplays": music.songplays_keyed(catalog, log), "time": music.dim_time(log), "users": music.user_rows(log)}


def publish_star(
    spark: SparkSession, root: str, batch: dict[str, DataFrame], label: str, days: list[str] | None = None, catalog: DataFrame | None = None
) -> int | None:
    """Merge a ``star_batch`` into the keyed star below ``root`` and publish all
    its tables as one new version.

    Facts and times are cut by day and users by hash, and only the parts that
    the batch touches are read and written.  A label that was published before
    adds nothing.  ``days`` may name the UTC days of the batch; without a
    ``catalog`` the stored songs and artists stay as they are."""
    if label in labels(spark, root).values():
        return None
    day, by_user = F.to_date("start_time"), bucket(["user_id"], USER_BUCKETS)
    changes = {
        "songplays": merged_parts(spark, root, "songplays", batch["songplays"], day, insert_new(["songplay_id"], True), days),
        "time": merged_parts(spark, root, "time", batch["time"], day, insert_new(["start_time"], True), days),
        "users": merged_parts(spark, root, "users", batch["users"], by_user, music.upsert_users),
    }
    if catalog is not None:
        for name, rows, key in (("songs", music.dim_songs(catalog), "song_id"), ("artists", music.dim_artists(catalog), "artist_id")):
            changes[name] = merged_parts(spark, root, name, rows, bucket([key], CATALOG_BUCKETS), insert_new([key]))
    return publish(spark, root, changes, label, check_keys)


def publish_star_by_day(spark: SparkSession, catalog: DataFrame, log: DataFrame, root: str) -> DataFrame:
    """Publish one version of the star per UTC day with plays, in order, and
    return what each version holds.

    The log is joined and cut into days once, not once per day."""
    staged = {}
    for name, rows in star_batch(catalog, log).items():
        day = F.to_date("start_time" if name != "users" else epoch_millis("ts")).alias("batch_day")
        rows = rows.select("*", day)
        write_partitioned(rows, f"{root}/batches/{name}", ["batch_day"], mode="errorifexists")
        staged[name] = spark.read.schema(rows.schema).parquet(f"{root}/batches/{name}")
    star = f"{root}/star"
    days = sorted(r.batch_day for r in staged["time"].select("batch_day").distinct().collect())
    for i, day in enumerate(days):
        batch = {name: rows.where(F.col("batch_day") == F.lit(day)).drop("batch_day") for name, rows in staged.items()}
        publish_star(spark, star, batch, day.isoformat(), [day.isoformat()], None if i else catalog)
    if not days:
        return spark.createDataFrame([], "version int, day date, songplays long, users long, matched long, paid_users long")
    facts = all_versions(spark, star, "songplays", {"songplays": F.count(F.lit(1)), "matched": F.count("song_id")})
    users = all_versions(spark, star, "users", {"users": F.count(F.lit(1)), "paid_users": F.count_if(F.col("level") == "paid")})
    return facts.join(users, ["version", "label"]).select("version", F.to_date("label").alias("day"), "songplays", "users", "matched", "paid_users")


def star_publish_versions_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The keyed star as one version per day of the log: its growth by version."""
    prepare(spark)
    return publish_star_by_day(spark, load_catalog(spark, folder), load_log(spark, folder), out_dir or run_dir(spark, "star_versions"))


def merge_user_history(spark: SparkSession, root: str, log: DataFrame) -> DataFrame:
    """Merge a batch of the log into the users' stored history and return it.

    The store keeps each user's distinct plays, in hash buckets.  A batch
    renews the periods of the buckets it touches, so late plays correct them."""
    by_user = bucket(["user_id"], USER_BUCKETS)
    add = lambda stored, batch: (batch if stored is None else stored.unionByName(batch)).distinct()
    plays = merged_parts(spark, root, "plays", music.user_rows(log), by_user, add)
    publish(spark, root, {"plays": plays, "periods": Change(music.user_periods(plays.rows), by_user, plays.replaces)})
    return read_version(spark, root, "periods")


def users_history_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every period of every user with unchanged names, gender and level."""
    prepare(spark)
    return merge_user_history(spark, out_dir or run_dir(spark, "users_history"), load_log(spark, folder))
