"""Running play counts per UTC day and song from the event log as a stream.

Rows can arrive late and copies of a play (same session and item) can
arrive much later than the play.  Instead of keeping deduplication state in
memory until a watermark passes (which silently drops anything later than
the watermark), every micro-batch is merged into a stored table of distinct
plays partitioned by day:

1. the batch's plays are deduplicated and anti-joined with the stored plays
   of the same days, and only new plays are appended;
2. the counts of the days the batch touched are recomputed from the stored
   plays and replace those days' partitions of the counts table.

Both steps are idempotent, so a batch replayed after a failure changes
nothing, and the file source's checkpoint makes a restart resume with the
next unprocessed file.  Counts are exact whatever the lateness; a day's
counts stop changing once no row for it arrives any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import epoch_millis
from tessera.plans.music import PLAY_ID, PLAY_PAGE
from tessera.schemas import LOG_SCHEMA
from tessera.sources.sinks import read_stored, write_partitioned


def batch_plays(events: DataFrame) -> DataFrame:
    """Distinct plays of a batch with their UTC day, song and artist."""
    return (
        events.where(F.col("page") == PLAY_PAGE)
        .select(F.to_date(epoch_millis("ts")).alias("day"), *PLAY_ID, "song", "artist")
        .dropDuplicates(PLAY_ID)
    )


def merge_batch(spark: SparkSession, events: DataFrame, plays_path: str, counts_path: str) -> None:
    """Merge one batch of events into the stored plays and refresh the
    counts of the days it touched."""
    fresh = batch_plays(events).persist()
    try:
        # The days a batch touches are few; joining on them prunes the stored
        # plays to those day partitions (dynamic partition pruning).
        touched = F.broadcast(fresh.select("day").distinct())
        stored = read_stored(spark, plays_path)
        if stored is None:
            new = fresh
        else:
            seen = stored.join(touched, "day", "left_semi").select("day", *PLAY_ID)
            new = fresh.join(seen, ["day", *PLAY_ID], "left_anti")
        write_partitioned(new, plays_path, ["day"], mode="append")
        plays = spark.read.parquet(plays_path).join(touched, "day", "left_semi")
        counts = plays.groupBy("day", "song", "artist").agg(F.count(F.lit(1)).alias("plays"))
        write_partitioned(counts, counts_path, ["day"], dynamic=True)
    finally:
        fresh.unpersist()


def run_play_counts(spark: SparkSession, source: str, checkpoint: str, root: str, files_per_batch: int | None = None, fmt: str = "parquet") -> None:
    """Process every file of ``source`` not yet processed, then stop.

    ``root`` holds the stored plays (``plays``) and the counts (``counts``)."""
    reader = spark.readStream.schema(LOG_SCHEMA).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    events = reader.load(source)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch.sparkSession, batch, f"{root}/plays", f"{root}/counts")

    query = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge).trigger(availableNow=True).start()
    query.awaitTermination()


def current_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current plays per (day, song, artist)."""
    return spark.read.parquet(f"{root}/counts").select("day", "song", "artist", "plays")
