"""Incremental fact ingest: new log files become hash-keyed songplays.

Each file is taken exactly once (the file source records what it has seen in
the checkpoint), plays are matched to the catalog read as a static table
(stream-static left join), and rows are appended through the file sink,
whose commit log makes a replayed batch write nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.music import FACT_COLUMNS, songplays_checked
from tessera.schemas import LOG_SCHEMA


def run_ingest(spark: SparkSession, source: str, catalog: DataFrame, checkpoint: str, table: str, files_per_batch: int | None = None, fmt: str = "json") -> None:
    """Append the fact rows of every not yet ingested file, then stop."""
    reader = spark.readStream.schema(LOG_SCHEMA).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    events = reader.load(source)
    facts = songplays_checked(catalog, events).select(*FACT_COLUMNS)
    query = (
        facts.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingested(spark: SparkSession, table: str) -> DataFrame:
    """The fact rows appended so far."""
    return spark.read.parquet(table).select(*FACT_COLUMNS)
