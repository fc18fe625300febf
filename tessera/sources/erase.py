"""Tables from which rows can be erased, so that no file still holds them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import run_dir
from tessera.sources.sinks import write_partitioned

PART = "part"
# Marks the rows to erase.
GONE = "gone"


class ErasableTable:
    """Rows stored in one folder per value of ``part``; NULL has its own.

    Erasing replaces files.  It must never replace files of others, so a table
    always makes its own new folder in the shared work folder, and only the
    run that stored the rows can erase some of them."""

    def __init__(self, name: str, rows: DataFrame, part: Column):
        self.name, self.spark = name, rows.sparkSession
        self._path = run_dir(self.spark, name)
        # The letter keeps Spark from reading folder names back as dates or numbers.
        folder = F.concat(F.lit("p"), F.coalesce(part.cast("string"), F.lit("")))
        rows = rows.withColumn(PART, folder)
        self._schema = rows.schema
        write_partitioned(rows, self._path, [PART], mode="errorifexists")

    @property
    def path(self) -> str:
        return self._path

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(self._path)

    def read(self) -> DataFrame:
        """The rows stored now."""
        return self._stored().drop(PART)

    def erase(self, marked: Callable[[DataFrame], DataFrame], joins: bool = False) -> int:
        """Write anew, without the erased rows, each part that holds some.

        ``marked`` gets stored rows and returns them with a boolean column
        ``GONE``, true for those to erase and never NULL.  One pass counts them in
        each part, and only these counts come to the driver.  The parts with some
        are read once more and written back.  Spark puts the new files in place
        when all are written, so no task reads a file that was replaced.  Stopped
        halfway, the call can be repeated.

        Rows are read from the folders of few parts per task and written back
        from there, without a shuffle.  ``joins`` says that ``marked`` joins them,
        which may scatter each part over all tasks, so they are gathered again.
        Returns how many rows the table held before."""
        stored = self._stored()
        parts = marked(stored).groupBy(PART).agg(F.count(F.lit(1)).alias("held"), F.count_if(GONE).alias("erased")).collect()
        touched = [p for p in parts if p.erased]
        emptied = [p[PART] for p in touched if p.erased == p.held]
        if len(touched) > len(emptied):
            rows = stored.where(F.col(PART).isin([p[PART] for p in touched]))
            staying = marked(rows).where(~F.col(GONE)).select(stored.columns)
            if joins:
                write_partitioned(staying, self._path, [PART], dynamic=True)
            else:
                staying.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(self._path)
        # An overwrite of partitions skips those without rows.
        nothing = self.spark.createDataFrame([], stored.drop(PART).schema)
        for name in emptied:
            nothing.write.mode("overwrite").parquet(f"{self._path}/{PART}={name}")
        return sum(p.held for p in parts)
