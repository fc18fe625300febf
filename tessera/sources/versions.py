"""Stores whose tables change by whole versions.

A store is a folder.  Its tables are cut into parts (hash buckets, days), each
a folder of Parquet files that never changes.  A version names the parts of all
tables.  A load writes the parts it changes, then publishes a version that names
these and the untouched old ones.  One small file, renamed into place, makes it
current, so a reader finds the old tables or the new ones, never a mixture, and
a failed load leaves the current version as it was.  One writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.sinks import write_partitioned

PART = "_part"


def bucket(keys: Iterable[str], buckets: int) -> Column:
    """The hash bucket of a row's key."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


@dataclass
class Change:
    """New content of a table: rows, the part that each belongs to, and which
    parts the rows replace.  ``None`` replaces the whole table; otherwise all
    parts that are neither named nor present in the rows stay."""

    rows: DataFrame
    part: Column
    replaces: list[str] | None = None


def _name(part: Column) -> Column:
    return F.coalesce(part.cast("string"), F.lit("none"))


def _files(spark: SparkSession, path: str):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def _names(spark: SparkSession, path: str) -> list[str]:
    files, folder = _files(spark, path)
    return [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []


def _commits(spark: SparkSession, root: str, last: bool = False) -> list[dict]:
    """Everything that was ever current, oldest first, or only the last."""
    names = sorted(n for n in _names(spark, f"{root}/versions") if n.endswith(".json"))

    def load(name: str) -> dict:
        files, path = _files(spark, f"{root}/versions/{name}")
        stream = files.open(path)
        try:
            return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    return [load(name) for name in names[-1 if last else 0 :]]


def _commit(spark: SparkSession, root: str, state: dict) -> None:
    files, final = _files(spark, f"{root}/versions/{state['commit']:08d}.json")
    if files.exists(final):
        raise RuntimeError(f"another load published {final} meanwhile")
    _, draft = _files(spark, f"{root}/versions/.{uuid.uuid4().hex}")
    out = files.create(draft)
    out.write(bytearray(json.dumps(state).encode()))
    out.close()
    if not files.rename(draft, final):
        raise RuntimeError(f"could not publish {final}")


def _read(spark: SparkSession, root: str, table: dict, parts: Iterable[str] | None = None) -> DataFrame:
    schema = T.StructType.fromJson(table["schema"])
    folders = [f"{root}/data/{folder}" for part, folder in table["parts"].items() if parts is None or part in parts]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_version(spark: SparkSession, root: str, table: str, version: int | None = None, parts: Iterable[str] | None = None) -> DataFrame | None:
    """A table of the current version or a numbered one, or only some of its
    parts; None if there is no such version or table."""
    found = [c for c in _commits(spark, root, last=version is None) if version in (None, c["version"])]
    table = found[-1]["tables"].get(table) if found else None
    return table and _read(spark, root, table, parts)


def publish(
    spark: SparkSession,
    root: str,
    changes: Mapping[str, Change],
    label: str = "",
    check: Callable[[dict[str, DataFrame]], None] | None = None,
) -> int:
    """Store the changes of some tables and make the result the current
    version; the other tables stay.  ``check`` sees the rows written for each
    table and raises to keep them from being published."""
    before = (_commits(spark, root, last=True) or [{"commit": 0, "newest": 0, "tables": {}}])[0]
    tables, new = dict(before["tables"]), {}
    folders = {name: f"{name}-{uuid.uuid4().hex[:12]}" for name in changes}

    def write(name: str) -> None:
        rows = changes[name].rows.withColumn(PART, _name(changes[name].part))
        folder = f"{root}/data/{folders[name]}"
        if len(changes[name].replaces or []) == 1:
            # Rows of one part need no shuffle to bring them together.
            rows.write.mode("errorifexists").partitionBy(PART).parquet(folder)
        else:
            write_partitioned(rows, folder, [PART], mode="errorifexists")

    # Small tables leave most of a cluster idle, so all are written at once.
    with ThreadPoolExecutor(len(folders) or 1) as pool:
        list(pool.map(write, folders))
    for name, change in changes.items():
        folder = folders[name]
        written = {n.partition("=")[2]: f"{folder}/{n}" for n in _names(spark, f"{root}/data/{folder}") if n.startswith(f"{PART}=")}
        kept = {} if change.replaces is None or name not in tables else tables[name]["parts"]
        kept = {part: old for part, old in kept.items() if part not in (change.replaces or [])}
        schema = json.loads(change.rows.schema.json())
        tables[name] = {"schema": schema, "parts": {**kept, **written}}
        new[name] = _read(spark, root, {"schema": schema, "parts": written})
    if check:
        check(new)
    version = before["newest"] + 1
    _commit(spark, root, {"commit": before["commit"] + 1, "version": version, "newest": version, "label": label, "tables": tables})
    return version


def make_current(spark: SparkSession, root: str, version: int) -> None:
    """Make an earlier version current again; later ones can still be read."""
    commits = _commits(spark, root)
    wanted = [c for c in commits if c["version"] == version]
    if not wanted:
        raise ValueError(f"{root} has no version {version}")
    last = commits[-1]
    _commit(spark, root, {**wanted[-1], "commit": last["commit"] + 1, "newest": last["newest"]})


def labels(spark: SparkSession, root: str) -> dict[int, str]:
    """The label that each version was published with."""
    return {c["version"]: c["label"] for c in _commits(spark, root)}


def merged_parts(
    spark: SparkSession,
    root: str,
    table: str,
    batch: DataFrame,
    part: Column,
    merge: Callable[[DataFrame | None, DataFrame], DataFrame],
    touched: list[str] | None = None,
) -> Change:
    """Merge a batch into the parts of a table that it touches.

    ``merge`` gets the stored rows of those parts (None if there are none) and
    the batch.  Unless the caller knows them, the names of the parts come to
    the driver; no rows do."""
    touched = touched or [r[0] for r in batch.select(_name(part)).distinct().collect()]
    now = (_commits(spark, root, last=True) or [{"tables": {}}])[0]["tables"].get(table)
    stored = _read(spark, root, now, touched) if now and not now["parts"].keys().isdisjoint(touched) else None
    return Change(merge(stored, batch), part, touched)


def all_versions(spark: SparkSession, root: str, table: str, totals: Mapping[str, Column]) -> DataFrame:
    """Sums over a table in each of its versions: version, label and totals.

    A part that several versions share is read and summed once."""
    versions = {c["version"]: c for c in _commits(spark, root) if table in c["tables"]}
    if not versions:
        raise ValueError(f"{root} has no table {table}")
    # A version whose table is empty holds no folder, and counts as 0.
    held = [(v, c["label"], folder) for v, c in versions.items() for folder in c["tables"][table]["parts"].values() or [None]]
    every = {"schema": versions[max(versions)]["tables"][table]["schema"], "parts": {folder: folder for *_, folder in held if folder}}
    folder = F.concat_ws("/", F.slice(F.split(F.input_file_name(), "/"), -3, 2)).alias("folder")
    sums = _read(spark, root, every).select("*", folder).groupBy("folder").agg(*[c.alias(name) for name, c in totals.items()])
    listed = spark.createDataFrame(held, "version int, label string, folder string")
    return listed.join(sums, "folder", "left").groupBy("version", "label").agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in totals])
