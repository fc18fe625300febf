"""Writers.  A table is a Parquet folder; replacing it writes the whole new
content, schema included."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tessera.session import work_root
from tessera.sources.files import CSV_TEXT_OPTIONS


def read_stored(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The stored table at ``path``, or None when it does not exist yet."""
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Create an empty table with a declared schema if it is absent."""
    stored = read_stored(spark, path, schema)
    if stored is None:
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
        stored = spark.read.schema(schema).parquet(path)
    return stored


def reset_tables(spark: SparkSession, root: str, schemas: dict[str, T.StructType]) -> dict[str, DataFrame]:
    """Drop and create a set of typed, empty tables below ``root``, from one
    list, so the same call can be repeated safely."""
    out = {}
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{root}/{name}")
        out[name] = spark.read.schema(schema).parquet(f"{root}/{name}")
    return out


def load_by_position(spark: SparkSession, rows: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Load a query's rows into an existing table by column position (the
    rows' names do not matter), appending or truncating first."""
    target = spark.read.parquet(path)
    if len(rows.columns) != len(target.columns):
        raise ValueError(f"{len(rows.columns)} columns for a table of {len(target.columns)}")
    aligned = rows.select(*[F.col(f"`{src}`").cast(dst.dataType).alias(dst.name) for src, dst in zip(rows.columns, target.schema.fields)])
    if overwrite:
        work_root(spark)
        aligned = aligned.checkpoint(eager=True)
    aligned.write.mode("overwrite" if overwrite else "append").parquet(path)
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Overwrite (or append to) an unpartitioned table."""
    df.write.mode(mode).parquet(path)


def replace_table(df: DataFrame, path: str, reads_itself: bool = False) -> DataFrame:
    """Replace a derived table, schema included, and return it read back.

    When the new content is computed from the table it replaces
    (``reads_itself``), it is first checkpointed to the shared checkpoint
    folder, so the overwrite never reads the files it is deleting."""
    spark = df.sparkSession
    if reads_itself:
        work_root(spark)
        df = df.checkpoint(eager=True)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    cols: Sequence[str],
    mode: str = "overwrite",
    dynamic: bool = False,
    small: bool = False,
) -> None:
    """Write partitioned by ``cols``.

    Rows are rebalanced by the partition columns: adaptive execution splits a
    large partition value over as many tasks, and files, as its size needs and
    writes a small one as one file.  With ``dynamic`` an overwrite replaces only the partitions present
    in ``df`` and leaves the others untouched, which makes period loads safe
    to rerun.

    ``small`` says that there are very many partitions of a few rows each.
    Their cost is the number of files, not their size, so they are dealt over
    all shuffle partitions, and each task moves its own files into place."""
    dealt = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *cols) if small else df.hint("rebalance", *cols)
    writer = dealt.write.mode(mode).partitionBy(*cols)
    if small:
        writer = writer.option("mapreduce.fileoutputcommitter.algorithm.version", 2)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_clustered(df: DataFrame, path: str, partition_key: Sequence[str], clustering: Sequence[str], mode: str = "overwrite") -> None:
    """Lay a query table out by its partition key and sort each file by the
    clustering columns, so a lookup of one key touches few row groups.  A key
    too large for one task is split over several files."""
    df.hint("rebalance", *partition_key).sortWithinPartitions(*partition_key, *clustering).write.mode(mode).parquet(path)


def write_bucketed(df: DataFrame, table: str, path: str, keys: Sequence[str], clustering: Sequence[str], buckets: int) -> DataFrame:
    """Save a query table as a bucketed catalog table at ``path``: rows are
    hashed into ``buckets`` files by key and sorted by the clustering
    columns, so joins and aggregations on the key skip their shuffle and a
    lookup of one key can prune to one bucket (with
    ``spark.sql.sources.bucketing.autoBucketedScan.enabled`` off)."""
    (
        df.write.mode("overwrite")
        .bucketBy(buckets, *keys)
        .sortBy(*keys, *clustering)
        .option("path", path)
        .saveAsTable(table)
    )
    return df.sparkSession.table(table)


def write_csv_quoted(df: DataFrame, path: str, single_file: bool = True) -> None:
    """UTF-8 CSV with one header line, every field double-quoted, inner quotes
    doubled and no trimming of edge spaces.

    ``single_file`` merges the output into one file: the rows are shuffled
    into one partition, so only the final write is a single task while the
    work before it stays parallel (``coalesce(1)`` would pull that work into
    the one task too)."""
    out = df.repartition(1) if single_file else df
    (
        out.write.mode("overwrite")
        .options(**CSV_TEXT_OPTIONS)
        .option("header", True)
        .option("quoteAll", True)
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, single_file: bool = True, compression: str | None = None, partition_by: Sequence[str] = ()) -> None:
    """Plain CSV with a header; optionally compressed and one folder per value
    of ``partition_by``."""
    out = df.repartition(1) if single_file else (df.repartition(*partition_by) if partition_by else df)
    writer = out.write.mode("overwrite").options(**CSV_TEXT_OPTIONS).option("header", True)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def format_decimals(df: DataFrame, col: str, places: int = 3) -> DataFrame:
    """Render a double column as text with fixed decimals; NULL stays NULL."""
    return df.withColumn(col, F.when(F.col(col).isNotNull(), F.format_string(f"%.{places}f", F.col(col))))


def publish_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batchsize: int = 1000) -> None:
    """Append rows to a database table, committing every ``batchsize`` rows."""
    props = dict(properties or {})
    props["batchsize"] = str(batchsize)
    df.write.mode("append").jdbc(url, table, properties=props)
