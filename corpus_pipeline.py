"""From raw documents to a training mix in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``run`` stores
every result and hands it to the next stage.  All but the last keep the
documents' columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontaminate, jaccard, langid, mixing, secrets
from tessera.llm.queries import SOURCE_SCHEDULES, SOURCE_WEIGHTS
from tessera.session import run_dir
from tessera.tables import read_table

REDACTED = "[REDACTED]"


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, and those that an even spread of letters
    explains better than the languages of the labelled documents do.  Without
    any label, all documents with letters stay."""
    found = langid.identify(docs, langid.train(docs))
    unknown = found.where("evidence is null or evidence < 0").select("doc_id")
    return docs.join(unknown, "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its
    five-word runs."""
    groups = jaccard.similar_documents(docs, n=5, percent=80)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontaminate.find_items(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Blank out every secret; the documents stay."""
    found = secrets.scan_versions(docs.select(F.col("doc_id").alias("path"), "text"), f"{run_dir(spark, 'secrets')}/ledger")
    hits = found.where(F.size("findings") > 0).select("path", "findings").dropDuplicates(["path"])
    # The documents are one column, so theirs cannot clash with the findings.
    whole = F.col("doc.text")
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("next"))
    # Findings are ordered by start; one inside an earlier one adds nothing.
    cleaned = F.aggregate(
        "findings",
        start,
        lambda a, f: F.when(
            f["start"] >= a["next"],
            F.struct(
                F.concat(a["text"], F.substring(whole, a["next"] + 1, f["start"] - a["next"]), F.lit(REDACTED)).alias("text"),
                f["stop"].alias("next"),
            ),
        ).otherwise(F.struct(a["text"].alias("text"), F.greatest(a["next"], f["stop"]).alias("next"))),
        lambda a: F.concat(a["text"], F.substring(whole, a["next"] + 1, F.length(whole))),
    )
    joined = docs.select(F.struct("*").alias("doc")).join(hits, F.col("doc.doc_id") == F.col("path"), "left")
    text = F.when(F.col("findings").isNull(), whole).otherwise(cleaned)
    return joined.select(*[(text if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents in training order, with their positions, their size and the
    words to take of each.  These replace columns of the documents named size,
    taken or positions."""
    plan = mixing.assign_positions(docs, SOURCE_WEIGHTS, SOURCE_SCHEDULES)
    plan = plan.select("doc_id", "size", "taken", "positions").dropDuplicates(["doc_id"])
    return mixing.in_training_order(docs.drop("size", "taken", "positions").join(plan, "doc_id"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, folder, "documents")
    stored = run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{stored}/{name}")
        docs = spark.read.parquet(f"{stored}/{name}")
    return docs
