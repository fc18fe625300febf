"""The training-data operators applied to whole tables of a data folder."""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import collocations, decontaminate, jaccard, langid, lm, mixing, pseudonyms, repeats, secrets, topk, warc
from tessera.session import run_dir
from tessera.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
SOURCE_SCHEDULES = (mixing.EARLY, mixing.STEADY, mixing.LATE)
QUERY_EVERY = 50
PSEUDONYM_KEY = "spark.tessera.pseudonymKey"


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Training positions and word amounts of all documents, by source weight."""
    return mixing.assign_positions(read_table(spark, folder, "documents"), SOURCE_WEIGHTS, SOURCE_SCHEDULES).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each record."""
    return warc.archived_pages(read_table(spark, folder, "pages"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = (
        read_table(spark, folder, "embeddings")
        .where(topk.is_finite(F.col("embedding")))
        .select("vec_id", topk.quantize(F.col("embedding")).alias("weights"))
    )
    return topk.top_k(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0), k=5)


def pseudonymize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by linked pseudonyms.

    The key is read from the session's ``spark.tessera.pseudonymKey``.  Without
    one, a random key links values within this run and is then forgotten."""
    key = spark.conf.get(PSEUDONYM_KEY, None) or token_hex(32)
    return pseudonyms.pseudonymize(read_table(spark, folder, "documents").select("doc_id", "text"), key)


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per kind and their spans."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("path"), "text")
    found = secrets.scan_versions(docs, f"{run_dir(spark, 'secrets')}/ledger")
    spans = secrets.span_text(F.col("findings"))
    return found.select(
        F.col("path").alias("doc_id"),
        *[secrets.count_kind(F.col("findings"), k).alias(f"n_{k}") for k in secrets.KINDS],
        F.sha2(spans, 256).alias("base_sha256"),
        spans.alias("spans"),
    )


def link_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    return jaccard.similar_documents(read_table(spark, folder, "documents"), n=3, percent=90)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the ids is held out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = langid.train(docs.where(~held_out))
    return langid.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def find_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, edited or not."""
    return decontaminate.find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them."""
    return lm.score_documents(read_table(spark, folder, "documents"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere."""
    kept = repeats.remove_repeats(read_table(spark, folder, "documents"))
    # A cut can split a character; what is left of it becomes a replacement mark.
    text = F.make_valid_utf8(F.col("text").cast("string")).alias("text")
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"), text)


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest word combinations of each language."""
    return collocations.top_phrases(read_table(spark, folder, "documents"))
