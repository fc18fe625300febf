"""Secret scanning with an incremental ledger of scanned blobs.

A version of a file is a (path, text) row.  Texts are addressed by their
SHA-256 digest, and the ledger records, per digest and rule-set version, the
findings of a scan, clean ones included.  A run scans only digests the ledger
lacks under the current rules and then joins the findings back to every path
and version that holds the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
RULES_VERSION = "1"

# Letters of the assignment's name match in either case, ASCII only.
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ASSIGN_NAMES = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")

FINDINGS = "array<struct<start:int,stop:int,kind:int>>"
LEDGER = f"blob string, rules string, findings {FINDINGS}"


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind index) of every secret in a text, in code points,
    ordered by start and kind."""
    found = []
    low = text.lower()
    if any(name in low for name in ASSIGN_NAMES):
        found += [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m.group(1)) >= 12]
    if "AKIA" in text:
        found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    return sorted(found, key=lambda f: (f[0], f[2]))


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        findings = [
            [{"start": a, "stop": b, "kind": k} for a, b, k in find_secrets(text)] for text in batch["text"]
        ]
        yield pd.DataFrame({"blob": batch["blob"], "findings": findings})


def read_ledger(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored ledger, or None before the first scan."""
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def scan_versions(versions: DataFrame, ledger: str, rules: str = RULES_VERSION) -> DataFrame:
    """Scan all unseen texts of ``versions`` and return every version's findings.

    ``versions`` holds path and text; a null text is read as empty.  Repeated
    rows and versions with equal text share one scan.  ``ledger`` is the
    folder of the ledger table, to which this run appends; scanning the same
    text again under the same rules costs only its digest.  Returns path, blob
    (SHA-256 of the text) and findings (start, stop, kind: code points, end
    exclusive, kind an index into ``KINDS``).
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    hashed = versions.select(F.col("path"), text.alias("text"), F.sha2(text, 256).alias("blob"))
    seen = read_ledger(spark, ledger)
    unseen = hashed
    if seen is not None:
        unseen = hashed.join(seen.where(F.col("rules") == rules).select("blob"), "blob", "left_anti")
    (
        unseen.select("blob", "text")
        .dropDuplicates(["blob"])
        .mapInPandas(_scan, f"blob string, findings {FINDINGS}")
        .select("blob", F.lit(rules).alias("rules"), "findings")
        .write.mode("append")
        .parquet(ledger)
    )
    known = spark.read.schema(LEDGER).parquet(ledger).where(F.col("rules") == rules).select("blob", "findings")
    return hashed.select("path", "blob").join(known, "blob", "left").select("path", "blob", "findings")


def span_text(findings: Column) -> Column:
    """Findings as comma-joined kind:start:end."""
    names = F.array(*map(F.lit, KINDS))
    spans = F.transform(
        findings,
        lambda f: F.concat_ws(":", F.element_at(names, f["kind"] + 1), f["start"].cast("string"), f["stop"].cast("string")),
    )
    return F.array_join(spans, ",")


def count_kind(findings: Column, kind: str) -> Column:
    """Number of findings of one kind."""
    return F.size(F.filter(findings, lambda f: f["kind"] == KINDS.index(kind))).cast("long")
