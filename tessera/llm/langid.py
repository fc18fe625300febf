"""Language identification for documents that may mix languages.

A document is cut into short runs of letter trigrams.  Each run is read as the
text of one language, and expectation-maximisation estimates the share of every
language in the document from the runs' likelihoods.  A language stays in the
document's set only if dropping it costs more likelihood than a penalty that
grows with the length of the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import mix

BUCKETS = 1 << 16
SAMPLE_DOCS = 5000  # labelled documents per language that train the model
RUN = 64  # trigrams per run
STEPS = 15
PENALTY = 3.0
SLICE_CHARS = 1 << 20
UNKNOWN = "und"


class Model(NamedTuple):
    languages: list[str]
    log_prob: np.ndarray  # language x trigram bucket


def letter_table() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(texts: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all trigrams that hold a letter, and each one's text.
    Other characters than letters count as a blank."""
    joined = "".join(f" {t.lower()} " for t in texts)
    chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.fromiter((len(t.lower()) + 2 for t in texts), np.int64, len(texts))
    is_letter = letters[chars]
    chars = np.where(is_letter, chars, 32).astype(np.uint64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    keep = (owner[2:] == owner[:-2]) & (is_letter[2:] | is_letter[1:-1] | is_letter[:-2])
    grams = (chars[:-2] << np.uint64(42)) | (chars[1:-1] << np.uint64(21)) | chars[2:]
    return (mix(grams[keep]) % np.uint64(BUCKETS)).astype(np.int64), owner[:-2][keep]


def slices(texts: list[str]) -> Iterator[list[int]]:
    """Positions of consecutive texts, about ``SLICE_CHARS`` together."""
    held, size = [], 0
    for i, text in enumerate(texts):
        if held and size + len(text) > SLICE_CHARS:
            yield held
            held, size = [], 0
        held.append(i)
        size += len(text)
    if held:
        yield held


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    letters = letter_table()
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            texts = list(texts)
            total = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            for part in slices(texts):
                total += np.bincount(trigrams([texts[i] for i in part], letters)[0], minlength=BUCKETS)
    for lang, total in counts.items():
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "bucket": seen, "n": total[seen]})


def train(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Model:
    """Trigram model of every language in ``labelled`` (doc_id, text, lang).

    Per language, about ``sample_docs`` documents are read, picked by a hash
    of their id; rows without text or language are left out.  The model holds
    ``BUCKETS`` numbers per language, whatever the size of the table.
    """
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", F.col("lang").cast("string"))
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return Model([], np.zeros((0, BUCKETS)))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, sample_docs / n)])
    draw = F.pmod(F.xxhash64(F.lit("lang"), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    counts = (
        labelled.where(draw < share[F.col("lang")])
        .select("lang", "text")
        .mapInPandas(_count, "lang string, bucket int, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(sizes)
    table = np.full((len(languages), BUCKETS), 0.5)
    table[[languages.index(x) for x in counts["lang"]], counts["bucket"].to_numpy(np.int64)] += counts["n"].to_numpy(float)
    return Model(languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def estimate(runs: np.ndarray, first: np.ndarray, active: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the active languages per document and the log likelihood.
    ``runs`` has the likelihood of each run per language; document i owns the
    runs from ``first[i]`` on."""
    count = np.diff(np.append(first, len(runs)))
    owner = np.repeat(np.arange(len(first)), count)
    share = active / active.sum(axis=1, keepdims=True)
    for _ in range(STEPS):
        joint = runs * share[owner]
        total = np.maximum(joint.sum(axis=1, keepdims=True), 1e-300)
        share = np.add.reduceat(joint / total, first) / count[:, None]
    total = np.maximum((runs * share[owner]).sum(axis=1), 1e-300)
    return share, np.add.reduceat(np.log(total), first)


def language_shares(runs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Shares after dropping every language that does not pay its penalty,
    weakest first."""
    active = np.ones((len(first), runs.shape[1]))
    share, fit = estimate(runs, first, active)
    penalty = PENALTY + np.log(np.diff(np.append(first, len(runs)))) / 2
    open_ = np.ones(len(first), bool)
    for _ in range(runs.shape[1] - 1):
        fewer = active.copy()
        weakest = np.where(active > 0, share, np.inf).argmin(axis=1)
        fewer[np.arange(len(first)), weakest] = 0
        new_share, new_fit = estimate(runs, first, fewer)
        open_ &= new_fit >= fit - penalty
        if not open_.any():
            break
        active[open_], share[open_], fit[open_] = fewer[open_], new_share[open_], new_fit[open_]
    return share


def _predict(model: Model):
    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters = letter_table()
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            best = np.full(len(texts), UNKNOWN, object)
            score = np.zeros(len(texts))
            evidence = np.full(len(texts), None, object)
            found: list[list[dict]] = [[] for _ in texts]
            for part in slices(texts):
                buckets, owner = trigrams([texts[i] for i in part], letters)
                if not len(buckets):
                    continue
                begin = np.flatnonzero(np.diff(owner, prepend=-1))
                size = np.diff(np.append(begin, len(owner)))
                if not model.languages:
                    evidence[[part[i] for i in owner[begin]]] = 0.0
                    continue
                place = np.arange(len(owner)) - np.repeat(begin, size)
                starts = np.flatnonzero(place % RUN == 0)
                fit = np.stack([np.add.reduceat(row[buckets].astype(float), starts) for row in model.log_prob], axis=1)
                runs = np.exp(fit - fit.max(axis=1, keepdims=True))
                first = np.flatnonzero(np.diff(owner[starts], prepend=-1))
                shares = language_shares(runs, first)
                gain = np.add.reduceat(fit.max(axis=1), first) / size + np.log(BUCKETS)
                for i, share, more in zip(owner[begin], shares, gain):
                    doc = part[i]
                    evidence[doc] = float(more)
                    best[doc] = model.languages[share.argmax()]
                    score[doc] = min(1.0, share.max())
                    found[doc] = [{"lang": model.languages[k], "share": float(share[k])} for k in np.flatnonzero(share > 0)]
            yield batch.drop(columns="text").assign(lang_pred=best, score=score, languages=found, evidence=evidence)

    return predict


def identify(docs: DataFrame, model: Model, key: str = "doc_id") -> DataFrame:
    """Main language of every whole text and the shares of all it holds.

    Returns ``key``, lang_pred, score (the main language's share), languages
    (lang, share) and evidence: how much likelier the languages make a trigram
    of the text than an even spread over all trigrams, as a mean logarithm.
    Below 0 the text is in none of the languages.  A null text or one without
    letters is ``und`` with score 0, no languages and null evidence.  Under a
    model without languages every text is ``und``, and evidence is 0 if it has
    letters.  Equal shares go to the first language by name.
    """
    kind = dict(docs.dtypes)[key]
    return docs.select(key, F.col("text").cast("string")).mapInPandas(
        _predict(model),
        f"`{key}` {kind}, lang_pred string, score double, languages array<struct<lang:string,share:double>>, evidence double",
    )
