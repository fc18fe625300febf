"""Scoring documents with a hidden Markov language model.

Latent states move from word to word and emit word classes (groups of words
with the same ending); a class emits its words by their corpus counts.  States
settle on what sets texts apart, such as language or register.  Baum-Welch
training aggregates expected counts over all partitions in every pass.  The
score of a text is its exact log10 probability from the scaled forward
recursion, summed over all state sequences, including the end of the text.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.chunks import chunk_texts, pack, read_totals, store_chunks, unpack, with_totals
from tessera.llm.words import byte_codes, hash_spans, slices, word_bytes, word_spans
from tessera.session import run_dir

STATES = 8
CLASSES = 2048
END, PAD = CLASSES, CLASSES + 1
ENDING = 3  # bytes of a word that decide its class
RUN = 64  # words per run in training
BATCH = 4096  # runs at a time
FIRST_STEPS = 20  # passes over one chunk for a first guess
FIRST_WORDS = 500_000  # words that are enough for it
PASSES = 4  # passes over the whole corpus
ADD = 0.1  # added to every count

CODED = (
    "first_id long, doc_ids array<long>, held_out array<boolean>, n_words array<int>, n_known array<int>, "
    "count_logs array<double>, classes binary, class_tokens binary, class_words binary"
)
SCORES = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


class Model(NamedTuple):
    start: np.ndarray  # state before the first word of a text
    rest: np.ndarray  # state before a later run
    move: np.ndarray  # state x state
    emit: np.ndarray  # class x state; PAD is certain in every state


def is_held_out(doc_id: int) -> bool:
    """A tenth of all documents, by a checksum of their id."""
    return zlib.crc32(str(doc_id).encode()) % 10 == 0


def word_codes(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Word hashes, word classes and words per text, for some texts at a time."""
    codes, inside = byte_codes(), word_bytes()
    for a, b in slices(texts):
        data, starts, ends, begins = word_spans(texts[a:b], inside)
        ending = hash_spans(data, np.maximum(starts, ends - ENDING), ends, codes)
        yield hash_spans(data, starts, ends, codes), (ending % np.uint64(CLASSES)).astype(np.uint16), np.diff(begins)


def _coding(held_out: Callable[[int], bool]):
    def coded(row):
        parts = list(word_codes(chunk_texts(row.sizes, row.data)))
        hashes, classes, sizes = (np.concatenate(x) for x in zip(*parts))
        held = np.fromiter(map(held_out, row.doc_ids), bool, len(row.doc_ids))
        words, index = np.unique(hashes, return_inverse=True)
        counts = np.bincount(index, np.repeat(~held, sizes), len(words))
        return words, index, counts, classes, sizes, held

    def keys_of(row):
        words, _, counts, *_ = coded(row)
        return words, counts

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                words, index, counts, classes, sizes, held = coded(row)
                totals = read_totals(row.totals).astype(float)
                ends = np.append(0, np.cumsum(sizes))
                sums = lambda x: np.diff(np.append(0.0, np.cumsum(x))[ends])
                # A word's shares over all chunks add up to 1, so this counts
                # every distinct word of the training texts once.
                share = counts / np.maximum(totals, 1)
                word_class = np.zeros(len(words), np.int64)
                word_class[index] = classes
                tokens = np.bincount(word_class, counts, CLASSES + 1)
                tokens[END] = (~held).sum()
                yield pd.DataFrame(
                    {
                        "first_id": [row.doc_ids.min()],
                        "doc_ids": [row.doc_ids],
                        "held_out": [held],
                        "n_words": [sizes.astype(np.int32)],
                        "n_known": [sums(totals[index] > 0).astype(np.int32)],
                        "count_logs": [sums(np.log10(totals + ADD)[index])],
                        "classes": [pack(classes)],
                        "class_tokens": [tokens.tobytes()],
                        "class_words": [np.bincount(word_class, share, CLASSES + 1).tobytes()],
                    }
                )

    return keys_of, code


def sum_arrays(rows: DataFrame, make: Callable[[pd.DataFrame], np.ndarray], size: int) -> np.ndarray:
    """Add up an array of fixed size over all rows, in the tasks first."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size)
        for batch in batches:
            total += make(batch)
        yield pd.DataFrame({"cell": np.arange(size), "value": total})

    # Rounding before the sum makes it independent of the order of tasks.
    value = F.sum(F.round("value", 6).cast("decimal(30,6)")).cast("double").alias("value")
    sums = rows.mapInPandas(add, "cell int, value double").groupBy("cell").agg(value).toPandas()
    out = np.zeros(size)
    out[sums["cell"]] = sums["value"]
    return out


def text_runs(classes: np.ndarray, n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes of all texts, each closed by END, as runs of ``RUN`` (one per
    column, filled up with PAD), with the text and place of each run."""
    sizes = n_words.astype(np.int64) + 1
    ends = np.cumsum(sizes)
    tokens = np.full(ends[-1], END, np.int64)
    words = np.ones(len(tokens), bool)
    words[ends - 1] = False
    tokens[words] = classes
    count = -(-sizes // RUN)
    text = np.repeat(np.arange(len(sizes)), count)
    place = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    at = (ends - sizes)[text] + place * RUN + np.arange(RUN)[:, None]
    return np.where(at < ends[text], tokens[np.minimum(at, len(tokens) - 1)], PAD), text, place


def expected_counts(model: Model, runs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Forward-backward over some runs: expected starts, moves and emissions,
    in one flat array."""
    seen = model.emit[runs]
    scale = np.empty((*runs.shape, 1), np.float32)
    ahead = np.empty((len(runs) + 1, runs.shape[1], STATES), np.float32)
    ahead[0] = np.where(first[:, None], model.start, model.rest)
    for t in range(len(runs)):
        now = (ahead[t] @ model.move) * seen[t]
        scale[t] = now.sum(axis=1, keepdims=True)
        ahead[t + 1] = now / scale[t]
    behind = np.ones((runs.shape[1], STATES), np.float32)
    moves = np.zeros((STATES, STATES))
    for t in reversed(range(len(runs))):
        state = ahead[t + 1] * behind
        after = seen[t] * behind / scale[t]
        moves += ahead[t].T @ np.where((runs[t] != PAD)[:, None], after, 0)
        behind = after @ model.move.T
        seen[t] = state
    begin = ahead[0] * behind
    emits = np.stack([np.bincount(runs.ravel(), seen[:, :, k].ravel(), PAD + 1) for k in range(STATES)], axis=1)
    return np.concatenate([begin[first].sum(0), begin[~first].sum(0), (moves * model.move).ravel(), emits.ravel()])


COUNTS = STATES * (2 + STATES + PAD + 1)


def chunk_counts(model: Model, classes: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Expected counts over all texts of a chunk."""
    runs, _, place = text_runs(classes, n_words)
    total = np.zeros(COUNTS)
    for i in range(0, runs.shape[1], BATCH):
        total += expected_counts(model, runs[:, i : i + BATCH], place[i : i + BATCH] == 0)
    return total


def fit(counts: np.ndarray) -> Model:
    """The model that expected counts imply; nothing gets probability 0."""
    start, rest, move, emit = np.split(counts, np.cumsum([STATES, STATES, STATES**2]))
    share = lambda x, axis: (x / x.sum(axis=axis, keepdims=True)).astype(np.float32)
    emit = emit.reshape(PAD + 1, STATES)[:PAD]
    emit = share(emit + ADD * (emit.sum(axis=1, keepdims=True) + ADD) / (emit.sum() + 1), 0)
    return Model(
        share(start + ADD, 0),
        share(rest + ADD, 0),
        share(move.reshape(STATES, STATES) + ADD, 1),
        np.concatenate([emit, np.ones((1, STATES), np.float32)]),
    )


def first_guess(class_tokens: np.ndarray) -> Model:
    """States that stay put and emit the corpus's classes, randomly weighted."""
    weight = np.exp(np.random.default_rng(5).normal(size=(PAD, STATES)))
    emit = np.concatenate([(class_tokens[:, None] + ADD) * weight, np.zeros((1, STATES))])
    even = np.ones(STATES)
    return fit(np.concatenate([even, even, (np.eye(STATES) * 100 + 1).ravel(), emit.ravel()]))


def training_texts(row) -> tuple[np.ndarray, np.ndarray]:
    """Classes and words per text of a coded chunk's training texts."""
    train = ~np.asarray(row.held_out, bool)
    return unpack(row.classes, np.uint16)[np.repeat(train, row.n_words)], row.n_words[train]


def train(coded: DataFrame, class_tokens: np.ndarray) -> Model:
    """Baum-Welch training on all training texts.  Passes over a single chunk
    give the first guess; the model itself comes from the whole corpus.  That
    chunk is the first with ``FIRST_WORDS`` words to train on, or else the one
    with most."""
    model = first_guess(class_tokens)

    def improve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                classes, n_words = training_texts(row)
                guess = model
                total = np.zeros(COUNTS)
                for _ in range(FIRST_STEPS if len(n_words) else 0):
                    total = chunk_counts(guess, classes, n_words)
                    guess = fit(total)
                yield pd.DataFrame({"counts": [total.tobytes()]})

    if not class_tokens.any():
        return model
    used = coded.select("held_out", "n_words", "classes")
    sizes = F.zip_with("held_out", "n_words", lambda held, n: F.when(held, 0).otherwise(n + 1))
    words = F.least(F.aggregate(sizes, F.lit(0).cast("long"), lambda a, n: a + n), F.lit(FIRST_WORDS))
    one = coded.orderBy(words.desc(), "first_id").limit(1).select(*used.columns).mapInPandas(improve, "counts binary").first()
    model = fit(np.frombuffer(one.counts))
    for _ in range(PASSES):
        now = model

        def count(batch: pd.DataFrame) -> np.ndarray:
            total = np.zeros(COUNTS)
            for row in batch.itertuples(index=False):
                classes, n_words = training_texts(row)
                if len(n_words):
                    total += chunk_counts(now, classes, n_words)
            return total

        model = fit(sum_arrays(used, count, COUNTS))
    return model


def text_scores(model: Model, classes: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Exact log10 probability of each text's classes and its end.

    Every run is condensed to the matrix that carries the state before it to
    the state after it, so long texts are as parallel as short ones; chaining
    a text's matrices completes the forward recursion."""
    runs, text, place = text_runs(classes, n_words)
    count = runs.shape[1]
    carry = np.empty((count, STATES, STATES), np.float32)
    logs = np.zeros(count)
    for i in range(0, count, BATCH):
        part = runs[:, i : i + BATCH]
        now = np.broadcast_to(np.eye(STATES, dtype=np.float32), (part.shape[1], STATES, STATES))
        for step in part:
            now = (now.reshape(-1, STATES) @ model.move).reshape(now.shape) * model.emit[step][:, None, :]
            top = now.max(axis=(1, 2), keepdims=True)
            now = now / top
            logs[i : i + BATCH] += np.log10(top[:, 0, 0])
        carry[i : i + BATCH] = now
    score = np.zeros(len(n_words))
    state = np.repeat(model.start[None].astype(float), len(n_words), axis=0)
    order = np.argsort(place, kind="stable")
    bounds = np.searchsorted(place[order], np.arange(place.max() + 2))
    for a, b in zip(bounds, bounds[1:]):
        now = order[a:b]
        new = np.einsum("sk,skl->sl", state[text[now]], carry[now])
        total = new.sum(axis=1, keepdims=True)
        score[text[now]] += np.log10(total[:, 0]) + logs[now]
        state[text[now]] = new / total
    return score


def score_documents(docs: DataFrame, held_out: Callable[[int], bool] = is_held_out) -> DataFrame:
    """Log10 probability of every whole text under a model of the others.

    Words are separated by blanks, A-Z equal a-z, and every text ends with an
    end token, which counts as one.  The model learns from all documents that
    ``held_out`` does not name.  Returns doc_id, held_out, n_tokens, n_known
    (tokens the training texts hold), train_tokens, base_score (by corpus
    counts alone) and score.  A null or empty text is just its end; repeated
    rows each count and are each scored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "lm")
    keys_of, code = _coding(held_out)
    with_totals(store_chunks(docs, f"{folder}/chunks"), keys_of).select("doc_ids", "sizes", "data", "totals").mapInPandas(
        code, CODED
    ).write.option("compression", "uncompressed").parquet(f"{folder}/coded")
    coded = spark.read.parquet(f"{folder}/coded")

    def stats(batch: pd.DataFrame) -> np.ndarray:
        return sum(np.concatenate([np.frombuffer(a), np.frombuffer(b)]) for a, b in zip(batch["class_tokens"], batch["class_words"]))

    tokens, words = np.split(sum_arrays(coded.select("class_tokens", "class_words"), stats, 2 * (CLASSES + 1)), 2)
    words = np.round(words)
    words[END] = min(1, tokens[END])
    model = train(coded, tokens)

    # A word's probability is its class's times its share (count + ADD) / size.
    size = tokens + ADD * (words + 1)
    size[END] = 1
    emit = model.emit.copy()
    emit[:PAD] /= size[:, None]
    scaled = model._replace(emit=emit)
    train_tokens = int(round(tokens.sum()))
    whole = np.log10(train_tokens + ADD * (words.sum() + 1))
    end_log = np.log10(tokens[END] + ADD)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                n_tokens = row.n_words.astype(np.int64) + 1
                yield pd.DataFrame(
                    {
                        "doc_id": row.doc_ids,
                        "held_out": row.held_out,
                        "n_tokens": n_tokens,
                        "n_known": row.n_known.astype(np.int64) + int(words[END]),
                        "train_tokens": train_tokens,
                        "base_score": row.count_logs + end_log - n_tokens * whole,
                        "score": row.count_logs + text_scores(scaled, unpack(row.classes, np.uint16), row.n_words),
                    }
                )

    return coded.select("doc_ids", "held_out", "n_words", "n_known", "count_logs", "classes").mapInPandas(score, SCORES)
