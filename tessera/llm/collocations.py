"""Phrases whose words occur together more often than apart.

Phrases are mined level by level as in SETM.  The occurrences of all frequent
phrases of k words form a relation sorted by place.  Merge-joining it with
itself on adjacent places gives the occurrences of k + 1 words; they are
counted over the corpus, and only those of frequent phrases are stored for the
next level.  Since pieces never leave their document, the join runs inside
chunks of documents, and only one count per chunk and distinct phrase is
shuffled, so a very frequent phrase costs no more than others.  The counts
travel as packed arrays, since most phrases are rare and told apart by little
more than their hash.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.chunks import pack, pack_sorted, read_totals, unpack, unpack_sorted, with_totals
from tessera.llm.words import BASE, SLICE_BYTES, byte_codes, hash_spans, mix
from tessera.session import run_dir

CHUNK_BYTES = 12 << 20
PIECE_ENDS = b".,;:!?\n\v\f\r"
BLANKS = b" \t"
UNKNOWN = "und"

CORPUS = "chunk long, lang string, words long, data binary"
# Places of the occurrences, in order, and the number of each one's phrase; the
# phrases' hashes and corpus-wide counts, and which of them this chunk reports.
RELATION = "chunk long, places binary, phrases binary, keys binary, totals binary, reported binary"
PHRASES = "lang string, phrase string, a long, cuts array<struct<l: long, r: long>>, key long, head long, tail long"


def byte_set(members: bytes) -> np.ndarray:
    """Which of the 256 bytes are members."""
    return np.isin(np.arange(256), np.frombuffer(members, np.uint8))


def word_places(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]]:
    """Slices of a text with the starts, ends and places of their words, and
    where each slice begins.  Places rise by one from word to word, and by more
    where a piece ends in between."""
    ends_piece, blank = byte_set(PIECE_ENDS), byte_set(BLANKS)
    begin, place = 0, 0
    while begin < len(data):
        # Cut where a line ends, so no piece is torn.
        stop = data.find(b"\n", begin + SLICE_BYTES) + 1 or len(data)
        part = np.frombuffer(data, np.uint8, stop - begin, begin)
        breaks = ends_piece[part]
        edges = np.flatnonzero(np.diff(~(breaks | blank[part]), prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        places = place + np.arange(len(starts)) + np.cumsum(breaks)[starts]
        yield part, starts, ends, places, begin
        place += len(starts) + int(np.count_nonzero(breaks)) + 1
        begin = stop


def _pack_corpus(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    texts, held = {}, 0

    def chunks():
        for lang, parts in texts.items():
            data = b"\n".join(parts)
            words = sum(len(starts) for _, starts, *_ in word_places(data))
            yield pd.DataFrame([(uuid.uuid4().int >> 65, lang, words, zstandard.ZstdCompressor(level=3).compress(data))], columns=["chunk", "lang", "words", "data"])

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            texts.setdefault(lang, []).append(text.encode("utf-8", "surrogatepass").lower())
            held += len(text)
            if held >= CHUNK_BYTES:
                yield from chunks()
                texts, held = {}, 0
    yield from chunks()


def word_occurrences(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of a chunk's words, the number of each one's word, and the
    words' hashes, which differ between languages."""
    codes, salt = byte_codes(fold=False), mix(np.array([zlib.crc32(row.lang.encode())], np.uint64))
    places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for part, starts, ends, at, _ in word_places(zstandard.ZstdDecompressor().decompress(row.data)):
        places.append(at)
        hashes.append(hash_spans(part, starts, ends, codes))
    keys, phrases = np.unique(mix(np.concatenate(hashes) ^ salt), return_inverse=True)
    return np.concatenate(places), phrases, keys


def read_relation(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places, phrase numbers and phrase hashes of a stored relation."""
    return unpack_sorted(row.places).astype(np.int64), unpack(row.phrases, np.uint32).astype(np.int64), unpack(row.keys, np.uint64)


def longer_occurrences(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge-join a relation with itself: two phrases at adjacent places form
    one that is a word longer."""
    places, phrases, keys = read_relation(row)
    first = np.flatnonzero(np.diff(places) == 1)
    pairs, index = np.unique(phrases[first] << 32 | phrases[first + 1], return_inverse=True)
    joined = mix(keys[pairs >> 32] * np.uint64(BASE) + keys[pairs & 0xFFFFFFFF])
    return places[first], index, joined


def _counter(occurrences):
    def count(row) -> tuple[np.ndarray, np.ndarray]:
        _, phrases, keys = occurrences(row)
        by = np.argsort(keys)
        return keys[by], np.bincount(phrases, minlength=len(keys))[by]

    return count


def _keeper(occurrences):
    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                places, phrases, keys = occurrences(row)
                answers = read_totals(row.totals).astype(np.int64)
                frequent, answers = np.argsort(keys)[answers > 0], answers[answers > 0]
                if not len(frequent):
                    continue
                # Small numbers for the common ones take less room.
                common = np.argsort(-answers, kind="stable")
                frequent, answers = frequent[common], answers[common]
                number = np.full(len(keys), -1)
                number[frequent] = np.arange(len(frequent))
                kept = number[phrases] >= 0
                yield pd.DataFrame(
                    {
                        "chunk": [row.chunk],
                        "places": [pack_sorted(places[kept].astype(np.uint64))],
                        "phrases": [pack(number[phrases[kept]].astype(np.uint32))],
                        "keys": [pack(keys[frequent])],
                        "totals": [pack(answers >> 1)],
                        "reported": [pack((answers & 1).astype(np.uint8))],
                    }
                )

    return keep


def frequent_relation(rows: DataFrame, occurrences, least: int, words: int) -> DataFrame:
    """The occurrences that chunks hold of phrases found ``least`` times or
    more in the corpus of ``words`` words."""

    def answer(totals: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Twice the count, plus one for the chunk that reports the phrase;
        nothing for rare phrases."""
        return np.where(totals >= least, 2 * totals + first, 0).astype(np.uint64)

    # At most one phrase, a key of eight bytes, begins at each word.
    counted = with_totals(rows.drop("totals", "reported"), _counter(occurrences), 8 * words, answer)
    return counted.mapInPandas(_keeper(occurrences), RELATION)


def _reporter(longest: int):
    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                yield pd.DataFrame(reported_phrases(row, longest), columns=["lang", "phrase", "a", "cuts", "key", "head", "tail"])

    return report


def reported_phrases(row, longest: int) -> list[tuple]:
    """Rows of the phrases of two words or more that a chunk reports.  Every
    part of a frequent phrase is frequent, so its count is at hand."""
    levels = {}
    for size in range(1, longest + 1):
        stored = getattr(row, f"r{size}")
        if stored is not None:
            places, phrases, keys = read_relation(SimpleNamespace(**stored))
            levels[size] = places, phrases, keys.view(np.int64), unpack(stored["totals"], np.int64), unpack(stored["reported"], np.uint8)
    data = zstandard.ZstdDecompressor().decompress(row.data)
    spans = [(at, starts + begin, ends + begin) for _, starts, ends, at, begin in word_places(data)]
    word_at, starts, ends = (np.concatenate(x) for x in zip(*spans)) if spans else (np.zeros(0, np.int64),) * 3

    def look_up(size, at, what):
        places, phrases, *values = levels[size]
        return values[what][phrases[np.searchsorted(places, at)]]

    out = []
    for size in range(2, longest + 1):
        if size not in levels:
            break
        places, phrases, keys, totals, reported = levels[size]
        numbers, first = np.unique(phrases, return_index=True)
        mine = reported[numbers] > 0
        numbers, at = numbers[mine], places[first[mine]]
        cuts = [(look_up(k, at, 1), look_up(size - k, at + k, 1)) for k in range(1, size)]
        head, tail = look_up(size - 1, at, 0), look_up(size - 1, at + 1, 0)
        word = np.searchsorted(word_at, at)
        for i, number in enumerate(numbers):
            words = [data[starts[w] : ends[w]] for w in range(word[i], word[i] + size)]
            phrase = b" ".join(words).decode("utf-8", "replace")
            sides = [{"l": int(l[i]), "r": int(r[i])} for l, r in cuts]
            out.append((row.lang, phrase, int(totals[number]), sides, int(keys[number]), int(head[i]), int(tail[i])))
    return out


def frequent_phrases(docs: DataFrame, least: int = 30, longest: int = 4, percent: int = 80) -> DataFrame:
    """Phrases of 2 to ``longest`` words that occur ``least`` times or more.

    Texts are lower-cased (A-Z), cut into pieces at ``.,;:!?`` and line ends,
    and pieces into words at spaces and tabs.  Each language (null: ``und``) is
    counted by itself; overlapping occurrences all count.  Returns lang,
    phrase, a (its count), l and r (counts of its two parts), n (words of the
    language) and score: ``floor(2000000 a / (l + r))`` at the cut where that
    is lowest, the earliest of equals.  A phrase is left out if a longer one
    that contains it occurs ``percent`` per cent as often.  A null text is
    empty; repeated rows all count; other columns are ignored.  Phrases are
    told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "phrases")

    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tables = []

    def store(df: DataFrame, name: str) -> DataFrame:
        """Store one row per chunk, bucketed, so that joining relations of the
        same chunks moves none of them."""
        tables.append(f"{folder.rsplit('/', 1)[1]}_{name}".replace("-", "_"))
        writer = df.write.option("compression", "uncompressed").option("path", f"{folder}/{name}")
        writer.bucketBy(buckets, "chunk").saveAsTable(tables[-1])
        return spark.table(tables[-1])

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("string")).where("text is not null")
    corpus = store(texts.mapInPandas(_pack_corpus, CORPUS), "corpus")
    size_in_words = corpus.agg(F.sum("words")).first()[0] or 0
    levels = [store(frequent_relation(corpus, word_occurrences, least, size_in_words), "1")]
    for size in range(2, longest + 1):
        levels.append(store(frequent_relation(levels[-1], longer_occurrences, least, size_in_words), str(size)))

    joined = corpus.select("chunk", "lang", "data")
    for size, level in enumerate(levels, 1):
        columns = [c for c in level.columns if c != "chunk"]
        joined = joined.join(level.select("chunk", F.struct(*columns).alias(f"r{size}")), "chunk", "left")
    joined.mapInPandas(_reporter(longest), PHRASES).write.parquet(f"{folder}/found")
    found = spark.read.schema(PHRASES).parquet(f"{folder}/found")
    words = spark.read.schema(CORPUS).parquet(f"{folder}/corpus").groupBy("lang").agg(F.sum("words").alias("n"))
    for table in tables:
        # Only the catalog's entry goes; the files are external.
        spark.sql(f"DROP TABLE {table}")

    parts = found.select(F.explode(F.array("head", "tail")).alias("key"), "a").groupBy("key").agg(F.max("a").alias("longer"))
    exact = "cast({} as decimal(20, 0))".format
    # Cuts come in order, so the smallest struct is the earliest lowest cut.
    scored = f"transform(cuts, (c, k) -> struct(2000000BD * {exact('a')} div ({exact('c.l')} + {exact('c.r')}) as score, k, c.l, c.r))"
    return (
        found.join(parts, "key", "left")
        .where(F.expr(f"longer is null or 100BD * {exact('longer')} < {percent}BD * {exact('a')}"))
        .join(words, "lang")
        .withColumn("cut", F.array_min(F.expr(scored)))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )


def top_phrases(docs: DataFrame, top: int = 2000, **settings) -> DataFrame:
    """The ``top`` phrases of each language: by score, then count, then text."""
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = frequent_phrases(docs, **settings).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
