"""Phrases, fingerprints and conversation starts against brute force.

All texts and chat turns below are made up for the tests.
"""

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tessera.llm import collocations, fingerprints, prefixes

WORDS = re.compile("[^\x20\x09-\x0d]+")
DOCS = "doc_id long, text string, lang string, n long, key long, chunk string"


def phrases_by_counting(rows, least, top):
    found, size = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            size[lang] += len(words)
            found.update((lang, *words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    often = {p: a for p, a in found.items() if a >= least and len(p) > 2}
    inside = lambda p: {(p[0], *p[i : i + k]) for k in range(2, len(p) - 1) for i in range(1, len(p) - k + 1)}
    gone = {q for p, a in often.items() for q in inside(p) if 100 * a >= 80 * found[q]}
    ranked = defaultdict(list)
    for (lang, *words), a in often.items():
        if (lang, *words) not in gone:
            sides = [(found[(lang, *words[:k])], found[(lang, *words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((2000000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(sides))
            ranked[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return {
        (lang, i, text.decode(), -a, left, right, size[lang], -score)
        for lang, found in ranked.items()
        for i, (score, a, text, left, right) in enumerate(sorted(found)[:top], 1)
    }


@pytest.mark.parametrize("chunk_bytes", [12 << 20, 2000])
def test_phrases_match_plain_counts(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(collocations, "CHUNK_BYTES", chunk_bytes)
    rng = random.Random(1)
    often = ["new york city", "à la carte", "x x x x x", "A b. c d", "one\ttwo  three", "end,of,piece"]
    text = lambda: " ".join(rng.choice([*often, "the", "of", f"w{rng.randrange(40)}", "Stop!\n"]) for _ in range(rng.randrange(80)))
    rows = [(text(), rng.choice(["en", "fr", None, "und"])) for _ in range(80)] + [(None, "en"), ("", None), (" \t\n.", "en")] * 2
    rows += [("the same text again " * 10, "en")] * 3 + [("word " * 3000, "fr")]
    docs = spark.createDataFrame([(i, t, lang, 1, 1, "c") for i, (t, lang) in enumerate(rows)], DOCS).repartition(3)
    got = [tuple(r) for r in collocations.top_phrases(docs, top=25, least=10).collect()]
    assert len(got) == len(set(got)) and set(got) == phrases_by_counting(rows, 10, 25)
    assert {r[0] for r in got} == {"en", "fr", "und"}


def test_counts_are_shuffled_packed(spark):
    """No shuffle has a row per phrase: every one moves whole arrays."""
    rows = spark.createDataFrame([], collocations.CORPUS)
    plan = collocations.frequent_relation(rows, collocations.word_occurrences, 2, 1)._jdf.queryExecution().optimizedPlan().toString()
    counts = [line for line in plan.splitlines() if "MapInPandas split" in line]
    assert len(counts) == 1 and "keys#" in counts[0] and "Window" not in plan


def test_no_phrases_without_texts(spark):
    assert collocations.top_phrases(spark.createDataFrame([], DOCS)).count() == 0


def test_near_fingerprints_are_classed(spark, monkeypatch):
    monkeypatch.setattr("tessera.operators.skew.HOT_ROWS", 20)
    rng = random.Random(2)
    prints = []
    for center in [0, rng.getrandbits(128), rng.getrandbits(128)]:
        for _ in range(60):
            # A walk: neighbours are near, the ends of the chain are not.
            center ^= sum(1 << b for b in rng.sample(range(128), rng.randrange(8)))
            prints.append(f"{center:032x}")
    prints += [f"{rng.getrandbits(128):032x}" for _ in range(60)] + prints[:5] + [None, None]
    rows = [(i, p, 7) for i, p in enumerate(prints)]
    rng.shuffle(rows)
    root = {i: i for i, *_ in rows}
    near = [(i, j) for (i, p, _), (j, q, _) in itertools.combinations(rows, 2) if p and q and (int(p, 16) ^ int(q, 16)).bit_count() <= 6]
    for _ in rows:
        for i, j in near:
            root[i] = root[j] = min(root[i], root[j])
    table = spark.createDataFrame(rows, "doc_id long, fingerprint string, slot long")
    assert {r.doc_id: r.class_id for r in fingerprints.near_classes(table).collect()} == root
    assert fingerprints.near_classes(table.limit(0)).count() == 0


def test_links_connect_a_group_without_all_its_pairs():
    rng = np.random.default_rng(3)
    prints = np.zeros((500, 2), np.uint64)
    prints[:, 0] = np.uint64(1) << rng.integers(0, 64, 500).astype(np.uint64)
    groups = np.repeat([0, 1], 250)
    a, b = fingerprints.near_links(groups, np.arange(500), prints, 2)
    assert len(a) < 1500 and ((a < 250) == (b < 250)).all()
    assert set(a) | set(b) == set(range(500))


def test_fingerprints_follow_the_words(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    rng.shuffle(words)
    half = " ".join(words[:200] + [f"v{i}" for i in range(200)])
    texts = [" ".join(words), " ".join(words[::-1]).upper(), half, "other " + " ".join(f"u{i}" for i in range(400)), None, "", " \n"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.f for r in table.select("doc_id", fingerprints.fingerprint("text").alias("f")).orderBy("doc_id").collect()]
    assert got[0] == got[1] and got[4:] == ["0" * 32] * 3
    pairs = spark.createDataFrame([(got[0], got[1]), (got[0], got[2]), (got[0], got[3])], "a string, b string")
    same, edited, other = [r[0] for r in pairs.select(fingerprints.likeness(pairs.a, pairs.b)).collect()]
    assert same == 1 and edited > other + 0.05
    assert edited == pytest.approx(1 - (int(got[0], 16) ^ int(got[2], 16)).bit_count() / 128)


def trie_by_hand(talks):
    members, below = defaultdict(list), defaultdict(set)
    for i, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
    for start in members:
        if start:
            below[start[:-1]].add(start)
    sums = {}
    for start in sorted(members, key=len, reverse=True):
        again = (len(members[start]) - 1) * len(WORDS.findall(start[-1][1])) if start else 0
        sums[start] = sum(sums[s][0] for s in below[start]) or 1, again + sum(sums[s][1] for s in below[start])
    ends = lambda s: ",".join(str(i) for i in sorted(members[s]) if len(talks[i]) == len(s))
    up = lambda s: min(members[s[:-1]]) if s else None
    return {
        (min(m), len(s), up(s), len(m), len(below[s]), *sums[s], hashlib.sha256(ends(s).encode()).hexdigest())
        for s, m in members.items()
    }


@pytest.mark.parametrize("turns", [2, 30])
def test_conversation_starts_match_plain_trie(spark, turns):
    rng = random.Random(turns)
    talks = {}
    for i in rng.sample(range(-100_000, 100_000), 60):
        start = rng.choice(list(talks.values()) or [[]])
        start = start[: rng.randrange(len(start) + 1)]
        talks[i] = start + [(rng.choice(["user", ""]), rng.choice(["a b", "ab", "", "one two three"])) for _ in range(rng.randrange(turns))]
    rows = [(i, t if t else None, role or None, text or None, 5, 5) for i, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "belongs to none", 5, 5)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth long, a long")
    ids = spark.createDataFrame([(i,) for i in talks], "conv_id long")
    got = [tuple(r) for r in prefixes.prefix_trie(table, ids).collect()]
    assert len(got) == len(set(got)) and set(got) == trie_by_hand(talks)
    assert prefixes.prefix_trie(table.limit(0)).count() == 0


def test_many_equal_conversations_end_at_one_node(spark):
    talks = {i * 3001: [("user", "hello there")] for i in range(200)}
    table = spark.createDataFrame([(i, 0, *turns[0]) for i, turns in talks.items()] * 2, "conv_id long, turn long, role string, text string")
    got = {tuple(r) for r in prefixes.prefix_trie(table).collect()}
    assert got == trie_by_hand({i: turns * 2 for i, turns in talks.items()})
