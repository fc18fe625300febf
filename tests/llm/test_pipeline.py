"""Stages of the corpus pipeline on small corpora.

All texts and credentials are made up for the tests.
"""

import random

import pytest

import corpus_pipeline

# Extra columns are named like those that the stages add on their own.
COLUMNS = "doc_id long, text string, lang string, source string, findings string, size string, root string, component_id string"


def words(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


def corpus(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", f"f{i}", "big", "r", "c") for i, t in texts.items()], COLUMNS)


def run(stage, spark, texts, folder=""):
    docs = corpus(spark, texts)
    got = stage(spark, docs, folder)
    assert got.columns == docs.columns
    rows = got.collect()
    assert all((r.findings, r["size"], r.root, r.component_id) == (f"f{r.doc_id}", "big", "r", "c") for r in rows)
    assert len(rows) == len({r.doc_id for r in rows})
    return {r.doc_id: r.text for r in rows}


def test_one_document_of_each_group_stays(spark):
    text = words(1, 200)
    near = text[:100] + ["new"] + text[101:]
    half = text[:100] + words(2, 100)
    texts = {3: " ".join(text), 4: " ".join(near), 5: " ".join(text), 6: " ".join(half), 7: None, 8: "", 9: None}
    kept = run(corpus_pipeline.drop_near_copies, spark, texts)
    assert kept == {i: t for i, t in texts.items() if i not in (4, 5)}


def test_documents_with_benchmark_items_go(spark, scratch):
    item = words(3, 30)
    spark.createDataFrame([(1, " ".join(item)), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean, edited = words(4, 200), item[:15] + ["other"] + item[16:]
    texts = {1: " ".join(clean), 2: " ".join(clean[:50] + item + clean[50:]), 3: " ".join(clean[:9] + edited), 4: " ".join(item[:10] + clean), 5: None}
    assert set(run(corpus_pipeline.drop_benchmark_leaks, spark, texts, scratch)) == {1, 4, 5}


def test_secrets_are_blanked_and_the_rest_stays(spark):
    key = "AKIA" + "Z9" * 8
    texts = {
        1: f"é😀 before {key} after",
        2: 'set password = "abcdefghijklmnop" and 0123456789abcdef0123',
        3: "token=0123456789abcdef0123 end",  # one finding inside another
        4: "the password is not here",
        5: None,
        6: "",
        7: key,
    }
    mark = corpus_pipeline.REDACTED
    got = run(corpus_pipeline.redact_secrets, spark, texts)
    assert got == texts | {1: f"é😀 before {mark} after", 2: f'set {mark}" and {mark}', 3: f"{mark} end", 7: mark}


def test_all_documents_come_out_in_training_order(spark):
    texts = {i: " ".join(words(i, 1 + i % 7)) for i in range(50)} | {50: None}
    docs = corpus(spark, texts)
    got = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert {r.doc_id: r.text for r in got} == texts and len(got) == len(texts)
    assert all(r["size"] == len((r.text or "").split()) and r.findings == f"f{r.doc_id}" for r in got)
    first = [r.positions[0] if r.positions else 1.0 for r in got]
    assert first == sorted(first) and sum(r.taken for r in got) == pytest.approx(sum(r["size"] for r in got), abs=1)


def test_stages_accept_an_empty_table(spark, scratch):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, corpus(spark, {1: None}).where("doc_id > 1"), scratch).count() == 0
