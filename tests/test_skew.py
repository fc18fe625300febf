"""Joins that split the rows of hot keys."""

import pytest
from compare import _key
from pyspark.sql import functions as F

from tessera.operators import skew


@pytest.fixture
def sides(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_ROWS", 100)
    key = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 7 == 0, None).otherwise(F.concat(F.lit("k"), F.col("id") % 1500))
    left = spark.range(9000).select(key.alias("song"), (F.col("id") % 2).alias("part"), "id")
    right = spark.createDataFrame([("hot", 0, "a"), ("hot", 0, "b"), ("k1", 1, "c"), (None, 0, "d"), ("none", 0, "e")], "song string, part long, name string")
    return left, right


@pytest.mark.parametrize("how", ["inner", "left"])
def test_split_join_equals_join(sides, how):
    left, right = sides
    rows = lambda df: sorted(map(tuple, df.collect()), key=_key)
    assert rows(skew.split_join(left, right, ["song", "part"], how)) == rows(left.join(right, ["song", "part"], how))
    with pytest.raises(ValueError):
        skew.split_join(left, right, ["song"], "right")


def test_a_hot_key_is_dealt_over_tasks(spark, sides, monkeypatch):
    left, right = sides
    monkeypatch.setattr(skew, "HOT_ROWS", 1000)
    assert skew.hot_keys(left, ["song"]) == [spark.range(1).select(F.xxhash64(F.lit("hot"))).first()[0]]
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        sizes = lambda df: [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
        assert max(sizes(left.join(right, ["song"], "left"))) > 6000
        assert max(sizes(skew.split_join(left, right, ["song"], "left"))) < 3000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_empty_sides(spark, sides):
    left, right = sides
    assert skew.split_join(left.limit(0), right, ["song"]).count() == 0
    assert skew.split_join(left, right.limit(0), ["song"], "left").count() == 9000
