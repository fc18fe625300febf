import random

import numpy as np
import pytest

from tessera.operators.percentiles import (
    approx_weighted_percentiles,
    cumulative_share,
    plain_percentiles,
    weighted_percentiles,
    weighted_percentiles_small_groups,
)

PERCENTS = [5, 10, 15, 20, 50, 100]

# Vectors for the knot-interpolation definition, worked out by hand.
VECTORS = [
    ([(10, 1), (20, 3), (40, 6)], [10, 10, 11.6667, 13.3333, 23.3333, 40]),
    ([(10, 1), (15, 0), (20, 3), (40, 6)], [10, 15, 15.8333, 16.6667, 23.3333, 40]),
    ([(10, 1), (20, 1), (20, 8)], [10, 10, 15, 20, 20, 20]),
    ([(10, 1), (20, 9)], [10, 10, 10.5556, 11.1111, 14.4444, 20]),
]


def brute_force_weighted(rows, p):
    """Brute force: every row a knot, in (value nulls last, weight) order."""
    if any(w is None for _, w in rows):
        return None
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0] if r[0] is not None else 0, r[1]))
    tw = sum(w for _, w in rows)
    if tw == 0:
        return None
    cw, knots = 0, []
    for v, w in rows:
        cw += w
        knots.append((100 * cw, v))
    target = p * tw
    lower = None
    for i, (pos, v) in enumerate(knots):
        if pos <= target:
            lower = i
    if lower is None:
        return knots[0][1]
    pos0, v0 = knots[lower]
    if pos0 == target or lower == len(knots) - 1:
        return v0
    pos1, v1 = knots[lower + 1]
    if v0 is None or v1 is None:
        return None
    return v0 + (v1 - v0) * (target - pos0) / (pos1 - pos0)


def _frame(spark, groups):
    rows = [(g, None if v is None else float(v), w) for g, rs in groups.items() for v, w in rs]
    return spark.createDataFrame(rows, "g string, v double, w long")


def test_vectors(spark):
    groups = {str(i): rows for i, (rows, _) in enumerate(VECTORS)}
    out = weighted_percentiles(_frame(spark, groups), ["g"], "v", "w", PERCENTS).collect()
    got = {r["g"]: [r[f"p{p}"] for p in PERCENTS] for r in out}
    for i, (_, expected) in enumerate(VECTORS):
        assert got[str(i)] == pytest.approx(expected, abs=1e-4)


def _random_groups(seed, n_groups=60):
    rnd = random.Random(seed)
    groups = {}
    for g in range(n_groups):
        n = rnd.randint(1, 30)
        rows = []
        for _ in range(n):
            v = rnd.choice([None, 0.0, -3.5, 7.0, 7.0, round(rnd.uniform(0, 100), 2), rnd.uniform(1e-3, 1e6)])
            w = rnd.choice([0, 1, 1, 2, 5, rnd.randint(0, 1000)])
            rows.append((v, w))
        if g % 17 == 0:
            rows.append((1.0, None))
        if g % 13 == 0:
            rows = [(v, 0) for v, _ in rows]
        groups[f"g{g}"] = rows
    return groups


def test_matches_brute_force(spark):
    groups = _random_groups(7)
    out = weighted_percentiles(_frame(spark, groups), ["g"], "v", "w", PERCENTS).collect()
    assert len(out) == len(groups)
    for r in out:
        for p in PERCENTS:
            exp = brute_force_weighted(groups[r["g"]], p)
            got = r[f"p{p}"]
            if exp is None:
                assert got is None, (r["g"], p)
            else:
                assert got == pytest.approx(exp, rel=1e-9, abs=1e-9), (r["g"], p)


def test_null_group_key_kept(spark):
    df = spark.createDataFrame([(None, 1.0, 1), (None, 2.0, 1), ("a", 3.0, 2)], "g string, v double, w long")
    out = {r["g"]: r["p50"] for r in weighted_percentiles(df, ["g"], "v", "w", [50]).collect()}
    assert out == {None: 1.0, "a": 3.0}


def test_approx_within_bounds(spark):
    groups = _random_groups(11, 80)
    out = approx_weighted_percentiles(_frame(spark, groups), ["g"], "v", "w", [5, 10, 15, 20]).collect()
    for r in out:
        for p in [5, 10, 15, 20]:
            exact = brute_force_weighted(groups[r["g"]], p)
            got = r[f"p{p}"]
            if exact is None:
                assert got is None
                continue
            lo = brute_force_weighted(groups[r["g"]], p - 1)
            hi = brute_force_weighted(groups[r["g"]], p + 1)
            inside = lo is not None and hi is not None and min(lo, hi) - 1e-9 <= got <= max(lo, hi) + 1e-9
            close = abs(got - exact) <= 0.01 * abs(exact) + 1e-12
            assert inside or close, (r["g"], p, got, exact)


def test_plain_percentiles_match_numpy(spark):
    rnd = random.Random(3)
    groups = {f"g{i}": [rnd.choice([None, rnd.uniform(-5, 50), 3.0]) for _ in range(rnd.randint(1, 25))] for i in range(40)}
    groups["empty"] = [None, None]
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, v double")
    ps = [5, 10, 15, 20, 50]
    out = plain_percentiles(df, ["g"], "v", ps).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = [v for v in groups[r["g"]] if v is not None]
        for p in ps:
            if not vals:
                assert r[f"p{p}"] is None
            else:
                assert r[f"p{p}"] == pytest.approx(float(np.percentile(vals, p)), rel=1e-9, abs=1e-9)


def test_cumulative_share(spark):
    df = spark.createDataFrame(
        [("a", "c1", 40.0, 6), ("a", "c2", 10.0, 1), ("a", "c3", 20.0, 3), ("a", "c4", None, 2), ("b", "c5", 1.0, 0)],
        "g string, cell string, v double, w long",
    )
    out = {r["cell"]: r["cum_share"] for r in cumulative_share(df, ["g"], "v", "w", ["cell"]).collect()}
    assert out["c2"] == pytest.approx(100 / 12)
    assert out["c3"] == pytest.approx(400 / 12)
    assert out["c1"] == pytest.approx(1000 / 12)
    assert out["c4"] == pytest.approx(100.0)
    assert out["c5"] is None


def test_non_finite_values_sort_like_spark(spark):
    inf = float("inf")
    df = spark.createDataFrame([("a", -inf, 2), ("a", 1.0, 1), ("a", inf, 1), ("b", 1e-320, 1), ("b", -0.0, 1)], "g string, v double, w long")
    out = {r.g: r for r in weighted_percentiles(df, ["g"], "v", "w", [5, 100]).collect()}
    assert out["a"].p5 == -inf and out["a"].p100 == inf
    assert out["b"].p5 == 0.0 and out["b"].p100 == 1e-320


def test_properties_partitioning_and_monotone(spark):
    groups = _random_groups(23, 40)
    df = _frame(spark, groups)
    ps = [1, 5, 10, 15, 20, 35, 50, 75, 99, 100]
    a = {r.g: [r[f"p{p}"] for p in ps] for r in weighted_percentiles(df, ["g"], "v", "w", ps).collect()}
    b = {r.g: [r[f"p{p}"] for p in ps] for r in weighted_percentiles(df.repartition(7, "v"), ["g"], "v", "w", ps).collect()}
    assert a == b
    for g, vals in a.items():
        finite = [v for v in vals if v is not None]
        if len(finite) == len(vals):
            assert all(x <= y + 1e-9 for x, y in zip(finite, finite[1:])), (g, vals)


def test_small_groups_form_gives_the_same(spark):
    rng = random.Random(5)
    rows = [(g, rng.choice([None, 1.0, 2.0, 2.5, 7.0]), rng.choice([0, 1, 3])) for g in range(40) for _ in range(rng.randint(1, 9))]
    rows += [(None, 3.0, 1), (99, 1.0, None), (99, 2.0, 4), (98, 5.0, 0)]
    df = spark.createDataFrame(rows, "g int, v double, w int")
    one = weighted_percentiles(df, ["g"], "v", "w", PERCENTS).collect()
    two = weighted_percentiles_small_groups(df, ["g"], "v", "w", PERCENTS).collect()
    rounded = lambda rows: sorted((str([x if x is None else round(x, 9) for x in r]) for r in rows))
    assert rounded(one) == rounded(two)


@pytest.mark.parametrize("form", [weighted_percentiles, weighted_percentiles_small_groups, approx_weighted_percentiles])
def test_negative_weight_fails(spark, form):
    df = spark.createDataFrame([(1, 1.0, 2), (1, 2.0, -1)], "g int, v double, w int")
    with pytest.raises(Exception, match="negative weight"):
        form(df, ["g"], "v", "w", [50]).collect()
