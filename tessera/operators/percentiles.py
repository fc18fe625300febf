"""Running weights and percentiles that scale to groups of any size.

Weighted percentile (as used by the KPI report).  Within a group, rows are
ordered by value (NULL last), ties by weight.  With ``cw_i`` the running weight
and ``tw`` the group total, row ``i`` is a knot at position ``100 * cw_i / tw``.
For a percent ``p`` the lower knot is the last knot at a position ``<= p`` and
the upper knot the next one; the result interpolates linearly between them,
takes the upper value when there is no lower knot and the lower value when
there is no upper knot or the lower knot sits exactly at ``p``.  The result is
NULL when ``tw`` is 0, when a weight is NULL, or when a knot used has a NULL
value.

Why not a plain window over the group: one group (a whole day of the nation)
can hold a large share of all rows, and ``Window.partitionBy(group)`` would
put all of it in one task.  Instead:

1. identical (value, weight) rows collapse into runs (a partial aggregate);
2. values fall into monotone logarithmic bins, so equal values share a bin
   and a group splits into many (group, bin) partitions;
3. per-bin weight totals give each bin its offset (a window over the small
   per-bin table only);
4. a window inside each (group, bin) adds the offset to a local running sum;
5. the knots around each percent are picked with conditional ``max_by`` /
   ``min_by`` aggregates, which combine map-side.

The approximate variant stops after step 3: it keeps two knots per bin (the
first row of the bin and the bin end), so each task reduces its rows to bins
before the shuffle.  Inside a bin the true curve and the approximation both stay
between the bin's smallest and largest value, so the relative error is at most
the bin width.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Relative width of a value bin: exact results use narrow bins (only for
# spreading work), approximate results use the width as their error bound.
EXACT_BIN_WIDTH = 1e-4
APPROX_BIN_WIDTH = 1e-3

_NEG_INF_BIN = -(10**12)
_NEG_BASE = 0
_ZERO_BIN = 10**12
_POS_BASE = 2 * 10**12
_POS_INF_BIN = 2 * 10**12 + 10**11
_NAN_BIN = 2 * 10**12 + 2 * 10**11
_NULL_BIN = 3 * 10**12


def value_bin(v: Column, rel_width: float = EXACT_BIN_WIDTH) -> Column:
    """A LONG bin number that never decreases as the value grows, in Spark's
    sort order: -infinity, negative values, zero, positive values, +infinity,
    NaN, then NULL.  A finite bin spans a factor of ``1 + rel_width`` in
    magnitude (about 14 million bins cover every double of one sign)."""
    step = math.log1p(rel_width)
    pos = F.floor(F.log(v) / F.lit(step))
    neg = F.floor(F.log(-v) / F.lit(step))
    inf = float("inf")
    return (
        F.when(v.isNull(), F.lit(_NULL_BIN))
        .when(F.isnan(v), F.lit(_NAN_BIN))
        .when(v == F.lit(inf), F.lit(_POS_INF_BIN))
        .when(v == F.lit(-inf), F.lit(_NEG_INF_BIN))
        .when(v > 0, F.lit(_POS_BASE) + pos)
        .when(v == 0, F.lit(_ZERO_BIN))
        .otherwise(F.lit(_NEG_BASE) - neg)
        .cast("long")
    )


def _group(keys: Sequence[str]) -> Column:
    """The group keys as one column.  NULL fields inside it match each other
    under plain equality, so a join on it keeps its partitioning for the window
    that follows."""
    return F.struct(*keys).alias("_g")


def _bin_offsets(bins: DataFrame, keys: Sequence[str], order: Sequence[str], weight: str) -> DataFrame:
    """Per bin: weight before it (_boff), group total (_tw) and whether the
    group holds a NULL weight (_bad).  The window runs over bins, not rows."""
    g = Window.partitionBy(*keys)
    before = g.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return bins.select(
        "*",
        F.coalesce(F.sum(weight).over(before), F.lit(0)).alias("_boff"),
        F.coalesce(F.sum(weight).over(g), F.lit(0)).alias("_tw"),
        F.max("_nullw").over(g).alias("_bad"),
    )


def running_weight(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    tiebreak: Sequence[str] = (),
    rel_width: float = EXACT_BIN_WIDTH,
) -> DataFrame:
    """Adds ``_cw`` (running weight through the row, in value-then-weight
    order within its group) and ``_tw`` (the group's total weight) to each row.

    ``_tw`` is NULL for a group holding a NULL weight.
    """
    rows = df.select("*", _group(keys), value_bin(F.col(value), rel_width).alias("_bin"))
    bins = rows.groupBy("_g", "_bin").agg(
        F.coalesce(F.sum(weight), F.lit(0)).alias("_bw"),
        F.max(F.col(weight).isNull()).alias("_nullw"),
    )
    bins = _bin_offsets(bins, ["_g"], ["_bin"], "_bw").drop("_bw", "_nullw")
    joined = rows.join(bins, ["_g", "_bin"])
    inside = (
        Window.partitionBy("_g", "_bin")
        .orderBy(F.col(value).asc_nulls_last(), F.col(weight).asc_nulls_last(), *tiebreak)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return joined.select(
        *df.columns,
        (F.col("_boff") + F.coalesce(F.sum(weight).over(inside), F.lit(0))).alias("_cw"),
        F.when(~F.col("_bad"), F.col("_tw")).alias("_tw"),
    )


def cumulative_share(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    tiebreak: Sequence[str] = (),
    out: str = "cum_share",
) -> DataFrame:
    """Running weight of each row as a percentage of its group's total, in
    value order: the knots a weighted percentile interpolates between.
    NULL where the group's total weight is 0."""
    rw = running_weight(df, keys, value, weight, tiebreak)
    share = F.lit(100.0) * F.col("_cw").cast("double") / F.when(F.col("_tw") != 0, F.col("_tw")).cast("double")
    return rw.select(*df.columns, share.alias(out))


def _not_negative(weight: str) -> Column:
    """The weight; a negative one fails the query, as no percentile exists."""
    w = F.col(weight)
    return F.when(w < 0, F.raise_error(F.lit(f"negative weight in {weight}"))).otherwise(w)


def _sorted_rows(df: DataFrame, keys: Sequence[str], value: str, weight: str) -> DataFrame:
    """Rows of small groups in value order, in the form of ``_exact_runs``:
    one window over each group, whose shuffle also serves the aggregation."""
    group = Window.partitionBy(*keys)
    order = group.orderBy(F.col("_v").asc_nulls_last(), F.col("_w").asc_nulls_last())
    rows = df.select(*keys, F.col(value).cast("double").alias("_v"), _not_negative(weight).alias("_w"))
    return rows.select(
        "*",
        F.row_number().over(order).alias("_ord"),
        F.lit(1).cast("long").alias("_n"),
        F.coalesce(F.sum("_w").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_cs"),
        F.sum("_w").over(group).alias("_tw"),
        F.max(F.col("_w").isNull()).over(group).alias("_bad"),
    )


def _exact_runs(df: DataFrame, keys: Sequence[str], value: str, weight: str, carry: Sequence[str] = ()) -> DataFrame:
    """Runs of identical (value, weight) rows, each with the weight before it
    (_cs), its group total (_tw) and the group's NULL-weight flag (_bad).
    ``carry`` columns are summed per run, to be summed again per group."""
    carry = list(carry)
    rows = df.select(_group(keys), F.col(value).cast("double").alias("_v"), _not_negative(weight).alias("_w"), *carry).withColumn(
        "_bin", value_bin(F.col("_v"))
    )
    runs = rows.groupBy("_g", "_bin", "_v", "_w").agg(F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(c) for c in carry])
    # Bin totals straight from the rows: a coarser aggregation than the runs,
    # so its map-side combine leaves one row per bin and task.
    bins = rows.groupBy("_g", "_bin").agg(
        F.coalesce(F.sum("_w"), F.lit(0)).alias("_bw"),
        F.max(F.col("_w").isNull()).alias("_nullw"),
    )
    bins = _bin_offsets(bins, ["_g"], ["_bin"], "_bw").drop("_bw", "_nullw")
    joined = runs.join(bins, ["_g", "_bin"])
    inside = (
        Window.partitionBy("_g", "_bin")
        .orderBy(F.col("_v").asc_nulls_last(), F.col("_w").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return joined.select(
        "_g.*",
        F.struct("_bin", F.coalesce("_v", F.lit(0.0)), F.coalesce("_w", F.lit(0))).alias("_ord"),
        "_v",
        "_w",
        "_n",
        (F.col("_boff") + F.coalesce(F.sum(F.col("_n") * F.col("_w")).over(inside), F.lit(0))).alias("_cs"),
        "_tw",
        "_bad",
        *carry,
    )


def value_histogram(
    df: DataFrame, keys: Sequence[str], value: str, weight: str, carry: Sequence[str] = (), rel_width: float = APPROX_BIN_WIDTH
) -> DataFrame:
    """One row per group and value bin, from which percentiles can be taken.

    A group has at most one row per bin, however many rows it covers, and
    histograms of disjoint rows can be stored and merged.  ``carry`` columns
    are summed."""
    rows = df.select(*keys, F.col(value).cast("double").alias("_v"), _not_negative(weight).alias("_w"), *carry)
    return rows.withColumn("_bin", value_bin(F.col("_v"), rel_width)).groupBy(*keys, "_bin").agg(
        F.coalesce(F.sum("_w"), F.lit(0)).alias("_bw"),
        F.max(F.col("_w").isNull()).alias("_nullw"),
        F.min(F.struct(F.col("_v").alias("v"), F.col("_w").alias("w"))).alias("_first"),
        F.max("_v").alias("_vmax"),
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(c).alias(c) for c in carry],
    )


def merge_histograms(bins: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Histograms of fewer, larger groups: their ``keys`` are made from those
    of the stored ones."""
    sums = [F.sum(c).alias(c) for c in ("_bw", "_rows", *carry)]
    return bins.groupBy(*keys, "_bin").agg(F.max("_nullw").alias("_nullw"), F.min("_first").alias("_first"), F.max("_vmax").alias("_vmax"), *sums)


def histogram_percentiles(
    bins: DataFrame, keys: Sequence[str], percents: Sequence[float], names: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Weighted percentiles from histograms, within a bin's relative width:
    each bin gives two knots, its first row and its end."""
    keys = list(keys)
    bins = _bin_offsets(bins, keys, ["_bin"], "_bw")
    first_w = F.coalesce(F.col("_first.w"), F.lit(0))
    knots = F.array(
        F.struct(
            F.lit(0).alias("sub"),
            F.col("_first.v").alias("v"),
            first_w.alias("w"),
            F.col("_boff").alias("cs"),
        ),
        F.when(
            F.col("_rows") > 1,
            F.struct(
                F.lit(1).alias("sub"),
                F.col("_vmax").alias("v"),
                (F.col("_bw") - first_w).alias("w"),
                (F.col("_boff") + first_w).alias("cs"),
            ),
        ),
    )
    exploded = bins.select(*keys, "_bin", "_tw", "_bad", *carry, F.explode(knots).alias("_k")).where(F.col("_k").isNotNull())
    runs = exploded.select(
        *keys,
        F.struct("_bin", "_k.sub").alias("_ord"),
        F.col("_k.v").alias("_v"),
        F.col("_k.w").alias("_w"),
        F.lit(1).cast("long").alias("_n"),
        F.col("_k.cs").alias("_cs"),
        "_tw",
        "_bad",
        # Once per bin.
        *[F.when(F.col("_k.sub") == 0, F.col(c)).alias(c) for c in carry],
    )
    return _interpolate(runs, keys, percents, names, carry)


def _interpolate(runs: DataFrame, keys: Sequence[str], percents: Sequence[float], names: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Picks the knots around each percent with conditional max_by / min_by
    and interpolates between them; ``carry`` columns are summed per group."""
    tw = F.col("_tw").cast("double")
    cs = F.col("_cs").cast("double")
    w = F.col("_w").cast("double")
    first_knot = cs + w
    aggs = [F.max("_tw").alias("_tw"), F.max("_bad").alias("_bad"), *[F.sum(c).alias(c) for c in carry]]
    for i, p in enumerate(percents):
        target = F.lit(float(p)) * tw
        below = (F.lit(100.0) * first_knot) <= target
        lo = F.struct(F.col("_v").alias("v"), w.alias("w"), F.col("_n").alias("n"), cs.alias("cs"))
        hi = F.struct(F.col("_v").alias("v"), first_knot.alias("f"))
        aggs.append(F.max_by(F.when(below, lo), F.when(below, F.col("_ord"))).alias(f"_lo{i}"))
        aggs.append(F.min_by(F.when(~below, hi), F.when(~below, F.col("_ord"))).alias(f"_hi{i}"))
    agg = runs.groupBy(*keys).agg(*aggs)
    tw = F.col("_tw").cast("double")
    outs = []
    for i, (p, name) in enumerate(zip(percents, names)):
        target = F.lit(float(p)) * tw
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        k = F.when(lo["w"] == 0, lo["n"].cast("double")).otherwise(
            F.least(lo["n"].cast("double"), F.floor((target - F.lit(100.0) * lo["cs"]) / (F.lit(100.0) * lo["w"])).cast("double"))
        )
        c0 = lo["cs"] + k * lo["w"]
        interp = lo["v"] + (hi["v"] - lo["v"]) * (target - F.lit(100.0) * c0) / (F.lit(100.0) * (hi["f"] - c0))
        val = (
            F.when(F.col("_bad") | F.col("_tw").isNull() | (F.col("_tw") == 0), F.lit(None).cast("double"))
            .when(lo.isNull(), hi["v"])
            .when(F.lit(100.0) * c0 == target, lo["v"])
            .when(k < lo["n"], lo["v"])
            .when(hi.isNull(), lo["v"])
            .otherwise(interp)
        )
        outs.append(val.alias(name))
    return agg.select(*keys, *outs, *carry)


def weighted_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    percents: Sequence[float],
    names: Sequence[str] | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Exact weighted percentiles of ``value`` by ``weight`` per group of
    ``keys``: one row per group, one column per percent.  Each ``carry``
    column comes out summed per group (NULLs ignored), which spares a
    separate aggregation pass over the same rows."""
    names = list(names or [f"p{p:g}" for p in percents])
    return _interpolate(_exact_runs(df, keys, value, weight, carry), keys, percents, names, carry)


def weighted_percentiles_small_groups(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    percents: Sequence[float],
    names: Sequence[str] | None = None,
) -> DataFrame:
    """The same percentiles with one shuffle, for groups that are small by
    nature (the days of one cell): each group is sorted whole in one task."""
    names = list(names or [f"p{p:g}" for p in percents])
    return _interpolate(_sorted_rows(df, keys, value, weight), keys, percents, names)


def approx_weighted_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    percents: Sequence[float],
    names: Sequence[str] | None = None,
    rel_width: float = APPROX_BIN_WIDTH,
) -> DataFrame:
    """Weighted percentiles within ``rel_width`` relative error, from one
    aggregation of the rows; the same NULL rules as the exact form."""
    names = list(names or [f"p{p:g}" for p in percents])
    return histogram_percentiles(value_histogram(df, keys, value, weight, rel_width=rel_width), keys, percents, names)


def plain_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percents: Sequence[float],
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Unweighted linear percentiles of the non-NULL values per group.

    With the values sorted as x_0 .. x_{n-1} and r = p/100 * (n - 1), the
    result is x_floor(r) + (r - floor(r)) * (x_ceil(r) - x_floor(r)); NULL when
    n = 0.  Order statistics are read off the same run offsets as the
    weighted form (each non-NULL value weighs 1), so no group is sorted whole.
    """
    names = list(names or [f"p{p:g}" for p in percents])
    unit = df.select(*keys, F.col(value).alias("_val"), F.when(F.col(value).isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("_one"))
    runs = _exact_runs(unit, keys, "_val", "_one")
    n = F.col("_tw")
    aggs = [F.max("_tw").alias("_tw")]
    for i, p in enumerate(percents):
        scaled = F.lit(int(round(p * 100))) * (n - 1)  # r scaled by 10,000
        k_lo = F.floor(scaled / F.lit(10000))
        k_hi = F.ceil(scaled / F.lit(10000))
        at_lo = (F.col("_w") == 1) & (F.col("_cs") <= k_lo)
        at_hi = (F.col("_w") == 1) & (F.col("_cs") <= k_hi)
        aggs.append(F.max_by(F.when(at_lo, F.col("_v")), F.when(at_lo, F.col("_ord"))).alias(f"_a{i}"))
        aggs.append(F.max_by(F.when(at_hi, F.col("_v")), F.when(at_hi, F.col("_ord"))).alias(f"_b{i}"))
    full = runs.groupBy(*keys).agg(*aggs)
    outs = []
    for i, (p, name) in enumerate(zip(percents, names)):
        r = F.lit(float(p) / 100.0) * (F.col("_tw") - 1).cast("double")
        frac = r - F.floor(r)
        val = F.col(f"_a{i}") + frac * (F.col(f"_b{i}") - F.col(f"_a{i}"))
        outs.append(F.when(F.col("_tw") > 0, val).alias(name))
    return full.select(*keys, *outs)
