"""The approximate percentile KPIs stay within the promised bounds of the
exact ones on real tables."""

import pytest
from pyspark.sql import functions as F

from tessera.operators.percentiles import weighted_percentiles
from tessera.plans import throughput as tp
from tessera.plans import throughput_jobs

KEYS = ["day", "market", "submarket", "vendor", "qci", "kpi"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_report_bounds(spark, data_root, scale):
    metrics = tp.parse_extract(spark.read.parquet(f"{data_root}/{scale}/cell_extract.parquet"))
    approx = tp.kpi_percentiles_approx(metrics)
    # Exact values at p - 1, p and p + 1 for every group, from the exact operator.
    expanded = tp._expand_levels(tp.class_rows(metrics))
    percents = sorted({q for p in tp.REPORT_PERCENTS for q in (p - 1, p, p + 1)})
    exact = weighted_percentiles(expanded, tp.LEVEL_KEYS, "rate", "weight", percents, [f"e{q}" for q in percents])
    exact = tp._label_groups(exact, metrics)
    rows = {}
    for r in exact.collect():
        for p, name in zip(tp.REPORT_PERCENTS, tp.PERCENTILE_KPIS):
            rows[(r.day, r.market, r.submarket, r.vendor, r.qci, name)] = (r[f"e{p - 1}"], r[f"e{p}"], r[f"e{p + 1}"])
    got = approx.collect()
    assert len(got) == len(rows)
    for r in got:
        lo, mid, hi = rows[tuple(r[k] for k in KEYS)]
        if mid is None:
            assert r.value is None
            continue
        inside = lo is not None and hi is not None and lo - 1e-9 <= r.value <= hi + 1e-9
        assert inside or abs(r.value - mid) <= 0.01 * abs(mid), (r, lo, mid, hi)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_weekly_report_from_stored_days(spark, data_root, scratch, scale):
    """Days come in three loads, one of them twice; weeks equal those of all
    rows: sums exactly, percentiles within their bounds."""
    metrics = tp.parse_extract(spark.read.parquet(f"{data_root}/{scale}/cell_extract.parquet"))
    parts = [metrics.where(F.dayofmonth("day") % 3 == i) for i in range(3)]
    for part in (parts[2], parts[0], parts[1], parts[0]):
        throughput_jobs.load_daily_summaries(spark, scratch, part)
    weekly = metrics.withColumn("day", F.trunc("day", "week"))
    expanded = tp._expand_levels(tp.class_rows(weekly))
    percents = sorted({q for p in tp.REPORT_PERCENTS for q in (p - 1, p, p + 1)})
    exact = weighted_percentiles(expanded, tp.LEVEL_KEYS, "rate", "weight", percents, [f"e{q}" for q in percents], carry=["num", "den"])
    key = lambda r, time: (r[time], r.market, r.submarket, r.vendor, r.qci)
    rows = {key(r, "day"): r for r in tp._label_groups(exact, weekly).collect()}
    got = throughput_jobs.stored_weekly_report(spark, scratch).collect()
    assert len(got) == len(rows) and len({r.week for r in got}) > 1
    for r in got:
        wanted = rows[key(r, "week")]
        assert r.traffic == pytest.approx(wanted["num"] or 0)
        assert r.mean_rate == (pytest.approx((wanted["num"] or 0) / wanted["den"]) if wanted["den"] else None)
        for p in tp.REPORT_PERCENTS:
            low, middle, high = (wanted[f"e{q}"] for q in (p - 1, p, p + 1))
            value = r[f"p{p}"]
            assert (value is None) == (middle is None)
            if value is not None:
                inside = low is not None and high is not None and low - 1e-9 <= value <= high + 1e-9
                assert inside or abs(value - middle) <= 0.01 * abs(middle)
