"""Cell-network throughput KPIs.

Two vendors deliver raw daily counters per (day, site, cell) in different
units.  Each feed is normalised into the same 27-column daily cell metrics
and labelled with market and submarket from the cell directory.  The KPI
report reduces the metrics, per day and service class (QCI), to traffic,
mean throughput and weighted throughput percentiles at four levels:
submarket, market, vendor and nation.

The four levels are one expansion of the rows (each row carries the keys of
every level it belongs to), followed by ordinary aggregations; the weighted
percentiles use the skew-safe operator in ``tessera.operators.percentiles``
because the national group of a day holds every cell of that day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numeric import net, safe_ratio, sum_strict, sum_zero_filled, zero_if_null
from tessera.functions.time import parse_us_date
from tessera.operators import quality
from tessera.operators.percentiles import (
    approx_weighted_percentiles,
    cumulative_share,
    histogram_percentiles,
    merge_histograms,
    plain_percentiles,
    value_histogram,
    weighted_percentiles,
    weighted_percentiles_small_groups,
)
from tessera.operators.relational import filter_time_window, melt, stack_groups, union_by_name
from tessera.schemas import CELL_METRIC_COLUMNS, CLASSES

# Directory values that mark a cell or submarket as unassigned.
SENTINEL_SUBMARKETS = ("*", "*COMMERCIAL", "-")
SENTINEL_CELL = "*"
# Submarkets split across markets carry this suffix; they are left out.
PARTIAL_SUFFIX = "-PART"
# Report groups whose labels contain these are hidden after aggregation.
HIDDEN_SUBMARKET = "-PART"
HIDDEN_MARKET = "Unknown"
ROUNDING = 1e-9  # relative difference that comes from floating-point sums

QCI_TOTAL = "QCI 6+7+8+9"
REPORT_PERCENTS = (5, 10, 15, 20)
# KPI names of the long report, in report order.
KPI_NAMES = [
    "TRAFFIC",
    "DL Throughput Mean",
    "DL Throughput 5th Percentile",
    "DL Throughput 10th Percentile",
    "DL Throughput 15th Percentile",
    "DL Throughput 20th Percentile",
]
PERCENTILE_KPIS = KPI_NAMES[2:]
ALL = "ALL"
NATIONAL = "NATIONAL"

FEED_KEY = ["ts", "site", "cell"]


def _ntz(d: dt.date) -> Column:
    """A TIMESTAMP_NTZ literal for midnight of a date (no time zone involved)."""
    return F.lit(f"{d.isoformat()} 00:00:00").cast("timestamp_ntz")


# ---------------------------------------------------------------- directory


def market_lookup(directory: DataFrame, vendor: str, since: dt.date) -> DataFrame:
    """Distinct (market, submarket, cell) of one vendor listed on or after
    ``since``, without sentinel cells and sentinel or partial submarkets."""
    d = directory.where(
        (F.col("vendor") == vendor)
        & (F.col("as_of") >= F.lit(since))
        & F.col("submarket").isNotNull()
        & F.col("cell").isNotNull()
        & ~F.col("submarket").isin(*SENTINEL_SUBMARKETS)
        & ~F.col("submarket").endswith(PARTIAL_SUFFIX)
        & (F.col("cell") != SENTINEL_CELL)
    )
    return d.select("market", "submarket", "cell").distinct()


def cells_in_two_submarkets(directory: DataFrame, since: dt.date, vendors=("A", "B")) -> DataFrame:
    """Cells the lookup places in two or more (market, submarket) pairs, which
    the feed normalisation then counts once per pair."""
    placed = union_by_name(*[market_lookup(directory, v, since).withColumn("vendor", F.lit(v)) for v in vendors])
    return (
        placed.groupBy("vendor", "cell")
        .agg(F.count(F.lit(1)).alias("placements"), F.array_sort(F.collect_set("submarket")).alias("submarkets"))
        .where(F.col("placements") >= 2)
    )


# ---------------------------------------------------------------- feeds


def _window(df: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    return filter_time_window(df, "ts", _ntz(start), _ntz(end))


def normalize_feed_a(directory: DataFrame, totals: DataFrame, classes: DataFrame, setups: DataFrame, start: dt.date, end: dt.date, since: dt.date) -> DataFrame:
    """Vendor A counters to daily cell metrics.  Volumes are kilobits with a
    tail to subtract; times are milliseconds.  Kept when net volume and time
    are positive."""
    j = (
        _window(totals, start, end)
        .join(_window(classes, start, end), FEED_KEY)
        .join(_window(setups, start, end), FEED_KEY)
        .join(market_lookup(directory, "A", since), "cell")
    )
    j = j.where((net("vol", "tail") > 0) & (F.col("time") > 0))
    conn_den = F.when(F.col("conn_samples") != 0, F.col("conn_samples"))
    cols = [
        F.to_date("ts").alias("day"),
        "market",
        "submarket",
        F.lit("A").alias("vendor"),
        "cell",
        F.col("conn_sum").alias("conn_num"),
        conn_den.alias("conn_den"),
        safe_ratio("conn_sum", conn_den).alias("conn_avg"),
        net("vol", "tail").alias("total_num"),
        (F.col("time") / F.lit(1000.0)).alias("total_den"),
        (F.lit(1000.0) * net("vol", "tail") / F.col("time").cast("double")).alias("total_rate"),
    ]
    cols += [net(f"vol_{c}", f"tail_{c}").alias(f"num_{c}") for c in CLASSES]
    cols += [(F.col(f"time_{c}") / F.lit(1000.0)).alias(f"den_{c}") for c in CLASSES]
    cols += [(F.lit(1000.0) * safe_ratio(net(f"vol_{c}", f"tail_{c}"), f"time_{c}")).alias(f"rate_{c}") for c in CLASSES]
    cols += [sum_zero_filled(f"initial_{c}", f"added_{c}").alias(f"weight_{c}") for c in CLASSES]
    return j.select(*cols)


def normalize_feed_b(directory: DataFrame, connections: DataFrame, classes: DataFrame, setups: DataFrame, start: dt.date, end: dt.date, since: dt.date) -> DataFrame:
    """Vendor B counters to daily cell metrics.  Volumes are bits, times
    milliseconds; totals are sums over the classes.  Kept when the total
    volume is positive."""
    j = (
        _window(connections, start, end)
        .join(_window(classes, start, end), FEED_KEY)
        .join(_window(setups, start, end), FEED_KEY)
        .join(market_lookup(directory, "B", since), "cell")
    )
    volume = sum_zero_filled(*[f"vol_{c}" for c in CLASSES]).cast("double")
    time = sum_zero_filled(*[f"time_{c}" for c in CLASSES]).cast("double")
    j = j.where(volume > 0)
    cols = [
        F.to_date("ts").alias("day"),
        "market",
        "submarket",
        F.lit("B").alias("vendor"),
        "cell",
        F.col("conn_sum").alias("conn_num"),
        F.col("conn_samples").alias("conn_den"),
        safe_ratio("conn_sum", "conn_samples").alias("conn_avg"),
        (volume / F.lit(1000.0)).alias("total_num"),
        (time / F.lit(1000.0)).alias("total_den"),
        safe_ratio(volume, time).alias("total_rate"),
    ]
    cols += [(F.col(f"vol_{c}") / F.lit(1000.0)).alias(f"num_{c}") for c in CLASSES]
    cols += [(F.col(f"time_{c}") / F.lit(1000.0)).alias(f"den_{c}") for c in CLASSES]
    cols += [safe_ratio(f"vol_{c}", f"time_{c}").alias(f"rate_{c}") for c in CLASSES]
    cols += [(zero_if_null(f"initial_{c}") + zero_if_null(f"added_{c}")).alias(f"weight_{c}") for c in CLASSES]
    return j.select(*cols)


def feed_join_gaps(directory: DataFrame, tables: dict[str, tuple[DataFrame, DataFrame, DataFrame]], since: dt.date) -> DataFrame:
    """Counter rows the normalisation's inner joins drop: (time, site, cell)
    missing from one of its vendor's three tables or from the lookup.

    Keys of the three tables are flagged and unioned, then reduced with one
    aggregation (no full outer joins)."""
    out = []
    for vendor, (first, second, third) in tables.items():
        keys = union_by_name(
            *[
                t.select("ts", "site", "cell", *[F.lit(i == j).alias(f"_in{j}") for j in range(3)])
                for i, t in enumerate((first, second, third))
            ]
        )
        present = keys.groupBy("ts", "site", "cell").agg(*[F.max(f"_in{j}").alias(n) for j, n in enumerate(("in_first", "in_second", "in_third"))])
        looked_up = market_lookup(directory, vendor, since).select("cell").distinct().withColumn("in_lookup", F.lit(True))
        flagged = present.join(looked_up, "cell", "left").withColumn("in_lookup", F.coalesce("in_lookup", F.lit(False)))
        out.append(
            flagged.where(~(F.col("in_first") & F.col("in_second") & F.col("in_third") & F.col("in_lookup"))).select(
                F.lit(vendor).alias("vendor"), F.to_date("ts").alias("day"), "site", "cell", "in_first", "in_second", "in_third", "in_lookup"
            )
        )
    return union_by_name(*out)


# ---------------------------------------------------------------- metrics


def parse_extract(extract: DataFrame) -> DataFrame:
    """The archived extract with its M/d/yyyy day parsed (padded or not)."""
    return extract.withColumn("day", parse_us_date("day")).select(*CELL_METRIC_COLUMNS)


def class_rows(metrics: DataFrame, classes=CLASSES, with_total: bool = True) -> DataFrame:
    """One row per cell, day and service class.  The all-class total sums the
    four class columns (NULL if any part is NULL) but keeps total_rate."""
    groups = {}
    if with_total:
        groups[QCI_TOTAL] = {
            "num": sum_strict(*[F.col(f"num_{c}") for c in CLASSES]),
            "den": sum_strict(*[F.col(f"den_{c}") for c in CLASSES]),
            "rate": F.col("total_rate"),
            "weight": sum_strict(*[F.col(f"weight_{c}") for c in CLASSES]),
        }
    for c in classes:
        groups[f"QCI {c}"] = {"num": F.col(f"num_{c}"), "den": F.col(f"den_{c}"), "rate": F.col(f"rate_{c}"), "weight": F.col(f"weight_{c}")}
    return stack_groups(metrics, ["day", "market", "submarket", "vendor", "cell"], "qci", groups)


LEVEL_KEYS = ["day", "_level", "market", "submarket", "_vkey", "qci"]


def _expand_levels(rows: DataFrame) -> DataFrame:
    """Each class row once per report level it belongs to.  A NULL key drops
    the row only from the levels that group on it.  Levels 1 and 2 take the
    group's modal vendor later, so their vendor key is a placeholder."""
    m, s, v = F.col("market"), F.col("submarket"), F.col("vendor")

    def level(n: int, market: Column, submarket: Column, vkey: Column, when: Column | None) -> Column:
        st = F.struct(F.lit(n).alias("_level"), market.alias("market"), submarket.alias("submarket"), vkey.alias("_vkey"))
        return st if when is None else F.when(when, st)

    levels = F.array(
        level(1, m, s, F.lit(""), m.isNotNull() & s.isNotNull()),
        level(2, m, F.lit(ALL), F.lit(""), m.isNotNull()),
        level(3, F.lit(ALL), F.lit(ALL), v, v.isNotNull()),
        level(4, F.lit(NATIONAL), F.lit(NATIONAL), F.lit(NATIONAL), None),
    )
    return rows.select("day", "qci", "num", "den", "rate", "weight", F.col("vendor").alias("_vendor"), F.explode(levels).alias("_l")).where(
        F.col("_l").isNotNull()
    ).select("day", "_l.*", "qci", "num", "den", "rate", "weight", "_vendor")


def _modal_vendors(metrics: DataFrame) -> DataFrame:
    """Most frequent non-NULL vendor (ties to the smallest) of each
    submarket-level and market-level group, from the cell rows (every cell
    row stands for the same five class rows, so the mode is the same).  Both
    levels come from one grouping-sets aggregation, one scan."""
    m = metrics.where(F.col("market").isNotNull())
    modes = m.groupingSets([["day", "market", "submarket"], ["day", "market"]], "day", "market", "submarket").agg(
        F.mode("vendor", deterministic=True).alias("_mode"), F.grouping_id().alias("_gid")
    )
    modes = modes.where((F.col("_gid") == 1) | F.col("submarket").isNotNull())
    return modes.select(
        "day",
        F.when(F.col("_gid") == 0, F.lit(1)).otherwise(F.lit(2)).alias("_level"),
        "market",
        F.when(F.col("_gid") == 0, F.col("submarket")).otherwise(F.lit(ALL)).alias("submarket"),
        "_mode",
    )


def _label_groups(values: DataFrame, metrics: DataFrame) -> DataFrame:
    """Attach the vendor label (modal vendor for levels 1 and 2) and drop
    hidden groups."""
    return _label(values, _modal_vendors(metrics), "day")


def _label(values: DataFrame, modes: DataFrame, time: str) -> DataFrame:
    labelled = values.join(modes, [time, "_level", "market", "submarket"], "left")
    vendor = F.when(F.col("_level") <= 2, F.col("_mode")).otherwise(F.col("_vkey"))
    return labelled.withColumn("vendor", vendor).where(
        ~F.col("submarket").contains(HIDDEN_SUBMARKET) & ~F.col("market").contains(HIDDEN_MARKET)
    )


def kpi_report(metrics: DataFrame) -> DataFrame:
    """The long KPI report from daily cell metrics: per day, group and class,
    TRAFFIC (sum of num, NULLs as 0), mean throughput (sum num / sum den,
    NULL if 0) and the 5th, 10th, 15th and 20th weighted percentiles of rate
    by weight.

    The expanded rows feed a single pipeline: the sums ride along the
    percentile aggregation instead of a second pass."""
    expanded = _expand_levels(class_rows(metrics))
    wide = weighted_percentiles(expanded, LEVEL_KEYS, "rate", "weight", REPORT_PERCENTS, PERCENTILE_KPIS, carry=["num", "den"])
    num = F.coalesce(F.col("num"), F.lit(0.0))
    den = F.coalesce(F.col("den"), F.lit(0.0))
    wide = wide.withColumn("TRAFFIC", num).withColumn("DL Throughput Mean", num / F.when(den != 0, den))
    labelled = _label_groups(wide, metrics)
    return melt(labelled, ["day", "market", "submarket", "vendor", "qci"], KPI_NAMES, "kpi", "value")


def kpi_percentiles_approx(metrics: DataFrame) -> DataFrame:
    """The report's four percentile KPIs from the approximate operator: one
    aggregation of the expanded rows instead of a sort per group."""
    expanded = _expand_levels(class_rows(metrics))
    values = approx_weighted_percentiles(expanded, LEVEL_KEYS, "rate", "weight", REPORT_PERCENTS, PERCENTILE_KPIS)
    labelled = _label_groups(values, metrics)
    return melt(labelled, ["day", "market", "submarket", "vendor", "qci"], PERCENTILE_KPIS, "kpi", "value")


def daily_summaries(metrics: DataFrame) -> dict[str, DataFrame]:
    """What reports over any range of days need to know of each day: rates as
    histograms per report group, with their traffic and time, and how many
    rows each vendor has."""
    rates = value_histogram(_expand_levels(class_rows(metrics)), LEVEL_KEYS, "rate", "weight", ["num", "den"])
    vendors = metrics.where("market is not null and vendor is not null").groupBy("day", "market", "submarket", "vendor")
    return {"rates": rates, "vendors": vendors.agg(F.count(F.lit(1)).alias("rows"))}


def weekly_report(summaries: dict[str, DataFrame]) -> DataFrame:
    """The report by week, from stored daily summaries alone.  Traffic and mean
    are exact; percentiles lie within a bin's width of the exact ones."""
    week = F.trunc("day", "week").alias("week")
    keys = ["week", *LEVEL_KEYS[1:]]
    bins = merge_histograms(summaries["rates"].select(week, *[c for c in summaries["rates"].columns if c != "day"]), keys, ["num", "den"])
    values = histogram_percentiles(bins, keys, REPORT_PERCENTS, ["p5", "p10", "p15", "p20"], ["num", "den"])

    counts = summaries["vendors"]
    by_market = counts.select(week, F.lit(2).alias("_level"), "market", F.lit(ALL).alias("submarket"), "vendor", "rows")
    by_submarket = counts.where("submarket is not null").select(week, F.lit(1).alias("_level"), "market", "submarket", "vendor", "rows")
    group = ["week", "_level", "market", "submarket"]
    modes = by_market.union(by_submarket).groupBy(*group, "vendor").agg(F.sum("rows").alias("rows"))
    modes = modes.groupBy(*group).agg(F.min_by("vendor", F.struct(-F.col("rows"), "vendor")).alias("_mode"))
    num, den = (F.coalesce(F.col(c), F.lit(0.0)) for c in ("num", "den"))
    return _label(values, modes, "week").select(
        "week", "market", "submarket", "vendor", "qci", num.alias("traffic"), (num / F.when(den != 0, den)).alias("mean_rate"), "p5", "p10", "p15", "p20"
    )


def feed_completeness(
    directory: DataFrame, tables: dict[str, tuple[DataFrame, DataFrame, DataFrame]], start: dt.date, end: dt.date, since: dt.date
) -> DataFrame:
    """Per day, vendor and submarket: cells the directory expects, cells with
    all three counter rows, and cells that reach the report.

    Every cell is first reduced to one row per day and place with three flags,
    so each table is read once and no NULL market has to join."""
    days = F.explode(F.sequence(F.lit(start), F.lit(end - dt.timedelta(days=1)))).alias("day")
    place = ["day", "market", "submarket", "cell"]
    flags = lambda *on: [F.lit(name in on).alias(name) for name in ("delivered", "reported")]
    out = []
    for vendor, feeds in tables.items():
        expected = market_lookup(directory, vendor, since)
        keys = [_window(t, start, end).select(*FEED_KEY).distinct() for t in feeds]
        complete = keys[0].join(keys[1], FEED_KEY).join(keys[2], FEED_KEY).select(F.to_date("ts").alias("day"), "cell").distinct()
        normalize = {"A": normalize_feed_a, "B": normalize_feed_b}[vendor]
        seen = union_by_name(
            expected.select(days, "market", "submarket", "cell", *flags()),
            complete.join(expected, "cell").select(*place, *flags("delivered")),
            normalize(directory, *feeds, start, end, since).select(*place, *flags("reported")),
        )
        cells = seen.groupBy(*place).agg(F.max("delivered").alias("delivered"), F.max("reported").alias("reported"))
        out.append(
            cells.groupBy("day", F.lit(vendor).alias("vendor"), "market", "submarket").agg(
                F.count(F.lit(1)).alias("expected_cells"),
                F.count_if("delivered").alias("delivered_cells"),
                F.count_if("reported").alias("reported_cells"),
            )
        )
    return union_by_name(*out).withColumn("reported_share", F.col("reported_cells") / F.col("expected_cells"))


def check_report_input(metrics: DataFrame, vendors: int = 2, null_is_vendor: bool = False) -> None:
    """Fail before reducing if the metrics are empty or do not hold exactly
    the expected number of vendors; both from one aggregation pass.

    By default a row with a NULL vendor is not counted as one more vendor:
    such rows still reach the submarket, market and national levels, and only
    a missing vendor feed should stop the report.  ``null_is_vendor`` counts
    NULL as a value, like the stand-alone vendor count check."""
    row = metrics.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("vendor").alias("vendors"),
        F.max(F.col("vendor").isNull()).alias("has_null"),
    ).first()
    found = row["vendors"] + (1 if null_is_vendor and row["has_null"] else 0)
    failures = []
    if row["rows"] == 0:
        failures.append("cell metrics are empty")
    if found != vendors:
        failures.append(f"{found} distinct vendors, expected {vendors}")
    if failures:
        raise quality.DataQualityError("report input check failed: " + "; ".join(failures))


def cell_percentiles(metrics: DataFrame) -> DataFrame:
    """Weighted rate percentiles per cell and class (6 to 9) over all days."""
    rows = class_rows(metrics, with_total=False)
    return weighted_percentiles_small_groups(
        rows, ["cell", "qci"], "rate", "weight", [5, 10, 15, 20, 50], ["p5", "p10", "p15", "p20", "p50"]
    )


def cells_behind_p5(metrics: DataFrame) -> DataFrame:
    """Cells at or below their submarket's 5th percentile rate of the day.

    Per (market, submarket, cell, class): the days the cell was that slow, the
    days it was measured and the bearer setups of the slow days.  Repeated rows
    weigh in the percentile, as in the report, but count as one day."""
    shown = ~F.col("submarket").contains(HIDDEN_SUBMARKET) & ~F.col("market").contains(HIDDEN_MARKET)
    rows = class_rows(metrics.where(shown), with_total=False)
    group = ["day", "market", "submarket", "qci"]
    p5 = weighted_percentiles(rows, group, "rate", "weight", [5], ["p5"])
    days = rows.where(F.col("rate").isNotNull()).select(*group, "cell", "rate", "weight").distinct()
    slow = F.col("rate") <= F.col("p5") + F.abs("p5") * ROUNDING
    return (
        days.join(p5, group)
        .groupBy("market", "submarket", "cell", "qci")
        .agg(
            F.count_if(slow).alias("slow_days"),
            F.count(F.lit(1)).alias("measured_days"),
            F.sum(F.when(slow, F.col("weight"))).alias("setups"),
        )
        .where(F.col("slow_days") > 0)
    )


def submarket_plain_percentiles(metrics: DataFrame) -> DataFrame:
    """Unweighted percentiles of total_rate per (market, submarket)."""
    return plain_percentiles(metrics, ["market", "submarket"], "total_rate", [5, 10, 15, 20, 50], ["p5", "p10", "p15", "p20", "p50"])


def class9_cumulative_share(metrics: DataFrame) -> DataFrame:
    """Running weight share of each cell-day within (day, market, submarket),
    class 9, in rate order."""
    rows = metrics.select("day", "market", "submarket", "cell", F.col("rate_9").alias("rate"), F.col("weight_9").alias("weight"))
    return cumulative_share(rows, ["day", "market", "submarket"], "rate", "weight", tiebreak=["cell"])


def report_csv_rows(report: DataFrame) -> DataFrame:
    """The report as published text: day as M/d/yyyy, value with three
    decimals (NULL stays empty)."""
    return report.select(
        F.date_format("day", "M/d/yyyy").alias("day"),
        "market",
        "submarket",
        "vendor",
        "qci",
        "kpi",
        F.when(F.col("value").isNotNull(), F.format_string("%.3f", F.col("value"))).alias("value"),
    )


def extract_from_feeds(directory: DataFrame, a: tuple[DataFrame, DataFrame, DataFrame], b: tuple[DataFrame, DataFrame, DataFrame], start: dt.date, end: dt.date, since: dt.date) -> DataFrame:
    """Both vendors' normalised metrics, stacked by column name."""
    return union_by_name(normalize_feed_a(directory, *a, start, end, since), normalize_feed_b(directory, *b, start, end, since))

