"""Reference SQL (DuckDB, raw tables as views) for the throughput queries.

The percentile here is the plain per-row definition (one window over each
whole group), an independent brute-force statement of what the skew-safe
Spark operator computes.
"""

from __future__ import annotations

CLASSES = (6, 7, 8, 9)

LOOKUP_FILTER = """as_of >= DATE '{since}'
    AND submarket IS NOT NULL AND cell IS NOT NULL
    AND submarket NOT IN ('*', '*COMMERCIAL', '-') AND NOT submarket LIKE '%-PART' AND cell <> '*'"""


def _lookup(vendor: str, since: str) -> str:
    return f"SELECT DISTINCT market, submarket, cell FROM cell_directory WHERE vendor = '{vendor}' AND " + LOOKUP_FILTER.format(since=since)


def _window(table: str, start: str, end: str) -> str:
    return f"SELECT * FROM {table} WHERE ts >= TIMESTAMP '{start}' AND ts < TIMESTAMP '{end}'"


def feed_a_sql(start: str = "2026-03-01", end: str = "2026-03-08", since: str = "2026-02-01") -> str:
    """Vendor A's daily cell metrics for a window."""
    cols = [
        "CAST(t.ts AS DATE) AS day", "lk.market", "lk.submarket", "'A' AS vendor", "t.cell",
        "t.conn_sum AS conn_num", "NULLIF(t.conn_samples, 0) AS conn_den",
        "CAST(t.conn_sum AS DOUBLE) / NULLIF(t.conn_samples, 0) AS conn_avg",
        "CAST(t.vol AS DOUBLE) - t.tail AS total_num",
        "CAST(t.time AS DOUBLE) / 1000 AS total_den",
        "1000 * (CAST(t.vol AS DOUBLE) - t.tail) / CAST(t.time AS DOUBLE) AS total_rate",
    ]
    cols += [f"CAST(c.vol_{k} AS DOUBLE) - c.tail_{k} AS num_{k}" for k in CLASSES]
    cols += [f"CAST(c.time_{k} AS DOUBLE) / 1000 AS den_{k}" for k in CLASSES]
    cols += [f"1000 * (CAST(c.vol_{k} AS DOUBLE) - c.tail_{k}) / NULLIF(CAST(c.time_{k} AS DOUBLE), 0) AS rate_{k}" for k in CLASSES]
    cols += [f"coalesce(s.initial_{k}, 0) + coalesce(s.added_{k}, 0) AS weight_{k}" for k in CLASSES]
    return (
        f"WITH t AS ({_window('a_totals', start, end)}), c AS ({_window('a_classes', start, end)}), "
        f"s AS ({_window('a_setups', start, end)}), lk AS ({_lookup('A', since)})\n"
        f"SELECT {', '.join(cols)}\nFROM t JOIN c ON t.ts = c.ts AND t.site = c.site AND t.cell = c.cell "
        "JOIN s ON t.ts = s.ts AND t.site = s.site AND t.cell = s.cell JOIN lk ON lk.cell = t.cell\n"
        "WHERE CAST(t.vol AS DOUBLE) - t.tail > 0 AND t.time > 0"
    )


def feed_b_sql(start: str = "2026-03-01", end: str = "2026-03-08", since: str = "2026-02-01") -> str:
    """Vendor B's daily cell metrics for a window."""
    v = " + ".join(f"coalesce(c.vol_{k}, 0)" for k in CLASSES)
    m = " + ".join(f"coalesce(c.time_{k}, 0)" for k in CLASSES)
    cols = [
        "CAST(t.ts AS DATE) AS day", "lk.market", "lk.submarket", "'B' AS vendor", "t.cell",
        "t.conn_sum AS conn_num", "t.conn_samples AS conn_den",
        "CAST(t.conn_sum AS DOUBLE) / NULLIF(t.conn_samples, 0) AS conn_avg",
        f"CAST({v} AS DOUBLE) / 1000 AS total_num",
        f"CAST({m} AS DOUBLE) / 1000 AS total_den",
        f"CAST({v} AS DOUBLE) / NULLIF(CAST({m} AS DOUBLE), 0) AS total_rate",
    ]
    cols += [f"CAST(c.vol_{k} AS DOUBLE) / 1000 AS num_{k}" for k in CLASSES]
    cols += [f"CAST(c.time_{k} AS DOUBLE) / 1000 AS den_{k}" for k in CLASSES]
    cols += [f"CAST(c.vol_{k} AS DOUBLE) / NULLIF(CAST(c.time_{k} AS DOUBLE), 0) AS rate_{k}" for k in CLASSES]
    cols += [f"coalesce(s.initial_{k}, 0) + coalesce(s.added_{k}, 0) AS weight_{k}" for k in CLASSES]
    return (
        f"WITH t AS ({_window('b_connections', start, end)}), c AS ({_window('b_classes', start, end)}), "
        f"s AS ({_window('b_setups', start, end)}), lk AS ({_lookup('B', since)})\n"
        f"SELECT {', '.join(cols)}\nFROM t JOIN c ON t.ts = c.ts AND t.site = c.site AND t.cell = c.cell "
        "JOIN s ON t.ts = s.ts AND t.site = s.site AND t.cell = s.cell JOIN lk ON lk.cell = t.cell\n"
        f"WHERE {v} > 0"
    )


def stacked_feeds_sql(start: str = "2026-03-01", end: str = "2026-03-08", since: str = "2026-02-01") -> str:
    """Both vendors' metrics stacked by column name."""
    return f"SELECT * FROM ({feed_a_sql(start, end, since)}) UNION ALL BY NAME SELECT * FROM ({feed_b_sql(start, end, since)})"


PARSED_EXTRACT = """SELECT * REPLACE (make_date(CAST(split_part(day, '/', 3) AS INTEGER), CAST(split_part(day, '/', 1) AS INTEGER),
       CAST(split_part(day, '/', 2) AS INTEGER)) AS day) FROM cell_extract"""


def class_rows_sql(metrics: str, with_total: bool = True) -> str:
    """One row per cell, day and service class of a metrics query."""
    parts = []
    if with_total:
        parts.append(
            "SELECT day, market, submarket, vendor, cell, 'QCI 6+7+8+9' AS qci, "
            + " + ".join(f"num_{k}" for k in CLASSES) + " AS num, "
            + " + ".join(f"den_{k}" for k in CLASSES) + " AS den, total_rate AS rate, "
            + " + ".join(f"weight_{k}" for k in CLASSES) + f" AS weight FROM ({metrics})"
        )
    for k in CLASSES:
        parts.append(f"SELECT day, market, submarket, vendor, cell, 'QCI {k}' AS qci, num_{k} AS num, den_{k} AS den, rate_{k} AS rate, weight_{k} AS weight FROM ({metrics})")
    return "\nUNION ALL\n".join(parts)


def percentile_sql(rows: str, keys: list[str], percents: list[int]) -> str:
    """Per group and percent: the knot-interpolated weighted percentile of
    ``v`` by ``w``, one row per (keys..., p, value)."""
    g = ", ".join(keys)
    pvals = ", ".join(f"({p})" for p in percents)
    return f"""WITH k AS (
  SELECT {g}, v, w,
    row_number() OVER (PARTITION BY {g} ORDER BY v ASC NULLS LAST, w ASC NULLS LAST) AS rn,
    sum(w) OVER (PARTITION BY {g} ORDER BY v ASC NULLS LAST, w ASC NULLS LAST ROWS UNBOUNDED PRECEDING) AS cw,
    sum(w) OVER (PARTITION BY {g}) AS tw,
    count(*) FILTER (WHERE w IS NULL) OVER (PARTITION BY {g}) AS nullw
  FROM ({rows})
), kp AS (SELECT k.*, ps.p FROM k CROSS JOIN (VALUES {pvals}) ps(p)),
agg AS (
  SELECT {g}, p, max(tw) AS tw, max(nullw) AS nullw,
    arg_max({{'v': v, 'cw': cw}}, rn) FILTER (WHERE 100.0 * cw <= p * tw) AS lo,
    arg_min({{'v': v, 'cw': cw}}, rn) FILTER (WHERE 100.0 * cw > p * tw) AS hi
  FROM kp GROUP BY ALL
)
SELECT {g}, p,
  CASE WHEN nullw > 0 OR tw IS NULL OR tw = 0 THEN NULL
       WHEN lo IS NULL THEN hi.v
       WHEN 100.0 * lo.cw = p * tw OR hi IS NULL THEN lo.v
       ELSE lo.v + (hi.v - lo.v) * (p * tw - 100.0 * lo.cw) / (100.0 * (hi.cw - lo.cw)) END AS value
FROM agg"""


def kpi_report_sql(metrics: str, kpis: tuple[str, ...] = ("TRAFFIC", "DL Throughput Mean", "P5", "P10", "P15", "P20")) -> str:
    """The long KPI report of a metrics query."""
    cls = class_rows_sql(metrics)
    levels = f"""SELECT day, 1 AS lvl, market, submarket, '' AS vkey, qci, num, den, rate, weight, vendor FROM cls WHERE market IS NOT NULL AND submarket IS NOT NULL
  UNION ALL SELECT day, 2, market, 'ALL', '', qci, num, den, rate, weight, vendor FROM cls WHERE market IS NOT NULL
  UNION ALL SELECT day, 3, 'ALL', 'ALL', vendor, qci, num, den, rate, weight, vendor FROM cls WHERE vendor IS NOT NULL
  UNION ALL SELECT day, 4, 'NATIONAL', 'NATIONAL', 'NATIONAL', qci, num, den, rate, weight, vendor FROM cls"""
    pct = percentile_sql("SELECT day, lvl, market, submarket, vkey, qci, rate AS v, weight AS w FROM lv", ["day", "lvl", "market", "submarket", "vkey", "qci"], [5, 10, 15, 20])
    names = {"TRAFFIC": "traffic", "DL Throughput Mean": "mean", "P5": "p5", "P10": "p10", "P15": "p15", "P20": "p20"}
    labels = {"P5": "DL Throughput 5th Percentile", "P10": "DL Throughput 10th Percentile", "P15": "DL Throughput 15th Percentile", "P20": "DL Throughput 20th Percentile"}
    unions = "\nUNION ALL ".join(
        f"SELECT day, market, submarket, vendor, qci, '{labels.get(k, k)}' AS kpi, CAST({names[k]} AS DOUBLE) AS value FROM wide" for k in kpis
    )
    return f"""WITH cls AS ({cls}),
lv AS ({levels}),
sums AS (
  SELECT day, lvl, market, submarket, vkey, qci, coalesce(sum(num), 0) AS traffic,
         coalesce(sum(num), 0) / NULLIF(coalesce(sum(den), 0), 0) AS mean
  FROM lv GROUP BY ALL
),
pct AS ({pct}),
pw AS (
  SELECT day, lvl, market, submarket, vkey, qci,
    max(value) FILTER (WHERE p = 5) AS p5, max(value) FILTER (WHERE p = 10) AS p10,
    max(value) FILTER (WHERE p = 15) AS p15, max(value) FILTER (WHERE p = 20) AS p20
  FROM pct GROUP BY ALL
),
vc AS (SELECT day, lvl, market, submarket, vendor, count(*) AS n FROM lv WHERE lvl <= 2 AND vendor IS NOT NULL GROUP BY ALL),
modes AS (
  SELECT day, lvl, market, submarket, vendor AS mode FROM (
    SELECT *, row_number() OVER (PARTITION BY day, lvl, market, submarket ORDER BY n DESC, vendor ASC) AS r FROM vc) WHERE r = 1
),
wide AS (
  SELECT s.day, s.market, s.submarket, CASE WHEN s.lvl <= 2 THEN m.mode ELSE s.vkey END AS vendor, s.qci,
         s.traffic, s.mean, pw.p5, pw.p10, pw.p15, pw.p20
  FROM sums s JOIN pw USING (day, lvl, market, submarket, vkey, qci)
  LEFT JOIN modes m ON m.day = s.day AND m.lvl = s.lvl AND m.market = s.market AND m.submarket = s.submarket
  WHERE NOT contains(s.submarket, '-PART') AND NOT contains(s.market, 'Unknown')
)
{unions}"""


NORMALIZE_FEED_A = feed_a_sql()
NORMALIZE_FEED_B = feed_b_sql()
KPI_EXTRACT_ARCHIVE = stacked_feeds_sql()
KPI_REPORT = kpi_report_sql(PARSED_EXTRACT)
KPI_REPORT_FROM_FEEDS = kpi_report_sql(stacked_feeds_sql())
KPI_LAGGED_DAILY_REFRESH = kpi_report_sql(stacked_feeds_sql("2026-03-03", "2026-03-04"))
CELL_CLASS_LONG = f"SELECT day, market, submarket, vendor, cell, qci, num, den, rate, weight FROM ({class_rows_sql(PARSED_EXTRACT)})"

WEIGHTED_PERCENTILES = f"""SELECT cell, qci, max(value) FILTER (WHERE p = 5) AS p5, max(value) FILTER (WHERE p = 10) AS p10,
  max(value) FILTER (WHERE p = 15) AS p15, max(value) FILTER (WHERE p = 20) AS p20, max(value) FILTER (WHERE p = 50) AS p50
FROM ({percentile_sql(f"SELECT cell, qci, rate AS v, weight AS w FROM ({class_rows_sql(PARSED_EXTRACT, with_total=False)})", ["cell", "qci"], [5, 10, 15, 20, 50])})
GROUP BY cell, qci"""

CELLS_BEHIND_P5 = f"""WITH c AS (
  SELECT * FROM ({class_rows_sql(PARSED_EXTRACT, with_total=False)}) WHERE NOT contains(submarket, '-PART') AND NOT contains(market, 'Unknown')
), d AS (
  SELECT DISTINCT day, market, submarket, qci, cell, rate, weight FROM c WHERE rate IS NOT NULL
), j AS (
  SELECT d.*, coalesce(d.rate <= p.value * (1 + 1e-9), false) AS slow
  FROM d JOIN ({percentile_sql("SELECT day, market, submarket, qci, rate AS v, weight AS w FROM c", ["day", "market", "submarket", "qci"], [5])}) p
    USING (day, market, submarket, qci)
)
SELECT market, submarket, cell, qci, count(*) FILTER (slow) AS slow_days, count(*) AS measured_days,
  CAST(sum(weight) FILTER (slow) AS BIGINT) AS setups
FROM j GROUP BY market, submarket, cell, qci HAVING count(*) FILTER (slow) > 0"""

PLAIN_PERCENTILES = f"""SELECT market, submarket,
  quantile_cont(total_rate, 0.05) AS p5, quantile_cont(total_rate, 0.10) AS p10, quantile_cont(total_rate, 0.15) AS p15,
  quantile_cont(total_rate, 0.20) AS p20, quantile_cont(total_rate, 0.50) AS p50
FROM ({PARSED_EXTRACT}) GROUP BY market, submarket"""

CUMULATIVE_SHARE = f"""SELECT day, market, submarket, cell, rate_9 AS rate, weight_9 AS weight,
  100.0 * sum(weight_9) OVER (PARTITION BY day, market, submarket ORDER BY rate_9 ASC NULLS LAST, weight_9 ASC NULLS LAST, cell ROWS UNBOUNDED PRECEDING)
    / NULLIF(sum(weight_9) OVER (PARTITION BY day, market, submarket), 0) AS cum_share
FROM ({PARSED_EXTRACT})"""

FEED_JOIN_GAPS = "\nUNION ALL\n".join(
    f"""SELECT '{vendor}' AS vendor, k.day, k.site, k.cell,
  bool_or(k.t = 1) AS in_first, bool_or(k.t = 2) AS in_second, bool_or(k.t = 3) AS in_third,
  bool_or(lk.cell IS NOT NULL) AS in_lookup
FROM (SELECT CAST(ts AS DATE) AS day, site, cell, 1 AS t FROM {a}
      UNION ALL SELECT CAST(ts AS DATE), site, cell, 2 FROM {b}
      UNION ALL SELECT CAST(ts AS DATE), site, cell, 3 FROM {c}) k
LEFT JOIN (SELECT DISTINCT cell FROM ({_lookup(vendor, '2026-02-01')})) lk ON lk.cell = k.cell
GROUP BY k.day, k.site, k.cell
HAVING NOT (bool_or(k.t = 1) AND bool_or(k.t = 2) AND bool_or(k.t = 3) AND bool_or(lk.cell IS NOT NULL))"""
    for vendor, a, b, c in [("A", "a_totals", "a_classes", "a_setups"), ("B", "b_connections", "b_classes", "b_setups")]
)

def completeness_sql(start: str = "2026-03-01", end: str = "2026-03-08", since: str = "2026-02-01") -> str:
    """Expected, delivered and reported cells per day, vendor and submarket."""
    parts = []
    for vendor, feeds, report in (("A", ("a_totals", "a_classes", "a_setups"), feed_a_sql), ("B", ("b_connections", "b_classes", "b_setups"), feed_b_sql)):
        first, second, third = (f"(SELECT ts, site, cell FROM ({_window(t, start, end)}))" for t in feeds)
        parts.append(
            f"SELECT d.day, '{vendor}' AS vendor, e.market, e.submarket, count(DISTINCT e.cell) AS expected_cells, "
            "count(DISTINCT e.cell) FILTER (WHERE (d.day, e.cell) IN (SELECT (CAST(ts AS DATE), cell) FROM "
            f"(SELECT * FROM {first} INTERSECT SELECT * FROM {second} INTERSECT SELECT * FROM {third}))) AS delivered_cells, "
            "count(DISTINCT e.cell) FILTER (WHERE EXISTS (SELECT 1 FROM "
            f"(SELECT DISTINCT day, market, submarket, cell FROM ({report(start, end, since)})) r WHERE r.day = d.day AND r.cell = e.cell "
            "AND r.submarket = e.submarket AND r.market IS NOT DISTINCT FROM e.market)) AS reported_cells "
            f"FROM (SELECT CAST(unnest(range(DATE '{start}', DATE '{end}', INTERVAL 1 DAY)) AS DATE) AS day) d, ({_lookup(vendor, since)}) e "
            "GROUP BY d.day, e.market, e.submarket"
        )
    return f"SELECT *, reported_cells / expected_cells AS reported_share FROM ({' UNION ALL '.join(parts)})"


FEED_COMPLETENESS = completeness_sql()

ORACLE_SQL = {
    "normalize_feed_a": NORMALIZE_FEED_A,
    "normalize_feed_b": NORMALIZE_FEED_B,
    "kpi_extract_archive": KPI_EXTRACT_ARCHIVE,
    "kpi_report": KPI_REPORT,
    "kpi_report_from_feeds": KPI_REPORT_FROM_FEEDS,
    "kpi_lagged_daily_refresh": KPI_LAGGED_DAILY_REFRESH,
    "cell_class_long": CELL_CLASS_LONG,
    "weighted_percentiles": WEIGHTED_PERCENTILES,
    "plain_percentiles": PLAIN_PERCENTILES,
    "cells_behind_p5": CELLS_BEHIND_P5,
    "cumulative_share": CUMULATIVE_SHARE,
    "feed_join_gaps": FEED_JOIN_GAPS,
    "feed_completeness": FEED_COMPLETENESS,
}
