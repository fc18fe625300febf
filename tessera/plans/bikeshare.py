"""Bike-share analytics: monthly trip loads, station traffic, rider cohorts,
per-bike facts and checks on the trips and stations tables.

Trips are the large table; stations stay small (one row per dock).  Station
counts are aggregated before any join, so a busy station is one pre-summed
row per task rather than a hot join key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import quality
from tessera.operators.relational import count_per_key, group_facts
from tessera.schemas import STATIONS_SCHEMA, TRIPS_SCHEMA
from tessera.session import prepare, run_dir
from tessera.sources.files import months_between, read_csv, read_csv_skip_headers, render_period_path
from tessera.sources.sinks import ensure_table, replace_table, write_partitioned
from tessera.tables import read_table

# ---------------------------------------------------------------- transforms


def younger_riders(trips: DataFrame) -> DataFrame:
    """Trips by riders born after 2000."""
    return trips.where(F.col("birthyear") > 2000)


def older_riders(trips: DataFrame) -> DataFrame:
    """Trips by riders born in 1945 or earlier (a birth year of 0 is unknown)."""
    return trips.where((F.col("birthyear") > 0) & (F.col("birthyear") <= 1945))


def rides_per_bike(trips: DataFrame) -> DataFrame:
    """Lifetime rides per bike; a NULL bike ID counts 0."""
    return count_per_key(trips, "bikeid", "rides")


def stations_per_city(stations: DataFrame) -> DataFrame:
    """Docking stations per city; a NULL city counts 0."""
    return count_per_key(stations, "city", "station_count")


def duration_facts(trips: DataFrame) -> DataFrame:
    """Longest, shortest and mean trip duration per bike."""
    facts = group_facts(trips, "tripduration", "bikeid")
    return facts.withColumn("average_tripduration", F.col("average_tripduration").cast("double"))


def rider_cohorts(trips: DataFrame) -> DataFrame:
    """Trips and extreme birth year of the younger and older cohorts, from
    one pass over the trips."""
    young = (F.col("birthyear") > 2000)
    old = (F.col("birthyear") > 0) & (F.col("birthyear") <= 1945)
    s = trips.agg(
        F.count_if(young).alias("y_n"),
        F.max(F.when(young, F.col("birthyear"))).alias("y_b"),
        F.count_if(old).alias("o_n"),
        F.min(F.when(old, F.col("birthyear"))).alias("o_b"),
    )
    return s.select(
        F.inline(
            F.array(
                F.struct(F.lit("younger").alias("cohort"), F.col("y_n").alias("trips"), F.col("y_b").alias("extreme_birthyear")),
                F.struct(F.lit("older").alias("cohort"), F.col("o_n").alias("trips"), F.col("o_b").alias("extreme_birthyear")),
            )
        )
    )


def station_traffic(trips: DataFrame) -> DataFrame:
    """Departures and arrivals per (station ID, departure name).

    Counts are per ID; names come from distinct departure pairs, so a station
    that departs under two names gets two rows with equal counts, and one
    with only departures or only arrivals is dropped."""
    deps = trips.groupBy(F.col("from_station_id").alias("station_id")).agg(F.count(F.lit(1)).alias("num_departures"))
    arrs = trips.groupBy(F.col("to_station_id").alias("station_id")).agg(F.count(F.lit(1)).alias("num_arrivals"))
    names = trips.select(F.col("from_station_id").alias("station_id"), F.col("from_station_name").alias("station_name")).distinct()
    return names.join(deps, "station_id").join(arrs, "station_id").select("station_id", "station_name", "num_departures", "num_arrivals")


def dock_balance(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """How far each station fills up and runs empty within a month, and
    whether that exceeds its docks, so that bikes must be moved by truck.

    Balances run within a station's day; a month then adds up its days, so no
    task sorts more than one day of a station."""
    moved = trips.dropDuplicates(["trip_id"]).select(
        F.inline(
            F.array(
                F.struct(F.col("from_station_id").alias("station_id"), F.col("start_time").alias("at"), F.lit(1).alias("taken"), F.lit(0).alias("returned")),
                F.struct(F.col("to_station_id").alias("station_id"), F.col("end_time").alias("at"), F.lit(0).alias("taken"), F.lit(1).alias("returned")),
            )
        )
    )
    instants = moved.groupBy("station_id", F.to_date("at").alias("day"), "at").agg(F.sum("taken").alias("taken"), F.sum("returned").alias("returned"))
    change = F.col("returned") - F.col("taken")
    within_day = Window.partitionBy("station_id", "day").orderBy("at")
    days = (
        instants.withColumn("balance", F.sum(change).over(within_day))
        .groupBy("station_id", "day")
        .agg(F.sum("taken").alias("taken"), F.sum("returned").alias("returned"), F.min("balance").alias("low"), F.max("balance").alias("high"))
        .withColumn("month", F.trunc("day", "month").cast("date"))
    )
    earlier = Window.partitionBy("station_id", "month").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(change).over(earlier), F.lit(0))
    months = (
        days.withColumn("start", start)
        .groupBy("station_id", "month")
        .agg(
            F.sum("taken").alias("taken"),
            F.sum("returned").alias("returned"),
            F.least(F.lit(0), F.min(F.col("start") + F.col("low"))).alias("lowest"),
            F.greatest(F.lit(0), F.max(F.col("start") + F.col("high"))).alias("highest"),
        )
    )
    docks = stations.select(F.col("id").cast("long").alias("station_id"), F.col("dpcapacity").cast("int").alias("capacity"))
    return (
        months.withColumn("station_id", F.col("station_id").cast("long"))
        .join(docks, "station_id", "left")
        .withColumn("needs_truck", F.col("highest") - F.col("lowest") > F.col("capacity"))
    )


def _station_uses(trips: DataFrame) -> DataFrame:
    """Each trip as two uses: its origin at start and its destination at end."""
    return trips.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("from_station_id").alias("station_id"),
                    F.col("from_station_name").alias("name"),
                    F.col("start_time").alias("at"),
                    F.col("start_time").alias("trip_start"),
                    F.lit(1).alias("dep"),
                    F.lit(0).alias("arr"),
                ),
                F.struct(
                    F.col("to_station_id").alias("station_id"),
                    F.col("to_station_name").alias("name"),
                    F.col("end_time").alias("at"),
                    F.col("start_time").alias("trip_start"),
                    F.lit(0).alias("dep"),
                    F.lit(1).alias("arr"),
                ),
            )
        )
    )


def unknown_stations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Station IDs used by trips but missing from the stations table, with
    departures, arrivals and the earliest start of a trip using them."""
    per_id = _station_uses(trips).groupBy("station_id").agg(
        F.sum("dep").cast("long").alias("departures"),
        F.sum("arr").cast("long").alias("arrivals"),
        F.min("trip_start").alias("first_seen"),
    )
    return per_id.join(stations.select(F.col("id").alias("station_id")), "station_id", "left_anti")


def station_name_history(trips: DataFrame) -> DataFrame:
    """Stations used under more than one name, with each name's first and
    last use and number of uses.  The window runs over the small
    per-(station, name) summary only."""
    per_name = _station_uses(trips).groupBy("station_id", "name").agg(
        F.min("at").alias("first_used"), F.max("at").alias("last_used"), F.count(F.lit(1)).alias("trips")
    )
    names = F.count(F.lit(1)).over(Window.partitionBy("station_id"))
    return per_name.withColumn("_names", names).where(F.col("_names") >= 2).drop("_names")


TRIP_RULES = dict(
    key="trip_id",
    not_null=["trip_id", "start_time", "end_time", "bikeid", "tripduration", "from_station_id", "from_station_name", "to_station_id", "to_station_name"],
    max_length={"from_station_name": 100, "to_station_name": 100, "usertype": 20, "gender": 6},
)
STATION_RULES = dict(
    key="id",
    not_null=["id", "name", "city", "latitude", "longitude", "dpcapacity", "online_date"],
    max_length={"name": 250, "city": 100},
)


def check_constraints(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Violations of the declared keys, NOT NULL columns and text lengths."""
    return quality.constraint_report("bike_trips", trips, **TRIP_RULES).unionByName(
        quality.constraint_report("bike_stations", stations, **STATION_RULES)
    )


FORECAST_PERIOD = 28  # days
FORECAST_DAMPING = 0.8
FORECAST_PRIOR = 10  # trips


def departures_forecast(trips: DataFrame, first: dt.date) -> DataFrame:
    """Expected departures of each known station on each day from ``first`` to
    the end of its month, learned from the trips before that day only.

    The network's daily departures start from the last four weeks and carry on,
    damped, the change from the four weeks before, with the usual difference
    between weekdays.  Each station takes its share of all earlier trips.  A few
    made-up trips without change or difference keep short histories steady."""
    age = F.datediff(F.lit(first), F.to_date("start_time"))
    counts = (
        trips.where(age > 0)
        .select("trip_id", "from_station_id", F.weekday("start_time").alias("weekday"), age.alias("age"))
        .distinct()
        .groupBy("from_station_id", "weekday")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(F.col("age") <= FORECAST_PERIOD).alias("last"),
            F.count_if(F.col("age").between(FORECAST_PERIOD + 1, 2 * FORECAST_PERIOD)).alias("before"),
        )
    )
    # Seven rows of weekdays make one of the network, then one for each day.
    weekdays = counts.groupBy("weekday").agg(*[F.sum(c).alias(c) for c in ("trips", "last", "before")])
    network = weekdays.agg(
        *[F.sum(c).alias(c) for c in ("trips", "last", "before")],
        F.map_from_entries(F.collect_list(F.struct("weekday", "trips"))).alias("by_weekday"),
    ).where("trips > 0")
    end = F.last_day(F.lit(first))
    periods_ahead = (F.datediff("day", F.lit(first)) + 0.5) / FORECAST_PERIOD + 0.5
    change = (F.col("last") + FORECAST_PRIOR) / (F.col("before") + FORECAST_PRIOR)
    on_weekday = F.coalesce(F.col("by_weekday")[F.weekday("day")], F.lit(0))
    weekday_factor = (on_weekday + 10 * FORECAST_PRIOR) / (F.col("trips") / 7 + 10 * FORECAST_PRIOR)
    per_day = (F.col("last") + 1) / FORECAST_PERIOD * F.pow(change, FORECAST_DAMPING * periods_ahead) * weekday_factor
    days = network.select("*", F.explode(F.sequence(F.lit(first), end)).alias("day")).select("day", (per_day / F.col("trips")).alias("factor"))
    calendar = days.agg(F.collect_list(F.struct("day", "factor")).alias("days"))
    stations = counts.groupBy(F.col("from_station_id").alias("station_id")).agg(F.sum("trips").alias("trips"))
    # The calendar is one row of at most 31 days.
    return (
        stations.join(F.broadcast(calendar))
        .select("station_id", "trips", F.inline("days"))
        .select("station_id", "day", (F.col("trips") * F.col("factor")).alias("departures"))
    )


# ---------------------------------------------------------------- loads


def stage_csv(
    spark: SparkSession,
    source: str,
    target: str,
    schema,
    ignore_headers: int = 1,
    delimiter: str = ",",
    mode: str = "append",
) -> DataFrame:
    """Load delimited files by position into a typed table.

    ``append`` keeps the stored rows; ``replace`` clears the table first.
    Header lines are never loaded, and a line that cannot be typed fails the
    load before anything is written."""
    if mode not in ("append", "replace"):
        raise ValueError(f"unknown load mode {mode!r}")
    ensure_table(spark, target, schema)
    rows = read_csv_skip_headers(spark, source, schema, ignore_headers, delimiter)
    rows.write.mode("append" if mode == "append" else "overwrite").parquet(target)
    return spark.read.schema(schema).parquet(target)


MONTHLY_TEMPLATE = "{root}/{year}/{month}/trips.csv"


def load_trips_for_month(spark: SparkSession, root: str, run_date: dt.date, template: str = MONTHLY_TEMPLATE) -> DataFrame:
    """The trips of the run date's month only: the year and unpadded month are
    rendered into the path, so no other month's file is listed or read."""
    path = render_period_path(template.replace("{root}", root), run_date)
    return read_csv(spark, path, TRIPS_SCHEMA)


def backfill_trips(spark: SparkSession, root: str, first: dt.date, last: dt.date, target: str, template: str = MONTHLY_TEMPLATE) -> DataFrame:
    """Load every month from ``first`` to ``last`` into a table partitioned by
    (year, month), replacing only the loaded months' partitions.

    All months are read and written in one job; dynamic partition overwrite
    leaves other months untouched, so reruns neither duplicate nor erase.  It
    also skips months without rows, so these are emptied one by one."""
    months = months_between(first, last)
    trips = [load_trips_for_month(spark, root, m, template) for m in months]
    frames = [t.withColumn("year", F.lit(m.year)).withColumn("month", F.lit(m.month)) for t, m in zip(trips, months)]
    batch = frames[0]
    for f in frames[1:]:
        batch = batch.unionByName(f)
    write_partitioned(batch, target, ["year", "month"], mode="overwrite", dynamic=True)
    for t, m in zip(trips, months):
        if t.isEmpty():
            t.write.mode("overwrite").parquet(f"{target}/year={m.year}/month={m.month}")
    return spark.read.parquet(target)


def marts_load(spark: SparkSession, trips_csv: str, stations_csv: str, root: str) -> DataFrame:
    """Create and load the trips and stations tables from CSV, fail if either
    is empty (reporting both counts), then rebuild station traffic."""
    trips = stage_csv(spark, trips_csv, f"{root}/trips", TRIPS_SCHEMA, mode="replace")
    stations = stage_csv(spark, stations_csv, f"{root}/stations", STATIONS_SCHEMA, mode="replace")
    quality.raise_failures(quality.has_rows_report({"trips": trips, "stations": stations}), "row count check", ["table_name"])
    return replace_table(station_traffic(trips), f"{root}/station_traffic")


# ---------------------------------------------------------------- jobs


def _trips(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, folder, "bike_trips", TRIPS_SCHEMA)


def _stations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bike_stations", STATIONS_SCHEMA)


def rides_per_bike_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime rides per bike."""
    return rides_per_bike(_trips(spark, folder))


def stations_per_city_job(spark: SparkSession, folder: str) -> DataFrame:
    """Docking stations per city."""
    prepare(spark)
    return stations_per_city(_stations(spark, folder))


def bike_duration_facts_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per-bike duration facts, saved as a replaced derived table."""
    path = f"{out_dir or run_dir(spark, 'facts')}/bike_duration_facts"
    return replace_table(duration_facts(_trips(spark, folder)), path)


def bike_rider_cohorts_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Replace the cohort, rides-per-bike and stations-per-city tables and
    report each cohort's size and extreme birth year."""
    trips, stations = _trips(spark, folder), _stations(spark, folder)
    root = out_dir or run_dir(spark, "cohorts")
    replace_table(younger_riders(trips), f"{root}/younger_riders")
    replace_table(older_riders(trips), f"{root}/older_riders")
    replace_table(rides_per_bike(trips), f"{root}/lifetime_rides")
    replace_table(stations_per_city(stations), f"{root}/city_station_counts")
    return rider_cohorts(trips)


def trips_unknown_stations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Station IDs used by trips but missing from the stations table."""
    return unknown_stations(_trips(spark, folder), _stations(spark, folder))


def station_name_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stations used under more than one name, with when each name was used."""
    return station_name_history(_trips(spark, folder))


def check_constraints_job(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the declared keys, NOT NULL columns and text lengths."""
    return check_constraints(_trips(spark, folder), _stations(spark, folder))


def station_traffic_job(spark: SparkSession, folder: str) -> DataFrame:
    """Departures and arrivals per station, from the trips table."""
    return station_traffic(_trips(spark, folder))


def station_dock_balance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly dock balance of every station."""
    prepare(spark)
    return dock_balance(read_table(spark, folder, "bike_trips"), read_table(spark, folder, "bike_stations"))


def station_demand_forecast_job(spark: SparkSession, folder: str, first: dt.date = dt.date(2025, 12, 1)) -> DataFrame:
    """Expected departures per station and day of the month from ``first`` on."""
    return departures_forecast(_trips(spark, folder), first)
