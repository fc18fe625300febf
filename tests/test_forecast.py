"""Station forecasts against a constant one, and on rows made up for the test."""

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.plans import bikeshare
from tessera.tables import read_table

FIRST = dt.date(2025, 12, 1)


def deviance(real, expected):
    return 2 * ((real * math.log(real / expected) if real else 0) - real + expected)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_a_constant_one(spark, data_root, scale):
    rows = bikeshare.station_demand_forecast_job(spark, f"{data_root}/{scale}").collect()
    trips = read_table(spark, f"{data_root}/{scale}", "bike_trips").select("trip_id", "from_station_id", F.to_date("start_time")).distinct().collect()
    past = Counter(s for _, s, day in trips if day < FIRST)
    real = Counter((s, day) for _, s, day in trips if day >= FIRST)
    assert {(r.station_id, r.day) for r in rows} == {(s, FIRST + dt.timedelta(i)) for s in past for i in range(31)}
    assert len(rows) == 31 * len(past) and all(r.departures > 0 for r in rows)
    days = (FIRST - dt.date(2025, 1, 1)).days
    error = sum(deviance(real[r.station_id, r.day], r.departures) for r in rows)
    assert error < sum(deviance(real[r.station_id, r.day], past[r.station_id] / days) for r in rows)


def test_forecast_knows_only_the_past(spark):
    trip = lambda i, day, station: (i, dt.datetime.combine(day, dt.time(23, 59)), station)
    past = [trip(i, FIRST - dt.timedelta(1 + i % 56), 1 + i % 2) for i in range(560)]
    table = lambda rows: spark.createDataFrame(rows, "trip_id long, start_time timestamp_ntz, from_station_id long")
    forecast = lambda rows, first=FIRST: {(r.station_id, r.day): r.departures for r in bikeshare.departures_forecast(table(rows), first).collect()}
    alone = forecast(past)
    assert forecast(past + past[:50] + [trip(1000 + i, FIRST, 1 + i % 3) for i in range(99)]) == pytest.approx(alone)
    # Ten trips a day without any change go on, half of them at each station.
    assert all(v == pytest.approx(5, rel=0.02) for v in alone.values()) and len(alone) == 62
    assert len(forecast(past, dt.date(2025, 11, 29))) == 4
    assert forecast(past, dt.date(2025, 1, 1)) == {} == forecast([])
