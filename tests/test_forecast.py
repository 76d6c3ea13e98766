"""Demand estimates: held-out error of the forecast, and the balance that route estimates must satisfy."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from tripmart.plans import forecast
from tripmart.plans.once import distinct_taxi_trips
from tripmart.sources.tables import read_zones


def test_forecast_beats_repeating_an_earlier_month_and_ignores_later_trips(spark, sf_mid):

    trips, zones = distinct_taxi_trips(spark, sf_mid), read_zones(spark, sf_mid)
    first = dt.date(2020, 11, 1)
    rows = forecast.zone_demand_forecast(trips, zones, first, 30).collect()
    assert len(rows) == 2 * 265 * 30 and all(r.expected_trips >= 0 for r in rows)
    earlier = {(r[0], r[1], r[2] + dt.timedelta(35)): r[3] for r in trips.groupBy(
        "service_type", "pulocationid", F.to_date("pickup")).count().filter("`to_date(pickup)` is not null").collect()
        if r[2].year < 2021}
    errors = defaultdict(lambda: [0, 0.0, 0.0])
    for service, zone, day, expected, actual in rows:
        total = errors[service]
        total[0] += actual
        total[1] += (expected - actual) ** 2
        total[2] += (earlier.get((service, zone, day), 0) - actual) ** 2
    assert all(e[1] <= 0.75 * e[2] for e in errors.values() if e[0] >= 100) and errors["Yellow"][0] >= 100
    before = trips.filter(F.col("pickup") < F.lit(first))
    again = forecast.zone_demand_forecast(before, zones, first, 30).collect()
    def key(r):
        return tuple(r)[:3]

    assert [r.expected_trips for r in sorted(again, key=key)] == [r.expected_trips for r in sorted(rows, key=key)]


def test_route_estimates_balance():
    known = np.array([[5, 0, 1], [2, 7, 0], [0, 0, 0]])
    no_dropoff, no_pickup, neither = np.array([4, 10, 3]), np.array([6, 0, 2]), 20
    found = forecast.share_out(known, no_dropoff, no_pickup, neither)
    share = (known + found * (no_dropoff / np.maximum(found.sum(1), 1e-9))[:, None] * (found > 0)
             + found * (no_pickup / np.maximum(found.sum(0), 1e-9)) + found * neither / found.sum())
    assert np.allclose(found, share, rtol=1e-4) and np.all((found > 0) == (known > 0))
    # the trips from the third zone fit no route
    assert np.isclose(found.sum(), known.sum() + 14 + 8 + 20)


def test_routes_of_the_year(spark, sf_small):
    rows = forecast.run_fhv_route_demand_estimate(spark, sf_small).collect()
    assert rows and all(r.estimated_trips >= r.known_trips > 0 for r in rows)
