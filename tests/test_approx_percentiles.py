"""Approximate percentiles land within 1% of n of the exact discrete rank."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tripmart.plans import facts, percentiles, staging
from tripmart.sources.tables import read_trips, read_zones


def _rank_bounds(values, v):
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    return below + 1, at_most


def _check(groups, approx, k=90, d=101):
    for key, values in groups.items():
        if not values:
            assert approx.get(key) is None
            continue
        n = len(values)
        target = math.ceil(k * n / d)
        lo, hi = _rank_bounds(values, approx[key])
        tolerance = 0.01 * n
        assert lo - tolerance <= target <= hi + tolerance, (key, n, target, lo, hi)


def test_route_travel_time_rank_error(spark, sf_mid):
    dim = facts.dim_fhv_trips(facts.fact_fhv_trips(staging.stage_fhv(read_trips(spark, sf_mid, "fhv")),
                                                   read_zones(spark, sf_mid)))
    approx = {tuple(r[:6]): r.p90_trip_duration for r in percentiles.route_travel_time_p90(dim).collect()}
    rows = dim.select("year", "month", "pickup_locationid", "pickup_zone", "dropoff_locationid", "dropoff_zone",
                      F.timestamp_diff("SECOND", "pickup_datetime", "dropoff_datetime").alias("d")).collect()
    groups = {}
    for r in rows:
        groups.setdefault(tuple(r[:6]), [])
        if r.d is not None:
            groups[tuple(r[:6])].append(r.d)
    assert set(groups) == set(approx)
    _check(groups, approx)


def test_monthly_fare_rank_error(spark, sf_mid):
    fact = facts.fact_trips(staging.stage_green(read_trips(spark, sf_mid, "green")),
                            staging.stage_yellow(read_trips(spark, sf_mid, "yellow")), read_zones(spark, sf_mid))
    out = percentiles.monthly_fare_percentiles(fact, 2020, 4, formatted=False)
    approx = {r.service_type: r.fare_p90 for r in out.collect()}
    rows = (fact.filter((F.col("pickup_datetime") >= "2020-04-01") & (F.col("pickup_datetime") < "2020-05-01")
                        & (F.col("fare_amount") > 0)).select("service_type", "fare_amount").collect())
    groups = {}
    for r in rows:
        groups.setdefault(r.service_type, []).append(r.fare_amount)
    _check(groups, approx)


def test_valid_fare_rank_error(spark, sf_mid):
    green = staging.stage_green(read_trips(spark, sf_mid, "green"))
    yellow = staging.stage_yellow(read_trips(spark, sf_mid, "yellow"))
    out = percentiles.valid_fare_percentiles(green, yellow, formatted=False)
    approx = {(r.taxi_type, r.year, r.month): r.fare_p90 for r in out.collect()}
    rows = []
    for label, df in (("Green Taxi", green), ("Yellow Taxi", yellow)):
        rows += [((label, r.y, r.m), r.fare_amount) for r in
                 df.filter((F.col("fare_amount") > 0) & (F.col("trip_distance") > 0)
                           & F.col("payment_type_description").isin("Cash", "Credit Card"))
                 .select(F.year("pickup_datetime").alias("y"), F.month("pickup_datetime").alias("m"),
                         "fare_amount").collect()]
    groups = {}
    for key, fare in rows:
        groups.setdefault(key, []).append(fare)
    assert set(groups) == set(approx)
    _check(groups, approx)


def test_stored_sketches_merge_to_months_and_take_a_corrected_day(spark, sf_mid, tmp_path):
    trips = facts.taxi_facts(spark, sf_mid, ["pickup_datetime", "fare_amount"]).filter(
        "pickup_datetime >= '2019-03-01' and pickup_datetime < '2019-05-01'")
    sketches = percentiles.FareSketches(spark, "sketched_fares", str(tmp_path / "sketches"))
    day = "to_date(pickup_datetime) = date '2019-03-07'"
    sketches.update(trips.selectExpr("service_type", "pickup_datetime", f"if({day}, 1000000, fare_amount) fare_amount"))
    sketches.update(trips.filter(day))
    groups = {}
    for r in trips.filter("fare_amount > 0").selectExpr("service_type", "trunc(pickup_datetime, 'month') m",
                                                        "cast(fare_amount as double) v").collect():
        groups.setdefault((r.service_type, r.m), []).append(r.v)
    found = {(r.service_type, r.period_start): r for r in sketches.percentiles().collect()}
    assert {k: r.trips for k, r in found.items()} == {k: len(v) for k, v in groups.items()}
    _check(groups, {k: r.fare_p90 for k, r in found.items()})
    _check(groups, {k: r.fare_p97 for k, r in found.items()}, 97)
