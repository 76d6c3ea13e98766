"""Data tests and rankings find what they are there to find. All rows are made up."""

from __future__ import annotations

import datetime as dt

from tripmart.plans import percentiles, quality

STAGED = "tripid string, pickup_locationid bigint, dropoff_locationid bigint"
ZONES = "locationid int, borough string, zone string, service_zone string"


def test_duplicate_null_and_unknown_are_reported(spark):
    green = spark.createDataFrame([("a", 1, 2), ("a", 1, 999), (None, 2, None)], STAGED)
    yellow = spark.createDataFrame([("a", 1, 1)], STAGED)
    zones = spark.createDataFrame([(1, "Queens", "One", "Boro Zone"), (2, "Queens", "Two", "Boro Zone")], ZONES)
    assert [tuple(r) for r in quality.unique_tripid_failures(green, yellow).collect()] == [("stage_green", "a", 2)]
    assert sorted(tuple(r) for r in quality.null_tripid_counts(green, yellow).collect()) == [
        ("stage_green", 1), ("stage_yellow", 0)]
    missing = quality.zone_relationship_failures(green, yellow, zones).collect()
    assert [(r["model"], r["column_name"], r["locationid"]) for r in missing] == [
        ("stage_green", "dropoff_locationid", 999)]


def test_second_slowest_route_and_routes_in_order(spark):
    p90 = spark.createDataFrame(
        [(2019, 11, "A", i, zone, seconds) for i, (zone, seconds) in enumerate([("X", 9.0), ("Y", 5.0), ("Z", 7.0)])]
        + [(2019, 11, "B", 1, "X", 3.0), (2019, 10, "A", 1, "W", 8.0)],
        "trip_year int, trip_month int, pickup_zone string, dropoff_locationid int, dropoff_zone string, "
        "p90_trip_duration double")
    zones = spark.createDataFrame([("A",), ("B",)], "zone string")
    assert [tuple(r) for r in percentiles.nth_slowest_route(p90, zones, 2019, 11).collect()] == [("A", "Z", 7.0)]
    assert [r["dropoff_zone"] for r in percentiles.routes_from_zone(p90, "A", 2019, 11).collect()] == ["X", "Z", "Y"]
