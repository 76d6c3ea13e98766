"""Estimates of demand: taxi pickups of the coming month, and for-hire trips whose zones were not recorded."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.time import in_period, in_range
from tripmart.plans.once import LABELS, distinct_taxi_trips
from tripmart.sources.tables import read_trips, read_zones

WEEKS = 8


def zone_demand_forecast(trips: DataFrame, zones: DataFrame, first_day: dt.date, days: int) -> DataFrame:
    """Expected and actual pickups per service, zone and day for ``days`` days from ``first_day``.

    The forecast is the zone's daily mean over the last ``WEEKS`` weeks before ``first_day``, times how the service's
    pickups on that weekday compare with its other days. Single days of one zone are few trips and vary by chance; means over
    many days, and a weekday pattern taken from all zones, vary far less. Later trips have no influence.
    """
    start = first_day - dt.timedelta(weeks=WEEKS)
    daily = (trips.filter(in_range("pickup", start, first_day + dt.timedelta(days=days)))
             .groupBy("service_type", F.col("pulocationid").alias("locationid"), F.to_date("pickup").alias("pickup_date"))
             .agg(F.count(F.lit(1)).alias("n")))
    past = daily.filter(F.col("pickup_date") < F.lit(first_day))
    weekday = F.dayofweek("pickup_date").alias("weekday")
    zone_mean = past.groupBy("service_type", "locationid").agg((F.sum("n") / (7 * WEEKS)).alias("daily_mean"))
    by_weekday = past.groupBy("service_type", weekday).agg(F.sum("n").alias("n"))
    in_total = past.groupBy("service_type").agg(F.sum("n").alias("total"))
    pattern = by_weekday.join(in_total, "service_type").select("service_type", "weekday",
                                                              (7 * F.col("n") / F.col("total")).alias("factor"))
    calendar = F.sequence(F.lit(first_day), F.lit(first_day + dt.timedelta(days=days - 1)))
    cells = (zones.select(F.col("locationid").cast("int").alias("locationid"),
                          F.explode(F.array(*map(F.lit, LABELS.values()))).alias("service_type"))
             .select("service_type", "locationid", F.explode(calendar).alias("pickup_date")).withColumn("weekday", weekday))
    actual = daily.select("service_type", "locationid", "pickup_date", F.col("n").alias("actual"))
    return (cells.join(zone_mean, ["service_type", "locationid"], "left").join(pattern, ["service_type", "weekday"], "left")
            .join(actual, ["service_type", "locationid", "pickup_date"], "left")
            .select("service_type", "locationid", "pickup_date",
                    F.coalesce(F.col("daily_mean") * F.coalesce("factor", F.lit(0.0)), F.lit(0.0)).alias("expected_trips"),
                    F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual_trips")))


def share_out(known: np.ndarray, no_dropoff: np.ndarray, no_pickup: np.ndarray, neither: float,
              tolerance: float = 1e-7, max_rounds: int = 100_000) -> np.ndarray:
    """Estimated trips per route: known ones, and trips with a missing end in proportion to the estimates that fit.

    ``known`` is a matrix of pickup by dropoff zones, ``no_dropoff`` and ``no_pickup`` count trips by their one known zone, and
    ``neither`` those without any. Estimates are shared out again until none changes by more than ``tolerance`` of itself.
    """
    estimate, routes = known.astype(float), known > 0
    for _ in range(max_rounds):
        by_pickup, by_dropoff = estimate.sum(axis=1), estimate.sum(axis=0)
        factor = (np.divide(no_dropoff, by_pickup, out=np.zeros(len(by_pickup)), where=by_pickup > 0)[:, None]
                  + np.divide(no_pickup, by_dropoff, out=np.zeros(len(by_dropoff)), where=by_dropoff > 0)
                  + neither / max(estimate.sum(), 1))
        changed = known + estimate * factor
        if np.all(np.abs(changed - estimate)[routes] <= tolerance * changed[routes]):
            return changed
        estimate = changed
    return estimate


def fhv_route_demand_estimate(fhv: DataFrame, zones: DataFrame) -> DataFrame:
    """All trips per route between known zones, those without a recorded zone included.

    Spark counts trips per pair of zones, known or missing. These counts are bounded by the square of the number of zones, so the
    sharing out runs on them alone.
    """
    known = zones.filter("borough != 'Unknown'").select(F.col("locationid").cast("string").alias("text"),
                                                        F.col("locationid").cast("bigint").alias("id"))
    ends = (fhv.join(known.toDF("pulocationid", "pickup"), "pulocationid", "left")
            .join(known.toDF("dolocationid", "dropoff"), "dolocationid", "left"))
    counts = [tuple(r) for r in ends.groupBy("pickup", "dropoff").count().collect()]
    ids = sorted({i for p, d, _ in counts for i in (p, d) if i is not None})
    place, n = {zone: i for i, zone in enumerate(ids)}, len(ids)
    both, no_dropoff, no_pickup, neither = np.zeros((n, n)), np.zeros(n), np.zeros(n), 0
    for pickup, dropoff, trips in counts:
        if pickup is not None and dropoff is not None:
            both[place[pickup], place[dropoff]] = trips
        elif pickup is not None:
            no_dropoff[place[pickup]] = trips
        elif dropoff is not None:
            no_pickup[place[dropoff]] = trips
        else:
            neither = trips
    estimate = share_out(both, no_dropoff, no_pickup, neither)
    rows = [(ids[i], ids[j], int(both[i, j]), float(estimate[i, j])) for i, j in zip(*np.nonzero(both))]
    return fhv.sparkSession.createDataFrame(
        rows, "pickup_locationid bigint, dropoff_locationid bigint, known_trips bigint, estimated_trips double")


# ---- jobs over a data folder -------------------------------------------------

def run_zone_demand_forecast(spark: SparkSession, root: str, first_day: dt.date = dt.date(2020, 11, 1),
                             days: int = 30) -> DataFrame:
    """Forecast the daily taxi pickups of every zone for one month (default 2020-11) and set them against what happened."""
    return zone_demand_forecast(distinct_taxi_trips(spark, root), read_zones(spark, root), first_day, days)


def run_fhv_route_demand_estimate(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """Estimate all for-hire trips of one year per route, with the many that lack a recorded zone."""
    return fhv_route_demand_estimate(read_trips(spark, root, "fhv").filter(in_period("pickup_datetime", year)),
                                     read_zones(spark, root))
