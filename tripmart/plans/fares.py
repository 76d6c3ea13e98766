"""Usual fares learned from one year, and how far the next year's fares are from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions.time import in_period
from tripmart.sources.tables import read_trips

LAST_STEP = 160  # 40 miles, or 160 minutes.
AUDIT_COLUMNS = ["service_type", "source_file", "vendorid", "pickup_datetime", "dropoff_datetime", "pulocationid",
                 "dolocationid", "ratecodeid", "trip_distance", "fare_amount"]


def valid_fares(trips: DataFrame, service: str) -> DataFrame:
    """Trips with both times and a finite fare and distance above 0, with the columns of the audit."""
    svc = schemas.service(service)

    def above_zero(name: str) -> Column:
        return (F.col(name) > 0) & (F.col(name) < float("inf"))

    return (trips.filter(F.col(svc.pickup).isNotNull() & F.col(svc.dropoff).isNotNull()
                         & above_zero("fare_amount") & above_zero("trip_distance"))
            .withColumnsRenamed({svc.pickup: "pickup_datetime", svc.dropoff: "dropoff_datetime"})
            .withColumn("service_type", F.lit(service.capitalize())).select(*AUDIT_COLUMNS))


def steps(trips: DataFrame) -> DataFrame:
    """Add the trip's length in quarter miles and its duration in minutes; all very long trips share the last step."""
    minutes = F.timestamp_diff("MINUTE", F.col("pickup_datetime"), F.col("dropoff_datetime"))
    return trips.withColumns({
        "distance_step": F.round(4 * F.least("trip_distance", F.lit(LAST_STEP / 4))).cast("int"),
        "minute_step": F.greatest(F.lit(0), F.least(minutes, F.lit(LAST_STEP))).cast("int")})


def usual_by_step(trips: DataFrame, step: str, value: str, name: str) -> DataFrame:
    """Median ``value`` per service and ``step`` as column ``name``, for every step from 0 to ``LAST_STEP``.

    Medians keep a few absurd distances or fares from moving the result. A step
    without trips takes the value of the nearest shorter step, then of the nearest
    longer one; a service without trips takes the mean of the other, else 0.
    """
    services = trips.sparkSession.createDataFrame([("Yellow",), ("Green",)], "service_type string")
    grid = services.select("service_type", F.explode(F.sequence(F.lit(0), F.lit(LAST_STEP))).alias(step))
    medians = trips.groupBy("service_type", step).agg(F.percentile_approx(value, 0.5).alias("median"))
    by_step = Window.partitionBy("service_type").orderBy(step)
    shorter = F.last("median", ignorenulls=True).over(by_step)
    longer = F.first("median", ignorenulls=True).over(by_step.rowsBetween(0, Window.unboundedFollowing))
    filled = grid.join(medians, ["service_type", step], "left").withColumn("own", F.coalesce(shorter, longer))
    return filled.select("service_type", step, F.coalesce(
        "own", F.avg("own").over(Window.partitionBy(step)), F.lit(0.0)).alias(name))


def expected_fare_audit(valid: DataFrame, learn_year: int = 2019, audit_year: int = 2020) -> DataFrame:
    """Valid trips of ``audit_year`` with ``expected_fare`` and ``fare_gap``, the fare less what is expected.

    Meters charge for distance and time. Expected is therefore the usual fare of
    ``learn_year`` for the distance, plus what trips of that duration usually cost
    beyond it. Both tables have a row per service and step, 322 each, so they are
    broadcast. Without a trip to learn from, 0 is expected.
    """
    learned = steps(valid.filter(in_period("pickup_datetime", learn_year)))
    by_distance = F.broadcast(usual_by_step(learned, "distance_step", "fare_amount", "for_distance"))
    beyond = (learned.join(by_distance, ["service_type", "distance_step"])
              .withColumn("beyond", F.col("fare_amount") - F.col("for_distance")))
    by_minute = F.broadcast(usual_by_step(beyond, "minute_step", "beyond", "for_time"))
    return (steps(valid.filter(in_period("pickup_datetime", audit_year)))
            .join(by_distance, ["service_type", "distance_step"]).join(by_minute, ["service_type", "minute_step"])
            .withColumn("expected_fare", F.col("for_distance") + F.col("for_time"))
            .select(*AUDIT_COLUMNS, "expected_fare", (F.col("fare_amount") - F.col("expected_fare")).alias("fare_gap")))


# ---- jobs over a data folder -------------------------------------------------

def run_expected_fare_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every valid taxi fare of 2020 against what 2019 leads one to expect."""
    yellow, green = (valid_fares(read_trips(spark, root, name), name) for name in ("yellow", "green"))
    return expected_fare_audit(yellow.unionByName(green))
