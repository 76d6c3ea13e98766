"""Demand and tipping views over the facts and the high-volume trips.

All three are grouped aggregates with map-side partial aggregation; the zone
lookup is a bounded broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions.time import month_start
from tripmart.operators.joins import lookup_join
from tripmart.plans.facts import FACT_TRIPS_SQL, taxi_facts
from tripmart.sources.tables import read_trips, read_zones


def hourly_trip_profile(facts: DataFrame) -> DataFrame:
    """Trips and mean total per service, pickup weekday (1 = Sunday) and hour of day."""
    return (facts.groupBy("service_type",
                          F.dayofweek("pickup_datetime").alias("pickup_weekday"),
                          F.hour("pickup_datetime").alias("pickup_hour"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg("total_amount").cast("double").alias("avg_total_amount")))


def tip_share_by_payment(facts: DataFrame) -> DataFrame:
    """Tips as a percent of fares per service, pickup month and payment label.

    The percent is the ratio of the sums (null when the fares sum to zero), so
    large trips weigh more than small ones.
    """
    out = (facts.groupBy("service_type", month_start("pickup_datetime").alias("pickup_month"),
                         "payment_type_description")
           .agg(F.count(F.lit(1)).alias("trips"), F.sum("tip_amount").alias("tip_amount"),
                F.sum("fare_amount").alias("fare_amount")))
    pct = F.when(F.col("fare_amount") != 0,
                 F.col("tip_amount").cast("double") / F.col("fare_amount").cast("double") * 100)
    return out.withColumn("tip_pct", pct)


def operator_monthly_trips(hvfhv: DataFrame, zones: DataFrame) -> DataFrame:
    """High-volume trips per operator licence, pickup month and pickup borough.

    Pickups without a matching zone keep a null borough.
    """
    with_borough = lookup_join(hvfhv, zones, "pulocationid", "locationid", {"borough": "pickup_borough"},
                               how="left")
    return (with_borough.groupBy("hvfhs_license_num", month_start("pickup_datetime").alias("pickup_month"),
                                 "pickup_borough")
            .agg(F.count(F.lit(1)).alias("trips")))


def airport_trip_share(trips: DataFrame, zones: DataFrame, service: str) -> DataFrame:
    """Share of trips that start or end in an airport zone, per pickup month of one service.

    Rows that agree on the trip key are one trip, however often it was delivered.
    """
    svc = schemas.service(service)
    airports = zones.filter("service_zone = 'Airports'").select(F.col("locationid").alias("zone"))
    trip = trips.select(*svc.key_columns).distinct()
    for end in ("pulocationid", "dolocationid"):
        trip = trip.join(airports.select(F.col("zone").alias(f"{end}_airport")), F.col(end) == F.col(f"{end}_airport"),
                         "left")
    at_airport = F.count_if(F.coalesce("pulocationid_airport", "dolocationid_airport").isNotNull())
    return (trip.groupBy(F.lit(service.capitalize()).alias("service_type"),
                         F.date_trunc("month", svc.pickup).cast("timestamp_ntz").alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("trips"), at_airport.alias("airport_trips"))
            .withColumn("airport_share", F.col("airport_trips") / F.col("trips")))


# ---- jobs over a data folder -------------------------------------------------

def run_airport_trip_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of taxi trips that start or end in an airport zone, per service and pickup month."""
    zones = read_zones(spark, root)
    yellow, green = (airport_trip_share(read_trips(spark, root, s), zones, s) for s in ("yellow", "green"))
    return yellow.unionByName(green)


def run_hourly_trip_profile(spark: SparkSession, root: str) -> DataFrame:
    """Trips and mean total per service, pickup weekday and hour."""
    return hourly_trip_profile(taxi_facts(spark, root, ["pickup_datetime", "total_amount"]))


def run_tip_share_by_payment(spark: SparkSession, root: str) -> DataFrame:
    """Tip percent of fares per service, pickup month and payment label."""
    return tip_share_by_payment(taxi_facts(
        spark, root, ["pickup_datetime", "payment_type_description", "fare_amount", "tip_amount"]))


def run_hvfhv_operator_monthly_trips(spark: SparkSession, root: str) -> DataFrame:
    """High-volume trips per licence, pickup month and pickup borough."""
    return operator_monthly_trips(read_trips(spark, root, "fhvhv"), read_zones(spark, root))


# ---- reference SQL (DuckDB dialect) ------------------------------------------

HOURLY_TRIP_PROFILE_SQL = f"""
select service_type, cast(dayofweek(pickup_datetime) + 1 as integer) as pickup_weekday,
       cast(hour(pickup_datetime) as integer) as pickup_hour, count(*) as trips,
       cast(avg(total_amount) as double) as avg_total_amount
from ({FACT_TRIPS_SQL}) group by all
"""

TIP_SHARE_BY_PAYMENT_SQL = f"""
select service_type, cast(date_trunc('month', pickup_datetime) as timestamp) as pickup_month,
       payment_type_description, count(*) as trips, sum(tip_amount) as tip_amount, sum(fare_amount) as fare_amount,
       case when sum(fare_amount) != 0
            then cast(sum(tip_amount) as double) / cast(sum(fare_amount) as double) * 100 end as tip_pct
from ({FACT_TRIPS_SQL}) group by all
"""

HVFHV_OPERATOR_MONTHLY_TRIPS_SQL = """
select h.hvfhs_license_num, cast(date_trunc('month', h.pickup_datetime) as timestamp) as pickup_month,
       z.borough as pickup_borough, count(*) as trips
from hvfhv_trips h left join zones z on h.pulocationid = z.locationid
group by all
"""

AIRPORT_TRIP_SHARE_SQL = """
with trips as (
  select distinct 'Yellow' as service_type, vendorid, tpep_pickup_datetime as pickup, tpep_dropoff_datetime as dropoff,
         pulocationid, dolocationid
  from yellow_trips
  union all
  select distinct 'Green', vendorid, lpep_pickup_datetime, lpep_dropoff_datetime, pulocationid, dolocationid
  from green_trips
), airports as (select locationid from zones where service_zone = 'Airports')
select service_type, cast(date_trunc('month', pickup) as timestamp) as pickup_month, count(*) as trips,
       count(*) filter (where pulocationid in (from airports) or dolocationid in (from airports)) as airport_trips,
       count(*) filter (where pulocationid in (from airports) or dolocationid in (from airports)) / count(*)
           as airport_share
from trips group by all
"""
