"""Dimension and fact models: zones, taxi facts and FHV facts.

Facts keep only trips whose both ends match a zone outside the ``Unknown``
borough. The zone lookup is a bounded dimension, so both zone joins are
broadcast hash joins and the trip side is never shuffled for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.joins import known_zone_route_join
from tripmart.plans.staging import (STAGE_FHV_2019_SQL, STAGE_GREEN_SQL, STAGE_YELLOW_SQL, stage_fhv,
                                    stage_green, stage_yellow, staged_taxi_trips)
from tripmart.sources.tables import publish_view, read_trips, read_zones, write_table


def dim_zones(zones: DataFrame) -> DataFrame:
    """The zone lookup with ``Boro`` replaced by ``Green`` in ``service_zone``."""
    return zones.select(
        "locationid", "borough", "zone",
        F.replace(F.col("service_zone"), F.lit("Boro"), F.lit("Green")).alias("service_zone"),
    )


FACT_COLUMNS = [
    "tripid", "vendorid", "service_type", "ratecodeid", "pickup_locationid", "pickup_borough",
    "pickup_zone", "dropoff_locationid", "dropoff_borough", "dropoff_zone", "pickup_datetime",
    "dropoff_datetime", "store_and_fwd_flag", "passenger_count", "trip_distance", "trip_type",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "payment_type_description",
]


def tag_service(staged: DataFrame, label: str, column: str = "service_type") -> DataFrame:
    return staged.withColumn(column, F.lit(label))


def fact_trips(green_staged: DataFrame, yellow_staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Staged green and yellow trips tagged by service, with borough and zone at both ends.

    Staged trips need their two location IDs; of the other columns, those that are there are kept. Zones are
    joined before the services are stacked, so Spark reads and joins each service's trips in one step.
    """
    green, yellow = (known_zone_route_join(tag_service(staged, label), zones)
                     for staged, label in ((green_staged, "Green"), (yellow_staged, "Yellow")))
    facts = green.unionByName(yellow)
    return facts.select(*[c for c in FACT_COLUMNS if c in facts.columns])


FHV_FACT_COLUMNS = [
    "dispatching_base_num", "service_type", "pickup_locationid", "pickup_borough", "pickup_zone",
    "dropoff_locationid", "dropoff_borough", "dropoff_zone", "pickup_datetime", "dropoff_datetime",
    "sr_flag",
]


def fact_fhv_trips(fhv_staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Staged FHV trips tagged ``Fhv``, with borough and zone at both ends."""
    return known_zone_route_join(tag_service(fhv_staged, "Fhv"), zones).select(*FHV_FACT_COLUMNS)


def dim_fhv_trips(fhv_facts: DataFrame) -> DataFrame:
    """FHV facts plus pickup ``year`` and ``month``, placed before ``sr_flag``."""
    cols = [c for c in FHV_FACT_COLUMNS if c != "sr_flag"]
    return fhv_facts.select(*cols, F.year("pickup_datetime").alias("year"),
                            F.month("pickup_datetime").alias("month"), "sr_flag")


# ---- jobs over a data folder -------------------------------------------------

def build_dim_zones(spark: SparkSession, root: str) -> DataFrame:
    return write_table(dim_zones(read_zones(spark, root)), spark, "dim_zones")


def build_fact_trips(spark: SparkSession, root: str, zones: DataFrame | None = None) -> DataFrame:
    """Store the zone dimension, publish the staging views, then store the taxi fact table."""
    zones = zones if zones is not None else build_dim_zones(spark, root)
    green = publish_view(stage_green(read_trips(spark, root, "green")), "stage_green")
    yellow = publish_view(stage_yellow(read_trips(spark, root, "yellow")), "stage_yellow")
    return write_table(fact_trips(green, yellow, zones), spark, "fact_trips")


def build_fact_fhv_trips(spark: SparkSession, root: str, year: int = 2019,
                         zones: DataFrame | None = None) -> DataFrame:
    zones = zones if zones is not None else read_zones(spark, root)
    facts = fact_fhv_trips(stage_fhv(read_trips(spark, root, "fhv"), year), zones)
    return write_table(facts, spark, "fact_fhv_trips")


def build_dim_fhv_trips(spark: SparkSession, root: str, year: int = 2019,
                        fhv_facts: DataFrame | None = None) -> DataFrame:
    facts = fhv_facts if fhv_facts is not None else build_fact_fhv_trips(spark, root, year)
    return write_table(dim_fhv_trips(facts), spark, "dim_fhv_trips")


def taxi_facts(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Taxi facts computed on the fly; ``columns`` names the staged columns wanted besides the location IDs."""
    wanted = None if columns is None else [*columns, "pickup_locationid", "dropoff_locationid"]
    return fact_trips(*staged_taxi_trips(spark, root, wanted), read_zones(spark, root))


def run_dim_zones(spark: SparkSession, root: str) -> DataFrame:
    """Zone dimension, stored as the ``dim_zones`` table."""
    return build_dim_zones(spark, root)


def run_fact_trips(spark: SparkSession, root: str) -> DataFrame:
    """Taxi facts, stored as the ``fact_trips`` table."""
    return build_fact_trips(spark, root)


def run_fact_fhv_trips(spark: SparkSession, root: str) -> DataFrame:
    """FHV facts of 2019, stored as the ``fact_fhv_trips`` table."""
    return build_fact_fhv_trips(spark, root)


def run_dim_fhv_trips(spark: SparkSession, root: str) -> DataFrame:
    """FHV facts with pickup year and month, stored as the ``dim_fhv_trips`` table."""
    return build_dim_fhv_trips(spark, root)


# ---- reference SQL (DuckDB dialect) ------------------------------------------

DIM_ZONES_SQL = """
select locationid, borough, zone, replace(service_zone, 'Boro', 'Green') as service_zone from zones
"""

FACT_TRIPS_SQL = f"""
with staged as (
  select *, 'Green' as service_type from ({STAGE_GREEN_SQL})
  union all by name
  select *, 'Yellow' as service_type from ({STAGE_YELLOW_SQL})
), known as (select * from zones where borough != 'Unknown')
select s.tripid, s.vendorid, s.service_type, s.ratecodeid,
       s.pickup_locationid, pz.borough as pickup_borough, pz.zone as pickup_zone,
       s.dropoff_locationid, dz.borough as dropoff_borough, dz.zone as dropoff_zone,
       s.pickup_datetime, s.dropoff_datetime, s.store_and_fwd_flag, s.passenger_count, s.trip_distance,
       s.trip_type, s.fare_amount, s.extra, s.mta_tax, s.tip_amount, s.tolls_amount, s.ehail_fee,
       s.improvement_surcharge, s.total_amount, s.payment_type, s.payment_type_description
from staged s
join known pz on s.pickup_locationid = pz.locationid
join known dz on s.dropoff_locationid = dz.locationid
"""

FACT_FHV_TRIPS_SQL = f"""
with known as (select * from zones where borough != 'Unknown')
select s.dispatching_base_num, 'Fhv' as service_type,
       s.pickup_locationid, pz.borough as pickup_borough, pz.zone as pickup_zone,
       s.dropoff_locationid, dz.borough as dropoff_borough, dz.zone as dropoff_zone,
       s.pickup_datetime, s.dropoff_datetime, s.sr_flag
from ({STAGE_FHV_2019_SQL}) s
join known pz on s.pickup_locationid = pz.locationid
join known dz on s.dropoff_locationid = dz.locationid
"""

DIM_FHV_TRIPS_SQL = f"""
select dispatching_base_num, service_type, pickup_locationid, pickup_borough, pickup_zone,
       dropoff_locationid, dropoff_borough, dropoff_zone, pickup_datetime, dropoff_datetime,
       cast(year(pickup_datetime) as integer) as year, cast(month(pickup_datetime) as integer) as month,
       sr_flag
from ({FACT_FHV_TRIPS_SQL})
"""
