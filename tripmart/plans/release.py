"""Trip counts and durations for other teams, in which no single trip can be made out.

Every published row stands for at least ``MIN_TRIPS`` trips. Groups that are too small are merged
into coarser ones, in time and in place, until they are large enough; what is still too small at the end stays unpublished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.plans.once import DISTINCT_TAXI_TRIPS_SQL, distinct_taxi_trips
from tripmart.session import shared_dir
from tripmart.sources.tables import read_zones, write_table

MIN_TRIPS = 10
# Period and kind of place at each detail, finest first. Each is a coarser grouping of the one before.
DETAILS = [("hour", "zone"), ("hour", "borough"), ("day", "borough"), ("month", "borough")]


def anonymous_trip_release(trips: DataFrame, zones: DataFrame, min_trips: int = MIN_TRIPS) -> DataFrame:
    """Groups of at least ``min_trips`` trips with their count and mean minutes, each trip at the finest detail possible.

    ``trips`` has each trip once. Trips without both times or with a zone that ``zones`` lacks are left out. Trips are
    read once: every coarser detail adds up the sums of the finer groups that were too small.
    """
    places = zones.select(F.col("locationid").cast("int").alias("id"), "borough")
    seconds = F.timestamp_diff("MICROSECOND", F.col("pickup"), F.col("dropoff"))
    left = (trips.filter("pickup is not null and dropoff is not null")
            .join(places.toDF("pulocationid", "pickup_borough"), "pulocationid")
            .join(places.toDF("dolocationid", "dropoff_borough"), "dolocationid")
            .select("service_type", F.col("pickup").alias("period_start"), "pickup_borough", "dropoff_borough",
                    F.col("pulocationid").cast("string").alias("pickup_zone"),
                    F.col("dolocationid").cast("string").alias("dropoff_zone"),
                    F.lit(1).cast("bigint").alias("trips"), seconds.alias("duration")))
    published = []
    for detail, (period, place) in enumerate(DETAILS, 1):
        keys = ["service_type", "period_start", "pickup_borough", "dropoff_borough"]
        keys += ["pickup_zone", "dropoff_zone"] if place == "zone" else []
        groups = (left.withColumn("period_start", F.date_trunc(period, "period_start").cast("timestamp_ntz"))
                  .groupBy(*keys).agg(F.sum("trips").alias("trips"), F.sum("duration").alias("duration")))
        published.append(groups.filter(F.col("trips") >= min_trips).select(
            "service_type", F.lit(detail).alias("detail"), "period_start", F.col(f"pickup_{place}").alias("pickup_place"),
            F.col(f"dropoff_{place}").alias("dropoff_place"), "trips",
            (F.col("duration") / F.col("trips") / 60_000_000).alias("avg_minutes")))
        left = groups.filter(F.col("trips") < min_trips)
    out = published[0]
    for part in published[1:]:
        out = out.unionByName(part)
    return out


# ---- jobs over a data folder -------------------------------------------------

def run_anonymous_trip_release(spark: SparkSession, root: str) -> DataFrame:
    """Publish taxi trip counts and durations, in a schema of their own, without exposing any single trip."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS trip_releases LOCATION '{shared_dir(spark)}/tables/releases'")
    release = anonymous_trip_release(distinct_taxi_trips(spark, root), read_zones(spark, root))
    return write_table(release, spark, "trip_releases.anonymous_trips")


# ---- reference SQL (DuckDB dialect) ------------------------------------------

def _release_sql() -> str:
    steps, union = [], []
    for detail, (period, place) in enumerate(DETAILS, 1):
        ends = ("pulocationid, dolocationid, pb, db" if place == "zone" else "pb, db")
        names = (("cast(pulocationid as varchar)", "cast(dolocationid as varchar)") if place == "zone" else ("pb", "db"))
        steps.append(f"t{detail} as (select *, count(*) over (partition by service_type, date_trunc('{period}', pickup), {ends})"
                     f" as n{detail} from t{detail - 1}" + (f" where n{detail - 1} < {MIN_TRIPS})" if detail > 1 else ")"))
        union.append(f"select service_type, {detail} as detail, cast(date_trunc('{period}', pickup) as timestamp) as period_start,"
                     f" {names[0]} as pickup_place, {names[1]} as dropoff_place, count(*) as trips,"
                     f" avg(epoch_us(dropoff) - epoch_us(pickup)) / 60000000 as avg_minutes"
                     f" from t{detail} where n{detail} >= {MIN_TRIPS} group by all")
    return f"""
with t0 as (select t.*, p.borough as pb, d.borough as db from ({DISTINCT_TAXI_TRIPS_SQL}) t
            join zones p on pulocationid = p.locationid join zones d on dolocationid = d.locationid
            where pickup is not null and dropoff is not null),
{", ".join(steps)}
""" + " union all ".join(union)


ANONYMOUS_TRIP_RELEASE_SQL = _release_sql()
