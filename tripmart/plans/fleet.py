"""How many trips are under way at once, to size the fleet on the road, and how many could have shared a cab."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.plans.once import DISTINCT_TAXI_TRIPS_SQL, distinct_taxi_trips
from tripmart.sources.tables import read_trips, read_zones

SERVICE_LABELS = {"yellow": "Yellow", "green": "Green", "fhv": "Fhv", "fhvhv": "Fhvhv"}


def trips_once(trips: DataFrame, service: str) -> DataFrame:
    """Start and end of each trip that ends after it starts; rows that repeat a trip's key count once."""
    svc = schemas.service(service)
    return (trips.filter(F.col(svc.dropoff) > F.col(svc.pickup)).select(*svc.key_columns).distinct()
            .select(F.lit(SERVICE_LABELS[service]).alias("service_type"), F.col(svc.pickup).alias("starts"),
                    F.col(svc.dropoff).alias("ends")))


def peak_trips_under_way(trips: DataFrame) -> DataFrame:
    """Per service and day: trips started, the most trips under way at a pickup, and the first time of that many.

    ``trips`` has ``service_type``, ``starts`` and ``ends``. A trip counts from
    its start up to, but not at, its end. Running sums go over the starts and ends
    of one day, sorted by time, and over one row per day for what earlier days leave
    under way, so no task gets all trips of a service. Sorting needs far less memory a
    trip than a hash table of all points in time.
    """
    changes = (trips.select("service_type", F.explode(F.array(
        F.struct(F.col("starts").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("ends").alias("at"), F.lit(-1).alias("change")))).alias("e"))
        .select("service_type", F.to_date("e.at").alias("pickup_date"), "e.at", "e.change"))
    # up to and with all changes at the same time
    so_far = (Window.partitionBy("service_type", "pickup_date").orderBy("at")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    start = F.when(F.col("change") > 0, F.col("at"))
    since_midnight = F.when(F.col("change") > 0, F.col("since_midnight"))
    days = (changes.withColumn("since_midnight", F.sum("change").over(so_far)).groupBy("service_type", "pickup_date")
            .agg(F.count(start).alias("trips_started"), F.max(since_midnight).alias("most"), F.sum("change").alias("change"),
                 F.min_by(start, F.when(start.isNotNull(), F.struct(-since_midnight, start))).alias("peak_time")))
    earlier = Window.partitionBy("service_type").orderBy("pickup_date").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    return (days.withColumn("peak_trips", before + F.col("most")).filter("trips_started > 0")
            .select("service_type", "pickup_date", "trips_started", "peak_trips", "peak_time"))


MINUTES_APART = 10


def shared_ride_potential(trips: DataFrame, zones: DataFrame, minutes: int = MINUTES_APART) -> DataFrame:
    """Trips per route, and the most pairs of them whose pickups lie at most ``minutes`` apart, no trip in two pairs.

    ``trips`` has each trip once. In order of pickup, a route's trips fall into runs without a longer gap. Neighbours in a run can
    share, and trips of different runs can't, so a run of n trips gives n // 2 pairs. Runs are told apart within single days
    of a route and numbered on from one day to the next, so no task gets all trips of a busy route.
    """
    known = zones.filter("borough != 'Unknown'").select(F.col("locationid").cast("int").alias("id"))
    route = ["service_type", "pulocationid", "dolocationid"]
    moments = (trips.filter("pickup is not null").join(known, F.col("pulocationid") == F.col("id"), "left_semi")
               .join(known, F.col("dolocationid") == F.col("id"), "left_semi")
               .groupBy(*route, "pickup").agg(F.count(F.lit(1)).alias("n")).withColumn("day", F.to_date("pickup")))
    gap = F.expr(f"interval {minutes} minutes")
    in_day = Window.partitionBy(*route, "day").orderBy("pickup")
    marked = moments.withColumn("begins", F.coalesce(F.col("pickup") > F.lag("pickup").over(in_day) + gap, F.lit(False))
                                .cast("int")).withColumn("run", F.sum("begins").over(in_day))
    over_days = Window.partitionBy(*route).orderBy("day")
    days = (marked.groupBy(*route, "day").agg(F.min("pickup").alias("first"), F.max("pickup").alias("last"),
                                              F.max("run").alias("runs"))
            .withColumn("begins", F.coalesce(F.col("first") > F.lag("last").over(over_days) + gap, F.lit(False)).cast("int"))
            .select(*route, "day", (F.sum("begins").over(over_days) + F.sum("runs").over(over_days) - F.col("runs"))
                    .alias("before")))
    runs = (marked.join(days, [*route, "day"]).groupBy(*route, (F.col("before") + F.col("run")).alias("run"))
            .agg(F.sum("n").alias("n")))
    return runs.groupBy(*route).agg(F.sum("n").alias("trips"), F.sum(F.floor(F.col("n") / 2)).alias("shared_pairs"))


# ---- jobs over a data folder -------------------------------------------------

def run_shared_ride_potential(spark: SparkSession, root: str) -> DataFrame:
    """Per taxi route, the most pairs of trips that could have shared one cab."""
    return shared_ride_potential(distinct_taxi_trips(spark, root), read_zones(spark, root))


def run_peak_trips_under_way(spark: SparkSession, root: str) -> DataFrame:
    """Busiest moment of every service and day."""
    return peak_trips_under_way(reduce(DataFrame.unionByName, (
        trips_once(read_trips(spark, root, name), name) for name in SERVICE_LABELS)))


# ---- reference SQL -----------------------------------------------------------

_TRIPS_ONCE = "\nunion all\n".join(
    f"select '{label}' as service_type, {svc.pickup} as starts, {svc.dropoff} as ends from"
    f" (select distinct {', '.join(svc.key_columns)} from {svc.table} where {svc.dropoff} > {svc.pickup})"
    for label, svc in ((label, schemas.service(name)) for name, label in SERVICE_LABELS.items()))

PEAK_TRIPS_UNDER_WAY_SQL = f"""
with trips as ({_TRIPS_ONCE}),
changes as (
  select service_type, starts as moment, 1 as started, 1 as change from trips
  union all select service_type, ends, 0, -1 from trips
),
running as (
  select *, sum(change) over (partition by service_type order by moment range unbounded preceding) as under_way
  from changes
)
select service_type, cast(moment as date) as pickup_date, count(*) as trips_started,
       cast(max(under_way) as bigint) as peak_trips, arg_min(moment, (-under_way, moment)) as peak_time
from running where started = 1
group by all
"""

SHARED_RIDE_POTENTIAL_SQL = f"""
with t as (
  select * from ({DISTINCT_TAXI_TRIPS_SQL}) where pickup is not null
    and pulocationid in (select locationid from zones where borough != 'Unknown')
    and dolocationid in (select locationid from zones where borough != 'Unknown')
),
gaps as (select *, pickup - lag(pickup) over route > interval {MINUTES_APART} minutes as begins from t
         window route as (partition by service_type, pulocationid, dolocationid order by pickup)),
runs as (select *, count(*) filter (where begins) over (partition by service_type, pulocationid, dolocationid order by pickup
                                                        rows unbounded preceding) as run from gaps),
sizes as (select service_type, pulocationid, dolocationid, run, count(*) as n from runs group by all)
select service_type, pulocationid, dolocationid, cast(sum(n) as bigint) as trips, cast(sum(n // 2) as bigint) as shared_pairs
from sizes group by all
"""
