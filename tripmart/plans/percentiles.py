"""Fare-percentile and travel-time reports.

Quantile levels are the discrete ``k/101`` levels of a 101-bucket quantile
split (90/101 for "p90"), or interpolated levels where asked. Approximate
reports use a mergeable sketch built map-side; exact ones count rows per
distinct value (see ``tripmart.operators.quantiles``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.codes import percent_text
from tripmart.functions.time import duration_seconds, in_period
from tripmart.operators.merge import ensure_table
from tripmart.operators.quantiles import (approx_quantiles, continuous_percentiles, discrete_quantiles,
                                          quantiles_of_sketches, value_sketches)
from tripmart.plans.facts import (DIM_FHV_TRIPS_SQL, FACT_TRIPS_SQL, build_dim_fhv_trips, dim_fhv_trips,
                                  fact_fhv_trips, taxi_facts)
from tripmart.plans.revenue import tagged_staging
from tripmart.plans.staging import stage_fhv, staged_taxi_trips
from tripmart.session import new_location
from tripmart.sources.tables import read_trips, read_zones, write_table

# Fare levels: the 90th, 95th and 97th boundaries of a 101-bucket split.
FARE_LEVELS = {"fare_p90": (90, 101), "fare_p95": (95, 101), "fare_p97": (97, 101)}
# Interpolated fare levels.
FARE_CONTINUOUS = {"fare_p90": 0.90, "fare_p95": 0.95, "fare_p97": 0.97}
TRAVEL_LEVEL = {"p90_trip_duration": (90, 101)}


def _format(df: DataFrame, names) -> DataFrame:
    return df.select(*[percent_text(c).alias(c) if c in names else F.col(c) for c in df.columns])


def monthly_fare_percentiles(facts: DataFrame, year: int, month: int, exact: bool = False,
                             formatted: bool = True) -> DataFrame:
    """Fare p90/p95/p97 of positive fares per service for one pickup month."""
    rows = facts.filter(in_period("pickup_datetime", year, month) & (F.col("fare_amount") > 0))
    if exact:
        out = discrete_quantiles(rows, ["service_type"], "fare_amount", FARE_LEVELS)
    else:
        out = approx_quantiles(rows, ["service_type"], "fare_amount", FARE_LEVELS)
    return _format(out, FARE_LEVELS) if formatted else out


class FareSketches:
    """Stored sketches of fares per service and pickup day, from which percentiles of any longer period follow.

    ``update`` only adds: a day's latest sketch counts. So new or corrected trips of one day cost a read of
    that day alone, and percentiles never read trips.
    """

    COLUMNS = "service_type string, n bigint, sketch binary, updated_at timestamp, pickup_date date"

    def __init__(self, spark: SparkSession, table: str, location: str):
        self.spark, self.table = spark, table
        ensure_table(spark, table, T.StructType.fromDDL(self.COLUMNS), location, ["pickup_date"],
                     comment="fares of taxi trips per service and pickup day, as mergeable quantile sketches")

    def update(self, facts: DataFrame) -> None:
        """Sketch all days of ``facts``, which holds every trip of those days."""
        rows = facts.filter("fare_amount > 0").withColumn("pickup_date", F.to_date("pickup_datetime"))
        (value_sketches(rows, ["service_type", "pickup_date"], "fare_amount")
         .select("service_type", "n", "sketch", F.current_timestamp().alias("updated_at"), "pickup_date")
         .repartition("pickup_date").write.insertInto(self.table))

    def percentiles(self, period: str = "month") -> DataFrame:
        """``trips`` and fare percentiles per service and ``period`` (``month``, ``quarter`` or ``year``)."""
        self.spark.catalog.refreshTable(self.table)
        newest = self.spark.table(self.table).groupBy("service_type", "pickup_date").agg(
            F.max_by(F.struct("n", "sketch"), "updated_at").alias("latest"))
        days = newest.select("service_type", F.trunc("pickup_date", period).alias("period_start"), "latest.*")
        return quantiles_of_sketches(days, ["service_type", "period_start"], FARE_LEVELS).withColumnRenamed("n", "trips")


def continuous_fare_percentiles(facts: DataFrame, year: int, month: int) -> DataFrame:
    """Interpolated fare p90/p95/p97 per service for one pickup month."""
    rows = facts.filter(in_period("pickup_datetime", year, month) & (F.col("fare_amount") > 0))
    return continuous_percentiles(rows, ["service_type"], "fare_amount", FARE_CONTINUOUS)


# Payment labels counted as valid by the fare report. The staging label of a
# card trip is "Credit card", so with this list only cash trips qualify.
VALID_PAYMENTS = ("Cash", "Credit Card")


def valid_fare_percentiles(green_staged: DataFrame, yellow_staged: DataFrame,
                           payments: tuple[str, ...] = VALID_PAYMENTS, formatted: bool = True) -> DataFrame:
    """Approximate fare percentiles per taxi type and pickup month over valid trips."""
    both = tagged_staging(green_staged, yellow_staged, "taxi_type", "Green Taxi", "Yellow Taxi")
    rows = both.filter((F.col("fare_amount") > 0) & (F.col("trip_distance") > 0)
                       & F.col("payment_type_description").isin(*payments))
    rows = rows.withColumns({"year": F.year("pickup_datetime"), "month": F.month("pickup_datetime")})
    out = approx_quantiles(rows, ["taxi_type", "year", "month"], "fare_amount", FARE_LEVELS)
    return _format(out, FARE_LEVELS) if formatted else out


ROUTE_KEYS = ["trip_year", "trip_month", "pickup_locationid", "pickup_zone", "dropoff_locationid",
              "dropoff_zone"]


def route_travel_time_p90(dim_fhv: DataFrame, exact: bool = False) -> DataFrame:
    """p90 trip duration (whole seconds, negatives kept) per month and zone pair."""
    rows = dim_fhv.select(
        F.col("year").alias("trip_year"), F.col("month").alias("trip_month"),
        "pickup_locationid", "pickup_zone", "dropoff_locationid", "dropoff_zone",
        duration_seconds("pickup_datetime", "dropoff_datetime").alias("trip_duration"))
    if exact:
        return discrete_quantiles(rows, ROUTE_KEYS, "trip_duration", TRAVEL_LEVEL)
    return approx_quantiles(rows, ROUTE_KEYS, "trip_duration", TRAVEL_LEVEL)


BOROUGH_KEYS = ["trip_year", "trip_month", "pickup_borough", "dropoff_borough"]


def borough_travel_time_p90(dim_fhv: DataFrame) -> DataFrame:
    """Exact p90 trip duration (90/101 discrete, whole seconds) per month and borough pair.

    A coarser view of the route report: every trip between two boroughs in a
    month counts, so a few busy pairs hold most trips; the exact quantile
    splits such groups across tasks.
    """
    rows = dim_fhv.select(
        F.col("year").alias("trip_year"), F.col("month").alias("trip_month"), "pickup_borough", "dropoff_borough",
        duration_seconds("pickup_datetime", "dropoff_datetime").alias("trip_duration"))
    return discrete_quantiles(rows, BOROUGH_KEYS, "trip_duration", TRAVEL_LEVEL)


def nth_slowest_route(p90: DataFrame, pickup_zones: DataFrame, year: int, month: int, n: int = 2) -> DataFrame:
    """For each listed pickup zone name, the route ranked ``n`` by p90 duration.

    ``pickup_zones`` is a one-column frame of names (``zone``). Ranking is by
    p90 descending (nulls last), then dropoff zone name; zones with fewer than
    ``n`` routes give no row.
    """
    names = pickup_zones.select(F.col("zone").alias("_name")).distinct()
    rows = (p90.filter((F.col("trip_year") == year) & (F.col("trip_month") == month))
            .join(names, F.col("pickup_zone") == F.col("_name"), "left_semi"))
    order = Window.partitionBy("pickup_zone").orderBy(F.col("p90_trip_duration").desc_nulls_last(),
                                                      F.col("dropoff_zone").asc_nulls_last())
    return (rows.withColumn("_rank", F.row_number().over(order))
            .filter(F.col("_rank") == n)
            .select("pickup_zone", "dropoff_zone", "p90_trip_duration"))


def routes_from_zone(p90: DataFrame, pickup_zone: str, year: int, month: int) -> DataFrame:
    """All routes from one pickup zone name in one month, slowest first."""
    return (p90.filter((F.col("trip_year") == year) & (F.col("trip_month") == month)
                       & (F.col("pickup_zone") == pickup_zone))
            .select("pickup_zone", "dropoff_locationid", "dropoff_zone", "p90_trip_duration")
            .orderBy(F.col("p90_trip_duration").desc_nulls_last(), F.col("dropoff_zone").asc_nulls_last(),
                     F.col("dropoff_locationid")))


# ---- jobs over a data folder -------------------------------------------------

def _fares(spark: SparkSession, root: str) -> DataFrame:
    return taxi_facts(spark, root, ["pickup_datetime", "fare_amount"])


def _dim_fhv_month(spark: SparkSession, root: str, year: int, month: int) -> DataFrame:
    """dim_fhv_trips rows of one pickup month; the range reaches the FHV scan."""
    staged = stage_fhv(read_trips(spark, root, "fhv"))
    staged = staged.filter(in_period("pickup_datetime", year, month))
    return dim_fhv_trips(fact_fhv_trips(staged, read_zones(spark, root)))


def run_monthly_fare_percentiles(spark: SparkSession, root: str, year: int = 2020, month: int = 4) -> DataFrame:
    """Approximate fare p90/p95/p97 per service for one month (default 2020-04), as text."""
    return monthly_fare_percentiles(_fares(spark, root), year, month)


def run_monthly_fare_percentiles_exact(spark: SparkSession, root: str, year: int = 2020,
                                       month: int = 4) -> DataFrame:
    """Exact discrete fare quantiles per service for one month (default 2020-04)."""
    return monthly_fare_percentiles(_fares(spark, root), year, month, exact=True, formatted=False)


def run_continuous_fare_percentiles(spark: SparkSession, root: str, year: int = 2020,
                                    month: int = 4) -> DataFrame:
    """Interpolated fare p90/p95/p97 per service for one month (default 2020-04)."""
    return continuous_fare_percentiles(_fares(spark, root), year, month)


def run_fare_percentiles_from_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Store a sketch of fares per service and day, and merge the sketches to monthly percentiles."""
    spark.sql("DROP TABLE IF EXISTS daily_fare_sketches")
    sketches = FareSketches(spark, "daily_fare_sketches", new_location(spark, "daily_fare_sketches"))
    sketches.update(_fares(spark, root))
    return sketches.percentiles("month")


def run_valid_fare_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate fare percentiles per taxi type and month over valid cash trips."""
    return valid_fare_percentiles(*staged_taxi_trips(
        spark, root, ["pickup_datetime", "fare_amount", "trip_distance", "payment_type_description"]))


def run_route_travel_time_p90(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p90 travel times, stored as the ``route_travel_time_p90`` table."""
    dim = build_dim_fhv_trips(spark, root)
    return write_table(route_travel_time_p90(dim), spark, "route_travel_time_p90")


def run_route_travel_time_p90_exact(spark: SparkSession, root: str) -> DataFrame:
    """Exact discrete p90 trip duration per month and zone pair of 2019 FHV trips."""
    dim = dim_fhv_trips(fact_fhv_trips(stage_fhv(read_trips(spark, root, "fhv")), read_zones(spark, root)))
    return route_travel_time_p90(dim, exact=True)


def run_borough_travel_time_p90(spark: SparkSession, root: str) -> DataFrame:
    """Exact p90 trip duration per month and borough pair of 2019 FHV trips."""
    dim = dim_fhv_trips(fact_fhv_trips(stage_fhv(read_trips(spark, root, "fhv")), read_zones(spark, root)))
    return borough_travel_time_p90(dim)


# Locations whose zone names are the default pickup zones of the route reports.
DEFAULT_NTH_ROUTE_LOCATIONS = (1, 211, 263)
DEFAULT_ROUTES_FROM_LOCATION = 132


def run_percentile_report_tables(spark: SparkSession, root: str) -> DataFrame:
    """Store the fare percentiles and the second-slowest route of every zone as tables for dashboards.

    Returns what the tables ``monthly_fare_percentiles`` (April 2020) and
    ``nth_slowest_route`` (November 2019) hold. A second run replaces them.
    """
    fares = write_table(monthly_fare_percentiles(_fares(spark, root), 2020, 4), spark, "monthly_fare_percentiles")
    p90 = route_travel_time_p90(_dim_fhv_month(spark, root, 2019, 11), exact=True)
    routes = write_table(nth_slowest_route(p90, read_zones(spark, root).select("zone"), 2019, 11), spark,
                         "nth_slowest_route")
    listed = fares.unpivot("service_type", list(FARE_LEVELS), "item", "fare").select(
        F.lit("monthly_fare_percentiles").alias("report"), F.col("service_type").alias("subject"), "item", "fare",
        F.lit(None).cast("bigint").alias("trip_duration"))
    return listed.unionByName(routes.select(
        F.lit("nth_slowest_route").alias("report"), F.col("pickup_zone").alias("subject"),
        F.col("dropoff_zone").alias("item"), F.lit(None).cast("string").alias("fare"),
        F.col("p90_trip_duration").cast("bigint").alias("trip_duration")))


def run_nth_slowest_route(spark: SparkSession, root: str, year: int = 2019, month: int = 11, n: int = 2,
                          pickup_zones: list[str] | None = None) -> DataFrame:
    """Second-slowest route per listed pickup zone (default: names of locations 1, 211, 263)."""
    zones = read_zones(spark, root)
    if pickup_zones is None:
        names = zones.filter(F.col("locationid").isin(*DEFAULT_NTH_ROUTE_LOCATIONS)).select("zone")
    else:
        names = spark.createDataFrame([(z,) for z in pickup_zones], "zone string")
    p90 = route_travel_time_p90(_dim_fhv_month(spark, root, year, month), exact=True)
    return nth_slowest_route(p90, names, year, month, n)


def run_routes_from_zone(spark: SparkSession, root: str, pickup_zone: str | None = None,
                         year: int = 2019, month: int = 11) -> DataFrame:
    """Routes from one pickup zone name (default: the name of location 132), slowest first."""
    if pickup_zone is None:
        row = (read_zones(spark, root).filter(F.col("locationid") == DEFAULT_ROUTES_FROM_LOCATION)
               .select("zone").first())
        pickup_zone = row["zone"] if row else ""
    p90 = route_travel_time_p90(_dim_fhv_month(spark, root, year, month), exact=True)
    return routes_from_zone(p90, pickup_zone, year, month)


# ---- reference SQL (DuckDB dialect) ------------------------------------------

def _discrete_sql(source: str, keys: str, value: str, levels: dict) -> str:
    picks = ",\n       ".join(
        f"min({value}) filter (where cnt >= ceil(n * {k} / {d})) as {name}"
        for name, (k, d) in levels.items())
    return f"""
with v as (select {keys}, {value} from ({source}) where {value} is not null),
c as (select {keys}, {value},
             count(*) over (partition by {keys} order by {value} range between unbounded preceding and current row) as cnt,
             count(*) over (partition by {keys}) as n
      from v)
select {keys},
       {picks}
from c group by all
"""


MONTHLY_FARE_PERCENTILES_EXACT_2020_04_SQL = _discrete_sql(
    f"""select service_type, fare_amount from ({FACT_TRIPS_SQL})
        where pickup_datetime >= timestamp '2020-04-01' and pickup_datetime < timestamp '2020-05-01'
          and fare_amount > 0""",
    "service_type", "fare_amount", FARE_LEVELS)

CONTINUOUS_FARE_PERCENTILES_2020_04_SQL = f"""
select service_type,
       quantile_cont(cast(fare_amount as double), 0.90) as fare_p90,
       quantile_cont(cast(fare_amount as double), 0.95) as fare_p95,
       quantile_cont(cast(fare_amount as double), 0.97) as fare_p97
from ({FACT_TRIPS_SQL})
where pickup_datetime >= timestamp '2020-04-01' and pickup_datetime < timestamp '2020-05-01'
  and fare_amount > 0
group by 1
"""

_ROUTE_KEYS_SQL = "trip_year, trip_month, pickup_locationid, pickup_zone, dropoff_locationid, dropoff_zone"

_ROUTE_ROWS_SQL = f"""
select year as trip_year, month as trip_month, pickup_locationid, pickup_zone, dropoff_locationid,
       dropoff_zone, date_diff('second', pickup_datetime, dropoff_datetime) as trip_duration
from ({DIM_FHV_TRIPS_SQL})
"""

ROUTE_TRAVEL_TIME_P90_EXACT_SQL = f"""
with groups as (select distinct {_ROUTE_KEYS_SQL} from ({_ROUTE_ROWS_SQL})),
q as ({_discrete_sql(_ROUTE_ROWS_SQL, _ROUTE_KEYS_SQL, "trip_duration", TRAVEL_LEVEL)})
select g.trip_year, g.trip_month, g.pickup_locationid, g.pickup_zone, g.dropoff_locationid, g.dropoff_zone,
       cast(q.p90_trip_duration as bigint) as p90_trip_duration
from groups g left join q using ({_ROUTE_KEYS_SQL})
"""

NTH_SLOWEST_ROUTE_2019_11_SQL = f"""
with p as (select * from ({ROUTE_TRAVEL_TIME_P90_EXACT_SQL}) where trip_year = 2019 and trip_month = 11
             and pickup_zone in (select zone from zones where locationid in (1, 211, 263))),
r as (select *, row_number() over (partition by pickup_zone
                                   order by p90_trip_duration desc nulls last, dropoff_zone asc) as rk from p)
select pickup_zone, dropoff_zone, p90_trip_duration from r where rk = 2
"""

ROUTES_FROM_ZONE_2019_11_SQL = f"""
select pickup_zone, dropoff_locationid, dropoff_zone, p90_trip_duration
from ({ROUTE_TRAVEL_TIME_P90_EXACT_SQL})
where trip_year = 2019 and trip_month = 11
  and pickup_zone = (select zone from zones where locationid = 132)
order by p90_trip_duration desc nulls last, dropoff_zone asc, dropoff_locationid
"""

_BOROUGH_KEYS_SQL = "trip_year, trip_month, pickup_borough, dropoff_borough"

_BOROUGH_ROWS_SQL = f"""
select year as trip_year, month as trip_month, pickup_borough, dropoff_borough,
       date_diff('second', pickup_datetime, dropoff_datetime) as trip_duration
from ({DIM_FHV_TRIPS_SQL})
"""

BOROUGH_TRAVEL_TIME_P90_SQL = f"""
with groups as (select distinct {_BOROUGH_KEYS_SQL} from ({_BOROUGH_ROWS_SQL})),
q as ({_discrete_sql(_BOROUGH_ROWS_SQL, _BOROUGH_KEYS_SQL, "trip_duration", TRAVEL_LEVEL)})
select g.trip_year, g.trip_month, g.pickup_borough, g.dropoff_borough,
       cast(q.p90_trip_duration as bigint) as p90_trip_duration
from groups g left join q using ({_BOROUGH_KEYS_SQL})
"""
