"""Monitoring reports over the delivered files: late and early rows per file, and
trips per FHV dispatching base and month.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions.time import in_period
from tripmart.sources.lake import file_year_month
from tripmart.sources.tables import read_trips

SERVICES = ("green", "yellow", "fhv", "fhvhv")


def file_timeliness(trips: DataFrame, service: str) -> DataFrame:
    """Per monthly file: rows, and rows picked up before, after or outside any month.

    ``rows_before_month`` are late deliveries (pickup before the file's month),
    ``rows_after_month`` pickups after it (clock errors), ``rows_no_pickup``
    rows without a pickup time. The month comes from the file name, so the
    counts are one map-side combined aggregate per file.
    """
    svc = schemas.service(service)
    year, month = file_year_month(F.col("source_file"))
    start = F.make_timestamp_ntz(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    end = F.make_timestamp_ntz(F.when(month == 12, year + 1).otherwise(year),
                               F.when(month == 12, F.lit(1)).otherwise(month + 1), F.lit(1), F.lit(0), F.lit(0),
                               F.lit(0))
    pickup = F.col(svc.pickup)
    return (trips.select("source_file", pickup.alias("_pickup"), start.alias("_start"), end.alias("_end"))
            .groupBy(F.lit(service).alias("service"), F.col("source_file").alias("filename"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("_pickup") < F.col("_start")).alias("rows_before_month"),
                 F.count_if(F.col("_pickup") >= F.col("_end")).alias("rows_after_month"),
                 F.count_if(F.col("_pickup").isNull()).alias("rows_no_pickup")))


def duration_outliers(trips: DataFrame, service: str) -> DataFrame:
    """Per monthly file: rows, rows that end before they start, and rows longer than 24 hours.

    Rows without a pickup or dropoff time count in ``trips`` alone.
    """
    svc = schemas.service(service)
    pickup, dropoff = F.col(svc.pickup), F.col(svc.dropoff)
    return (trips.groupBy(F.lit(service).alias("service"), "source_file")
            .agg(F.count(F.lit(1)).alias("trips"), F.count_if(dropoff < pickup).alias("negative_trips"),
                 F.count_if(dropoff > pickup + F.expr("interval 24 hours")).alias("over_day_trips")))


def base_monthly_trips(fhv: DataFrame, year: int = 2019) -> DataFrame:
    """FHV trips per dispatching base and pickup month of one year.

    Base licences arrive in mixed case and with stray spaces, so they are
    trimmed and upper-cased first; null bases form their own group.
    """
    base = F.upper(F.trim(F.col("dispatching_base_num")))
    return (fhv.filter(in_period("pickup_datetime", year))
            .groupBy(base.alias("dispatching_base_num"), F.month("pickup_datetime").alias("month"))
            .agg(F.count(F.lit(1)).alias("trips")))


# ---- jobs over a data folder -------------------------------------------------

def run_duration_outliers_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Trips per delivered file whose duration is negative or longer than a day, to watch clock errors."""
    return reduce(DataFrame.unionByName, [duration_outliers(read_trips(spark, root, s), s) for s in SERVICES])


def run_file_timeliness(spark: SparkSession, root: str) -> DataFrame:
    """Timeliness of every delivered file of every service."""
    out = None
    for service in SERVICES:
        part = file_timeliness(read_trips(spark, root, service), service)
        out = part if out is None else out.unionByName(part)
    return out


def run_fhv_base_monthly_trips(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """FHV trips of one year (default 2019) per base and pickup month."""
    return base_monthly_trips(read_trips(spark, root, "fhv"), year)


# ---- reference SQL (DuckDB dialect) ------------------------------------------

def _timeliness_sql(service: str, table: str, pickup: str) -> str:
    month_start = "make_timestamp(cast(substr(m, 1, 4) as bigint), cast(substr(m, 6, 2) as bigint), 1, 0, 0, 0)"
    return f"""
select '{service}' as service, source_file as filename, count(*) as rows,
       count(*) filter (where {pickup} < {month_start}) as rows_before_month,
       count(*) filter (where {pickup} >= {month_start} + interval 1 month) as rows_after_month,
       count(*) filter (where {pickup} is null) as rows_no_pickup
from (select *, regexp_extract(source_file, '_tripdata_([0-9]{{4}}-[0-9]{{2}})', 1) as m from {table})
group by source_file
"""


FILE_TIMELINESS_SQL = "\nunion all\n".join(
    _timeliness_sql(s, schemas.service(s).table, schemas.service(s).pickup) for s in SERVICES)

FHV_BASE_MONTHLY_TRIPS_2019_SQL = """
select upper(trim(dispatching_base_num)) as dispatching_base_num, cast(month(pickup_datetime) as integer) as month,
       count(*) as trips
from fhv_trips
where pickup_datetime >= timestamp '2019-01-01' and pickup_datetime < timestamp '2020-01-01'
group by all
"""

DURATION_OUTLIERS_BY_FILE_SQL = "\nunion all\n".join(f"""
select '{name}' as service, source_file, count(*) as trips,
       count(*) filter (where {schemas.service(name).dropoff} < {schemas.service(name).pickup}) as negative_trips,
       count(*) filter (where {schemas.service(name).dropoff} > {schemas.service(name).pickup} + interval 24 hours)
           as over_day_trips
from {schemas.service(name).table} group by source_file""" for name in SERVICES)
