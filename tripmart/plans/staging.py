"""Staging models: cleaned, typed trips.

Taxi staging (green and yellow) drops rows without a vendor, keeps one row per
vendor and pickup time, adds the trip ID, casts IDs to bigint and money and
distance to ``decimal(38,9)``, and decodes the payment type. FHV staging keeps
one pickup year and types the zone IDs, with no deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions.casts import strict_cast
from tripmart.functions.codes import payment_description
from tripmart.functions.keys import surrogate_key
from tripmart.functions.time import in_period
from tripmart.operators.dedup import one_row_per_key
from tripmart.sources.tables import publish_view, read_trips

MONEY = "decimal(38,9)"

# Raw columns staging reads, in file order; the others are never touched, so
# the Parquet scan skips them.
_STAGED_RAW = {
    "green": ["vendorid", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag",
              "ratecodeid", "pulocationid", "dolocationid", "passenger_count", "trip_distance",
              "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
              "improvement_surcharge", "total_amount", "payment_type", "trip_type"],
    "yellow": ["vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
               "trip_distance", "ratecodeid", "store_and_fwd_flag", "pulocationid", "dolocationid",
               "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
               "improvement_surcharge", "total_amount"],
}

# Among rows of one vendor and pickup time, the one whose columns sort first in this order stays
# (nulls first). Columns that most reports need come first: a report then compares rows by
# the columns up to its last one, reads no others, and still gets values of the same row.
_COMPARED_FIRST = ["payment_type", "pulocationid", "dolocationid", "total_amount", "fare_amount", "tip_amount",
                   "trip_distance"]


def _comparison_order(service: str) -> list[str]:
    return _COMPARED_FIRST + [c for c in _STAGED_RAW[service]
                              if c not in _COMPARED_FIRST and c not in ("vendorid", schemas.service(service).pickup)]


STAGED_COLUMNS = [
    "tripid", "vendorid", "ratecodeid", "pickup_locationid", "dropoff_locationid", "pickup_datetime",
    "dropoff_datetime", "store_and_fwd_flag", "passenger_count", "trip_distance", "trip_type",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "payment_type_description",
]


def stage_taxi(raw: DataFrame, service: str, columns: list[str] | None = None) -> DataFrame:
    """Stage raw green or yellow trips, one row per vendor and pickup time.

    ``columns`` names the staged columns wanted (default: all 21); raw columns that they don't need are not read.
    """
    svc = schemas.service(service)
    if service not in _STAGED_RAW:
        raise ValueError("taxi staging is defined for green and yellow trips")
    pickup, dropoff = svc.pickup, svc.dropoff
    columns = [c for c in STAGED_COLUMNS if columns is None or c in columns]
    raw_names = {"pickup_locationid": "pulocationid", "dropoff_locationid": "dolocationid", "dropoff_datetime": dropoff,
                 "payment_type_description": "payment_type"}
    order = _comparison_order(service)
    needed = 1 + max((order.index(name) for name in (raw_names.get(c, c) for c in columns) if name in order), default=-1)
    kept = raw.select("vendorid", pickup, *order[:needed]).filter(F.col("vendorid").isNotNull())
    # The pickup time comes first: vendors are few, and a sort whose first key hardly varies compares whole rows.
    survivors = one_row_per_key(kept, [pickup, "vendorid"])

    payment = F.coalesce(F.col("payment_type").cast("bigint"), F.lit(0).cast("bigint"))
    staged = {
        "tripid": surrogate_key(["vendorid", pickup]),
        "pickup_locationid": F.col("pulocationid").cast("bigint"),
        "dropoff_locationid": F.col("dolocationid").cast("bigint"),
        "pickup_datetime": F.col(pickup),
        "dropoff_datetime": F.col(dropoff),
        "store_and_fwd_flag": F.col("store_and_fwd_flag"),
        "payment_type": payment,
        "payment_type_description": payment_description(payment),
        **{c: F.col(c).cast("bigint") for c in ("vendorid", "ratecodeid", "passenger_count")},
        **{c: strict_cast(c, MONEY, c) for c in ("trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount",
                                                 "tolls_amount", "improvement_surcharge", "total_amount")},
    }
    if service == "green":
        staged |= {"trip_type": F.col("trip_type").try_cast("bigint"),
                   "ehail_fee": strict_cast("ehail_fee", MONEY, "ehail_fee")}
    else:
        staged |= {"trip_type": F.lit(1).cast("bigint"), "ehail_fee": F.lit(0).cast(MONEY)}
    return survivors.select(*[staged[c].alias(c) for c in columns])


def stage_green(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    return stage_taxi(raw, "green", columns)


def stage_yellow(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    return stage_taxi(raw, "yellow", columns)


def staged_taxi_trips(spark: SparkSession, root: str, columns: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Staged green and yellow trips of a data folder, with the columns wanted."""
    return (stage_green(read_trips(spark, root, "green"), columns),
            stage_yellow(read_trips(spark, root, "yellow"), columns))


def test_run_limit(staged: DataFrame, is_test_run: bool = False, rows: int = 100) -> DataFrame:
    """Development cap: the ``rows`` staged trips with the smallest trip ID.

    Ordering by the unique trip ID makes the sample repeat between runs; the
    sort is a top-k that keeps only ``rows`` rows per task.
    """
    if not is_test_run:
        return staged
    return staged.orderBy("tripid").limit(rows)


FHV_STAGED_COLUMNS = ["dispatching_base_num", "pickup_locationid", "dropoff_locationid",
                      "pickup_datetime", "dropoff_datetime", "sr_flag"]


def stage_fhv(raw: DataFrame, year: int = 2019) -> DataFrame:
    """FHV trips picked up in ``year``, zone IDs cast strictly to bigint, all rows kept.

    The year filter is a timestamp range, so it reaches the Parquet scan.
    A zone ID that is not an integer makes the job fail.
    """
    return raw.filter(in_period("pickup_datetime", year)).select(
        "dispatching_base_num",
        strict_cast("pulocationid", "bigint", "pulocationid").alias("pickup_locationid"),
        strict_cast("dolocationid", "bigint", "dolocationid").alias("dropoff_locationid"),
        "pickup_datetime",
        "dropoff_datetime",
        "sr_flag",
    )


def stage_fhv_by_base(raw: DataFrame, year: int = 2019, base: str = "null") -> DataFrame:
    """``stage_fhv`` limited to rows whose dispatching base is null or not null."""
    staged = stage_fhv(raw, year)
    if base == "null":
        return staged.filter(F.col("dispatching_base_num").isNull())
    if base == "not_null":
        return staged.filter(F.col("dispatching_base_num").isNotNull())
    raise ValueError("base must be 'null' or 'not_null'")


# ---- jobs over a data folder -------------------------------------------------

def run_stage_green(spark: SparkSession, root: str) -> DataFrame:
    """Stage green trips and publish them as the ``stage_green`` view."""
    return publish_view(stage_green(read_trips(spark, root, "green")), "stage_green")


def run_stage_yellow(spark: SparkSession, root: str) -> DataFrame:
    """Stage yellow trips and publish them as the ``stage_yellow`` view."""
    return publish_view(stage_yellow(read_trips(spark, root, "yellow")), "stage_yellow")


def run_stage_fhv(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """Stage FHV trips of one pickup year and publish them as the ``stage_fhv`` view."""
    return publish_view(stage_fhv(read_trips(spark, root, "fhv"), year), "stage_fhv")


def run_stage_fhv_by_base(spark: SparkSession, root: str, year: int = 2019,
                          base: str = "null") -> DataFrame:
    """Staged FHV trips with a null (default) or non-null dispatching base."""
    return stage_fhv_by_base(read_trips(spark, root, "fhv"), year, base)


def run_stage_test_run_sample(spark: SparkSession, root: str, is_test_run: bool = True) -> DataFrame:
    """Green staging as a development run: 100 rows, the same ones every run."""
    return test_run_limit(stage_green(read_trips(spark, root, "green")), is_test_run)


# ---- reference SQL (DuckDB dialect) ------------------------------------------
# Staged trips stated in plain SQL over the raw tables. The survivor of each
# (vendor, pickup time) is the row whose remaining columns, in comparison order,
# sort first with nulls first, the same rule ``stage_taxi`` applies.

def _staged_taxi_sql(table: str, prefix: str, green: bool) -> str:
    pickup, dropoff = f"{prefix}_pickup_datetime", f"{prefix}_dropoff_datetime"
    order = ", ".join(f"{c} asc nulls first" for c in _comparison_order("green" if green else "yellow"))
    money = "decimal(38,9)"
    trip_type = ("case when regexp_full_match(trim(trip_type), '[+-]?[0-9]+') "
                 "then cast(trim(trip_type) as bigint) end") if green else "cast(1 as bigint)"
    ehail = f"cast(ehail_fee as {money})" if green else f"cast(0 as {money})"
    return f"""
    select
      md5(concat_ws('-', coalesce(cast(vendorid as varchar), '_dbt_utils_surrogate_key_null_'),
                         coalesce(strftime({pickup}, '%Y-%m-%d %H:%M:%S'), '_dbt_utils_surrogate_key_null_'))) as tripid,
      cast(vendorid as bigint) as vendorid,
      cast(ratecodeid as bigint) as ratecodeid,
      cast(pulocationid as bigint) as pickup_locationid,
      cast(dolocationid as bigint) as dropoff_locationid,
      {pickup} as pickup_datetime,
      {dropoff} as dropoff_datetime,
      store_and_fwd_flag,
      cast(passenger_count as bigint) as passenger_count,
      cast(trip_distance as {money}) as trip_distance,
      {trip_type} as trip_type,
      cast(fare_amount as {money}) as fare_amount,
      cast(extra as {money}) as extra,
      cast(mta_tax as {money}) as mta_tax,
      cast(tip_amount as {money}) as tip_amount,
      cast(tolls_amount as {money}) as tolls_amount,
      {ehail} as ehail_fee,
      cast(improvement_surcharge as {money}) as improvement_surcharge,
      cast(total_amount as {money}) as total_amount,
      cast(coalesce(payment_type, 0) as bigint) as payment_type,
      case coalesce(payment_type, 0) when 1 then 'Credit card' when 2 then 'Cash' when 3 then 'No charge'
        when 4 then 'Dispute' when 5 then 'Unknown' when 6 then 'Voided trip' else 'EMPTY' end
        as payment_type_description
    from (
      select *, row_number() over (partition by vendorid, {pickup} order by {order}) as rn
      from {table} where vendorid is not null
    ) where rn = 1
    """


STAGE_GREEN_SQL = _staged_taxi_sql("green_trips", "lpep", True)
STAGE_YELLOW_SQL = _staged_taxi_sql("yellow_trips", "tpep", False)

STAGE_FHV_2019_SQL = """
select dispatching_base_num, cast(pulocationid as bigint) as pickup_locationid,
       cast(dolocationid as bigint) as dropoff_locationid, pickup_datetime, dropoff_datetime, sr_flag
from fhv_trips
where pickup_datetime >= timestamp '2019-01-01' and pickup_datetime < timestamp '2020-01-01'
"""

STAGE_FHV_NULL_BASE_2019_SQL = f"select * from ({STAGE_FHV_2019_SQL}) where dispatching_base_num is null"

STAGE_TEST_RUN_SAMPLE_SQL = f"select * from ({STAGE_GREEN_SQL}) order by tripid limit 100"
