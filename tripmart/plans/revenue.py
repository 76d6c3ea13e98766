"""Revenue and trip-count reports over staged, fact and raw trips.

All reports are grouped aggregates: Spark computes partial aggregates before
the shuffle, so only one row per group and input partition crosses the
network, and hot groups (one pickup zone carries a large share of trips) do
not overload a task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions.keys import row_key
from tripmart.functions.time import in_period, month_start, quarter_label, ts_literal
from tripmart.plans.facts import FACT_FHV_TRIPS_SQL, FACT_TRIPS_SQL, build_fact_trips, fact_fhv_trips, taxi_facts
from tripmart.operators.merge import earliest_file_rows
from tripmart.plans.loading import key_columns, key_sql
from tripmart.plans.staging import STAGE_GREEN_SQL, STAGE_YELLOW_SQL, stage_fhv, staged_taxi_trips
from tripmart.plans.union import union_common_columns
from tripmart.sources.lake import report_write
from tripmart.sources.tables import read_trips, read_zones, write_table

MONEY = "decimal(38,9)"

# Revenue columns summed by the monthly zone report, in output order.
ZONE_REVENUE_SUMS = [
    ("fare_amount", "revenue_monthly_fare"),
    ("extra", "revenue_monthly_extra"),
    ("mta_tax", "revenue_monthly_mta_tax"),
    ("tip_amount", "revenue_monthly_tip_amount"),
    ("tolls_amount", "revenue_monthly_tolls_amount"),
    ("ehail_fee", "revenue_monthly_ehail_fee"),
    ("improvement_surcharge", "revenue_monthly_improvement_surcharge"),
    ("total_amount", "revenue_monthly_total_amount"),
]


def monthly_zone_revenue(facts: DataFrame) -> DataFrame:
    """Revenue per pickup zone name, pickup month and service.

    Zone IDs sharing a name merge into one row. Sums are exact decimals; the
    trip count counts non-null trip IDs; means skip nulls. Columns that ``facts``
    lacks give no figure.
    """
    keys = [F.col("pickup_zone").alias("revenue_zone"),
            month_start("pickup_datetime").alias("revenue_month"),
            F.col("service_type")]
    figures = [(src, F.sum(src).alias(dst)) for src, dst in ZONE_REVENUE_SUMS]
    figures += [
        ("tripid", F.count("tripid").alias("total_monthly_trips")),
        ("passenger_count", F.avg(F.col("passenger_count").cast("double")).alias("avg_monthly_passenger_count")),
        ("trip_distance", F.avg("trip_distance").cast("double").alias("avg_monthly_trip_distance")),
    ]
    return facts.groupBy(*keys).agg(*[figure for src, figure in figures if src in facts.columns])


LOCATION_REVENUE_SUMS = [
    ("fare_amount", "revenue_monthly_fare"),
    ("extra", "revenue_monthly_extra"),
    ("mta_tax", "revenue_monthly_mta_tax"),
    ("tip_amount", "revenue_monthly_tip_amount"),
    ("tolls_amount", "revenue_monthly_tolls_amount"),
    ("improvement_surcharge", "revenue_monthly_improvement_surcharge"),
    ("total_amount", "revenue_monthly_total_amount"),
    ("congestion_surcharge", "revenue_monthly_congestion_surcharge"),
]


def monthly_location_revenue(trips: DataFrame) -> DataFrame:
    """Revenue per pickup zone ID, pickup month and service over aligned raw trips."""
    keys = [F.col("pulocationid").alias("revenue_zone"),
            month_start("pickup_datetime").alias("revenue_month"),
            F.col("service_type")]
    aggs = [F.sum(src).alias(dst) for src, dst in LOCATION_REVENUE_SUMS]
    aggs += [F.avg("passenger_count").alias("avg_monthly_passenger_count"),
             F.avg("trip_distance").alias("avg_monthly_trip_distance")]
    return trips.groupBy(*keys).agg(*aggs)


def tagged_staging(green_staged: DataFrame, yellow_staged: DataFrame, column: str,
                   green_label: str, yellow_label: str) -> DataFrame:
    return (green_staged.withColumn(column, F.lit(green_label))
            .unionByName(yellow_staged.withColumn(column, F.lit(yellow_label))))


def quarterly_revenue(green_staged: DataFrame, yellow_staged: DataFrame) -> DataFrame:
    """Sum of positive trip totals per taxi type, pickup year and quarter."""
    both = tagged_staging(green_staged, yellow_staged, "taxi_type", "Green Taxi", "Yellow Taxi")
    return (both.filter(F.col("total_amount") > 0)
            .groupBy("taxi_type",
                     F.year("pickup_datetime").cast("bigint").alias("trip_year"),
                     F.quarter("pickup_datetime").cast("bigint").alias("quarter"))
            .agg(F.sum("total_amount").alias("quarterly_revenue")))


def best_worst_quarter(quarterly: DataFrame, year: int = 2020) -> DataFrame:
    """Per taxi type, the quarters of ``year`` with the highest and lowest revenue.

    Ties go to the later quarter.
    """
    rows = quarterly.filter(F.col("trip_year") == year)
    best = F.max(F.struct(F.col("quarterly_revenue").alias("r"), F.col("quarter").alias("q")))
    worst = F.min(F.struct(F.col("quarterly_revenue").alias("r"), (-F.col("quarter")).alias("q")))
    picked = rows.groupBy("taxi_type").agg(best.alias("_best"), worst.alias("_worst"))
    return picked.select(
        "taxi_type",
        F.col("_best.q").alias("best_quarter"),
        F.col("_best.r").alias("best_quarter_revenue"),
        (-F.col("_worst.q")).alias("worst_quarter"),
        F.col("_worst.r").alias("worst_quarter_revenue"),
    )


def quarterly_yoy_growth(quarterly: DataFrame) -> DataFrame:
    """Percent change against the same quarter of exactly the previous year.

    A missing or zero prior year gives null growth, and so does a gap year. Each
    quarter is sent to its own year and to the next one, so one more aggregate of
    the few quarterly rows brings both together and the trips are read once.
    """
    current, prior = F.col("quarterly_revenue"), F.when(F.col("trip_year").isNotNull(), F.col("quarterly_revenue"))
    nothing = F.lit(None).cast(MONEY)
    sent = quarterly.select("taxi_type", "quarter", F.inline(F.array(
        F.struct(F.col("trip_year"), current.alias("quarterly_revenue"), nothing.alias("prior_year_revenue")),
        F.struct((F.col("trip_year") + 1).alias("trip_year"), nothing.alias("quarterly_revenue"),
                 prior.alias("prior_year_revenue")))))
    both = (sent.groupBy("taxi_type", "trip_year", "quarter")
            .agg(F.max("quarterly_revenue").alias("quarterly_revenue"),
                 F.max("prior_year_revenue").alias("prior_year_revenue"))
            .filter("quarterly_revenue is not null"))
    now, before = F.col("quarterly_revenue").cast("double"), F.col("prior_year_revenue").cast("double")
    return both.withColumn("yoy_growth_pct", F.when(before != 0, (now - before) / before * 100))


def quarterly_revenue_range(trips: DataFrame) -> DataFrame:
    """Least and most revenue per taxi type and quarter that the choice among duplicate rows allows.

    ``trips`` has ``taxi_type``, ``vendorid``, ``pickup_datetime`` and
    ``total_amount``. Rows of one vendor and pickup time are candidates for one
    trip, worth their total or, if that is not positive, nothing. Staging keeps
    one candidate, so reported revenue lies between the two sums.
    """
    worth = F.when(F.col("total_amount") > 0, F.col("total_amount").cast(MONEY)).otherwise(F.lit(0).cast(MONEY))
    each = (trips.filter("vendorid is not null").groupBy("taxi_type", "vendorid", "pickup_datetime")
            .agg(F.min(worth).alias("least"), F.max(worth).alias("most")))
    return (each.groupBy("taxi_type", quarter_label("pickup_datetime").alias("year_quarter"))
            .agg(F.count(F.lit(1)).alias("trips"), F.count_if(F.col("least") < F.col("most")).alias("open_trips"),
                 F.sum("least").cast(MONEY).alias("lowest_revenue"), F.sum("most").cast(MONEY).alias("highest_revenue")))


def revenue_restatements(trips: DataFrame) -> DataFrame:
    """How each file changed the revenue of every pickup month it stored trips for.

    ``trips`` has ``service``, ``source_file``, ``unique_row_id``, ``pickup`` and ``total_amount``. As in the loads, a row counts
    unless an earlier file of its service has its key. Running totals go over one row per file and month.
    """
    month = F.date_trunc("month", "pickup").cast("timestamp_ntz").alias("pickup_month")
    stored = earliest_file_rows(trips.withColumn("key", F.struct("service", "unique_row_id")), "key", "source_file",
                                shared="service")
    added = stored.groupBy("service", month, "source_file").agg(
        F.count(F.lit(1)).alias("rows_added"),
        F.sum(F.coalesce(F.col("total_amount").cast(MONEY), F.lit(0).cast(MONEY))).cast(MONEY).alias("revenue_added"))
    so_far = Window.partitionBy("service", "pickup_month").orderBy("source_file")
    to_date = added.withColumn("revenue_to_date", F.sum("revenue_added").over(so_far).cast(MONEY))
    before = F.lag("revenue_to_date").over(so_far).cast("double")
    return to_date.withColumn("change_pct", F.when(before != 0, F.col("revenue_added").cast("double") / before * 100))


def daily_trip_summary(trips: DataFrame, pickup: str = "tpep_pickup_datetime") -> DataFrame:
    """Trips and revenue per pickup day (null pickups form one row)."""
    return (trips.groupBy(F.to_date(pickup).alias("trip_date"))
            .agg(F.count(F.lit(1)).alias("total_trips"), F.sum("total_amount").alias("total_revenue")))


def payment_type_mix(green_staged: DataFrame, yellow_staged: DataFrame) -> DataFrame:
    """Trips per service and payment type, with the payment label."""
    both = tagged_staging(green_staged, yellow_staged, "service_type", "Green", "Yellow")
    return (both.groupBy("service_type", "payment_type", "payment_type_description")
            .agg(F.count(F.lit(1)).alias("trips")))


def service_trip_counts(taxi_facts: DataFrame, fhv_facts: DataFrame, year: int, month: int) -> DataFrame:
    """Trips per service picked up in one month, across taxi and FHV facts."""
    cols = ["service_type", "pickup_datetime"]
    both = taxi_facts.select(*cols).unionByName(fhv_facts.select(*cols))
    return (both.filter(in_period("pickup_datetime", year, month))
            .groupBy("service_type").agg(F.count(F.lit(1)).alias("trips")))


RECENT_COLUMNS = ["tripid", "vendorid", "service_type", "pickup_locationid", "dropoff_locationid",
                  "pickup_datetime", "dropoff_datetime", "total_amount"]


def recent_trips(facts: DataFrame, days_back: int = 30, as_of: dt.date | None = None) -> DataFrame:
    """Fact rows picked up at or after midnight of ``as_of - days_back``; no upper bound."""
    as_of = as_of or dt.date.today()
    start = as_of - dt.timedelta(days=days_back)
    return facts.filter(F.col("pickup_datetime") >= ts_literal(start)).select(*RECENT_COLUMNS)


# ---- jobs over a data folder -------------------------------------------------

QUARTERLY_COLUMNS = ["pickup_datetime", "total_amount"]


def run_quarterly_revenue_range(spark: SparkSession, root: str) -> DataFrame:
    """How far quarterly taxi revenue depends on the choice among duplicate rows."""
    green, yellow = (read_trips(spark, root, name).select(
        F.lit(label).alias("taxi_type"), "vendorid", F.col(pickup).alias("pickup_datetime"), "total_amount")
        for name, label, pickup in (("green", "Green Taxi", "lpep_pickup_datetime"),
                                    ("yellow", "Yellow Taxi", "tpep_pickup_datetime")))
    return quarterly_revenue_range(green.unionByName(yellow))


def run_revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How each later file changed the taxi revenue already reported for a pickup month."""
    def one(service: str) -> DataFrame:
        return read_trips(spark, root, service).select(
            F.lit(service).alias("service"), "source_file", row_key(key_columns(service)).alias("unique_row_id"),
            F.col(schemas.service(service).pickup).alias("pickup"), "total_amount")

    return revenue_restatements(one("yellow").unionByName(one("green")))


def run_monthly_zone_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Flagship report: stage, store the facts, then store the monthly zone revenue table."""
    facts = build_fact_trips(spark, root)
    return write_table(monthly_zone_revenue(facts), spark, "monthly_zone_revenue")


def run_monthly_location_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Location revenue over the raw green and yellow lakes, written as one Parquet file."""
    aligned = union_common_columns(read_trips(spark, root, "green"), read_trips(spark, root, "yellow"))
    return report_write(spark, monthly_location_revenue(aligned), "monthly_location_revenue")


def run_quarterly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Positive trip totals per taxi type, pickup year and quarter."""
    return quarterly_revenue(*staged_taxi_trips(spark, root, QUARTERLY_COLUMNS))


def run_best_worst_quarter(spark: SparkSession, root: str, year: int = 2020) -> DataFrame:
    """Best and worst quarter of one year (default 2020) per taxi type."""
    return best_worst_quarter(quarterly_revenue(*staged_taxi_trips(spark, root, QUARTERLY_COLUMNS)), year)


def run_quarterly_yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly revenue against the same quarter one year earlier."""
    return quarterly_yoy_growth(quarterly_revenue(*staged_taxi_trips(spark, root, QUARTERLY_COLUMNS)))


def run_daily_trip_summary(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue per pickup day over raw yellow trips."""
    return daily_trip_summary(read_trips(spark, root, "yellow"))


def run_payment_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Trips per service and payment type over staged green and yellow trips."""
    return payment_type_mix(*staged_taxi_trips(spark, root, ["payment_type", "payment_type_description"]))


def run_service_trip_counts(spark: SparkSession, root: str, year: int = 2019, month: int = 7) -> DataFrame:
    """Counts per service for one month; the month filter reaches the trip scans."""
    taxi = taxi_facts(spark, root, ["pickup_datetime"])
    fhv = fact_fhv_trips(stage_fhv(read_trips(spark, root, "fhv")), read_zones(spark, root))
    return service_trip_counts(taxi, fhv, year, month)


def run_recent_trips(spark: SparkSession, root: str, days_back: int = 30,
                     as_of: dt.date = dt.date(2020, 12, 31)) -> DataFrame:
    """Fact rows picked up in the last ``days_back`` days before ``as_of`` (default 2020-12-31)."""
    staged = ["tripid", "vendorid", "pickup_datetime", "dropoff_datetime", "total_amount"]
    return recent_trips(taxi_facts(spark, root, staged), days_back, as_of)


# ---- reference SQL (DuckDB dialect) ------------------------------------------

MONTHLY_ZONE_REVENUE_SQL = f"""
select pickup_zone as revenue_zone,
       cast(date_trunc('month', pickup_datetime) as timestamp) as revenue_month,
       service_type,
       sum(fare_amount) as revenue_monthly_fare,
       sum(extra) as revenue_monthly_extra,
       sum(mta_tax) as revenue_monthly_mta_tax,
       sum(tip_amount) as revenue_monthly_tip_amount,
       sum(tolls_amount) as revenue_monthly_tolls_amount,
       sum(ehail_fee) as revenue_monthly_ehail_fee,
       sum(improvement_surcharge) as revenue_monthly_improvement_surcharge,
       sum(total_amount) as revenue_monthly_total_amount,
       count(tripid) as total_monthly_trips,
       avg(passenger_count) as avg_monthly_passenger_count,
       avg(trip_distance) as avg_monthly_trip_distance
from ({FACT_TRIPS_SQL})
group by all
"""

UNION_COMMON_COLUMNS_SQL = """
select vendorid, lpep_pickup_datetime as pickup_datetime, lpep_dropoff_datetime as dropoff_datetime,
       store_and_fwd_flag, ratecodeid, pulocationid, dolocationid, passenger_count, trip_distance,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       payment_type, congestion_surcharge, source_file, 'green' as service_type
from green_trips
union all
select vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
       store_and_fwd_flag, ratecodeid, pulocationid, dolocationid, passenger_count, trip_distance,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       payment_type, congestion_surcharge, source_file, 'yellow'
from yellow_trips
"""

MONTHLY_LOCATION_REVENUE_SQL = f"""
select pulocationid as revenue_zone,
       cast(date_trunc('month', pickup_datetime) as timestamp) as revenue_month,
       service_type,
       sum(fare_amount) as revenue_monthly_fare,
       sum(extra) as revenue_monthly_extra,
       sum(mta_tax) as revenue_monthly_mta_tax,
       sum(tip_amount) as revenue_monthly_tip_amount,
       sum(tolls_amount) as revenue_monthly_tolls_amount,
       sum(improvement_surcharge) as revenue_monthly_improvement_surcharge,
       sum(total_amount) as revenue_monthly_total_amount,
       sum(congestion_surcharge) as revenue_monthly_congestion_surcharge,
       avg(passenger_count) as avg_monthly_passenger_count,
       avg(trip_distance) as avg_monthly_trip_distance
from ({UNION_COMMON_COLUMNS_SQL})
group by all
"""

QUARTERLY_REVENUE_SQL = f"""
with staged as (
  select *, 'Green Taxi' as taxi_type from ({STAGE_GREEN_SQL})
  union all by name
  select *, 'Yellow Taxi' as taxi_type from ({STAGE_YELLOW_SQL})
)
select taxi_type, cast(year(pickup_datetime) as bigint) as trip_year,
       cast(quarter(pickup_datetime) as bigint) as quarter,
       cast(sum(total_amount) as decimal(38,9)) as quarterly_revenue
from staged where total_amount > 0
group by all
"""

BEST_WORST_QUARTER_2020_SQL = f"""
with q as (select * from ({QUARTERLY_REVENUE_SQL}) where trip_year = 2020),
ranked as (
  select *, row_number() over (partition by taxi_type order by quarterly_revenue desc, quarter desc) as best,
            row_number() over (partition by taxi_type order by quarterly_revenue asc, quarter desc) as worst
  from q
)
select taxi_type,
       max(case when best = 1 then quarter end) as best_quarter,
       max(case when best = 1 then quarterly_revenue end) as best_quarter_revenue,
       max(case when worst = 1 then quarter end) as worst_quarter,
       max(case when worst = 1 then quarterly_revenue end) as worst_quarter_revenue
from ranked group by taxi_type
"""

QUARTERLY_YOY_GROWTH_SQL = f"""
with q as ({QUARTERLY_REVENUE_SQL})
select c.taxi_type, c.trip_year, c.quarter, c.quarterly_revenue, p.quarterly_revenue as prior_year_revenue,
       case when p.quarterly_revenue != 0
            then (cast(c.quarterly_revenue as double) - cast(p.quarterly_revenue as double))
                 / cast(p.quarterly_revenue as double) * 100 end as yoy_growth_pct
from q c left join q p
  on p.taxi_type = c.taxi_type and p.quarter = c.quarter and p.trip_year = c.trip_year - 1
"""

DAILY_TRIP_SUMMARY_SQL = """
select cast(tpep_pickup_datetime as date) as trip_date, count(*) as total_trips,
       sum(total_amount) as total_revenue
from yellow_trips group by 1
"""

PAYMENT_TYPE_MIX_SQL = f"""
with staged as (
  select payment_type, payment_type_description, 'Green' as service_type from ({STAGE_GREEN_SQL})
  union all
  select payment_type, payment_type_description, 'Yellow' from ({STAGE_YELLOW_SQL})
)
select service_type, payment_type, payment_type_description, count(*) as trips from staged group by all
"""

SERVICE_TRIP_COUNTS_2019_07_SQL = f"""
with both_facts as (
  select service_type, pickup_datetime from ({FACT_TRIPS_SQL})
  union all
  select service_type, pickup_datetime from ({FACT_FHV_TRIPS_SQL})
)
select service_type, count(*) as trips from both_facts
where pickup_datetime >= timestamp '2019-07-01' and pickup_datetime < timestamp '2019-08-01'
group by 1
"""

RECENT_TRIPS_SQL = f"""
select tripid, vendorid, service_type, pickup_locationid, dropoff_locationid, pickup_datetime,
       dropoff_datetime, total_amount
from ({FACT_TRIPS_SQL})
where pickup_datetime >= timestamp '2020-12-01'
"""

QUARTERLY_REVENUE_RANGE_SQL = """
with candidates as (
  select 'Green Taxi' as taxi_type, vendorid, lpep_pickup_datetime as pickup, total_amount from green_trips
  union all select 'Yellow Taxi', vendorid, tpep_pickup_datetime, total_amount from yellow_trips
),
trips as (
  select taxi_type, pickup, min(worth) as least, max(worth) as most
  from (select *, cast(case when total_amount > 0 then total_amount else 0 end as decimal(38,9)) as worth
        from candidates where vendorid is not null)
  group by taxi_type, vendorid, pickup
)
select taxi_type, year(pickup) || '/Q' || quarter(pickup) as year_quarter, count(*) as trips,
       count(*) filter (where least < most) as open_trips, sum(least) as lowest_revenue, sum(most) as highest_revenue
from trips group by all
"""

_RESTATED_TRIPS = "\nunion all\n".join(
    f"select '{name}' as service, source_file, {svc.pickup} as pickup, total_amount, min(source_file) over (partition by"
    f" {key_sql(list(svc.key_columns))}) as first_file from {svc.table}"
    for name, svc in ((n, schemas.service(n)) for n in ("yellow", "green")))

REVENUE_RESTATEMENTS_SQL = f"""
with added as (
  select service, cast(date_trunc('month', pickup) as timestamp) as pickup_month, source_file, count(*) as rows_added,
         sum(coalesce(cast(total_amount as decimal(38,9)), 0)) as revenue_added
  from ({_RESTATED_TRIPS}) where source_file = first_file group by all
),
totals as (select *, sum(revenue_added) over (partition by service, pickup_month order by source_file) as revenue_to_date
           from added)
select *, cast(revenue_added as double) / nullif(cast(lag(revenue_to_date) over
         (partition by service, pickup_month order by source_file) as double), 0) * 100 as change_pct from totals
"""
