"""Data-quality tests on staged trips and reports, and the load audit.

Each check returns its violations as rows (none means pass). The quality report
turns all tests of the model build into one status row each, with a failure
count, a severity and pass, warn or error. Row-level checks of one model run
as a single aggregate pass; the zone lookup is a bounded broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.plans.facts import fact_trips, taxi_facts
from tripmart.plans.loading import month_range
from tripmart.plans.revenue import MONTHLY_ZONE_REVENUE_SQL, monthly_zone_revenue
from tripmart.plans.staging import STAGE_GREEN_SQL, STAGE_YELLOW_SQL, staged_taxi_trips
from tripmart.sources.lake import file_year_month
from tripmart.sources.tables import read_trips, read_zones, write_table

# Accepted payment type codes.
ACCEPTED_PAYMENT_TYPES = [1, 2, 3, 4, 5, 6]
ZONE_COLUMNS = ["pickup_locationid", "dropoff_locationid"]
# What the test of the revenue report needs of each trip.
REVENUE_COLUMNS = ["pickup_datetime", "total_amount"]


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` occurring more than once, with their counts."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null."""
    return df.filter(F.col(column).isNull())


def check_relationship(df: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Rows whose non-null ``column`` has no equal ``key`` in ``parent``."""
    keys = parent.select(F.col(key).alias("_parent_key")).distinct()
    return (df.filter(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_parent_key"), "left_anti"))


def check_accepted_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """Distinct non-null values outside ``values``, with their counts."""
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*values))
            .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences")))


def _models(green_staged: DataFrame, yellow_staged: DataFrame) -> list[tuple[str, DataFrame]]:
    return [("stage_green", green_staged), ("stage_yellow", yellow_staged)]


def unique_tripid_failures(green_staged: DataFrame, yellow_staged: DataFrame) -> DataFrame:
    parts = [check_unique(df, "tripid").select(F.lit(name).alias("model"), "tripid", "occurrences")
             for name, df in _models(green_staged, yellow_staged)]
    return parts[0].unionByName(parts[1])


def null_tripid_counts(green_staged: DataFrame, yellow_staged: DataFrame) -> DataFrame:
    parts = [df.agg(F.count_if(F.col("tripid").isNull()).alias("null_rows"))
             .select(F.lit(name).alias("model"), "null_rows")
             for name, df in _models(green_staged, yellow_staged)]
    return parts[0].unionByName(parts[1])


def zone_relationship_failures(green_staged: DataFrame, yellow_staged: DataFrame,
                               zones: DataFrame) -> DataFrame:
    """Per model, column and ID: rows whose zone ID is missing from the lookup.

    Both ID columns are unpivoted into one stream, so each model is read once.
    """
    keys = zones.select(F.col("locationid").cast("bigint").alias("_zone")).distinct()
    parts = []
    for name, df in _models(green_staged, yellow_staged):
        ids = df.select(F.lit(name).alias("model"),
                        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                     F.col(c).alias("locationid")) for c in ZONE_COLUMNS]))
                        .alias("_id")).select("model", "_id.column_name", "_id.locationid")
        missing = (ids.filter(F.col("locationid").isNotNull())
                   .join(keys, F.col("locationid") == F.col("_zone"), "left_anti"))
        parts.append(missing.groupBy("model", "column_name", "locationid")
                     .agg(F.count(F.lit(1)).alias("failing_rows")))
    return parts[0].unionByName(parts[1])


def payment_type_failures(green_staged: DataFrame, yellow_staged: DataFrame) -> DataFrame:
    parts = [check_accepted_values(df, "payment_type", ACCEPTED_PAYMENT_TYPES)
             .select(F.lit(name).alias("model"), "payment_type", "occurrences")
             for name, df in _models(green_staged, yellow_staged)]
    return parts[0].unionByName(parts[1])


def revenue_null_count(revenue: DataFrame) -> DataFrame:
    return revenue.agg(F.count_if(F.col("revenue_monthly_total_amount").isNull()).alias("null_rows"))


# Severity of each test: error for the revenue total and the green dropoff
# relationship, warn for every other test.
ERROR_TESTS = {
    ("monthly_zone_revenue", "not_null", "revenue_monthly_total_amount"),
    ("stage_green", "relationships", "dropoff_locationid"),
}


def _status_rows(df: DataFrame) -> DataFrame:
    error_cond = F.lit(False)
    for model, test, column in ERROR_TESTS:
        error_cond = error_cond | ((F.col("model") == model) & (F.col("test") == test)
                                   & (F.col("column_name") == column))
    severity = F.when(error_cond, F.lit("error")).otherwise(F.lit("warn"))
    return df.select("model", "test", "column_name", F.col("failures").cast("bigint").alias("failures"),
                     severity.alias("severity")).withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity")))


def staged_tests(models: list[tuple[str, DataFrame]], zones: DataFrame) -> DataFrame:
    """One status row per data test of each staged taxi model (five tests a model).

    Trips are counted per payment type, which are few, and once more per trip ID to find repeated ones; the counts are
    then added up per model. The models are read for each of the two, so pass stored ones.
    """
    columns = ["tripid", "payment_type", *ZONE_COLUMNS]
    staged = None
    for name, df in models:
        tagged = df.select(F.lit(name).alias("model"), *columns)
        staged = tagged if staged is None else staged.unionByName(tagged)
    per_trip = staged.filter(F.col("tripid").isNotNull()).groupBy("model", "tripid").agg(F.count(F.lit(1)).alias("n"))
    repeated = per_trip.filter(F.col("n") > 1).groupBy("model").agg(F.count(F.lit(1)).alias("unique"))
    keys = zones.select(F.col("locationid").cast("bigint").alias("_zone")).distinct()
    flagged = staged
    for column in ZONE_COLUMNS:
        flagged = flagged.join(keys.withColumnRenamed("_zone", f"_{column}"), F.col(column) == F.col(f"_{column}"), "left")
    per_payment = flagged.groupBy("model", "payment_type").agg(
        F.count_if(F.col("tripid").isNull()).alias("not_null"),
        *[F.count_if(F.col(c).isNotNull() & F.col(f"_{c}").isNull()).alias(c) for c in ZONE_COLUMNS])
    others = per_payment.groupBy("model").agg(
        F.sum("not_null").alias("not_null"), *[F.sum(c).alias(c) for c in ZONE_COLUMNS],
        F.count_if(~F.col("payment_type").isin(*ACCEPTED_PAYMENT_TYPES)).alias("accepted_values"))
    # A row per model without counts keeps models without rows in the report.
    every = zones.sparkSession.range(1).select(F.explode(F.array([F.lit(name) for name, _ in models])).alias("model"))
    found = every.unionByName(repeated, allowMissingColumns=True).unionByName(others, allowMissingColumns=True)
    counts = found.groupBy("model").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in found.columns if c != "model"])
    tests = [("unique", "tripid", "unique"), ("not_null", "tripid", "not_null"),
             ("accepted_values", "payment_type", "accepted_values"), *[("relationships", c, c) for c in ZONE_COLUMNS]]
    rows = counts.select("model", F.inline(F.array([
        F.struct(F.lit(test).alias("test"), F.lit(column).alias("column_name"), F.col(count).cast("bigint").alias("failures"))
        for test, column, count in tests])))
    return _status_rows(rows)


def revenue_test(revenue: DataFrame) -> DataFrame:
    """The status row of the one data test of the monthly zone revenue."""
    return _status_rows(revenue_null_count(revenue).select(
        F.lit("monthly_zone_revenue").alias("model"), F.lit("not_null").alias("test"),
        F.lit("revenue_monthly_total_amount").alias("column_name"), F.col("null_rows").alias("failures")))


def quality_report(green_staged: DataFrame, yellow_staged: DataFrame, zones: DataFrame,
                   revenue: DataFrame) -> DataFrame:
    """One status row per data test of the model build (eleven tests)."""
    return staged_tests(_models(green_staged, yellow_staged), zones).unionByName(revenue_test(revenue))


def load_audit(spark: SparkSession, trips: DataFrame, expected: list[str]) -> DataFrame:
    """Rows per monthly file against the expected files; absent files are flagged.

    Counting is a map-side combined aggregate per file; the expected list is a
    small broadcast side of a full outer join, so files that never arrived and
    files nobody expected both show up.
    """
    counts = trips.groupBy(F.col("source_file").alias("filename")).agg(F.count(F.lit(1)).alias("_rows"))
    wanted = spark.createDataFrame([(name,) for name in expected], "filename string")
    joined = wanted.join(counts, "filename", "full_outer")
    year, month = file_year_month(F.col("filename"))
    rows = F.coalesce(F.col("_rows"), F.lit(0).cast("bigint"))
    return joined.select("filename", year.alias("year"), month.alias("month"), rows.alias("rows"),
                         (rows == 0).alias("missing"))


# ---- jobs over a data folder -------------------------------------------------

def run_check_unique_tripid(spark: SparkSession, root: str) -> DataFrame:
    """Trip IDs occurring more than once per staged model."""
    return unique_tripid_failures(*staged_taxi_trips(spark, root, ["tripid"]))


def run_check_not_null_tripid(spark: SparkSession, root: str) -> DataFrame:
    """Null trip IDs per staged model."""
    return null_tripid_counts(*staged_taxi_trips(spark, root, ["tripid"]))


def run_check_zone_relationship(spark: SparkSession, root: str) -> DataFrame:
    """Staged zone IDs missing from the zone lookup, with counts."""
    return zone_relationship_failures(*staged_taxi_trips(spark, root, ZONE_COLUMNS), read_zones(spark, root))


def run_check_payment_type_values(spark: SparkSession, root: str) -> DataFrame:
    """Staged payment codes outside 1 to 6, with counts."""
    return payment_type_failures(*staged_taxi_trips(spark, root, ["payment_type"]))


def run_check_revenue_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Monthly zone revenue rows with a null total."""
    return revenue_null_count(monthly_zone_revenue(taxi_facts(spark, root, REVENUE_COLUMNS)))


def run_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One status row per data test of the model build; trips are staged once and stored."""
    green, yellow = (write_table(df, spark, f"tested_{name}_trips") for name, df in zip(
        ("green", "yellow"), staged_taxi_trips(spark, root, [*REVENUE_COLUMNS, *ZONE_COLUMNS, "tripid", "payment_type"])))
    zones = read_zones(spark, root)
    revenue = monthly_zone_revenue(fact_trips(green, yellow, zones))
    return quality_report(green, yellow, zones, revenue)


def run_load_audit(spark: SparkSession, root: str, service: str = "green",
                   start: tuple[int, int] = (2019, 1), end: tuple[int, int] = (2020, 12)) -> DataFrame:
    """Rows per monthly file against the expected months; absent files flagged."""
    return load_audit(spark, read_trips(spark, root, service),
                      [schemas.service(service).file_name(*month) for month in month_range(start, end)])


# ---- reference SQL (DuckDB dialect) ------------------------------------------

CHECK_UNIQUE_TRIPID_SQL = f"""
select 'stage_green' as model, tripid, count(*) as occurrences from ({STAGE_GREEN_SQL})
where tripid is not null group by tripid having count(*) > 1
union all
select 'stage_yellow', tripid, count(*) from ({STAGE_YELLOW_SQL})
where tripid is not null group by tripid having count(*) > 1
"""

CHECK_NOT_NULL_TRIPID_SQL = f"""
select 'stage_green' as model, count(*) filter (where tripid is null) as null_rows from ({STAGE_GREEN_SQL})
union all
select 'stage_yellow', count(*) filter (where tripid is null) from ({STAGE_YELLOW_SQL})
"""

CHECK_ZONE_RELATIONSHIP_SQL = f"""
with s as (
  select 'stage_green' as model, pickup_locationid, dropoff_locationid from ({STAGE_GREEN_SQL})
  union all
  select 'stage_yellow', pickup_locationid, dropoff_locationid from ({STAGE_YELLOW_SQL})
), ids as (
  select model, 'pickup_locationid' as column_name, pickup_locationid as locationid from s
  union all
  select model, 'dropoff_locationid', dropoff_locationid from s
)
select model, column_name, locationid, count(*) as failing_rows from ids
where locationid is not null and locationid not in (select locationid from zones)
group by all
"""

CHECK_PAYMENT_TYPE_VALUES_SQL = f"""
with s as (
  select 'stage_green' as model, payment_type from ({STAGE_GREEN_SQL})
  union all
  select 'stage_yellow', payment_type from ({STAGE_YELLOW_SQL})
)
select model, payment_type, count(*) as occurrences from s
where payment_type is not null and payment_type not in (1, 2, 3, 4, 5, 6)
group by all
"""

CHECK_REVENUE_NOT_NULL_SQL = f"""
select count(*) filter (where revenue_monthly_total_amount is null) as null_rows
from ({MONTHLY_ZONE_REVENUE_SQL})
"""

QUALITY_REPORT_SQL = f"""
with g as ({STAGE_GREEN_SQL}), y as ({STAGE_YELLOW_SQL}), r as ({MONTHLY_ZONE_REVENUE_SQL}),
t as (
  select 'stage_green' as model, 'unique' as test, 'tripid' as column_name,
         (select count(*) from (select tripid from g where tripid is not null group by tripid having count(*) > 1)) as failures
  union all select 'stage_green', 'not_null', 'tripid', (select count(*) from g where tripid is null)
  union all select 'stage_green', 'relationships', 'pickup_locationid',
         (select count(*) from g where pickup_locationid is not null and pickup_locationid not in (select locationid from zones))
  union all select 'stage_green', 'relationships', 'dropoff_locationid',
         (select count(*) from g where dropoff_locationid is not null and dropoff_locationid not in (select locationid from zones))
  union all select 'stage_green', 'accepted_values', 'payment_type',
         (select count(distinct payment_type) from g where payment_type not in (1, 2, 3, 4, 5, 6))
  union all select 'stage_yellow', 'unique', 'tripid',
         (select count(*) from (select tripid from y where tripid is not null group by tripid having count(*) > 1))
  union all select 'stage_yellow', 'not_null', 'tripid', (select count(*) from y where tripid is null)
  union all select 'stage_yellow', 'relationships', 'pickup_locationid',
         (select count(*) from y where pickup_locationid is not null and pickup_locationid not in (select locationid from zones))
  union all select 'stage_yellow', 'relationships', 'dropoff_locationid',
         (select count(*) from y where dropoff_locationid is not null and dropoff_locationid not in (select locationid from zones))
  union all select 'stage_yellow', 'accepted_values', 'payment_type',
         (select count(distinct payment_type) from y where payment_type not in (1, 2, 3, 4, 5, 6))
  union all select 'monthly_zone_revenue', 'not_null', 'revenue_monthly_total_amount',
         (select count(*) from r where revenue_monthly_total_amount is null)
)
select model, test, column_name, cast(failures as bigint) as failures,
       case when (model = 'monthly_zone_revenue') or (model = 'stage_green' and column_name = 'dropoff_locationid')
            then 'error' else 'warn' end as severity,
       case when failures = 0 then 'pass'
            when (model = 'monthly_zone_revenue') or (model = 'stage_green' and column_name = 'dropoff_locationid')
            then 'error' else 'warn' end as status
from t
"""

LOAD_AUDIT_GREEN_SQL = """
with expected as (
  select 'green_tripdata_' || strftime(m, '%Y-%m') || '.csv.gz' as filename
  from generate_series(timestamp '2019-01-01', timestamp '2020-12-01', interval 1 month) as s(m)
), counts as (select source_file as filename, count(*) as n from green_trips group by 1)
select coalesce(e.filename, c.filename) as filename,
       cast(substr(coalesce(e.filename, c.filename), 16, 4) as integer) as year,
       cast(substr(coalesce(e.filename, c.filename), 21, 2) as integer) as month,
       coalesce(c.n, 0) as rows, coalesce(c.n, 0) = 0 as missing
from expected e full outer join counts c on e.filename = c.filename
"""
