"""Physical plans have the intended shape, and the loaders agree with each other."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from tripmart.operators.merge import forget
from tripmart.plans import facts, layout, loading, quality, revenue, staging
from tripmart.session import new_location
from tripmart.sources.tables import read_trips, read_zones


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_zone_joins_broadcast_and_no_python(spark, sf_small):
    fact = facts.fact_trips(staging.stage_green(read_trips(spark, sf_small, "green")),
                            staging.stage_yellow(read_trips(spark, sf_small, "yellow")), read_zones(spark, sf_small))
    plan = _plan(revenue.monthly_zone_revenue(fact))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan
    assert "Python" not in plan and "ArrowEvalPython" not in plan


def test_month_filter_reaches_the_scan(spark, sf_small):
    df = staging.stage_fhv(read_trips(spark, sf_small, "fhv"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(pickup_datetime), GreaterThanOrEqual(pickup_datetime" in plan


def test_projection_prunes_columns(spark, sf_small):
    plan = _plan(revenue.daily_trip_summary(read_trips(spark, sf_small, "yellow")))
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,total_amount:double>" in plan


def test_day_filter_prunes_partitions(spark, sf_small):
    table = layout.run_date_partitioned_trips(spark, sf_small)
    day = dt.date(2019, 3, 5)
    one_day = layout.read_days(table, "pickup_date", day, day)
    plan = _plan(one_day)
    assert "PartitionFilters: [isnotnull(pickup_date" in plan
    expected = read_trips(spark, sf_small, "yellow").filter(F.to_date("tpep_pickup_datetime") == F.lit(day)).count()
    assert one_day.count() == expected


def test_backfill_equals_monthly_loads_and_rerun_adds_nothing(spark, sf_small):
    raw = read_trips(spark, sf_small, "yellow")
    files = loading.delivered_files(raw)
    spark.sql("DROP TABLE IF EXISTS prop_monthly")
    spark.sql("DROP TABLE IF EXISTS prop_backfill")
    monthly_loc, backfill_loc = new_location(spark, "prop_monthly"), new_location(spark, "prop_backfill")
    for name in files:
        loading.load_month(spark, raw.filter(F.col("source_file") == name), "prop_monthly", monthly_loc, "yellow")
    # replaying a loaded file adds nothing
    loading.load_month(spark, raw.filter(F.col("source_file") == files[0]), "prop_monthly", monthly_loc, "yellow")
    loading.backfill(spark, raw, "prop_backfill", backfill_loc, "yellow")
    loading.backfill(spark, raw, "prop_backfill", backfill_loc, "yellow")
    a = loading.loaded_rows(spark, "prop_monthly", "yellow")
    b = loading.loaded_rows(spark, "prop_backfill", "yellow")
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_summary_refresh_equals_rebuild(spark, sf_small):
    result = layout.run_materialized_daily_summary(spark, sf_small)
    rebuilt = revenue.daily_trip_summary(read_trips(spark, sf_small, "yellow"))
    assert result.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(result).count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    green = read_trips(spark, sf_small, "green")
    yellow = read_trips(spark, sf_small, "yellow")
    zones = read_zones(spark, sf_small)
    one = revenue.monthly_zone_revenue(facts.fact_trips(staging.stage_green(green.repartition(1)),
                                                        staging.stage_yellow(yellow.repartition(1)), zones))
    many = revenue.monthly_zone_revenue(facts.fact_trips(staging.stage_green(green.repartition(13)),
                                                         staging.stage_yellow(yellow.repartition(7)), zones))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_hex_key_loads_equal_hex_backfill(spark, sf_small):
    loaded = loading.run_load_month_hex_key(spark, sf_small)
    spark.sql("DROP TABLE IF EXISTS prop_green_hex")
    loading.backfill(spark, read_trips(spark, sf_small, "green", declared=True), "prop_green_hex",
                     new_location(spark, "prop_green_hex"), "green", kind="hex")
    expected = loading.loaded_rows(spark, "prop_green_hex", "green", kind="hex")
    assert dict(loaded.dtypes)["unique_row_id"] == "string"
    assert loaded.count() == expected.count()
    assert loaded.exceptAll(expected).count() == 0 and expected.exceptAll(loaded).count() == 0


def test_reload_after_the_catalog_forgets_the_table_adds_nothing(spark, sf_small):
    # a later process starts with an empty catalog but the same table folder
    raw = read_trips(spark, sf_small, "yellow", declared=True)
    first = loading.delivered_files(raw)[0]
    month = raw.filter(F.col("source_file") == first)
    spark.sql("DROP TABLE IF EXISTS prop_reload")
    location = new_location(spark, "prop_reload")
    loading.load_month(spark, month, "prop_reload", location, "yellow")
    stored = loading.loaded_rows(spark, "prop_reload", "yellow").count()
    forget(spark, "prop_reload")
    loading.load_month(spark, month, "prop_reload", location, "yellow")
    assert loading.loaded_rows(spark, "prop_reload", "yellow").count() == stored


def test_quarterly_revenue_reads_its_own_and_the_compared_columns(spark, sf_small):
    plan = _plan(revenue.run_quarterly_revenue(spark, sf_small))
    read = {c for scan in re.findall(r"FileScan parquet \[([^]]*)", plan) for c in re.findall(r"(\w+)#", scan)}
    assert read == {"vendorid", "lpep_pickup_datetime", "tpep_pickup_datetime", "payment_type", "pulocationid",
                    "dolocationid", "total_amount"}


def test_fewer_staged_columns_come_from_the_same_rows(spark, sf_small):
    raw = read_trips(spark, sf_small, "yellow")
    for columns in (["tripid", "total_amount"], ["tripid", "dropoff_datetime", "fare_amount"], ["tripid"]):
        some, whole = staging.stage_yellow(raw, columns), staging.stage_yellow(raw).select(columns)
        assert some.exceptAll(whole).isEmpty() and whole.exceptAll(some).isEmpty()


def test_data_tests_only_count(spark, sf_small):
    # made-up trips: one ID three times with two unknown payment types, one trip without an ID, two unknown zones
    trips = spark.createDataFrame([("a", 8, 1, 1), ("a", 9, 1, 1), ("a", 1, 1, -5), ("b", 9, -5, 1), (None, None, None, 2)],
                                  "tripid string, payment_type bigint, pickup_locationid bigint, dropoff_locationid bigint")
    report = quality.staged_tests([("stage_green", trips), ("stage_yellow", trips.limit(0))], read_zones(spark, sf_small))
    assert "ObjectHashAggregate" not in _plan(report) and "SortAggregate" not in _plan(report)
    found = {(r.model, r.test, r.column_name): r.failures for r in report.collect()}
    tests = {("unique", "tripid"): 1, ("not_null", "tripid"): 1, ("accepted_values", "payment_type"): 2,
             ("relationships", "pickup_locationid"): 1, ("relationships", "dropoff_locationid"): 1}
    assert found == {("stage_green", *test): n for test, n in tests.items()} | {("stage_yellow", *test): 0 for test in tests}


def test_staging_sorts_by_pickup_time_first(spark, sf_small):
    plan = _plan(staging.stage_yellow(read_trips(spark, sf_small, "yellow")))
    assert re.findall(r"Sort \[(\w+)#", plan) == ["tpep_pickup_datetime"] * 2
