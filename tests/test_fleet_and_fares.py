"""Trips under way, expected fares and stored report tables. All trips are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripmart.plans import fares, fleet, loading, percentiles
from tripmart.session import new_location
from tripmart.sources.tables import read_trips


def test_trip_over_midnight_counts_until_it_ends(spark):
    def at(day, hour):
        return dt.datetime(2020, 1, day, hour)

    trips = spark.createDataFrame(
        [("Green", at(1, 23), at(3, 1)), ("Green", at(2, 8), at(2, 9)), ("Green", at(2, 9), at(2, 10)),
         ("Green", at(3, 1), at(3, 2))], "service_type string, starts timestamp_ntz, ends timestamp_ntz")
    rows = sorted(tuple(r)[1:] for r in fleet.peak_trips_under_way(trips).collect())
    assert rows == [(dt.date(2020, 1, 1), 1, 1, at(1, 23)), (dt.date(2020, 1, 2), 2, 2, at(2, 8)),
                    (dt.date(2020, 1, 3), 1, 1, at(3, 1))]


def test_expected_fares_halve_the_gap_and_ignore_the_fares_they_judge(spark, sf_mid):
    valid = (fares.valid_fares(read_trips(spark, sf_mid, "yellow"), "yellow")
             .unionByName(fares.valid_fares(read_trips(spark, sf_mid, "green"), "green")))
    audit = fares.expected_fare_audit(valid)
    usual = (valid.filter("year(pickup_datetime) = 2019").groupBy("service_type")
             .agg(F.median("fare_amount").alias("usual")))
    gaps = (audit.join(usual, "service_type").groupBy("service_type")
            .agg(F.median(F.abs("fare_gap")).alias("gap"), F.median(F.abs(F.col("fare_amount") - F.col("usual"))).alias("plain"))
            .collect())
    assert len(gaps) == 2 and all(g["gap"] <= g["plain"] / 2 for g in gaps), gaps

    dearer = valid.withColumn("fare_amount", F.when(F.year("pickup_datetime") == 2020, F.col("fare_amount") + 100)
                              .otherwise(F.col("fare_amount")))
    total = F.sum(F.col("expected_fare").cast("decimal(38,6)"))
    assert audit.agg(total).first() == fares.expected_fare_audit(dearer).agg(total).first()
    assert audit.count() == valid.filter("year(pickup_datetime) = 2020").count()


def test_nothing_to_learn_from_expects_nothing(spark, sf_small):
    valid = fares.valid_fares(read_trips(spark, sf_small, "green"), "green").filter("year(pickup_datetime) = 2020")
    assert {r[0] for r in fares.expected_fare_audit(valid).select("expected_fare").distinct().collect()} == {0.0}


def test_report_tables_are_replaced_by_a_second_run(spark, sf_small):
    first = sorted(map(tuple, percentiles.run_percentile_report_tables(spark, sf_small).collect()), key=str)
    second = sorted(map(tuple, percentiles.run_percentile_report_tables(spark, sf_small).collect()), key=str)
    assert first and first == second


def test_second_load_adds_nothing_and_columns_are_described(spark, sf_small):
    raw, location = read_trips(spark, sf_small, "fhv", declared=True), new_location(spark, "described")
    spark.sql("DROP TABLE IF EXISTS described_trips")
    first = loading.load_with_report(spark, raw, "described_trips", location, "fhv").collect()
    again = loading.load_with_report(spark, raw, "described_trips", location, "fhv").collect()
    assert sum(r["rows_inserted"] for r in first) == spark.table("described_trips").count() > 0
    assert len(again) == len(first) and not any(r["rows_inserted"] for r in again)
    assert all(c.description for c in spark.catalog.listColumns("described_trips"))


def test_peak_counts_trips_over_midnight_and_reads_trips_once(spark):
    # made-up trips: (start, end), one over two midnights and one that starts as another ends
    trips = [("01 23:00", "03 01:00"), ("02 08:00", "02 09:00"), ("02 09:00", "02 10:00"), ("02 09:00", "02 09:30"),
             ("03 00:30", "03 02:00"), ("03 01:00", "03 03:00")]
    df = spark.createDataFrame(trips, "a string, b string").selectExpr(
        "'Green' as service_type", "cast('2020-05-' || a as timestamp_ntz) as starts", "cast('2020-05-' || b as timestamp_ntz) as ends")
    peaks = fleet.peak_trips_under_way(df)
    assert sorted((r.pickup_date.day, r.trips_started, r.peak_trips, str(r.peak_time)[11:16]) for r in peaks.collect()) == [
        (1, 1, 1, "23:00"), (2, 3, 3, "09:00"), (3, 2, 2, "00:30")]
    assert "Join" not in peaks._jdf.queryExecution().executedPlan().toString()
