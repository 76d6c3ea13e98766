"""Every delivered row is stored once, and stored summaries follow their source. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.plans import layout, loading
from tripmart.sources.lake import parquet_external_table
from tripmart.streaming.incremental import incremental_file_load

HEADER = ",".join(schemas.FHV.columns)
# Both rows write their load key alike: one has no dropoff time, the other no pickup time.
NO_DROPOFF = "B00001,2019-01-03 10:00:00,,10,20,,"
NO_PICKUP = "B00001,,2019-01-03 10:00:00,10,20,,"


def _file(folder, month, line, seconds=1_700_000_000):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"fhv_tripdata_{month}.csv")
    with open(path, "w") as out:
        out.write(f"{HEADER}\n{line}\n")
    os.utime(path, (seconds, seconds))
    return path


def test_equal_keys_with_different_missing_times_load_once(spark, tmp_path):
    paths = [_file(tmp_path / "in", "2019-01", NO_DROPOFF), _file(tmp_path / "in", "2019-02", NO_PICKUP)]
    spark.sql("DROP TABLE IF EXISTS missing_times")
    for path in paths:
        loading.load_month(spark, loading.read_month_files(spark, path, "fhv"), "missing_times",
                           str(tmp_path / "table"), "fhv")
    assert [r["filename"] for r in loading.loaded_rows(spark, "missing_times", "fhv").collect()] == [
        "fhv_tripdata_2019-01.csv"]


def test_stream_loads_files_with_old_modification_times(spark, tmp_path):
    _file(tmp_path / "in", "2019-01", NO_DROPOFF)
    _file(tmp_path / "in", "2019-02", "B00002,2019-02-03 10:00:00,,10,20,,", seconds=1_700_000_000 - 90 * 86_400)
    spark.sql("DROP TABLE IF EXISTS old_files")
    incremental_file_load(spark, str(tmp_path / "in"), "fhv", "old_files", str(tmp_path / "table"),
                          str(tmp_path / "checkpoint"), max_files_per_batch=1)
    assert loading.loaded_rows(spark, "old_files", "fhv").count() == 2


def test_value_that_does_not_parse_fails_the_load(spark, tmp_path):
    path = _file(tmp_path / "in", "2019-01", "B00001,yesterday,,10,20,,")
    with pytest.raises(Exception, match="(?i)malformed"):
        loading.read_month_files(spark, path, "fhv").collect()


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_daily_summary_under_either_overwrite_mode(spark, tmp_path, mode):
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, mode)
    try:
        source, summary = f"trips_{mode}", f"summary_{mode}"
        for name in (source, summary):
            spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {source} (pickup timestamp_ntz, total_amount double, pickup_date date) USING parquet "
                  f"PARTITIONED BY (pickup_date) LOCATION '{tmp_path}/{source}'")
        view = layout.DailySummary(spark, source, summary, "pickup", f"{tmp_path}/{summary}")

        def add(*days):
            rows = spark.createDataFrame([(dt.datetime(2020, m, d, 9), 5.0) for m, d in days],
                                         "pickup timestamp_ntz, total_amount double")
            return {r["trip_date"].isoformat(): r["total_trips"] for r in view.refresh(view.append(rows)).collect()}

        assert add((1, 5), (2, 7)) == {"2020-01-05": 1, "2020-02-07": 1}
        assert add((2, 7), (2, 8)) == {"2020-01-05": 1, "2020-02-07": 2, "2020-02-08": 1}
        spark.sql(f"ALTER TABLE {source} DROP PARTITION (pickup_date = date '2020-01-05')")
        assert {r["trip_date"].month for r in view.rebuild().collect()} == {2}
        assert spark.conf.get(setting) == mode
    finally:
        spark.conf.set(setting, before)


def test_external_table_sees_partition_folders(spark, tmp_path):
    spark.range(10).select("id", (F.col("id") % 2).alias("month")).write.partitionBy("month").parquet(f"{tmp_path}/lake")
    assert parquet_external_table(spark, "lake_rows", f"{tmp_path}/lake").count() == 10
