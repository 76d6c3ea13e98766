"""Sources and sinks write, read back and return the rows (made-up small rows)."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.plans import loading
from tripmart.sources import lake


def _parquet_files(path):
    return [f for f in os.listdir(path) if f.endswith(".parquet")]


def test_parquet_write_makes_exactly_n_files_and_refuses_existing_path(spark, tmp_path):
    df = spark.range(1000).withColumn("v", F.col("id") * 2)
    target = str(tmp_path / "out")
    lake.parquet_write(df, target, 24)
    assert len(_parquet_files(target)) == 24
    assert spark.read.parquet(target).count() == 1000
    with pytest.raises(Exception):
        lake.parquet_write(df, target, 24)


def test_report_write_is_one_file(spark, tmp_path):
    df = spark.range(100).groupBy((F.col("id") % 7).alias("k")).count()
    out = lake.report_write(spark, df, "tiny_report", str(tmp_path / "report"))
    assert len(_parquet_files(str(tmp_path / "report"))) == 1
    assert out.count() == 7


def test_lake_takes_year_and_month_from_the_file_name(spark, tmp_path):
    folder = tmp_path / "green" / "2019" / "02"
    folder.mkdir(parents=True)
    header = ",".join(schemas.GREEN.columns)
    late = "2,2019-01-31 23:50:00,2019-02-01 00:10:00,N,1,10,20,1,1.0,5.0,0,0.5,0,0,,0.3,5.8,2,1,"
    (folder / "green_tripdata_2019-02.csv").write_text(header + "\n" + late + "\n")
    target = str(tmp_path / "lake")
    out = lake.csv_to_parquet_lake(spark, str(tmp_path / "green/*/*/*.csv"), target, schemas.GREEN.schema)
    row = out.first()
    assert (row.year, row.month, row.lpep_pickup_datetime) == (2019, 2, dt.datetime(2019, 1, 31, 23, 50))
    with pytest.raises(Exception):
        lake.csv_to_parquet_lake(spark, str(tmp_path / "green/*/*/*.csv"), target, schemas.GREEN.schema)


def test_monthly_paths_select_files_by_month(spark, tmp_path):
    header = ",".join(schemas.FHV.columns)
    for month in ("01", "02", "03"):
        (tmp_path / f"fhv_tripdata_2019-{month}.csv").write_text(
            header + f"\nB00001,2019-{month}-05 10:00:00,,1,2,,\n")
    paths = loading.monthly_paths(str(tmp_path), "fhv", [(2019, 2), (2019, 3), (2019, 4)], suffix=".csv")
    rows = loading.read_month_files(spark, paths, "fhv").select("source_file").collect()
    assert sorted(r.source_file for r in rows) == ["fhv_tripdata_2019-02.csv", "fhv_tripdata_2019-03.csv"]
