"""Parquet writers: monthly conversions, partitioned lakes and small reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.session import new_location
from tripmart.sources.csv import csv_scan_typed

# year and month of a monthly file, from its name: ..._tripdata_2019-03.csv.gz
FILE_MONTH_PATTERN = r"_tripdata_(\d{4})-(\d{2})"


def file_year_month(path_col) -> tuple:
    """``year`` and ``month`` (int) parsed from a monthly file's name or path; null if absent."""
    year = F.regexp_extract(path_col, FILE_MONTH_PATTERN, 1).try_cast("int")
    month = F.regexp_extract(path_col, FILE_MONTH_PATTERN, 2).try_cast("int")
    return year, month


def parquet_write(df: DataFrame, path: str, files: int, mode: str = "errorifexists") -> None:
    """Rebalance into exactly ``files`` files and write; fails if the path exists."""
    df.repartition(files).write.mode(mode).parquet(path)


def report_write(spark: SparkSession, report: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Write a small report as a single Parquet file, overwriting, and read it back.

    ``repartition(1)`` (not ``coalesce(1)``) keeps the aggregation that feeds
    the report parallel; only the finished rows meet in one writer task.
    """
    location = location or new_location(spark, name)
    report.repartition(1).write.mode("overwrite").parquet(location)
    return spark.read.parquet(location)


def convert_month(spark: SparkSession, source: str, target: str, schema: T.StructType,
                  files: int = 24) -> DataFrame:
    """Convert one monthly CSV file to a Parquet folder of ``files`` files.

    The CSV is read with the declared schema; the write fails if ``target``
    already exists.
    """
    df = csv_scan_typed(spark, source, schema)
    parquet_write(df, target, files)
    return spark.read.parquet(target)


def csv_to_parquet_lake(spark: SparkSession, paths: list[str], target: str, schema: T.StructType,
                        table: str | None = None) -> DataFrame:
    """Convert monthly CSV files into a lake partitioned by ``year`` and ``month``.

    Both come from each file's name, not from pickup times, so late rows stay
    in their file's month. All files are read in one scan; since a file holds
    one month, every task writes into a single partition folder and no shuffle
    is needed. The write fails if ``target`` exists. With ``table`` set, a
    catalog table is registered over the lake.
    """
    df = csv_scan_typed(spark, paths, schema)
    year, month = file_year_month(F.col("_metadata.file_name"))
    df = df.select(*schema.fieldNames(), year.alias("year"), month.alias("month"))
    df.write.mode("errorifexists").partitionBy("year", "month").parquet(target)
    if table:
        spark.catalog.createTable(table, path=target, source="parquet")
        spark.sql(f"MSCK REPAIR TABLE {table}")
        return spark.table(table)
    return spark.read.parquet(target)


def parquet_external_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Create or replace a catalog table over existing Parquet files."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.sql(f"MSCK REPAIR TABLE {name}")
    return spark.table(name)
