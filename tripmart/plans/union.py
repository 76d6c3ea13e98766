"""Aligning the green and yellow layouts into one trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.sources.tables import read_trips

# Service-specific time column names and the common names they align to.
TIME_RENAMES = {
    "lpep_pickup_datetime": "pickup_datetime",
    "lpep_dropoff_datetime": "dropoff_datetime",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
}


def rename_times(df: DataFrame) -> DataFrame:
    """Rename ``lpep_``/``tpep_`` pickup and dropoff columns to common names."""
    return df.withColumnsRenamed({k: v for k, v in TIME_RENAMES.items() if k in df.columns})


def union_common_columns(green: DataFrame, yellow: DataFrame, column: str = "service_type",
                         labels: tuple[str, str] = ("green", "yellow")) -> DataFrame:
    """Stack green and yellow trips on the columns both share, in green order.

    Each row is tagged with its service. Columns only one layout has
    (``ehail_fee``, ``trip_type``) drop out; the choice is made from the
    schemas, so it needs no pass over the data.
    """
    green, yellow = rename_times(green), rename_times(yellow)
    shared = set(yellow.columns)
    common = [c for c in green.columns if c in shared]
    return (green.select(*common, F.lit(labels[0]).alias(column))
            .unionByName(yellow.select(*common, F.lit(labels[1]).alias(column))))


def run_union_common_columns(spark: SparkSession, root: str) -> DataFrame:
    """Raw green and yellow trips aligned on their shared columns and stacked."""
    return union_common_columns(read_trips(spark, root, "green"), read_trips(spark, root, "yellow"))
