"""Taxi trips counted once: rows of one service that agree on the trip key are one trip, however often delivered."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.sources.tables import read_trips

LABELS = {"yellow": "Yellow", "green": "Green"}


def distinct_taxi_trips(spark: SparkSession, root: str) -> DataFrame:
    """``service_type``, ``vendorid``, ``pickup``, ``dropoff``, ``pulocationid`` and ``dolocationid`` of every taxi trip."""
    def one(service: str, label: str) -> DataFrame:
        svc = schemas.service(service)
        return read_trips(spark, root, service).select(
            F.lit(label).alias("service_type"), "vendorid", F.col(svc.pickup).alias("pickup"),
            F.col(svc.dropoff).alias("dropoff"), "pulocationid", "dolocationid").distinct()

    return reduce(DataFrame.unionByName, (one(*pair) for pair in LABELS.items()))


# The same trips in DuckDB's dialect.
DISTINCT_TAXI_TRIPS_SQL = "\nunion all\n".join(
    f"select '{label}' as service_type, * from (select distinct vendorid, {svc.pickup} as pickup, {svc.dropoff} as dropoff,"
    f" pulocationid, dolocationid from {svc.table})"
    for label, svc in ((label, schemas.service(name)) for name, label in LABELS.items()))
