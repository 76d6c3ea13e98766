"""Reading the raw tables of a data folder and writing result tables.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers return lazy DataFrames, so projections and filters written later reach
the Parquet scan (column pruning, pushed filters).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tripmart import schemas
from tripmart.session import shared_dir


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a data folder."""
    return spark.read.parquet(table_path(root, name))


def read_trips(spark: SparkSession, root: str, service: str, declared: bool = False) -> DataFrame:
    """Raw trips of one service (``green``, ``yellow``, ``fhv``, ``fhvhv``).

    With ``declared`` the rows are read with the service's declared layout
    (plus ``source_file``) instead of the layout stored in the files.
    """
    svc = schemas.service(service)
    if not declared:
        return read_table(spark, root, svc.table)
    schema = schemas.ddl_schema(svc.ddl + ", source_file string")
    return spark.read.schema(schema).parquet(table_path(root, svc.table))


def read_zones(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "zones")


# Schema that holds the stored versions of tables, under the shared folder.
VERSIONS = "tripmart_versions"
# Versions that this run stored and that a later one has replaced.
_superseded: dict[str, list[str]] = {}
_current: dict[str, str] = {}


def write_table(df: DataFrame, spark: SparkSession, name: str, partition_by: list[str] | None = None,
                location: str | None = None) -> DataFrame:
    """Store a DataFrame as a Parquet table registered in the catalog and read it back.

    Every call stores a version of its own, and then points the view ``name`` at it in one step: readers see
    the old rows or the new ones, never a part. ``drop_superseded`` removes what was replaced.
    With ``location``, the table is an external one at that path instead.
    Reading back cuts the lineage: later stages start from the stored files.
    """
    writer = df.write.format("parquet").mode("overwrite" if location else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if location:
        writer.option("path", location).saveAsTable(name)
        return spark.table(name)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {VERSIONS} LOCATION '{shared_dir(spark)}/tables/versions'")
    version = f"{VERSIONS}.{name.rsplit('.', 1)[-1]}_{uuid.uuid4().hex[:12]}"
    writer.saveAsTable(version)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {version}")
    if name in _current:
        _superseded.setdefault(name, []).append(_current[name])
    _current[name] = version
    return spark.table(version)


def drop_superseded(spark: SparkSession, names: list[str]) -> None:
    """Remove replaced versions of these tables that this run stored itself.

    Call it once nothing reads frames of an earlier ``write_table`` any more.
    """
    for name in names:
        for version in _superseded.pop(name, []):
            spark.sql(f"DROP TABLE IF EXISTS {version}")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model as a temporary view; nothing is computed or stored."""
    df.createOrReplaceTempView(name)
    return df


def materialize(spark: SparkSession, df: DataFrame, name: str, kind: str = "view",
                partition_by: list[str] | None = None) -> DataFrame:
    """Publish a model as a ``view`` (temporary, computed on read), a stored
    ``table``, or ``ephemeral`` (neither: the plan is inlined by its readers)."""
    if kind == "view":
        return publish_view(df, name)
    if kind == "table":
        return write_table(df, spark, name, partition_by=partition_by)
    if kind == "ephemeral":
        return df
    raise ValueError("kind must be 'view', 'table' or 'ephemeral'")


def sql_over_view(spark: SparkSession, df: DataFrame, name: str, query: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and run a Spark SQL query over it."""
    df.createOrReplaceTempView(name)
    return spark.sql(query)
