"""Loading trips into a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Rows per INSERT batch sent to the database.
DEFAULT_BATCH_ROWS = 100_000


def jdbc_load(df: DataFrame, url: str, table: str, properties: dict | None = None,
              batch_rows: int = DEFAULT_BATCH_ROWS, writers: int | None = None) -> None:
    """Replace ``table`` with the rows of ``df``, inserted in batches of ``batch_rows``.

    Each task opens one connection and sends its rows in batches, so the
    database sees at most ``writers`` concurrent connections (default: the
    DataFrame's partitions). Times are written as timestamps, not text, and no
    index column is added.
    """
    out = df.repartition(writers) if writers else df
    writer = out.write.mode("overwrite").option("batchsize", batch_rows)
    writer.jdbc(url, table, properties=properties or {})


def jdbc_read(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})
