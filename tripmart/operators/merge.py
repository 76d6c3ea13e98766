"""Insert-only merge into an accumulated table, and the earliest-file rule.

An accumulated table is three things under one location:

* ``<name>_rows``, a Parquet table that only grows. Every load writes its rows under its
  own ``load_id``, so nothing stored is ever changed;
* ``<name>_loads``, one record per load and file, written last and as a single file. A
  load counts from the moment its record is there;
* ``<name>``, a view of the rows whose load has a record.

A load that stops halfway leaves rows that no record names: readers never see them, later loads
don't compare with them, and running the load again stores all of its rows, repeats included.

Stored rows are bucketed by their key and partitioned by month, so a load reads only the
keys of its own months and shuffles none of them. Months of which a load has few rows, such as
those of wrong clocks, share one partition: a load thus writes a few files per bucket, however
many months its rows name. One writer per table runs at a time.
"""

from __future__ import annotations

import uuid
from collections import Counter

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _comment(column_comments: dict[str, str] | None, name: str) -> str:
    text = (column_comments or {}).get(name)
    return " COMMENT '" + text.replace("'", "\\'") + "'" if text else ""


def ensure_table(spark: SparkSession, name: str, schema: T.StructType, location: str,
                 partition_by: list[str] | None = None, comment: str | None = None,
                 column_comments: dict[str, str] | None = None, buckets: tuple[str, int] | None = None) -> None:
    """Create a Parquet table at ``location`` if it does not exist yet, with optional descriptions.

    ``buckets`` names a column to bucket by and the number of buckets.

    When the table is new to the catalog but its folder already holds
    partitions (written by an earlier process), those partitions are
    registered, so the data stored there is seen.
    """
    if spark.catalog.tableExists(name):
        return
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}{_comment(column_comments, f.name)}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    parts += f" CLUSTERED BY ({buckets[0]}) INTO {buckets[1]} BUCKETS" if buckets else ""
    note = f" COMMENT '{comment}'" if comment else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{parts}"
              f" LOCATION '{location}'{note}")
    if partition_by:
        try:
            spark.sql(f"MSCK REPAIR TABLE {name}")
        except Exception as exc:  # a new, still empty location has nothing to register
            if "does not exist" not in str(exc):
                raise


def truncate(spark: SparkSession, name: str) -> None:
    """Empty an unpartitioned table (external ones included) by overwriting it with no rows.

    Partitioned tables are refused: under dynamic partition overwrite an empty
    overwrite would leave every partition in place.
    """
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        raise ValueError(f"{name} is partitioned; truncate drops only unpartitioned landing tables")
    table = spark.table(name)
    spark.createDataFrame([], table.schema).write.insertInto(name, overwrite=True)


def rebalance_on(spark: SparkSession, df: DataFrame, column: str) -> DataFrame:
    """Spread rows over the session's shuffle partitions by ``column`` before a partitioned write.

    Rebalancing (unlike a plain repartition) lets adaptive execution split a
    very large value, such as a busy day, into several evenly sized files.
    """
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    if not str(setting).isdigit():
        return df.hint("rebalance", column)
    return df.hint("rebalance", int(setting), column)


def earliest_file_rows(df: DataFrame, key: str = "unique_row_id", file_col: str = "filename",
                       known: DataFrame | None = None, shared: str | None = None, one_file: bool = False) -> DataFrame:
    """Rows whose file is the earliest (smallest name) holding their key, unless ``known`` has the key.

    Every row of that file is kept, repeats included; the key's rows in later
    files are dropped. Which keys several files hold comes from a map-side combined
    aggregate; usually they are few, and only they and the known keys meet the rows again.

    ``shared`` names a column, also in ``known``, in which rows of equal keys agree. Rows are then dealt
    out by both columns, apart from the aggregate, which lets adaptive execution split a
    partition that a very frequent key fills.
    With ``one_file``, all rows are of one file: only ``known`` can turn them away, and they are read once.
    """
    also = [shared] if shared else []
    found = df.groupBy(key).agg(F.min(file_col).alias("_first"), F.max(file_col).alias("_last"),
                                *[F.min(c).alias(c) for c in also])
    turned_away = found.filter("_first < _last").select(key, *also, "_first")
    if known is not None:
        stored = known.select(key, *also, F.lit(None).cast("string").alias("_first"))
        turned_away = stored if one_file else turned_away.unionByName(stored)
    # keys can be as many as rows, so the join may not collect them on the driver to broadcast them
    turned_away = turned_away.toDF("_key", *[f"_{c}" for c in also], "_first").hint("merge")
    again = (F.col(key) == F.col("_key")) & (F.col("_first").isNull() | (F.col(file_col) > F.col("_first")))
    for c in also:
        again &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return df.filter(F.col(key).isNotNull() & F.col(file_col).isNotNull()).join(turned_away, again, "left_anti")


class AccumulatedTable:
    """A table that monthly files are added to, each row once.

    ``schema`` holds ``key``, ``file_col`` and ``month``, a date that equal keys share; null is a month too.
    ``derived`` has the columns that follow from others of the same row. They are made when rows are written,
    so that they are not shuffled with them.
    """

    # A month gets a partition of its own in a load that has so many of its rows per bucket.
    ROWS_PER_FILE = 1000

    LOAD_RECORD = ("load_id string, source_file string, rows_delivered bigint, rows_inserted bigint, "
                   "loaded_at timestamp")

    def __init__(self, spark: SparkSession, name: str, location: str, schema: T.StructType,
                 key: str = "unique_row_id", file_col: str = "source_file", month: str = "pickup_month",
                 buckets: int | None = None, comment: str | None = None, column_comments: dict[str, str] | None = None,
                 derived: dict[str, Column] | None = None):
        self.spark, self.name, self.key, self.file_col, self.month = spark, name, key, file_col, month
        self.rows, self.loads, self.columns = f"{name}_rows", f"{name}_loads", schema.fieldNames()
        self.partition, self.derived = f"{month}_partition", derived or {}
        # every load opens the files of all buckets, so there are no more of them than tasks that run at once
        self.buckets = buckets or min(_shuffle_partitions(spark), max(8, spark.sparkContext.defaultParallelism))
        stored = T.StructType([*schema.fields, T.StructField("load_id", T.StringType()),
                               T.StructField(self.partition, schema[month].dataType)])
        ensure_table(spark, self.rows, stored, f"{location}/rows", ["load_id", self.partition], comment, column_comments,
                     (key, self.buckets))
        ensure_table(spark, self.loads, T.StructType.fromDDL(self.LOAD_RECORD), f"{location}/loads",
                     comment=f"finished loads of {name}")
        if not spark.catalog.tableExists(name):
            columns = ", ".join(f"`{c}`{_comment(column_comments, c)}" for c in self.columns)
            spark.sql(f"CREATE VIEW {name} ({columns}) AS SELECT {', '.join(f'`{c}`' for c in self.columns)} "
                      f"FROM {self.rows} WHERE load_id IN (SELECT load_id FROM {self.loads})")

    def _refreshed(self, table: str) -> DataFrame:
        """The table with its files listed afresh, as another session may have added some."""
        self.spark.catalog.refreshTable(table)
        return self.spark.table(table)

    def read(self) -> DataFrame:
        """All rows of finished loads."""
        for table in (self.rows, self.loads):
            self.spark.catalog.refreshTable(table)
        return self.spark.table(self.name)

    def known_keys(self, months: list) -> DataFrame:
        """Distinct keys, with their month, that finished loads stored in these months; read and counted without a shuffle."""
        finished = [r[0] for r in self._refreshed(self.loads).select("load_id").distinct().collect()]
        month, partition, dated = F.col(self.month), F.col(self.partition), [m for m in months if m is not None]
        stored = self._refreshed(self.rows).filter(
            F.col("load_id").isin(finished) & (partition.isin(dated) | partition.isNull())
            & (month.isin(dated) | (month.isNull() if None in months else F.lit(False))))
        return stored.select(self.key, self.month).distinct()

    def new_rows(self, batch: DataFrame, months: dict, load_id: str, one_file: bool = False) -> DataFrame:
        """The rows of ``batch`` to store, as they are written; ``months`` has its rows per month."""
        new = earliest_file_rows(batch.drop(*self.derived), self.key, self.file_col, self.known_keys(list(months)),
                                 shared=self.month, one_file=one_file)
        large = [m for m, n in months.items() if m is not None and n >= self.ROWS_PER_FILE * self.buckets]
        partition = F.when(F.col(self.month).isin(large), F.col(self.month))
        return (new.hint("rebalance", self.buckets, self.key).withColumns(self.derived)
                .withColumns({"load_id": F.lit(load_id), self.partition: partition})
                .select(*self.spark.table(self.rows).columns))

    def merge(self, batch: DataFrame) -> list[dict]:
        """Store the rows of ``batch`` whose key no finished load and no earlier file of the batch holds.

        Returns one record per delivered file, also for those that add nothing. Files and months are
        few, so their names and counts pass through the driver.
        """
        delivered, months = Counter(), Counter()
        for file, month, n in batch.groupBy(self.file_col, self.month).count().collect():
            delivered[file] += n
            months[month] += n
        if not delivered:
            return []
        load_id = uuid.uuid4().hex
        written, one_file = Observation(), len(delivered) == 1
        (self.new_rows(batch, months, load_id, one_file).observe(written, F.count(F.lit(1)).alias("rows"))
         .write.insertInto(self.rows))
        if one_file:
            inserted = dict.fromkeys(delivered, written.get["rows"])
        else:
            inserted = {r[self.file_col]: r["count"] for r in self._refreshed(self.rows).filter(F.col("load_id") == load_id)
                        .groupBy(self.file_col).count().collect()}
        records = [{"source_file": file, "rows_delivered": n, "rows_inserted": inserted.get(file, 0)}
                   for file, n in delivered.items()]
        self._publish(load_id, records)
        return records

    def _publish(self, load_id: str, records: list[dict]) -> None:
        rows = [(load_id, r["source_file"], r["rows_delivered"], r["rows_inserted"]) for r in records]
        layout = self.LOAD_RECORD.rsplit(",", 1)[0]
        (self.spark.createDataFrame(rows, layout).withColumn("loaded_at", F.current_timestamp()).coalesce(1)
         .write.insertInto(self.loads))


def forget(spark: SparkSession, name: str) -> None:
    """Take an accumulated table out of the catalog; its files stay."""
    spark.sql(f"DROP VIEW IF EXISTS {name}")
    for table in (f"{name}_rows", f"{name}_loads"):
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def _shuffle_partitions(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    return int(setting) if str(setting).isdigit() else spark.sparkContext.defaultParallelism
