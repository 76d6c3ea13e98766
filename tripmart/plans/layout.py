"""Physical layouts for cheap reads: day-partitioned and clustered trip tables,
and a stored daily summary kept current by refreshing only touched days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart import schemas
from tripmart.operators.merge import ensure_table, rebalance_on
from tripmart.plans.loading import days_by_file, split_by_file
from tripmart.plans.revenue import daily_trip_summary
from tripmart.session import new_location, shared_dir
from tripmart.sources.tables import read_trips, write_table


def date_partitioned_table(spark: SparkSession, df: DataFrame, name: str, ts: str, day: str,
                           location: str | None = None) -> DataFrame:
    """Store ``df`` partitioned by the calendar day of ``ts`` (column ``day``).

    A filter on ``day`` then reads only the matching partition folders. The
    rows are rebalanced on the day first, so each partition receives a few
    files of even size instead of one small file per task.
    """
    out = rebalance_on(spark, df.withColumn(day, F.to_date(ts)), day)
    return write_table(out, spark, name, partition_by=[day], location=location)


def clustered_table(spark: SparkSession, df: DataFrame, name: str, ts: str, day: str, cluster: str,
                    location: str | None = None) -> DataFrame:
    """Store ``df`` partitioned by the day of ``ts`` and ordered by ``cluster`` within each day.

    Range partitioning on (day, cluster, time) gives each day's files ascending
    ranges of ``cluster``, splits one that holds most of a day, and sorting within partitions orders each
    file; Parquet min/max statistics then let a cluster filter skip row groups.
    """
    out = (df.withColumn(day, F.to_date(ts))
           .repartitionByRange(day, cluster, ts)
           .sortWithinPartitions(day, cluster))
    return write_table(out, spark, name, partition_by=[day], location=location)


def read_days(table: DataFrame, day: str, first, last) -> DataFrame:
    """Rows of the partitions from ``first`` to ``last`` (inclusive): partition pruning."""
    return table.filter(F.col(day).between(F.lit(first), F.lit(last)))


class DailySummary:
    """A stored per-day trip summary over an append-only trip table.

    The trip table is partitioned by pickup day (``day``); the summary table by year
    (``trip_year``, the first day of the year). After rows are appended,
    ``refresh`` recomputes only the days they touch, reading only those source
    partitions, merges them with the stored days of the same years, and
    overwrites just those year partitions (dynamic partition overwrite).

    Wrong clocks spread a few trips over thousands of days. With ``partition``, the trip
    table is partitioned by that column instead: the day, or null for days of which an
    append has few rows. These then share a file, and every refresh looks through them.
    """

    COLUMNS = ["trip_date", "total_trips", "total_revenue"]
    # A day gets a partition of its own in an append that has so many of its rows.
    ROWS_PER_DAY = 1000

    def __init__(self, spark: SparkSession, source: str, summary: str, pickup: str, location: str,
                 day: str = "pickup_date", partition: str | None = None):
        self.spark, self.source, self.summary, self.pickup, self.day = spark, source, summary, pickup, day
        self.partition = partition or day
        schema = T.StructType([T.StructField("trip_date", T.DateType()), T.StructField("total_trips", T.LongType()),
                               T.StructField("total_revenue", T.DoubleType()),
                               T.StructField("trip_year", T.DateType())])
        ensure_table(spark, summary, schema, location, ["trip_year"])

    def append(self, rows: DataFrame, days: dict | None = None) -> list:
        """Append trips to the source table; returns the days they touch.

        ``days`` has the number of rows of each day, if known already; the calendar bounds it.
        """
        if days is None:
            days = dict(rows.groupBy(F.to_date(self.pickup)).count().collect())
        out = rows.withColumn(self.day, F.to_date(self.pickup))
        if self.partition != self.day:
            large = [d for d, n in days.items() if d is not None and n >= self.ROWS_PER_DAY]
            out = out.withColumn(self.partition, F.when(F.col(self.day).isin(large), F.col(self.day)))
        out = out.select(*self.spark.table(self.source).columns)
        rebalance_on(self.spark, out, self.partition).write.insertInto(self.source)
        return list(days)

    def _compute(self, days: list | None) -> DataFrame:
        src = self.spark.table(self.source)
        if days is not None:
            src = src.filter(_in_days(F.col(self.day), days))
            if self.partition != self.day:
                src = src.filter(_in_days(F.col(self.partition), [*days, None]))
        return daily_trip_summary(src, self.pickup)

    def _write(self, rows: DataFrame, mode: str) -> DataFrame:
        """Overwrite the years in ``rows`` (``dynamic``) or the whole table (``static``).

        The rows are computed and stored first, as a job may not read what it
        overwrites. ``insertInto`` goes by the session's mode alone, so that is
        set for the write and put back.
        """
        shared_dir(self.spark)
        out = rows.select(*self.COLUMNS, F.trunc("trip_date", "year").alias("trip_year")).checkpoint()
        setting = "spark.sql.sources.partitionOverwriteMode"
        before = self.spark.conf.get(setting)
        self.spark.conf.set(setting, mode)
        try:
            out.repartition("trip_year").write.insertInto(self.summary, overwrite=True)
        finally:
            self.spark.conf.set(setting, before)
        return self.read()

    def read(self) -> DataFrame:
        return self.spark.table(self.summary).select(*self.COLUMNS)

    def rebuild(self) -> DataFrame:
        """Recompute the whole summary from the source table, replacing every year."""
        return self._write(self._compute(None), "static")

    def refresh(self, days: list) -> DataFrame:
        """Recompute the touched days; other stored days of their years are kept as they are."""
        years = sorted({d.replace(month=1, day=1) for d in days if d is not None})
        null_day = any(d is None for d in days)
        stored = self.spark.table(self.summary).filter(_in_days(F.col("trip_year"), years + [None] * null_day))
        untouched = ~F.coalesce(_in_days(F.col("trip_date"), days), F.lit(False))
        merged = stored.filter(untouched).select(*self.COLUMNS).unionByName(self._compute(days))
        return self._write(merged, "dynamic")


def _in_days(col, days: list):
    """``col`` is one of ``days``; a None in ``days`` matches a null ``col``."""
    present = [d for d in days if d is not None]
    cond = col.isin(*present) if present else F.lit(False)
    if any(d is None for d in days):
        cond = cond | col.isNull()
    return cond


# ---- jobs over a data folder -------------------------------------------------

def run_date_partitioned_trips(spark: SparkSession, root: str) -> DataFrame:
    """All yellow trips stored partitioned by pickup day."""
    return date_partitioned_table(spark, read_trips(spark, root, "yellow"), "yellow_trips_by_pickup_day",
                                  "tpep_pickup_datetime", "pickup_date")


def run_clustered_dropoff_trips(spark: SparkSession, root: str) -> DataFrame:
    """All yellow trips stored partitioned by dropoff day, ordered by vendor within each day."""
    return clustered_table(spark, read_trips(spark, root, "yellow"), "yellow_trips_by_dropoff_day",
                           "tpep_dropoff_datetime", "dropoff_date", "vendorid")


def run_materialized_daily_summary(spark: SparkSession, root: str, source: str = "yellow_trips_daily_source",
                                   summary: str = "yellow_daily_summary") -> DataFrame:
    """Grow a day-partitioned yellow table file by file, refreshing the stored summary each time."""
    raw = split_by_file(spark, read_trips(spark, root, "yellow"))
    for name in (source, summary):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in raw.schema.fields)
    spark.sql(f"CREATE TABLE {source} ({cols}, pickup_date date, day_partition date) USING parquet "
              f"PARTITIONED BY (day_partition) LOCATION '{new_location(spark, source)}'")
    view = DailySummary(spark, source, summary, schemas.YELLOW.pickup, new_location(spark, summary),
                        partition="day_partition")
    result = None
    touched_by_file = days_by_file(raw, F.to_date(schemas.YELLOW.pickup))
    for name in sorted(touched_by_file):
        touched = view.append(raw.filter(F.col("source_file") == name), touched_by_file[name])
        result = view.refresh(touched)
    return result if result is not None else view.rebuild()


# ---- reference SQL (DuckDB dialect) ------------------------------------------

DATE_PARTITIONED_TRIPS_SQL = "select *, cast(tpep_pickup_datetime as date) as pickup_date from yellow_trips"

CLUSTERED_DROPOFF_TRIPS_SQL = "select *, cast(tpep_dropoff_datetime as date) as dropoff_date from yellow_trips"

MATERIALIZED_DAILY_SUMMARY_SQL = """
select cast(tpep_pickup_datetime as date) as trip_date, count(*) as total_trips,
       sum(total_amount) as total_revenue
from yellow_trips group by 1
"""
