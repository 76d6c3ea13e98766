"""Loading monthly trip files into accumulated tables without duplicates.

A monthly load reads one file with the service's declared layout, stamps each
row with its file name and a load key, creates the target table if absent and
inserts only rows whose key the table lacks (see ``operators.merge``). A rerun
of a loaded file adds nothing; a rerun of a load that stopped halfway gives what an
undisturbed load gives. A backfill loads a range of months in one scan
and gives the table that loading them one by one in file-name order gives.
Files are told apart by their full name, so ``x.csv`` and ``x.csv.gz`` are two files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart import schemas
from tripmart.functions.keys import row_key
from tripmart.operators.merge import AccumulatedTable, ensure_table, forget, rebalance_on, truncate
from tripmart.session import new_location
from tripmart.sources.csv import csv_scan_typed
from tripmart.sources.tables import read_trips

MONTH = "pickup_month"

# Fields of the seven-field hex load key (green loads): the five-field trip
# key plus fare and distance, so a corrected fare becomes a new row.
HEX_KEY_EXTRA = ("fare_amount", "trip_distance")


def key_columns(service: str, kind: str = "binary") -> list[str]:
    svc = schemas.service(service)
    cols = list(svc.key_columns)
    return cols + list(HEX_KEY_EXTRA) if kind == "hex" else cols


def load_month_column(service: str) -> F.Column:
    """Month a row is stored under: that of its pickup, or of its dropoff where it has none.

    The load key writes a missing time as nothing, so rows that differ only in
    which of the two times is missing share a key; this month is equal for them.
    """
    svc = schemas.service(service)
    return F.to_date(F.date_trunc("month", F.coalesce(F.col(svc.pickup), F.col(svc.dropoff)))).alias(MONTH)


def file_name_without_gz(col) -> F.Column:
    return F.regexp_replace(col, r"\.gz$", "")


def read_month_files(spark: SparkSession, paths: str | list[str], service: str) -> DataFrame:
    """Read monthly CSV files with the declared layout; ``source_file`` names each row's file.

    A value that does not parse fails the read, so no field turns into null unseen.
    """
    svc = schemas.service(service)
    df = csv_scan_typed(spark, paths, svc.schema, mode="FAILFAST")
    return df.select(*svc.columns, F.col("_metadata.file_name").alias("source_file"))


def monthly_paths(folder: str, service: str, months: list[tuple[int, int]], suffix: str = ".csv.gz") -> str:
    """One glob naming the monthly files of ``service`` for ``months`` in ``folder``.

    Months whose file is absent simply match nothing.
    """
    svc = schemas.service(service)
    names = ",".join(svc.file_name(y, m, suffix) for y, m in months)
    return f"{folder.rstrip('/')}/{{{names}}}"


def strict_copy(spark: SparkSession, path: str, landing: str, location: str, service: str) -> DataFrame:
    """Bulk-load one CSV file by field position into a landing table, all or nothing.

    The landing table is emptied first; the file is read with the declared
    layout in ``FAILFAST`` mode, so a row with a wrong field count or a value
    that does not parse fails the load and the table keeps no rows of it.
    """
    svc = schemas.service(service)
    ensure_table(spark, landing, svc.schema, location)
    truncate(spark, landing)
    csv_scan_typed(spark, path, svc.schema, mode="FAILFAST").write.insertInto(landing)
    return spark.table(landing)


def stamp(raw: DataFrame, service: str, kind: str = "binary") -> DataFrame:
    """Add ``unique_row_id``, ``filename`` and the storage month to raw rows.

    ``raw`` holds the service's raw columns and ``source_file``.
    """
    file_name = F.coalesce("source_file", F.lit(""))
    return raw.select(
        row_key(key_columns(service, kind), output=kind).alias("unique_row_id"),
        file_name_without_gz(file_name).alias("filename"),
        *schemas.service(service).columns,
        file_name.alias("source_file"),
        load_month_column(service),
    )


def target_schema(service: str, kind: str = "binary") -> T.StructType:
    key_type = T.BinaryType() if kind == "binary" else T.StringType()
    fields = [T.StructField("unique_row_id", key_type), T.StructField("filename", T.StringType())]
    fields += list(schemas.service(service).schema.fields)
    return T.StructType(fields + [T.StructField("source_file", T.StringType()), T.StructField(MONTH, T.DateType())])


# Descriptions of the columns the loads add to the raw layout.
LOAD_COLUMN_COMMENTS = {
    "unique_row_id": "MD5 of the trip key fields; a row whose key is stored already is not inserted again",
    "filename": "monthly file the row was first loaded from, without .gz",
    "source_file": "full name of that file",
    "load_id": "load that stored the row",
    MONTH: "month of the pickup time, or of the dropoff time where that is missing",
    f"{MONTH}_partition": "that month, or null for months of which the load had few rows; partition column",
}


def accumulated_trips(spark: SparkSession, table: str, location: str, service: str,
                      kind: str = "binary") -> AccumulatedTable:
    """The accumulated table of a service, created if absent."""
    return AccumulatedTable(spark, table, location, target_schema(service, kind), month=MONTH,
                            comment=f"accumulated {service} trips, one row per loaded file row",
                            column_comments=schemas.COLUMN_COMMENTS | LOAD_COLUMN_COMMENTS,
                            derived={"filename": file_name_without_gz("source_file")})


def load_month(spark: SparkSession, raw_month: DataFrame, table: str, location: str, service: str,
               kind: str = "binary") -> None:
    """Insert-only merge of one month's rows into ``table``."""
    accumulated_trips(spark, table, location, service, kind).merge(stamp(raw_month, service, kind))


def load_month_via_landing(spark: SparkSession, raw_month: DataFrame, landing: str, landing_location: str,
                           table: str, location: str, service: str, kind: str = "hex") -> None:
    """Truncate and refill a landing table with one file, then merge it into ``table``."""
    stamped = stamp(raw_month, service, kind)
    ensure_table(spark, landing, stamped.schema, landing_location)
    stamped.write.insertInto(landing, overwrite=True)
    accumulated_trips(spark, table, location, service, kind).merge(spark.table(landing))


def backfill(spark: SparkSession, raw: DataFrame, table: str, location: str, service: str,
             kind: str = "binary") -> None:
    """Load many monthly files in one run, as if loaded one by one in name order.

    For each key only the rows of the earliest file holding it are kept
    (repeats inside that file included), and keys already stored are skipped,
    so running the backfill again adds nothing.
    """
    load_month(spark, raw, table, location, service, kind)


def load_with_report(spark: SparkSession, raw: DataFrame, table: str, location: str, service: str) -> DataFrame:
    """Load all files of ``raw`` into ``table`` and return what each file added in this run.

    Returns ``service``, ``source_file``, ``rows_delivered``, ``rows_inserted`` and
    ``rows_known``. Files loaded before add nothing and still have their row.
    """
    records = accumulated_trips(spark, table, location, service).merge(stamp(raw, service))
    rows = [(service, r["source_file"], r["rows_delivered"], r["rows_inserted"],
             r["rows_delivered"] - r["rows_inserted"]) for r in records]
    return spark.createDataFrame(
        rows, "service string, source_file string, rows_delivered bigint, rows_inserted bigint, rows_known bigint")


def select_months(df: DataFrame, service: str, months: list[tuple[int, int]]) -> DataFrame:
    """Rows of the named monthly files, compressed or not (selection by file, not by pickup time)."""
    svc = schemas.service(service)
    names = [svc.file_name(y, m, suffix) for y, m in months for suffix in (".csv", ".csv.gz")]
    return df.filter(F.col("source_file").isin(*names))


def month_range(start: tuple[int, int], end: tuple[int, int]) -> list[tuple[int, int]]:
    out, (y, m) = [], start
    while (y, m) <= end:
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def delivered_files(raw: DataFrame) -> list[str]:
    """Names of the monthly files present, in name order (one entry per file)."""
    return sorted(r[0] for r in raw.select("source_file").distinct().collect())


def split_by_file(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Store raw rows partitioned by ``source_file``, so that loading file by file reads each row once."""
    location = new_location(spark, "raw_by_file")
    rebalance_on(spark, raw, "source_file").write.partitionBy("source_file").parquet(location)
    return spark.read.schema(raw.schema).parquet(location)


def days_by_file(raw: DataFrame, day: F.Column) -> dict[str, dict]:
    """Days (``day``) that each delivered file touches, with their rows, from one aggregate over all files.

    The result is metadata bounded by files times calendar days, so it is
    fetched to the driver once instead of once per file.
    """
    found = {}
    for name, date, n in raw.groupBy("source_file", day.alias("day")).count().collect():
        found.setdefault(name, {})[date] = n
    return found


def loaded_rows(spark: SparkSession, table: str, service: str, kind: str = "binary") -> DataFrame:
    """The rows of all finished loads: key, file name and the raw columns."""
    for stored in (f"{table}_rows", f"{table}_loads"):
        spark.catalog.refreshTable(stored)
    return spark.table(table).select("unique_row_id", "filename", *schemas.service(service).columns)


# ---- jobs over a data folder -------------------------------------------------

def run_trip_warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every yellow, green and FHV file into new accumulated tables; rows delivered and stored per file."""
    reports = []
    for service in ("yellow", "green", "fhv"):
        table = f"{service}_trip_warehouse"
        forget(spark, table)
        reports.append(load_with_report(spark, read_trips(spark, root, service, declared=True), table,
                                        new_location(spark, table), service))
    return reduce(DataFrame.unionByName, reports)


def run_load_month(spark: SparkSession, root: str, files: list[str] | None = None,
                   table: str = "yellow_tripdata") -> DataFrame:
    """Load yellow monthly files one after another (default: every file, in name order)."""
    raw = split_by_file(spark, read_trips(spark, root, "yellow", declared=True))
    forget(spark, table)
    location = new_location(spark, table)
    for name in files if files is not None else delivered_files(raw):
        load_month(spark, raw.filter(F.col("source_file") == name), table, location, "yellow")
    return loaded_rows(spark, table, "yellow")


def run_load_month_hex_key(spark: SparkSession, root: str, files: list[str] | None = None,
                           table: str = "green_tripdata") -> DataFrame:
    """Load green monthly files through a landing table, keyed by the seven-field hex digest."""
    raw = split_by_file(spark, read_trips(spark, root, "green", declared=True))
    landing = f"{table}_staging"
    forget(spark, table)
    spark.sql(f"DROP TABLE IF EXISTS {landing}")
    location, landing_location = new_location(spark, table), new_location(spark, landing)
    for name in files if files is not None else delivered_files(raw):
        load_month_via_landing(spark, raw.filter(F.col("source_file") == name), landing, landing_location,
                               table, location, "green", kind="hex")
    return loaded_rows(spark, table, "green", kind="hex")


def run_backfill_months(spark: SparkSession, root: str, start: tuple[int, int] = (2019, 1),
                        end: tuple[int, int] = (2020, 12), table: str = "yellow_tripdata_backfill") -> DataFrame:
    """Backfill yellow files of a month range into an empty table in one run."""
    raw = select_months(read_trips(spark, root, "yellow", declared=True), "yellow", month_range(start, end))
    forget(spark, table)
    backfill(spark, raw, table, new_location(spark, table), "yellow")
    return loaded_rows(spark, table, "yellow")


def run_monthly_file_scan(spark: SparkSession, root: str, service: str = "yellow",
                          start: tuple[int, int] = (2019, 3), end: tuple[int, int] = (2019, 5)) -> DataFrame:
    """Rows of the chosen monthly files, as delivered."""
    return select_months(read_trips(spark, root, service), service, month_range(start, end))


# ---- reference SQL (DuckDB dialect) ------------------------------------------

def key_sql(cols: list[str]) -> str:
    """Text of a load key."""
    return " || ".join(f"coalesce(cast({c} as varchar), '')" for c in cols)


_YELLOW_COLS = ", ".join(schemas.YELLOW.columns)

BACKFILL_YELLOW_SQL = f"""
with k as (
  select unhex(md5({key_sql(list(schemas.YELLOW.key_columns))})) as unique_row_id,
         regexp_replace(source_file, '\\.gz$', '') as filename, source_file, {_YELLOW_COLS}
  from yellow_trips
  where source_file between 'yellow_tripdata_2019-01' and 'yellow_tripdata_2020-12.csv.gz'
), f as (select unique_row_id, min(source_file) as first_file from k group by 1)
select k.unique_row_id, k.filename, {", ".join("k." + c for c in schemas.YELLOW.columns)}
from k join f on k.unique_row_id = f.unique_row_id and k.source_file = f.first_file
"""

LOAD_MONTH_YELLOW_SQL = BACKFILL_YELLOW_SQL

_GREEN_COLS = ", ".join(schemas.GREEN.columns)

# Valid while every fare and distance prints the same in both engines (below
# 1e7 and not between 0 and 1e-3 in magnitude), as in the test tables.
LOAD_MONTH_GREEN_HEX_SQL = f"""
with k as (
  select md5({key_sql(list(schemas.GREEN.key_columns) + list(HEX_KEY_EXTRA))}) as unique_row_id,
         regexp_replace(source_file, '\\.gz$', '') as filename, source_file, {_GREEN_COLS}
  from green_trips
), f as (select unique_row_id, min(source_file) as first_file from k group by 1)
select k.unique_row_id, k.filename, {", ".join("k." + c for c in schemas.GREEN.columns)}
from k join f on k.unique_row_id = f.unique_row_id and k.source_file = f.first_file
"""

MONTHLY_FILE_SCAN_SQL = """
select * from yellow_trips
where source_file in ('yellow_tripdata_2019-03.csv.gz', 'yellow_tripdata_2019-04.csv.gz',
                      'yellow_tripdata_2019-05.csv.gz')
"""

TRIP_WAREHOUSE_LOAD_SQL = "\nunion all\n".join(f"""
select '{name}' as service, source_file, count(*) as rows_delivered,
       count(*) filter (where source_file = first_file) as rows_inserted,
       count(*) filter (where source_file > first_file) as rows_known
from (select source_file, min(source_file) over (partition by {key_sql(list(schemas.service(name).key_columns))})
          as first_file from {schemas.service(name).table})
group by source_file""" for name in ("yellow", "green", "fhv"))
