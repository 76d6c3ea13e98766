"""CSV readers for monthly trip files and lookup seeds.

Gzip files are decompressed by Spark's built-in codec, chosen by extension. A
gzip file cannot be split, so each is read by one task; callers that need more
parallelism downstream repartition after the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.casts import strict_cast

# Text layout of times in the trip files: ``2019-01-01 00:05:00``.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def _reader(spark: SparkSession, header: bool = True):
    return (spark.read.option("header", header)
            .option("timestampNTZFormat", TIME_FORMAT)
            .option("timestampFormat", TIME_FORMAT))


def csv_scan_raw(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Header row gives the names; every column is read as text; empty fields are null."""
    return _reader(spark).csv(paths)


def csv_scan_typed(spark: SparkSession, paths: str | list[str], schema: T.StructType,
                   mode: str = "PERMISSIVE") -> DataFrame:
    """Read with a declared schema; fields map to columns by position.

    ``mode="FAILFAST"`` makes any row with a wrong field count or an
    unparseable value fail the read.
    """
    return _reader(spark).schema(schema).option("mode", mode).option("enforceSchema", True).csv(paths)


def csv_scan_inferred(spark: SparkSession, paths: str | list[str], sampling_ratio: float = 0.1,
                      narrow_longs: bool = True) -> DataFrame:
    """Infer types from a sample of the rows, then narrow long integers to int.

    Inferred timestamps are kept as wall-clock ``timestamp_ntz``. Narrowing uses
    a strict cast, so a value beyond the int range fails the job rather than
    wrapping.
    """
    df = (_reader(spark).option("inferSchema", True).option("samplingRatio", sampling_ratio)
          .csv(paths))
    cols = []
    for field in df.schema.fields:
        col = F.col(f"`{field.name}`")
        if narrow_longs and isinstance(field.dataType, T.LongType):
            col = strict_cast(col, "int", field.name)
        elif isinstance(field.dataType, T.TimestampType):
            col = col.cast("timestamp_ntz")
        cols.append(col.alias(field.name))
    return df.select(*cols)


def csv_external_scan(spark: SparkSession, paths: str | list[str], schema: T.StructType) -> DataFrame:
    """Query CSV in place: skip the header, ignore extra trailing fields, pad short rows.

    Fields are read as text first (a permissive read truncates extra fields and
    pads missing ones with null), then cast strictly: a value that does not
    parse makes the query fail instead of turning into null.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = _reader(spark).schema(as_text).option("mode", "PERMISSIVE").csv(paths)
    return raw.select(*[_strict(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


def _strict(col, data_type: T.DataType):
    if isinstance(data_type, T.StringType):
        return col
    if isinstance(data_type, T.TimestampNTZType):
        parsed = F.to_timestamp_ntz(col, F.lit(TIME_FORMAT))
        bad = col.isNotNull() & F.try_to_timestamp(col, F.lit(TIME_FORMAT)).isNull()
        return F.when(bad, F.raise_error(F.concat(F.lit("cannot parse time: "), col))).otherwise(parsed)
    return strict_cast(col, data_type.simpleString())


def register_external_csv(spark: SparkSession, name: str, path: str, schema: T.StructType) -> DataFrame:
    """Register a table over CSV files in place (no copy) and return the typed view.

    The table reads the fields as text; ``name`` is a temporary view over it
    that applies the declared types strictly.
    """
    text_cols = ", ".join(f"`{f.name}` STRING" for f in schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {name}_files")
    spark.sql(
        f"CREATE TABLE {name}_files ({text_cols}) USING csv "
        f"OPTIONS (header 'true', mode 'PERMISSIVE') LOCATION '{path}'"
    )
    typed = spark.table(f"{name}_files").select(
        *[_strict(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])
    typed.createOrReplaceTempView(name)
    return spark.table(name)


def seed_load(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a quoted lookup CSV with a declared schema.

    Only the empty field counts as null, so text such as ``NA`` or ``N/A``
    stays text.
    """
    return (spark.read.option("header", True).option("quote", '"').option("escape", '"')
            .option("nullValue", "").option("mode", "FAILFAST").schema(schema).csv(path))
