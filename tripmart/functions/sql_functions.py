"""The column functions as Spark SQL functions, for reports written in SQL.

``register_sql_functions`` creates temporary SQL functions in the session;
they are SQL expressions, so they run inside generated code like built-ins.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tripmart.functions.codes import DISTANCE_BANDS, DISTANCE_TOP_BAND, PAYMENT_LABELS, PAYMENT_OTHER


def _payment_sql() -> str:
    whens = " ".join(f"WHEN {code} THEN '{label}'" for code, label in PAYMENT_LABELS.items())
    return f"CASE code {whens} ELSE '{PAYMENT_OTHER}' END"


def _distance_sql() -> str:
    whens = " ".join(f"WHEN d <= {edge} THEN '{label}'" for edge, label in DISTANCE_BANDS)
    return f"CASE {whens} ELSE '{DISTANCE_TOP_BAND}' END"


BASE_ID_SQL = (
    "CASE WHEN substr(b, 2) RLIKE '^[0-9]+$' AND try_cast(substr(b, 2) AS BIGINT) IS NOT NULL THEN "
    "concat(CASE WHEN try_cast(substr(b, 2) AS BIGINT) % 7 = 0 THEN 's/' "
    "WHEN try_cast(substr(b, 2) AS BIGINT) % 3 = 0 THEN 'a/' ELSE 'e/' END, "
    "lpad(lower(conv(substr(b, 2), 10, 16)), greatest(3, length(conv(substr(b, 2), 10, 16))), '0')) END"
)


def register_sql_functions(spark: SparkSession) -> None:
    """Create ``payment_type_description``, ``distance_band`` and ``base_id`` SQL functions."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION payment_type_description(code BIGINT) "
              f"RETURNS STRING RETURN {_payment_sql()}")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION distance_band(d DOUBLE) "
              f"RETURNS STRING RETURN {_distance_sql()}")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION base_id(b STRING) RETURNS STRING RETURN {BASE_ID_SQL}")
