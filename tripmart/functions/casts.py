"""Casts whose failure behaviour does not depend on the session's ANSI setting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_cast(col: Column | str, data_type: str) -> Column:
    """Cast that turns unparseable input into null."""
    col = F.col(col) if isinstance(col, str) else col
    return col.try_cast(data_type)


def strict_cast(col: Column | str, data_type: str, what: str | None = None) -> Column:
    """Cast that fails the job on input that does not convert (null stays null).

    The check is explicit, so it holds whether or not ANSI mode is on.
    """
    col = F.col(col) if isinstance(col, str) else col
    converted = col.try_cast(data_type)
    message = F.concat(F.lit(f"cannot cast {what or 'value'} to {data_type}: "), col.cast("string"))
    # coalesce converts each value once; only nulls are looked at again
    return F.coalesce(converted, F.when(col.isNotNull(), F.raise_error(message)))
