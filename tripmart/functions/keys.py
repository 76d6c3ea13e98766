"""Row keys: digests of a row's identifying fields.

Three kinds of key are in use:

* the load key of the accumulated tables, MD5 of the fields' text joined with
  no separator and null written as empty text, stored as 16 bytes
  (``binary``) or as 32 hex characters (``hex``);
* the staging trip ID, MD5 hex of vendor and pickup time joined by ``-`` with
  a fixed marker for null parts.

Field text is Spark's cast to string (``2019-01-01 00:05:00``, ``10.0``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text standing in for a null field inside a staging trip ID.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def _text(col: str | Column) -> Column:
    col = F.col(col) if isinstance(col, str) else col
    return col.cast("string")


def row_key(columns: list[str], output: str = "binary", separator: str = "",
            null_text: str = "") -> Column:
    """MD5 of the fields' text joined by ``separator``, null as ``null_text``.

    ``output`` is ``binary`` (16 bytes) or ``hex`` (32 lower-case characters).
    """
    parts = [F.coalesce(_text(c), F.lit(null_text)) for c in columns]
    digest = F.md5(F.concat_ws(separator, *parts))
    if output == "hex":
        return digest
    if output == "binary":
        return F.unhex(digest)
    raise ValueError(f"output must be 'binary' or 'hex', not {output!r}")


def surrogate_key(columns: list[str]) -> Column:
    """Staging trip ID: hex MD5 of the fields joined by ``-``, null parts marked."""
    return row_key(columns, output="hex", separator="-", null_text=SURROGATE_NULL)
