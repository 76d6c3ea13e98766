"""Column expressions that decode or encode values: payment labels, distance bands,
base codes and percent text. All are built-in expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment type codes of the trip files and their labels; any other code,
# including 0 for an unrecorded payment, is labelled EMPTY.
PAYMENT_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
PAYMENT_OTHER = "EMPTY"


def payment_description(code: Column | str) -> Column:
    """Label of a payment type code; codes outside 1..6 give ``EMPTY``."""
    code = F.col(code) if isinstance(code, str) else code
    expr = None
    for value, label in PAYMENT_LABELS.items():
        expr = (F.when(code == value, F.lit(label)) if expr is None
                else expr.when(code == value, F.lit(label)))
    return expr.otherwise(F.lit(PAYMENT_OTHER))


# Distance bands in miles, right-closed: (upper edge, label). A distance above
# the last edge, or a missing one, is "Over 10 miles"; negatives fall in the
# first band.
DISTANCE_BANDS = [
    (1, "Up to 1 mile"),
    (3, "Between 1 and 3 miles"),
    (7, "Between 3 and 7 miles"),
    (10, "Between 7 and 10 miles"),
]
DISTANCE_TOP_BAND = "Over 10 miles"


def bucket_label(value: Column | str, bands: list[tuple[float, str]], other: str) -> Column:
    """Searched CASE over right-closed ranges: first band whose edge is >= value."""
    value = F.col(value) if isinstance(value, str) else value
    expr = None
    for edge, label in bands:
        cond = value <= F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(other))


def distance_band(distance: Column | str) -> Column:
    return bucket_label(distance, DISTANCE_BANDS, DISTANCE_TOP_BAND)


def base_id(base_num: Column | str) -> Column:
    """Short code of a dispatching base licence such as ``B02884``.

    Drop the first character and read the rest as a decimal number n. The
    prefix is ``s/`` if 7 divides n, else ``a/`` if 3 does, else ``e/``; then n
    in lower-case hexadecimal with at least three digits. Null or non-numeric
    input gives null.
    """
    base_num = F.col(base_num) if isinstance(base_num, str) else base_num
    digits = F.substring(base_num, 2, 1 << 30)
    numeric = digits.rlike("^[0-9]+$")
    n = F.when(numeric, digits.try_cast("bigint"))
    prefix = (F.when(n % 7 == 0, F.lit("s/"))
              .when(n % 3 == 0, F.lit("a/"))
              .otherwise(F.lit("e/")))
    hex_digits = F.lower(F.conv(n.cast("string"), 10, 16))
    padded = F.when(F.length(hex_digits) < 3, F.lpad(hex_digits, 3, "0")).otherwise(hex_digits)
    return F.when(n.isNotNull(), F.concat(prefix, padded))


def percent_text(value: Column | str, digits: int = 1) -> Column:
    """``26.5%``-style text: the value rounded half up, then a percent sign.

    Rounding happens on a decimal so 26.25 gives 26.3; null stays null.
    """
    value = F.col(value) if isinstance(value, str) else value
    rounded = F.round(value.cast("decimal(38,9)"), digits).cast(f"decimal(38,{digits})")
    return F.concat(rounded.cast("string"), F.lit("%"))
