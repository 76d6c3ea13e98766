"""Keep one row per key.

The survivor is chosen with an aggregate, not a window: ``min(struct(...))``
per key is combined map-side before the shuffle, so a key holding a large share
of all rows collapses to one row per input partition instead of landing whole
in one task. The survivor is the row whose remaining columns are smallest in
the given order (ascending, nulls first), which makes it repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row_per_key(df: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """One row per distinct ``keys``; the other columns all come from one row.

    ``order`` lists the columns compared first when choosing the survivor; the
    remaining non-key columns follow in schema order as tie-breakers.
    Output columns keep the input order.
    """
    columns = df.columns
    rest = [c for c in columns if c not in keys]
    order = [c for c in (order or []) if c in rest]
    ranked = order + [c for c in rest if c not in order]
    if not ranked:
        return df.select(*keys).distinct()
    survivor = F.min(F.struct(*[F.col(c) for c in ranked])).alias("_survivor")
    picked = df.groupBy(*keys).agg(survivor)
    return picked.select(*[F.col(c) if c in keys else F.col(f"_survivor.{c}").alias(c) for c in columns])
