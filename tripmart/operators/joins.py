"""Joins to small dimensions.

No join is forced to broadcast: Spark compares the dimension's size in bytes with
``spark.sql.autoBroadcastJoinThreshold`` and, above it, shuffles instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def lookup_join(df: DataFrame, dim: DataFrame, df_key: str | Column, dim_key: str,
                columns: dict[str, str], how: str = "inner") -> DataFrame:
    """Attach ``columns`` (dim column -> new name) of the matching dimension row.

    Only the key and the requested columns of the dimension are read.
    """
    df_key = F.col(df_key) if isinstance(df_key, str) else df_key
    side = dim.select(F.col(dim_key).alias("_dim_key"),
                      *[F.col(src).alias(dst) for src, dst in columns.items()])
    return df.join(side, df_key == F.col("_dim_key"), how).drop("_dim_key")


def known_zone_route_join(trips: DataFrame, zones: DataFrame, pickup_key: str = "pickup_locationid",
                          dropoff_key: str = "dropoff_locationid") -> DataFrame:
    """Trips whose pickup and dropoff both match a zone outside borough ``Unknown``.

    Adds ``pickup_borough``, ``pickup_zone``, ``dropoff_borough``,
    ``dropoff_zone``. Null and unmatched IDs drop the trip.
    """
    known = zones.filter(F.col("borough") != "Unknown")
    out = lookup_join(trips, known, pickup_key, "locationid",
                      {"borough": "pickup_borough", "zone": "pickup_zone"})
    return lookup_join(out, known, dropoff_key, "locationid",
                       {"borough": "dropoff_borough", "zone": "dropoff_zone"})
