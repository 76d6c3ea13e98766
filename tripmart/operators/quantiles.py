"""Grouped quantiles: approximate, exact discrete and interpolated.

A quantile level is a fraction ``k / d`` (for example ``90 / 101``). The
discrete quantile at that level is the smallest value v with at least
``ceil(k * n / d)`` of the group's n non-null values at most v.

* ``approx_quantiles`` uses ``percentile_approx``: a mergeable sketch built
  map-side, so a large group never travels whole to one task. Its rank error is
  at most ``n / accuracy``.
* ``discrete_quantiles`` is exact. It counts rows per (group, value) with a
  map-side combined aggregate, then computes each group's running counts as a
  distributed prefix sum over range-partitioned slices, so no task ever holds a
  whole group.
* ``value_sketches`` and ``quantiles_of_sketches`` keep that sketch: sketches of days can be stored and later
  merged to months or years without reading their rows again.
* ``continuous_percentiles`` interpolates linearly between the values at the two
  ranks next to position ``p * (n - 1)``, found in the same running counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.session import shared_dir

# Sketch accuracy: the returned value's rank is within n / accuracy of the
# target rank (0.1% of n), which keeps one sketch per group small even when
# there are millions of groups (routes times months).
DEFAULT_ACCURACY = 1_000


def _levels(levels) -> list[tuple[int, int]]:
    out = []
    for level in levels:
        if isinstance(level, tuple):
            out.append((int(level[0]), int(level[1])))
        else:
            raise TypeError("quantile levels are (numerator, denominator) pairs")
    return out


def approx_quantiles(df: DataFrame, keys: list[str], value: str, levels: dict[str, tuple[int, int]],
                     accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One row per group with one column per level, computed by a sketch."""
    names = list(levels)
    fractions = [k / d for k, d in _levels(levels.values())]
    agg = F.percentile_approx(F.col(value), fractions, accuracy).alias("_q")
    grouped = df.groupBy(*keys).agg(agg)
    return grouped.select(*keys, *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


# Size of a stored sketch: ranks lie within about 0.4% of n, in some 10 KB for each group.
SKETCH_SIZE = 800


def value_sketches(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group the number of non-null values (``n``) and their mergeable ``sketch``; groups without any are left out."""
    return (df.filter(F.col(value).isNotNull()).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double(F.col(value).cast("double"), SKETCH_SIZE)
                 .alias("sketch")))


def quantiles_of_sketches(sketches: DataFrame, keys: list[str], levels: dict[str, tuple[int, int]]) -> DataFrame:
    """Merge the sketches of each group; one row with ``n`` and one column per level."""
    merged = sketches.groupBy(*keys).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("_s"))
    return merged.select(*keys, "n", *[F.kll_sketch_get_quantile_double("_s", F.lit(k / d)).alias(name)
                                       for name, (k, d) in zip(levels, _levels(levels.values()))])


def _same_keys(left: str, right: str, keys: list[str]):
    """Null-safe equality of ``keys`` between two aliased frames."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
    return cond


def _running_counts(df: DataFrame, keys: list[str], value: str) -> tuple[DataFrame, DataFrame]:
    """Each group's distinct values with ``_slice``, ``_cum`` (the rows up to that value) and ``_n`` (the group's rows).

    The second frame has every group, also those whose values are all null. No group has to fit in
    one task, however many rows or distinct values it holds:

    1. rows are counted per (group, value), combined map-side;
    2. the counted values are range-partitioned on (group, value), which
       splits a large group into consecutive slices across tasks;
    3. each task takes running counts within its slices, and a small table of
       slice totals gives each slice its offset (the rows of the same group in
       earlier slices) and the group's n.
    """
    spark = df.sparkSession
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    slices = int(setting) if str(setting).isdigit() else spark.sparkContext.defaultParallelism

    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    ranged = (counts.repartitionByRange(slices, *[F.col(k).asc_nulls_first() for k in keys],
                                        F.col(value).asc_nulls_last())
              .withColumn("_slice", F.spark_partition_id()))
    counted = F.when(F.col(value).isNotNull(), F.col("_c")).otherwise(F.lit(0))
    in_slice = Window.partitionBy("_slice", *keys)
    running = in_slice.orderBy(F.col(value).asc_nulls_last()).rowsBetween(Window.unboundedPreceding,
                                                                         Window.currentRow)
    local = ranged.select(*keys, value, "_slice", F.sum(counted).over(running).alias("_local"),
                          F.sum(counted).over(in_slice).alias("_slice_rows"))
    # Slice numbers belong to one computation of the range partitioning, and
    # three steps below read these rows: save them once to the checkpoint
    # folder, which also runs the input plan only once.
    shared_dir(spark)
    local = local.checkpoint(eager=True)

    totals = local.groupBy("_slice", *keys).agg(F.max("_slice_rows").alias("_slice_rows"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_slice", *keys,
                            F.coalesce(F.sum("_slice_rows").over(before), F.lit(0)).alias("_offset"),
                            F.sum("_slice_rows").over(Window.partitionBy(*keys)).alias("_n"))

    placed = (local.filter(F.col(value).isNotNull()).alias("l")
              .join(offsets.alias("o"), (F.col("l._slice") == F.col("o._slice")) & _same_keys("l", "o", keys))
              .select(*[F.col(f"l.{k}").alias(k) for k in keys], F.col(f"l.{value}").alias(value), "l._slice",
                      (F.col("o._offset") + F.col("l._local")).alias("_cum"), F.col("o._n").alias("_n")))
    return placed, local.select(*keys).distinct()


def _with_all_groups(picked: DataFrame, groups: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Groups whose values are all null pick no value; they get null results."""
    return (groups.alias("g").join(picked.alias("p"), _same_keys("g", "p", keys), "left")
            .select(*[F.col(f"g.{k}").alias(k) for k in keys], *[F.col(f"p.{name}").alias(name) for name in names]))


def _value_at(rank, value: str):
    """The smallest value with at least ``rank`` rows up to it; combined map-side."""
    return F.min(F.when(F.col("_cum") >= rank, F.col(value)))


def discrete_quantiles(df: DataFrame, keys: list[str], value: str,
                       levels: dict[str, tuple[int, int]]) -> DataFrame:
    """Exact discrete quantiles per group; null for a group without values."""
    placed, groups = _running_counts(df, keys, value)
    picked = placed.groupBy(*keys).agg(*[_value_at(F.expr(f"(_n * {k} + {d - 1}) div {d}"), value).alias(name)
                                         for name, (k, d) in zip(levels, _levels(levels.values()))])
    return _with_all_groups(picked, groups, keys, list(levels))


def continuous_percentiles(df: DataFrame, keys: list[str], value: str,
                           levels: dict[str, float]) -> DataFrame:
    """Interpolated percentiles per group at position ``p * (n - 1)``; null for a group without values."""
    placed, groups = _running_counts(df, keys, value)
    figures = [F.max("_n").alias("_n")]
    for i, p in enumerate(levels.values()):
        position = F.lit(float(p)) * (F.col("_n") - 1)
        figures += [_value_at(F.floor(position) + 1, value).cast("double").alias(f"_low{i}"),
                    _value_at(F.ceil(position) + 1, value).cast("double").alias(f"_high{i}")]
    ends = placed.groupBy(*keys).agg(*figures)
    picked = ends.select(*keys, *[
        (F.col(f"_low{i}") + (F.col(f"_high{i}") - F.col(f"_low{i}"))
         * (F.lit(float(p)) * (F.col("_n") - 1) - F.floor(F.lit(float(p)) * (F.col("_n") - 1)))).alias(name)
        for i, (name, p) in enumerate(levels.items())])
    return _with_all_groups(picked, groups, keys, list(levels))
