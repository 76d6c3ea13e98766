"""Operators stay correct when one key holds a third of all rows.

The rows are generated with ``spark.range`` (made-up values), so nothing large
passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from tripmart.operators.dedup import one_row_per_key
from tripmart.operators.merge import earliest_file_rows
from tripmart.operators.quantiles import (_running_counts, approx_quantiles, continuous_percentiles,
                                          discrete_quantiles)

ROWS = 300_000


def _skewed(spark):
    ids = spark.range(ROWS)
    hot = F.col("id") % 3 == 0
    return ids.select(
        F.when(hot, F.lit(0)).otherwise(F.col("id")).alias("k"),
        (F.col("id") % 1000).alias("v"),
        F.concat(F.lit("f"), (F.col("id") % 4).cast("string")).alias("filename"),
    )


def test_dedup_with_a_hot_key(spark):
    df = _skewed(spark)
    out = one_row_per_key(df, ["k"])
    assert out.count() == ROWS - ROWS // 3 + 1
    hot = out.filter(F.col("k") == 0).first()
    assert (hot.v, hot.filename) == (0, "f0")  # smallest remaining columns win
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan  # combined before the shuffle


def test_earliest_file_with_a_hot_key(spark):
    df = _skewed(spark)
    kept = earliest_file_rows(df.withColumnRenamed("k", "unique_row_id"))
    hot_rows = kept.filter(F.col("unique_row_id") == 0)
    assert hot_rows.select("filename").distinct().collect()[0][0] == "f0"
    assert hot_rows.count() == df.filter((F.col("k") == 0) & (F.col("filename") == "f0")).count()


def test_quantiles_of_a_hot_group(spark):
    df = _skewed(spark).withColumn("g", F.when(F.col("k") == 0, F.lit("hot")).otherwise(F.lit("cold")))
    exact = {r.g: r.q for r in discrete_quantiles(df, ["g"], "v", {"q": (90, 101)}).collect()}
    approx = {r.g: r.q for r in approx_quantiles(df, ["g"], "v", {"q": (90, 101)}).collect()}
    # the hot group's v = id % 1000 over ids divisible by 3: every value from 0 to 999 equally often
    n_hot = ROWS // 3
    target = -(-90 * n_hot // 101)
    per_value = n_hot // 1000
    assert exact["hot"] == -(-target // per_value) - 1
    assert abs(approx["hot"] - exact["hot"]) <= 0.01 * 1000


def test_interpolated_percentiles_of_a_hot_group(spark):
    # nearly all values of the hot group differ, so its counts alone fill several slices
    df = spark.range(ROWS).select(F.when(F.col("id") % 3 > 0, F.lit("hot")).otherwise((F.col("id") % 7).cast("string"))
                                  .alias("g"), (F.col("id") * 7919 % ROWS / 8).alias("v"))
    df = df.union(spark.sql("select 'none', cast(null as double)"))
    levels = {"low": 0.0, "mid": 0.5, "p97": 0.97, "top": 1.0}
    found = {r.g: tuple(r)[1:] for r in continuous_percentiles(df, ["g"], "v", levels).collect()}
    expected = {r.g: tuple(r.p) if r.p else (None,) * 4 for r in df.groupBy("g").agg(
        F.percentile("v", list(levels.values())).alias("p")).collect()}
    assert found.keys() == expected.keys() and found.pop("none") == expected.pop("none")
    for group, values in found.items():
        assert all(abs(a - b) < 1e-6 for a, b in zip(values, expected[group]))
    counts = spark.conf.get("spark.sql.shuffle.partitions")
    placed, _ = _running_counts(df.filter("g = 'hot'"), ["g"], "v")
    sizes = [r["count"] for r in placed.groupBy("_slice").count().collect()]
    assert max(sizes) < 2 * ROWS // 3 // (int(counts) // 2)


def test_stored_keys_are_not_sent_to_the_driver(spark):
    rows = spark.range(50).select(F.col("id").cast("string").alias("unique_row_id"), F.lit("f").alias("filename"))
    new = earliest_file_rows(rows, known=rows.filter("unique_row_id < '3'").select("unique_row_id"))
    assert new.count() == sum(str(i) >= "3" for i in range(50))
    assert "Broadcast" not in new._jdf.queryExecution().executedPlan().toString()


def test_a_very_frequent_key_can_be_split_when_files_are_compared(spark):
    rows = spark.createDataFrame(
        [("a", "f2", 1), ("a", "f1", 1), ("a", "f1", 1), ("b", "f2", None), ("b", "f3", None), ("c", "f1", 2), ("d", "f1", None),
         ("d", "f1", None), ("e", None, 1), (None, "f1", 1)], "unique_row_id string, filename string, month int")
    known = spark.createDataFrame([("c", 2), ("d", None), ("x", 1)], "unique_row_id string, month int")
    kept = earliest_file_rows(rows, known=known, shared="month")
    assert sorted((r[0], r[1]) for r in kept.collect()) == [("a", "f1"), ("a", "f1"), ("b", "f2")]
    # Spark splits a join's partition only if both sides come straight from a shuffle; the aggregate is one more.
    plan = kept._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    join = plan[plan.index("SortMergeJoin"):].splitlines()[1:]
    sorts = [i for i, line in enumerate(join) if line.strip(" :+-").startswith("Sort ")][:1]
    assert plan.count("Exchange hashpartitioning") == 3 and "Exchange" in join[sorts[0] + 1]
