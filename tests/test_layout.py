"""Stored layouts and table versions."""

from __future__ import annotations

from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq

from tripmart.plans import layout
from tripmart.sources.tables import VERSIONS, drop_superseded, read_trips, write_table


def test_each_day_is_ordered_by_vendor(spark, sf_mid, tmp_path):
    layout.clustered_table(spark, read_trips(spark, sf_mid, "yellow"), "ordered_days", "tpep_dropoff_datetime",
                           "dropoff_date", "vendorid", str(tmp_path / "days"))
    days = defaultdict(list)
    for path in (tmp_path / "days").rglob("*.parquet"):
        vendors = pq.ParquetFile(path).read(["vendorid"]).column(0).to_pylist()
        ordered = [-1 if v is None else v for v in vendors]
        assert ordered == sorted(ordered)
        days[path.parent.name].append((ordered[0], ordered[-1]))
    assert len(days) > 300
    for ranges in days.values():  # files of one day hold consecutive ranges
        ranges.sort()
        assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_a_replaced_table_points_at_the_new_version_and_the_old_one_can_go(spark):
    first = write_table(spark.range(3), spark, "versioned")
    second = write_table(spark.range(5).selectExpr("id", "'x' as other"), spark, "versioned")
    assert (first.count(), second.count(), spark.table("versioned").columns) == (3, 5, ["id", "other"])
    folders = {Path(f.removeprefix("file:")).parent for df in (first, second) for f in df.inputFiles()}
    drop_superseded(spark, ["versioned"])
    assert sum(f.exists() for f in folders) == 1 and spark.table("versioned").count() == 5
    assert spark.sql(f"SHOW TABLES IN {VERSIONS} LIKE 'versioned_*'").count() == 1
