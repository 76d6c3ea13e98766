"""Trips of wrong clocks, a few each in very many months and days, cost few files. All rows are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from tripmart.operators.merge import AccumulatedTable
from tripmart.plans import layout
from tripmart.schemas import ddl_schema


def test_a_load_writes_few_files_however_many_months_it_has(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(AccumulatedTable, "ROWS_PER_FILE", 25)
    target = AccumulatedTable(spark, "many_months", str(tmp_path / "table"),
                              ddl_schema("unique_row_id string, source_file string, pickup_month date"), buckets=4)
    months = [dt.date(2003 + i // 12, i % 12 + 1, 1) for i in range(200)] + [dt.date(2020, 1, 1)] * 200 + [None]

    def batch(name, first):
        rows = [(str(i), name, m) for i, m in enumerate(months) if i >= first]
        return spark.createDataFrame(rows, "unique_row_id string, source_file string, pickup_month date")

    assert [r["rows_inserted"] for r in target.merge(batch("a", 100))] == [301]
    assert [r["rows_inserted"] for r in target.merge(batch("b", 0))] == [100]
    assert target.merge(batch("c", 0))[0]["rows_inserted"] == 0
    assert Counter(r["pickup_month"] for r in target.read().collect()) == Counter(months)
    files = [p.parent.name for p in (tmp_path / "table" / "rows").rglob("part-*.parquet")]
    assert len(files) <= 12 and "pickup_month_partition=2020-01-01" in files


def test_summary_source_has_few_files_however_many_days_it_has(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layout.DailySummary, "ROWS_PER_DAY", 50)
    for name in ("clock_trips", "clock_summary"):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql("CREATE TABLE clock_trips (pickup timestamp_ntz, total_amount double, pickup_date date, part date) USING parquet "
              f"PARTITIONED BY (part) LOCATION '{tmp_path}/trips'")
    view = layout.DailySummary(spark, "clock_trips", "clock_summary", "pickup", f"{tmp_path}/summary", partition="part")
    usual, first = dt.datetime(2020, 1, 5, 9), dt.datetime(2003, 1, 1, 9)
    times = [first + dt.timedelta(days=20 * i) for i in range(150)] + [usual] * 60 + [None]
    for times_of_file in (times, times[::2], [usual]):  # the last has few trips of a day that has many
        result = view.refresh(view.append(spark.createDataFrame([(t, 2.0) for t in times_of_file],
                                                                "pickup timestamp_ntz, total_amount double")))
    got = {r["trip_date"]: (r["total_trips"], r["total_revenue"]) for r in result.collect()}
    expected = Counter(t and t.date() for t in [*times, *times[::2], usual])
    assert got == {day: (n, 2.0 * n) for day, n in expected.items()}
    assert len(list((tmp_path / "trips").rglob("part-*.parquet"))) <= 6
