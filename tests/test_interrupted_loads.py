"""Loads that stop halfway and are run again, and files with like names. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from tripmart import schemas
from tripmart.operators.merge import AccumulatedTable
from tripmart.plans import loading
from tripmart.streaming.incremental import incremental_file_load

LINE = "B00001,2019-01-03 10:00:00,2019-01-03 10:20:00,10,20,,"
OTHER = "B00002,2019-02-03 10:00:00,,10,20,,"


def _rows(spark, lines):
    """FHV rows of ``(source_file, base number, pickup)``."""
    schema = schemas.ddl_schema(schemas.FHV.ddl + ", source_file string")
    return spark.createDataFrame([(base, pickup, None, "1", "2", None, None, name) for name, base, pickup in lines], schema)


def _stored(spark, table):
    return sorted((r["filename"], r["dispatching_base_num"]) for r in loading.loaded_rows(spark, table, "fhv").collect())


def _stop_before_publishing(monkeypatch):
    def stop(*_):
        raise OSError("storage went away")
    monkeypatch.setattr(AccumulatedTable, "_publish", stop)


def test_a_load_that_stopped_halfway_is_unseen_and_then_loads_whole(spark, tmp_path, monkeypatch):
    day = dt.datetime(2019, 1, 5, 9)
    first = _rows(spark, [("a.csv", "B1", day), ("a.csv", "B1", day), ("a.csv", "B2", None)])
    second = _rows(spark, [("b.csv", "B1", day), ("b.csv", "B3", day), ("b.csv", "B3", day)])
    location = str(tmp_path / "table")
    loading.load_month(spark, first, "halfway", location, "fhv")
    with monkeypatch.context() as broken:
        _stop_before_publishing(broken)
        with pytest.raises(OSError):
            loading.load_month(spark, second, "halfway", location, "fhv")
    assert spark.table("halfway_rows").count() == 5  # two rows of the second file were written
    assert _stored(spark, "halfway") == [("a.csv", "B1"), ("a.csv", "B1"), ("a.csv", "B2")]
    for _ in range(2):
        loading.load_month(spark, second, "halfway", location, "fhv")
        assert _stored(spark, "halfway") == [("a.csv", "B1"), ("a.csv", "B1"), ("a.csv", "B2"), ("b.csv", "B3"),
                                             ("b.csv", "B3")]


def test_a_stream_that_stopped_halfway_stores_repeated_rows_on_restart(spark, tmp_path, monkeypatch):
    (tmp_path / "in").mkdir()
    for name, lines in (("fhv_tripdata_2019-01.csv", [LINE, LINE]), ("fhv_tripdata_2019-02.csv", [LINE, OTHER, OTHER])):
        (tmp_path / "in" / name).write_text("\n".join([",".join(schemas.FHV.columns), *lines]) + "\n")
    where = [str(tmp_path / x) for x in ("in", "table", "checkpoint")]

    def run():
        incremental_file_load(spark, where[0], "fhv", "halfway_stream", where[1], where[2])

    with monkeypatch.context() as broken:
        _stop_before_publishing(broken)
        with pytest.raises(Exception, match="storage went away"):
            run()
    assert _stored(spark, "halfway_stream") == []
    run()
    run()
    assert _stored(spark, "halfway_stream") == [("fhv_tripdata_2019-01.csv", "B00001")] * 2 + [
        ("fhv_tripdata_2019-02.csv", "B00002")] * 2


def test_compressed_and_plain_files_of_one_month_are_two_files(spark, tmp_path):
    day = dt.datetime(2019, 1, 5, 9)
    rows = _rows(spark, [(name, "B1", day) for name in ("x.csv", "x.csv.gz") for _ in range(5)])
    report = loading.load_with_report(spark, rows, "like_names", str(tmp_path / "table"), "fhv")
    assert sorted(tuple(r)[1:] for r in report.collect()) == [("x.csv", 5, 5, 0), ("x.csv.gz", 5, 0, 5)]


def test_month_selection_takes_compressed_and_plain_files(spark):
    names = [f"fhv_tripdata_2019-0{m}.csv{end}" for m in (1, 2) for end in ("", ".gz")]
    rows = _rows(spark, [(name, "B1", None) for name in names])
    assert loading.select_months(rows, "fhv", [(2019, 2)]).count() == 2


def test_stored_keys_are_compared_without_a_shuffle(spark, tmp_path):
    day = dt.datetime(2019, 1, 5, 9)
    rows = _rows(spark, [("a.csv", "B1", day)])
    target = loading.accumulated_trips(spark, "bucketed_trips", str(tmp_path / "table"), "fhv")
    target.merge(loading.stamp(rows, "fhv"))
    plan = target.known_keys([dt.date(2019, 1, 1)])._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Bucketed: true" in plan and "pickup_month" in plan.split("PartitionFilters")[1]


def test_columns_that_follow_from_others_are_not_shuffled(spark, tmp_path):
    day = dt.datetime(2019, 1, 5, 9)
    rows = [("a.csv.gz", "B1", day), ("a.csv.gz", "B1", day), ("b.csv", "B1", day), (None, "B2", None)]
    batch = loading.stamp(_rows(spark, rows), "fhv")
    target = loading.accumulated_trips(spark, "narrow_trips", str(tmp_path / "table"), "fhv")
    new = target.new_rows(batch, {dt.date(2019, 1, 1): 3, None: 1}, "x")
    assert sorted((r["filename"], r["source_file"], r["pickup_month"], r["load_id"]) for r in new.collect()) == [
        ("", "", None, "x")] + [("a.csv", "a.csv.gz", dt.date(2019, 1, 1), "x")] * 2
    written, shuffled = new._jdf.queryExecution().optimizedPlan().toString().split("RebalancePartitions")
    assert all(name in written and name not in shuffled for name in ("regexp_replace", "AS load_id", "AS pickup_month_partition"))


def test_a_load_of_one_file_reads_its_rows_once(spark, tmp_path):
    day = dt.datetime(2019, 1, 5, 9)
    target = loading.accumulated_trips(spark, "one_file", str(tmp_path / "table"), "fhv")
    batches = [loading.stamp(_rows(spark, rows), "fhv") for rows in (
        [("a.csv", "B1", day), ("a.csv", "B1", day), ("a.csv", None, None)],
        [("b.csv", "B1", day), ("b.csv", None, None), ("b.csv", "B2", day)])]
    assert [target.merge(batch)[0]["rows_inserted"] for batch in (*batches, *batches)] == [3, 1, 0, 0]
    new = target.new_rows(batches[1], {dt.date(2019, 1, 1): 2, None: 1}, "x", one_file=True)
    assert new._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1
