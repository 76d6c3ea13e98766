"""The nightly build stops what depends on a failed model. Faulty rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripmart.plans import build


def test_error_test_fails_its_model_and_skips_its_dependants(spark, sf_small):
    raw = build.raw_tables(spark, sf_small)
    first = build.build_models(spark, raw)
    assert set(first.status.values()) == {"built"} and not first.errors
    kept = first.row_counts()
    bad = raw["green"].limit(1).withColumns({"vendorid": F.lit(1), "dolocationid": F.lit(999),
                                             "lpep_pickup_datetime": F.lit("2031-01-01").cast("timestamp_ntz")})
    second = build.build_models(spark, raw | {"green": raw["green"].unionByName(bad)}, first.frames)
    assert second.errors == ["stage_green.dropoff_locationid relationships (1)"]
    assert {n for n, s in second.status.items() if s == "skipped"} == {"fact_trips", "monthly_zone_revenue",
                                                                       "quarterly_revenue"}
    assert second.row_counts() == kept | {"stage_green": kept["stage_green"] + 1}
    assert spark.table("quarterly_revenue").count() == kept["quarterly_revenue"]


def test_rows_are_counted_while_tables_are_written(spark, sf_small):
    raw = build.raw_tables(spark, sf_small)
    made = build.build_models(spark, raw | {"green": raw["green"].limit(0), "yellow": raw["yellow"].limit(0)})
    assert set(made.written) == set(build.MODELS) - build.VIEWS
    assert made.written["fact_trips"] == made.written["quarterly_revenue"] == 0 < made.written["fact_fhv_trips"]
    assert made.row_counts() == {name: made.frames[name].count() for name in build.MODELS}


def test_nightly_job_reports_the_failure(spark, sf_small, monkeypatch):
    monkeypatch.setattr(build, "failed_tests", lambda name, *_: ["x"] if name == "dim_zones" else [])
    with pytest.raises(build.DataTestFailure, match="data tests failed: x"):
        build.run_model_build(spark, sf_small)
