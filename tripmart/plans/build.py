"""The nightly model build: staging, dimension, fact and report models in dependency order, each tested
before anything that depends on it is built.

A model whose data test of severity ``error`` fails holds its new rows, but every model that depends on
it, directly or not, is skipped and keeps its earlier rows. Failing tests of severity ``warn`` stop nothing.

Stored models are read back, so every later model starts from stored files instead of recomputing its inputs.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmart.plans.facts import (DIM_FHV_TRIPS_SQL, DIM_ZONES_SQL, FACT_FHV_TRIPS_SQL, FACT_TRIPS_SQL,
                                  dim_fhv_trips, dim_zones, fact_fhv_trips, fact_trips)
from tripmart.plans.percentiles import ROUTE_TRAVEL_TIME_P90_EXACT_SQL, route_travel_time_p90
from tripmart.plans.quality import revenue_test, staged_tests
from tripmart.plans.revenue import (MONTHLY_ZONE_REVENUE_SQL, QUARTERLY_REVENUE_SQL, monthly_zone_revenue,
                                    quarterly_revenue)
from tripmart.plans.staging import (STAGE_FHV_2019_SQL, STAGE_GREEN_SQL, STAGE_YELLOW_SQL, stage_fhv,
                                    stage_green, stage_yellow)
from tripmart.sources.tables import publish_view, read_trips, read_zones, write_table


class DataTestFailure(RuntimeError):
    """Raised when a data test of severity ``error`` fails."""


# Each model's inputs and the function that makes it from them, in build order. ``green``, ``yellow``, ``fhv``
# and ``zones`` are the raw tables.
MODELS = {
    "stage_green": (["green"], stage_green),
    "stage_yellow": (["yellow"], stage_yellow),
    "stage_fhv": (["fhv"], stage_fhv),
    "dim_zones": (["zones"], dim_zones),
    "fact_trips": (["stage_green", "stage_yellow", "dim_zones"], fact_trips),
    "fact_fhv_trips": (["stage_fhv", "dim_zones"], fact_fhv_trips),
    "dim_fhv_trips": (["fact_fhv_trips"], dim_fhv_trips),
    "monthly_zone_revenue": (["fact_trips"], monthly_zone_revenue),
    "quarterly_revenue": (["stage_green", "stage_yellow"], quarterly_revenue),
    "route_travel_time_p90": (["dim_fhv_trips"], route_travel_time_p90),
}
# Models without deduplication or aggregation are views: reading them costs no more than a copy would.
VIEWS = {"stage_fhv"}


class Build(NamedTuple):
    """What a build left: per model its ``status`` (``built``, ``failed`` or ``skipped``) and the frame with its rows.

    ``written`` has the rows of the tables that this build stored, counted while they were written.
    """

    status: dict[str, str]
    frames: dict[str, DataFrame]
    errors: list[str]
    written: dict[str, int]

    def row_counts(self) -> dict[str, int | None]:
        """Rows that each model holds; None if it was never built. Views and tables of earlier builds are read for it."""
        others = {name: self.frames[name].count() if name in self.frames else None
                  for name in MODELS if name not in self.written}
        return {name: (self.written | others)[name] for name in MODELS}


def failed_tests(name: str, model: DataFrame, zones: DataFrame) -> list[str]:
    """The model's data tests of severity ``error`` that fail."""
    if name in ("stage_green", "stage_yellow"):
        report = staged_tests([(name, model)], zones)
    elif name == "monthly_zone_revenue":
        report = revenue_test(model)
    else:
        return []
    return [f"{r.model}.{r.column_name} {r.test} ({r.failures})" for r in report.filter("status = 'error'").collect()]


def build_models(spark: SparkSession, raw: dict[str, DataFrame], earlier: dict[str, DataFrame] | None = None) -> Build:
    """Build and test every model from the ``raw`` tables; ``earlier`` has the frames of the build before."""
    frames, status, errors, written = dict(earlier or {}) | raw, {}, [], {}
    for name, (inputs, make) in MODELS.items():
        if any(status.get(needed, "built") != "built" for needed in inputs):
            status[name] = "skipped"
            continue
        model = make(*[frames[needed] for needed in inputs])
        if name in VIEWS:
            frames[name] = publish_view(model, name)
        else:
            stored = Observation()
            frames[name] = write_table(model.observe(stored, F.count(F.lit(1)).alias("rows")), spark, name)
            written[name] = stored.get["rows"]
        found = failed_tests(name, frames[name], raw["zones"])
        status[name] = "failed" if found else "built"
        errors += found
    return Build(status, frames, errors, written)


def raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The raw tables of a data folder, the zone lookup loaded as a table of its own."""
    zones = write_table(read_zones(spark, root), spark, "taxi_zone_lookup")
    return {service: read_trips(spark, root, service) for service in ("green", "yellow", "fhv")} | {"zones": zones}


def run_model_build(spark: SparkSession, root: str) -> DataFrame:
    """Build and test all models and report each one's row count; fail if an error-severity test does."""
    build = build_models(spark, raw_tables(spark, root))
    if build.errors:
        raise DataTestFailure("data tests failed: " + "; ".join(build.errors))
    return spark.createDataFrame(list(build.row_counts().items()), "model string, row_count bigint")


def builds_compared(spark: SparkSession, root: str, later: dict[str, DataFrame]) -> DataFrame:
    """Build from a data folder, then again with the tables in ``later`` in place of its own.

    Returns ``run`` (1, 2), ``model``, ``status`` and ``row_count``, what the model holds after that run.
    """
    raw = raw_tables(spark, root)
    first = build_models(spark, raw)
    second = build_models(spark, raw | later, {n: f for n, f in first.frames.items() if n in MODELS})
    rows = [(run, name, build.status[name], count) for run, build in ((1, first), (2, second))
            for name, count in build.row_counts().items()]
    return spark.createDataFrame(rows, "run int, model string, status string, row_count bigint")


# ---- reference SQL (DuckDB dialect) ------------------------------------------

def _model_build_sql() -> str:
    sources = {
        "stage_green": STAGE_GREEN_SQL, "stage_yellow": STAGE_YELLOW_SQL, "stage_fhv": STAGE_FHV_2019_SQL,
        "dim_zones": DIM_ZONES_SQL, "fact_trips": FACT_TRIPS_SQL, "fact_fhv_trips": FACT_FHV_TRIPS_SQL,
        "dim_fhv_trips": DIM_FHV_TRIPS_SQL, "monthly_zone_revenue": MONTHLY_ZONE_REVENUE_SQL,
        "quarterly_revenue": QUARTERLY_REVENUE_SQL, "route_travel_time_p90": ROUTE_TRAVEL_TIME_P90_EXACT_SQL,
    }
    return "\nunion all\n".join(f"select '{name}' as model, count(*) as row_count from ({sql})"
                                for name, sql in sources.items())


MODEL_BUILD_SQL = _model_build_sql()
