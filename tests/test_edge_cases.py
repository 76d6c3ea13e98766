"""Edge cases on small rows built by the tests (all values are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions.codes import base_id, distance_band, payment_description, percent_text
from tripmart.functions.keys import row_key
from tripmart.operators.dedup import one_row_per_key
from tripmart.operators.quantiles import approx_quantiles, continuous_percentiles, discrete_quantiles
from tripmart.plans import facts, percentiles, quality, revenue, staging

T0 = dt.datetime(2019, 10, 5, 8, 0, 0)


def green_rows(spark, rows):
    """Green rows from dicts; unspecified columns are null."""
    cols = schemas.GREEN.columns + ["source_file"]
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, schemas.GREEN_DDL + ", source_file string")


def yellow_rows(spark, rows):
    cols = schemas.YELLOW.columns + ["source_file"]
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, schemas.YELLOW_DDL + ", source_file string")


def zones_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.ZONES_DDL)


def test_distance_bands_are_right_closed(spark):
    values = [-1.0, 1.0, 3.0, 7.0, 10.0, 10.01, None]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r[0] for r in df.select(distance_band("d")).collect()]
    assert got == ["Up to 1 mile", "Up to 1 mile", "Between 1 and 3 miles", "Between 3 and 7 miles",
                   "Between 7 and 10 miles", "Over 10 miles", "Over 10 miles"]


def test_base_id_codes(spark):
    values = ["B02884", "B00009", "B00010", "B00021", "B70000", None, "B0X17", "b"]
    df = spark.createDataFrame([(v,) for v in values], "b string")
    got = [r[0] for r in df.select(base_id("b")).collect()]
    assert got == ["s/b44", "a/009", "e/00a", "s/015", "s/11170", None, None, None]


def test_payment_labels_and_null_code(spark):
    df = spark.createDataFrame([(None,), (1,), (9,), (6,)], "p int")
    code = F.coalesce(F.col("p").cast("bigint"), F.lit(0).cast("bigint"))
    got = df.select(code.alias("c"), payment_description(code).alias("d")).collect()
    assert [(r.c, r.d) for r in got] == [(0, "EMPTY"), (1, "Credit card"), (9, "EMPTY"), (6, "Voided trip")]


def test_percent_text_rounds_half_up(spark):
    df = spark.createDataFrame([(Decimal("26.25"),), (None,), (Decimal("19"),)], "v decimal(38,9)")
    assert [r[0] for r in df.select(percent_text("v")).collect()] == ["26.3%", None, "19.0%"]


def test_load_keys(spark):
    base = {"vendorid": 1, "lpep_pickup_datetime": T0, "lpep_dropoff_datetime": T0 + dt.timedelta(minutes=5),
            "pulocationid": 1, "dolocationid": 23, "fare_amount": 10.0, "trip_distance": 2.0}
    other_fare = dict(base, fare_amount=11.0)
    swapped = dict(base, pulocationid=12, dolocationid=3)
    df = green_rows(spark, [base, other_fare, swapped])
    binary = row_key(list(schemas.GREEN.key_columns), "binary")
    hexed = row_key(list(schemas.GREEN.key_columns) + ["fare_amount", "trip_distance"], "hex")
    rows = df.select(binary.alias("b"), hexed.alias("h")).collect()
    assert rows[0].b == rows[1].b and rows[0].h != rows[1].h
    assert rows[0].b == rows[2].b  # zones (1, 23) and (12, 3) give the same text
    assert len(rows[0].b) == 16 and len(rows[0].h) == 32


def test_staging_dedup_and_trip_id(spark):
    g = green_rows(spark, [
        {"vendorid": 1, "lpep_pickup_datetime": T0, "fare_amount": 5.0, "trip_type": "1"},
        {"vendorid": 1, "lpep_pickup_datetime": T0, "fare_amount": 7.0, "trip_type": "x"},
        {"vendorid": None, "lpep_pickup_datetime": T0, "fare_amount": 9.0},
    ])
    y = yellow_rows(spark, [{"vendorid": 1, "tpep_pickup_datetime": T0, "fare_amount": 3.0}])
    sg, sy = staging.stage_green(g).collect(), staging.stage_yellow(y).collect()
    assert len(sg) == 1 and len(sy) == 1
    assert sg[0].tripid == sy[0].tripid and len(sg[0].tripid) == 32
    assert sy[0].trip_type == 1 and sy[0].ehail_fee == Decimal(0)
    assert sg[0].payment_type == 0 and sg[0].payment_type_description == "EMPTY"


def test_one_row_per_key_keeps_whole_rows(spark):
    df = spark.createDataFrame([(1, "a", 3), (1, "b", 1), (2, None, 5), (2, "c", None)], "k int, s string, n int")
    got = sorted(tuple(r) for r in one_row_per_key(df, ["k"]).collect())
    assert got == [(1, "a", 3), (2, None, 5)]


def test_quantiles_on_one_to_thousand(spark):
    df = spark.createDataFrame([(1, float(v)) for v in range(1, 1001)], "g int, v double")
    exact = discrete_quantiles(df, ["g"], "v", {"p90": (90, 101)}).first()
    cont = continuous_percentiles(df, ["g"], "v", {"p90": 0.90}).first()
    approx = approx_quantiles(df, ["g"], "v", {"p90": (90, 101)}).first()
    assert exact.p90 == 892.0
    assert abs(cont.p90 - 900.1) < 1e-9
    assert abs(approx.p90 - 892.0) <= 10  # rank within 1% of n


def test_discrete_quantile_counts_repeats_and_skips_nulls(spark):
    rows = [(1, 5)] * 3 + [(1, 7)] + [(1, None)] * 4 + [(2, None)]
    df = spark.createDataFrame(rows, "g int, v long")
    got = {r.g: r.q for r in discrete_quantiles(df, ["g"], "v", {"q": (1, 2)}).collect()}
    assert got == {1: 5, 2: None}


def test_yoy_growth_compares_exactly_previous_year(spark):
    q = spark.createDataFrame([("Green Taxi", 2019, 1, Decimal(100)), ("Green Taxi", 2020, 1, Decimal(80)),
                               ("Green Taxi", 2022, 1, Decimal(90))],
                              "taxi_type string, trip_year bigint, quarter bigint, quarterly_revenue decimal(38,9)")
    got = {r.trip_year: r.yoy_growth_pct for r in revenue.quarterly_yoy_growth(q).collect()}
    assert got[2019] is None and got[2022] is None and abs(got[2020] + 20.0) < 1e-9


def test_best_worst_quarter_ties_go_to_later_quarter(spark):
    q = spark.createDataFrame([("Y", 2020, 1, Decimal(5)), ("Y", 2020, 2, Decimal(5)), ("Y", 2020, 3, Decimal(1)),
                               ("Y", 2020, 4, Decimal(1))],
                              "taxi_type string, trip_year bigint, quarter bigint, quarterly_revenue decimal(38,9)")
    r = revenue.best_worst_quarter(q, 2020).first()
    assert (r.best_quarter, r.worst_quarter) == (2, 4)


def test_zone_names_merge_in_zone_revenue_not_in_location_revenue(spark):
    zones = zones_frame(spark, [(1, "A", "Same", "Boro Zone"), (2, "A", "Same", "Boro Zone"),
                                (3, "B", "Other", "Yellow Zone")])
    g = green_rows(spark, [
        {"vendorid": 1, "lpep_pickup_datetime": T0, "pulocationid": 1, "dolocationid": 3, "total_amount": 1.0},
        {"vendorid": 1, "lpep_pickup_datetime": T0 + dt.timedelta(hours=1), "pulocationid": 2, "dolocationid": 3,
         "total_amount": 2.0},
    ])
    y = yellow_rows(spark, [])
    fact = facts.fact_trips(staging.stage_green(g), staging.stage_yellow(y), zones)
    assert revenue.monthly_zone_revenue(fact).count() == 1
    from tripmart.plans.union import union_common_columns
    assert revenue.monthly_location_revenue(union_common_columns(g, y)).count() == 2


def test_unknown_and_unmatched_zones_drop_from_facts(spark):
    zones = zones_frame(spark, [(1, "A", "Z1", "Boro Zone"), (264, "Unknown", "Unassigned", "N/A")])
    g = green_rows(spark, [
        {"vendorid": 1, "lpep_pickup_datetime": T0, "pulocationid": 1, "dolocationid": 1},
        {"vendorid": 1, "lpep_pickup_datetime": T0 + dt.timedelta(1), "pulocationid": 1, "dolocationid": 264},
        {"vendorid": 1, "lpep_pickup_datetime": T0 + dt.timedelta(2), "pulocationid": 1, "dolocationid": 99},
        {"vendorid": 1, "lpep_pickup_datetime": T0 + dt.timedelta(3), "pulocationid": None, "dolocationid": 1},
    ])
    fact = facts.fact_trips(staging.stage_green(g), staging.stage_yellow(yellow_rows(spark, [])), zones)
    assert fact.count() == 1


def test_valid_fare_percentiles_keep_cash_only_by_default(spark):
    g = green_rows(spark, [
        {"vendorid": 1, "lpep_pickup_datetime": T0, "fare_amount": 10.0, "trip_distance": 1.0, "payment_type": 2},
        {"vendorid": 2, "lpep_pickup_datetime": T0, "fare_amount": 50.0, "trip_distance": 1.0, "payment_type": 1},
    ])
    out = percentiles.valid_fare_percentiles(staging.stage_green(g), staging.stage_yellow(yellow_rows(spark, [])))
    assert [r.fare_p90 for r in out.collect()] == ["10.0%"]


def test_test_run_limit(spark):
    g = green_rows(spark, [{"vendorid": 1, "lpep_pickup_datetime": T0 + dt.timedelta(minutes=i)}
                           for i in range(150)])
    staged = staging.stage_green(g)
    assert staging.test_run_limit(staged).count() == 150
    sample = staging.test_run_limit(staged, True)
    assert sample.count() == 100
    assert sorted(r.tripid for r in sample.collect()) == sorted(r.tripid for r in staged.collect())[:100]


def test_stage_fhv_modes_partition_rows(spark):
    fhv = spark.createDataFrame([
        ("B00001", dt.datetime(2019, 5, 1), None, "1", "2", None, None, "f"),
        (None, dt.datetime(2019, 6, 1), None, None, "3", None, None, "f"),
        ("B00002", dt.datetime(2020, 1, 1), None, "1", "2", None, None, "f"),
    ], schemas.FHV_DDL + ", source_file string")
    assert staging.stage_fhv(fhv).count() == 2
    assert staging.stage_fhv_by_base(fhv, base="null").count() == 1
    assert staging.stage_fhv_by_base(fhv, base="not_null").count() == 1


def test_accepted_values_reports_zero_and_nine(spark):
    g = green_rows(spark, [{"vendorid": 1, "lpep_pickup_datetime": T0, "payment_type": None},
                           {"vendorid": 1, "lpep_pickup_datetime": T0 + dt.timedelta(1), "payment_type": 9},
                           {"vendorid": 1, "lpep_pickup_datetime": T0 + dt.timedelta(2), "payment_type": 2}])
    out = quality.payment_type_failures(staging.stage_green(g), staging.stage_yellow(yellow_rows(spark, [])))
    assert sorted((r.payment_type, r.occurrences) for r in out.collect()) == [(0, 1), (9, 1)]


@pytest.mark.parametrize("as_of,expected", [(dt.date(2020, 12, 31), 2), (dt.date(2021, 3, 1), 0)])
def test_recent_trips_have_no_upper_bound(spark, as_of, expected):
    fact = spark.createDataFrame([(dt.datetime(2020, 12, 5),), (dt.datetime(2021, 1, 9),), (dt.datetime(2020, 11, 1),)],
                                 "pickup_datetime timestamp_ntz")
    for c in revenue.RECENT_COLUMNS:
        if c != "pickup_datetime":
            fact = fact.withColumn(c, F.lit(None).cast("string"))
    assert revenue.recent_trips(fact, 30, as_of).count() == expected


def test_sql_functions_match_column_functions(spark):
    from tripmart.functions.sql_functions import register_sql_functions
    register_sql_functions(spark)
    row = spark.sql("select payment_type_description(2L) p, distance_band(10.01D) d, base_id('B00021') b").first()
    assert (row.p, row.d, row.b) == ("Cash", "Over 10 miles", "s/015")


def test_materialize_kinds(spark):
    from tripmart.sources.tables import materialize, sql_over_view
    df = spark.createDataFrame([(1,), (2,)], "x int")
    assert materialize(spark, df, "tiny_view", "view").count() == 2
    assert materialize(spark, df, "tiny_table", "table").count() == 2
    assert materialize(spark, df, "tiny", "ephemeral") is df
    assert sql_over_view(spark, df, "tiny_sql", "select sum(x) s from tiny_sql").first().s == 3


def test_insert_only_merge_keeps_batch_repeats_and_ignores_replays(spark, tmp_path):
    from tripmart.operators.merge import AccumulatedTable
    from tripmart.schemas import ddl_schema
    schema = ddl_schema("unique_row_id string, v int, source_file string, pickup_month date")
    target = AccumulatedTable(spark, "merge_target", str(tmp_path / "target"), schema)
    d = dt.date(2019, 1, 1)
    target.merge(spark.createDataFrame([("a", 1, "f1", d)], schema))
    batch = spark.createDataFrame([("a", 2, "f2", d), ("b", 3, "f2", d), ("b", 3, "f2", d), ("c", 4, "f2", None)], schema)
    for _ in range(2):
        target.merge(batch)
        got = sorted((r.unique_row_id, r.v) for r in spark.table("merge_target").collect())
        assert got == [("a", 1), ("b", 3), ("b", 3), ("c", 4)]


def test_earliest_file_rule(spark):
    from tripmart.operators.merge import earliest_file_rows
    df = spark.createDataFrame([("k1", "f2"), ("k1", "f1"), ("k1", "f1"), ("k2", "f3")], "unique_row_id string, filename string")
    got = sorted(tuple(r) for r in earliest_file_rows(df).collect())
    assert got == [("k1", "f1"), ("k1", "f1"), ("k2", "f3")]


# Small made-up CSV files for the readers.
YELLOW_HEADER = ",".join(schemas.YELLOW.columns)
YELLOW_LINE = "1,2019-01-01 00:05:00,2019-01-01 00:15:00,1,1.5,1,N,10,20,2,7.5,0.5,0.5,0.0,0.0,0.3,8.8,"


def _write(path, lines):
    path.write_text("\n".join(lines) + "\n")
    return str(path)


def test_external_scan_ignores_extra_fields_and_pads_short_rows(spark, tmp_path):
    from tripmart.sources.csv import csv_external_scan
    path = _write(tmp_path / "ok.csv", [YELLOW_HEADER, YELLOW_LINE + ",extra", YELLOW_LINE, "2,2019-01-02 00:00:00"])
    rows = csv_external_scan(spark, path, schemas.YELLOW.schema).collect()
    assert len(rows) == 3
    assert rows[0].total_amount == 8.8 and rows[2].vendorid == 2 and rows[2].total_amount is None


def test_external_scan_fails_on_bad_value(spark, tmp_path):
    from tripmart.sources.csv import csv_external_scan
    path = _write(tmp_path / "bad.csv", [YELLOW_HEADER, YELLOW_LINE.replace(",7.5,", ",seven,")])
    with pytest.raises(Exception):
        csv_external_scan(spark, path, schemas.YELLOW.schema).collect()


def test_strict_copy_rejects_extra_field_and_keeps_no_rows(spark, tmp_path):
    from tripmart.plans.loading import strict_copy
    spark.sql("DROP TABLE IF EXISTS strict_landing")
    location = str(tmp_path / "landing")
    good = _write(tmp_path / "good.csv", [YELLOW_HEADER, YELLOW_LINE, YELLOW_LINE])
    assert strict_copy(spark, good, "strict_landing", location, "yellow").count() == 2
    bad = _write(tmp_path / "bad.csv", [YELLOW_HEADER, YELLOW_LINE, YELLOW_LINE + ",extra"])
    with pytest.raises(Exception):
        strict_copy(spark, bad, "strict_landing", location, "yellow")
    spark.catalog.refreshTable("strict_landing")
    assert spark.table("strict_landing").count() == 0


def test_seed_keeps_na_text(spark, tmp_path):
    from tripmart.sources.csv import seed_load
    path = _write(tmp_path / "zones.csv", ['"locationid","borough","zone","service_zone"',
                                           '"264","Unknown","NV","N/A"', '"265","Unknown","NA","N/A"'])
    rows = seed_load(spark, path, schemas.ddl_schema(schemas.ZONES_DDL)).collect()
    assert [(r.locationid, r.zone, r.service_zone) for r in rows] == [(264, "NV", "N/A"), (265, "NA", "N/A")]


def test_stage_fhv_fails_on_text_zone_even_without_ansi(spark):
    fhv = spark.createDataFrame([("B00001", dt.datetime(2019, 5, 1), None, "1x", "2", None, None, "f")],
                                schemas.FHV_DDL + ", source_file string")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception):
            staging.stage_fhv(fhv).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
