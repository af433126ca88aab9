"""Reports over four trips, against figures worked out by hand."""

from __future__ import annotations

import pytest

from tests.rows import at, raw_frame, raw_row
from tripmart.operators import analytics, audits, cleaning, features, quality, star
from tripmart.plans import warehouse
from tripmart.schema import VENDOR_NAMES
from tripmart.sources import raw as raw_source

ONE, TWO = VENDOR_NAMES[1], VENDOR_NAMES[2]


def listed(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def raw(spark):
    night = dict(VendorID=2, payment_type=2, tpep_pickup_datetime=at(23, 50, day=8), tpep_dropoff_datetime=at(0, 20, day=9), fare_amount=10.01, total_amount=10.005)
    february = dict(VendorID=None, payment_type=None, PULocationID=None, tpep_pickup_datetime=at(9, day=1, month=2), tpep_dropoff_datetime=at(10, day=1, month=2),
                    fare_amount=6.0, total_amount=5.0, trip_distance=30.0, batch_month=2)
    return raw_frame(spark, raw_row(), raw_row(), raw_row(**night), raw_row(**february))


@pytest.fixture(scope="module")
def curated(raw):
    return features.enrich_trips(cleaning.clean_trips(raw))


@pytest.fixture(scope="module")
def fact(curated):
    return star.fact_trip(curated)


def test_ordered_reports(fact, curated):
    vendors = star.dim_vendor(curated)
    assert listed(analytics.trips_by_month(fact)) == [(1, 3), (2, 1)]
    assert listed(analytics.revenue_by_month(fact)) == [(1, 59.01), (2, 5.0)]
    assert listed(analytics.avg_fare_by_weekday(fact)) == [(1, 20.0), (2, 10.01), (5, 6.0)]
    assert listed(analytics.trips_by_vendor(fact, vendors)) == [(ONE, 2), (TWO, 1)]
    assert listed(analytics.peak_hours(fact)) == [(8, 2), (9, 1), (23, 1)]


def test_grouped_reports(fact, curated):
    vendors = star.dim_vendor(curated)
    assert set(listed(analytics.vendor_revenue_by_month(fact, vendors))) == {(ONE, 1, 2, 49.0), (TWO, 1, 1, 10.01)}
    assert set(listed(analytics.payment_mix_by_month(fact))) == {(1, 1, 2, 49.0), (1, 2, 1, 10.01), (2, None, 1, 5.0)}
    assert set(listed(analytics.revenue_by_period(curated))) == {(2024, 1, 3, 59.01), (2024, 2, 1, 5.0)}
    assert set(listed(analytics.hourly_demand_by_weekday(fact))) == {(1, 8, 2), (2, 23, 1), (5, 9, 1)}
    assert set(listed(analytics.trips_by_location_pair(fact))) == {(132, 48, 3, 59.005), (None, 48, 1, 5.0)}
    assert set(listed(analytics.tips_by_payment_type(fact))) == {(1, 2, 6.0, 3.0), (2, 1, 3.0, 3.0), (None, 1, 3.0, 3.0)}
    assert set(listed(analytics.avg_speed_by_hour(curated))) == {(8, 2, 10.0), (23, 1, 10.0), (9, 1, 30.0)}
    assert {r[1]: r[2:] for r in listed(analytics.monthly_kpis(curated))} == {
        1: (3, 59.005, 16.67, 5.0, 30.0, 10.0), 2: (1, 5.0, 6.0, 30.0, 60.0, 30.0)}
    assert {r[1]: r[2:] for r in listed(analytics.feature_summary_by_month(curated))} == {1: (pytest.approx(10 / 3), 0), 2: (0.2, 0)}


def test_zones_and_routes(curated):
    assert set(listed(analytics.zone_taxi_balance(curated))) == {
        (132, 8, 2, 0, -2), (48, 8, 0, 2, 2), (132, 23, 1, 0, -1), (48, 0, 0, 1, 1), (None, 9, 1, 0, -1), (48, 10, 0, 1, 1)}
    assert set(listed(analytics.route_typical_trip(curated))) == {(132, 48, 3, 30.0, 30.0, 20.0, 20.0), (None, 48, 1, 60.0, 60.0, 6.0, 6.0)}
    assert len(listed(analytics.curated_preview(curated))) == 4


def test_audits(spark, raw, curated, fact):
    assert set(listed(audits.duplicate_raw_rows(raw))) == {(2024, 1, 3, 2, 1), (2024, 2, 1, 1, 0)}
    late = raw_frame(spark, raw_row(batch_month=2), raw_row(batch_month=2), raw_row(), raw_row(tpep_pickup_datetime=None))
    assert listed(audits.late_arrivals(late)) == [(2024, 2, 2024, 1, 2)]
    # The second stage loses all of February.
    lossy = audits.stage_row_counts({"raw": raw, "processed": curated.where("batch_month = 1")})
    assert set(listed(lossy)) == {(2024, 1, "raw", 3), (2024, 1, "processed", 3), (2024, 2, "raw", 1), (2024, 2, "processed", 0)}


def test_resent_trips_over_many_periods(spark):
    periods = [(2020 + i // 12, i % 12 + 1) for i in range(40)]
    rows = [raw_row(batch_year=y, batch_month=m) for y, m in periods] + [raw_row(batch_year=2021, batch_month=5), raw_row(batch_year=2021, batch_month=5, VendorID=2)]
    want = {(y, m): 1 for y, m in periods} | {(2020, 1): 0, (2021, 5): 2}
    assert {(y, m): n for y, m, n in listed(audits.resent_trips(raw_frame(spark, *rows)))} == want


def test_missing_ends_keep_pairs_apart(spark):
    pairs = spark.createDataFrame([(i, None) for i in range(200)] + [(None, i) for i in range(200)], "PULocationID int, DOLocationID int")
    assert analytics.approx_distinct_location_pairs(pairs).head()[0] == pytest.approx(400, rel=0.05)


def test_names_and_ranges_are_exact(spark):
    layout = spark.createDataFrame([], "airport_fee double")
    assert quality.required_columns_report(spark, {"t": layout}, ["Airport_fee"]).head()["missing_columns"] == ["Airport_fee"]
    counts = spark.createDataFrame([(2.0**63,), (2.0**62,), (float("nan"),), (-2.0**63,)], "passenger_count double")
    assert [r.passenger_count for r in raw_source.conform(counts).collect()] == [None, 2**62, None, -2**63]


def test_rebuilds_touch_only_the_periods_they_get(spark, raw, tmp_path):
    root = str(tmp_path)
    warehouse.build_periods(raw, root)
    files = lambda: {p: p.stat().st_mtime_ns for p in tmp_path.rglob("batch_month=1/*.parquet")}
    before, members = files(), warehouse.read_dimension(spark, root, "dim_location", consolidated=False).count()
    warehouse.build_periods(raw.where("batch_month = 2"), root)
    assert files() == before
    assert warehouse.read_dimension(spark, root, "dim_location", consolidated=False).count() == members + 1
    warehouse.build_periods(raw_frame(spark, raw_row(fare_amount=0.0)), root)
    assert {r.batch_month for r in warehouse.read_fact(spark, root).collect()} == {2}


def test_zones_without_rows_read_as_none(spark, raw, tmp_path):
    assert warehouse.store_quarantine(raw, str(tmp_path / "a")).collect() == []
    assert warehouse.store_processed(raw_frame(spark, raw_row(fare_amount=0.0)), str(tmp_path / "b")).collect() == []
    assert warehouse.store_processed(raw.limit(0), str(tmp_path / "c")).collect() == []


def test_sql_over_the_stored_warehouse(spark, raw, tmp_path):
    warehouse.build_periods(raw, str(tmp_path))
    warehouse.register_views(spark, str(tmp_path))
    got = {(r.report, r["item"]): r.value for r in spark.sql(warehouse.SQL_REPORTS).collect()}
    assert got == {("revenue_by_month", "1"): 59.01, ("revenue_by_month", "2"): 5.0, ("trips_by_vendor", ONE): 2.0, ("trips_by_vendor", TWO): 1.0,
                   ("peak_hours", "8"): 2.0, ("peak_hours", "9"): 1.0, ("peak_hours", "23"): 1.0, ("avg_fare_by_weekday", "1"): 20.0,
                   ("avg_fare_by_weekday", "2"): 10.01, ("avg_fare_by_weekday", "5"): 6.0}


def test_sql_adds_amounts_beyond_decimals(spark):
    nan, inf = float("nan"), float("inf")
    trips = [(1, 1, 1e21, 1e21), (1, 1, 5.0, 5.0), (1, 1, nan, nan), (1, 1, None, None), (2, 2, inf, inf), (2, 2, 1.0, 1.0), (3, 3, nan, nan), (4, 4, 1.005, 1.005), (5, 5, 1e21, 1e21)]
    fact = spark.createDataFrame([(1, 8, *t) for t in trips], "VendorID int, pickup_hour int, pickup_month int, pickup_weekday int, fare_amount double, total_amount double")
    fact.createOrReplaceTempView("fact_trip")
    spark.createDataFrame([(1, ONE)], "vendor_id int, vendor_name string").createOrReplaceTempView("dim_vendor")
    got = {(r.report, r["item"]): r.value for r in spark.sql(warehouse.SQL_REPORTS).collect()}
    assert [got["revenue_by_month", str(i)] for i in range(1, 6)] == [1e21, inf, None, 1.01, 1e21]
    assert [got["avg_fare_by_weekday", str(i)] for i in range(1, 6)] == [5e20, inf, None, 1.01, 1e21]
