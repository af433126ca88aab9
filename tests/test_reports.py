"""Reports whose results are open or approximate, and the shape of the plans Spark runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.rows import at, data_root, raw_frame, raw_row
from tripmart.operators import analytics, cleaning, features, star
from tripmart.plans import reports, zones


@pytest.fixture(scope="module")
def sf(spark):
    return f"{data_root()}/sf0.01"


def test_approximate_distinct_counts_are_within_five_percent(spark, sf):
    curated = zones.curated_trips(spark, sf)
    exact = {r["pickup_month"]: r["n"] for r in curated.groupBy("pickup_month").agg(
        F.count_distinct("tpep_pickup_datetime").alias("n")).collect()}
    approx = {r["pickup_month"]: r["approx_distinct"] for r in analytics.approx_distinct_pickup_times(curated).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
    pairs = star.dim_location(curated).count()
    estimate = analytics.approx_distinct_location_pairs(curated).collect()[0]["approx_pairs"]
    assert abs(estimate - pairs) <= 0.05 * pairs


def test_null_zone_is_one_pair_value(spark):
    curated = raw_frame(spark, raw_row(PULocationID=None), raw_row(PULocationID=None), raw_row(DOLocationID=None),
                        raw_row())
    assert analytics.approx_distinct_location_pairs(curated).collect()[0]["approx_pairs"] == 3.0


def test_sample_preview_rows_come_from_clean_trips(spark, sf):
    preview = zones.sample_preview(spark, sf)
    clean = zones.processed_trips(spark, sf).select(*preview.columns)
    rows = preview.collect()
    assert len(rows) == 5
    assert preview.exceptAll(clean).count() == 0


def test_top_k_breaks_ties_by_key(spark):
    rows = [raw_row(tpep_pickup_datetime=at(h), tpep_dropoff_datetime=at(h, 30)) for h in (7, 8, 9, 9, 10, 10)]
    fact = star.fact_trip(features.enrich_trips(cleaning.clean_trips(raw_frame(spark, *rows))))
    assert [tuple(r) for r in analytics.peak_hours(fact, k=3).collect()] == [(9, 2), (10, 2), (7, 1)]
    zones_rows = [raw_row(PULocationID=z) for z in (None, None, 5, 5, 3)]
    fact = star.fact_trip(features.enrich_trips(cleaning.clean_trips(raw_frame(spark, *zones_rows))))
    assert [tuple(r) for r in analytics.top_pickup_zones(fact, k=2).collect()] == [(5, 2), (None, 2)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_and_enrichment_do_not_shuffle(spark, sf):
    plan = _plan(zones.curated_trips(spark, sf))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "PushedFilters: [IsNotNull(fare_amount), IsNotNull(trip_distance)" in plan


def test_reports_read_only_the_columns_they_need(spark, sf):
    plan = _plan(reports.peak_hours(spark, sf))
    assert "total_amount" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "TakeOrderedAndProject" in plan


def test_revenue_pre_aggregates_before_the_shuffle(spark, sf):
    plan = _plan(reports.revenue_by_month(spark, sf))
    assert "partial_sum" in plan
