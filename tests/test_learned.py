"""Results that are estimates or solutions: held against exact figures, a full solution, or what really happened."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.rows import at, data_root, raw_frame, raw_row
from tripmart.operators import cleaning, expectations, flows
from tripmart.plans import reports, spans, zones


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def feed(request):
    return f"{data_root()}/{request.param}"


def clean(spark, *rows):
    return cleaning.clean_trips(raw_frame(spark, *rows))


def median(values):
    return float(np.median([abs(v) for v in values]))


def test_fares_are_judged_well(spark, feed):
    processed = zones.processed_trips(spark, feed).where("NOT isnan(fare_amount)")
    newest = max(tuple(r) for r in processed.select("batch_year", "batch_month").distinct().collect())
    split = F.struct("batch_year", "batch_month") == F.struct(*map(F.lit, newest))
    judged = reports.audit_new_fares(spark, feed)
    usual = processed.where(~split).agg(F.median("fare_amount")).first()[0]
    rows = judged.collect()
    assert judged.drop("expected_fare", "fare_gap").exceptAll(processed.where(split).select(*judged.columns[:-2])).isEmpty()
    assert len(rows) == processed.where(split).count() and all(math.isfinite(r.expected_fare) for r in rows)
    assert median(r.fare_gap for r in rows) <= 0.5 * median(r.fare_amount - usual for r in rows)


def test_every_fare_gets_an_expectation_that_ignores_amounts(spark):
    nan, february = float("nan"), dict(batch_month=2, tpep_pickup_datetime=at(8, month=2), tpep_dropoff_datetime=at(9, month=2))
    new = [raw_row(**february, fare_amount=f, RatecodeID=r, trip_distance=d) for f in (1.0, 1e9) for r, d in ((1, 5.0), (None, nan), (77, 1e300))]
    rows = expectations.audit_new_fares(clean(spark, *[raw_row(fare_amount=float(f)) for f in range(10, 20)], *new, raw_row(**february, fare_amount=nan))).collect()
    assert len(rows) == 6 and all(10 <= r.expected_fare < 20 for r in rows)
    assert expectations.audit_new_fares(clean(spark, raw_row())).collect() == []
    assert expectations.audit_new_fares(clean(spark)).collect() == []


def test_demand_is_forecast_well(spark, feed):
    trips = zones.processed_trips(spark, feed).where("PULocationID IS NOT NULL").select("PULocationID", "tpep_pickup_datetime", "batch_year", "batch_month").collect()
    month = max((r.batch_year, r.batch_month) for r in trips)
    started = {}
    for r in trips:
        key = r.PULocationID, r.tpep_pickup_datetime.replace(minute=0, second=0, microsecond=0)
        started[key] = started.get(key, 0) + 1
    forecast = {(r.zone_id, r.hour_start): r.expected_trips for r in reports.forecast_zone_demand(spark, feed).collect()}
    known = {r.PULocationID for r in trips if (r.batch_year, r.batch_month) < month}
    first = dt.datetime(*month, 1)
    hours = [first + dt.timedelta(hours=h) for h in range(24 * 31) if (first + dt.timedelta(hours=h)).month == month[1]]
    assert set(forecast) == {(z, h) for z in known for h in hours} and all(v >= 0 and math.isfinite(v) for v in forecast.values())
    squared = lambda guess: sum((guess(z, h) - started.get((z, h), 0)) ** 2 for z, h in forecast)
    assert squared(lambda z, h: forecast[z, h]) <= 0.7 * squared(lambda z, h: started.get((z, h - dt.timedelta(days=35)), 0))
    assert 0.5 <= sum(forecast.values()) / sum(started.get(k, 0) for k in forecast) <= 2


def test_demand_without_earlier_months_is_empty(spark):
    assert expectations.forecast_zone_demand(clean(spark, raw_row())).collect() == []
    assert expectations.forecast_zone_demand(clean(spark)).collect() == []


def test_long_run_shares_solve_the_equation(spark, feed):
    shares = {r.zone_id: r.long_run_share for r in reports.zone_long_run_share(spark, feed).collect()}
    ids = sorted(shares)
    moves = np.zeros((len(ids), len(ids)))
    for r in zones.processed_trips(spark, feed).where("PULocationID IS NOT NULL AND DOLocationID IS NOT NULL").groupBy("PULocationID", "DOLocationID").count().collect():
        moves[ids.index(r.PULocationID), ids.index(r.DOLocationID)] = r["count"]
    totals = moves.sum(axis=1, keepdims=True)
    moves = np.where(totals > 0, moves / np.maximum(totals, 1), 1 / len(ids))
    exact = np.linalg.solve(np.eye(len(ids)) - 0.85 * moves.T, np.full(len(ids), 0.15 / len(ids)))
    assert np.allclose([shares[z] for z in ids], exact, rtol=1e-4)


def test_long_run_shares_of_a_dead_end_and_of_no_trips(spark):
    shares = {r.zone_id: r.long_run_share for r in flows.zone_long_run_share(clean(spark, raw_row(PULocationID=1, DOLocationID=2), raw_row(PULocationID=None))).collect()}
    assert shares.keys() == {1, 2} and math.isclose(sum(shares.values()), 1) and math.isclose(shares[2] / shares[1], 1.85, rel_tol=1e-4)
    assert flows.zone_long_run_share(clean(spark)).collect() == []


def test_trips_under_way_by_the_microsecond(spark):
    trip = lambda a, b: raw_row(tpep_pickup_datetime=a, tpep_dropoff_datetime=b)
    rows = clean(spark, trip(at(8, 30), at(9)), trip(at(9), at(9, 30)), trip(at(9, 30), at(9, 30, us=1)), trip(at(7, 59, day=5), at(8, 45)), trip(at(23), at(1, day=9)))
    got = {r.hour_start: (r.peak_trips, r.avg_trips) for r in flows.trips_under_way(rows).collect()}
    assert got == {at(7, day=5): (1, 1 / 60), at(8): (2, 1.25), at(9): (1, (0.5 * 3.6e9 + 1) / 3.6e9), at(23): (1, 1.0)}


def test_spans_of_months_against_exact_figures(spark, feed):
    fact = zones.fact_trips(spark, feed, with_period=True).select("total_amount", "fare_amount", "PULocationID", "DOLocationID", "batch_year", "batch_month").collect()
    got = spans.month_span_figures(spark, feed).collect()
    n = len({(r.batch_year, r.batch_month) for r in fact})
    assert len(got) == n * (n + 1) // 2
    for s in got:
        rows = [r for r in fact if (s.first_year, s.first_month) <= (r.batch_year, r.batch_month) <= (s.last_year, s.last_month)]
        fares = np.array([r.fare_amount for r in rows if not math.isnan(r.fare_amount)])
        assert s.trip_count == len(rows)
        assert math.isclose(s.revenue, math.fsum(r.total_amount for r in rows if r.total_amount is not None and not math.isnan(r.total_amount)), abs_tol=0.0051, rel_tol=1e-12)
        assert (fares <= s.approx_median_fare).mean() >= 0.49 and (fares >= s.approx_median_fare).mean() >= 0.49
        routes = len({(r.PULocationID, r.DOLocationID) for r in rows})
        assert abs(s.approx_routes - routes) <= 0.05 * routes


def test_figures_of_a_rebuilt_month_replace_its_own(spark, tmp_path):
    fact = zones.star.fact_trip(zones.features.enrich_trips(clean(
        spark, raw_row(), raw_row(batch_month=2, fare_amount=float("nan"), tpep_pickup_datetime=at(8, month=2), tpep_dropoff_datetime=at(9, month=2)))), with_period=True)
    for rows in (fact, fact.where("batch_month = 1"), fact.where("batch_month = 1").union(fact.where("batch_month = 1"))):
        spans.store_month_figures(rows, str(tmp_path))
    got = {(r.first_month, r.last_month): (r.trip_count, r.revenue, r.approx_median_fare) for r in spans.span_figures(spark, str(tmp_path)).collect()}
    assert got == {(1, 1): (2, 49.0, 20.0), (1, 2): (3, 73.5, 20.0), (2, 2): (1, 24.5, None)}
