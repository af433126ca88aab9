"""Row-level rules of cleaning and enrichment, one changed field at a time."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tests.rows import at, raw_frame, raw_row
from tripmart.operators import cleaning, features, star
from tripmart.operators.analytics import attach_vendor_name

NAN = float("nan")


def kept(spark, **changes) -> bool:
    return cleaning.clean_trips(raw_frame(spark, raw_row(**changes))).count() == 1


def curated_row(spark, **changes):
    rows = features.enrich_trips(cleaning.clean_trips(raw_frame(spark, raw_row(**changes)))).collect()
    assert len(rows) == 1
    return rows[0]


def test_base_row_features(spark):
    r = curated_row(spark)
    assert r["trip_duration_minutes"] == 30.0
    assert (r["pickup_year"], r["pickup_month"], r["pickup_hour"], r["pickup_weekday"]) == (2024, 1, 8, 1)
    assert r["revenue_per_mile"] == 4.0
    assert r["avg_speed_mph"] == 10.0


@pytest.mark.parametrize("fare", [0.0, -5.0, None])
def test_non_positive_fare_dropped(spark, fare):
    assert not kept(spark, fare_amount=fare)


def test_nan_fare_kept_with_nan_revenue_per_mile(spark):
    r = curated_row(spark, fare_amount=NAN)
    assert math.isnan(r["revenue_per_mile"])


@pytest.mark.parametrize("distance", [0.0, -1.0, None])
def test_non_positive_distance_dropped(spark, distance):
    assert not kept(spark, trip_distance=distance)


def test_nan_distance_kept(spark):
    assert kept(spark, trip_distance=NAN)


@pytest.mark.parametrize("field", ["tpep_pickup_datetime", "tpep_dropoff_datetime"])
def test_missing_time_dropped(spark, field):
    assert not kept(spark, **{field: None})


@pytest.mark.parametrize("dropoff", [at(8), at(7, 59)])
def test_dropoff_not_after_pickup_dropped(spark, dropoff):
    assert not kept(spark, tpep_dropoff_datetime=dropoff)


@pytest.mark.parametrize("pickup", [dt.datetime(2023, 1, 7, 8), dt.datetime(2024, 2, 1, 8)])
def test_pickup_outside_batch_dropped(spark, pickup):
    assert not kept(spark, tpep_pickup_datetime=pickup, tpep_dropoff_datetime=pickup + dt.timedelta(minutes=5))


def test_trip_crossing_month_end_kept(spark):
    r = curated_row(spark, tpep_pickup_datetime=at(23, 50, day=31), tpep_dropoff_datetime=at(0, 10, day=1, month=2))
    assert (r["trip_duration_minutes"], r["pickup_month"], r["avg_speed_mph"]) == (20.0, 1, 15.0)


def test_sub_second_trip_has_zero_minutes_and_no_speed(spark):
    r = curated_row(spark, tpep_pickup_datetime=at(8, us=100000), tpep_dropoff_datetime=at(8, us=900000))
    assert r["trip_duration_minutes"] == 0.0
    assert r["avg_speed_mph"] is None


def test_fractions_of_seconds_are_dropped_before_subtracting(spark):
    r = curated_row(spark, tpep_pickup_datetime=at(8, us=900000), tpep_dropoff_datetime=at(8, 0, 1, 100000))
    assert r["trip_duration_minutes"] == 1 / 60
    assert r["avg_speed_mph"] == 18000.0


def test_half_cent_rounds_up(spark):
    assert curated_row(spark, fare_amount=1.005, trip_distance=1.0)["revenue_per_mile"] == 1.01


def test_daylight_saving_change_does_not_stretch_a_trip(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = curated_row(spark, tpep_pickup_datetime=at(1, 30, day=10, month=3),
                        tpep_dropoff_datetime=at(3, 30, day=10, month=3), batch_month=3)
        assert r["trip_duration_minutes"] == 120.0
        assert r["pickup_hour"] == 1
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


@pytest.mark.parametrize("count", [0, None])
def test_passenger_count_is_not_checked(spark, count):
    assert kept(spark, passenger_count=count)


def test_every_kept_column_is_unchanged(spark):
    raw = raw_frame(spark, raw_row(store_and_fwd_flag=" y"))
    out = cleaning.clean_trips(raw).collect()[0]
    src = raw.collect()[0]
    assert all(out[c] == src[c] for c in raw.columns)


def test_first_broken_rule_is_reported(spark):
    raw = raw_frame(spark,
                    raw_row(fare_amount=None, trip_distance=0.0),
                    raw_row(trip_distance=0.0, tpep_pickup_datetime=None),
                    raw_row(tpep_dropoff_datetime=None),
                    raw_row(tpep_dropoff_datetime=at(8)),
                    raw_row(tpep_pickup_datetime=dt.datetime(2023, 1, 1), tpep_dropoff_datetime=dt.datetime(2023, 1, 2)),
                    raw_row())
    rules = sorted(r["reject_rule"] for r in cleaning.rejected_trips(raw).collect())
    assert rules == sorted(["fare_not_positive", "distance_not_positive", "timestamp_missing",
                            "not_chronological", "outside_period"])
    counts = {r["rule"]: (r["rejected_rows"], r["raw_rows"]) for r in cleaning.rejected_trip_counts(raw).collect()}
    assert counts == {rule: (1, 6) for rule in cleaning.RULE_NAMES}


def test_quarantine_and_clean_rows_make_up_the_raw_rows(spark):
    raw = raw_frame(spark, raw_row(), raw_row(), raw_row(fare_amount=0.0), raw_row(trip_distance=NAN))
    clean = cleaning.clean_trips(raw).drop("trip_duration_minutes")
    rejected = cleaning.rejected_trips(raw).drop("reject_rule")
    assert clean.unionByName(rejected).exceptAll(raw).count() == 0
    assert raw.exceptAll(clean.unionByName(rejected)).count() == 0


def test_vendor_names_and_join(spark):
    raw = raw_frame(spark, raw_row(VendorID=1), raw_row(VendorID=2), raw_row(VendorID=6), raw_row(VendorID=None))
    curated = features.enrich_trips(cleaning.clean_trips(raw))
    names = {r["vendor_id"]: r["vendor_name"] for r in star.dim_vendor(curated).collect()}
    assert names == {1: "Creative Mobile Technologies", 2: "VeriFone Inc", 6: "Unknown", None: "Unknown"}
    joined = attach_vendor_name(star.fact_trip(curated), star.dim_vendor(curated))
    assert sorted(r["VendorID"] for r in joined.collect()) == [1, 2, 6]


def test_repeated_row_stays_in_fact_and_once_in_dimensions(spark):
    curated = features.enrich_trips(cleaning.clean_trips(raw_frame(spark, raw_row(), raw_row())))
    assert star.fact_trip(curated).count() == 2
    for build in (star.dim_date, star.dim_payment, star.dim_vendor, star.dim_location):
        assert build(curated).count() == 1


def test_cleaning_is_idempotent(spark):
    raw = raw_frame(spark, raw_row(), raw_row(fare_amount=NAN), raw_row(trip_distance=0.0), raw_row())
    once = cleaning.clean_trips(raw)
    twice = cleaning.clean_trips(once.drop("trip_duration_minutes"))
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))


def test_row_level_vendor_join_broadcasts_a_counted_dimension(spark):
    curated = features.enrich_trips(cleaning.clean_trips(raw_frame(spark, raw_row(), raw_row(VendorID=2))))
    joined = attach_vendor_name(star.fact_trip(curated), star.dim_vendor(curated))
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
