"""Streaming jobs: files arrive in several batches, the query restarts between them."""

from __future__ import annotations

from tests.rows import at, raw_frame, raw_row
from tripmart.operators import cleaning
from tripmart.streaming import trips


def arrive(spark, landing, *rows):
    raw_frame(spark, *rows).drop("zone_entry_fee").write.mode("append").parquet(landing)


def test_clean_stream_is_exactly_once_across_restarts(spark, tmp_path):
    landing, sink, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    first = [raw_row(), raw_row(), raw_row(fare_amount=0.0)]
    second = [raw_row(tpep_pickup_datetime=at(9), tpep_dropoff_datetime=at(9, 20)), raw_row(trip_distance=None)]
    arrive(spark, landing, *first)
    trips.start_clean_trips(spark, landing, sink, cp).awaitTermination()
    arrive(spark, landing, *second)
    trips.start_clean_trips(spark, landing, sink, cp).awaitTermination()
    trips.start_clean_trips(spark, landing, sink, cp).awaitTermination()
    got = trips.read_clean_sink(spark, sink)
    expected = cleaning.clean_trips(raw_frame(spark, *first, *second)).drop("zone_entry_fee")
    assert got.count() == 3
    assert got.exceptAll(expected.select(*got.columns)).count() == 0


def test_hourly_counts_include_late_trips(spark, tmp_path):
    landing, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    arrive(spark, landing, raw_row(tpep_pickup_datetime=at(9, 10), tpep_dropoff_datetime=at(9, 40)))
    trips.start_trips_by_hour(spark, landing, out, cp).awaitTermination()
    arrive(spark, landing, raw_row(), raw_row(tpep_pickup_datetime=at(9, 59), tpep_dropoff_datetime=at(10, 5)))
    trips.start_trips_by_hour(spark, landing, out, cp).awaitTermination()
    trips.start_trips_by_hour(spark, landing, out, cp).awaitTermination()
    rows = {(r["window_start"], r["window_end"]): r["trip_count"] for r in trips.read_snapshot(spark, out).collect()}
    assert rows == {(at(8), at(9)): 1, (at(9), at(10)): 2}


def test_quality_monitor_covers_all_arrivals(spark, tmp_path):
    landing, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    arrive(spark, landing, raw_row(), raw_row(tpep_pickup_datetime=None))
    trips.start_quality_monitor(spark, landing, out, cp).awaitTermination()
    arrive(spark, landing, raw_row(fare_amount=-2.0), raw_row())
    trips.start_quality_monitor(spark, landing, out, cp).awaitTermination()
    report = {r["check_name"]: (r["observed"], r["status"]) for r in trips.read_snapshot(spark, out).collect()}
    assert report["non_empty"] == (4.0, "pass")
    assert report["null_pickup_pct"] == (25.0, "error")
    assert report["negative_fare_pct"] == (25.0, "error")
    assert "required_columns" not in report


def test_demand_shifts_correct_earlier_days(spark, tmp_path):
    landing, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    on = lambda day, **more: raw_row(tpep_pickup_datetime=at(9, day=day), tpep_dropoff_datetime=at(10, day=day), **more)
    arrive(spark, landing, on(8), on(8), on(1, PULocationID=None), on(16, PULocationID=7))
    trips.start_demand_shifts(spark, landing, out, cp).awaitTermination()
    arrive(spark, landing, on(1), on(8, fare_amount=0.0))
    trips.start_demand_shifts(spark, landing, out, cp).awaitTermination()
    rows = {(r["zone_id"], r["trip_date"].day): tuple(r)[2:] for r in trips.read_snapshot(spark, out).collect()}
    assert rows == {(132, 1): (1, 0, 1), (132, 8): (2, 1, 1), (132, 15): (0, 2, -2), (None, 1): (1, 0, 1), (None, 8): (0, 1, -1), (7, 16): (1, 0, 1)}
