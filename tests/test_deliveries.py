"""Backfilling months from files, and delivering trips more than once."""

from __future__ import annotations

import pytest

from tests.rows import at, raw_frame, raw_row
from tripmart.operators import cleaning
from tripmart.plans import deliveries


def _file(spark, files, year, month, *rows):
    raw_frame(spark, *rows).drop("batch_year", "batch_month").write.parquet(deliveries.month_folder(files, year, month))


def test_months_come_from_their_folders(spark, tmp_path):
    files, root = f"{tmp_path}/files", f"{tmp_path}/warehouse"
    _file(spark, files, 2024, 1, raw_row(), raw_row(), raw_row(fare_amount=-1.0))
    february = dict(tpep_pickup_datetime=at(8, month=2), tpep_dropoff_datetime=at(9, month=2))
    _file(spark, files, 2024, 2, raw_row(**february), raw_row())  # the second one's pickup lies in January
    fact = deliveries.backfill_months(spark, files, root, [(2024, 2), (2024, 1), (2024, 2)])
    assert sorted((r.batch_month, r.pickup_month) for r in fact.collect()) == [(1, 1), (1, 1), (2, 2)]


def test_a_landed_month_needs_no_file_and_a_missing_one_stops_the_run_before_it_writes(spark, tmp_path):
    files, root = f"{tmp_path}/files", tmp_path / "warehouse"
    _file(spark, files, 2024, 1, raw_row())
    with pytest.raises(FileNotFoundError, match="2024-03"):
        deliveries.backfill_months(spark, files, str(root), [(2024, 1), (2024, 3)])
    assert not root.exists()
    deliveries.backfill_months(spark, files, str(root), [(2024, 1)])
    assert deliveries.backfill_months(spark, f"{tmp_path}/none", str(root), [(2024, 1)]).count() == 1


def test_a_trip_is_stored_once_however_often_it_comes(spark, tmp_path):
    nan, root = float("nan"), str(tmp_path)
    first = [raw_row(), raw_row(), raw_row(tip_amount=None), raw_row(tip_amount=nan), raw_row(tip_amount=0.0)]
    again = [raw_row(tip_amount=nan), raw_row(tip_amount=-0.0), raw_row(tip_amount=None), raw_row(extra=9.0)]
    for rows in (first, again, first):
        deliveries.add_delivery(cleaning.clean_trips(raw_frame(spark, *rows)), root)
    # The trip with another surcharge looks the same in the fact and still has a row of its own.
    tips = sorted(str(r.tip_amount).lstrip("-") for r in deliveries.read_delivered_fact(spark, root).collect())
    assert tips == ["0.0", "3.0", "3.0", "None", "nan"]
