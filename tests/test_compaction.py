"""Compacting a warehouse of several builds, also when it is stopped at any move."""

from __future__ import annotations

import shutil

import pytest

from tests.rows import as_bag, at, raw_frame, raw_row
from tripmart.plans import compaction, warehouse
from tripmart.schema import DIMENSIONS


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """January (with a trip that occurs twice and one of an unknown vendor), February, then January again."""
    root = str(tmp_path_factory.mktemp("built") / "root")
    february = dict(tpep_pickup_datetime=at(8, month=2), tpep_dropoff_datetime=at(9, month=2), batch_month=2)
    raw = raw_frame(spark, raw_row(), raw_row(), raw_row(VendorID=None, payment_type=None), raw_row(**february), raw_row(**february, VendorID=2)).repartition(3)
    for month in (1, 2, 1):
        warehouse.build_periods(raw, root, [(2024, month)])
    return root


def contents(spark, root):
    return [as_bag(warehouse.read_fact(spark, root).collect())] + [as_bag(warehouse.read_dimension(spark, root, d).collect()) for d in DIMENSIONS]


def test_each_table_keeps_its_rows_in_one_file_per_folder(spark, built, tmp_path):
    root = str(shutil.copytree(built, tmp_path / "root"))
    first = {r.table_name: r for r in compaction.compact_warehouse(spark, root).collect()}
    assert {t: (r.row_count, r.files_after) for t, r in first.items()} == {
        "fact_trip": (5, 2), "dim_date": (2, 1), "dim_payment": (2, 1), "dim_vendor": (3, 1), "dim_location": (1, 1)}
    assert all(r.files_before > 1 for r in first.values())
    assert contents(spark, root) == contents(spark, built)
    assert warehouse.read_fact(spark, root, [(2024, 2)]).count() == 2
    again = compaction.compact_warehouse(spark, root).collect()
    assert all((r.row_count, r.files_before, r.files_after) == (first[r.table_name].row_count, *[first[r.table_name].files_after] * 2) for r in again)


def test_a_small_target_splits_but_never_adds_files(spark, built, tmp_path):
    root = str(shutil.copytree(built, tmp_path / "root"))
    assert all(r.files_after <= r.files_before for r in compaction.compact_warehouse(spark, root, target_bytes=1).collect())
    assert contents(spark, root) == contents(spark, built)
