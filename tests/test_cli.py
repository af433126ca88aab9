"""The command line: a report prints, and a run with a malformed month fails without writing."""

from __future__ import annotations

import os
from pathlib import Path

from tests.rows import at, data_root, raw_frame, raw_row
from tripmart.__main__ import main
from tripmart.plans import stages, warehouse
from tripmart.plans.deliveries import month_folder


def test_report_prints(spark, capsys):
    assert main(["report", "peak_hours", "--feed", f"{data_root()}/sf0.001"]) == 0
    assert "pickup_hour" in capsys.readouterr().out


def test_failing_run_exits_nonzero_and_writes_nothing(spark, tmp_path, capsys):
    root = str(tmp_path / "wh")
    feed = f"{data_root()}/sf0.001"
    bad_run = spark.read.parquet(f"{feed}/run_requests.parquet").where("batch_month IS NULL").first()["run_id"]
    assert main(["backfill", "--feed", feed, "--root", root, "--run-id", str(bad_run)]) == 1
    assert '"landing": "invalid"' in capsys.readouterr().out
    assert not os.path.exists(root)


def _files(spark, tmp_path) -> str:
    files = f"{tmp_path}/files"
    february = dict(tpep_pickup_datetime=at(8, month=2), tpep_dropoff_datetime=at(9, month=2))
    for month, rows in ((1, [raw_row(), raw_row(), raw_row(fare_amount=0.0)]), (2, [raw_row(**february)])):
        raw_frame(spark, *rows).drop("batch_year", "batch_month").write.parquet(month_folder(files, 2024, month))
    return files


def _stored(root) -> dict[str, float]:
    return {str(p): p.stat().st_mtime_ns for p in Path(root).rglob("*.parquet")}


def test_stages_run_one_by_one_and_in_order(spark, tmp_path, capsys):
    files, root = _files(spark, tmp_path), f"{tmp_path}/wh"
    stage = lambda name, *more: main(["stage", name, "--root", root, "--months", *more])
    assert stage("clean", "2024-1") == 1 and not os.path.exists(root)
    assert stage("ingest", "2024-1", "2024-03", "--files", files) == 1 and not os.path.exists(root)
    assert stage("ingest", "2024-1", "--files", files) == 0
    assert stage("transform", "2024-01") == 1 and stage("clean", "2024-01", "2024-02") == 1
    for name in ("clean", "transform", "star_schema"):
        capsys.readouterr()
        assert stage(name, "2024-01") == 0
        assert capsys.readouterr().out == '{"month": "2024-01", "stored_rows": 2}\n'


def test_a_rebuilt_month_leaves_the_others_alone_and_may_end_up_empty(spark, tmp_path):
    files, root = _files(spark, tmp_path), f"{tmp_path}/wh"
    assert main(["months", "--files", files, "--root", root, "--months", "2024-02", "2024-1"]) == 0
    before = _stored(root)
    raw_frame(spark, raw_row(fare_amount=-5.0)).drop("batch_year", "batch_month").write.mode("overwrite").parquet(month_folder(files, 2024, 1))
    for _ in range(2):
        assert stages.rebuild_months(spark, files, root, [(2024, 1)]) == {(2024, 1): 0}
        assert [tuple(r)[:5] for r in warehouse.stored_figures(spark, root).collect()] == [(2024, 2, 1, 1, 1)]
        assert warehouse.read_dimension(spark, root, "dim_date").count() == 2
    after = _stored(root)
    assert {p: t for p, t in before.items() if "month=1" not in p}.items() <= after.items()
