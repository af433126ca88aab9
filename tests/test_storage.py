"""Storage scenarios: replacing periods, reruns, landing, layout drift, nested folders, JDBC."""

from __future__ import annotations

import datetime as dt
import json
import os
import subprocess
import sys
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.rows import at, raw_frame, raw_row
from tripmart.operators import audits, star
from tripmart.plans import backfill, ingest, warehouse
from tripmart.schema import DIMENSIONS, RAW_TRIP_SCHEMA
from tripmart.sources import lake
from tripmart.sources.raw import unify_layouts


def files_under(path):
    return sorted(os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs
                  if f.endswith(".parquet"))


def counts(df):
    return {(r["batch_year"], r["batch_month"]): r["row_count"] for r in warehouse.period_row_counts(df).collect()}


def test_replacing_a_period_leaves_others_untouched(spark, tmp_path):
    path = str(tmp_path / "zone")
    jan = [raw_row() for _ in range(3)]
    feb = [raw_row(batch_month=2, tpep_pickup_datetime=at(8, month=2), tpep_dropoff_datetime=at(9, month=2))
           for _ in range(4)]
    df = raw_frame(spark, *jan, *feb)
    lake.write_periods(df, path, [(2024, 1), (2024, 2)])
    jan_files = files_under(f"{path}/batch_year=2024/batch_month=1")
    lake.write_periods(df.where("batch_month = 2").limit(1), path, [(2024, 2)])
    assert counts(lake.read_zone(spark, path)) == {(2024, 1): 3, (2024, 2): 1}
    assert files_under(f"{path}/batch_year=2024/batch_month=1") == jan_files
    lake.write_periods(df.limit(0), path, [(2024, 2)])
    assert counts(lake.read_zone(spark, path)) == {(2024, 1): 3}
    feb_files = files_under(f"{path}/batch_year=2024/batch_month=2")
    assert len(feb_files) == 1 and spark.read.parquet(feb_files[0]).count() == 0


def test_reading_one_period_touches_only_its_folder(spark, tmp_path):
    root = str(tmp_path)
    df = raw_frame(spark, raw_row(), raw_row(batch_month=2, tpep_pickup_datetime=at(8, month=2),
                                             tpep_dropoff_datetime=at(9, month=2)))
    warehouse.store_curated(warehouse.store_processed(df, root, [(2024, 1), (2024, 2)]), root, [(2024, 1), (2024, 2)])
    one = lake.scan_stage_month(spark, root, "curated", 2024, 2)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch_year" in plan
    assert one.count() == 1
    assert lake.scan_stage_month(spark, root, "processed", 2024, 5).count() == 0


def test_rebuilding_changes_neither_fact_nor_consolidated_dimensions(spark, tmp_path):
    root = str(tmp_path)
    raw = raw_frame(spark, raw_row(), raw_row(), raw_row(VendorID=2, PULocationID=7))
    warehouse.build_periods(raw, root, [(2024, 1)])
    first_fact = sorted(warehouse.read_fact(spark, root).collect())
    first_dims = {n: sorted(warehouse.read_dimension(spark, root, n).collect(), key=repr) for n in DIMENSIONS}
    stored = {n: warehouse.read_dimension(spark, root, n, consolidated=False).count() for n in DIMENSIONS}
    warehouse.build_periods(raw, root, [(2024, 1)])
    assert sorted(warehouse.read_fact(spark, root).collect()) == first_fact
    assert {n: sorted(warehouse.read_dimension(spark, root, n).collect(), key=repr) for n in DIMENSIONS} == first_dims
    assert {n: warehouse.read_dimension(spark, root, n, consolidated=False).count()
            for n in DIMENSIONS} == {n: 2 * c for n, c in stored.items()}


def test_stored_stage_counts_agree(spark, tmp_path):
    root = str(tmp_path)
    raw = raw_frame(spark, raw_row(), raw_row(), raw_row(fare_amount=0.0))
    warehouse.build_periods(raw, root, [(2024, 1)])
    stages = {"raw": raw,
              "processed": lake.read_zone(spark, lake.zone_path(root, "processed")),
              "curated": lake.read_zone(spark, lake.zone_path(root, "curated")),
              "fact": warehouse.read_fact(spark, root)}
    counts = {r["stage"]: r["row_count"] for r in audits.stage_counts_of(stages).collect()}
    assert counts == {"raw": 3, "processed": 2, "curated": 2, "fact": 2}
    single = {r["stage"]: r["row_count"] for r in audits.stage_row_counts(stages).collect()}
    assert single == counts


def test_months_built_together_equal_months_built_one_by_one(spark, tmp_path):
    feb = dict(batch_month=2, tpep_pickup_datetime=at(8, month=2), tpep_dropoff_datetime=at(9, month=2))
    raw = raw_frame(spark, raw_row(), raw_row(VendorID=2), raw_row(**feb), raw_row(**feb, PULocationID=1))
    together, apart = str(tmp_path / "together"), str(tmp_path / "apart")
    warehouse.build_periods(raw, together, [(2024, 1), (2024, 2)])
    warehouse.build_periods(raw, apart, [(2024, 1)])
    warehouse.build_periods(raw, apart, [(2024, 2)])
    assert sorted(warehouse.read_fact(spark, together).collect()) == sorted(warehouse.read_fact(spark, apart).collect())
    for name in DIMENSIONS:
        assert (sorted(warehouse.read_dimension(spark, together, name).collect(), key=repr)
                == sorted(warehouse.read_dimension(spark, apart, name).collect(), key=repr))


def test_incremental_merge_never_stores_a_member_twice(spark, tmp_path):
    path = str(tmp_path / "dim_location")
    curated = raw_frame(spark, raw_row(PULocationID=None), raw_row(), raw_row(DOLocationID=9))
    members = star.dim_location(curated)
    warehouse.init_dimension(spark, path, members)
    keys = star.DIMENSION_COLUMNS["dim_location"]
    warehouse.merge_members(members.limit(1), path, keys)
    warehouse.merge_members(members, path, keys)
    warehouse.merge_members(members, path, keys)
    assert spark.read.parquet(path).count() == 3


def test_layouts_with_other_integer_types_become_one_table(spark):
    v1 = raw_frame(spark, raw_row()).drop("zone_entry_fee")
    v2 = (raw_frame(spark, raw_row(VendorID=2, passenger_count=None))
          .withColumn("VendorID", F.col("VendorID").cast("bigint"))
          .withColumn("PULocationID", F.lit(2 ** 40).cast("bigint"))
          .withColumn("passenger_count", F.lit(2.5))
          .withColumn("RatecodeID", F.lit(float("nan")))
          .withColumnRenamed("Airport_fee", "airport_fee"))
    out = unify_layouts({"v1": v1, "v2": v2})
    assert out.schema == RAW_TRIP_SCHEMA
    rows = sorted(out.collect(), key=lambda r: r["VendorID"])
    assert rows[1]["PULocationID"] is None
    assert rows[1]["passenger_count"] is None and rows[1]["RatecodeID"] is None
    assert rows[1]["Airport_fee"] == 0.0


def test_recursive_scan_reads_nested_plain_folders(spark, tmp_path):
    fact = star.fact_trip(raw_frame(spark, raw_row()).withColumns({
        "pickup_month": F.lit(1), "pickup_hour": F.lit(8), "pickup_weekday": F.lit(1),
        "trip_duration_minutes": F.lit(30.0)}))
    fact.write.parquet(str(tmp_path / "2024" / "01"))
    fact.unionByName(fact).write.parquet(str(tmp_path / "2024" / "02"))
    (tmp_path / "2024" / "03").mkdir()
    out = lake.scan_recursive(spark, str(tmp_path))
    assert out.count() == 3
    assert out.columns == fact.columns


# A small feed folder: two published first-layout months, one second-layout month.

def make_feed(spark, folder):
    jan = [raw_row() for _ in range(20)] + [raw_row(fare_amount=-1.0)]
    feb = [raw_row(batch_month=2, tpep_pickup_datetime=at(8, month=2), tpep_dropoff_datetime=at(9, month=2))
           for _ in range(2)]
    raw_frame(spark, *jan, *feb).drop("zone_entry_fee").write.parquet(f"{folder}/yellow_trips.parquet")
    jul = raw_frame(spark, raw_row(batch_month=7, tpep_pickup_datetime=at(8, month=7),
                                   tpep_dropoff_datetime=at(9, month=7)))
    (jul.withColumn("VendorID", F.col("VendorID").cast("bigint"))
     .withColumn("passenger_count", F.col("passenger_count").cast("double"))
     .withColumnRenamed("Airport_fee", "airport_fee")
     .write.parquet(f"{folder}/yellow_trips_drift.parquet"))
    published = dt.datetime(2024, 8, 1)
    spark.createDataFrame(
        [(1, 2024, 1, "v1"), (2, 2024, 2, "v1"), (3, 2024, 7, "v2")],
        "file_id bigint, batch_year int, batch_month int, schema_version string",
    ).withColumns({"file_name": F.lit("f"), "uri": F.lit("u"), "size_bytes": F.lit(1).cast("bigint"),
                   "published_at": F.lit(published)}).write.parquet(f"{folder}/source_files.parquet")
    spark.createDataFrame([("raw/2024/01/f", 2024, 1, 0, published)],
                          "path string, batch_year int, batch_month int, size_bytes bigint, landed_at timestamp_ntz"
                          ).write.parquet(f"{folder}/raw_zone_files.parquet")
    spark.createDataFrame(
        [(1, 10, published, 2024, 1), (2, 10, published, 2024, 2), (3, 10, published, 2024, 2),
         (4, 20, published, 2024, 3), (5, 30, published, 2024, 7), (6, 40, published, None, 1)],
        "request_id bigint, run_id bigint, requested_at timestamp_ntz, batch_year int, batch_month int",
    ).write.parquet(f"{folder}/run_requests.parquet")
    return folder


@pytest.fixture()
def feed(spark, tmp_path):
    return make_feed(spark, str(tmp_path / "feed"))


def test_request_verdicts(spark, feed):
    verdicts = {r["request_id"]: r["verdict"] for r in ingest.validate_run_requests(spark, feed).collect()}
    assert verdicts == {1: "land", 2: "land", 3: "repeat", 4: "missing", 5: "land", 6: "invalid"}


def test_landing_skips_landed_months_and_keeps_their_files(spark, feed, tmp_path):
    raw_root = str(tmp_path / "raw")
    plan = ingest.ingest_run(spark, feed, raw_root, 10)
    assert {(r["batch_month"], r["status"], r["source_rows"]) for r in plan} == {(1, "landed", 21), (2, "landed", 2)}
    before = files_under(raw_root + "/yellow_trips")
    again = ingest.ingest_run(spark, feed, raw_root, 10)
    assert {r["status"] for r in again} == {"skipped"}
    assert files_under(raw_root + "/yellow_trips") == before


def test_a_month_that_several_runs_ask_for_is_landed_once(spark, feed, tmp_path, monkeypatch):
    more = [(7, 50, None, 2024, 1), (8, 50, None, 2024, 7), (9, 60, None, 2024, 1)]
    spark.createDataFrame(more, "request_id bigint, run_id bigint, requested_at timestamp_ntz, batch_year int, batch_month int"
                          ).write.mode("append").parquet(f"{feed}/run_requests.parquet")
    written = []
    write = ingest.lake.write_periods
    monkeypatch.setattr(ingest.lake, "write_periods", lambda df, path, periods: written.extend(periods) or write(df, path, periods))
    plan = ingest.ingest_requested_months(spark, feed).collect()
    assert sum(r["status"] == "landed" and r["batch_month"] == 1 for r in plan) == 3
    assert sorted(written) == [(2024, 1), (2024, 2), (2024, 7)]


def test_a_month_listed_as_landed_elsewhere_is_read_there(spark, feed, tmp_path):
    spark.createDataFrame([("lake/jan", 2024, 1, 5, None)] * 2, "path string, batch_year int, batch_month int, size_bytes bigint, landed_at timestamp_ntz"
                          ).write.mode("append").parquet(f"{feed}/raw_zone_files.parquet")
    raw_frame(spark, *[raw_row(VendorID=6)] * 20).drop("zone_entry_fee", "batch_year", "batch_month").write.parquet(f"{tmp_path}/lake/jan")
    root = str(tmp_path / "wh")
    report = backfill.run_backfill(spark, feed, root, 10, listed_under=str(tmp_path))
    assert [(r["landing"], r["fact_rows"]) for r in report] == [("skipped", 20), ("landed", 2)]
    assert {r["VendorID"] for r in warehouse.read_fact(spark, root, [(2024, 1)]).collect()} == {6}
    assert not os.path.exists(f"{root}/raw/yellow_trips/batch_year=2024/batch_month=1")


def test_a_month_the_source_lacks_fails_and_lands_nothing(spark, feed, tmp_path):
    raw_root = str(tmp_path / "raw")
    with pytest.raises(ingest.IngestError):
        ingest.ingest_run(spark, feed, raw_root, 20)
    assert not os.path.exists(raw_root)


def test_stopped_backfill_resumes_to_the_same_warehouse(spark, feed, tmp_path):
    class Stop(RuntimeError):
        pass

    def stop_at(stage):
        def hook(s):
            if s == stage:
                raise Stop(s)
        return hook

    whole = str(tmp_path / "whole")
    expected = backfill.run_backfill(spark, feed, whole, 10)
    assert [(r["batch_month"], r["run_ok"], r["fact_rows"]) for r in expected] == [(1, True, 20), (2, True, 2)]

    resumed = str(tmp_path / "resumed")
    for stage in ("landed", "processed", "curated"):
        with pytest.raises(Stop):
            backfill.run_backfill(spark, feed, resumed, 10, on_stage=stop_at(stage))
    backfill.run_backfill(spark, feed, resumed, 10)
    again = backfill.run_backfill(spark, feed, resumed, 10)
    assert [r["fact_rows"] for r in again] == [20, 2]
    assert sorted(warehouse.read_fact(spark, resumed).collect()) == sorted(warehouse.read_fact(spark, whole).collect())
    for name in DIMENSIONS:
        assert (sorted(warehouse.read_dimension(spark, resumed, name).collect(), key=repr)
                == sorted(warehouse.read_dimension(spark, whole, name).collect(), key=repr))


def test_failed_run_writes_no_warehouse_data(spark, feed, tmp_path):
    root = str(tmp_path / "wh")
    with pytest.raises(backfill.BackfillFailed) as failed:
        backfill.run_backfill(spark, feed, root, 40)
    assert [r["landing"] for r in failed.value.report] == ["invalid"]
    assert not os.path.exists(warehouse.warehouse_path(root, "fact_trip"))


def test_quality_gate_can_be_waived(spark, tmp_path):
    folder = make_feed(spark, str(tmp_path / "feed"))
    dirty = raw_frame(spark, *[raw_row(batch_month=7, tpep_pickup_datetime=None) for _ in range(3)])
    (dirty.withColumn("VendorID", F.col("VendorID").cast("bigint"))
     .withColumn("passenger_count", F.col("passenger_count").cast("double"))
     .withColumnRenamed("Airport_fee", "airport_fee")
     .write.mode("append").parquet(f"{folder}/yellow_trips_drift.parquet"))
    with pytest.raises(backfill.BackfillFailed):
        backfill.run_backfill(spark, folder, str(tmp_path / "strict"), 30)
    rows = backfill.run_backfill(spark, folder, str(tmp_path / "waived"), 30, enforce_quality=False)
    assert [(r["gate"], r["run_ok"], r["fact_rows"]) for r in rows] == [("error", True, 1)]


def test_scan_raw_month_keeps_the_layout_and_rejects_unpublished_months(spark, feed):
    from tripmart.sources.raw import UnpublishedPeriodError, scan_raw_month
    july = scan_raw_month(spark, feed, 2024, 7)
    assert dict(july.dtypes)["VendorID"] == "bigint" and "airport_fee" in july.columns
    assert scan_raw_month(spark, feed, 2024, 1).count() == 21
    with pytest.raises(UnpublishedPeriodError):
        scan_raw_month(spark, feed, 2024, 3)


def test_requests_at_the_same_instant_repeat_by_request_id(spark, tmp_path):
    folder = make_feed(spark, str(tmp_path / "feed"))
    same = dt.datetime(2024, 9, 1)
    requests = spark.createDataFrame(
        [(9, 50, same, 2024, 2), (8, 50, same, 2024, 2)],
        "request_id bigint, run_id bigint, requested_at timestamp_ntz, batch_year int, batch_month int")
    verdicts = {r["request_id"]: r["verdict"] for r in ingest.request_verdicts(
        requests, spark.read.parquet(f"{folder}/source_files.parquet"),
        spark.read.parquet(f"{folder}/raw_zone_files.parquet")).collect()}
    assert verdicts == {8: "land", 9: "repeat"}


def test_a_failed_landing_is_not_logged_and_lands_again(spark, feed, tmp_path):
    raw_root = str(tmp_path / "raw")
    layouts = ingest.layouts_by_version(spark, feed)
    broken = dict(layouts)
    broken["v1"] = layouts["v1"].withColumn("fare_amount", F.raise_error(F.lit("source went away")).cast("double"))
    with pytest.raises(Exception, match="source went away"):
        ingest.land_periods(spark, broken, raw_root, [(2024, 1, "v1")])
    assert ingest.read_log(spark, raw_root).count() == 0
    ingest.land_periods(spark, layouts, raw_root, [(2024, 1, "v1")])
    assert [(r["batch_year"], r["batch_month"]) for r in ingest.read_log(spark, raw_root).collect()] == [(2024, 1)]
    landed = ingest.read_raw_zone(spark, raw_root, [(2024, 1, "v1")])["yellow_trips"]
    assert landed.count() == 21


def test_writing_periods_holds_no_rows_in_memory(tmp_path):
    """In a session of its own, whose event log tells how much memory each task asked for."""
    (tmp_path / "log").mkdir()
    script = """if True:
        import sys
        from pyspark.sql import SparkSession
        from tripmart.sources import lake
        folder = sys.argv[1]
        spark = SparkSession.builder.master("local[1]").config(map={
            "spark.ui.enabled": "false", "spark.eventLog.enabled": "true", "spark.eventLog.dir": f"file://{folder}/log",
            "spark.eventLog.rolling.enabled": "false", "spark.eventLog.compress": "false"}).getOrCreate()
        trips = spark.range(1000).selectExpr("id", "2024 AS batch_year", "CAST(id % 40 AS int) AS batch_month")
        lake.write_periods(trips.where("batch_month < 12"), f"{folder}/few")
        lake.write_periods(trips, f"{folder}/many")  # more periods than files are kept open for
        assert [lake.read_zone(spark, f"{folder}/{name}").distinct().count() for name in ("few", "many")] == [300, 1000]
        spark.stop()
    """
    subprocess.run([sys.executable, "-c", script, str(tmp_path)], check=True, cwd=Path(lake.__file__).parents[2])
    events = [json.loads(line) for log in (tmp_path / "log").iterdir() for line in log.read_text().splitlines()]
    first = next(e["Task Metrics"] for e in events if e["Event"] == "SparkListenerTaskEnd")
    assert first["Output Metrics"]["Records Written"] == 300 and first["Peak Execution Memory"] == 0
