"""Quality checks: thresholds, the order in which the gate stops, and missing columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.rows import BASE, raw_frame, raw_row
from tripmart.operators import quality
from tripmart.schema import FACT_EXTRA_REQUIRED, RAW_TRIP_SCHEMA, REQUIRED_COLUMNS
from tripmart.sources.raw import MissingColumnsError, unify_layouts


def batch(spark, n, null_pickups=0, negative_fares=0, fare_null=False, year=2024):
    """``n`` raw rows of 2024-01: the first rows get NULL pickups, the last rows negative fares."""
    pickup = F.when(F.col("id") < null_pickups, F.lit(None)).otherwise(
        F.make_timestamp_ntz(F.lit(year), F.lit(1), F.lit(7), F.lit(8), F.lit(0), F.lit(0)))
    fare = (F.lit(None).cast("double") if fare_null
            else F.when(F.col("id") >= n - negative_fares, F.lit(-5.0)).otherwise(F.lit(20.0)))
    special = {"tpep_pickup_datetime": pickup, "fare_amount": fare}
    cols = [(special[f.name] if f.name in special else F.lit(BASE[f.name])).cast(f.dataType).alias(f.name)
            for f in RAW_TRIP_SCHEMA.fields]
    return spark.range(n).select(*cols)


def report(spark, df, requested=None):
    rows = quality.quality_report(quality.period_metrics(quality.checked_rows({"t": df}, requested))).collect()
    return {r["check_name"]: (r["observed"], r["status"]) for r in rows}


def test_thresholds_pass_on_the_limit(spark):
    assert report(spark, batch(spark, 1000, null_pickups=10))["null_pickup_pct"] == (1.0, "pass")
    assert report(spark, batch(spark, 1000, null_pickups=11))["null_pickup_pct"][1] == "error"
    assert report(spark, batch(spark, 1000, negative_fares=50))["negative_fare_pct"] == (5.0, "pass")
    assert report(spark, batch(spark, 1000, negative_fares=51))["negative_fare_pct"][1] == "error"


def test_min_rows_warns_below_the_minimum(spark):
    assert report(spark, batch(spark, 99_999))["min_rows"] == (99_999.0, "warn")
    assert report(spark, batch(spark, 100_000))["min_rows"] == (100_000.0, "pass")


def test_all_null_fares_are_zero_percent_negative(spark):
    assert report(spark, batch(spark, 10, fare_null=True))["negative_fare_pct"] == (0.0, "pass")


def test_year_of_earliest_pickup(spark):
    early = batch(spark, 5).unionByName(batch(spark, 1, year=2023))
    late = batch(spark, 5).unionByName(batch(spark, 1, year=2025))
    assert report(spark, early)["year_check"] == (2023.0, "warn")
    assert report(spark, late)["year_check"] == (2024.0, "pass")


def test_requested_period_without_rows_is_reported(spark):
    requested = spark.createDataFrame([(2024, 9)], "batch_year int, batch_month int")
    rows = quality.quality_report(quality.period_metrics(
        quality.checked_rows({"t": batch(spark, 3)}, requested))).collect()
    empty = {r["check_name"]: (r["observed"], r["status"]) for r in rows if r["batch_month"] == 9}
    assert empty["non_empty"] == (0.0, "error")
    assert empty["null_pickup_pct"] == (None, "pass")
    assert empty["year_check"] == (None, "warn")


def test_gate_stops_on_the_first_error_in_check_order(spark):
    both = batch(spark, 100, null_pickups=50, negative_fares=50)
    rows = quality.quality_report(quality.period_metrics(quality.checked_rows({"t": both}, None))).collect()
    with pytest.raises(quality.QualityGateError, match="null_pickup_pct"):
        quality.enforce_gate(rows)


def test_gate_passes_with_warnings(spark):
    rows = quality.quality_report(quality.period_metrics(quality.checked_rows({"t": batch(spark, 10)}, None))).collect()
    assert quality.enforce_gate(rows)


def test_missing_required_columns_are_listed_sorted(spark):
    df = raw_frame(spark, raw_row()).drop("payment_type", "fare_amount")
    report_rows = quality.required_columns_report(spark, {"t": df}).collect()
    assert report_rows[0]["missing_columns"] == ["fare_amount", "payment_type"]
    assert report_rows[0]["status"] == "error"
    with pytest.raises(MissingColumnsError):
        unify_layouts({"t": df})


def test_names_are_case_sensitive(spark):
    df = raw_frame(spark, raw_row()).withColumnRenamed("PULocationID", "pulocationid")
    assert quality.required_columns_report(spark, {"t": df}).collect()[0]["missing_columns"] == ["PULocationID"]


def test_vendor_is_required_only_for_a_full_build(spark):
    df = raw_frame(spark, raw_row()).drop("VendorID")
    assert unify_layouts({"t": df}).count() == 1
    with pytest.raises(MissingColumnsError):
        unify_layouts({"t": df}, REQUIRED_COLUMNS + FACT_EXTRA_REQUIRED)
