"""Quality checks of the raw batches of a feed folder.

The checked periods are every period that has raw rows in either layout, plus
every well-formed period a run has asked for, so a requested month without
rows is reported (and fails ``non_empty``) instead of being silently absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import quality
from tripmart.sources.raw import read_layouts, read_table


def period_metrics(spark: SparkSession, data_dir: str, t: quality.Thresholds = quality.Thresholds()) -> DataFrame:
    layouts = read_layouts(spark, data_dir)
    requested = quality.valid_requested_periods(read_table(spark, data_dir, "run_requests"))
    return quality.period_metrics(quality.checked_rows(layouts, requested, t.required))


def quality_gate(spark: SparkSession, data_dir: str, t: quality.Thresholds = quality.Thresholds()) -> DataFrame:
    """Every check of every checked period: observed value, threshold and status.

    The report is returned even when a check fails; :func:`run_quality_gate`
    is the variant that stops a run.
    """
    return quality.quality_report(period_metrics(spark, data_dir, t), t)


def run_quality_gate(spark: SparkSession, data_dir: str, t: quality.Thresholds = quality.Thresholds()) -> list:
    """Evaluate the checks in one pass, log warnings and raise on the first error."""
    return quality.enforce_gate(quality_gate(spark, data_dir, t).collect())


def _one_check(spark, data_dir, value: str, status: str, t=quality.Thresholds()) -> DataFrame:
    m = quality.with_statuses(period_metrics(spark, data_dir, t), t)
    return m.select("batch_year", "batch_month", value, F.col(status).alias("status"))


def dq_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_check(spark, data_dir, "row_count", "non_empty_status")


def dq_min_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_check(spark, data_dir, "row_count", "min_rows_status")


def dq_null_pickup_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_check(spark, data_dir, "null_pickup_pct", "null_pickup_pct_status")


def dq_negative_fare_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_check(spark, data_dir, "negative_fare_pct", "negative_fare_pct_status")


def dq_year_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_check(spark, data_dir, "earliest_year", "year_check_status")


def dq_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.required_columns_report(spark, read_layouts(spark, data_dir))
