"""Data-quality checks of raw trip batches.

Six checks run per period (batch year and month) of raw rows, NULLs and
repeated rows included:

=================  ==========================================  =========  ======
check              observed                                    threshold  fails
=================  ==========================================  =========  ======
required_columns   required names the period's layout lacks    0          error above
non_empty          rows                                        1          error below
min_rows           rows                                        100000     warn below
null_pickup_pct    percent of rows without a pickup time       1.0        error above
negative_fare_pct  percent of rows with ``fare_amount < 0``    5.0        error above
year_check         year of the earliest pickup                 batch year warn if different
=================  ==========================================  =========  ======

A value exactly on a threshold passes. All checks come from one aggregation
over the raw rows. Requested periods that have no rows are folded into that
same aggregation as rows that weigh nothing, so they get a report too without
any join.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.schema import PICKUP, REQUIRED_COLUMNS
from tripmart.sources.raw import conform, missing_required

log = logging.getLogger(__name__)

CHECKS = ("required_columns", "non_empty", "min_rows", "null_pickup_pct", "negative_fare_pct", "year_check")
STATUS_RANK = {"pass": 0, "warn": 1, "error": 2}


@dataclass(frozen=True)
class Thresholds:
    min_rows: int = 100_000
    max_null_pickup_pct: float = 1.0
    max_negative_fare_pct: float = 5.0
    required: tuple[str, ...] = REQUIRED_COLUMNS


class QualityGateError(ValueError):
    """A quality check failed with status 'error'."""


def required_columns_report(spark: SparkSession, layouts: Mapping[str, DataFrame],
                            required: Iterable[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Per layout, the required columns it lacks (sorted) and its status; no rows are read.

    Names count as the layout has them, case included.
   """
    rows = []
    for name, df in layouts.items():
        missing = missing_required(df.columns, tuple(required), renames={})
        rows.append((name, missing, "error" if missing else "pass"))
    schema = "table_name string, missing_columns array<string>, status string"
    return spark.createDataFrame(rows, schema)


def checked_rows(layouts: Mapping[str, DataFrame], requested: DataFrame | None,
                 required: Iterable[str] = REQUIRED_COLUMNS) -> DataFrame:
    """The rows the checks aggregate: raw rows, plus one weightless row per requested period.

    Each layout contributes only the period, pickup and fare columns and the
    number of required columns it lacks.
    """
    required = tuple(required)
    parts = []
    for df in layouts.values():
        missing = len(missing_required(df.columns, required, renames={}))
        c = conform(df)
        parts.append(c.select(
            "batch_year", "batch_month", PICKUP, "fare_amount",
            F.lit(1).alias("_weight"), F.lit(missing).alias("_missing")))
    if requested is not None:
        parts.append(requested.select(
            F.col("batch_year").cast("int"), F.col("batch_month").cast("int"),
            F.lit(None).cast(T.TimestampNTZType()).alias(PICKUP), F.lit(None).cast("double").alias("fare_amount"),
            F.lit(0).alias("_weight"), F.lit(0).alias("_missing")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def valid_requested_periods(run_requests: DataFrame) -> DataFrame:
    """Requested periods with a year and a month in 1-12."""
    y, m = F.col("batch_year"), F.col("batch_month")
    return (run_requests.where(y.isNotNull() & m.isNotNull() & (m >= 1) & (m <= 12))
            .select(y.cast("int").alias("batch_year"), m.cast("int").alias("batch_month")))


def period_metrics(rows: DataFrame) -> DataFrame:
    """One row per period: row count, NULL pickups, negative fares, earliest pickup, missing columns."""
    real = F.col("_weight") == 1
    metrics = rows.groupBy("batch_year", "batch_month").agg(
        F.sum("_weight").cast("bigint").alias("row_count"),
        F.count_if(real & F.col(PICKUP).isNull()).alias("null_pickups"),
        F.count_if(real & (F.col("fare_amount") < 0)).alias("negative_fares"),
        F.min(PICKUP).alias("earliest_pickup"),
        F.max("_missing").alias("missing_columns"),
    )
    pct = lambda n: F.when(F.col("row_count") > 0, F.lit(100.0) * F.col(n) / F.col("row_count"))
    return metrics.select(
        "batch_year", "batch_month", "row_count", "missing_columns",
        pct("null_pickups").alias("null_pickup_pct"),
        pct("negative_fares").alias("negative_fare_pct"),
        F.year("earliest_pickup").alias("earliest_year"),
    )


def _status(bad: Column, level: str) -> Column:
    return F.when(F.coalesce(bad, F.lit(False)), F.lit(level)).otherwise(F.lit("pass"))


def check_columns(t: Thresholds = Thresholds()) -> dict[str, tuple[Column, Column, Column]]:
    """Per check: observed value, threshold and status, over :func:`period_metrics` columns."""
    rows, year = F.col("row_count"), F.col("earliest_year")
    null_pct, neg_pct = F.col("null_pickup_pct"), F.col("negative_fare_pct")
    missing = F.col("missing_columns")
    return {
        "required_columns": (missing, F.lit(0), _status(missing > 0, "error")),
        "non_empty": (rows, F.lit(1), _status(rows < 1, "error")),
        "min_rows": (rows, F.lit(t.min_rows), _status(rows < t.min_rows, "warn")),
        "null_pickup_pct": (null_pct, F.lit(t.max_null_pickup_pct), _status(null_pct > t.max_null_pickup_pct, "error")),
        "negative_fare_pct": (neg_pct, F.lit(t.max_negative_fare_pct),
                              _status(neg_pct > t.max_negative_fare_pct, "error")),
        "year_check": (year, F.col("batch_year"),
                       _status(year.isNull() | (year != F.col("batch_year")), "warn")),
    }


def with_statuses(metrics: DataFrame, t: Thresholds = Thresholds()) -> DataFrame:
    """Period metrics with one ``<check>_status`` column per check."""
    return metrics.withColumns({f"{name}_status": s for name, (_, _, s) in check_columns(t).items()})


def quality_report(metrics: DataFrame, t: Thresholds = Thresholds(), checks: Iterable[str] = CHECKS) -> DataFrame:
    """One row per period and check: observed, threshold, status."""
    cols = check_columns(t)
    entries = [
        F.struct(F.lit(name).alias("check_name"),
                 cols[name][0].cast("double").alias("observed"),
                 cols[name][1].cast("double").alias("threshold"),
                 cols[name][2].alias("status"))
        for name in checks
    ]
    return metrics.select("batch_year", "batch_month", F.inline(F.array(*entries)))


def enforce_gate(report_rows: list, checks: Iterable[str] = CHECKS) -> list:
    """Stop on the first error, by period then check order; log warnings.

    ``report_rows`` are collected rows of :func:`quality_report`, a handful per
    period. Returns them unchanged when no check failed.
    """
    order = {c: i for i, c in enumerate(checks)}
    ordered = sorted(report_rows, key=lambda r: (r["batch_year"], r["batch_month"], order.get(r["check_name"], 99)))
    for r in ordered:
        if r["status"] == "warn":
            log.warning("quality warning %s-%02d %s: observed %s, threshold %s",
                        r["batch_year"], r["batch_month"], r["check_name"], r["observed"], r["threshold"])
    for r in ordered:
        if r["status"] == "error":
            raise QualityGateError(
                f"quality check {r['check_name']} failed for {r['batch_year']}-{r['batch_month']:02d}: "
                f"observed {r['observed']}, threshold {r['threshold']}")
    return ordered
