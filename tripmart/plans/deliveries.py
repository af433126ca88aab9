"""Months delivered as files, and trips delivered again.

``backfill_months`` takes a list of months from one folder per month
(``<files>/2024/03``) to a finished warehouse. ``add_delivery`` keeps a fact to
which months may be delivered any number of times.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import features, quality, star
from tripmart.plans import warehouse
from tripmart.schema import CURATED_SCHEMA, FACT_EXTRA_REQUIRED, PROCESSED_SCHEMA, REQUIRED_COLUMNS
from tripmart.sources import lake
from tripmart.sources.raw import unify_layouts

log = logging.getLogger(__name__)

LANDED = "raw/monthly_files"


def month_folder(files: str, year: int, month: int) -> str:
    return f"{files.rstrip('/')}/{year:04d}/{month:02d}"


def exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def land_months(spark: SparkSession, files: str, root: str, months: Iterable[tuple[int, int]], reissued: bool = False) -> dict[str, DataFrame]:
    """Copy the listed months that ``root`` lacks into its raw zone, unchanged; every listed month as landed.

    ``reissued`` months replace what was landed before. A month's period is that of its folder, whatever its pickups say. Raises
    FileNotFoundError before anything is written when a month is neither landed nor on file.
    """
    # Spark marks a folder once its write has committed, so a stopped landing starts over.
    todo = [m for m in sorted(set(months)) if reissued or not exists(spark, f"{_landed_path(root, m)}/_SUCCESS")]
    absent = [f"{y}-{m:02d}" for y, m in todo if not exists(spark, month_folder(files, y, m))]
    if absent:
        raise FileNotFoundError(f"no file for {', '.join(absent)} under {files}")
    for m in todo:
        spark.read.parquet(month_folder(files, *m)).write.mode("overwrite").parquet(_landed_path(root, m))
    return landed_months(spark, root, months)


def _landed_path(root: str, month: tuple[int, int]) -> str:
    return lake.period_path(f"{root.rstrip('/')}/{LANDED}", *month)


def landed_months(spark: SparkSession, root: str, months: Iterable[tuple[int, int]]) -> dict[str, DataFrame]:
    """Landed months as they are, each with its period."""
    return {f"{y}-{m:02d}": spark.read.parquet(_landed_path(root, (y, m))).withColumns({"batch_year": F.lit(y), "batch_month": F.lit(m)})
            for y, m in sorted(set(months))}


def backfill_months(spark: SparkSession, files: str, root: str, months: Iterable[tuple[int, int]],
                    publish: Callable[[SparkSession, str], object] | None = None) -> DataFrame:
    """Land, clean, enrich and model the listed months into ``root``; returns their stored fact.

    Months may come in any order and more than once. Quality findings are
    logged and do not stop the run. ``publish`` is called with the session and ``root`` at the end.
    """
    periods = sorted(set(months))
    if not periods:
        raise ValueError("no months given")
    layouts = land_months(spark, files, root, periods)
    requested = spark.createDataFrame(periods, "batch_year int, batch_month int")
    limits = quality.Thresholds()
    report = quality.quality_report(quality.period_metrics(quality.checked_rows(layouts, requested, limits.required)), limits)
    for check in report.collect():
        if quality.STATUS_RANK[check["status"]] > 0:
            log.warning("quality finding: %s", check.asDict())
    fact = warehouse.build_periods(unify_layouts(layouts, REQUIRED_COLUMNS + FACT_EXTRA_REQUIRED), root, periods)
    if publish is not None:
        publish(spark, root)
    return fact


def add_delivery(processed: DataFrame, root: str) -> None:
    """Add the clean trips that ``root`` does not store yet; all stored trips stay.

    Two rows are the same trip when they agree in every column, NULL and NaN
    each equal to itself. Only stored rows of the delivered periods are read. One
    delivery is one append, so that a stopped one can simply be delivered again.
    Deliveries to one ``root`` must not overlap in time.
    """
    path = warehouse.warehouse_path(root, "trips_once")
    trips = processed.select(*PROCESSED_SCHEMA.names)
    spark = processed.sparkSession
    if exists(spark, path):
        stored = lake.read_zone(spark, path, warehouse.periods_of(spark, trips), CURATED_SCHEMA)
        fresh = trips.subtract(stored.select(*PROCESSED_SCHEMA.names))
    else:
        fresh = trips.distinct()
    lake.by_period(features.enrich_trips(fresh)).mode("append").parquet(path)


def read_delivered_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact columns and period of every trip delivered so far, one row per trip."""
    stored = lake.read_zone(spark, warehouse.warehouse_path(root, "trips_once"), schema=CURATED_SCHEMA)
    return star.fact_trip(stored, with_period=True)
