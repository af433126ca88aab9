"""The stages of a build one by one, for chosen months whose raw files come month by month.

Each stage reads what the one before it stored for the month and replaces its
own rows of that month alone. A stage refuses a month that the stage before
it has not handled, and then writes nothing for any month it was given.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tripmart.plans import deliveries, warehouse
from tripmart.schema import CURATED_SCHEMA, FACT_EXTRA_REQUIRED, PROCESSED_SCHEMA, REQUIRED_COLUMNS
from tripmart.sources import lake
from tripmart.sources.raw import unify_layouts

# In order; where each stores a month, below the warehouse root.
STAGES = {"ingest": deliveries.LANDED, "clean": "processed", "transform": "curated", "star_schema": f"warehouse/{warehouse.FACT}"}


class StageOrderError(RuntimeError):
    """A stage was asked for months that the stage before it has not handled."""


def _stored(spark: SparkSession, root: str, stage: str, month: tuple[int, int]) -> str | None:
    """The folder in which ``stage`` keeps a month, if it has run for it; a month without trips has one too."""
    path = lake.period_path(f"{root.rstrip('/')}/{STAGES[stage]}", *month)
    return path if deliveries.exists(spark, path) else None


def run_stage(spark: SparkSession, stage: str, root: str, months: Iterable[tuple[int, int]], files: str | None = None,
              reissued: bool = False) -> dict[tuple[int, int], int]:
    """Run one of ``STAGES`` for the months; the rows that it now stores for each.

    ``ingest`` copies months from ``files``, one folder per month; months landed before stay as they are unless ``reissued``.
    Raises FileNotFoundError for a month without a file and StageOrderError for one out of turn, before anything is written.
    """
    months, names = sorted(set(months)), list(STAGES)
    if stage == "ingest":
        if files is None:
            raise ValueError("ingest needs the folder that holds the monthly files")
        deliveries.land_months(spark, files, root, months, reissued)
        return stored_rows(spark, stage, root, months)
    before = names[names.index(stage) - 1]
    absent = [f"{y}-{m:02d}" for y, m in months if _stored(spark, root, before, (y, m)) is None]
    if absent:
        raise StageOrderError(f"{stage} needs {before}, which has not run for {', '.join(absent)}")
    if stage == "clean":
        raw = unify_layouts(deliveries.landed_months(spark, root, months), REQUIRED_COLUMNS + FACT_EXTRA_REQUIRED)
        warehouse.store_processed(raw, root, months)
    elif stage == "transform":
        warehouse.store_curated(_zone(spark, root, "processed", months, PROCESSED_SCHEMA), root, months)
    else:
        warehouse.store_star_schema(_zone(spark, root, "curated", months, CURATED_SCHEMA), root, months)
    return stored_rows(spark, stage, root, months)


def _zone(spark: SparkSession, root: str, zone: str, months: list[tuple[int, int]], schema) -> DataFrame:
    return lake.read_zone(spark, lake.zone_path(root, zone), months, schema).select(*schema.names)


def stored_rows(spark: SparkSession, stage: str, root: str, months: Iterable[tuple[int, int]]) -> dict[tuple[int, int], int]:
    """Rows that a stage stores for each of the months it has run for."""
    found = {month: _stored(spark, root, stage, month) for month in months}
    return {month: spark.read.parquet(path).count() for month, path in found.items() if path is not None}


def rebuild_months(spark: SparkSession, files: str, root: str, months: Iterable[tuple[int, int]]) -> dict[tuple[int, int], int]:
    """Take reissued months through all stages again, leaving every other month's files as they are; fact rows of each.

    A month left without valid trips has no rows in any zone then. Dimensions keep all members they had.
    """
    months = sorted(set(months))
    for stage in STAGES:
        rows = run_stage(spark, stage, root, months, files, reissued=True)
    return rows
