"""Period-partitioned Parquet zones and append-only dimension folders.

Layout under a warehouse root::

    raw/<layout table>/batch_year=Y/batch_month=M/   landed feed files, as published
    processed/batch_year=Y/batch_month=M/            clean trips
    curated/batch_year=Y/batch_month=M/              enriched trips
    quarantine/batch_year=Y/batch_month=M/           dropped raw rows with their rule
    warehouse/fact_trip/batch_year=Y/batch_month=M/  the trip fact
    warehouse/dim_*/                                 dimensions, appended per period

The period is a pair of ``key=value`` folders, so a read of one period lists
and opens only that period's files (``PartitionFilters`` in the plan), and a
write replaces exactly the periods it carries (dynamic partition overwrite).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.schema import PERIOD

ZONES = ("processed", "curated", "quarantine")
# Periods whose files a task writes side by side.
OPEN_PERIODS = "32"


def zone_path(root: str, zone: str) -> str:
    return f"{root.rstrip('/')}/{zone}"


def period_path(path: str, year: int, month: int) -> str:
    return f"{path.rstrip('/')}/batch_year={int(year)}/batch_month={int(month)}"


def by_period(df: DataFrame) -> DataFrameWriter:
    """A writer of ``df`` by period whose tasks keep a file open for each of up to 32 periods.

    Spark would otherwise sort all rows of a task by period first and hold them in memory for
    it; now only rows of further periods are sorted. A limit that the session sets itself stands.
    Ours stays set: taking it back could reach another write between its planning and its start.
    """
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    if conf.get(name, None) is None:
        conf.set(name, OPEN_PERIODS)
    return df.write.partitionBy(*PERIOD)


def write_periods(df: DataFrame, path: str, periods: Iterable[tuple[int, int]] | None = None) -> None:
    """Replace the stored periods of ``df`` at ``path``; other periods stay as they are.

    ``periods`` names the periods this write replaces. A dynamic overwrite
    only touches the periods its rows carry, so the write also observes which
    periods it produced (a metric gathered while writing, not a second pass),
    and any named period that got no rows is then emptied: it holds one
    zero-row file and none of its old files.

    Rows are not shuffled for the write: each task writes its own file per
    period, so a period holding most of the rows is still written by every
    task in parallel.
    """
    written = Observation(f"periods_{uuid.uuid4().hex[:8]}")
    observed = df.observe(written, F.collect_set(F.struct(*PERIOD)).alias("periods"))
    by_period(observed).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    present = {(r[0], r[1]) for r in (written.get.get("periods") or [])}
    emptied = sorted({(int(y), int(m)) for y, m in (periods or ())} - present)
    data_schema = T.StructType([f for f in df.schema.fields if f.name not in PERIOD])
    for y, m in emptied:
        (df.sparkSession.createDataFrame([], data_schema).coalesce(1)
         .write.mode("overwrite").parquet(period_path(path, y, m)))


def append_rows(df: DataFrame, path: str) -> None:
    """Append ``df`` as new files; rows already stored are kept."""
    df.write.mode("append").parquet(path)


def read_zone(spark: SparkSession, path: str, periods: Iterable[tuple[int, int]] | None = None,
              schema: T.StructType | None = None) -> DataFrame:
    """A period-partitioned zone, optionally only some periods (pruned by folder).

    With its ``schema``, a zone that holds no rows at all reads as none.
    """
    df = spark.read.parquet(path) if schema is None else spark.read.schema(schema).parquet(path)
    if periods is not None:
        df = df.where(period_filter(periods))
    return df


def period_filter(periods: Iterable[tuple[int, int]]):
    cond = F.lit(False)
    for y, m in sorted(set(periods)):
        cond = cond | ((F.col("batch_year") == int(y)) & (F.col("batch_month") == int(m)))
    return cond


def scan_stage_month(spark: SparkSession, root: str, zone: str, year: int, month: int) -> DataFrame:
    """One period of the processed or curated zone, listing only that period's files.

    A period the zone lacks gives no rows.
    """
    if zone not in ("processed", "curated"):
        raise ValueError(f"unknown zone {zone!r}")
    return read_zone(spark, zone_path(root, zone), [(year, month)])


def scan_recursive(spark: SparkSession, path: str) -> DataFrame:
    """Every Parquet file under ``path`` at any depth as one table; folder names add no columns."""
    return spark.read.option("recursiveFileLookup", "true").parquet(path)
