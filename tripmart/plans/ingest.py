"""Deciding which requested months to land, and landing them in the raw zone.

A run asks for months. Each request is checked against the feed's catalogue
(``source_files``: which months are published, in which layout) and against
what the raw zone already holds (a listing of landed files plus this
library's own landing log). Landing copies a month's rows unchanged into the
raw zone, one folder per layout and period; the landing log gets its row only
after Spark has committed the write, so an interrupted landing is simply
landed again by the next run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.schema import PERIOD
from tripmart.session import work_dir
from tripmart.sources import lake
from tripmart.sources.raw import LAYOUT_TABLES, read_table


class IngestError(RuntimeError):
    """A run requested months that are malformed or that the feed does not publish."""


def _valid_period() -> F.Column:
    y, m = F.col("batch_year"), F.col("batch_month")
    return y.isNotNull() & m.isNotNull() & (m >= 1) & (m <= 12)


def published_periods(catalogue: DataFrame) -> DataFrame:
    """Distinct published periods with their layout."""
    return catalogue.select(*PERIOD, "schema_version").distinct()


def landed_periods(listing: DataFrame, log: DataFrame | None = None) -> DataFrame:
    """Periods the raw zone holds: listed files of non-zero size, plus committed landings."""
    landed = listing.where(F.col("size_bytes") > 0).select(*PERIOD)
    if log is not None:
        landed = landed.unionByName(log.select(*PERIOD))
    return landed.distinct().withColumn("_landed", F.lit(True))


def request_verdicts(requests: DataFrame, catalogue: DataFrame, listing: DataFrame,
                     log: DataFrame | None = None) -> DataFrame:
    """One verdict per request: invalid, repeat, missing, skip or land; the first that applies.

    A request repeats when an earlier request of the same run (earlier
    ``requested_at``, ties by smaller ``request_id``) names the same period.
    """
    first = Window.partitionBy("run_id", *PERIOD).orderBy("requested_at", "request_id")
    published = published_periods(catalogue).select(*PERIOD).distinct().withColumn("_published", F.lit(True))
    ranked = requests.withColumn("_rank", F.row_number().over(first))
    joined = (ranked.join(published, list(PERIOD), "left")
              .join(landed_periods(listing, log), list(PERIOD), "left"))
    verdict = (F.when(~_valid_period(), "invalid")
               .when(F.col("_rank") > 1, "repeat")
               .when(F.col("_published").isNull(), "missing")
               .when(F.col("_landed").isNotNull(), "skip")
               .otherwise("land"))
    return joined.select("request_id", "run_id", *PERIOD, verdict.alias("verdict"))


def source_row_counts(layouts: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per period in each layout's trip table, tagged with the layout."""
    parts = [df.groupBy(*PERIOD).agg(F.count(F.lit(1)).alias("source_rows"))
             .withColumn("schema_version", F.lit(version)) for version, df in layouts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_plan(requests: DataFrame, catalogue: DataFrame, listing: DataFrame,
                layouts: Mapping[str, DataFrame], log: DataFrame | None = None) -> DataFrame:
    """Per run and distinct requested period: invalid, missing, skipped or landed.

    ``source_rows`` is the number of rows a 'landed' period brings, from the
    trip table of its published layout (0 for a published month without
    trips); NULL for every other status. ``layouts`` maps a layout version to
    its trip table.
    """
    distinct = requests.select("run_id", *PERIOD).distinct()
    published = published_periods(catalogue)
    joined = (distinct.join(published, list(PERIOD), "left")
              .join(landed_periods(listing, log), list(PERIOD), "left"))
    status = (F.when(~_valid_period(), "invalid")
              .when(F.col("schema_version").isNull(), "missing")
              .when(F.col("_landed").isNotNull(), "skipped")
              .otherwise("landed"))
    planned = joined.withColumn("status", status)
    counts = source_row_counts(layouts)
    with_rows = planned.join(counts, [*PERIOD, "schema_version"], "left")
    rows = F.when(F.col("status") == "landed", F.coalesce(F.col("source_rows"), F.lit(0)))
    return with_rows.select("run_id", *PERIOD, "status", rows.cast("bigint").alias("source_rows"),
                            "schema_version")


def layouts_by_version(spark: SparkSession, data_dir: str,
                       tables: Mapping[str, str] = LAYOUT_TABLES) -> dict[str, DataFrame]:
    return {version: read_table(spark, data_dir, table) for version, table in tables.items()}


LOG_SCHEMA = T.StructType([
    T.StructField("batch_year", T.IntegerType()),
    T.StructField("batch_month", T.IntegerType()),
    T.StructField("schema_version", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])


def log_path(raw_root: str) -> str:
    return f"{raw_root.rstrip('/')}/_landing_log"


def read_log(spark: SparkSession, raw_root: str) -> DataFrame:
    """Committed landings of the raw zone; empty when nothing was landed yet."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(log_path(raw_root))
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], LOG_SCHEMA)
        raise


def raw_layout_path(raw_root: str, version: str, tables: Mapping[str, str] = LAYOUT_TABLES) -> str:
    return f"{raw_root.rstrip('/')}/{tables[version]}"


def land_periods(spark: SparkSession, layouts: Mapping[str, DataFrame], raw_root: str,
                 periods: Iterable[tuple[int, int, str]], tables: Mapping[str, str] = LAYOUT_TABLES) -> None:
    """Copy each (year, month, layout) period's rows unchanged into the raw zone.

    One write per layout covers all its periods; each written period replaces
    whatever an earlier, interrupted landing left. The landing log is
    appended only after the write has committed.
    """
    by_version: dict[str, list[tuple[int, int]]] = {}
    for y, m, v in periods:
        by_version.setdefault(v, []).append((int(y), int(m)))
    for version, ps in sorted(by_version.items()):
        source = layouts[version].where(lake.period_filter(ps))
        lake.write_periods(source, raw_layout_path(raw_root, version, tables), ps)
        now = dt.datetime.now().replace(microsecond=0)
        entries = [(y, m, version, now) for y, m in sorted(set(ps))]
        spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path(raw_root))


def read_raw_zone(spark: SparkSession, raw_root: str, periods: Iterable[tuple[int, int, str]],
                  tables: Mapping[str, str] = LAYOUT_TABLES) -> dict[str, DataFrame]:
    """The landed rows of the given periods, per layout table, as landed (pruned by folder)."""
    by_version: dict[str, list[tuple[int, int]]] = {}
    for y, m, v in periods:
        by_version.setdefault(v, []).append((int(y), int(m)))
    out = {}
    for version, ps in sorted(by_version.items()):
        df = lake.read_zone(spark, raw_layout_path(raw_root, version, tables), ps)
        out[tables[version]] = df
    return out


def read_landed(spark: SparkSession, raw_root: str, periods: Iterable[tuple[int, int, str]], listing: DataFrame, listed_under: str,
                tables: Mapping[str, str] = LAYOUT_TABLES) -> dict[str, DataFrame]:
    """The given periods where they were landed: in this raw zone, or else in the file that ``listing`` names.

    Listed paths are relative to ``listed_under``. A period whose file is listed twice is read once.
    """
    own = {(r["batch_year"], r["batch_month"]) for r in read_log(spark, raw_root).select(*PERIOD).distinct().collect()}
    periods = sorted(set(periods))
    out = read_raw_zone(spark, raw_root, [p for p in periods if p[:2] in own], tables)
    elsewhere = [p for p in periods if p[:2] not in own]
    if elsewhere:
        listed = listing.where((F.col("size_bytes") > 0) & lake.period_filter([p[:2] for p in elsewhere])).select("path", *PERIOD).distinct().collect()
        for y, m, version in elsewhere:
            paths = [f"{listed_under.rstrip('/')}/{r['path']}" for r in listed if (r["batch_year"], r["batch_month"]) == (y, m)]
            out[f"{tables[version]} {y}-{m:02d}"] = spark.read.parquet(*paths).withColumns({"batch_year": F.lit(y), "batch_month": F.lit(m)})
    return out


def validate_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of every request of every run in the feed folder's request table."""
    return request_verdicts(read_table(spark, data_dir, "run_requests"),
                            read_table(spark, data_dir, "source_files"),
                            read_table(spark, data_dir, "raw_zone_files"))


def plan_runs(spark: SparkSession, data_dir: str, raw_root: str | None = None) -> DataFrame:
    """The landing plan of every run, each judged against the raw zone as it is listed."""
    log = read_log(spark, raw_root) if raw_root else None
    return ingest_plan(read_table(spark, data_dir, "run_requests"),
                       read_table(spark, data_dir, "source_files"),
                       read_table(spark, data_dir, "raw_zone_files"),
                       layouts_by_version(spark, data_dir), log)


def run_is_landable(plan_rows: list) -> bool:
    return all(r["status"] in ("skipped", "landed") for r in plan_rows)


def ingest_run(spark: SparkSession, data_dir: str, raw_root: str, run_id: int) -> list:
    """Land one run's requested months; fail, landing nothing, if any is invalid or missing.

    Returns the run's plan rows (a handful: one per requested month).
    """
    plan = plan_runs(spark, data_dir, raw_root).where(F.col("run_id") == run_id).collect()
    if not run_is_landable(plan):
        bad = [(r["batch_year"], r["batch_month"], r["status"]) for r in plan
               if r["status"] not in ("skipped", "landed")]
        raise IngestError(f"run {run_id} cannot land: {bad}")
    todo = [(r["batch_year"], r["batch_month"], r["schema_version"]) for r in plan if r["status"] == "landed"]
    if todo:
        land_periods(spark, layouts_by_version(spark, data_dir), raw_root, todo)
    return plan


def ingest_requested_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan every run of the request table and land what the runs that may land ask for.

    Each run is judged against the raw zone as it is listed; one with an invalid or missing month lands
    nothing. A month that several runs ask for is read and written once, into a fresh raw zone
    under the checkpoint folder. Returns the plan of every run.
    """
    plan = plan_runs(spark, data_dir)
    land_runs(spark, plan.collect(), layouts_by_version(spark, data_dir), work_dir(spark, "raw"))
    return plan.drop("schema_version")


def land_runs(spark: SparkSession, plan_rows: list, layouts: Mapping[str, DataFrame], raw_root: str) -> None:
    """Land the months of all runs that may land, each month once."""
    runs: dict[int, list] = {}
    for r in plan_rows:
        runs.setdefault(r["run_id"], []).append(r)
    todo = {(r["batch_year"], r["batch_month"], r["schema_version"])
            for rows in runs.values() if run_is_landable(rows) for r in rows if r["status"] == "landed"}
    if todo:
        land_periods(spark, layouts, raw_root, sorted(todo))
