"""One run of requested months, end to end, in one Spark session.

Stages, in order: validate the requests, land the months the raw zone lacks,
gate the landed raw rows on the quality checks, then clean, enrich and model
all requested months together, and publish when a target is given. Any error
fails the whole run, and a run that fails before modelling writes no
processed, curated or warehouse data.

Every stage replaces exactly the periods it handles and the landing log only
records committed landings, so a stopped run is resumed by running it again
with the same arguments; the finished warehouse is the same as that of an
uninterrupted run, and running it once more changes nothing.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.operators import quality
from tripmart.plans import ingest, warehouse
from tripmart.schema import FACT_EXTRA_REQUIRED, REQUIRED_COLUMNS
from tripmart.sources.raw import read_table, unify_layouts

log = logging.getLogger(__name__)

REPORT_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("batch_year", T.IntegerType()),
    T.StructField("batch_month", T.IntegerType()),
    T.StructField("landing", T.StringType()),
    T.StructField("gate", T.StringType()),
    T.StructField("run_ok", T.BooleanType()),
    T.StructField("fact_rows", T.LongType()),
])

# Every stage of a run, in order; ``on_stage`` hears each name once its work is committed.
STAGES = ("validated", "landed", "gated", "processed", "curated", "modeled", "published")


class BackfillFailed(RuntimeError):
    """The run failed; ``report`` holds one row per requested month."""

    def __init__(self, message: str, report: list[dict]):
        super().__init__(message)
        self.report = report


def raw_root(root: str) -> str:
    return f"{root.rstrip('/')}/raw"


def run_backfill(spark: SparkSession, data_dir: str, root: str, run_id: int,
                 thresholds: quality.Thresholds = quality.Thresholds(),
                 publish: Callable[[SparkSession, str], object] | None = None,
                 on_stage: Callable[[str], None] | None = None,
                 enforce_quality: bool = True, listed_under: str | None = None) -> list[dict]:
    """Run one request of months from the feed in ``data_dir`` into the warehouse at ``root``.

    Returns one row per distinct requested month: landing status, worst
    quality status, whether the run succeeded and the fact rows stored.
    Raises :class:`BackfillFailed`, carrying the same rows, when it did not.
    ``publish`` is called with the session and ``root`` once the warehouse is built.
    With ``enforce_quality`` off, failed quality checks are logged and
    reported but do not stop the run. Months that the feed's listing shows as landed elsewhere are read
    there; the listing's paths are relative to ``listed_under``, by default the feed folder.
    """
    hook = on_stage or (lambda stage: None)
    zone = raw_root(root)
    plan = [r.asDict() for r in ingest.plan_runs(spark, data_dir, zone).where(F.col("run_id") == run_id).collect()]
    report = {(r["batch_year"], r["batch_month"]): {
        "run_id": run_id, "batch_year": r["batch_year"], "batch_month": r["batch_month"],
        "landing": r["status"], "gate": None, "run_ok": False, "fact_rows": None} for r in plan}
    rows = lambda: [report[k] for k in sorted(report, key=lambda p: (p[0] is None, p[0] or 0, p[1] is None, p[1] or 0))]
    if not plan:
        raise BackfillFailed(f"run {run_id} requested nothing", [])
    if not ingest.run_is_landable(plan):
        raise BackfillFailed(f"run {run_id} has invalid or unpublished months", rows())
    hook("validated")

    todo = [(r["batch_year"], r["batch_month"], r["schema_version"]) for r in plan if r["status"] == "landed"]
    if todo:
        ingest.land_periods(spark, ingest.layouts_by_version(spark, data_dir), zone, todo)
    hook("landed")

    periods = [(r["batch_year"], r["batch_month"], r["schema_version"]) for r in plan]
    layouts = ingest.read_landed(spark, zone, periods, read_table(spark, data_dir, "raw_zone_files"), listed_under or data_dir)
    requested = spark.createDataFrame([(y, m) for y, m, _ in periods], "batch_year int, batch_month int")
    metrics = quality.period_metrics(quality.checked_rows(layouts, requested, thresholds.required))
    checks = quality.quality_report(metrics, thresholds).collect()
    for c in checks:
        entry = report.get((c["batch_year"], c["batch_month"]))
        if entry is not None and (entry["gate"] is None
                                  or quality.STATUS_RANK[c["status"]] > quality.STATUS_RANK[entry["gate"]]):
            entry["gate"] = c["status"]
    try:
        quality.enforce_gate(checks)
    except quality.QualityGateError as e:
        if enforce_quality:
            raise BackfillFailed(f"run {run_id} stopped by the quality gate: {e}", rows()) from e
        log.warning("run %s continues past a failed quality gate: %s", run_id, e)
    hook("gated")

    raw = unify_layouts(layouts, REQUIRED_COLUMNS + FACT_EXTRA_REQUIRED)
    warehouse.build_periods(raw, root, [(y, m) for y, m, _ in periods], on_stage=hook)
    fact = warehouse.read_fact(spark, root, [(y, m) for y, m, _ in periods])
    counts = {(r["batch_year"], r["batch_month"]): r["row_count"]
              for r in warehouse.period_row_counts(fact).collect()}
    if publish is not None:
        publish(spark, root)
    hook("published")
    for key, entry in report.items():
        entry["run_ok"] = True
        entry["fact_rows"] = counts.get(key, 0)
    return rows()


def report_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[f.name] for f in REPORT_SCHEMA.fields) for r in rows], REPORT_SCHEMA)
