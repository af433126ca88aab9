"""Command line: build months, run one stage of them, publish the warehouse, or print one report.

    python -m tripmart backfill --feed FEED --root WAREHOUSE --run-id 42 [--jdbc-url URL ...]
    python -m tripmart months --files FILES --root WAREHOUSE --months 2024-01 2024-02 [--jdbc-url URL ...]
    python -m tripmart stage clean --root WAREHOUSE --months 2024-01
    python -m tripmart stage ingest --files FILES --root WAREHOUSE --months 2024-01 [--reissued]
    python -m tripmart compact --root WAREHOUSE
    python -m tripmart publish --root WAREHOUSE --jdbc-url URL ...
    python -m tripmart report revenue_by_month --feed FEED

A command that fails ends with status 1. The session comes from the environment (spark-submit settings or defaults);
a cluster must set ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from tripmart.plans import backfill, checks, compaction, deliveries, publish, reports, stages
from tripmart.session import RECOMMENDED_CONF
from tripmart.sources.jdbc import JdbcTarget


def _report_names() -> list[str]:
    names = [n for n in dir(reports) if not n.startswith("_") and callable(getattr(reports, n))]
    return sorted(n for n in names if getattr(getattr(reports, n), "__module__", "") == reports.__name__)


def _month(text: str) -> tuple[int, int]:
    """2024-01 or 2024-1."""
    year, month = text.split("-")
    if not 1 <= int(month) <= 12:
        raise ValueError(text)
    return int(year), int(month)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripmart")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("backfill", help="land, check, clean, enrich and model one run's months")
    run.add_argument("--feed", required=True, help="folder holding the feed's tables")
    run.add_argument("--run-id", required=True, type=int)
    run.add_argument("--skip-quality-gate", action="store_true", help="log failed checks instead of stopping")
    months = sub.add_parser("months", help="land, clean, enrich and model a list of months")
    months.add_argument("--files", required=True, help="folder holding one folder per month, such as 2024/03")
    stage = sub.add_parser("stage", help="run a single stage for chosen months")
    stage.add_argument("name", choices=list(stages.STAGES))
    stage.add_argument("--files", help="folder holding the monthly files, for ingest")
    stage.add_argument("--reissued", action="store_true", help="land months again whose files the feed has replaced")
    for command in (months, stage):
        command.add_argument("--months", required=True, nargs="+", type=_month, metavar="YEAR-MONTH")
    publish_ = sub.add_parser("publish", help="copy the whole warehouse to a database")
    compact = sub.add_parser("compact", help="rewrite the warehouse's small files into few")
    for command in (run, months, stage, publish_, compact):
        command.add_argument("--root", required=True, help="warehouse root folder")
    for command in (run, months, publish_):
        command.add_argument("--jdbc-url", required=command is publish_, help="the database to publish the warehouse to")
        command.add_argument("--jdbc-user")
        command.add_argument("--jdbc-password")
        command.add_argument("--jdbc-driver")
    rep = sub.add_parser("report", help="print one report over the feed")
    rep.add_argument("name", choices=_report_names() + ["quality_gate"])
    rep.add_argument("--feed", required=True)
    return parser


def _publisher(args: argparse.Namespace):
    if not getattr(args, "jdbc_url", None):
        return None
    props = {k: v for k, v in (("user", args.jdbc_user), ("password", args.jdbc_password), ("driver", args.jdbc_driver)) if v}
    target = JdbcTarget(url=args.jdbc_url, properties=props)
    return lambda session, root: publish.publish_warehouse(session, root, target)


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    builder = SparkSession.builder.appName(f"tripmart-{args.command}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()

    if args.command == "report":
        job = checks.quality_gate if args.name == "quality_gate" else getattr(reports, args.name)
        job(spark, args.feed).show(1000, truncate=False)
        return 0
    if args.command == "compact":
        compaction.compact_warehouse(spark, args.root).show(truncate=False)
        return 0
    if args.command == "publish":
        _publisher(args)(spark, args.root).show(truncate=False)
        return 0
    if args.command == "backfill":
        return _backfill(spark, args)
    try:
        if args.command == "months":
            deliveries.backfill_months(spark, args.files, args.root, args.months, publish=_publisher(args))
            rows = stages.stored_rows(spark, "star_schema", args.root, sorted(set(args.months)))
        else:
            rows = stages.run_stage(spark, args.name, args.root, args.months, args.files, args.reissued)
    except (FileNotFoundError, ValueError, stages.StageOrderError) as failed:
        print(str(failed), file=sys.stderr)
        return 1
    for (year, month), n in rows.items():
        print(json.dumps({"month": f"{year}-{month:02d}", "stored_rows": n}))
    return 0


def _backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    try:
        rows = backfill.run_backfill(spark, args.feed, args.root, args.run_id, publish=_publisher(args),
                                     enforce_quality=not args.skip_quality_gate)
        status = 0
    except backfill.BackfillFailed as failed:
        rows, status = failed.report, 1
        print(str(failed), file=sys.stderr)
    for r in rows:
        print(json.dumps(r))
    return status


if __name__ == "__main__":
    sys.exit(main())
