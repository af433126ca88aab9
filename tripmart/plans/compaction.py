"""Rewriting the small files of the stored warehouse into few.

Every monthly build leaves one file per task in the fact's period and appends
files, and repeated members, to each dimension. Compaction rewrites only the
periods and dimensions that gain from it. Run it while no other job reads or
writes the warehouse. Replaced files stay in ``warehouse/_compacted-*/old``
until whoever runs the warehouse removes them.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import star
from tripmart.plans.warehouse import FACT, warehouse_path
from tripmart.schema import DIMENSIONS
from tripmart.sources.exchange import exchange_folders, finish_exchange

TARGET_BYTES = 128 << 20
JOBS_AT_ONCE = 16


def data_files(spark: SparkSession, path: str) -> dict[str, tuple[int, int]]:
    """Number and bytes of the data files in each period folder of a table; '' is the table's own folder.

    Lists names and lengths only; no file is opened.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(path)
             .select(F.regexp_extract("path", r"((?:/[^/=]+=[^/]*)*)/[^/]+$", 1).alias("folder"), "length"))
    return {r.folder: (r.files, r.bytes) for r in files.groupBy("folder").agg(F.count("*").alias("files"), F.sum("length").alias("bytes")).collect()}


def _files_for(size: int, target_bytes: int) -> int:
    return max(1, -(-size // target_bytes))


def _compact_periods(spark: SparkSession, root: str, new: str, target_bytes: int) -> list[str]:
    """Write the fact's periods that have more files than they need under ``new``; each task reads and writes about one file."""
    path = warehouse_path(root, FACT)
    wanted = {folder: _files_for(size, target_bytes) for folder, (files, size) in data_files(spark, path).items()
              if files > _files_for(size, target_bytes)}
    with ThreadPoolExecutor(max_workers=JOBS_AT_ONCE) as pool:
        jobs = [pool.submit(spark.read.parquet(path + folder).coalesce(n).write.parquet, f"{new}/{FACT}{folder}") for folder, n in wanted.items()]
    for job in jobs:
        job.result()
    return [FACT + folder for folder in wanted]


def _compact_dimension(spark: SparkSession, root: str, name: str, aside: str, target_bytes: int) -> list[str]:
    """Write a dimension with every member once, if it repeats any or has more files than it needs."""
    path = warehouse_path(root, name)
    stored = spark.read.parquet(path)
    # Distinct members are stored first: only their size tells how many files they need.
    star.consolidate(stored).write.parquet(f"{aside}/members/{name}")
    members = spark.read.schema(stored.schema).parquet(f"{aside}/members/{name}")
    present = sum(files for files, _ in data_files(spark, path).values())
    wanted = min(present, _files_for(sum(size for _, size in data_files(spark, f"{aside}/members/{name}").values()), target_bytes))
    if present == wanted and stored.count() == members.count():
        return []
    members.coalesce(wanted).write.parquet(f"{aside}/new/{name}")
    return [name]


def compact_warehouse(spark: SparkSession, root: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Compact the fact and all dimensions; one row per table with its rows and its files before and after.

    The fact keeps every row in its period, repeats included. A period or
    dimension smaller than ``target_bytes`` ends up in one file. A compaction
    that was stopped is finished first; one that stopped before it exchanged
    any folder has changed nothing.
    """
    home, run = warehouse_path(root, "").rstrip("/"), f"_compacted-{uuid.uuid4().hex[:12]}"
    tables = (*DIMENSIONS, FACT)
    count_files = lambda: {t: sum(files for files, _ in data_files(spark, warehouse_path(root, t)).values()) for t in tables}
    finish_exchange(spark, home)
    before = count_files()
    folders = _compact_periods(spark, root, f"{home}/{run}/new", target_bytes)
    for name in DIMENSIONS:
        folders += _compact_dimension(spark, root, name, f"{home}/{run}", target_bytes)
    exchange_folders(spark, home, run, folders)
    after = count_files()
    rows = [(t, spark.read.parquet(warehouse_path(root, t)).count(), before[t], after[t]) for t in tables]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, files_before bigint, files_after bigint")
