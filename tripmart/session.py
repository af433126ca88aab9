"""Session settings and the shared work folder of a job.

The library never creates its own session; callers pass one in. Folders a job
writes for its own use live under the cluster's checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Settings a trip-warehouse session should carry; callers add their own. Writes
# that replace periods set dynamic partition overwrite themselves, per write.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder, as the session names it.

    Without one (``spark.checkpoint.dir``), a folder beside the session's
    tables under ``spark.sql.warehouse.dir`` is used, which executors share too.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        named = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(named or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return sc.getCheckpointDir().rstrip("/")


_named: ContextVar[list[str] | None] = ContextVar("named work folders", default=None)


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint folder for one run of a job."""
    path = f"{checkpoint_dir(spark)}/tripmart-{label}-{uuid.uuid4().hex[:12]}"
    if _named.get() is not None:
        _named.get().append(path)
    return path


@contextmanager
def passing_work_dirs(spark: SparkSession) -> Iterator[None]:
    """Removes the folders that ``work_dir`` names inside, at the end. What reads them must be stored by then."""
    outer = _named.set([])
    try:
        yield
    finally:
        paths = _named.get()
        _named.reset(outer)
        for path in paths:
            remove_work_dir(spark, path)


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``work_dir`` named in this session, once its job's results are no longer read."""
    if not path.startswith(f"{checkpoint_dir(spark)}/tripmart-"):
        raise ValueError(f"{path} is not a work folder of this session")
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
