"""Size checks that decide when a join side may be broadcast.

A side is broadcast only when its size is known to be small: it is first
materialized (a reliable checkpoint in the cluster's checkpoint folder, which
also cuts its lineage) and its rows are counted. A side over the bound is
returned as is, and Spark joins it with a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.session import checkpoint_dir


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows."""
    checkpoint_dir(df.sparkSession)
    materialized = df.checkpoint(eager=True)
    if materialized.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(materialized)
    return materialized
