"""Audits of what the feed delivered: repeats, resends, strays and stage counts.

None of these removes anything; they count. Counting repeats groups by every
column, and Spark's partial aggregation collapses the copies of a row inside
each task before the shuffle, so even a row repeated millions of times costs
one shuffled row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.schema import PERIOD, PICKUP


def duplicate_raw_rows(raw: DataFrame) -> DataFrame:
    """Per period: raw rows, distinct rows over all columns, and the extra copies.

    NULL equals NULL and NaN equals NaN; text compares exactly.
    """
    copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_period = copies.groupBy(*PERIOD).agg(
        F.sum("copies").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return per_period.withColumn("extra_copies", F.col("raw_rows") - F.col("distinct_rows"))


def resent_trips(raw: DataFrame) -> DataFrame:
    """Per period, raw rows whose trip values already arrived in an earlier period.

    Trip values are all columns but the period. Rows are first counted per trip
    values and period, which collapses repeats; a window over the trip values
    then finds the first period they arrived in.
    """
    values = [c for c in raw.columns if c not in PERIOD]
    period_key = F.col("batch_year") * 100 + F.col("batch_month")
    counted = raw.groupBy(*values, *PERIOD).agg(F.count(F.lit(1)).alias("copies"))
    first = F.min(period_key).over(Window.partitionBy(*values))
    flagged = counted.withColumn("resent", period_key > first)
    return flagged.groupBy(*PERIOD).agg(
        F.coalesce(F.sum(F.when(F.col("resent"), F.col("copies"))), F.lit(0)).cast("bigint").alias("resent_rows"))


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Raw rows whose pickup lies outside their batch's month, by batch and pickup month."""
    p = F.col(PICKUP)
    strays = raw.where(p.isNotNull()).select(
        *PERIOD, F.year(p).alias("pickup_year"), F.month(p).alias("pickup_month"))
    strays = strays.where((F.col("pickup_year") != F.col("batch_year"))
                          | (F.col("pickup_month") != F.col("batch_month")))
    return strays.groupBy(*PERIOD, "pickup_year", "pickup_month").agg(F.count(F.lit(1)).alias("rows"))


def stage_row_counts(stages: dict[str, DataFrame]) -> DataFrame:
    """Rows per period at each stage, 0 where a stage lacks a period another one has.

    Each stage is counted by its own rows, so a stage that loses some shows.
    """
    counts = stage_counts_of(stages).groupBy(*PERIOD).agg(
        *[F.coalesce(F.sum(F.when(F.col("stage") == s, F.col("row_count"))), F.lit(0)).alias(s) for s in stages])
    return counts.select(*PERIOD, F.inline(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("row_count")) for s in stages])))


def stage_counts_of(stages: dict[str, DataFrame]) -> DataFrame:
    """Rows per period of each given stage's DataFrame, such as stored zones.

    Counting stored Parquet reads only the period columns, so each stage
    costs a metadata-sized scan.
    """
    parts = [df.groupBy(*PERIOD).agg(F.count(F.lit(1)).alias("row_count")).withColumn("stage", F.lit(name))
             for name, df in stages.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*PERIOD, "stage", "row_count")
