"""Cleaning raw trips into the processed zone.

A raw row is kept when it passes five rules, checked in this order:

1. ``fare_not_positive``: ``fare_amount > 0``
2. ``distance_not_positive``: ``trip_distance > 0``
3. ``timestamp_missing``: both meter readings present
4. ``not_chronological``: dropoff strictly after pickup
5. ``outside_period``: the pickup's wall-clock year and month equal the batch's

A NULL fails every comparison, and NaN compares greater than any number, so a
NaN fare or distance passes. Every rule is a plain column predicate, so the
whole clean step is one filter and one projection with no shuffle, and the
fare and distance bounds are pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.temporal import in_period_sql, trip_duration_minutes
from tripmart.schema import DROPOFF, PICKUP


# The cleaning rules, in the order they are checked: the name a row that breaks
# a rule is tagged with, and the rule as a Spark SQL predicate.
RULES = (
    ("fare_not_positive", "fare_amount > 0"),
    ("distance_not_positive", "trip_distance > 0"),
    ("timestamp_missing", f"{PICKUP} IS NOT NULL AND {DROPOFF} IS NOT NULL"),
    ("not_chronological", f"{DROPOFF} > {PICKUP}"),
    ("outside_period", in_period_sql(PICKUP, "batch_year", "batch_month")),
)
RULE_NAMES = tuple(name for name, _ in RULES)
_RULE = dict(RULES)


def positive_fare() -> Column:
    return F.expr(_RULE["fare_not_positive"])


def positive_distance() -> Column:
    return F.expr(_RULE["distance_not_positive"])


def timestamps_present() -> Column:
    return F.expr(_RULE["timestamp_missing"])


def chronological() -> Column:
    return F.expr(_RULE["not_chronological"])


def within_batch_period() -> Column:
    return F.expr(_RULE["outside_period"])


def filter_positive_fare(raw: DataFrame) -> DataFrame:
    return raw.where(positive_fare())


def filter_positive_distance(raw: DataFrame) -> DataFrame:
    return raw.where(positive_distance())


def filter_timestamps_present(raw: DataFrame) -> DataFrame:
    return raw.where(timestamps_present())


def filter_chronological(raw: DataFrame) -> DataFrame:
    return raw.where(chronological())


def filter_period(raw: DataFrame) -> DataFrame:
    return raw.where(within_batch_period())


def valid_trip() -> Column:
    """The conjunction of all rules; NULL (unknown) where a rule is NULL."""
    return F.expr(" AND ".join(f"({rule})" for _, rule in RULES))


def is_valid_trip() -> Column:
    """True or false for every row, NULL counting as a broken rule."""
    return F.coalesce(valid_trip(), F.lit(False))


def first_broken_rule() -> Column:
    """Name of the first rule a row breaks, or NULL for a row cleaning keeps."""
    cases = " ".join(f"WHEN NOT coalesce(({rule}), false) THEN '{name}'" for name, rule in RULES)
    return F.expr(f"CASE {cases} END")


def clean_trips(raw: DataFrame) -> DataFrame:
    """Valid raw trips with ``trip_duration_minutes`` added; every column kept."""
    return raw.where(valid_trip()).withColumn("trip_duration_minutes", trip_duration_minutes())


def rejected_trips(raw: DataFrame) -> DataFrame:
    """The rows cleaning drops, unchanged, tagged with ``reject_rule``."""
    tagged = raw.withColumn("reject_rule", first_broken_rule())
    return tagged.where(F.col("reject_rule").isNotNull())


def rejected_trip_counts(raw: DataFrame) -> DataFrame:
    """Per period and rule, how many raw rows cleaning drops for that rule first.

    One aggregation over the raw rows gives every rule's count per period;
    the counts are then unpivoted, so all five rules appear for every period,
    0 included, without a join.
    """
    rule = first_broken_rule()
    counts = raw.groupBy("batch_year", "batch_month").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        *[F.count_if(rule == F.lit(name)).alias(name) for name in RULE_NAMES],
    )
    return counts.select(
        "batch_year",
        "batch_month",
        F.inline(F.array(*[
            F.struct(F.lit(name).alias("rule"), F.col(name).alias("rejected_rows")) for name in RULE_NAMES
        ])),
        "raw_rows",
    )


def sample_preview(processed: DataFrame, n: int = 5) -> DataFrame:
    """A quick look at ``n`` cleaned trips: times, fare, distance and duration."""
    cols = [PICKUP, DROPOFF, "fare_amount", "trip_distance", "trip_duration_minutes"]
    return processed.select(*cols).limit(n)
