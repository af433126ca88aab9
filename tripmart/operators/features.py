"""Enriching processed trips into the curated zone.

Adds the pickup calendar (year, month, hour, weekday with 1 = Sunday), fare per
mile and average speed. It is one projection: the row count never changes and
no data moves between partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.temporal import calendar_columns, calendar_sql, trip_duration_minutes
from tripmart.schema import DROPOFF, PICKUP


def revenue_per_mile_sql(fare: str = "fare_amount", distance: str = "trip_distance") -> str:
    """Fare per metered mile to 2 places; NULL for a zero or NULL distance."""
    return f"round(try_divide(`{fare}`, `{distance}`), 2)"


def avg_speed_mph_sql(distance: str = "trip_distance", minutes: str = "trip_duration_minutes") -> str:
    """Miles per hour to 2 places when the trip lasted more than 0 minutes, else NULL.

    Divided in this order: distance / (minutes / 60).
    """
    return f"round(CASE WHEN `{minutes}` > 0 THEN `{distance}` / (`{minutes}` / 60) END, 2)"


def revenue_per_mile(fare: str = "fare_amount", distance: str = "trip_distance") -> Column:
    return F.expr(revenue_per_mile_sql(fare, distance))


def avg_speed_mph(distance: str = "trip_distance", minutes: str = "trip_duration_minutes") -> Column:
    return F.expr(avg_speed_mph_sql(distance, minutes))


def feature_sql() -> dict[str, str]:
    sql = calendar_sql(PICKUP, "pickup")
    sql["revenue_per_mile"] = revenue_per_mile_sql()
    sql["avg_speed_mph"] = avg_speed_mph_sql()
    return sql


def feature_columns() -> dict[str, Column]:
    return {name: F.expr(sql) for name, sql in feature_sql().items()}


def enrich_trips(processed: DataFrame) -> DataFrame:
    """Processed trips plus calendar fields, ``revenue_per_mile`` and ``avg_speed_mph``."""
    return processed.selectExpr("*", *[f"{sql} AS {name}" for name, sql in feature_sql().items()])


def trip_duration(raw: DataFrame) -> DataFrame:
    """Each raw trip's duration in minutes, repeats kept."""
    return raw.select(PICKUP, DROPOFF, trip_duration_minutes().alias("trip_duration_minutes"))


def calendar_features(raw: DataFrame) -> DataFrame:
    """Pickup year, month, hour and weekday of each raw trip."""
    return raw.select(PICKUP, *[c.alias(n) for n, c in calendar_columns(PICKUP, "pickup").items()])


def revenue_per_mile_of(raw: DataFrame) -> DataFrame:
    """Fare per mile of each raw trip, with its inputs."""
    return raw.select("fare_amount", "trip_distance", revenue_per_mile().alias("revenue_per_mile"))


def avg_speed_of(raw: DataFrame) -> DataFrame:
    """Average speed of each raw trip, with its inputs."""
    with_minutes = raw.select("trip_distance", trip_duration_minutes().alias("trip_duration_minutes"))
    return with_minutes.withColumn("avg_speed_mph", avg_speed_mph())
