"""Column expressions over pickup and dropoff wall-clock times.

Trip times are ``timestamp_ntz`` values: wall-clock readings without a zone.
Every expression here works on the wall clock, so a daylight-saving change
never stretches or shrinks a trip, whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.schema import DROPOFF, PICKUP


def trip_duration_minutes(pickup: str = PICKUP, dropoff: str = DROPOFF) -> Column:
    """Minutes between two meter readings, from whole seconds.

    Each reading loses its fraction of a second before the subtraction, so
    08:00:00.9 to 08:00:01.1 is one second (1/60 minute) and 08:00:00.1 to
    08:00:00.9 is zero. The result is unrounded, negative when the dropoff
    comes first, and NULL when either reading is NULL.
    """
    return F.expr(trip_duration_minutes_sql(pickup, dropoff))


def trip_duration_minutes_sql(pickup: str = PICKUP, dropoff: str = DROPOFF) -> str:
    """:func:`trip_duration_minutes` as Spark SQL text."""
    return f"(unix_timestamp(`{dropoff}`) - unix_timestamp(`{pickup}`)) / 60"


def calendar_sql(ts: str = PICKUP, prefix: str = "pickup") -> dict[str, str]:
    """Year, month (1-12), hour (0-23) and weekday (1 = Sunday .. 7 = Saturday), as SQL text."""
    return {
        f"{prefix}_year": f"year(`{ts}`)",
        f"{prefix}_month": f"month(`{ts}`)",
        f"{prefix}_hour": f"hour(`{ts}`)",
        f"{prefix}_weekday": f"dayofweek(`{ts}`)",
    }


def calendar_columns(ts: str = PICKUP, prefix: str = "pickup") -> dict[str, Column]:
    return {name: F.expr(sql) for name, sql in calendar_sql(ts, prefix).items()}


def in_period_sql(ts: str, year: str, month: str) -> str:
    """True when the wall-clock year and month of ``ts`` equal the given period, as SQL text."""
    return f"year(`{ts}`) = `{year}` AND month(`{ts}`) = `{month}`"
