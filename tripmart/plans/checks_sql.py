"""The quality checks of :mod:`tripmart.plans.checks` in DuckDB SQL."""

from __future__ import annotations

from tripmart.schema import REQUIRED_COLUMNS

_REQUIRED_VALUES = ", ".join(f"('{c}')" for c in REQUIRED_COLUMNS)


def _missing_count_sql(table: str) -> str:
    return (f"(SELECT count(*) FROM (VALUES {_REQUIRED_VALUES}) req(name) WHERE name NOT IN "
            f"(SELECT column_name FROM information_schema.columns WHERE table_name = '{table}'))")


def period_metrics_sql(requested: bool = True, second_layout: bool = True) -> str:
    """A WITH clause defining ``metrics``: one row per checked period."""
    parts = [f"""SELECT batch_year, batch_month, tpep_pickup_datetime, fare_amount, 1 AS w,
    {_missing_count_sql('yellow_trips')} AS missing FROM yellow_trips"""]
    if second_layout:
        parts.append(f"""SELECT batch_year, batch_month, tpep_pickup_datetime, fare_amount, 1,
    {_missing_count_sql('yellow_trips_drift')} FROM yellow_trips_drift""")
    if requested:
        parts.append("""SELECT CAST(batch_year AS INTEGER), CAST(batch_month AS INTEGER), NULL, NULL, 0, 0
  FROM run_requests
  WHERE batch_year IS NOT NULL AND batch_month IS NOT NULL AND batch_month BETWEEN 1 AND 12""")
    rows = "\n  UNION ALL\n  ".join(parts)
    return f"""WITH checked AS (
  {rows}
),
metrics AS (
  SELECT batch_year, batch_month, CAST(sum(w) AS BIGINT) AS row_count, CAST(max(missing) AS INTEGER) AS missing_columns,
    CASE WHEN sum(w) > 0 THEN CAST(100 AS DOUBLE) * count_if(w = 1 AND tpep_pickup_datetime IS NULL) / sum(w) END
      AS null_pickup_pct,
    CASE WHEN sum(w) > 0 THEN CAST(100 AS DOUBLE) * count_if(w = 1 AND fare_amount < 0) / sum(w) END
      AS negative_fare_pct,
    CAST(year(min(tpep_pickup_datetime)) AS INTEGER) AS earliest_year
  FROM checked GROUP BY 1, 2
)
"""


METRICS_SQL = period_metrics_sql()


# Per check: observed value, threshold and status, over the columns of ``metrics``.
CHECK_ROWS_SQL = {
    "required_columns": ("CAST(missing_columns AS DOUBLE)", "CAST(0 AS DOUBLE)",
                         "CASE WHEN missing_columns > 0 THEN 'error' ELSE 'pass' END"),
    "non_empty": ("CAST(row_count AS DOUBLE)", "CAST(1 AS DOUBLE)",
                  "CASE WHEN row_count < 1 THEN 'error' ELSE 'pass' END"),
    "min_rows": ("CAST(row_count AS DOUBLE)", "CAST(100000 AS DOUBLE)",
                 "CASE WHEN row_count < 100000 THEN 'warn' ELSE 'pass' END"),
    "null_pickup_pct": ("null_pickup_pct", "CAST(1.0 AS DOUBLE)",
                        "CASE WHEN null_pickup_pct > 1.0 THEN 'error' ELSE 'pass' END"),
    "negative_fare_pct": ("negative_fare_pct", "CAST(5.0 AS DOUBLE)",
                          "CASE WHEN negative_fare_pct > 5.0 THEN 'error' ELSE 'pass' END"),
    "year_check": ("CAST(earliest_year AS DOUBLE)", "CAST(batch_year AS DOUBLE)",
                   "CASE WHEN earliest_year IS NULL OR earliest_year <> batch_year THEN 'warn' ELSE 'pass' END"),
}


def report_sql(checks: tuple[str, ...]) -> str:
    """One row per period and check, over ``metrics``."""
    return "\nUNION ALL\n".join(
        f"SELECT batch_year, batch_month, '{c}' AS check_name, {CHECK_ROWS_SQL[c][0]} AS observed, "
        f"{CHECK_ROWS_SQL[c][1]} AS threshold, {CHECK_ROWS_SQL[c][2]} AS status FROM metrics"
        for c in checks)


ALL_CHECKS = ("required_columns", "non_empty", "min_rows", "null_pickup_pct", "negative_fare_pct", "year_check")

QUALITY_GATE_SQL = METRICS_SQL + report_sql(ALL_CHECKS)

DQ_NON_EMPTY_SQL = METRICS_SQL + """SELECT batch_year, batch_month, row_count,
  CASE WHEN row_count < 1 THEN 'error' ELSE 'pass' END AS status FROM metrics"""

DQ_MIN_ROWS_SQL = METRICS_SQL + """SELECT batch_year, batch_month, row_count,
  CASE WHEN row_count < 100000 THEN 'warn' ELSE 'pass' END AS status FROM metrics"""

DQ_NULL_PICKUP_PCT_SQL = METRICS_SQL + """SELECT batch_year, batch_month, null_pickup_pct,
  CASE WHEN null_pickup_pct > 1.0 THEN 'error' ELSE 'pass' END AS status FROM metrics"""

DQ_NEGATIVE_FARE_PCT_SQL = METRICS_SQL + """SELECT batch_year, batch_month, negative_fare_pct,
  CASE WHEN negative_fare_pct > 5.0 THEN 'error' ELSE 'pass' END AS status FROM metrics"""

DQ_YEAR_CHECK_SQL = METRICS_SQL + """SELECT batch_year, batch_month, earliest_year,
  CASE WHEN earliest_year IS NULL OR earliest_year <> batch_year THEN 'warn' ELSE 'pass' END AS status
FROM metrics"""


def _required_report_sql(table: str) -> str:
    return f"""SELECT '{table}' AS table_name,
  coalesce(list_sort(list(name)), CAST([] AS VARCHAR[])) AS missing_columns,
  CASE WHEN count(*) > 0 THEN 'error' ELSE 'pass' END AS status
FROM (VALUES {_REQUIRED_VALUES}) req(name)
WHERE name NOT IN (SELECT column_name FROM information_schema.columns WHERE table_name = '{table}')"""


DQ_REQUIRED_COLUMNS_SQL = (_required_report_sql("yellow_trips") + "\nUNION ALL\n"
                           + _required_report_sql("yellow_trips_drift"))
