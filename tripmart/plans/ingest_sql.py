"""Run-request validation and landing plans of :mod:`tripmart.plans.ingest` in DuckDB SQL."""

from __future__ import annotations

VALIDATE_RUN_REQUESTS_SQL = """SELECT request_id, run_id, batch_year, batch_month,
  CASE
    WHEN batch_year IS NULL OR batch_month IS NULL OR batch_month < 1 OR batch_month > 12 THEN 'invalid'
    WHEN row_number() OVER (PARTITION BY run_id, batch_year, batch_month ORDER BY requested_at, request_id) > 1
      THEN 'repeat'
    WHEN NOT EXISTS (SELECT 1 FROM source_files s
                     WHERE s.batch_year = r.batch_year AND s.batch_month = r.batch_month) THEN 'missing'
    WHEN EXISTS (SELECT 1 FROM raw_zone_files z
                 WHERE z.batch_year = r.batch_year AND z.batch_month = r.batch_month AND z.size_bytes > 0) THEN 'skip'
    ELSE 'land'
  END AS verdict
FROM run_requests r"""

INGEST_REQUESTED_MONTHS_SQL = """WITH req AS (SELECT DISTINCT run_id, batch_year, batch_month FROM run_requests),
counts AS (
  SELECT 'v1' AS schema_version, batch_year, batch_month, count(*) AS n FROM yellow_trips GROUP BY 2, 3
  UNION ALL
  SELECT 'v2', batch_year, batch_month, count(*) FROM yellow_trips_drift GROUP BY 2, 3
),
planned AS (
  SELECT r.*, s.schema_version,
    CASE
      WHEN r.batch_year IS NULL OR r.batch_month IS NULL OR r.batch_month < 1 OR r.batch_month > 12 THEN 'invalid'
      WHEN s.schema_version IS NULL THEN 'missing'
      WHEN EXISTS (SELECT 1 FROM raw_zone_files z WHERE z.batch_year = r.batch_year
                   AND z.batch_month = r.batch_month AND z.size_bytes > 0) THEN 'skipped'
      ELSE 'landed'
    END AS status
  FROM req r
  LEFT JOIN (SELECT DISTINCT batch_year, batch_month, schema_version FROM source_files) s
    ON s.batch_year = r.batch_year AND s.batch_month = r.batch_month
)
SELECT p.run_id, p.batch_year, p.batch_month, p.status,
  CAST(CASE WHEN p.status = 'landed' THEN coalesce(c.n, 0) END AS BIGINT) AS source_rows
FROM planned p
LEFT JOIN counts c ON c.schema_version = p.schema_version AND c.batch_year = p.batch_year
  AND c.batch_month = p.batch_month"""
