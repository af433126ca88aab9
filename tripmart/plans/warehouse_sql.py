"""The stored zones of :mod:`tripmart.plans.warehouse` in DuckDB SQL."""

from __future__ import annotations

from tripmart.plans.zones_sql import FACT_COLUMNS_SQL, REJECTED_TRIPS_SQL, ZONES_SQL

CLEAN_TRIPS_SQL = ZONES_SQL + "SELECT * FROM processed"
ENRICH_TRIPS_SQL = ZONES_SQL + "SELECT * FROM curated"
BUILD_STAR_SCHEMA_SQL = ZONES_SQL + f"SELECT {FACT_COLUMNS_SQL}, batch_year, batch_month FROM curated"
SCAN_STAGE_MONTH_SQL = ZONES_SQL + "SELECT * FROM curated WHERE batch_year = 2024 AND batch_month = 2"
REJECTED_TRIPS_QUARANTINE_SQL = REJECTED_TRIPS_SQL

STORED_STAGE_ROW_COUNTS_SQL = ZONES_SQL + """SELECT batch_year, batch_month, 'raw' AS stage, CAST(count(*) AS BIGINT) AS row_count
FROM raw GROUP BY 1, 2
UNION ALL SELECT batch_year, batch_month, 'processed', CAST(count(*) AS BIGINT) FROM processed GROUP BY 1, 2
UNION ALL SELECT batch_year, batch_month, 'curated', CAST(count(*) AS BIGINT) FROM curated GROUP BY 1, 2
UNION ALL SELECT batch_year, batch_month, 'fact', CAST(count(*) AS BIGINT) FROM curated GROUP BY 1, 2"""
