"""Every job with a stated result is compared, row for row, with its DuckDB SQL.

Both sides read the same Parquet tables: Spark through the library, DuckDB
through views named after the tables. Rows are compared as bags, and column
names and order must agree.
"""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from tests.rows import as_bag, data_root
from tripmart.plans import (
    checks, checks_sql, ingest, ingest_sql, reports, reports_sql, warehouse, warehouse_sql, zones, zones_sql,
)

ORACLES = {
    "unify_raw_schemas": (zones.unify_raw_schemas, zones_sql.UNIFY_RAW_SCHEMAS_SQL),
    "scan_raw_month": (zones.scan_raw_month, zones_sql.SCAN_RAW_MONTH_SQL),
    "filter_positive_fare": (zones.filter_positive_fare, zones_sql.FILTER_POSITIVE_FARE_SQL),
    "filter_positive_distance": (zones.filter_positive_distance, zones_sql.FILTER_POSITIVE_DISTANCE_SQL),
    "filter_timestamps_present": (zones.filter_timestamps_present, zones_sql.FILTER_TIMESTAMPS_PRESENT_SQL),
    "filter_chronological": (zones.filter_chronological, zones_sql.FILTER_CHRONOLOGICAL_SQL),
    "filter_period": (zones.filter_period, zones_sql.FILTER_PERIOD_SQL),
    "trip_duration": (zones.trip_duration, zones_sql.TRIP_DURATION_SQL),
    "calendar_features": (zones.calendar_features, zones_sql.CALENDAR_FEATURES_SQL),
    "revenue_per_mile": (zones.revenue_per_mile, zones_sql.REVENUE_PER_MILE_SQL),
    "avg_speed_mph": (zones.avg_speed_mph, zones_sql.AVG_SPEED_MPH_SQL),
    "vendor_decode": (zones.vendor_decode, zones_sql.VENDOR_DECODE_SQL),
    "fact_trip": (zones.fact_trip, zones_sql.FACT_TRIP_SQL),
    "rejected_trip_counts": (zones.rejected_trip_counts, zones_sql.REJECTED_TRIP_COUNTS_SQL),
    "clean_trips": (warehouse.clean_trips, warehouse_sql.CLEAN_TRIPS_SQL),
    "enrich_trips": (warehouse.enrich_trips, warehouse_sql.ENRICH_TRIPS_SQL),
    "build_star_schema": (warehouse.build_star_schema, warehouse_sql.BUILD_STAR_SCHEMA_SQL),
    "scan_stage_month": (warehouse.scan_stage_month, warehouse_sql.SCAN_STAGE_MONTH_SQL),
    "stored_stage_row_counts": (warehouse.stored_stage_row_counts, warehouse_sql.STORED_STAGE_ROW_COUNTS_SQL),
    "rejected_trips_quarantine": (warehouse.rejected_trips_quarantine, warehouse_sql.REJECTED_TRIPS_QUARANTINE_SQL),
    "revenue_by_month": (reports.revenue_by_month, reports_sql.REVENUE_BY_MONTH_SQL),
    "trips_by_month": (reports.trips_by_month, reports_sql.TRIPS_BY_MONTH_SQL),
    "avg_fare_by_weekday": (reports.avg_fare_by_weekday, reports_sql.AVG_FARE_BY_WEEKDAY_SQL),
    "peak_hours": (reports.peak_hours, reports_sql.PEAK_HOURS_SQL),
    "top_pickup_zones": (reports.top_pickup_zones, reports_sql.TOP_PICKUP_ZONES_SQL),
    "fact_vendor_join": (reports.fact_vendor_join, reports_sql.FACT_VENDOR_JOIN_SQL),
    "trips_by_vendor": (reports.trips_by_vendor, reports_sql.TRIPS_BY_VENDOR_SQL),
    "vendor_revenue_by_month": (reports.vendor_revenue_by_month, reports_sql.VENDOR_REVENUE_BY_MONTH_SQL),
    "payment_mix_by_month": (reports.payment_mix_by_month, reports_sql.PAYMENT_MIX_BY_MONTH_SQL),
    "revenue_by_period": (reports.revenue_by_period, reports_sql.REVENUE_BY_PERIOD_SQL),
    "monthly_kpis": (reports.monthly_kpis, reports_sql.MONTHLY_KPIS_SQL),
    "hourly_demand_by_weekday": (reports.hourly_demand_by_weekday, reports_sql.HOURLY_DEMAND_BY_WEEKDAY_SQL),
    "tips_by_payment_type": (reports.tips_by_payment_type, reports_sql.TIPS_BY_PAYMENT_TYPE_SQL),
    "trips_by_location_pair": (reports.trips_by_location_pair, reports_sql.TRIPS_BY_LOCATION_PAIR_SQL),
    "avg_speed_by_hour": (reports.avg_speed_by_hour, reports_sql.AVG_SPEED_BY_HOUR_SQL),
    "feature_summary_by_month": (reports.feature_summary_by_month, reports_sql.FEATURE_SUMMARY_BY_MONTH_SQL),
    "duplicate_raw_rows": (reports.duplicate_raw_rows, reports_sql.DUPLICATE_RAW_ROWS_SQL),
    "resent_trips": (reports.resent_trips, reports_sql.RESENT_TRIPS_SQL),
    "late_arrivals": (reports.late_arrivals, reports_sql.LATE_ARRIVALS_SQL),
    "stage_row_counts": (reports.stage_row_counts, reports_sql.STAGE_ROW_COUNTS_SQL),
    "dim_date": (reports.dim_date, reports_sql.DIM_DATE_SQL),
    "dim_payment": (reports.dim_payment, reports_sql.DIM_PAYMENT_SQL),
    "dim_vendor": (reports.dim_vendor, reports_sql.DIM_VENDOR_SQL),
    "dim_location": (reports.dim_location, reports_sql.DIM_LOCATION_SQL),
    "fact_dimension_integrity": (reports.fact_dimension_integrity, reports_sql.FACT_DIMENSION_INTEGRITY_SQL),
    "trips_under_way": (reports.trips_under_way, reports_sql.TRIPS_UNDER_WAY_SQL),
    "net_refunds": (reports.net_refunds, reports_sql.NET_REFUNDS_SQL),
    "entry_revenue_slice": (reports.entry_revenue_slice, reports_sql.ENTRY_REVENUE_SLICE_SQL),
    "quality_gate": (checks.quality_gate, checks_sql.QUALITY_GATE_SQL),
    "dq_required_columns": (checks.dq_required_columns, checks_sql.DQ_REQUIRED_COLUMNS_SQL),
    "dq_non_empty": (checks.dq_non_empty, checks_sql.DQ_NON_EMPTY_SQL),
    "dq_min_rows": (checks.dq_min_rows, checks_sql.DQ_MIN_ROWS_SQL),
    "dq_null_pickup_pct": (checks.dq_null_pickup_pct, checks_sql.DQ_NULL_PICKUP_PCT_SQL),
    "dq_negative_fare_pct": (checks.dq_negative_fare_pct, checks_sql.DQ_NEGATIVE_FARE_PCT_SQL),
    "dq_year_check": (checks.dq_year_check, checks_sql.DQ_YEAR_CHECK_SQL),
    "validate_run_requests": (ingest.validate_run_requests, ingest_sql.VALIDATE_RUN_REQUESTS_SQL),
    "ingest_requested_months": (ingest.ingest_requested_months, ingest_sql.INGEST_REQUESTED_MONTHS_SQL),
}

SCALES = ("sf0.01", "odd")


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    folder = f"{data_root()}/{request.param}"
    return folder, duckdb_views(folder)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_its_sql(spark, scale, name):
    folder, con = scale
    job, sql = ORACLES[name]
    df = job(spark, folder)
    expected = con.execute(sql)
    assert df.columns == [d[0] for d in expected.description]
    assert as_bag(df.collect()) == as_bag(expected.fetchall())
