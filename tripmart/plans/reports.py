"""Reports over the trips of a feed folder: revenue, demand, features and audits.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame whose
plan runs from the Parquet scans of the raw layouts to the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import analytics, audits, cleaning, expectations, features, flows, integrity, refunds, star
from tripmart.plans.zones import curated_trips, fact_trips, processed_trips, raw_trips
from tripmart.session import checkpoint_dir
from tripmart.sources.raw import read_layouts, unify_layouts


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.revenue_by_month(fact_trips(spark, data_dir))


def trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.trips_by_month(fact_trips(spark, data_dir))


def avg_fare_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.avg_fare_by_weekday(fact_trips(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.peak_hours(fact_trips(spark, data_dir))


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_pickup_zones(fact_trips(spark, data_dir))


def fact_vendor_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact trips with their vendor's name, through the vendor dimension."""
    curated = curated_trips(spark, data_dir)
    return analytics.attach_vendor_name(star.fact_trip(curated), star.dim_vendor(curated))


def trips_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per vendor name.

    The trips are counted per vendor code once and the counts materialized (a
    checkpoint of one row per code); the vendor dimension is named from those
    distinct codes and joined with them, so the trips are scanned once.
    """
    checkpoint_dir(spark)
    per_code = analytics.trips_per_vendor_code(fact_trips(spark, data_dir)).checkpoint(eager=True)
    vendors = star.name_vendors(per_code.select(F.col("VendorID").alias("vendor_id")))
    return analytics.trips_by_vendor_from_counts(per_code, vendors)


def vendor_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per vendor name and month; the trips are scanned once, as in
    :func:`trips_by_vendor`, and the dimension is named from the parts' distinct codes."""
    checkpoint_dir(spark)
    parts = analytics.revenue_parts_per_vendor_code(fact_trips(spark, data_dir)).checkpoint(eager=True)
    vendors = star.name_vendors(parts.select(F.col("VendorID").alias("vendor_id")).distinct())
    return analytics.vendor_revenue_from_parts(parts, vendors)


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.payment_mix_by_month(fact_trips(spark, data_dir))


def revenue_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.revenue_by_period(curated_trips(spark, data_dir))


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_kpis(curated_trips(spark, data_dir))


def tips_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """How tipping differs between card, cash and the other payment codes."""
    return analytics.tips_by_payment_type(fact_trips(spark, data_dir))


def hourly_demand_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hourly_demand_by_weekday(fact_trips(spark, data_dir))


def trips_by_location_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.trips_by_location_pair(fact_trips(spark, data_dir))


def avg_speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.avg_speed_by_hour(curated_trips(spark, data_dir))


def feature_summary_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.feature_summary_by_month(curated_trips(spark, data_dir))


def approx_distinct_pickup_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_pickup_times(curated_trips(spark, data_dir))


def approx_distinct_location_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_location_pairs(curated_trips(spark, data_dir))


def duplicate_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.duplicate_raw_rows(raw_trips(spark, data_dir))


def resent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.resent_trips(raw_trips(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.late_arrivals(raw_trips(spark, data_dir))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.stage_row_counts({
        "raw": raw_trips(spark, data_dir), "processed": processed_trips(spark, data_dir),
        "curated": curated_trips(spark, data_dir), "fact": fact_trips(spark, data_dir, with_period=True)})


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_date(curated_trips(spark, data_dir))


def dim_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_payment(curated_trips(spark, data_dir))


def dim_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_vendor(curated_trips(spark, data_dir))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_location(curated_trips(spark, data_dir))


def fact_dimension_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose keys find no payment, vendor or location member.

    The dimensions here are built from the same curated trips, that is from
    the distinct keys of the fact. The per-key counts are computed in one pass
    and materialized (a checkpoint: one row per distinct key, not per trip);
    the dimensions and the check both read them, so the trips are scanned once.
    """
    fact = fact_trips(spark, data_dir)
    checkpoint_dir(spark)
    keyed = integrity.key_counts(fact).checkpoint(eager=True)
    return integrity.orphan_counts(fact, integrity.members_from_keys(keyed), keyed)


def entry_revenue_slice(spark: SparkSession, data_dir: str,
                        periods: tuple[tuple[int, int], ...] = ((2024, 1), (2024, 2))) -> DataFrame:
    """The default monthly run, January and February 2024, from raw trips to revenue by month."""
    layouts = read_layouts(spark, data_dir, {"v1": "yellow_trips"})
    raw = unify_layouts(layouts)
    wanted = None
    for y, m in periods:
        c = (F.col("batch_year") == y) & (F.col("batch_month") == m)
        wanted = c if wanted is None else wanted | c
    raw = raw.where(wanted)
    fact = star.fact_trip(features.enrich_trips(cleaning.clean_trips(raw)))
    return analytics.revenue_by_month(fact)


def zone_taxi_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.zone_taxi_balance(processed_trips(spark, data_dir))


def route_typical_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.route_typical_trip(processed_trips(spark, data_dir))


def curated_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.curated_preview(curated_trips(spark, data_dir))


def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.trips_under_way(processed_trips(spark, data_dir))


def zone_long_run_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.zone_long_run_share(processed_trips(spark, data_dir))


def audit_new_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return expectations.audit_new_fares(processed_trips(spark, data_dir))


def forecast_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return expectations.forecast_zone_demand(processed_trips(spark, data_dir))


def net_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue without refunded trips, with the refunds that the raw trips hold."""
    return refunds.net_refunds(processed_trips(spark, data_dir), raw_trips(spark, data_dir))
