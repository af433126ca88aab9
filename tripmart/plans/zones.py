"""The trip zones of a feed folder as lazy DataFrames: raw, processed, curated, fact.

Each zone is the previous one plus a narrow step, so any report over a zone is
a single Spark plan from the Parquet scans to the answer: Catalyst prunes the
columns the report does not read and pushes the cleaning bounds into the scan.
The functions that take ``(spark, data_dir)`` answer one question each about
the trips stored in ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import cleaning, features, star
from tripmart.sources import raw as raw_source


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw layouts as one table in canonical names and types, every row kept."""
    return raw_source.raw_trips(spark, data_dir)


def processed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_trips(raw_trips(spark, data_dir))


def curated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.enrich_trips(processed_trips(spark, data_dir))


def fact_trips(spark: SparkSession, data_dir: str, with_period: bool = False) -> DataFrame:
    return star.fact_trip(curated_trips(spark, data_dir), with_period)


# Row-level jobs over the raw trips.

def unify_raw_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_trips(spark, data_dir)


def filter_positive_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_positive_fare(raw_trips(spark, data_dir))


def filter_positive_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_positive_distance(raw_trips(spark, data_dir))


def filter_timestamps_present(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_timestamps_present(raw_trips(spark, data_dir))


def filter_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_chronological(raw_trips(spark, data_dir))


def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_period(raw_trips(spark, data_dir))


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.trip_duration(raw_trips(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.calendar_features(raw_trips(spark, data_dir))


def revenue_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.revenue_per_mile_of(raw_trips(spark, data_dir))


def avg_speed_mph(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.avg_speed_of(raw_trips(spark, data_dir))


def vendor_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct vendor code of the raw trips with its provider name."""
    return star.dim_vendor(raw_trips(spark, data_dir))


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return processed_trips(spark, data_dir)


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated_trips(spark, data_dir)


def fact_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_trips(spark, data_dir)


def sample_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.sample_preview(processed_trips(spark, data_dir))


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.rejected_trips(raw_trips(spark, data_dir))


def rejected_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.rejected_trip_counts(raw_trips(spark, data_dir))


def scan_raw_month(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 3) -> DataFrame:
    """One period of the feed as published, by default March 2024."""
    return raw_source.scan_raw_month(spark, data_dir, year, month)
