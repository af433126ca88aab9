"""Canonical column names and types of the trip warehouse.

Every zone of the warehouse is described here once, so that readers, writers,
checks and reports agree on names, order and types.
"""

from __future__ import annotations

from pyspark.sql import types as T

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
PERIOD = ("batch_year", "batch_month")

# Raw trips as the monthly feed delivers them, in the canonical types.
RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField(PICKUP, T.TimestampNTZType()),
        T.StructField(DROPOFF, T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
        T.StructField("zone_entry_fee", T.DoubleType()),
        T.StructField("batch_year", T.IntegerType()),
        T.StructField("batch_month", T.IntegerType()),
    ]
)
RAW_COLUMNS = tuple(f.name for f in RAW_TRIP_SCHEMA.fields)

# Source column names that the feed renamed between layouts, mapped to the
# canonical name.
COLUMN_RENAMES = {"airport_fee": "Airport_fee"}

# Columns the quality checker requires in every raw layout.
REQUIRED_COLUMNS = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "trip_distance",
    "fare_amount",
    "total_amount",
    "passenger_count",
    "payment_type",
)
# A full warehouse build also needs these two for the trip fact.
FACT_EXTRA_REQUIRED = ("VendorID", "tip_amount")

# Columns added by each stage.
PROCESSED_EXTRA = (T.StructField("trip_duration_minutes", T.DoubleType()),)
CURATED_EXTRA = (
    T.StructField("pickup_year", T.IntegerType()),
    T.StructField("pickup_month", T.IntegerType()),
    T.StructField("pickup_hour", T.IntegerType()),
    T.StructField("pickup_weekday", T.IntegerType()),
    T.StructField("revenue_per_mile", T.DoubleType()),
    T.StructField("avg_speed_mph", T.DoubleType()),
)
PROCESSED_SCHEMA = T.StructType(list(RAW_TRIP_SCHEMA.fields) + list(PROCESSED_EXTRA))
CURATED_SCHEMA = T.StructType(list(PROCESSED_SCHEMA.fields) + list(CURATED_EXTRA))

# The trip fact: one row per curated trip, in this column order.
FACT_COLUMNS = (
    "VendorID",
    "payment_type",
    "PULocationID",
    "DOLocationID",
    "pickup_month",
    "pickup_hour",
    "pickup_weekday",
    "passenger_count",
    "trip_distance",
    "trip_duration_minutes",
    "fare_amount",
    "tip_amount",
    "total_amount",
)

# Names of the meter providers; every other code, NULL included, is unknown.
VENDOR_NAMES = {1: "Creative Mobile Technologies", 2: "VeriFone Inc"}
UNKNOWN_VENDOR = "Unknown"

DIMENSIONS = ("dim_date", "dim_payment", "dim_vendor", "dim_location")
