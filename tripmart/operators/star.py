"""The star schema: the trip fact and its four dimensions.

Dimensions hold natural keys only and are built by ``distinct`` over the
curated trips, NULL counting as one member. Attributes are derived after the
distinct, so the shuffle carries only the key. ``dim_date`` has one row per
distinct pickup instant, not per day, and no column of the fact links to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.temporal import calendar_columns
from tripmart.functions.vendors import vendor_name
from tripmart.schema import FACT_COLUMNS, PERIOD, PICKUP


def fact_trip(curated: DataFrame, with_period: bool = False) -> DataFrame:
    """The 13 fact columns of every curated trip, repeats kept."""
    cols = list(FACT_COLUMNS) + (list(PERIOD) if with_period else [])
    return curated.select(*cols)


def dim_date_keys(curated: DataFrame, *keep: str) -> DataFrame:
    return curated.select(F.col(PICKUP).alias("pickup_datetime"), *keep).distinct()


def with_date_attributes(keys: DataFrame) -> DataFrame:
    cal = calendar_columns("pickup_datetime", "pickup")
    return keys.withColumns({k: cal[k] for k in ("pickup_month", "pickup_hour", "pickup_weekday")})


def dim_date(curated: DataFrame) -> DataFrame:
    """One row per distinct pickup instant with its month, hour and weekday."""
    return with_date_attributes(dim_date_keys(curated))


def dim_payment(curated: DataFrame, *keep: str) -> DataFrame:
    """Distinct payment codes, unlabelled."""
    return curated.select("payment_type", *keep).distinct()


def dim_vendor(curated: DataFrame, *keep: str) -> DataFrame:
    """Distinct vendor codes with their provider names."""
    return name_vendors(curated.select(F.col("VendorID").alias("vendor_id"), *keep).distinct())


def name_vendors(codes: DataFrame) -> DataFrame:
    """Vendor members from a frame of distinct ``vendor_id`` codes, with their names."""
    return codes.withColumn("vendor_name", vendor_name("vendor_id"))


def dim_location(curated: DataFrame, *keep: str) -> DataFrame:
    """Distinct directed (pickup zone, dropoff zone) pairs."""
    return curated.select(
        F.col("PULocationID").alias("pickup_location_id"),
        F.col("DOLocationID").alias("dropoff_location_id"),
        *keep,
    ).distinct()


DIMENSION_BUILDERS = {
    "dim_date": lambda curated, *keep: with_date_attributes(dim_date_keys(curated, *keep)),
    "dim_payment": dim_payment,
    "dim_vendor": dim_vendor,
    "dim_location": dim_location,
}

DIMENSION_COLUMNS = {
    "dim_date": ("pickup_datetime", "pickup_month", "pickup_hour", "pickup_weekday"),
    "dim_payment": ("payment_type",),
    "dim_vendor": ("vendor_id", "vendor_name"),
    "dim_location": ("pickup_location_id", "dropoff_location_id"),
}

# Fact columns that reference each linked dimension's key columns.
DIMENSION_LINKS = {
    "dim_payment": (("payment_type",), ("payment_type",)),
    "dim_vendor": (("VendorID",), ("vendor_id",)),
    "dim_location": (("PULocationID", "DOLocationID"), ("pickup_location_id", "dropoff_location_id")),
}


def period_members(curated: DataFrame, dimension: str) -> DataFrame:
    """Each period's distinct members of one dimension, without the period columns.

    Used to append members per period built, so stored dimensions may repeat a
    member that occurs in several periods until they are consolidated.
    """
    members = DIMENSION_BUILDERS[dimension](curated, *PERIOD)
    return members.select(*DIMENSION_COLUMNS[dimension])


def consolidate(dimension: DataFrame) -> DataFrame:
    """Whole-row distinct members of an accumulated dimension."""
    return dimension.distinct()


def new_members(batch: DataFrame, stored: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Distinct members of ``batch`` not yet in ``stored``; NULL matches NULL."""
    batch = batch.distinct()
    cond = None
    for k in keys:
        c = batch[k].eqNullSafe(stored[k])
        cond = c if cond is None else cond & c
    return batch.join(stored, cond, "left_anti")
