"""Revenue and demand reports over the trip fact and the curated trips.

Every report is one aggregation: Spark adds partial aggregates before the
shuffle, so a hot key (an airport zone with a tenth of all pickups, a vendor
with three quarters of the trips) costs no more than one row per task.

Money is summed as exact decimals (:mod:`tripmart.functions.numeric`), so the
figures do not depend on partitioning. Unrounded means and sums are computed
the same way and turned into a double once at the end, for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.numeric import (
    beyond_decimals,
    cents,
    exact_mean,
    exact_mean_2dp,
    exact_sum,
    exact_sum_2dp,
    non_cents,
    total_2dp,
)
from tripmart.operators.sizing import bounded_broadcast


def mean_keeping_nan(c: str) -> Column:
    """Mean of the non-NULL values; NaN when any of them is NaN."""
    x = F.col(c)
    return F.when(F.count_if(F.isnan(x)) > 0, F.lit(float("nan"))).otherwise(exact_mean(c))


def trip_count() -> Column:
    return F.count(F.lit(1)).alias("trip_count")


def revenue_by_month(fact: DataFrame) -> DataFrame:
    """Revenue per pickup month to the cent; the same month of several years merges."""
    return (fact.groupBy("pickup_month")
            .agg(exact_sum_2dp("total_amount").alias("revenue"))
            .orderBy("pickup_month"))


def trips_by_month(fact: DataFrame) -> DataFrame:
    return fact.groupBy("pickup_month").agg(trip_count()).orderBy("pickup_month")


def avg_fare_by_weekday(fact: DataFrame) -> DataFrame:
    """Mean fare per pickup weekday (1 = Sunday) to the cent."""
    return (fact.groupBy("pickup_weekday")
            .agg(exact_mean_2dp("fare_amount").alias("avg_fare"))
            .orderBy("pickup_weekday"))


def top_counts(df: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` values of ``key`` with most rows, ties by key ascending, NULL last."""
    counts = df.groupBy(key).agg(trip_count())
    return counts.orderBy(F.col("trip_count").desc(), F.col(key).asc_nulls_last()).limit(k)


def peak_hours(fact: DataFrame, k: int = 5) -> DataFrame:
    return top_counts(fact, "pickup_hour", k)


def top_pickup_zones(fact: DataFrame, k: int = 10) -> DataFrame:
    return top_counts(fact, "PULocationID", k)


def attach_vendor_name(fact: DataFrame, vendors: DataFrame, max_broadcast_rows: int = 100_000) -> DataFrame:
    """Inner join of the fact with the vendor dimension on ``VendorID = vendor_id``.

    A NULL vendor matches nothing, so those trips drop out. The dimension is
    broadcast only after its row count is checked against ``max_broadcast_rows``;
    a larger one is joined with a shuffle.
    """
    vendors = bounded_broadcast(vendors.select("vendor_id", "vendor_name"), max_broadcast_rows)
    joined = fact.join(vendors, fact["VendorID"] == vendors["vendor_id"], "inner")
    return joined.drop("vendor_id")


def trips_per_vendor_code(fact: DataFrame) -> DataFrame:
    return fact.groupBy("VendorID").agg(F.count(F.lit(1)).alias("trips"))


def trips_by_vendor(fact: DataFrame, vendors: DataFrame) -> DataFrame:
    """Trips per vendor name, most first; every unnamed code merges under 'Unknown'.

    The same result as counting the rows of :func:`attach_vendor_name`, but
    the fact is first counted per vendor code, so the join with the dimension
    sees one row per code instead of one per trip, and nothing is broadcast.
    """
    return trips_by_vendor_from_counts(trips_per_vendor_code(fact), vendors)


def trips_by_vendor_from_counts(per_code: DataFrame, vendors: DataFrame) -> DataFrame:
    """:func:`trips_by_vendor` from per-code counts (``VendorID``, ``trips``)."""
    named = per_code.join(vendors, per_code["VendorID"] == vendors["vendor_id"], "inner")
    return (named.groupBy("vendor_name").agg(F.sum("trips").alias("trip_count"))
            .orderBy(F.col("trip_count").desc()))


def vendor_revenue_by_month(fact: DataFrame, vendors: DataFrame) -> DataFrame:
    """Trips and revenue per vendor name and pickup month, through the vendor dimension.

    Counts and exact sums (whole cents and the decimal remainder, see
    :mod:`tripmart.functions.numeric`) are taken per (vendor code, month)
    before the join and added up per name after it; exact sums make that
    regrouping lossless.
    """
    return vendor_revenue_from_parts(revenue_parts_per_vendor_code(fact), vendors)


def revenue_parts_per_vendor_code(fact: DataFrame) -> DataFrame:
    """Per (vendor code, pickup month): trips, whole-cent total and decimal remainder of total_amount."""
    return fact.groupBy("VendorID", "pickup_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(cents("total_amount")).alias("cents"),
        F.sum(non_cents("total_amount")).alias("other"),
        F.sum(beyond_decimals("total_amount")).alias("large"))


def vendor_revenue_from_parts(per_code: DataFrame, vendors: DataFrame) -> DataFrame:
    """:func:`vendor_revenue_by_month` from :func:`revenue_parts_per_vendor_code`."""
    named = per_code.join(vendors, per_code["VendorID"] == vendors["vendor_id"], "inner")
    return named.groupBy("vendor_name", "pickup_month").agg(
        F.sum("trips").alias("trip_count"),
        total_2dp(F.sum("cents"), F.sum("other"), F.sum("large")).alias("revenue"))


def payment_mix_by_month(fact: DataFrame) -> DataFrame:
    return fact.groupBy("pickup_month", "payment_type").agg(
        trip_count(), exact_sum_2dp("total_amount").alias("revenue"))


def revenue_by_period(curated: DataFrame) -> DataFrame:
    """Trips and revenue per pickup year and month, years kept apart."""
    return curated.groupBy("pickup_year", "pickup_month").agg(
        trip_count(), exact_sum_2dp("total_amount").alias("revenue"))


def monthly_kpis(curated: DataFrame) -> DataFrame:
    return curated.groupBy("pickup_year", "pickup_month").agg(
        trip_count(),
        exact_sum("total_amount").alias("revenue"),
        exact_mean("fare_amount").alias("avg_fare"),
        exact_mean("trip_distance").alias("avg_distance"),
        # Durations are whole seconds, so their sum is exact as a bigint.
        F.try_divide(F.sum(F.round(F.col("trip_duration_minutes") * 60).cast("long")).cast("double"),
                     60 * F.count("trip_duration_minutes")).alias("avg_duration_minutes"),
        exact_mean("avg_speed_mph").alias("avg_speed_mph"),
    )


def tips_by_payment_type(fact: DataFrame) -> DataFrame:
    """Per payment code: trips, total tips and mean tip, to the cent (exact decimals)."""
    return fact.groupBy("payment_type").agg(
        trip_count(),
        exact_sum_2dp("tip_amount").alias("tips"),
        exact_mean_2dp("tip_amount").alias("avg_tip"),
    )


def hourly_demand_by_weekday(fact: DataFrame) -> DataFrame:
    return fact.groupBy("pickup_weekday", "pickup_hour").agg(trip_count())


def trips_by_location_pair(fact: DataFrame) -> DataFrame:
    return fact.groupBy("PULocationID", "DOLocationID").agg(
        trip_count(), exact_sum("total_amount").alias("revenue"))


def avg_speed_by_hour(curated: DataFrame) -> DataFrame:
    """Mean of the rounded speeds per pickup hour, over trips that have one."""
    return curated.groupBy("pickup_hour").agg(
        F.count("avg_speed_mph").alias("trips_with_speed"),
        mean_keeping_nan("avg_speed_mph").alias("avg_speed_mph"),
    )


def feature_summary_by_month(curated: DataFrame) -> DataFrame:
    return curated.groupBy("pickup_year", "pickup_month").agg(
        exact_mean("revenue_per_mile").alias("avg_revenue_per_mile"),
        F.count_if(F.col("avg_speed_mph").isNull()).alias("null_speed_rows"),
    )


def approx_distinct_pickup_times(curated: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per pickup month, an estimate (HyperLogLog++) of distinct pickup instants."""
    return curated.groupBy("pickup_month").agg(
        F.approx_count_distinct("tpep_pickup_datetime", rsd).cast(T.DoubleType()).alias("approx_distinct"))


def approx_distinct_location_pairs(curated: DataFrame, rsd: float = 0.01) -> DataFrame:
    """An estimate of distinct directed zone pairs; a NULL zone is one value."""
    # Hashes skip NULLs, so which of the two is missing is part of the pair.
    pair = F.struct("PULocationID", F.isnull("PULocationID"), "DOLocationID", F.isnull("DOLocationID"))
    return curated.agg(F.approx_count_distinct(pair, rsd).cast(T.DoubleType()).alias("approx_pairs"))


def zone_taxi_balance(processed: DataFrame) -> DataFrame:
    """Per zone and hour of the day: trips starting and ending there, and how many more end than start."""
    ends = F.array(F.struct(F.col("PULocationID").alias("zone_id"), F.hour("tpep_pickup_datetime").alias("hour"), F.lit(1).alias("starts")),
                   F.struct(F.col("DOLocationID").alias("zone_id"), F.hour("tpep_dropoff_datetime").alias("hour"), F.lit(0).alias("starts")))
    counts = processed.select(F.inline(ends)).groupBy("zone_id", "hour").agg(
        F.sum("starts").cast("long").alias("pickups"), F.sum(1 - F.col("starts")).cast("long").alias("dropoffs"))
    return counts.withColumn("surplus", F.col("dropoffs") - F.col("pickups"))


def route_typical_trip(processed: DataFrame) -> DataFrame:
    """Median and 90th percentile of duration and fare per directed zone pair, always values that occur.

    NaN fares are left out. Equal values are counted together before the
    shuffle, so a route with very many trips costs its distinct values only.
    """
    measure = lambda p, x: F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY {x})")
    fare = "CASE WHEN NOT isnan(fare_amount) THEN fare_amount END"
    return processed.groupBy("PULocationID", "DOLocationID").agg(
        trip_count(), measure(0.5, "trip_duration_minutes").alias("median_minutes"), measure(0.9, "trip_duration_minutes").alias("p90_minutes"),
        measure(0.5, fare).alias("median_fare"), measure(0.9, fare).alias("p90_fare"))


def curated_preview(curated: DataFrame, n: int = 5) -> DataFrame:
    """A few curated trips with their derived features."""
    return curated.select("tpep_pickup_datetime", "fare_amount", "trip_distance", "trip_duration_minutes", "pickup_hour", "pickup_weekday",
                          "revenue_per_mile", "avg_speed_mph").limit(n)
