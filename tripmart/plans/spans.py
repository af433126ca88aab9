"""Figures kept per month that answer any span of months without reading trips again.

What a month keeps can be merged with other months: a count, exact sums, a
sketch of its fares that gives quantiles, and a sketch of its routes that counts distinct ones.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.numeric import beyond_decimals, cents, non_cents, total_2dp
from tripmart.plans import warehouse
from tripmart.plans.zones import fact_trips
from tripmart.schema import PERIOD
from tripmart.session import work_dir
from tripmart.sources import lake

FIGURES = "month_figures"
FARE_SKETCH = 2000  # ranks are off by about 0.2%
ROUTE_SKETCH = 14  # counts are off by about 1%


def store_month_figures(fact: DataFrame, root: str, periods: Iterable[tuple[int, int]] | None = None) -> None:
    """Replace the figures of the given periods, by default all that ``fact`` carries; other months' stay."""
    fare = F.when(~F.isnan("fare_amount"), F.col("fare_amount"))
    route = F.concat_ws(">", *[F.coalesce(F.col(c).cast("string"), F.lit("?")) for c in ("PULocationID", "DOLocationID")])
    figures = fact.groupBy(*PERIOD).agg(
        F.count("*").alias("trips"), F.sum(cents("total_amount")).alias("cents"), F.sum(non_cents("total_amount")).alias("other"),
        F.sum(beyond_decimals("total_amount")).alias("large"), F.count(fare).alias("fares"), F.kll_sketch_agg_double(fare, FARE_SKETCH).alias("fare_sketch"),
        F.hll_sketch_agg(route, ROUTE_SKETCH).alias("route_sketch"))
    lake.write_periods(figures, warehouse.warehouse_path(root, FIGURES), periods)


def span_figures(spark: SparkSession, root: str) -> DataFrame:
    """Every span from one stored month to the same or a later one: trips, revenue, median fare and number of routes."""
    months = lake.read_zone(spark, warehouse.warehouse_path(root, FIGURES))
    periods = F.array(*[F.struct(F.lit(y).alias("year"), F.lit(m).alias("month")) for y, m in warehouse.periods_of(spark, months)])
    own = F.struct(F.col("batch_year").alias("year"), F.col("batch_month").alias("month"))
    spans = (months.withColumn("first", F.explode(F.filter(periods.cast("array<struct<year:int,month:int>>"), lambda p: p <= own)))
             .withColumn("last", F.explode(F.filter(periods.cast("array<struct<year:int,month:int>>"), lambda p: p >= own))))
    merged = spans.groupBy("first", "last").agg(
        F.sum("trips").alias("trip_count"), total_2dp(F.sum("cents"), F.sum("other"), F.sum("large")).alias("revenue"),
        F.sum("fares").alias("fares"), F.kll_merge_agg_double("fare_sketch").alias("fare_sketch"), F.hll_union_agg("route_sketch").alias("route_sketch"))
    median = F.when(F.col("fares") > 0, F.kll_sketch_get_quantile_double("fare_sketch", F.lit(0.5)))
    return merged.select(F.col("first.year").alias("first_year"), F.col("first.month").alias("first_month"), F.col("last.year").alias("last_year"),
                         F.col("last.month").alias("last_month"), "trip_count", "revenue", median.alias("approx_median_fare"),
                         F.hll_sketch_estimate("route_sketch").cast("double").alias("approx_routes"))


def month_span_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the figures of every period of the feed, then answer all spans from them."""
    root = work_dir(spark, "spans")
    store_month_figures(fact_trips(spark, data_dir, with_period=True), root)
    return span_figures(spark, root)
