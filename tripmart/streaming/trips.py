"""Structured Streaming over raw trip files as they arrive.

Raw files land in a folder; a stream reads them with a declared schema (no
inference), applies the same cleaning, enrichment and fact projection as the
batch jobs, and keeps its output current:

* processed rows go to a period-partitioned Parquet sink. The sink's commit
  log and the query's checkpoint make the output exactly-once: after a stop,
  a restart resumes from the last committed batch, losing and doubling
  nothing.
* aggregates (trips per pickup hour, revenue per pickup month, quality checks
  per period, demand per zone and day) keep their state in the checkpoint and are written as complete
  snapshots, in turn to one of two folders, so that :func:`read_snapshot` always finds one
  that no batch is writing. Rewriting the snapshot of a batch that is replayed after a
  failure yields the same table, so these sinks are idempotent too.

No watermark is set: a trip counts however late it arrives. The state is one
row per hour, month or period, so it stays small for any number of trips.

By default queries run with ``availableNow``: each start processes every file
that has arrived, in as many micro-batches as needed, and stops; starting
again with the same checkpoint processes only files that arrived since. Pass
``processing_time`` (such as ``"1 minute"``) to run continuously instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.numeric import exact_sum_2dp
from tripmart.operators import cleaning, features, quality, star
from tripmart.schema import PERIOD, PICKUP, RAW_TRIP_SCHEMA

# Columns and types of the feed's first file layout, declared for streaming reads.
FEED_V1_SCHEMA = T.StructType([f for f in RAW_TRIP_SCHEMA.fields if f.name != "zone_entry_fee"])

STREAM_CHECKS = ("non_empty", "min_rows", "null_pickup_pct", "negative_fare_pct", "year_check")


def read_raw_stream(spark: SparkSession, path: str, schema: T.StructType = FEED_V1_SCHEMA,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw trip files arriving under ``path``, read with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def cleaned(raw_stream: DataFrame) -> DataFrame:
    return cleaning.clean_trips(raw_stream)


def _trigger(writer, processing_time: str | None):
    return writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)


def start_clean_trips(spark: SparkSession, source: str, sink: str, checkpoint: str,
                      processing_time: str | None = None) -> StreamingQuery:
    """Clean arriving files into a period-partitioned Parquet sink, exactly once."""
    out = cleaned(read_raw_stream(spark, source))
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint)
              .partitionBy(*PERIOD))
    return _trigger(writer, processing_time).start(sink)


def read_clean_sink(spark: SparkSession, sink: str) -> DataFrame:
    """Committed rows of the clean sink, in processed-zone column order."""
    columns = [*FEED_V1_SCHEMA.names, "trip_duration_minutes"]
    return spark.read.parquet(sink).select(*columns)


def trips_by_hour(clean: DataFrame) -> DataFrame:
    """Kept trips per one-hour window of the pickup wall clock."""
    w = F.window(PICKUP, "1 hour")
    return (clean.groupBy(w.alias("w")).agg(F.count(F.lit(1)).alias("trip_count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "trip_count"))


def revenue_by_month(clean: DataFrame) -> DataFrame:
    """Trips and revenue (exact, to the cent) per pickup month of the fact."""
    fact = star.fact_trip(features.enrich_trips(clean))
    return fact.groupBy("pickup_month").agg(
        F.count(F.lit(1)).alias("trip_count"), exact_sum_2dp("total_amount").alias("revenue"))


def demand_by_day(clean: DataFrame) -> DataFrame:
    """Kept trips per pickup zone and wall-clock date."""
    return clean.groupBy(F.col("PULocationID").alias("zone_id"), F.to_date(PICKUP).alias("trip_date")).agg(F.count(F.lit(1)).alias("trip_count"))


def demand_shifts(days: DataFrame) -> DataFrame:
    """Each zone's trips on a date next to those seven days before, for every date with any of the two, up to the latest date of all."""
    latest = days.agg(F.max("trip_date")).first()[0]
    now = days.select("zone_id", "trip_date", "trip_count", F.lit(0).cast("long").alias("week_before"))
    then = days.select("zone_id", F.date_add("trip_date", 7).alias("trip_date"), F.lit(0).cast("long"), "trip_count")
    both = now.union(then).groupBy("zone_id", "trip_date").agg(F.sum("trip_count").alias("trip_count"), F.sum("week_before").alias("week_before"))
    return both.where(F.col("trip_date") <= F.lit(latest)).withColumn("shift", F.col("trip_count") - F.col("week_before"))


def quality_metrics(raw_stream: DataFrame) -> DataFrame:
    """Per period: rows, NULL pickups, negative fares and earliest pickup, as trips arrive."""
    rows = raw_stream.select(*PERIOD, PICKUP, "fare_amount", F.lit(1).alias("_weight"), F.lit(0).alias("_missing"))
    return quality.period_metrics(rows)


def _snapshot_writer(path: str, transform=None):
    def write(batch: DataFrame, epoch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{path}/{epoch_id % 2}")
    return write


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete snapshot of an aggregate at ``path``."""
    written = {}
    for side in (0, 1):
        done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{side}/_SUCCESS")
        fs = done.getFileSystem(spark._jsc.hadoopConfiguration())
        if fs.exists(done):
            written[fs.getFileStatus(done).getModificationTime()] = side
    if not written:
        raise FileNotFoundError(f"no snapshot at {path} yet")
    return spark.read.parquet(f"{path}/{written[max(written)]}")


def start_snapshot(agg: DataFrame, path: str, checkpoint: str, transform=None,
                   processing_time: str | None = None) -> StreamingQuery:
    """Keep the complete aggregate at ``path``, rewritten after every micro-batch."""
    writer = (agg.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_snapshot_writer(path, transform)))
    return _trigger(writer, processing_time).start()


def start_trips_by_hour(spark: SparkSession, source: str, path: str, checkpoint: str,
                        processing_time: str | None = None) -> StreamingQuery:
    agg = trips_by_hour(cleaned(read_raw_stream(spark, source)))
    return start_snapshot(agg, path, checkpoint, processing_time=processing_time)


def start_revenue_by_month(spark: SparkSession, source: str, path: str, checkpoint: str,
                           processing_time: str | None = None) -> StreamingQuery:
    agg = revenue_by_month(cleaned(read_raw_stream(spark, source)))
    return start_snapshot(agg, path, checkpoint, processing_time=processing_time)


def start_demand_shifts(spark: SparkSession, source: str, path: str, checkpoint: str,
                        processing_time: str | None = None) -> StreamingQuery:
    """Keep each zone's daily demand against the same weekday one week before up to date, late trips included."""
    return start_snapshot(demand_by_day(cleaned(read_raw_stream(spark, source))), path, checkpoint, demand_shifts, processing_time)


def start_quality_monitor(spark: SparkSession, source: str, path: str, checkpoint: str,
                          thresholds: quality.Thresholds = quality.Thresholds(),
                          processing_time: str | None = None) -> StreamingQuery:
    metrics = quality_metrics(read_raw_stream(spark, source))
    to_report = lambda snapshot: quality.quality_report(snapshot, thresholds, STREAM_CHECKS)
    return start_snapshot(metrics, path, checkpoint, to_report, processing_time)
