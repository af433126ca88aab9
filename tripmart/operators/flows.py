"""How trips follow each other through the city: how many are under way at once, and where taxis end up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripmart.schema import DROPOFF, PICKUP
from tripmart.session import checkpoint_dir

HOUR = 3_600_000_000  # microseconds


def trips_under_way(processed: DataFrame) -> DataFrame:
    """Per wall-clock hour in which a trip starts: the most trips under way at one instant, and their mean number.

    A trip is under way from its pickup up to, not including, its dropoff, to the microsecond. Nothing is
    expanded by hour, so a trip of many days costs two events like any other. Events of one
    instant are added up first; then one running total goes over the hours, and one over the instants within each hour.
    """
    events = processed.select(F.inline(F.array(
        F.struct(F.col(PICKUP).alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct(F.col(DROPOFF).alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends")))))
    into = F.minute("at").cast("long") * 60_000_000 + F.expr("cast(extract(SECOND FROM at) * 1000000 AS bigint)")
    instants = (events.groupBy("at").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
                .select(F.window("at", "1 hour").getField("start").alias("hour_start"), into.alias("into"), "starts", (F.col("starts") - F.col("ends")).alias("net")))
    hours = instants.groupBy("hour_start").agg(
        F.sum("net").alias("net"), F.sum("starts").alias("starts"), F.sum(F.col("net") * (HOUR - F.col("into"))).alias("time"))
    before = F.coalesce(F.sum("net").over(Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hours = hours.withColumn("before", before).where("starts > 0").select(F.col("hour_start").alias("hour"), "before", "time")
    within = Window.partitionBy("hour_start").orderBy("into")
    peaks = (instants.withColumn("running", F.sum("net").over(within)).groupBy("hour_start")
             .agg(F.max("running").alias("highest"), F.min("into").alias("first")))
    # What was under way before still is at the hour's first instant, unless something changes just then.
    peak = F.greatest(F.col("before") + F.col("highest"), F.when(F.col("first") > 0, F.col("before")))
    return peaks.join(hours, F.col("hour_start") == F.col("hour")).select(
        "hour_start", peak.alias("peak_trips"), ((F.col("before") * HOUR + F.col("time")) / HOUR).alias("avg_trips"))


def zone_long_run_share(processed: DataFrame, jump: float = 0.15, error: float = 1e-5) -> DataFrame:
    """Per zone the share of steps that a taxi spends there in the long run, when each ride leads on to the next.

    From each zone it follows the routes driven from there, as often as they are driven; with the probability
    ``jump``, and always from zones where no trip starts, it goes to any zone. Trips are counted per
    route once. Shares are then moved along the routes until no zone is off by more than ``error``, relative to its share.
    """
    spark = processed.sparkSession
    checkpoint_dir(spark)
    routes = (processed.where("PULocationID IS NOT NULL AND DOLocationID IS NOT NULL")
              .groupBy(F.col("PULocationID").alias("start"), F.col("DOLocationID").alias("zone_id")).agg(F.count("*").alias("trips")))
    routes = routes.withColumn("p", F.col("trips") / F.sum("trips").over(Window.partitionBy("start"))).checkpoint()
    ends = routes.select("zone_id", F.lit(0).alias("starts")).union(routes.select("start", F.lit(1)))
    zones = ends.groupBy("zone_id").agg((F.max("starts") == 0).alias("stuck"))
    n = zones.count()
    if not n:
        return spark.createDataFrame([], "zone_id int, long_run_share double")
    shares = zones.withColumn("long_run_share", F.lit(1.0 / n)).checkpoint()
    while True:
        stuck = shares.where("stuck").agg(F.coalesce(F.sum("long_run_share"), F.lit(0.0))).first()[0]
        arriving = (routes.join(shares.select(F.col("zone_id").alias("start"), "long_run_share"), "start")
                    .groupBy("zone_id").agg(F.sum(F.col("p") * F.col("long_run_share")).alias("arriving")))
        share = jump / n + (1 - jump) * (F.coalesce("arriving", F.lit(0.0)) + stuck / n)
        moved = shares.withColumnRenamed("long_run_share", "before").join(arriving, "zone_id", "left").withColumn("long_run_share", share).checkpoint()
        change = moved.agg(F.sum(F.abs(F.col("long_run_share") - F.col("before")))).first()[0]
        shares = moved.select("zone_id", "stuck", "long_run_share")
        # All later changes together are at most this one times (1 - jump) / jump, and no share is below jump / n.
        if change * (1 - jump) / jump <= error * jump / n:
            return shares.select("zone_id", "long_run_share")
