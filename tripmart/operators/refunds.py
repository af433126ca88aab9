"""Revenue without the trips that were refunded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.numeric import beyond_decimals, cents, non_cents, total_2dp
from tripmart.schema import DROPOFF, PERIOD, PICKUP

# A refund repeats these values of the charge it reverses, and its total amount with the opposite sign.
SAME = ("VendorID", PICKUP, DROPOFF, "PULocationID", "DOLocationID", "trip_distance")


def net_refunds(charges: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per period of the charges: how many there are, how many a refund reverses, and the revenue of the others to the cent.

    Both are trips. Charges with a positive total count, and refunds with a negative one, whatever batch these came in; NaN is neither.
    NULL and NaN match themselves. One refund reverses one charge; repeated charges are separate trips. Charges and refunds that
    belong together are only counted, in one aggregation, since which of several equal charges is reversed makes no difference.
    Equal charges share their pickup time, and so their period.
    """
    amount = F.col("total_amount")
    sides = (charges.where((amount > 0) & ~F.isnan(amount)).select(*SAME, amount, *PERIOD, F.lit(1).alias("charge")),
             refunds.where((amount < 0) & (amount > float("-inf"))).select(*SAME, (-amount).alias("total_amount"), *[F.lit(None).cast("int").alias(c) for c in PERIOD], F.lit(0)))
    matched = sides[0].union(sides[1]).groupBy(*SAME, "total_amount").agg(
        *[F.max(c).alias(c) for c in PERIOD], F.sum("charge").alias("charged"), F.sum(1 - F.col("charge")).alias("refunds"))
    matched = matched.where("charged > 0").withColumn("refunded", F.least("charged", "refunds")).withColumn("left", F.col("charged") - F.col("refunded"))
    kept = lambda part: F.sum(F.when(F.col("left") > 0, part * F.col("left")))
    return matched.groupBy(*PERIOD).agg(
        F.sum("charged").alias("charged_trips"), F.sum("refunded").alias("refunded_trips"),
        total_2dp(kept(cents(amount)), kept(non_cents(amount)), kept(beyond_decimals(amount))).alias("revenue"))
