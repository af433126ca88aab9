"""What to expect of the newest month, learned from the months before it: fares and demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.sizing import bounded_broadcast
from tripmart.schema import DROPOFF, PERIOD, PICKUP

AUDIT_COLUMNS = ("VendorID", PICKUP, DROPOFF, "PULocationID", "DOLocationID", "RatecodeID", "trip_distance", "trip_duration_minutes", "fare_amount")
# Trips are alike when they agree in these: rate code, and steps of about a fifth in distance and a quarter in duration.
ALIKE = {
    "rate": "coalesce(RatecodeID, -1)",
    "far": "cast(round(4 * log2(1 + if(isnan(trip_distance), 0, least(trip_distance, 1e4)))) AS int)",
    "long": "cast(round(3 * log2(1 + least(trip_duration_minutes, 1e5))) AS int)",
}
FEWEST_TRIPS = 5
MOST_CELLS = 1_000_000
# Demand: a trip counts half as much as one this many days later, and so many weeks' worth of a zone's and an hour's usual share is mixed in.
HALF_LIFE_DAYS = 21
PRIOR_WEEKS = 8


def _periods(processed: DataFrame) -> list[tuple[int, int]]:
    return sorted(map(tuple, processed.select(*PERIOD).distinct().collect()))


def _before(period: tuple[int, int]):
    return F.struct(*PERIOD) < F.struct(*[F.lit(v) for v in period])


def audit_new_fares(processed: DataFrame) -> DataFrame:
    """Every trip of the newest period with the fare that earlier trips like it cost, and the gap between the two.

    The expected fare is the median of the trips alike in rate code, distance and duration. With fewer than
    ``FEWEST_TRIPS`` of them, only rate code and distance need to agree, then only the rate code, then nothing. So absurd
    readings among the earlier trips change little, and every trip gets a fare. NaN fares are left out. No earlier period, no rows.
    """
    fares = processed.where(~F.isnan("fare_amount")).selectExpr("*", *[f"{sql} AS {name}" for name, sql in ALIKE.items()])
    periods = _periods(fares)
    newest = periods[-1] if len(periods) > 1 else (0, 0)
    earlier, judged = fares.where(_before(newest)), fares.where(F.struct(*PERIOD) == F.struct(*[F.lit(v) for v in newest]))
    levels = [list(ALIKE)[:n] for n in (3, 2, 1, 0)]
    medians = (earlier.rollup(*ALIKE).agg(F.grouping_id().alias("level"), F.percentile_approx("fare_amount", 0.5, 10_000).alias("median"), F.count("*").alias("trips"))
               .where(f"trips >= {FEWEST_TRIPS} OR level = 7"))
    medians = bounded_broadcast(medians, MOST_CELLS)
    found = []
    for keys in levels[:-1]:
        name = f"median_{len(keys)}"
        cells = medians.where(F.col("level") == 2 ** (3 - len(keys)) - 1).select(*keys, F.col("median").alias(name))
        judged = judged.join(cells, keys, "left")
        found.append(name)
    overall = medians.where("level = 7").select("median").first()
    expected = F.coalesce(*found, F.lit(overall["median"] if overall else None).cast("double"))
    return judged.withColumn("expected_fare", expected).select(*AUDIT_COLUMNS, "expected_fare", (F.col("fare_amount") - F.col("expected_fare")).alias("fare_gap"))


def forecast_zone_demand(processed: DataFrame, month: tuple[int, int] | None = None) -> DataFrame:
    """How many trips will start in each known zone in every hour of ``month``, by default the newest period.

    Learned from earlier periods: the mean number of trips of the zone on that weekday at that hour, where recent weeks
    weigh more. As one zone has few trips in an hour, the mean is drawn towards what the zone's and the hour's totals suggest.
    """
    trips = processed.where("PULocationID IS NOT NULL").select(*PERIOD, F.col("PULocationID").alias("zone_id"), PICKUP)
    periods = _periods(trips)
    month = month or (periods[-1] if periods else (1970, 1))
    first = dt.date(*month, 1)
    weight = F.pow(F.lit(0.5), F.datediff(F.lit(first), "day") / HALF_LIFE_DAYS)
    weekly = (trips.where(_before(month)).select("zone_id", F.dayofweek(PICKUP).alias("weekday"), F.hour(PICKUP).alias("hour"), F.to_date(PICKUP).alias("day"))
              .groupBy("zone_id", "weekday", "hour").agg(F.sum(weight).alias("trips"))).checkpoint()
    # The weight of all days learned from, by weekday: a handful of rows.
    known = [p for p in periods if p < month]
    weeks = {w: 0.0 for w in range(1, 8)}
    for year, m in known:
        day = dt.date(year, m, 1)
        while (day.year, day.month) == (year, m):
            weeks[day.isoweekday() % 7 + 1] += 0.5 ** ((first - day).days / HALF_LIFE_DAYS)
            day += dt.timedelta(days=1)
    learned = F.element_at(F.create_map(*[F.lit(x) for pair in weeks.items() for x in pair]), F.col("weekday"))
    zones = weekly.groupBy("zone_id").agg((F.sum("trips") / (24 * sum(weeks.values()) or 1.0)).alias("zone_rate"))
    total = (weekly.agg(F.sum("trips")).first()[0] or 0.0) / (24 * sum(weeks.values()) or 1.0)
    hours = weekly.groupBy("weekday", "hour").agg(F.sum("trips").alias("hour_trips")).select("weekday", "hour", (F.col("hour_trips") / learned / (total or 1.0)).alias("hour_shape"))
    start, end = f"TIMESTAMP_NTZ'{first} 00:00:00'", f"TIMESTAMP_NTZ'{dt.date(first.year + first.month // 12, first.month % 12 + 1, 1)} 00:00:00'"
    grid = (zones.withColumn("hour_start", F.explode(F.expr(f"sequence({start}, {end} - INTERVAL 1 HOUR, INTERVAL 1 HOUR)")))
            .withColumns({"weekday": F.dayofweek("hour_start"), "hour": F.hour("hour_start")}))
    usual = F.col("zone_rate") * F.coalesce("hour_shape", F.lit(0.0))
    return (grid.join(weekly, ["zone_id", "weekday", "hour"], "left").join(hours, ["weekday", "hour"], "left")
            .select("zone_id", "hour_start", ((F.coalesce("trips", F.lit(0.0)) + PRIOR_WEEKS * usual) / (learned + PRIOR_WEEKS)).alias("expected_trips")))
