"""The trip zones and row-level jobs in DuckDB SQL, as independent statements of the results.

Each constant is one SELECT over the feed's tables, registered as views under
their own names (``yellow_trips``, ``yellow_trips_drift``, ...). The tests run
them in DuckDB and compare with the Spark jobs of :mod:`tripmart.plans.zones`.

The helpers spell out, in SQL, the numeric conventions of the library:
rounding on a double's shortest decimal text with halves away from zero, and
exact decimal sums and means.
"""

from __future__ import annotations


def round2_sql(x: str) -> str:
    """Round a double to 2 places on its shortest text, halves away from zero; NaN stays."""
    return (f"CASE WHEN isnan({x}) OR isinf({x}) THEN {x} "
            f"ELSE CAST(round(TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) END")


def exact_dec_sql(x: str) -> str:
    return f"TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18))"


def dec_to_double_sql(d: str) -> str:
    return f"CAST(CAST({d} AS VARCHAR) AS DOUBLE)"


def exact_sum_sql(x: str) -> str:
    """Unrounded exact sum of a double column as a double; NaN and NULL skipped."""
    return dec_to_double_sql(f"sum({exact_dec_sql(x)})")


def exact_sum_2dp_sql(x: str) -> str:
    return dec_to_double_sql(f"round(sum({exact_dec_sql(x)}), 2)")


def _units_sql(x: str) -> str:
    # The exact sum in units of 1e-18, as a HUGEINT.
    return f"CAST(replace(CAST(sum({exact_dec_sql(x)}) AS VARCHAR), '.', '') AS HUGEINT)"


def _half_up_div_sql(num: str, den: str) -> str:
    return (f"(CASE WHEN ({num}) >= 0 THEN (2 * ({num}) + ({den})) // (2 * ({den})) "
            f"ELSE -((2 * (-({num})) + ({den})) // (2 * ({den}))) END)")


def exact_mean_sql(x: str) -> str:
    """Exact mean rounded half up at 18 places, as a double; NaN and NULL left out."""
    n = f"count({exact_dec_sql(x)})"
    q18 = _half_up_div_sql(_units_sql(x), f"CAST({n} AS HUGEINT)")
    return f"CASE WHEN {n} > 0 THEN CAST(CAST({q18} AS VARCHAR) || 'e-18' AS DOUBLE) END"


def exact_mean_2dp_sql(x: str) -> str:
    """Exact mean rounded to cents, halves away from zero, as a double."""
    n = f"count({exact_dec_sql(x)})"
    q18 = _half_up_div_sql(_units_sql(x), f"CAST({n} AS HUGEINT)")
    q2 = _half_up_div_sql(q18, "CAST(10000000000000000 AS HUGEINT)")
    return f"CASE WHEN {n} > 0 THEN CAST(CAST({q2} AS VARCHAR) || 'e-2' AS DOUBLE) END"


def _whole_sql(x: str) -> str:
    return f"CASE WHEN NOT isnan({x}) AND {x} = floor({x}) THEN TRY_CAST({x} AS BIGINT) END"


RAW_COLUMNS_SQL = """VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
  RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax,
  tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee,
  zone_entry_fee, batch_year, batch_month"""

FACT_COLUMNS_SQL = """VendorID, payment_type, PULocationID, DOLocationID, pickup_month, pickup_hour,
  pickup_weekday, passenger_count, trip_distance, trip_duration_minutes, fare_amount, tip_amount, total_amount"""

CLEAN_PREDICATE_SQL = """fare_amount > 0 AND trip_distance > 0
    AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND tpep_dropoff_datetime > tpep_pickup_datetime
    AND year(tpep_pickup_datetime) = batch_year AND month(tpep_pickup_datetime) = batch_month"""

DURATION_SQL = ("CAST(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS DOUBLE) / 60")

def zones_sql(first_layout_where: str = "", second_layout: bool = True) -> str:
    """A WITH clause defining ``raw``, ``processed``, ``curated`` and ``fact``.

    ``first_layout_where`` restricts the rows taken from ``yellow_trips``;
    ``second_layout`` says whether ``yellow_trips_drift`` contributes.
    """
    where = f" WHERE {first_layout_where}" if first_layout_where else ""
    second = f"""
  UNION ALL
  SELECT TRY_CAST(VendorID AS INTEGER), tpep_pickup_datetime, tpep_dropoff_datetime,
    {_whole_sql('passenger_count')}, trip_distance, {_whole_sql('RatecodeID')}, store_and_fwd_flag,
    TRY_CAST(PULocationID AS INTEGER), TRY_CAST(DOLocationID AS INTEGER), payment_type, fare_amount, extra,
    mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
    airport_fee, zone_entry_fee, batch_year, batch_month
  FROM yellow_trips_drift""" if second_layout else ""
    return f"""WITH raw AS (
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
    RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax,
    tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee,
    CAST(NULL AS DOUBLE) AS zone_entry_fee, batch_year, batch_month
  FROM yellow_trips{where}{second}
),
processed AS (
  SELECT {RAW_COLUMNS_SQL}, {DURATION_SQL} AS trip_duration_minutes
  FROM raw
  WHERE {CLEAN_PREDICATE_SQL}
),
curated AS (
  SELECT *,
    CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
    CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
    CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
    CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_weekday,
    {round2_sql('(fare_amount / NULLIF(trip_distance, 0))')} AS revenue_per_mile,
    CASE WHEN trip_duration_minutes > 0
      THEN {round2_sql('(trip_distance / (trip_duration_minutes / 60))')} END AS avg_speed_mph
  FROM processed
),
fact AS (
  SELECT {FACT_COLUMNS_SQL} FROM curated
)
"""


# Both raw layouts as one table, then the processed, curated and fact zones.
ZONES_SQL = zones_sql()

UNIFY_RAW_SCHEMAS_SQL = ZONES_SQL + f"SELECT {RAW_COLUMNS_SQL} FROM raw"
FILTER_POSITIVE_FARE_SQL = ZONES_SQL + "SELECT * FROM raw WHERE fare_amount > 0"
FILTER_POSITIVE_DISTANCE_SQL = ZONES_SQL + "SELECT * FROM raw WHERE trip_distance > 0"
FILTER_TIMESTAMPS_PRESENT_SQL = ZONES_SQL + (
    "SELECT * FROM raw WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL")
FILTER_CHRONOLOGICAL_SQL = ZONES_SQL + "SELECT * FROM raw WHERE tpep_dropoff_datetime > tpep_pickup_datetime"
FILTER_PERIOD_SQL = ZONES_SQL + (
    "SELECT * FROM raw WHERE year(tpep_pickup_datetime) = batch_year AND month(tpep_pickup_datetime) = batch_month")
TRIP_DURATION_SQL = ZONES_SQL + (
    f"SELECT tpep_pickup_datetime, tpep_dropoff_datetime, {DURATION_SQL} AS trip_duration_minutes FROM raw")
CALENDAR_FEATURES_SQL = ZONES_SQL + """SELECT tpep_pickup_datetime,
  CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
  CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
  CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
  CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_weekday
FROM raw"""
REVENUE_PER_MILE_SQL = ZONES_SQL + (
    f"SELECT fare_amount, trip_distance, {round2_sql('(fare_amount / NULLIF(trip_distance, 0))')} "
    "AS revenue_per_mile FROM raw")
AVG_SPEED_MPH_SQL = ZONES_SQL + f"""SELECT trip_distance, trip_duration_minutes,
  CASE WHEN trip_duration_minutes > 0
    THEN {round2_sql('(trip_distance / (trip_duration_minutes / 60))')} END AS avg_speed_mph
FROM (SELECT trip_distance, {DURATION_SQL} AS trip_duration_minutes FROM raw) t"""

VENDOR_NAME_SQL = """CASE WHEN vendor_id = 1 THEN 'Creative Mobile Technologies'
  WHEN vendor_id = 2 THEN 'VeriFone Inc' ELSE 'Unknown' END"""
VENDOR_DECODE_SQL = ZONES_SQL + (
    f"SELECT vendor_id, {VENDOR_NAME_SQL} AS vendor_name FROM (SELECT DISTINCT VendorID AS vendor_id FROM raw) v")

CLEAN_TRIPS_SQL = ZONES_SQL + "SELECT * FROM processed"
ENRICH_TRIPS_SQL = ZONES_SQL + "SELECT * FROM curated"
FACT_TRIP_SQL = ZONES_SQL + "SELECT * FROM fact"

REJECT_RULE_SQL = """CASE
    WHEN NOT coalesce(fare_amount > 0, false) THEN 'fare_not_positive'
    WHEN NOT coalesce(trip_distance > 0, false) THEN 'distance_not_positive'
    WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'timestamp_missing'
    WHEN NOT (tpep_dropoff_datetime > tpep_pickup_datetime) THEN 'not_chronological'
    WHEN NOT (year(tpep_pickup_datetime) = batch_year AND month(tpep_pickup_datetime) = batch_month)
      THEN 'outside_period'
  END"""

REJECTED_TRIPS_SQL = ZONES_SQL + f"""SELECT * FROM (
  SELECT {RAW_COLUMNS_SQL}, {REJECT_RULE_SQL} AS reject_rule FROM raw) r
WHERE reject_rule IS NOT NULL"""

RULE_NAMES_SQL = ("fare_not_positive", "distance_not_positive", "timestamp_missing",
                  "not_chronological", "outside_period")

REJECTED_TRIP_COUNTS_SQL = ZONES_SQL + f""", tagged AS (
  SELECT batch_year, batch_month, {REJECT_RULE_SQL} AS reject_rule FROM raw
)
""" + "\nUNION ALL\n".join(
    f"""SELECT batch_year, batch_month, '{rule}' AS rule,
  CAST(count_if(reject_rule = '{rule}') AS BIGINT) AS rejected_rows, CAST(count(*) AS BIGINT) AS raw_rows
FROM tagged GROUP BY batch_year, batch_month""" for rule in RULE_NAMES_SQL)

# March 2024 as the feed publishes it (a first-layout month): every column, no casts.
SCAN_RAW_MONTH_SQL = "SELECT * FROM yellow_trips WHERE batch_year = 2024 AND batch_month = 3"
