"""The reports of :mod:`tripmart.plans.reports` in DuckDB SQL.

Each constant states one report's result over the feed's tables; the tests
compare it with the Spark job of the same name.
"""

from __future__ import annotations

from tripmart.plans.zones_sql import (
    VENDOR_NAME_SQL,
    ZONES_SQL,
    exact_mean_2dp_sql,
    exact_mean_sql,
    exact_sum_2dp_sql,
    exact_sum_sql,
    zones_sql,
)

VENDOR_JOIN_SQL = f""", dim_vendor AS (
  SELECT vendor_id, {VENDOR_NAME_SQL} AS vendor_name FROM (SELECT DISTINCT VendorID AS vendor_id FROM curated) v
),
joined AS (
  SELECT fact.*, dim_vendor.vendor_name FROM fact JOIN dim_vendor ON fact.VendorID = dim_vendor.vendor_id
)
"""

REVENUE_BY_MONTH_SQL = ZONES_SQL + (
    f"SELECT pickup_month, {exact_sum_2dp_sql('total_amount')} AS revenue FROM fact GROUP BY 1 ORDER BY 1")

TRIPS_BY_MONTH_SQL = ZONES_SQL + (
    "SELECT pickup_month, CAST(count(*) AS BIGINT) AS trip_count FROM fact GROUP BY 1 ORDER BY 1")

AVG_FARE_BY_WEEKDAY_SQL = ZONES_SQL + (
    f"SELECT pickup_weekday, {exact_mean_2dp_sql('fare_amount')} AS avg_fare FROM fact GROUP BY 1 ORDER BY 1")

PEAK_HOURS_SQL = ZONES_SQL + """SELECT pickup_hour, CAST(count(*) AS BIGINT) AS trip_count
FROM fact GROUP BY 1 ORDER BY trip_count DESC, pickup_hour ASC LIMIT 5"""

TOP_PICKUP_ZONES_SQL = ZONES_SQL + """SELECT PULocationID, CAST(count(*) AS BIGINT) AS trip_count
FROM fact GROUP BY 1 ORDER BY trip_count DESC, PULocationID ASC NULLS LAST LIMIT 10"""

FACT_VENDOR_JOIN_SQL = ZONES_SQL + VENDOR_JOIN_SQL + "SELECT * FROM joined"

TRIPS_BY_VENDOR_SQL = ZONES_SQL + VENDOR_JOIN_SQL + """SELECT vendor_name, CAST(count(*) AS BIGINT) AS trip_count
FROM joined GROUP BY 1 ORDER BY trip_count DESC"""

VENDOR_REVENUE_BY_MONTH_SQL = ZONES_SQL + VENDOR_JOIN_SQL + f"""SELECT vendor_name, pickup_month,
  CAST(count(*) AS BIGINT) AS trip_count, {exact_sum_2dp_sql('total_amount')} AS revenue
FROM joined GROUP BY 1, 2"""

PAYMENT_MIX_BY_MONTH_SQL = ZONES_SQL + f"""SELECT pickup_month, payment_type,
  CAST(count(*) AS BIGINT) AS trip_count, {exact_sum_2dp_sql('total_amount')} AS revenue
FROM fact GROUP BY 1, 2"""

REVENUE_BY_PERIOD_SQL = ZONES_SQL + f"""SELECT pickup_year, pickup_month,
  CAST(count(*) AS BIGINT) AS trip_count, {exact_sum_2dp_sql('total_amount')} AS revenue
FROM curated GROUP BY 1, 2"""

MONTHLY_KPIS_SQL = ZONES_SQL + f"""SELECT pickup_year, pickup_month, CAST(count(*) AS BIGINT) AS trip_count,
  {exact_sum_sql('total_amount')} AS revenue,
  {exact_mean_sql('fare_amount')} AS avg_fare,
  {exact_mean_sql('trip_distance')} AS avg_distance,
  {exact_mean_sql('trip_duration_minutes')} AS avg_duration_minutes,
  {exact_mean_sql('avg_speed_mph')} AS avg_speed_mph
FROM curated GROUP BY 1, 2"""

TIPS_BY_PAYMENT_TYPE_SQL = ZONES_SQL + f"""SELECT payment_type, CAST(count(*) AS BIGINT) AS trip_count,
  {exact_sum_2dp_sql('tip_amount')} AS tips, {exact_mean_2dp_sql('tip_amount')} AS avg_tip
FROM fact GROUP BY 1"""

HOURLY_DEMAND_BY_WEEKDAY_SQL = ZONES_SQL + """SELECT pickup_weekday, pickup_hour, CAST(count(*) AS BIGINT) AS trip_count
FROM fact GROUP BY 1, 2"""

TRIPS_BY_LOCATION_PAIR_SQL = ZONES_SQL + f"""SELECT PULocationID, DOLocationID, CAST(count(*) AS BIGINT) AS trip_count,
  {exact_sum_sql('total_amount')} AS revenue
FROM fact GROUP BY 1, 2"""

AVG_SPEED_BY_HOUR_SQL = ZONES_SQL + f"""SELECT pickup_hour, CAST(count(avg_speed_mph) AS BIGINT) AS trips_with_speed,
  CASE WHEN count_if(isnan(avg_speed_mph)) > 0 THEN CAST('nan' AS DOUBLE)
       ELSE {exact_mean_sql('avg_speed_mph')} END AS avg_speed_mph
FROM curated GROUP BY 1"""

FEATURE_SUMMARY_BY_MONTH_SQL = ZONES_SQL + f"""SELECT pickup_year, pickup_month,
  {exact_mean_sql('revenue_per_mile')} AS avg_revenue_per_mile,
  CAST(count_if(avg_speed_mph IS NULL) AS BIGINT) AS null_speed_rows
FROM curated GROUP BY 1, 2"""

ALL_RAW_COLUMNS = """VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
  RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax,
  tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, zone_entry_fee"""

DUPLICATE_RAW_ROWS_SQL = ZONES_SQL + f"""SELECT batch_year, batch_month, CAST(sum(copies) AS BIGINT) AS raw_rows,
  CAST(count(*) AS BIGINT) AS distinct_rows, CAST(sum(copies) - count(*) AS BIGINT) AS extra_copies
FROM (SELECT {ALL_RAW_COLUMNS}, batch_year, batch_month, count(*) AS copies
      FROM raw GROUP BY ALL) c
GROUP BY 1, 2"""

RESENT_TRIPS_SQL = ZONES_SQL + f"""SELECT batch_year, batch_month,
  CAST(coalesce(sum(CASE WHEN batch_year * 100 + batch_month > first_period THEN copies END), 0) AS BIGINT)
    AS resent_rows
FROM (
  SELECT *, min(batch_year * 100 + batch_month) OVER (PARTITION BY {ALL_RAW_COLUMNS}) AS first_period
  FROM (SELECT {ALL_RAW_COLUMNS}, batch_year, batch_month, count(*) AS copies FROM raw GROUP BY ALL) c
) f
GROUP BY 1, 2"""

LATE_ARRIVALS_SQL = ZONES_SQL + """SELECT batch_year, batch_month,
  CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
  CAST(count(*) AS BIGINT) AS rows
FROM raw
WHERE tpep_pickup_datetime IS NOT NULL
  AND (year(tpep_pickup_datetime) <> batch_year OR month(tpep_pickup_datetime) <> batch_month)
GROUP BY 1, 2, 3, 4"""

STAGE_ROW_COUNTS_SQL = ZONES_SQL + """, counts AS (
  SELECT r.batch_year, r.batch_month, r.n AS raw_rows, coalesce(p.n, 0) AS processed_rows,
    coalesce(c.n, 0) AS curated_rows, coalesce(c.n, 0) AS fact_rows
  FROM (SELECT batch_year, batch_month, count(*) AS n FROM raw GROUP BY 1, 2) r
  LEFT JOIN (SELECT batch_year, batch_month, count(*) AS n FROM processed GROUP BY 1, 2) p
    USING (batch_year, batch_month)
  LEFT JOIN (SELECT batch_year, batch_month, count(*) AS n FROM curated GROUP BY 1, 2) c
    USING (batch_year, batch_month)
)
SELECT batch_year, batch_month, 'raw' AS stage, CAST(raw_rows AS BIGINT) AS row_count FROM counts
UNION ALL SELECT batch_year, batch_month, 'processed', CAST(processed_rows AS BIGINT) FROM counts
UNION ALL SELECT batch_year, batch_month, 'curated', CAST(curated_rows AS BIGINT) FROM counts
UNION ALL SELECT batch_year, batch_month, 'fact', CAST(fact_rows AS BIGINT) FROM counts"""

DIM_DATE_SQL = ZONES_SQL + """SELECT pickup_datetime,
  CAST(month(pickup_datetime) AS INTEGER) AS pickup_month, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
  CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS pickup_weekday
FROM (SELECT DISTINCT tpep_pickup_datetime AS pickup_datetime FROM curated) d"""

DIM_PAYMENT_SQL = ZONES_SQL + "SELECT DISTINCT payment_type FROM curated"

DIM_VENDOR_SQL = ZONES_SQL + (
    f"SELECT vendor_id, {VENDOR_NAME_SQL} AS vendor_name FROM (SELECT DISTINCT VendorID AS vendor_id FROM curated) v")

DIM_LOCATION_SQL = ZONES_SQL + """SELECT DISTINCT PULocationID AS pickup_location_id,
  DOLocationID AS dropoff_location_id FROM curated"""

FACT_DIMENSION_INTEGRITY_SQL = ZONES_SQL + """, dim_payment AS (SELECT DISTINCT payment_type FROM curated),
dim_vendor AS (SELECT DISTINCT VendorID AS vendor_id FROM curated),
dim_location AS (
  SELECT DISTINCT PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id FROM curated
)
SELECT 'dim_payment' AS dimension, CAST(count(*) AS BIGINT) AS fact_rows,
  CAST(count_if(d.payment_type IS NULL) AS BIGINT) AS orphan_rows
FROM fact f LEFT JOIN dim_payment d ON f.payment_type = d.payment_type
UNION ALL
SELECT 'dim_vendor', CAST(count(*) AS BIGINT), CAST(count_if(d.vendor_id IS NULL) AS BIGINT)
FROM fact f LEFT JOIN dim_vendor d ON f.VendorID = d.vendor_id
UNION ALL
SELECT 'dim_location', CAST(count(*) AS BIGINT), CAST(count_if(d.pickup_location_id IS NULL) AS BIGINT)
FROM fact f LEFT JOIN dim_location d
  ON f.PULocationID = d.pickup_location_id AND f.DOLocationID = d.dropoff_location_id"""

ENTRY_REVENUE_SLICE_SQL = zones_sql("batch_year = 2024 AND batch_month IN (1, 2)", second_layout=False) + (
    f"SELECT pickup_month, {exact_sum_2dp_sql('total_amount')} AS revenue FROM fact GROUP BY 1 ORDER BY 1")

TRIPS_UNDER_WAY_SQL = ZONES_SQL + """, trips AS (SELECT tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d FROM processed),
hours AS (SELECT DISTINCT date_trunc('hour', p) AS h FROM trips),
instants AS (SELECT DISTINCT date_trunc('hour', p) AS h, p AS instant FROM trips UNION SELECT h, h FROM hours),
peaks AS (
  SELECT h, max(n) AS peak FROM (SELECT h, instant, count(*) AS n FROM instants JOIN trips ON p <= instant AND d > instant GROUP BY 1, 2) GROUP BY 1
),
times AS (
  SELECT h, sum(epoch_us(least(d, h + INTERVAL 1 HOUR)) - epoch_us(greatest(p, h))) AS us
  FROM hours JOIN trips ON p < h + INTERVAL 1 HOUR AND d > h GROUP BY 1
)
SELECT h AS hour_start, CAST(peak AS BIGINT) AS peak_trips, us / 3600000000 AS avg_trips FROM peaks JOIN times USING (h)"""


def net_refunds_sql(refunds: str) -> str:
    """Refunds matched to charges one by one: the nth equal refund reverses the nth equal charge. ``refunds`` selects all refunded trips."""
    same = "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance"
    equal = " AND ".join(f"c.{x} IS NOT DISTINCT FROM r.{x}" for x in same.split(", "))
    return ZONES_SQL + f""", charges AS (
  SELECT *, row_number() OVER (PARTITION BY {same}, total_amount) AS nth FROM processed WHERE total_amount > 0 AND NOT isnan(total_amount)
),
refunds AS (SELECT {same}, total_amount, row_number() OVER (PARTITION BY {same}, total_amount) AS nth FROM ({refunds}) WHERE total_amount < 0),
matched AS (
  SELECT c.batch_year, c.batch_month, c.total_amount, r.nth IS NOT NULL AS refunded
  FROM charges c LEFT JOIN refunds r ON {equal} AND c.total_amount = -r.total_amount AND c.nth = r.nth
)
SELECT batch_year, batch_month, count(*) AS charged_trips, count(*) FILTER (WHERE refunded) AS refunded_trips,
  {exact_sum_2dp_sql("CASE WHEN NOT refunded THEN total_amount END")} AS revenue
FROM matched GROUP BY 1, 2"""


NET_REFUNDS_SQL = net_refunds_sql("SELECT * FROM raw")
