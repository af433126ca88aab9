"""Building and storing the warehouse: zones by period, the star schema, quarantine.

Each stage reads the previous stage's stored periods (a pruned scan), applies
its narrow transformation and replaces exactly the periods it was given, so a
stage can be rerun for any set of months, alone or together, and a rerun
leaves the stored result unchanged. Dimensions are appended per period built
and read through :func:`read_dimension`, which removes repeated members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.numeric import exact_sum_2dp
from tripmart.operators import audits, cleaning, features, star
from tripmart.plans.zones import raw_trips
from tripmart.schema import CURATED_SCHEMA, DIMENSIONS, FACT_COLUMNS, PERIOD, PROCESSED_SCHEMA
from tripmart.session import checkpoint_dir, work_dir
from tripmart.sources import lake
from tripmart.sources.exchange import require_whole

FACT = "fact_trip"


def warehouse_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/warehouse/{table}"


def periods_of(spark: SparkSession, df: DataFrame) -> list[tuple[int, int]]:
    """The distinct periods of ``df``, collected: a handful of pairs."""
    rows = df.select(*PERIOD).distinct().collect()
    return sorted((r["batch_year"], r["batch_month"]) for r in rows)


def _named(df: DataFrame, periods: Iterable[tuple[int, int]] | None) -> list[tuple[int, int]]:
    """The periods a step replaces: those given, else those that ``df`` carries."""
    return periods_of(df.sparkSession, df) if periods is None else sorted(set(periods))


def _only(df: DataFrame, periods: list[tuple[int, int]]) -> DataFrame:
    return df.where(lake.period_filter(periods))


def store_processed(raw: DataFrame, root: str, periods: Iterable[tuple[int, int]] | None = None) -> DataFrame:
    """Clean ``raw`` and replace those periods of the processed zone; returns the stored periods.

    ``periods`` names the periods to replace, emptying any left without rows;
    None replaces every period the raw rows carry.
    """
    periods = _named(raw, periods)
    path = lake.zone_path(root, "processed")
    lake.write_periods(cleaning.clean_trips(_only(raw, periods)), path, periods)
    return lake.read_zone(raw.sparkSession, path, periods, PROCESSED_SCHEMA).select(*PROCESSED_SCHEMA.names)


def store_curated(processed: DataFrame, root: str, periods: Iterable[tuple[int, int]] | None = None) -> DataFrame:
    """Enrich stored processed periods and replace them in the curated zone."""
    periods = _named(processed, periods)
    path = lake.zone_path(root, "curated")
    lake.write_periods(features.enrich_trips(processed), path, periods)
    return lake.read_zone(processed.sparkSession, path, periods, CURATED_SCHEMA).select(*CURATED_SCHEMA.names)


def store_quarantine(raw: DataFrame, root: str, periods: Iterable[tuple[int, int]] | None = None) -> DataFrame:
    """Set aside the rows cleaning drops, tagged with their rule, by period."""
    periods = _named(raw, periods)
    path = lake.zone_path(root, "quarantine")
    rejected = cleaning.rejected_trips(_only(raw, periods))
    lake.write_periods(rejected, path, periods)
    return lake.read_zone(raw.sparkSession, path, periods, rejected.schema).select(*raw.columns, "reject_rule")


def store_star_schema(curated: DataFrame, root: str, periods: Iterable[tuple[int, int]] | None = None) -> DataFrame:
    """Replace the fact's periods and append each period's members to the four dimensions.

    Dimension members are never removed, not even when a period is replaced.
    The five writes only read the curated rows, so they are submitted as
    concurrent Spark jobs; the first failure is raised once all have ended,
    and rerunning the step repairs any write that did not commit. Returns the
    stored fact of those periods.
    """
    periods = _named(curated, periods)
    spark = curated.sparkSession
    require_whole(spark, f"{root.rstrip('/')}/warehouse")
    fact_path = warehouse_path(root, FACT)
    fact = star.fact_trip(curated, with_period=True)
    writes = [lambda: lake.write_periods(fact, fact_path, periods)]
    writes += [lambda name=name: lake.append_rows(star.period_members(curated, name), warehouse_path(root, name))
               for name in DIMENSIONS]
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        done = [pool.submit(w) for w in writes]
    for future in done:
        future.result()
    return lake.read_zone(spark, fact_path, periods, fact.schema)


def build_periods(raw: DataFrame, root: str, periods: Iterable[tuple[int, int]] | None = None,
                  on_stage: Callable[[str], None] | None = None) -> DataFrame:
    """Clean, enrich and model the given periods of ``raw`` into ``root``; returns the fact.

    None builds every period the raw rows carry. ``on_stage`` hears
    'processed', 'curated' and 'modeled' as each stage commits.
    """
    hook = on_stage or (lambda stage: None)
    periods = _named(raw, periods)
    processed = store_processed(raw, root, periods)
    hook("processed")
    curated = store_curated(processed, root, periods)
    hook("curated")
    fact = store_star_schema(curated, root, periods)
    hook("modeled")
    return fact


def read_fact(spark: SparkSession, root: str, periods: Iterable[tuple[int, int]] | None = None) -> DataFrame:
    require_whole(spark, f"{root.rstrip('/')}/warehouse")
    return lake.read_zone(spark, warehouse_path(root, FACT), periods)


def read_dimension(spark: SparkSession, root: str, name: str, consolidated: bool = True) -> DataFrame:
    """A stored dimension, by default with repeated members removed."""
    require_whole(spark, f"{root.rstrip('/')}/warehouse")
    stored = spark.read.parquet(warehouse_path(root, name))
    return star.consolidate(stored) if consolidated else stored


def init_dimension(spark: SparkSession, path: str, like: DataFrame) -> None:
    """Create an empty dimension folder with the columns of ``like``."""
    spark.createDataFrame([], like.schema).coalesce(1).write.mode("overwrite").parquet(path)


def register_views(spark: SparkSession, root: str) -> None:
    """Offer the stored fact and the consolidated dimensions to SQL by their table names."""
    read_fact(spark, root).select(*FACT_COLUMNS).createOrReplaceTempView(FACT)
    for name in DIMENSIONS:
        read_dimension(spark, root, name).createOrReplaceTempView(name)


def merge_members(members: DataFrame, path: str, keys: tuple[str, ...]) -> None:
    """Add to the stored dimension at ``path`` only the members it lacks; NULL matches NULL.

    The new members are materialized (checkpointed) before the append, so the
    write never reads the folder it is adding to.
    """
    spark = members.sparkSession
    checkpoint_dir(spark)
    stored = spark.read.parquet(path)
    fresh = star.new_members(members, stored, keys).checkpoint(eager=True)
    lake.append_rows(fresh, path)


def period_row_counts(df: DataFrame) -> DataFrame:
    """Rows per stored period."""
    return df.groupBy(*PERIOD).agg(F.count(F.lit(1)).alias("row_count"))


# Jobs over a feed folder; each writes into a fresh folder under the
# checkpoint folder and returns what it stored, read back.

def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every period of the feed into a fresh processed zone."""
    return store_processed(raw_trips(spark, data_dir), work_dir(spark, "processed"))


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich every period of the feed into fresh processed and curated zones."""
    root = work_dir(spark, "curated")
    return store_curated(store_processed(raw_trips(spark, data_dir), root), root)


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model every period of the feed as the trip fact and four dimensions, in a fresh warehouse."""
    return build_periods(raw_trips(spark, data_dir), work_dir(spark, "star"))


def stored_stage_counts(spark: SparkSession, root: str, raw: DataFrame) -> DataFrame:
    """Rows per period in each stored zone of ``root`` (processed, curated, fact), next to ``raw``'s."""
    return audits.stage_counts_of({
        "raw": raw,
        "processed": lake.read_zone(spark, lake.zone_path(root, "processed")),
        "curated": lake.read_zone(spark, lake.zone_path(root, "curated")),
        "fact": read_fact(spark, root),
    })


def stored_figures(spark: SparkSession, root: str) -> DataFrame:
    """Per period that any zone of ``root`` still stores: rows in each zone, and the fact's revenue to the cent."""
    zones = {"processed_rows": lake.read_zone(spark, lake.zone_path(root, "processed")), "curated_rows": lake.read_zone(spark, lake.zone_path(root, "curated")),
             "fact_rows": read_fact(spark, root)}
    parts = [df.select(*PERIOD, F.lit(name).alias("zone"), F.when(F.lit(name == "fact_rows"), F.col("total_amount")).alias("total_amount"))
             for name, df in zones.items()]
    rows = parts[0].union(parts[1]).union(parts[2])
    return rows.groupBy(*PERIOD).agg(*[F.count_if(F.col("zone") == name).alias(name) for name in zones], exact_sum_2dp("total_amount").alias("revenue"))


def stored_stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every period of the feed, then count what each stored zone holds per period.

    Counting stored Parquet reads only the period folders, so this is the
    cheap way to audit a warehouse after a run; a stage missing a period
    shows no row for it.
    """
    raw = raw_trips(spark, data_dir)
    root = work_dir(spark, "stage-counts")
    build_periods(raw, root)
    return stored_stage_counts(spark, root, raw)


def rejected_trips_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every raw row cleaning drops, with its first broken rule, by period."""
    return store_quarantine(raw_trips(spark, data_dir), work_dir(spark, "quarantine"))


def scan_stage_month(spark: SparkSession, data_dir: str, zone: str = "curated",
                     year: int = 2024, month: int = 2) -> DataFrame:
    """Store the processed and curated zones, then read back one period of one zone."""
    root = work_dir(spark, "zones")
    store_curated(store_processed(raw_trips(spark, data_dir), root), root)
    columns = CURATED_SCHEMA.names if zone == "curated" else PROCESSED_SCHEMA.names
    return lake.scan_stage_month(spark, root, zone, year, month).select(*columns)


# Analysts' reports over the registered views. Exact decimals keep totals independent of row order;
# amounts too large for them, infinity included, are added as doubles.
SQL_REPORTS = """
SELECT 'revenue_by_month' AS report, CAST(pickup_month AS STRING) AS item,
       CASE WHEN large IS NULL THEN exact ELSE coalesce(exact, 0D) + large END AS value
FROM (SELECT pickup_month,
             CAST(round(sum(try_cast(total_amount AS DECIMAL(38, 18))) FILTER (WHERE abs(total_amount) < 1e15D), 2) AS DOUBLE) AS exact,
             sum(total_amount) FILTER (WHERE abs(total_amount) >= 1e15D AND NOT isnan(total_amount)) AS large
      FROM fact_trip GROUP BY pickup_month)
UNION ALL
SELECT 'trips_by_vendor', vendor_name, CAST(count(*) AS DOUBLE)
FROM fact_trip JOIN dim_vendor ON VendorID = vendor_id GROUP BY vendor_name
UNION ALL
(SELECT 'peak_hours', CAST(pickup_hour AS STRING), CAST(count(*) AS DOUBLE)
 FROM fact_trip GROUP BY pickup_hour ORDER BY count(*) DESC, pickup_hour LIMIT 5)
UNION ALL
SELECT 'avg_fare_by_weekday', CAST(pickup_weekday AS STRING),
       CASE WHEN large IS NULL THEN mean ELSE coalesce(mean, 0D) + large / fares END
FROM (SELECT pickup_weekday, fares, large, CAST(round(try_divide(exact, fares), 2) AS DOUBLE) AS mean
      FROM (SELECT pickup_weekday, count(fare_amount) FILTER (WHERE NOT isnan(fare_amount)) AS fares,
                   sum(try_cast(fare_amount AS DECIMAL(38, 18))) FILTER (WHERE abs(fare_amount) < 1e15D) AS exact,
                   sum(fare_amount) FILTER (WHERE abs(fare_amount) >= 1e15D AND NOT isnan(fare_amount)) AS large
            FROM fact_trip GROUP BY pickup_weekday))
"""


def warehouse_sql_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and answer four reports by SQL over its table names."""
    root = work_dir(spark, "sql")
    build_periods(raw_trips(spark, data_dir), root)
    register_views(spark, root)
    return spark.sql(SQL_REPORTS)
