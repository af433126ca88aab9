"""Reading raw trip batches from the monthly feed.

The feed has published two file layouts. Both are read as they are and then
conformed to the canonical schema (:data:`tripmart.schema.RAW_TRIP_SCHEMA`) by
one projection per layout, so a union of any number of months is a single
narrow plan: no shuffle, and filters still reach each Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.schema import COLUMN_RENAMES, RAW_TRIP_SCHEMA, REQUIRED_COLUMNS

# Trip table holding each published layout of the feed.
LAYOUT_TABLES = {"v1": "yellow_trips", "v2": "yellow_trips_drift"}


class MissingColumnsError(ValueError):
    """A raw layout lacks columns the warehouse requires."""

    def __init__(self, missing: Mapping[str, list[str]]):
        self.missing = dict(missing)
        detail = "; ".join(f"{name}: {', '.join(cols)}" for name, cols in self.missing.items())
        super().__init__(f"required columns missing: {detail}")


class UnpublishedPeriodError(LookupError):
    """The feed publishes no file for the requested period."""


def table_path(data_dir: str, name: str) -> str:
    """Location of a table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def canonical_names(columns: list[str], renames: Mapping[str, str] = COLUMN_RENAMES) -> list[str]:
    return [renames.get(c, c) for c in columns]


def missing_required(columns: list[str], required=REQUIRED_COLUMNS,
                     renames: Mapping[str, str] = COLUMN_RENAMES) -> list[str]:
    """Required names absent from ``columns``, sorted; names match case-sensitively."""
    present = set(canonical_names(list(columns), renames))
    return sorted(set(required) - present)


def conform(df: DataFrame, schema: T.StructType = RAW_TRIP_SCHEMA,
            renames: Mapping[str, str] = COLUMN_RENAMES) -> DataFrame:
    """Project one raw layout onto ``schema``.

    Names match exactly, after ``renames``. Integers narrow to ``int`` with
    out-of-range values becoming NULL; doubles become integers only when they
    hold a whole number in range (NaN becomes NULL). Other values, text
    included, pass unchanged; a column the layout lacks is NULL. The whole
    projection is one SQL select list, evaluated on the executors.
    """
    source = {renames.get(c, c): c for c in df.columns}
    types = {f.name: f.dataType for f in df.schema.fields}
    exprs = []
    for field in schema.fields:
        src = source.get(field.name)
        sql_type = field.dataType.simpleString()
        if src is None:
            value = f"CAST(NULL AS {sql_type})"
        else:
            value = _convert_sql(f"`{src}`", types[src], field.dataType)
        exprs.append(f"{value} AS `{field.name}`")
    return df.selectExpr(*exprs)


def _convert_sql(c: str, src: T.DataType, dst: T.DataType) -> str:
    if src == dst:
        return c
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(dst, integral) and isinstance(src, (T.FloatType, T.DoubleType)):
        # 2^63 itself would be cast to the largest bigint.
        return f"CASE WHEN {c} < 9223372036854775808D AND {c} % 1 = 0 THEN try_cast({c} AS {dst.simpleString()}) END"
    return f"try_cast({c} AS {dst.simpleString()})"


def unify_layouts(layouts: Mapping[str, DataFrame], required=REQUIRED_COLUMNS,
                  schema: T.StructType = RAW_TRIP_SCHEMA) -> DataFrame:
    """One table of raw trips from several layouts, every row kept.

    Each layout is checked for ``required`` columns before anything is
    combined, because a union would otherwise hide a missing column as NULLs.
    """
    missing = {name: missing_required(df.columns, required) for name, df in layouts.items()}
    missing = {name: cols for name, cols in missing.items() if cols}
    if missing:
        raise MissingColumnsError(missing)
    frames = [conform(df, schema) for df in layouts.values()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_layouts(spark: SparkSession, data_dir: str,
                 tables: Mapping[str, str] = LAYOUT_TABLES) -> dict[str, DataFrame]:
    """The trip table of every layout, keyed by table name, as stored."""
    return {name: read_table(spark, data_dir, name) for name in tables.values()}


def raw_trips(spark: SparkSession, data_dir: str, required=REQUIRED_COLUMNS) -> DataFrame:
    """All raw trips of the feed in the canonical schema."""
    return unify_layouts(read_layouts(spark, data_dir), required)


def scan_raw_month(spark: SparkSession, data_dir: str, year: int, month: int,
                   tables: Mapping[str, str] = LAYOUT_TABLES) -> DataFrame:
    """One period's raw rows exactly as the feed holds them, all columns, no casts.

    The period's layout comes from the ``source_files`` catalogue; a period the
    feed does not publish raises :class:`UnpublishedPeriodError`, while a
    published period without rows gives an empty result.
    """
    year, month = _period(year, month)
    catalogue = read_table(spark, data_dir, "source_files")
    found = (catalogue.where((F.col("batch_year") == year) & (F.col("batch_month") == month))
             .select("schema_version").distinct().limit(2).collect())
    if not found:
        raise UnpublishedPeriodError(f"no published file for {year}-{month:02d}")
    if len(found) > 1:
        raise ValueError(f"period {year}-{month:02d} is published in several layouts")
    table = tables[found[0]["schema_version"]]
    trips = read_table(spark, data_dir, table)
    return trips.where((F.col("batch_year") == year) & (F.col("batch_month") == month))


def _period(year, month) -> tuple[int, int]:
    y, m = int(year), int(month)
    if not 1 <= m <= 12:
        raise ValueError(f"month out of range: {month}")
    return y, m
