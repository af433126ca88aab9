"""Reading the corpus tables and storing intermediate ones where all executors reach them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.session import work_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet into the shared work folder and read back.

    Cuts the lineage: a lost executor costs no more than the tasks that read
    the stored rows.
    """
    spark = df.sparkSession
    path = work_dir(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def with_row(df: DataFrame, key: str) -> DataFrame:
    """``key`` beside the whole ``row``, so that a join can't mix up columns of the same name."""
    return df.select(F.col(key).alias("key"), F.struct("*").alias("row"))


BITMAP_BITS = 1 << 15  # of one row that Spark's bitmap aggregate gives
MOST_BITMAPS = 1 << 12


def maybe_among(rows: DataFrame, keys: DataFrame, n_keys: int) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not among ``keys``, and without moving any.

    A bitmap marks the hashes of the keys. It is sent to all tasks and has 16 bits a key, but 16 MB at
    most, whatever the number of keys; beyond that fewer rows are left out.
    """
    spread = BITMAP_BITS * min(MOST_BITMAPS, -(-16 * n_keys // BITMAP_BITS) or 1)
    hashed = F.pmod(F.xxhash64("key"), F.lit(spread))
    # Bits are numbered within a bitmap from its lowest byte on.
    bitmaps = (keys.select(hashed.alias("hash")).groupBy(F.expr(f"hash div {BITMAP_BITS}").alias("bitmap"))
               .agg(F.bitmap_construct_agg(F.col("hash") % BITMAP_BITS).alias("bits")))
    marked = f"shiftright(cast(conv(hex(substring(bits, cast(hash % {BITMAP_BITS} div 8 + 1 as int), 1)), 16, 10) as int), cast(hash % 8 as int)) % 2 = 1"
    return (rows.withColumn("hash", hashed).withColumn("bitmap", F.expr(f"hash div {BITMAP_BITS}"))
            .join(F.broadcast(bitmaps), "bitmap").where(marked).select(*rows.columns))


def in_batches(items: DataFrame, key: str, text: str, rows: int = 2000, size: int = 4 << 20) -> Iterator[pa.Table]:
    """The rows of a table of queries as (key, text), in batches small enough to send to every task.

    Batches follow a hash of the row and hold about ``rows`` rows and ``size`` bytes at most.
    """
    source = items.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text <> ''")
    n, total = source.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    batches = max(-(-n // rows), -(-total // size))
    for b in range(batches):
        yield source.where(F.pmod(F.xxhash64("key", "text"), F.lit(batches)) == b).toArrow()
