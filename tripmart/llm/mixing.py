"""Mixes sources to target weights by fitting whole documents into word budgets.

Each source gets a budget. Full copies of the source fill most of it; for what
remains, documents are counted by exact length, a share of each length is
taken, and a bounded knapsack closes the gap. Which documents of a length are
taken follows from a seeded hash of their id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripmart.llm.tables import read_table, stored

WORD_GAP = r"[\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
# The knapsack closes gaps up to this many words; larger gaps are first narrowed with whole documents.
KNAPSACK_WORDS = 4096
HASH_RANGES = 1024


def word_count(text: Column) -> Column:
    """Runs of characters other than space and tab to carriage return; 0 for null."""
    words = F.size(F.filter(F.split(text, WORD_GAP), lambda w: w != ""))
    return F.when(text.isNull(), 0).otherwise(words).cast("long")


def fill_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their words come nearest to ``budget`` from below."""
    total = int((sizes * counts).sum())
    if budget >= total:
        return counts.copy()
    # An even share of every length, or else the longest first, where only that comes closer.
    even = _fill(sizes, counts, budget, (counts * (budget / total)).astype(np.int64))
    if (even * sizes).sum() == budget:
        return even
    longest = _fill(sizes, counts, budget, np.zeros_like(counts))
    return longest if (longest * sizes).sum() > (even * sizes).sum() else even


def _fill(sizes: np.ndarray, counts: np.ndarray, budget: int, taken: np.ndarray) -> np.ndarray:
    """``taken`` with more documents, down to the smallest gap that the knapsack leaves."""
    left = budget - int((sizes * taken).sum())
    for i in np.argsort(-sizes, kind="stable"):
        if left <= KNAPSACK_WORDS:
            break
        if sizes[i] > 0:
            more = min(int(counts[i] - taken[i]), (left - KNAPSACK_WORDS + int(sizes[i]) - 1) // int(sizes[i]), left // int(sizes[i]))
            taken[i] += more
            left -= more * int(sizes[i])
    window = min(left, KNAPSACK_WORDS)
    # by[w]: the size whose document completes w words; used[w]: how many of that size stand on the way to w.
    by, used = [0] + [None] * window, [0] * (window + 1)
    for i in np.flatnonzero((sizes > 0) & (sizes <= window) & (counts > taken)).tolist():
        if by[window] is not None:
            break
        size, spare, used = int(sizes[i]), int(counts[i] - taken[i]), [0] * (window + 1)
        for w in range(size, window + 1):
            if by[w] is None and by[w - size] is not None and used[w - size] < spare:
                by[w], used[w] = i, used[w - size] + 1
    at = max(w for w in range(window + 1) if by[w] is not None)
    while at:
        taken[by[at]] += 1
        at -= int(sizes[by[at]])
    return taken


def source_targets(sources: DataFrame, weights=WEIGHTS) -> DataFrame:
    """Each source's word budget: shares by weight, none above ``MOST_COPIES`` times its size.

    ``sources`` has source, source_size and nth, the source's place in code
    point order with null last. What exceeds a source's bound is shared again by weight.
    Runs as window sums over one row per source: sources sorted by the
    multiple of their weight at which they fill up; all before the break are full.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("nth") % len(weights) + 1).cast("int"))
    bound = F.col("source_size") * float(MOST_COPIES)
    by_fill = Window.orderBy("fills_at", "nth")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranked = sources.withColumns({"weight": weight, "bound": bound}).withColumn("fills_at", F.col("bound") / F.col("weight"))
    shared = ranked.withColumns({
        "level": (F.sum("source_size").over(everything) - F.coalesce(F.sum("bound").over(before), F.lit(0.0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))})
    # The first source that its share doesn't fill sets the level for itself and all after it.
    open_level = F.min(F.when(F.col("level") < F.col("fills_at"), F.struct("fills_at", "nth", "level"))).over(everything)["level"]
    return shared.withColumn("open_level", open_level).select(
        "source", "source_size",
        F.least(F.col("bound"), F.coalesce(F.col("open_level") * F.col("weight"), F.col("bound"))).alias("target"))


def _fit_sources(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for row in rows.itertuples(index=False):
            sizes = np.array([x["size"] for x in row.lengths], np.int64)
            counts = np.array([x["n"] for x in row.lengths], np.int64)
            total = max(int((sizes * counts).sum()), 1)
            budget = round(row.target)
            copies = min(budget // total, MOST_COPIES)
            yield pd.DataFrame({
                "nth": row.nth, "size": sizes, "copies": copies,
                "extra": fill_budget(sizes, counts, budget - copies * total) if copies < MOST_COPIES else 0 * counts})


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights=WEIGHTS, seed: int = 7) -> DataFrame:
    """One row per document: key, source, size, source_size, target, how many ``copies`` of it the mix takes, and ``text_id``, its text's hash.

    Each source's copies add up to its target within the smallest gap that
    whole documents leave. Null and empty texts have size 0 and add nothing;
    a null source is a source of its own, ordered last; repeated keys are
    chosen one by one in the order of their size, and equal runs choose alike. An empty table
    gives no rows. Other columns are not read.
    """
    sized = stored(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
                               F.xxhash64(text).alias("text_id"))
                   .withColumn("spot", F.xxhash64(F.col("key"), F.lit(seed)))
                   .withColumn("range", F.pmod("spot", F.lit(HASH_RANGES))), "mix-sizes")
    # Counts by source, length and hash range: all later steps but the last read only these.
    counted = stored(sized.groupBy("source", "size", "range").agg(F.count("*").alias("n")), "mix-counts")
    lengths = counted.groupBy("source", "size").agg(F.sum("n").alias("n"))
    sources = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"),
                                            F.collect_list(F.struct("size", "n")).alias("lengths"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    placed = sources.withColumn("nth", (F.row_number().over(order) - 1).cast("long"))
    targets = source_targets(placed, weights)
    budgets = stored(placed.select("source", "nth", F.array_sort("lengths").alias("lengths"))
                     .join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s"), "mix-budgets")
    fitted = (budgets.select("nth", "target", "lengths")
              .mapInPandas(_fit_sources, "nth long, size long, copies long, extra long"))
    plan = (fitted.join(budgets.select("nth", "source", "source_size", "target"), "nth")
            .select(F.col("source").alias("s"), F.col("size").alias("z"), "copies", "extra", "source_size", "target"))
    # Documents of a length are taken in hash order: whole ranges first, then some of one range.
    in_range = Window.partitionBy("source", "size").orderBy("range")
    ranges = (counted.withColumn("before", F.sum("n").over(in_range) - F.col("n"))
              .join(plan, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")))
              .select("s", "z", F.col("range").alias("r"), "source_size", "target", "copies", (F.col("extra") - F.col("before")).alias("wanted")))
    place = F.row_number().over(Window.partitionBy("source", "size", "range").orderBy("spot", "key"))
    return (sized.withColumn("place", place)
            .join(ranges, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")) & (F.col("range") == F.col("r")))
            .select(F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target",
                    (F.col("copies") + (F.col("place") <= F.col("wanted")).cast("long")).alias("copies"), "text_id"))


def repeat_to_mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` as the mix takes them: some not at all, some in several copies, with the columns they came with.

    Rows that agree in key, source and text share the copies taken of them evenly.
    """
    same = [F.coalesce(F.col(key).cast("string"), F.lit("")).alias("k"), F.col(key).isNull().alias("no_key"),
            F.coalesce(F.col(source).cast("string"), F.lit("")).alias("s"), F.col(source).isNull().alias("no_source")]
    names = ["k", "no_key", "s", "no_source", "text_id"]
    taken = (mix_sources(docs, key, text, source).groupBy(*same, "text_id").agg(F.sum("copies").alias("copies"), F.count("*").alias("rows"))
             .where("copies > 0"))
    rows = docs.select(*same, F.xxhash64(text).alias("text_id"), F.struct("*").alias("row"))
    place = F.row_number().over(Window.partitionBy(*names).orderBy("copies"))
    times = F.expr("cast(copies div rows + if(place <= copies % rows, 1, 0) as int)")
    return (rows.join(taken, names).withColumn("place", place).withColumn("times", times).where("times > 0")
            .select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*"))


def documents_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, beside its source's size and target."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")
