"""Removes lines or sentences that an earlier document, or an earlier place in the same one, already has."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.tables import read_table

MIN_WORDS = 5
# Patterns of what parts units. A sentence ends with its line, or at an end mark with spaces behind it.
LINES = "\n"
SENTENCES = r"\n|(?<=[.!?]) +"
# Shorter sentences are common phrases more often than copied text.
SENTENCE_WORDS = 10
GAP = r"[\x20\x09-\x0D]+"


def normalised(unit: Column) -> Column:
    """Lower case, with each run of white space as one space and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(unit), GAP, " "))


def drop_repeated_units(docs: DataFrame, key: str = "doc_id", text: str = "text", separator: str = LINES,
                        min_words: int = MIN_WORDS) -> DataFrame:
    """Every document's ``kept_text`` and the spans (start, length) ``removed`` from the original.

    Units are what matches of the pattern ``separator`` part; those of at least ``min_words`` words
    count as equal when their normalised forms are. The first by key and
    position stays. Blank units always stay. Offsets count characters of the original text from 0. Where units
    go, one separator is left between their neighbours, a newline if there was any. A
    null or empty text has no units. Keys should be unique: rows that share one, or
    have none, count as one document for ranking, and a unit stays where any of them is
    first. Columns other than key and text are not read.
    """
    source = docs.select(F.col(key).cast("long").alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    units = F.split("_text", separator)

    def counts(unit: Column) -> Column:
        return (unit != "") & (F.size(F.split(unit, " ")) >= min_words)

    spread = source.select("_key", F.posexplode(units).alias("nth", "unit")).withColumn("unit", normalised(F.col("unit")))
    # First occurrences go back to their documents by key. So a line that half the corpus
    # has comes to one row per task, and no join meets it.
    new = (spread.where(counts(F.col("unit"))).groupBy(F.unhex(F.md5("unit")).alias("digest")).agg(F.min(F.struct("_key", "nth")).alias("first"))
           .groupBy(F.col("first._key").alias("_new_key")).agg(F.collect_set("first.nth").alias("new")))
    judged = F.array_compact(F.transform(units, lambda unit, nth: F.when(counts(normalised(unit)), nth)))
    gone = F.array_except(judged, F.coalesce("new", F.array().cast("array<int>")))
    return source.join(new, F.col("_key").eqNullSafe(F.col("_new_key")), "left").select("_key", "_text", gone.alias("gone")).mapInPandas(
        _without_units(separator), "_key long, n_units long, removed array<struct<start: long, length: long>>, kept_text string"
    ).withColumnRenamed("_key", key)


def _without_units(separator: str):
    between = re.compile(separator)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for key, text, gone in zip(rows["_key"], rows["_text"], rows["gone"]):
                gaps = [m.span() for m in between.finditer(text)]
                if not len(gone):
                    out.append((key, len(gaps) + 1, [], text))
                    continue
                units = list(zip([0, *(b for _, b in gaps)], [*(a for a, _ in gaps), len(text)]))
                drop, kept, last = set(gone.tolist()), [], -1
                for i, (a, b) in enumerate(units):
                    if i not in drop:
                        if last >= 0:
                            skipped = [text[x:y] for x, y in gaps[last:i]]
                            kept.append("\n" if "\n" in skipped else skipped[0])
                        kept.append(text[a:b])
                        last = i
                out.append((key, len(units), [(units[i][0], units[i][1] - units[i][0]) for i in sorted(drop)], "".join(kept)))
            yield pd.DataFrame(out, columns=["_key", "n_units", "removed", "kept_text"])

    return cut


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's remaining text, and the original offsets of the sentences it loses."""
    kept = drop_repeated_units(read_table(spark, data_dir, "documents"), separator=SENTENCES, min_words=SENTENCE_WORDS)
    return kept.select("doc_id", "n_units", F.size("removed").cast("long").alias("n_removed"), "removed", "kept_text")
