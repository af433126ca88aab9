"""Rejects low-quality documents by a table of thresholds, in one Spark projection.

Every measure is a built-in SQL function of the text and every rule compares
one measure with a bound, so the verdict needs no shuffle and no user function.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.tables import read_table

WORD_GAP = r"[\\x20\\x09-\\x0D]+"
WINDOW = 8

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "with",
    "der", "die", "und", "den", "von", "das", "mit", "nicht", "ist", "ein",
    "le", "la", "les", "de", "et", "des", "un", "une", "est", "pour",
    "el", "los", "las", "que", "y", "en", "por", "con", "del", "se",
)

# measure, lowest and highest value of a document that is kept (None: no bound).
THRESHOLDS = (
    ("mean_word_chars", 2.0, 12.0),
    ("symbols_per_word", None, 0.1),
    ("stop_word_share", 0.02, None),
    ("duplicate_line_share", None, 0.34),
)


def _measured(docs: DataFrame, text: str) -> DataFrame:
    """Count columns beside the documents' own, built step by step so that each array is made once."""
    stops = ", ".join(f"'{w}'" for w in STOP_WORDS)
    pairs = "zip_with(slice({0}, 1, greatest(0, size({0}) - {1})), slice({0}, {1} + 1, greatest(0, size({0}) - {1})), (a, b) -> xxhash64(a, b))"
    kept = ["_row", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stop_words"]
    return (
        docs.select(F.struct("*").alias("_row"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
        .selectExpr("_row", "_text", f"filter(split(_text, '{WORD_GAP}'), w -> w <> '') AS _words",
                    r"filter(split(_text, '\\n'), l -> l rlike '[^\\x20\\x09-\\x0D]') AS _lines")
        .selectExpr(
            "_row", "CAST(size(_words) AS BIGINT) AS n_words",
            "CAST(char_length(array_join(_words, '')) AS BIGINT) AS word_chars",
            "CAST(char_length(_text) - char_length(translate(_text, '#*$%&|<>', '')) AS BIGINT) AS n_symbols",
            "CAST(size(_lines) AS BIGINT) AS n_lines",
            "CAST(size(_lines) - size(array_distinct(_lines)) AS BIGINT) AS n_dup_lines",
            f"CAST(size(filter(_words, w -> lower(w) IN ({stops}))) AS BIGINT) AS n_stop_words",
            "transform(_words, w -> xxhash64(w)) AS _one")
        .selectExpr(*kept, pairs.format("_one", 1) + " AS _two")
        .selectExpr(*kept, pairs.format("_two", 2) + " AS _four")
        .selectExpr(*kept, pairs.format("_four", 4) + " AS _windows")
        # Only texts with a repeated window pay for sorting their windows.
        .selectExpr(*kept, "CASE WHEN size(array_distinct(_windows)) < size(_windows) THEN "
                           "sort_array(transform(_windows, (h, i) -> struct(h, i))) ELSE array() END AS _sorted")
        .selectExpr(*kept, "sort_array(transform(filter(_sorted, (w, i) -> w.h <=> get(_sorted, i - 1).h OR "
                           "w.h <=> get(_sorted, i + 1).h), w -> w.i)) AS _starts")
        .selectExpr(*kept, "CASE WHEN size(_starts) = 0 THEN 0L ELSE aggregate(zip_with(slice(_starts, 2, size(_starts)), "
                           f"slice(_starts, 1, size(_starts) - 1), (b, a) -> least({WINDOW}, b - a)), {WINDOW}L, (s, x) -> s + x) "
                           "END AS n_repeat_words")
    )


def _verdict(thresholds) -> Column:
    """One condition that holds when every measure lies within its bounds."""
    words, lines = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("n_lines"), F.lit(1))
    measures = {
        "mean_word_chars": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "stop_word_share": F.col("n_stop_words") / words,
        "duplicate_line_share": F.col("n_dup_lines") / lines,
    }
    tests = [measures[m] >= low for m, low, _ in thresholds if low is not None]
    tests += [measures[m] <= high for m, _, high in thresholds if high is not None]
    return reduce(Column.__and__, tests, F.lit(True))


def judge_quality(docs: DataFrame, text: str = "text", thresholds=THRESHOLDS) -> DataFrame:
    """Each document's measures and verdict, with the document's own row as struct ``document``.

    ``base_failed`` marks texts of under 20 words, or with over 30% of their
    words in repeated 8-word windows; ``kept`` is what passes this and every
    threshold. A null or empty text has no words and fails. Equal documents get
    equal verdicts, an empty table stays empty, and columns of any name may
    stand beside the text because they travel inside ``document``.
    """
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = _measured(docs, text).select(F.struct(
        F.col("_row").alias("document"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "n_lines", "n_stop_words", base.alias("base_failed"), (~base & _verdict(thresholds)).alias("kept")).alias("judged"))
    # A caller's filter stops at this generator. Pushed below, it would repeat the whole chain of measures in one condition.
    return judged.select(F.inline(F.array("judged")))


def drop_low_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, with the columns they came with."""
    return judge_quality(docs, text).where("kept").select("document.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, symbol, line and repetition counts and the verdict of every document."""
    return judge_quality(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_lines", "n_stop_words")
