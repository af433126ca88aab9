r"""Renders conversations in a marked-up template that a deterministic parser reads back exactly.

A turn is ``<|im_start|>role``, a newline, its text and ``<|im_end|>`` with a
newline. Between these marks no ``<|`` may stand. A turn is first rendered as
it is and parsed again; when the parser recovers anything else than the source,
its content is escaped: ``<|`` becomes ``<\|``, and each ``<\..\|`` gets one more
backslash, so that taking one away restores every text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

START, END, NEWLINE = "<|im_start|>", "<|im_end|>\n", "<|nl|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END))


def parse_turns(formatted: Column) -> Column:
    """The (role, text) turns of a rendered conversation, in order."""
    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        body = F.substring_index(F.substr(part, F.char_length(head) + 2), "<|", 1)
        return F.struct(unescape(F.replace(head, F.lit(NEWLINE), F.lit("\n"))).alias("role"), unescape(body).alias("text"))

    return F.transform(F.filter(F.split(formatted, r"<\|im_start\|>"), lambda part, i: i > 0), turn)


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``formatted`` and ``loss_mask``, the spans (start, length) to learn from.

    Spans count characters from 0 and cover the texts of ``learned_role``. Null
    roles and texts are empty. Rows with the same turn number all stay, ordered
    by role and text; null turns come first, and a null conversation is one of
    its own. Without rows there is no conversation. Other columns are not read.
    """
    source = turns.select(F.col(conversation).alias("_conv"), F.col(turn).alias("_turn"),
                          F.coalesce(F.col(role), F.lit("")).alias("_role"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    recovered = parse_turns(_render(F.col("_role"), F.col("_text")))
    same = (F.size(recovered) == 1) & (F.get(recovered, F.lit(0)) == F.struct(F.col("_role").alias("role"), F.col("_text").alias("text")))
    fitting = source.withColumn("_same", same).select(
        "_conv", "_turn", "_role", "_text",
        F.when(F.col("_same"), F.col("_role")).otherwise(F.replace(escape(F.col("_role")), F.lit("\n"), F.lit(NEWLINE))).alias("head"),
        F.when(F.col("_same"), F.col("_text")).otherwise(escape(F.col("_text"))).alias("body"))
    rendered = fitting.withColumn("piece", _render(F.col("head"), F.col("body"))).withColumn("chars", F.char_length("piece").cast("long"))
    before = Window.partitionBy("_conv").orderBy("_turn", "_role", "_text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rendered.withColumn("starts", F.sum("chars").over(before) - F.col("chars")).select(
        "_conv", F.struct("starts", "piece", (F.col("_role") == learned_role).alias("learned"),
                          (F.col("starts") + len(START) + F.char_length("head") + 1).alias("start"),
                          F.char_length("body").cast("long").alias("length")).alias("placed"))
    whole = placed.groupBy("_conv").agg(F.sort_array(F.collect_list("placed")).alias("placed"))
    return whole.select(
        F.col("_conv").alias(conversation), F.array_join("placed.piece", "").alias("formatted"),
        F.transform(F.filter("placed", lambda p: p["learned"]), lambda p: F.struct(p["start"], p["length"])).alias("loss_mask"))


def read_back(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Counts and SHA-256 digests of what the rendered conversations hold, recovered from them alone."""
    learned = F.transform("loss_mask", lambda m: unescape(F.substr("formatted", (m["start"] + 1).cast("int"), m["length"].cast("int"))))
    read = formatted.select(conversation, "formatted", parse_turns(F.col("formatted")).alias("turns"), F.array_join(learned, "").alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        conversation, F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
