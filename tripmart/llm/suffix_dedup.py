"""Removes every byte of a text that lies in a 100-byte string which starts earlier in the corpus.

Equal strings of that length hold the same anchor: their 40-byte piece of the
smallest hash. So only anchors are shuffled, and only those that occur again
bring their surroundings to a task. There, the bytes behind and before each anchor
are put in suffix order, and common lengths of neighbours tell which
strings around it are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripmart.llm.suffix_order import common_lengths, order_suffixes
from tripmart.llm.tables import read_table, stored
from tripmart.llm.texthash import INVERSE_POWERS, POWERS, chunks, constants, mix, releasing, text_bytes

LENGTH = 100
ANCHOR = 40
AROUND = LENGTH - ANCHOR
BYTES = constants(256, 5)
TASK_ANCHORS = 50_000
# Strings by how many of their bytes lie before the anchor. Places of a frequent anchor are dealt out range by range.
RANGES = ((0, 15), (16, 30), (31, 45), (46, AROUND))
SHARES = 1000


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    step = 1
    while 2 * step <= width:
        values = pick(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all anchors of texts that lie end to end."""
    none = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    if len(data) < LENGTH:
        return none
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTES[data] * POWERS.upto(len(data)), out=sums[1:])
    hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * INVERSE_POWERS.upto(len(data))[:len(data) - ANCHOR + 1])
    smallest = _sliding(hashes, AROUND + 1, np.minimum)
    # Strings that would run into the next text don't count.
    room = np.repeat(offsets[1:], np.diff(offsets))[:len(smallest)] - np.arange(len(smallest))
    smallest[room < LENGTH] = 0
    padding = np.zeros(AROUND, np.uint64)
    chosen = _sliding(np.concatenate((padding, smallest, padding)), AROUND + 1, np.maximum)
    at = np.flatnonzero((chosen == hashes) & (chosen > 0))
    return at, hashes[at]


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, text_id, at) of all anchors; a text met before in the task brings none."""
    met: set[int] = set()
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        fresh = np.array([not (i in met or met.add(i)) for i in ids.tolist()], bool)
        data, offsets = text_bytes(batch.column(1).filter(pa.array(fresh)))
        ids = ids[fresh]
        for first, last in chunks(offsets):
            near = offsets[first:last + 1] - offsets[first]
            at, hashes = anchors(data[offsets[first]:offsets[last]], near)
            text = np.searchsorted(near, at, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(ids[first + text]), pa.array((at - near[text]).astype(np.int32))],
                names=["anchor", "text_id", "at"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each listed anchor, those before it in reverse."""
    for batch in batches:
        for key, text_id, text, places in zip(*(batch.column(i) for i in range(4))):
            text, places = text.as_py().encode(), places.values
            ats = places.field("at")
            behind = [text[a + ANCHOR:a + LENGTH] for a in ats.to_pylist()]
            before = [text[max(0, a - AROUND):a][::-1] for a in ats.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [places.field("anchor"), places.field("n"), pa.array(np.full(len(ats), key.as_py(), np.int64)),
                 pa.array(np.full(len(ats), text_id.as_py(), np.int64)), ats, pa.array(before, pa.binary()), pa.array(behind, pa.binary())],
                names=["anchor", "n", "key", "text_id", "at", "before", "behind"])


def _padded(strings: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    return (np.frombuffer(b"".join([s.ljust(AROUND, b"\0") for s in strings]), np.uint8).reshape(-1, AROUND),
            np.array([len(s) for s in strings], np.int64))


def repeated_starts(rows: pd.DataFrame) -> pd.DataFrame:
    """(key, text_id, at, low, high): how far before an anchor strings start that an earlier place has too; -1 for none.

    ``rows`` holds each surroundings of an anchor once, at its first place. Only strings that start
    between ``least`` and ``most`` bytes before the anchor are compared, within each ``part``.
    """
    rows = rows.sort_values(["key", "text_id", "at"], ignore_index=True)
    parts = pd.factorize(rows["part"])[0]
    (left, left_size), (right, right_size) = _padded(rows["before"]), _padded(rows["behind"])
    left_order, right_order = order_suffixes(parts, left), order_suffixes(parts, right)
    left_shared, right_shared = common_lengths(parts, left, left_order), common_lengths(parts, right, right_order)
    n = len(rows)
    low, high = np.full(n, -1), np.full(n, -1)
    left_class, right_class = np.empty(n, np.int64), np.empty(n, np.int64)
    left_size, right_size = np.minimum(left_size, rows["most"]), np.minimum(right_size, AROUND - rows["least"])
    for a in range(AROUND + 1):  # strings that start a bytes before the anchor
        left_class[left_order] = np.cumsum(left_shared < a)
        right_class[right_order] = np.cumsum(right_shared < AROUND - a)
        whole = np.flatnonzero((left_size >= a) & (right_size >= AROUND - a))
        _, first, string = np.unique(left_class[whole] * (n + 1) + right_class[whole], return_index=True, return_inverse=True)
        later = whole[first[string] != np.arange(len(whole))]
        low[later[low[later] < 0]] = a
        high[later] = a
    return rows[["key", "text_id", "at"]].assign(low=low, high=high)


def _parts(rows: DataFrame, task_anchors: int) -> DataFrame:
    """``rows`` with the ``part`` in which each is compared: its anchor, or for a frequent one also a range of starts and the bytes common to all strings in it."""
    few = rows.where(F.col("n") <= task_anchors).select("*", F.col("anchor").alias("part"), F.lit(0).alias("least"), F.lit(AROUND).alias("most"))
    ranges = F.array(*[F.struct(F.lit(a).alias("least"), F.lit(b).alias("most")) for a, b in RANGES])
    many = (rows.where(F.col("n") > task_anchors).withColumn("range", F.explode(ranges)).select("*", "range.*")
            .where(f"octet_length(before) >= least AND octet_length(behind) >= {AROUND} - most")
            .withColumn("part", F.expr(f"xxhash64(anchor, least, substring(before, 1, least), substring(behind, 1, {AROUND} - most))")))
    return few.unionByName(many.select(*few.columns))


def _joined(starts: list[dict]) -> dict[int, tuple[int, int]]:
    """Each anchor's starts over all ranges it was compared in."""
    found: dict[int, tuple[int, int]] = {}
    for s in starts:
        low, high = found.get(s["at"], (-1, -1))
        found[s["at"]] = s["low"] if low < 0 else min(low, s["low"]) if s["low"] >= 0 else low, max(high, s["high"])
    return found


def _spans(size: int, ats: list[int], starts: dict[int, tuple[int, int]]) -> list[list[int]]:
    """Merged spans of a text that its anchors at ``ats`` show to be repeated.

    Anchors without an entry in ``starts`` have the same surroundings as an earlier place.
    """
    merged: list[list[int]] = []
    found = []
    for at in ats:
        left, right = min(at, AROUND), min(size - at - ANCHOR, AROUND)
        low, high = starts.get(at, (AROUND - right, left if left + right >= AROUND else -1))
        if high >= 0:
            found.append([at - high, at - low + LENGTH])
    for span in sorted(found):
        if merged and span[0] <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], span[1])
        else:
            merged.append(span)
    return merged


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their repeated spans, and these merged; columns key, n_bytes, removed, kept, text_id."""
    for batch in batches:
        out = []
        for key, text, copy, ats, starts in zip(*(batch.column(i) for i in range(5))):
            text = (text.as_py() or "").encode()
            if copy.as_py():
                merged = [[0, len(text)]] if len(text) >= LENGTH else []
            else:
                merged = _spans(len(text), ats.as_py() or [], _joined(starts.as_py() or []))
            kept, end = [], 0
            for a, b in merged:
                kept.append(text[end:a])
                end = b
            out.append((key.as_py(), len(text), [{"start": a, "end": b} for a, b in merged], b"".join([*kept, text[end:]])))
        keys, sizes, removed, kept = zip(*out) if out else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()),
             pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary()), batch.column(5)],
            names=["key", "n_bytes", "removed", "kept", "text_id"])


def _recurring(places: DataFrame) -> DataFrame:
    """The rows of ``places`` whose anchor has another place, with the number ``n`` of places.

    Fewer than ``SHARES`` anchors can hold more than that share of all places
    each. These few are broadcast, so that their places stay where they are.
    """
    place = F.xxhash64("text_id", "at")
    anchors_ = stored(places.groupBy("anchor").agg(F.count("*").alias("n"), F.min(place).alias("low"), F.max(place).alias("high"))
                      .where("low <> high").select("anchor", "n"), "recurring-anchors")
    share = places.count() // SHARES
    frequent = F.broadcast(anchors_.where(F.col("n") > share))
    return places.join(frequent, "anchor").unionByName(
        places.join(frequent, "anchor", "left_anti").join(anchors_.where(F.col("n") <= share), "anchor"))


def drop_repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text", task_anchors: int = TASK_ANCHORS) -> DataFrame:
    """Per document its size, the byte spans ``removed`` (start, end), the bytes ``kept`` and ``text_id``, the hash of its text.

    A byte goes when any string of 100 bytes over it also starts earlier: in a
    document with a smaller key, or before it in the same one. Strings never
    cross documents and are judged on the input. Null texts are empty; texts under
    100 bytes stay whole. Keys are integers. Equal rows that share one are cut alike,
    different ones stand in a fixed order; a row without a key loses nothing. Other columns are not read.
    ``task_anchors`` is about how many places one task puts in order; an anchor with more is dealt out over many tasks.
    """
    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("text_id"))
    long_texts = source.where(F.octet_length("text") >= LENGTH)
    # The checksum tells texts apart that have the same hash.
    firsts = long_texts.groupBy("text_id", F.crc32(F.col("text").cast("binary"))).agg(F.min("key").alias("key")).where("key IS NOT NULL").select("text_id", "key")
    places = stored(long_texts.where("key IS NOT NULL").select("text_id", "text").mapInArrow(releasing(_anchor_rows), "anchor long, text_id long, at int"), "anchors")
    again = _recurring(places).groupBy("text_id").agg(F.collect_set(F.struct("at", "anchor", "n")).alias("places"))
    listed = stored(again.join(firsts, "text_id").select("key", "text_id", "places"), "repeated-anchors")
    around = (source.join(listed, ["key", "text_id"]).select("key", "text_id", "text", "places")
              .mapInArrow(releasing(_surroundings), "anchor long, n long, key long, text_id long, at int, before binary, behind binary"))
    # What a passage's copies have in common collapses here, before any task orders it.
    distinct = stored(around.groupBy("anchor", "n", "before", "behind").agg(F.min(F.struct("key", "text_id", "at")).alias("first"))
                      .select("anchor", "n", "before", "behind", "first.*"), "surroundings")
    parts = _parts(distinct, task_anchors)
    packs = -(-distinct.count() // task_anchors) or 1
    starts = (parts.select("part", "least", "most", "key", "text_id", "at", "before", "behind").groupBy(F.pmod("part", F.lit(packs)))
              .applyInPandas(repeated_starts, "key long, text_id long, at int, low int, high int"))
    by_text = starts.groupBy("key", "text_id").agg(F.collect_list(F.struct("at", "low", "high")).alias("starts"))
    found = (firsts.join(listed.select("key", "text_id", F.col("places.at").alias("ats")), ["key", "text_id"], "left")
             .join(by_text, ["key", "text_id"], "left").withColumn("first", F.lit(True)))
    # Copies are known by not being their text's first row, so that no join meets a text with many copies.
    copy = F.col("key").isNotNull() & F.col("first").isNull()
    return (source.join(found, ["key", "text_id"], "left").select("key", "text", copy.alias("copy"), "ats", "starts", "text_id")
            .mapInArrow(releasing(_cut), "key long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary, text_id long").withColumnRenamed("key", key))


def replace_with_kept(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with what is left of their texts, without those of which nothing is left.

    A character that loses some of its bytes goes as a whole. A row without a key loses nothing.
    Different texts that share a key each keep their own rest.
    """
    kept = drop_repeated_strings(docs, key, text).mapInArrow(_as_text, "key long, text_id long, kept string").dropDuplicates(["key", "text_id"])
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_id"), F.struct("*").alias("row"))
    left = rows.withColumn("row", F.col("row").withField(text, F.lit(""))).join(kept.where("kept <> ''"), ["key", "text_id"])
    cut = left.select(F.col("row").withField(text, F.col("kept")).alias("row")).select("row.*")
    return cut.unionByName(docs.where(F.col(key).isNull() & (F.col(text) != "")))


def _as_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([k.as_py().decode("utf-8", "ignore") for k in batch.column(3)], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(4), texts], names=["key", "text_id", "kept"])


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    kept = drop_repeated_strings(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda s, x: s + x["end"] - x["start"])
    return kept.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
