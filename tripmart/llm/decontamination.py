"""Finds documents that repeat benchmark items word by word, and removes them.

Each run of documents becomes a suffix array over its words. Only stretches in
which every two neighbouring words also stand side by side in some item can hold
a match, so only these enter the array. Every suffix of every item is then searched in it by bisection, which
gives its longest match and all places of its first words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.tables import in_batches, read_table, stored
from tripmart.llm.texthash import TERMS, chunks, text_bytes, word_hashes

WINDOW = 10
SHARD_BYTES = 16 << 20
SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])


class Items:
    """The words of benchmark items end to end, each item closed by a 0."""

    def __init__(self, texts: pa.Array, window: int):
        words, firsts = word_hashes(*text_bytes(texts), TERMS)
        self.vocabulary, numbers = np.unique(words, return_inverse=True)
        sizes = np.diff(firsts)
        self.track = np.insert(numbers + 1, firsts[1:], 0)
        self.item = np.repeat(np.arange(len(sizes)), sizes + 1)
        starts = firsts[:-1] + np.arange(len(sizes))
        self.at = np.flatnonzero(self.track)  # where suffixes start
        self.left = (starts + sizes)[self.item[self.at]] - self.at  # their words
        # A window has ``window`` words, or is a shorter item as a whole.
        self.window = np.where(sizes[self.item[self.at]] >= window, window, np.where(self.at == starts[self.item[self.at]], self.left, window))
        self.longest, self.shortest = int(sizes.max(initial=0)), int(np.minimum(sizes[sizes > 0], window).min(initial=window))
        self.pairs = np.unique(self._pairs(self.track[:-1], self.track[1:]))

    def _pairs(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first * (len(self.vocabulary) + 1) + second

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """Each word's number in the items, from 1; 0 for words that no item has."""
        if not len(self.vocabulary):
            return np.zeros(len(words), np.int64)
        at = np.searchsorted(self.vocabulary, words)
        at[at == len(self.vocabulary)] = 0
        return np.where(self.vocabulary[at] == words, at + 1, 0)


class SuffixArray:
    """The stretches of some documents that may match an item, with all their suffixes in order."""

    def __init__(self, words: np.ndarray, firsts: np.ndarray, items: Items):
        self.items = items
        numbers = items.numbers(words)
        joined = np.zeros(len(numbers) + 1, bool)  # whether a word goes on from the one before
        both = np.flatnonzero((numbers[1:] > 0) & (numbers[:-1] > 0))
        pairs = items._pairs(numbers[both], numbers[both + 1])
        joined[both[np.isin(pairs, items.pairs)] + 1] = True
        joined[firsts] = False
        begins = np.flatnonzero(~joined[:-1] & (numbers > 0))
        ends = np.flatnonzero(~joined[1:] & (numbers > 0)) + 1
        long = ends - begins >= items.shortest
        begins, sizes = begins[long], (ends - begins)[long]
        # ``place`` gives the word at each position of the track; every stretch is closed by a 0.
        closes = np.cumsum(sizes)
        self.place = np.insert(np.repeat(begins - closes + sizes, sizes) + np.arange(sizes.sum()), closes, -1)
        self.track = np.where(self.place >= 0, numbers[self.place], 0) if len(numbers) else np.zeros(0, np.int64)
        self.order = self._sorted(items.longest)

    def _sorted(self, depth: int) -> np.ndarray:
        """Positions by their next ``depth`` words: ranks by one word, then by two, four and so on."""
        rank, width = self.track, 1
        while width < depth:
            behind = np.concatenate((rank[width:] + 1, np.zeros(min(width, len(rank)), np.int64)))
            rank = np.unique(rank * (int(behind.max(initial=0)) + 1) + behind, return_inverse=True)[1]
            width *= 2
            if len(rank) and rank.max() == len(rank) - 1:
                break
        return np.argsort(rank, kind="stable")

    def _common(self, places: np.ndarray, suffixes: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """How many words suffixes of the items have in common with those at ``places``, up to ``limits``."""
        shared, alive = np.zeros(len(places), np.int64), np.flatnonzero(limits > 0)
        while len(alive):
            alive = alive[self.track[places[alive] + shared[alive]] == self.items.track[suffixes[alive] + shared[alive]]]
            shared[alive] += 1
            alive = alive[shared[alive] < limits[alive]]
        return shared

    def _bisect(self, suffixes: np.ndarray, limits: np.ndarray, behind: bool) -> np.ndarray:
        """Where suffixes of the items, cut to ``limits`` words, belong: before or ``behind`` all that begin with them."""
        low, high = np.zeros(len(suffixes), np.int64), np.full(len(suffixes), len(self.order))
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            places, at, most = self.order[middle], suffixes[open_], limits[open_]
            shared = self._common(places, at, most)
            less = np.where(shared == most, behind, self.track[places + np.minimum(shared, most - 1)] < self.items.track[at + np.minimum(shared, most - 1)])
            low[open_[less]], high[open_[~less]] = middle[less] + 1, middle[~less]
        return low

    def longest(self) -> tuple[np.ndarray, np.ndarray]:
        """For every suffix of the items the words of its longest match, and a place of it in the track."""
        items = self.items
        if not len(self.order):
            return np.zeros(len(items.at), np.int64), np.zeros(len(items.at), np.int64)
        at = self._bisect(items.at, items.left, False)
        before, after = self.order[np.maximum(at - 1, 0)], self.order[np.minimum(at, len(self.order) - 1)]
        one, other = self._common(before, items.at, items.left), self._common(after, items.at, items.left)
        return np.maximum(one, other), np.where(one > other, before, after)

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All places of the items' windows, as first word, size and number of the window; then which window (in order) is in which item."""
        items = self.items
        found = np.flatnonzero((self.longest()[0] >= items.window) & (items.left >= items.window))
        at, size = items.at[found], items.window[found]
        low, high = self._bisect(at, size, False), self._bisect(at, size, True)
        # Equal windows share their range of the array.
        same, first, window = np.unique(low * (items.longest + 1) + size, return_index=True, return_inverse=True)
        counts = (high - low)[first]
        begins = np.cumsum(counts) - counts
        places = self.order[np.repeat(low[first] - begins, counts) + np.arange(counts.sum())]
        return self.place[places], np.repeat(size[first], counts), np.repeat(np.arange(len(same)), counts), *_pairs(window, items.item[at])


def _pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs in order."""
    base = int(second.max(initial=0)) + 1
    return np.divmod(np.unique(first * base + second), base)


def _runs(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, offsets = text_bytes(texts)
    for first, last in chunks(offsets, SHARD_BYTES):
        near = offsets[first:last + 1]
        yield first, last, *word_hashes(data[near[0]:near[-1]], near - near[0], TERMS)


def _spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans in order of their starts, with those that overlap or touch made one."""
    if not len(starts):
        return starts, ends
    reach = np.maximum.accumulate(ends)
    new = np.concatenate(([True], starts[1:] > reach[:-1]))
    return starts[new], reach[np.concatenate((np.flatnonzero(new)[1:] - 1, [len(starts) - 1]))]


def hits(texts: pa.Array, items: Items) -> Iterator[tuple[int, list[tuple[int, int]], list[int]]]:
    """Each text's number of words, its spans of words that repeat windows, and the items these are from."""
    for first, last, words, firsts in _runs(texts):
        place, size, window, of, item = SuffixArray(words, firsts, items).windows()
        order = np.argsort(place, kind="stable")
        place, size, window = place[order], size[order], window[order]
        document = np.searchsorted(firsts, place, "right") - 1
        # One place is left between documents, so that their spans don't touch.
        starts, ends = _spans(place + document, place + document + size)
        owner = document[np.searchsorted(place + document, starts)]
        starts, ends = starts - owner - firsts[owner], ends - owner - firsts[owner]
        holder, held = _pairs(document, window)
        begins, counts = np.searchsorted(of, held), np.searchsorted(of, held, "right") - np.searchsorted(of, held)
        holder, found = _pairs(np.repeat(holder, counts), item[np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())])
        texts_ = np.arange(last - first + 1)
        spans_at, items_at = np.searchsorted(owner, texts_).tolist(), np.searchsorted(holder, texts_).tolist()
        for d, n in enumerate(np.diff(firsts).tolist()):
            a, b = spans_at[d:d + 2]
            yield n, list(zip(starts[a:b].tolist(), ends[a:b].tolist())), found[items_at[d]:items_at[d + 1]].tolist()


def _report(items: Items, ids: list[str | None]):
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, named = [], [], []
            for (n, new, from_), old, before in zip(hits(batch.column(1), items), batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                if old:
                    joined = np.array(sorted([*new, *((s["start"], s["end"]) for s in old)]))
                    new = list(zip(*(x.tolist() for x in _spans(joined[:, 0], joined[:, 1]))))
                sizes.append(n)
                spans.append([{"start": a, "end": b} for a, b in new])
                named.append(sorted({*before, *(ids[i] for i in from_ if ids[i] is not None)}))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(spans, pa.list_(SPAN)), pa.array(named, pa.list_(pa.string())), pa.array(sizes, pa.int64())],
                names=["key", "text", "spans", "items", "n_words"])

    return report


def find_verbatim(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text",
                  window: int = WINDOW) -> DataFrame:
    """Per document ``n_words``, the ``spans`` (start, end) of words that repeat an item, and these ``items`` as sorted strings.

    Words are runs of digits, letters and characters beyond ASCII; A-Z count as a-z. A document repeats an item where it
    holds ``window`` of its words in a row, or all of a shorter item. Null and empty texts have no
    words. Items without words match nothing; what repeats an item without an id is a span, but names no item; items that
    share an id count as one. Every row gives a row, repeated ones and those without a key too. Other columns are not read.

    The items are sent to all tasks, in batches of bounded size; nothing is shuffled.
    """
    nothing = [F.array().cast("array<struct<start: long, end: long>>").alias("spans"), F.array().cast("array<string>").alias("items")]
    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), *nothing)
    kind = f"key {docs.schema[key].dataType.simpleString()}, text string, spans array<struct<start: long, end: long>>, items array<string>, n_words long"
    searched = False
    for batch in in_batches(items, item, item_text):
        if searched:
            found = stored(found, "verbatim-spans")
        ids = [None if i is None else str(i) for i in batch.column("key").to_pylist()]
        found = found.select("key", "text", "spans", "items").mapInArrow(_report(Items(batch.column("text").combine_chunks(), window), ids), kind)
        searched = True
    if not searched:
        found = found.mapInArrow(_report(Items(pa.array([], pa.string()), window), []), kind)
    return found.select(F.col("key").alias(key), "n_words", "spans", "items")


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
                      window: int = WINDOW) -> DataFrame:
    """The documents that repeat no item, with all their columns; see ``find_verbatim``."""
    def clean(searched: Items):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not spans for _, spans, _ in hits(batch.column(batch.schema.names.index(text)), searched)], pa.bool_()))

        return keep

    for batch in in_batches(items, item, item_text):
        docs = docs.mapInArrow(clean(Items(batch.column("text").combine_chunks(), window)), docs.schema)
    return docs


def longest_matches(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                    item_text: str = "text") -> DataFrame:
    """Per item its longest verbatim match in any document: ``n_words``, the document and the ``word`` where it starts there.

    Of equally long matches the one with the smallest key and place counts. Single words count as matches. Items that match nothing are left out.
    """
    def search(searched: Items):
        def longest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, _, words, firsts in _runs(batch.column(1)):
                    suffixes = SuffixArray(words, firsts, searched)
                    sizes, places = suffixes.longest()
                    best = np.lexsort((-sizes, searched.item[searched.at]))
                    best = best[np.unique(searched.item[searched.at][best], return_index=True)[1]]
                    best = best[sizes[best] > 0]
                    word = suffixes.place[places[best]] if len(best) else best
                    document = np.searchsorted(firsts, word, "right") - 1
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(searched.item[searched.at][best]), pa.array(sizes[best]), batch.column(0).take(pa.array(first + document)),
                         pa.array(word - firsts[document])], names=["nth", "n_words", "key", "word"])

        return longest

    answers = None
    for batch in in_batches(items, item, item_text):
        searched = Items(batch.column("text").combine_chunks(), 1)
        found = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(search(searched), "nth long, n_words long, key long, word long")
        best = found.groupBy("nth").agg(F.min(F.struct(-F.col("n_words"), "key", "word")).alias("best"))
        names = docs.sparkSession.createDataFrame(pa.table({"nth": np.arange(batch.num_rows), "item": batch.column("key")}))
        answer = best.join(names, "nth").select(F.col("item").alias(item), (-F.col("best.col1")).alias("n_words"), F.col("best.key").alias(key), "best.word")
        answers = answer if answers is None else answers.union(answer)
    if answers is None:
        answers = docs.sparkSession.createDataFrame([], f"{item} {items.schema[item].dataType.simpleString()}, n_words long, {key} long, word long")
    return answers


def documents_contaminated(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat benchmark items, and which items."""
    found = find_verbatim(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"), "spans")
