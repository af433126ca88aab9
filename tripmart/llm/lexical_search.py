"""Ranks documents for text queries, and reads most documents only through a small sketch.

A document's sketch has a fixed number of cells. Each of its terms falls into
one by its hash, and a cell keeps the greatest impact of the terms in it. So the
cells of a query's terms give a bound that no score exceeds. Documents are
scored exactly in the order of their bounds until no bound reaches the scores found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripmart.llm.tables import in_batches, read_table
from tripmart.llm.texthash import TERMS, chunks, text_bytes, word_hashes

TOP = 10
CELL_BITS = 10
# Documents scored per query before bounds are looked at again; doubled each time.
FIRST_SCORED = 16
# Bounds are added in single precision, which errs by less than this share.
SLACK = np.float32(1.0001)


class Queries:
    """Term lists of a batch of queries, with the distinct terms of all of them."""

    def __init__(self, texts: pa.Array):
        words, firsts = word_hashes(*text_bytes(texts), TERMS)
        self.terms, places = np.unique(words, return_inverse=True)
        query = np.repeat(np.arange(len(texts)), np.diff(firsts))
        pairs, self.repeats = np.unique(query * max(len(self.terms), 1) + places, return_counts=True)
        self.of, self.term = np.divmod(pairs, max(len(self.terms), 1))
        self.starts = np.searchsorted(self.of, np.arange(len(texts) + 1))

    def known(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which ``words`` are terms of a query, and their numbers."""
        at = np.searchsorted(self.terms, words)
        at[at == len(self.terms)] = 0
        known = np.flatnonzero(self.terms[at] == words)
        return known, at[known]


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of the batch's documents (first, last) with their words and where each document's words begin."""
    data, offsets = text_bytes(batch.column(batch.num_columns - 1))
    for first, last in chunks(offsets):
        near = offsets[first:last + 1]
        yield first, last, *word_hashes(data[near[0]:near[-1]], near - near[0], TERMS)


def _count(queries: Queries):
    """Per task: documents holding each term of the queries; as term -1 all documents with a term, as -2 all their terms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, total = np.zeros(len(queries.terms), np.int64), 0, 0
        for batch in batches:
            for _, _, words, firsts in _texts(batch):
                sizes = np.diff(firsts)
                documents += int((sizes > 0).sum())
                total += len(words)
                known, term = queries.known(words)
                document = np.searchsorted(firsts, known, "right") - 1
                holding += np.bincount(np.unique(document * len(holding) + term) % len(holding), minlength=len(holding))
        some = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([*some.tolist(), -1, -2], pa.int64()), pa.array([*holding[some].tolist(), documents, total], pa.int64())],
                                         names=["term", "n"])

    return count


def _impacts(times: np.ndarray, damping: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * times // (1000 * times + 8 * damping)


def sketches(words: np.ndarray, firsts: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """One row per document: the greatest impact in each cell.

    Terms are told apart by their hashes' upper bits. Should two of a document agree in them,
    their counts add up, and the cell is still no smaller than either.
    """
    bits = np.uint64(max(1, int(len(firsts) - 1).bit_length()))
    document = np.repeat(np.arange(len(firsts) - 1, dtype=np.uint64), np.diff(firsts))
    marked = np.sort((words >> bits << bits) | document)
    heads = np.flatnonzero(np.concatenate(([True], marked[1:] != marked[:-1]))) if len(marked) else np.zeros(0, np.int64)
    times = np.diff(heads, append=len(marked))
    document = (marked[heads] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    impact = _impacts(times, damping[document])
    cell = document << CELL_BITS | (marked[heads] >> np.uint64(64 - CELL_BITS)).astype(np.int64)
    out = np.zeros((len(firsts) - 1) << CELL_BITS, np.float32)
    np.maximum.at(out, cell, impact.astype(np.float32))
    return out.reshape(-1, 1 << CELL_BITS)


class Ranking:
    """The best documents of each query so far."""

    def __init__(self, queries: int, top: int):
        self.top, self.query, self.key, self.score = top, *(np.zeros(0, np.int64) for _ in range(3))
        self.least = np.ones(queries, np.int64)  # what a score must reach to count

    def add(self, query: np.ndarray, key: np.ndarray, score: np.ndarray) -> None:
        counts = score >= self.least[query]
        query, key, score = (np.concatenate(x) for x in ((self.query, query[counts]), (self.key, key[counts]), (self.score, score[counts])))
        order = np.lexsort((key, -score, query))
        query, key, score = query[order], key[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        self.least[query[place == self.top - 1]] = score[place == self.top - 1]
        kept = place < self.top
        self.query, self.key, self.score = query[kept], key[kept], score[kept]


def _rank(queries: Queries, weights: np.ndarray, documents: int, total: int, top: int):
    n = len(queries.starts) - 1
    worth = weights[queries.term] * queries.repeats
    cells = np.zeros((1 << CELL_BITS, n), np.float32)
    np.add.at(cells, ((queries.terms[queries.term] >> np.uint64(64 - CELL_BITS)).astype(np.int64), queries.of), worth.astype(np.float32))

    def score(document: np.ndarray, query: np.ndarray, held: np.ndarray, impacts: np.ndarray) -> np.ndarray:
        """Exact scores of pairs; ``held`` lists the documents' terms (document * terms + term) in order."""
        sizes = queries.starts[query + 1] - queries.starts[query]
        firsts = np.cumsum(sizes) - sizes
        at = np.repeat(queries.starts[query] - firsts, sizes) + np.arange(sizes.sum())
        wanted = np.repeat(document, sizes) * len(queries.terms) + queries.term[at]
        found = np.minimum(np.searchsorted(held, wanted), len(held) - 1)
        return np.add.reduceat(np.where(held[found] == wanted, worth[at] * impacts[found], 0), firsts)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Ranking(n, top)
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for first, last, words, firsts in _texts(batch):
                damping = 25 + 75 * np.diff(firsts) * documents // total
                known, term = queries.known(words)
                held, times = np.unique((np.searchsorted(firsts, known, "right") - 1) * len(queries.terms) + term, return_counts=True)
                if not len(held):
                    continue
                impacts = _impacts(times, damping[held // len(queries.terms)])
                bounds = sketches(words, firsts, damping) @ cells * SLACK
                order = np.argsort(-bounds, axis=0)
                at, step, live = 0, FIRST_SCORED, np.arange(n)
                while at < len(order) and len(live):
                    document, query = order[at:at + step, live].ravel(), np.tile(live, min(step, len(order) - at))
                    reach = bounds[document, query] >= best.least[query]
                    document, query = document[reach], query[reach]
                    if not len(query):
                        break
                    best.add(query, keys[first + document], score(document, query, held, impacts))
                    at, step = at + step, 2 * step
                    if at < len(order):
                        live = live[bounds[order[at, live], live] >= best.least[live]]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (best.query, best.key, best.score)], names=["query", "key", "score"])

    return rank


def rank_documents(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text",
                   top: int = TOP) -> DataFrame:
    """For each item its ``top`` best documents: item, ``rank`` from 1, document and ``score``.

    Terms are runs of digits, letters and characters beyond ASCII; A-Z count as a-z. A term weighs more
    the fewer documents hold it, and counts less in longer documents and the more
    often it is repeated. Equal scores rank by key. Documents that share no term with the item are left out, and
    so are items without terms. Null and empty texts have no terms. Documents without a key count
    for the weights but are not ranked; repeated rows each are, and so are repeated items. Keys are integers. Other columns are not read.

    The items are sent to all tasks in batches of bounded size; each batch reads the documents twice.
    """
    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    answers = []
    for batch in in_batches(items, item, item_text):
        batch = batch.filter(pa.array(np.diff(Queries(batch.column("text").combine_chunks()).starts) > 0))
        if not batch.num_rows:
            continue
        ids, queries = batch.column("key"), Queries(batch.column("text").combine_chunks())
        counts = {r.term: r.n for r in source.select("text").mapInArrow(_count(queries), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
        documents, total = counts.get(-1, 0), counts.get(-2, 0)
        if not documents:
            continue
        holding = np.array([counts.get(t, 0) for t in range(len(queries.terms))])
        weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)
        found = source.where("key IS NOT NULL").mapInArrow(_rank(queries, weights, documents, total, top), "query long, key long, score long")
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "key"))
        names = docs.sparkSession.createDataFrame(pa.table({"query": np.arange(len(ids)), "item": ids}))
        answers.append(found.withColumn("rank", place).where(F.col("rank") <= top).join(names, "query").select("item", "rank", "key", "score"))
    if not answers:
        kind = items.schema[item].dataType.simpleString()
        answers = [docs.sparkSession.createDataFrame([], f"item {kind}, rank int, key long, score long")]
    result = answers[0]
    for more in answers[1:]:
        result = result.union(more)
    return result.toDF(item, "rank", key, "score")


def items_searched(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
