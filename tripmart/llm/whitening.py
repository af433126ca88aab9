"""Whitens embedding vectors: their strongest components, each scaled to variance 1.

Spark sums up the covariance of all distinct vectors. Its largest eigenvalues
are found by contour integration: solves of the shifted covariance at
complex points around an interval add up to a projection onto the eigenvectors
in it, and a small eigenproblem within that space parts them. The inertia of the
covariance, shifted to both ends of the interval, tells how many there must be.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.tables import read_table, stored

STEPS = 256  # vectors are rounded down to 1 / STEPS
COMPONENTS = 4
POINTS = 8
# Entries of this size and more count as non-finite: their sums would leave 64 bits.
LARGEST = 2.0 ** 31
BLOCK = 8192


def above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: as many as its shifted elimination has positive pivots."""
    rest, n = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        k = int(np.abs(np.diag(rest)).argmax())
        pivot, column = rest[k, k], np.delete(rest[k], k)
        n += pivot > 0
        rest = np.delete(np.delete(rest, k, 0), k, 1)
        if pivot:
            rest -= np.outer(column, column / pivot)
    return n


def _interval(matrix: np.ndarray, wanted: int) -> tuple[float, float, int]:
    """An interval that holds the ``wanted`` largest eigenvalues and few others, and how many it holds."""
    low, high = 0.0, float(np.abs(matrix).sum(axis=1).max()) * 1.01
    top, held = high, len(matrix)
    while held > wanted + 2 and high - low > 1e-3 * high:  # equal eigenvalues can't be parted
        middle = (low + high) / 2
        n = above(matrix, middle)
        if n < wanted:
            high = middle
            top = middle if n == 0 else top
        else:
            low, held = middle, n
    return low, max(top, 1.05 * low), above(matrix, low)


def largest_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest positive eigenvalues of a covariance, falling, and their unit eigenvectors as columns; fewer if its rank is less."""
    size = len(matrix)
    scale = float(np.trace(matrix))
    wanted = min(wanted, above(matrix, 1e-12 * scale)) if scale > 0 else 0
    if not wanted:
        return np.zeros(0), np.zeros((size, 0))
    low, high, expected = _interval(matrix / scale, wanted)
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(0.5j * np.pi * (nodes + 1))
    rng = np.random.default_rng(17)
    space = rng.normal(size=(size, min(size, 2 * expected + 8)))
    for _ in range(100):
        projected = np.zeros_like(space)
        for turn, weight in zip(turns, weights):
            point = (centre + radius * turn) * np.eye(size) - matrix / scale
            projected += weight / 2 * (radius * turn * np.linalg.solve(point, space)).real
        basis = np.linalg.qr(projected)[0]
        values, within = np.linalg.eigh(basis.T @ (matrix / scale) @ basis)
        space = basis @ within
        inside = np.flatnonzero(values > low)[::-1]
        errors = np.abs(matrix / scale @ space[:, inside] - space[:, inside] * values[inside])
        if len(inside) == expected and errors.max() < np.finfo(float).eps * max(8, size ** 0.5):
            return values[inside[:wanted]] * scale, space[:, inside[:wanted]]
    raise ArithmeticError(f"found {len(inside)} of {expected} eigenvalues above {low * scale}")


def _vectors(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The batch's vectors by length and in blocks: length, row numbers, one row per vector."""
    lists = batch.column(column)
    sizes, values, starts = np.diff(lists.offsets.to_numpy()), lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
    for width in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == width)
        for at in range(0, len(rows), BLOCK):
            some = rows[at:at + BLOCK]
            yield width, some, values[starts[some][:, None] + np.arange(width)]


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task and length: the vectors' number and exact sums by dimension."""
    found: dict[int, list] = {}
    for batch in batches:
        for width, _, x in _vectors(batch, 0):
            kept = found.setdefault(width, [0, np.zeros(width, np.int64)])
            kept[0] += len(x)
            kept[1] += x.sum(axis=0)
    for width, (n, sums) in found.items():
        yield pa.RecordBatch.from_arrays([pa.array(np.full(width, width)), pa.array(np.arange(width)), pa.array(np.full(width, n)), pa.array(sums)],
                                         names=["width", "i", "n", "total"])


def _products(centred):
    """Per task and length: sums of products of what ``centred`` makes of the vectors, one row per row of the matrix."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for width, _, x in _vectors(batch, 0):
                y = centred(width, x)
                found[width] = found.get(width, 0) + y.T @ y
        for width, matrix in found.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(matrix), width)), pa.array(np.arange(len(matrix))), pa.array(list(matrix), pa.list_(pa.float64()))],
                                             names=["width", "i", "products"])

    return products


def _covariances(fit: DataFrame, centred, counts: dict[int, int]) -> dict[int, np.ndarray]:
    """For each length the mean product matrix over all rows of ``fit``."""
    sums = (fit.mapInArrow(_products(centred), "width long, i long, products array<double>")
            .select("width", "i", F.posexplode("products").alias("j", "product")).groupBy("width", "i", "j").agg(F.sum("product").alias("product")).toPandas())
    out = {}
    for width, rows in sums.groupby("width"):
        out[int(width)] = np.zeros((rows["i"].max() + 1,) * 2)
        out[int(width)][rows["i"], rows["j"]] = rows["product"] / counts[int(width)]
    return out


class Whitening:
    """What turns the vectors of one length into whitened components."""

    def __init__(self, n: int, sums: np.ndarray, covariance: np.ndarray, components: int):
        self.n, self.sums, self.mean = n, sums, sums / n
        values, vectors = largest_eigenpairs(covariance, components)
        self.projection = vectors / np.sqrt(values)
        self.explained = values / np.trace(covariance) if len(values) else values
        self.identity_error = 0.0

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) @ self.projection

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact squared distances of n * x from the sums; None where one leaves 64 bits."""
        near = ((self.n * x.astype(float) - self.sums) ** 2).sum(axis=1) < 9e18
        exact = ((self.n * x - self.sums) ** 2).sum(axis=1)
        return [d if fits else None for d, fits in zip(exact.tolist(), near.tolist())]


def _whitened(by_width: dict[int, Whitening]):
    kinds = {"component": pa.int32(), "n": pa.int64(), "deviation": pa.int64(), "whitened": pa.float64(), "explained": pa.float64(), "identity_error": pa.float64()}

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, rows, x in _vectors(batch, 1):
                w = by_width[width]
                k = len(w.explained)
                columns = (np.tile(np.arange(1, k + 1), len(rows)), np.full(k * len(rows), w.n), [d for d in w.deviations(x) for _ in range(k)],
                           w.apply(x).ravel(), np.tile(w.explained, len(rows)), np.full(k * len(rows), w.identity_error))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.repeat(rows, k))), *(pa.array(c, t) for c, t in zip(columns, kinds.values()))],
                                                 names=["key", *kinds])

    return whitened


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component, the strongest first: ``whitened``, the vector's place on it in standard deviations.

    Vectors are rounded down to 1/256 and kept as whole numbers x. Mean and covariance count equal vectors once; ``n`` is their
    number and ``explained`` the component's share of the whole variance. ``deviation`` is n * n times the
    vector's squared distance from the mean, exact, and null beyond 64 bits. ``identity_error`` tells how far the whitened values'
    covariance is from the identity. Vectors that are null, empty, or hold entries that are null, non-finite or of 2^31 and more are left out.
    Vectors of each length are whitened among themselves. Components without variance are left out; so a table of
    equal vectors gives no rows. Repeated rows and rows without a key each give their rows. Other columns are not read.
    """
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST))
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("long"))
    rows = stored(vectors.where(usable).select(F.col(key).alias("key"), whole.alias("x")), "whole-vectors")
    fit = stored(rows.select("x").distinct(), "distinct-vectors")
    totals = fit.mapInArrow(_totals, "width long, i long, n long, total long").groupBy("width", "i").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toPandas()
    sums = {int(width): (int(t["n"].iloc[0]), t.sort_values("i")["total"].to_numpy()) for width, t in totals.groupby("width")}
    means = {width: total / n for width, (n, total) in sums.items()}
    counts = {width: n for width, (n, _) in sums.items()}
    covariances = _covariances(fit, lambda width, x: x - means[width], counts)
    by_width = {width: Whitening(*sums[width], covariance, components) for width, covariance in covariances.items()}
    for width, covariance in _covariances(fit, lambda width, x: by_width[width].apply(x), counts).items():
        by_width[width].identity_error = float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
    kind = f"key {vectors.schema[key].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return rows.mapInArrow(_whitened(by_width), kind).withColumnRenamed("key", key)


def embeddings_whitened(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four strongest components of all embedding vectors, whitened."""
    return whiten(read_table(spark, data_dir, "embeddings"))
