"""Groups embedding vectors by cosine similarity, comparing only within cells of a spherical k-means.

Equal vectors count once, and only vectors of one length are compared. Every vector joins the cells
of its two nearest centres, so that two near vectors on either side of a border still meet. Cells are compared
in blocks of bounded size, and a block reports counts and a few connecting links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.components import connected_components
from tripmart.llm.tables import read_table, stored

COSINE = 0.9
# Centres are fitted on at most this many vectors of each length; every vector is then assigned and compared.
FIT_VECTORS = 20_000
CELL_VECTORS = 2000
MOST_CELLS = 1024
BLOCK = 2048
FIT_ROUNDS = 8
NEAREST = 2


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def spherical_centres(vectors: np.ndarray, k: int, seed: int = 11) -> np.ndarray:
    """``k`` unit centres that maximise the summed cosine to their nearest vectors."""
    rng = np.random.default_rng(seed)
    centres = vectors[[int(rng.integers(len(vectors)))]]
    nearest = vectors @ centres[0]
    for _ in range(k - 1):  # each next start lies far from those before
        weights = np.clip(1 - nearest, 0, None)
        if not weights.sum():
            break
        centres = np.vstack([centres, vectors[int(rng.choice(len(vectors), p=weights / weights.sum()))]])
        nearest = np.maximum(nearest, vectors @ centres[-1])
    for _ in range(FIT_ROUNDS):
        home = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, vectors)
        norms = np.linalg.norm(sums, axis=1)
        centres[norms > 1e-9] = sums[norms > 1e-9] / norms[norms > 1e-9, None]
    return np.unique(centres, axis=0)


def _to_cells(centres: dict[int, np.ndarray], cosine: float, exact: bool):
    """Deals vectors to cells by the centres for their length; a length without centres is one cell.

    ``other`` is a vector's second cell, or -1. If ``exact``, a vector joins every cell across whose border it may have a neighbour.
    """
    # Two unit vectors of at least this cosine are at most ``reach`` apart.
    reach = math.sqrt(2 - 2 * cosine) + 1e-9
    apart = {width: np.linalg.norm(c[:, None] - c[None], axis=2) for width, c in centres.items()} if exact else {}

    def cells_of(width: int, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        if width not in centres:
            one = np.zeros(len(unit), np.int64)
            return np.arange(len(unit)), one, one, one - 1
        near = unit @ centres[width].T
        home = near.argmax(axis=1)
        if exact:  # compares the distance from the plane halfway between the home centre and each other one
            row, cell = np.nonzero(near.max(axis=1, keepdims=True) - near <= reach * apart[width][home])
            return row, cell, home[row], np.full(len(row), -1)
        nearest = np.argsort(-near, axis=1, kind="stable")[:, :NEAREST]
        row = np.repeat(np.arange(len(unit)), nearest.shape[1])
        return row, nearest.ravel(), home[row], nearest[:, ::-1].ravel() if nearest.shape[1] == NEAREST else np.full(len(row), -1)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for width, alike in rows.groupby(rows["vector"].map(len)):
                for at in range(0, len(alike), 4096):
                    part = alike.iloc[at:at + 4096]
                    row, cell, home, other = cells_of(width, _unit(np.stack(part["vector"].to_numpy()).astype(np.float64)))
                    base = width * MOST_CELLS
                    yield pd.DataFrame({"cell": base + cell, "home": base + home, "other": np.where(other < 0, -1, base + other), "id": part["id"].to_numpy()[row],
                                        "copies": part["copies"].to_numpy()[row], "vector": part["vector"].to_numpy()[row]})

    return assign


def _compare(cosine: float, exact: bool):
    def counted(own: pd.DataFrame, others: pd.DataFrame) -> np.ndarray:
        """Which pairs count for ``own`` in this cell: all in its home, and elsewhere those that don't meet in its home too."""
        home, cell = own["home"].to_numpy()[:, None], own["cell"].to_numpy()[:, None]
        return (home == cell) | (others["other"].to_numpy()[None] != home) & (not exact)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = (rows[(rows["block"] == rows[side]).to_numpy()] for side in ("low", "high"))
        if not len(low) or not len(high):
            return pd.DataFrame({"id": [], "links": [], "to": []}).astype("int64")
        ids, other_ids = low["id"].to_numpy(), high["id"].to_numpy()
        units = [_unit(np.stack(part["vector"].to_numpy()).astype(np.float64)) for part in (low, high)]
        linked = (units[0] @ units[1].T >= cosine) & (ids[:, None] != other_ids[None])
        counts = (linked & counted(low, high)) @ high["copies"].to_numpy()
        other_counts = low["copies"].to_numpy() @ (linked & counted(high, low).T)
        if rows["low"].iat[0] == rows["high"].iat[0]:  # a block with itself: both sides are the same vectors
            other_counts = np.zeros_like(other_counts)
        # Connecting links: spread the smallest id over the links until nothing changes.
        least, other_least, top = ids.copy(), other_ids.copy(), np.iinfo(np.int64).max
        some, some_other = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
        inner = linked[np.ix_(some, some_other)]
        while len(some):
            before = least[some].copy(), other_least[some_other].copy()
            least[some] = np.minimum(least[some], np.where(inner, other_least[some_other][None], top).min(axis=1))
            other_least[some_other] = np.minimum(other_least[some_other], np.where(inner, least[some][:, None], top).min(axis=0))
            if (least[some] == before[0]).all() and (other_least[some_other] == before[1]).all():
                break
        return pd.DataFrame({"id": np.concatenate([ids[some], other_ids[some_other]]),
                             "links": np.concatenate([counts[some], other_counts[some_other]]).astype(np.int64),
                             "to": np.concatenate([least[some], other_least[some_other]])})

    return compare


def link_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = COSINE, exact: bool = False) -> DataFrame:
    """Per vector: ``n_links``, ``component_id`` (the smallest key that links reach) and ``kept`` (whether it is that one).

    No pair below ``cosine`` links. A pair at or above it is found when the two share one of their two nearest
    cells, as nearly all do; tables of up to ``CELL_VECTORS`` vectors have one cell. ``exact`` finds every
    pair, and in many dimensions compares almost everything with everything.

    Vectors that are null, zero, or hold null or non-finite components link
    with nothing; others link with vectors of their own length. Keys should be unique
    integers. Other columns are not read; an empty table gives no rows.
    """
    rows = stored(vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")), "vectors")
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf))) & F.exists("vector", lambda x: x != 0)
    fit = rows.where(F.coalesce(usable, F.lit(False)))
    distinct = stored(fit.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    width = F.size("vector")
    centres = {}
    for large in distinct.groupBy(width.alias("width")).agg(F.count("*").alias("n")).where(F.col("n") > CELL_VECTORS).collect():
        sample = distinct.where(width == large.width).select("vector").orderBy(F.xxhash64("id")).limit(FIT_VECTORS).toPandas()["vector"]
        centres[large.width] = spherical_centres(_unit(np.stack(sample.to_numpy()).astype(np.float64)), min(MOST_CELLS, -(-large.n // CELL_VECTORS)))
    kind = rows.schema["vector"].dataType.simpleString()
    cells = distinct.mapInPandas(_to_cells(centres, cosine, exact), f"cell long, home long, other long, id long, copies long, vector {kind}")
    cells = stored(cells, "cells")
    sizes = cells.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    # Each block of a cell meets every block of it once.
    placed = cells.join(sizes, "cell").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    met = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "cell", "home", "other", "id", "copies", "vector", "block", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))
    found = stored(met.groupBy("cell", "low", "high").applyInPandas(_compare(cosine, exact), "id long, links long, to long"), "vector-links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("to").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    answer = (distinct.join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
              .select(F.col("vector").alias("v"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component")))
    return rows.join(answer, F.col("vector") == F.col("v"), "left").select(
        F.col("id").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"), (F.coalesce("component", "id") == F.col("id")).alias("kept"))


def embeddings_linked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embedding vectors."""
    return link_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
