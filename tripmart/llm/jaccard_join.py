"""Links documents whose word shingles overlap, by joining their sets with a prefix tree.

Documents with equal sets count once. Bands of min-hashes gather sets that may
be similar into families: two sets with a similarity of 0.8 share none of the 40 bands with
a probability under one in a billion. Within a family the sets, ordered by
shingle frequency, form a prefix tree; each set then walks the tree, which sums the overlap
of common beginnings once and drops branches that can't reach the threshold.
Only links that connect something new leave a task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.components import connected_components
from tripmart.llm.tables import maybe_among, read_table, stored, with_row
from tripmart.llm.texthash import constants, mix, releasing, shingle_sets

BANDS, ROWS = 40, 4
MULTIPLIERS = constants(BANDS * ROWS, 4) | np.uint64(1)
ORDERS = (MULTIPLIERS >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
BLOCK_SETS = 1000
# A family of more parts than this is compared band by band: a set then takes part at most once a band instead of once a part.
MOST_PARTS = BANDS
# Two sets link when LINK_OF_100 * union <= 100 * intersection.
LINK_OF_100 = 80


def min_hash_bands(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit value per band, from the smallest values of ``BANDS * ROWS`` scrambled orders."""
    lowest = np.full(BANDS * ROWS, np.iinfo(np.uint32).max, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 1024):
        np.minimum(lowest, np.multiply.outer(ORDERS, short[at:at + 1024]).min(axis=1), out=lowest)
    lowest = lowest.astype(np.uint64)
    return mix((mix(lowest).reshape(BANDS, ROWS) * MULTIPLIERS[:ROWS]).sum(axis=1) + np.arange(BANDS, dtype=np.uint64))


def _signed(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, set id and bands of each text; equal sets met before in the task go without bands."""
    met: set[int] = set()
    for batch in batches:
        sizes, ids, bands = [], [], []
        for shingles in shingle_sets(batch.column(1)):
            one = int(_signed(mix(shingles.sum(keepdims=True) + np.uint64(len(shingles))))[0]) if len(shingles) else None
            sizes.append(len(shingles))
            ids.append(one)
            bands.append(_signed(min_hash_bands(shingles)) if one is not None and one not in met else None)
            met.add(one)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
            names=["key", "n_shingles", "set_id", "bands"])


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([s.tobytes() for s in shingle_sets(batch.column(2))], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), sets], names=["set_id", "meets", "shingles"])


class PrefixTree:
    """Sets of ranked shingles, stored level by level with their common beginnings once."""

    def __init__(self, sets: list[np.ndarray]):
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        ordered = [sets[i] for i in order]
        shared = np.zeros(len(sets), np.int64)
        for k in range(1, len(ordered)):
            n = min(len(ordered[k - 1]), len(ordered[k]))
            differ = ordered[k - 1][:n] != ordered[k][:n]
            shared[k] = int(differ.argmax()) if differ.any() else n
        self.sizes = np.array([len(s) for s in sets], np.int64)
        ordered_sizes = self.sizes[order]
        self.levels = []
        groups = [(0, len(ordered), 0, -1)] if ordered else []
        while groups:
            tokens, starts, parents, depths, least, most, ends, deeper, at = [], [], [], [], [], [], [], [], 0
            for node, (lo, hi, depth, parent) in enumerate(groups):
                common = int(shared[lo + 1:hi].min()) if hi - lo > 1 else len(ordered[lo])
                starts.append(at)
                tokens.append(ordered[lo][depth:common])
                at += common - depth
                parents.append(parent)
                depths.append(common)
                least.append(int(ordered_sizes[lo:hi].min()))
                most.append(int(ordered_sizes[lo:hi].max()))
                cuts = [lo, *(lo + 1 + np.flatnonzero(shared[lo + 1:hi] == common)).tolist(), hi] if hi - lo > 1 else [lo, hi]
                for a, b in zip(cuts[:-1], cuts[1:]):
                    if b - a == 1 and len(ordered[a]) == common:
                        ends.append((node, order[a]))
                    else:
                        deeper.append((a, b, common, node))
            self.levels.append((np.concatenate(tokens), np.array([*starts, at]), np.array(parents), np.array(depths), np.array(least),
                                np.array(most), np.array(ends, np.int64).reshape(-1, 2)))
            groups = deeper

    def similar(self, member: np.ndarray, size: int) -> np.ndarray:
        """Stored sets that link with a set of ``size`` shingles, whose ranks ``member`` marks."""
        found, above, open_above = [], np.zeros(1, np.int64), np.ones(1, bool)
        for tokens, starts, parents, depths, least, most, ends in self.levels:
            nodes = np.flatnonzero(open_above[parents])
            if not len(nodes):
                break
            lengths = starts[nodes + 1] - starts[nodes]
            firsts = np.cumsum(lengths) - lengths
            hits = member[tokens] if len(nodes) == len(parents) else member[tokens[np.repeat(starts[nodes] - firsts, lengths) + np.arange(lengths.sum())]]
            sums = np.concatenate(([0], np.cumsum(hits)))
            overlap = np.zeros(len(parents), np.int64)
            overlap[nodes] = above[parents[nodes]] + sums[firsts + lengths] - sums[firsts]
            # An overlap o links when (100 + 80) * o >= 80 * (size + other size).
            reachable = overlap + np.minimum(size - overlap, most - depths)
            alive = np.zeros(len(parents), bool)
            alive[nodes] = True
            alive &= (100 + LINK_OF_100) * reachable >= LINK_OF_100 * (size + least)
            if len(ends):
                at = ends[alive[ends[:, 0]]]
                found.append(at[(100 + LINK_OF_100) * overlap[at[:, 0]] >= LINK_OF_100 * (size + self.sizes[at[:, 1]]), 1])
            above, open_above = overlap, alive
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def links_between(stored_sets: list[np.ndarray], probes: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links (stored index, probe index), without those that connect nothing new."""
    values, ranks, counts = np.unique(np.concatenate([*stored_sets, *probes]), return_inverse=True, return_counts=True)
    place = np.empty(len(values), np.uint32)
    place[np.argsort(-counts, kind="stable")] = np.arange(len(values), dtype=np.uint32)
    cuts = np.cumsum([len(s) for s in [*stored_sets, *probes]])[:-1]
    ranked = np.split(place[ranks], cuts)
    tree = PrefixTree([np.sort(r) for r in ranked[:len(stored_sets)]])
    group = np.arange(len(ranked))
    member = np.zeros(len(values), bool)
    for j, ranks_of in enumerate(ranked[len(stored_sets):]):
        member[ranks_of] = True
        near = tree.similar(member, len(ranks_of))
        member[ranks_of] = False
        own = len(stored_sets) + j
        joined, first = np.unique(group[near], return_index=True)
        for g, i in zip(joined.tolist(), near[first].tolist()):
            if g != group[own]:
                group[group == g] = group[own]
                yield i, j


def _link_families(rows: pd.DataFrame) -> pd.DataFrame:
    out = []
    for _, family in rows.groupby("family", sort=False):
        ids = family["set_id"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in family["shingles"]]
        first = np.flatnonzero((family["part"] == family["low"]).to_numpy())
        second = np.flatnonzero((family["part"] == family["high"]).to_numpy())
        out += [(ids[first[i]], ids[second[j]]) for i, j in links_between([sets[i] for i in first], [sets[j] for j in second])]
    return pd.DataFrame(out, columns=["a", "b"], dtype="int64")


def _meeting_in_bands(chosen: DataFrame, banded: DataFrame) -> DataFrame:
    """``chosen`` with the sets of very large families meeting only those that share a band with them.

    Such a family may be a long chain, of common boilerplate for instance, whose ends have nothing in common.
    """
    wide = chosen.where(F.element_at("meets", 1)["parts"] > MOST_PARTS)
    if wide.isEmpty():
        return chosen
    bands = banded.join(wide.select("set_id"), "set_id").distinct()
    shared = bands.groupBy("band").agg(F.count("*").alias("sets")).where("sets > 1")
    meets = (bands.join(shared, "band").groupBy("set_id")
             .agg(F.collect_list(F.struct(F.col("band").alias("family"), F.ceil(F.col("sets") / BLOCK_SETS).cast("int").alias("parts"))).alias("meets")))
    return stored(chosen.join(wide.select("set_id"), "set_id", "left_anti").select("key", "set_id", "meets")
                  .union(wide.select("key", "set_id").join(meets, "set_id").select("key", "set_id", "meets")), "families")


def link_similar(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's ``n_shingles`` and ``component_id``, the smallest key that links reach from it.

    A shingle is five words; a shorter text is one shingle. Null texts and texts
    without words have none and link with nothing. Equal texts link. Keys should be unique
    integers. Other columns are not read; an empty table gives no rows.
    """
    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    described = stored(source.mapInArrow(releasing(_describe), "key long, n_shingles long, set_id long, bands array<long>"), "shingle-bands")
    banded = described.where("bands IS NOT NULL").select("set_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low <> high")
    families = connected_components(banded.join(shared, "band").select(F.col("set_id").alias("a"), F.col("low").alias("b")))
    # One text stands for each set; large families are cut into parts that meet in pairs.
    sized = families.groupBy("component").agg(F.count("*").alias("sets"))
    chosen = (described.where("n_shingles > 0").groupBy("set_id").agg(F.min("key").alias("key"))
              .join(families.join(sized, "component"), F.col("set_id") == F.col("node"))
              .select("key", "set_id", F.array(F.struct(F.col("component").alias("family"), F.ceil(F.col("sets") / BLOCK_SETS).cast("int").alias("parts"))).alias("meets")))
    chosen = _meeting_in_bands(stored(chosen, "families"), banded)
    n, meetings = chosen.agg(F.count("*"), F.coalesce(F.sum(F.size("meets")), F.lit(0))).first()
    packs = max(1, -(-meetings // BLOCK_SETS))
    texts = maybe_among(source, chosen, n).join(chosen, "key").select("set_id", "meets", "text")
    sets = texts.mapInArrow(releasing(_with_sets), "set_id long, meets array<struct<family: long, parts: int>>, shingles binary")
    met = (sets.select("set_id", "shingles", F.explode("meets").alias("meet")).select("set_id", "shingles", "meet.*")
           .withColumn("part", F.pmod(F.xxhash64("set_id"), "parts").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
           .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other"),
                         "pack": F.when(F.col("parts") > 1, F.col("family")).otherwise(F.pmod("family", F.lit(packs)))}))
    links = met.groupBy("pack", "low", "high").applyInPandas(_link_families, "a long, b long")
    groups = connected_components(links)
    # Only texts that occur again or link with others need a look at their group; the rest stand for themselves.
    sets = described.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("key").alias("key"), F.count("*").alias("copies"))
    shared = (sets.join(groups, F.col("set_id") == F.col("node"), "left").where("copies > 1 OR component IS NOT NULL")
              .select("set_id", "key", F.coalesce("component", "set_id").alias("label")))
    shared = stored(shared, "shared-sets")
    least = stored(shared.groupBy("label").agg(F.min("key").alias("first")), "least-keys")
    firsts = stored(shared.join(least, "label").select("set_id", "first"), "first-keys")
    return described.join(firsts, "set_id", "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("first", "key").alias("component_id"))


def drop_similar(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each linked group, the one with the smallest key, with the columns it came with.

    Rows without a key all stay.
    """
    kept = link_similar(docs, key, text).where(F.col(key) == F.col("component_id")).select(F.col(key).alias("key"))
    rows = with_row(docs, key)
    return rows.join(kept, "key", "left_semi").unionByName(rows.where("key IS NULL")).select("row.*")


def documents_linked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and group of near-duplicates of every document."""
    return link_similar(read_table(spark, data_dir, "documents"))
