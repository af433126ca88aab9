"""Referential checks between the trip fact and its dimensions.

Rather than joining every fact row with every dimension, the fact's keys are
first counted in one pass with grouping sets (one set per linked dimension);
only those distinct keys are then matched against each dimension. The joins
thus see a few thousand keys however many trips the fact holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.star import DIMENSION_LINKS


def _key_columns(names) -> list[str]:
    cols = []
    for n in names:
        for c in DIMENSION_LINKS[n][0]:
            if c not in cols:
                cols.append(c)
    return cols


def _grouping_id(key_cols: list[str], keys: tuple[str, ...]) -> int:
    return sum(1 << (len(key_cols) - 1 - i) for i, c in enumerate(key_cols) if c not in keys)


def key_counts(fact: DataFrame, names=tuple(DIMENSION_LINKS)) -> DataFrame:
    """Fact rows per distinct key of each linked dimension, in one pass (grouping sets)."""
    key_cols = _key_columns(names)
    sets = [list(DIMENSION_LINKS[n][0]) for n in names]
    return fact.groupingSets(sets, *key_cols).agg(F.count(F.lit(1)).alias("rows"), F.grouping_id().alias("gid"))


def members_from_keys(keyed: DataFrame, names=tuple(DIMENSION_LINKS)) -> dict[str, DataFrame]:
    """The distinct keys the fact holds, shaped as each linked dimension's key columns."""
    key_cols = _key_columns(names)
    out = {}
    for n in names:
        fact_keys, dim_keys = DIMENSION_LINKS[n]
        gid = _grouping_id(key_cols, fact_keys)
        out[n] = keyed.where(F.col("gid") == gid).select(*[F.col(f).alias(d) for f, d in zip(fact_keys, dim_keys)])
    return out


def orphan_counts(fact: DataFrame, dims: dict[str, DataFrame], keyed: DataFrame | None = None) -> DataFrame:
    """Per linked dimension: the fact's rows and those whose key finds no member.

    NULL equals nothing, so a fact row with a NULL in its key is an orphan.
    ``keyed`` may pass in :func:`key_counts` of ``fact`` when it is already built.
    """
    names = [n for n in DIMENSION_LINKS if n in dims]
    key_cols = _key_columns(names)
    keyed = keyed if keyed is not None else key_counts(fact, names)
    parts = []
    for n in names:
        fact_keys, dim_keys = DIMENSION_LINKS[n]
        gid = _grouping_id(key_cols, fact_keys)
        counts = keyed.where(F.col("gid") == gid).select(*fact_keys, "rows")
        members = (dims[n].select(*[F.col(d).alias(f) for f, d in zip(fact_keys, dim_keys)])
                   .distinct().withColumn("_member", F.lit(True)))
        cond = None
        for f in fact_keys:
            c = counts[f] == members[f]
            cond = c if cond is None else cond & c
        matched = counts.join(members, cond, "left")
        parts.append(matched.agg(
            F.lit(n).alias("dimension"),
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("fact_rows"),
            F.coalesce(F.sum(F.when(F.col("_member").isNull(), F.col("rows"))), F.lit(0))
            .cast("bigint").alias("orphan_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
