"""Exact money sums and means against Python's decimals of each value's shortest text."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripmart.functions.numeric import cents, exact_mean, exact_mean_2dp, exact_sum, exact_sum_2dp

amounts = st.one_of(
    st.integers(-10**9, 10**9).map(lambda c: c / 100),          # whole cents
    st.integers(-10**7, 10**7).map(lambda m: m / 1000),         # tenths of a cent
    st.integers(0, 10**6).map(lambda k: k / 60),                # minutes from whole seconds
    st.sampled_from([0.29, 1.005, -0.0, 0.0, 0.01, -0.01, 1e12 + 0.01, 2e13 + 0.5]),
    st.sampled_from([float("nan"), float("inf"), None]),
)


def expected(values):
    if float("inf") in values:
        return (float("inf"),) * 4
    kept = [Decimal(repr(v)) for v in values if v is not None and math.isfinite(v)]
    if not kept:
        return None, None, None, None
    with localcontext() as ctx:
        ctx.prec = 80
        total = sum(kept)
        mean18 = (total / len(kept)).quantize(Decimal("1e-18"), rounding=ROUND_HALF_UP)
        cents2 = lambda d: float(d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        return float(total), cents2(total), float(mean18), cents2(mean18)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(amounts, min_size=0, max_size=12))
def test_sums_and_means_match_exact_decimals(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    row = df.agg(exact_sum("x"), exact_sum_2dp("x"), exact_mean("x"), exact_mean_2dp("x")).collect()[0]
    assert tuple(row) == expected(values)


def test_very_large_values_are_added_too(spark):
    row = spark.createDataFrame([(1e21,), (5.0,), (None,), (float("nan"),)], "x double").agg(
        exact_sum("x"), exact_sum_2dp("x"), exact_mean("x"), exact_mean_2dp("x")).head()
    assert tuple(row) == (1e21, 1e21, 5e20, 5e20)


def test_cents_are_found_only_for_exact_cent_values(spark):
    values = [0.29, -12.34, -0.0, 1.005, 0.001, float("nan"), float("inf"), None, 1e12 + 0.01, 2e13]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(cents("x")).collect()]
    assert got == [29, -1234, 0, None, None, None, None, None, 100000000000001, None]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.floats(allow_nan=True, allow_infinity=True, width=64),
                          st.integers(-10**15, 10**15).map(lambda c: c / 100)), min_size=1, max_size=50))
def test_a_value_taken_as_cents_is_exactly_those_cents(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for x, c in df.select("x", cents("x")).collect():
        if c is not None:
            assert Decimal(repr(x)) == Decimal(c) / 100
        elif x is not None and math.isfinite(x) and abs(x) < 1e13:
            assert Decimal(repr(x)) * 100 != (Decimal(repr(x)) * 100).to_integral_value()
