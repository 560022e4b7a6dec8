"""Quantile bins: fixed edge cases and a property test against exact arithmetic."""

from __future__ import annotations

from fractions import Fraction

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playerpulse.operators.binning import quantile_rule, quantile_rules

CASES = [
    ([1, 2, 3, 4, 5, 6, 7, 8, 9, 10], 5, [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]),
    ([1, 2, 3, 4, 5, 6], 5, [1, 1, 2, 3, 4, 5]),
    ([1, 1, 1, 2, 3, 4, 5, 6, 7, 8], 4, [1, 1, 1, 2, 2, 3, 3, 4, 4, 4]),
    ([1, 2], 5, [1, 5]),
    ([1, 1, 1, 1, 1, 1, 1, 2, 3, 4], 2, None),
    ([7, 7, 7], 0, None),
]


def brute_force(values: list, q: int):
    """The rule with exact rational quantiles: (k, bins or None)."""
    xs = sorted(values)
    n = len(xs)

    def quantile(p: Fraction) -> Fraction:
        pos = (n - 1) * p
        lo = int(pos)
        hi = min(lo + 1, n - 1)
        return xs[lo] + (xs[hi] - xs[lo]) * (pos - lo)

    edges = [quantile(Fraction(i, q)) for i in range(q + 1)]
    k = len(set(edges)) - 1
    if k < 2:
        return k, None
    edges = [quantile(Fraction(i, k)) for i in range(k + 1)]
    if len(set(edges)) != len(edges):
        return k, None
    return k, [1 + sum(1 for e in edges[1:-1] if v > e) for v in values]


def _bins(spark, values, q=5):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, v long")
    rule = quantile_rule(df, "v", q)
    col = rule.bin_column(F.col("v"))
    if col is None:
        return rule.k, None
    return rule.k, [r["b"] for r in df.select("i", col.alias("b")).orderBy("i").collect()]


@pytest.mark.parametrize("values,k,bins", CASES)
def test_fixture_cases(spark, values, k, bins):
    assert _bins(spark, values) == (k, bins)
    assert brute_force(values, 5) == (k, bins)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=-5, max_value=30), min_size=1, max_size=40))
def test_rule_matches_exact_arithmetic(spark, values):
    assert _bins(spark, values) == brute_force(values, 5)


def test_rules_for_several_columns_match_single_rules(spark):
    rows = [(i, i % 7, (i * 37) % 11 - 5) for i in range(60)]
    df = spark.createDataFrame(rows, "a long, b long, c long")
    together = quantile_rules(df, ["a", "b", "c"], 5)
    for c in "abc":
        alone = quantile_rule(df, c, 5)
        assert together[c].k == alone.k
        assert (together[c].thresholds is None) == (alone.thresholds is None)
        if alone.thresholds is not None:
            assert [float(x) for x in together[c].thresholds] == [float(x) for x in alone.thresholds]
