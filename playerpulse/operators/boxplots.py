"""Box-plot statistics per group: count, extremes, quartiles, whiskers, outliers.

Quartiles are linear interpolations at position ``(n-1)p`` of each group's
sorted values. The exact version finds the few order statistics it needs
with ``binning.ranked_values`` (no group is ever gathered in one
task); the approximate version uses ``percentile_approx``. Whiskers and
outliers then take one more grouped pass against the fences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerpulse.operators.binning import FEW_GROUPS, join_groups, ranked_values
from playerpulse.session import materialize

QUARTILES = (0.25, 0.5, 0.75)
WHISKER_IQR = 1.5
# Accuracy of approximate quartiles: rank error at most n / accuracy.
APPROX_ACCURACY = 10000

BOX_COLUMNS = ["n", "min_value", "q1", "median", "q3", "max_value", "lower_whisker", "upper_whisker", "outliers"]


def _positions(n: Column, p: float) -> tuple[Column, Column, Column]:
    """The ranks around the p-quantile of ``n`` values, and how far it lies from the lower to the upper one."""
    position = (n - 1) * F.lit(p)
    return F.floor(position).cast("long"), F.ceil(position).cast("long"), position - F.floor(position)


def _ranks(fractions: list[float]):
    return lambda n: F.array_distinct(F.array(*[rank for p in fractions for rank in _positions(n, p)[:2]]))


def _quantile(p: float) -> Column:
    """The p-quantile of a row of ``binning.ranked_values``."""
    low, high, part = _positions(F.col("n"), p)
    a, b = F.col("ranked")[low].cast("double"), F.col("ranked")[high].cast("double")
    return a + (b - a) * part


def _whisker_pass(df: DataFrame, group_cols: list[str], value: Column, lo_fence: Column,
                  hi_fence: Column, carry: list[str] = ()) -> DataFrame:
    v = value.cast("double")
    return df.groupBy(*group_cols).agg(
        F.count(v).alias("n"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.min(F.when(v >= lo_fence, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi_fence, v)).alias("upper_whisker"),
        F.count(F.when((v < lo_fence) | (v > hi_fence), F.lit(1))).alias("outliers"),
        *[F.first(c).alias(c) for c in carry],
    )


def _box(df: DataFrame, group_cols: list[str], value_col: str, quartiles: DataFrame, small: bool) -> DataFrame:
    """Box statistics given one row of q1, median and q3 per group."""
    reach = WHISKER_IQR * (F.col("q3") - F.col("q1"))
    joined = join_groups(df.where(F.col(value_col).isNotNull()), quartiles, group_cols, small)
    return _whisker_pass(joined, group_cols, F.col(value_col), F.col("q1") - reach, F.col("q3") + reach,
                         carry=["q1", "median", "q3"]).select(*group_cols, *BOX_COLUMNS)


def box_stats(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Exact box statistics of ``value_col`` per group of ``group_cols``."""
    found = materialize(ranked_values(df, group_cols, value_col, _ranks(list(QUARTILES))))
    quartiles = found.select(*group_cols, *[_quantile(p).alias(name) for name, p in zip(("q1", "median", "q3"), QUARTILES)])
    return _box(df, group_cols, value_col, quartiles, found.count() <= FEW_GROUPS)


def approx_box_stats(df: DataFrame, group_cols: list[str], value_col: str,
                     accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Box statistics with approximate quartiles, for very large groups.

    Quartiles are values of the group within ``n / accuracy`` ranks of the
    exact position. The per-group quartiles -- one row per group, and groups
    are classes or segments, never players -- are broadcast back for the
    whisker pass.
    """
    if not group_cols:
        raise ValueError("approx_box_stats needs at least one group column")
    v = F.col(value_col).cast("double")
    found = df.where(v.isNotNull()).groupBy(*group_cols).agg(F.percentile_approx(v, list(QUARTILES), accuracy).alias("qs"))
    quartiles = found.select(*group_cols, *[F.col("qs")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))])
    return _box(df, group_cols, value_col, quartiles, small=True)


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str,
                    fractions: list[float]) -> DataFrame:
    """Exact linear-interpolation quantiles of ``value_col`` per group.

    One row per group and fraction, built from the few order statistics that
    each quantile needs; there may be any number of groups.
    """
    found = ranked_values(df, group_cols, value_col, _ranks(fractions))
    return found.select(*group_cols, F.inline(F.array(*[
        F.struct(F.lit(float(p)).alias("fraction"), _quantile(p).alias("value")) for p in fractions])))
