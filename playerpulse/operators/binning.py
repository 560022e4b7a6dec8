"""Exact quantile bins with a fallback, as used for RFM and value segments.

The rule for ``q`` bins over values sorted as ``x[0..n-1]``, where the
p-quantile is the linear interpolation at position ``(n-1)p``:

1. take the ``q+1`` quantiles at ``i/q``; ``k`` is the number of distinct
   ones minus 1, and ``k < 2`` means every row gets the fallback;
2. take the ``k+1`` quantiles at ``i/k``; if two are equal every row gets
   the fallback;
3. otherwise ``bin(v) = 1 + #{inner quantiles strictly below v}``, so bins
   are right-closed, the minimum is in bin 1 and equal values share a bin.

Interpolated edges are never materialised. A data value is above the
quantile at position ``p`` exactly when it is above ``x[floor(p)]``, and two
quantiles at ``p < p'`` are equal exactly when ``x[floor(p)] = x[ceil(p')]``.
So only a few order statistics are needed (at most ``2 * sum(k+1)`` ranks),
and comparisons stay exact for decimals.

Finding order statistics without a global sort: values are folded to
distinct (value, count) rows, cut into value ranges by approximate split
points (a bounded list), ranges are totalled, and only the ranges that hold
a wanted rank are ordered -- each in its own task. Nothing proportional to
the data reaches the driver or a single task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.session import materialize

# Number of value ranges used to locate order statistics, and the accuracy
# of the approximate split points that define them.
RANGE_COUNT = 256
SPLIT_ACCURACY = 20000


@dataclass(frozen=True)
class BinRule:
    """Outcome of the quantile rule: ``k`` bins and the ``k-1`` inner thresholds.

    ``thresholds`` is None when every row takes the fallback.
    """

    k: int
    thresholds: tuple | None
    lowest: object = None
    highest: object = None

    def bin_column(self, value: Column) -> Column | None:
        """1-based bin of ``value``; None when the fallback applies."""
        if self.thresholds is None:
            return None
        out = F.lit(1)
        for t in self.thresholds:
            out = out + F.when(value > F.lit(t), 1).otherwise(0)
        return out


def _positions(n: int, i: int, m: int) -> tuple[int, int]:
    """floor and ceil of (n-1)*i/m, in integers."""
    p = (n - 1) * i
    return p // m, -(-p // m)


def rule_from_order_stats(n: int, q: int, x: dict[int, object]) -> BinRule:
    """Apply the quantile rule given the order statistics ``x[rank]``."""
    if n == 0:
        return BinRule(0, None)

    def edges_equal(i: int, m: int) -> bool:
        return x[_positions(n, i, m)[0]] == x[_positions(n, i + 1, m)[1]]

    lowest, highest = x[0], x[n - 1]
    k = sum(0 if edges_equal(i, q) else 1 for i in range(q))
    if k < 2 or any(edges_equal(i, k) for i in range(k)):
        return BinRule(k, None, lowest, highest)
    return BinRule(k, tuple(x[_positions(n, i, k)[0]] for i in range(1, k)), lowest, highest)


# Up to so many groups, their split points (RANGE_COUNT values each) are small enough to hand to every task.
FEW_GROUPS = 10_000


def join_groups(left: DataFrame, right: DataFrame, group_cols: list[str], small: bool) -> DataFrame:
    """Join per-group columns to rows, null groups too; ``small`` hands them to every task."""
    keys = {g: f"__key{i}" for i, g in enumerate(group_cols)}
    cond = reduce(lambda c, g: c & F.col(g).eqNullSafe(F.col(keys[g])), group_cols, F.lit(True))
    named = right.withColumnsRenamed(keys)
    return left.join(F.broadcast(named) if small else named, cond).drop(*keys.values())


def ranked_values(values: DataFrame, group_cols: list[str], column: str, ranks: Callable[[Column], Column]) -> DataFrame:
    """Per group: ``n``, its non-null values, and ``ranked``, a map from wanted rank to value.

    ``ranks(n)`` is an array of the 0-based ranks wanted, counted in ascending
    order of ``column``. Any number of groups will do, and none need be small.
    """
    counts = materialize(values.where(F.col(column).isNotNull())
                         .groupBy(*group_cols, F.col(column).alias("__value")).agg(F.count(F.lit(1)).alias("__count")))
    fractions = [j / RANGE_COUNT for j in range(1, RANGE_COUNT)]
    heads = materialize(counts.groupBy(*group_cols).agg(
        F.sum("__count").alias("n"), F.percentile_approx("__value", fractions, SPLIT_ACCURACY).alias("__splits")).where("n > 0"))
    small = heads.count() <= FEW_GROUPS
    # A value's range is the number of split points below it.
    ranged = join_groups(counts, heads, group_cols, small).select(
        *group_cols, "n", "__value", "__count", F.size(F.filter("__splits", lambda x: x < F.col("__value"))).alias("__range"))

    # At most RANGE_COUNT rows a group: where each range starts, and the wanted ranks in it.
    before = Window.partitionBy(*group_cols).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*group_cols, "n", "__range").agg(F.sum("__count").alias("__total"))
    starts = totals.withColumn("__start", F.coalesce(F.sum("__total").over(before), F.lit(0)))
    wanted = F.filter(ranks(F.col("n")), lambda r: (r >= F.col("__start")) & (r < F.col("__start") + F.col("__total")))
    places = starts.select(*group_cols, "__range", "__start", wanted.alias("__wanted")).where(F.size("__wanted") > 0)

    within = Window.partitionBy(*group_cols, "__range").orderBy("__value").rowsBetween(Window.unboundedPreceding, 0)
    placed = join_groups(ranged, places, [*group_cols, "__range"], small).withColumn("__end", F.col("__start") + F.sum("__count").over(within))
    hit = F.filter("__wanted", lambda r: (r >= F.col("__end") - F.col("__count")) & (r < F.col("__end")))
    return placed.select(*group_cols, "n", "__value", F.explode(hit).alias("__rank")).groupBy(*group_cols, "n").agg(
        F.map_from_entries(F.collect_list(F.struct("__rank", "__value"))).alias("ranked"))


def rule_ranks(n: Column, q: int) -> Column:
    """Every rank that the rule can consult for ``n`` values."""
    steps = [(i, m) for m in range(2, q + 1) for i in range(m + 1)]
    return F.array_distinct(F.array(*[rank for i, m in steps for rank in _position_columns(n, i, m)]))


def _position_columns(n: Column, i: int, m: int) -> tuple[Column, Column]:
    """floor and ceil of (n-1)*i/m."""
    p = (n - 1) * i
    low = ((p - p % m) / m).cast("long")
    return low, low + (p % m > 0).cast("long")


def rule_columns(n: Column, ranked: Column, q: int) -> tuple[Column, Column]:
    """``k`` and the inner thresholds (null for the fallback) of the quantile rule, from one group's ranked values."""
    def equal(i: int, m: int) -> Column:
        return ranked[_position_columns(n, i, m)[0]] == ranked[_position_columns(n, i + 1, m)[1]]

    k = reduce(Column.__add__, [(~equal(i, q)).cast("int") for i in range(q)])
    cases = [F.when((k == m) & ~reduce(Column.__or__, [equal(i, m) for i in range(m)]),
                    F.array(*[ranked[_position_columns(n, i, m)[0]] for i in range(1, m)])) for m in range(2, q + 1)]
    return k, F.coalesce(*cases)


def order_statistics(values: DataFrame, column: str, q: int) -> tuple[int, dict[int, object]]:
    """Row count of non-null ``column`` and the order statistics the rule needs."""
    found = ranked_values(values, [], column, lambda n: rule_ranks(n, q)).first()
    return (found["n"], found["ranked"]) if found else (0, {})


def quantile_rule(values: DataFrame, column: str, q: int) -> BinRule:
    """Work out the quantile rule for ``column`` of ``values`` with ``q`` bins."""
    n, stats = order_statistics(values, column, q)
    return rule_from_order_stats(n, q, stats)


# Exact common type for binning several numeric columns together: whole
# numbers and two-decimal money both fit without rounding.
_COMMON_TYPE = "decimal(38,2)"


def quantile_rules(values: DataFrame, columns: list[str], q: int) -> dict[str, BinRule]:
    """Quantile rules for several columns at once, sharing the same few jobs.

    The columns are stacked into (metric, value) rows and the order
    statistics are found per metric in one grouped pass.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast(_COMMON_TYPE).alias("value"))
                      for c in columns])
    stacked = values.select(F.inline(cells))
    found = {r["metric"]: (r["n"], r["ranked"]) for r in ranked_values(stacked, ["metric"], "value", lambda n: rule_ranks(n, q)).collect()}
    rules = {}
    for c in columns:
        n, stats = found.get(c, (0, {}))
        rules[c] = rule_from_order_stats(n, q, stats)
    return rules


def quantile_bin_sql(values_sql: str, q: int, fallback: str, high_is_low: bool = False) -> str:
    """DuckDB query giving (player_id, bin) under the same rule, for testing.

    ``values_sql`` is a query with columns ``player_id`` and ``v``. With
    ``high_is_low`` the score is ``k + 1 - bin``.
    """
    score = "k + 1 - b" if high_is_low else "b"
    return f"""
WITH vals AS ({values_sql}),
s AS (SELECT list(v ORDER BY v) AS xs, count(*) AS n FROM vals),
e AS (SELECT m, i, xs[((n - 1) * i) // m + 1] AS lo_v, xs[((n - 1) * i + m - 1) // m + 1] AS hi_v
      FROM s, range(2, {q} + 1) AS t(m), range(0, {q} + 1) AS u(i) WHERE i <= m),
kk AS (SELECT count(*) FILTER (WHERE a.lo_v <> b.hi_v) AS k
       FROM e a JOIN e b ON a.m = b.m AND b.i = a.i + 1 WHERE a.m = {q}),
ok AS (SELECT k, k >= 2 AND NOT EXISTS (
         SELECT 1 FROM e a JOIN e b ON a.m = b.m AND b.i = a.i + 1 WHERE a.m = kk.k AND a.lo_v = b.hi_v) AS ok
       FROM kk),
th AS (SELECT e.lo_v AS t FROM e, ok WHERE ok.ok AND e.m = ok.k AND e.i BETWEEN 1 AND ok.k - 1),
binned AS (SELECT player_id, ok.k AS k, ok.ok AS ok,
                  1 + (SELECT count(*) FROM th WHERE th.t < vals.v) AS b
           FROM vals, ok)
SELECT player_id, CAST(CASE WHEN ok THEN {score} ELSE {fallback} END AS INTEGER) AS bin FROM binned"""
