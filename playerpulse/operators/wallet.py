"""Per-player wallet totals, one column pair per wallet action.

The actions become column names, so they are either given or read with one
distinct query. Totals are
conditional aggregates in a single grouped pass, so a wide pivot costs no
more shuffles than a plain group-by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.functions.text import UNICODE_WHITESPACE_SQL as WS, quoted, strip_whitespace
from playerpulse.operators.activity import MONEY_SUM, known_players
from playerpulse.operators.cleaning import CLEAN_PLAYS_SQL, CLEAN_WALLET_SQL

# Wallet actions assumed when the wallet is empty.
DEFAULT_ACTIONS = ("deposit", "withdrawal")


def action_key(c: str = "action"):
    """Action as a column-name key: trimmed and lower-cased."""
    return F.lower(strip_whitespace(F.col(c)))


def wallet_actions(wallet: DataFrame) -> list[str]:
    """Distinct action keys in ``wallet``, sorted; the defaults when empty."""
    rows = wallet.select(action_key().alias("a")).distinct().collect()
    found = sorted(r["a"] for r in rows if r["a"] is not None)
    return found or list(DEFAULT_ACTIONS)


def pivot_columns(actions: list[str]) -> list[str]:
    return [f"total_amount_{a}" for a in actions] + [f"txn_count_{a}" for a in actions]


def wallet_pivot(wallet: DataFrame, actions: list[str] | None = None) -> DataFrame:
    """Total amount and transaction count per action, one row per wallet player."""
    actions = list(actions) if actions is not None else wallet_actions(wallet)
    key = action_key()
    sums = [F.coalesce(F.sum(F.when(key == a, F.col("amount"))), F.lit(0)).cast(MONEY_SUM)
            .alias(f"total_amount_{a}") for a in actions]
    counts = [F.count(F.when(key == a, F.lit(1))).alias(f"txn_count_{a}") for a in actions]
    return known_players(wallet).groupBy("player_id").agg(*sums, *counts)


def attach_wallet_totals(players: DataFrame, pivot: DataFrame) -> DataFrame:
    """Left-join wallet totals onto players; players without wallet rows get 0."""
    cols = [c for c in pivot.columns if c != "player_id"]
    joined = players.join(pivot, "player_id", "left")
    return joined.select(*[quoted(c) for c in players.columns], *[F.coalesce(quoted(c), F.lit(0)).alias(c) for c in cols])


def player_wallet_totals(plays: DataFrame, wallet: DataFrame, actions: list[str] | None = None) -> DataFrame:
    """Wallet totals for every player with plays; wallet-only players are left out."""
    players = known_players(plays).select("player_id").distinct()
    return attach_wallet_totals(players, wallet_pivot(wallet, actions))


def wallet_pivot_sql(actions: list[str]) -> str:
    """DuckDB query for ``wallet_pivot`` with the given action keys."""
    sums = ", ".join(
        f"CAST(coalesce(sum(amount) FILTER (WHERE a = '{a}'), 0) AS DECIMAL(28,2)) AS total_amount_{a}"
        for a in actions)
    counts = ", ".join(f"count(*) FILTER (WHERE a = '{a}') AS txn_count_{a}" for a in actions)
    return ("WITH " + CLEAN_WALLET_SQL + """,
w AS (SELECT *, lower(trim(action, """ + WS + """)) AS a FROM wallet WHERE player_id IS NOT NULL)
SELECT player_id, """ + sums + ", " + counts + " FROM w GROUP BY player_id")


# Action keys of the wallet export, which pivots into these column pairs.
EXPORT_ACTIONS = ["bonus", "deposit", "reversal", "withdrawal"]

WALLET_PIVOT_SQL = wallet_pivot_sql(EXPORT_ACTIONS)

PLAYER_WALLET_TOTALS_SQL = ("WITH " + CLEAN_PLAYS_SQL + ",\n" + CLEAN_WALLET_SQL + """,
w AS (SELECT *, lower(trim(action, """ + WS + """)) AS a FROM wallet WHERE player_id IS NOT NULL),
piv AS (SELECT player_id, """ + ", ".join(
    [f"sum(amount) FILTER (WHERE a = '{a}') AS s_{a}" for a in EXPORT_ACTIONS]
    + [f"count(*) FILTER (WHERE a = '{a}') AS c_{a}" for a in EXPORT_ACTIONS]) + """
        FROM w GROUP BY player_id),
p AS (SELECT DISTINCT player_id FROM plays WHERE player_id IS NOT NULL)
SELECT p.player_id, """ + ", ".join(
    [f"CAST(coalesce(s_{a}, 0) AS DECIMAL(28,2)) AS total_amount_{a}" for a in EXPORT_ACTIONS]
    + [f"coalesce(c_{a}, 0) AS txn_count_{a}" for a in EXPORT_ACTIONS]) + """
FROM p LEFT JOIN piv USING (player_id)""")
