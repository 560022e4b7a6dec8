"""Sales and payouts per draw, with every play assigned to the next draw of its game.

Plays and draws are laid on one time line per game, cut into hours, so that a
busy game is spread over many tasks. Within an hour, a play takes the next draw
after it. Plays after the hour's last draw are first folded, one row per player,
and then take the next draw of a later hour. No play is ever compared with more
than one draw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.functions.money import safe_ratio
from playerpulse.functions.text import clean_game
from playerpulse.operators.activity import MONEY_SUM
from playerpulse.operators.cleaning import CLEAN_PLAYS_SQL
from playerpulse.session import materialize


def clean_draws(draws: DataFrame) -> DataFrame:
    """Draws with the game spelled as in plays; a null game stays null."""
    return draws.select("draw_id", F.when(F.col("game").isNotNull(), clean_game("game")).alias("game"), "sales_close_at")


def draw_payouts(plays: DataFrame, draws: DataFrame) -> DataFrame:
    """Plays, players, stake, prize and payout ratio of every draw, and one row with a null draw for plays without one.

    A play belongs to the draw of its game that closes next, at the play's own
    time at the earliest; of draws that close together, the lowest id takes it.
    """
    draws = materialize(clean_draws(draws))
    hour = F.date_trunc("hour", "time").cast("timestamp_ntz").alias("hour")
    closings = draws.where("game IS NOT NULL AND sales_close_at IS NOT NULL").select("game", F.col("sales_close_at").alias("time"), "draw_id")
    sold = plays.select("game", F.col("timestamp").alias("time"), "player_id", "stake", "prize")
    # Read from the latest time back, so that each row only adds to what its successors found. At equal times draws by falling id come first, then plays.
    line = sold.unionByName(closings, allowMissingColumns=True).select("*", hour)
    following = Window.partitionBy("game", "hour").orderBy(F.desc("time"), F.desc_nulls_last("draw_id")).rowsBetween(Window.unboundedPreceding, 0)
    taken = line.withColumn("next", F.last("draw_id", ignorenulls=True).over(following)).where(F.col("draw_id").isNull())
    totals = [F.sum(c).alias(c) for c in ("num_plays", "stake", "prize")]
    folded = taken.groupBy("game", "hour", "next", "player_id").agg(F.count(F.lit(1)).alias("num_plays"), *totals[1:])

    # Hours, not plays, look for the first draw of a later hour.
    firsts = closings.select("*", hour).groupBy("game", "hour").agg(F.min(F.struct("time", "draw_id"))["draw_id"].alias("first"))
    later = Window.partitionBy("game").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = folded.select("game", "hour").distinct().join(firsts, ["game", "hour"], "full")
    carried = hours.select("game", "hour", F.last("first", ignorenulls=True).over(later).alias("carried"))
    placed = folded.join(carried, ["game", "hour"], "left").withColumn("draw_id", F.coalesce("next", "carried"))
    per_draw = placed.groupBy("draw_id", "player_id").agg(*totals).groupBy("draw_id").agg(
        F.count("player_id").alias("num_players"), *totals)
    per_draw = materialize(per_draw)
    found = draws.join(per_draw, "draw_id", "left").unionByName(per_draw.where("draw_id IS NULL"), allowMissingColumns=True)
    stake, prize = (F.coalesce(F.col(c), F.lit(0)).cast(MONEY_SUM) for c in ("stake", "prize"))
    return found.select("draw_id", "game", "sales_close_at", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("num_plays", "num_players")],
                        stake.alias("total_stake"), prize.alias("total_prize"), safe_ratio(prize, stake).alias("payout_ratio"))


# Reference SQL (DuckDB) for the payouts per draw.
DRAW_PAYOUTS_SQL = "WITH " + CLEAN_PLAYS_SQL + """,
d AS (SELECT draw_id, CASE WHEN game IS NULL THEN NULL WHEN game = '' THEN 'NAN' ELSE upper(trim(game)) END AS game, sales_close_at FROM draws),
o AS (SELECT game, sales_close_at, min(draw_id) AS draw_id FROM d WHERE game IS NOT NULL AND sales_close_at IS NOT NULL GROUP BY ALL),
a AS (SELECT o.draw_id, p.* FROM plays p ASOF LEFT JOIN o ON p.game = o.game AND p."timestamp" <= o.sales_close_at),
t AS (SELECT draw_id, count(*) AS n, count(DISTINCT player_id) AS u, sum(stake) AS s, sum(prize) AS z FROM a GROUP BY draw_id),
r AS (SELECT d.*, n, u, s, z FROM d LEFT JOIN t USING (draw_id)
      UNION ALL SELECT NULL, NULL, NULL, n, u, s, z FROM t WHERE draw_id IS NULL)
SELECT draw_id, game, sales_close_at, coalesce(n, 0) AS num_plays, coalesce(u, 0) AS num_players,
       CAST(coalesce(s, 0) AS DECIMAL(28,2)) AS total_stake, CAST(coalesce(z, 0) AS DECIMAL(28,2)) AS total_prize,
       coalesce(CAST(z AS DOUBLE), 0) / CASE WHEN coalesce(s, 0) = 0 THEN 1 ELSE CAST(s AS DOUBLE) END AS payout_ratio
FROM r"""
