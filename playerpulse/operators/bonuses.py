"""Whether bonuses bring players back: play in the week before and after each bonus.

No bonus is joined with the plays around it. Each puts a few marks on its
player's time line, running totals are read at the marks, and the play of a span
is the difference between the totals at its two ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.functions.text import UNICODE_WHITESPACE_SQL as WS
from playerpulse.functions.timefn import week_monday
from playerpulse.operators.activity import MONEY_SUM, known_players
from playerpulse.operators.balances import running_totals
from playerpulse.operators.cleaning import CLEAN_PLAYS_SQL, CLEAN_WALLET_SQL
from playerpulse.operators.recency import CHURN_IDLE_DAYS, as_of_time
from playerpulse.operators.wallet import action_key

SPAN_DAYS = 7
# Marks on the time line, from the bonus. Totals include a mark's own instant, so
# a span that leaves out its end stops a microsecond (the finest time kept) earlier.
MARKS = {
    "idle": f"INTERVAL '-{CHURN_IDLE_DAYS + 1}' DAY",
    "start": f"INTERVAL '-{SPAN_DAYS} 00:00:00.000001' DAY TO SECOND",
    "bonus": "INTERVAL '-0.000001' SECOND",
    "end": f"INTERVAL '{SPAN_DAYS - 1} 23:59:59.999999' DAY TO SECOND",
}


def bonus_response(plays: DataFrame, wallet: DataFrame) -> DataFrame:
    """Per week and kind of player: bonuses, their amount, stakes a week before and after, and players who played after.

    Bonuses of the last week of plays are left out, since what follows them is not known yet. A player is
    ``new`` without a play before the bonus, ``churned`` after over a week without one, else ``active``.
    """
    given = known_players(wallet).where(action_key() == "bonus").withColumn("latest", as_of_time(plays))
    given = given.where(F.col("timestamp") <= F.col("latest") - F.expr(f"INTERVAL {SPAN_DAYS} DAYS"))
    bonuses = given.groupBy("player_id", F.col("timestamp").alias("given_at")).agg(F.count(F.lit(1)).alias("bonuses"), F.sum("amount").alias("amount"))
    marks = F.array(*[F.struct(F.lit(name).alias("mark"), (F.col("given_at") + F.expr(offset)).alias("timestamp")) for name, offset in MARKS.items()])
    line = known_players(plays).select("player_id", "timestamp", "stake", F.lit(1).cast("long").alias("plays")).unionByName(
        bonuses.select("*", F.inline(marks)), allowMissingColumns=True)
    read = running_totals(line, ["stake", "plays"]).where("mark IS NOT NULL")
    at = {f"{c}_{name}": F.max(F.when(F.col("mark") == name, F.col(c))) for c in ("stake", "plays") for name in MARKS}
    spans = read.groupBy("player_id", "given_at", "bonuses", "amount").agg(*[value.alias(name) for name, value in at.items()])
    status = F.when(F.col("plays_bonus") == 0, "new").when(F.col("plays_bonus") == F.col("plays_idle"), "churned").otherwise("active")

    def stakes(start: str, end: str):
        each = (F.col(f"stake_{end}") - F.col(f"stake_{start}")).cast("decimal(27,2)")
        return F.sum(each * F.col("bonuses").cast("decimal(10,0)")).cast("decimal(38,2)")

    found = spans.groupBy(week_monday(F.to_date("given_at")).alias("week"), status.alias("status")).agg(
        F.sum("bonuses").alias("bonuses"), F.sum("amount").cast(MONEY_SUM).alias("bonus_amount"),
        stakes("start", "bonus").alias("stake_before"), stakes("bonus", "end").alias("stake_after"),
        F.sum(F.when(F.col("plays_end") > F.col("plays_bonus"), F.col("bonuses")).otherwise(0)).alias("returned"))
    return found.withColumn("return_pct", 100 * F.col("returned").cast("double") / F.col("bonuses"))


# Reference SQL (DuckDB): every bonus with the plays around it.
BONUS_RESPONSE_SQL = "WITH " + CLEAN_PLAYS_SQL + "," + CLEAN_WALLET_SQL + """,
b AS (SELECT row_number() OVER () AS id, player_id, "timestamp" AS b, amount FROM wallet
      WHERE player_id IS NOT NULL AND lower(trim(action, """ + WS + """)) = 'bonus'
        AND "timestamp" <= (SELECT max("timestamp") FROM plays) - INTERVAL 7 DAY),
j AS (SELECT id, any_value(b) AS b, any_value(amount) AS amount, max(p."timestamp") FILTER (p."timestamp" < b) AS l,
             coalesce(sum(stake) FILTER (p."timestamp" < b AND p."timestamp" >= b - INTERVAL 7 DAY), 0) AS s0,
             coalesce(sum(stake) FILTER (p."timestamp" >= b AND p."timestamp" < b + INTERVAL 7 DAY), 0) AS s1,
             count(*) FILTER (p."timestamp" >= b AND p."timestamp" < b + INTERVAL 7 DAY) > 0 AS r
      FROM b LEFT JOIN plays p USING (player_id) GROUP BY id)
SELECT CAST(date_trunc('week', b) AS DATE) AS week,
       CASE WHEN l IS NULL THEN 'new' WHEN (epoch_us(b) - epoch_us(l)) // 86400000000 > 7 THEN 'churned' ELSE 'active' END AS status,
       count(*) AS bonuses, CAST(sum(amount) AS DECIMAL(28,2)) AS bonus_amount, CAST(sum(s0) AS DECIMAL(38,2)) AS stake_before,
       CAST(sum(s1) AS DECIMAL(38,2)) AS stake_after, count(*) FILTER (r) AS returned, 100.0 * count(*) FILTER (r) / count(*) AS return_pct
FROM j GROUP BY ALL"""
