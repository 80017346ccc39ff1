"""Merchants where card data may have been stolen.

A card is exposed where it pays. If many of the cards that paid at a merchant
suffer fraud later, wherever that is, their data may have leaked there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.plans.card import transactions

BREACH_MERCHANTS_SQL = """
WITH t AS (SELECT DISTINCT txn_id, event_ts, card_id, merchant_id, class FROM card_transactions),
exposed AS (SELECT merchant_id, card_id, min(event_ts) AS since FROM t
            WHERE merchant_id IS NOT NULL AND class IS DISTINCT FROM 1 GROUP BY ALL),
m AS (SELECT merchant_id, count(*) AS n_cards, count(*) FILTER (EXISTS (
        SELECT 1 FROM t WHERE t.card_id = exposed.card_id AND t.class = 1 AND t.event_ts > exposed.since)) AS n_hit
      FROM exposed GROUP BY 1),
r AS (SELECT *, n_cards * (sum(n_hit) OVER () / sum(n_cards) OVER ()) AS expected, sum(n_hit) OVER () / sum(n_cards) OVER () AS rate FROM m)
SELECT merchant_id, n_cards, n_hit, expected,
  CASE WHEN rate > 0 AND rate < 1 THEN (n_hit - expected) / sqrt(expected * (1 - rate)) END AS z_score
FROM r
"""


def card_breach_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant: the cards exposed there by a payment that wasn't fraud
    (n_cards), those of them with a fraud later on (n_hit), how many that would
    be at the rate of all merchants together (expected), and how far off it is in
    standard deviations (z_score; null if no card or every card is hit).

    A card and merchant become one row before anything is joined, and of a card's
    frauds only the last one matters."""
    rows = transactions(spark, tables_dir)
    genuine = ~F.col("class").eqNullSafe(F.lit(1))
    exposed = rows.where(F.col("merchant_id").isNotNull() & genuine).groupBy("merchant_id", "card_id").agg(F.min("event_ts").alias("since"))
    frauds = rows.where("class = 1").groupBy("card_id").agg(F.max("event_ts").alias("last_fraud"))
    merchants = exposed.join(frauds, "card_id", "left").groupBy("merchant_id").agg(
        F.count("*").alias("n_cards"), F.count_if(F.col("last_fraud") > F.col("since")).alias("n_hit")
    )
    rate = merchants.agg((F.sum("n_hit") / F.sum("n_cards")).alias("rate"))  # one row
    expected, rate_ = F.col("n_cards") * F.col("rate"), F.col("rate")
    z_score = F.when((rate_ > 0) & (rate_ < 1), (F.col("n_hit") - expected) / F.sqrt(expected * (1 - rate_)))
    return merchants.join(F.broadcast(rate)).select("merchant_id", "n_cards", "n_hit", expected.alias("expected"), z_score.alias("z_score"))
