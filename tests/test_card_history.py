"""Card histories against SQL and a plain loop, and the model that uses them."""

import os
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from fitloom.operators.history import recent_totals
from fitloom.plans.card import transactions
from fitloom.plans.card_history import CARD_HISTORY_SQL, HISTORY, card_history, card_history_fraud_model, with_history
from tests.conftest import data_root
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_history_matches_sql(spark, which):
    d = os.path.join(data_root(), which)
    assert_same(card_history(spark, d), duck(d), CARD_HISTORY_SQL, digits=6)


def test_history_counts_only_what_came_before(spark):
    """One card has nearly all payments, many at the same second, and some lie
    exactly a day apart."""
    rng, start = random.Random(5), datetime(2024, 3, 30, tzinfo=timezone.utc)
    rows = [
        (i, start + timedelta(hours=rng.randint(0, 90)), rng.choice([1, 1, 1, 1, 2, 3]), rng.choice([None, 7, 8, 9, rng.randint(10, 60)]),
         rng.choice([None, float("nan"), 0.0, 12.5, -3.25]))
        for i in range(500)
    ]
    payments = spark.createDataFrame(rows, "txn_id long, event_ts timestamp, card_id long, merchant_id long, amount double").repartition(6)
    found = {r.txn_id: (r.n_24h, r.amount_24h, r.new_merchant) for r in with_history(payments).collect()}
    for i, at, card, merchant, _ in rows:
        before = [r for r in rows if r[2] == card and r[1] < at]
        recent = [r[4] or 0.0 for r in before if at - r[1] <= timedelta(hours=24)]
        new = merchant is not None and all(r[3] != merchant for r in before)
        assert found[i] == (len(recent), sum(x for x in recent if x == x), int(new))


def test_later_payments_change_no_history(spark, tables_dir):
    rows = transactions(spark, tables_dir)
    cut = rows.agg(F.expr("percentile(time, 0.4)")).first()[0]
    early = with_history(rows.where(F.col("time") < cut)).select("txn_id", *HISTORY)
    whole = with_history(rows).where(F.col("time") < cut).select("txn_id", *HISTORY)
    near = [F.abs(early.amount_24h - whole.amount_24h) < 1e-6, early.n_24h == whole.n_24h, early.new_merchant == whole.new_merchant]
    assert early.join(whole, [early.txn_id == whole.txn_id, *near]).count() == early.count() > 0


def test_no_rows(spark):
    assert recent_totals(spark.createDataFrame([], "card long, at long, amount double"), "card", "at", ["amount"], 9).collect() == []


def test_model_scores_the_last_days(spark, tables_dir):
    rows = card_history_fraud_model(spark, tables_dir).collect()
    last = transactions(spark, tables_dir).where("time >= 864000")
    assert 0 < len(rows) <= last.count() and len({r.txn_id for r in rows}) == len(rows)
    fraud, genuine = ([r.fraud_probability for r in rows if r.label == label] for label in (1.0, 0.0))
    assert sum(fraud) / len(fraud) > 5 * sum(genuine) / len(genuine)
