"""Card and shop jobs against their SQL statements, run by DuckDB."""

import os

import pytest

from fitloom.plans import card, card_breaches, spend
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = [
    (card.card_cv_folds, card.CV_FOLDS_SQL),
    (card.card_dedup, card.CARD_DEDUP_SQL),
    (card.card_float_cast, card.FLOAT_CAST_SQL),
    (card.card_feature_vectors, card.FEATURE_VECTORS_SQL),
    (card.card_class_balance, card.CLASS_BALANCE_SQL),
    (card.card_invalid_feature_rows, card.INVALID_ROWS_SQL),
    (card_breaches.card_breach_merchants, card_breaches.BREACH_MERCHANTS_SQL),
    (spend.shop_train_test_split, spend.SHOP_SPLIT_SQL),
    (spend.shop_feature_vectors, spend.SHOP_VECTORS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, which):
    d = os.path.join(data_root(), which)
    assert_same(job(spark, d), duck(d), sql)
