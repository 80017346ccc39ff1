"""Streaming jobs on small landing folders built by the tests."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from fitloom.sources.tables import BANK_CONTACTS_SCHEMA, CARD_TRANSACTIONS_SCHEMA
from fitloom.streaming.card import ingest_transactions
from fitloom.streaming.contacts import ingest_contacts

T0 = dt.datetime(2026, 3, 1)


def _txn(txn_id, hours):
    ts = T0 + dt.timedelta(hours=hours)
    return (txn_id, ts, 1, 7, hours * 3600.0, *[0.1] * 28, 10.0, 0)


def _land(spark, rows, folder):
    spark.createDataFrame(rows, CARD_TRANSACTIONS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.05)


def test_redeliveries_dropped_late_rows_kept_and_restart_is_exact(spark, scratch):
    landing, target, ckpt = (os.path.join(scratch, n) for n in ("in", "out", "ckpt"))
    _land(spark, [_txn(1, 0), _txn(2, 100)], landing)
    _land(spark, [_txn(2, 100), _txn(3, 30)], landing)  # a redelivery, and a row 70 hours late
    ingest_transactions(spark, landing, target, ckpt, files_per_batch=1)
    _land(spark, [_txn(3, 30), _txn(4, 101)], landing)  # redelivered after a restart
    ingest_transactions(spark, landing, target, ckpt, files_per_batch=1)
    ingest_transactions(spark, landing, target, ckpt, files_per_batch=1)
    ids = sorted(r.txn_id for r in spark.read.parquet(target).collect())
    assert ids == [1, 2, 3, 4]


def test_no_transaction_is_too_late(spark, scratch):
    landing, target, ckpt = (os.path.join(scratch, n) for n in ("in", "out", "ckpt"))
    for rows in ([_txn(1, 2000)], [_txn(2, 1), _txn(2, 1)], [_txn(1, 2000), _txn(3, 1999)]):
        _land(spark, rows, landing)
    ingest_transactions(spark, landing, target, ckpt, files_per_batch=1)
    assert sorted(r.txn_id for r in spark.read.parquet(target).collect()) == [1, 2, 3]


def test_contact_files_with_malformed_lines(spark, scratch):
    landing, target, bad, ckpt = (os.path.join(scratch, n) for n in ("in", "out", "bad", "ckpt"))
    os.makedirs(landing)
    header = ",".join(f.name for f in BANK_CONTACTS_SCHEMA.fields)
    good = "1000000000001,30,management,married,tertiary,no,100,yes,no,cellular,5,may,200,1,-1,0,unknown,no"
    # made up for the test: a repeated line, too few fields, a word in age, and no id
    lines = [header, good, good, "1000000000002,41,management", good.replace(",30,", ",forty,"), "," + good.split(",", 1)[1]]
    with open(os.path.join(landing, "part-1.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    ingest_contacts(spark, landing, target, bad, ckpt)
    out = spark.read.parquet(target)
    assert out.count() == 1 and out.first().id == 1000000000001
    quarantined = spark.read.parquet(bad)
    assert quarantined.count() == 3
    assert {r.raw_text for r in quarantined.collect()} == set(lines[3:])
    assert quarantined.where(F.col("file_name").endswith("part-1.csv")).count() == 3
