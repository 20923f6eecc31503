"""Invariants of streams, histories, neighbours, oversampling and
decompositions, checked against brute force on small inputs."""

import json
import os
import tempfile
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from ledgerline.plans import referrals, sizing
from ledgerline.streaming import posts as stream

from .conftest import DATA_ROOT


def _messages(spark, rows, folder, name):
    df = spark.createDataFrame(rows, "msg_offset long, received_at timestamp, payload string")
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "_staging", name))
    src = [f for f in os.listdir(os.path.join(folder, "_staging", name)) if f.endswith(".parquet")][0]
    os.rename(os.path.join(folder, "_staging", name, src), os.path.join(folder, f"post_messages_{name}.parquet"))


def test_stream_ingest_rejects_and_restarts_without_duplicates(spark):
    import datetime as dt

    folder = tempfile.mkdtemp(prefix="run-")
    out = tempfile.mkdtemp(prefix="run-")
    t = dt.datetime(2021, 5, 3, 12, 0, 0)
    # Made-up feed messages for the test.
    good = json.dumps({"id": 1, "text": "good day", "lang": "en", "user": {"screen_name": "a", "location": None}})
    no_loc = json.dumps({"id": 2, "text": "bad day", "lang": "en", "user": {"screen_name": "b"}})
    no_text = json.dumps({"id": 3, "lang": "en", "user": {"screen_name": "c"}})
    broken = '{"id": 4, "text": "trunc'
    _messages(spark, [(1, t, good), (2, t, no_loc), (3, t, no_text), (4, t, broken)], folder, "a")
    posts_path, rejects_path = stream.ingest(spark, folder, out)
    first = sorted(r["msg_offset"] for r in spark.read.parquet(posts_path).collect())
    assert first == [1, 2]
    reasons = {r["msg_offset"]: r["reason"] for r in spark.read.parquet(rejects_path).collect()}
    assert reasons == {3: "missing_text", 4: "invalid_json"}
    # A restart with one more landed file adds only the new message; the
    # re-delivery keeps its own offset.
    _messages(spark, [(5, t, good)], folder, "b")
    stream.ingest(spark, folder, out)
    stream.ingest(spark, folder, out)
    again = sorted(r["msg_offset"] for r in spark.read.parquet(posts_path).collect())
    assert again == [1, 2, 5]
    batch_posts, _ = stream.parse_posts(spark.read.parquet(os.path.join(folder, "post_messages_*.parquet")))
    assert sorted(r["msg_offset"] for r in batch_posts.collect()) == again


def test_referral_reruns_pay_nobody_twice(spark):
    sf = os.path.join(DATA_ROOT, "sf0.01")
    root = tempfile.mkdtemp(prefix="run-")
    first = referrals.friend_referral_payouts_query(spark, sf, "2020-03-15", root).collect()
    second = referrals.friend_referral_payouts_query(spark, sf, "2020-04-15", root).collect()
    again = referrals.friend_referral_payouts_query(spark, sf, "2020-04-15", root).collect()
    assert sorted(map(tuple, second)) == sorted(map(tuple, again))
    assert not ({r["customer_id"] for r in first} & {r["customer_id"] for r in second})
    ledger1 = referrals.referrer_capped_ledger_query(spark, sf, "2020-03-15", root)
    ledger2 = referrals.referrer_capped_ledger_query(spark, sf, "2020-04-15", root)
    total = ledger1.unionByName(ledger2).groupBy("referrer_customer_id").agg(F.sum("paid_friends").alias("p"), F.max("tally").alias("t"))
    assert total.where((F.col("p") > referrals.REFERRER_CAP) | (F.col("t") > referrals.REFERRER_CAP)).count() == 0


def test_pca_matches_numpy(spark):
    sf = os.path.join(DATA_ROOT, "sf0.01")
    out = tempfile.mkdtemp(prefix="run-")
    table = sizing.measurement_pca(spark, sf, k=3, out_path=out + "/scores").orderBy("component").collect()
    clean, kept = sizing.clean_measurements(spark.read.parquet(os.path.join(sf, "measurements.parquet")))
    feats = sizing.model_features(kept)
    x = np.array([[float(r[c]) for c in feats] for r in clean.collect()])
    z = (x - x.mean(0)) / x.std(0)
    vals = np.sort(np.linalg.eigvalsh(np.cov(z, rowvar=False, bias=True)))[::-1]
    assert np.allclose([r["eigenvalue"] for r in table], vals, atol=1e-8)
    assert table[-1]["cumulative_pct"] == pytest.approx(100.0)


def test_keyword_matches_whole_words_ignoring_case(spark):
    # Made-up posts for the test.
    rows = [
        (1, 10, "u1", "Lumen is here", "en"),
        (2, 11, "u2", "#lumen rocks", "en"),
        (3, 12, "u3", "lumen's best", "en"),
        (4, 13, "u4", "so many lumens", "en"),
        (5, 14, "u5", "lumen en francais", "fr"),
    ]
    posts_df = spark.createDataFrame(rows, "msg_offset long, post_id long, username string, post_text string, lang string")
    got = {r["msg_offset"]: r["keywords"] for r in stream.keyword_matches(posts_df).collect()}
    assert got == {1: ["lumen"], 2: ["lumen"], 3: ["lumen"]}
