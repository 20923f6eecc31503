"""Hand-computed cases for scalar functions, text cleaning, curves, calendar,
referral rules and sampling invariants, on small frames built here."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.functions.columns import band_label, excel_serial_to_date, pad_key, right_closed_band, round_half_even
from ledgerline.operators import  sampling, text
from ledgerline.plans import calendar, posts, referrals, sizing


def one(spark, value, schema):
    return spark.createDataFrame([(value,)], schema)


def test_pad_key_keeps_rightmost_digits(spark):
    df = spark.createDataFrame([("123",), ("123456789012",), (" 42 ",), (None,)], "k string")
    got = [r[0] for r in df.select(pad_key("k")).collect()]
    assert got == ["00000000123", "23456789012", "00000000042", None]


def test_excel_serials(spark):
    df = spark.createDataFrame([("43830",), ("43830.0",), ("x",), ("43830.5",), (None,)], "s string")
    got = [r[0] for r in df.select(excel_serial_to_date("s")).collect()]
    assert got == [dt.date(2019, 12, 31), dt.date(2019, 12, 31), None, None, None]


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-2.5,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x")).collect()] == [2.0, 4.0, -2.0]


def test_size_bands_first_match_wins(spark):
    df = spark.createDataFrame([(1, 885), (1, 890), (2, 1240), (1, 639)], "sex int, chest int")
    band = F.when(F.col("sex") == 1, band_label("chest", sizing.MEN_BANDS)).otherwise(band_label("chest", sizing.WOMEN_BANDS))
    assert [r[0] for r in df.select(band).collect()] == ["YM Extra Large", "AM Small", "Other", "Other"]


def test_right_closed_bins(spark):
    df = spark.createDataFrame([(0,), (10,), (11,), (91,), (None,)], "age int")
    got = [r[0] for r in df.select(right_closed_band("age", [0, 10, 20, 30, 40, 50, 60, 70, 80, 90])).collect()]
    assert got == [None, "(0, 10]", "(10, 20]", None, None]


def test_reporting_calendar_snapshots():
    months = calendar.reporting_calendar_rows("2020-01-21", 5)
    assert [m.snapshot_date for m in months] == [
        dt.date(2019, 12, 31),
        dt.date(2019, 11, 29),
        dt.date(2019, 10, 31),
        dt.date(2019, 9, 30),
        dt.date(2019, 8, 30),
    ]
    assert months[2].label == "October Month 3"


def test_review_cleaning_example(spark):
    df = one(spark, "Don't buy 2 well-made tops!", "t string")
    assert df.select(text.clean_review("t", [])).first()[0] == "dont buy wellmade tops"


def test_post_cleaning_example(spark):
    # Made-up post text for the test.
    df = one(spark, "RT @bob: It's SO good!! https://t.example/x1 #Win", "t string")
    assert df.select(text.clean_post("t")).first()[0] == "good win"


def test_sentiment_negation_and_mean(spark):
    df = spark.createDataFrame([("not good bad bad",), ("nothing here",), ("",)], "c string")
    got = [r[0] for r in df.select(posts.sentiment_score("c")).collect()]
    assert got[0] == pytest.approx((-0.5 - 1 - 1) / 3)
    assert got[1] == 0.0 and got[2] == 0.0


def test_tfidf_example(spark):
    docs = spark.createDataFrame([(1, ["aa", "bb"]), (2, ["aa"])], "id long, tokens array<string>")
    counts = text.term_counts(docs, "id", F.col("tokens"))
    pruned = text.prune_by_document_frequency(counts, "id", 2)
    w = {(r["id"], r["term"]): r["weight"] for r in text.tfidf(pruned, "id", 2).collect()}
    assert w[(1, "aa")] == pytest.approx(0.5797, abs=1e-4)
    assert w[(1, "bb")] == pytest.approx(0.8148, abs=1e-4)
    assert w[(2, "aa")] == pytest.approx(1.0)


def test_pad_sequences(spark):
    df = spark.createDataFrame([([7, 8],), ([1, 2, 3, 4, 5],), ([],)], "ids array<int>")
    got = [r[0] for r in df.select(text.pad_sequence("ids", 4)).collect()]
    assert got == [[0, 0, 7, 8], [1, 2, 3, 4], [0, 0, 0, 0]]


def test_vocabulary_ranks_by_count_then_first_occurrence(spark):
    docs = spark.createDataFrame([(1, ["b", "a", "c"]), (2, ["a", "c", "d"])], "post_id long, tokens array<string>")
    vocab = {r["term"]: r["term_id"] for r in text.vocabulary(docs, "post_id", "tokens").collect()}
    assert vocab == {"a": 1, "c": 2, "b": 3, "d": 4}


def test_capped_ledger_rules(spark):
    # Made-up referrer ids and codes for the test.
    friends = spark.createDataFrame(
        [(1,)] * 5 + [(2,)] + [(3,)] * 25, "referrer_customer_id long"
    )
    customers = spark.createDataFrame([(1, " ab "), (2, "cd"), (3, "ef")], "customer_id long, referral_code string")
    history = spark.createDataFrame(
        [(1, 18, dt.date(2020, 3, 15)), (2, 20, dt.date(2020, 3, 15))], "referrer_customer_id long, tally int, as_of date"
    )
    ledger = {r["referrer_customer_id"]: r for r in referrals.capped_ledger(friends, customers, history, "2020-04-15").collect()}
    assert ledger[1]["paid_friends"] == 2 and ledger[1]["tally"] == 20 and float(ledger[1]["amount_due"]) == 100
    assert 2 not in ledger
    assert ledger[3]["paid_friends"] == 20 and ledger[3]["tally"] == 20 and float(ledger[3]["amount_due"]) == 1000
    assert ledger[1]["code"] == "AB"


def test_deposit_window_boundaries(spark):
    from ledgerline.plans.balances import qualifying_deposits

    accounts = spark.createDataFrame([(1, dt.date(2019, 11, 1)), (2, dt.date(2019, 11, 1)), (3, dt.date(2019, 11, 1))], "account_id long, open_date date")
    day90 = dt.date(2019, 11, 1) + dt.timedelta(days=90)
    txns = spark.createDataFrame(
        [
            (10, 1, day90, "ACH_IN", 500.0),
            (11, 2, day90 + dt.timedelta(days=1), "ACH_IN", 500.0),
            (12, 3, day90, "ACH_IN", 300.0),
            (13, 3, day90, "ACH_IN", 300.0),
            (10, 1, day90, "ACH_IN", 500.0),
        ],
        "txn_id long, account_id long, posting_date date, txn_code string, amount double",
    ).withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    got = {r["account_id"]: r["deposits"] for r in qualifying_deposits(accounts, txns).collect()}
    assert got == {1: 1}


def test_exact_sizes_and_balanced_folds(spark):
    df = spark.range(0, 1003).withColumn("label", (F.col("id") % 7 == 0).cast("int"))
    split = sampling.train_test_split(df, 0.25, seed=7)
    assert split.where("split = 'test'").count() == math.ceil(1003 * 0.25)
    folds = sampling.assign_folds(df, 5, "label", seed=7)
    sizes = folds.groupBy("label", "fold").count().collect()
    for lab in (0, 1):
        counts = [r["count"] for r in sizes if r["label"] == lab]
        assert max(counts) - min(counts) <= 1
    again = sampling.assign_folds(df.repartition(3), 5, "label", seed=7)
    assert sorted(folds.collect()) == sorted(again.collect())


def test_downsample_and_batches(spark):
    df = spark.range(0, 230).withColumn("label", (F.col("id") % 3 == 0).cast("int"))
    bal = sampling.downsample_balance(df, "label", seed=1)
    counts = {r["label"]: r["count"] for r in bal.groupBy("label").count().collect()}
    assert counts[0] == counts[1] == 77
    batched = sampling.trim_to_batches(df, 50, 30, seed=1)
    assert batched.count() == 200
    assert sorted(r[0] for r in batched.select("batch").distinct().collect()) == list(range(7))


def test_ordered_split_sizes(spark):
    df = spark.range(0, 101).withColumnRenamed("id", "post_id")
    s = {r["split"]: r["count"] for r in sampling.ordered_split(df, ["post_id"]).groupBy("split").count().collect()}
    assert s == {"train": 80, "valid": 10, "test": 11}
    first_test = sampling.ordered_split(df, ["post_id"]).where("split = 'test'").agg(F.min("post_id")).first()[0]
    assert first_test == 90
