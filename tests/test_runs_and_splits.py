"""Campaign runs, repeated splits and the live sentiment trend: order, repeats and restarts change nothing."""

import math
import shutil

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerline.operators.sampling import repeated_holdouts
from ledgerline.plans import posts, referrals
from ledgerline.streaming import posts as stream


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_campaign_pays_each_friend_once_whatever_the_order(spark, sf, tmp_path):
    root = str(tmp_path)
    found = referrals.referral_campaign_payments(spark, sf, out_root=root)
    first = rows_of(found)
    friends = [r for r in first if r[1] == "friend"]
    assert friends and len({r[2] for r in friends}) == len(friends)
    paid = {}
    for _, role, customer, n, amount in first:
        if role == "referrer":
            paid[customer] = paid.get(customer, 0) + n
            assert amount == n * referrals.REFERRER_RATE
    assert paid and max(paid.values()) <= referrals.REFERRER_CAP
    mixed = referrals.CAMPAIGN_RUNS[::-1] + referrals.CAMPAIGN_RUNS[:2]
    assert rows_of(referrals.referral_campaign_payments(spark, sf, mixed, root)) == first
    # Later dates don't matter, nor do the histories of single runs.
    early = referrals.referral_campaign_payments(spark, sf, referrals.CAMPAIGN_RUNS[:2], root)
    assert rows_of(early) == [r for r in first if str(r[0]) <= referrals.CAMPAIGN_RUNS[1]]
    alone = referrals.friend_referral_payouts_query(spark, sf, referrals.CAMPAIGN_RUNS[0], str(tmp_path / "alone"))
    assert {r.customer_id for r in alone.collect()} == {r[2] for r in friends if str(r[0]) == referrals.CAMPAIGN_RUNS[0]}


def test_holdouts_have_exact_sizes_and_differ(spark):
    found = repeated_holdouts(spark.range(103).withColumnRenamed("id", "n"), 4).toPandas()
    assert found.groupby("split").test.sum().tolist() == [math.ceil(0.2 * 103)] * 4
    assert found.groupby("split").n.nunique().tolist() == [103] * 4
    tests = [frozenset(found[(found.split == s) & found.test].n) for s in range(1, 5)]
    assert len(set(tests)) == 4


def test_trend_is_the_same_in_one_batch_and_in_late_pieces(spark, small, tmp_path):
    whole = rows_of(posts.keyword_sentiment_trend(spark, small, out_root=str(tmp_path / "whole")))
    labelled = posts.ingested_posts(spark, small, str(tmp_path / "whole")).join(posts.post_sentiment_labels(spark, small), "msg_offset").toPandas()
    db = duckdb.connect()
    db.register("labelled", labelled)
    assert rows_of(spark.createDataFrame(db.sql(posts.KEYWORD_SENTIMENT_TREND_SQL).df())) == whole
    # The same messages land in three files, the last first, and the stream stops after each.
    folder, pieces = tmp_path / "feed", tmp_path / "pieces"
    folder.mkdir()
    messages = spark.read.parquet(f"{small}/post_messages.parquet")
    cuts = messages.approxQuantile("msg_offset", [0.3, 0.7], 0)
    for i, part in enumerate([F.col("msg_offset") > cuts[1], F.col("msg_offset").between(cuts[0], cuts[1]), F.col("msg_offset") < cuts[0]]):
        messages.where(part).coalesce(1).write.parquet(str(pieces / str(i)))
        shutil.copy(next((pieces / str(i)).glob("part-*.parquet")), folder / f"post_messages-{i}.parquet")
        found = posts.keyword_sentiment_trend(spark, str(folder), out_root=str(tmp_path / "cut"))
    assert rows_of(found) == whole
    assert rows_of(posts.keyword_sentiment_trend(spark, str(folder), out_root=str(tmp_path / "cut"))) == whole


def test_a_later_read_earlier_delivery_moves_a_post(spark, tmp_path):
    # Made-up deliveries: post 7 first shows up with its second delivery; posts without an id all count.
    schema = "post_id long, msg_offset long, received_at timestamp, sa int"
    days = [[(7, 5, "2021-05-03 10:20:00", 1), (None, 6, "2021-05-03 10:40:00", 0)], [(7, 2, "2021-05-03 08:01:00", -1), (None, 3, "2021-05-03 08:59:59", 0)]]
    for i, rows in enumerate(days):
        landed = spark.createDataFrame(rows, "post_id long, msg_offset long, at string, sa int").select("post_id", "msg_offset", F.to_timestamp("at").alias("received_at"), "sa")
        landed.write.mode("append").parquet(str(tmp_path / "in"))
        changes = stream.earliest_deliveries(spark.readStream.schema(schema).parquet(str(tmp_path / "in")))
        stream.append_stream(changes, str(tmp_path / "out"), str(tmp_path / "state")).awaitTermination()
    found = stream.hourly_sentiment(spark.read.schema(stream.CHANGES).parquet(str(tmp_path / "out")))
    assert [(r.hour.hour, *r[1:]) for r in found.orderBy("hour").collect()] == [(8, 2, 0, 1, 1), (10, 1, 0, 1, 0)]
