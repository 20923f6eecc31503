"""Lemmas of reviews, and classifiers of the recommendation label."""

from ledgerline.operators import text


def test_lemmas_keep_order_repeats_and_unknown_words(spark):
    # Made-up reviews.
    docs = spark.createDataFrame([(1, ["fits", "shoes", "fits", "zz"]), (2, ["zz"]), (3, [])], "review_id long, tokens array<string>")
    lemmas = spark.createDataFrame([("fits", "fit"), ("shoes", "shoe"), ("unused", "x")], "form string, lemma string")
    found = {r.review_id: r.lemmas for r in text.lemmatize(docs, "review_id", "tokens", lemmas).collect()}
    assert found == {1: ["fit", "shoe", "fit", "zz"], 2: ["zz"]}
