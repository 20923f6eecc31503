"""Clothing reviews: profiles and summaries, text cleaning, n-gram counts,
TF-IDF, keywords and the rating-as-score curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.columns import right_closed_band
from ..operators import evaluation, stats, text
from ..session import materialize
from ..sources.tables import read_table

AGE_EDGES = [0, 10, 20, 30, 40, 50, 60, 70, 80, 90]
BALANCE_COLUMNS = ["recommended", "rating", "division", "department", "class_name"]
NGRAM_MIN_DF = 0.005
NGRAM_MAX_DF = 0.9
TFIDF_MIN_DF = 2
TFIDF_MAX_DF = 0.5
TOP_TERMS = 25

# A small lemma dictionary (inflected form -> lemma) for review vocabulary;
# pass a larger table to ``review_lemmas`` for full coverage.
DEFAULT_LEMMAS = [
    ("dresses", "dress"),
    ("tops", "top"),
    ("sizes", "size"),
    ("fits", "fit"),
    ("colors", "color"),
    ("colours", "colour"),
    ("sleeves", "sleeve"),
    ("shoulders", "shoulder"),
    ("arms", "arm"),
    ("hips", "hip"),
    ("jeans", "jean"),
    ("pants", "pant"),
    ("shirts", "shirt"),
    ("skirts", "skirt"),
    ("sweaters", "sweater"),
    ("materials", "material"),
    ("fabrics", "fabric"),
    ("buttons", "button"),
    ("pockets", "pocket"),
    ("compliments", "compliment"),
    ("reviews", "review"),
    ("items", "item"),
    ("styles", "style"),
    ("inches", "inch"),
    ("lbs", "lb"),
    ("washes", "wash"),
    ("petites", "petite"),
    ("legs", "leg"),
    ("straps", "strap"),
    ("seams", "seam"),
]


def unique_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with repeated rows (same review_id, same content) counted once."""
    return read_table(spark, data_dir, "reviews").dropDuplicates(["review_id"])


def cleaned_reviews(spark: SparkSession, data_dir: str, stop_words=text.REVIEW_STOP_WORDS) -> DataFrame:
    return unique_reviews(spark, data_dir).select("review_id", text.clean_review("review_text", stop_words).alias("clean"))


def review_text_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_reviews(spark, data_dir)


def _documents(spark: SparkSession, data_dir: str):
    """Cleaned reviews with their tokens, and their number. Cleaning takes long, so its texts are stored for all later passes."""
    docs = materialize(cleaned_reviews(spark, data_dir)).where(F.col("clean").isNotNull()).withColumn("tokens", text.split_clean("clean"))
    return docs, docs.count()


def ngram_counts(docs: DataFrame, n_docs: int) -> DataFrame:
    counts = text.term_counts(docs, "review_id", text.ngram_terms(F.col("tokens"), 2))
    return text.prune_by_document_frequency(counts, "review_id", n_docs, NGRAM_MIN_DF, NGRAM_MAX_DF).select(
        "review_id", "term", "count"
    )


def review_ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    docs, n = _documents(spark, data_dir)
    return ngram_counts(docs, n)


def tfidf_weights(docs: DataFrame, n_docs: int) -> DataFrame:
    toks = F.filter("tokens", lambda t: F.length(t) >= 2)
    counts = text.term_counts(docs, "review_id", toks)
    pruned = text.prune_by_document_frequency(counts, "review_id", n_docs, TFIDF_MIN_DF, TFIDF_MAX_DF)
    return text.tfidf(pruned, "review_id", n_docs)


def review_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    docs, n = _documents(spark, data_dir)
    return tfidf_weights(docs, n)


def review_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.document_keywords(review_tfidf(spark, data_dir), "review_id")


def review_top_terms(spark: SparkSession, data_dir: str, k: int = TOP_TERMS) -> DataFrame:
    """The k most frequent n-grams and the k terms of highest mean TF-IDF weight
    over all documents (zeros included)."""
    docs, n = _documents(spark, data_dir)
    by_count = ngram_counts(docs, n).groupBy("term").agg(F.sum("count").cast("double").alias("value"))
    by_weight = tfidf_weights(docs, n).groupBy("term").agg((F.sum("weight") / F.lit(float(n))).alias("value"))
    cols = ["ranking", "rank", "term", "value"]
    return (
        text.top_k(by_count, "value", k, "term").withColumn("ranking", F.lit("count")).select(*cols)
        .unionByName(text.top_k(by_weight, "value", k, "term").withColumn("ranking", F.lit("weight")).select(*cols))
    )


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and sparsity of the review term matrix and token statistics."""
    docs, n = _documents(spark, data_dir)
    per_doc = docs.select(F.size("tokens").alias("ntok"))
    tok = per_doc.agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum("ntok").cast("long").alias("tokens"),
        F.count(F.when(F.col("ntok") == 0, 1)).alias("empty_documents"),
        F.min("ntok").cast("int").alias("min_tokens"),
        F.max("ntok").cast("int").alias("max_tokens"),
    )
    vocab = docs.select(F.explode("tokens").alias("t")).agg(F.countDistinct("t").alias("vocabulary"))
    grams = ngram_counts(docs, n).agg(F.countDistinct("term").alias("terms"), F.count(F.lit(1)).alias("nonzeros"))
    # Three one-row aggregates side by side.
    one = tok.withColumn("_k", F.lit(1)).join(vocab.withColumn("_k", F.lit(1)), "_k").join(grams.withColumn("_k", F.lit(1)), "_k")
    return one.select(
        "documents",
        "tokens",
        "vocabulary",
        "terms",
        "nonzeros",
        F.try_divide(F.col("nonzeros").cast("double"), F.col("documents") * F.col("terms")).alias("density"),
        "empty_documents",
        "min_tokens",
        "max_tokens",
    )


def review_lemmas(spark: SparkSession, data_dir: str, lemmas: DataFrame | None = None) -> DataFrame:
    """Each cleaned review with its tokens replaced by dictionary lemmas."""
    docs, _ = _documents(spark, data_dir)
    if lemmas is None:
        schema = StructType([StructField("form", StringType(), False), StructField("lemma", StringType(), False)])
        lemmas = spark.createDataFrame(DEFAULT_LEMMAS, schema)
    lem = text.lemmatize(docs, "review_id", "tokens", lemmas)
    return docs.select("review_id", "clean").join(lem, "review_id", "left").select(
        "review_id", "clean", F.array_join(F.coalesce("lemmas", F.array().cast("array<string>")), " ").alias("lemmatized")
    )


def review_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct and missing values per column in table order, plus '__all__'."""
    reviews = read_table(spark, data_dir, "reviews")
    prof = stats.profile(reviews)
    total = prof.agg(F.sum("nulls").alias("nulls"))
    rows = reviews.agg(F.count(F.lit(1)).alias("distinct"))
    all_row = rows.withColumn("_k", F.lit(1)).join(total.withColumn("_k", F.lit(1)), "_k").select(
        F.lit(len(reviews.columns)).alias("pos"), F.lit("__all__").alias("column_name"), "distinct", F.col("nulls").cast("long")
    )
    return prof.unionByName(all_row).select("column_name", "distinct", "nulls")


def product_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_reviews(spark, data_dir).groupBy("clothing_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("rating").alias("mean_rating"),
        F.avg("recommended").alias("recommend_rate"),
        F.avg("age").alias("mean_age"),
        F.sum("positive_feedback_count").cast("long").alias("feedback"),
    )


def review_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.value_counts(unique_reviews(spark, data_dir), BALANCE_COLUMNS)


def review_age_bands_by_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    banded = unique_reviews(spark, data_dir).withColumn("band", right_closed_band("age", AGE_EDGES))
    return banded.groupBy("band").agg(
        F.count(F.when(F.col("recommended") == 0, 1)).alias("not_recommended"),
        F.count(F.when(F.col("recommended") == 1, 1)).alias("recommended"),
    )


def review_rating_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_curve(unique_reviews(spark, data_dir), "recommended", "rating")


def review_rating_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    pr = evaluation.pr_curve(unique_reviews(spark, data_dir), "recommended", "rating")
    return pr.select(F.col("threshold").cast("int").alias("threshold"), "precision", "recall", "predicted")


# ---------------------------------------------------------------------------
# DuckDB SQL of the same queries, used by the tests.

_UNIQUE = "(SELECT DISTINCT ON (review_id) * FROM reviews)"
_STOP = ", ".join(f"'{w}'" for w in text.REVIEW_STOP_WORDS)

_CLEAN_SQL = f"""
WITH u AS {_UNIQUE},
c AS (
  SELECT review_id, review_text,
         list_filter(string_split_regex(trim(regexp_replace(regexp_replace(regexp_replace(
             regexp_replace(lower(review_text), '[^\\x20-\\x7E]', ' ', 'g'), '[^A-Za-z0-9_\\s]', '', 'g'),
             '[0-9]', '', 'g'), '\\s+', ' ', 'g')), ' '), lambda t: t <> '' AND NOT list_contains([{_STOP}], t)) AS toks
  FROM u
),
clean AS (
  SELECT review_id, CASE WHEN review_text IS NULL THEN NULL ELSE array_to_string(toks, ' ') END AS clean,
         CASE WHEN review_text IS NULL THEN NULL ELSE toks END AS toks FROM c
)
"""

# DuckDB SQL: cleaned review text.
REVIEW_TEXT_CLEANING_SQL = _CLEAN_SQL + " SELECT review_id, clean FROM clean"

_NGRAM_SQL = _CLEAN_SQL + f""",
docs AS (SELECT review_id, toks FROM clean WHERE clean IS NOT NULL),
terms AS (
  SELECT review_id, unnest(toks) AS term FROM docs
  UNION ALL
  SELECT review_id, unnest(list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1])) FROM docs WHERE len(toks) >= 2
),
counts AS (SELECT review_id, term, count(*) AS count FROM terms GROUP BY 1, 2),
dfs AS (SELECT term, count(*) AS df FROM counts GROUP BY 1),
ngrams AS (
  SELECT c.review_id, c.term, c.count FROM counts c JOIN dfs d USING (term)
  WHERE d.df >= {NGRAM_MIN_DF} * (SELECT count(*) FROM docs) AND d.df <= {NGRAM_MAX_DF} * (SELECT count(*) FROM docs)
),
tcounts AS (
  SELECT review_id, term, count(*) AS count FROM (SELECT review_id, unnest(toks) AS term FROM docs) WHERE length(term) >= 2 GROUP BY 1, 2
),
tdf AS (SELECT term, count(*) AS df FROM tcounts GROUP BY 1),
tw AS (
  SELECT c.review_id, c.term, c.count * (ln((1 + (SELECT count(*) FROM docs)) / (d.df + 1.0)) + 1) AS w
  FROM tcounts c JOIN tdf d USING (term)
  WHERE d.df >= {TFIDF_MIN_DF} AND d.df <= {TFIDF_MAX_DF} * (SELECT count(*) FROM docs)
),
tfidf AS (SELECT review_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY review_id)) AS weight FROM tw)
"""

# DuckDB SQL: pruned unigram and bigram counts.
REVIEW_NGRAM_COUNTS_SQL = _NGRAM_SQL + " SELECT * FROM ngrams"
# DuckDB SQL: TF-IDF weights.
REVIEW_TFIDF_SQL = _NGRAM_SQL + " SELECT * FROM tfidf"
# DuckDB SQL: top keyword per review.
REVIEW_KEYWORDS_SQL = _NGRAM_SQL + """
SELECT review_id, arg_min(term, (-weight, term)) AS top_term, max(weight) AS top_weight, sum(weight) AS weight_sum
FROM tfidf GROUP BY review_id"""
# DuckDB SQL: top terms by count and by mean weight.
REVIEW_TOP_TERMS_SQL = _NGRAM_SQL + f"""
(SELECT 'count' AS ranking, CAST(row_number() OVER (ORDER BY value DESC, term) AS INTEGER) AS rank, term, value
FROM (SELECT term, CAST(sum(count) AS DOUBLE) AS value FROM ngrams GROUP BY term) ORDER BY value DESC, term LIMIT {TOP_TERMS})
UNION ALL
(SELECT 'weight', CAST(row_number() OVER (ORDER BY value DESC, term) AS INTEGER), term, value
FROM (SELECT term, sum(weight) / (SELECT count(*) FROM docs) AS value FROM tfidf GROUP BY term) ORDER BY value DESC, term LIMIT {TOP_TERMS})"""
# DuckDB SQL: corpus statistics.
CORPUS_STATS_SQL = _NGRAM_SQL + """
SELECT (SELECT count(*) FROM docs) AS documents, (SELECT CAST(sum(len(toks)) AS BIGINT) FROM docs) AS tokens,
       (SELECT count(DISTINCT t) FROM (SELECT unnest(toks) AS t FROM docs)) AS vocabulary,
       (SELECT count(DISTINCT term) FROM ngrams) AS terms, (SELECT count(*) FROM ngrams) AS nonzeros,
       (SELECT count(*) FROM ngrams) / ((SELECT count(*) FROM docs) * (SELECT count(DISTINCT term) FROM ngrams)) AS density,
       (SELECT count(*) FROM docs WHERE len(toks) = 0) AS empty_documents,
       (SELECT CAST(min(len(toks)) AS INTEGER) FROM docs) AS min_tokens,
       (SELECT CAST(max(len(toks)) AS INTEGER) FROM docs) AS max_tokens"""

# DuckDB SQL: per-item review summary.
PRODUCT_REVIEW_SUMMARY_SQL = f"""
SELECT clothing_id, count(*) AS reviews, avg(rating) AS mean_rating, avg(recommended) AS recommend_rate,
       avg(age) AS mean_age, CAST(sum(positive_feedback_count) AS BIGINT) AS feedback
FROM {_UNIQUE} GROUP BY clothing_id"""

# DuckDB SQL: class balance and category frequencies.
REVIEW_CLASS_BALANCE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS n, "
    f"count(*) / (SELECT count(*) FROM {_UNIQUE}) AS share FROM {_UNIQUE} GROUP BY 2"
    for c in BALANCE_COLUMNS
)

_BAND_CASE = " ".join(
    f"WHEN age > {lo} AND age <= {hi} THEN '({lo}, {hi}]'" for lo, hi in zip(AGE_EDGES[:-1], AGE_EDGES[1:])
)

# DuckDB SQL: age bands by recommendation.
REVIEW_AGE_BANDS_BY_RECOMMENDATION_SQL = f"""
SELECT CASE {_BAND_CASE} END AS band, count(*) FILTER (WHERE recommended = 0) AS not_recommended,
       count(*) FILTER (WHERE recommended = 1) AS recommended
FROM {_UNIQUE} GROUP BY 1"""

_CURVE_SQL = f"""
WITH s AS (SELECT rating, sum(CASE WHEN recommended = 1 THEN 1 ELSE 0 END) AS pos,
                  sum(CASE WHEN recommended = 1 THEN 0 ELSE 1 END) AS neg FROM {_UNIQUE} GROUP BY rating),
c AS (SELECT rating, pos, neg, sum(pos) OVER (ORDER BY rating DESC) AS cp, sum(neg) OVER (ORDER BY rating DESC) AS cn,
             (SELECT sum(pos) FROM s) AS P, (SELECT sum(neg) FROM s) AS N FROM s)
"""

# DuckDB SQL: precision-recall by rating threshold.
REVIEW_RATING_PR_CURVE_SQL = _CURVE_SQL + """
SELECT CAST(rating AS INTEGER) AS threshold, CASE WHEN cp + cn = 0 THEN 0.0 ELSE cp / (cp + cn) END AS precision,
       CASE WHEN P = 0 THEN 0.0 ELSE cp / P END AS recall, CAST(cp + cn AS BIGINT) AS predicted FROM c"""

# DuckDB SQL: ROC points and area by rating threshold.
REVIEW_RATING_ROC_SQL = _CURVE_SQL + """,
pts AS (SELECT CAST(rating AS DOUBLE) AS threshold, cn / N AS fpr, cp / P AS tpr,
               ((cn / N) - ((cn - neg) / N)) * ((cp / P) + ((cp - pos) / P)) / 2 AS area FROM c)
SELECT threshold, fpr, tpr, (SELECT sum(area) FROM pts) AS auc FROM pts
UNION ALL SELECT NULL, 0.0, 0.0, (SELECT sum(area) FROM pts)"""
