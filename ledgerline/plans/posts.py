"""Post sentiment: stream ingest, keyword tracking, cleaning, weak labels,
the balanced training corpus, vocabulary and fixed-length id sequences."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import char_count, word_count
from ..operators import sampling, stats, text
from ..session import input_key, output_dir
from ..streaming import posts as stream

SEED = 42
SEQUENCE_LENGTH = 26
# Weak-label lexicon: word -> polarity.
POSITIVE_WORDS = "good great love happy best nice lovely perfect comfortable excellent soft awesome beautiful glad".split()
NEGATIVE_WORDS = "bad poor awful worst hate terrible cheap sad ugly disappointed broken scratchy wrong angry".split()
DEFAULT_LEXICON = {**{w: 1.0 for w in POSITIVE_WORDS}, **{w: -1.0 for w in NEGATIVE_WORDS}}
# A lexicon word right after one of these scores polarity * NEGATION_FACTOR.
NEGATORS = ("not", "never")
NEGATION_FACTOR = -0.5


def _root(spark: SparkSession, data_dir: str, out_root: str | None) -> str:
    return out_root or output_dir(spark, "posts", input_key(data_dir))


def ingested_posts(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Run the ingestion stream over the landed messages (only new files are
    processed) and return the posts table."""
    root = _root(spark, data_dir, out_root)
    posts_path, _ = stream.ingest(spark, data_dir, root)
    return spark.read.schema(stream.POST_SCHEMA).parquet(posts_path).select(*stream.POST_COLUMNS)


def post_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingested_posts(spark, data_dir)


def post_keyword_tracking(spark: SparkSession, data_dir: str, keywords=("lumen",), languages=("en",), out_root=None) -> DataFrame:
    """Keyword matches of the posts table read as a stream, written by a
    checkpointed stream to a matches table; returns that table."""
    root = _root(spark, data_dir, out_root)
    posts_path, _ = stream.ingest(spark, data_dir, root)
    matches = stream.keyword_matches(stream.post_stream(spark, posts_path), keywords, languages)
    name = input_key("keyword_matches", sorted(keywords), sorted(languages))
    path = f"{root}/{name}"
    stream.append_stream(matches, path, f"{root}/_checkpoints/{name}").awaitTermination()
    return spark.read.schema(matches.schema).parquet(path)


def cleaned_posts(posts: DataFrame) -> DataFrame:
    """Both cleaning variants: stop words kept (clean_all) and removed (clean_nostop)."""
    return posts.select(
        "*",
        text.clean_post("post_text", None).alias("clean_all"),
        text.clean_post("post_text", text.REVIEW_STOP_WORDS).alias("clean_nostop"),
    )


def post_text_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_posts(ingested_posts(spark, data_dir)).select("msg_offset", "clean_all", "clean_nostop")


def sentiment_score(clean, lexicon: dict[str, float] = DEFAULT_LEXICON) -> Column:
    """Mean lexicon polarity of the tokens (a word after a negator counts
    ``NEGATION_FACTOR`` times its polarity); 0 with no lexicon word.

    The lexicon is a fixed parameter, so it is a literal map evaluated row by
    row: no join, no shuffle.
    """
    lex = F.create_map(*[x for w, p in lexicon.items() for x in (F.lit(w), F.lit(float(p)))])
    negators = F.array(*[F.lit(n) for n in NEGATORS])
    toks = text.split_clean(clean)

    def prev(i):
        return F.when(i > 0, F.try_element_at(toks, F.greatest(i, F.lit(1))))

    scored = F.transform(
        toks,
        lambda t, i: F.try_element_at(lex, t)
        * F.when(F.coalesce(F.array_contains(negators, prev(i)), F.lit(False)), F.lit(NEGATION_FACTOR)).otherwise(F.lit(1.0)),
    )
    hits = F.filter(scored, lambda x: x.isNotNull())
    return F.when(F.size(hits) > 0, F.aggregate(hits, F.lit(0.0), lambda a, x: a + x) / F.size(hits)).otherwise(F.lit(0.0))


def sentiment_label(score: Column) -> Column:
    return F.signum(score).cast("int")


def post_sentiment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = cleaned_posts(ingested_posts(spark, data_dir))
    return cleaned.select("msg_offset", sentiment_score("clean_all").alias("score")).withColumn("sa", sentiment_label(F.col("score")))


def keyword_sentiment_trend(spark: SparkSession, data_dir: str, keywords=("lumen",), languages=("en",), out_root=None) -> DataFrame:
    """Positive, neutral and negative posts about tracked keywords by hour of
    arrival, each post counted once, at its first delivery. The stream goes on
    where it stopped; changes to past hours are appended to a table."""
    root = _root(spark, data_dir, out_root)
    posts_path, _ = stream.ingest(spark, data_dir, root)
    tracked = stream.tracked_posts(stream.post_stream(spark, posts_path), keywords, languages)
    labelled = tracked.withColumn("sa", sentiment_label(sentiment_score(text.clean_post("post_text", None))))
    name = input_key("keyword_trend", sorted(keywords), sorted(languages))
    path = f"{root}/{name}"
    stream.append_stream(stream.earliest_deliveries(labelled), path, f"{root}/_checkpoints/{name}").awaitTermination()
    return stream.hourly_sentiment(spark.read.schema(stream.CHANGES).parquet(path))


def labelling_variant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crosstab of labels from the two cleaning variants with 'All' margins."""
    cleaned = cleaned_posts(ingested_posts(spark, data_dir))
    labels = cleaned.select(
        sentiment_label(sentiment_score("clean_all")).cast("string").alias("sa_all"),
        sentiment_label(sentiment_score("clean_nostop")).cast("string").alias("sa_nostop"),
    )
    cube = labels.cube("sa_all", "sa_nostop").agg(
        F.count(F.lit(1)).alias("n"), F.grouping("sa_all").alias("g1"), F.grouping("sa_nostop").alias("g2")
    )
    return cube.select(
        F.when(F.col("g1") == 1, "All").otherwise(F.col("sa_all")).alias("sa_all"),
        F.when(F.col("g2") == 1, "All").otherwise(F.col("sa_nostop")).alias("sa_nostop"),
        "n",
    )


# DuckDB SQL over the ingested posts with their labels (``labelled``): the same
# hours from the whole table at once.
KEYWORD_SENTIMENT_TREND_SQL = """
SELECT date_trunc('hour', received_at) AS hour, count(*) AS posts, count(*) FILTER (WHERE sa = 1) AS positive,
       count(*) FILTER (WHERE sa = 0) AS neutral, count(*) FILTER (WHERE sa = -1) AS negative
FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY msg_offset) AS delivery FROM labelled
      WHERE lang = 'en' AND regexp_matches(lower(post_text), '(^|[^\\p{L}\\p{N}_])lumen($|[^\\p{L}\\p{N}_])'))
WHERE post_id IS NULL OR delivery = 1 GROUP BY 1"""


def post_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct and null counts per ingested column, and text lengths."""
    posts = ingested_posts(spark, data_dir)
    cols = ["post_id", "received_at", "location", "username", "post_text", "lang"]
    text_cols = ["location", "username", "post_text", "lang"]
    prof = stats.profile(posts, cols)
    lengths = posts.agg(
        *[F.min(char_count(c)).alias(f"mn_{c}") for c in text_cols],
        *[F.max(char_count(c)).alias(f"mx_{c}") for c in text_cols],
        *[F.avg(char_count(c)).alias(f"av_{c}") for c in text_cols],
    )
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            (F.col(f"mn_{c}") if c in text_cols else F.lit(None)).cast("int").alias("min_len"),
            (F.col(f"mx_{c}") if c in text_cols else F.lit(None)).cast("int").alias("max_len"),
            (F.col(f"av_{c}") if c in text_cols else F.lit(None)).cast("double").alias("avg_len"),
        )
        for c in cols
    ]
    long = lengths.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")
    return prof.join(long, "column_name").select("column_name", "distinct", "nulls", "min_len", "max_len", "avg_len")


def labelled_posts(posts: DataFrame) -> DataFrame:
    """English posts, one per post_id (lowest offset), cleaned and weak-labelled;
    neutral posts dropped; label 1 for positive, 0 for negative."""
    first = Window.partitionBy("post_id").orderBy("msg_offset")
    english = (
        posts.where(F.col("lang") == "en")
        .withColumn("_rn", F.row_number().over(first))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )
    cleaned = cleaned_posts(english)
    labelled = cleaned.select(
        "post_id",
        "post_text",
        F.col("clean_nostop").alias("clean"),
        word_count("post_text").alias("word_count"),
        char_count("post_text").alias("character_count"),
        sentiment_label(sentiment_score("clean_all")).alias("sa"),
    ).where(F.col("sa") != 0)
    return labelled.withColumn("label", F.when(F.col("sa") == 1, 1).otherwise(0))


CORPUS_COLUMNS = ["post_id", "post_text", "clean", "word_count", "character_count", "sa", "label"]


def balanced_corpus(posts: DataFrame, seed: int = SEED) -> DataFrame:
    labelled = labelled_posts(posts)
    return sampling.downsample_balance(labelled, "label", seed=seed, hash_cols=["post_id"]).select(*CORPUS_COLUMNS)


def post_sentiment_corpus(spark: SparkSession, data_dir: str, seed: int = SEED, out_root: str | None = None) -> DataFrame:
    """The labelled, balanced corpus, saved as Parquet for the training job."""
    root = _root(spark, data_dir, out_root)
    corpus = balanced_corpus(ingested_posts(spark, data_dir, root), seed)
    corpus.write.mode("overwrite").parquet(f"{root}/corpus")
    return spark.read.parquet(f"{root}/corpus").select(*CORPUS_COLUMNS)


def balanced_downsample(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    labelled = labelled_posts(ingested_posts(spark, data_dir))
    return sampling.downsample_balance(labelled, "label", seed=seed, hash_cols=["post_id"]).select("post_id", "label")


def corpus_vocabulary(corpus: DataFrame) -> DataFrame:
    docs = corpus.select("post_id", text.split_clean("clean").alias("tokens"))
    return text.vocabulary(docs, "post_id", "tokens")


def post_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_vocabulary(post_sentiment_corpus(spark, data_dir))


def token_sequences(corpus: DataFrame, vocab: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    docs = corpus.select("post_id", "label", text.split_clean("clean").alias("tokens"))
    encoded = text.encode(docs, "post_id", "tokens", vocab)
    return docs.select("post_id", "label").join(encoded, "post_id").select(
        "post_id", "label", text.pad_sequence("ids", length).alias("ids")
    )


def post_token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = post_sentiment_corpus(spark, data_dir)
    return token_sequences(corpus, corpus_vocabulary(corpus))


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    seqs = post_token_sequences(spark, data_dir)
    return sampling.ordered_split(seqs.select("post_id"), ["post_id"]).select("post_id", "split")


def batch_trim(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    train = ordered_split(spark, data_dir).where(F.col("split") == "train").select("post_id")
    return sampling.trim_to_batches(train, multiple=50, batch_size=30, seed=seed, hash_cols=["post_id"]).select("post_id", "batch")


# ---------------------------------------------------------------------------
# DuckDB SQL of the same queries, used by the tests.

_INGEST_SQL = """
WITH ingested AS (
  SELECT msg_offset, CAST(json_extract(payload, '$.id') AS BIGINT) AS post_id, received_at,
         json_extract_string(payload, '$.user.location') AS location,
         json_extract_string(payload, '$.user.screen_name') AS username,
         json_extract_string(payload, '$.text') AS post_text,
         json_extract_string(payload, '$.lang') AS lang
  FROM post_messages
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_extract_string(payload, '$.text') IS NOT NULL
    AND json_type(payload, '$.user') = 'OBJECT'
    AND json_extract_string(payload, '$.user.screen_name') IS NOT NULL
)
"""

# DuckDB SQL: ingested posts.
POST_STREAM_INGEST_SQL = _INGEST_SQL + " SELECT * FROM ingested"

_STOP = ", ".join(f"'{w}'" for w in text.REVIEW_STOP_WORDS)


def _clean_sql(stop: bool) -> str:
    base = (
        "list_filter(string_split_regex(trim(lower(regexp_replace(regexp_replace(regexp_replace(post_text, "
        "'RT @[A-Za-z0-9_]*', '', 'g'), 'https?://[A-Za-z0-9./]*', '', 'g'), '[^A-Za-z]', ' ', 'g'))), '\\s+'), "
        "lambda t: length(t) >= 3"
    )
    if stop:
        base += f" AND NOT list_contains([{_STOP}], t)"
    return "array_to_string(" + base + "), ' ')"


_CLEANED_SQL = _INGEST_SQL + f""",
cleaned AS (
  SELECT *, {_clean_sql(False)} AS clean_all, {_clean_sql(True)} AS clean_nostop FROM ingested
)
"""

# DuckDB SQL: both cleaning variants.
POST_TEXT_CLEANING_SQL = _CLEANED_SQL + " SELECT msg_offset, clean_all, clean_nostop FROM cleaned"

_LEX = ", ".join(f"'{w}': {p}" for w, p in DEFAULT_LEXICON.items())


def _score_sql(col: str) -> str:
    toks = f"(CASE WHEN length({col}) = 0 THEN []::VARCHAR[] ELSE string_split({col}, ' ') END)"
    pol = (
        f"list_filter(list_transform({toks}, lambda t, i: map_extract(MAP {{{_LEX}}}, t)[1] * "
        f"CASE WHEN i > 1 AND {toks}[i - 1] IN ('not', 'never') THEN -0.5 ELSE 1.0 END), lambda x: x IS NOT NULL)"
    )
    return f"(CASE WHEN len({pol}) > 0 THEN list_sum({pol}) / len({pol}) ELSE 0.0 END)"


# DuckDB SQL: weak sentiment labels.
POST_SENTIMENT_LABELS_SQL = _CLEANED_SQL + f"""
SELECT msg_offset, CAST({_score_sql('clean_all')} AS DOUBLE) AS score, CAST(sign({_score_sql('clean_all')}) AS INTEGER) AS sa
FROM cleaned"""

# DuckDB SQL: crosstab of the two labelling variants with margins.
LABELLING_VARIANT_COMPARISON_SQL = _CLEANED_SQL + f""",
labs AS (SELECT CAST(CAST(sign({_score_sql('clean_all')}) AS INTEGER) AS VARCHAR) AS sa_all,
                CAST(CAST(sign({_score_sql('clean_nostop')}) AS INTEGER) AS VARCHAR) AS sa_nostop FROM cleaned)
SELECT CASE WHEN grouping(sa_all) = 1 THEN 'All' ELSE sa_all END AS sa_all,
       CASE WHEN grouping(sa_nostop) = 1 THEN 'All' ELSE sa_nostop END AS sa_nostop, count(*) AS n
FROM labs GROUP BY CUBE (sa_all, sa_nostop)"""

# DuckDB SQL: profile of the ingested posts.
POST_PROFILE_SQL = _INGEST_SQL + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
  CAST(count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct,
  count(*) - count({c}) AS nulls,
  {f"CAST(min(length({c})) AS INTEGER)" if c in ("location", "username", "post_text", "lang") else "CAST(NULL AS INTEGER)"} AS min_len,
  {f"CAST(max(length({c})) AS INTEGER)" if c in ("location", "username", "post_text", "lang") else "CAST(NULL AS INTEGER)"} AS max_len,
  {f"avg(length({c}))" if c in ("location", "username", "post_text", "lang") else "CAST(NULL AS DOUBLE)"} AS avg_len
FROM ingested"""
    for c in ["post_id", "received_at", "location", "username", "post_text", "lang"]
)
