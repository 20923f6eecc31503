"""Text normalisation and term statistics with built-in string and array
functions (no Python UDFs): cleaning, tokens, n-grams, TF-IDF, keywords,
lemmas, vocabularies and id sequences.

Documents become long ``(doc, term, count)`` tables; document frequencies are
grouped aggregates with map-side combining, so a term present in most
documents costs one partial count per task, not a hot partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import col
from .sampling import distributed_rank

# Default stop words of review cleaning.
REVIEW_STOP_WORDS = (
    "the a an and or but is are was were it this that to of in on for with as at by be so my i you we they "
    "he she its our your not no very too just all"
).split()


def tokens(text) -> Column:
    """Whitespace tokens (no empty tokens)."""
    return F.filter(F.split(F.trim(col(text)), r"\s+"), lambda t: t != "")


def drop_words(toks: Column, words) -> Column:
    """Remove listed words, keeping order and repeats."""
    stop = list(words)
    return F.filter(toks, lambda t: ~t.isin(stop))


def clean_review(text, stop_words=REVIEW_STOP_WORDS) -> Column:
    """Lower-case; non-printable-ASCII -> space; delete punctuation (not
    letters, digits, underscore, space); delete digits; drop stop words; join
    with single spaces. Null stays null."""
    s = F.lower(col(text))
    s = F.regexp_replace(s, r"[^\x20-\x7E]", " ")
    s = F.regexp_replace(s, r"[^A-Za-z0-9_\s]", "")
    s = F.regexp_replace(s, r"[0-9]", "")
    toks = tokens(s)
    if stop_words:
        toks = drop_words(toks, stop_words)
    return F.when(col(text).isNull(), F.lit(None)).otherwise(F.array_join(toks, " "))


def clean_post(text, stop_words=None, min_len: int = 3) -> Column:
    """Delete repost markers ('RT @name') and links; non-letters -> space;
    lower-case; optionally drop stop words; drop words shorter than
    ``min_len``; join with single spaces."""
    s = F.regexp_replace(col(text), r"RT @[A-Za-z0-9_]*", "")
    s = F.regexp_replace(s, r"https?://[A-Za-z0-9./]*", "")
    s = F.regexp_replace(s, r"[^A-Za-z]", " ")
    s = F.lower(s)
    toks = tokens(s)
    if stop_words:
        toks = drop_words(toks, stop_words)
    toks = F.filter(toks, lambda t: F.length(t) >= min_len)
    return F.when(col(text).isNull(), F.lit(None)).otherwise(F.array_join(toks, " "))


def split_clean(clean) -> Column:
    """Tokens of an already-clean text (single spaces); empty text -> []."""
    return F.when(F.length(col(clean)) == 0, F.array().cast("array<string>")).otherwise(F.split(col(clean), " "))


def ngram_terms(toks: Column, n_max: int = 2) -> Column:
    """Unigrams and adjacent pairs joined by one space."""
    if n_max == 1:
        return toks
    pairs = F.zip_with(F.slice(toks, 1, F.greatest(F.size(toks) - 1, F.lit(0))), F.slice(toks, 2, F.greatest(F.size(toks) - 1, F.lit(0))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(toks, F.when(F.size(toks) >= 2, pairs).otherwise(F.array().cast("array<string>")))


def term_counts(docs: DataFrame, doc_id: str, terms: Column) -> DataFrame:
    """``(doc, term, count)`` from an array of terms per document."""
    return (
        docs.select(doc_id, F.explode(terms).alias("term"))
        .groupBy(doc_id, "term")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def prune_by_document_frequency(counts: DataFrame, doc_id: str, n_docs: int, min_df=None, max_df=None) -> DataFrame:
    """Keep terms whose document frequency lies in the bounds (inclusive);
    integers are document counts, floats shares of ``n_docs``."""
    df = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    cond = F.lit(True)
    if min_df is not None:
        cond = cond & (F.col("df") >= (min_df if isinstance(min_df, int) else F.lit(min_df * n_docs)))
    if max_df is not None:
        cond = cond & (F.col("df") <= (max_df if isinstance(max_df, int) else F.lit(max_df * n_docs)))
    kept = df.where(cond)
    return counts.join(kept, "term").select(doc_id, "term", "count", "df")


def tfidf(counts_with_df: DataFrame, doc_id: str, n_docs: int) -> DataFrame:
    """Smoothed TF-IDF, ``count * (ln((1 + N) / (1 + df)) + 1)``, unit L2 per document."""
    w = F.col("count") * (F.log(F.lit(1.0 + n_docs) / (F.col("df") + 1.0)) + 1.0)
    per_doc = Window.partitionBy(doc_id)
    weighted = counts_with_df.withColumn("_w", w)
    return weighted.select(
        doc_id, "term", (F.col("_w") / F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(per_doc))).alias("weight")
    )


def document_keywords(weights: DataFrame, doc_id: str) -> DataFrame:
    """Top term per document (ties to the alphabetically first), its weight and the weight sum."""
    best = F.min(F.struct((-F.col("weight")).alias("nw"), F.col("term").alias("term")))
    return weights.groupBy(doc_id).agg(best.alias("_b"), F.sum("weight").alias("weight_sum")).select(
        doc_id, F.col("_b.term").alias("top_term"), (-F.col("_b.nw")).alias("top_weight"), "weight_sum"
    )


def top_k(df: DataFrame, value: str, k: int, tie: str) -> DataFrame:
    """The k rows of largest value (ties by ``tie`` ascending), ranked from 1."""
    top = df.orderBy(F.col(value).desc(), F.col(tie).asc()).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col(value).desc(), F.col(tie).asc())).cast("int"))


def lemmatize(docs: DataFrame, doc_id: str, toks: str, lemmas: DataFrame) -> DataFrame:
    """Replace each token by its lemma from a ``(form, lemma)`` table, keeping
    order; unknown tokens stay. Each form has one lemma."""
    exploded = docs.select(doc_id, F.posexplode(toks).alias("pos", "form"))
    mapped = exploded.join(lemmas, "form", "left").select(
        doc_id, "pos", F.coalesce("lemma", "form").alias("token")
    )
    return mapped.groupBy(doc_id).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "token"))), lambda s: s["token"]).alias("lemmas")
    )


def vocabulary(docs: DataFrame, doc_id: str, toks: str) -> DataFrame:
    """Word ids from 1 by descending count; ties by first occurrence
    (smallest (doc, position)). Ids have no gaps."""
    words = docs.select(doc_id, F.posexplode(toks).alias("pos", "term"))
    stats = words.groupBy("term").agg(
        F.count(F.lit(1)).alias("count"), F.min(F.struct(F.col(doc_id), F.col("pos"))).alias("first")
    )
    ranked = distributed_rank(
        stats.withColumn("_neg", -F.col("count")).withColumn("_d", F.col("first")[doc_id]).withColumn("_p", F.col("first")["pos"]),
        ["_neg", "_d", "_p"],
    )
    return ranked.select("term", (F.col("_rank") + 1).cast("int").alias("term_id"), "count")


def encode(docs: DataFrame, doc_id: str, toks: str, vocab: DataFrame) -> DataFrame:
    """Token ids in order; words missing from the vocabulary are dropped."""
    exploded = docs.select(doc_id, F.posexplode(toks).alias("pos", "term"))
    ids = exploded.join(vocab.select("term", "term_id"), "term").groupBy(doc_id).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "term_id"))), lambda s: s["term_id"]).alias("ids")
    )
    return docs.select(doc_id).distinct().join(ids, doc_id, "left").select(
        doc_id, F.coalesce("ids", F.array().cast("array<int>")).alias("ids")
    )


def pad_sequence(ids, length: int = 26) -> Column:
    """Left-pad with zeros to ``length`` or keep the first ``length`` ids."""
    c = col(ids)
    n = F.size(c)
    return F.when(n >= length, F.slice(c, 1, length)).otherwise(
        F.concat(F.array_repeat(F.lit(0), F.lit(length) - n), c)
    )
