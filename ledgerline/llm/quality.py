"""Text quality from how well good and bad examples compress a document.

Two zstandard dictionaries are trained, on the whole texts of good and of bad
labelled documents. A text is compressed with either, and the difference of the sizes,
as a share of the text, says which examples it resembles. A logistic curve
over that share and the compression ratio, fitted on labelled documents that
the dictionaries have not seen, turns it into a probability. The ratio tells a
short text, which neither dictionary helps, from an endless repetition.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import documents

#: Labelled documents of each class that the model is fitted on, at most; half of them train the dictionaries.
LABELLED_PER_CLASS = 4000
#: Documents are compressed in blocks of so many bytes, so that a long text's own beginning doesn't replace the dictionary.
BLOCK_BYTES = 4096
DICTIONARY_BYTES = 112_640
ACCEPTED = 0.3


def blocks(text: str | None) -> list[bytes]:
    octets = (text or "").encode("utf-8", "replace")
    return [octets[at : at + BLOCK_BYTES] for at in range(0, len(octets), BLOCK_BYTES)]


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(level=3, dict_data=data, write_content_size=False, write_dict_id=False)


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the weights of the calibrating curve."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...] = (0.0, 0.0, 0.0)

    def features(self, text: str | None) -> list[float]:
        """1, the difference of the compressed sizes and the compression ratio, both per byte of text."""
        parts = blocks(text)
        size = sum(map(len, parts))
        if not size:
            return [1.0, 0.0, 1.0]
        good = sum(len(_compressor(self.good).compress(b)) for b in parts)
        bad = sum(len(_compressor(self.bad).compress(b)) for b in parts)
        return [1.0, max(-1.0, min(1.0, 10 * (bad - good) / size)), min(1.0, good / size)]

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.dot(self.weights, self.features(text)))))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.01, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression by Newton's method, with a small quadratic penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (y - p) - penalty * w
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), slope)
    return w


def train_dictionary(texts: list[str]) -> bytes:
    """A dictionary of up to ``DICTIONARY_BYTES`` from whole texts; few or short ones become one as they are."""
    pieces = [block for text in texts for block in blocks(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, k=200, d=8).as_bytes()
    except zstandard.ZstdError:  # too little to choose from
        return b"".join(pieces)[-DICTIONARY_BYTES:] or b"\n" * 8


def over_texts(function: Callable, kind: str):
    """A column function that applies ``function`` to each text."""

    @F.pandas_udf(kind)
    def apply(texts: pd.Series) -> pd.Series:
        return texts.map(function)

    return apply


def train_dictionaries(rows: DataFrame) -> dict[int, bytes]:
    """A dictionary for each ``quality`` in ``rows``, which a task of its own trains on ``text`` in the order of ``draw``."""

    def train(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        texts = part.assign(text=part.text.fillna("")).sort_values(["draw", "text"]).text
        return pd.DataFrame({"quality": [key[0]], "dictionary": [train_dictionary(texts.tolist())]})

    trained = rows.select(F.col("quality").cast("int").alias("quality"), "text", "draw").groupBy("quality")
    return {r.quality: bytes(r.dictionary) for r in trained.applyInPandas(train, "quality int, dictionary binary").collect()}


def fit_quality(docs: DataFrame, labels: DataFrame, learnable: Column | None = None) -> QualityModel:
    """Fits the model on at most ``LABELLED_PER_CLASS`` documents of either label.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); ``learnable`` is a
    condition on ``doc_id`` that training documents meet. The sample is a hash
    order of the ids, the same in every run. A document with both labels is an
    example of either, and rows that repeat an id are examples each. Without
    labelled documents every text scores 0.5.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    if learnable is not None:
        known = known.where(learnable)
    draw = F.xxhash64(F.lit("quality"), "doc_id")
    sample = known.where("quality = 0").orderBy(draw, "doc_id").limit(LABELLED_PER_CLASS).unionByName(
        known.where("quality = 1").orderBy(draw, "doc_id").limit(LABELLED_PER_CLASS)
    )
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample.select("doc_id", "quality").distinct()), "doc_id")
        .select("quality", "text", draw.alias("draw"))
    )

    trained = train_dictionaries(rows.where("draw % 2 = 0"))
    model = QualityModel(*(trained.get(quality) or train_dictionary([]) for quality in (1, 0)))
    unseen = rows.where("draw % 2 <> 0")
    points = unseen.select("quality", over_texts(model.features, "array<double>")("text").alias("features")).toPandas()
    if points.empty:
        return model
    share = known.agg(F.avg("quality")).first()[0]
    x, y = np.array(points.features.tolist()), points.quality.to_numpy(dtype=float)
    w = fit_logistic(x, y)
    # The sample holds as many of either label as there are; its odds are put back to those of all labels.
    seen = min(max(y.mean(), 1e-3), 1 - 1e-3)
    share = min(max(share, 1e-3), 1 - 1e-3)
    w[0] += np.log(share / (1 - share)) - np.log(seen / (1 - seen))
    return QualityModel(model.good, model.bad, tuple(w))


def score_column(model: QualityModel) -> Column:
    """Score of the column ``text``; null and empty texts get one too."""
    return over_texts(model.score, "double")(F.col("text"))


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels stays out of the fit for evaluation."""
    docs = documents(spark, data_dir)
    model = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), ~_held_out())
    scored = docs.select("doc_id", _held_out().alias("held_out"), score_column(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that score at least ``ACCEPTED``, with all their columns; repeated rows are judged alike."""
    model = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), ~_held_out())
    return docs.where(score_column(model) >= ACCEPTED)
