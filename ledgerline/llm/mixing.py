"""Mixes the documents of several sources to target weights, to the word.

The documents of a source are counted by exact length. A source whose target
exceeds its size is repeated whole; what remains of the target is a subset-sum
problem over the length counts. A proportional draw from every length brings
the remainder down to a bounded number of words, and a bounded-knapsack dynamic
program over the documents left closes it. Which documents of a length are
taken follows a seeded order.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import documents, stored, words_of

#: Words that the dynamic program settles; the proportional draw covers the rest.
PROGRAM_WORDS = 65_536
#: Documents of one source and length that one task puts in order.
ROWS_PER_TASK = 200_000


def knapsack(sizes: Sequence[int], counts: Sequence[int], budget: int) -> np.ndarray:
    """How many documents of each size to take so that their sum comes nearest to ``budget``.

    Reachable sums are the bits of one integer. Each size enters in lots of 1,
    2, 4, ... documents; the sums before each lot allow the way back.
    """
    taken = np.zeros(len(sizes), dtype=np.int64)
    if budget <= 0:
        return taken
    limit = (1 << (2 * budget + 1)) - 1
    reachable, steps = 1, []
    for at, (size, count) in enumerate(zip(sizes, counts)):
        left, lot = min(int(count), 2 * budget // int(size)), 1
        while left > 0 and not reachable >> budget & 1:
            lot = min(lot, left)
            steps.append((at, lot, reachable))
            reachable |= (reachable << (lot * int(size))) & limit
            left, lot = left - lot, lot * 2
    below = (reachable & ((1 << (budget + 1)) - 1)).bit_length() - 1
    above = reachable >> budget
    total = below
    if above and (over := (above & -above).bit_length() - 1) < budget - below:
        total = budget + over
    for at, lot, before in reversed(steps):
        if not before >> total & 1:
            taken[at] += lot
            total -= lot * int(sizes[at])
    return taken


def fit_counts(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Documents to take of each size for a total of about ``budget`` words."""
    words = int((sizes * counts).sum())
    if words == 0 or budget <= 0:
        return np.zeros(len(sizes), dtype=np.int64)
    if budget >= words:
        return counts.copy()
    share = counts * (budget / words)
    taken = np.floor(share).astype(np.int64)
    rest = budget - int((taken * sizes).sum())
    for at in np.argsort(taken - share, kind="stable"):
        if rest <= PROGRAM_WORDS:
            break
        if taken[at] < counts[at] and 0 < sizes[at] <= rest:
            taken[at] += 1
            rest -= int(sizes[at])
    open_ = np.flatnonzero((sizes > 0) & (taken < counts) & (sizes <= 2 * max(rest, 0)))
    taken[open_] += knapsack(sizes[open_], (counts - taken)[open_], rest)
    return taken


def _plan_source(lengths: pd.DataFrame) -> pd.DataFrame:
    """Whole repeats and further documents for each length of one source."""
    lengths = lengths.sort_values("size", ignore_index=True)
    words, target = int(lengths.source_size[0]), float(lengths.target[0])
    whole = int(target // words) if words else 0
    extra = fit_counts(lengths["size"].to_numpy(), lengths.n.to_numpy(), round(target - whole * words))
    return lengths.assign(whole=whole, extra=extra)[["source", "size", "source_size", "target", "whole", "extra"]]


def source_targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Adds ``target``: the words of all sources shared by ``weight``.

    No target exceeds ``max_repeats`` times its source; the excess is shared by
    weight among the others until none is above. That is one water level
    ``w * level`` cut at each source's limit, found with running sums over the
    sources in the order in which they reach their limits.
    """
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    limit = F.col("source_size") * F.lit(float(max_repeats))
    return (
        sources.withColumn("limit", limit)
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("words", F.sum("source_size").over(everything).cast("double"))
        .withColumn("used", F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("limit"))
        .withColumn("weights", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("words") - F.col("used")) / F.col("weights"))
        .withColumn("level", F.max(F.when(F.col("full_at") >= F.col("level"), F.col("level"))).over(everything))
        .withColumn("target", F.least("limit", F.coalesce(F.col("weight") * F.col("level"), F.col("limit"))))
        .select("source", "source_size", "target")
    )


def alternating_weights(weights: Sequence[float] = (5, 2, 1)) -> Column:
    """Weights that repeat over the sources in code point order, a null source last."""
    at = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.element_at(F.array(*(F.lit(float(w)) for w in weights)), at % len(weights) + 1)


def mix_sources(
    docs: DataFrame,
    weight: Column | None = None,
    keep: Sequence[str] | None = None,
    max_repeats: int = 3,
    seed: int = 42,
) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. ``weight`` is a column
    over a table of the sources (``source``, ``source_size``). Returns one row
    per document: ``row`` (a struct of its columns ``keep``, all by default),
    ``size`` in words, ``source_size``, ``target`` (its source's) and
    ``copies``, from 0 to ``max_repeats``.

    A null text has size 0; a null source is a source of its own. Repeated rows
    count, and are taken, one by one. Documents without words are taken as
    often as their source is repeated whole. An empty table gives no rows.
    """
    rows = docs.select(
        F.struct(*(docs[c] for c in keep or docs.columns)).alias("row"),
        F.col("source").cast("string").alias("source"),
        F.size(words_of(F.col("text"))).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    )
    slim = stored(rows.select("source", "size", "draw"))
    lengths = stored(slim.groupBy("source", "size").agg(F.count("*").alias("n")))
    sources = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(sources.withColumn("weight", alternating_weights() if weight is None else weight), max_repeats)
    plan = (
        lengths.alias("l")
        .join(targets.alias("t"), F.expr("l.source <=> t.source"))
        .select("l.*", "t.source_size", "t.target")
        .groupBy("source")
        .applyInPandas(_plan_source, "source string, size long, source_size long, target double, whole long, extra long")
    )

    # The documents of one source and length are put in order by parts, so that
    # a length that many share is no single task's work.
    most = lengths.agg(F.max("n")).first()[0] or 1
    parts = -(-most // ROWS_PER_TASK)
    part = F.floor((F.shiftrightunsigned("draw", 33) / float(1 << 31)) * parts)
    by_length = Window.partitionBy("source", "size").orderBy("part")
    before = (
        slim.groupBy("source", "size", part.alias("part"))
        .agg(F.count("*").alias("n"))
        .withColumn("before", F.sum("n").over(by_length) - F.col("n"))
        .drop("n")
    )
    plan = plan.alias("p").join(
        before.alias("b"), F.expr("p.source <=> b.source and p.size = b.size")
    ).selectExpr("p.*", "b.part", "b.before")
    ranked = rows.withColumn("part", part).withColumn(
        "rank", F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("draw"))
    )
    return (
        ranked.alias("r")
        .join(stored(plan).alias("p"), F.expr("r.source <=> p.source and r.size = p.size and r.part = p.part"))
        .selectExpr(
            "r.row", "r.size", "p.source_size", "p.target",
            "cast(p.whole + if(p.before + r.rank <= p.extra, 1, 0) as int) as copies",
        )
    )


def mixture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the default mix takes of each document, with its source's size and target."""
    mixed = mix_sources(documents(spark, data_dir), keep=["doc_id"])
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it."""
    mixed = mix_sources(docs)
    return mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
