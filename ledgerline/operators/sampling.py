"""Seeded splits, folds, balancing and batching with exact sizes.

Exact sizes need ranks, and a window with no (or a two-valued) partition key
would pull every row into one or two tasks. ``distributed_rank`` and
``running_sums`` instead cut the order into ranges, work inside each range,
and add the range's offset from a small table of range totals: every task
sorts only its own range.

Randomness is a hash of the seed and the row's content (``xxhash64``), so the
choice depends on neither partitioning nor row order, and reruns agree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import stable_hash01
from ..session import materialize

# Rows one task sorts when ranking by a hash; the bucket count follows the data.
ROWS_PER_BUCKET = 500_000


def with_hash(df: DataFrame, seed: int = 42, cols: list[str] | None = None, name: str = "_h") -> DataFrame:
    """Add a uniform [0, 1) number drawn from the seed and the row content."""
    return df.withColumn(name, stable_hash01(*(cols or df.columns), seed=seed))


def running_sums(df: DataFrame, order: list[Column], sum_cols: list[str], partition_cols: list[str] | None = None) -> DataFrame:
    """Add ``cum_<c>``, the inclusive running sum of each ``c`` in ``sum_cols``
    by ``order`` within ``partition_cols``.

    Spark deals the rows into ranges of the whole order, so a large group, or
    many rows that tie in the first key, spread over tasks. The ranges are
    stored before their totals are taken, so that both see the same ones.
    ``order`` should be unique within ``partition_cols``.
    """
    parts = list(partition_cols or [])
    ranged = materialize(df.repartitionByRange(*[F.col(c) for c in parts], *order).withColumn("_range", F.spark_partition_id()))
    before = Window.partitionBy(*parts).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy(*parts, "_range")
        .agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
        .select(*parts, "_range", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sum_cols])
    )
    within = Window.partitionBy(*parts, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", *[F.sum(c).over(within).alias(f"_l_{c}") for c in sum_cols])
    # One row per range (and group): as many as there are shuffle partitions.
    return local.join(F.broadcast(offsets), [*parts, "_range"]).select(
        *df.columns, *[(F.col(f"_o_{c}") + F.col(f"_l_{c}")).alias(f"cum_{c}") for c in sum_cols]
    )


def distributed_rank(
    df: DataFrame,
    order_cols: list[str],
    partition_cols: list[str] | None = None,
    uniform: bool = False,
    name: str = "_rank",
) -> DataFrame:
    """0-based rank of each row by ``order_cols`` within ``partition_cols``.

    A first order column that is uniform on [0, 1) (a hash) gives each row's
    bucket directly, about ``ROWS_PER_BUCKET`` rows each; other orders are cut
    into ranges.
    """
    parts = list(partition_cols or [])
    if not uniform:
        summed = running_sums(df.withColumn("_one", F.lit(1)), [F.col(c) for c in order_cols], ["_one"], parts)
        return summed.withColumn(name, (F.col("cum__one") - 1).cast("long")).drop("_one", "cum__one")
    buckets = max(64, math.ceil(df.count() / ROWS_PER_BUCKET))
    bucketed = df.withColumn("_bucket", F.least(F.floor(F.col(order_cols[0]) * buckets), F.lit(buckets - 1)).cast("int"))
    counts = bucketed.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).drop("_cnt")
    within = Window.partitionBy(*parts, "_bucket").orderBy(*order_cols)
    return (
        bucketed.withColumn("_local", F.row_number().over(within) - 1)
        .join(F.broadcast(offsets), [*parts, "_bucket"])
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_bucket", "_local", "_offset")
    )


def train_test_split(df: DataFrame, test_size: float = 0.25, seed: int = 42, hash_cols: list[str] | None = None) -> DataFrame:
    """Add ``split``: exactly ceil(n * test_size) rows 'test', the rest 'train'."""
    hashed = with_hash(df, seed, hash_cols)
    n = hashed.count()
    m = math.ceil(n * test_size)
    ranked = distributed_rank(hashed, ["_h"], uniform=True)
    return ranked.withColumn("split", F.when(F.col("_rank") < m, "test").otherwise("train")).drop("_h", "_rank")


def repeated_holdouts(df: DataFrame, times: int, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Each row once for each of ``times`` independent splits (``split`` from 1),
    with ``test`` true for exactly ceil(n * test_size) rows of every split.

    All splits are drawn in one pass: a row's place in a split's order follows
    from a hash of the row and the split's number.
    """
    m = math.ceil(df.count() * test_size)
    dealt = df.withColumn("split", F.explode(F.sequence(F.lit(1), F.lit(times))))
    ranked = distributed_rank(with_hash(dealt, seed), ["_h"], ["split"], uniform=True)
    return ranked.withColumn("test", F.col("_rank") < m).drop("_h", "_rank")


def assign_folds(df: DataFrame, k: int = 5, label: str | None = None, seed: int = 42, hash_cols: list[str] | None = None) -> DataFrame:
    """Add ``fold`` in 0..k-1; with a label, fold sizes within each class differ by at most 1."""
    hashed = with_hash(df, seed, hash_cols)
    ranked = distributed_rank(hashed, ["_h"], [label] if label else None, uniform=True)
    return ranked.withColumn("fold", (F.col("_rank") % k).cast("int")).drop("_h", "_rank")


def downsample_balance(df: DataFrame, label: str, seed: int = 42, hash_cols: list[str] | None = None) -> DataFrame:
    """Keep a seeded subset of each class the size of the smallest class."""
    sizes = df.groupBy(label).count().collect()
    m = min(r["count"] for r in sizes) if sizes else 0
    hashed = with_hash(df, seed, hash_cols)
    ranked = distributed_rank(hashed, ["_h"], [label], uniform=True)
    return ranked.where(F.col("_rank") < m).drop("_h", "_rank")


def trim_to_batches(df: DataFrame, multiple: int = 50, batch_size: int = 30, seed: int = 42, hash_cols: list[str] | None = None) -> DataFrame:
    """Drop n mod ``multiple`` seeded rows and number the rest into batches."""
    hashed = with_hash(df, seed, hash_cols)
    n = hashed.count()
    drop = n % multiple
    ranked = distributed_rank(hashed, ["_h"], uniform=True)
    kept = ranked.where(F.col("_rank") >= drop)
    return kept.withColumn("batch", F.floor((F.col("_rank") - drop) / batch_size).cast("int")).drop("_h", "_rank")


def ordered_split(df: DataFrame, order_cols: list[str], train: float = 0.8) -> DataFrame:
    """First floor(train * n) rows by order 'train'; the rest halved into
    'valid' (first floor(r / 2)) and 'test'."""
    n = df.count()
    n_train = int(math.floor(train * n))
    n_valid = (n - n_train) // 2
    ranked = distributed_rank(df, order_cols)
    return ranked.withColumn(
        "split",
        F.when(F.col("_rank") < n_train, "train").when(F.col("_rank") < n_train + n_valid, "valid").otherwise("test"),
    ).drop("_rank")
