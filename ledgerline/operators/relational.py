"""Relational building blocks used by the report plans, as reusable
DataFrame functions: projections and filters, lookups and membership joins,
date-window joins, first-row-per-key, top-k, latest snapshot, unions,
key-set differences, grouped summaries and crosstabs.

Existence tests are semi- and anti-joins (never key lists collected to the
driver). Broadcasts are used only for sides whose size is fixed by a
parameter; everything else is left to Catalyst and AQE, which broadcast a
side at run time only when its measured size allows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import pad_key


def project(df: DataFrame, keep: list[str] | None = None, drop: list[str] | None = None, rename: dict[str, str] | None = None, constants: dict | None = None) -> DataFrame:
    """Select (in the given order), drop, rename and add constant columns."""
    out = df.select(*keep) if keep else df
    if drop:
        out = out.drop(*drop)
    for old, new in (rename or {}).items():
        out = out.withColumnRenamed(old, new)
    if constants:
        out = out.withColumns({k: F.lit(v) for k, v in constants.items()})
    return out


def filter_rows(df: DataFrame, *conditions: Column) -> DataFrame:
    """Keep rows meeting every condition (comparisons, between, isin, null tests)."""
    out = df
    for c in conditions:
        out = out.where(c)
    return out


def open_as_of(df: DataFrame, day, closed: str = "closed_date") -> DataFrame:
    """Accounts not closed on or before ``day``."""
    return df.where(F.col(closed).isNull() | (F.col(closed) > F.lit(day).cast("date")))


def lookup(fact: DataFrame, dim: DataFrame, on, current_col: str | None = None) -> DataFrame:
    """Left join to a dimension; a 'current row' test belongs to the dimension
    side so unmatched facts survive."""
    if current_col:
        dim = dim.where(F.col(current_col) == 1)
    return fact.join(dim, on, "left")


def keep_members(df: DataFrame, keys: DataFrame, on) -> DataFrame:
    """Rows whose key occurs in ``keys`` (semi-join)."""
    return df.join(keys, on, "left_semi")


def exclude_members(df: DataFrame, keys: DataFrame, on) -> DataFrame:
    """Rows whose key does not occur in ``keys`` (anti-join)."""
    return df.join(keys, on, "left_anti")


def membership_flag(df: DataFrame, keys: DataFrame, on: str, name: str) -> DataFrame:
    """1 when the key occurs in ``keys``, else 0; never multiplies rows."""
    marks = keys.select(on).distinct().withColumn(name, F.lit(1))
    return df.join(marks, on, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)))


def join_within_days(left: DataFrame, right: DataFrame, on: str, left_date: str, right_date: str, days: int, how: str = "inner") -> DataFrame:
    """Equi-join plus ``right_date <= left_date + days`` as a residual condition."""
    cond = (left[on] == right[on]) & (right[right_date] <= F.date_add(left[left_date], days))
    return left.join(right, cond, how)


def join_padded_key(left: DataFrame, right: DataFrame, left_key: str, right_key: str, width: int = 11) -> DataFrame:
    """Join a numeric or unpadded key to a zero-padded text key."""
    return left.withColumn("_k", pad_key(left_key, width)).join(
        right.withColumn("_k", pad_key(right_key, width)), "_k"
    ).drop("_k")


def join_snapshot(df: DataFrame, snapshots: DataFrame, on, day, date_col: str = "snapshot_date") -> DataFrame:
    """Join to the snapshot rows of one exact date (a literal predicate that
    reaches the scan and prunes date partitions)."""
    return df.join(snapshots.where(F.col(date_col) == F.lit(day).cast("date")), on)


def attach_features(df: DataFrame, features: DataFrame, id_col: str) -> DataFrame:
    """Put derived features back on their rows by id."""
    return df.join(features, id_col, "left")


def distinct_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    return (df.select(*cols) if cols else df).distinct()


def group_summary(df: DataFrame, keys: list[str], aggs: dict[str, list[str]]) -> DataFrame:
    """Grouped count/sum/mean/min/max: ``{"rating": ["count", "avg"]}``."""
    exprs = []
    for col, fns in aggs.items():
        for fn in fns:
            exprs.append(getattr(F, fn)(col).alias(f"{fn}_{col}"))
    return df.groupBy(*keys).agg(*exprs)


def sorted_set_agg(df: DataFrame, keys: list[str], col: str, sep: str = ", ", name: str | None = None) -> DataFrame:
    """Distinct values per group, sorted and joined."""
    return df.groupBy(*keys).agg(F.array_join(F.sort_array(F.collect_set(col)), sep).alias(name or col))


def crosstab_margins(df: DataFrame, row: str, col: str, total: str = "All") -> DataFrame:
    """Contingency counts with 'All' margins and grand total (a CUBE)."""
    cube = df.select(F.col(row).cast("string").alias(row), F.col(col).cast("string").alias(col)).cube(row, col).agg(
        F.count(F.lit(1)).alias("n"), F.grouping(row).alias("_g1"), F.grouping(col).alias("_g2")
    )
    return cube.select(
        F.when(F.col("_g1") == 1, total).otherwise(F.col(row)).alias(row),
        F.when(F.col("_g2") == 1, total).otherwise(F.col(col)).alias(col),
        "n",
    )


def binned_crosstab(df: DataFrame, band: Column, label: str, values: list) -> DataFrame:
    """Counts per bin, one column per class value (pivot with listed values,
    so no extra pass discovers them)."""
    return df.withColumn("band", band).groupBy("band").pivot(label, values).count().fillna(0)


def first_per_key(df: DataFrame, keys: list[str], order_by: list) -> DataFrame:
    """One row per key, the first by a total order."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_k(df: DataFrame, order_by: list, k: int = 25) -> DataFrame:
    """The first k rows by a total order (a top-k, not a full sort)."""
    return df.orderBy(*order_by).limit(k)


def latest_snapshot(df: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """Rows of the newest date: one max aggregate, joined back as a one-row broadcast."""
    newest = df.agg(F.max(date_col).alias(date_col))
    return df.join(F.broadcast(newest), date_col, "left_semi")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; missing columns become null."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def eligible_keys(candidates: DataFrame, *exclusions: DataFrame) -> DataFrame:
    """Distinct candidate keys minus the union of the exclusion key sets."""
    out = candidates.distinct()
    if exclusions:
        excluded = exclusions[0]
        for e in exclusions[1:]:
            excluded = excluded.union(e)
        out = out.subtract(excluded)
    return out


def jitter(df: DataFrame, cols: list[str], width: float = 0.3, seed: int = 42, id_col: str | None = None) -> DataFrame:
    """Add uniform noise in [-width, width] from a hash of (seed, row, column),
    for scatter views of discrete values; reruns give the same noise."""
    key = [F.col(id_col)] if id_col else [F.col(c) for c in df.columns]
    out = df
    for c in cols:
        u = F.pmod(F.xxhash64(F.lit(seed), F.lit(c), *key), F.lit(1 << 52)).cast("double") / float(1 << 52)
        out = out.withColumn(c, F.col(c) + (u * 2 - 1) * width)
    return out


def reconcile(actual: DataFrame, expected: DataFrame, key: str) -> DataFrame:
    """Each key in either set with its kind: match, false_positive, false_negative."""
    a = actual.select(key).distinct().withColumn("in_actual", F.lit(True))
    e = expected.select(key).distinct().withColumn("in_expected", F.lit(True))
    both = a.join(e, key, "full_outer").fillna(False, ["in_actual", "in_expected"])
    return both.withColumn(
        "kind",
        F.when(F.col("in_actual") & F.col("in_expected"), "match").when(F.col("in_actual"), "false_positive").otherwise("false_negative"),
    )
