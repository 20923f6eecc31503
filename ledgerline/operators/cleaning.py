"""Row and column cleaning: missing values, sentinels, sparse columns,
sequential outlier trimming, scaling and variance selection.

Statistics that steer a filter (means, deviations, zero counts) are single
aggregate rows; their few numbers come back to the driver and enter the next
plan as literals, which keeps the row-level work inside code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stats import present


def drop_missing(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drop rows with a null (or NaN, for floating columns) in any of ``cols``."""
    cols = cols or df.columns
    types = dict(df.dtypes)
    cond = None
    for c in cols:
        ok = present(c) if types[c] in ("double", "float") else F.col(c).isNotNull()
        cond = ok if cond is None else cond & ok
    return df.where(cond)


def sentinel_to_null(df: DataFrame, cols: list[str], value=0) -> DataFrame:
    """Treat a sentinel value (0 = not measured) as missing."""
    return df.select(*[F.nullif(F.col(c), F.lit(value)).alias(c) if c in cols else F.col(c) for c in df.columns])


def sparse_columns(df: DataFrame, cols: list[str], max_share: float = 0.5, value=0) -> list[str]:
    """Columns where more than ``max_share`` of all rows are ``value`` or null
    (counted over the real row total), from one aggregate pass."""
    row = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count(F.when(F.col(c).isNull() | (F.col(c) == value), 1)).alias(c) for c in cols],
    ).first()
    n = row["_n"]
    return [c for c in cols if n and row[c] > max_share * n]


def trim_outliers(df: DataFrame, cols: list[str], k: float = 3.0) -> DataFrame:
    """Keep rows with ``|x - mean| <= k * sample sd``, column by column: each
    column's statistics use the rows that survived the previous column."""
    out = df
    for c in cols:
        stats = out.agg(F.avg(c).alias("m"), F.stddev_samp(c).alias("s")).first()
        if stats["m"] is None or stats["s"] is None:
            continue
        out = out.where(F.abs(F.col(c) - F.lit(stats["m"])) <= F.lit(k * stats["s"]))
    return out


def population_moments(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population sd of each column, one aggregate pass."""
    row = df.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)], *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(cols)]).first()
    return {c: (row[f"m_{i}"], row[f"s_{i}"]) for i, c in enumerate(cols)}


def standardize(df: DataFrame, cols: list[str], moments: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """Z-scores with population sd; a constant column becomes 0.

    ``moments`` fitted on training rows can be applied to other rows.
    """
    moments = moments or population_moments(df, cols)
    exprs = []
    for c in df.columns:
        if c in cols:
            m, s = moments[c]
            if not s:
                exprs.append(F.lit(0.0).alias(c))
            else:
                exprs.append(((F.col(c).cast("double") - F.lit(m)) / F.lit(s)).alias(c))
        else:
            exprs.append(F.col(c))
    return df.select(*exprs)


def population_variances(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(feature, variance)`` with population variance, one aggregate pass."""
    wide = df.agg(*[F.var_pop(c).alias(f"v{i}") for i, c in enumerate(cols)])
    rows = [F.struct(F.lit(c).alias("feature"), F.col(f"v{i}").alias("variance")) for i, c in enumerate(cols)]
    return wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def variance_threshold(df: DataFrame, cols: list[str], threshold: float = 0.16) -> DataFrame:
    """``(feature, variance, kept)``: keep features with population variance above the threshold."""
    return population_variances(df, cols).withColumn("kept", F.col("variance") > threshold)
