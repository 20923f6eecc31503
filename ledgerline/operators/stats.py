"""Descriptive statistics as distributed aggregates.

All statistics are one or a few grouped aggregates over a long
``(column_name, value)`` view of the input, so any number of columns costs
one scan and one small shuffle. Exact quantiles avoid gathering a column into
one task: equal values are counted first, and running counts over ranges of
the distinct values tell which of them hold the wanted ranks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .sampling import running_sums


def long_values(df: DataFrame, cols: list[str], value: str = "value") -> DataFrame:
    """``(column_name, value)`` rows, one per input cell of ``cols``, as double."""
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias(value)) for c in cols])
        ).alias("_kv")
    ).select("_kv.column_name", f"_kv.{value}")


def present(c) -> F.Column:
    """Non-null and not NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col)


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float]) -> DataFrame:
    """Exact linear-interpolation quantiles of each column (nulls and NaN
    ignored), as ``(column_name, p, q)``.

    Each probability p needs the values at the two ranks around
    ``p * (n - 1)``. A value that many rows share is one row of the counts, so
    frequent values cost no task more than others.
    """
    counts = long_values(df, cols).where(present("value")).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    placed = running_sums(counts, [F.col("value")], ["n"], ["column_name"])
    # One row per column and probability: a bounded, broadcastable side.
    wanted = (
        placed.groupBy("column_name")
        .agg(F.max("cum_n").alias("rows"))
        .select("column_name", "rows", F.explode(F.array(*[F.lit(float(p)) for p in dict.fromkeys(probs)])).alias("p"))
        .select("column_name", "p", (F.col("p") * (F.col("rows") - 1)).alias("pos"))
    )

    def at(rank: F.Column) -> F.Column:
        return (rank >= F.col("cum_n") - F.col("n")) & (rank < F.col("cum_n"))

    low, high = at(F.floor("pos")), at(F.ceil("pos"))
    found = (
        placed.join(F.broadcast(wanted), "column_name")
        .where(low | high)
        .groupBy("column_name", "p", "pos")
        .agg(F.max(F.when(low, F.col("value"))).alias("lo"), F.max(F.when(high, F.col("value"))).alias("hi"))
    )
    return found.select("column_name", "p", (F.col("lo") + (F.col("pos") - F.floor("pos")) * (F.col("hi") - F.col("lo"))).alias("q"))


def quantile_columns(df: DataFrame, cols: list[str], probs: dict[str, float]) -> DataFrame:
    """Exact quantiles pivoted to one column per name: ``{"q25": 0.25, ...}``."""
    q = exact_quantiles(df, cols, list(probs.values()))
    return q.groupBy("column_name").agg(
        *[F.max(F.when(F.abs(F.col("p") - p) < 1e-12, F.col("q"))).alias(name) for name, p in probs.items()]
    )


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample sd, min, quartiles (linear interpolation), max per column."""
    values = long_values(df, cols).where(present("value"))
    moments = values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quarts = quantile_columns(df, cols, {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    return moments.join(quarts, "column_name", "left").select(
        "column_name", "count", "mean", "sd", "min", "q25", "q50", "q75", "max"
    )


def box_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, outlier counts."""
    values = long_values(df, cols).where(present("value"))
    quarts = quantile_columns(df, cols, {"q1": 0.25, "median": 0.5, "q3": 0.75}).withColumn(
        "iqr", F.col("q3") - F.col("q1")
    )
    # One row per column: a bounded, broadcastable side.
    joined = values.join(F.broadcast(quarts), "column_name")
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    whiskers = joined.groupBy("column_name", "q1", "median", "q3").agg(
        F.min(F.when(F.col("value") >= lo_fence, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= hi_fence, F.col("value"))).alias("upper_whisker"),
    )
    counted = joined.join(whiskers.select("column_name", "lower_whisker", "upper_whisker"), "column_name").groupBy(
        "column_name"
    ).agg(
        F.count(F.when((F.col("value") < F.col("lower_whisker")) | (F.col("value") > F.col("upper_whisker")), 1)).alias(
            "outliers"
        )
    )
    return whiskers.join(counted, "column_name").select(
        "column_name", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r for every ordered pair (diagonal included) over pairwise
    non-null rows, null when either column is constant.

    Without missing values one pass of sums (x, x^2, x y) serves every pair;
    otherwise each pair is aggregated over its own complete rows.
    """
    nulls = df.agg(*[F.count(F.when(F.col(c).isNull() | F.isnan(F.col(c).cast("double")), 1)).alias(c) for c in cols]).first()
    if all(nulls[c] == 0 for c in cols):
        return _correlations_from_sums(df, cols)
    aggs = []
    pairs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            x = F.when(both, F.col(a).cast("double"))
            y = F.when(both, F.col(b).cast("double"))
            name = f"r_{i}_{cols.index(b)}"
            aggs.append(F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias(name))
            pairs.append((a, b, name))
    wide = df.agg(*aggs)
    rows = []
    for a, b, name in pairs:
        rows.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(name).alias("r")))
        if a != b:
            rows.append(F.struct(F.lit(b).alias("a"), F.lit(a).alias("b"), F.col(name).alias("r")))
    return wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.a", "_r.b", "_r.r")


def _correlations_from_sums(df: DataFrame, cols: list[str]) -> DataFrame:
    """Correlations from one pass of centred co-moments (two-pass stable:
    means first, then sums of products of deviations)."""
    means = df.agg(F.count(F.lit(1)).alias("_n"), *[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    n = means["_n"]
    dev = [F.col(c).cast("double") - F.lit(means[c]) for c in cols]
    sums = df.agg(*[F.sum(dev[i] * dev[j]).alias(f"c{i}_{j}") for i in range(len(cols)) for j in range(i, len(cols))]).first()
    out = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            cij, cii, cjj = sums[f"c{lo}_{hi}"], sums[f"c{i}_{i}"], sums[f"c{j}_{j}"]
            r = None
            if n and n > 1 and cii and cjj and cii > 0 and cjj > 0:
                r = float(cij / (cii * cjj) ** 0.5)
            out.append((a, b, r))
    return df.sparkSession.createDataFrame(out, "a string, b string, r double")


def histogram(df: DataFrame, cols: list[str], bins: int = 10, by: str | None = None) -> DataFrame:
    """Equal-width bins from each column's min to max; the last bin holds the max."""
    keys = [by] if by else []
    base = df.select(
        *keys,
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols])).alias("_kv"),
    ).select(*keys, "_kv.column_name", "_kv.value").where(present("value"))
    ranges = base.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    binned = base.join(F.broadcast(ranges), "column_name").withColumn(
        "bin",
        F.when(F.col("hi") == F.col("lo"), 0).otherwise(
            F.least(F.floor((F.col("value") - F.col("lo")) / width), F.lit(bins - 1))
        ).cast("int"),
    )
    return binned.groupBy("column_name", "bin", *keys).agg(
        (F.first("lo") + F.col("bin") * F.first(width)).alias("bin_lo"),
        (F.first("lo") + (F.col("bin") + 1) * F.first(width)).alias("bin_hi"),
        F.count(F.lit(1)).alias("n"),
    )


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Frequencies of every value of each column (as text), with shares; one
    scan, and the totals come from the small aggregated table."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])).alias("_kv")
    ).select("_kv.column_name", "_kv.value")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # One row per distinct value of a column: the per-column total is a small window.
    total = F.sum("n").over(Window.partitionBy("column_name"))
    return counts.withColumn("share", F.col("n") / total.cast("double"))


def profile(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Distinct values (null counted as one value when present) and nulls per
    column, in one aggregate pass."""
    cols = cols or df.columns
    aggs = []
    for i, c in enumerate(cols):
        aggs.append(
            (F.countDistinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))).cast("long").alias(f"d{i}")
        )
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"n{i}"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"), F.col(f"d{i}").alias("distinct"), F.col(f"n{i}").alias("nulls"))
        for i, c in enumerate(cols)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def kde(df: DataFrame, value: str, grid: list[float], by: str | None = None) -> DataFrame:
    """Gaussian kernel density on ``grid`` with Scott's bandwidth s * n^(-1/5).

    Equal values are counted first, so only distinct values meet the grid
    points, a fixed parameter list.
    """
    keys = [by] if by else ["_all"]
    x = df.select(*([by] if by else [F.lit(0).alias("_all")]), F.col(value).cast("double").alias("x")).where(present("x"))
    bw = x.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("s")
    ).withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), -0.2))
    grid_col = F.array(*[F.lit(float(g)) for g in grid])
    # One row per group: a bounded, broadcastable side.
    rows = x.groupBy(*keys, "x").agg(F.count(F.lit(1)).alias("copies")).join(F.broadcast(bw), keys)
    z = (F.col("g") - F.col("x")) / F.col("h")
    dens = F.exp(-0.5 * z * z) / (F.col("h") * math.sqrt(2 * math.pi))
    met = rows.select(*keys, "x", "h", "n", "copies", F.explode(grid_col).alias("g"))
    out = met.groupBy(*keys, "g").agg(F.sum(dens * F.col("copies") / F.col("n")).alias("density"))
    return out if by else out.drop("_all")


def pairwise_fit(df: DataFrame, y: str, xs: list[str]) -> DataFrame:
    """Least-squares line of ``y`` on each x: slope, intercept, r2, rows used."""
    aggs = []
    for i, x in enumerate(xs):
        yy, xx = F.col(y).cast("double"), F.col(x).cast("double")
        aggs += [
            F.regr_slope(yy, xx).alias(f"s{i}"),
            F.regr_intercept(yy, xx).alias(f"i{i}"),
            F.regr_r2(yy, xx).alias(f"r{i}"),
            F.regr_count(yy, xx).alias(f"n{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(x).alias("x"),
            F.col(f"s{i}").alias("slope"),
            F.col(f"i{i}").alias("intercept"),
            F.col(f"r{i}").alias("r2"),
            F.col(f"n{i}").cast("long").alias("n"),
        )
        for i, x in enumerate(xs)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def approx_quantiles(df: DataFrame, cols: list[str], probs: list[float], rank_error: float = 0.01) -> DataFrame:
    """Quantiles within ``rank_error * n`` ranks, from Spark's mergeable
    quantile sketch (``percentile_approx``), one pass for all columns."""
    accuracy = int(math.ceil(1.0 / rank_error)) * 10
    values = long_values(df, cols).where(present("value"))
    q = values.groupBy("column_name").agg(F.percentile_approx("value", list(probs), accuracy).alias("qs"))
    return q.select(
        "column_name", F.posexplode("qs").alias("i", "value")
    ).select("column_name", F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("p"), "value")
