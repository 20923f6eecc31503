"""Body measurements: cleaning, statistics, shirt-size bands, principal
components and regressions of chest circumference.

Linear models (OLS, ridge, lasso, OLS on principal components) come from one
pass of sufficient statistics (``operators.linear``). A single random forest is
MLlib's; the many of a cross-validation are ``operators.regression_forests``. Hold-out and fold membership are seeded hashes of the subject row.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from ..functions.columns import band_label
from ..operators import cleaning, linear, regression_forests, stats
from ..operators.sampling import with_hash
from ..session import materialize, output_dir
from ..sources.tables import read_table

# Columns that describe the measuring session rather than the body.
DEMOGRAPHIC = ["location", "measurer_number", "grade_level", "handedness"]
TARGET = "chest_circumference"
SIZING_MIN_CHEST = 640
SEED = 42

# Shirt size bands in mm, lo <= chest < hi; the first matching band wins.
MEN_BANDS = [
    (640, 660, "YM X Small"),
    (660, 690, "YM Small"),
    (690, 750, "YM Medium"),
    (750, 820, "YM Large"),
    (820, 890, "YM Extra Large"),
    (880, 960, "AM Small"),
    (960, 1040, "AM Medium"),
    (1040, 1120, "AM Large"),
    (1120, 1240, "AM Extra Large"),
    (1240, 1360, "AM XX Large"),
    (1360, 1480, "AM XXX Large"),
    (1480, 1600, "AM XXXX Large"),
]
WOMEN_BANDS = [
    (640, 660, "YW X Small"),
    (660, 690, "YW Small"),
    (690, 750, "YW Medium"),
    (750, 780, "YW Large"),
    (780, 830, "AW Extra Small"),
    (830, 900, "AW Small"),
    (900, 970, "AW Medium"),
    (970, 1040, "AW Large"),
    (1040, 1140, "AW X Large"),
    (1140, 1240, "AW XX Large"),
]


def measure_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in ("subject_id", "sex", *DEMOGRAPHIC)]


def clean_measurements(measurements: DataFrame, keep_sex: bool = False) -> tuple[DataFrame, list[str]]:
    """Drop mostly-unmeasured columns (more than half 0 or null) and the session
    columns, treat 0 as missing, drop incomplete rows, recode sex to 0/1."""
    measures = measure_columns(measurements)
    sparse = set(cleaning.sparse_columns(measurements, measures, max_share=0.5, value=0))
    kept = [c for c in measures if c not in sparse]
    nulled = measurements.select("subject_id", "sex", *[F.nullif(F.col(c), F.lit(0)).alias(c) for c in kept])
    complete = nulled.where(F.col("sex").isNotNull())
    for c in kept:
        complete = complete.where(F.col(c).isNotNull())
    extra = ["sex"] if keep_sex else []
    out = complete.select(
        "subject_id",
        *extra,
        F.when(F.col("sex") == 1, 0).otherwise(1).alias("sex_recode"),
        *[F.col(c).cast("int").alias(c) for c in kept],
    )
    return out, kept


def model_features(kept: list[str]) -> list[str]:
    return [c for c in kept if c != TARGET] + ["sex_recode"]


def sizing_input(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Rows with chest >= 640 and standardised features (population sd)."""
    clean, kept = clean_measurements(read_table(spark, data_dir, "measurements"))
    feats = model_features(kept)
    rows = clean.where(F.col(TARGET) >= SIZING_MIN_CHEST)
    scaled = cleaning.standardize(rows.select("subject_id", TARGET, *feats), feats)
    return scaled, feats


def measurement_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_measurements(read_table(spark, data_dir, "measurements"))[0]


def measurement_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, kept = clean_measurements(read_table(spark, data_dir, "measurements"))
    return stats.correlation_matrix(clean, kept + ["sex_recode"])


def measurement_density(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, _ = clean_measurements(read_table(spark, data_dir, "measurements"))
    grid = [float(g) for g in range(400, 1601, 10)]
    d = stats.kde(clean, TARGET, grid, by="sex_recode")
    return d.select(F.col("sex_recode").cast("int").alias("sex_recode"), "g", "density")


def measurement_pairwise_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, kept = clean_measurements(read_table(spark, data_dir, "measurements"))
    return stats.pairwise_fit(clean, TARGET, [c for c in kept if c != TARGET])


def measurement_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, kept = clean_measurements(read_table(spark, data_dir, "measurements"))
    probs = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.25, 0.75]
    return stats.approx_quantiles(clean, kept, probs, rank_error=0.01)


def _standardized_features(spark, data_dir):
    clean, kept = clean_measurements(read_table(spark, data_dir, "measurements"))
    feats = model_features(kept)
    return cleaning.standardize(clean.select("subject_id", *feats), feats), feats


def variance_threshold_selection(spark: SparkSession, data_dir: str, threshold: float = 0.16) -> DataFrame:
    scaled, feats = _standardized_features(spark, data_dir)
    return cleaning.variance_threshold(scaled, feats, threshold)


def shirt_size_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shirt size band per subject from chest circumference by sex."""
    clean, _ = clean_measurements(read_table(spark, data_dir, "measurements"), keep_sex=True)
    rows = clean.where(F.col(TARGET) >= SIZING_MIN_CHEST).select("subject_id", "sex", TARGET).distinct()
    return rows.select(
        "subject_id", F.col("sex").cast("int").alias("sex"), F.col(TARGET).cast("int").alias(TARGET), size_band(TARGET).alias("size_band")
    )


def shirt_size_prediction(spark: SparkSession, data_dir: str, folds: int = 10, seed: int = SEED) -> DataFrame:
    """Shirt size of each subject as the other body measures predict it, beside
    the size that the measured chest gives.

    The subjects are dealt into folds by a hash of their id; those of a fold
    are predicted by a linear model of all others. A lone subject, whom no
    other can predict, gets a chest of 0.
    """
    clean, kept = clean_measurements(read_table(spark, data_dir, "measurements"), keep_sex=True)
    feats = model_features(kept)
    rows = clean.where(F.col(TARGET) >= SIZING_MIN_CHEST).dropDuplicates(["subject_id"])
    # Scaling doesn't change what a linear model predicts; it only keeps the sums small.
    scaled = cleaning.standardize(rows.select("subject_id", "sex", TARGET, *feats), feats)
    folded = with_hash(scaled, seed, ["subject_id"]).withColumn("_fold", F.floor(F.col("_h") * folds).cast("int"))
    per_fold = linear.moments(folded, feats, TARGET, group="_fold")
    predicted = F.lit(0.0)
    for fold in per_fold:
        others = [m for f, m in per_fold.items() if f != fold]
        if others:
            w, b = linear.fit_ridge(sum(others[1:], others[0]))
            predicted = F.when(F.col("_fold") == fold, linear_prediction(feats, w, b)).otherwise(predicted)
    return folded.select(
        "subject_id",
        F.col("sex").cast("int").alias("sex"),
        F.col(TARGET).cast("int").alias(TARGET),
        size_band(TARGET).alias("size_band"),
        predicted.alias("predicted_chest"),
    ).select("*", size_band("predicted_chest").alias("predicted_band")).withColumn("hit", F.col("predicted_band") == F.col("size_band"))


def size_band(chest: str) -> Column:
    """Shirt size for a chest in mm by the bands of the subject's sex."""
    return (
        F.when(F.col("sex") == 1, band_label(chest, MEN_BANDS))
        .when(F.col("sex") == 2, band_label(chest, WOMEN_BANDS))
        .otherwise(F.lit("Other"))
    )


def linear_prediction(feats: list[str], w: np.ndarray, b: float) -> Column:
    return sum((F.col(f) * F.lit(float(v)) for f, v in zip(feats, w)), F.lit(float(b)))


def principal_components(m: linear.Moments) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and eigenvectors of the population covariance."""
    gram, _, _, _ = m.centered()
    cov = gram / m.n
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    return np.clip(vals[order], 0.0, None), vecs[:, order]


def project(df: DataFrame, feats: list[str], vecs: np.ndarray, k: int, keep: list[str]) -> DataFrame:
    """Component scores as Column arithmetic with the p x k loadings as literals."""
    scores = []
    for i in range(k):
        expr = None
        for j, f in enumerate(feats):
            term = F.col(f) * F.lit(float(vecs[j, i]))
            expr = term if expr is None else expr + term
        scores.append(expr.alias(f"pc{i + 1}"))
    return df.select(*keep, *scores)


def measurement_pca(spark: SparkSession, data_dir: str, k: int = 10, out_path: str | None = None) -> DataFrame:
    """Explained-variance table of the standardised measurements; the k
    component scores per subject are written as a table."""
    scaled, feats = _standardized_features(spark, data_dir)
    m = linear.moments(scaled, feats, None)[None]
    vals, vecs = principal_components(m)
    total = float(vals.sum())
    rows, cum = [], 0.0
    for i, v in enumerate(vals):
        pct = 100.0 * float(v) / total if total > 0 else 0.0
        cum += pct
        rows.append((i + 1, float(v), pct, cum))
    k = min(k, len(feats))
    project(scaled, feats, vecs, k, ["subject_id"]).write.mode("overwrite").parquet(
        out_path or output_dir(spark, "measurement_pca_scores")
    )
    schema = StructType(
        [
            StructField("component", IntegerType()),
            StructField("eigenvalue", DoubleType()),
            StructField("explained_pct", DoubleType()),
            StructField("cumulative_pct", DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def measurement_pca_scores(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Scores of every subject on the first ``k`` components, one row each.

    A component's sign is free; it is chosen so that the score furthest from 0
    is positive.
    """
    scaled, feats = _standardized_features(spark, data_dir)
    _, vecs = principal_components(linear.moments(scaled, feats, None)[None])
    k = min(k, len(feats))
    names = [f"pc{i + 1}" for i in range(k)]
    scores = project(scaled, feats, vecs, k, ["subject_id"])
    ends = scores.agg(*[F.min(c).alias(f"lo_{c}") for c in names], *[F.max(c).alias(f"hi_{c}") for c in names]).first()
    signed = [F.col(c) * (-1.0 if -ends[f"lo_{c}"] > ends[f"hi_{c}"] else 1.0) for c in names]
    return scores.dropDuplicates(["subject_id"]).select("subject_id", F.posexplode(F.array(*signed)).alias("at", "score")).select(
        "subject_id", (F.col("at") + 1).alias("component"), "score"
    )


def _coef_frame(spark, feats, w, b=None, intercept_name="intercept"):
    rows = [(f, float(v)) for f, v in zip(feats, w)]
    if b is not None:
        rows.append((intercept_name, float(b)))
    return spark.createDataFrame(rows, StructType([StructField("feature", StringType()), StructField("coefficient", DoubleType())]))


def chest_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """chest = b0 + b1 stature + b2 weight + b3 sex_recode, unscaled."""
    clean, _ = clean_measurements(read_table(spark, data_dir, "measurements"))
    rows = clean.where(F.col(TARGET) >= SIZING_MIN_CHEST)
    terms = ["stature", "weight", "sex_recode"]
    m = linear.moments(rows, terms, TARGET)[None]
    w, b = linear.fit_ridge(m, 0.0)
    r2 = m.r2(w, b)
    data = [("intercept", float(b), r2, int(m.n))] + [(t, float(c), r2, int(m.n)) for t, c in zip(terms, w)]
    schema = StructType(
        [
            StructField("term", StringType()),
            StructField("coefficient", DoubleType()),
            StructField("r2", DoubleType()),
            StructField("n", LongType()),
        ]
    )
    return spark.createDataFrame(data, schema)


def chest_lasso(spark: SparkSession, data_dir: str, alpha: float = 0.1) -> DataFrame:
    scaled, feats = sizing_input(spark, data_dir)
    w, _ = linear.fit_lasso(linear.moments(scaled, feats, TARGET)[None], alpha)
    return _coef_frame(spark, feats, w)


def chest_ridge(spark: SparkSession, data_dir: str, alpha: float = 60.0) -> DataFrame:
    scaled, feats = sizing_input(spark, data_dir)
    w, b = linear.fit_ridge(linear.moments(scaled, feats, TARGET)[None], alpha)
    return _coef_frame(spark, feats, w, b)


def _folded(scaled: DataFrame, feats: list[str], k: int, seed: int) -> DataFrame:
    return with_hash(scaled, seed, ["subject_id", TARGET, *feats]).withColumn(
        "_fold", F.least(F.floor(F.col("_h") * k), F.lit(k - 1)).cast("int")
    )


def _fold_moments(scaled: DataFrame, feats: list[str], k: int, seed: int) -> dict:
    return linear.moments(_folded(scaled, feats, k, seed), feats, TARGET, group="_fold")


def _cv_r2(per_fold: dict, fit) -> float:
    scores = []
    folds = sorted(per_fold)
    for f in folds:
        train = None
        for g in folds:
            if g != f:
                train = per_fold[g] if train is None else train + per_fold[g]
        w, b = fit(train)
        scores.append(per_fold[f].r2(w, b))
    return float(np.mean(scores))


def regularization_path(spark: SparkSession, data_dir: str, k: int = 10, seed: int = SEED) -> DataFrame:
    """Mean 10-fold held-out R² of lasso and ridge along their penalty grids,
    from one grouped pass of per-fold sufficient statistics."""
    scaled, feats = sizing_input(spark, data_dir)
    per_fold = _fold_moments(scaled, feats, k, seed)
    rows = []
    for a in [round(0.1 * i, 1) for i in range(10)]:
        rows.append(("lasso", float(a), _cv_r2(per_fold, lambda m, a=a: linear.fit_lasso(m, a))))
    for a in range(0, 400, 10):
        rows.append(("ridge", float(a), _cv_r2(per_fold, lambda m, a=a: linear.fit_ridge(m, a))))
    schema = StructType([StructField("model", StringType()), StructField("alpha", DoubleType()), StructField("r2_mean", DoubleType())])
    return spark.createDataFrame(rows, schema)


def _holdout(scaled: DataFrame, seed: int, test_share: float = 0.25) -> DataFrame:
    return with_hash(scaled, seed, ["subject_id", TARGET]).withColumn(
        "_split", F.when(F.col("_h") < test_share, "test").otherwise("train")
    )


def _forest(feats: list[str], trees: int, seed: int) -> RandomForestRegressor:
    return RandomForestRegressor(
        featuresCol="features",
        labelCol=TARGET,
        numTrees=trees,
        featureSubsetStrategy="all",
        maxDepth=12,
        seed=seed,
    )


def fit_chest_forest(spark: SparkSession, data_dir: str, trees: int = 200, seed: int = SEED):
    scaled, feats = sizing_input(spark, data_dir)
    split = _holdout(scaled, seed)
    assembled = VectorAssembler(inputCols=feats, outputCol="features").transform(split).withColumn(
        TARGET, F.col(TARGET).cast("double")
    )
    model = _forest(feats, trees, seed).fit(assembled.where(F.col("_split") == "train"))
    return model, assembled, feats


def chest_forest_regressor(spark: SparkSession, data_dir: str, trees: int = 200, seed: int = SEED) -> DataFrame:
    """Test-part predictions of a 200-tree forest with all features per split."""
    model, assembled, _ = fit_chest_forest(spark, data_dir, trees, seed)
    pred = model.transform(assembled.where(F.col("_split") == "test"))
    return pred.select(
        "subject_id",
        F.col(TARGET).alias("actual"),
        F.col("prediction").alias("predicted"),
        (F.col(TARGET) - F.col("prediction")).alias("residual"),
    )


def forest_feature_importance(spark: SparkSession, data_dir: str, trees: int = 200, seed: int = SEED) -> DataFrame:
    """Impurity importances of the chest forest (sum 1) and their population
    sd across trees, ranked."""
    model, _, feats = fit_chest_forest(spark, data_dir, trees, seed)
    imp = model.featureImportances.toArray()
    per_tree = np.array([t.featureImportances.toArray() for t in model.trees])
    sd = per_tree.std(axis=0)
    order = sorted(range(len(feats)), key=lambda i: (-imp[i], feats[i]))
    rows = [(rank + 1, feats[i], float(imp[i]), float(sd[i])) for rank, i in enumerate(order)]
    schema = StructType(
        [
            StructField("rank", IntegerType()),
            StructField("feature", StringType()),
            StructField("importance", DoubleType()),
            StructField("sd", DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def _forest_r2(split: DataFrame, feats: list[str], trees: int, folds: int, seed: int) -> tuple[float, float, float]:
    """Train and test R² of a forest on the hold-out and mean R² of one forest for each fold."""
    rows = _folded(split.withColumn(TARGET, F.col(TARGET).cast("double")), feats, folds, seed).select(
        "_split", "_fold", F.xxhash64(F.lit(seed), "subject_id", TARGET, *feats).alias("key"),
        F.array(*[F.col(f).cast("double") for f in feats]).alias("features"), F.col(TARGET).alias("y"),
        F.explode(F.sequence(F.lit(0), F.lit(folds))).alias("forest"),
    )
    # Forest 0 is that of the hold-out and scores all rows; each other one scores the fold that it doesn't learn from.
    holdout, own_fold = F.col("forest") == 0, F.col("_fold") == F.col("forest") - 1
    rows = rows.withColumn("train", F.when(holdout, F.col("_split") == "train").otherwise(~own_fold)).withColumn("asked", holdout | own_fold)
    sums = regression_forests.forest_means(rows, trees, seed=seed).groupBy("forest", "train").agg(
        F.sum((F.col("y") - F.col("prediction")) ** 2).alias("sse"), (F.var_pop("y") * F.count("*")).alias("sst")
    )
    r2 = {(r.forest, r.train): 1.0 - r.sse / r.sst if r.sst > 0 else float("nan") for r in sums.collect()}
    return r2[0, True], r2[0, False], float(np.mean([v for (forest, _), v in r2.items() if forest]))


def _linear_fits(per_fold: dict, feats: list[str]) -> dict:
    """The linear models of chest circumference by name: functions from moments to (weights, intercept)."""
    everything = None
    for m in per_fold.values():
        everything = m if everything is None else everything + m
    _, vecs = principal_components(everything)
    v10 = vecs[:, : min(10, len(feats))]
    variances = np.diag(everything.centered()[0]) / everything.n
    selected = np.array([1.0 if v > 0.16 else 0.0 for v in variances])

    def pcs(fit):
        def run(m):
            w, b = fit(linear.transform(m, v10))
            return v10 @ w, b
        return run

    def masked(m):
        idx = np.where(selected > 0)[0]
        sub = linear.Moments(m.n, m.sx[idx], m.sy, m.sxx[np.ix_(idx, idx)], m.sxy[idx], m.syy)
        w, b = linear.fit_ridge(sub, 0.0)
        full = np.zeros(len(feats))
        full[idx] = w
        return full, b

    return {
        "ols_pca10": pcs(lambda m: linear.fit_ridge(m, 0.0)),
        "ols_selected": masked,
        "lasso": lambda m: linear.fit_lasso(m, 0.1),
        "ridge": lambda m: linear.fit_ridge(m, 60.0),
    }


def sizing_regression_comparison(spark: SparkSession, data_dir: str, seed: int = SEED, folds: int = 10) -> DataFrame:
    """Train and test R² on a seeded 75/25 hold-out and mean 10-fold R² of
    OLS on 10 components, OLS on variance-selected features, lasso (0.1),
    ridge (60) and a 200-tree forest."""
    scaled, feats = sizing_input(spark, data_dir)
    split = _holdout(scaled, seed)
    by_split = linear.moments(split, feats, TARGET, group="_split")
    per_fold = _fold_moments(scaled, feats, folds, seed)
    fits = _linear_fits(per_fold, feats)
    rows = []
    for name, fit in fits.items():
        w, b = fit(by_split["train"])
        rows.append((name, by_split["train"].r2(w, b), by_split["test"].r2(w, b), _cv_r2(per_fold, fit)))
    rows.append(("random_forest", *_forest_r2(split, feats, 200, folds, seed)))
    schema = StructType(
        [
            StructField("model", StringType()),
            StructField("train_r2", DoubleType()),
            StructField("test_r2", DoubleType()),
            StructField("cv_r2_mean", DoubleType()),
        ]
    )
    return spark.createDataFrame([(n, float(a), float(b), float(c)) for n, a, b, c in rows], schema)


def chest_residual_histogram(spark: SparkSession, data_dir: str, seed: int = SEED, folds: int = 10, bins: int = 10) -> DataFrame:
    """How the errors (actual minus predicted) of each compared regression
    spread over the hold-out rows: ``bins`` equal bins per model, empty ones
    included; the last bin also holds the largest error."""
    scaled, feats = sizing_input(spark, data_dir)
    split = _holdout(scaled, seed)
    train = linear.moments(split, feats, TARGET, group="_split")["train"]
    assembled = VectorAssembler(inputCols=feats, outputCol="features").transform(split).withColumn(
        TARGET, F.col(TARGET).cast("double")
    )
    forest = _forest(feats, 200, seed).fit(assembled.where(F.col("_split") == "train"))
    predicted = {name: linear_prediction(feats, *fit(train)) for name, fit in _linear_fits(_fold_moments(scaled, feats, folds, seed), feats).items()}
    predicted["random_forest"] = F.col("prediction")
    residuals = materialize(
        forest.transform(assembled.where(F.col("_split") == "test")).select(*[(F.col(TARGET) - p).alias(name) for name, p in predicted.items()])
    )
    ends = residuals.agg(*[F.min(c).alias(f"lo_{c}") for c in predicted], *[F.max(c).alias(f"hi_{c}") for c in predicted]).first()
    if ends[0] is None:
        return spark.createDataFrame([], "model string, bin int, bin_lo double, bin_hi double, n long")
    edges = {c: np.linspace(ends[f"lo_{c}"], ends[f"hi_{c}"], bins + 1).tolist() for c in predicted}
    binned = residuals.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("model"), sum(((F.col(c) >= e).cast("int") for e in edges[c][1:-1]), F.lit(0)).alias("bin"))
                    for c in predicted
                ]
            )
        ).alias("at")
    )
    counts = binned.groupBy("at.model", "at.bin").agg(F.count(F.lit(1)).alias("n"))
    grid = [(c, i, edges[c][i], edges[c][i + 1]) for c in predicted for i in range(bins)]
    return (
        spark.createDataFrame(grid, "model string, bin int, bin_lo double, bin_hi double")
        .join(counts, ["model", "bin"], "left")
        .withColumn("n", F.coalesce("n", F.lit(0)))
    )
