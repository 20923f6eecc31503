"""Quantiles, densities, ranks and the measurement and review reports against
NumPy or the laws that their results must obey."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.operators import sampling, stats
from ledgerline.plans import  sizing


def test_quantiles_with_a_value_that_most_rows_share(spark):
    rng = np.random.default_rng(5)
    hot = np.r_[np.full(3000, 7.0), rng.normal(7, 3, 1001)]
    other = rng.integers(0, 5, 4001).astype(float)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(hot, other)] + [(None, float("nan"))], "a double, b double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = {(r["column_name"], r["p"]): r["q"] for r in stats.exact_quantiles(df.repartition(7), ["a", "b"], probs).collect()}
    for name, values in (("a", hot), ("b", other)):
        for p in probs:
            assert got[name, p] == pytest.approx(np.quantile(values, p), abs=1e-9)


def test_quantiles_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([(3.0, None)], "a double, b double")
    assert [tuple(r) for r in stats.exact_quantiles(one, ["a", "b"], [0.5]).collect()] == [("a", 0.5, 3.0)]
    assert stats.exact_quantiles(one.limit(0), ["a", "b"], [0.5]).collect() == []


def test_density_counts_repeated_values(spark):
    x = np.array([1.0, 1.0, 1.0, 2.0, 4.0])
    got = {r["g"]: r["density"] for r in stats.kde(spark.createDataFrame([(v,) for v in x.tolist()], "x double"), "x", [0.0, 1.5]).collect()}
    h = x.std(ddof=1) * len(x) ** -0.2
    for g, density in got.items():
        assert density == pytest.approx(np.mean(np.exp(-0.5 * ((g - x) / h) ** 2) / (h * np.sqrt(2 * np.pi))))


def test_ranks_when_the_first_key_ties(spark):
    df = spark.range(0, 5000, 1, 9).select(F.lit(1).alias("tied"), ((F.col("id") * 37) % 5000).alias("key"))
    assert sampling.distributed_rank(df, ["tied", "key"]).where("_rank <> key").count() == 0


def test_running_sums_restart_with_each_group(spark):
    df = spark.createDataFrame([(g, i, i) for g in "ab" for i in range(200)], "g string, at int, n int")
    summed = sampling.running_sums(df, [F.desc("at")], ["n"], ["g"])
    assert summed.count() == 400
    assert all(r["cum_n"] == sum(range(r["at"], 200)) for r in summed.collect())


def test_component_scores(spark, sf):
    eigenvalues = {r["component"]: r["eigenvalue"] for r in sizing.measurement_pca(spark, sf).collect()}
    scores = sizing.measurement_pca_scores(spark, sf, k=4).toPandas().pivot(index="subject_id", columns="component", values="score")
    assert list(scores.columns) == [1, 2, 3, 4]
    values = scores.to_numpy()
    assert np.allclose(values.mean(0), 0, atol=1e-6)
    assert np.allclose(np.cov(values.T, bias=True), np.diag([eigenvalues[c] for c in scores]), atol=1e-6)
    assert (values.max(0) >= -values.min(0)).all()


def test_predicted_shirt_sizes(spark, sf):
    got = sizing.shirt_size_prediction(spark, sf).toPandas()
    bands = sizing.shirt_size_bands(spark, sf).toPandas()
    assert sorted(got.subject_id) == sorted(bands.subject_id)
    assert np.isfinite(got.predicted_chest).all()
    errors = got.chest_circumference - got.predicted_chest
    assert 1 - errors.var(ddof=0) / got.chest_circumference.var(ddof=0) > 0.7
    assert got.hit.mean() > got.size_band.value_counts(normalize=True).max()


def test_residual_histogram(spark, small):
    got = sizing.chest_residual_histogram(spark, small).toPandas().sort_values(["model", "bin"])
    assert set(got.model) == {"ols_pca10", "ols_selected", "lasso", "ridge", "random_forest"}
    assert got.groupby("model").n.sum().nunique() == 1
    for _, rows in got.groupby("model"):
        assert list(rows.bin) == list(range(10))
        assert list(rows.bin_hi)[:-1] == list(rows.bin_lo)[1:]
        assert rows.n.iloc[0] > 0 and rows.n.iloc[-1] > 0
