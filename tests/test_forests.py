"""Forests grown from counts of binned rows. All rows are made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from ledgerline.operators import  regression_forests
from ledgerline.plans import sizing


def made_up_rows(spark, copies: int = 1):
    """Class 1 where exactly one of two features is high; one row in five is to be scored."""
    rng = np.random.default_rng(7)
    x = rng.random((600, 3)).round(3)
    rows = [(i, 0, i % 5 != 0, [float(v) for v in p], int((p[0] > 0.5) != (p[1] > 0.5))) for i, p in enumerate(x)]
    return spark.createDataFrame(rows * copies, "id int, forest int, train boolean, features array<double>, label int")


def made_up_measures(spark, n=400):
    """Made up for the test: a number that follows from three others, and two forests that learn from different rows."""
    draw = np.random.default_rng(3)
    values = draw.normal(size=(n, 3))
    y = 900 + values @ [40.0, 15.0, 0.0] + 20 * (values[:, 0] > 0.5)
    rows = [(f, i, i % 4 != f, i % 4 == f, v.tolist(), float(t)) for f in (0, 1) for i, (v, t) in enumerate(zip(values, y))]
    schema = "forest int, id long, train boolean, asked boolean, features array<double>, y double"
    return spark.createDataFrame(rows, schema).withColumn("key", F.xxhash64("id"))


def test_regression_trees_are_the_same_whether_tasks_share_a_node_or_not(spark):
    rows = made_up_measures(spark)
    whole, shared = (
        regression_forests.forest_means(rows, trees=6, depth=3, node_rows=n).orderBy("forest", "id").toPandas() for n in (10_000, 60)
    )
    assert len(whole) == 200 and whole.id.tolist() == shared.id.tolist()
    assert np.allclose(whole.prediction, shared.prediction)
    assert ((whole.y - whole.prediction) ** 2).sum() < 0.3 * ((whole.y - whole.y.mean()) ** 2).sum()


def test_chest_forest_is_near_the_linear_models(spark, sf):
    found = {r.model: r for r in sizing.sizing_regression_comparison(spark, sf, folds=3).collect()}
    assert set(found) == {"ols_pca10", "ols_selected", "lasso", "ridge", "random_forest"}
    for score in ("test_r2", "cv_r2_mean"):
        assert found["ols_pca10"][score] > 0.8
        assert abs(found["random_forest"][score] - found["ols_pca10"][score]) < 0.1
