"""Spark ML building blocks on small rows made up for the tests."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from cohortspark.functions.columns import hash_fold
from cohortspark.operators.logistic import OrdinalFolds


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(240, 2))
    label = np.digitize(x[:, 0] + 0.7 * rng.normal(size=240), [0, 0.8, 1.6])
    df = spark.createDataFrame([(i, float(a), float(b), int(c)) for i, ((a, b), c) in enumerate(zip(x, label))], "id long, a double, b double, label int")
    return df.withColumn("fold", hash_fold("id", 3)).checkpoint()


def assembler():
    return VectorAssembler(inputCols=["a", "b"], outputCol="features")


def test_many_logistic_models_at_once(spark, rows):
    """Each fold's models against Spark's own fit on rows prepared by hand."""
    gaps = rows.select("fold", "label", F.when(F.col("label") == 3, 5).otherwise(1).alias("weight"), F.when(F.col("id") % 9 > 0, F.col("a")).alias("x0"), "b", F.lit(2.0).alias("x2")).withColumnRenamed("b", "x1")
    found = OrdinalFolds(gaps, 3, 3, 4, [0.01, 20.0]).fit()
    table = gaps.toPandas()
    for k in range(3):
        train = table[table.fold != k]
        x = train[["x0", "x1"]].fillna(train[["x0", "x1"]].mean())
        mean = np.average(x, axis=0, weights=train.weight)
        z = (x - mean) / np.sqrt(np.average((x - mean) ** 2, axis=0, weights=train.weight))
        for i in range(3):
            data = spark.createDataFrame([(float(a), float(b), float(y > i), float(w)) for (a, b), y, w in zip(z.to_numpy(), train.label, train.weight)], "a double, b double, label double, w double")
            for j, c in enumerate([0.01, 20.0]):
                model = LogisticRegression(regParam=1 / (c * train.weight.sum()), standardization=False, weightCol="w", tol=1e-12, maxIter=500).fit(assembler().transform(data))
                assert np.allclose(found.beta[k, i, j], [model.intercept, *model.coefficients, 0], atol=1e-5)
    kappas = found.kappas().collect()
    assert len(kappas) == 12 and all(-1 <= r.kappa <= 1 for r in kappas) and max(r.kappa for r in kappas if r.held_out) > 0.3
