import numpy as np
import pandas as pd
import pytest

from cohortspark.operators.quantiles import exact_quantiles

FRACTIONS = [0.0, 0.25, 0.5, 0.75, 0.999, 1.0]


@pytest.mark.parametrize("accuracy, broadcast_rows", [(10_000, 100_000), (5, 0)])
def test_quantiles_equal_numpy(spark, accuracy, broadcast_rows):
    """Also with a sketch so coarse that most cuts are wrong, and without broadcasts."""
    rng = np.random.default_rng(2)
    groups = {"normal": rng.normal(size=20_000), "ties": rng.integers(0, 4, 5_000).astype(float), "one": np.array([7.5]),
              "two": np.array([1.0, 2.0]), "constant": np.full(300, -3.0), "skewed": rng.pareto(0.5, 3_000)}
    rows = pd.concat([pd.DataFrame({"g": g, "value": v}) for g, v in groups.items()]).sample(frac=1, random_state=1)
    frame = spark.createDataFrame(rows).union(spark.createDataFrame([(None, 1.0), ("one", None), ("empty", None)], "g string, value double"))
    got = {r.g: r.quantiles for r in exact_quantiles(frame, ["g"], FRACTIONS, accuracy=accuracy, broadcast_rows=broadcast_rows).collect()}
    assert got.keys() == groups.keys()
    for g, v in groups.items():
        assert got[g] == pytest.approx(np.quantile(v, FRACTIONS), rel=1e-12), g
