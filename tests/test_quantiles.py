"""Exact quantiles and correlations of measurements against NumPy."""

import numpy as np

from sanaflow.operators import cleaning, profiling, quantiles


def test_quantiles_of_distinct_values(spark, monkeypatch):
    """Columns with more distinct values than are held at once, with ties, nulls and far outliers."""
    monkeypatch.setattr(quantiles, "MOST_VALUES", 300)
    draw = np.random.default_rng(4)
    x = draw.lognormal(size=20_001) * 1e6
    y = np.where(draw.random(20_001) < 0.5, 27.0, draw.normal(size=20_001))
    y[:3] = -1e300, 1e300, 1e12
    rows = spark.createDataFrame([(float(a), float(b), 1.0) for a, b in zip(x, y)] + [(None, float("nan"), 2.0)], "x double, y double, z double")
    probs = [0.0, 0.25, 0.5, 0.99, 1.0]
    found = quantiles.exact_quantiles(rows, ["x", "y", "z"], probs)
    assert np.allclose(found["x"], np.quantile(x, probs), rtol=1e-12) and np.allclose(found["y"], np.quantile(y, probs), rtol=1e-12)
    assert found["z"] == [1, 1, 1, 1, 2]
    assert cleaning.fit_median(rows, "x") == np.median(x)
    assert quantiles.exact_quantiles(rows.limit(0), ["x"], [0.5]) == {"x": None}


def test_box_statistics(spark):
    x = [*map(float, range(1, 10)), 30.0, -20.0]
    row = profiling.box_stats(spark.createDataFrame([(v,) for v in x] + [(None,)], "x double"), ["x"]).first()
    assert (row["q1"], row["median"], row["q3"]) == tuple(np.quantile(x, [0.25, 0.5, 0.75]))
    assert (row["whisker_low"], row["whisker_high"], row["fliers"]) == (1, 9, 2)


def test_correlation_of_large_values(spark):
    draw = np.random.default_rng(5)
    a = 1e9 + draw.normal(size=4000)
    b = -3e9 + 0.5 * (a - 1e9) + draw.normal(size=4000)
    c = draw.normal(size=4000)
    rows = spark.createDataFrame([(float(p), float(q), None if i % 7 == 0 else float(r)) for i, (p, q, r) in enumerate(zip(a, b, c))],
                                 "a double, b double, c double")
    found = {(r["column_a"], r["column_b"]): r["correlation"] for r in profiling.pairwise_correlation(rows, ["a", "b", "c"]).collect()}
    held = np.arange(4000) % 7 > 0
    assert abs(found["a", "b"] - np.corrcoef(a - 1e9, b + 3e9)[0, 1]) < 1e-9
    assert abs(found["a", "c"] - np.corrcoef((a - 1e9)[held], c[held])[0, 1]) < 1e-9
    ranked = {r["column"]: (r["rank"], r["correlation"]) for r in profiling.target_correlations(rows, ["a", "b", "c"], "a").collect()}
    assert ranked["a"] == (1, 1.0) and ranked["b"] == (2, found["b", "a"]) and ranked["c"][0] == 3
