"""Operator behaviour on small hand-built inputs, odd rows included."""

import math

import pytest
from pyspark.sql import functions as F

from sanaflow.operators import cleaning, evaluation as ev, features as feat, profiling, ranking, validation
from sanaflow.plans import survey
from sanaflow.schema import SURVEY_ANSWERS, VALID_RANGES


def test_range_check_counts_null_as_invalid(spark):
    df = spark.createDataFrame([(1.0,), (None,), (200.0,), (10.0,), (100.0,)], "BMI double")
    rows = validation.range_violations(df, {"BMI": (10.0, 100.0)}).collect()
    assert rows[0]["invalid_count"] == 3
    assert rows[0]["actual_min"] == 1.0 and rows[0]["actual_max"] == 200.0


def test_duplicate_summary_of_empty_table_passes(spark):
    df = spark.createDataFrame([], "a double, b string")
    r = validation.duplicate_summary(df).first()
    assert (r["duplicate_rows"], r["total_rows"], r["duplicate_percentage"], r["passed"]) == (0, 0, 0.0, True)


def test_duplicates_treat_nan_and_null_as_equal(spark):
    df = spark.createDataFrame([(float("nan"), None), (float("nan"), None), (1.0, "x")], "a double, b string")
    assert validation.duplicate_summary(df).first()["duplicate_rows"] == 1
    assert validation.surplus_copies(df).count() == 1


def test_surplus_copies_of_a_large_group_are_spread_in_chunks(spark):
    df = spark.range(0, 2500).select(F.lit(7).alias("k"))
    out = validation.surplus_copies(df, chunk=100)
    assert out.count() == 2499


def test_validation_report_leaves_data_and_can_gate(spark):
    # Made-up survey rows for the test.
    df = spark.createDataFrame([(0.0, 25.0), (0.0, 25.0)], "Diabetes_012 double, BMI double")
    same, report = validation.validation_report(df, SURVEY_ANSWERS, VALID_RANGES)
    assert same is df
    checks = {r["check"]: r["passed"] for r in report.collect()}
    assert checks == {"schema": False, "null_values": True, "missing_values": True, "valid_ranges": True,
                      "duplicates": False}
    with pytest.raises(ValueError):
        validation.validation_report(df, SURVEY_ANSWERS, VALID_RANGES, raise_on_failure=True)


def test_schema_check_lists_missing_and_extra(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "BMI double, extra double")
    r = validation.check_schema(df, ["Age", "BMI"]).first()
    assert r["missing_columns"] == ["Age"] and r["extra_columns"] == ["extra"] and r["passed"] is False


def test_median_quartiles_fences_and_capping(spark):
    values = [0.0, 20.0, 22.0, 24.0, 26.0, 28.0, 30.0, 90.0, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, BMI double")
    df = cleaning.coerce_missing(df, "BMI")
    assert cleaning.fit_median(df, "BMI") == 26.0
    imputed = cleaning.impute(df, "BMI", 26.0)
    fences = cleaning.fit_fences(imputed, "BMI")
    assert (fences.q1, fences.q3, fences.lower, fences.upper) == (24.0, 28.0, 18.0, 34.0)
    capped = cleaning.cap_outliers(imputed, "BMI", fences.lower, fences.upper, "was")
    got = {r["id"]: (r["BMI"], r["was"]) for r in capped.collect()}
    assert got[7] == (34.0, True) and got[1] == (20.0, False) and got[8] == (26.0, False)


def test_tukey_report_without_floor(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    r = profiling.outlier_report(df, ["x"]).first()
    assert (r["q1"], r["q3"], r["upper"], r["outliers"]) == (1.75, 4.75, 9.25, 1)


def test_bands(spark):
    df = spark.createDataFrame([(18.4, 4.0), (18.5, 5.0), (25.0, 8.0), (30.0, 9.0), (None, None),
                                (float("nan"), float("nan"))], "BMI double, Age double")
    out = feat.age_group(feat.bmi_category(df)).collect()
    assert [r["bmi_category"] for r in out] == [0, 1, 2, 3, 3, 3]
    assert [r["age_group"] for r in out] == [0, 1, 1, 2, 2, 2]


def test_one_hot_drops_first_level_and_zeroes_null(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("C",)], "c string")
    vocab = feat.fit_vocabulary(df, "c")
    assert vocab == ["C", "a", "b"]
    out = feat.one_hot(df, "c", vocab)
    assert out.columns == ["c", "c_a", "c_b"]
    assert [(r["c_a"], r["c_b"]) for r in out.collect()] == [(0, 1), (0, 0), (1, 0), (0, 0)]


def test_population_scaling(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    fit = feat.fit_scaling(df, ["x"])
    assert fit.means["x"] == 2.5 and math.isclose(fit.stds["x"], 1.118034, rel_tol=1e-6)
    const = feat.fit_scaling(spark.createDataFrame([(5.0,), (5.0,)], "x double"), ["x"])
    assert feat.standard_scale(spark.createDataFrame([(5.0,)], "x double"), const).first()["x"] == 0.0


def test_binarize_only_with_more_than_two_classes(spark):
    three = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (None,)], "y double")
    assert [r["label"] for r in feat.binarize_label(three, "y").collect()] == [0, 1, 1, None]
    two = spark.createDataFrame([(0.0,), (2.0,)], "y double")
    assert [r["label"] for r in feat.binarize_label(two, "y").collect()] == [0, 2]


def test_exact_auc_with_ties(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "y int, s double").withColumn("g", F.lit(1))
    assert ev.roc_auc(df, ["g"], "y", "s").first()["auc"] == 0.875
    one_class = df.where("y = 1")
    assert ev.roc_auc(one_class, ["g"], "y", "s").first()["auc"] is None


def test_auc_is_invariant_to_increasing_transforms(spark):
    rows = [(i % 3 == 0 and 1 or 0, (i * 37 % 101) / 101.0) for i in range(200)]
    df = spark.createDataFrame(rows, "y int, s double").withColumn("g", F.lit(1))
    a = ev.roc_auc(df, ["g"], "y", "s").first()["auc"]
    b = ev.roc_auc(df.withColumn("s", F.exp(F.col("s") * 5) + 3), ["g"], "y", "s").first()["auc"]
    assert math.isclose(a, b, rel_tol=1e-12)


def test_threshold_sweep_best_f1_and_fallback(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "y int, s double").withColumn("g", F.lit(1))
    best = ev.best_threshold(ev.threshold_sweep(df, ["g"], "y", "s", 10, 89, 1, 100), ["g"]).first()
    assert best["threshold"] == 0.11 and math.isclose(best["f1"], 0.8)
    none = spark.createDataFrame([(0, 0.3), (0, 0.6)], "y int, s double").withColumn("g", F.lit(1))
    fb = ev.best_threshold(ev.threshold_sweep(none, ["g"], "y", "s", 10, 89, 1, 100), ["g"]).first()
    assert (fb["threshold"], fb["f1"]) == (0.5, 0.0)


def test_grid_cell_is_exact_on_edges(spark):
    df = spark.createDataFrame([(0.29,), (0.57,), (0.1,), (0.099999,), (0.95,)], "s double")
    cells = [r[0] for r in df.select(ev.grid_cell(F.col("s"), 10, 89, 100)).collect()]
    assert cells == [29, 57, 10, 9, 89]


def test_class_cuts_boost_and_argmax(spark):
    df = spark.createDataFrame([([0.6, 0.25, 0.15],), ([0.5, 0.1, 0.4],)], "p array<double>")
    got = [r[0] for r in df.select(ev.adjusted_argmax(F.col("p"), {1: 0.2, 2: 0.3}, 3)).collect()]
    assert got == [1, 2]


def test_histogram_counts_sum_and_last_bin_closed(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 30, 30]] + [(None,)], "x double")
    h = sorted(profiling.histogram(df, ["x"], 30).collect(), key=lambda r: r["bin"])
    assert len(h) == 30 and sum(r["count"] for r in h) == 6
    assert h[-1]["count"] == 2 and h[0]["count"] == 1
    const = profiling.histogram(spark.createDataFrame([(5.0,), (5.0,)], "x double"), ["x"], 30).collect()
    assert len(const) == 1 and const[0]["count"] == 2


def test_pairwise_correlation_matches_numpy(spark):
    import numpy as np
    rng = np.random.default_rng(3)
    a = rng.normal(size=300)
    b = a * 0.5 + rng.normal(size=300)
    rows = [(float(x), float(y) if i % 7 else None, 1.0) for i, (x, y) in enumerate(zip(a, b))]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    out = {(r["column_a"], r["column_b"]): r["correlation"] for r in profiling.pairwise_correlation(df, ["a", "b", "c"]).collect()}
    mask = np.array([i % 7 != 0 for i in range(300)])
    assert math.isclose(out[("a", "b")], np.corrcoef(a[mask], b[mask])[0, 1], rel_tol=1e-9)
    assert out[("a", "a")] == 1.0 and out[("c", "c")] is None and out[("a", "c")] is None


def test_constant_columns_have_no_correlation_and_no_density(spark):
    df = spark.createDataFrame([(27.3, float(i), 1.0) for i in range(100)], "a double, b double, y double")
    for rows, b_b in ((df, 1.0), (df.limit(0), None)):
        out = {(r["column_a"], r["column_b"]): r["correlation"] for r in profiling.pairwise_correlation(rows, ["a", "b"]).collect()}
        assert out == {("a", "a"): None, ("a", "b"): None, ("b", "a"): None, ("b", "b"): b_b}
    assert {r["column"] for r in profiling.class_density(df, ["a", "b"], "y", [1], 10).collect()} == {"b"}


def test_proportional_quotas():
    assert ranking.proportional_quotas({0: 100, 1: 20}, 24) == {0: 20, 1: 4}
    assert ranking.proportional_quotas({0: 5, 1: 5}, 5) == {0: 3, 1: 2}


def test_dense_row_number_has_no_gaps_across_buckets(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k"))
    out = ranking.dense_row_number(df, "k", "rn", n_buckets=7)
    r = out.agg(F.min("rn"), F.max("rn"), F.count_distinct("rn"), F.sum(F.when(F.col("rn") == F.col("k") + 1, 1))).first()
    assert tuple(r) == (1, 5000, 5000, 5000)


def test_class_density_matches_numpy(spark):
    import numpy as np
    vals = [18.0, 22.0, 22.0, 25.0, 31.0, 40.0]
    df = spark.createDataFrame([(0.0, v) for v in vals] + [(1.0, 20.0), (2.0, None)], "y double, BMI double")
    out = sorted(profiling.class_density(df, ["BMI"], "y", [0, 1, 2], 200).collect(), key=lambda r: r["point"])
    assert {r["class"] for r in out} == {0}
    x = np.array(vals)
    h = x.std(ddof=1) * len(x) ** (-0.2)
    grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 200)
    dens = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(1) / (len(x) * h * np.sqrt(2 * np.pi))
    assert len(out) == 200
    for r in out[::37]:
        assert math.isclose(r["x"], grid[r["point"]], rel_tol=1e-9)
        assert math.isclose(r["density"], dens[r["point"]], rel_tol=1e-9)


def test_approx_quantiles_rank_bound(spark):
    import random
    random.seed(5)
    vals = [float(random.randint(0, 5000)) for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    s = sorted(vals)
    n = len(s)
    for r in profiling.approx_quantiles(df, ["x"], [0.01, 0.5, 0.99], 0.001).collect():
        below = sum(1 for v in s if v <= r["value"])
        above = sum(1 for v in s if v >= r["value"])
        assert below >= r["p"] * n - 0.001 * n and above >= (1 - r["p"]) * n - 0.001 * n


def test_upsert_pushed_row_wins_and_is_cut_to_seconds(spark):
    import datetime as dt
    from sanaflow.operators import featurestore as fs
    base = spark.createDataFrame([(1, dt.datetime(2025, 5, 1, 0, 0, 0, 5), dt.datetime(2025, 5, 1), 1.0),
                                  (2, dt.datetime(2025, 5, 1, 0, 0, 0, 7), dt.datetime(2025, 5, 1), 2.0)],
                                 "k long, ts timestamp_ntz, w timestamp_ntz, v float")
    pushed = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, 0, 0, 1, 999), dt.datetime(2026, 2, 1), 9.0),
                                    (3, dt.datetime(2026, 1, 2, 3, 4, 5, 6), dt.datetime(2026, 2, 1), 3.0)],
                                   "k long, ts timestamp_ntz, w timestamp_ntz, v float")
    out = {r["k"]: (r["ts"], r["v"], r["pushed"]) for r in
           fs.upsert(base, pushed, "k", ["ts", "w"], ["w", "ts"], ["v"], "ts").collect()}
    assert out[1] == (dt.datetime(2024, 1, 1, 0, 0, 1), 9.0, True)
    assert out[2] == (dt.datetime(2025, 5, 1, 0, 0, 0, 7), 2.0, False)
    assert out[3] == (dt.datetime(2026, 1, 2, 3, 4, 5), 3.0, True)


def test_site_key_trims_white_space_without_a_regular_expression(spark):
    """Made-up site codes; a pattern search of every row would take most of the time of a count per site."""
    codes = ["a 1", "\t\n A 1\x0b\f\r ", "", "  ", None]
    keys = spark.createDataFrame([(i, c) for i, c in enumerate(codes)], "id int, code string").select("id", survey.site_key("code").alias("site"))
    assert [r["site"] for r in keys.orderBy("id").collect()] == ["A 1", "A 1", "", "", None]
    assert "regexp" not in keys._jdf.queryExecution().optimizedPlan().toString()
