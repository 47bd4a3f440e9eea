"""Laws of the jobs: exact splits, resumable snapshots, streams equal batches,
lossless round trips and exact neighbours."""

import contextlib
import datetime as dt
import io
import math
import os
import re
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sanaflow.operators import featurestore as fs, ranking, sampling, training
from sanaflow.plans import ingest, runs, store, survey, train
from sanaflow.schema import ENTITY_KEY, FEATURES
from sanaflow.sources import tables


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _bag(df):
    return sorted(tuple(("nan",) if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect())


def _sorted(df, key):
    return sorted(df.collect(), key=lambda r: r[key])


def test_split_counts_are_exact_and_independent_of_partitioning(spark, sf01):
    rows = train.labelled_rows(spark, sf01)
    a = train.split_rows(rows)
    b = train.split_rows(rows.repartition(3))
    counts = {(r["label"], r["split"]): r["count"] for r in a.groupBy("label", "split").count().collect()}
    n = sum(counts.values())
    assert sum(v for (_, s), v in counts.items() if s == "test") == math.ceil(0.2 * n)
    n1 = counts[(1, "train")] + counts[(1, "test")]
    assert abs(counts[(1, "test")] - 0.2 * n1) <= 1
    assert a.select("response_id", "split").exceptAll(b.select("response_id", "split")).count() == 0
    assert a.select("response_id").distinct().count() == n


def test_folds_are_balanced_per_class(spark, sf01):
    folds = train.stratified_folds(spark, sf01)
    sizes = folds.groupBy("label", "fold").count().groupBy("label").agg(F.max("count") - F.min("count")).collect()
    assert all(r[1] <= 1 for r in sizes)
    assert folds.select("fold").distinct().count() == 5


def test_as_of_join_takes_latest_within_ttl_and_never_the_future(spark):
    feats = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1), 1.0),
         (1, dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 5), 5.0),
         (1, dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 6), None)],
        "k long, ts timestamp_ntz, w timestamp_ntz, v float")
    spine = spark.createDataFrame(
        [(10, 1, dt.datetime(2024, 1, 1) - dt.timedelta(days=1)), (11, 1, dt.datetime(2024, 1, 3)),
         (12, 1, dt.datetime(2024, 1, 4)), (13, 1, dt.datetime(2024, 1, 5)), (14, None, dt.datetime(2024, 1, 5))],
        "id long, k long, t timestamp_ntz")
    out = fs.as_of_join(spine, feats, "k", "t", "ts", ["w"], ["v"], ttl_days=2, bucket_days=1)
    got = {r["id"]: (r["feature_timestamp"], r["v"]) for r in out.collect()}
    assert got[10] == (None, None)
    assert got[11] == (dt.datetime(2024, 1, 1), 1.0)
    assert got[12] == (None, None)
    # The later-written copy at the same event time wins, with its NULL kept.
    assert got[13] == (dt.datetime(2024, 1, 5), None)
    assert got[14] == (None, None)


def test_incremental_steps_equal_a_full_rebuild_and_resume(spark, small):
    hist = store.history(spark, small)
    full = fs.latest_per_key(hist.where(F.col("created_at") <= F.lit(store.SNAPSHOT_END)), ENTITY_KEY,
                             store.ORDER, FEATURES)
    ends = store.month_starts(dt.datetime(2025, 2, 1), store.SNAPSHOT_END)
    root = tempfile.mkdtemp(prefix="snap-")
    snap = store.snapshot_table(spark, root)
    store.materialize_steps(hist, snap, ends, stop_after=5)
    assert snap.current()["mark"] == store.time_mark(ends[4])
    store.materialize_steps(hist, snap, ends)
    done = snap.current()
    store.materialize_steps(hist, snap, ends)
    assert snap.current() == done and done["step"] == len(ends)
    got = snap.read().select(ENTITY_KEY, *store.ORDER, *FEATURES)
    want = full.where(F.col(store.EVENT_TS) <= F.lit(store.SNAPSHOT_END))
    assert _bag(got) == _bag(want.select(ENTITY_KEY, *store.ORDER, *FEATURES))


def test_registered_steps_go_on_from_the_last_mark(spark, small, tmp_path, monkeypatch):
    """A second call without a folder finds the snapshot of the first and folds nothing again."""
    monkeypatch.setattr(store, "month_starts", lambda first, last: [dt.datetime(2025, 9, 1), last])
    first = store.materialize_incremental(spark, small)
    again = store.materialize_incremental(spark, small)
    assert sorted(first.inputFiles()) == sorted(again.inputFiles()) and first.count() > 0
    looked = store.serving_table(spark, small)
    assert store.serving_table(spark, small).current() == looked.current()


def test_ingesting_an_export_again_changes_nothing(spark, small, tmp_path):
    raw, hist, root = survey.raw_survey(spark, small), store.history(spark, small), str(tmp_path)
    early = raw.where("submitted_at < '2025-09-01'")
    ingest.ingest(early, hist, root)
    once = ingest.ingest(raw, hist, root).current()
    assert once["mark"] == 2 and ingest.ingest(raw, hist, root).current() == once
    added, aside = (spark.read.parquet(f"{root}/{name}") for name in ("history", "set_aside"))
    responses = raw.select("response_id", "respondent_id").distinct()
    assert added.count() == added.select("response_id").distinct().count() == responses.where("respondent_id IS NOT NULL").count()
    assert aside.count() == responses.where("respondent_id IS NULL").count() > 0


def test_features_count_from_the_time_they_are_known(spark):
    at = lambda day: dt.datetime(2025, 1, day)
    rows = spark.createDataFrame([(1, at(2), at(20), 2.0), (1, at(1), at(1), 1.0), (1, at(3), at(9), 3.0)],
                                 "k long, ts timestamp_ntz, w timestamp_ntz, v double")
    spine = spark.createDataFrame([(at(5), 1), (at(12), 1), (at(25), 1)], "t timestamp_ntz, k long")
    found = fs.as_of_join(spine, rows, "k", "t", "ts", [], ["v"], known_ts="w")
    assert {r["t"]: r["v"] for r in found.collect()} == {at(5): 1.0, at(12): 3.0, at(25): 3.0}


def test_next_event_matches_plain_search(spark):
    at = lambda hour: dt.datetime(2025, 1, 1) + dt.timedelta(hours=hour)
    draw = np.random.default_rng(1)
    events = [(int(k), at(int(t)), int(v)) for k, t, v in zip(draw.integers(0, 4, 200), draw.integers(0, 900, 200), draw.integers(0, 3, 200))]
    spine = [(i, int(k) if k < 5 else None, at(int(t))) for i, (k, t) in enumerate(zip(draw.integers(0, 6, 150), draw.integers(-50, 950, 150)))]
    expected = {}
    for i, k, t in spine:
        later = [(when, -v) for key, when, v in events if key == k and when > t]
        expected[i] = (min(later)[0], -min(later)[1]) if later else (None, None)
    found = fs.next_event_join(spark.createDataFrame(spine, "id long, k long, t timestamp_ntz"),
                               spark.createDataFrame(events, "k long, at timestamp_ntz, v int"), "k", "t", "at", ["v"], ["v"])
    assert {r["id"]: (r["event_timestamp"], r["v"]) for r in found.collect()} == expected


def test_csv_round_trip_is_lossless(spark, tmp_path):
    # Made-up notes with commas, quotes, tabs, line breaks and non-ASCII text.
    rows = [(1, 'a, "quoted"\tnote\nsecond line é 中 🙂', dt.datetime(2025, 1, 1, 0, 0, 0, 123456), 1.5),
            (2, None, dt.datetime(2025, 1, 2), None), (2, None, dt.datetime(2025, 1, 2), None),
            (3, "  both sides\t ", None, 0.0), (4, "", None, 0.0), (5, " ", None, 0.0)]
    df = spark.createDataFrame(rows, "id long, notes string, ts timestamp_ntz, x double")
    from sanaflow.sources import csv_scan, csv_sink
    path = str(tmp_path / "csv")
    csv_sink(df, path)
    back = csv_scan(spark, path, df.schema)
    assert _bag(back) == _bag(df)
    with pytest.raises(Exception):
        csv_scan(spark, str(tmp_path / "missing"), df.schema).collect()


def test_feature_table_round_trip_and_key_check(spark, small, tmp_path):
    out = str(tmp_path / "ft")
    back = store.feature_table_round_trip(spark, small, out)
    assert _bag(back) == _bag(store.history(spark, small))
    one_day = spark.read.parquet(out).where(F.col("event_date") == "2025-03-01")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        one_day.explain()
    plan = buf.getvalue()
    assert "PartitionFilters: [isnotnull(event_date" in plan and "2025-03-01" in plan
    from sanaflow.sources import parquet_scan
    spark.range(3).write.parquet(str(tmp_path / "nokey"))
    with pytest.raises(ValueError, match="patient_id"):
        parquet_scan(spark, str(tmp_path / "nokey"), key="patient_id")


def _brute_knn(points, k):
    ids = np.array([p[0] for p in points])
    x = np.array([p[1] for p in points], dtype=float)
    order = np.argsort(ids, kind="stable")
    ids, x = ids[order], x[order]
    out = {}
    for i in range(len(ids)):
        d = ((x - x[i]) ** 2).sum(1)
        d[i] = np.inf
        out[int(ids[i])] = [int(ids[j]) for j in np.argsort(d, kind="stable")[:k]]
    return out


def test_exact_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(7)
    pts = [(i, [float(v) for v in rng.integers(0, 6, size=4)]) for i in range(300)]
    pts += [(1000, [50.0, 50.0, 50.0, 50.0]), (1001, [50.0, 50.0, 50.0, 50.0])]
    df = spark.createDataFrame(pts, "_id long, _x array<double>")
    got = {r["_id"]: [n["id"] for n in r["neighbours"]] for r in sampling.nearest_neighbours(df, 5, 4).collect()}
    assert got == _brute_knn(pts, 5)


def test_fits_on_many_rows_get_fuller_partitions():
    assert [training.fit_partitions(n) for n in (0, 5_000, 5_001, 240_000, 4_800_000, 120_000_000)] == [1, 1, 2, 48, 48, 1_200]


def test_trees_do_not_cache_a_number_for_each_row_and_tree(spark):
    for family in ("decision_tree", "random_forest"):
        assert not training._estimator(family, train.FAMILY_PARAMS[family], 1.0, 42).getCacheNodeIds()


def test_code_of_the_model_rows_is_short_enough_to_be_compiled(spark, small, capsys):
    train.complete_rows(train.labelled_rows(spark, small)).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8_000  # the JVM interprets longer methods


def test_split_is_exact_and_follows_the_hash_when_keys_are_missing(spark):
    ids = [(i if i % 7 else None, i % 3 and 1) for i in range(20_000)]  # many rows without a key
    rows = spark.createDataFrame(ids, "id long, label int")
    found = ranking.stratified_split(rows, "label", "id")
    assert {(r["label"], r["split"]): r["count"] for r in found.groupBy("label", "split").count().collect()} == {
        (0, "test"): 1333, (0, "train"): 5334, (1, "test"): 2667, (1, "train"): 10666}
    hashed = found.where("id IS NOT NULL").withColumn("h", ranking.seeded_hash(42, "id")).groupBy("label")
    ends = hashed.agg(F.max(F.when(F.col("split") == "test", F.col("h"))).alias("last"), F.min(F.when(F.col("split") == "train", F.col("h"))).alias("first"))
    assert all(r["last"] < r["first"] for r in ends.collect())


def test_csv_files_stay_small(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_CSV_FILE", 100)
    rows = spark.range(1000).selectExpr("id", "concat('two\\nlines ', id) AS note").coalesce(1)
    tables.csv_sink(rows, str(tmp_path / "csv"))
    back = tables.csv_scan(spark, str(tmp_path / "csv"), rows.schema)
    assert _bag(back) == _bag(rows) and back.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] == 100


def test_approximate_search_cuts_crowded_places(spark, monkeypatch):
    """Points that share their widest coordinates, or all of them, are still compared in small parts."""
    monkeypatch.setattr(sampling, "BLOCK_ROWS", 100)
    monkeypatch.setattr(sampling, "GROUP_ROWS", 600)
    rng = np.random.default_rng(9)
    pts = [(i, [0.0, 0.0, 0.0, *map(float, rng.normal(size=2) / 9)]) for i in range(1500)] + [(1500 + i, [30.0 * (i % 2)] * 3 + [0.0, 0.0]) for i in range(4)]
    df, exact = spark.createDataFrame(pts, "_id long, _x array<double>"), _brute_knn(pts, 5)
    near = {r["_id"]: [n["id"] for n in r["neighbours"]] for r in sampling.nearest_neighbours(df, 5, 5, exact=False).collect()}
    assert near.keys() == exact.keys() and sum(len(set(near[i]) & set(exact[i])) for i in near) >= 0.9 * 5 * len(pts)
    x = sampling._spread(pd.DataFrame({"_id": range(1000), "_x": [[1.0, 2.0]] * 1000}))
    parts = list(sampling._parts(sampling._halve(x, 100, rng), x, np.arange(1000)))
    assert max(map(len, parts)) <= 101 and sorted(np.concatenate(parts)) == list(range(1000))


def test_neighbours_in_bounded_blocks(spark, monkeypatch):
    """Cells that hold many points are compared in blocks; no group exceeds two of them by much."""
    monkeypatch.setattr(sampling, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(8)
    pts = [(i, [float(v) for v in np.append(rng.integers(0, 4, size=3), rng.normal())]) for i in range(900)]
    df = spark.createDataFrame(pts, "_id long, _x array<double>")
    expected = _brute_knn(pts, 5)
    for width in (0.6, None):
        got = {r["_id"]: [n["id"] for n in r["neighbours"]] for r in sampling.nearest_neighbours(df, 5, 4, start_width=width).collect()}
        assert got == expected
    near = {r["_id"]: [n["id"] for n in r["neighbours"]] for r in sampling.nearest_neighbours(df, 5, 4, exact=False).collect()}
    assert near.keys() == expected.keys() and all(len(ids) == 5 for ids in near.values())
    assert sum(len(set(near[i]) & set(expected[i])) for i in near) >= 0.9 * 5 * len(pts)
    one_cell = df.selectExpr("_id", "_x", "0 AS k0")
    sizes = sampling._in_blocks(one_cell, one_cell, ["k0"]).groupBy("_qb", "_cb").count().collect()
    assert len(sizes) == 81 and max(r["count"] for r in sizes) < 300


def test_exact_neighbours_meet_only_parts_that_can_hold_them(spark, monkeypatch):
    """Most points lie too far from each other to be neighbours, and are never compared."""
    monkeypatch.setattr(sampling, "BLOCK_ROWS", 100)
    pts = [(i, [float(v) for v in row]) for i, row in enumerate(np.random.default_rng(9).normal(size=(3000, 4)) * [9, 6, 3, 1])]
    blocks, met = sampling._in_blocks, []

    def counted(queries, others, keys):
        pairs = blocks(queries, others, keys)
        sizes = pairs.groupBy(*keys, "_qb", "_cb").agg(F.count_if("_q").alias("q"), F.count_if(~F.col("_q")).alias("c"))
        met.append(sizes.agg(F.sum(F.col("q") * F.col("c"))).first()[0])
        return pairs

    monkeypatch.setattr(sampling, "_in_blocks", counted)
    found = sampling.nearest_neighbours(spark.createDataFrame(pts, "_id long, _x array<double>"), 5, 4).collect()
    assert {r["_id"]: [n["id"] for n in r["neighbours"]] for r in found} == _brute_knn(pts, 5)
    assert sum(met) < 0.25 * len(pts) ** 2


def test_smote_adds_rows_on_segments_between_neighbours(spark):
    rows = [(i, 0, float(i % 10), float(i % 7)) for i in range(100)] + \
           [(1000 + i, 1, float(i % 5), float(i % 3)) for i in range(20)]
    df = spark.createDataFrame(rows, "rid long, label int, a double, b double")
    out = sampling.smote(df, "label", "rid", ["a", "b"], ratio=0.5, k=5, seed=1)
    syn = out.where("is_synthetic")
    assert syn.count() == 30 and out.where("not is_synthetic").count() == 120
    src = {r[0]: (r[2], r[3]) for r in rows}
    for r in syn.collect():
        x, y = src[r["source_response_id"]], src[r["neighbour_response_id"]]
        for v, lo, hi in ((r["a"], x[0], y[0]), (r["b"], x[1], y[1])):
            assert min(lo, hi) - 1e-9 <= v <= max(lo, hi) + 1e-9


def test_majority_baseline_follows_from_the_split(spark, small):
    counts = {(r["split"], r["label"]): r["count"] for r in train.stratified_split(spark, small).groupBy("split", "label").count().collect()}
    row = train.majority_baseline(spark, small).first()
    most = int(counts["train", 1] > counts["train", 0])
    right, wrong = counts["test", most], counts["test", 1 - most]
    assert (row["majority_class"], row["baseline_recall_class_1"]) == (most, float(most))
    assert math.isclose(row["baseline_accuracy"], right / (right + wrong))
    assert math.isclose(row["baseline_f1_macro"], right / (2 * right + wrong))


def test_registered_model_reloads_and_scores_the_same(spark, small, tmp_path):
    from sanaflow.operators import training
    from sanaflow.sources.registry import ModelRegistry

    rows = train.model_rows(spark, small)
    fit_rows = rows.where("split = 'train'")
    model = training.fit_model(fit_rows, "logistic_regression", {"C": 0.1}, FEATURES)
    reg = ModelRegistry(spark, str(tmp_path / "registry"))
    for _ in range(2):
        reg.register("diabetes_logistic_regression", model, "logistic_regression", 0.4, {"C": 0.1}, {}, "t")
    entry = reg.entry("diabetes_logistic_regression")
    assert entry["model_version"] == 2 and entry["threshold"] == 0.4
    test = rows.where("split = 'test'")
    a = training.class1_probability(model, test, "p").select("response_id", "p")
    b = training.class1_probability(reg.load(entry), test, "p").select("response_id", "p")
    assert sorted(a.collect()) == sorted(b.collect())
    with pytest.raises(LookupError):
        reg.entry("diabetes_unknown")


def test_a_fit_depends_on_its_rows_alone(spark):
    rows = spark.range(400).select((F.col("id") % 3 == 0).cast("int").alias("label"),
                                   (F.hash("id") % 50).alias("a"), (F.col("id") % 7).alias("b"))
    for family, settings in (("random_forest", {"max_depth": 3, "min_samples_leaf": 5, "n_estimators": 9}),
                             ("boosted_trees", {"max_depth": 2, "learning_rate": 0.1, "n_estimators": 4})):
        got = []
        for parts in (1, 6):
            model = training.fit_model(rows.repartition(parts), family, settings, ["a", "b"])
            got.append(_bag(training.class1_probability(model, rows)))
        assert got[0] == got[1]


def test_exploratory_report_has_every_section_once(spark, small):
    rows = survey.survey_eda_report(spark, small).collect()
    keys = [(r["section"], r["item"], r["statistic"]) for r in rows]
    assert len(set(keys)) == len(keys)
    assert {k[0] for k in keys} == {"shape", "type", "nulls", "value_count", "histogram", "density", "conditional_rate",
                                    "correlation", "outliers", "plot_range"}
    values = dict(zip(keys, (r["value"] for r in rows)))
    raw = survey.raw_survey(spark, small)
    assert values["shape", "survey_responses", "rows"] == raw.count()
    assert values["correlation", "BMI", "BMI"] == 1
    answered = raw.where("BMI is not null and not isnan(BMI)").count()
    assert sum(v for (section, item, _), v in values.items() if section == "histogram" and item == "BMI") == answered


def test_views_are_joined_in_turn_and_rows_without_a_key_stay(spark):
    day = dt.datetime(2026, 1, 1)
    at = lambda n: day + dt.timedelta(days=n)
    first = spark.createDataFrame([(1, at(0), at(0), 1.0), (1, at(5), at(5), 2.0), (None, at(0), at(0), 9.0)],
                                  "id long, t timestamp_ntz, w timestamp_ntz, a double")
    second = spark.createDataFrame([(1, at(1), at(1), 7.0), (2, at(1), at(1), 8.0)],
                                   "id long, t timestamp_ntz, w timestamp_ntz, b double")
    spine = spark.createDataFrame([(1, at(3), "x"), (1, at(40), "y"), (2, at(0), "z"), (None, at(9), "n")],
                                  "id long, asked timestamp_ntz, name string")
    views = [fs.FeatureView(first, "id", "t", "w", ["a"]), fs.FeatureView(second, "id", "t", "w", ["b"], ttl_days=30)]
    got = {r["name"]: (r["a"], r["b"]) for r in fs.historical_features(spine, "asked", views).collect()}
    assert got == {"x": (1.0, 7.0), "y": (2.0, None), "z": (None, None), "n": (None, None)}
