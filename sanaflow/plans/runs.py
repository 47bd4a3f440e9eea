"""Jobs over training runs and their scored rows: evaluation and selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sanaflow.functions import at_risk
from sanaflow.operators import evaluation as ev
from sanaflow.operators.calibration import isotonic
from sanaflow.plans.monitoring import add_samples, append_samples, daily_values, samples
from sanaflow.schema import FAMILIES, PREDICTION_LABELS
from sanaflow.session import store_dir
from sanaflow.sources import read_table
from sanaflow.sources.tables import table_origin

RUN_KEYS = ["run_id", "split"]
# Class cuts for three-class scores: class 1 at 0.2, class 2 at 0.3.
CLASS_CUTS = {1: 0.2, 2: 0.3}


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_versions")


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows with the binary truth ``y`` and the run's cut applied (``pred``)."""
    scores = read_table(spark, data_dir, "model_scores")
    reg = runs(spark, data_dir).select("run_id", "threshold", "model_name", "family")
    rows = scores.join(reg, "run_id")
    return rows.withColumns({
        "y": at_risk("label"),
        "pred": (F.col("probability") >= F.col("threshold")).cast("int"),
    })


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """True against predicted class per run and split, all four cells."""
    counts = ev.confusion_counts(scored_rows(spark, data_dir), RUN_KEYS)
    return ev.confusion_matrix(counts, RUN_KEYS)


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class, run and split."""
    counts = ev.confusion_counts(scored_rows(spark, data_dir), RUN_KEYS)
    return ev.class_report(counts, RUN_KEYS)


def summary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted and macro averages per run and split."""
    counts = ev.confusion_counts(scored_rows(spark, data_dir), RUN_KEYS)
    return ev.summary_metrics(counts, RUN_KEYS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of the at-risk probability per run and split."""
    scores = read_table(spark, data_dir, "model_scores").withColumn("y", at_risk("label"))
    return ev.roc_auc(scores, RUN_KEYS, "y", "probability")


def roc_auc_ovr(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest AUC of three-class probabilities, weighted by class support."""
    scores = read_table(spark, data_dir, "model_scores").where(F.col("class_probs").isNotNull())
    long = scores.select(*RUN_KEYS, F.inline(F.array(*[
        F.struct(F.lit(c).alias("class"), (F.col("label") == c).cast("int").alias("y"),
                 F.col("class_probs")[c].alias("s"))
        for c in range(3)])))
    aucs = ev.roc_auc(long, RUN_KEYS + ["class"], "y", "s")
    support = scores.groupBy(*RUN_KEYS).agg(*[F.count_if(F.col("label") == c).alias(f"n{c}") for c in range(3)])
    wide = aucs.groupBy(*RUN_KEYS).agg(*[F.max(F.when(F.col("class") == c, F.col("auc"))).alias(f"auc_{c}")
                                        for c in range(3)])
    out = support.join(wide, RUN_KEYS, "left")
    num = sum((F.coalesce(F.col(f"auc_{c}") * F.col(f"n{c}"), F.lit(0.0)) for c in range(3)), F.lit(0.0))
    den = sum((F.when(F.col(f"auc_{c}").isNotNull(), F.col(f"n{c}")).otherwise(F.lit(0)) for c in range(3)),
              F.lit(0))
    return out.select(*RUN_KEYS, "auc_0", "auc_1", "auc_2",
                      F.when(den > 0, num / den).alias("auc_weighted"))


def tune_binary_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the cut in 0.10..0.89 maximising class-1 F1 on its test rows."""
    test = (read_table(spark, data_dir, "model_scores").where(F.col("split") == "test")
            .withColumn("y", at_risk("label")))
    sweep = ev.threshold_sweep(test, ["run_id"], "y", "probability", 10, 89, 1, 100)
    return ev.best_threshold(sweep, ["run_id"], default=0.5)


def tune_class_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per multiclass run, cuts for classes 1 and 2 with a precision floor of 0.15."""
    test = (read_table(spark, data_dir, "model_scores")
            .where((F.col("split") == "test") & F.col("class_probs").isNotNull()))
    long = test.select("run_id", F.inline(F.array(*[
        F.struct(F.lit(c).alias("class"), (F.col("label") == c).cast("int").alias("y"),
                 F.col("class_probs")[c].alias("s"))
        for c in (1, 2)])))
    sweep = ev.threshold_sweep(long, ["run_id", "class"], "y", "s", 10, 85, 5, 100)
    return ev.best_threshold(sweep, ["run_id", "class"], min_precision=0.15, default=0.5)


def apply_class_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-class prediction with per-class boosting cuts."""
    scores = read_table(spark, data_dir, "model_scores").where(F.col("class_probs").isNotNull())
    return scores.select("score_id", "run_id", "label",
                         ev.adjusted_argmax(F.col("class_probs"), CLASS_CUTS, 3).alias("predicted_class"))


def prediction_text(pred: Column) -> Column:
    return F.when(pred == 1, F.lit(PREDICTION_LABELS[1])).when(pred == 0, F.lit(PREDICTION_LABELS[0]))


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored row with its run's cut applied, label text and display probability."""
    rows = scored_rows(spark, data_dir)
    return rows.select("score_id", "run_id", F.col("pred").alias("prediction"),
                       prediction_text(F.col("pred")).alias("label_text"),
                       F.round("probability", 4).alias("display_probability"), "threshold")


def _split_counts(rows: DataFrame) -> DataFrame:
    """Per run: confusion counts of the train and the test rows, in one aggregation."""
    aggs = []
    for split in ("train", "test"):
        s = F.col("split") == split
        for name, yv, pv in (("tn", 0, 0), ("fp", 0, 1), ("fn", 1, 0), ("tp", 1, 1)):
            aggs.append(F.count_if(s & (F.col("y") == yv) & (F.col("pred") == pv)).alias(f"{split}_{name}"))
    return rows.groupBy("run_id", "model_name", "family").agg(*aggs)


def _split_metrics(split: str) -> dict[str, Column]:
    tn, fp, fn, tp = (F.col(f"{split}_{c}") for c in ["tn", "fp", "fn", "tp"])
    return ev.summary_columns_of(tn, fp, fn, tp)


def overfitting_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, train against test accuracy and recall, flagging a gap above 0.1."""
    counts = _split_counts(scored_rows(spark, data_dir))
    tr, te = _split_metrics("train"), _split_metrics("test")
    both = (tr["n"] > 0) & (te["n"] > 0)
    gap = tr["accuracy"] - te["accuracy"]
    return counts.where(both).select(
        "run_id", "model_name", tr["accuracy"].alias("train_accuracy"), te["accuracy"].alias("test_accuracy"),
        gap.alias("accuracy_overfitting_gap"), tr["recall_macro"].alias("train_recall_macro"),
        te["recall_weighted"].alias("test_recall_weighted"), te["recall_macro"].alias("test_recall_macro"),
        (gap > 0.1).alias("is_overfitting"))


def model_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run: parameters, time, test metrics, gap and the baseline comparison."""
    rows = scored_rows(spark, data_dir)
    counts = _split_counts(rows)
    tr, te = _split_metrics("train"), _split_metrics("test")
    auc = ev.roc_auc(rows.where(F.col("split") == "test"), ["run_id"], "y", "probability", "test_auc")
    majority = F.when((F.col("train_tp") + F.col("train_fn")) > (F.col("train_tn") + F.col("train_fp")), 1).otherwise(0)
    test_pos = F.col("test_tp") + F.col("test_fn")
    test_neg = F.col("test_tn") + F.col("test_fp")
    base_acc = F.when(majority == 1, test_pos).otherwise(test_neg) / te["n"]
    base_rec = F.when((majority == 1) & (test_pos > 0), F.lit(1.0)).otherwise(F.lit(0.0))
    reg = runs(spark, data_dir).select("run_id", "params", "training_time_seconds")
    out = (counts.where((tr["n"] > 0) & (te["n"] > 0))
           .select("run_id", "model_name", te["accuracy"].alias("test_accuracy"),
                   te["recall_1"].alias("test_recall_class_1"), (tr["accuracy"] - te["accuracy"]).alias("gap"),
                   base_acc.alias("baseline_accuracy"), base_rec.alias("baseline_recall_class_1"))
           .join(reg, "run_id")
           .join(auc, "run_id", "left"))
    return out.select("run_id", "model_name", "params", "training_time_seconds", "test_accuracy",
                      "test_recall_class_1", "test_auc", "gap", "baseline_accuracy", "baseline_recall_class_1",
                      (F.col("test_accuracy") > F.col("baseline_accuracy")).alias("beats_baseline_accuracy"),
                      (F.col("test_recall_class_1") > F.col("baseline_recall_class_1")).alias("beats_baseline_recall"))


def family_position(family: Column) -> Column:
    """Position of a family in the fixed preference order; unknown ones last."""
    pos = F.array_position(F.array(*[F.lit(f) for f in FAMILIES]), family)
    return F.when(pos > 0, pos).otherwise(F.lit(len(FAMILIES) + 1))


def select_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run with the highest test recall of the at-risk class."""
    counts = _split_counts(scored_rows(spark, data_dir))
    te = _split_metrics("test")
    ranked = counts.where(te["n"] > 0).select("run_id", "model_name", "family",
                                               te["recall_1"].alias("test_recall_class_1"))
    return (ranked.orderBy(F.col("test_recall_class_1").desc(), family_position(F.col("family")), "run_id")
            .limit(1))


def run_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows scored and observed against predicted positive rate per run and split."""
    rows = scored_rows(spark, data_dir)
    return rows.groupBy("run_id", "split", "model_name").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("y").alias("observed_positive_rate"),
        F.avg("pred").alias("predicted_positive_rate"), F.avg("probability").alias("mean_probability"),
    ).select("run_id", "split", "model_name", "rows", "observed_positive_rate", "predicted_positive_rate",
             "mean_probability")


LATEST_MODEL_VERSION_SQL = """
SELECT model_name, arg_max(model_version, CAST(model_version AS BIGINT)) AS model_version,
       arg_max(run_id, CAST(model_version AS BIGINT)) AS run_id,
       arg_max(family, CAST(model_version AS BIGINT)) AS family,
       arg_max(threshold, CAST(model_version AS BIGINT)) AS threshold,
       arg_max(registered_at, CAST(model_version AS BIGINT)) AS registered_at
FROM model_versions WHERE model_version IS NOT NULL GROUP BY model_name
"""


def latest_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered model name, the run of its highest numeric version."""
    reg = runs(spark, data_dir).where(F.col("model_version").isNotNull())
    version = F.col("model_version").try_cast("long")
    best = reg.groupBy("model_name").agg(F.max_by(
        F.struct("model_version", "run_id", "family", "threshold", "registered_at"), version).alias("b"))
    return best.select("model_name", "b.*")


def run_test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long table (run_id, job, labels, metric, value) of each run's test metrics."""
    rows = scored_rows(spark, data_dir).where(F.col("split") == "test")
    c = ev.confusion_counts(rows, ["run_id"])
    m = ev.summary_columns()
    auc = ev.roc_auc(rows, ["run_id"], "y", "probability", "auc")
    reg = runs(spark, data_dir).select("run_id", "family", "training_time_seconds")
    per_run = (reg.join(c, "run_id", "left").join(auc, "run_id", "left"))
    has_test = F.col("tp").isNotNull()
    metrics = [
        ("test_accuracy", F.when(has_test, m["accuracy"])),
        ("test_precision_class_1", F.when(has_test, m["precision_1"])),
        ("test_recall_class_1", F.when(has_test, m["recall_1"])),
        ("test_f1_class_1", F.when(has_test, m["f1_1"])),
        ("test_auc_roc", F.col("auc")),
        ("training_time_seconds", F.col("training_time_seconds")),
    ]
    long = per_run.select("run_id", "family", F.inline(F.array(*[
        F.struct(F.lit(name).alias("metric"), expr.cast("double").alias("value")) for name, expr in metrics])))
    labels = F.create_map(F.lit("model"), F.col("family"), F.lit("run_id"), F.col("run_id").cast("string"))
    return long.where(F.col("value").isNotNull() & ~F.isnan("value")).select(
        "run_id", F.lit("diabetes_train").alias("job"), labels.alias("labels"), "metric", "value")


def publish_run_metrics(spark: SparkSession, data_dir: str, metrics_dir: str | None = None) -> DataFrame:
    """Append each run's test metrics to the published metric samples and return the appended rows."""
    out = run_test_metrics(spark, data_dir)
    append_samples(out, "batch", metrics_dir)
    return out


def training_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each run would have reported when its training ended, as metric samples."""
    rows = scored_rows(spark, data_dir).where(F.col("split") == "test")
    tested = ev.confusion_counts(rows, ["run_id"]).join(ev.roc_auc(rows, ["run_id"], "y", "probability"), "run_id", "left")
    m, flagged = ev.summary_columns(), F.col("tp") + F.col("fp")
    seconds = F.col("training_time_seconds")
    metrics = {"train_fit_duration_seconds": seconds, "model_precision": m["precision_1"], "model_recall": m["recall_1"],
               "model_roc_auc": F.col("auc"), "model_predicted_anomaly_rate": flagged / m["n"]}
    ended = F.timestamp_add("MICROSECOND", F.round(seconds * 1_000_000).cast("long"), F.col("started_at"))
    return runs(spark, data_dir).join(tested, "run_id", "left").select(
        ended.alias("sample_ts"), F.lit("diabetes_train").alias("job"), F.lit("").alias("instance"),
        F.create_map(F.lit("model"), F.col("family")).alias("labels"),
        F.inline(F.array(*[F.struct(F.lit(name).alias("metric"), value.alias("value")) for name, value in metrics.items()]))
    ).where(F.col("value").isNotNull())


def metrics_dashboard(spark: SparkSession, data_dir: str, metrics_dir: str | None = None) -> DataFrame:
    """Publish what training runs reported, and chart all series by day, scraped ones too.

    Samples already published are not appended again. Without ``metrics_dir``,
    they go to a table that belongs to these runs.
    """
    metrics_dir = metrics_dir or store_dir(spark, f"run_samples/{table_origin(spark, data_dir, 'model_versions')}")
    add_samples(training_samples(spark, data_dir), metrics_dir)
    return daily_values(samples(spark, data_dir).unionByName(samples(spark, metrics_dir)))


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk observed on each run's test rows at every probability that it gave."""
    test = read_table(spark, data_dir, "model_scores").where(F.col("split") == "test").withColumn("y", at_risk("label"))
    return isotonic(test, "run_id", "y", "probability")


# ------------------------------------------------------ reference SQL (DuckDB)

_SCORED_SQL = """
s AS (SELECT m.*, v.threshold, v.model_name, v.family, CASE WHEN m.label >= 1 THEN 1 ELSE 0 END AS y,
             CASE WHEN m.probability >= v.threshold THEN 1 ELSE 0 END AS p
      FROM model_scores m JOIN model_versions v USING (run_id))
"""

_COUNTS_SQL = "WITH " + _SCORED_SQL + """,
c AS (SELECT run_id, split, count(*) FILTER (WHERE y = 0 AND p = 0) AS tn, count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
             count(*) FILTER (WHERE y = 1 AND p = 0) AS fn, count(*) FILTER (WHERE y = 1 AND p = 1) AS tp
      FROM s GROUP BY run_id, split)
"""

CONFUSION_MATRIX_SQL = _COUNTS_SQL + """
SELECT run_id, split, 0 AS actual, 0 AS predicted, tn::BIGINT AS count FROM c
UNION ALL SELECT run_id, split, 0, 1, fp::BIGINT FROM c
UNION ALL SELECT run_id, split, 1, 0, fn::BIGINT FROM c
UNION ALL SELECT run_id, split, 1, 1, tp::BIGINT FROM c
"""

CLASS_REPORT_SQL = _COUNTS_SQL + """
SELECT run_id, split, 0 AS class, CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS precision,
       CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS recall,
       CASE WHEN 2 * tn + fp + fn > 0 THEN 2 * tn / (2 * tn + fp + fn) ELSE 0 END AS f1, (tn + fp)::BIGINT AS support FROM c
UNION ALL
SELECT run_id, split, 1, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END, (tp + fn)::BIGINT FROM c
"""

ROC_AUC_SQL = """
WITH s AS (SELECT run_id, split, CASE WHEN label >= 1 THEN 1 ELSE 0 END AS y, probability AS p FROM model_scores),
g AS (SELECT run_id, split, count(*) FILTER (WHERE y = 1) AS np, count(*) FILTER (WHERE y = 0) AS nn FROM s GROUP BY 1, 2),
pairs AS (SELECT a.run_id, a.split,
                 sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS wins
          FROM s a JOIN s b ON a.run_id = b.run_id AND a.split = b.split AND a.y = 1 AND b.y = 0
          GROUP BY 1, 2)
SELECT g.run_id, g.split, CASE WHEN np > 0 AND nn > 0 THEN wins / (np * nn) END AS auc
FROM g LEFT JOIN pairs USING (run_id, split)
"""

TUNE_BINARY_THRESHOLD_SQL = """
WITH s AS (SELECT run_id, CASE WHEN label >= 1 THEN 1 ELSE 0 END AS y, probability AS p
           FROM model_scores WHERE split = 'test'),
t AS (SELECT i::DOUBLE / 100 AS t FROM range(10, 90) r(i)),
c AS (SELECT run_id, t, count(*) FILTER (WHERE y = 1 AND p >= t) AS tp, count(*) FILTER (WHERE y = 0 AND p >= t) AS fp,
             count(*) FILTER (WHERE y = 1 AND p < t) AS fn FROM s, t GROUP BY run_id, t),
f AS (SELECT run_id, t, CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1 FROM c),
b AS (SELECT run_id, t, f1, max(f1) OVER (PARTITION BY run_id) AS mx FROM f)
SELECT run_id, CASE WHEN mx > 0 THEN min(t) ELSE 0.5 END AS threshold, CASE WHEN mx > 0 THEN mx ELSE 0 END AS f1
FROM b WHERE f1 = mx GROUP BY run_id, mx
"""

APPLY_THRESHOLD_SQL = """
SELECT score_id, run_id, CASE WHEN probability >= threshold THEN 1 ELSE 0 END AS prediction,
       CASE WHEN probability >= threshold THEN 'Diabetes/At risk' ELSE 'No diabetes' END AS label_text,
       round(probability, 4) AS display_probability, threshold
FROM model_scores JOIN model_versions USING (run_id)
"""

RUN_PROFILE_SQL = "WITH " + _SCORED_SQL + """
SELECT run_id, split, model_name, count(*)::BIGINT AS rows, avg(y) AS observed_positive_rate,
       avg(p) AS predicted_positive_rate, avg(probability) AS mean_probability
FROM s GROUP BY run_id, split, model_name
"""

SELECT_CHAMPION_SQL = "WITH " + _SCORED_SQL + """,
r AS (SELECT run_id, model_name, family,
             CASE WHEN count(*) FILTER (WHERE y = 1) > 0
                  THEN count(*) FILTER (WHERE y = 1 AND p = 1) / count(*) FILTER (WHERE y = 1) ELSE 0 END
             AS test_recall_class_1
      FROM s WHERE split = 'test' GROUP BY run_id, model_name, family)
SELECT run_id, model_name, family, test_recall_class_1 FROM r
ORDER BY test_recall_class_1 DESC,
         CASE family WHEN 'logistic_regression' THEN 1 WHEN 'random_forest' THEN 2 WHEN 'decision_tree' THEN 3
                     WHEN 'boosted_trees' THEN 4 ELSE 5 END, run_id
LIMIT 1
"""

# Per run and split, with 0 where a denominator is 0: accuracy, then precision, recall and F1 of class 0 and 1.
_METRICS_SQL = _COUNTS_SQL + """,
m AS (SELECT run_id, split, tn + fp AS n0, fn + tp AS n1, (tn + tp) / (n0 + n1) AS accuracy,
             coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(n0, 0), 0) AS r0, coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0) AS f0,
             coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(n1, 0), 0) AS r1, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
      FROM c)
"""

SUMMARY_METRICS_SQL = _METRICS_SQL + """
SELECT run_id, split, accuracy, (p0 * n0 + p1 * n1) / (n0 + n1) AS precision_weighted, (r0 * n0 + r1 * n1) / (n0 + n1) AS recall_weighted,
       (f0 * n0 + f1 * n1) / (n0 + n1) AS f1_weighted, (r0 + r1) / 2 AS recall_macro, (f0 + f1) / 2 AS f1_macro FROM m
"""

OVERFITTING_REPORT_SQL = _METRICS_SQL + """
SELECT a.run_id, v.model_name, a.accuracy AS train_accuracy, b.accuracy AS test_accuracy, a.accuracy - b.accuracy AS accuracy_overfitting_gap,
       (a.r0 + a.r1) / 2 AS train_recall_macro, (b.r0 * b.n0 + b.r1 * b.n1) / (b.n0 + b.n1) AS test_recall_weighted,
       (b.r0 + b.r1) / 2 AS test_recall_macro, a.accuracy - b.accuracy > 0.1 AS is_overfitting
FROM m a JOIN m b ON a.run_id = b.run_id AND a.split = 'train' AND b.split = 'test' JOIN model_versions v ON v.run_id = a.run_id
"""

# Pairs of a positive and a negative row that are ranked correctly, ties counting one half.
_AUC_SQL = """(SELECT sum(CASE WHEN a.s > b.s THEN 1.0 WHEN a.s = b.s THEN 0.5 ELSE 0.0 END) / count(*)
               FROM {0} a JOIN {0} b ON a.run_id = b.run_id AND a.split = b.split AND a.y {1} AND NOT b.y {1}
               WHERE a.run_id = g.run_id AND a.split = g.split)"""

ROC_AUC_OVR_SQL = f"""
WITH {", ".join(f"t{c} AS (SELECT run_id, split, label AS y, class_probs[{c + 1}] AS s FROM model_scores WHERE class_probs IS NOT NULL)" for c in range(3))},
g AS (SELECT run_id, split, count_if(y = 0) AS n0, count_if(y = 1) AS n1, count_if(y = 2) AS n2 FROM t0 GROUP BY 1, 2),
a AS (SELECT g.*, {", ".join(f"{_AUC_SQL.format(f't{c}', f'= {c}')} AS auc_{c}" for c in range(3))} FROM g)
SELECT run_id, split, auc_0, auc_1, auc_2,
       ({" + ".join(f"coalesce(auc_{c} * n{c}, 0)" for c in range(3))})
       / nullif({" + ".join(f"CASE WHEN auc_{c} IS NULL THEN 0 ELSE n{c} END" for c in range(3))}, 0) AS auc_weighted
FROM a
"""

TUNE_CLASS_THRESHOLDS_SQL = """
WITH s AS (SELECT run_id, c AS class, label = c AS y, class_probs[c + 1] AS p FROM model_scores, (VALUES (1), (2)) k(c)
           WHERE split = 'test' AND class_probs IS NOT NULL),
t AS (SELECT run_id, class, i / 100 AS t, count_if(y AND p >= i / 100) AS tp, count_if(NOT y AND p >= i / 100) AS fp, count_if(y AND p < i / 100) AS fn
      FROM s, range(10, 86, 5) r(i) GROUP BY 1, 2, 3),
f AS (SELECT *, CASE WHEN coalesce(tp / nullif(tp + fp, 0), 0) >= 0.15 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1 FROM t)
SELECT run_id, class, CASE WHEN max(f1) > 0 THEN arg_max(t, (f1, -t)) ELSE 0.5 END AS threshold, max(f1) AS f1 FROM f GROUP BY 1, 2
"""

MODEL_ASSESSMENT_SQL = _METRICS_SQL + f""",
t AS (SELECT run_id, split, y, probability AS s FROM s),
b AS (SELECT g.*, a.accuracy - g.accuracy AS gap, a.n1 > a.n0 AS ill, {_AUC_SQL.format("t", "= 1")} AS test_auc
      FROM m g JOIN m a ON a.run_id = g.run_id AND a.split = 'train' AND g.split = 'test'),
r AS (SELECT *, CASE WHEN ill THEN n1 ELSE n0 END / (n0 + n1) AS base, CASE WHEN ill AND n1 > 0 THEN 1.0::DOUBLE ELSE 0 END AS base_recall FROM b)
SELECT run_id, model_name, training_time_seconds, accuracy AS test_accuracy, r1 AS test_recall_class_1, test_auc, gap,
       base AS baseline_accuracy, base_recall AS baseline_recall_class_1, accuracy > base AS beats_baseline_accuracy, r1 > base_recall AS beats_baseline_recall
FROM r JOIN model_versions USING (run_id)
"""

# At each probability, the greatest mean of any range that ends there or later, over all starts up to it, of the least such mean.
CALIBRATE_PROBABILITIES_SQL = """
WITH g AS (SELECT run_id, probability, count(*) AS rows, count_if(label >= 1) AS positives FROM model_scores
           WHERE split = 'test' AND NOT isnan(probability) GROUP BY 1, 2),
c AS (SELECT *, sum(rows) OVER w AS n, sum(positives) OVER w AS p FROM g WINDOW w AS (PARTITION BY run_id ORDER BY probability)),
r AS (SELECT a.run_id, a.probability AS low, b.probability,
             min((b.p - a.p + a.positives) / (b.n - a.n + a.rows)) OVER (PARTITION BY a.run_id, a.probability ORDER BY b.probability DESC) AS least
      FROM c a JOIN c b ON a.run_id = b.run_id AND a.probability <= b.probability)
SELECT run_id, probability, any_value(rows)::BIGINT AS rows, any_value(positives)::BIGINT AS positives, max(least) AS calibrated
FROM r JOIN g USING (run_id, probability) GROUP BY 1, 2
"""

METRICS_DASHBOARD_SQL = _METRICS_SQL + f""",
t AS (SELECT run_id, split, y, probability AS s FROM s),
k AS (SELECT g.*, {_AUC_SQL.format("t", "= 1")} AS auc FROM m g WHERE split = 'test'),
f AS (SELECT run_id, split, avg(p) AS flagged FROM s GROUP BY ALL),
v AS (SELECT started_at + to_microseconds(round(training_time_seconds * 1000000)::BIGINT) AS sample_ts, family, training_time_seconds, p1, r1, auc, flagged
      FROM model_versions LEFT JOIN k USING (run_id) LEFT JOIN f USING (run_id, split)),
a AS (SELECT metric, job, instance, coalesce(array_to_string(list_transform(list_sort(map_entries(labels)), lambda x: x.key || '=' || coalesce(x.value, '')), ','), '')
                                    AS labels_text, sample_ts, value FROM metric_samples
      UNION ALL SELECT u.metric, 'diabetes_train', '', 'model=' || family, sample_ts, u.value
      FROM v, unnest([{{'metric': 'train_fit_duration_seconds', 'value': training_time_seconds}}, {{'metric': 'model_precision', 'value': p1}},
                      {{'metric': 'model_recall', 'value': r1}}, {{'metric': 'model_roc_auc', 'value': auc}},
                      {{'metric': 'model_predicted_anomaly_rate', 'value': flagged}}]) x(u))
SELECT metric, job, instance, labels_text, sample_ts::DATE AS day, arg_max(value, (sample_ts, value)) AS value
FROM a WHERE value IS NOT NULL GROUP BY 1, 2, 3, 4, 5
"""
