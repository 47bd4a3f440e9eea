"""Training jobs: model rows, splits, oversampling, the four families, tuning
and the training stage that selects and registers a champion."""

from __future__ import annotations

import hashlib
import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sanaflow.functions import at_risk
from sanaflow.operators import cleaning, evaluation as ev, features as feat, ranking, sampling, search, training
from sanaflow.plans.monitoring import append_samples
from sanaflow.schema import DEFAULT_THRESHOLD, FAMILIES, FEATURES, KEPT_ANSWERS, LABEL
from sanaflow.session import cut_lineage, store_dir, work_dir
from sanaflow.sources import read_table
from sanaflow.sources.registry import ModelRegistry

log = logging.getLogger(__name__)

KEY = "response_id"
SEED = 42
TEST_SIZE = 0.2
FOLDS = 5
# Class-1 cut configured for the random forest; other families tune theirs.
FOREST_THRESHOLD = 0.40


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct survey rows, BMI cleaned, risk features derived, null labels dropped.

    ``label`` is the at-risk truth (Diabetes_012 >= 1).
    """
    raw = read_table(spark, data_dir, "survey_responses").select(KEY, LABEL, *KEPT_ANSWERS)
    cleaned, _ = cleaning.clean_table(raw, "BMI", key=KEY, drop=[])
    rows = feat.add_risk_features(cleaned)
    rows = rows.withColumn("label", at_risk(LABEL)).where(F.col("label").isNotNull())
    # nanvl names each value once. Code that repeats the derived features' formulas grows too long for the JVM to compile.
    known = {c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in FEATURES}
    return rows.select(KEY, "label", *[value.alias(c) for c, value in known.items()])


def complete_rows(rows: DataFrame) -> DataFrame:
    """Rows with every feature present."""
    cond = F.lit(True)
    for c in FEATURES:
        cond = cond & F.col(c).isNotNull()
    return rows.where(cond)


def split_rows(rows: DataFrame, key: str = KEY) -> DataFrame:
    """Seeded stratified 80/20 split (exact per-class counts), materialised for reuse."""
    return cut_lineage(ranking.stratified_split(rows, "label", key, TEST_SIZE, SEED))


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete labelled rows with their split, as the families train on them."""
    return split_rows(complete_rows(labelled_rows(spark, data_dir)))


# -------------------------------------------------------------- sampling jobs

def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 train/test split keeping class proportions exactly."""
    return split_rows(labelled_rows(spark, data_dir)).select(KEY, "label", "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five seeded, class-balanced folds over the training split."""
    train = split_rows(labelled_rows(spark, data_dir)).where(F.col("split") == "train")
    return ranking.stratified_folds(train, "label", KEY, FOLDS, SEED).select(KEY, "label", "fold")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced weights of the binary at-risk label."""
    return sampling.class_weights(labelled_rows(spark, data_dir), "label")


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Always predict the commonest training class; scored on the test split."""
    rows = split_rows(labelled_rows(spark, data_dir))
    counts = rows.groupBy().agg(
        F.count_if((F.col("split") == "train") & (F.col("label") == 1)).alias("tr1"),
        F.count_if((F.col("split") == "train") & (F.col("label") == 0)).alias("tr0"),
        F.count_if((F.col("split") == "test") & (F.col("label") == 1)).alias("te1"),
        F.count_if((F.col("split") == "test") & (F.col("label") == 0)).alias("te0"))
    maj = F.when(F.col("tr1") > F.col("tr0"), 1).otherwise(0)
    # Predicting the majority class: the confusion counts follow directly.
    tp = F.when(maj == 1, F.col("te1")).otherwise(0)
    tn = F.when(maj == 0, F.col("te0")).otherwise(0)
    fp = F.when(maj == 1, F.col("te0")).otherwise(0)
    fn = F.when(maj == 0, F.col("te1")).otherwise(0)
    m = ev.summary_columns_of(tn, fp, fn, tp)
    return counts.select(maj.cast("int").alias("majority_class"), m["accuracy"].alias("baseline_accuracy"),
                         m["recall_1"].alias("baseline_recall_class_1"), m["f1_macro"].alias("baseline_f1_macro"))


def _smote_output(spark: SparkSession, data_dir: str, exact: bool) -> DataFrame:
    train = model_rows(spark, data_dir).where(F.col("split") == "train")
    return sampling.smote(train, "label", KEY, FEATURES, ratio=0.5, k=5, seed=SEED, exact=exact)


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows plus SMOTE rows on exact 5-nearest minority neighbours."""
    return _smote_output(spark, data_dir, exact=True)


def approx_smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows plus SMOTE rows on approximate nearest neighbours."""
    return _smote_output(spark, data_dir, exact=False)


# ---------------------------------------------------------- single families

FAMILY_PARAMS = {
    "logistic_regression": {"C": 0.1},
    "decision_tree": {"max_depth": 5},
    "random_forest": {"max_depth": 7, "min_samples_leaf": 10},
    "boosted_trees": {"max_depth": 4, "learning_rate": 0.1},
}


def test_predictions(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    rows = model_rows(spark, data_dir)
    model = training.fit_model(rows.where(F.col("split") == "train"), family, FAMILY_PARAMS[family], FEATURES, SEED)
    scored = training.class1_probability(model, rows.where(F.col("split") == "test"), "probability")
    return scored.select(KEY, "label", "probability", (F.col("probability") >= 0.5).cast("int").alias("prediction"))


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced L2 logistic regression on z-scored features; test predictions."""
    return test_predictions(spark, data_dir, "logistic_regression")


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced decision tree of depth 5; test predictions."""
    return test_predictions(spark, data_dir, "decision_tree")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced random forest of 500 trees; test predictions."""
    return test_predictions(spark, data_dir, "random_forest")


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees, 100 rounds; test predictions."""
    return test_predictions(spark, data_dir, "boosted_trees")


# ------------------------------------------------------------------- tuning

def _with_folds(rows: DataFrame, key: str = KEY) -> DataFrame:
    train = rows.where(F.col("split") == "train")
    return cut_lineage(ranking.stratified_folds(train, "label", key, FOLDS, SEED))


def search_families(rows: DataFrame, run_dir: str, families: list[str], oversample: bool = True,
                    key: str = KEY) -> tuple[dict, DataFrame]:
    """Search the grids of ``families`` on the training part of ``rows`` and keep what it found in ``run_dir``.

    Returns the mean recall of every candidate and the out-of-fold
    probabilities of each family's best one as ``family, label, probability``.
    """
    train_folds = _with_folds(rows, key)
    split = rows.where(F.col("split") == "test").withColumn("fold", F.lit(None).cast("int"))
    train_folds.unionByName(split).write.parquet(f"{run_dir}/split")
    search.out_of_fold(train_folds, FOLDS, key, FEATURES, families, oversample, SEED).write.parquet(f"{run_dir}/out_of_fold")
    scored = rows.sparkSession.read.parquet(f"{run_dir}/out_of_fold")
    ranked = search.rank_candidates(scored, families)
    search.search_table(rows.sparkSession, ranked).write.parquet(f"{run_dir}/search")
    best = [F.struct(F.lit(f).alias("family"), F.col(search.candidate_column(f, search.best_candidate(ranked[f]))).alias("probability"))
            for f in families]
    return ranked, scored.select("label", F.inline(F.array(*best)))


def tune_hyperparameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold grid search per family ranked by mean class-1 recall."""
    ranked, _ = search_families(model_rows(spark, data_dir), work_dir(spark, "search"), FAMILIES)
    return search.search_table(spark, ranked)


def validation_cuts(scored: DataFrame) -> DataFrame:
    """For each family of ``scored(family, label, probability)``, the cut with the greatest class-1 F1.

    Returns ``family, threshold, rows, precision, recall, f1``; the smallest
    cut wins ties.
    """
    sweep = cut_lineage(ev.threshold_sweep(scored, ["family"], "label", "probability", 10, 89, 1, 100))
    cuts = ev.best_threshold(sweep, ["family"]).select("family", "threshold")
    counts = scored.groupBy("family").agg(F.count(F.lit(1)).alias("rows"))
    precision, recall, f1 = ev.class_metrics(F.col("tp"), F.col("fp"), F.col("fn"))
    at = sweep.withColumnRenamed("t", "threshold").join(cuts, ["family", "threshold"]).join(counts, "family")
    return at.select("family", "threshold", "rows", precision.alias("precision"), recall.alias("recall"), f1.alias("f1"))


def threshold_by_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each family's class-1 cut, chosen where its models had not seen the rows."""
    run_dir = work_dir(spark, "validation_cuts")
    _, scored = search_families(model_rows(spark, data_dir), run_dir, FAMILIES)
    validation_cuts(scored).write.parquet(f"{run_dir}/cuts")
    cuts = spark.read.parquet(f"{run_dir}/cuts")
    return cuts.select(F.concat(F.lit("diabetes_"), "family").alias("model_name"), "threshold", "rows", "precision", "recall", "f1")


# ----------------------------------------------------------- training stage

STAGE_SCHEMA = ("model_name string, best_params map<string,string>, threshold double, test_accuracy double, "
                "test_precision_class_1 double, test_recall_class_1 double, test_auc double, is_champion boolean")
REPORT_SCHEMA = ("model_name string, train_accuracy double, test_accuracy double, accuracy_overfitting_gap double, "
                 "is_overfitting boolean, training_time_seconds double")


def split_metrics(scored: DataFrame, cuts: dict[str, float]) -> dict[tuple[str, str], dict]:
    """Accuracy, class-1 precision and recall at the family's cut, and AUC, by family and split.

    ``scored`` holds ``family, split, label, probability``.
    """
    keys = ["family", "split"]
    cut = F.create_map(*[F.lit(v) for pair in cuts.items() for v in pair])[F.col("family")]
    counts = ev.confusion_counts(scored.select(*keys, F.col("label").alias("y"), (F.col("probability") >= cut).cast("int").alias("pred")), keys)
    m = ev.summary_columns()
    at_cut = counts.select(*keys, m["accuracy"].alias("accuracy"), m["precision_1"].alias("precision_class_1"),
                           m["recall_1"].alias("recall_class_1"))
    found = at_cut.join(ev.roc_auc(scored, keys, "label", "probability"), keys, "left").collect()
    return {(r["family"], r["split"]): r.asDict() for r in found}


def fingerprint(rows: DataFrame) -> str:
    """Order-independent content hash of a table: row count and the sum of row hashes."""
    r = rows.select(F.xxhash64(*rows.columns).alias("h")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("h").cast("decimal(38,0)")).alias("s")).first()
    return f"{r['n']}:{r['s']}"


def stage_print(rows: DataFrame, key: str = KEY, oversample: bool = True, families: list[str] | None = None) -> str:
    """What a training stage's outcome follows from: its rows and its settings."""
    return fingerprint(rows.select(key, "label", "split", *FEATURES)) + f"|{oversample}|{','.join(families or FAMILIES)}"


def run_training_stage(spark: SparkSession, rows: DataFrame, trained_on: str, oversample: bool = True,
                       registry_root: str | None = None, run_dir: str | None = None,
                       families: list[str] | None = None, key: str = KEY, reuse: bool = False) -> DataFrame:
    """Tune, refit, test and compare the families; register the champion.

    ``rows`` holds ``response_id``-like keys, ``label``, the features and
    ``split``. Writes the split with its folds, the search, the cut that each
    family's out-of-fold predictions suggest, the assessment and overfitting
    reports, all models and the champion. The forest keeps its configured cut.

    The stage is deterministic given its rows and settings. With ``reuse``,
    a stage already recorded in the registry for rows with the same content
    fingerprint returns its recorded comparison instead of refitting.
    """
    families = families or FAMILIES
    reg = ModelRegistry(spark, registry_root or store_dir(spark, "registry"))
    content_print = stage_print(rows, key, oversample, families)
    if reuse:
        try:
            done = reg.entry(trained_on=trained_on)
            if done["meta"].get("fingerprint") == content_print:
                return spark.read.parquet(f"{done['meta']['run_dir']}/comparison")
        except (LookupError, AnalysisException):
            pass
    run_dir = run_dir or work_dir(spark, "training_stage")
    started = time.monotonic()
    ranked, validation = search_families(rows, run_dir, families, oversample, key)
    validation_cuts(validation).write.parquet(f"{run_dir}/cuts")
    cuts = {r["family"]: r["threshold"] for r in spark.read.parquet(f"{run_dir}/cuts").collect()}
    if "random_forest" in cuts:
        cuts["random_forest"] = FOREST_THRESHOLD
    log.info("searched %d families in %.1f s", len(families), time.monotonic() - started)

    split = spark.read.parquet(f"{run_dir}/split")
    fit_rows = split.where(F.col("split") == "train")
    if oversample:
        fit_rows = sampling.smote(fit_rows, "label", key, FEATURES, seed=SEED, exact=False)
    best = {f: ranked[f][search.best_candidate(ranked[f])][0] for f in families}
    fitted = training.fit_many(cut_lineage(fit_rows.select("label", *FEATURES)), best, FEATURES, SEED)
    log.info("refitted the best candidates after %.1f s", time.monotonic() - started)

    for family, (model, _) in fitted.items():
        model.write().overwrite().save(f"{run_dir}/models/{family}")
        scored = training.class1_probability(model, split.select("split", "label", *FEATURES), "probability")
        scored.select("split", "label", "probability").write.parquet(f"{run_dir}/scores/family={family}")
    found = split_metrics(spark.read.parquet(f"{run_dir}/scores"), cuts)
    test = {f: found[f, "test"] for f in families}
    champion = max(families, key=lambda f: (test[f]["recall_class_1"] or 0.0, -FAMILIES.index(f)))
    params = {f: {k: str(v) for k, v in {**training.FIXED_PARAMS[f], **best[f]}.items()} for f in families}
    spark.createDataFrame(
        [(f"diabetes_{f}", params[f], float(cuts[f]), test[f]["accuracy"], test[f]["precision_class_1"],
          test[f]["recall_class_1"], test[f]["auc"], f == champion) for f in families], STAGE_SCHEMA
    ).write.parquet(f"{run_dir}/comparison")
    gap = {f: found[f, "train"]["accuracy"] - test[f]["accuracy"] for f in families}
    spark.createDataFrame(
        [(f"diabetes_{f}", found[f, "train"]["accuracy"], test[f]["accuracy"], gap[f], gap[f] > 0.1, fitted[f][1])
         for f in families], REPORT_SCHEMA).write.parquet(f"{run_dir}/assessment")
    publish_training_metrics(spark, run_dir, {f: {**{f"test_{k}": test[f][k] for k in TEST_METRICS},
                                                  "training_time_seconds": fitted[f][1]} for f in families})
    reg.register(f"diabetes_{champion}", fitted[champion][0], champion, cuts[champion], params[champion],
                 {"features": FEATURES, "run_dir": run_dir, "fingerprint": content_print}, trained_on)
    return spark.read.parquet(f"{run_dir}/comparison")


TEST_METRICS = ["accuracy", "precision_class_1", "recall_class_1", "auc"]


def publish_training_metrics(spark: SparkSession, run_dir: str, metrics: dict[str, dict]) -> None:
    """Append the metrics of each family's run to the samples that the dashboard queries read."""
    run = run_dir.rstrip("/").rsplit("/", 1)[-1]
    samples = [("diabetes_train", {"model": family, "run_id": run}, name, float(value))
               for family, of in metrics.items() for name, value in of.items() if value is not None]
    append_samples(spark.createDataFrame(samples, "job string, labels map<string,string>, metric string, value double"), "batch")


def source_tag(kind: str, data_dir: str) -> str:
    """Identifier of the data a model was trained on."""
    return f"{kind}:{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def train_and_select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training stage over the prepared survey; one row per family, champion marked."""
    return run_training_stage(spark, model_rows(spark, data_dir), source_tag("survey", data_dir))


def champion(spark: SparkSession, data_dir: str, registry_root: str | None = None) -> dict:
    """The registered champion trained on these very rows, training one if none exists."""
    reg = ModelRegistry(spark, registry_root or store_dir(spark, "registry"))
    tag = source_tag("survey", data_dir)
    rows = model_rows(spark, data_dir)
    try:
        entry = reg.entry(trained_on=tag)
    except LookupError:
        entry = None
    if entry is None or entry["meta"].get("fingerprint") != stage_print(rows):
        run_training_stage(spark, rows, tag, registry_root=registry_root)
        entry = reg.entry(trained_on=tag)
    entry["model"] = reg.load(entry)
    if entry.get("threshold") is None:
        entry["threshold"] = DEFAULT_THRESHOLD
    return entry


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importances of the tree families fitted by the training stage, ranked."""
    from pyspark.ml import PipelineModel

    run_dir = champion(spark, data_dir)["meta"]["run_dir"]
    rows = []
    for family in ("random_forest", "decision_tree", "boosted_trees"):
        model = PipelineModel.load(f"{run_dir}/models/{family}")
        imp = training.feature_importances(model, FEATURES)
        if imp is None:
            continue
        total = sum(v for _, v in imp) or 1.0
        imp = [(f, v / total) for f, v in imp]
        ranked = sorted(imp, key=lambda t: (-t[1], t[0]))
        rows += [(family, f, v, i + 1) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "family string, feature string, importance double, rank int")


def train_from_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training stage on the point-in-time training set built from diagnoses.

    The training set is written first; diagnoses without a feature row, with a
    missing feature or a missing label are left out.
    """
    from sanaflow.plans import store

    run_dir = work_dir(spark, "train_from_store")
    built = store.build_training_set(spark, data_dir, f"{run_dir}/training_set")
    rows = (built.withColumn("label", at_risk(LABEL)).where(F.col("label").isNotNull())
            .select("diagnosis_id", "label", *[F.col(c).cast("double").alias(c) for c in FEATURES]))
    rows = split_rows(complete_rows(rows), key="diagnosis_id")
    result = run_training_stage(spark, rows, source_tag("diagnoses", data_dir), run_dir=f"{run_dir}/training",
                                key="diagnosis_id")
    return result.select("model_name", "best_params", "threshold", "test_accuracy", "test_recall_class_1",
                          "test_auc", "is_champion")


# ------------------------------------------------------ reference SQL (DuckDB)

BALANCED_CLASS_WEIGHTS_SQL = f"""
WITH l AS (SELECT DISTINCT response_id, CASE WHEN "{LABEL}" >= 1 THEN 1 ELSE 0 END AS label FROM survey_responses
           WHERE "{LABEL}" IS NOT NULL AND NOT isnan("{LABEL}"))
SELECT label, count(*) AS count, (SELECT count(*) / count(DISTINCT label) FROM l) / count(*) AS weight FROM l GROUP BY label
"""
