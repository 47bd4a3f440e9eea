"""Classifier training, tuning and scoring on Spark MLlib.

Four model families are supported. Each fit is an MLlib pipeline (optional
z-scoring as a SQL transformer, vector assembly, estimator), so the fitted
preprocessing is saved and loaded with the model. Every fit is a distributed
Spark job over all of its rows.
"""

from __future__ import annotations

import itertools
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier, GBTClassifier, LogisticRegression, RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanaflow.operators.features import Scaling, fit_scaling
from sanaflow.operators.sampling import smote, with_class_weights
from sanaflow.session import cut_lineage

LABEL = "label"
WEIGHT = "weight"
VECTOR = "features_vec"

# Search grids of each family (the settings varied by the search).
PARAM_GRIDS = {
    "logistic_regression": {"C": [0.01, 0.1, 1.0]},
    "random_forest": {"max_depth": [5, 7], "min_samples_leaf": [10, 20]},
    "decision_tree": {"max_depth": [5, 10]},
    "boosted_trees": {"max_depth": [4, 6], "learning_rate": [0.05, 0.1]},
}
# Settings held fixed for each family.
FIXED_PARAMS = {
    "logistic_regression": {"max_iter": 500},
    "random_forest": {"n_estimators": 500, "min_samples_split": 10, "max_features": "sqrt"},
    "decision_tree": {"min_samples_split": 5, "min_samples_leaf": 2},
    "boosted_trees": {"n_estimators": 100, "subsample": 0.8, "colsample_bytree": 0.8},
}
# Memory for split statistics per tree-building pass: a larger budget grows
# more nodes per pass over the data, so fewer passes are needed.
# Node ids are not cached: the cache holds several copies of a number for each row
# and tree, more than the data, while a row finds its node in a few comparisons.
TREE_MEMORY_MB = 1024
# Families whose inputs are z-scored and which take class weights.
SCALED = {"logistic_regression"}
WEIGHTED = {"logistic_regression", "random_forest", "decision_tree"}


def candidates(family: str) -> list[dict]:
    """Grid points of a family in grid order (first setting varies slowest)."""
    grid = PARAM_GRIDS[family]
    names = list(grid)
    return [dict(zip(names, values)) for values in itertools.product(*[grid[n] for n in names])]


def candidate_name(params: dict) -> str:
    return ",".join(f"{k}={v}" for k, v in params.items())


def _estimator(family: str, params: dict, weight_sum: float, seed: int):
    p = {**FIXED_PARAMS[family], **params}
    common = {"featuresCol": VECTOR, "labelCol": LABEL}
    if family == "logistic_regression":
        # L2 penalty 1/(2C) against a weighted log-loss sum equals MLlib's
        # regParam on the weight-averaged loss with regParam = 1 / (C * sum(w)).
        return LogisticRegression(weightCol=WEIGHT, regParam=1.0 / (p["C"] * weight_sum), elasticNetParam=0.0,
                                  maxIter=int(p["max_iter"]), standardization=False, tol=1e-6, **common)
    if family == "decision_tree":
        return DecisionTreeClassifier(weightCol=WEIGHT, maxDepth=int(p["max_depth"]),
                                      minInstancesPerNode=int(p["min_samples_leaf"]), seed=seed,
                                      maxMemoryInMB=TREE_MEMORY_MB, **common)
    if family == "random_forest":
        return RandomForestClassifier(weightCol=WEIGHT, numTrees=int(p["n_estimators"]), maxDepth=int(p["max_depth"]),
                                      minInstancesPerNode=int(p["min_samples_leaf"]),
                                      featureSubsetStrategy=str(p["max_features"]), seed=seed,
                                      maxMemoryInMB=TREE_MEMORY_MB, **common)
    if family == "boosted_trees":
        return GBTClassifier(maxIter=int(p["n_estimators"]), maxDepth=int(p["max_depth"]),
                             stepSize=float(p["learning_rate"]), subsamplingRate=float(p["subsample"]),
                             featureSubsetStrategy=str(p["colsample_bytree"]), seed=seed,
                             maxMemoryInMB=TREE_MEMORY_MB, **common)
    raise ValueError(f"unknown model family {family}")


def scaling_stage(scaling: Scaling) -> SQLTransformer:
    """Z-scoring with fitted means and deviations, saved as part of the model; a missing value counts as the mean."""
    exprs = []
    for c, mean, std in scaling.rows():
        div = std if std not in (None, 0.0) else 1.0
        value = f"NULLIF(CAST(`{c}` AS DOUBLE), DOUBLE('NaN'))"
        exprs.append(f"COALESCE(({value} - ({mean!r})) / ({div!r}), 0D) AS `{c}`")
    cols = ", ".join(exprs)
    others = ", ".join(f"`{c}`" for c in scaling.means)
    return SQLTransformer(statement=f"SELECT * EXCEPT ({others}), {cols} FROM __THIS__")


# Rows per partition of a fit's input. Sampling inside a fit depends on the
# partitions, so their number follows from the rows alone, never from the cluster.
# Every tree level and gradient step starts a task for each partition, so large
# tables get fuller partitions instead of ever more of them.
ROWS_PER_FIT_PARTITION = 5_000
FULL_FIT_PARTITION = 100_000
FIT_PARTITIONS = 48


def fit_partitions(rows: int) -> int:
    """Partitions of a fit's input: small ones up to ``FIT_PARTITIONS``, then as many until these are full."""
    return max(1, min(FIT_PARTITIONS, -(-rows // ROWS_PER_FIT_PARTITION)), -(-rows // FULL_FIT_PARTITION))


def fit_input(train: DataFrame, features: list[str]) -> DataFrame:
    """The labelled rows of ``train`` with class weights, held in memory for fitting.

    Rows are placed by content and sorted, so the same rows give the same
    model on any cluster. All fits on these rows share the held copy; the
    caller releases it with ``unpersist`` after the last one.
    """
    rows = with_class_weights(train.where(F.col(LABEL).isNotNull()), LABEL, WEIGHT).select(LABEL, WEIGHT, *features)
    return rows.repartition(fit_partitions(rows.count()), *rows.columns).sortWithinPartitions(*rows.columns).persist()


def fit_held(held: DataFrame, family: str, params: dict, features: list[str], seed: int = 42) -> PipelineModel:
    """Fit one family with ``params`` on rows prepared by ``fit_input``."""
    weight_sum = held.agg(F.sum(WEIGHT)).first()[0] if family in WEIGHTED else 1.0
    stages = []
    if family in SCALED:
        stages.append(scaling_stage(fit_scaling(held, features)))
    stages.append(VectorAssembler(inputCols=features, outputCol=VECTOR, handleInvalid="keep"))
    stages.append(_estimator(family, params, weight_sum, seed))
    return Pipeline(stages=stages).fit(held)


def fit_model(train: DataFrame, family: str, params: dict, features: list[str], seed: int = 42) -> PipelineModel:
    """Fit one family with ``params`` on rows holding ``label`` and the features."""
    held = fit_input(train, features)
    try:
        return fit_held(held, family, params, features, seed)
    finally:
        held.unpersist()


def class1_probability(model: PipelineModel, df: DataFrame, out: str = "probability_1") -> DataFrame:
    """Append the model's class-1 probability as a double column."""
    scored = model.transform(df)
    keep = df.columns + [out]
    return scored.withColumn(out, vector_to_array(F.col("probability"))[1]).select(*keep)


def feature_importances(model: PipelineModel, features: list[str]) -> list[tuple[str, float]] | None:
    """Importances of a tree model's features, or None when it has none."""
    est = model.stages[-1]
    if not hasattr(est, "featureImportances"):
        return None
    imp = est.featureImportances.toArray()
    return [(f, float(imp[i])) for i, f in enumerate(features)]


def fold_fit_sets(train: DataFrame, folds_col: str, k: int, key: str, features: list[str],
                  oversample: bool, seed: int = 42) -> dict[int, DataFrame]:
    """The fitting rows of each fold (all other folds), oversampled there when
    asked and materialised once, to be shared by every candidate and family.

    Oversampling for fitting uses the approximate neighbour search, the one
    that scales with the minority class."""
    def fold_set(f: int) -> DataFrame:
        fit_rows = train.where(F.col(folds_col) != f)
        if oversample:
            fit_rows = smote(fit_rows, LABEL, key, features, seed=seed, exact=False)
        return cut_lineage(fit_rows.select(LABEL, *features))

    with ThreadPoolExecutor(max_workers=k) as pool:
        return dict(enumerate(pool.map(fold_set, range(k))))


def fit_many(train: DataFrame, params: dict[str, dict], features: list[str], seed: int = 42,
             parallelism: int = 4) -> dict[str, tuple[PipelineModel, float]]:
    """Fit each family of ``params`` on the same rows, concurrently; returns model and seconds by family."""
    held = fit_input(train, features)

    def fit(family: str) -> tuple[PipelineModel, float]:
        started = time.monotonic()
        return fit_held(held, family, params[family], features, seed), time.monotonic() - started

    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            return dict(zip(params, pool.map(fit, params)))
    finally:
        held.unpersist()
