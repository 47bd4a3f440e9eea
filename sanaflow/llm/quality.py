"""Text quality from boosted trees over document statistics.

Each text is reduced to a few numbers: its length, the mix of letters, digits
and signs, and how much of it repeats. Spark ML's gradient-boosted trees, which
split on histogram bins, learn from a bounded sample of labelled documents. The
fitted trees are then flattened into arrays, and all documents of a batch walk
down a tree together, one level at a time.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanaflow.llm.common import stored
from sanaflow.llm.labels import fold, labelled
from sanaflow.sources.tables import read_table

SAMPLE_ROWS = 20_000  # labelled documents to learn from, at most about this many
TREES, DEPTH, BINS = 30, 4, 64
FIT_PARTITIONS = 8  # fixed, so that a fit does not depend on the cluster

UPPER, LOWER, DIGITS = (bytes(range(a, b)) for a, b in ((65, 91), (97, 123), (48, 58)))
SPACE = b" \t\n\v\f\r"
STOPS = b".,;:'\"?()-"
SIGNS = bytes(b for b in range(33, 127) if not (UPPER + LOWER + DIGITS + STOPS).count(b))


def statistics(text: str) -> list[float]:
    """The numbers that a text is judged by; all zero for an empty one."""
    data = text.encode()
    words, lines = data.split(), [line for line in data.split(b"\n") if line]
    size, n = max(1, len(data)), max(1, len(words))
    share = lambda letters: (len(data) - len(data.translate(None, letters))) / size
    return [
        math.log1p(len(data)), math.log1p(len(words)), sum(map(len, words)) / n,
        share(UPPER), share(LOWER), share(DIGITS), share(STOPS), share(SIGNS), share(SPACE),
        len(set(words)) / n, sum(a == b for a, b in pairwise(words)) / n,
        len(set(lines)) / max(1, len(lines)), len(words) / max(1, len(lines)),
        sum(w.isalpha() for w in words) / n, max(map(len, words), default=0) / size,
    ]


class FlatTrees:
    """Boosted trees as arrays; nodes of all trees stand in one row of arrays."""

    def __init__(self, model: GBTClassificationModel):
        self.feature, self.threshold, self.value = [], [], []
        self.left, self.right, self.roots = [], [], []
        for tree, weight in zip(model.trees, model.treeWeights):
            lines = iter(tree.toDebugString.splitlines()[1:])
            self.roots.append(self._add(lines, weight))
        for name in ("feature", "left", "right", "roots"):
            setattr(self, name, np.array(getattr(self, name), np.int32))
        self.threshold, self.value = np.array(self.threshold), np.array(self.value)

    def _add(self, lines: Iterator[str], weight: float) -> int:
        """Add the node described on the next line, and all below it."""
        line, node = next(lines), len(self.feature)
        for column, start in ((self.feature, 0), (self.threshold, 0.0), (self.value, 0.0), (self.left, node), (self.right, node)):
            column.append(start)
        if split := re.search(r"If \(feature (\d+) <= (\S+)\)", line):
            self.feature[node], self.threshold[node] = int(split[1]), float(split[2])
            self.left[node] = self._add(lines, weight)
            next(lines)  # the opposite condition
            self.right[node] = self._add(lines, weight)
        else:
            self.value[node] = weight * float(line.split("Predict:")[1])
        return node

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Of class 1, for each row of ``x``."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            while True:
                below = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
                if (below == node).all():
                    break
                node = below
            total += self.value[node]
        return 1 / (1 + np.exp(-2 * total))


def _statistics_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        numbers = [statistics(t) for t in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "label": batch["label"],
                                          "numbers": pa.array(numbers, pa.list_(pa.float64()))})


def fit(examples: DataFrame) -> GBTClassificationModel | None:
    """Learn from ``examples(doc_id, text, label)``; None if they lack one of the classes."""
    rows = stored(examples.mapInArrow(_statistics_of, "doc_id long, label double, numbers array<double>"), "quality_examples")
    if rows.select("label").distinct().count() < 2:
        return None
    rows = rows.select("doc_id", "label", array_to_vector("numbers").alias("features"))
    rows = rows.repartition(FIT_PARTITIONS, "doc_id").sortWithinPartitions("doc_id").cache()
    try:
        return GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=BINS, stepSize=0.2, seed=7).fit(rows)
    finally:
        rows.unpersist()


def score_quality(docs: DataFrame, model: GBTClassificationModel | None) -> DataFrame:
    """Quality of every row of ``docs(doc_id, text, ...)``: ``doc_id, score``.

    The score is the probability of good quality. A null text counts as empty.
    Without a model every text scores 0.5. Other columns are ignored.
    """
    trees = FlatTrees(model) if model is not None else None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = np.array([statistics(t or "") for t in batch["text"].to_pylist()])
            scores = trees.probability(numbers) if trees and len(numbers) else np.full(len(numbers), 0.5)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "score": pa.array(scores, pa.float64())})

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def keep_good(docs: DataFrame, model: GBTClassificationModel | None) -> DataFrame:
    """The rows of ``docs(text, ...)`` that score 0.5 or more, with all their columns."""
    trees = FlatTrees(model) if model is not None else None

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = np.array([statistics(t or "") for t in batch["text"].to_pylist()])
            yield batch.filter(pa.array(trees.probability(numbers) >= 0.5)) if trees and len(numbers) else batch

    return docs.mapInArrow(keep, docs.schema)


def quality_model(spark: SparkSession, data_dir: str) -> GBTClassificationModel | None:
    """Fit on labelled documents outside the held-out fold."""
    labels = read_table(spark, data_dir, "labels").where(fold(F.col("doc_id"), 3) != 1)
    return fit(labelled(read_table(spark, data_dir, "documents"), labels, "quality", SAMPLE_ROWS))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out to check it."""
    scores = score_quality(read_table(spark, data_dir, "documents"), quality_model(spark, data_dir))
    return scores.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
