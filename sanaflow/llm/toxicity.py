"""Toxicity from two language models, one of toxic and one of ordinary text.

Both are Kneser-Ney models over pairs of words. A class gives an expression its own
discounted frequency plus a share of a backoff distribution that both classes
have in common. What counts is in how many different contexts an expression
occurs, not how often, so a text with a thousand copies weighs like one. A
context is the word before, for a pair the words on both sides, reduced to one
of 64 kinds.

A pair that is too rare to say anything falls back to its second word alone,
that to its first letters, and those, if rare too, to the shared counts. So does
an expression whose frequency differs between the classes by no more than
chance and a change of subject explain. Under the shared counts both classes are equally likely and cancel: a
score needs the weights of the other expressions only. Every task gets that
table if it is small; if not, each text is joined with the weights of its own
expressions. A text's score compares its two log-likelihoods, normalised by its
length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sanaflow.llm.common import stored
from sanaflow.llm.hashing import chunks, hashes_of, mix, window_hashes
from sanaflow.llm.labels import fold, labelled
from sanaflow.session import work_dir
from sanaflow.sources.tables import read_table

DISCOUNT = 0.75
LEAST_CONTEXTS = 5  # a word in fewer different contexts is rare
CHANCE = 5.0  # standard deviations that chance may explain
VARIATION = 0.5  # how much a word's frequency differs between texts on one subject and another, as a share of it
MOST_SENT = 500_000  # weights that every task may hold
BEGINNINGS = (5, 4)  # bytes
LETTERS = bytes(32 if b < 128 and not chr(b).isalnum() else b for b in range(256))  # signs separate words


def words_of(texts: list[str]) -> tuple[list[bytes], np.ndarray]:
    """The lower-cased words of all texts, and where each text starts."""
    words: list[bytes] = []
    starts = np.zeros(len(texts) + 1, np.int64)
    for i, text in enumerate(texts):
        words += text.lower().encode("utf-8", "replace").translate(LETTERS).split()
        starts[i + 1] = len(words)
    return words, starts


def expressions(words: list[bytes]) -> Iterator[np.ndarray]:
    """Hashes of all words, then of their beginnings from the longest to the shortest."""
    yield hashes_of(words).view(np.int64)
    for size in BEGINNINGS:
        yield hashes_of([w[:size] + b"-" for w in words]).view(np.int64)


def pairs(keys: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each pair of neighbouring words of one text ends, and its hash."""
    ends = np.delete(np.arange(len(keys)), starts[:-1][np.diff(starts) > 0])
    return ends, window_hashes(keys.view(np.uint64), ends - 1, 2).view(np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the expressions of both classes, with a bit for each kind of context."""
    for batch in chunks(batches):
        words, starts = words_of(batch["text"].to_pylist())
        if not words:
            continue
        toxic = np.repeat(batch["label"].to_numpy() == 1, np.diff(starts))
        firsts = starts[:-1][np.diff(starts) > 0]
        for level, keys in enumerate(expressions(words)):
            if level == 0:
                before, after = np.append(0, keys[:-1]), np.append(keys[1:], 0)
                before[firsts] = after[firsts[1:] - 1] = 0
                context = np.left_shift(1, before & 63)
                ends, joined = pairs(keys, starts)
                around = mix(before[ends - 1].view(np.uint64) ^ mix(after[ends].view(np.uint64))).view(np.int64)
                yield _summed(joined, toxic[ends], np.left_shift(1, around & 63), True)
            yield _summed(keys, toxic, context, False)


def _summed(keys: np.ndarray, toxic: np.ndarray, context: np.ndarray, pair: bool) -> pa.RecordBatch:
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]) != 0)
    sums = {"pair": np.full(len(first), pair), "expression": keys[order][first]}
    for name, own in (("toxic", toxic[order]), ("ordinary", ~toxic[order])):
        sums[name] = np.add.reduceat(own.astype(np.int64), first) if len(first) else first
        sums[f"{name}_contexts"] = np.bitwise_or.reduceat(np.where(own, context[order], 0), first) if len(first) else first
    return pa.RecordBatch.from_pydict(sums)


@dataclass
class ToxicityModel:
    keys: np.ndarray  # hashes of the expressions that tell the classes apart, in order
    weights: np.ndarray  # log-likelihood as toxic minus that as ordinary text: of plain expressions, of others
    slope: np.ndarray
    offset: float = 0.0
    table: str | None = None  # where the weights are if there are too many to hold here

    def difference(self, texts: list[str]) -> np.ndarray:
        """Differences of the log-likelihoods, normalised by length; 0 for an empty text.

        Plain expressions and others are summed apart. The latter may follow the
        subjects of the examples, and how much they count is fitted.
        Differences by chance grow with the square root of the number of words,
        so that is what the sum is divided by.
        """
        words, starts = words_of(texts)
        value, open_ = np.zeros((len(words), 2)), np.ones(len(words), bool)
        ends = joined = np.zeros(0, np.int64)
        for level, keys in enumerate(expressions(words) if len(self.keys) and words else ()):
            if level == 0:
                ends, joined = pairs(keys, starts)
            at, known = self._find(keys)
            known &= open_
            value[known] = self.weights[at[known]]
            open_ &= ~known
        if len(ends):  # a word after another: what the pair says beyond the word before
            at, known = self._find(joined)
            alone = value.copy()
            value[ends[known]] = self.weights[at[known]] - alone[ends[known] - 1]
        total = np.vstack([np.zeros(2), np.cumsum(value, 0)])
        return (total[starts[1:]] - total[starts[:-1]]) / np.sqrt(np.maximum(np.diff(starts), 1))[:, None]

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, self.keys[at] == keys

    def score(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.difference(texts) @ self.slope + self.offset, -500, 500)))


def _own_expressions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different expressions of each text."""
    for batch in chunks(batches):
        for doc, text in zip(batch["doc_id"], batch["text"].to_pylist()):
            words, starts = words_of([text])
            if words:
                levels = list(expressions(words))
                found = np.unique(np.concatenate([*levels, pairs(levels[0], starts)[1]]))
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array([doc.as_py()] * len(found), pa.int64()), "expression": found})


def differences(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``difference`` of each row of ``docs(doc_id, text, label)``: ``doc_id, label, value``.

    Weights in a table are joined to the texts that need them. No text gets more
    of them than it has expressions.
    """
    schema = "doc_id long, label double, value array<double>"
    if model.table is None:
        sent = docs.sparkSession.sparkContext.broadcast(model)

        def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches):
                values = sent.value.difference([t or "" for t in batch["text"].to_pylist()])
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "label": batch["label"],
                                                  "value": pa.array(values.tolist(), pa.list_(pa.float64()))})

        return docs.select("doc_id", "label", "text").mapInArrow(compared, schema)

    def compared_alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            values = []
            for text, known in zip(batch["text"].to_pylist(), batch["known"].to_pylist()):
                known = sorted(known or [], key=lambda k: k["expression"])
                own = ToxicityModel(np.array([k["expression"] for k in known], np.int64),
                                    by_kind(np.array([k["weight"] for k in known]), np.array([k["plain"] for k in known], bool)), np.ones(2))
                values.append(own.difference([text or ""])[0].tolist())
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "label": batch["label"], "value": pa.array(values, pa.list_(pa.float64()))})

    docs = docs.select("doc_id", "label", F.coalesce("text", F.lit("")).alias("text"))
    weights = docs.sparkSession.read.parquet(model.table)
    needed = docs.select("doc_id", "text").mapInArrow(_own_expressions, "doc_id long, expression long").join(weights, "expression")
    known = needed.groupBy("doc_id").agg(F.collect_list(F.struct("expression", "weight", "plain")).alias("known"))
    return docs.join(known, "doc_id", "left").select("doc_id", "label", "text", "known").mapInArrow(compared_alone, schema)


def by_kind(weights: np.ndarray, plain: np.ndarray) -> np.ndarray:
    """Weights of plain expressions in one column, those of others in the next."""
    return weights[:, None] * np.stack([plain, ~plain], 1)


def _weights(counts: DataFrame) -> DataFrame:
    """``expression, weight, surprise, plain`` of what is not left to the shared counts.

    Those are the expressions whose frequencies differ between the classes by more
    than chance and a change of subject explain. The surprise is the root of a
    likelihood ratio, in standard deviations; it has no upper limit, however
    common toxic texts are. Plain ones are so much likelier in one class that no
    subject accounts for it.
    """
    def independent(n: str) -> Column:  # occurrences, as far as their contexts tell them apart
        kinds = F.bit_count(f"{n}_contexts")
        return F.when(kinds < 48, F.least(F.col(n), -64 * F.log(1 - kinds / 64))).otherwise(F.col(n))

    counts = counts.select("expression", independent("toxic").alias("toxic"), independent("ordinary").alias("ordinary"),
                           F.bit_count(F.col("toxic_contexts").bitwiseOR(F.col("ordinary_contexts"))).alias("seen"))
    discounted = [F.sum(F.least(n, F.lit(DISCOUNT))) for n in ("toxic", "ordinary")]
    total = counts.agg(F.sum("toxic"), F.sum("ordinary"), *discounted, F.sum("seen")).first()
    if not total[0] or not total[1]:
        return counts.select("expression", F.lit(0.0).alias("weight"), F.lit(0.0).alias("surprise"), F.lit(False).alias("plain")).limit(0)
    both = F.col("toxic") + F.col("ordinary")
    odds = total[0] / total[1]
    ratio = F.log((F.col("toxic") + 0.5) / (F.col("ordinary") + 0.5)) - math.log(odds)
    # Toxic occurrences to expect if the word has no class, but a subject that favours the class it leans to.
    expected = both / (1 + F.when(ratio > 0, 1 / (1 + VARIATION)).otherwise(1 + VARIATION) / odds)
    part = lambda n, e: F.when(n > 0, n * F.log(n / e)).otherwise(0.0)
    surprise = F.sqrt(2 * F.greatest(part(F.col("toxic"), expected) + part(F.col("ordinary"), both - expected), F.lit(0.0)))
    p = lambda n, k: F.greatest(F.col(n) - DISCOUNT, F.lit(0.0)) / total[k] + total[k + 2] / total[k] * F.col("seen") / total[4]
    return counts.where((F.col("seen") >= LEAST_CONTEXTS) & (surprise > CHANCE)).select(
        "expression", F.log(p("toxic", 0) / p("ordinary", 1)).alias("weight"), surprise.alias("surprise"),
        (F.abs(ratio) > CHANCE * math.log(1 + VARIATION)).alias("plain"))


def fit(examples: DataFrame, most_sent: int = MOST_SENT) -> ToxicityModel:
    """Fit on all of ``examples(doc_id, text, label)``.

    Four fifths of them are counted, the others place the boundary between the
    classes. Should more than ``most_sent`` expressions tell the classes apart,
    their weights stay in a table; scores are the same.
    """
    part = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(5))
    numbers = ("toxic", "ordinary")
    counted = examples.where(part > 0).mapInArrow(_counted, "pair boolean, expression long, " + ", ".join(f"{n} long, {n}_contexts long" for n in numbers))
    counts = stored(counted.groupBy("pair", "expression").agg(
        *[f(c).alias(c) for n in numbers for f, c in ((F.sum, n), (F.bit_or, f"{n}_contexts"))]), "expression_counts")
    table = work_dir(examples.sparkSession, "toxicity_weights")
    _weights(counts.where("pair")).union(_weights(counts.where("not pair"))).write.parquet(table)
    weights = examples.sparkSession.read.parquet(table)
    if weights.count() > most_sent:
        model = ToxicityModel(np.zeros(0, np.int64), np.zeros((0, 2)), np.ones(2), table=table)
    else:
        held = weights.toPandas().sort_values("expression")
        model = ToxicityModel(held["expression"].to_numpy(), by_kind(held["weight"].to_numpy(), held["plain"].to_numpy(bool)), np.ones(2))
    rows = stored(differences(examples.where(part == 0), model), "toxicity_calibration")
    classes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(classes) == 2:
        line = LogisticRegression(maxIter=50, regParam=0.0).fit(rows.select("label", array_to_vector("value").alias("features")))
        model.slope, model.offset = line.coefficients.toArray(), float(line.intercept)
    else:  # nothing to compare with: the share of toxic examples decides
        known = sum(classes.values())
        share = (classes.get(1.0, 0) + 0.5) / (known + 1)
        model.slope, model.offset = np.full(2, 0.0 if known else 1.0), math.log(share / (1 - share))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Toxicity of every row of ``docs(doc_id, text, ...)``: ``doc_id, score`` from 0 to 1.

    A null text counts as empty; for an empty text only the boundary between
    the classes matters. Other columns are ignored.
    """
    found = differences(docs.select("doc_id", "text", F.lit(None).cast("double").alias("label")), model)
    plain, other = (F.col("value")[i] * float(slope) for i, slope in enumerate(model.slope))
    return found.select("doc_id", (1 / (1 + F.exp(-(plain + other + model.offset)))).alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out to check it."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    examples = labelled(docs, read_table(spark, data_dir, "labels").where(~held_out), "toxic")
    return score_toxicity(docs, fit(examples)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
