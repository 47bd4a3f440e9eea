"""Classifier evaluation over any table of labels and scores.

Metrics are computed from per-group confusion counts (one map-side-combined
aggregation), so they never need the scored rows on one machine. The exact
AUC and the threshold sweeps first reduce rows to (score, positives,
negatives) and then use running sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sanaflow.operators.ranking import prefix_sums


def _div0(num: Column, den: Column) -> Column:
    """num / den, 0 when the denominator is 0."""
    return F.when(den != 0, num.cast("double") / den).otherwise(F.lit(0.0))


def confusion_counts(df: DataFrame, group_cols: list[str], y: str = "y", pred: str = "pred") -> DataFrame:
    """Per group: tn, fp, fn, tp of a binary truth ``y`` and prediction ``pred``."""
    yc, pc = F.col(y), F.col(pred)
    return df.groupBy(*group_cols).agg(
        F.count_if((yc == 0) & (pc == 0)).alias("tn"), F.count_if((yc == 0) & (pc == 1)).alias("fp"),
        F.count_if((yc == 1) & (pc == 0)).alias("fn"), F.count_if((yc == 1) & (pc == 1)).alias("tp"))


def confusion_matrix(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Four rows per group (actual, predicted, count), empty cells included."""
    cells = [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
    return counts.select(*group_cols, F.inline(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(c).alias("count"))
        for a, p, c in cells])))


def class_metrics(tp: Column, fp: Column, fn: Column) -> tuple[Column, Column, Column]:
    """Precision, recall and F1 of one class; 0 where a denominator is 0.

    F1 is computed as 2tp / (2tp + fp + fn), the same value as the harmonic
    mean of precision and recall but with a single rounding.
    """
    return _div0(tp, tp + fp), _div0(tp, tp + fn), _div0(2 * tp, 2 * tp + fp + fn)


def class_report(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Precision, recall, F1 and support per class 0 and 1 and group."""
    tn, fp, fn, tp = (F.col(c) for c in ["tn", "fp", "fn", "tp"])
    p1, r1, f1 = class_metrics(tp, fp, fn)
    p0, r0, f0 = class_metrics(tn, fn, fp)
    return counts.select(*group_cols, F.inline(F.array(
        F.struct(F.lit(0).alias("class"), p0.alias("precision"), r0.alias("recall"), f0.alias("f1"),
                 (tn + fp).alias("support")),
        F.struct(F.lit(1).alias("class"), p1.alias("precision"), r1.alias("recall"), f1.alias("f1"),
                 (tp + fn).alias("support")))))


def summary_columns_of(tn: Column, fp: Column, fn: Column, tp: Column) -> dict[str, Column]:
    """Accuracy and averaged class metrics from confusion counts."""
    n = tn + fp + fn + tp
    s0, s1 = tn + fp, tp + fn
    p1, r1, f1 = class_metrics(tp, fp, fn)
    p0, r0, f0 = class_metrics(tn, fn, fp)

    def weighted(a: Column, b: Column) -> Column:
        return _div0(a * s0 + b * s1, n)

    return {
        "n": n,
        "accuracy": _div0(tn + tp, n),
        "precision_weighted": weighted(p0, p1),
        "recall_weighted": weighted(r0, r1),
        "f1_weighted": weighted(f0, f1),
        "recall_macro": (r0 + r1) / 2,
        "f1_macro": (f0 + f1) / 2,
        "precision_1": p1, "recall_1": r1, "f1_1": f1,
    }


def summary_columns() -> dict[str, Column]:
    """:func:`summary_columns_of` over columns named tn, fp, fn, tp."""
    return summary_columns_of(*(F.col(c) for c in ["tn", "fp", "fn", "tp"]))


def summary_metrics(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    m = summary_columns()
    names = ["accuracy", "precision_weighted", "recall_weighted", "f1_weighted", "recall_macro", "f1_macro"]
    return counts.select(*group_cols, *[m[k].alias(k) for k in names])


def roc_auc(df: DataFrame, group_cols: list[str], y: str, score: str, out: str = "auc") -> DataFrame:
    """Exact ROC AUC per group: the share of (positive, negative) pairs ranked
    correctly, ties counting one half. NULL when a group lacks a class.

    Rows are reduced to one per (group, score); each positive score then needs
    only the number of negatives strictly below it, an exclusive running sum.
    """
    by_score = (df.where(F.col(score).isNotNull() & F.col(y).isNotNull())
                .groupBy(*group_cols, F.col(score).alias("_s"))
                .agg(F.count_if(F.col(y) == 1).alias("_pos"), F.count_if(F.col(y) == 0).alias("_neg")))
    run = prefix_sums(by_score, group_cols, ["_s"], {"_neg": "_neg_below"})
    contrib = F.col("_pos") * (F.col("_neg_below") + 0.5 * F.col("_neg"))
    agg = run.groupBy(*group_cols).agg(F.sum(contrib).alias("_c"), F.sum("_pos").alias("_p"),
                                       F.sum("_neg").alias("_n"))
    return agg.select(*group_cols, F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                                          F.col("_c") / (F.col("_p") * F.col("_n"))).alias(out))


def grid_cell(score: Column, lo: int, hi: int, scale: int) -> Column:
    """Index of the largest grid value ``i / scale`` (lo <= i <= hi) not above
    ``score``; ``lo - 1`` below the grid. Estimated by multiplication, then
    corrected against ``i / scale`` itself so edges are exact."""
    est = F.floor(score * scale).cast("int")
    est = F.when(score < F.lit(est.cast("double")) / scale, est - 1).otherwise(est)
    est = F.when(score >= (est + 1).cast("double") / scale, est + 1).otherwise(est)
    return F.least(F.greatest(est, F.lit(lo - 1)), F.lit(hi))


def threshold_sweep(df: DataFrame, group_cols: list[str], y: str, score: str,
                    lo: int, hi: int, step: int, scale: int) -> DataFrame:
    """Confusion counts at every threshold t = g / scale, g = lo, lo + step, ..., hi,
    predicting positive when score >= t, from one aggregation.

    Rows are first counted per group and grid cell (at most one per grid
    value); each cell then adds its counts to the thresholds at or below it.
    Returns the group columns, ``t``, tp, fp and fn.
    """
    cells = (df.where(F.col(score).isNotNull() & F.col(y).isNotNull())
             .withColumn("_cell", grid_cell(F.col(score), lo, hi, scale))
             .groupBy(*group_cols, "_cell")
             .agg(F.count_if(F.col(y) == 1).alias("_pos"), F.count_if(F.col(y) == 0).alias("_neg")))
    totals = cells.groupBy(*group_cols).agg(F.sum("_pos").alias("_P"))
    at = (cells.where(F.col("_cell") >= lo)
          .select(*group_cols, "_pos", "_neg",
                  F.explode(F.sequence(F.lit(lo), F.col("_cell"), F.lit(step))).alias("_g"))
          .groupBy(*group_cols, "_g").agg(F.sum("_pos").alias("tp"), F.sum("_neg").alias("fp")))
    grid = [F.lit(g) for g in range(lo, hi + 1, step)]
    full = (totals.select(*group_cols, "_P", F.explode(F.array(*grid)).alias("_g"))
            .join(at, group_cols + ["_g"], "left"))
    tp = F.coalesce(F.col("tp"), F.lit(0))
    fp = F.coalesce(F.col("fp"), F.lit(0))
    return full.select(*group_cols, (F.col("_g") / F.lit(float(scale))).alias("t"),
                       tp.alias("tp"), fp.alias("fp"), (F.col("_P") - tp).alias("fn"))


def best_threshold(sweep: DataFrame, group_cols: list[str], min_precision: float | None = None,
                   default: float = 0.5) -> DataFrame:
    """Per group, the threshold with the greatest F1, the smallest on ties.

    With ``min_precision``, thresholds whose precision is lower (0 when nothing
    is predicted) are skipped. When no threshold has F1 above 0 the result is
    ``default`` with F1 0.
    """
    prec, _, f1 = class_metrics(F.col("tp"), F.col("fp"), F.col("fn"))
    f1 = f1 if min_precision is None else F.when(prec >= F.lit(min_precision), f1).otherwise(F.lit(0.0))
    best = sweep.groupBy(*group_cols).agg(F.max(F.struct(f1.alias("f1"), (-F.col("t")).alias("neg_t"))).alias("_b"))
    ok = F.col("_b.f1") > 0
    return best.select(*group_cols,
                       F.when(ok, -F.col("_b.neg_t")).otherwise(F.lit(default)).alias("threshold"),
                       F.when(ok, F.col("_b.f1")).otherwise(F.lit(0.0)).alias("f1"))


def adjusted_argmax(probs: Column, cuts: dict[int, float], n_classes: int) -> Column:
    """Class with the greatest adjusted score: p / cut when p >= cut, else p.
    The smallest class wins ties."""
    adj = []
    for c in range(n_classes):
        p = probs[c]
        if c in cuts:
            p = F.when(p >= F.lit(cuts[c]), p / F.lit(cuts[c])).otherwise(p)
        adj.append(p)
    arr = F.array(*adj)
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")
