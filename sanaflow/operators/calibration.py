"""Calibration of probabilities against what was observed.

Isotonic regression replaces every score by the observed share of positives
around it, never falling as the score rises, with the least squared error.
Neighbouring scores whose shares are out of order are pooled, and the order in
which they are pooled does not matter. So ranges of scores are pooled by tasks
of their own, and what they leave is pooled once more for each group.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanaflow.operators.ranking import ROWS_PER_BUCKET, range_buckets


def pools(rows: Iterable[int], positives: Iterable[int]) -> list[tuple[int, int, int]]:
    """Pool neighbours until the share of positives rises: (entries, rows, positives) of each pool."""
    found: list[tuple[int, int, int]] = []
    for n, p in zip(rows, positives):
        entries = 1
        while found and found[-1][2] * n >= p * found[-1][1]:
            before = found.pop()
            entries, n, p = entries + before[0], n + before[1], p + before[2]
        found.append((entries, n, p))
    return found


def isotonic(df: DataFrame, group: str, y: str, score: str, rows_per_task: int = ROWS_PER_BUCKET) -> DataFrame:
    """Calibrate ``score`` on the binary truth ``y``, each ``group`` by itself.

    Returns ``group, score, rows, positives, calibrated`` for every distinct
    score. Rows without a score or a truth are left out. The pools of n rows
    number at most about n^(2/3), as each has a share of its own, so those of a
    group fit into one task.
    """
    known = df.where(F.col(score).isNotNull() & ~F.isnan(score) & F.col(y).isNotNull())
    counts = known.groupBy(group, score).agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(y) == 1).alias("positives"))
    key, value = (f"`{c}` {counts.schema[c].dataType.simpleString()}" for c in (group, score))

    def pool_range(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(score, ignore_index=True)
        sizes = [entries for entries, _, _ in pools(part["rows"].tolist(), part["positives"].tolist())]
        first = pd.Series(sizes).cumsum() - sizes
        return part.assign(pool=part[score].to_numpy()[first.repeat(sizes)])[[group, score, "rows", "positives", "pool"]]

    def pool_group(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("pool", ignore_index=True)
        shares = [p / n for entries, n, p in pools(part["rows"].tolist(), part["positives"].tolist()) for _ in range(entries)]
        return part.assign(calibrated=shares)[[group, "pool", "calibrated"]]

    ranges = range_buckets(counts, score, 1 + counts.count() // rows_per_task)
    pooled = ranges.groupBy(group, "_bucket").applyInPandas(pool_range, f"{key}, {value}, rows long, positives long, pool double")
    sums = pooled.groupBy(group, "pool").agg(F.sum("rows").alias("rows"), F.sum("positives").alias("positives"))
    shares = sums.groupBy(group).applyInPandas(pool_group, f"{key}, pool double, calibrated double")
    return pooled.join(shares, [group, "pool"]).select(group, score, "rows", "positives", "calibrated")
