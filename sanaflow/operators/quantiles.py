"""Exact quantiles in bounded memory.

Spark's ``percentile`` keeps every distinct value of a column in one buffer. That
suits answers and codes, but not measurements of which every row has its own.
Columns with more distinct values than ``MOST_VALUES`` are narrowed first: a
sketch brackets the wanted ranks, counting shows what lies below, and the search
goes on inside the bracket until few values are left.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sanaflow.functions import nan_to_null

MOST_VALUES = 500_000
ACCURACY = 10_000  # of the sketch: ranks are off by no more than a share of 1 / ACCURACY


def number(column: str) -> Column:
    return nan_to_null(F.col(column).cast("double"))


def values_at(values: DataFrame, first: int, last: int) -> tuple[float, float]:
    """The values at two neighbouring ranks, counted from 0, of the column ``v``."""
    size = values.count()
    while values.agg(F.approx_count_distinct("v")).first()[0] > MOST_VALUES:
        around = [max(0.0, first / size - 3 / ACCURACY), min(1.0, last / size + 3 / ACCURACY)]
        least, low, high, most = values.agg(F.min("v"), *[F.percentile_approx("v", p, ACCURACY) for p in around], F.max("v")).first()
        below, through = values.agg(F.count_if(F.col("v") < low), F.count_if(F.col("v") <= high)).first()
        if first < below:  # the sketch was off; keep this side
            low, below = least, 0
        if last >= through:
            high, through = most, size
        values = values.where(F.col("v").between(low, high))
        first, last, size = first - below, last - below, through - below
    counts = values.groupBy("v").count().orderBy("v").collect()
    ends = list(itertools.accumulate(r["count"] for r in counts))
    at = lambda rank: next(r["v"] for r, end in zip(counts, ends) if end > rank)
    return at(first), at(last)


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> dict[str, list[float] | None]:
    """Linearly interpolated quantiles at p(n - 1) of each column's values, null and NaN left out; None without any."""
    sizes = df.agg(*[f(number(c)) for c in columns for f in (F.approx_count_distinct, F.count)]).first()
    distinct, counts = dict(zip(columns, sizes[::2])), dict(zip(columns, sizes[1::2]))
    few = [c for c in columns if distinct[c] <= MOST_VALUES]
    found = dict(zip(few, df.agg(*[F.percentile(number(c), probs) for c in few]).first())) if few else {}
    for column in columns:
        if column not in found:
            found[column] = []
            for p in probs:
                rank = p * (counts[column] - 1)
                first = int(rank)
                low, high = values_at(df.select(number(column).alias("v")).where("v IS NOT NULL"), first, min(first + 1, counts[column] - 1))
                found[column].append(low + (rank - first) * (high - low))
    return found
