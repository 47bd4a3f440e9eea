"""Distributed ranking, prefix sums and seeded stratified sampling.

A window ordered over a whole table (or over one class of a two-class label)
runs in a single task. These operators cut the order into ranges first:
per-range totals are small, their running offsets are computed on that small
table, and the fine-grained running sums run within each range in parallel.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Rows per range bucket aimed at by the two-level ranking.
ROWS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 100_000
# A split counts each class in 2 ** SPLIT_BITS ranges of the hash.
SPLIT_BITS = 12


def seeded_hash(seed: int, *keys) -> Column:
    """A repeatable pseudo-random 32-bit integer per key: the first 8 hex digits
    of md5("seed:key"). It depends only on the key, never on partitioning."""
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]
    text = F.concat_ws(":", *parts)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def _bucket_count(n_rows: int) -> int:
    return max(1, min(MAX_BUCKETS, math.ceil(n_rows / ROWS_PER_BUCKET)))


def range_buckets(df: DataFrame, column: str, n_buckets: int, out: str = "_bucket",
                  bounds: list[float] | None = None) -> DataFrame:
    """Assign ``out`` = range bucket of a numeric ``column``.

    Bounds are approximate quantiles of the column (a sketch; at most
    ``n_buckets`` numbers reach the driver) unless given.
    """
    if n_buckets <= 1:
        return df.withColumn(out, F.lit(0.0))
    if bounds is None:
        probs = [i / n_buckets for i in range(1, n_buckets)]
        bounds = df.approxQuantile(column, probs, 1.0 / (4 * n_buckets))
    splits = [-math.inf] + sorted(set(float(b) for b in bounds)) + [math.inf]
    if len(splits) < 3:
        return df.withColumn(out, F.lit(0.0))
    tmp = "_bucket_in"
    b = Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep")
    return b.transform(df.withColumn(tmp, F.col(column).cast("double"))).drop(tmp)


def prefix_sums(df: DataFrame, group_cols: list[str], order_cols: list[str], values: dict[str, str],
                n_buckets: int | None = None, bounds: list[float] | None = None) -> DataFrame:
    """Exclusive running sums of value columns within each group, in order.

    ``values`` maps each value column to its output column: the sum over the
    rows of the same group that come strictly earlier by ``order_cols``. The
    order columns must make rows unique within a group; the first one must be
    numeric, and it decides the range buckets.
    """
    if n_buckets is None:
        n_buckets = _bucket_count(df.count()) if bounds is None else len(bounds) + 1
    data = range_buckets(df, order_cols[0], n_buckets, bounds=bounds)
    keys = group_cols + ["_bucket"]
    totals = data.groupBy(*keys).agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    w_bucket = (Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))) \
        .orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per group and bucket: small, so its window is cheap.
    offsets = totals.select(*keys, *[F.coalesce(F.sum(f"_t_{v}").over(w_bucket), F.lit(0)).alias(f"_o_{v}")
                                     for v in values])
    data = data.join(offsets, keys)
    w_row = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    out = data.select(*df.columns, *[
        (F.col(f"_o_{v}") + F.coalesce(F.sum(v).over(w_row), F.lit(0))).alias(o) for v, o in values.items()])
    return out


def dense_row_number(df: DataFrame, order_col: str, out: str, group_cols: list[str] | None = None,
                     tiebreak: list[str] | None = None, bounds: list[float] | None = None,
                     n_buckets: int | None = None) -> DataFrame:
    """Number rows 1..n within each group by ``order_col`` (then ``tiebreak``),
    without gaps or repeats, independently of partitioning."""
    group_cols = group_cols or []
    order = [order_col] + (tiebreak or [])
    ones = df.withColumn("_one", F.lit(1).cast("long"))
    ranked = prefix_sums(ones, group_cols, order, {"_one": "_before"}, n_buckets=n_buckets, bounds=bounds)
    return ranked.withColumn(out, F.col("_before") + 1).drop("_one", "_before")


def hash_bounds(n_buckets: int) -> list[float]:
    """Even range bounds for a 32-bit :func:`seeded_hash` (no sketch needed)."""
    return [i * (2 ** 32) / n_buckets for i in range(1, n_buckets)]


def class_counts(df: DataFrame, label: str, max_classes: int = 10_000) -> dict:
    rows = df.groupBy(label).count().limit(max_classes + 1).collect()
    if len(rows) > max_classes:
        raise ValueError(f"{label} has more than {max_classes} classes")
    return {r[label]: r["count"] for r in rows}


def proportional_quotas(counts: dict, total: int) -> dict:
    """Share ``total`` among classes in proportion to ``counts``: floors first,
    the rest to the largest fractional parts, ties to the smaller class."""
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    exact = {c: total * k / n for c, k in counts.items()}
    quota = {c: int(math.floor(v)) for c, v in exact.items()}
    rest = total - sum(quota.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - quota[c]), c))
    for c in order[:rest]:
        quota[c] += 1
    return quota


def rank_within_class(df: DataFrame, label: str, key: str, seed: int, out: str) -> DataFrame:
    """Seeded random rank 1..n_c of each row within its class."""
    n = df.count()
    nb = _bucket_count(n)
    hashed = df.withColumn("_h", seeded_hash(seed, key))
    ranked = dense_row_number(hashed, "_h", out, group_cols=[label], tiebreak=[key],
                              bounds=hash_bounds(nb) if nb > 1 else [], n_buckets=nb)
    return ranked.drop("_h")


def stratified_split(df: DataFrame, label: str, key: str, test_size: float = 0.2, seed: int = 42,
                     out: str = "split") -> DataFrame:
    """Seeded train/test split with exact per-class test counts.

    The test set has ceil(test_size x n) rows shared among classes by
    :func:`proportional_quotas`; within a class the rows with the smallest
    seeded hash go to test. Counts per range of the hash show in which range a
    class reaches its quota. Only the rows of that range are ranked; the others
    are placed by their hash and stay where they are.
    """
    counts = class_counts(df, label)
    total = math.ceil(test_size * sum(counts.values()) - 1e-9)
    quota = F.lit(0)
    for c, q in proportional_quotas(counts, total).items():
        quota = F.when(F.col(label) == F.lit(c), F.lit(q)).otherwise(quota)
    hashed = df.withColumn("_h", seeded_hash(seed, key))
    hash_range = F.shiftright("_h", 32 - SPLIT_BITS)
    earlier = Window.partitionBy(label).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = hashed.groupBy(label, hash_range.alias("_range")).count().withColumn("_before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    left = (quota - F.col("_before")).alias("_left")
    last, rest = F.lit(-1), F.lit(0)
    for c, at, n in ranges.select(label, "_range", left, "count").where("_left BETWEEN 1 AND count").drop("count").collect():
        last = F.when(F.col(label) == F.lit(c), F.lit(at)).otherwise(last)
        rest = F.when(F.col(label) == F.lit(c), F.lit(n)).otherwise(rest)
    placed = hashed.where(hash_range != last).withColumn(out, F.when(hash_range < last, "test").otherwise("train"))
    rank = F.row_number().over(Window.partitionBy(label).orderBy("_h", key))
    ranked = hashed.where(hash_range == last).withColumn("_rank", rank)
    ranked = ranked.withColumn(out, F.when(F.col("_rank") <= rest, "test").otherwise("train")).drop("_rank")
    return placed.unionByName(ranked).drop("_h")


def stratified_folds(df: DataFrame, label: str, key: str, k: int = 5, seed: int = 42,
                     out: str = "fold") -> DataFrame:
    """Assign folds 0..k-1 so that within each class fold sizes differ by at most one."""
    ranked = rank_within_class(df, label, key, seed + 1, "_rank")
    return ranked.withColumn(out, ((F.col("_rank") - 1) % k).cast("int")).drop("_rank")
