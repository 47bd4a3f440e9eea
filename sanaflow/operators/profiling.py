"""Exploratory profiles of a table, each returned as a DataFrame.

Where a plot would be drawn, these operators return the table it draws.
Per-column statistics are computed in one aggregation over all columns;
frequency tables use an unpivot followed by a map-side-combined group-by, so
their shuffle carries only distinct values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sanaflow.functions import nan_to_null
from sanaflow.operators.quantiles import exact_quantiles
from sanaflow.operators.validation import missing_cell


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, simple type name, position, nulls (NaN included), rows."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(missing_cell(df, f.name)).alias(f"n{i}") for i, f in enumerate(fields)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.lit(i + 1).alias("position"),
                 F.col(f"n{i}").alias("null_count"),
                 F.col("_rows").alias("row_count"))
        for i, f in enumerate(fields)])))


def long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Unpivot ``columns`` to (column, value) pairs as doubles, dropping NULL and NaN."""
    data = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])
    return (data.unpivot([], columns, "column", "value")
            .where(F.col("value").isNotNull()))


def value_frequencies(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count of every non-null value of every listed column."""
    return long_values(df, columns).groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))


def data_dictionary(df: DataFrame, columns: list[str], kinds: dict[str, str],
                    ranges: dict[str, tuple[float, float]]) -> DataFrame:
    """Kind, valid range and observed min, max and cardinality of each column.

    The observed part is derived from the value-frequency table, whose size is
    the number of distinct values, so no distinct-count expansion is needed.
    """
    spark = df.sparkSession
    observed = (value_frequencies(df, columns).groupBy("column")
                .agg(F.min("value").alias("actual_min"), F.max("value").alias("actual_max"),
                     F.count(F.lit(1)).alias("distinct_values")))
    meta = spark.createDataFrame(
        [(c, kinds[c], float(ranges[c][0]), float(ranges[c][1]), i) for i, c in enumerate(columns)],
        "column string, kind string, expected_min double, expected_max double, _pos int")
    # The metadata has one row per listed column, so it is small by construction.
    return (F.broadcast(meta).join(observed, "column", "left").orderBy("_pos")
            .select("column", "kind", "expected_min", "expected_max", "actual_min", "actual_max",
                    "distinct_values"))


def _stats_row(df: DataFrame, columns: list[str]) -> dict:
    aggs = []
    for i, c in enumerate(columns):
        v = nan_to_null(F.col(c).cast("double"))
        aggs += [F.min(v).alias(f"mn{i}"), F.max(v).alias(f"mx{i}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"mn{i}"], row[f"mx{i}"]) for i, c in enumerate(columns)}


def equal_width_bin(v: Column, lo: float, hi: float, bins: int) -> Column:
    """Bin index of ``v`` for ``bins`` equal-width bins on [lo, hi], the last closed.

    The index is first estimated by division and then corrected against the
    edges ``lo + i * w`` themselves, so values on an edge always land in the
    bin that starts there.
    """
    if hi == lo:
        return F.lit(0)
    w = (hi - lo) / bins
    est = F.floor((v - F.lit(lo)) / F.lit(w)).cast("int")
    est = F.least(F.greatest(est, F.lit(0)), F.lit(bins - 1))
    edge = F.lit(lo) + est.cast("double") * F.lit(w)
    next_edge = F.lit(lo) + (est + 1).cast("double") * F.lit(w)
    fixed = (F.when(v < edge, est - 1)
             .when((est < bins - 1) & (v >= next_edge), est + 1)
             .otherwise(est))
    return F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1))


def histogram(df: DataFrame, columns: list[str], bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max per column, empty bins included.

    A constant column has one bin 0; a column without values has no rows.
    """
    spark = df.sparkSession
    stats = _stats_row(df, columns)
    cases = []
    grid = []
    for c in columns:
        lo, hi = stats[c]
        if lo is None:
            continue
        n = 1 if hi == lo else bins
        w = (hi - lo) / bins
        cases.append((c, equal_width_bin(F.col("value"), lo, hi, bins)))
        grid += [(c, i, lo + i * w, lo + (i + 1) * w) for i in range(n)]
    schema = "column string, bin int, lower double, upper double, count bigint"
    if not cases:
        return spark.createDataFrame([], schema)
    bin_expr = None
    for c, e in cases:
        bin_expr = F.when(F.col("column") == c, e) if bin_expr is None else bin_expr.when(F.col("column") == c, e)
    counts = (long_values(df, [c for c, _ in cases])
              .groupBy("column", bin_expr.alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    # The edge table has bins x columns rows, a size fixed by the parameters.
    edges = spark.createDataFrame(grid, "column string, bin int, lower double, upper double")
    return (F.broadcast(edges).join(counts, ["column", "bin"], "left")
            .select("column", "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def crosstab_counts(df: DataFrame, row: str, row_levels: list, col: str, col_levels: list) -> DataFrame:
    """Counts of every (row level, column level) cell, empty cells included, in one pass."""
    cells = [(r, c) for r in row_levels for c in col_levels]
    counts = df.agg(*[F.count_if((F.col(row) == F.lit(r)) & (F.col(col) == F.lit(c))).alias(f"c{i}")
                      for i, (r, c) in enumerate(cells)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(r).alias(row), F.lit(c).alias(col), F.col(f"c{i}").alias("count"))
        for i, (r, c) in enumerate(cells)])))


def conditional_rates(df: DataFrame, flags: list[str], label: str, hit_value: float) -> DataFrame:
    """For each flag, 100 x share of rows with ``label == hit_value`` where the flag
    is 1 (``yes_rate``) and where it is 0 (``no_rate``); NULL for an empty group."""
    hit = F.coalesce(nan_to_null(label) == F.lit(hit_value), F.lit(False))
    aggs = []
    for i, f in enumerate(flags):
        v = nan_to_null(f)
        aggs += [F.count_if(v == 1).alias(f"yn{i}"), F.count_if((v == 1) & hit).alias(f"yh{i}"),
                 F.count_if(v == 0).alias(f"nn{i}"), F.count_if((v == 0) & hit).alias(f"nh{i}")]
    counts = df.agg(*aggs)

    def rate(h: str, n: str) -> Column:
        return F.when(F.col(n) > 0, F.lit(100.0) * F.col(h) / F.col(n))

    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), rate(f"yh{i}", f"yn{i}").alias("yes_rate"),
                 rate(f"nh{i}", f"nn{i}").alias("no_rate"))
        for i, f in enumerate(flags)])))


def class_density(df: DataFrame, columns: list[str], label: str, classes: list[int],
                  points: int = 200) -> DataFrame:
    """Gaussian kernel density per column and class on an evenly spaced grid.

    Bandwidth h = s n^(-1/5) (Scott's rule, s the sample deviation); the grid runs
    from min - 3h to max + 3h. Values are first reduced to (value, count) pairs,
    so the grid join multiplies distinct values, not rows, by the grid size.
    Groups with fewer than two values or zero spread give no rows.
    """
    lab = nan_to_null(label)
    data = df.select(lab.alias("_class"), *[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])
    data = data.where(F.col("_class").isin([float(c) for c in classes]))
    long = (data.unpivot(["_class"], columns, "column", "value").where(F.col("value").isNotNull()))
    weights = long.groupBy("column", "_class", "value").agg(F.count(F.lit(1)).alias("w"))
    stats = (weights.groupBy("column", "_class").agg(
        F.sum("w").alias("n"),
        F.sum(F.col("w") * F.col("value")).alias("s1"),
        F.sum(F.col("w") * F.col("value") * F.col("value")).alias("s2"),
        F.min("value").alias("lo"), F.max("value").alias("hi")))
    mean = F.col("s1") / F.col("n")
    var = (F.col("s2") - F.col("n") * mean * mean) / (F.col("n") - 1)
    stats = (stats.where((F.col("n") >= 2) & (F.col("lo") < F.col("hi")))
             .withColumn("sd", F.sqrt(F.greatest(var, F.lit(0.0))))
             .where(F.col("sd") > 0)
             .withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))))
    grid = stats.select(
        "column", "_class", "n", "h",
        F.posexplode(F.sequence(F.lit(0), F.lit(points - 1))).alias("_i", "point"))
    start = F.col("lo") - 3 * F.col("h")
    stop = F.col("hi") + 3 * F.col("h")
    grid = (grid.join(stats.select("column", "_class", "lo", "hi"), ["column", "_class"])
            .withColumn("x", start + (stop - start) * F.col("point") / F.lit(points - 1))
            .select("column", "_class", "n", "h", "point", "x"))
    # The grid holds points x columns x classes rows, a size fixed by the parameters.
    z = (F.col("x") - F.col("value")) / F.col("h")
    phi = F.exp(F.lit(-0.5) * z * z) / F.lit(math.sqrt(2 * math.pi))
    dens = (weights.join(F.broadcast(grid), ["column", "_class"])
            .groupBy("column", "_class", "point", "x", "n", "h")
            .agg(F.sum(F.col("w") * phi).alias("_s")))
    return dens.select("column", F.col("_class").cast("int").alias("class"), "point", "x",
                       (F.col("_s") / (F.col("n") * F.col("h"))).alias("density"))


def min_and_quantile(df: DataFrame, columns: list[str], p: float = 0.99) -> DataFrame:
    """Minimum and the p-quantile (linear interpolation) of each column."""
    high = {c: q and q[0] for c, q in exact_quantiles(df, columns, [p]).items()}
    stats = df.agg(*[F.min(nan_to_null(F.col(c).cast("double"))).alias(f"mn{i}") for i, c in enumerate(columns)])
    return stats.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"mn{i}").alias("min_value"), F.lit(high[c]).cast("double").alias("p99"))
        for i, c in enumerate(columns)])))


def outlier_report(df: DataFrame, columns: list[str], k: float = 1.5) -> DataFrame:
    """Tukey fences (no floor) and the count of values strictly outside, per column."""
    q = exact_quantiles(df, columns, [0.25, 0.75])
    parts = []
    for c in columns:
        v = nan_to_null(F.col(c).cast("double"))
        if q[c] is None:
            parts.append((c, None, None, None, None, F.lit(0).cast("bigint")))
            continue
        q1, q3 = q[c]
        lo, hi = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
        parts.append((c, q1, q3, lo, hi, F.count_if((v < lo) | (v > hi))))
    counts = df.agg(*[p[5].alias(f"o{i}") for i, p in enumerate(parts)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(q1).cast("double").alias("q1"),
                 F.lit(q3).cast("double").alias("q3"), F.lit(lo).cast("double").alias("lower"),
                 F.lit(hi).cast("double").alias("upper"), F.col(f"o{i}").alias("outliers"))
        for i, (c, q1, q3, lo, hi, _) in enumerate(parts)])))


def box_stats(df: DataFrame, columns: list[str], k: float = 1.5) -> DataFrame:
    """Quartiles, whisker ends (extreme values inside the fences) and flier counts."""
    q = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    aggs, meta = [], []
    for i, c in enumerate(columns):
        v = nan_to_null(F.col(c).cast("double"))
        if q[c] is None:
            meta.append((c, None, None, None))
            aggs += [F.lit(None).cast("double").alias(f"wl{i}"), F.lit(None).cast("double").alias(f"wh{i}"),
                     F.lit(0).cast("bigint").alias(f"f{i}")]
            continue
        q1, med, q3 = q[c]
        lo, hi = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
        meta.append((c, q1, med, q3))
        aggs += [F.min(F.when(v >= lo, v)).alias(f"wl{i}"), F.max(F.when(v <= hi, v)).alias(f"wh{i}"),
                 F.count_if((v < lo) | (v > hi)).alias(f"f{i}")]
    stats = df.agg(*aggs)
    return stats.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(q1).cast("double").alias("q1"),
                 F.lit(med).cast("double").alias("median"), F.lit(q3).cast("double").alias("q3"),
                 F.col(f"wl{i}").alias("whisker_low"), F.col(f"wh{i}").alias("whisker_high"),
                 F.col(f"f{i}").alias("fliers"))
        for i, (c, q1, med, q3) in enumerate(meta)])))


def approx_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                     relative_error: float = 0.001) -> DataFrame:
    """Quantiles from a mergeable sketch (Greenwald-Khanna), rank error below
    ``relative_error`` x n, for inputs too large to sort."""
    accuracy = int(math.ceil(1.0 / relative_error)) * 10
    stats = df.agg(*[F.percentile_approx(nan_to_null(F.col(c).cast("double")), probs, accuracy).alias(f"q{i}")
                     for i, c in enumerate(columns)])
    return stats.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(float(p)).alias("p"), F.col(f"q{i}")[j].alias("value"))
        for i, c in enumerate(columns) for j, p in enumerate(probs)])))


def _comoment_partials(columns: list[str]):
    """Per-partition pairwise-complete sums for every ordered column pair.

    For pair (i, j) only rows where both values are present count: n, the sums
    of x_i and x_j, of their squares and of their product. The matrices come
    from a few matrix products per Arrow batch.
    """
    import numpy as np
    import pandas as pd

    k = len(columns)
    ii, jj = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")

    def partials(batches):
        acc = np.zeros((6, k, k))
        low, high = np.full((k, k), np.inf), np.full((k, k), -np.inf)
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype="float64", na_value=np.nan)
            m = (~np.isnan(x)).astype("float64")
            x0 = np.where(m > 0, x, 0.0)
            acc[0] += m.T @ m
            acc[1] += x0.T @ m
            acc[2] += m.T @ x0
            acc[3] += (x0 * x0).T @ m
            acc[4] += m.T @ (x0 * x0)
            acc[5] += x0.T @ x0
            for j in range(k):
                own = m[:, j:j + 1] * m > 0
                low[:, j] = np.minimum(low[:, j], np.where(own, x, np.inf).min(axis=0, initial=np.inf))
                high[:, j] = np.maximum(high[:, j], np.where(own, x, -np.inf).max(axis=0, initial=-np.inf))
        yield pd.DataFrame({
            "i": ii.ravel().astype("int32"), "j": jj.ravel().astype("int32"),
            "n": acc[0].ravel(), "sx": acc[1].ravel(), "sy": acc[2].ravel(),
            "sxx": acc[3].ravel(), "syy": acc[4].ravel(), "sxy": acc[5].ravel(),
            "lx": low.ravel(), "hx": high.ravel(), "ly": low.T.ravel(), "hy": high.T.ravel()})

    return partials


_PARTIAL_SCHEMA = ("i int, j int, n double, sx double, sy double, sxx double, syy double, sxy double, "
                   "lx double, hx double, ly double, hy double")


def pairwise_correlation(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair on rows where both are present.

    Each partition reduces its rows to pairwise-complete co-moment sums (a
    fixed k x k table, computed with NumPy on Arrow batches); the shuffle then
    carries k x k rows per partition, not data rows. NULL when fewer than two
    rows qualify or either side is constant on them; 1 on the diagonal.
    """
    data = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])
    # Moving a column changes no correlation. Around its mean, sums of squares keep their digits.
    means = data.agg(*[F.avg(c).alias(c) for c in columns]).first()
    data = data.select(*[(F.col(c) - F.lit(means[c] or 0.0)).alias(c) for c in columns])
    sums = (data.mapInPandas(_comoment_partials(columns), _PARTIAL_SCHEMA)
            .groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ["n", "sx", "sy", "sxx", "syy", "sxy"]],
                                    *[F.min(c).alias(c) for c in ["lx", "ly"]],
                                    *[F.max(c).alias(c) for c in ["hx", "hy"]]))
    n, sx, sy = F.col("n"), F.col("sx"), F.col("sy")
    vx = n * F.col("sxx") - sx * sx
    vy = n * F.col("syy") - sy * sy
    cov = n * F.col("sxy") - sx * sy
    # A constant side is told by its range: rounding can leave its variance above 0.
    x_varies, y_varies = (vx > 0) & (F.col("lx") < F.col("hx")), (vy > 0) & (F.col("ly") < F.col("hy"))
    corr = F.when((n >= 2) & x_varies & y_varies, cov / F.sqrt(vx * vy))
    # least/greatest skip NULLs, so the clamp to [-1, 1] is guarded.
    clamped = F.when(corr.isNotNull(), F.least(F.greatest(corr, F.lit(-1.0)), F.lit(1.0)))
    corr = F.when(F.col("i") == F.col("j"), F.when((n >= 2) & x_varies, F.lit(1.0))).otherwise(clamped)
    # One row per pair of columns, also for a table without rows; both sides are small by construction.
    pairs = df.sparkSession.createDataFrame(
        [(i, j, a, b) for i, a in enumerate(columns) for j, b in enumerate(columns)],
        "i int, j int, column_a string, column_b string")
    out = (pairs.join(F.broadcast(sums), ["i", "j"], "left")
           .select("column_a", "column_b", corr.alias("correlation"), "i", "j"))
    return out.orderBy("i", "j").drop("i", "j")


def target_correlations(df: DataFrame, columns: list[str], target: str) -> DataFrame:
    """Correlation of each column with ``target``, ranked from most positive.

    Ties rank by column name in code-point order and NULLs come last. The
    ranking runs over one row per column, a fixed, small input.
    """
    rows = (pairwise_correlation(df.select(*columns), columns)
            .where(F.col("column_b") == target)
            .select(F.col("column_a").alias("column"), "correlation"))
    # Collation-independent ordering: compare names as bytes (code points).
    w = _small_window().orderBy(F.col("correlation").desc_nulls_last(), F.col("column").cast("binary"))
    return rows.withColumn("rank", F.row_number().over(w).cast("int"))


def _small_window():
    """A window over a small, bounded result (one row per column)."""
    return Window.partitionBy(F.lit(0))

