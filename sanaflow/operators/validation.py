"""Data-contract checks over a raw table.

Every check is a global aggregate. :func:`validation_report` fuses the
column checks into one aggregation and the duplicate check into a second, so
the report costs two scans however many rules the contract has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sanaflow.functions import is_missing, nan_to_null


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType))


def missing_cell(df: DataFrame, name: str) -> Column:
    """NULL, or NaN for floating columns."""
    return is_missing(name) if _is_floating(df, name) else F.col(name).isNull()


def check_schema(df: DataFrame, expected: list[str]) -> DataFrame:
    """One row: expected names absent from ``df``, names of ``df`` not expected
    (both in code-point order) and whether nothing is missing. No data is read."""
    present = set(df.columns)
    missing = sorted(set(expected) - present)
    extra = sorted(present - set(expected))
    schema = "missing_columns array<string>, extra_columns array<string>, passed boolean"
    return df.sparkSession.createDataFrame([(missing, extra, not missing)], schema)


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Null (or NaN) cells of each listed column present in ``df``.

    One row per column with a positive count, with the total repeated.
    """
    cols = [c for c in columns if c in df.columns]
    if not cols:
        return df.sparkSession.createDataFrame([], "column string, null_count bigint, total_nulls bigint")
    counts = df.agg(*[F.count_if(missing_cell(df, c)).alias(f"n{i}") for i, c in enumerate(cols)])
    total = sum((F.col(f"n{i}") for i in range(len(cols))), F.lit(0).cast("bigint"))
    rows = counts.select(
        total.alias("total_nulls"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("null_count"))
                           for i, c in enumerate(cols)])))
    return rows.where(F.col("null_count") > 0).select("column", "null_count", "total_nulls")


def missing_value_check(df: DataFrame, sentinel_column: str = "BMI", sentinel: float = 0.0) -> DataFrame:
    """Null cells over all columns, columns holding any, and sentinel values.

    One row: overall_missing, overall_missing_columns, the sentinel count
    (``bmi_zero_count`` for the survey preset) and passed.
    """
    per_col = [F.count_if(missing_cell(df, c)).alias(f"n{i}") for i, c in enumerate(df.columns)]
    zero = (F.count_if(F.col(sentinel_column) == F.lit(sentinel)) if sentinel_column in df.columns
            else F.lit(0).cast("bigint")).alias("zero")
    counts = df.agg(*per_col, zero)
    names = [f"n{i}" for i in range(len(df.columns))]
    total = sum((F.col(n) for n in names), F.lit(0).cast("bigint"))
    n_cols = sum((F.when(F.col(n) > 0, 1).otherwise(0) for n in names), F.lit(0))
    return counts.select(
        total.alias("overall_missing"),
        n_cols.cast("int").alias("overall_missing_columns"),
        F.col("zero").alias("bmi_zero_count"),
        ((total == 0) & (F.col("zero") == 0)).alias("passed"),
    )


def invalid_value(c: str, lo: float, hi: float) -> Column:
    """Outside [lo, hi] or missing."""
    return ~F.coalesce(nan_to_null(c).between(F.lit(lo), F.lit(hi)), F.lit(False))


def range_violations(df: DataFrame, ranges: dict[str, tuple[float, float]]) -> DataFrame:
    """For each column with invalid values: the range, observed min/max and the count."""
    cols = [c for c in ranges if c in df.columns]
    aggs = []
    for i, c in enumerate(cols):
        v = nan_to_null(c)
        lo, hi = ranges[c]
        aggs += [F.min(v).alias(f"mn{i}"), F.max(v).alias(f"mx{i}"),
                 F.count_if(invalid_value(c, lo, hi)).alias(f"bad{i}")]
    stats = df.agg(*aggs)
    rows = stats.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"),
                 F.lit(float(ranges[c][0])).alias("expected_min"),
                 F.lit(float(ranges[c][1])).alias("expected_max"),
                 F.col(f"mn{i}").cast("double").alias("actual_min"),
                 F.col(f"mx{i}").cast("double").alias("actual_max"),
                 F.col(f"bad{i}").alias("invalid_count"))
        for i, c in enumerate(cols)])))
    return rows.where(F.col("invalid_count") > 0)


def row_multiplicity(df: DataFrame) -> DataFrame:
    """Each distinct whole row with its number of occurrences (``_copies``).

    Grouping compares null with null and NaN with NaN as equal; the count is
    combined map-side before the shuffle.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def duplicate_summary(df: DataFrame) -> DataFrame:
    """One row: surplus copies, total rows, their percentage (2 places) and passed."""
    m = row_multiplicity(df).agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"))
    dup = (F.col("total_rows") - F.col("distinct_rows")).cast("bigint")
    pct = F.when(F.col("total_rows") > 0, F.round(F.lit(100.0) * dup / F.col("total_rows"), 2)).otherwise(F.lit(0.0))
    return m.select(dup.alias("duplicate_rows"), "total_rows", pct.alias("duplicate_percentage"),
                    (dup == 0).alias("passed"))


def surplus_copies(df: DataFrame, chunk: int = 100_000) -> DataFrame:
    """The surplus copies: c - 1 copies of each row that occurs c > 1 times.

    A row repeated very many times would make one task emit all its copies, so
    copies are first cut into chunks of at most ``chunk``, the chunks spread
    round-robin over partitions, and only then expanded.
    """
    cols = df.columns
    m = row_multiplicity(df).where(F.col("_copies") > 1)
    surplus = F.col("_copies") - 1
    n_chunks = F.ceil(surplus / F.lit(chunk)).cast("int")
    chunks = m.select(*cols, surplus.alias("_surplus"),
                      F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("_chunk"))
    chunks = chunks.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    size = F.least(F.lit(chunk).cast("bigint"), F.col("_surplus") - F.col("_chunk") * F.lit(chunk))
    return chunks.select(*cols, F.explode(F.sequence(F.lit(1).cast("bigint"), size)).alias("_k")).select(*cols)


def validation_report(df: DataFrame, expected: list[str], ranges: dict[str, tuple[float, float]],
                      sentinel_column: str = "BMI", sentinel: float = 0.0,
                      raise_on_failure: bool = False) -> tuple[DataFrame, DataFrame]:
    """Run the schema, null, missing, range and duplicate checks.

    Returns ``(df, report)`` with ``df`` unchanged and ``report`` holding one
    row per check (check, passed). With ``raise_on_failure`` a failed check
    raises; by default the report only informs.
    """
    present = [c for c in expected if c in df.columns]
    schema_ok = len(present) == len(expected)
    aggs = [F.count_if(missing_cell(df, c)).alias(f"e{i}") for i, c in enumerate(present)]
    aggs += [F.count_if(missing_cell(df, c)).alias(f"a{i}") for i, c in enumerate(df.columns)]
    zero = (F.count_if(F.col(sentinel_column) == F.lit(sentinel)) if sentinel_column in df.columns
            else F.lit(0).cast("bigint"))
    ranged = [c for c in present if c in ranges]
    aggs += [F.count_if(invalid_value(c, *ranges[c])).alias(f"r{i}") for i, c in enumerate(ranged)]
    aggs.append(zero.alias("zero"))
    counts = df.agg(*aggs)

    def total(prefix: str, n: int) -> Column:
        return sum((F.col(f"{prefix}{i}") for i in range(n)), F.lit(0).cast("bigint"))

    column_checks = counts.select(F.inline(F.array(
        F.struct(F.lit("schema").alias("check"), F.lit(schema_ok).alias("passed")),
        F.struct(F.lit("null_values").alias("check"), (total("e", len(present)) == 0).alias("passed")),
        F.struct(F.lit("missing_values").alias("check"),
                 ((total("a", len(df.columns)) == 0) & (F.col("zero") == 0)).alias("passed")),
        F.struct(F.lit("valid_ranges").alias("check"), (total("r", len(ranged)) == 0).alias("passed")),
    )))
    dups = duplicate_summary(df).select(F.lit("duplicates").alias("check"), F.col("passed"))
    report = column_checks.unionByName(dups)
    if raise_on_failure:
        failed = [r["check"] for r in report.where(~F.col("passed")).collect()]
        if failed:
            raise ValueError(f"validation failed: {', '.join(failed)}")
    return df, report
