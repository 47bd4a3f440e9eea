"""Cleaning: copies, missing-value sentinels, median imputation, outlier capping.

Fitted values (a median, two quartiles, two fences) are single numbers; they
are computed with exact, interpolating aggregates and returned to the caller
so they can be stored with a model and applied again to new data.
"""

from __future__ import annotations

from dataclasses import dataclass, asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanaflow.functions import nan_to_null
from sanaflow.operators.quantiles import exact_quantiles
from sanaflow.schema import BMI_FLOOR, BMI_SENTINEL, LOW_INFORMATION
from sanaflow.session import cut_lineage


def drop_copies(df: DataFrame, key: str | None = None) -> DataFrame:
    """Collapse exact copies to one row.

    Without ``key`` whole rows are compared (null equals null, NaN equals
    NaN). When the data guarantees that rows sharing ``key`` are copies, the
    key alone is compared, which lets Spark prune unused columns before the
    shuffle. Either way the aggregate is combined map-side, so a large group
    of copies never reaches one task whole.
    """
    if key is None:
        return df.dropDuplicates()
    return df.dropDuplicates([key])


def coerce_missing(df: DataFrame, column: str, sentinel: float | None = BMI_SENTINEL) -> DataFrame:
    """Unparsable values, NaN and the sentinel become NULL in ``column``."""
    c = F.col(column).try_cast("double")
    c = nan_to_null(c)
    if sentinel is not None:
        c = F.when(c != F.lit(sentinel), c)
    return df.withColumn(column, c)


def fit_median(df: DataFrame, column: str) -> float | None:
    """Exact median of the non-null values (mean of the middle two for even n)."""
    middle = exact_quantiles(df, [column], [0.5])[column]
    return middle and middle[0]


def impute(df: DataFrame, column: str, value: float | None) -> DataFrame:
    """Fill NULLs of ``column`` with ``value``."""
    if value is None:
        return df
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(float(value))))


@dataclass
class Fences:
    q1: float | None
    q3: float | None
    lower: float | None
    upper: float | None


def fit_fences(df: DataFrame, column: str, floor: float | None = None, k: float = 1.5) -> Fences:
    """Tukey fences from linearly interpolated quartiles, with an optional floor.

    If the floor lies above the upper fence the two bounds are put in order.
    """
    quartiles = exact_quantiles(df, [column], [0.25, 0.75])[column]
    if quartiles is None:
        return Fences(None, None, None, None)
    q1, q3 = quartiles
    iqr = q3 - q1
    lower, upper = q1 - k * iqr, q3 + k * iqr
    if floor is not None:
        lower = max(floor, lower)
    if lower > upper:
        lower, upper = upper, lower
    return Fences(q1, q3, lower, upper)


def cap_outliers(df: DataFrame, column: str, lower: float | None, upper: float | None,
                 flag_column: str | None = None) -> DataFrame:
    """Clip ``column`` to [lower, upper]; NULL stays NULL (unlike ``least``/``greatest``).

    With ``flag_column``, also mark values that lay strictly outside.
    """
    c = F.col(column)
    if lower is None or upper is None:
        if flag_column:
            df = df.withColumn(flag_column, F.when(c.isNotNull(), F.lit(False)))
        return df
    lo, hi = F.lit(float(lower)), F.lit(float(upper))
    if flag_column:
        df = df.withColumn(flag_column, (c < lo) | (c > hi))
    return df.withColumn(column, F.when(c < lo, lo).when(c > hi, hi).otherwise(c))


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop the listed columns; absent names are ignored."""
    return df.drop(*names)


@dataclass
class CleaningFit:
    """Values fitted by :func:`clean_table`, kept so new rows clean the same way."""
    column: str
    median: float | None
    q1: float | None
    q3: float | None
    lower: float | None
    upper: float | None

    def as_dict(self) -> dict:
        return asdict(self)


def clean_table(df: DataFrame, column: str = "BMI", key: str | None = None,
                floor: float | None = BMI_FLOOR, sentinel: float | None = BMI_SENTINEL,
                drop: list[str] | None = None, flag_column: str | None = None,
                checkpoint: bool = True) -> tuple[DataFrame, CleaningFit]:
    """The cleaning chain: drop copies, impute, cap, drop low-information columns.

    The median is taken over the distinct rows after the sentinel is nulled;
    the quartiles over the imputed values. The distinct rows are materialised
    once in the shared checkpoint folder so the two fits and the final
    projection do not each repeat the de-duplication shuffle.
    """
    distinct = drop_copies(df, key)
    distinct = coerce_missing(distinct, column, sentinel)
    if checkpoint:
        distinct = cut_lineage(distinct)
    median = fit_median(distinct, column)
    imputed = impute(distinct, column, median)
    fences = fit_fences(imputed, column, floor=floor)
    capped = cap_outliers(imputed, column, fences.lower, fences.upper, flag_column)
    cleaned = drop_columns(capped, LOW_INFORMATION if drop is None else drop)
    return cleaned, CleaningFit(column, median, fences.q1, fences.q3, fences.lower, fences.upper)
