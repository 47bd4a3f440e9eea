"""Feature derivation and fitted feature transforms."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanaflow.functions import at_risk, band_left_closed, band_right_closed, nan_to_null

# Cut points of the BMI weight category (left-closed) and the age-band group
# (right-closed).
BMI_CATEGORY_EDGES = [18.5, 25.0, 30.0]
AGE_GROUP_EDGES = [4.0, 8.0]
# BMI at or above which a respondent counts as obese.
OBESITY_BMI = 30.0


def threshold_flag(df: DataFrame, column: str, threshold: float, out: str) -> DataFrame:
    """``out`` = 1 when ``column >= threshold``, else 0 (NULL and NaN give 0)."""
    return df.withColumn(out, F.coalesce((nan_to_null(column) >= threshold).cast("int"), F.lit(0)))


def add_risk_features(df: DataFrame, bmi: str = "BMI") -> DataFrame:
    """Derived risk features of the survey.

    ``BMI_binned`` flags obesity; ``HealthRiskScore`` = GenHlth + HighBP +
    BMI_binned; ``metabolic_risk`` = BMI_binned + HighBP + HighChol;
    ``age_metabolic_risk`` = Age x metabolic_risk. A NULL operand gives NULL.
    """
    df = threshold_flag(df, bmi, OBESITY_BMI, "BMI_binned")
    return df.withColumns({
        "HealthRiskScore": F.col("GenHlth") + F.col("HighBP") + F.col("BMI_binned"),
        "metabolic_risk": F.col("BMI_binned") + F.col("HighBP") + F.col("HighChol"),
    }).withColumn("age_metabolic_risk", F.col("Age") * F.col("metabolic_risk"))


def bmi_category(df: DataFrame, column: str = "BMI", out: str = "bmi_category") -> DataFrame:
    """Weight category 0..3 by BMI < 18.5, < 25, < 30, else (NULL and NaN give 3)."""
    return df.withColumn(out, band_left_closed(column, BMI_CATEGORY_EDGES))


def age_group(df: DataFrame, column: str = "Age", out: str = "age_group") -> DataFrame:
    """Age group 0..2 by code <= 4, <= 8, else (NULL and NaN give 2)."""
    return df.withColumn(out, band_right_closed(column, AGE_GROUP_EDGES))


def count_classes(df: DataFrame, label: str) -> int:
    """Number of distinct non-null, non-NaN values of ``label``."""
    return df.agg(F.count_distinct(nan_to_null(label)).alias("k")).first()["k"]


def binarize_label(df: DataFrame, label: str, out: str = "label", always: bool = False,
                   n_classes: int | None = None) -> DataFrame:
    """Collapse a multi-class label to at-risk (>= 1) or not.

    Only when the label has more than two distinct values, unless ``always``;
    otherwise the label passes through as an integer. NULL stays NULL.
    """
    if not always:
        n_classes = count_classes(df, label) if n_classes is None else n_classes
    if always or n_classes > 2:
        return df.withColumn(out, at_risk(label))
    return df.withColumn(out, nan_to_null(label).cast("int"))


def fit_vocabulary(df: DataFrame, column: str, max_levels: int = 10_000) -> list[str]:
    """Distinct non-null values of a categorical column in code-point order.

    The vocabulary decides the output columns, so it is brought to the driver;
    its size is checked first.
    """
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    rows = values.limit(max_levels + 1).collect()
    if len(rows) > max_levels:
        raise ValueError(f"{column} has more than {max_levels} levels; not one-hot encodable")
    return sorted(r[0] for r in rows)


def one_hot(df: DataFrame, column: str, vocabulary: list[str], drop_first: bool = True) -> DataFrame:
    """Append ``<column>_<value>`` indicators; a NULL gives all zeros."""
    levels = vocabulary[1:] if drop_first else vocabulary
    return df.withColumns({f"{column}_{v}": F.col(column).eqNullSafe(F.lit(v)).cast("int") for v in levels})


@dataclass
class Scaling:
    """Means and population deviations of a standardisation, per column."""
    means: dict[str, float | None]
    stds: dict[str, float | None]

    def rows(self) -> list[tuple[str, float | None, float | None]]:
        return [(c, self.means[c], self.stds[c]) for c in self.means]


def fit_scaling(df: DataFrame, columns: list[str]) -> Scaling:
    """Mean and population standard deviation of each column over non-null values."""
    aggs = []
    for i, c in enumerate(columns):
        v = nan_to_null(F.col(c).cast("double"))
        aggs += [F.avg(v).alias(f"m{i}"), F.stddev_pop(v).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    return Scaling({c: row[f"m{i}"] for i, c in enumerate(columns)},
                   {c: row[f"s{i}"] for i, c in enumerate(columns)})


def scaled_column(c: str, mean: float | None, std: float | None):
    v = nan_to_null(F.col(c).cast("double"))
    if mean is None:
        return v
    divisor = std if std not in (None, 0.0) else 1.0
    return (v - F.lit(mean)) / F.lit(divisor)


def standard_scale(df: DataFrame, scaling: Scaling) -> DataFrame:
    """Z-score each fitted column; a zero deviation divides by 1; NULL stays NULL."""
    return df.withColumns({c: scaled_column(c, scaling.means[c], scaling.stds[c]) for c in scaling.means})
