"""Jobs over the raw survey export: validation, cleaning, bands and profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sanaflow.functions import at_risk, nan_to_null
from sanaflow.operators import cleaning, features, profiling, validation
from sanaflow.schema import (
    CONTINUOUS, LABEL, RISK_FLAGS, SURVEY_ANSWERS, VALID_RANGES, answer_kind,
)
from sanaflow.sources import read_table

SURVEY = "survey_responses"
# Rows sharing a response id are exact copies of one submission.
SURVEY_KEY = "response_id"


def site_key(c) -> Column:
    """Collecting site with surrounding white space removed and upper-cased."""
    return F.upper(F.trim(c, F.lit(" \t\n\x0b\f\r")))


def raw_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SURVEY)


# ---------------------------------------------------------------- validation

def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected answer columns missing from the export, and unexpected extras."""
    return validation.check_schema(raw_survey(spark, data_dir), SURVEY_ANSWERS)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null (or NaN) answers per expected column, with the total."""
    return validation.null_counts(raw_survey(spark, data_dir), SURVEY_ANSWERS)


def missing_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells over every column plus BMI values equal to the sentinel 0."""
    return validation.missing_value_check(raw_survey(spark, data_dir), "BMI", 0.0)


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer columns holding values outside their valid range (or missing)."""
    return validation.range_violations(raw_survey(spark, data_dir), VALID_RANGES)


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus whole-row copies in the export, with their share."""
    return validation.duplicate_summary(raw_survey(spark, data_dir))


def surplus_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The surplus copies themselves, one of each repeated row left out."""
    return validation.surplus_copies(raw_survey(spark, data_dir))


def survey_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass or fail of the five survey checks; the data passes on unchanged."""
    _, report = validation.validation_report(raw_survey(spark, data_dir), SURVEY_ANSWERS, VALID_RANGES)
    return report


# ------------------------------------------------------------------ cleaning

def deduplicate_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of each distinct survey row."""
    return cleaning.drop_copies(raw_survey(spark, data_dir))


def coerce_bmi_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """BMI with the sentinel 0 and NaN turned into NULL, every row kept."""
    raw = raw_survey(spark, data_dir).select(SURVEY_KEY, "BMI")
    return cleaning.coerce_missing(raw, "BMI")


def impute_bmi_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing BMI filled with the exact median over the distinct rows."""
    raw = raw_survey(spark, data_dir).select(SURVEY_KEY, "BMI")
    distinct = cleaning.coerce_missing(cleaning.drop_copies(raw, SURVEY_KEY), "BMI")
    median = cleaning.fit_median(distinct, "BMI")
    return (cleaning.impute(distinct, "BMI", median)
            .withColumn("bmi_median", F.lit(median).cast("double")))


def cap_bmi_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed BMI clipped to Tukey fences with a floor of 10, clipped values flagged."""
    raw = raw_survey(spark, data_dir).select(SURVEY_KEY, "BMI")
    capped, fit = cleaning.clean_table(raw, "BMI", key=SURVEY_KEY, drop=[], flag_column="was_capped")
    return capped.select(SURVEY_KEY, "BMI", "was_capped",
                         F.lit(fit.lower).cast("double").alias("lower"),
                         F.lit(fit.upper).cast("double").alias("upper"))


def clean_survey_table(raw: DataFrame) -> tuple[DataFrame, cleaning.CleaningFit]:
    """The survey cleaning chain over an already loaded export."""
    return cleaning.clean_table(raw, "BMI", key=SURVEY_KEY)


def clean_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows, BMI imputed and capped, low-information columns dropped."""
    cleaned, _ = clean_survey_table(raw_survey(spark, data_dir))
    return cleaned


def bmi_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four left-closed weight categories of the raw BMI."""
    return features.bmi_category(raw_survey(spark, data_dir).select(SURVEY_KEY, "BMI"))


def age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three right-closed groups of the age-band code."""
    return features.age_group(raw_survey(spark, data_dir).select(SURVEY_KEY, "Age"))


def binarize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """At-risk label when the diabetes label really has three classes."""
    raw = raw_survey(spark, data_dir).select(SURVEY_KEY, LABEL)
    return features.binarize_label(raw, LABEL, "label").select(SURVEY_KEY, "label")


RISK_SCORE_RATES_SQL = """
WITH d AS (SELECT DISTINCT * FROM survey_responses),
c AS (SELECT response_id, CASE WHEN isnan(BMI) OR BMI = 0 THEN NULL ELSE BMI END AS bmi,
             GenHlth, HighBP, Diabetes_012 FROM d),
m AS (SELECT quantile_cont(bmi, 0.5) AS med FROM c),
i AS (SELECT c.*, coalesce(bmi, m.med) AS b FROM c, m),
q AS (SELECT quantile_cont(b, 0.25) AS q1, quantile_cont(b, 0.75) AS q3 FROM i),
f AS (SELECT greatest(10, q1 - 1.5 * (q3 - q1)) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
k AS (SELECT i.*, CASE WHEN b < lo THEN lo WHEN b > hi THEN hi ELSE b END AS bmi_c FROM i, f),
s AS (SELECT *, GenHlth + HighBP + CASE WHEN bmi_c >= 30 THEN 1 ELSE 0 END AS HealthRiskScore FROM k)
SELECT HealthRiskScore, count(*)::BIGINT AS rows,
       sum(CASE WHEN Diabetes_012 >= 1 AND NOT isnan(Diabetes_012) THEN 1 ELSE 0 END)::BIGINT AS positives,
       sum(CASE WHEN Diabetes_012 >= 1 AND NOT isnan(Diabetes_012) THEN 1 ELSE 0 END) / count(*) AS rate,
       sum(bmi_c) AS sum_bmi, avg(bmi_c) AS mean_bmi
FROM s GROUP BY HealthRiskScore
"""


def risk_score_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """After cleaning, the at-risk share and mean BMI at each health risk score.

    Only the columns the answer needs are read; copies are collapsed by
    response id before the shuffle.
    """
    raw = raw_survey(spark, data_dir).select(SURVEY_KEY, "BMI", "GenHlth", "HighBP", "HighChol", "Age", LABEL)
    cleaned, _ = cleaning.clean_table(raw, "BMI", key=SURVEY_KEY, drop=[])
    scored = features.add_risk_features(cleaned)
    positive = F.coalesce(at_risk(LABEL) == 1, F.lit(False))
    return (scored.groupBy("HealthRiskScore")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(positive).alias("positives"),
                 F.sum("BMI").alias("sum_bmi"),
                 F.avg("BMI").alias("mean_bmi"))
            .select("HealthRiskScore", "rows", "positives",
                    (F.col("positives") / F.col("rows")).alias("rate"), "sum_bmi", "mean_bmi"))


# ----------------------------------------------------------------- profiling

def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, types and null counts of the raw export."""
    return profiling.table_profile(raw_survey(spark, data_dir))


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind, valid range and observed range and cardinality of the 22 answers."""
    return profiling.data_dictionary(raw_survey(spark, data_dir), SURVEY_ANSWERS,
                                     {c: answer_kind(c) for c in SURVEY_ANSWERS}, VALID_RANGES)


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every value of every answer."""
    return profiling.value_frequencies(raw_survey(spark, data_dir), SURVEY_ANSWERS)


def continuous_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins of BMI, MentHlth and PhysHlth."""
    return profiling.histogram(raw_survey(spark, data_dir), CONTINUOUS, 30)


def bmi_category_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct survey rows by BMI category and diabetes class."""
    raw = raw_survey(spark, data_dir).select(SURVEY_KEY, "BMI", LABEL)
    banded = features.bmi_category(cleaning.drop_copies(raw, SURVEY_KEY))
    banded = banded.withColumn(LABEL, nan_to_null(LABEL))
    return profiling.crosstab_counts(banded, "bmi_category", [0, 1, 2, 3], LABEL, [0.0, 1.0, 2.0])


def conditional_diabetes_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent with diabetes among yes and among no answers of nine risk flags."""
    return profiling.conditional_rates(raw_survey(spark, data_dir), RISK_FLAGS, LABEL, 2.0)


def class_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of the continuous answers within each diabetes class."""
    return profiling.class_density(raw_survey(spark, data_dir), CONTINUOUS, LABEL, [0, 1, 2], 200)


def min_and_p99(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and 99th percentile of the continuous answers."""
    return profiling.min_and_quantile(raw_survey(spark, data_dir), CONTINUOUS, 0.99)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlation of the 22 answers."""
    return profiling.pairwise_correlation(raw_survey(spark, data_dir), SURVEY_ANSWERS)


def label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each answer with the diabetes label, ranked."""
    return profiling.target_correlations(raw_survey(spark, data_dir), SURVEY_ANSWERS, LABEL)


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey fences and outlier counts of BMI, Age, MentHlth and PhysHlth."""
    return profiling.outlier_report(raw_survey(spark, data_dir), ["BMI", "Age", "MentHlth", "PhysHlth"])


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of the continuous answers."""
    return profiling.box_stats(raw_survey(spark, data_dir), CONTINUOUS)


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based percentiles of the continuous answers."""
    return profiling.approx_quantiles(raw_survey(spark, data_dir), CONTINUOUS,
                                      [0.01, 0.25, 0.5, 0.75, 0.99], 0.001)


def _section(name: str, df: DataFrame, item: Column, statistics: dict[str, Column] | None = None,
             statistic: Column | None = None, value: str | None = None) -> DataFrame:
    """Rows of the exploratory report: one per row of ``df``, or one per statistic of each row."""
    if statistics is None:
        rows = df.select(item.cast("string").alias("item"), statistic.cast("string").alias("statistic"),
                         F.col(value).cast("double").alias("value"))
    else:
        rows = df.select(item.cast("string").alias("item"), F.inline(F.array(*[
            F.struct(F.lit(k).alias("statistic"), v.cast("double").alias("value")) for k, v in statistics.items()])))
    return rows.select(F.lit(name).alias("section"), "item", "statistic", "value")


def survey_eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploratory report as one long table of (section, item, statistic, value).

    It gathers shape, column types and nulls, value counts, histograms and
    densities, diabetes rates, correlations and outliers, for a report page to
    draw. A column's type stands in the statistic's name (``type double``).
    """
    raw = raw_survey(spark, data_dir)
    profile = profiling.table_profile(raw)
    rates = profiling.conditional_rates(raw, RISK_FLAGS, LABEL, 2.0)
    fences = profiling.outlier_report(raw, ["BMI", "Age", "MentHlth", "PhysHlth"])
    ranges = profiling.min_and_quantile(raw, CONTINUOUS, 0.99)
    density = profiling.class_density(raw, CONTINUOUS, LABEL, [0, 1, 2], 200)
    columns = lambda *names: {n: F.col(n) for n in names}
    parts = [
        _section("shape", profile.agg(F.max("row_count").alias("rows"), F.count(F.lit(1)).alias("columns")),
                 F.lit("survey_responses"), columns("rows", "columns")),
        _section("type", profile, F.col("column"), statistic=F.concat(F.lit("type "), "data_type"), value="position"),
        _section("nulls", profile, F.col("column"), columns("null_count")),
        _section("value_count", profiling.value_frequencies(raw, SURVEY_ANSWERS), F.col("column"),
                 statistic=F.col("value"), value="count"),
        _section("histogram", profiling.histogram(raw, CONTINUOUS, 30), F.col("column"),
                 statistic=F.col("lower"), value="count"),
        _section("density", density, F.concat_ws(" class ", "column", F.col("class").cast("string")),
                 statistic=F.col("x"), value="density"),
        _section("conditional_rate", rates, F.col("feature"), columns("yes_rate", "no_rate")),
        _section("correlation", profiling.pairwise_correlation(raw, SURVEY_ANSWERS), F.col("column_a"),
                 statistic=F.col("column_b"), value="correlation"),
        _section("outliers", fences, F.col("column"), columns("q1", "q3", "lower", "upper", "outliers")),
        _section("plot_range", ranges, F.col("column"), columns("min_value", "p99")),
    ]
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------ reference SQL (DuckDB)
# Plain SQL statements of what several survey jobs return, over views named
# after the tables; the tests compare the jobs with them.

def _nan_null(c: str) -> str:
    return f'CASE WHEN isnan("{c}") THEN NULL ELSE "{c}" END'


DEDUPLICATE_SURVEY_SQL = "SELECT DISTINCT * FROM survey_responses"

COERCE_BMI_MISSING_SQL = """
SELECT response_id, CASE WHEN BMI = 0 OR isnan(BMI) THEN NULL ELSE BMI END AS BMI FROM survey_responses
"""

BMI_CATEGORY_SQL = """
SELECT response_id, BMI, CASE WHEN BMI < 18.5 THEN 0 WHEN BMI < 25 THEN 1 WHEN BMI < 30 THEN 2 ELSE 3 END AS bmi_category
FROM survey_responses
"""

AGE_GROUP_SQL = """
SELECT response_id, Age, CASE WHEN Age <= 4 THEN 0 WHEN Age <= 8 THEN 1 ELSE 2 END AS age_group FROM survey_responses
"""

IMPUTE_BMI_MEDIAN_SQL = """
WITH d AS (SELECT DISTINCT * FROM survey_responses),
c AS (SELECT response_id, CASE WHEN BMI = 0 OR isnan(BMI) THEN NULL ELSE BMI END AS bmi FROM d),
m AS (SELECT quantile_cont(bmi, 0.5) AS med FROM c)
SELECT response_id, coalesce(bmi, med) AS BMI, med AS bmi_median FROM c, m
"""

CAP_BMI_OUTLIERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM survey_responses),
c AS (SELECT response_id, CASE WHEN BMI = 0 OR isnan(BMI) THEN NULL ELSE BMI END AS bmi FROM d),
m AS (SELECT quantile_cont(bmi, 0.5) AS med FROM c),
i AS (SELECT response_id, coalesce(bmi, med) AS b FROM c, m),
q AS (SELECT quantile_cont(b, 0.25) AS q1, quantile_cont(b, 0.75) AS q3 FROM i),
f AS (SELECT greatest(10, q1 - 1.5 * (q3 - q1)) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT response_id, CASE WHEN b < lo THEN lo WHEN b > hi THEN hi ELSE b END AS BMI,
       (b < lo OR b > hi) AS was_capped, lo AS lower, hi AS upper
FROM i, f
"""

DUPLICATE_SUMMARY_SQL = """
WITH t AS (SELECT count(*) AS n FROM survey_responses),
d AS (SELECT count(*) AS k FROM (SELECT DISTINCT * FROM survey_responses))
SELECT (n - k)::BIGINT AS duplicate_rows, n::BIGINT AS total_rows,
       CASE WHEN n > 0 THEN round(100.0 * (n - k) / n, 2) ELSE 0 END::DOUBLE AS duplicate_percentage,
       (n - k) = 0 AS passed
FROM t, d
"""

NULL_COUNTS_SQL = (
    "WITH c AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE \"{c}\" IS NULL OR isnan(\"{c}\"))::BIGINT AS null_count "
        f"FROM survey_responses" for c in SURVEY_ANSWERS)
    + ") SELECT \"column\", null_count, (SELECT sum(null_count) FROM c)::BIGINT AS total_nulls FROM c WHERE null_count > 0"
)

VALUE_FREQUENCIES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {_nan_null(c)}::DOUBLE AS value, count(*)::BIGINT AS count "
    f"FROM survey_responses WHERE {_nan_null(c)} IS NOT NULL GROUP BY 2" for c in SURVEY_ANSWERS)

CONDITIONAL_DIABETES_RATES_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, "
    f"100.0 * count(*) FILTER (WHERE \"{f}\" = 1 AND Diabetes_012 = 2) / nullif(count(*) FILTER (WHERE \"{f}\" = 1), 0) AS yes_rate, "
    f"100.0 * count(*) FILTER (WHERE \"{f}\" = 0 AND Diabetes_012 = 2) / nullif(count(*) FILTER (WHERE \"{f}\" = 0), 0) AS no_rate "
    f"FROM survey_responses" for f in RISK_FLAGS)

MIN_AND_P99_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", min({_nan_null(c)}) AS min_value, quantile_cont({_nan_null(c)}, 0.99) AS p99 "
    f"FROM survey_responses" for c in CONTINUOUS)

OUTLIER_FENCES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper, "
    f"(SELECT count(*) FROM survey_responses WHERE {_nan_null(c)} < q1 - 1.5 * (q3 - q1) "
    f"OR {_nan_null(c)} > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers "
    f"FROM (SELECT quantile_cont({_nan_null(c)}, 0.25) AS q1, quantile_cont({_nan_null(c)}, 0.75) AS q3 "
    f"FROM survey_responses)" for c in ["BMI", "Age", "MentHlth", "PhysHlth"])

BMI_CATEGORY_CROSSTAB_SQL = """
WITH d AS (SELECT DISTINCT * FROM survey_responses),
b AS (SELECT CASE WHEN BMI < 18.5 THEN 0 WHEN BMI < 25 THEN 1 WHEN BMI < 30 THEN 2 ELSE 3 END AS bmi_category,
             Diabetes_012 FROM d),
cells AS (SELECT c AS bmi_category, l::DOUBLE AS Diabetes_012 FROM range(4) r(c), range(3) s(l))
SELECT cells.bmi_category, cells.Diabetes_012,
       (SELECT count(*) FROM b WHERE b.bmi_category = cells.bmi_category AND b.Diabetes_012 = cells.Diabetes_012)::BIGINT AS count
FROM cells
"""

_OTHER_COLUMNS = ["response_id", "respondent_id", "site_code", "submitted_at", "received_at", "form_version", "interviewer_notes"]
_MISSING = {**{c: f'count_if("{c}" IS NULL)' for c in _OTHER_COLUMNS}, **{c: f"count_if({_nan_null(c)} IS NULL)" for c in SURVEY_ANSWERS}}

MISSING_VALUE_CHECK_SQL = f"""
WITH c AS (SELECT [{", ".join(_MISSING.values())}] AS missing, count_if("BMI" = 0) AS zero FROM survey_responses)
SELECT list_sum(missing)::BIGINT AS overall_missing, len(list_filter(missing, lambda n: n > 0))::INT AS overall_missing_columns,
       zero AS bmi_zero_count, list_sum(missing) = 0 AND zero = 0 AS passed FROM c
"""

DATA_DICTIONARY_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS "column", '{answer_kind(c)}' AS kind, {VALID_RANGES[c][0]}::DOUBLE AS expected_min, {VALID_RANGES[c][1]}::DOUBLE AS expected_max,
       min({_nan_null(c)}) AS actual_min, max({_nan_null(c)}) AS actual_max, count(DISTINCT {_nan_null(c)}) AS distinct_values
FROM survey_responses""" for c in SURVEY_ANSWERS)

LABEL_CORRELATIONS_SQL = f"""
WITH c AS ({" UNION ALL ".join(f"""SELECT '{c}' AS "column", corr({_nan_null(c)}, {_nan_null(LABEL)}) AS correlation FROM survey_responses"""
                               for c in SURVEY_ANSWERS)})
SELECT *, row_number() OVER (ORDER BY correlation DESC NULLS LAST, "column")::INT AS rank FROM c
"""
