"""The prepare stage and the default prepare-then-train entry point."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanaflow.functions import at_risk, nan_to_null
from sanaflow.operators import cleaning, features as feat, ranking, validation
from sanaflow.plans import train
from sanaflow.plans.survey import SURVEY_KEY
from sanaflow.schema import (
    ENTITY_KEY, FEATURE_EPOCH, FEATURES, KEPT_ANSWERS, LABEL, SURVEY_ANSWERS, VALID_RANGES,
)
from sanaflow.session import work_dir
from sanaflow.sources import csv_scan, csv_sink, parquet_sink, read_table

PREPARED_COLUMNS = ([ENTITY_KEY, "event_timestamp", SURVEY_KEY, LABEL] + KEPT_ANSWERS
                    + ["BMI_binned", "HealthRiskScore", "metabolic_risk", "age_metabolic_risk"])


def prepare(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Validate (report only), clean, derive features, key rows and write
    the processed table and the Parquet feature table under ``out_dir``."""
    _, report = validation.validation_report(raw, SURVEY_ANSWERS, VALID_RANGES)
    report.write.mode("overwrite").parquet(f"{out_dir}/validation_report")
    answers = raw.select(SURVEY_KEY, *[nan_to_null(c).alias(c) for c in SURVEY_ANSWERS])
    cleaned, fit = cleaning.clean_table(answers, "BMI", key=SURVEY_KEY)
    derived = feat.add_risk_features(cleaned)
    keyed = ranking.dense_row_number(derived, SURVEY_KEY, ENTITY_KEY)
    keyed = keyed.withColumn("event_timestamp", F.lit(FEATURE_EPOCH).cast("timestamp_ntz"))
    table = keyed.select(*PREPARED_COLUMNS)
    parquet_sink(table, f"{out_dir}/processed")
    features = spark.read.parquet(f"{out_dir}/processed")
    parquet_sink(features.select(ENTITY_KEY, "event_timestamp",
                                 *[F.col(c).cast("float").alias(c) for c in FEATURES]), f"{out_dir}/features")
    spark.createDataFrame([tuple(fit.as_dict().values())],
                          "column string, median double, q1 double, q3 double, lower double, upper double") \
        .write.mode("overwrite").parquet(f"{out_dir}/cleaning_fit")
    return features


def prepare_survey_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prepare stage over the raw survey; returns the processed, keyed table."""
    out_dir = out_dir or work_dir(spark, "prepare")
    return prepare(spark, read_table(spark, data_dir, "survey_responses"), out_dir)


def prepare_and_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the prepare stage, then the training stage on its output."""
    out_dir = work_dir(spark, "prepare_and_train")
    prepared = prepare(spark, read_table(spark, data_dir, "survey_responses"), out_dir)
    rows = (prepared.withColumn("label", at_risk(LABEL)).where(F.col("label").isNotNull())
            .select(SURVEY_KEY, "label", *[F.col(c).cast("double").alias(c) for c in FEATURES]))
    rows = train.split_rows(train.complete_rows(rows))
    return train.run_training_stage(spark, rows, train.source_tag("survey", data_dir),
                                    run_dir=f"{out_dir}/training")


def survey_csv_round_trip(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the raw survey as a headed CSV folder and read it back with its own schema."""
    raw = read_table(spark, data_dir, "survey_responses")
    out = out or work_dir(spark, "survey_csv")
    csv_sink(raw, out)
    return csv_scan(spark, out, raw.schema)
