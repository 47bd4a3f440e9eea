"""From survey exports to the feature store.

New responses extend the feature history in numbered batches, each response
once however often its export arrives, and the serving snapshot folds in the
batches that it lacks. A run that was stopped anywhere goes on where it ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sanaflow.functions import nan_to_null
from sanaflow.operators import cleaning, features as feat
from sanaflow.operators.snapshots import KeyedTable
from sanaflow.plans import store
from sanaflow.plans.survey import SURVEY_KEY
from sanaflow.schema import ENTITY_KEY, FEATURES, KEPT_ANSWERS
from sanaflow.session import store_dir
from sanaflow.sources import read_table
from sanaflow.sources.tables import table_origin, table_version


def patient_features(raw: DataFrame) -> DataFrame:
    """One feature row per distinct survey response, timed by its submission and arrival.

    BMI is imputed and capped over all distinct responses; other answers stay
    as they are.
    """
    rows = raw.select(SURVEY_KEY, "respondent_id", "submitted_at", "received_at", *[nan_to_null(c).alias(c) for c in KEPT_ANSWERS])
    cleaned, _ = cleaning.clean_table(rows, "BMI", key=SURVEY_KEY, drop=[])
    return feat.add_risk_features(cleaned).select(
        SURVEY_KEY, F.col("respondent_id").alias(ENTITY_KEY), F.col("submitted_at").alias(store.EVENT_TS),
        F.col("received_at").alias(store.WRITTEN), *[F.col(c).cast("float").alias(c) for c in FEATURES])


def append_new(rows: DataFrame, path: str) -> None:
    """Append the rows whose response ``path`` lacks as its next ``batch``."""
    try:
        held = rows.sparkSession.read.parquet(path)
    except AnalysisException:
        new, batch = rows, 1
    else:
        new, batch = rows.join(held, SURVEY_KEY, "left_anti"), held.agg(F.max("batch")).first()[0] + 1
    if not new.isEmpty():
        new.write.parquet(f"{path}/batch={batch}")


def ingest(raw: DataFrame, hist: DataFrame, root: str) -> KeyedTable:
    """Add the survey export ``raw`` to the store in ``root``, which extends the history ``hist``.

    ``<root>/history`` gets the new feature rows, ``<root>/set_aside`` the
    responses that name no patient. Returns the serving snapshot.
    """
    spark = raw.sparkSession
    rows = patient_features(raw)
    append_new(rows.where(F.col(ENTITY_KEY).isNotNull()), f"{root}/history")
    append_new(rows.where(F.col(ENTITY_KEY).isNull()), f"{root}/set_aside")
    snapshot = store.snapshot_table(spark, f"{root}/snapshot")
    if snapshot.current() is None:
        snapshot.publish(store.current_snapshot(hist), 0)
    try:
        added = spark.read.parquet(f"{root}/history")
    except AnalysisException:  # no response has named a patient yet
        return snapshot
    for (batch,) in added.where(F.col("batch") > snapshot.current()["mark"]).select("batch").distinct().orderBy("batch").collect():
        snapshot.fold(added.where(F.col("batch") == batch), batch, store.keep_latest)
    return snapshot


def ingest_surveys_to_store(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Bring the survey export into the feature store and return the serving snapshot."""
    tag = f"{table_version(spark, data_dir, store.HISTORY)}_{table_origin(spark, data_dir, 'survey_responses')}"
    hist = store.history(spark, data_dir)
    return ingest(read_table(spark, data_dir, "survey_responses"), hist, root or store_dir(spark, f"ingested/{tag}")).read()


# ------------------------------------------------------ reference SQL (DuckDB)

_ANSWERS = ", ".join(f'CASE WHEN isnan("{c}") THEN NULL ELSE "{c}" END AS "{c}"' for c in KEPT_ANSWERS)
_TYPED = ", ".join(f'"{c}"::FLOAT AS "{c}"' for c in FEATURES)
_PLAIN = ", ".join(f'"{c}"' for c in FEATURES)
_ORDER = ", ".join(f'"{c}" DESC NULLS LAST' for c in ["event_timestamp", "created_at", *FEATURES])

PATIENT_FEATURES_SQL = f"""
s AS (SELECT DISTINCT response_id, respondent_id, submitted_at, received_at, {_ANSWERS} FROM survey_responses),
b AS (SELECT * REPLACE (coalesce(nullif("BMI", 0), (SELECT median("BMI") FROM s WHERE "BMI" <> 0)) AS "BMI") FROM s),
q AS (SELECT quantile_cont("BMI", 0.25) AS q1, quantile_cont("BMI", 0.75) AS q3 FROM b),
c AS (SELECT b.* REPLACE (greatest(least("BMI", q3 + 1.5 * (q3 - q1)), greatest(10, q1 - 1.5 * (q3 - q1))) AS "BMI") FROM b, q),
o AS (SELECT *, CASE WHEN "BMI" >= 30 THEN 1 ELSE 0 END AS obese FROM c),
f AS (SELECT *, "Age" * (obese + "HighBP" + "HighChol") AS age_metabolic_risk, "GenHlth" + "HighBP" + obese AS "HealthRiskScore" FROM o)
"""

INGEST_SURVEYS_TO_STORE_SQL = f"""
WITH {PATIENT_FEATURES_SQL},
a AS (SELECT respondent_id AS patient_id, submitted_at AS event_timestamp, received_at AS created_at, {_TYPED}
      FROM f WHERE respondent_id IS NOT NULL
      UNION ALL SELECT patient_id, event_timestamp, created_at, {_PLAIN} FROM feature_history)
SELECT patient_id, event_timestamp, created_at, {_PLAIN}
FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY {_ORDER}) AS rn FROM a) WHERE rn = 1
"""
