"""Feature-store jobs: keyed feature table, as-of joins, snapshots and lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanaflow.operators import cleaning, featurestore as fs, ranking
from sanaflow.operators.snapshots import KeyedTable
from sanaflow.schema import ENTITY_KEY, FEATURE_EPOCH, FEATURE_TTL_DAYS, FEATURES, LABEL
from sanaflow.session import store_dir, work_dir
from sanaflow.sources import parquet_scan, parquet_sink, read_table
from sanaflow.sources.tables import table_origin, table_version

HISTORY = "feature_history"
EVENT_TS = "event_timestamp"
WRITTEN = "created_at"
ORDER = [EVENT_TS, WRITTEN]
# End of the serving window used by the snapshot jobs.
SNAPSHOT_END = dt.datetime(2026, 7, 1)
# Rows written from this instant on arrive through the push path.
PUSH_START = dt.datetime(2026, 1, 1)


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, HISTORY)


def patient_view(spark: SparkSession, data_dir: str) -> fs.FeatureView:
    """The survey features of each patient."""
    return fs.FeatureView(history(spark, data_dir), ENTITY_KEY, EVENT_TS, WRITTEN, FEATURES, FEATURE_TTL_DAYS)


def current_snapshot(hist: DataFrame) -> DataFrame:
    """Latest row per patient over the whole history (greatest event time, then write time)."""
    return fs.latest_per_key(hist, ENTITY_KEY, ORDER, FEATURES)


SNAPSHOT_SCHEMA = (f"{ENTITY_KEY} bigint, {EVENT_TS} timestamp_ntz, {WRITTEN} timestamp_ntz, "
                   + ", ".join(f"{c} float" for c in FEATURES))


def snapshot_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, SNAPSHOT_SCHEMA, [ENTITY_KEY])


def time_mark(at: dt.datetime) -> int:
    """A step's end in seconds since 1970."""
    return int(at.replace(tzinfo=dt.UTC).timestamp())


def keep_latest(held: DataFrame, rows: DataFrame) -> DataFrame:
    """Of held and new rows, the latest of each patient."""
    return fs.latest_per_key(held.unionByName(rows.select(*held.columns)), ENTITY_KEY, ORDER, FEATURES)


def serving_table(spark: SparkSession, data_dir: str) -> KeyedTable:
    """The published snapshot of the feature history as it is now.

    It is built once for each state of the history; lookups then read only the
    buckets that hold the ids they ask for.
    """
    table = snapshot_table(spark, store_dir(spark, f"serving/{table_version(spark, data_dir, HISTORY)}"))
    if table.current() is None:
        table.publish(current_snapshot(history(spark, data_dir)), time_mark(SNAPSHOT_END))
    return table


def assign_patient_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense entity ids 1..n over the distinct survey rows, by response id."""
    raw = read_table(spark, data_dir, "survey_responses").select("response_id")
    distinct = cleaning.drop_copies(raw, "response_id")
    keyed = ranking.dense_row_number(distinct, "response_id", ENTITY_KEY)
    return keyed.select("response_id", ENTITY_KEY,
                        F.lit(FEATURE_EPOCH).cast("timestamp_ntz").alias(EVENT_TS))


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scoring request with its patient's latest feature row as of the request."""
    spine = read_table(spark, data_dir, "score_requests").select("request_id", ENTITY_KEY, "requested_at")
    return fs.as_of_join(spine, history(spark, data_dir), ENTITY_KEY, "requested_at", EVENT_TS,
                         [WRITTEN], FEATURES, ttl_days=FEATURE_TTL_DAYS)


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnoses with their patient's features as of the diagnosis time, and the label."""
    spine = (read_table(spark, data_dir, "diagnoses")
             .select("diagnosis_id", ENTITY_KEY, F.col("diagnosed_at").alias(EVENT_TS),
                     F.col(LABEL).cast("int").alias(LABEL)))
    joined = fs.historical_features(spine, EVENT_TS, [patient_view(spark, data_dir)])
    return joined.select("diagnosis_id", ENTITY_KEY, EVENT_TS, *FEATURES, LABEL)


def build_training_set(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the point-in-time training set (overwriting) and return it as written."""
    out = out or work_dir(spark, "training_set")
    parquet_sink(training_set(spark, data_dir), out)
    return spark.read.parquet(out)


def materialize_online_store(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the serving snapshot at the end time and publish it with its mark."""
    snap = fs.materialize(history(spark, data_dir), ENTITY_KEY, EVENT_TS, WRITTEN, FEATURES,
                          SNAPSHOT_END, ttl_days=FEATURE_TTL_DAYS)
    table = snapshot_table(spark, root or work_dir(spark, "online_store"))
    table.publish(snap, time_mark(SNAPSHOT_END))
    return table.read()


def month_starts(first: dt.datetime, last: dt.datetime) -> list[dt.datetime]:
    out, cur = [], first
    while cur <= last:
        out.append(cur)
        cur = dt.datetime(cur.year + (cur.month // 12), cur.month % 12 + 1, 1)
    return out


def materialize_steps(hist: DataFrame, table: KeyedTable, ends: list[dt.datetime], stop_after: int | None = None) -> None:
    """Fold history into the snapshot step by step, resuming after the stored mark.

    A step folds rows written in (previous end, end] with event time at or
    before end; a folded row replaces the held row when its (event time,
    write time) is greater. Only the buckets of the patients in these rows are
    written again. Steps at or before the stored mark are skipped.
    """
    last = table.current()
    left = [end for end in ends if last is None or time_mark(end) > last["mark"]]
    after = F.timestamp_seconds(F.lit(last["mark"])).cast("timestamp_ntz") if last else None
    for end in left[:stop_after]:
        until = F.lit(end).cast("timestamp_ntz")
        new = (F.col(WRITTEN) <= until) & (F.col(EVENT_TS) <= until)
        table.fold(hist.where(new if after is None else new & (F.col(WRITTEN) > after)), time_mark(end), keep_latest)
        after = until


def materialize_incremental(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Monthly incremental materialization from 2025-02-01 to 2026-07-01.

    Without ``root``, the snapshot belongs to the history it is made from, so
    another call goes on from the last stored mark.
    """
    root = root or store_dir(spark, f"incremental/{table_origin(spark, data_dir, HISTORY)}")
    table = snapshot_table(spark, root)
    materialize_steps(history(spark, data_dir), table, month_starts(dt.datetime(2025, 2, 1), SNAPSHOT_END))
    return table.read()


PUSHED_SCHEMA = f"{ENTITY_KEY} bigint, {EVENT_TS} timestamp_ntz, " + ", ".join(f"{c} float" for c in FEATURES) + ", pushed boolean"


def push_feature_updates(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Upsert the rows pushed since the push start into the snapshot of that time.

    The push is a step of its own, which writes the buckets of the pushed
    patients as a new version.
    """
    hist = history(spark, data_dir)
    cut = F.lit(PUSH_START).cast("timestamp_ntz")
    table = KeyedTable(spark, root or work_dir(spark, "online_store_push"), PUSHED_SCHEMA, [ENTITY_KEY])
    columns = [ENTITY_KEY, EVENT_TS, *FEATURES, "pushed"]
    if table.current() is None:
        base = fs.latest_per_key(hist.where(F.col(WRITTEN) < cut), ENTITY_KEY, ORDER, FEATURES)
        table.publish(base.withColumn("pushed", F.lit(False)).select(*columns), time_mark(PUSH_START))

    def push(held: DataFrame, rows: DataFrame) -> DataFrame:
        # The snapshot holds one row for each patient, so any order of its rows will do.
        return fs.upsert(held.drop("pushed"), rows, ENTITY_KEY, [EVENT_TS] * 2, [WRITTEN, EVENT_TS], FEATURES, EVENT_TS).select(*columns)

    table.fold(hist.where(F.col(WRITTEN) >= cut), time_mark(SNAPSHOT_END), push)
    return table.read()


def lookup_online_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current snapshot features of every request, in request order, repeats kept."""
    requests = read_table(spark, data_dir, "score_requests").select("request_id", "batch_id", "position", ENTITY_KEY)
    snap = serving_table(spark, data_dir).read(requests)
    return (fs.lookup(requests, snap, ENTITY_KEY, FEATURES)
            .select("request_id", "batch_id", "position", ENTITY_KEY, *FEATURES))


def missing_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, requested ids that cannot be scored, with the reason."""
    requests = read_table(spark, data_dir, "score_requests")
    snap = serving_table(spark, data_dir).read(requests)
    return fs.missing_keys(requests, snap, ENTITY_KEY, FEATURES, ["batch_id"])


def feature_service_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scoring request with its patient's features and last diagnosis as of the request.

    The two views have their own source, time and features; neither takes
    anything later than the request.
    """
    spine = read_table(spark, data_dir, "score_requests").select("request_id", ENTITY_KEY, "requested_at")
    diagnoses = read_table(spark, data_dir, "diagnoses")
    last = diagnoses.select(ENTITY_KEY, F.col("diagnosed_at").alias("_at"), "diagnosis_id", "diagnosed_at", F.col(LABEL).cast("int").alias(LABEL))
    found = fs.historical_features(spine, "requested_at", [patient_view(spark, data_dir)])
    return fs.as_of_join(found, last, ENTITY_KEY, "requested_at", "_at", ["diagnosis_id"], ["diagnosed_at", LABEL],
                         ttl_days=FEATURE_TTL_DAYS, matched_ts="_matched").drop("_matched")


def list_patients(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Number of patients in the snapshot and the first ``limit`` ids."""
    ids = history(spark, data_dir).select(ENTITY_KEY).distinct()
    total = ids.count()
    return ids.orderBy(ENTITY_KEY).limit(limit).withColumn("total", F.lit(total).cast("bigint"))


def feature_table_round_trip(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the history as Parquet partitioned by event date and read it back."""
    hist = history(spark, data_dir)
    out = out or work_dir(spark, "feature_table")
    dated = hist.withColumn("event_date", F.to_date(EVENT_TS))
    # Range partitioning on (date, key) gives each task a contiguous run of
    # dates, so few files are written per date, and a busy date still spreads
    # over several tasks.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parquet_sink(dated.repartitionByRange(n, "event_date", ENTITY_KEY), out, ["event_date"])
    back = parquet_scan(spark, out, key=ENTITY_KEY)
    return back.select(*hist.columns)


def one_hot_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request channel as indicator columns, the first level (code-point order) dropped."""
    from sanaflow.operators import features as feat

    requests = read_table(spark, data_dir, "score_requests").select("request_id", "channel")
    vocab = feat.fit_vocabulary(requests, "channel")
    return feat.one_hot(requests, "channel", vocab)


# Rows before this instant are the fitting period of the feature scaling.
SCALING_FIT_END = dt.datetime(2026, 1, 1)


def standardize_features(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Z-score the 21 features with training-period means and population deviations.

    The fitted values are written beside the output so later data scales the same way.
    """
    from sanaflow.operators import features as feat

    hist = history(spark, data_dir)
    fit = feat.fit_scaling(hist.where(F.col(EVENT_TS) < F.lit(SCALING_FIT_END).cast("timestamp_ntz")), FEATURES)
    out = out or work_dir(spark, "feature_scaling")
    spark.createDataFrame(fit.rows(), "feature string, mean double, std double") \
        .write.mode("overwrite").parquet(f"{out}/fitted")
    return feat.standard_scale(hist, fit).select(ENTITY_KEY, EVENT_TS, WRITTEN, *FEATURES)


# ------------------------------------------------------ reference SQL (DuckDB)

_FEATURE_LIST = ", ".join(f'"{c}"' for c in FEATURES)
# Rows tied on both timestamps may differ in values; either may be served.
# The statements settle such ties the way the jobs do (greatest values first,
# NULL lowest), so results compare exactly.
_TIE_BREAK = ", ".join(f'"{c}" DESC NULLS LAST' for c in FEATURES)
_F_TIE_BREAK = ", ".join(f'f."{c}" DESC NULLS LAST' for c in FEATURES)
_M_FEATURES = ", ".join(f'm."{c}"' for c in FEATURES)

POINT_IN_TIME_JOIN_SQL = f"""
WITH c AS (
  SELECT r.request_id, f.event_timestamp, {", ".join(f'f."{c}"' for c in FEATURES)},
         row_number() OVER (PARTITION BY r.request_id
                            ORDER BY f.event_timestamp DESC, f.created_at DESC, {_F_TIE_BREAK}) AS rn
  FROM score_requests r JOIN feature_history f
    ON f.patient_id = r.patient_id AND f.event_timestamp <= r.requested_at
   AND f.event_timestamp >= r.requested_at - INTERVAL 3650 DAY)
SELECT r.request_id, r.patient_id, r.requested_at, m.event_timestamp AS feature_timestamp, {_M_FEATURES}
FROM score_requests r LEFT JOIN (SELECT * FROM c WHERE rn = 1) m ON m.request_id = r.request_id
"""

FEATURE_SERVICE_JOIN_SQL = f"""
WITH f AS (
  SELECT r.request_id, {", ".join(f'f."{c}"' for c in FEATURES)},
         row_number() OVER (PARTITION BY r.request_id
                            ORDER BY f.event_timestamp DESC, f.created_at DESC, {_F_TIE_BREAK}) AS rn
  FROM score_requests r JOIN feature_history f
    ON f.patient_id = r.patient_id AND f.event_timestamp <= r.requested_at
   AND f.event_timestamp >= r.requested_at - INTERVAL 3650 DAY),
d AS (
  SELECT r.request_id, d.diagnosed_at, d."Diabetes_012",
         row_number() OVER (PARTITION BY r.request_id ORDER BY d.diagnosed_at DESC, d.diagnosis_id DESC) AS rn
  FROM score_requests r JOIN diagnoses d
    ON d.patient_id = r.patient_id AND d.diagnosed_at <= r.requested_at
   AND d.diagnosed_at >= r.requested_at - INTERVAL 3650 DAY)
SELECT r.request_id, r.patient_id, r.requested_at, {_M_FEATURES}, d.diagnosed_at, d."Diabetes_012"
FROM score_requests r LEFT JOIN (SELECT * FROM f WHERE rn = 1) m USING (request_id)
LEFT JOIN (SELECT * FROM d WHERE rn = 1) d USING (request_id)
"""

BUILD_TRAINING_SET_SQL = f"""
WITH m AS (
  SELECT d.diagnosis_id, f.*, row_number() OVER (PARTITION BY d.diagnosis_id
                                                 ORDER BY f.event_timestamp DESC, f.created_at DESC, {_F_TIE_BREAK}) AS rn
  FROM diagnoses d JOIN feature_history f
    ON f.patient_id = d.patient_id AND f.event_timestamp BETWEEN d.diagnosed_at - INTERVAL 3650 DAY AND d.diagnosed_at)
SELECT d.diagnosis_id, d.patient_id, d.diagnosed_at AS event_timestamp, {_M_FEATURES}, d."{LABEL}"
FROM diagnoses d LEFT JOIN (SELECT * FROM m WHERE rn = 1) m USING (diagnosis_id)
"""

_SNAPSHOT_SQL = f"""
snap AS (SELECT * FROM (
  SELECT patient_id, event_timestamp, created_at, {_FEATURE_LIST},
         row_number() OVER (PARTITION BY patient_id ORDER BY event_timestamp DESC, created_at DESC, {_TIE_BREAK}) AS rn
  FROM feature_history) WHERE rn = 1)
"""

MATERIALIZE_ONLINE_STORE_SQL = f"""
SELECT patient_id, event_timestamp, created_at, {_FEATURE_LIST} FROM (
  SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY event_timestamp DESC, created_at DESC, {_TIE_BREAK}) AS rn
  FROM feature_history
  WHERE event_timestamp <= TIMESTAMP '2026-07-01 00:00:00' AND created_at <= TIMESTAMP '2026-07-01 00:00:00'
    AND event_timestamp > TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 3650 DAY) WHERE rn = 1
"""

PUSH_FEATURE_UPDATES_SQL = f"""
WITH h AS (SELECT *, created_at >= TIMESTAMP '2026-01-01' AS pushed FROM feature_history),
r AS (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY pushed DESC, CASE WHEN pushed THEN created_at ELSE event_timestamp END DESC,
                                   CASE WHEN pushed THEN event_timestamp ELSE created_at END DESC, {_TIE_BREAK}) AS rn FROM h)
SELECT patient_id, CASE WHEN pushed THEN date_trunc('second', event_timestamp) ELSE event_timestamp END AS event_timestamp, {_FEATURE_LIST}, pushed
FROM r WHERE rn = 1
"""

LOOKUP_ONLINE_FEATURES_SQL = "WITH " + _SNAPSHOT_SQL + f"""
SELECT r.request_id, r.batch_id, r.position, r.patient_id, {_M_FEATURES}
FROM score_requests r LEFT JOIN snap m ON m.patient_id = r.patient_id
"""

MISSING_ENTITIES_SQL = "WITH " + _SNAPSHOT_SQL + """,
w AS (SELECT DISTINCT batch_id, patient_id FROM score_requests)
SELECT w.batch_id, w.patient_id,
       CASE WHEN w.patient_id IS NULL THEN 'null_id' WHEN m.patient_id IS NULL THEN 'absent' ELSE 'all_null' END AS reason
FROM w LEFT JOIN snap m ON m.patient_id = w.patient_id
WHERE w.patient_id IS NULL OR m.patient_id IS NULL OR (""" + " AND ".join(f'm."{c}" IS NULL' for c in FEATURES) + ")"

LIST_PATIENTS_SQL = """
SELECT patient_id, (SELECT count(DISTINCT patient_id) FROM feature_history)::BIGINT AS total
FROM (SELECT DISTINCT patient_id FROM feature_history) ORDER BY patient_id LIMIT 50
"""

ASSIGN_PATIENT_IDS_SQL = """
SELECT response_id, row_number() OVER (ORDER BY response_id)::BIGINT AS patient_id,
       TIMESTAMP '2024-01-01 00:00:00' AS event_timestamp
FROM (SELECT DISTINCT response_id FROM survey_responses)
"""

ONE_HOT_CHANNEL_SQL = """
SELECT request_id, channel, CASE WHEN channel = 'batch' THEN 1 ELSE 0 END AS channel_batch,
       CASE WHEN channel = 'ui' THEN 1 ELSE 0 END AS channel_ui
FROM score_requests
"""
