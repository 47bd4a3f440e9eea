"""Feature-store operators: views, latest rows, as-of joins and snapshots.

A feature view is a DataFrame with an entity key, an event time and typed
feature columns. The serving snapshot holds one row per key: the row with the
greatest (event time, write time). Picking it is a ``max`` over a struct that
starts with those two fields, an aggregate Spark combines map-side, so a hot
key never reaches one task whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Width of the time buckets that split each key's history in the as-of join.
AS_OF_BUCKET_DAYS = 7


@dataclass(frozen=True)
class FeatureView:
    """Timestamped features of one kind of entity, and for how many days a row stays valid."""

    rows: DataFrame
    key: str
    event_ts: str
    written: str
    features: list[str]
    ttl_days: int | None = None
    dtype: str = "float"

    def typed(self) -> DataFrame:
        """Key, times and the typed features in order."""
        return self.rows.select(self.key, self.event_ts, self.written,
                                *[F.col(c).cast(self.dtype).alias(c) for c in self.features])


def historical_features(spine: DataFrame, spine_ts: str, views: list[FeatureView]) -> DataFrame:
    """Add to every spine row the features of each view in turn, as they were at ``spine_ts``."""
    for view in views:
        spine = as_of_join(spine, view.typed(), view.key, spine_ts, view.event_ts, [view.written], view.features,
                           ttl_days=view.ttl_days, matched_ts="_matched_ts").drop("_matched_ts")
    return spine


def _row_struct(order: list[str], values: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in order + values])


def latest_per_key(df: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Exact copies are indistinguishable, so they count once; rows tied on
    ``order`` but different elsewhere resolve by their values, deterministically.
    """
    best = df.groupBy(key).agg(F.max(_row_struct(order, values)).alias("_r"))
    return best.select(key, *[F.col(f"_r.{c}").alias(c) for c in order + values])


def all_null(values: list[str]) -> Column:
    """True when every listed column is NULL."""
    cond = F.lit(True)
    for c in values:
        cond = cond & F.col(c).isNull()
    return cond


def _bucket(ts: Column, days: int) -> Column:
    return F.floor(F.unix_micros(ts.cast("timestamp")) / F.lit(days * 86_400_000_000)).cast("long")


def as_of_join(spine: DataFrame, features: DataFrame, key: str, spine_ts: str, feature_ts: str,
               order_extra: list[str], values: list[str], ttl_days: int | None = None,
               matched_ts: str = "feature_timestamp", bucket_days: int = AS_OF_BUCKET_DAYS,
               known_ts: str | None = None) -> DataFrame:
    """Left as-of join: each spine row gets its key's latest feature row at or
    before the spine time (greatest feature time, then ``order_extra``), kept
    only if it lies within ``ttl_days``. Values are copied from that one row,
    never filled from older rows. Unmatched rows get NULLs. With ``known_ts``, a
    feature row counts from that time on instead of its own.

    Each key's timeline is cut into ``bucket_days`` buckets. The latest
    feature row of every earlier bucket is carried into the next bucket as one
    extra row, so the running maximum runs per (key, bucket) rather than per
    key, and a key with a large history spreads over many tasks.
    """
    order = [feature_ts] + order_extra
    fstruct = _row_struct(order, values)
    ftype = features.select(fstruct.alias("f")).schema["f"].dataType
    spine_cols = spine.columns
    feats = (features.where(F.col(key).isNotNull())
             .select(F.col(key).alias("_k"), _bucket(F.col(known_ts or feature_ts), bucket_days).alias("_b"),
                     F.col(known_ts or feature_ts).alias("_t"), fstruct.alias("_f")))
    # Rows without a key match nothing; they skip the windows, where they would all meet.
    spine_rows = spine.where(F.col(key).isNotNull()).select(F.col(key).alias("_k"), _bucket(F.col(spine_ts), bucket_days).alias("_b"),
                              F.col(spine_ts).alias("_t"), F.struct(*spine_cols).alias("_s"))

    # Latest feature row of each (key, bucket), then the best of all earlier buckets.
    per_bucket = feats.groupBy("_k", "_b").agg(F.max("_f").alias("_f"))
    wanted = spine_rows.select("_k", "_b").distinct()
    timeline = wanted.unionByName(per_bucket.select("_k", "_b")).distinct().join(per_bucket, ["_k", "_b"], "left")
    w_prev = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = (timeline.select("_k", "_b", F.max("_f").over(w_prev).alias("_f"))
             .where(F.col("_f").isNotNull()))

    null_spine = F.lit(None).cast(spine_rows.schema["_s"].dataType)
    union = (
        carry.select("_k", "_b", F.lit(0).alias("_phase"), F.lit(None).cast(spine_rows.schema["_t"].dataType).alias("_t"),
                     F.lit(0).alias("_kind"), "_f", null_spine.alias("_s"))
        .unionByName(feats.select("_k", "_b", F.lit(1).alias("_phase"), "_t", F.lit(0).alias("_kind"), "_f",
                                  null_spine.alias("_s")))
        .unionByName(spine_rows.select("_k", "_b", F.lit(1).alias("_phase"), "_t", F.lit(1).alias("_kind"),
                                       F.lit(None).cast(ftype).alias("_f"), "_s")))
    w_run = (Window.partitionBy("_k", "_b").orderBy("_phase", "_t", "_kind")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = (union.withColumn("_m", F.max("_f").over(w_run))
               .where(F.col("_kind") == 1))
    m_ts = F.col(f"_m.{feature_ts}")
    ok = F.col("_m").isNotNull()
    if ttl_days is not None:
        ok = ok & (m_ts >= F.col("_t") - F.expr(f"INTERVAL {int(ttl_days)} DAYS"))
    found = matched.select(*[F.col(f"_s.{c}").alias(c) for c in spine_cols],
                           F.when(ok, m_ts).alias(matched_ts),
                           *[F.when(ok, F.col(f"_m.{c}")).alias(c) for c in values])
    nothing = [F.lit(None).cast(found.schema[c].dataType).alias(c) for c in (matched_ts, *values)]
    return found.union(spine.where(F.col(key).isNull()).select(*spine_cols, *nothing))


def next_event_join(spine: DataFrame, events: DataFrame, key: str, spine_ts: str, event_ts: str,
                    order_extra: list[str], values: list[str], matched_ts: str = "event_timestamp") -> DataFrame:
    """Left join of each spine row to its key's first event after the spine time.

    Of events at the same time, the one with the greatest ``order_extra`` counts.
    Unmatched rows get NULLs. On a mirrored time axis the next event is the
    latest one before, so this is the as-of join of mirrored times.
    """
    mirrored = lambda ts, later=0: F.timestamp_micros(-(F.unix_micros(F.col(ts).cast("timestamp")) + later))
    order = {f"_order{i}": F.col(c) for i, c in enumerate(order_extra)}
    there = events.select(key, mirrored(event_ts).alias("_at"), F.col(event_ts).alias("_event"), *values,
                          *[c.alias(name) for name, c in order.items()])
    found = as_of_join(spine.withColumn("_from", mirrored(spine_ts, 1)), there, key, "_from", "_at", list(order),
                       ["_event", *values], matched_ts="_matched")
    return found.select(*spine.columns, F.col("_event").alias(matched_ts), *values)


def materialize(history: DataFrame, key: str, ts: str, written: str, values: list[str], end,
                ttl_days: int | None = None) -> DataFrame:
    """Snapshot at ``end``: per key, the latest row known at ``end`` (written by
    then, event time in (end - ttl, end])."""
    end_c = F.lit(end).cast("timestamp_ntz")
    cond = (F.col(ts) <= end_c) & (F.col(written) <= end_c)
    if ttl_days is not None:
        cond = cond & (F.col(ts) > end_c - F.expr(f"INTERVAL {int(ttl_days)} DAYS"))
    return latest_per_key(history.where(cond), key, [ts, written], values)


def upsert(base: DataFrame, pushed: DataFrame, key: str, base_order: list[str], pushed_order: list[str],
           values: list[str], ts: str, flag: str = "pushed") -> DataFrame:
    """Merge pushed rows into a snapshot by key; the pushed row always wins.

    Base and pushed rows meet in one aggregation: the pushed flag leads the
    ordering struct, so for each key a pushed row beats any base row, the last
    pushed row (by ``pushed_order``) beats earlier ones, and among base rows the
    greatest ``base_order`` wins. Pushed event times are cut to whole seconds.
    """
    b = base.select(key, F.lit(False).alias(flag),
                    F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(base_order)]).alias("_o"), *values, ts)
    p = pushed.select(key, F.lit(True).alias(flag),
                      F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(pushed_order)]).alias("_o"),
                      *values, F.date_trunc("second", F.col(ts)).cast("timestamp_ntz").alias(ts))
    both = b.unionByName(p)
    best = both.groupBy(key).agg(F.max(F.struct(flag, "_o", ts, *values)).alias("_r"))
    return best.select(key, F.col(f"_r.{ts}").alias(ts), *[F.col(f"_r.{c}").alias(c) for c in values],
                       F.col(f"_r.{flag}").alias(flag))


def lookup(requests: DataFrame, snapshot: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Left join of requests to the snapshot by key: unknown or NULL ids get NULLs.

    Every request row is kept, repeats included. A hot requested id only skews
    the request side; adaptive execution splits such partitions.
    """
    snap = snapshot.select(key, *values)
    return requests.join(snap, key, "left")


def missing_keys(requests: DataFrame, snapshot: DataFrame, key: str, values: list[str],
                 group_cols: list[str]) -> DataFrame:
    """Requested keys that cannot be served, per group, with a reason:
    'null_id', 'absent' (not in the snapshot) or 'all_null' (every value NULL)."""
    wanted = requests.select(*group_cols, key).distinct()
    snap = snapshot.select(key, all_null(values).alias("_all_null"), F.lit(True).alias("_present"))
    joined = wanted.join(snap, key, "left")
    reason = (F.when(F.col(key).isNull(), F.lit("null_id"))
              .when(F.col("_present").isNull(), F.lit("absent"))
              .when(F.col("_all_null"), F.lit("all_null")))
    return joined.select(*group_cols, key, reason.alias("reason")).where(F.col("reason").isNotNull())


