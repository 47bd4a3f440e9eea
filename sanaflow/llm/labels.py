"""Labelled rows of a corpus for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


BROADCAST_ROWS = 1_000_000  # labels up to this many are sent to every task; more are joined by a shuffle


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled(docs: DataFrame, labels: DataFrame, label: str, most: int | None = None) -> DataFrame:
    """``doc_id, text, label`` of the documents that ``labels`` marks 0 or 1.

    With ``most``, about that many rows are drawn by a hash of their id, so the
    label side stays small enough to send to every task whatever the size of
    the corpus. Rows without a label value are left out.
    """
    marks = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("double").alias("label"))
    rows = marks.count()
    if most is not None and rows > most:
        marks = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(most / rows * 1_000_000))
        rows = most
    if rows <= BROADCAST_ROWS:
        marks = F.broadcast(marks)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(marks, "doc_id")
