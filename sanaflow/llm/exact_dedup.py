"""Exact deduplication against a persistent digest index.

The index is a table of text digests, bucketed and sorted by digest. A batch
of documents is reduced to one row per digest, joined to the index by a
sort-merge anti-join, and what is new is appended. Adding a batch twice
changes nothing, so a job that was stopped can simply run again.

Texts are equal when they are identical after every run of ASCII white space
is replaced by one space; a null text counts as empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sanaflow.llm.common import WHITE_SPACE, stored
from sanaflow.session import work_dir
from sanaflow.sources.tables import read_table

EXACT_COPIES_SQL = r"""
WITH d AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept, text_sha256
FROM d WINDOW w AS (PARTITION BY text_sha256)
"""


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with its white space normalised, as 32 bytes."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "), 256))


class DigestIndex:
    """The digests seen so far, each with the id of the document that stays.

    ``path`` is a folder on shared storage; an existing index there is used as
    it is. ``buckets`` counts when the index is first made, and is kept beside it.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        try:
            buckets = spark.read.parquet(f"{path}/buckets").first()[0]
        except AnalysisException:
            spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.parquet(f"{path}/buckets")
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"digest_index_{uuid.uuid4().hex}"
        location = f"{path}/digests".replace("'", "\\'")
        spark.sql(f"CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{location}'")

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, digests: DataFrame) -> None:
        """Append the digests of ``digests(doc_id, digest)`` that the index lacks."""
        first = digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"))
        new = first.hint("merge").join(self.read(), "digest", "left_anti")
        new.repartition(self.buckets, "digest").sortWithinPartitions("digest").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Decide for every row of ``docs(doc_id, text, ...)`` whether it stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. The smallest
    doc_id of equal texts stays, unless the index already held the text from
    an earlier batch; then that earlier document does. Rows that repeat a
    doc_id share one decision. Other columns are ignored; an empty table gives
    no rows.
    """
    digests = stored(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "digests")
    index.add(digests)
    sizes = digests.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"))
    groups = sizes.join(index.read(), "digest")
    return digests.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, and which one of each group stays."""
    index = DigestIndex(spark, work_dir(spark, "digest_index"))
    return deduplicate(read_table(spark, data_dir, "documents"), index)
