"""From raw documents to packed training sequences.

Every stage takes the documents that the one before has kept, and its decisions
take effect: poor texts and copies go, personal data is masked, and what is
left is packed. ``run`` writes each stage's result and starts the next one from
the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanaflow.llm.common import stored
from sanaflow.llm.exact_dedup import DigestIndex, deduplicate
from sanaflow.llm.labels import fold, labelled
from sanaflow.llm.packing import measured, pack_documents
from sanaflow.llm.personal_data import mask_documents
from sanaflow.llm.quality import SAMPLE_ROWS, fit, keep_good
from sanaflow.llm.similarity import near_duplicates
from sanaflow.session import work_dir
from sanaflow.sources.tables import read_table


def drop_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    labels = read_table(spark, data_dir, "labels").where(fold(F.col("doc_id"), 3) != 1)
    return keep_good(docs, fit(labelled(docs, labels, "quality", SAMPLE_ROWS)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of equal texts."""
    decided = deduplicate(docs, DigestIndex(spark, work_dir(spark, "digest_index")))
    return docs.join(decided.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each class of similar texts."""
    copies = near_duplicates(docs).where("class_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and correct their lengths."""
    masked = mask_documents(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in a training sequence."""
    return pack_documents(measured(docs))


STAGES = [
    ("quality", drop_poor_texts),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
