"""Near-duplicate documents by MinHash banding and exact verification.

Texts are compared as sets of five-word shingles; a Jaccard similarity of 0.8
or more is a link. Texts with the same set are one from the start. The others
get a MinHash signature cut into bands, with as many bands and rows as the
wanted recall takes. Documents that agree in a band are candidates, and every
connected group of candidates is verified on the full sets.

Nothing writes out all pairs of a group. A group's members are told how many
links they have and which class they are in. A group too large for one task is
cut into parts, and each pair of parts is verified by a task of its own.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanaflow.llm.common import stored
from sanaflow.llm.graph import components
from sanaflow.llm.hashing import chunks, mix, window_hashes, word_hashes
from sanaflow.sources.tables import read_table

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9999
MOST_HASHES = 256
PART_SHINGLES = 1_000_000  # that a task compares with as many others


def banding(threshold: float = THRESHOLD, recall: float = RECALL, most: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows: the most selective bands that still find ``recall`` of the pairs at the threshold."""
    best = (math.ceil(math.log(1 - recall) / math.log(1 - threshold)), 1)
    for rows in range(2, most):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))
        if bands * rows > most:
            return best
        best = bands, rows
    return best


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The distinct shingles of each text as hashes in order.

    A text with fewer words than a shingle has one shingle of all its words; an
    empty text has none.
    """
    words, starts = word_hashes(texts)
    places = np.arange(max(0, len(words) - WORDS + 1))
    hashes = window_hashes(words, places, WORDS)
    sets = []
    for start, end in zip(starts, starts[1:]):
        own = hashes[start:end - WORDS + 1] if end - start >= WORDS else window_hashes(words, np.array([start]), end - start, 1)
        sets.append(np.unique(own) if end > start else own[:0])
    return sets


def _sketches(bands: int, rows: int):
    factor = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            sets = shingle_sets([t or "" for t in batch["text"].to_pylist()])
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            keys = np.zeros((len(full), bands), np.uint64)
            if len(full):
                joined = np.concatenate(sets)
                first = (np.cumsum(sizes) - sizes)[full]
                for k, f in enumerate(factor):
                    least = np.minimum.reduceat((joined ^ (f >> np.uint64(7))) * f, first)
                    keys[:, k // rows] = mix(keys[:, k // rows] + least + np.uint64(k))
            band_lists: list[list[int]] = [[] for _ in sets]
            for i, row in zip(full, keys.view(np.int64).tolist()):
                band_lists[i] = row
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "size": pa.array(sizes, pa.int64()), "bands": pa.array(band_lists, pa.list_(pa.int64())),
                "content": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary())})

    return sketch


def _with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        sets = shingle_sets([t or "" for t in batch["text"].to_pylist()])
        kept = [batch[c] for c in ("doc_id", "copies", "root", "parts")]
        yield pa.RecordBatch.from_arrays([*kept, pa.array([s.tobytes() for s in sets], pa.binary())],
                                         ["doc_id", "copies", "root", "parts", "shingles"])


def _verified(threshold: float):
    def verify(table: pa.Table) -> pa.Table:
        """Links among the documents of a part, or between those of two parts."""
        ids, copies, part = (table[c].to_numpy() for c in ("doc_id", "copies", "part"))
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        across = table["low"][0].as_py() != table["high"][0].as_py()
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, shingle, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        holders = owner[np.argsort(shingle, kind="stable")]  # of each shingle, one shingle after the other
        first = np.cumsum(counts) - counts
        ends = np.cumsum(sizes)
        links, group = np.zeros(len(sets), np.int64), np.arange(len(sets))
        for i, (start, end) in enumerate(zip(ends - sizes, ends)):
            own = shingle[start:end]
            own = own[counts[own] > 1]
            length = counts[own]
            at = np.repeat(first[own] - np.cumsum(length) + length, length) + np.arange(length.sum())
            common = np.bincount(holders[at], minlength=len(sets))
            near = common >= threshold * (sizes[i] + sizes - common) - 1e-9
            near[i] = False
            if across:
                near &= part != part[i]
            if near.any():
                links[i] = copies[near].sum()
                joined = np.unique(np.append(group[near], group[i]))
                if len(joined) > 1:
                    group[np.isin(group, joined)] = joined[0]
        linked = np.flatnonzero(links)
        return pa.table({"doc_id": ids[linked], "links": links[linked], "partner": ids[group[linked]]})

    return verify


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """Classes of similar documents among ``docs(doc_id, text, ...)``.

    Returns one row per document: ``doc_id, class_id, n_links``. Linked
    documents share a class, directly or through others; its id is the smallest
    doc_id in it. ``n_links`` is the number of other documents at or above the
    threshold, copies included. A null or empty text is similar to nothing.
    Ids must be unique; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    sketches = stored(docs.mapInArrow(_sketches(*banding(threshold, recall)),
                                      "doc_id long, size long, bands array<long>, content binary"), "sketches")
    texts = stored(sketches.where("size > 0").groupBy("content").agg(
        F.min(F.struct("doc_id", "size", "bands")).alias("first"), F.count(F.lit(1)).alias("copies")
    ).select("content", "first.*", "copies"), "distinct_texts")

    agreed = texts.select("doc_id", F.posexplode("bands").alias("band", "key"))
    shared = agreed.groupBy("band", "key").agg(F.min("doc_id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    candidates = components(agreed.join(shared, ["band", "key"]).select(F.col("doc_id").alias("a"), "b"))

    members = texts.join(candidates, texts["doc_id"] == candidates["node"]).select("doc_id", "copies", "size", "root")
    parts = members.groupBy("root").agg((1 + F.floor(F.sum("size") / PART_SHINGLES)).cast("int").alias("parts"))
    members = stored(members.join(parts, "root").select("doc_id", "copies", "root", "parts"), "candidates")
    sets = docs.join(members, "doc_id").mapInArrow(_with_shingles, "doc_id long, copies long, root long, parts int, shingles binary")
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    dealt = sets.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.select("root", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                         "part", "doc_id", "copies", "shingles")
    found = stored(dealt.groupBy("root", "low", "high").applyInArrow(
        _verified(threshold), "doc_id long, links long, partner long"), "links")

    links = found.groupBy("doc_id").agg(F.sum("links").alias("links"))
    classes = components(found.select(F.col("doc_id").alias("a"), F.col("partner").alias("b")))
    named = (texts.select("content", "doc_id", "copies").join(links, "doc_id", "left")
             .join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .select("content", F.coalesce("root", "doc_id").alias("class_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return sketches.select("doc_id", "content").join(named, "content", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of similar texts that each document belongs to, and its number of links."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
