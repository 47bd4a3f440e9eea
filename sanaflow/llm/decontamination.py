"""Removal of benchmark passages from training texts.

Benchmark texts are cut into windows of consecutive normalised words, and the
windows are sent to every task as a hash table. The documents' own windows
look themselves up there while the texts are scanned; a hit counts only when
the words are equal too, not just their hash. Leaked words can be cut out, or
the documents that hold them left out.

A word is a run of digits, letters and characters outside ASCII, with A-Z in
lower case. A benchmark text of fewer words than a window is one window.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sanaflow.llm.common import stored
from sanaflow.sources.tables import read_table

LETTERS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WINDOW = 10  # words
BROADCAST_BYTES = 64_000_000  # a benchmark with more windows than this is looked up in several parts
ENTRY_BYTES = 100  # what an entry of the hash table takes besides its text


def words(text: Column) -> Column:
    """The normalised words of a text, in order; a null text has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, f"{BREAKS}+"), "")


def windows(texts: DataFrame, lengths: Column) -> DataFrame:
    """Add ``start`` (from 1), ``length`` and ``hash`` for each run of words of the given lengths.

    ``texts`` holds an array ``words``; ``lengths`` is an array of whole numbers.
    """
    last = F.size("words") - F.col("length") + 1
    runs = (texts.withColumn("length", F.explode(lengths))
            .withColumn("start", F.explode(F.when(last > 0, F.sequence(F.lit(1), last)))))
    return runs.withColumn("hash", F.xxhash64(F.slice("words", F.col("start"), F.col("length"))))


def window_text() -> Column:
    return F.array_join(F.slice("words", F.col("start"), F.col("length")), " ")


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """``window, hash, length, items``: each distinct window and the ids, as text, of the items that hold it."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("words"))
    length = F.least(F.lit(size), F.size("words"))
    held = windows(items.where(F.size("words") > 0), F.array(length))
    return held.groupBy("hash", "length", window_text().alias("window")).agg(F.collect_set("item").alias("items"))


def version(docs: DataFrame) -> Column:
    """Tells rows apart by id and text, so that rows repeating an id keep their own result."""
    return F.struct(docs["doc_id"], F.xxhash64(docs["text"]))


def leaks(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """``version, places, items`` of the documents that hold a window of the benchmark.

    ``places`` are the positions of the leaked words, from 1 and in order.
    """
    known = stored(benchmark_windows(benchmark, size), "benchmark_windows")
    room = F.octet_length("window") + F.size("items") * 24 + ENTRY_BYTES
    total, lengths = known.agg(F.sum(room), F.collect_set("length")).first()
    parts = (total or 0) // BROADCAST_BYTES + 1
    texts = docs.select(version(docs).alias("version"), words(docs["text"]).alias("words"))
    runs = windows(texts, F.array(*map(F.lit, sorted(lengths))).cast("array<int>"))
    found = None
    for part in range(parts):
        table = F.broadcast(known.where(F.pmod("hash", F.lit(parts)) == part).drop("length"))
        hits = runs.join(table, "hash").select("version", "start", "length", "items", (window_text() == F.col("window")).alias("same"))
        found = hits if found is None else found.union(hits)
    # The comparison stays out of the join, which would otherwise need the text of every window, not just of the hits.
    held = found.groupBy("version").agg(
        F.collect_set(F.when(F.col("same"), F.struct("start", "length"))).alias("runs"),
        F.array_distinct(F.flatten(F.collect_set(F.when(F.col("same"), F.col("items"))))).alias("items")).where(F.size("runs") > 0)
    covered = F.transform("runs", lambda r: F.sequence(r["start"], r["start"] + r["length"] - 1))
    return held.select("version", F.array_sort(F.array_distinct(F.flatten(covered))).alias("places"), "items")


def find_leaks(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, places, items`` for every row of ``docs(doc_id, text, ...)``.

    ``items`` are the ids, as text, of the benchmark items of which a window
    occurs. Both arrays are empty for clean documents, null and empty texts
    included. Items without an id mark words but are not listed; other columns
    are ignored.
    """
    none = F.array()
    counted = docs.select("doc_id", version(docs).alias("version"), F.size(words(docs["text"])).alias("n_words"))
    return counted.join(leaks(docs, benchmark, size), "version", "left").select(
        "doc_id", "n_words", F.coalesce("places", none.cast("array<int>")).alias("places"),
        F.coalesce("items", none.cast("array<string>")).alias("items"))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, whole: bool = False) -> DataFrame:
    """``docs`` without the words that also stand in a window of ``benchmark``.

    A removed word takes the white space and punctuation after it along; the
    rest of the text stays as it is. With ``whole``, documents that hold such
    words are left out instead. All columns are kept, and clean documents,
    null texts included, are returned unchanged.
    """
    rows = docs.select(F.struct("*").alias("doc"), version(docs).alias("version"))
    found = leaks(docs, benchmark, size)
    if whole:
        return rows.join(found, "version", "left_anti").select("doc.*")
    text = F.col("doc.text")
    pieces = F.regexp_extract_all(text, F.lit(f"{LETTERS}+{BREAKS}*"), F.lit(0))
    at = F.col("places")
    starts = F.filter(at, lambda p, i: (i == 0) | (F.get(at, i - 1) < p - 1))
    ends = F.filter(at, lambda p, i: (i == F.size(at) - 1) | (F.get(at, i + 1) > p + 1))
    kept = F.zip_with(F.concat(F.array(F.lit(0)), ends), F.concat(starts, F.array(F.size(pieces) + 1)),
                      lambda end, start: F.slice(pieces, end + 1, start - end - 1))
    cut = F.concat(F.regexp_extract(text, f"^{BREAKS}*", 0), F.array_join(F.flatten(kept), ""))
    return rows.join(found, "version", "left").select(
        "doc.*", F.when(at.isNull(), text).otherwise(cut).alias("clean")
    ).select(*[F.col("clean").alias("text") if c == "text" else F.col(c) for c in docs.columns])


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document also stands in the benchmark, and in which items."""
    found = find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", F.col("n_words").cast("long"), F.size("places").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("places") > 0).alias("contaminated"))
