"""Best-fit packing of documents into training sequences.

Sequences (bins) hold a fixed length. Documents are placed from the longest to
the shortest, each into the fullest bin that still has room and does not hold a
document of the same source or the same group of copies. Open bins stand in
order of the room they have left and carry bitmaps of their sources and groups;
the search starts at the tightest bin and moves on until one is compatible.

Documents are dealt into packing groups by a hash, so every group sees a fair
share of a dominant source and no task holds more than its groups.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanaflow.llm.common import stored
from sanaflow.llm.exact_dedup import text_digest
from sanaflow.sources.tables import read_table

CAPACITY = 1024
GROUP_ROWS = 8192
PLACED = "doc_id long, piece int, length long, bin_id long, place int"


def best_fit(lengths: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[int]:
    """The bin of each item, items being given from the longest to the shortest.

    Two items with the same source number or the same cluster number never
    share a bin. Numbers below 0 conflict with nothing.
    """
    room: list[tuple[int, int]] = []  # space left and bin, in order
    held: list[tuple[int, int]] = []  # of each bin: bitmaps of its sources and clusters
    bins = []
    for length, source, cluster in zip(lengths, sources, clusters):
        s, c = (1 << n if n >= 0 else 0 for n in (source, cluster))
        for at in range(bisect_left(room, (length, -1)), len(room)):
            left, chosen = room[at]
            if not (held[chosen][0] & s or held[chosen][1] & c):
                del room[at]
                break
        else:
            left, chosen = capacity, len(held)
            held.append((0, 0))
        held[chosen] = (held[chosen][0] | s, held[chosen][1] | c)
        if left > length:
            insort(room, (left - length, chosen))
        bins.append(chosen)
    return bins


def _pack(capacity: int):
    def pack(items: pd.DataFrame) -> pd.DataFrame:
        items = items.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        sources = items["source"].astype("category").cat.codes  # null: -1
        repeated = items["cluster"].where(items["cluster"].duplicated(keep=False))
        bins = best_fit(items["length"].tolist(), sources.tolist(), repeated.astype("category").cat.codes.tolist(), capacity)
        items["bin_id"] = items["salt"].astype("int64") * 2**32 + bins
        items["place"] = items.groupby("bin_id").cumcount()
        return items[["doc_id", "piece", "length", "bin_id", "place"]]

    return pack


def pack_documents(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack ``docs(doc_id, length, source, cluster)`` into bins of ``capacity``.

    Returns one row for each piece: ``doc_id, piece, length, bin_id, place``. A
    document longer than a bin is cut into full pieces and a rest. One without
    any length gets a row with a null bin. A null source or cluster conflicts
    with nothing. Repeated rows are packed as often as they come.
    """
    docs = docs.select("doc_id", F.coalesce("length", F.lit(0)).cast("long").alias("length"), "source", "cluster")
    last = F.greatest(F.ceil(F.col("length") / capacity) - 1, F.lit(0)).cast("int")
    pieces = docs.withColumn("piece", F.explode(F.sequence(F.lit(0), last)))
    pieces = pieces.withColumn("length", F.least(F.col("length") - F.col("piece") * capacity, F.lit(capacity)))
    pieces = stored(pieces, "packing_pieces")
    groups = 1 + pieces.count() // GROUP_ROWS
    salted = pieces.where("length > 0").withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    packed = salted.groupBy("salt").applyInPandas(_pack(capacity), PLACED)
    empty = pieces.where("length = 0").select("doc_id", "piece", "length", F.lit(None).cast("long").alias("bin_id"),
                                              F.lit(None).cast("int").alias("place"))
    return packed.union(empty)


def measured(docs: DataFrame) -> DataFrame:
    """What packing needs to know of ``docs(doc_id, text, source, ...)``: length in words, source, exact copies."""
    return docs.select("doc_id", F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).alias("length"), "source",
                       F.xxhash64(text_digest(F.col("text"))).alias("cluster"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 words, no source twice in one sequence."""
    return pack_documents(measured(read_table(spark, data_dir, "documents")))
