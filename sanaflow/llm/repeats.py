"""Removal of passages that also occur earlier in the corpus.

Long repeats are found by recompression. Words are first named by their hash,
then runs of one word, then in several rounds pairs of neighbours: a coin that
depends only on a symbol's name makes it a left or a right half, and every left
half followed by a right half becomes one symbol. Names are hashes of content,
so equal passages get the same symbols in all tasks, but for a few at their
ends, which may join with what stands outside.

The work takes two exchanges. The first finds the high-level symbols that occur
more than once. A window of words can only repeat if all symbols that surely
lie inside it do, so the second compares just those windows, by hash, and marks
all but the earliest of each kind. Entries travel as packed arrays, and only
the first of equal entries leaves a task, so a passage found everywhere costs
each task one entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanaflow.llm.hashing import chunks, mix, window_hashes, word_hashes
from sanaflow.sources.tables import read_table

ROUNDS = 4
BUCKET_BYTES = 16_000_000  # of text for each bucket of an exchange
PLACES = pa.schema([("doc_id", pa.int64()), ("places", pa.binary())])
SENT = pa.schema([("bucket", pa.int32()), ("names", pa.binary()), ("docs", pa.binary()), ("counts", pa.binary()),
                  ("places", pa.binary()), ("known", pa.binary())])
HOMEWARD = pa.schema([("home", pa.int32()), ("docs", pa.binary()), ("counts", pa.binary()), ("places", pa.binary())])
SENT_DDL = "bucket int, names binary, docs binary, counts binary, places binary, known binary"
FIRST, LATER = 1, 2  # what is known of a place before the exchange: it is the first of several, or a later one


def halves(names: np.ndarray, level: int) -> np.ndarray:
    """Which symbols are right halves at this level."""
    return mix(names + np.uint64(level * 0x9E3779B9 + 1)) >> np.uint64(63) == 1


def recompress(words: np.ndarray, doc: np.ndarray, windows: np.ndarray, size: int):
    """Symbols of the highest level, and which of them surely lie inside each window.

    ``doc`` numbers the document of each word; ``windows`` are start positions.
    Returns the symbols' names and first words, and for each window the range
    of symbols (from, to) that any equal window has as well.
    """
    new = np.ones(len(words), bool)  # where a run starts
    new[1:] = (words[1:] != words[:-1]) | (doc[1:] != doc[:-1])
    up = np.cumsum(new) - 1
    at = np.flatnonzero(new)
    length = np.diff(np.append(at, len(words))).astype(np.uint64)
    names = mix(words[at] + length * np.uint64(0xD1B54A32D192ED03))
    low, high = up[windows] + 1, up[windows + size - 1]  # runs at the ends may go on outside
    for level in range(ROUNDS):
        right = halves(names, level)
        joins = np.zeros(len(names), bool)  # this symbol becomes part of the one before
        joins[1:] = right[1:] & ~right[:-1] & (doc[at[1:]] == doc[at[:-1]])
        up = np.cumsum(~joins) - 1
        last = len(names) - 1
        first, end = np.minimum(low, last), np.maximum(high - 1, 0)
        some = low < high
        low = np.where(some, up[first] + right[first], 0)  # a right half may belong to a symbol outside
        high = np.where(some, up[end] + right[end], 0)  # and so may a left half at the end
        keep = np.flatnonzero(~joins)
        both = np.zeros(len(names), bool)
        both[:-1] = joins[1:]
        pair = names.copy()
        k = np.flatnonzero(both)
        pair[k] = mix(names[k] * np.uint64(3) + mix(names[k + 1]))
        names, at = pair[keep], at[keep]
    return names, at, low, high


def packed(docs: np.ndarray, places: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Places in order of their documents: ids, number of places of each, places."""
    new = np.flatnonzero(np.append(True, docs[1:] != docs[:-1])) if len(docs) else np.zeros(0, np.int64)
    counts = np.diff(np.append(new, len(docs)))
    return docs[new].tobytes(), counts.astype(np.int32).tobytes(), places.astype(np.int32).tobytes()


def send(names: np.ndarray, bucket: np.ndarray, doc_ids: np.ndarray, doc: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket. Entries must come in order of (document, place).

    Of equal names only the first travels by name; the places of the others are
    sent along as already known to repeat.
    """
    order = np.lexsort((names, bucket))  # stable: equal names keep their order
    again = np.zeros(len(order), bool)
    again[1:] = (names[order][1:] == names[order][:-1]) & (bucket[order][1:] == bucket[order][:-1])
    known = np.zeros(len(order), np.uint8)
    known[order[again]] = LATER
    several = np.append(again[1:], False) & ~again
    known[order[several]] = FIRST
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange((int(bucket.max()) if len(bucket) else -1) + 2))
    rows = []
    for b, (start, end) in enumerate(zip(cuts, cuts[1:])):
        if end > start:
            own = order[start:end]
            rows.append((b, names[own][known[own] != LATER].tobytes(), *packed(doc_ids[doc[own]], places[own]), known[own].tobytes()))
    columns = zip(*rows) if rows else [[]] * len(SENT)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, SENT)], schema=SENT)


def meet(later_only: bool, buckets: int) -> Callable[[pa.Table], pa.Table]:
    """Compare the names of one bucket; return the places whose name repeats.

    They are packed by ``home``, the bucket that gathers all places of a document. With ``later_only`` the earliest place of each name, by document id and
    then by place, is left out.
    """
    def compare(table: pa.Table) -> pa.Table:
        read = lambda column, kind: np.frombuffer(b"".join(table[column].to_pylist()), kind)
        docs = np.repeat(read("docs", np.int64), read("counts", np.int32))
        places, known = read("places", np.int32), read("known", np.uint8)
        named = np.flatnonzero(known != LATER)
        names = read("names", np.uint64)
        order = np.lexsort((places[named], docs[named], names))
        equal = names[order][1:] == names[order][:-1]
        repeats = known == LATER
        repeats[named[order[1:][equal]]] = True
        if not later_only:
            repeats[named[order[:-1][equal]]] = True
            repeats |= known == FIRST
        found = np.flatnonzero(repeats)
        home = (mix(docs[found].view(np.uint64)) % np.uint64(buckets)).astype(np.int32)
        order = np.lexsort((docs[found], home))
        found, home = found[order], home[order]
        cuts = np.flatnonzero(np.append(True, home[1:] != home[:-1])) if len(home) else np.zeros(0, np.int64)
        rows = [(h, *packed(docs[own], places[own])) for h, own in zip(home[cuts], np.split(found, cuts[1:]))]
        columns = zip(*rows) if rows else [[]] * len(HOMEWARD)
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, HOMEWARD)], schema=HOMEWARD)

    return compare


def gather(table: pa.Table) -> pa.Table:
    """One row for each document of a home bucket, with all its places."""
    read = lambda column, kind: np.frombuffer(b"".join(table[column].to_pylist()), kind)
    docs, places = np.repeat(read("docs", np.int64), read("counts", np.int32)), read("places", np.int32)
    order = np.argsort(docs, kind="stable")
    docs, places = docs[order], places[order]
    cuts = np.flatnonzero(np.append(True, docs[1:] != docs[:-1]))
    return pa.table([pa.array(docs[cuts], pa.int64()), pa.array([p.tobytes() for p in np.split(places, cuts[1:])], pa.binary())], schema=PLACES)


def unpacked(places: bytes | None) -> np.ndarray:
    return np.frombuffer(places or b"", np.int32)


def in_order(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.take(np.argsort(batch["doc_id"].to_numpy(zero_copy_only=False), kind="stable"))


def remove_repeats(docs: DataFrame, window: int = 20, digests: bool = False) -> DataFrame:
    """Remove the words of ``docs(doc_id, text, ...)`` that earlier text already has.

    A word goes when it lies in ``window`` consecutive words of its document
    that also start earlier: in a document with a smaller id, or further up in
    the same one. All windows are judged on the input. Returns ``doc_id,
    n_words, n_removed, kept`` with the kept words joined by one space, or
    their digest ``kept_sha256`` with ``digests``. A null text has no words;
    texts shorter than a window stay whole. Ids must be unique; other columns
    are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES

    def parsed(batch: pa.RecordBatch):
        words, starts = word_hashes(batch["text"].to_pylist())
        doc = np.repeat(np.arange(batch.num_rows), np.diff(starts))
        last = np.maximum(starts[1:] - window + 1, starts[:-1])
        count = last - starts[:-1]
        windows = np.repeat(starts[:-1] - np.cumsum(count) + count, count) + np.arange(count.sum())
        return words, starts, doc, windows, *recompress(words, doc, windows, window)

    def symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(in_order, chunks(batches)):
            words, starts, doc, windows, names, at, low, high = parsed(batch)
            if len(windows):
                used = np.zeros(len(names) + 1, np.int64)  # symbols that some window needs
                some = low < high
                np.add.at(used, low[some], 1)
                np.add.at(used, high[some], -1)
                at, names = (x[np.cumsum(used)[:-1] > 0] for x in (at, names))
                bucket = (mix(names + np.uint64(7)) % np.uint64(buckets)).astype(np.int64)
                yield send(names, bucket, batch["doc_id"].to_numpy(), doc[at], at - starts[doc[at]])

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(in_order, chunks(batches)):
            words, starts, doc, windows, names, at, low, high = parsed(batch)
            if len(windows):
                shared = np.zeros(len(words), bool)
                for start, places in zip(starts, batch["places"].to_pylist()):
                    shared[start + unpacked(places)] = True
                alone = np.append(0, np.cumsum(~shared[at]))
                possible = (low >= high) | (alone[np.maximum(high, low)] == alone[low])
                windows = windows[possible]
                bucket = (window_hashes(words, windows, window, 77) % np.uint64(buckets)).astype(np.int64)
                yield send(window_hashes(words, windows, window), bucket, batch["doc_id"].to_numpy(), doc[windows],
                           windows - starts[doc[windows]])

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            rows = []
            for text, places in zip(batch["text"].to_pylist(), map(unpacked, batch["places"].to_pylist())):
                words = text.encode().split()
                edge = np.zeros(len(words) + 1, np.int64)
                np.add.at(edge, places, 1)
                np.add.at(edge, places + window if len(places) else places, -1)
                stays = np.cumsum(edge)[:-1] == 0
                kept = b" ".join(compress(words, stays.tolist()))
                rows.append((len(words), len(words) - int(stays.sum()),
                             hashlib.sha256(kept).hexdigest() if digests else kept.decode()))
            counts, gone, kept = zip(*rows)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n_words": pa.array(counts, pa.int64()),
                                              "n_removed": pa.array(gone, pa.int64()), name: pa.array(kept, pa.string())})

    def with_places(sent: DataFrame, later_only: bool) -> DataFrame:
        found = sent.groupBy("bucket").applyInArrow(meet(later_only, buckets), "home int, docs binary, counts binary, places binary")
        return docs.join(found.groupBy("home").applyInArrow(gather, "doc_id long, places binary"), "doc_id", "left")

    name = "kept_sha256" if digests else "kept"
    shared = with_places(docs.mapInArrow(symbols, SENT_DDL), later_only=False)
    repeated = with_places(shared.mapInArrow(candidates, SENT_DDL), later_only=True)
    return repeated.mapInArrow(removed, f"doc_id long, n_words long, n_removed long, {name} string")


def corpus_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that remain once repeated 20-word passages are gone."""
    return remove_repeats(read_table(spark, data_dir, "documents"), digests=True)
