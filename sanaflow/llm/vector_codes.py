"""Compression of embedding vectors to short codes.

Vectors are cut into equal parts, and each part is replaced by the number of
the nearest entry in a codebook of its own. The codebooks are fitted by
alternating assignment and averaging over all vectors; only they and the sums
behind them reach the driver.

The nearest entry is found by Orchard's search (ICASSP 1991): every entry keeps
the others in order of distance. The search walks along the list of the best
entry so far, moves to the list of any better one, never measures an entry
twice, and stops where entries lie more than twice as far from the best one as
the point does, since none of those can be nearer.

Components are whole numbers in fixed point, so results are exact and the same
on any cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanaflow.llm.common import stored
from sanaflow.sources.tables import read_table

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
LARGEST = 32_768.0  # components are held within this, so that sums of squares stay exact
BLOCK = 20_000  # points searched at once


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, the first of equally near ones, and its squared distance."""
    apart = ((entries[:, None] - entries) ** 2).sum(2)
    lists = np.argsort(apart, 1, kind="stable")
    best, place = np.zeros((2, len(points)), np.int64)
    error = ((points - entries[0]) ** 2).sum(1)
    seen = np.zeros((len(points), len(entries)), bool)
    seen[:, 0] = True
    active = np.arange(len(points))
    while len(active):
        entry = lists[best[active], place[active]]
        close = apart[best[active], entry] <= 4 * error[active]
        active, entry = active[close], entry[close]
        place[active] += 1
        new = ~seen[active, entry]
        at, entry = active[new], entry[new]
        seen[at, entry] = True
        distance = ((points[at] - entries[entry]) ** 2).sum(1)
        better = (distance < error[at]) | ((distance == error[at]) & (entry < best[at]))
        at = at[better]
        best[at], error[at], place[at] = entry[better], distance[better], 0
        active = active[place[active] < len(entries)]
    return best, error


def assigned(batch: pa.RecordBatch, books: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Pieces of the batch with their points by part, nearest entries and squared distances."""
    for start in range(0, batch.num_rows, BLOCK):
        piece = batch.slice(start, BLOCK)
        points = piece["point"].flatten().to_numpy().reshape(piece.num_rows, len(books), -1).astype(np.int64)
        found = [nearest(points[:, part], book) for part, book in enumerate(books)]
        yield piece, points, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)


def fixed_point(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, point``: components times ``scale``, rounded down.

    Vectors that are null or empty, or hold null, NaN or infinite components,
    are left out, and so are those that differ in length from the one with the
    smallest ``vec_id``.
    """
    x = F.col("embedding")
    whole = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    held = vectors.where((F.size(x) > 0) & whole)
    first = held.select(F.min_by(F.size(x), F.struct("vec_id", x))).first()[0]
    inside = lambda c: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), c.cast("double")))
    return held.where(F.size(x) == F.lit(first or 0)).select(
        "vec_id", "label", F.transform(x, lambda c: F.floor(inside(c) * scale).cast("int")).alias("point"))


def fit_codebooks(points: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks of ``points(vec_id, point)`` as an array by part, entry and position.

    They start from the points with the smallest ids, and hold fewer entries
    where there are fewer points. An entry that no point is nearest to stays
    as it is. The length of the points must be a multiple of ``parts``.
    """
    first = points.orderBy(F.asc_nulls_last("vec_id"), "point").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    if len(first[0].point) % parts:
        raise ValueError(f"vectors of {len(first[0].point)} components cannot be cut into {parts} equal parts")
    books = np.array([r.point for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(books.shape, np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            for _, values, near, _ in assigned(batch, books):
                part = np.arange(parts)
                np.add.at(total, (part, near), values)
                np.add.at(count, (part, near), 1)
        yield pa.RecordBatch.from_arrays([np.arange(total.size), total.ravel(), count.ravel()], ["cell", "total", "count"])

    for _ in range(rounds):
        cells = (points.select("point").mapInArrow(sums, "cell long, total long, count long").groupBy("cell")
                 .agg(F.sum("total").alias("total"), F.sum("count").alias("count")).where("count > 0").toPandas())
        books = books.copy()
        books.reshape(-1)[cells["cell"]] = cells["total"] // cells["count"]
    return books


def encode(points: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id, label, code, error``: two hexadecimal digits for each part, and the squared distance to what they stand for."""

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, _, near, error in assigned(batch, books):
                text = near.astype(np.uint8).tobytes().hex()
                step = 2 * len(books)
                yield pa.RecordBatch.from_arrays(
                    [piece["vec_id"], piece["label"], pa.array([text[i:i + step] for i in range(0, len(text), step)], pa.string()),
                     pa.array(error.sum(1))], ["vec_id", "label", "code", "error"])

    kinds = points.schema
    return points.mapInArrow(codes, f"vec_id {kinds['vec_id'].dataType.simpleString()}, "
                                    f"label {kinds['label'].dataType.simpleString()}, code string, error long")


def decode(codes: DataFrame, books: np.ndarray, scale: int = SCALE) -> DataFrame:
    """``vec_id, embedding``: the vectors that the codes stand for."""
    tables = F.array(*[F.array(*[F.array(*[F.lit(float(x) / scale) for x in entry]) for entry in book]) for book in books])
    entry = lambda book, part: F.get(book, F.conv(F.substring("code", 2 * part + 1, 2), 16, 10).cast("int"))
    return codes.select("vec_id", F.flatten(F.transform(tables, entry)).alias("embedding"))


def vector_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every usable vector, its error, and the error of all vectors with its label."""
    points = stored(fixed_point(read_table(spark, data_dir, "embeddings")), "fixed_point_vectors")
    books = fit_codebooks(points)
    codes = stored(encode(points, books), "vector_codes")
    by_label = stored(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label_errors")
    return codes.join(by_label, codes["label"].eqNullSafe(by_label["of"])).select(
        "vec_id", "code", "error", "label_error",
        F.sha2(F.lit(",".join(map(str, books.ravel()))), 256).alias("codebooks_sha256"))
