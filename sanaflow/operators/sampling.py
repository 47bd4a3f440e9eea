"""Class rebalancing: balanced weights and SMOTE oversampling.

SMOTE (Chawla et al., JAIR 16, 2002) adds synthetic minority rows on the
segment between a minority row and one of its k nearest minority neighbours.
For an exact search space is cut into parts. A point is compared with its own
part first, and then only with those parts that could hold a nearer point. Full
parts are compared in blocks of bounded size. The approximate search cuts space
at random into small parts, several times over, and stays within them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sanaflow.operators.ranking import dense_row_number, seeded_hash, class_counts
from sanaflow.session import cut_lineage


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Balanced weights n / (classes x class count), one row per class."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    totals = counts.agg(F.sum("count").alias("n"), F.count(F.lit(1)).alias("k")).first()
    n, k = totals["n"] or 0, totals["k"] or 0
    return counts.select(label, "count", (F.lit(float(n)) / (F.lit(k) * F.col("count"))).alias("weight"))


def with_class_weights(df: DataFrame, label: str, out: str = "weight") -> DataFrame:
    """Attach balanced class weights as a column (the class table is tiny)."""
    counts = class_counts(df.where(F.col(label).isNotNull()), label)
    n, k = sum(counts.values()), len(counts)
    expr = F.lit(None).cast("double")
    for c, cnt in counts.items():
        expr = F.when(F.col(label) == F.lit(c), F.lit(n / (k * cnt))).otherwise(expr)
    return df.withColumn(out, expr)


BLOCK_ROWS = 4096  # query rows, and candidate rows, that one group of the neighbour search compares
PAIRS_AT_ONCE = 4_000_000
GROUP_ROWS = 16 * BLOCK_ROWS  # rows that one task of the approximate search holds
SAMPLE_PER_GROUP = 100
SAMPLE_PER_PART = 20  # sampled rows that decide how space is cut into the parts of the exact search
CUTTINGS = 3
DISTANCE = "array<struct<id:long,d2:double>>"


def _nearest(x: np.ndarray, own: np.ndarray, y: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The k nearest rows of ``y`` for each row of ``x``, itself excluded; ties go to the smaller id.

    ``ids`` ascend. One matrix product finds the candidates; only theirs are
    the distances that count, summed feature by feature.
    """
    most, step, found = min(k, len(y)), max(1, PAIRS_AT_ONCE // len(y)), []
    middle = y.mean(0)
    around, sizes = y - middle, ((y - middle) ** 2).sum(1)
    slack = 1e-9 * (1 + sizes.max() + ((x - middle) ** 2).sum(1).max())
    for start in range(0, len(x), step):
        part = x[start:start + step]
        near = sizes - 2 * (part - middle) @ around.T
        near[own[start:start + step, None] == ids] = np.inf
        row, col = np.nonzero((near <= np.partition(near, most - 1, 1)[:, most - 1:most] + slack) & (near < np.inf))
        d2 = np.zeros(len(row))
        for i in range(y.shape[1]):
            d2 += (part[row, i] - y[col, i]) ** 2
        order = np.lexsort((d2, row))  # stable, so equal distances stay in order of id
        row, col, d2 = row[order], col[order], d2[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < most
        found.append(pd.DataFrame({"_id": own[start + row[kept]], "id": ids[col[kept]], "d2": d2[kept]}))
    return pd.concat(found)


def _nearest_in_block(k: int):
    """For a group of query rows (``_q`` true) and candidates: the k nearest candidates of each query row, none beyond its ``_reach``."""
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        queries, others = rows[rows["_q"]], rows[~rows["_q"]].sort_values("_id")
        if queries.empty or others.empty:
            return pd.DataFrame({"_id": [], "id": [], "d2": []}).astype({"_id": "int64", "id": "int64"})
        near = _nearest(np.stack(queries["_x"].to_numpy()), queries["_id"].to_numpy(),
                        np.stack(others["_x"].to_numpy()), others["_id"].to_numpy(), k)
        return near[near["d2"] <= near["_id"].map(dict(zip(queries["_id"], queries["_reach"])))]

    return search


def _halve(x: np.ndarray, most: int, draw: np.random.Generator) -> tuple | None:
    """Cut ``x`` along random directions until no part has over ``most`` rows: (direction, cut, low part, high part)."""
    if len(x) <= most:
        return None
    way = draw.normal(size=x.shape[1]) * x.std(0)
    along = x @ way
    cut = np.quantile(along, draw.uniform(0.35, 0.65))
    low = along <= cut
    return None if low.all() else (way, cut, _halve(x[low], most, draw), _halve(x[~low], most, draw))


def _parts(tree: tuple | None, x: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """The places of the rows in each part of ``tree``."""
    if tree is None:
        yield rows
        return
    way, cut, low, high = tree
    below = x[rows] @ way <= cut
    yield from _parts(low, x, rows[below])
    yield from _parts(high, x, rows[~below])


def _spread(rows: pd.DataFrame) -> np.ndarray:
    """The vectors with one more coordinate, tiny and drawn from the id, along which equal vectors can be cut."""
    own = (rows["_id"].to_numpy().astype("uint64") * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)
    return np.column_stack([np.stack(rows["_x"].to_numpy()), own * 1e-12])


def _near_neighbours(pts: DataFrame, n: int, k: int) -> DataFrame:
    """``_id, id, d2``: for each point the k nearest in its part of each of ``CUTTINGS`` random cuttings of the space.

    A sample decides how space is cut into groups of about ``GROUP_ROWS``
    points. Each group is cut further, until its parts can be compared whole.
    """
    groups = math.ceil(n / GROUP_ROWS)
    share = min(1.0, groups * SAMPLE_PER_GROUP / n)
    sample = pts.where(seeded_hash(0, "_id") < int(share * 2 ** 32)).toPandas().sort_values("_id") if groups > 1 else None
    tops = [None if sample is None else _halve(_spread(sample), SAMPLE_PER_GROUP, np.random.default_rng(i)) for i in range(CUTTINGS)]
    block = BLOCK_ROWS

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = _spread(batch)
            for cutting, top in enumerate(tops):
                for group, rows in enumerate(_parts(top, x, np.arange(len(x)))):
                    if len(rows):
                        yield batch.iloc[rows].assign(cutting=cutting, group=group)

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_id")
        x, ids = _spread(rows), rows["_id"].to_numpy()
        tree = _halve(x, block, np.random.default_rng((int(rows["cutting"].iloc[0]), int(rows["group"].iloc[0]))))
        return pd.concat([_nearest(x[part, :-1], ids[part], x[part, :-1], ids[part], k) for part in _parts(tree, x, np.arange(len(x)))])

    dealt = pts.mapInPandas(deal, "_id long, _x array<double>, cutting int, group int")
    return dealt.groupBy("cutting", "group").applyInPandas(search, "_id long, id long, d2 double")


def _cut_widest(x: np.ndarray, most: int, least_width: float) -> tuple | None:
    """Cut ``x`` across its widest coordinate, as often as :func:`_halve` does, but no part narrower than ``least_width``."""
    if len(x) <= most:
        return None
    widest = x.std(0).argmax()
    along = x[:, widest]
    if np.ptp(along) <= least_width:
        return None
    cut = min(np.median(along), along[along < along.max()].max())
    low = along <= cut
    return np.eye(x.shape[1])[widest], cut, _cut_widest(x[low], most, least_width), _cut_widest(x[~low], most, least_width)


def _boxes(tree: tuple | None, ends: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple:
    """``tree`` as (lowest, highest, halves): the box around the points of each node. ``ends`` has those of the parts in order."""
    if tree is None:
        return *next(ends), ()
    halves = [_boxes(half, ends) for half in tree[2:]]
    return np.minimum(halves[0][0], halves[1][0]), np.maximum(halves[0][1], halves[1][1]), halves


def _parts_in_reach(box: tuple, x: np.ndarray, reach: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """For each part, the places of the rows whose squared distance from its box is at most their ``reach``."""
    lowest, highest, halves = box
    if len(rows):
        away = (np.maximum(0, np.maximum(lowest - x[rows], x[rows] - highest)) ** 2).sum(1)
        rows = rows[away <= reach[rows] * (1 + 1e-9)]
    if not halves:
        yield rows
    for half in halves:
        yield from _parts_in_reach(half, x, reach, rows)


def _exact_neighbours(pts: DataFrame, n: int, n_features: int, k: int, best: Column, least_width: float) -> DataFrame:
    """``_id, _nb``: the k nearest other points of each point, as ``best`` gathers them.

    The k-th neighbour within a point's own part bounds how far its true
    neighbours can lie. Only parts whose box is within that reach are searched.
    """
    parts = math.ceil(2 * n / BLOCK_ROWS)
    share = min(1.0, parts * SAMPLE_PER_PART / n)
    sample = pts.where(seeded_hash(0, "_id") < int(share * 2 ** 32)).toPandas().sort_values("_id") if parts > 1 else []
    tree = _cut_widest(np.stack(sample["_x"].to_numpy()), SAMPLE_PER_PART, least_width) if len(sample) else None

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            part = np.zeros(len(batch), np.int32)
            for i, rows in enumerate(_parts(tree, np.stack(batch["_x"].to_numpy()), np.arange(len(batch)))):
                part[rows] = i
            yield batch.assign(part=part)

    def search(queries: DataFrame) -> DataFrame:
        pairs = _in_blocks(queries, placed.withColumn("_reach", F.lit(math.inf)), ["part"])
        return pairs.groupBy("part", "_qb", "_cb").applyInPandas(_nearest_in_block(k), "_id long, id long, d2 double")

    placed = cut_lineage(pts.mapInPandas(place, "_id long, _x array<double>, part int"))
    own = cut_lineage(search(placed.withColumn("_reach", F.lit(math.inf))).groupBy("_id").agg(best.alias("_nb")))
    if tree is None:
        return own
    ends = {r["part"]: (np.array(r["low"]), np.array(r["high"])) for r in placed.groupBy("part").agg(
        *[F.array(*[f(F.col("_x")[i]) for i in range(n_features)]).alias(name) for f, name in ((F.min, "low"), (F.max, "high"))]).collect()}
    boxes = _boxes(tree, (ends[part] for part in range(len(ends))))

    def reach_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, reach, own_part = np.stack(batch["_x"].to_numpy()), batch["_reach"].to_numpy(), batch["part"].to_numpy()
            for part, rows in enumerate(_parts_in_reach(boxes, x, reach, np.arange(len(x)))):
                rows = rows[own_part[rows] != part]
                if len(rows):
                    yield batch.iloc[rows].assign(part=part)

    bound = F.when(F.size("_nb") >= k, F.element_at("_nb", k)["d2"])
    reaching = placed.join(own.select("_id", bound.alias("_reach")), "_id", "left").fillna(math.inf, ["_reach"])
    others = search(reaching.mapInPandas(reach_out, "_id long, _x array<double>, part int, _reach double"))
    return own.select("_id", F.inline("_nb")).unionByName(others).groupBy("_id").agg(best.alias("_nb"))


def _in_blocks(queries: DataFrame, others: DataFrame, keys: list[str]) -> DataFrame:
    """Pair the query rows and candidates of each part of space in blocks of about ``BLOCK_ROWS`` rows.

    Both sides of a part are cut into blocks by a hash of the id, and every
    block of queries meets every block of candidates in a group of its own
    (``_qb``, ``_cb``), so no group grows with a part.
    """
    blocks = lambda side: F.ceil(F.count_if(side) / BLOCK_ROWS).cast("int")
    rows = queries.withColumn("_q", F.lit(True)).unionByName(others.withColumn("_q", F.lit(False)))
    sizes = rows.groupBy(*keys).agg(blocks(F.col("_q")).alias("_nq"), blocks(~F.col("_q")).alias("_nc")).where("_nq > 0 AND _nc > 0")
    own = lambda n: F.array(F.pmod(F.xxhash64("_id"), F.col(n)).cast("int"))
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    rows = rows.join(sizes, keys)
    rows = rows.withColumn("_qb", F.explode(F.when(F.col("_q"), own("_nq")).otherwise(every("_nq"))))
    return rows.withColumn("_cb", F.explode(F.when(F.col("_q"), every("_nc")).otherwise(own("_nc")))).drop("_nq", "_nc")


def nearest_neighbours(points: DataFrame, k: int, n_features: int, id_col: str = "_id", vec_col: str = "_x",
                       exact: bool = True, start_width: float | None = None) -> DataFrame:
    """The k nearest other points of every point (Euclidean), ties by smaller id.

    Returns (id, neighbours): an array of up to k structs (id, d2), nearest
    first, d2 being the squared distance.

    With ``exact`` space is cut into parts of about half a block, though none
    narrower than ``start_width``. A point meets its own part, and then every
    other part that could hold one of its neighbours, so every point ends with
    its true min(k, n - 1) neighbours.

    Without ``exact`` space is cut at random into parts of at most a block,
    several times over, and a point meets only the points of its parts. Work
    then grows with the points, however densely some of them lie.
    """
    pts = cut_lineage(points.select(F.col(id_col).alias("_id"), F.col(vec_col).cast("array<double>").alias("_x")))
    n = pts.count()
    want = min(k, n - 1)
    if want <= 0:
        return pts.select(F.col("_id").alias(id_col), F.array().cast(DISTANCE).alias("neighbours"))
    best = F.slice(F.sort_array(F.collect_set(F.struct("d2", "id"))), 1, want)
    if exact:
        near = _exact_neighbours(pts, n, n_features, want, best, start_width or 0.0)
    else:
        near = _near_neighbours(pts, n, want).groupBy("_id").agg(best.alias("_nb"))
    listed = F.transform("_nb", lambda s: F.struct(s["id"], s["d2"])).cast(DISTANCE).alias("neighbours")
    return cut_lineage(near.select(F.col("_id").alias(id_col), listed))


def smote(train: DataFrame, label: str, key: str, features: list[str], ratio: float = 0.5, k: int = 5,
          seed: int = 42, exact: bool = True) -> DataFrame:
    """Training rows unchanged plus floor(ratio x |majority|) - |minority| synthetic
    minority rows x + u (y - x), y among x's k nearest minority rows.

    Sources are spread evenly: minority rows are ranked by a seeded hash and
    the i-th synthetic row uses the (i mod m)-th row. The neighbour and u come
    from seeded hashes of (source, copy), so the result does not depend on
    partitioning. Output adds source and neighbour ids and ``is_synthetic``.
    """
    counts = class_counts(train, label)
    base = train.select(key, F.lit(None).cast("long").alias("source_response_id"),
                        F.lit(None).cast("long").alias("neighbour_response_id"), label,
                        F.lit(False).alias("is_synthetic"), *[F.col(c).cast("double").alias(c) for c in features])
    if len(counts) < 2:
        return base
    minority = min(counts, key=lambda c: (counts[c], c))
    majority = max(counts, key=lambda c: (counts[c], -c if isinstance(c, int) else 0))
    m, big = counts[minority], counts[majority]
    needed = int(math.floor(ratio * big)) - m
    if needed <= 0 or m < 2:
        return base
    mins = (train.where(F.col(label) == F.lit(minority))
            .select(F.col(key).alias("_id"), F.array(*[F.col(c).cast("double") for c in features]).alias("_x")))
    nbrs = nearest_neighbours(mins, k, len(features), exact=exact)
    ranked = dense_row_number(mins.withColumn("_h", seeded_hash(seed, "_id")), "_h", "_rank", tiebreak=["_id"])
    per, extra = divmod(needed, m)
    copies = F.lit(per) + F.when(F.col("_rank") <= extra, 1).otherwise(0)
    src = (ranked.join(nbrs, "_id")
           .where(copies > 0)
           .select("_id", "_x", "neighbours", F.explode(F.sequence(F.lit(0), copies - 1)).alias("_j")))
    pick = (seeded_hash(seed + 7, "_id", "_j") % F.size("neighbours")).cast("int")
    u = seeded_hash(seed + 11, "_id", "_j").cast("double") / F.lit(float(2 ** 32))
    src = src.withColumn("_nb", F.col("neighbours")[pick]["id"]).withColumn("_u", u)
    vec = mins.select(F.col("_id").alias("_nb"), F.col("_x").alias("_y"))
    syn = src.join(vec, "_nb")
    point = F.zip_with("_x", "_y", lambda a, b: a + F.col("_u") * (b - a))
    syn = syn.select(F.lit(None).cast("long").alias(key), F.col("_id").alias("source_response_id"),
                     F.col("_nb").alias("neighbour_response_id"), F.lit(minority).cast(train.schema[label].dataType).alias(label),
                     F.lit(True).alias("is_synthetic"), point.alias("_p"))
    syn = syn.select(key, "source_response_id", "neighbour_response_id", label, "is_synthetic",
                     *[F.col("_p")[i].alias(c) for i, c in enumerate(features)])
    return base.unionByName(syn)
