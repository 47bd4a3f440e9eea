"""A Merkle manifest of a corpus, which shows for each document whether it is still the same.

Documents are the leaves of one tree for each language, in order of their ids,
and the roots of these trees are the leaves of a last one. Up to eight nodes in
a row share a parent, the SHA-256 of their digests.

A tree is stored in blocks of four levels. Each block is built by itself, and
its root is a leaf of a block above, so no task sees more than 4096 nodes of a
tree of any size. Within a block, nodes lie in van Emde Boas order: the tree is
cut at half its height, the upper half is stored first and then every lower
subtree in one piece, each in the same way again. A node and its siblings are
found by arithmetic, close together at any size of cache line or page.
"""

from __future__ import annotations

import functools
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sanaflow.llm.common import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN = 8
LEVELS = 4
BLOCK = FAN ** LEVELS
HEX = 64  # characters of a digest
PATH = "array<struct<place: int, run: string>>"
BLOCKS = "tree string, block long, total long, size int, nodes binary, root binary"


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """SHA-256 of the named columns, each as its UTF-8 length, a colon and its value, or ``-`` for null."""
    text = [F.col(f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text]), 256)


@functools.cache
def layout(depths: int) -> list[np.ndarray]:
    """Where the nodes of each depth lie in a complete tree, the root's depth first."""
    if depths == 1:
        return [np.zeros(1, np.int64)]
    upper, lower = layout(depths // 2), layout(depths - depths // 2)
    starts = sum(map(len, upper)) + sum(map(len, lower)) * np.arange(FAN ** len(upper))
    return upper + [(starts[:, None] + depth).ravel() for depth in lower]


def height(total: int) -> int:
    """Levels of parents above the leaves of a block, in a tree of ``total`` leaves."""
    levels = 0
    while total > 1 and levels < LEVELS:
        total, levels = -(-total // FAN), levels + 1
    return levels


def runs_of(nodes: np.ndarray, where: np.ndarray, size: int) -> list[str]:
    """The first ``size`` nodes of a depth as hexadecimal text, eight to a string."""
    text = nodes[where[:size]].tobytes().hex()
    return [text[at:at + FAN * HEX] for at in range(0, len(text), FAN * HEX)]


def build_block(rows: pa.Table) -> pa.Table:
    """One block from its leaves ``tree, block, position, total, digest``."""
    rows = rows.sort_by("position")
    total, size = rows["total"][0].as_py(), rows.num_rows
    where = layout(height(total) + 1)
    nodes = np.zeros((sum(map(len, where)), HEX // 2), np.uint8)
    nodes[where[-1][:size]] = np.frombuffer(b"".join(rows["digest"].to_pylist()), np.uint8).reshape(size, -1)
    left = size
    for depth in range(len(where) - 1, 0, -1):
        parents = [sha256(run.encode()).digest() for run in runs_of(nodes, where[depth], left)]
        left = len(parents)
        nodes[where[depth - 1][:left]] = np.frombuffer(b"".join(parents), np.uint8).reshape(left, -1)
    return pa.table({"tree": rows["tree"][:1], "block": rows["block"][:1], "total": [total], "size": pa.array([size], pa.int32()),
                     "nodes": [nodes.tobytes()], "root": [nodes[0].tobytes()]})


class Siblings:
    """The runs of siblings in one stored block."""

    def __init__(self, block: dict):
        where = layout(height(block["total"]) + 1)
        nodes = np.frombuffer(block["nodes"], np.uint8).reshape(-1, HEX // 2)
        size, self.runs = block["size"], []
        for depth in range(len(where) - 1, 0, -1):
            self.runs.append(runs_of(nodes, where[depth], size))
            size = len(self.runs[-1])

    def path(self, position: int) -> list[tuple[int, str]]:
        """From a leaf to the block's root: the node's place in its run, and the run."""
        steps, at = [], position % BLOCK
        for runs in self.runs:
            steps.append((at % FAN, runs[at // FAN]))
            at //= FAN
        return steps


def without(place: int, run: str) -> str:
    return run[:place * HEX] + run[(place + 1) * HEX:]


def fold(digest: str, path: list[tuple[int, str]]) -> str:
    """The root that follows from a digest and the siblings along its path."""
    for place, run in path:
        digest = sha256((run[:place * HEX] + digest + run[(place + 1) * HEX:]).encode()).hexdigest()
    return digest


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add each row's ``position`` in its ``tree``, from 0, and the tree's ``total``.

    Spark sorts the rows into ranges; a small table of the rows of each tree in
    each range gives the position at which the range starts.
    """
    placed = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumns(
        {"range": F.spark_partition_id(), "place": F.monotonically_increasing_id()}), "ordered_nodes")
    ranges = placed.groupBy("tree", "range").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("range")) - F.col("rows")
    ranges = stored(ranges.select("tree", "range", (before - F.col("first")).alias("shift"),
                                  F.sum("rows").over(tree).alias("total")), "node_ranges")
    return placed.join(ranges, ["tree", "range"]).withColumn("position", F.col("place") + F.col("shift")).drop(
        "range", "place", "shift")


def block_number() -> Column:
    return F.floor(F.col("position") / BLOCK).alias("block")


def build_levels(nodes: DataFrame) -> list[DataFrame]:
    """The blocks over ``nodes(tree, position, total, digest)``, then those over their roots, up to one for each tree."""
    levels = []
    while not levels or not nodes.isEmpty():
        rows = nodes.select("tree", block_number(), "position", "total", "digest")
        levels.append(stored(rows.groupBy("tree", "block").applyInArrow(build_block, BLOCKS), "manifest_blocks"))
        nodes = levels[-1].where(F.col("total") > BLOCK).select(
            "tree", F.col("block").alias("position"), F.ceil(F.col("total") / BLOCK).alias("total"), F.col("root").alias("digest"))
    return levels


def paths(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    """``tree, position, above``: the path from each of ``nodes(tree, position)`` to the last root."""

    def climb(rows: pa.Table, block: pa.Table) -> pa.Table:
        found = block.to_pylist()[0]
        siblings = Siblings(found)
        above = [(step["place"], step["run"]) for step in found["above"]]
        steps = [[{"place": place, "run": run} for place, run in siblings.path(at) + above] for at in rows["position"].to_pylist()]
        kind = pa.list_(pa.struct([("place", pa.int32()), ("run", pa.string())]))
        return pa.table({"tree": rows["tree"], "position": rows["position"], "above": pa.array(steps, kind)})

    return (nodes.select("tree", block_number(), "position").groupBy("tree", "block")
            .cogroup(blocks.groupBy("tree", "block")).applyInArrow(climb, f"tree string, position long, above {PATH}"))


def with_paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest blocks, each with the path ``above`` its root. ``above(tree, above)`` leads on from the trees' roots."""
    upper = None
    for blocks in reversed(levels):
        known = blocks.where(F.col("total") <= BLOCK).join(above, "tree")
        if upper is not None:
            lower = blocks.where(F.col("total") > BLOCK)
            led = paths(lower.select("tree", F.col("block").alias("position")), upper)
            known = known.unionByName(lower.join(led.withColumnRenamed("position", "block"), ["tree", "block"]))
        upper = stored(known, "manifest_paths")
    return upper


def build_manifest(docs: DataFrame, path: str, fields: tuple[str, ...] = FIELDS) -> None:
    """Write the manifest of ``docs`` to the new folder ``path``.

    ``docs`` holds ``doc_id``, ``lang`` and the named fields; other columns do
    not count. Any field may be null; documents without a language share a
    tree. Rows that repeat an id are leaves of their own. An empty table gives
    an empty manifest.
    """
    tree = F.coalesce(F.concat(F.lit(":"), "lang"), F.lit("-"))  # orders null before all languages
    leaves = numbered(docs.select(tree.alias("tree"), "doc_id", F.unhex(leaf_digest(fields)).alias("digest")), "doc_id", "digest")
    leaves.write.parquet(f"{path}/leaves")
    leaves = docs.sparkSession.read.parquet(f"{path}/leaves")
    levels = build_levels(leaves)
    roots = functools.reduce(DataFrame.union, [b.where(F.col("total") <= BLOCK).select("tree", "root") for b in levels])
    trees = stored(numbered(roots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("root").alias("digest")), "of"), "language_roots")
    last = build_levels(trees)
    end = docs.sparkSession.createDataFrame([("", [])], f"tree string, above {PATH}")
    led = paths(trees, with_paths(last, end)).join(trees.drop("total"), ["tree", "position"])
    root = last[-1].select(F.lower(F.hex("root")).alias("last_root"))
    blocks = with_paths(levels, led.select(F.col("of").alias("tree"), "above"))
    subroots = trees.select(F.col("of").alias("tree"), F.lower(F.hex("digest")).alias("subroot"))
    blocks.join(subroots, "tree").join(F.broadcast(root)).write.parquet(f"{path}/blocks")


CHECKED = ("doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")


def check_documents(docs: DataFrame, path: str, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Compare each of ``docs`` with the manifest in ``path``, by its id.

    ``leaf``, ``subroot`` and ``root`` are the manifest's digests of the
    document, of its language and of the corpus; ``proof_sha256`` is the digest
    of all siblings on the way up. ``folded_root`` follows from the document as
    it is now and these siblings, and equals ``root`` only if it is unchanged.
    Documents that the manifest lacks are not verified and have nulls. Of
    leaves with the same id, the first one counts.
    """
    spark = docs.sparkSession
    first = F.min(F.struct("tree", "position", "digest")).alias("at")
    leaves = spark.read.parquet(f"{path}/leaves").groupBy(F.col("doc_id").alias("id")).agg(first)
    given = docs.select("doc_id", leaf_digest(fields).alias("given"))
    rows = given.join(leaves, given["doc_id"].eqNullSafe(leaves["id"]), "left").select(
        "doc_id", "given", "at.tree", "at.position", F.lower(F.hex("at.digest")).alias("leaf"))

    def check(rows: pa.Table, block: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return empty
        found = block.to_pylist()[0]
        siblings = Siblings(found)
        above = [(step["place"], step["run"]) for step in found["above"]]
        proofs, folded = [], []
        rest = "".join(without(*step) for step in above)
        for position, given in zip(rows["position"].to_pylist(), rows["given"].to_pylist()):
            steps = siblings.path(position)
            proofs.append(sha256(("".join(without(*step) for step in steps) + rest).encode()).hexdigest())
            folded.append(fold(given, steps + above))
        size, root = rows.num_rows, found["last_root"]
        return pa.table([rows["doc_id"], rows["leaf"], [found["subroot"]] * size, [root] * size, proofs, folded, [f == root for f in folded]],
                        names=empty.column_names)

    names = [part.split()[0] for part in CHECKED.split(", ")]
    kinds = [pa.int64(), *[pa.string()] * 5, pa.bool_()]
    empty = pa.table([pa.array([], kind) for kind in kinds], names=names)
    known = rows.where(F.col("tree").isNotNull()).withColumn("block", block_number())
    checked = known.groupBy("tree", "block").cogroup(spark.read.parquet(f"{path}/blocks").groupBy("tree", "block")).applyInArrow(check, CHECKED)
    nothing = F.lit(None).cast("string")
    return checked.union(rows.where(F.col("tree").isNull()).select("doc_id", *[nothing] * 5, F.lit(False)))
