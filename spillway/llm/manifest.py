"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are leaves, ordered by key within their part. Two neighbours become one node, the
SHA-256 of their digests, until a part has one digest left; the parts' digests form a
tree likewise. A row's proof holds the digests beside its way to the root, so anyone
who knows the root can check the row alone.

The trees are built by time-forward processing. A node is handled once all messages
for it have arrived: its children's digests, taken from a queue ordered by node label.
It then sends its own digest on to its parent. A sweep in reverse order sends each
node the proof of its parent. Blocks of neighbours have their queue in memory; between
blocks the queue is a shuffle ordered by label, so trees of any size take few rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spillway.llm.tables import settled

LEFT, RIGHT, ALONE = "<>-"


def record_digest(*values: Column) -> Column:
    """The SHA-256 of values, each written as byte count, colon and text, or `-` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: str, path: str) -> Column:
    """The root that a leaf's digest and its proof lead to."""

    def step(so_far: Column, i: Column) -> Column:
        side = F.substr(F.col(path), i, F.lit(1))
        beside = F.substr(F.col(proof), so_far["used"] * 64 + 1, F.lit(64))
        both = F.when(side == LEFT, F.concat(beside, so_far["digest"])).when(side == RIGHT, F.concat(so_far["digest"], beside)).otherwise(so_far["digest"])
        return F.struct(F.sha2(both, 256).alias("digest"), (so_far["used"] + (side != ALONE).cast("int")).alias("used"))

    start = F.struct(leaf.alias("digest"), F.lit(0).alias("used"))
    ways = F.when(F.length(path) > 0, F.sequence(F.lit(1), F.length(path))).otherwise(F.array().cast("array<int>"))
    return F.aggregate(ways, start, step, lambda end: end["digest"])


def send_up(digests: list[str], levels: int) -> tuple[str, list[tuple]]:
    """The digest over a block, and each node handled on the way: (level, place, digests below it)."""
    queue = [(1, i >> 1, i, digest) for i, digest in enumerate(digests)]
    handled = []
    while levels:
        level, place, _, first = heappop(queue)
        below = [first]
        if queue and queue[0][:2] == (level, place):
            below.append(heappop(queue)[3])
        handled.append((level, place, below))
        digest = hashlib.sha256("".join(below).encode()).hexdigest()
        if level == levels:
            return digest, handled
        heappush(queue, (level + 1, place >> 1, place, digest))
    return digests[0], handled


def send_down(handled: list[tuple], levels: int, proof: str, path: str) -> dict[tuple, tuple[str, str]]:
    """The proof and path of each leaf (0, place) of a block, from those of its top node."""
    received = {(levels, 0): (proof, path)}
    for level, place, below in reversed(handled):
        proof, path = received.pop((level, place))
        if len(below) == 1:
            received[level - 1, 2 * place] = proof, ALONE + path
        else:
            received[level - 1, 2 * place] = below[1] + proof, RIGHT + path
            received[level - 1, 2 * place + 1] = below[0] + proof, LEFT + path
    return received


def levels_over(total: int, most: int) -> int:
    """The levels that a block adds above a row of `total` nodes."""
    return min(most, (total - 1).bit_length())


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each block, which come one after another."""
    held, last = [], None
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("tree", "block")])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if start == end:
                continue
            key = tuple(keys[:, start])
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def _digests_up(most: int):
    """A function from ordered nodes to the nodes above their blocks."""

    def up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for block in _blocks(batches):
            total = block["total"][0].as_py()
            digest, _ = send_up(block["digest"].to_pylist(), levels_over(total, most))
            rows.append({"tree": block["tree"][0].as_py(), "place": block["block"][0].as_py(), "total": (total - 1 >> most) + 1, "digest": digest})
            if len(rows) == 10_000:
                yield pa.RecordBatch.from_pylist(rows)
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    return up


def _proofs_down(most: int):
    """A function that gives each node of a block its proof; the block's first row is the message from above."""

    def down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            above, nodes = block.slice(0, 1), block.slice(1)
            levels = levels_over(nodes["total"][0].as_py(), most)
            _, handled = send_up(nodes["digest"].to_pylist(), levels)
            received = send_down(handled, levels, above["proof"][0].as_py(), above["path"][0].as_py())
            proofs, paths = zip(*(received[0, i] for i in range(nodes.num_rows)), strict=True)
            digests = pa.array([above["part_digest"][0].as_py()] * nodes.num_rows, pa.string())
            new = {"proof": pa.array(proofs), "path": pa.array(paths), "part_digest": digests}
            columns = [new.get(name, nodes[name]) for name in nodes.column_names]
            yield from pa.table(columns, names=nodes.column_names).combine_chunks().to_batches()

    return down


def in_blocks(nodes: DataFrame) -> DataFrame:
    """Each block's nodes in one partition, in order of their labels."""
    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")


def climb(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The rows of nodes from the given ones, a block to one each time, up to one for each tree."""
    rows = [nodes]
    while (nodes.agg(F.max("total")).first()[0] or 1) > 1:
        blocks = in_blocks(nodes.select("tree", F.shiftright("place", levels).alias("block"), "place", "total", "digest"))
        nodes = settled(blocks.mapInArrow(_digests_up(levels), "tree long, place long, total long, digest string"), "tree-nodes")
        rows.append(nodes)
    return rows


def descend(rows: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The lowest nodes with their proofs, from those of the trees' tops (tree, place, proof, path, part_digest)."""
    for nodes in reversed(rows[:-1]):
        messages = above.select("tree", F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"), "proof", "path", "part_digest")
        nodes = nodes.withColumn("block", F.shiftright("place", levels))
        both = in_blocks(nodes.unionByName(messages, allowMissingColumns=True))
        above = both.mapInArrow(_proofs_down(levels), both.schema).drop("block")
    return above


def placed(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Adds `place`, a row's number within its tree by the given order, and `total`, the rows of the tree."""
    at = F.monotonically_increasing_id()
    rows = settled(rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order).withColumn("at", at), "ordered-leaves")
    task = F.shiftright("at", 33)
    runs = rows.groupBy(tree, task.alias("task")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(tree)
    runs = runs.withColumns({"before": F.sum("n").over(whole.orderBy("task")) - F.col("n"), "total": F.sum("n").over(whole)})
    rows = rows.withColumn("task", task).join(runs, [tree, "task"])
    return rows.withColumn("place", F.col("before") + F.col("at") - F.col("first")).drop("at", "task", "first", "before", "n")


def manifest(items: DataFrame, block_levels: int = 12) -> DataFrame:
    """Every row with its part's digest, the root and its proof.

    Takes rows with part, key and leaf (a digest, see `record_digest`) and returns them with
    all their columns and part_digest, root, proof and path, which replace columns so named.
    `proof` joins the digests beside the row's way up; `path` has a sign for each level:
    whether the digest lies left or right, or whether there is none. Parts and keys are
    ordered by value, nulls first; rows of equal key by leaf. A task handles a block of
    2 ** `block_levels` neighbours at a time; the result does not depend on it. An empty table gives no rows.
    """
    added = ("part_digest", "root", "proof", "path")
    own = [c for c in items.columns if c not in added]
    # names of the caller's columns must not meet those used here
    items = items.select(F.col("part").alias("c_part"), F.col("key").alias("c_key"), F.col("leaf").alias("digest"),
                         *[F.col(c).alias(f"c_{c}") for c in own if c not in ("part", "key", "leaf")])
    parts = placed(items.select("c_part", F.lit(0).cast("long").alias("tree")).distinct(), "tree", ["c_part"])
    parts = settled(parts.select(F.col("c_part").alias("p"), F.col("place").alias("tree"), "total"), "parts")
    numbered = items.join(parts.drop("total"), F.col("c_part").eqNullSafe(F.col("p"))).drop("p")
    leaves = settled(placed(numbered, "tree", ["c_key", "digest"]), "leaves")

    part_trees = climb(leaves, block_levels)
    tops = part_trees[-1].select("tree", "digest").join(parts.select("tree", "total"), "tree")
    over = climb(tops.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), "total", "digest"), block_levels)
    top = over[-1].first()
    root = top.digest if top else None

    nothing = F.lit("")
    above = over[-1].select("tree", "place", "total", "digest", nothing.alias("proof"), nothing.alias("path"), F.lit(None).cast("string").alias("part_digest"))
    above = settled(descend(over, above, block_levels), "part-proofs")
    above = above.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", "path", F.col("digest").alias("part_digest"))
    if len(part_trees) == 1:
        proved = leaves.join(above.drop("place"), "tree")
    else:
        proved = descend(part_trees, above, block_levels)
    names = [F.col("digest" if c == "leaf" else f"c_{c}").alias(c) for c in own]
    return proved.select(*names, "part_digest", F.lit(root).cast("string").alias("root"), "proof", "path")
