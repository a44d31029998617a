"""Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Rows are leaves of one tree per group, such as a source, and the roots of those
trees are leaves of a trunk.  FAN_OUT consecutive nodes have the digest of their
concatenated digests as parent, level by level, until one node is left.

A tree is stored as aligned subtrees ("blocks") of BLOCK_LEVELS levels, each
built in one task.  The roots of a tree's blocks are the leaves of its next
layer of blocks, until one block is left.  Inside a block, nodes lie in van Emde
Boas order: a subtree is cut at half its height, and the upper half and then
each lower subtree are stored in the same way.  `address` computes the place of
a node, for building as for reading siblings, so a path from leaf to root
touches few stretches of memory whatever the size of a cache line.

A group may hold any share of the rows: they are numbered by a range sort, and
blocks have a fixed number of leaves.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from touchline.llm.graph import staged
from touchline.session import ship_code

FAN_OUT = 16
#: Levels of a block: it holds up to FAN_OUT ** 3 leaves.
BLOCK_LEVELS = 4
_DIGEST = 32  # bytes
_PATH = "path array<struct<before: string, after: string>>"


class Manifest(NamedTuple):
    """Blocks of all trees; `root` is null for an empty dataset."""

    root: str | None
    leaves: DataFrame       # blocks over the rows, with the columns to keep
    layers: list[DataFrame]  # blocks over the roots of other blocks, lowest first
    trunk: list[DataFrame]   # the same for the tree over all groups


def row_digest(*columns: Column | str) -> Column:
    """Digest of a row: each value as UTF-8 byte count, colon and text; a null is a dash."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def subtree_size(levels: int) -> int:
    return (FAN_OUT ** levels - 1) // (FAN_OUT - 1)


def address(depth: int, index, levels: int):
    """Place of the node `index` (a number or array) at a depth of a subtree with so many levels."""
    if levels == 1:
        return index
    upper = levels // 2
    if depth < upper:
        return address(depth, index, upper)
    wide = FAN_OUT ** (depth - upper)
    return (subtree_size(upper) + index // wide * subtree_size(levels - upper)
            + address(depth - upper, index % wide, levels - upper))


def _levels(leaves: int) -> int:
    """Levels of the smallest subtree with so many leaves."""
    levels = 1
    while FAN_OUT ** (levels - 1) < leaves:
        levels += 1
    return levels


def _widths(leaves: int, levels: int) -> list[int]:
    """Number of nodes at each depth."""
    return [-(-leaves // FAN_OUT ** (levels - 1 - depth)) for depth in range(levels)]


def build_block(leaves: np.ndarray, levels: int) -> np.ndarray:
    """Digests of a subtree in storage order, from those of its leaves; a row is one digest."""
    widths = _widths(len(leaves), levels)
    places = [address(depth, np.arange(width), levels) for depth, width in enumerate(widths)]
    nodes = np.zeros((max(int(p.max()) for p in places) + 1, _DIGEST), np.uint8)
    nodes[places[-1]] = leaves
    for depth in range(levels - 2, -1, -1):
        text = nodes[places[depth + 1]].tobytes().hex().encode()
        step = FAN_OUT * 2 * _DIGEST
        made = b"".join(hashlib.sha256(text[at:at + step]).digest() for at in range(0, len(text), step))
        nodes[places[depth]] = np.frombuffer(made, np.uint8).reshape(-1, _DIGEST)
    return nodes


def siblings(nodes: np.ndarray, leaves: int, levels: int) -> list[list[tuple[str, str]]]:
    """For each depth from the leaves up, every node's siblings before and after it, as hex text."""
    out = []
    for depth in range(levels - 1, 0, -1):
        width = _widths(leaves, levels)[depth]
        text = nodes[address(depth, np.arange(width), levels)].tobytes().hex()
        hexes = 2 * _DIGEST
        runs = [(i - i % FAN_OUT, i, min(i - i % FAN_OUT + FAN_OUT, width)) for i in range(width)]
        out.append([(text[a * hexes:i * hexes], text[(i + 1) * hexes:b * hexes]) for a, i, b in runs])
    return out


def _build(block_levels: int):
    """One block from its leaves (tree, block, position, total, digest, item)."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        n, total = table.num_rows, table.column("total")[0].as_py()
        levels = block_levels if total > FAN_OUT ** (block_levels - 1) else _levels(n)
        digests = np.frombuffer(bytes.fromhex("".join(table.column("digest").to_pylist())), np.uint8)
        nodes = build_block(digests.reshape(-1, _DIGEST), levels)
        items = table.column("item").combine_chunks()
        one = lambda value, kind: pa.array([value], kind)
        return pa.Table.from_arrays(
            [table.column("tree")[:1], table.column("block")[:1], one(total, pa.int64()), one(n, pa.int32()),
             one(levels, pa.int32()), one(nodes[0].tobytes().hex(), pa.string()), one(nodes.tobytes(), pa.binary()),
             pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), items)],
            names=["tree", "block", "total", "n", "levels", "root", "nodes", "items"])

    return run


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's position in its tree and the tree's total, without gathering a tree."""
    inside = staged(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("_at", F.monotonically_increasing_id()), "sorted")
    # the upper bits of _at name the sorted part of the table, the lower ones count its rows
    inside = inside.withColumn("_part", F.shiftright("_at", 33))
    parts = inside.groupBy("tree", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")
    before = F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    parts = parts.select("tree", "_part", (before - F.col("_n") - F.col("_first")).alias("_shift"),
                         F.sum("_n").over(tree).alias("total"))
    return inside.join(parts, ["tree", "_part"]).withColumn("position", F.col("_at") + F.col("_shift"))


def _build_layers(leaves: DataFrame, first: int, block_levels: int) -> tuple[list[DataFrame], DataFrame]:
    """Blocks of all trees, layer by layer, and the blocks that are whole trees or their tops."""
    layers, tops = [], []
    most = FAN_OUT ** (block_levels - 1)
    while True:
        item = leaves.schema["item"].dataType
        schema = StructType([*StructType.fromDDL(
            "tree string, block long, total long, n int, levels int, root string, nodes binary").fields,
            StructField("items", ArrayType(item))])
        at = F.floor(F.col("position") / most).cast("long")
        blocks = staged(leaves.select("tree", at.alias("block"), "position", "total", "digest", "item")
                        .groupBy("tree", "block").applyInArrow(_build(block_levels), schema), "blocks")
        blocks = blocks.withColumn("layer", F.lit(first + len(layers)))
        layers.append(blocks)
        name = F.struct("layer", "tree", "block").alias("item")
        open_tree = F.col("total") > most
        tops.append(blocks.where(~open_tree).select("tree", F.col("root").alias("digest"), name))
        leaves = blocks.where(open_tree).select(
            "tree", F.col("block").alias("position"), F.ceil(F.col("total") / most).alias("total"),
            F.col("root").alias("digest"), name)
        if leaves.isEmpty():
            return layers, reduce(DataFrame.unionByName, tops)


def build_manifest(rows: DataFrame, group: str, digest: str, order: list[str], keep: list[str],
                   block_levels: int = BLOCK_LEVELS) -> Manifest:
    """Build the trees over rows that carry their digest as hex text.

    Within a group, rows ascend by `order`, nulls first, then by digest.  Groups
    ascend by their UTF-8 bytes; null is a group of its own and comes first.
    Rows may repeat; each is a leaf.  `keep` names the columns to store with the
    leaves.
    """
    ship_code(rows.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = staged(rows.select(
        tree.alias("tree"), F.col(digest).alias("digest"), F.struct(*order).alias("_order"),
        F.struct(*keep).alias("item"), F.monotonically_increasing_id().alias("_row")), "leaves")
    layers, tops = _build_layers(_numbered(leaves, ["_order", "digest", "_row"]), 0, block_levels)
    groups = tops.select(F.lit("").alias("tree"), F.col("tree").alias("_group"), "digest", "item")
    trunk, top = _build_layers(_numbered(groups, ["_group"]), len(layers), block_levels)
    root = top.select("digest").first()
    return Manifest(root and root[0], layers[0], layers[1:], trunk)


def _unroll(trunk: bool):
    """Rows (item, path, subroot) of every leaf of a block."""

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in ("n", "levels", "nodes", "above", "subroot", "items")}
                n, levels = row["n"].as_py(), row["levels"].as_py()
                nodes = np.frombuffer(row["nodes"].as_py(), np.uint8).reshape(-1, _DIGEST)
                own = siblings(nodes, n, levels)
                above = [(s["before"], s["after"]) for s in row["above"].as_py() or []]
                path = []
                for leaf in range(n):
                    for level in own:
                        path.append(level[leaf])
                        leaf //= FAN_OUT
                    path += above
                steps = pa.StructArray.from_arrays(
                    [pa.array([s[k] for s in path], pa.string()) for k in (0, 1)], names=["before", "after"])
                if trunk:
                    leaves = nodes[address(levels - 1, np.arange(n), levels)].tobytes().hex()
                    subroots = [leaves[a:a + 2 * _DIGEST] for a in range(0, len(leaves), 2 * _DIGEST)]
                else:
                    subroots = [row["subroot"].as_py()] * n
                yield pa.RecordBatch.from_arrays(
                    [row["items"].values,
                     pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * (len(own) + len(above)), pa.int32()), steps),
                     pa.array(subroots, pa.string())], names=["item", "path", "subroot"])

    return run


def proofs(manifest: Manifest) -> DataFrame:
    """Return the stored columns of every row, its `path` and the `subroot` of its group.

    A path lists, from the leaf up to the root, the siblings before and after
    the node at each level; see `fold`.
    """
    none = F.lit(None).cast(StructType.fromDDL(_PATH)[0].dataType)
    above = None
    for blocks, trunk in [*((b, True) for b in reversed(manifest.trunk)),
                          *((b, False) for b in reversed(manifest.layers)), (manifest.leaves, False)]:
        if above is None:
            met = blocks.withColumn("above", none).withColumn("subroot", F.lit(None).cast("string"))
        else:
            met = blocks.join(above, ["layer", "tree", "block"], "left")
        schema = StructType([StructField("item", blocks.schema["items"].dataType.elementType),
                             *StructType.fromDDL(f"{_PATH}, subroot string").fields])
        found = (met.select("n", "levels", "nodes", "above", "subroot", "items")
                 .mapInArrow(_unroll(trunk), schema).select("item.*", "path", "subroot"))
        if blocks is manifest.leaves:
            return found
        found = staged(found.withColumnRenamed("path", "above"), "paths")
        above = found if above is None else above.unionByName(found)


def fold(digest: Column, path: Column) -> Column:
    """Root digest that follows from a leaf's digest and its path."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def path_digest(path: Column) -> Column:
    """Digest of all siblings on a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def document_proofs(docs: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Manifest of documents by source, and a check of every document against it.

    To show that the check notices changes, the text of each document whose id
    has a checksum divisible by 5 is lower-cased (A-Z) before it is checked; it
    fails if that changed anything.  Returned per row: doc_id, its digest
    `leaf`, the `subroot` of its source, the `root`, `proof_sha256` over all
    siblings on its path, the `folded_root` that follows from the checked text,
    and whether it is `verified`.  Rows with nulls or repeated ids are leaves
    like others; an empty table has no rows.
    """
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0,
                     row_digest(*fields[:-1], F.translate("text", upper, upper.lower())))
    rows = docs.select("doc_id", "source", row_digest(*fields).alias("leaf"), changed.alias("changed"))
    manifest = build_manifest(rows, "source", "leaf", ["doc_id"], ["doc_id", "leaf", "changed"], block_levels)
    checked = proofs(manifest).withColumn("folded_root", fold(F.coalesce("changed", "leaf"), F.col("path")))
    root = F.lit(manifest.root).cast("string")
    return checked.select("doc_id", "leaf", "subroot", root.alias("root"), path_digest(F.col("path")).alias("proof_sha256"),
                          "folded_root", (F.col("folded_root") == root).alias("verified"))
