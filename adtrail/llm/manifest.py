"""A Merkle manifest of a dataset: one root hash that vouches for every row.

Every row is a leaf.  The leaves of a part of the dataset (a language, say)
form a tree in id order, and the parts' roots form the tree above.  A row's
proof is the list of sibling hashes on its way to the root, which is enough
to check that row without the rest of the data.

Trees are stored in blocks of ``2 ** levels`` leaves, built by as many tasks as
there are blocks.  The root of a block is a leaf of the next, smaller table
of blocks, and so on.  Inside a block the nodes stand in van Emde Boas order:
the upper half of the levels first, then each subtree below it, each of them
ordered the same way.  Nodes on one path thus lie close together at any
scale, and :func:`address` finds any of them by arithmetic, without pointers.
"""

from __future__ import annotations

from binascii import hexlify, unhexlify
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.llm.near_duplicates import spread_join
from adtrail.llm.texts import packed, unpacked
from adtrail.operators.ordering import with_position
from adtrail.tables import store_table

#: Levels of pairing inside a block, which has up to 2 ** LEVELS leaves.
LEVELS = 10
DIGEST = 32
PROOF = "array<struct<digest: string, left: boolean>>"
BLOCKS = "tree long, block long, n long, width int, top string, nodes binary"
ABOVE = f"struct<subroot: string, root: string, proof: {PROOF}>"
STEP = pa.struct([("digest", pa.string()), ("left", pa.bool_())])


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields: each ``-`` if NULL, else its UTF-8 length, ``:`` and its value."""
    written = (field.cast("string") for field in fields)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in written)), 256)


def address(height: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes ``index`` of level ``depth`` stand in a stored tree of ``height`` levels."""
    if height == 1:
        return np.zeros_like(index)
    top = height // 2
    bottom = height - top
    if depth < top:
        return address(top, depth, index)
    below = depth - top
    subtrees = (1 << top) - 1 + (index >> below) * ((1 << bottom) - 1)
    return subtrees + address(bottom, below, index & ((1 << below) - 1))


def pairings(n: int, levels: int) -> int:
    """Levels of pairing in a block of a tree with ``n`` leaves: all of them, or until one node remains."""
    return min(levels, (n - 1).bit_length())


def build_block(leaves: list[bytes], height: int) -> tuple[bytes, np.ndarray]:
    """The top hash and the stored nodes of a block; hashes are hexadecimal text."""
    nodes = np.zeros(((1 << height) - 1, DIGEST), np.uint8)
    row = leaves
    for depth in reversed(range(height)):
        nodes[address(height, depth, np.arange(len(row)))] = np.frombuffer(unhexlify(b"".join(row)), np.uint8).reshape(-1, DIGEST)
        if depth:
            row = [sha256(b"".join(row[at : at + 2])).hexdigest().encode() for at in range(0, len(row), 2)]
    return row[0], nodes


def siblings(nodes: np.ndarray, height: int, width: int, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The siblings of the leaves ``index`` from the lowest level up, and whether each stands left.

    A node that is alone in its pair has an empty sibling.
    """
    digests, left = np.zeros((len(index), height - 1), f"S{2 * DIGEST}"), np.zeros((len(index), height - 1), bool)
    for step, depth in enumerate(reversed(range(1, height))):
        beside = index ^ 1
        there = beside < width
        found = nodes[address(height, depth, beside[there])]
        digests[there, step] = np.frombuffer(hexlify(found.tobytes()), f"S{2 * DIGEST}")
        left[:, step] = beside < index
        index, width = index >> 1, (width + 1) >> 1
    return digests, left


def _build(levels: int):
    def build(group: pa.Table) -> pa.Table:
        group = group.sort_by("position")
        first = {name: group[name][0].as_py() for name in ("tree", "block", "n")}
        top, nodes = build_block([digest.encode() for digest in group["digest"].to_pylist()], pairings(first["n"], levels) + 1)
        return pa.Table.from_pylist([first | {"width": len(group), "top": top.decode(), "nodes": nodes.tobytes()}], BLOCK_SCHEMA)

    return build


BLOCK_SCHEMA = pa.schema([("tree", pa.int64()), ("block", pa.int64()), ("n", pa.int64()), ("width", pa.int32()), ("top", pa.string()), ("nodes", pa.binary())])


def _prove(levels: int):
    def prove(members: pa.Table, blocks: pa.Table) -> pa.Table:
        block = blocks.drop_columns("above").to_pylist()[0]
        above = blocks["above"][0].as_py()
        height = pairings(block["n"], levels) + 1
        nodes = np.frombuffer(block["nodes"], np.uint8).reshape(-1, DIGEST)
        index = members["position"].to_numpy() & ((1 << levels) - 1)
        digests, left = siblings(nodes, height, block["width"], index)
        rows, upper = len(members), above["proof"]
        digests = np.hstack([digests, np.tile(np.array([step["digest"] for step in upper], digests.dtype), (rows, 1))])
        left = np.hstack([left, np.tile(np.array([step["left"] for step in upper], bool), (rows, 1))])
        steps = pa.StructArray.from_arrays([pa.array(digests.ravel().astype(str).tolist(), pa.string()), pa.array(left.ravel())], fields=list(STEP))
        proof = pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * digests.shape[1]), steps)
        repeated = [pa.array([above[name]] * rows, pa.string()) for name in ("subroot", "root")]
        return members.drop_columns("block").append_column("above", pa.StructArray.from_arrays([*repeated, proof], ["subroot", "root", "proof"]))

    return prove


def _in_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.shiftright("position", levels))


def build_trees(nodes: DataFrame, most: int, levels: int = LEVELS) -> list[DataFrame]:
    """The stored block tables of all trees, lowest first.

    ``nodes`` has the leaves: ``tree``, ``position`` from 0 without gaps, ``n``
    leaves in the tree, and ``digest``.  ``most`` is the largest ``n``.  In the
    last table every tree is one block, whose ``top`` is the tree's root.
    """
    tables = []
    while True:
        grouped = _in_blocks(nodes.select("tree", "position", "n", "digest"), levels).groupBy("tree", "block")
        blocks = store_table(nodes.sparkSession, grouped.applyInArrow(_build(levels), BLOCKS), "manifest-blocks")
        tables.append(blocks)
        if most <= 1 << levels:
            return tables
        most = -(-most >> levels)
        nodes = blocks.select("tree", F.col("block").alias("position"), F.ceil(F.col("n") / (1 << levels)).alias("n"), F.col("top").alias("digest"))


def prove(members: DataFrame, tables: list[DataFrame], above: DataFrame, levels: int = LEVELS) -> DataFrame:
    """``members`` with ``above``: subroot, root and proof of each.

    ``members`` are leaves (``tree``, ``position`` and any other columns) of
    the trees in ``tables``; ``above`` holds what is known of each tree's root.
    """
    known = above.withColumn("block", F.lit(0).cast("long"))
    for number in reversed(range(len(tables))):
        nodes = members if number == 0 else tables[number - 1].select("tree", F.col("block").alias("position"))
        keyed, located = _in_blocks(nodes, levels), tables[number].join(known, ["tree", "block"])
        schema = T.StructType([*nodes.schema.fields, *T.StructType.fromDDL(f"above {ABOVE}").fields])
        proven = keyed.groupBy("tree", "block").cogroup(located.groupBy("tree", "block")).applyInArrow(_prove(levels), schema)
        known = proven if number == 0 else proven.withColumnRenamed("position", "block")
    return known


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    join = lambda node, step: F.when(step["left"], F.concat(step["digest"], node)).otherwise(F.concat(node, step["digest"]))
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(join(node, step), 256))


def add_proofs(leaves: DataFrame, id_col: str = "doc_id", part_col: str = "lang", leaf_col: str = "leaf", levels: int = LEVELS) -> DataFrame:
    """``leaves`` with ``subroot`` (of the row's part), ``root`` (of the dataset) and ``proof``.

    ``leaf_col`` holds hashes as hexadecimal text, see :func:`leaf_digest`.
    Parts stand in bytewise order, a missing part first; within a part rows
    stand by id, then leaf, missing ids first, so repeated rows are leaves of
    their own and the root does not depend on how the input is split.  A
    proof step has the sibling's ``digest``, empty where a node is alone,
    and whether it stands ``left``.  Other columns travel along, so leave long
    texts out.  An empty table gives an empty one; columns named like the new
    ones are replaced.  Tasks hold a block each, whatever the parts' sizes.
    """
    spark = leaves.sparkSession
    part = F.coalesce(F.concat(F.lit("="), F.col(part_col).cast("string")), F.lit(""))
    rows = store_table(spark, packed(leaves, part=part, id=F.col(id_col), digest=F.col(leaf_col)), "manifest-leaves")
    placed = with_position(rows, [F.asc("part"), F.asc_nulls_first("id"), F.asc("digest")], "place")
    parts = placed.groupBy("part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    trees = with_position(parts, [F.asc("part")], "tree").withColumn("tree", F.col("tree").cast("long") - 1)
    most, n_trees = trees.agg(F.coalesce(F.max("n"), F.lit(0)), F.count("*")).first()

    located = spread_join(placed, trees, "part", F.col("place"))
    nodes = store_table(spark, located.select("tree", (F.col("place") - F.col("first")).cast("long").alias("position"), "n", "digest", "row"), "manifest-nodes")
    tables = build_trees(nodes, most, levels)
    subroots = tables[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"), F.lit(n_trees).cast("long").alias("n"), F.col("top").alias("digest"))
    upper = build_trees(subroots, n_trees, levels)
    root = upper[-1].select("tree", F.struct(F.lit(None).cast("string").alias("subroot"), F.col("top").alias("root"), F.array().cast(PROOF).alias("proof")).alias("above"))
    of_parts = prove(subroots, upper, root, levels).select(F.col("position").alias("tree"), F.struct(F.col("digest").alias("subroot"), "above.root", "above.proof").alias("above"))
    proven = prove(nodes.select("tree", "position", "row"), tables, of_parts, levels)
    return unpacked(proven.select("row", "above.*"), leaves, "subroot", "root", "proof")
