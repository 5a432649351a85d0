"""A Merkle manifest: proofs that a document belongs to a published dataset.

Documents are the leaves of one hash tree per group (a language, say); the
roots of the groups are the leaves of a last tree, whose root stands for the
dataset.  A document's witness lists, level by level, the digests that stood
before and after its own when its run of ``FAN`` siblings was hashed.  With
the witness alone anyone can recompute the root from the document.

Trees grow by appending.  Each task appends an aligned block of leaves in
order: an appended node takes the open siblings before it as the first part
of its witness, and every later sibling extends the witnesses of those still
open.  The roots of the blocks are the nodes appended in the next round, so no
task ever holds more than one block, however large a group is.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwise.llm.tables import written

#: Siblings hashed into one parent, and the levels that a block of leaves spans.
FAN = 8
BLOCK_LEVELS = 4

_WITNESS = "array<struct<before: binary, after: binary>>"
_WITNESS_ARROW = pa.list_(pa.struct([("before", pa.binary()), ("after", pa.binary())]))


def leaf_digest(columns: list[Column]) -> Column:
    """Hexadecimal SHA-256 of values in order, each with its length in bytes; a null is a hyphen."""
    def framed(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(framed, columns)), 256)


class _Node:
    """A subtree: its digest, the siblings seen so far on either side, and the subtree it became part of."""

    __slots__ = ("digest", "before", "after", "parent")

    def __init__(self, digest: bytes):
        self.digest, self.before, self.after, self.parent = digest, b"", b"", None


class _Block:
    """Open runs of siblings, one per level, of a tree that grows by appending."""

    def __init__(self):
        self.open: list[list[_Node]] = [[]]
        self.count = [0]

    def append(self, node: _Node, level: int = 0) -> None:
        if level == len(self.open):
            self.open.append([])
            self.count.append(0)
        run = self.open[level]
        node.before = b"".join(sibling.digest for sibling in run)
        for sibling in run:
            sibling.after += node.digest
        run.append(node)
        self.count[level] += 1
        if len(run) == FAN:
            self.close(level)

    def close(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        parent = _Node(hashlib.sha256("".join(node.digest.hex() for node in run).encode()).digest())
        for node in run:
            node.parent = parent
        self.append(parent, level + 1)

    def finish(self, levels: int | None) -> None:
        """Close the last runs up to ``levels``, or up to the level that has one node."""
        level = 0
        while level < levels if levels is not None else self.count[level] > 1:
            if self.open[level]:
                self.close(level)
            level += 1


def _grow(nodes: pa.Table, levels: int) -> pa.Table:
    """Add to one block's nodes their witnesses up to the block's root, and that root."""
    nodes = nodes.take(pc.sort_indices(nodes["position"]))
    block = _Block()
    leaves = [_Node(digest) for digest in nodes["digest"].to_pylist()]
    for leaf in leaves:
        block.append(leaf)
    block.finish(None if nodes["size"][0].as_py() <= FAN**levels else levels)
    witnesses = []
    for leaf in leaves:
        witness, node = [], leaf
        while node.parent is not None:
            witness.append({"before": node.before, "after": node.after})
            node = node.parent
        witnesses.append(witness)
    return nodes.append_column("witness", pa.array(witnesses, _WITNESS_ARROW)).append_column(
        "top", pa.array([node.digest] * len(leaves), pa.binary())
    )


def _placed(nodes: DataFrame) -> DataFrame:
    """Number the nodes of every tree from 0 by ``key``, and add the tree's ``size``.

    Rows are sorted in ranges over the whole table, so a tree with most of
    the rows spreads over many tasks.
    """
    order = ("tree", "key", "digest")
    ordered = written(
        nodes.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id()),
        "manifest_order",
    ).withColumn("_part", F.shiftright("_row", 33))
    trees = ordered.groupBy("_part", "tree").agg(F.count("*").alias("_rows"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy("tree").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = trees.select(
        "_part", "tree", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_rows").over(Window.partitionBy("tree")).alias("size"),
    )
    return ordered.join(starts, ["_part", "tree"]).withColumn(
        "position", F.col("_row") - F.col("_first") + F.col("_before")
    ).drop("_row", "_part", "_first", "_before", "key")


def _witnessed(nodes: DataFrame, levels: int) -> tuple[DataFrame, DataFrame]:
    """The nodes with their witness up to the root of their tree, and the roots by ``tree``.

    ``nodes`` has ``tree``, ``key`` (the order within the tree), ``digest``
    and ``row``, which is passed on.
    """
    length = FAN**levels
    block = F.expr(f"position div {length}")
    appended, rounds = _placed(nodes), []
    while True:
        blocks = appended.withColumn("_block", block)
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in blocks.schema)
        rounds.append(written(
            blocks.groupBy("tree", "_block").applyInArrow(
                lambda nodes: _grow(nodes, levels), f"{schema}, witness {_WITNESS}, top binary"
            ),
            "manifest_blocks",
        ))
        appended = rounds[-1].filter(f"position % {length} = 0").select(
            "tree", block.alias("position"), F.col("top").alias("digest"),
            F.expr(f"(size + {length - 1}) div {length}").alias("size"),
        )
        if appended.filter("size > 1").isEmpty():
            break
    witnessed = rounds.pop()
    while rounds:
        upper = witnessed.select("tree", F.col("position").alias("_block"), F.col("witness").alias("_upper"))
        witnessed = rounds.pop().join(upper, ["tree", "_block"]).withColumn(
            "witness", F.concat("witness", "_upper")
        ).drop("_block", "_upper")
    return witnessed, appended.select("tree", "digest")


def build_manifest(
    leaves: DataFrame, group: str = "lang", doc_id: str = "doc_id", leaf: str = "leaf", block_levels: int = BLOCK_LEVELS
) -> DataFrame:
    """Add the witness of every document, and the roots of its group and of the dataset.

    ``leaves`` has one row per document: its id, its group and its hexadecimal
    digest.  Within a group leaves stand by id, a null id first, repeated ids
    by digest; groups stand by name in UTF-8 bytes, a null group first.  Adds
    ``subroot``, ``root`` and ``witness``, in place of columns of these names;
    other columns stay.  A task hashes blocks of ``FAN ** block_levels``
    leaves, which changes no result.  A lone leaf is its group's root and has no siblings
    there.  An empty table gives no rows.
    """
    documents = leaves.drop("subroot", "root", "witness")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    nodes = documents.select(
        tree.alias("tree"), F.col(doc_id).alias("key"), F.unhex(F.col(leaf)).alias("digest"), F.struct("*").alias("row")
    )
    witnessed, groups = _witnessed(written(nodes, "manifest_leaves"), block_levels)
    top, root = _witnessed(groups.select(
        F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.struct("tree").alias("row")
    ), block_levels)
    roots = top.select(
        F.col("row.tree").alias("tree"), F.col("digest").alias("_subroot"), F.col("witness").alias("_upper")
    ).crossJoin(F.broadcast(root.select(F.col("digest").alias("_root"))))
    return witnessed.join(roots, "tree").select(
        "row.*", F.lower(F.hex("_subroot")).alias("subroot"), F.lower(F.hex("_root")).alias("root"),
        F.concat("witness", "_upper").alias("witness"),
    )


def root_from(leaf: Column, witness: Column) -> Column:
    """The dataset's root that follows from a leaf digest and its witness."""
    return F.aggregate(witness, leaf, lambda digest, level: F.sha2(
        F.concat(F.lower(F.hex(level["before"])), digest, F.lower(F.hex(level["after"]))), 256
    ))


def witness_digest(witness: Column) -> Column:
    """One digest for a whole witness: its siblings' digests from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(
        witness, lambda level: F.lower(F.concat(F.hex(level["before"]), F.hex(level["after"])))
    ), ""), 256)
