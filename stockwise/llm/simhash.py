"""Near-duplicate documents by SimHash fingerprints, searched with vantage-point trees.

Fingerprints are divided into shards by a tree of vantage points: at each
node they part by their Hamming distance to one fingerprint, and those just
outside the boundary also visit the inside.  By the triangle inequality
every pair within the search radius then meets in some shard.  Each shard
divides its own fingerprints the same way, down to groups small enough to
compare directly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.llm.components import connected_components
from stockwise.llm.tables import written

#: Distinct fingerprints that shape the tree of shards, and how many a shard should hold.
SAMPLE = 20_000
SHARD_ROWS = 20_000
#: Above this a shard's pairs are found through shared neighbours instead, in groups of at most 65.
CROWDED_ROWS = 2_000_000
#: Fingerprints compared directly, and how many rows are compared with all others at once.
_DIRECT, _ROWS = 512, 64

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint_of(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """A bit is 1 if it is set in over half the hashes of the text's word shingles; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return digest(b" ".join(words), seed)
    total = len(words) - shingle + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, total, 1 << 16):
        part = words[at:at + (1 << 16) + shingle - 1]
        hashes = [digest(s, seed) for s in map(b" ".join, zip(*(part[k:] for k in range(shingle)), strict=False))]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(text: Column, shingle: int = 3, seed: int = 42) -> Column:
    """Each whole text's 64-bit fingerprint as a signed long."""

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint_of(text.as_py(), shingle, seed) for text in texts], np.uint64)
        return pa.array(found.view(np.int64))

    return compute(text)


@dataclass
class _Node:
    """Fingerprints within ``reach`` of ``point`` go inside, the others outside."""

    point: np.uint64
    reach: int
    inside: _Node | int
    outside: _Node | int


def _part(prints: np.ndarray, radius: int) -> tuple[np.uint64, int, np.ndarray] | None:
    """A vantage point and boundary that divide the fingerprints, or None if none does so usefully."""
    for point in prints[:: max(1, len(prints) // 4)][:4]:
        distance = np.bitwise_count(prints ^ point)
        reach = int(np.median(distance))
        if reach == distance.max():
            reach -= 1
        inner, outer = np.count_nonzero(distance <= reach + radius), np.count_nonzero(distance > reach)
        if max(inner, outer) <= 0.8 * len(prints):
            return point, reach, distance
    return None


def build_tree(sample: np.ndarray, leaf: int, radius: int) -> tuple[_Node | int, int]:
    """A tree whose leaves hold about ``leaf`` of the sampled fingerprints, and its number of leaves."""
    leaves = 0

    def grow(prints: np.ndarray) -> _Node | int:
        nonlocal leaves
        parted = _part(prints, radius) if len(prints) > max(leaf, 1) else None
        if parted is None:
            leaves += 1
            return leaves - 1
        point, reach, distance = parted
        return _Node(point, reach, grow(prints[distance <= reach]), grow(prints[distance > reach]))

    return grow(sample), leaves


def route(tree: _Node | int, prints: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf with the positions of the fingerprints that belong to it or visit it."""
    waiting = [(tree, np.arange(len(prints)))]
    while waiting:
        node, rows = waiting.pop()
        if not isinstance(node, _Node):
            yield node, rows
        elif len(rows):
            distance = np.bitwise_count(prints[rows] ^ node.point)
            waiting.append((node.inside, rows[distance <= node.reach + radius]))
            waiting.append((node.outside, rows[distance > node.reach]))


def spanning_links(prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions within ``radius`` that connect all fingerprints connected by such pairs."""
    waiting = [np.arange(len(prints))]
    while waiting:
        rows = waiting.pop()
        parted = _part(prints[rows], radius) if len(rows) > _DIRECT else None
        if parted is None:
            yield from _direct_links(prints, rows, radius)
        else:
            _, reach, distance = parted
            waiting += [rows[distance <= reach + radius], rows[distance > reach]]


def _direct_links(prints: np.ndarray, rows: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search outwards from one fingerprint after another; whatever is reached is not looked for again."""
    linked = np.zeros(len(rows), bool)
    for at in range(0, len(rows), _ROWS):
        near = np.bitwise_count(prints[rows[at:at + _ROWS], None] ^ prints[rows]) <= radius
        linked[at:at + _ROWS] = near.sum(axis=1) > 1
    rest = rows[linked]
    while len(rest):
        frontier, rest = rest[:1], rest[1:]
        while len(frontier) and len(rest):
            now, frontier = frontier[:_ROWS], frontier[_ROWS:]
            near = np.bitwise_count(prints[now, None] ^ prints[rest]) <= radius
            reached = near.any(axis=0)
            if reached.any():
                yield now[near.argmax(axis=0)[reached]], rest[reached]
                frontier, rest = np.concatenate([frontier, rest[reached]]), rest[~reached]


def _links_in_shards(shards: DataFrame, radius: int) -> DataFrame:
    def search(shard: pa.Table) -> pa.Table:
        ids = shard["first_id"].to_numpy()
        links = list(spanning_links(shard["fingerprint"].to_numpy().view(np.uint64), radius))
        left, right = (np.concatenate([ids[link[side]] for link in links] or [ids[:0]]) for side in (0, 1))
        return pa.table({"a": pa.array(left, pa.int64()), "b": pa.array(right, pa.int64())})

    return shards.groupBy("shard").applyInArrow(search, "a long, b long")


def _links_by_neighbours(prints: DataFrame) -> DataFrame:
    """Links within two bits: such fingerprints share a neighbour one bit away from both, or are one apart."""
    flips = F.array(F.lit(0).cast("long"), *(F.lit(-(1 << 63) if bit == 63 else 1 << bit) for bit in range(64)))
    shared = (
        prints.select("first_id", F.explode(F.transform(flips, lambda f: F.col("fingerprint").bitwiseXOR(f))).alias("n"))
        .groupBy("n").agg(F.collect_set("first_id").alias("ids")).filter(F.size("ids") > 1)
    )
    return shared.select(F.array_min("ids").alias("a"), F.explode("ids").alias("b")).filter("a != b").distinct()


def find_links(
    prints: DataFrame, radius: int = 2, shard_rows: int = SHARD_ROWS, crowded_rows: int = CROWDED_ROWS
) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints connected by distances up to ``radius`` (at most 2).

    ``prints`` has one row per distinct ``fingerprint`` with its ``first_id``.
    The tree of shards is fitted on at most ``SAMPLE`` of them.
    """
    total = prints.count()
    sample = prints.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).toArrow()
    sampled = sample["fingerprint"].to_numpy().view(np.uint64)
    tree, _ = build_tree(sampled, len(sampled) * shard_rows // max(total, 1), radius)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, rows in route(tree, batch["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64), radius):
                if len(rows):
                    part = batch.take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), shard, np.int32)), part["fingerprint"], part["first_id"]],
                        ["shard", "fingerprint", "first_id"],
                    )

    shards = written(
        prints.select("fingerprint", "first_id").mapInArrow(assign, "shard int, fingerprint long, first_id long"),
        "fingerprint_shards",
    )
    crowded = [r.shard for r in shards.groupBy("shard").count().filter(F.col("count") > crowded_rows).collect()]
    links = _links_in_shards(shards.filter(~F.col("shard").isin(crowded)), radius)
    if crowded:
        links = links.unionByName(_links_by_neighbours(shards.filter(F.col("shard").isin(crowded))))
    return links


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", fingerprint: str = "fingerprint", radius: int = 2) -> DataFrame:
    """Each document's ``component_id``: the smallest id it is linked to, directly or through others.

    ``documents`` needs an integer id and a ``fingerprints`` column, and is
    read twice, so pass a written table.  Equal fingerprints are always
    linked, those of texts without words too.  Repeated rows share a
    component; a null id counts for nothing, so documents linked only to
    null ids get a null component.
    """
    prints = written(
        documents.groupBy(F.col(fingerprint).alias("fingerprint")).agg(F.min(doc_id).cast("long").alias("first_id")),
        "fingerprints",
    )
    roots = connected_components(find_links(prints.filter("first_id IS NOT NULL"), radius))
    components = prints.join(roots, prints["first_id"] == roots["node"], "left").select(
        F.col("fingerprint").alias("_fingerprint"), F.coalesce("component", "first_id").alias("component_id")
    )
    return documents.drop("component_id").join(
        components, F.col(fingerprint) == F.col("_fingerprint"), "left"
    ).drop("_fingerprint")
