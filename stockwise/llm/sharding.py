"""Shards cut along a Hilbert curve through document metadata.

Every metadata column is quantised into a few levels; the levels name a cell
of a grid, and a space-filling curve orders the cells so that neighbours on
the curve are neighbours in every column.  Cutting the sorted documents into
runs gives shards with narrow ranges in all columns at once, which lets a
reader skip most files whichever column it filters on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwise.llm.tables import written

#: Levels per column are ``2 ** LEVEL_BITS``.
LEVEL_BITS = 4


def hilbert_position(cell: tuple[int, ...], bits: int) -> int:
    """Where a grid cell lies on the Hilbert curve (Skilling's transposed form)."""
    axes, n = list(cell), len(cell)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(n):
            if axes[i] >> bit & 1:
                axes[0] ^= low
            else:
                swap = (axes[0] ^ axes[i]) & low
                axes[0] ^= swap
                axes[i] ^= swap
    for i in range(1, n):
        axes[i] ^= axes[i - 1]
    turn = reduce(lambda t, bit: t ^ ((1 << bit) - 1) if axes[-1] >> bit & 1 else t, range(bits - 1, 0, -1), 0)
    axes = [axis ^ turn for axis in axes]
    return int("".join(str(axis >> bit & 1) for bit in range(bits - 1, -1, -1) for axis in axes), 2)


def _is_number(kind: str) -> bool:
    return kind in ("tinyint", "smallint", "int", "bigint", "float", "double") or kind.startswith("decimal")


def _text_cuts(values: DataFrame, shares: list[float]) -> list[str]:
    """The texts in column ``value`` up to which at least these shares of the rows lie, in sorted order."""
    counted = written(
        values.filter("value IS NOT NULL").groupBy("value").agg(F.count("*").alias("n"))
        .repartitionByRange("value").withColumn("part", F.spark_partition_id()),
        "value_counts",
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counted.groupBy("part").agg(F.sum("n").alias("rows")).select(
        "part",
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"),
        F.sum("rows").over(Window.partitionBy()).alias("total"),
    )
    reached = F.col("before") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    cuts = counted.join(F.broadcast(parts), "part").withColumn("reached", reached).agg(*(
        F.min(F.when(F.col("reached") >= share * F.col("total"), F.col("value"))).alias(f"c{i}")
        for i, share in enumerate(shares)
    )).first()
    return [cut for cut in cuts if cut is not None]


def curve_position(documents: DataFrame, columns: tuple[str, ...], bits: int = LEVEL_BITS) -> Column:
    """Each row's place on the Hilbert curve through ``columns``, cut at their quantiles.

    Only ``2 ** bits - 1`` cut points per column reach the driver.  Nulls
    take the lowest level.
    """
    kinds = dict(documents.dtypes)
    values = [F.col(c).cast("double" if _is_number(kinds[c]) else "string") for c in columns]
    shares = [k / (1 << bits) for k in range(1, 1 << bits)]
    cuts = [
        documents.agg(F.percentile_approx(value, shares)).first()[0] if _is_number(kinds[c])
        else _text_cuts(documents.select(value.alias("value")), shares)
        for c, value in zip(columns, values, strict=True)
    ]
    cell = F.lit(0)
    for value, points in zip(values, cuts, strict=True):
        level = reduce(lambda total, cut: total + F.when(value > cut, 1).otherwise(0), points or [], F.lit(0))
        cell = cell * (1 << bits) + level
    n = len(columns)
    curve = (
        hilbert_position(tuple(number >> bits * (n - 1 - i) & ((1 << bits) - 1) for i in range(n)), bits)
        for number in range(1 << bits * n)
    )
    return F.get(F.split(F.lit(",".join(map(str, curve))), ","), cell).cast("int")


def assign_shards(keyed: DataFrame, shards: int, doc_id: str = "doc_id") -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (from 0, without gaps in a shard).

    ``keyed`` has ``curve``, the place on the curve, and ``text_hash``.  Row
    counts of shards differ by one at most.  Equal texts stand next to each
    other, at the place of the first of them on the curve, so they share a
    shard unless a cut falls among them.  Rows equal in every respect take
    their slots in any order.
    """
    scattered = written(
        keyed.groupBy(F.col("text_hash").alias("_hash"))
        .agg(F.min("curve").alias("_first"), F.max("curve").alias("_last")).filter("_first < _last"),
        "scattered_copies",
    )
    order = ("_place", "text_hash", doc_id)
    ordered = written(
        keyed.join(scattered, F.col("text_hash") == F.col("_hash"), "left")
        .withColumn("_place", F.coalesce("_first", "curve")).drop("_hash", "_first", "_last")
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_row", 33)),
        "curve_order",
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("_part").agg(F.count("*").alias("_rows")).select(
        "_part",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"),
        F.sum("_rows").over(Window.partitionBy()).alias("_total"),
    )
    return (
        ordered.join(F.broadcast(parts), "_part")
        .withColumn("_rank", F.col("_before") + F.col("_row").bitwiseAND(F.lit((1 << 33) - 1)))
        .withColumn("shard", F.expr(f"int(_rank * {shards} div _total)"))
        .withColumn("slot", F.expr(f"_rank - (shard * _total + {shards - 1}) div {shards}"))
        .drop("_part", "_row", "_place", "_before", "_total", "_rank")
    )
