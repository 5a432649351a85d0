"""Exact percentiles of groups of any size.

Equal values are counted first.  Approximate quantiles then cut each group's
distinct values into ranges; how many rows lie below a range tells which
range holds a rank, and a running count within it finds the value.  No task
holds more than one range of one group.

The cuts are taken once, for they depend on the order in which Spark merges
partitions: ranges that are worked out again later must be the same ones.
Only they reach the driver, one short row per group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges a group's distinct values are cut into.
RANGES = 64


def _same(left: DataFrame, right: DataFrame, by: list[str]):
    return reduce(lambda a, b: a & b, (left[c].eqNullSafe(right[f"_{c}"]) for c in by))


def _renamed(df: DataFrame, by: list[str]) -> DataFrame:
    return df.withColumnsRenamed({c: f"_{c}" for c in by})


def interpolated(found: Column) -> Column:
    """The percentile between two neighbouring values, by linear interpolation."""
    share = found["share"]
    return F.when(share == 0, found["below"]).otherwise((1 - share) * found["below"] + share * found["above"])


def with_percentiles(
    grouped: DataFrame, rows: DataFrame, by: list[str], qs: list[float], value: str = "value", name: str = "_p"
) -> DataFrame:
    """Add the exact, linearly interpolated percentiles of ``rows`` to one row per group.

    ``name`` is an array in the order of ``qs``; NULL values do not count,
    and groups without others get NULL.
    """
    found = with_neighbours(grouped, rows, by, qs, value, name)
    return found.withColumn(name, F.transform(name, interpolated))


def with_neighbours(
    grouped: DataFrame, rows: DataFrame, by: list[str], qs: list[float], value: str = "value", name: str = "_p"
) -> DataFrame:
    """Add the values on either side of each percentile, ``below`` and ``above``, and the ``share`` of the way up.

    A monotone change of the rows moves these values like all others, so
    the percentiles after it follow from the neighbours before it.
    """
    counts = rows.filter(F.col(value).isNotNull()).groupBy(*by, F.col(value).alias("v")).agg(F.count("*").alias("n"))
    cuts = counts.groupBy(*by).agg(
        F.percentile_approx("v", [k / RANGES for k in range(1, RANGES)], 1000).alias("cuts"), F.sum("n").alias("total")
    )
    cuts = F.broadcast(_renamed(rows.sparkSession.createDataFrame(cuts.collect(), cuts.schema), by))
    ranged = counts.join(cuts, _same(counts, cuts, by)).select(
        *by, "v", "n", "total", F.size(F.filter("cuts", lambda cut: cut < F.col("v"))).alias("range")
    )
    before = Window.partitionBy(*by).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(*by, "range").agg(F.sum("n").alias("rows")).select(
        *by, F.col("range").alias("_range"), F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")
    )
    starts = _renamed(starts, by)
    within = Window.partitionBy(*by, "range").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (
        ranged.withColumn("upto", F.sum("n").over(within))
        .join(starts, _same(ranged, starts, by) & (F.col("range") == F.col("_range")))
        .withColumn("last", F.col("start") + F.col("upto") - 1)
        .withColumn("first", F.col("last") - F.col("n") + 1)
    )

    def percentile(q: float):
        place = F.lit(float(q)) * (F.col("total") - 1)
        low, high = F.floor(place), F.ceil(place)
        below, above = (F.max(F.when(rank.between(F.col("first"), F.col("last")), F.col("v"))) for rank in (low, high))
        return F.struct(below.alias("below"), above.alias("above"), F.max(place - low).alias("share"))

    found = _renamed(ranked.groupBy(*by).agg(F.array(*(percentile(q) for q in qs)).alias(name)), by)
    return grouped.join(found, _same(grouped, found, by), "left").drop(*(f"_{c}" for c in by))
