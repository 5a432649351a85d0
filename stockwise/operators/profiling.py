"""Distribution profiles, class counts, correlations and chart summaries.

Per-variable statistics are computed on the long form
``(variable, value)`` grouped by variable, so adding a variable adds rows,
not columns.  Percentiles are exact (``percentile`` interpolates at
position (n-1)q like NumPy); ``approx_percentiles`` is the bounded-memory
alternative for very large catalogues.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwise.functions import rint_round
from stockwise.operators.quantiles import with_percentiles

DESCRIBE_QS = (0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99)


def to_long(df: DataFrame, cols: list[str], ids: list[str] | None = None) -> DataFrame:
    """Unpivot numeric columns to ``(ids..., variable, value)`` rows as doubles."""
    ids = ids or []
    typed = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols])
    return typed.unpivot(ids, cols, "variable", "value")


def describe_columns(df: DataFrame, cols: list[str], qs=DESCRIBE_QS) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact percentiles per column."""
    long = to_long(df, cols)
    names = [f"p{round(q * 100)}" for q in qs]
    g = long.groupBy("variable").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    g = with_percentiles(g, long, ["variable"], list(qs))
    return g.select(
        "variable", "n", "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"),
        "min", "max",
        *[F.col("_p")[i].alias(n) for i, n in enumerate(names)],
    )


def approx_percentiles(df: DataFrame, cols: list[str], qs=(0.25, 0.5, 0.75, 0.9, 0.99),
                       accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles: rank error at most n/accuracy, bounded memory per variable."""
    long = to_long(df, cols).filter(F.col("value").isNotNull())
    g = long.groupBy("variable").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", list(qs), accuracy).alias("_v"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("v"))
    return g.select("variable", "n", F.inline(pairs)).select(
        "variable", F.col("q"), "n", F.col("v").alias("value")
    )


def class_distribution(df: DataFrame, cols: list[str], joint: bool = False) -> DataFrame:
    """Items per value of each column (stacked), or per combination of values (joint)."""
    if joint:
        counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("items"))
        total = F.sum("items").over(Window.partitionBy(F.lit(1)))
        return counts.withColumn("pct", rint_round(F.lit(100.0) * F.col("items") / total, 2))
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], cols, "variable", "value"
    )
    counts = long.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("items"))
    total = F.sum("items").over(Window.partitionBy("variable"))
    return counts.withColumn("pct", rint_round(F.lit(100.0) * F.col("items") / total, 2))


def correlations(df: DataFrame, cols: list[str], threshold: float) -> DataFrame:
    """Pearson r for every ordered pair (first before second), NULL counted as 0.

    One aggregation of population covariances and deviations; r is NULL
    when either column is constant.  The long result is built by a
    ``stack`` over that single row, so nothing is collected.
    """
    filled = df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols])
    aggs = [F.stddev_pop(c).alias(f"sd_{i}") for i, c in enumerate(cols)]
    pairs = [(i, j) for i in range(len(cols)) for j in range(i + 1, len(cols))]
    aggs += [F.covar_pop(cols[i], cols[j]).alias(f"cv_{i}_{j}") for i, j in pairs]
    row = filled.agg(*aggs)
    structs = []
    for i, j in pairs:
        den = F.col(f"sd_{i}") * F.col(f"sd_{j}")
        r = F.when((F.col(f"sd_{i}") > 0) & (F.col(f"sd_{j}") > 0), F.col(f"cv_{i}_{j}") / den)
        structs.append(
            F.struct(
                F.lit(cols[i]).alias("first"), F.lit(cols[j]).alias("second"),
                F.lit(i + 1).alias("first_pos"), F.lit(j + 1).alias("second_pos"),
                # Clamp rounding noise so |r| never exceeds 1; NULL stays NULL.
                F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("r"),
            )
        )
    out = row.select(F.inline(F.array(*structs)))
    return out.withColumn("strong", F.coalesce(F.abs("r") >= F.lit(threshold), F.lit(False)))


def prune_correlated(corr: DataFrame, cols: list[str]) -> DataFrame:
    """Drop a column when it is strongly correlated with any earlier column.

    ``conflict_with`` is the earliest such column; dropped columns still
    count as earlier columns for later ones.
    """
    conflicts = (
        corr.filter("strong")
        .groupBy("second")
        .agg(F.min_by("first", "first_pos").alias("conflict_with"))
    )
    spark = corr.sparkSession
    names = spark.createDataFrame([(c, i + 1) for i, c in enumerate(cols)], "variable string, position int")
    return (
        names.join(conflicts, names["variable"] == conflicts["second"], "left")
        .select(
            "variable", "position",
            F.col("conflict_with").isNull().alias("kept"),
            "conflict_with",
        )
    )


def group_profile(df: DataFrame, by: str, cols: list[str], places: int = 0) -> DataFrame:
    """Per group and variable: size, share, mean, median, deviation and extremes."""
    long = to_long(df, cols, [by])
    n_all = df.count()
    g = long.groupBy(by, "variable").agg(
        F.count(F.lit(1)).alias("items"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    g = with_percentiles(g, long, [by, "variable"], [0.5]).withColumn("median", F.col("_p")[0])

    def r(c):
        return rint_round(F.col(c), places)

    return g.select(
        by, "variable", "items",
        rint_round(F.lit(100.0) * F.col("items") / F.lit(float(n_all)), places).alias("share_pct"),
        r("mean").alias("mean"), r("median").alias("median"),
        F.when(F.col("items") >= 2, r("std")).alias("std"),
        r("min").alias("min"), r("max").alias("max"),
    )


def histogram(df: DataFrame, cols: list[str], bins: int = 30) -> DataFrame:
    """Counts in equal-width bins from min to max; empty bins included."""
    long = to_long(df, cols).filter(F.col("value").isNotNull())
    rng = long.groupBy("variable").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("value") - F.col("lo")) / width).cast("int") + 1, F.lit(bins))
    )
    ranges = F.broadcast(rng)
    counts = long.join(ranges, "variable").groupBy("variable", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("items")
    )
    grid = rng.select(
        "variable", "lo", "hi",
        F.explode(
            F.when(F.col("hi") == F.col("lo"), F.array(F.lit(1))).otherwise(
                F.sequence(F.lit(1), F.lit(bins))
            )
        ).alias("bin"),
    )
    return grid.join(counts, ["variable", "bin"], "left").select(
        "variable", "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        F.when(F.col("hi") == F.col("lo"), F.col("hi"))
        .otherwise(F.col("lo") + F.col("bin") * width)
        .alias("upper"),
        F.coalesce("items", F.lit(0)).cast("long").alias("items"),
    )


def box_summary(df: DataFrame, cols: list[str]) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per variable."""
    long = to_long(df, cols).filter(F.col("value").isNotNull())
    variables = long.select("variable").distinct()
    q = with_percentiles(variables, long, ["variable"], [0.25, 0.5, 0.75], name="_q").select(
        "variable",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1")).withColumns(
        {
            "lo_fence": F.col("q1") - F.lit(1.5) * F.col("iqr"),
            "hi_fence": F.col("q3") + F.lit(1.5) * F.col("iqr"),
        }
    )
    v = F.col("value")
    inside = (v >= F.col("lo_fence")) & (v <= F.col("hi_fence"))
    agg = long.join(F.broadcast(q), "variable").groupBy("variable").agg(
        F.min(F.when(v >= F.col("lo_fence"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("hi_fence"), v)).alias("upper_whisker"),
        F.count_if(~inside).alias("outliers"),
    )
    return q.join(agg, "variable").select(
        "variable", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers"
    )
