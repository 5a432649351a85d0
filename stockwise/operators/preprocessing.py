"""Shape diagnostics, clipping, power transforms and robust scaling.

Each step follows the estimator pattern: a Spark aggregation fits a few
numbers per variable (quartiles, moments, a power exponent), only those
numbers reach the driver, and the transform is a column expression
applied to every row.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.operators.profiling import to_long
from stockwise.operators.quantiles import interpolated, with_neighbours

DIAG_QS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.97)


def _corrected_shape(n, g1, g2, m2):
    """Bias-corrected sample skewness and excess kurtosis from population g1, g2."""
    ok = (m2 > 0) & (n >= 4)
    skew = g1 * F.sqrt(n * (n - 1)) / (n - 2)
    kurt = ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))
    return F.when(ok, skew), F.when(ok, kurt)


def shape_moments(long: DataFrame) -> DataFrame:
    """Moments and extremes per ``variable``, with bias-corrected skewness and kurtosis."""
    g = long.groupBy("variable").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.var_pop("value").alias("m2"),
        F.skewness("value").alias("g1"),
        F.kurtosis("value").alias("g2"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    skew, kurt = _corrected_shape(F.col("n"), F.col("g1"), F.col("g2"), F.col("m2"))
    return g.select("variable", "mean", "std", "min", "max", skew.alias("skew"), kurt.alias("kurtosis"))


def distribution_diagnostics(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per variable shape statistics with bias-corrected skewness and kurtosis.

    ``quartiles`` holds the values around the quartiles, from which
    ``fit_robust_scale`` takes those of the transformed variables.
    """
    long = to_long(df, cols).filter(F.col("value").isNotNull())
    found = with_neighbours(shape_moments(long), long, ["variable"], list(DIAG_QS), name="_n")
    p = F.col("_p")
    return found.withColumn("_p", F.transform("_n", interpolated)).select(
        "variable", "mean",
        p[3].alias("median"),
        "std", "min", "max",
        (F.col("max") - F.col("min")).alias("range"),
        p[2].alias("q1"), p[4].alias("q3"),
        (p[4] - p[2]).alias("iqr"),
        p[0].alias("p1"), p[1].alias("p5"), p[5].alias("p95"), p[6].alias("p97"),
        "skew", "kurtosis",
        F.when(p[6] != 0, F.col("max") / p[6]).alias("max_p97"),
        F.when(p[0] != 0, F.abs(F.col("min")) / F.abs(p[0])).alias("min_p1"),
        F.slice("_n", 3, 3).alias("quartiles"),
    )


def fit_winsor_bounds(diag: DataFrame, factor: float = 2.0) -> dict[str, tuple[float, float]]:
    """Clip bounds of the heavy-tailed variables (kurtosis >= 5 or |skew| >= 2)."""
    out = {}
    for r in diag.select("variable", "q1", "q3", "iqr", "skew", "kurtosis").collect():
        if r["iqr"] is None or r["iqr"] == 0:
            continue
        kurt = r["kurtosis"] if r["kurtosis"] is not None else 0.0
        skew = r["skew"] if r["skew"] is not None else 0.0
        if kurt >= 5 or abs(skew) >= 2:
            out[r["variable"]] = (r["q1"] - factor * r["iqr"], r["q3"] + factor * r["iqr"])
    return out


def apply_clip(df: DataFrame, bounds: dict[str, tuple[float, float]]) -> DataFrame:
    """Clip each variable to its bounds."""
    return df.withColumns(
        {c: F.least(F.greatest(F.col(c), F.lit(lo)), F.lit(hi)) for c, (lo, hi) in bounds.items()}
    )


def transform_plan(clipped: DataFrame, cols: list[str]) -> DataFrame:
    """log1p, yeo_johnson or none per variable, from its shape after clipping."""
    diag = shape_moments(to_long(clipped, cols).filter(F.col("value").isNotNull()))
    skew = F.coalesce(F.col("skew"), F.lit(0.0))
    kurt = F.coalesce(F.col("kurtosis"), F.lit(0.0))
    neg = F.col("min") < 0
    choice = (
        F.when(neg & ((F.abs(skew) >= 1) | (kurt >= 5)), F.lit("yeo_johnson"))
        .when(neg, F.lit("none"))
        .when((skew >= 1) | (kurt >= 5), F.lit("log1p"))
        .otherwise(F.lit("none"))
    )
    return diag.select("variable", "min", skew.alias("skew"), kurt.alias("kurtosis"), choice.alias("transform"))


def yeo_johnson(x, lam: float):
    """Yeo-Johnson transform of a column for a fixed exponent."""
    if abs(lam) < 1e-12:
        pos = F.log1p(x)
    else:
        pos = (F.pow(x + F.lit(1.0), F.lit(lam)) - F.lit(1.0)) / F.lit(lam)
    if abs(lam - 2.0) < 1e-12:
        neg = -F.log1p(-x)
    else:
        neg = -(F.pow(F.lit(1.0) - x, F.lit(2.0 - lam)) - F.lit(1.0)) / F.lit(2.0 - lam)
    return F.when(x >= 0, pos).otherwise(neg)


def _loglik_pass(df: DataFrame, cols: list[str], grids: dict[str, list[float]]):
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in cols:
        x = F.col(c)
        aggs.append(F.sum(F.signum(x) * F.log1p(F.abs(x))).alias(f"{c}__s"))
        for i, lam in enumerate(grids[c]):
            aggs.append(F.var_pop(yeo_johnson(x, lam)).alias(f"{c}__v{i}"))
    row = df.agg(*aggs).first()
    n = row["_n"]
    out = {}
    for c in cols:
        s = row[f"{c}__s"] or 0.0
        best = None
        for i, lam in enumerate(grids[c]):
            var = row[f"{c}__v{i}"]
            if var is None or not (var > 0) or math.isinf(var):
                continue
            ll = -n / 2.0 * math.log(var) + (lam - 1.0) * s
            if best is None or ll > best[1]:
                best = (lam, ll)
        out[c] = best
    return out


def fit_yeo_johnson(df: DataFrame, cols: list[str], lo: float = -5.0, hi: float = 5.0,
                    points: int = 41, passes: int = 6) -> dict[str, tuple[float, float]]:
    """Maximum-likelihood Yeo-Johnson exponent per column.

    A grid search refined around the best point on each pass; each pass
    is one Spark aggregation of ``points`` variances per column.  The
    log-likelihood is smooth and concave in practice, so six passes of 41
    points pin the exponent to about 1e-7 on [-5, 5].
    """
    if not cols:
        return {}
    bounds = {c: (lo, hi) for c in cols}
    best: dict[str, tuple[float, float]] = {}
    for _ in range(passes):
        grids = {}
        for c in cols:
            a, b = bounds[c]
            step = (b - a) / (points - 1)
            grids[c] = [a + i * step for i in range(points)]
        res = _loglik_pass(df, cols, grids)
        for c in cols:
            if res[c] is None:
                continue
            if c not in best or res[c][1] >= best[c][1]:
                best[c] = res[c]
            a, b = bounds[c]
            step = (b - a) / (points - 1)
            lam = best[c][0]
            bounds[c] = (max(lo, lam - step), min(hi, lam + step))
    return best


def apply_transforms(df: DataFrame, plan: dict[str, str], lambdas: dict[str, float]) -> DataFrame:
    """Apply log1p or Yeo-Johnson per variable as planned."""
    cols = {}
    for c, how in plan.items():
        if how == "log1p":
            cols[c] = F.log1p(F.col(c))
        elif how == "yeo_johnson" and c in lambdas:
            cols[c] = yeo_johnson(F.col(c), lambdas[c])
    return df.withColumns(cols) if cols else df


def fit_robust_scale(
    diag: DataFrame, transform: Callable[[DataFrame], DataFrame], cols: list[str]
) -> dict[str, tuple[float, float]]:
    """Exact median and interquartile range of each transformed column (a range of 0 becomes 1).

    Clipping, log1p and Yeo-Johnson never change the order of values, so the
    values around the quartiles in ``diag`` are transformed instead of
    looking for quartiles again.
    """
    around = {r["variable"]: r["quartiles"] for r in diag.select("variable", "quartiles").collect()}
    places = [(q, side) for q in range(3) for side in ("below", "above")]
    values = pa.table({"_i": range(len(places)), **{c: [float(around[c][q][side]) for q, side in places] for c in cols}})
    moved = sorted(transform(diag.sparkSession.createDataFrame(values)).collect(), key=lambda r: r["_i"])
    out = {}
    for c in cols:
        q1, med, q3 = (
            below if share == 0 else (1 - share) * below + share * above
            for below, above, share in ((moved[2 * q][c], moved[2 * q + 1][c], around[c][q]["share"]) for q in range(3))
        )
        out[c] = (med, q3 - q1 if q3 != q1 else 1.0)
    return out


def apply_robust_scale(df: DataFrame, params: dict[str, tuple[float, float]]) -> DataFrame:
    """Subtract the median and divide by the interquartile range per variable."""
    return df.withColumns(
        {c: (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in params.items()}
    )


def scale_dominance(scaled: DataFrame, cols: list[str]) -> DataFrame:
    """Range and deviation per scaled variable, flagging those that dominate distances."""
    long = to_long(scaled, cols)
    g = long.groupBy("variable").agg(
        F.min("value").alias("min"), F.max("value").alias("max"),
        F.stddev_samp("value").alias("std"),
    )
    return g.select(
        "variable", "min", "max", (F.col("max") - F.col("min")).alias("range"), "std",
        (
            F.coalesce(F.col("std") > 3, F.lit(False))
            | (F.abs("max") > 8)
            | (F.abs("min") > 8)
        ).alias("dominant"),
    )
