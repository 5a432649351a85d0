"""Demand features of the last 24 months and the demand-pattern classes.

All features of an item come from one aggregation over its 24 dense,
unclipped months: plain aggregates (mean, deviations, counts, slope) plus
one bounded, month-ordered array for the order-dependent features
(longest zero run, seasonal correlation, top-3 concentration), evaluated
with array higher-order functions inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.functions import first_match, round9, zero_if_bad

FEATURE_COLUMNS = [
    "mean", "std", "cv", "peak_months", "zero_share_pct", "mean_active", "adi",
    "longest_zero_run", "months_since_sale", "trend_slope", "seasonal_corr", "active_cv",
    "units_window", "net_invoices", "recent_ratio",
]

CLUSTER_FEATURES = [
    "units_window", "net_invoices", "recent_ratio", "peak_months", "months_since_sale",
    "trend_slope", "seasonal_corr", "active_cv",
]


def _arr_sum(arr):
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def _pearson_halves(y, half: int):
    """Pearson correlation of the first and second ``half`` values of ``y``.

    0 when either half sums to 0 or is constant; NULL when ``y`` is short.
    """
    a, b = F.slice(y, 1, half), F.slice(y, half + 1, half)
    sa, sb = _arr_sum(a), _arr_sum(b)
    ma, mb = sa / F.lit(float(half)), sb / F.lit(float(half))
    cov = _arr_sum(F.zip_with(a, b, lambda p, q: (p - ma) * (q - mb)))
    va = _arr_sum(F.transform(a, lambda p: (p - ma) * (p - ma)))
    vb = _arr_sum(F.transform(b, lambda q: (q - mb) * (q - mb)))
    degenerate = (
        (sa == 0) | (sb == 0)
        | (F.array_max(a) == F.array_min(a)) | (F.array_max(b) == F.array_min(b))
    )
    return (
        F.when(F.size(y) < 2 * half, F.lit(None).cast("double"))
        .when(degenerate, F.lit(0.0))
        .otherwise(cov / F.sqrt(va * vb))
    )


def _longest_zero_run(y):
    init = F.struct(F.lit(0).alias("run"), F.lit(0).alias("best"))

    def step(acc, x):
        run = F.when(x == 0, acc["run"] + 1).otherwise(F.lit(0))
        return F.struct(run.alias("run"), F.greatest(acc["best"], run).alias("best"))

    return F.aggregate(y, init, step)["best"]


def _array_quantile(sorted_arr, q: float):
    """Linearly interpolated quantile of a sorted array (position (n-1)q, as NumPy)."""
    pos = (F.size(sorted_arr) - 1).cast("double") * F.lit(q)
    lo = F.floor(pos).cast("int")
    hi = F.ceil(pos).cast("int")
    a, b = F.get(sorted_arr, lo), F.get(sorted_arr, hi)
    return a + (b - a) * (pos - lo)


def demand_features(window_series: DataFrame, months: int = 24) -> DataFrame:
    """Per-item features of a dense window ``(item_id, t, qty)`` with t = 0..months-1."""
    q, t = F.col("qty"), F.col("t")
    pos = q > 0
    g = window_series.groupBy("item_id").agg(
        F.avg(q).alias("mean"),
        F.stddev_samp(q).alias("std"),
        F.sum(q).alias("total"),
        F.count_if(pos).alias("positive"),
        F.count_if(q == 0).alias("zeros"),
        F.max(F.when(pos, t)).alias("last_pos"),
        F.regr_slope(q, t.cast("double")).alias("slope"),
        F.stddev_pop(F.when(pos, q)).alias("active_std"),
        F.avg(F.when(pos, q)).alias("active_mean"),
        F.array_sort(F.collect_list(F.struct(t.alias("t"), q.alias("q")))).alias("seq"),
    )
    y = F.transform(F.col("seq"), lambda s: s["q"])
    n = float(months)
    mean, std = F.col("mean"), F.col("std")
    top3 = F.slice(F.sort_array(y, asc=False), 1, 3)
    ys = F.sort_array(y)
    return g.select(
        "item_id",
        mean.alias("mean"),
        std.alias("std"),
        F.when(mean > 0, std / mean).otherwise(F.lit(0.0)).alias("cv"),
        F.size(F.filter(y, lambda x: x > mean + std)).cast("long").alias("peak_months"),
        (F.lit(100.0) * F.col("zeros") / F.lit(n)).alias("zero_share_pct"),
        F.when(F.col("positive") > 0, F.col("total") / F.col("positive"))
        .otherwise(F.lit(0.0))
        .alias("mean_active"),
        F.when(F.col("positive") > 0, F.lit(n) / F.col("positive"))
        .otherwise(F.lit(n))
        .alias("adi"),
        _longest_zero_run(y).cast("long").alias("longest_zero_run"),
        F.coalesce(F.lit(months - 1) - F.col("last_pos"), F.lit(months)).cast("long").alias(
            "months_since_sale"
        ),
        F.when(F.col("total") == 0, F.lit(0.0))
        .otherwise(F.coalesce(F.col("slope"), F.lit(0.0)))
        .alias("trend_slope"),
        _pearson_halves(y, months // 2).alias("seasonal_corr"),
        F.when(F.col("positive") > 0, F.col("active_std") / F.col("active_mean"))
        .otherwise(F.lit(0.0))
        .alias("active_cv"),
        F.when(mean != 0, (_arr_sum(top3) / F.size(top3)) / mean)
        .otherwise(F.lit(0.0))
        .alias("concentration"),
        F.col("positive").alias("positive_months"),
        F.array_max(y).alias("max"),
        _array_quantile(ys, 0.5).alias("median"),
        (_array_quantile(ys, 0.75) - _array_quantile(ys, 0.25)).alias("iqr"),
        F.when(mean > 0, F.array_max(y) / mean).otherwise(F.lit(0.0)).alias("peak_ratio"),
    )


def frequency_class(positive) -> F.Column:
    """Demand-frequency class from the number of months with sales."""
    return first_match(
        [(positive >= 18, "high"), (positive >= 12, "medium"), (positive >= 6, "low"),
         (positive >= 3, "sporadic")],
        "very_low",
    )


def seasonality_class(corr) -> F.Column:
    """Seasonality class from the year-over-year correlation."""
    c = round9(corr)
    return first_match(
        [(corr.isNull(), "not_evaluable"), (c >= 0.70, "strong"), (c >= 0.40, "moderate"),
         (c >= 0.20, "weak")],
        "none",
    )


def intermittency_class(run) -> F.Column:
    """Intermittency class from the longest run of zero months."""
    return first_match([(run <= 2, "low"), (run <= 5, "moderate"), (run <= 11, "high")], "critical")


def recency_class(months) -> F.Column:
    """Recency class from the months since the last sale."""
    return first_match(
        [(months <= 1, "very_recent"), (months <= 3, "recent"), (months <= 6, "moderate"),
         (months <= 12, "old")],
        "very_old",
    )


def variability_class(cv) -> F.Column:
    """Variability class from a coefficient of variation."""
    c = round9(cv)
    return first_match([(c <= 0.5, "low"), (c <= 1, "moderate"), (c <= 2, "high")], "extreme")


def trend_class(slope, band: float = 0.10) -> F.Column:
    """Trend class from the least-squares slope."""
    s = round9(slope)
    return first_match([(s > band, "rising"), (s < -band, "falling")], "stable")


def concentration_class(value) -> F.Column:
    """Concentration class from the top-3 to mean ratio."""
    v = round9(value)
    return first_match([(v <= 1.5, "low"), (v <= 3, "moderate")], "high")


def pattern_classes(features: DataFrame) -> DataFrame:
    """All demand-pattern classes of a feature table."""
    c = F.col
    return features.select(
        "item_id",
        frequency_class(c("positive_months")).alias("frequency_class"),
        seasonality_class(c("seasonal_corr")).alias("seasonality_class"),
        intermittency_class(c("longest_zero_run")).alias("intermittency_class"),
        recency_class(c("months_since_sale")).alias("recency_class"),
        variability_class(c("cv")).alias("variability_class"),
        variability_class(c("active_cv")).alias("active_variability_class"),
        trend_class(c("trend_slope")).alias("trend_class"),
        c("concentration"),
        concentration_class(c("concentration")).alias("concentration_class"),
    )


def clustering_input(features: DataFrame) -> DataFrame:
    """The eight clustering features as doubles, with NULL, NaN and infinities as 0."""
    return features.select(
        "item_id", *[zero_if_bad(F.col(c).cast("double")).alias(c) for c in CLUSTER_FEATURES]
    )
