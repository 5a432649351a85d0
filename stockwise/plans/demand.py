"""Demand analysis jobs: features, pattern classes, profiles and preprocessing.

Every function takes ``(spark, data_dir)`` and returns a DataFrame.  The
features cover the forecast-eligible items over their last 24 months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.functions import finite_or_null, round9
from stockwise.operators import features as feat
from stockwise.operators import preprocessing as pre
from stockwise.operators import profiling as prof
from stockwise.plans.run import plan_run
from stockwise.sources import snapshots

FEATURE_TABLE_COLUMNS = [*feat.FEATURE_COLUMNS, "frequency_class", "seasonality_class"]


def _features_with_classes(r) -> DataFrame:
    return r.demand_features.join(
        r.pattern_classes.select("item_id", "frequency_class", "seasonality_class"), "item_id"
    )


def demand_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features and two pattern classes per eligible item, written as a dated snapshot."""
    r = plan_run(spark, data_dir)
    table = _features_with_classes(r).select("item_id", *FEATURE_TABLE_COLUMNS)
    path = r.store("snapshots", "demand_features")
    snapshots.write_snapshot(table, path, r.cfg.as_of)
    return snapshots.read_snapshot(spark, path, r.cfg.as_of).drop("as_of")


def demand_pattern_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency, seasonality, intermittency, recency, variability, trend and concentration classes."""
    return plan_run(spark, data_dir).pattern_classes


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact percentiles of every numeric demand feature."""
    r = plan_run(spark, data_dir)
    return prof.describe_columns(r.demand_features, feat.FEATURE_COLUMNS)


def approx_demand_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of every numeric demand feature (bounded memory)."""
    r = plan_run(spark, data_dir)
    return prof.approx_percentiles(r.demand_features, feat.FEATURE_COLUMNS)


CLASS_COLUMNS = [
    "frequency_class", "seasonality_class", "intermittency_class", "recency_class",
    "variability_class", "trend_class", "concentration_class",
]


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per class value, stacked over the pattern classes, supply type and ABC class."""
    r = plan_run(spark, data_dir)
    table = (
        r.pattern_classes.select("item_id", *CLASS_COLUMNS)
        .join(r.supply_type.select("item_id", "supply_type"), "item_id", "left")
        .join(r.abc_criticality.select("item_id", F.col("class").alias("abc_class")), "item_id", "left")
    )
    return prof.class_distribution(table, [*CLASS_COLUMNS, "supply_type", "abc_class"])


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of demand features, flagging strong pairs."""
    r = plan_run(spark, data_dir)
    return prof.correlations(
        r.demand_features, feat.FEATURE_COLUMNS, r.cfg.correlation_threshold
    ).select("first", "second", "r", "strong")


def prune_correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which demand features to keep, dropping any strongly correlated with an earlier one."""
    r = plan_run(spark, data_dir)
    corr = prof.correlations(r.demand_features, feat.FEATURE_COLUMNS, r.cfg.correlation_threshold)
    return prof.prune_correlated(corr, feat.FEATURE_COLUMNS)


#: All candidate features, in the order in which they are pruned, and those chosen for a closer look.
CANDIDATE_FEATURES = """
units_window d net_invoices customers months_with_sales frequency_pct recent_mean recent_ratio std cv max median iqr
peak_months peak_ratio concentration zero_share_pct mean_active adi longest_zero_run months_since_sale trend_slope
seasonal_corr active_cv
""".split()
ANALYSIS_FEATURES = """
units_window net_invoices customers months_with_sales recent_ratio cv peak_months longest_zero_run months_since_sale
trend_slope seasonal_corr active_cv
""".split()
ANALYSIS_THRESHOLD = 0.70


def candidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 24 candidate demand features of the forecastable items."""
    r = plan_run(spark, data_dir)
    return (
        r.demand_features
        .withColumn("d", F.col("units_window") / F.lit(float(r.cfg.window_months)))
        .join(r.sales_metrics.select("item_id", "customers"), "item_id", "left")
        .join(r.supply_type.select("item_id", "months_with_sales", "frequency_pct"), "item_id", "left")
        .join(r.recent_sales_ratio.select("item_id", "recent_mean"), "item_id", "left")
        .fillna(0, ["customers"])
        .select("item_id", *CANDIDATE_FEATURES)
    )


def clustering_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which features to cluster on: all candidates pruned, then the chosen twelve more strictly."""
    table = candidate_features(spark, data_dir)
    rounds = (
        (1, CANDIDATE_FEATURES, plan_run(spark, data_dir).cfg.correlation_threshold),
        (2, ANALYSIS_FEATURES, ANALYSIS_THRESHOLD),
    )
    pruned = []
    for number, columns, threshold in rounds:
        finite = table.select(*(finite_or_null(F.col(c).cast("double")).alias(c) for c in columns))
        corr = prof.correlations(finite, columns, threshold).withColumn(
            "strong", F.coalesce(round9(F.abs("r")) >= threshold, F.lit(False))
        )
        pruned.append(prof.prune_correlated(corr, columns).select(F.lit(number).alias("round"), "*"))
    return pruned[0].unionByName(pruned[1]).select("round", "variable", "position", "kept", "conflict_with")


def group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clustering features profiled within each demand-frequency class."""
    r = plan_run(spark, data_dir)
    grouped = r.clustering_input.join(
        r.pattern_classes.select("item_id", "frequency_class"), "item_id"
    )
    return prof.group_profile(grouped, "frequency_class", feat.CLUSTER_FEATURES, 0)


def feature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items in 30 equal-width bins per clustering feature."""
    return prof.histogram(plan_run(spark, data_dir).clustering_input, feat.CLUSTER_FEATURES, 30)


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts per clustering feature."""
    return prof.box_summary(plan_run(spark, data_dir).clustering_input, feat.CLUSTER_FEATURES)


def distribution_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape diagnostics per clustering feature: corrected skewness, kurtosis, tail ratios."""
    return plan_run(spark, data_dir).input_diagnostics.drop("quartiles")


def winsorize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clustering features with heavy tails clipped at two interquartile ranges."""
    return plan_run(spark, data_dir).winsorized.select("item_id", *feat.CLUSTER_FEATURES)


def transform_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """log1p, Yeo-Johnson or no transform per clustering feature, from its clipped shape."""
    return plan_run(spark, data_dir).transform_plan


def yeo_johnson_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted exponent and log-likelihood per Yeo-Johnson variable (may be empty)."""
    r = plan_run(spark, data_dir)
    _, fits = r.plan_and_lambdas
    rows = [(c, float(v[0]), float(v[1])) for c, v in sorted(fits.items())]
    return spark.createDataFrame(rows, "variable string, lambda double, loglik double")


def robust_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transformed clustering features scaled by median and interquartile range."""
    return plan_run(spark, data_dir).scaled.select("item_id", *feat.CLUSTER_FEATURES)


def scale_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled features whose spread could dominate distance-based clustering."""
    return pre.scale_dominance(plan_run(spark, data_dir).scaled, feat.CLUSTER_FEATURES)


def preprocessing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per variable: clip bounds, chosen transform and shape before and after each step."""
    r = plan_run(spark, data_dir)
    cols = feat.CLUSTER_FEATURES
    before = r.input_diagnostics.select(
        "variable", F.col("skew").alias("skew_raw"), F.col("kurtosis").alias("kurtosis_raw")
    )
    plan = r.transform_plan.select(
        "variable", "transform", F.col("skew").alias("skew_clipped"),
        F.col("kurtosis").alias("kurtosis_clipped"),
    )
    after = pre.shape_moments(pre.to_long(r.transformed, cols)).select(
        "variable", F.col("skew").alias("skew_transformed"),
        F.col("kurtosis").alias("kurtosis_transformed"),
    )
    bounds = r.winsor_bounds
    _, fits = r.plan_and_lambdas
    extra = spark.createDataFrame(
        [
            (c, c in bounds, bounds.get(c, (None, None))[0], bounds.get(c, (None, None))[1],
             float(fits[c][0]) if c in fits else None)
            for c in cols
        ],
        "variable string, clipped boolean, clip_low double, clip_high double, lambda double",
    )
    return extra.join(before, "variable").join(plan, "variable").join(after, "variable")
