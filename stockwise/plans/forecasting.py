"""Forecasting and back-testing jobs on the six-month holdout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.functions import clean_key
from stockwise.operators import evaluation as ev
from stockwise.operators import forecast as fc
from stockwise.operators import policy as pol
from stockwise.operators import regression, seasonal
from stockwise.plans.run import plan_run
from stockwise.plans.segmentation import segments_with_catalog
from stockwise.sources.broadcast import bounded_broadcast

BASELINES = ["naive", "mean_3", "mean_6", "mean_12", "mean_24"]
SELECTION_MODELS = fc.SELECTION_MODELS


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak, train and test totals and recent train means of each eligible item."""
    r = plan_run(spark, data_dir)
    h = r.cfg.holdout
    train = F.col("train")
    n = F.size(train)

    def tail_mean(k):
        used = F.least(n, F.lit(k))
        return F.aggregate(F.slice(train, -used, used), F.lit(0.0), lambda a, x: a + x) / used

    peak = r.forecast_series.groupBy("item_id").agg(
        F.max("qty").alias("peak"),
        F.min_by("month", F.struct(-F.col("qty"), F.col("month"))).alias("peak_month"),
    )
    arr = r.item_arrays

    def total(c):
        return F.aggregate(F.col(c), F.lit(0.0), lambda a, x: a + x)

    out = arr.select(
        "item_id",
        total("train").alias("train_sum"),
        total("test").alias("test_sum"),
        (total("train") / F.size("train")).alias("train_mean"),
        (total("test") / F.size("test")).alias("test_mean"),
        *[tail_mean(k).alias(f"last_{k}_mean") for k in (6, 12, 24)],
    ).withColumns({f"horizon_{k}": F.col(f"last_{k}_mean") * F.lit(float(h)) for k in (6, 12, 24)})
    return peak.join(out, "item_id")


def rolling_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step-ahead naive and moving-average forecasts for each holdout month."""
    r = plan_run(spark, data_dir)
    return fc.rolling_baselines(r.forecast_series, r.cfg.test_months)


def fixed_origin_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat baseline forecasts from the end of training (last value, trailing means)."""
    return plan_run(spark, data_dir).baselines


def croston_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Croston, Syntetos-Boylan and TSB forecasts per item, flat over the holdout."""
    return plan_run(spark, data_dir).croston


def croston_optimized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Croston forecast with smoothing constants chosen per item by one-step squared error."""
    return plan_run(spark, data_dir).croston_optimized


def imapa_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """IMAPA forecast per item over several temporal aggregation levels."""
    return plan_run(spark, data_dir).imapa


def operational_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model forecasts as whole non-negative units per holdout month."""
    r = plan_run(spark, data_dir)
    models = r.all_forecasts.filter(F.col("model").isin(*SELECTION_MODELS))
    return fc.operational_units(models, r.cfg.test_months)


def horizon_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item and model: holdout actual and forecast totals with errors and direction."""
    return plan_run(spark, data_dir).horizon_errors


def traced_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item's forecast errors with its article attributes and demand segment."""
    r = plan_run(spark, data_dir)
    names = ["description", "group_name", "category", "subcategory", "item_type", "unit"]
    articles = r.src.articles.select(clean_key("item_id").alias("item_id"), *names)
    segments = segments_with_catalog(spark, data_dir).select(
        "item_id", "cluster", F.col("description").alias("cluster_description")
    )
    return (
        r.horizon_errors.select("item_id", "model", "actual_total", "forecast_total", "error")
        .join(articles, "item_id", "left")
        .join(r.item_master.select("item_id", "brand"), "item_id", "left")
        .join(segments, "item_id", "left")
        .select(
            "item_id", "model", "actual_total", "forecast_total", "error", "description", "group_name",
            "category", "subcategory", "item_type", "brand", "unit", "cluster", "cluster_description",
        )
    )


def accuracy_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE, WAPE and bias of every fixed-origin model on six-month totals."""
    return ev.accuracy(plan_run(spark, data_dir).horizon_errors, ["model"])


def _clustered_errors(r) -> DataFrame:
    return r.horizon_errors.join(r.labels, "item_id")


def accuracy_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accuracy measures per demand segment and model."""
    return ev.accuracy(_clustered_errors(plan_run(spark, data_dir)), ["cluster", "model"])


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lowest-WAPE model overall and within each demand segment."""
    r = plan_run(spark, data_dir)
    overall = ev.best_by_wape(ev.accuracy(r.horizon_errors, ["model"]), F.lit("all"))
    per = ev.best_by_wape(
        ev.accuracy(_clustered_errors(r), ["cluster", "model"]), F.col("cluster").cast("string")
    )
    return overall.unionByName(per)


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the five fixed-origin baselines; also writes per-cluster accuracy and winners."""
    r = plan_run(spark, data_dir)
    errors = r.horizon_errors.filter(F.col("model").isin(*BASELINES))
    by_model = ev.accuracy(errors, ["model"])
    clustered = errors.join(r.labels, "item_id")
    by_cluster = ev.accuracy(clustered, ["cluster", "model"])
    best = ev.best_by_wape(by_model, F.lit("all")).unionByName(
        ev.best_by_wape(by_cluster, F.col("cluster").cast("string"))
    )
    base = r.store("backtest", str(r.cfg.as_of))
    by_cluster.write.mode("overwrite").parquet(f"{base}/accuracy_by_cluster")
    best.write.mode("overwrite").parquet(f"{base}/best_model")
    by_model.write.mode("overwrite").parquet(f"{base}/accuracy_by_model")
    return spark.read.parquet(f"{base}/accuracy_by_model")


def largest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirty item-model pairs with the largest absolute six-month error."""
    return ev.largest_errors(plan_run(spark, data_dir).horizon_errors, 30)


def item_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item and model: monthly MSE, RMSE, MAE and MAPE over the holdout."""
    return ev.item_accuracy(plan_run(spark, data_dir).month_metrics)


def total_fit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit of six-month totals per model across items: MAE, RMSE, MAPE and R squared."""
    return ev.total_fit_metrics(plan_run(spark, data_dir).horizon_errors)


def item_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item and model ranking metrics, with a ranking WAPE that handles zero demand."""
    return plan_run(spark, data_dir).ranking_metrics


def best_model_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """One winning model per item from its holdout ranking metrics."""
    return ev.best_per_item(plan_run(spark, data_dir).ranking_metrics).select(
        "item_id", "model", "ranking_wape", "abs_error_total", "rmse", "forecast_total"
    )


def winner_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each model wins and how well its winners do."""
    return ev.winner_summary(ev.best_per_item(plan_run(spark, data_dir).ranking_metrics))


def rolling_baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the rolling one-step baselines, kept apart from fixed-origin models."""
    r = plan_run(spark, data_dir)
    rolled = fc.rolling_baselines(r.forecast_series, r.cfg.test_months)
    totals = rolled.groupBy("item_id", "model").agg(
        F.sum("actual").alias("actual_total"), F.sum("forecast").alias("forecast_total")
    )
    e = F.col("actual_total") - F.col("forecast_total")
    errors = totals.select(
        "item_id", "model", "actual_total", "forecast_total",
        e.alias("error"), F.abs(e).alias("abs_error"), (e * e).alias("sq_error"),
    )
    return ev.accuracy(errors, ["model"])


def intermittent_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning model per item among the intermittent models and the 24-month mean.

    Also writes the long forecast table (item, model, month) and the
    winner summary.
    """
    r = plan_run(spark, data_dir)
    ranked = r.ranking_metrics.filter(F.col("model").isin(*SELECTION_MODELS))
    winners = ev.best_per_item(ranked)
    base = r.store("model_selection", str(r.cfg.as_of))
    ev.backtest_table(
        r.all_forecasts.filter(F.col("model").isin(*SELECTION_MODELS)), r.item_arrays, r.cfg.test_months
    ).write.mode("overwrite").parquet(f"{base}/forecasts")
    ev.winner_summary(winners).write.mode("overwrite").parquet(f"{base}/winner_summary")
    winners.write.mode("overwrite").parquet(f"{base}/winners")
    out = spark.read.parquet(f"{base}/winners")
    inf = float("inf")
    return out.select(
        "item_id", "model", "actual_total", "forecast_total",
        F.when(F.col("ranking_wape") != F.lit(inf), F.col("ranking_wape")).alias("ranking_wape"),
        "mae", "rmse",
    )


def segment_forecast_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winner per clustered item among its segment's candidate models."""
    r = plan_run(spark, data_dir)
    catalog = bounded_broadcast(
        r.src.cluster_catalog.select(F.col("cluster").cast("int").alias("cluster"), "candidate_models")
    )
    items = r.labels.join(catalog, "cluster", "left")
    cand = r.ranking_metrics.join(items, "item_id").filter(
        F.coalesce(F.array_contains("candidate_models", F.col("model")), F.lit(False))
    )
    winners = ev.best_per_item(cand).select("item_id", "model", "ranking_wape")
    return items.select("item_id", "cluster").join(winners, "item_id", "left")


def future_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand of the coming months per item, in whole units, by its winning model refitted on the whole history."""
    r = plan_run(spark, data_dir)
    months = F.array(*(F.lit(month) for month in r.cfg.future_months))
    forecast = F.col("monthly_forecast")
    return r.future_demand.select(
        "item_id", F.explode(months).alias("month"), "model", forecast.alias("forecast"),
        fc.whole_units(forecast).alias("units"),
    )


def regression_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-month-ahead forecasts by one regression over all items, for the months after the first year."""
    r = plan_run(spark, data_dir)
    return regression.regression_forecast(r.forecast_series, r.cfg.history_months[12], r.cfg.holdout)


def segment_forecast_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and money that each model's errors leave short or in excess, per demand segment, and its lasting bias."""
    r = plan_run(spark, data_dir)
    return ev.forecast_impact(r.horizon_errors, r.all_forecasts, r.item_arrays, r.labels, r.item_master, r.cfg.holdout)


def replenishment_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each forecast item runs short in the coming months, how much to buy and by which date to order."""
    r = plan_run(spark, data_dir)
    return pol.replenishment_forecast(future_demand_forecast(spark, data_dir), r.purchase_advice, r.cfg)


def seasonal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, whether its seasonal pattern forecasts the holdout better than a flat forecast."""
    r = plan_run(spark, data_dir)
    categories = r.src.articles.select(clean_key("item_id").alias("item_id"), "category")
    return seasonal.seasonal_backtest(r.forecast_series.join(categories, "item_id"), r.cfg)
