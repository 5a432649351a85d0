"""Seasonal patterns of item categories and whether forecasts gain from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.config import PlanConfig
from stockwise.functions import safe_div
from stockwise.sources.broadcast import bounded_broadcast


def seasonal_indices(series: DataFrame, cfg: PlanConfig) -> DataFrame:
    """How far each calendar month lies from the average month, per category.

    Taken over the last 24 training months of ``item_id, category, month,
    qty``, so that every calendar month counts twice; 1 without any demand.
    """
    months = cfg.train_months[-24:]
    sums = series.filter(F.col("month").between(F.lit(months[0]), F.lit(months[-1]))).groupBy(
        "category", F.month("month").alias("calendar_month")
    ).agg(F.sum("qty").alias("qty"))
    mean = sums.groupBy("category").agg((F.sum("qty") / 12).alias("mean"))
    return sums.join(mean, "category").select(
        "category", "calendar_month", F.when(F.col("mean") == 0, 1.0).otherwise(safe_div("qty", "mean")).alias("index")
    )


def seasonal_backtest(series: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Accuracy per category of flat, seasonal and year-ago forecasts of the holdout months."""
    year = cfg.train_months[-12:]
    flat = series.filter(F.col("month").between(F.lit(year[0]), F.lit(year[-1]))).groupBy("item_id").agg(
        F.avg("qty").alias("flat")
    )
    year_ago = series.select(
        "item_id", F.last_day(F.add_months("month", 12)).alias("month"), F.col("qty").alias("seasonal_naive")
    )
    forecasts = (
        series.filter(F.col("month") >= F.lit(cfg.test_months[0])).withColumn("calendar_month", F.month("month"))
        .join(year_ago, ["item_id", "month"]).join(flat, "item_id")
        .join(bounded_broadcast(seasonal_indices(series, cfg)), ["category", "calendar_month"])
        .withColumn("seasonal", F.col("flat") * F.col("index"))
    )
    models = F.array(*(
        F.struct(F.lit(name).alias("model"), F.col(name).alias("forecast")) for name in ("flat", "seasonal", "seasonal_naive")
    ))
    error = F.col("qty") - F.col("forecast")

    def share_of_actual(total):
        return F.when(F.sum("qty") > 0, 100 * F.try_divide(total, F.sum("qty")))

    return (
        forecasts.select("item_id", "category", "qty", F.inline(models)).groupBy("category", "model").agg(
            F.count_distinct("item_id").alias("items"), F.avg(F.abs(error)).alias("mae"),
            share_of_actual(F.sum(F.abs(error))).alias("wape"), share_of_actual(F.sum(error)).alias("bias_pct"),
        )
    )
