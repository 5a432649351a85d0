"""Back-test errors, accuracy tables and model selection.

Error is actual minus forecast, so a positive bias means under-forecasting.
Month-level metrics are computed from each item's holdout array against
the model's flat monthly forecast, one row per item and model, without
expanding to item x model x month rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwise.functions import first_match, rint_round
from stockwise.operators.quantiles import with_percentiles

INF = float("inf")


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda a, x: a + x)


def horizon_errors(forecasts: DataFrame, arrays: DataFrame) -> DataFrame:
    """Holdout actual and forecast totals per item and model, with errors."""
    actual = arrays.select("item_id", _sum(F.col("test")).alias("actual_total"))
    j = forecasts.select("item_id", "model", F.col("horizon_total").alias("forecast_total")).join(
        actual, "item_id"
    )
    e = F.col("actual_total") - F.col("forecast_total")
    return j.select(
        "item_id", "model", "actual_total", "forecast_total",
        e.alias("error"), F.abs(e).alias("abs_error"), (e * e).alias("sq_error"),
        F.when(e > 0, "under").when(e < 0, "over").otherwise("exact").alias("direction"),
    )


def accuracy(errors: DataFrame, by: list[str]) -> DataFrame:
    """MAE, RMSE, WAPE and bias over item totals, per group; 2 places."""
    clean = errors.filter(F.col("actual_total").isNotNull() & F.col("forecast_total").isNotNull())
    g = clean.groupBy(*by).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("actual_total").alias("actual"),
        F.sum("forecast_total").alias("forecast"),
        F.avg("abs_error").alias("mae"),
        F.sqrt(F.avg("sq_error")).alias("rmse"),
        F.sum("abs_error").alias("_sae"),
        F.sum(F.abs("actual_total")).alias("_sa"),
        F.avg("error").alias("bias"),
        F.sum("error").alias("_se"),
    )

    def pct(num):
        return F.when(F.col("_sa") != 0, F.lit(100.0) * F.col(num) / F.col("_sa"))

    def r2(c):
        return rint_round(c, 2)

    return g.select(
        *by, "items",
        r2(F.col("actual")).alias("actual"), r2(F.col("forecast")).alias("forecast"),
        r2(F.col("mae")).alias("mae"), r2(F.col("rmse")).alias("rmse"),
        r2(pct("_sae")).alias("wape"), r2(F.col("bias")).alias("bias"),
        r2(pct("_se")).alias("bias_pct"),
    )


def best_by_wape(acc: DataFrame, scope: Column) -> DataFrame:
    """Per scope, the model with the lowest rounded WAPE (NULL last, ties to the first name)."""
    w = Window.partitionBy("scope").orderBy(F.asc_nulls_last("wape"), F.asc("model"))
    return (
        acc.withColumn("scope", scope)
        .withColumn("_r", F.row_number().over(w))
        .filter("_r = 1")
        .select("scope", "model", "wape", "mae", "items")
    )


def month_metrics(forecasts: DataFrame, arrays: DataFrame) -> DataFrame:
    """Per item and model: month-level error measures over the holdout."""
    j = forecasts.select("item_id", "model", "monthly_forecast").join(
        arrays.select("item_id", "test"), "item_id"
    )
    f = F.col("monthly_forecast")
    errs = F.transform("test", lambda y: y - f)
    n = F.size("test").cast("double")
    sq = _sum(F.transform(errs, lambda e: e * e))
    ae = _sum(F.transform(errs, lambda e: F.abs(e)))
    ape = F.filter(
        F.transform("test", lambda y: F.when(y != 0, F.lit(100.0) * F.abs(y - f) / y)),
        lambda v: v.isNotNull(),
    )
    sa = _sum(F.transform("test", lambda y: F.abs(y)))
    return j.select(
        "item_id", "model",
        _sum(F.col("test")).alias("actual_total"),
        (f * n).alias("forecast_total"),
        ae.alias("abs_error_total"),
        (sq / n).alias("mse"),
        F.sqrt(sq / n).alias("rmse"),
        (ae / n).alias("mae"),
        F.when(F.size(ape) > 0, _sum(ape) / F.size(ape)).alias("mape"),
        sa.alias("abs_actual"),
        _sum(errs).alias("bias_total"),
    )


def item_accuracy(metrics: DataFrame) -> DataFrame:
    """Per item and model: MSE, RMSE, MAE and MAPE over the holdout months."""
    return metrics.select("item_id", "model", "mse", "rmse", "mae", "mape")


def ranking_metrics(metrics: DataFrame) -> DataFrame:
    """Per item and model ranking metrics, with a ranking WAPE for zero demand; 4 places."""
    at, ft = F.col("actual_total"), F.col("forecast_total")
    wape = F.when(F.col("abs_actual") != 0, F.lit(100.0) * F.col("abs_error_total") / F.col("abs_actual"))
    bias_pct = F.when(F.col("abs_actual") != 0, F.lit(100.0) * F.col("bias_total") / F.col("abs_actual"))
    zero_a, zero_f = rint_round(at, 9) == 0, rint_round(ft, 9) == 0
    ranking = F.when(~zero_a, wape).when(zero_f, F.lit(0.0)).otherwise(F.lit(INF))
    case = first_match([(~zero_a, "demand"), (zero_f, "zero_demand_zero_forecast")], "zero_demand_forecast")

    def r4(c):
        return rint_round(c, 4)

    return metrics.select(
        "item_id", "model",
        r4(at).alias("actual_total"), r4(ft).alias("forecast_total"),
        r4(F.col("abs_error_total")).alias("abs_error_total"),
        r4(F.col("mae")).alias("mae"), r4(F.col("rmse")).alias("rmse"),
        r4(wape).alias("wape"),
        F.when(ranking == F.lit(INF), ranking).otherwise(r4(ranking)).alias("ranking_wape"),
        r4(F.col("bias_total")).alias("bias_total"), r4(bias_pct).alias("bias_pct"),
        case.alias("demand_case"),
    )


def best_per_item(ranked: DataFrame, models: list[str] | None = None) -> DataFrame:
    """Winning model per item by ranking WAPE, absolute error, RMSE, forecast total, then name."""
    src = ranked if models is None else ranked.filter(F.col("model").isin(*models))
    w = Window.partitionBy("item_id").orderBy(
        F.asc_nulls_last("ranking_wape"), F.asc_nulls_last("abs_error_total"),
        F.asc_nulls_last("rmse"), F.asc_nulls_last("forecast_total"), F.asc("model"),
    )
    return src.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def winner_summary(winners: DataFrame) -> DataFrame:
    """Per winning model: items, share, mean and median finite ranking WAPE, mean MAE and RMSE, totals."""
    n_all = F.sum("items").over(Window.partitionBy(F.lit(1)))
    finite = F.when(F.col("ranking_wape") != F.lit(INF), F.col("ranking_wape"))
    g = winners.groupBy("model").agg(
        F.count(F.lit(1)).alias("items"),
        F.avg(finite).alias("mean_ranking_wape"),
        F.avg("mae").alias("mean_mae"),
        F.avg("rmse").alias("mean_rmse"),
        F.sum("actual_total").alias("actual_total"),
        F.sum("forecast_total").alias("forecast_total"),
    )
    g = with_percentiles(g, winners.select("model", finite.alias("value")), ["model"], [0.5]).withColumn(
        "median_ranking_wape", F.col("_p")[0]
    )

    def r2(c):
        return rint_round(F.col(c), 2)

    return g.select(
        "model", "items",
        rint_round(F.lit(100.0) * F.col("items") / n_all, 2).alias("share_pct"),
        r2("mean_ranking_wape").alias("mean_ranking_wape"),
        r2("median_ranking_wape").alias("median_ranking_wape"),
        r2("mean_mae").alias("mean_mae"), r2("mean_rmse").alias("mean_rmse"),
        r2("actual_total").alias("actual_total"), r2("forecast_total").alias("forecast_total"),
    )


def total_fit_metrics(errors: DataFrame) -> DataFrame:
    """Per model over item totals: MAE, RMSE, MAPE as a fraction and R squared."""
    g = errors.groupBy("model").agg(
        F.count(F.lit(1)).alias("items"),
        F.avg("abs_error").alias("mae"),
        F.sqrt(F.avg("sq_error")).alias("rmse"),
        F.avg(F.when(F.col("actual_total") != 0, F.col("abs_error") / F.col("actual_total"))).alias("mape"),
        F.sum("sq_error").alias("_sse"),
        (F.var_pop("actual_total") * F.count(F.lit(1))).alias("_sst"),
    )
    return g.select(
        "model", "items", "mae", "rmse", "mape",
        F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"),
    )


def largest_errors(errors: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` item-model rows with the largest absolute error, with their position."""
    key = [rint_round(F.col("abs_error"), 9).desc(), F.asc("item_id"), F.asc("model")]
    top = errors.orderBy(*key).limit(n)
    w = Window.orderBy(*key)
    return top.select(
        F.row_number().over(w).alias("position"),
        "item_id", "model", "actual_total", "forecast_total", "abs_error",
    )


def backtest_table(forecasts: DataFrame, arrays: DataFrame, test_months) -> DataFrame:
    """Long back-test table: one row per item, test month and model with actual and forecast."""
    months = F.array(*[F.lit(m) for m in test_months])
    actual = arrays.select(
        "item_id", F.inline(F.arrays_zip(months.alias("month"), F.col("test").alias("actual")))
    )
    return forecasts.select("item_id", "model", F.col("monthly_forecast").alias("forecast")).join(
        actual, "item_id"
    ).select(
        "item_id", "month", "model",
        F.coalesce("actual", F.lit(0.0)).alias("actual"),
        F.coalesce("forecast", F.lit(0.0)).alias("forecast"),
    )


def forecast_impact(
    errors: DataFrame, forecasts: DataFrame, arrays: DataFrame, labels: DataFrame, prices: DataFrame, months: int
) -> DataFrame:
    """What the errors of each model mean for the stock of each segment.

    An item forecast too low runs short by its error, one forecast too high
    leaves that much in excess; both are also valued at ``last_purchase_price``.
    The tracking signal sums the segment's monthly errors and divides by
    their mean size: near plus or minus ``months`` the model errs to one side
    all the time (positive: too low), near 0 its errors cancel out.  It is
    null where every month is exact.

    Items meet their test months as one array, and groups are summed before
    they are shuffled, so a segment with most items is no burden.
    """
    price = F.coalesce("last_purchase_price", F.lit(0.0))
    short, excess = F.greatest("error", F.lit(0.0)), F.greatest(-F.col("error"), F.lit(0.0))
    monthly = [F.sum(F.get("test", F.lit(m)) - F.col("monthly_forecast")) for m in range(months)]
    sums = (
        errors.select("item_id", "model", "error")
        .join(forecasts.select("item_id", "model", "monthly_forecast"), ["item_id", "model"])
        .join(arrays.select("item_id", "test"), "item_id").join(labels, "item_id")
        .join(prices.select("item_id", "last_purchase_price"), "item_id", "left")
        .groupBy("cluster", "model")
        .agg(
            F.count("*").alias("items"), F.sum(short).alias("short_units"), F.sum(excess).alias("excess_units"),
            F.sum(short * price).alias("short_value"), F.sum(excess * price).alias("excess_value"),
            F.array(*(rint_round(total, 9) for total in monthly)).alias("_errors"),
        )
    )
    size = _sum(F.transform("_errors", F.abs)) / months
    return sums.withColumn("tracking_signal", F.when(size > 0, _sum(F.col("_errors")) / size)).drop("_errors")
