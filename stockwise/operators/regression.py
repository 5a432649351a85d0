"""One regression over all items that forecasts demand a month ahead.

Every item-month becomes a row of what was known the month before: recent
months, trailing means and the calendar.  A single least-squares fit over
all items learns how these combine, so items with a short or patchy history
borrow from the others.  The season enters as a factor on the trailing
year: each calendar month has its own weight on the 12-month mean.

What is fitted is the difference from the 12-month mean, and large weights
are penalised.  There is no constant term, which large sellers would set for
all items, so an item that does not sell is forecast not to.  Over
the rows it was fitted on, the regression cannot do worse than the mean does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.operators.series import lag_rolling_features, series_split

RECENT = ("lag_1", "lag_2", "lag_3", "lag_6", "lag_12", "lag_24", "mean_3", "mean_6", "mean_12", "mean_24")
SEASONS = tuple(f"season_{m}" for m in range(1, 13))
INPUTS = tuple(name for name in RECENT if name != "mean_12") + SEASONS
#: Penalty on the squared weights of the standardised inputs.
PENALTY = 0.1


def regression_inputs(series: DataFrame) -> DataFrame:
    """The inputs of every item-month of a dense monthly series; months before its start count as 0."""
    known = lag_rolling_features(series)
    season = {
        name: F.when(F.col("month_of_year") == m, F.col("mean_12")).otherwise(F.lit(0.0))
        for m, name in enumerate(SEASONS, start=1)
    }
    return known.select("item_id", "month", "month_of_year", "qty", *(F.coalesce(c, F.lit(0.0)).alias(c) for c in RECENT)).withColumns(season)


def fit_regression(rows: DataFrame, penalty: float = PENALTY) -> Column:
    """The forecast as an expression of the inputs, fitted on ``rows``.

    The sums of the least-squares equations are added up on the executors;
    only their result reaches the driver, whose size does not depend on the
    data.  Without rows the forecast is the 12-month mean.
    """
    if rows.isEmpty():
        return F.col("mean_12")
    vectors = VectorAssembler(inputCols=list(INPUTS), outputCol="inputs").transform(
        rows.withColumn("difference", F.col("qty") - F.col("mean_12"))
    )
    model = LinearRegression(
        featuresCol="inputs", labelCol="difference", solver="normal", regParam=penalty, fitIntercept=False
    ).fit(vectors)
    forecast = F.col("mean_12")
    for name, weight in zip(INPUTS, model.coefficients.toArray(), strict=True):
        forecast = forecast + F.lit(float(weight)) * F.col(name)
    return F.greatest(forecast, F.lit(0.0))


def regression_forecast(series: DataFrame, first: dt.date, holdout: int) -> DataFrame:
    """Forecast every item-month from ``first`` on, each from the months before it.

    The model is fitted without the last ``holdout`` months of each item;
    items without earlier ones are left out.  ``series`` is dense and not
    negative.
    """
    rows = series_split(regression_inputs(series), holdout).filter(F.col("month") >= F.lit(first))
    return rows.select(
        "item_id", "month", F.when(F.col("is_train"), "train").otherwise("holdout").alias("part"),
        F.col("qty").alias("actual"), fit_regression(rows.filter("is_train")).alias("forecast"),
    )
