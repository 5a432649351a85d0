"""Forecasts for purchasing: the coming months, the orders they ask for, the regression and what errors cost."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from stockwise.config import DEFAULT
from stockwise.operators import evaluation, forecast, policy, regression
from stockwise.plans import forecasting
from stockwise.plans.run import plan_run

MONTHS = DEFAULT.history_months


def _series(spark, change=None):
    """Made-up monthly demand of 30 items with a season; ``change`` replaces the last month's."""
    draw = random.Random(1)
    rows = [
        (f"i{i}", month, float(max(0, round(draw.gauss(i, 2) * (1 + (month.month in (6, 7)))))))
        for i in range(30) for month in MONTHS
    ]
    if change is not None:
        rows = [(i, m, change if m == MONTHS[-1] else q) for i, m, q in rows]
    return spark.createDataFrame(rows, "item_id string, month date, qty double")


def _regression(spark, change=None):
    found = regression.regression_forecast(_series(spark, change), MONTHS[12], DEFAULT.holdout)
    return {(r.item_id, r.month): r for r in found.collect()}


def test_coming_months_follow_the_as_of_month():
    assert DEFAULT.future_months[0] == dt.date(2026, 8, 31) and DEFAULT.future_months[-1] == dt.date(2027, 1, 31)
    assert DEFAULT.with_as_of(dt.date(2025, 12, 5)).future_months[:2] == [dt.date(2026, 1, 31), dt.date(2026, 2, 28)]


def test_regression_knows_nothing_of_the_month_it_forecasts(spark):
    before, after = _regression(spark), _regression(spark, change=1e6)
    assert before.keys() == after.keys() and len(before) == 30 * (len(MONTHS) - 12)
    for key, row in before.items():
        assert math.isclose(row.forecast, after[key].forecast, rel_tol=1e-9, abs_tol=1e-9), key
        assert row.forecast >= 0 and row.part == ("train" if key[1] <= max(DEFAULT.train_months) else "holdout")


def test_regression_beats_the_mean_of_the_year_before(spark):
    demand = {(r.item_id, r.month): r.qty for r in _series(spark).collect()}
    errors = means = 0.0
    for (item, month), row in _regression(spark).items():
        if row.part == "train":
            place = MONTHS.index(month)
            mean = sum(demand[item, m] for m in MONTHS[place - 12:place]) / 12
            errors, means = errors + (row.actual - row.forecast) ** 2, means + (row.actual - mean) ** 2
    assert errors < 0.8 * means


def test_regression_without_rows(spark):
    empty = _series(spark).limit(0)
    assert regression.regression_forecast(empty, MONTHS[12], 6).count() == 0


def test_each_item_is_forecast_by_its_own_model(spark):
    history = [0.0, 3.0, 0.0, 0.0, 6.0, 1.0, 0.0, 2.0]
    models = {m: None for m in (*forecast.SELECTION_MODELS, "naive", "mean_3")}
    arrays = spark.createDataFrame([(m, m, history) for m in models], "item_id string, model string, train array<double>")
    found = {r.item_id: r for r in forecast.refitted_forecasts(arrays, 6, [*models]).collect()}
    parts = forecast.with_demand_parts(arrays.limit(1))
    single = {r.model: r.monthly_forecast for r in forecast.croston_family(parts, 6).collect()}
    single |= {r.model: r.monthly_forecast for r in forecast.fixed_origin_baselines(parts, 6).collect()}
    single["croston_optimized"] = forecast.croston_optimized(parts, 6).first().monthly_forecast
    single["imapa"] = forecast.imapa(parts, 6).first().monthly_forecast
    assert single["mean_24"] == 1.5 and single["naive"] == 2.0
    assert {m: (found[m].model, found[m].monthly_forecast) for m in models} == {m: (m, single[m]) for m in models}


def test_stock_runs_down_until_an_order_is_due(spark):
    months = DEFAULT.future_months[:3]
    demand = spark.createDataFrame(
        [(i, m, u) for i, u in (("a", 10), ("b", 0)) for m in months], "item_id string, month date, units long"
    )
    advice = spark.createDataFrame([("a", 25.0, 40.2), ("b", 0.0, 5.0)], "item_id string, available double, lead_days double")
    found = policy.replenishment_forecast(demand, advice, DEFAULT).orderBy("item_id", "month").collect()
    assert [(r.projected_stock, r.need, r.order_by, r.late) for r in found[:3]] == [
        (15.0, 0.0, None, False), (5.0, 0.0, None, False), (-5.0, 10.0, dt.date(2026, 8, 21), False),
    ]
    assert [(r.need, r.order_by) for r in found[3:]] == [(0.0, None)] * 3
    late = policy.replenishment_forecast(demand, advice.withColumn("available", F.lit(0.0)), DEFAULT)
    assert late.filter("item_id = 'a'").orderBy("month").first().late


def test_errors_in_units_money_and_bias(spark):
    tests = {"a": [5.0, 1.0], "b": [0.0, 0.0], "c": [2.0, 2.0]}
    monthly = {("a", "m"): 2.0, ("b", "m"): 1.0, ("c", "m"): 2.0, ("a", "n"): 3.0, ("b", "n"): 0.0, ("c", "n"): 1.0}
    arrays = spark.createDataFrame(list(tests.items()), "item_id string, test array<double>")
    forecasts = spark.createDataFrame(
        [(i, m, v, 2 * v) for (i, m), v in monthly.items()],
        "item_id string, model string, monthly_forecast double, horizon_total double",
    )
    labels = spark.createDataFrame([("a", 0), ("b", 0), ("c", 1)], "item_id string, cluster int")
    prices = spark.createDataFrame([("a", 10.0), ("b", None)], "item_id string, last_purchase_price double")
    errors = evaluation.horizon_errors(forecasts, arrays)
    found = {(r.cluster, r.model): tuple(r)[2:]
             for r in evaluation.forecast_impact(errors, forecasts, arrays, labels, prices, 2).collect()}
    assert found == {
        (0, "m"): (2, 2.0, 2.0, 20.0, 0.0, 0.0),      # monthly errors 2 and -2
        (0, "n"): (2, 0.0, 0.0, 0.0, 0.0, 0.0),
        (1, "m"): (1, 0.0, 0.0, 0.0, 0.0, None),
        (1, "n"): (1, 2.0, 0.0, 0.0, 0.0, 2.0),
    }


def test_jobs_keep_their_promises_on_an_extract(spark, sf_dir):
    run = plan_run(spark, sf_dir)
    eligible = run.eligible_items.count()
    demand = forecasting.future_demand_forecast(spark, sf_dir)
    assert demand.groupBy("item_id").count().filter("count = 6").count() == eligible > 0
    assert demand.filter("units < forecast - 1e-9 OR units < 0 OR units > forecast + 1").isEmpty()
    needs = {}
    for r in forecasting.replenishment_forecast(spark, sf_dir).orderBy("item_id", "month").collect():
        assert r.need >= needs.get(r.item_id, 0.0)
        needs[r.item_id] = r.need
    assert len(needs) == eligible
    totals = run.horizon_errors.join(run.labels, "item_id").groupBy("cluster", "model").agg(F.sum("error").alias("e"))
    impact = forecasting.segment_forecast_impact(spark, sf_dir).join(totals, ["cluster", "model"]).collect()
    assert impact and all(r.short_units - r.excess_units == pytest.approx(r.e, abs=1e-6) for r in impact)
    assert all(r.tracking_signal is None or abs(r.tracking_signal) <= 6 + 1e-9 for r in impact)
