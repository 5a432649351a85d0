"""Rule thresholds of the replenishment policy and the accuracy measures on small rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockwise.config import DEFAULT
from stockwise.operators import evaluation as ev
from stockwise.operators import policy as pol
from stockwise.operators import profiling as prof
from stockwise.operators import quality as q

MASTER = (
    "item_id string, brand string, on_hand double, committed double, on_order double, "
    "units_window double, mean_days double, last_purchase_price double, last_purchase_date date"
)


def _advice(spark, rows, covers):
    master = spark.createDataFrame(rows, MASTER)
    cov = spark.createDataFrame(covers, "item_id string, coverage_months double")
    return {r["item_id"]: r for r in pol.purchase_advice(master, cov, DEFAULT).collect()}


def test_reorder_point_order_quantity_and_risk(spark):
    got = _advice(
        spark,
        [
            ("a", "X", 3.0, 0.0, 0.0, 48.0, 45.0, 100.0, None),
            ("b", "X", 10.0, 0.0, 0.0, 48.0, 180.0, 100.0, None),
            ("c", "X", 5.0, 0.0, 0.0, 0.0, None, 10.0, None),
            ("d", "X", 0.0, 1.0, 0.0, 24.0, None, None, None),
        ],
        [("a", 3.0), ("b", 1.0), ("c", 2.0), ("d", 1.0)],
    )
    a = got["a"]
    assert a["reorder_point"] == pytest.approx(4.0)
    assert a["max_stock"] == pytest.approx(7.0)
    assert a["suggested_qty"] == pytest.approx(4.0)
    assert a["decision"] == "urgent_reorder"
    assert a["risk_score"] == pytest.approx(135.0)
    b = got["b"]
    assert b["reorder_point"] == pytest.approx(13.0)
    assert b["max_stock"] == pytest.approx(3.0)
    assert b["decision"] == "urgent_reorder"
    assert b["suggested_qty"] == 0.0
    assert got["c"]["decision"] == "no_sales"
    assert got["c"]["months_to_reorder"] is None
    assert got["d"]["decision"] == "urgent_no_stock"


def test_abc_classes_use_inclusive_running_share(spark):
    df = spark.createDataFrame(
        [("i1", 80.0), ("i2", 15.0), ("i3", 5.0), ("i4", 0.0), ("j1", 90.0), ("j2", 10.0)],
        "item_id string, value double",
    )
    first = pol.abc_criticality(df.filter(F.col("item_id").startswith("i")), DEFAULT)
    got = {r["item_id"]: r["class"] for r in first.collect()}
    assert got == {"i1": "high", "i2": "medium", "i3": "low", "i4": "low"}
    second = pol.abc_criticality(df.filter(F.col("item_id").startswith("j")), DEFAULT)
    assert {r["item_id"]: r["class"] for r in second.collect()} == {"j1": "medium", "j2": "low"}


def test_running_share_matches_sorted_cumulative_sum(spark):
    rows = [(f"{i:05d}", float((i * 7919) % 101 - 3)) for i in range(2000)]
    df = spark.createDataFrame(rows, "item_id string, value double")
    got = {r["item_id"]: r["running_share"] for r in pol.running_share(df, DEFAULT, 16).collect()}
    total = sum(v for _, v in rows)
    acc = 0.0
    for item, v in sorted(rows, key=lambda r: (-r[1], r[0])):
        acc += v / total
        assert got[item] == pytest.approx(acc, abs=1e-9)


def test_brand_priority_cutoffs(spark):
    rows = [(b, s, "not_yet", 0.0, 0.0, 0.0, 0.0) for b, s in
            [("A", 1000.0), ("B", 1001.0), ("C", 5000.0), ("D", 10000.0)]]
    df = spark.createDataFrame(
        rows, "brand string, risk_score double, decision string, monthly_value double, "
        "value_under_review double, immediate_risk double, near_risk double",
    )
    got = {r["brand"]: r["priority"] for r in pol.brand_priority(df, DEFAULT).collect()}
    assert got == {"A": "none", "B": "low", "C": "medium", "D": "high"}


def test_accuracy_on_item_totals(spark):
    df = spark.createDataFrame([("a", "m", 10.0, 8.0), ("b", "m", 0.0, 4.0)],
                               "item_id string, model string, actual_total double, forecast_total double")
    e = F.col("actual_total") - F.col("forecast_total")
    errs = df.select("*", e.alias("error"), F.abs(e).alias("abs_error"), (e * e).alias("sq_error"))
    r = ev.accuracy(errs, ["model"]).first()
    assert (r["mae"], r["rmse"], r["wape"], r["bias"], r["bias_pct"]) == (3.0, 3.16, 60.0, -1.0, -20.0)


def test_ranking_wape_on_zero_demand(spark):
    rows = [("z0", "m", [0.0] * 6, 0.0), ("z1", "m", [0.0] * 6, 1.0), ("d", "m", [1.0, 0.0, 0.0, 0.0, 0.0, 0.0], 0.5)]
    arrays = spark.createDataFrame([(r[0], r[2]) for r in rows], "item_id string, test array<double>")
    fcs = spark.createDataFrame([(r[0], r[1], r[3]) for r in rows],
                                "item_id string, model string, monthly_forecast double")
    got = {r["item_id"]: r for r in ev.ranking_metrics(ev.month_metrics(fcs, arrays)).collect()}
    assert got["z0"]["ranking_wape"] == 0.0 and got["z0"]["wape"] is None
    assert got["z1"]["ranking_wape"] == float("inf") and got["z1"]["wape"] is None
    assert got["z0"]["demand_case"] == "zero_demand_zero_forecast"
    assert got["z1"]["demand_case"] == "zero_demand_forecast"
    assert got["d"]["wape"] == pytest.approx(300.0)


def test_prune_correlated_drops_against_dropped_columns(spark):
    rows = [(float(i), float(i) + (0.3 if i % 2 else -0.3), float(i) + (0.6 if i % 2 else -0.6) + (i % 3))
            for i in range(20)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    corr = prof.correlations(df, ["a", "b", "c"], 0.99)
    r = {(x["first"], x["second"]): x["r"] for x in corr.collect()}
    threshold = min(abs(r[("a", "b")]), abs(r[("b", "c")])) - 1e-9
    assert abs(r[("a", "c")]) < threshold
    corr = prof.correlations(df, ["a", "b", "c"], threshold)
    got = {x["variable"]: (x["kept"], x["conflict_with"]) for x in prof.prune_correlated(corr, ["a", "b", "c"]).collect()}
    assert got == {"a": (True, None), "b": (False, "a"), "c": (False, "b")}


def test_decimal_overflow_limit(spark):
    df = spark.createDataFrame([("i", 1_000_000.0)], "item_id string, v double")
    r = q.decimal_overflow_report(df, {"v": (8, 2)}).first()
    assert r["limit"] == pytest.approx(999999.99)
    rows = q.decimal_overflow_rows(df, {"v": (8, 2)}, "item_id").collect()
    assert [(x["item_id"], x["row_rank"]) for x in rows] == [("i", 1)]


def test_stock_cover_classes(spark):
    df = spark.createDataFrame(
        [("a", 24.0, 6.0, None), ("b", 0.0, 1.0, dt.date(2025, 7, 31)),
         ("c", 0.0, 1.0, dt.date(2025, 7, 30)), ("d", -3.0, 1.0, None), ("e", 0.0, 1.0, None)],
        "item_id string, units_window double, on_hand double, last_purchase_date date",
    )
    got = {r["item_id"]: (r["cover"], r["cover_class"]) for r in pol.stock_cover(df, DEFAULT).collect()}
    assert got == {"a": (6.0, "normal"), "b": (None, "infinite_new"), "c": (None, "infinite"),
                   "d": (None, None), "e": (None, "infinite")}
