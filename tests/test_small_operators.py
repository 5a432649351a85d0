"""Small operators on rows built by the tests, odd values included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockwise.functions import clean_key, fold_accents, has_text, normalize_key
from stockwise.operators import evaluation as ev
from stockwise.operators import profiling as prof
from stockwise.operators import quality as q
from stockwise.operators import series as ser


def test_month_headers_in_spanish_and_numeric():
    assert ser.parse_month_header("venta_Setiembre_2025") == dt.date(2025, 9, 30)
    assert ser.parse_month_header("VENTA_FEBRERO_2024") == dt.date(2024, 2, 29)
    assert ser.parse_month_header("venta_2026_07") == dt.date(2026, 7, 31)
    assert ser.parse_month_header("venta_total_2025") is None
    assert ser.parse_month_header("item_id") is None


def test_wide_to_long_reads_missing_as_zero(spark):
    wide = spark.createDataFrame(
        [("a", 1.0, None, 5.0)], "item_id string, venta_enero_2024 double, `venta_2024_02` double, venta_total_2024 double"
    )
    got = {r["month"]: r["qty"] for r in ser.wide_to_long(wide, ["item_id"]).collect()}
    assert got == {dt.date(2024, 1, 31): 1.0, dt.date(2024, 2, 29): 0.0}


def test_keys_and_text(spark):
    df = spark.createDataFrame([(" 0004693-r\t",), (" Piñero ",), ("   ",), (None,)], "v string")
    rows = df.select(clean_key("v").alias("k"), has_text("v").alias("t"),
                     normalize_key("v", "lower", accents=True).alias("n"),
                     fold_accents(F.lit("Diseño Técnico")).alias("f")).collect()
    assert [r["k"] for r in rows] == ["0004693-R", "PIÑERO", "", None]
    assert [r["t"] for r in rows] == [True, True, False, False]
    assert rows[1]["n"] == "pinero"
    assert rows[0]["f"] == "Diseno Tecnico"


def test_coerce_columns(spark):
    df = spark.createDataFrame([("1.5", "2026-07-31"), ("x", "31/07/2026"), (None, None)], "a string, d string")
    got = q.coerce_columns(df, ["a"], ["d"]).collect()
    assert [r["a"] for r in got] == [1.5, 0.0, 0.0]
    assert [r["d"] for r in got] == [dt.date(2026, 7, 31), None, None]


def test_trailing_months_and_split(spark):
    months = [dt.date(2024, m, 28) for m in range(1, 13)]
    rows = [("a", m, float(i)) for i, m in enumerate(months)] + [("b", m, 1.0) for m in months[:4]]
    df = spark.createDataFrame(rows, "item_id string, month date, qty double").withColumn(
        "month", F.last_day("month"))
    cal = ser.trailing_months(df, 3)
    assert {r["item_id"] for r in cal.collect()} == {"a"}
    per_item = ser.trailing_months(df, 3, by_rows=True)
    assert per_item.filter("item_id = 'b'").count() == 3
    split = ser.series_split(df, h=6)
    assert split.filter("item_id = 'b'").count() == 0
    assert split.filter("item_id = 'a' AND is_train").count() == 6
    frac = ser.series_split(df, fraction=0.8)
    assert frac.filter("item_id = 'a' AND is_train").count() == 9


def test_joint_class_distribution(spark):
    df = spark.createDataFrame([("x", "p"), ("x", "p"), ("y", None)], "a string, b string")
    got = {(r["a"], r["b"]): (r["items"], r["pct"]) for r in prof.class_distribution(df, ["a", "b"], joint=True).collect()}
    assert got == {("x", "p"): (2, 66.67), ("y", None): (1, 33.33)}


def test_item_trace_flags_conflicts(spark):
    results = spark.createDataFrame([("a",), ("b",)], "item_id string")
    attrs = spark.createDataFrame([("a", "X", 1), ("a", "Y", 1), ("b", "Z", 2)],
                                  "item_id string, brand string, cluster int")
    got = {r["item_id"]: (r["brand"], r["conflict"]) for r in ser.item_trace(results, attrs, ["brand", "cluster"]).collect()}
    assert got == {"a": ("X", True), "b": ("Z", False)}


def test_backtest_table(spark):
    arrays = spark.createDataFrame([("a", [1.0, 2.0])], "item_id string, test array<double>")
    fcs = spark.createDataFrame([("a", "m", 1.5)], "item_id string, model string, monthly_forecast double")
    got = ev.backtest_table(fcs, arrays, [dt.date(2026, 6, 30), dt.date(2026, 7, 31)]).collect()
    assert sorted((r["month"], r["actual"], r["forecast"]) for r in got) == [
        (dt.date(2026, 6, 30), 1.0, 1.5), (dt.date(2026, 7, 31), 2.0, 1.5)]


def test_required_columns():
    class Frame:
        columns = ["a", "b"]

    q.require_columns(Frame(), ["a"])
    with pytest.raises(ValueError, match="c"):
        q.require_columns(Frame(), ["a", "c"])
