"""Stock and ordering jobs against reference SQL, plain loops and hand-made rows."""

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stockwise.config import DEFAULT
from stockwise.functions import clean_key
from stockwise.operators import follow_up, orders, replay, seasonal
from stockwise.plans import forecasting, stock
from stockwise.plans.run import plan_run
from stockwise.plans.stock_sql import stock_reference_sql

from helpers import close, rows_equal

KEYS = {
    "one_off_demand_check": ["item_id"],
    "stock_history": ["item_id", "month"],
    "stock_ageing": ["item_id", "receipt_date"],
    "visit_outcomes": ["visit_id"],
}


@pytest.mark.parametrize("name", KEYS)
def test_job_matches_reference_sql(spark, sf_dir, name):
    con = duckdb.connect()
    for path in glob.glob(f"{sf_dir}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    found = getattr(stock, name)(spark, sf_dir)
    expected = con.execute(stock_reference_sql()[name])
    columns = [d[0] for d in expected.description]
    assert set(found.columns) == set(columns)
    rows = [r.asDict() for r in found.collect()]
    assert rows
    rows_equal(rows, [dict(zip(columns, r)) for r in expected.fetchall()], KEYS[name])


def test_supplier_orders_keep_items_without_supplier_or_price(spark):
    advice = spark.createDataFrame(
        [("A", "urgent_reorder", 2.2), ("B", "urgent_reorder", 3.0000000000001), ("C", "urgent_no_stock", 1.0),
         ("D", "not_yet", 0.0), ("E", "urgent_reorder", 5.0)],
        "item_id string, decision string, suggested_qty double",
    )
    articles = spark.createDataFrame(
        [("a ", 10.0, 2.0), ("B", 1.0, 7.0), ("C", 1.0, None), ("D", 1.0, 1.0), ("E", 1.0, 1.5)],
        "item_id string, min_order_qty double, last_purchase_price double",
    )
    headers = spark.createDataFrame(
        [("order", 1, "N", dt.date(2026, 1, 1), "S1", "One"), ("order", 2, " y", dt.date(2026, 3, 1), "S2", "Two"),
         ("order", 3, "N", dt.date(2025, 1, 1), "S2", "Two"), ("order", 4, "N", dt.date(2026, 9, 1), "S2", "Two")],
        "doc_kind string, doc_id long, cancelled string, doc_date date, supplier_id string, supplier_name string",
    )
    lines = spark.createDataFrame(
        [("order", n, item) for n in (1, 2, 3, 4) for item in ("A", "b")], "doc_kind string, doc_id long, item_id string"
    )
    found = orders.supplier_orders(advice, articles, orders.latest_suppliers(headers, lines, DEFAULT))
    assert {r.item_id: (r.supplier_id, r.order_qty, r.line_value, r.supplier_value) for r in found.collect()} == {
        "A": ("S1", 10.0, 20.0, 41.0), "B": ("S1", 3.0, 21.0, 41.0),
        "C": (None, 1.0, None, 7.5), "E": (None, 5.0, 7.5, 7.5),
    }


def test_every_advised_purchase_is_ordered(spark, sf_dir):
    run = plan_run(spark, sf_dir)
    advised = run.purchase_advice.select("item_id", "suggested_qty").union(
        run.out_of_stock_advice.select("item_id", "suggested_qty")
    ).filter("round(suggested_qty, 9) > 0")
    found = stock.supplier_order_proposal(spark, sf_dir)
    assert sorted(r.item_id for r in advised.collect()) == sorted(r.item_id for r in found.collect())


def _replayed(item, sold, n_days):
    """One item, day by day, with its open orders in a list."""
    level, ceiling, lead = item["reorder_point"], item["max_stock"], max(1, math.ceil(item["lead_days"]))
    on_hand, coming, lost, out, placed, held = ceiling, [], 0.0, 0, 0, 0.0
    for day in range(n_days):
        on_hand += sum(qty for due, qty in coming if due == day)
        coming = [(due, qty) for due, qty in coming if due > day]
        wanted = max(0.0, sold.get(day, 0.0))
        missing = max(0.0, wanted - on_hand)
        on_hand, lost, out = max(0.0, on_hand - wanted), lost + missing, out + (round(missing, 9) > 0)
        position = on_hand + sum(qty for _, qty in coming)
        if round(position, 9) <= round(level, 9) and round(ceiling - position, 9) > 0:
            coming.append((day + lead, ceiling - position))
            placed += 1
        held += on_hand
    return {"lost": lost, "stockout_days": out, "orders": placed, "mean_stock": held / n_days}


def test_replay_equals_a_plain_loop(spark):
    items = [
        {"item_id": f"I{n}", "d": 3.0, "lead_days": lead, "reorder_point": level, "max_stock": top}
        for n, (lead, level, top) in enumerate([(0.0, 2.0, 9.0), (2.5, 4.0, 12.0), (40.0, 4.0, 6.0), (3.0, 8.0, 5.0), (1.0, 1.0, 2.0)])
    ]
    first = dt.date(2026, 2, 1)
    sales = {f"I{n}": {day: float((day * 7 + n) % 6 - 1) for day in range(0, 30, n + 1)} for n in range(4)}
    docs = [(item, first + dt.timedelta(days=day), qty / 2) for item, days in sales.items() for day, qty in days.items() for _ in "ab"]
    docs.append(("I0", first - dt.timedelta(days=1), 99.0))
    found = replay.replay_reorder_policy(
        spark.createDataFrame(pd.DataFrame(items)), spark.createDataFrame(docs, "item_id string, doc_date date, qty double"),
        first, first + dt.timedelta(days=29),
    )
    rows = {r.item_id: r.asDict() for r in found.collect()}
    assert len(rows) == len(items)
    for item in items:
        for name, value in _replayed(item, sales.get(item["item_id"], {}), 30).items():
            assert close(rows[item["item_id"]][name], value), (item, name)


def test_replay_covers_items_that_sold_before(spark, sf_dir):
    rows = stock.reorder_policy_replay(spark, sf_dir).collect()
    assert rows and all(r.d > 0 and 0 <= r.lost <= r.demand + 1e-9 and r.stockout_days <= 181 for r in rows)


def test_an_invoice_counts_for_the_latest_visit_only(spark):
    day = dt.date
    visits = spark.createDataFrame(
        [(n, "ann", customer, date, "x1", day(2026, 7, 1)) for n, customer, date in [
            (1, "Acme ", day(2025, 1, 10)), (2, "ACME", day(2025, 6, 3)), (3, "acme", day(2025, 6, 3)), (4, "Other", day(2025, 1, 1))]],
        "visit_id long, salesperson string, customer string, visit_date date, product string, entered_at date",
    )
    docs = spark.createDataFrame(
        [("invoice", f"invoice-{n}", date, "aCme", item, 2.0) for n, date, item in [
            (1, day(2025, 1, 9), "X1"), (2, day(2025, 1, 10), "X1"), (3, day(2025, 4, 30), "Y"), (4, day(2025, 6, 3), "X1"),
            (5, day(2026, 7, 31), "X1")]],
        "doc_kind string, doc_uid string, doc_date date, customer_name string, item_id string, qty double",
    )
    articles = spark.createDataFrame([("X1",)], "item_id string")
    found = follow_up.visit_outcomes(visits, docs, articles, DEFAULT).collect()
    assert {r.visit_id: (r.invoices, r.days_to_sale, r.product_qty) for r in found} == {
        1: (2, 0, 2.0), 2: (0, None, 0.0), 3: (2, 0, 4.0), 4: (0, None, 0.0)
    }


def test_seasonal_backtest_equals_pandas(spark, sf_dir):
    run = plan_run(spark, sf_dir)
    categories = run.src.articles.select(clean_key("item_id").alias("item_id"), "category")
    series = run.forecast_series.join(categories, "item_id")
    frame = pd.DataFrame([r.asDict() for r in series.select("item_id", "category", "month", "qty").collect()])
    frame["month"] = pd.to_datetime(frame["month"]).dt.to_period("M")
    train = frame[frame.month.between(pd.Period("2024-02"), pd.Period("2026-01"))]
    sums = train.groupby(["category", "month"]).qty.sum()
    index = sums.groupby(["category", sums.index.get_level_values("month").month]).mean() / sums.groupby("category").mean()
    flat = train[train.month >= pd.Period("2025-02")].groupby("item_id").qty.mean()
    past = frame.set_index(["item_id", "month"]).qty
    test = frame[frame.month >= pd.Period("2026-02")].copy()
    test["flat"] = test.item_id.map(flat)
    test["seasonal"] = [f * index.get((c, m.month), 1.0) for f, c, m in zip(test.flat, test.category, test.month)]
    test["seasonal_naive"] = [past[i, m - 12] for i, m in zip(test.item_id, test.month)]
    rows = forecasting.seasonal_backtest(spark, sf_dir).collect()
    assert len(rows) == 3 * frame.category.nunique()
    for r in rows:
        group = test[test.category == r.category]
        error, actual = group.qty - group[r.model], group.qty.sum()
        assert r["items"] == group.item_id.nunique() and close(r.mae, error.abs().mean())
        assert close(r.wape, 100 * error.abs().sum() / actual if actual > 0 else None)
        assert close(r.bias_pct, 100 * error.sum() / actual if actual > 0 else None)
    mean = seasonal.seasonal_indices(series, run.cfg).groupBy("category").agg(F.avg("index").alias("mean"), F.count("*").alias("n"))
    assert all(close(r.mean, 1.0) and r.n == 12 for r in mean.collect())
