"""Stock and ordering jobs: supplier orders, past stock, its age, and checks of the reorder rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.config import add_months
from stockwise.operators import follow_up, orders, replay
from stockwise.operators import items as it
from stockwise.operators import policy as pol
from stockwise.operators import stock as st
from stockwise.plans.run import at, plan_run
from stockwise.streaming.visits import split_visits


def supplier_order_proposal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase advice as orders: which items to buy from which supplier, and for how much."""
    r = plan_run(spark, data_dir)
    columns = ["item_id", "decision", "suggested_qty"]
    advice = r.purchase_advice.select(columns).unionByName(r.out_of_stock_advice.select(columns))
    suppliers = orders.latest_suppliers(r.src.purchase_headers, r.src.purchase_lines, r.cfg)
    return orders.supplier_orders(advice, r.src.articles, suppliers)


def one_off_demand_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase advice that rests on a single large sale."""
    r = plan_run(spark, data_dir)
    return orders.advice_without_largest_invoice(
        r.item_master, r.coverage_targets, r.purchase_advice, r.sales_item_docs, r.cfg
    )


def stock_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end stock of every active item, to tell months without stock from months without demand."""
    r = plan_run(spark, data_dir)
    return st.stock_history(
        r.active_stocked_items, r.src.warehouse_stock, r.src.purchase_headers, r.src.purchase_lines,
        r.monthly_totals, r.cfg,
    )


def stock_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long the stock on hand has been there, and what it is worth."""
    r = plan_run(spark, data_dir)
    return st.stock_ageing(r.stock_rollup, r.src.purchase_headers, r.src.purchase_lines, r.cfg)


def visit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which customer visits were followed by sales, how soon, and of the product that was discussed."""
    r = plan_run(spark, data_dir)
    accepted, _ = split_visits(r.src.visit_log)
    return follow_up.visit_outcomes(accepted, r.sales_item_docs, r.src.articles, r.cfg)


def reorder_policy_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the reorder rules of six months ago would have done since: lost sales, orders and stock held."""
    now = plan_run(spark, data_dir)
    then = plan_run(spark, data_dir, at(add_months(now.cfg.as_of, -now.cfg.holdout)))
    master = (
        then.active_stocked_items
        .join(then.sales_metrics.select("item_id", "units_window"), "item_id").filter("round(units_window, 9) > 0")
        .join(then.lead_time_stats.select("item_id", "mean_days"), "item_id", "left")
        .withColumns({name: F.lit(0.0) for name in ("on_hand", "committed", "on_order", "last_purchase_price")})
    )
    policy = pol.purchase_advice(master, it.coverage_targets(master, then.src.brand_params), then.cfg)
    return replay.replay_reorder_policy(
        policy, now.sales_item_docs, then.cfg.as_of + dt.timedelta(days=1), now.cfg.as_of
    )
