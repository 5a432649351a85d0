"""Replenishment jobs: from ERP extracts to purchase advice per item and brand.

Every function takes ``(spark, data_dir)`` and returns a DataFrame; the
shared stages come from the session's ``PlanRun`` for that extract.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stockwise.operators import follow_up
from stockwise.operators import items as it
from stockwise.operators import policy as pol
from stockwise.operators import series as ser
from stockwise.operators.profiling import class_distribution
from stockwise.plans.run import plan_run
from stockwise.sources import delimited, published, snapshots
from stockwise.streaming.visits import split_visits


def _run(spark, data_dir, as_of=None):
    from stockwise.plans.run import at

    return plan_run(spark, data_dir) if as_of is None else plan_run(spark, data_dir, at(as_of))


# ---- documents and ledgers ----------------------------------------------

def header_revision_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every sales document after header revisions, with its number of distinct versions."""
    r = _run(spark, data_dir)
    return r.sales_doc_state.select(
        "doc_kind", "doc_id", "doc_date", "cancelled", "customer_id", "updated_at", "versions"
    )


def net_sales_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed sales ledger: one row per kept invoice or credit-note line (credit notes negative)."""
    return _run(spark, data_dir).sales_ledger


def net_purchase_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed purchase ledger from supplier invoices and credit notes (credit notes negative)."""
    return _run(spark, data_dir).purchase_ledger


def purchase_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: purchase orders in the 24-month window, total and mean quantity per order."""
    return _run(spark, data_dir).purchase_order_stats


def salesperson_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, salespeople ranked by net quantity sold in the window, with their share."""
    return _run(spark, data_dir).salesperson_ranking


def top_salespeople(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's two leading salespeople side by side, with quantity, share and documents."""
    return _run(spark, data_dir).top_salespeople


def lead_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier lead time per item, in days from purchase-order creation to goods receipt."""
    return _run(spark, data_dir).lead_time_stats


def sales_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item sales volume and document counts over the 24-month window."""
    return _run(spark, data_dir).sales_metrics


def purchase_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item purchase volume, supplier count and months between purchases over the window."""
    return _run(spark, data_dir).purchase_metrics


def customer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, customers (code and name as written) ranked by net quantity bought."""
    return _run(spark, data_dir).customer_ranking


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's five leading customers as 'code - name' columns."""
    return _run(spark, data_dir).top_customers


def monthly_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net quantity per item and month over the whole history, empty months as zero."""
    return _run(spark, data_dir).monthly_net_sales


def yearly_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net quantity per item and year, plus an all-years total row."""
    return ser.yearly_net_sales(_run(spark, data_dir).monthly_net_sales)


def invoices_by_salesperson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent uncancelled invoices of salespeople whose name contains a pattern."""
    r = _run(spark, data_dir)
    return it.invoices_by_salesperson(
        r.sales_doc_state, r.src.salespeople, "ma", dt.date(2026, 1, 1)
    )


# ---- catalogue, stock and prices ------------------------------------------

def active_stocked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue items the plan covers: active, not frozen, of a brand flagged as stocked."""
    return _run(spark, data_dir).active_stocked_items


def price_list_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's selling prices from lists 11 to 14 side by side."""
    return _run(spark, data_dir).price_list_pivot


def stock_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable stock per item over the selling warehouses with stock on hand."""
    return _run(spark, data_dir).stock_rollup


def item_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item master, also written as the dated item-master snapshot."""
    r = _run(spark, data_dir)
    path = r.store("snapshots", "item_master")
    snapshots.write_snapshot(r.item_master, path, r.cfg.as_of)
    return snapshots.read_snapshot(spark, path, r.cfg.as_of).select(*it.ITEM_MASTER_COLUMNS)


def brand_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue items per brand (brands compared trimmed and upper-cased)."""
    return it.brand_item_counts(_run(spark, data_dir).src.articles)


def warehouse_stock_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """One brand's active items per selling warehouse with stock and selling prices."""
    r = _run(spark, data_dir)
    return it.warehouse_stock_listing(
        r.src.articles, r.src.warehouse_stock, r.src.price_lists, "KORVEX", r.cfg
    )


def lifecycle_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """The empty life-cycle sheet: every category triple of the stocked items."""
    return it.lifecycle_template(_run(spark, data_dir).item_master)


def attach_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Life cycle in months per stocked item from the hand-kept sheet, by category triple."""
    r = _run(spark, data_dir)
    return it.attach_lifecycle(r.item_master, r.src.lifecycle_params)


def coverage_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target months of cover per item from the brand sheet, flagging brands without a row."""
    return _run(spark, data_dir).coverage_targets


def item_browser_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten items by code for every brand of the item master."""
    return it.first_items_per_brand(_run(spark, data_dir).item_master, 10)


def unmatched_brand_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands of stocked items with selling stock that have no coverage parameter row."""
    r = _run(spark, data_dir)
    return it.unmatched_brands(
        r.active_stocked_items, r.src.warehouse_stock, r.src.brand_params, r.cfg
    )


# ---- policy ----------------------------------------------------------------

def estimated_sales_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales value over the last 24 calendar months at the last purchase price."""
    return _run(spark, data_dir).estimated_sales_value


def abc_criticality(spark: SparkSession, data_dir: str) -> DataFrame:
    """High / medium / low commercial criticality from the cumulative share of sales value."""
    return _run(spark, data_dir).abc_criticality


def supply_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months with sales in the last 24 and the supply type (regular, occasional, project, special order)."""
    return _run(spark, data_dir).supply_type


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months of demand covered by stock on hand, with a class for items without demand."""
    return _run(spark, data_dir).stock_cover


def recent_sales_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last six months' mean sales against the 24-month rate."""
    return _run(spark, data_dir).recent_sales_ratio


def item_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money at risk from stock-out now and within three months, per item."""
    return _run(spark, data_dir).purchase_advice.select(*pol.RISK_COLUMNS)


def purchase_advice_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advice per item without the publishing side effects."""
    return _run(spark, data_dir).purchase_advice.select(*pol.ADVICE_COLUMNS)


def purchase_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end replenishment run with publishing.

    Builds the item master and the advice, writes the dated item-master
    snapshot, upserts the published advice table by item, exports the
    advice as semicolon-separated text, and returns the advice as written.
    """
    r = _run(spark, data_dir)
    as_of = r.cfg.as_of
    master_path = r.store("snapshots", "item_master")
    snapshots.write_snapshot(r.item_master, master_path, as_of)
    advice_path = r.store("snapshots", "purchase_advice")
    advice = snapshots.nullify_non_finite(
        r.purchase_advice.select(*pol.ADVICE_COLUMNS, *[c for c in pol.RISK_COLUMNS if c not in pol.ADVICE_COLUMNS])
    )
    snapshots.write_snapshot(advice, advice_path, as_of)
    written = snapshots.read_snapshot(spark, advice_path, as_of).drop("as_of")
    published.upsert(spark, r.store("published", "purchase_advice"), written, ["item_id"])
    delimited.write_delimited(written, r.store("exports", f"purchase_advice_{as_of}"))
    return written.select(*pol.ADVICE_COLUMNS)


def out_of_stock_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase advice for the active items with nothing on hand, which the item master leaves out."""
    return _run(spark, data_dir).out_of_stock_advice.select(
        "item_id", "brand", "d", "available", "reorder_point", "max_stock", "suggested_qty",
        "months_to_reorder", "decision", "risk_score",
    )


def open_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier order lines not yet fully received, with the open quantity and days late."""
    r = _run(spark, data_dir)
    return follow_up.open_order_lines(r.src.purchase_headers, r.src.purchase_lines, r.lead_time_stats, r.cfg)


def overdue_follow_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer follow-ups that were promised, are due and have not happened."""
    r = _run(spark, data_dir)
    accepted, _ = split_visits(r.src.visit_log)
    return follow_up.overdue_follow_ups(accepted, r.cfg)


def supply_forecast_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stocked items by supply type and forecast flag together."""
    r = _run(spark, data_dir)
    flags = r.supply_type.select("item_id", "supply_type").join(
        r.forecast_eligibility.select("item_id", "eligible"), "item_id"
    )
    return class_distribution(flags, ["supply_type", "eligible"], joint=True).select("supply_type", "eligible", "items")


def brand_purchase_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-brand roll-up of the advice: urgent items, values at risk and a priority."""
    r = _run(spark, data_dir)
    return pol.brand_priority(r.purchase_advice, r.cfg)


def forecast_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligibility per item, also written as the dated eligibility snapshot."""
    r = _run(spark, data_dir)
    path = r.store("snapshots", "forecast_eligibility")
    snapshots.write_snapshot(r.forecast_eligibility, path, r.cfg.as_of)
    return snapshots.read_snapshot(spark, path, r.cfg.as_of).drop("as_of")


# ---- monthly series ----------------------------------------------------------

def dense_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stocked item and every month of the history, zero-filled (the canonical demand series)."""
    return _run(spark, data_dir).dense_series


def wide_history_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly series as one row per item with a YYYY_MM column per month, for spreadsheets."""
    r = _run(spark, data_dir)
    wide = ser.long_to_wide(r.dense_series, r.cfg)
    return r.item_master.select("item_id", "brand", "category").join(wide, "item_id")


def lag_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar, lag and trailing-mean features on every item-month."""
    return ser.lag_rolling_features(_run(spark, data_dir).dense_series)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item train and test bounds, the last six months being the test holdout."""
    r = _run(spark, data_dir)
    return ser.holdout_split(r.dense_series, r.cfg.holdout)


