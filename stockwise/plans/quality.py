"""Data-quality jobs over the sources and over the advice before publishing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stockwise.functions import clean_key
from stockwise.operators import ledger as lg
from stockwise.operators import quality as q
from stockwise.operators.ledger import reconcile_documents
from stockwise.plans.run import plan_run

# Target decimal types (precision, scale) of the published advice columns.
ADVICE_DECIMALS = {
    "d": (6, 4),
    "available": (10, 2),
    "reorder_point": (10, 2),
    "max_stock": (10, 2),
    "suggested_qty": (10, 2),
    "months_to_reorder": (8, 2),
    "risk_score": (12, 2),
}


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per catalogue column, only columns that have any."""
    return q.null_profile(plan_run(spark, data_dir).src.articles)


def source_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate, missing and orphan keys of every source table, one row per table."""
    src = plan_run(spark, data_dir).src
    doc = lg.DOC_KEY
    reports = [
        q.key_violations(src.articles, "articles", ["item_id"]),
        q.key_violations(src.warehouse_stock, "warehouse_stock", ["item_id", "warehouse"]),
        q.key_violations(src.price_lists, "price_lists", ["item_id", "price_list"]),
        q.key_violations(src.billing_headers, "billing_headers", doc),
        q.key_violations(
            src.billing_lines, "billing_lines", [*doc, "line_no"],
            parents=src.billing_headers, parent_key=doc,
        ),
        q.key_violations(src.purchase_headers, "purchase_headers", doc),
        q.key_violations(
            src.purchase_lines, "purchase_lines", [*doc, "line_no"],
            parents=src.purchase_headers, parent_key=doc,
        ),
        q.key_violations(src.salespeople, "salespeople", ["salesperson_id"]),
        q.key_violations(src.brand_params, "brand_params", [clean_key("brand")]),
        q.key_violations(
            src.lifecycle_params, "lifecycle_params", ["category", "subcategory", "item_type"],
            check_nulls=False,
        ),
    ]
    return reduce(DataFrame.unionByName, reports)


def _advice(spark, data_dir):
    return plan_run(spark, data_dir).purchase_advice


def decimal_overflow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advice columns whose values do not fit their target decimal type."""
    return q.decimal_overflow_report(_advice(spark, data_dir), ADVICE_DECIMALS)


def decimal_overflow_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The worst rows of each advice column that overflows its decimal type."""
    return q.decimal_overflow_rows(_advice(spark, data_dir), ADVICE_DECIMALS, "item_id", 20)


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines against document totals per month and currency, and lines without a header."""
    r = plan_run(spark, data_dir)
    return reconcile_documents(r.src.billing_headers, r.src.billing_lines, r.cfg)


def negative_demand_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-months of the demand series with negative net sales, per month and in total."""
    return q.negative_demand_audit(plan_run(spark, data_dir).dense_series)


def series_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: months with ledger rows, net total, positive months and gaps."""
    return q.series_completeness(plan_run(spark, data_dir).monthly_totals)


def customer_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer codes written under more than one exact name."""
    return q.customer_name_conflicts(plan_run(spark, data_dir).src.billing_headers)

