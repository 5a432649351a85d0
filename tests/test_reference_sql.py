"""Jobs against their reference SQL, run by DuckDB on the same tables."""

import glob
import os

import duckdb
import pytest

from stockwise.plans import quality, replenishment
from stockwise.plans.sql import reference_sql

from helpers import rows_equal

JOBS = {
    "brand_item_counts": (replenishment.brand_item_counts, ["brand"]),
    "active_stocked_items": (replenishment.active_stocked_items, ["item_id"]),
    "stock_rollup": (replenishment.stock_rollup, ["item_id"]),
    "price_list_pivot": (replenishment.price_list_pivot, ["item_id"]),
    "net_sales_ledger": (replenishment.net_sales_ledger, ["doc_uid", "line_no"]),
    "sales_metrics": (replenishment.sales_metrics, ["item_id"]),
    "purchase_order_stats": (replenishment.purchase_order_stats, ["item_id"]),
    "lead_time_stats": (replenishment.lead_time_stats, ["item_id"]),
    "customer_name_conflicts": (quality.customer_name_conflicts, ["customer_id"]),
    "purchase_advice": (replenishment.purchase_advice, ["item_id"]),
    "monthly_net_sales": (replenishment.monthly_net_sales, ["item_id", "month"]),
    "salesperson_ranking": (replenishment.salesperson_ranking, ["item_id", "salesperson_id"]),
    "customer_ranking": (replenishment.customer_ranking, ["item_id", "customer_id", "customer_name"]),
    "forecast_eligibility": (replenishment.forecast_eligibility, ["item_id"]),
    "yearly_net_sales": (replenishment.yearly_net_sales, ["item_id", "year"]),
    "top_customers": (replenishment.top_customers, ["item_id"]),
    "coverage_targets": (replenishment.coverage_targets, ["item_id"]),
    "estimated_sales_value": (replenishment.estimated_sales_value, ["item_id"]),
    "dense_monthly_series": (replenishment.dense_monthly_series, ["item_id", "month"]),
    "supply_type": (replenishment.supply_type, ["item_id"]),
    "abc_criticality": (replenishment.abc_criticality, ["item_id"]),
    "stock_cover": (replenishment.stock_cover, ["item_id"]),
    "recent_sales_ratio": (replenishment.recent_sales_ratio, ["item_id"]),
    "net_purchase_ledger": (replenishment.net_purchase_ledger, ["doc_uid", "line_no"]),
    "purchase_metrics": (replenishment.purchase_metrics, ["item_id"]),
    "item_risk_score": (replenishment.item_risk_score, ["item_id"]),
    "brand_purchase_priority": (replenishment.brand_purchase_priority, ["brand"]),
    "lifecycle_template": (replenishment.lifecycle_template, ["category", "subcategory", "item_type"]),
    "item_browser_extract": (replenishment.item_browser_extract, ["item_id"]),
    "invoices_by_salesperson": (replenishment.invoices_by_salesperson, ["doc_id"]),
    "warehouse_stock_listing": (replenishment.warehouse_stock_listing, ["item_id", "warehouse"]),
    "series_completeness": (quality.series_completeness, ["item_id"]),
    "holdout_split": (replenishment.holdout_split, ["item_id"]),
    "unmatched_brand_parameters": (replenishment.unmatched_brand_parameters, ["brand"]),
    "attach_lifecycle": (replenishment.attach_lifecycle, ["item_id"]),
}


@pytest.fixture(scope="module")
def duck(sf_dir):
    con = duckdb.connect()
    for f in glob.glob(f"{sf_dir}/*.parquet"):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, sf_dir, duck, name):
    job, key = JOBS[name]
    df = job(spark, sf_dir)
    got = [r.asDict() for r in df.collect()]
    res = duck.execute(reference_sql()[name])
    cols = [d[0] for d in res.description]
    expected = [{c: dict(zip(cols, r))[c] for c in df.columns} for r in res.fetchall()]
    # Every stocked brand of the extract has a parameter row, so that report may be empty.
    assert len(got) > 0 or name == "unmatched_brand_parameters"
    rows_equal(got, expected, key)
