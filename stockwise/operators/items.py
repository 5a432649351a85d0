"""Catalogue selection, stock and price roll-ups, and the item master."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwise.config import PlanConfig
from stockwise.functions import clean_key, flag_is, has_text, strip_ws
from stockwise.sources.broadcast import bounded_broadcast


def active_items(articles: DataFrame) -> DataFrame:
    """Sellable, purchasable, stocked, valid, not frozen, with a non-blank brand."""
    return articles.filter(
        flag_is("sellable", "Y")
        & flag_is("purchasable", "Y")
        & flag_is("stocked", "Y")
        & flag_is("valid", "Y")
        & flag_is("frozen", "N")
        & has_text("brand")
    ).withColumns({"item_id": clean_key("item_id"), "brand": clean_key("brand")})


def stocked_brand_names(brand_params: DataFrame) -> DataFrame:
    """Distinct trimmed upper-case brand names flagged as stocked."""
    return (
        brand_params.filter(F.coalesce(F.col("stocked"), F.lit(False)))
        .select(clean_key("brand").alias("stocked_name"))
        .filter(F.length("stocked_name") > 0)
        .distinct()
    )


def active_stocked_items(articles: DataFrame, brand_params: DataFrame) -> DataFrame:
    """Active items whose brand contains the name of a brand flagged as stocked.

    The substring test runs on the brand dimension (distinct brands against
    the hand-kept brand sheet), then the catalogue is semi-joined on the
    brand value, so the non-equi condition never touches item-sized data.
    """
    items = active_items(articles)
    brands = items.select("brand").distinct()
    names = bounded_broadcast(stocked_brand_names(brand_params))
    keep = brands.join(names, F.instr(F.col("brand"), F.col("stocked_name")) > 0, "left_semi")
    return items.join(keep, "brand", "left_semi").select("item_id", "brand")


def out_of_stock_master(
    items: DataFrame, articles: DataFrame, stock: DataFrame, in_stock: DataFrame,
    metrics: DataFrame, lead_times: DataFrame, cfg: PlanConfig,
) -> DataFrame:
    """What purchase advice needs to know of the items with nothing on hand.

    ``items`` without a row in ``in_stock`` (the stock roll-up).  What their
    selling warehouses still have committed, on order or booked as negative
    stock is summed as ``on_order``, so that nothing counts as cover.
    """
    left = stock.filter(strip_ws("warehouse").isin(*cfg.selling_warehouses)).groupBy(
        clean_key("item_id").alias("item_id")
    ).agg(F.sum(F.col("on_hand") - F.col("committed") + F.col("on_order")).alias("on_order"))
    prices = articles.select(clean_key("item_id").alias("item_id"), "last_purchase_price")
    return (
        items.join(in_stock, "item_id", "left_anti")
        .join(prices, "item_id", "left")
        .join(left, "item_id", "left")
        .join(metrics.select("item_id", "units_window"), "item_id", "left")
        .join(lead_times.select("item_id", "mean_days"), "item_id", "left")
        .withColumns({"on_hand": F.lit(0.0), "committed": F.lit(0.0)})
        .fillna(0.0, ["on_order", "units_window"])
    )


def stock_rollup(stock: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Usable stock per item over the selling warehouses with stock on hand."""
    return (
        stock.filter(
            strip_ws("warehouse").isin(*cfg.selling_warehouses) & (F.col("on_hand") > 0)
        )
        .groupBy(clean_key("item_id").alias("item_id"))
        .agg(
            F.sum("on_hand").alias("on_hand"),
            F.sum("committed").alias("committed"),
            F.sum("on_order").alias("on_order"),
            F.max(strip_ws("warehouse")).alias("warehouse"),
            F.max("avg_cost").alias("avg_cost"),
            F.max("min_stock").alias("min_stock"),
            F.max("max_stock").alias("max_stock"),
        )
    )


def price_list_pivot(prices: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Largest price per selling list as one column per list."""
    lists = cfg.selling_price_lists
    return (
        prices.filter(F.col("price_list").isin(*lists))
        .groupBy(clean_key("item_id").alias("item_id"))
        .agg(
            *[
                F.max(F.when(F.col("price_list") == p, F.col("price"))).alias(f"price_{p}")
                for p in lists
            ]
        )
    )


ITEM_MASTER_COLUMNS = [
    "item_id", "brand", "description", "category", "subcategory", "item_type",
    "on_hand", "committed", "on_order", "units_window", "net_invoices", "customers",
    "orders", "mean_days", "months_between", "seller_1", "customer_1", "price_11",
    "last_purchase_price", "last_purchase_date",
]


def item_master(
    articles: DataFrame,
    stocked: DataFrame,
    stock: DataFrame,
    order_stats: DataFrame,
    sellers: DataFrame,
    lead_times: DataFrame,
    sales: DataFrame,
    purchases: DataFrame,
    customers: DataFrame,
    prices: DataFrame,
) -> DataFrame:
    """One wide row per stocked item with stock on hand in a selling warehouse.

    Every input is already one row per item, so the chain of left joins is
    keyed on ``item_id`` throughout and shares one hash partitioning.
    """
    attrs = articles.select(
        clean_key("item_id").alias("item_id"),
        "description", "group_id", "group_name", "unit", "category", "subcategory",
        "item_type", "last_purchase_date", "last_purchase_price", "min_order_qty",
    )
    m = (
        stocked.join(stock, "item_id")
        .join(attrs, "item_id", "left")
        .join(order_stats, "item_id", "left")
        .join(sellers, "item_id", "left")
        .join(lead_times, "item_id", "left")
        .join(sales, "item_id", "left")
        .join(
            purchases.select(
                "item_id", "months_between", "suppliers",
                F.col("net_docs").alias("purchase_net_docs"),
            ),
            "item_id",
            "left",
        )
        .join(customers, "item_id", "left")
        .join(prices, "item_id", "left")
    )
    zero_fill = {
        "units_window": 0.0, "half_units": 0.0, "invoices": 0, "credit_notes": 0,
        "documents": 0, "net_invoices": 0, "customers": 0, "docs_per_month": 0.0,
        "orders": 0, "total_qty": 0.0, "mean_qty": 0.0, "qty_1": 0.0, "qty_2": 0.0,
        "share_1": 0.0, "share_2": 0.0, "docs_1": 0, "docs_2": 0, "suppliers": 0,
        "purchase_net_docs": 0,
    }
    return m.fillna(zero_fill)


def coverage_targets(master: DataFrame, brand_params: DataFrame) -> DataFrame:
    """Target months of cover per item from the brand sheet, with a review flag."""
    params = bounded_broadcast(
        brand_params.groupBy(clean_key("brand").alias("param_brand")).agg(
            F.max("coverage_months").alias("param_cover")
        )
    )
    j = master.join(params, F.col("brand") == F.col("param_brand"), "left")
    matched = F.col("param_brand").isNotNull()
    cover = F.when(F.col("units_window") == 0, F.lit(0.0)).otherwise(
        F.coalesce("param_cover", F.lit(0.0))
    )
    return j.select("item_id", "brand", cover.alias("coverage_months"), (~matched).alias("review"))


def brand_item_counts(articles: DataFrame) -> DataFrame:
    """Catalogue items per non-blank brand (trimmed, upper-cased)."""
    return (
        articles.filter(has_text("brand"))
        .groupBy(clean_key("brand").alias("brand"))
        .agg(F.count(F.lit(1)).alias("items"))
    )


def warehouse_stock_listing(
    articles: DataFrame, stock: DataFrame, prices: DataFrame, brand_pattern: str, cfg: PlanConfig
) -> DataFrame:
    """One brand's active items per selling warehouse with stock on hand and prices."""
    items = active_items(articles).filter(
        F.instr(F.col("brand"), F.upper(F.lit(brand_pattern.strip()))) > 0
    ).select("item_id", "description", "group_name")
    rows = stock.filter(
        strip_ws("warehouse").isin(*cfg.selling_warehouses) & (F.col("on_hand") > 0)
    ).select(
        clean_key("item_id").alias("item_id"), strip_ws("warehouse").alias("warehouse"),
        "on_hand", "committed", "on_order",
    )
    return (
        items.join(rows, "item_id")
        .join(price_list_pivot(prices, cfg), "item_id", "left")
        .select(
            "item_id", "warehouse", "description", "group_name", "on_hand", "committed",
            "on_order", *[f"price_{p}" for p in cfg.selling_price_lists],
        )
    )


TRIPLE = ["category", "subcategory", "item_type"]


def lifecycle_template(master: DataFrame) -> DataFrame:
    """Distinct category triples with an empty life-cycle column."""
    return master.select(*TRIPLE).distinct().withColumn(
        "lifecycle_months", F.lit(None).cast("int")
    )


def attach_lifecycle(master: DataFrame, params: DataFrame) -> DataFrame:
    """Life cycle in months by category triple; the first sheet row per triple counts."""
    first = (
        params.withColumn(
            "_r",
            F.row_number().over(Window.partitionBy(*TRIPLE).orderBy("sheet_row")),
        )
        .filter("_r = 1")
        .select(*[F.col(c).alias(f"p_{c}") for c in TRIPLE], "lifecycle_months")
    )
    cond = None
    for c in TRIPLE:
        e = F.col(c).eqNullSafe(F.col(f"p_{c}"))
        cond = e if cond is None else cond & e
    return master.join(bounded_broadcast(first), cond, "left").select(
        "item_id", *TRIPLE, "lifecycle_months"
    )


def first_items_per_brand(master: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` items by code for every non-blank brand, with their position."""
    w = Window.partitionBy("brand").orderBy("item_id")
    return (
        master.filter(has_text("brand"))
        .withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= n)
        .select("brand", "item_id", "position", "description")
    )


def unmatched_brands(stocked: DataFrame, stock: DataFrame, brand_params: DataFrame, cfg) -> DataFrame:
    """Brands of stocked items with selling stock that have no parameter row."""
    with_stock = stock.filter(
        strip_ws("warehouse").isin(*cfg.selling_warehouses) & (F.col("on_hand") > 0)
    ).select(clean_key("item_id").alias("item_id")).distinct()
    names = bounded_broadcast(brand_params.select(clean_key("brand").alias("brand")).distinct())
    return (
        stocked.join(with_stock, "item_id", "left_semi")
        .join(names, "brand", "left_anti")
        .groupBy("brand")
        .agg(F.count(F.lit(1)).alias("items"))
    )


def invoices_by_salesperson(
    doc_state: DataFrame, salespeople: DataFrame, pattern: str, since
) -> DataFrame:
    """Uncancelled invoices since a date for salespeople whose name contains ``pattern``."""
    staff = bounded_broadcast(
        salespeople.filter(F.instr(F.lower("salesperson"), pattern.lower()) > 0).select(
            "salesperson_id", "salesperson"
        )
    )
    return (
        doc_state.filter(
            (F.col("doc_kind") == "invoice") & ~F.col("cancelled") & (F.col("doc_date") >= F.lit(since))
        )
        .join(staff, "salesperson_id")
        .select(
            "doc_id", "doc_number", "doc_date", "customer_id", "customer_name", "salesperson",
            "total", "currency",
        )
    )
