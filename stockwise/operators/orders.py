"""From purchase advice to orders, and checks of what the advice rests on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.config import PlanConfig
from stockwise.functions import clean_key, flag_is, round9
from stockwise.operators import policy as pol
from stockwise.operators.ledger import DOC_KEY, in_window
from stockwise.sources.broadcast import bounded_broadcast


def latest_suppliers(headers: DataFrame, lines: DataFrame, cfg: PlanConfig) -> DataFrame:
    """The supplier of every item's latest purchase order."""
    orders = headers.filter(
        (F.col("doc_kind") == "order") & ~flag_is("cancelled", "Y") & (F.col("doc_date") <= F.lit(cfg.as_of))
    )
    return (
        lines.filter("doc_kind = 'order'").select(*DOC_KEY, clean_key("item_id").alias("item_id"))
        .join(orders.select(*DOC_KEY, "doc_date", "supplier_id", "supplier_name"), DOC_KEY)
        .groupBy("item_id")
        .agg(F.max_by(F.struct("supplier_id", "supplier_name"), F.struct("doc_date", "doc_id")).alias("latest"))
        .select("item_id", "latest.*")
    )


def supplier_orders(advice: DataFrame, articles: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Every item to be bought with its supplier and an orderable quantity.

    Quantities are whole numbers and at least the item's minimum.  Items
    without a supplier or a price stay; the former count as one supplier.
    """
    bought = round9("suggested_qty")
    terms = articles.select(clean_key("item_id").alias("item_id"), "min_order_qty", "last_purchase_price")
    rows = (
        advice.select("item_id", "decision", "suggested_qty").filter(bought > 0)
        .join(terms, "item_id", "left").join(suppliers, "item_id", "left")
        .withColumn("order_qty", F.greatest(F.ceil(bought).cast("double"), F.col("min_order_qty").cast("double")))
        .withColumn("line_value", F.col("order_qty") * F.col("last_purchase_price"))
    )
    totals = rows.groupBy(F.col("supplier_id").alias("_supplier")).agg(
        F.coalesce(F.sum("line_value"), F.lit(0.0)).alias("supplier_value")
    )
    return rows.join(bounded_broadcast(totals), F.col("supplier_id").eqNullSafe(F.col("_supplier"))).select(
        "item_id", "supplier_id", "supplier_name", "decision", "suggested_qty", "order_qty", "line_value", "supplier_value"
    )


def advice_without_largest_invoice(
    master: DataFrame, coverage: DataFrame, advice: DataFrame, item_docs: DataFrame, cfg: PlanConfig
) -> DataFrame:
    """Items whose purchase decision changes when their largest invoice of the window is left out.

    Of equally large invoices the one with the smallest number is left out.
    """
    largest = (
        item_docs.filter((F.col("doc_kind") == "invoice") & in_window(cfg)).groupBy("item_id")
        .agg(F.min_by(
            F.struct("doc_uid", "customer_id", F.col("qty").alias("invoice_qty")), F.struct(-round9("qty"), "doc_uid")
        ).alias("largest"))
        .select("item_id", "largest.*")
    )
    reduced = master.join(largest.select("item_id", "invoice_qty"), "item_id").withColumn(
        "units_window", F.col("units_window") - F.col("invoice_qty")
    )
    without = pol.purchase_advice(reduced, coverage, cfg).select(
        "item_id", *(F.col(c).alias(f"{c}_without") for c in ("d", "decision", "suggested_qty"))
    )
    return (
        advice.select("item_id", "d", "decision", "suggested_qty").join(without, "item_id")
        .filter("decision != decision_without").join(largest, "item_id")
        .select(
            "item_id", "doc_uid", "customer_id", "invoice_qty", "d", "d_without", "decision", "decision_without",
            "suggested_qty", "suggested_qty_without",
        )
    )
