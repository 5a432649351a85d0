"""Stock over time: past month-end levels and the age of what is on hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwise.config import PlanConfig
from stockwise.functions import clean_key, flag_is, month_key, round9
from stockwise.operators import series as ser
from stockwise.operators.ledger import DOC_KEY, distinct_lines


def _goods_movements(headers: DataFrame, lines: DataFrame, kinds: list[str]) -> DataFrame:
    """Lines of live purchase documents of the given kinds: ``item_id, doc_kind, doc_date, qty``."""
    live = headers.filter(F.col("doc_kind").isin(kinds) & ~flag_is("cancelled", "Y"))
    return (
        distinct_lines(lines.filter(F.col("doc_kind").isin(kinds)))
        .join(live.select(*DOC_KEY, "doc_date").dropDuplicates(DOC_KEY), DOC_KEY)
        .select(clean_key("item_id").alias("item_id"), "doc_kind", "doc_date", "qty")
    )


def stock_history(
    items: DataFrame, stock: DataFrame, headers: DataFrame, lines: DataFrame, sold: DataFrame, cfg: PlanConfig
) -> DataFrame:
    """Month-end stock of every item and month, worked back from today's stock.

    ``sold`` holds net sales per item and month.  A month's closing stock is
    the next month's less what moved in that month, so it may be negative
    where documents are missing.
    """
    today = stock.groupBy(clean_key("item_id").alias("item_id")).agg(F.sum("on_hand").alias("today"))
    moved = (
        _goods_movements(headers, lines, ["receipt", "credit_note"])
        .groupBy("item_id", month_key("doc_date").alias("month")).agg(
            F.sum(F.when(F.col("doc_kind") == "receipt", F.col("qty"))).alias("received"),
            F.sum(F.when(F.col("doc_kind") == "credit_note", F.col("qty"))).alias("returned"),
        )
    )
    movement = F.col("received") - F.col("returned") - F.col("sold")
    later = Window.partitionBy("item_id").orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ser.densify(items, sold, cfg).select("item_id", "month", F.col("qty").alias("sold"))
        .join(moved, ["item_id", "month"], "left").join(today, "item_id", "left")
        .fillna(0.0, ["received", "returned", "today"])
        .withColumn("closing_stock", F.col("today") - F.coalesce(F.sum(movement).over(later), F.lit(0.0)))
        .select(
            "item_id", "month", "received", "returned", "sold", "closing_stock",
            ((round9("closing_stock") <= 0) & (round9(F.col("closing_stock") - movement) <= 0)).alias("no_stock"),
        )
    )


def stock_ageing(on_hand: DataFrame, headers: DataFrame, lines: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Stock on hand by the receipts it must have come from, if the oldest goods are sold first.

    ``on_hand`` has one row per item with ``on_hand`` and ``avg_cost``.
    Stock beyond all receipts has neither a receipt date nor an age.
    """
    received = (
        _goods_movements(headers, lines, ["receipt"])
        .filter((F.col("qty") > 0) & (F.col("doc_date") <= F.lit(cfg.as_of)))
        .groupBy("item_id", F.col("doc_date").alias("receipt_date")).agg(F.sum("qty").alias("received"))
    )
    # The part that no receipt accounts for counts as received before all others.
    unknown = on_hand.select("item_id", F.lit(None).cast("date").alias("receipt_date"), F.col("on_hand").alias("received"))
    newer = (
        Window.partitionBy("item_id").orderBy(F.desc_nulls_last("receipt_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    left = F.col("on_hand") - F.coalesce(F.sum("received").over(newer), F.lit(0.0))
    return (
        received.unionByName(unknown).join(on_hand.select("item_id", "on_hand", "avg_cost"), "item_id")
        .withColumn("qty", F.least("received", left)).filter(round9("qty") > 0)
        .select(
            "item_id", "receipt_date", "qty", F.datediff(F.lit(cfg.as_of), "receipt_date").alias("age_days"),
            (F.col("qty") * F.col("avg_cost")).alias("value"),
        )
    )
