"""Follow-ups that buyers and salespeople still owe: open order lines and promised visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwise.config import PlanConfig
from stockwise.functions import clean_key, flag_is


def open_order_lines(headers: DataFrame, lines: DataFrame, lead_times: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Supplier order lines not fully received by the as-of date, and how late they are.

    A line is expected its item's mean lead time after the order was raised.
    """
    live = headers.filter(~flag_is("cancelled", "Y") & (F.col("doc_date") <= F.lit(cfg.as_of)))
    live = live.dropDuplicates(["doc_kind", "doc_id"])
    lines = lines.dropDuplicates(["doc_kind", "doc_id", "line_no"]).join(
        live.select("doc_kind", "doc_id", "created_date", "supplier_id", "supplier_name"), ["doc_kind", "doc_id"]
    )
    received = (
        lines.filter("doc_kind = 'receipt' AND base_type = 22")
        .groupBy(F.col("base_doc_id").alias("doc_id"), F.col("base_line_no").alias("line_no"))
        .agg(F.sum("qty").alias("received"))
    )
    late = F.datediff(F.lit(cfg.as_of), "expected_date")
    return (
        lines.filter("doc_kind = 'order'").withColumn("item_id", clean_key("item_id"))
        .join(received, ["doc_id", "line_no"], "left").fillna(0.0, ["received"])
        .withColumn("open_qty", F.col("qty") - F.col("received")).filter("open_qty > 0")
        .join(lead_times.select("item_id", "mean_days"), "item_id", "left")
        .withColumn("expected_date", F.date_add("created_date", F.ceil("mean_days").cast("int")))
        .select(
            "doc_id", "line_no", "item_id", "supplier_id", "supplier_name", "qty", "received", "open_qty",
            "expected_date", F.when(late.isNotNull(), F.greatest(late, F.lit(0))).alias("days_late"),
        )
    )


def distinct_visits(visits: DataFrame) -> DataFrame:
    """Visits with clean customer and salesperson names; those submitted twice keep their smallest id."""
    content = [c for c in visits.columns if c not in ("visit_id", "entered_at")]
    return visits.groupBy(*content).agg(F.min("visit_id").alias("visit_id")).withColumns(
        {"customer": clean_key("customer"), "salesperson": clean_key("salesperson")}
    )


def overdue_follow_ups(visits: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Promised follow-ups that are due and that no later visit to the customer has fulfilled.

    Visits submitted twice count once, under their smallest id.
    """
    made = distinct_visits(visits.filter(F.col("visit_date") <= F.lit(cfg.as_of)))
    latest = made.groupBy("customer").agg(F.max("visit_date").alias("latest"))
    return (
        made.filter(F.col("follow_up_date") <= F.lit(cfg.as_of)).join(latest, "customer").filter("latest <= visit_date")
        .select(
            "visit_id", "salesperson", "customer", "visit_date", "follow_up_date",
            F.datediff(F.lit(cfg.as_of), "follow_up_date").alias("days_overdue"), "product",
        )
    )


def visit_outcomes(visits: DataFrame, item_docs: DataFrame, articles: DataFrame, cfg: PlanConfig) -> DataFrame:
    """The invoices that followed each visit, before the customer's next one.

    An invoice belongs to its customer's latest visit up to that day.  Visits
    and invoices are matched month by month, each month starting with the
    latest visit before it, so a busy customer is spread over many tasks.
    """
    made = distinct_visits(visits.filter(F.col("visit_date").between(F.lit(cfg.history_start), F.lit(cfg.as_of))))
    items = articles.select(clean_key("item_id").alias("product")).distinct()
    made = made.withColumn("product", clean_key("product")).join(
        items.withColumn("known", F.lit(True)), "product", "left"
    ).withColumn("product", F.when(F.col("known"), F.col("product")))

    on_visit = made.select(
        "customer", F.last_day("visit_date").alias("month"), F.col("visit_date").alias("day"), "visit_id"
    )
    last_of_month = on_visit.groupBy("customer", "month").agg(F.max_by("visit_id", F.struct("day", "visit_id")).alias("visit_id"))
    next_month = F.lead("month", 1, cfg.last_month).over(Window.partitionBy("customer").orderBy("month"))
    carried = last_of_month.withColumn("until", next_month).filter("month < until").select(
        "customer", "visit_id",
        F.explode(F.expr("sequence(date_add(month, 1), trunc(until, 'MM'), interval 1 month)")).alias("day"),
    ).select("customer", F.last_day("day").alias("month"), F.lit(None).cast("date").alias("day"), "visit_id")
    sales = item_docs.filter("doc_kind = 'invoice'").select(
        clean_key("customer_name").alias("customer"), F.last_day("doc_date").alias("month"), F.col("doc_date").alias("day"),
        "doc_uid", "item_id", "qty",
    )
    so_far = Window.partitionBy("customer", "month").orderBy(
        F.asc_nulls_first("day"), F.asc_nulls_last("visit_id")
    ).rowsBetween(Window.unboundedPreceding, 0)
    matched = (
        on_visit.unionByName(carried).unionByName(sales, allowMissingColumns=True)
        .withColumn("visit_id", F.last("visit_id", ignorenulls=True).over(so_far))
        .filter("doc_uid IS NOT NULL AND visit_id IS NOT NULL").select("visit_id", "day", "doc_uid", "item_id", "qty")
    )
    outcome = made.join(matched, "visit_id", "left").groupBy("visit_id", "salesperson", "customer", "visit_date", "product").agg(
        F.count_distinct("doc_uid").alias("invoices"), F.min("day").alias("first_sale"),
        F.sum(F.when(F.col("item_id") == F.col("product"), F.col("qty"))).alias("bought"),
    )
    return outcome.select(
        "visit_id", "salesperson", "customer", "visit_date", "invoices",
        F.datediff("first_sale", "visit_date").alias("days_to_sale"),
        F.when(F.col("product").isNotNull(), F.coalesce("bought", F.lit(0.0))).alias("product_qty"),
    )
