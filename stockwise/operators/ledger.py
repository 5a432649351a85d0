"""Document state, signed ledgers and per-item document aggregates.

Sales and purchase documents arrive as header and line tables.  Headers
can be revised (a later ``updated_at`` supersedes an earlier row) and both
sides may hold exact repeats.  The ledgers here resolve that once, sign
credit notes negative, and reduce to one row per item and document before
any per-item statistic is taken, so that every distinct-document count is
a plain conditional count over a pre-aggregated table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwise.config import PlanConfig
from stockwise.functions import clean_key, flag_is, round9, strip_ws
from stockwise.sources.broadcast import bounded_broadcast

DOC_KEY = ["doc_kind", "doc_id"]
NO_SALESPERSON = "Sin vendedor"
SALES_PARTIES = ["customer_id", "customer_name", "salesperson_id", "salesperson"]


def row_fingerprint(df: DataFrame, cols: list[str] | None = None):
    """96-bit fingerprint of a whole row, NULL-position aware."""
    cols = cols or df.columns
    mask = F.concat_ws("", *[F.when(F.col(c).isNull(), "1").otherwise("0") for c in cols])
    return F.struct(F.xxhash64(*cols, mask).alias("h1"), F.hash(*cols, mask).alias("h2"))


LEDGER_HEADER_COLUMNS = ["doc_date", "cancelled", "customer_id", "customer_name", "salesperson_id", "updated_at"]


def header_state(headers: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current state of every document from a table of header revisions.

    The winner has the latest ``updated_at``; among differing rows with
    the same stamp a cancelled one wins (then the fingerprint decides, so
    the choice is deterministic).  ``versions`` counts the distinct rows of
    the document.  ``columns`` limits the revision to the fields a caller
    needs, so wide free-text columns are never scanned for it; rows are then
    compared on those fields only.

    Rows are dealt out by document once, which serves both the removal of
    repeats and the choice of the winner.
    """
    if columns is not None:
        headers = headers.select(*DOC_KEY, *columns)
    fp = row_fingerprint(headers)
    order = F.struct("updated_at", flag_is("cancelled", "Y").alias("is_cancelled"), fp.alias("fp"))
    return headers.repartition(*DOC_KEY).dropDuplicates().groupBy(*DOC_KEY).agg(
        F.max_by(F.struct(*(c for c in headers.columns if c not in DOC_KEY)), order).alias("s"),
        F.count(F.lit(1)).alias("versions"),
    ).select(*DOC_KEY, "s.*", "versions").withColumn("cancelled", flag_is("cancelled", "Y"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Drop exact repeats of document lines.

    Lines are first dealt out by document, which serves both the
    de-duplication and the join with the headers that follows, so they are
    shuffled once.  A document has a few dozen lines at most.
    """
    return lines.repartition(*DOC_KEY).dropDuplicates()


def _in_history(cfg: PlanConfig):
    return F.col("doc_date").between(F.lit(cfg.history_start), F.lit(cfg.as_of))


def in_window(cfg: PlanConfig, col: str = "doc_date"):
    """The day-exact demand window: as_of minus 24 months through as_of."""
    return F.col(col).between(F.lit(cfg.window_start), F.lit(cfg.as_of))


def signed_quantity():
    """A line's quantity, negative on credit notes."""
    return F.when(F.col("doc_kind") == "credit_note", -F.col("qty")).otherwise(F.col("qty"))


def sales_documents(headers: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Current state of the documents whose lines count: not cancelled and dated within the history."""
    return header_state(headers, LEDGER_HEADER_COLUMNS).filter(~F.col("cancelled") & _in_history(cfg))


def reconcile_documents(headers: DataFrame, lines: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Document totals against the sum of their lines, per month and currency.

    One more row, without month and currency, covers lines whose document
    has no header.  Credit notes count negative.
    """
    sign = F.when(F.col("doc_kind") == "credit_note", -1.0).otherwise(1.0)
    amounts = distinct_lines(lines).groupBy(*DOC_KEY).agg(F.sum(F.col("qty") * F.col("price")).alias("amount"))
    docs = header_state(headers).filter(~F.col("cancelled") & _in_history(cfg)).select(
        *DOC_KEY, F.last_day("doc_date").alias("month"), "currency", "total"
    )
    gap = F.col("total") - F.col("amount")
    off = F.abs(F.round(gap, 4)) > 0.01
    monthly = docs.join(amounts, DOC_KEY, "left").fillna(0.0, ["amount"]).groupBy("month", "currency").agg(
        F.count("*").alias("documents"),
        F.sum(sign * F.col("total")).alias("header_total"),
        F.sum(sign * F.col("amount")).alias("line_total"),
        F.count_if(off).alias("documents_off"),
        F.sum(F.when(off, sign * gap).otherwise(0.0)).alias("difference"),
    )
    line_total = F.coalesce(F.sum(sign * F.col("amount")), F.lit(0.0))
    orphans = amounts.join(headers.select(*DOC_KEY), DOC_KEY, "left_anti").agg(
        F.lit(None).cast("date").alias("month"), F.lit(None).cast("string").alias("currency"),
        F.count("*").alias("documents"), F.lit(0.0).alias("header_total"), line_total.alias("line_total"),
        F.count("*").alias("documents_off"), (-line_total).alias("difference"),
    )
    return monthly.unionByName(orphans)


def _sold_documents(headers: DataFrame, salespeople: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Documents whose lines count, with what the ledger shows of them."""
    staff = bounded_broadcast(
        salespeople.select("salesperson_id", strip_ws("salesperson").alias("sp_name"))
    )
    return sales_documents(headers, cfg).join(staff, "salesperson_id", "left").select(
        *DOC_KEY,
        F.concat_ws("-", "doc_kind", F.col("doc_id").cast("string")).alias("doc_uid"),
        "doc_date",
        "customer_id",
        "customer_name",
        "salesperson_id",
        F.coalesce("sp_name", F.lit(NO_SALESPERSON)).alias("salesperson"),
    )


def sales_ledger(
    headers: DataFrame, lines: DataFrame, salespeople: DataFrame, cfg: PlanConfig
) -> DataFrame:
    """Signed sales ledger: one row per kept invoice or credit-note line."""
    return (
        distinct_lines(lines)
        .join(_sold_documents(headers, salespeople, cfg), DOC_KEY)
        .select(
            "doc_uid",
            "line_no",
            clean_key("item_id").alias("item_id"),
            "doc_kind",
            "doc_date",
            signed_quantity().alias("qty"),
            *SALES_PARTIES,
        )
    )


def sales_item_documents(
    headers: DataFrame, lines: DataFrame, salespeople: DataFrame, cfg: PlanConfig
) -> DataFrame:
    """``item_documents`` of the sales ledger.

    Lines are added up per document and item before they meet the headers,
    so names and dates are no part of the grouping and every step uses the
    one shuffle by document.
    """
    per_item = distinct_lines(lines).groupBy(*DOC_KEY, clean_key("item_id").alias("item_id")).agg(
        F.sum(signed_quantity()).alias("qty"), F.count(F.lit(1)).alias("lines")
    )
    return per_item.join(_sold_documents(headers, salespeople, cfg), DOC_KEY).select(
        "item_id", "doc_uid", "doc_kind", "doc_date", *SALES_PARTIES, "qty", "lines"
    )


def purchase_ledger(headers: DataFrame, lines: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Signed purchase ledger from supplier invoices and credit notes."""
    docs = headers.filter(
        F.col("doc_kind").isin("invoice", "credit_note")
        & ~flag_is("cancelled", "Y")
        & _in_history(cfg)
    ).select(*DOC_KEY, "doc_date", "supplier_id", "supplier_name").dropDuplicates(DOC_KEY)
    return (
        distinct_lines(lines.filter(F.col("doc_kind").isin("invoice", "credit_note")))
        .join(docs, DOC_KEY)
        .select(
            F.concat_ws("-", "doc_kind", F.col("doc_id").cast("string")).alias("doc_uid"),
            "line_no",
            clean_key("item_id").alias("item_id"),
            "doc_kind",
            "doc_date",
            signed_quantity().alias("qty"),
            "supplier_id",
            "supplier_name",
        )
    )


def item_documents(ledger: DataFrame, party_cols: list[str]) -> DataFrame:
    """One row per item and document with the net quantity and line count.

    Document attributes are functionally dependent on ``doc_uid`` and are
    carried as grouping keys.  This is the shared pre-aggregate behind all
    per-item sales and purchase statistics.
    """
    keys = ["item_id", "doc_uid", "doc_kind", "doc_date", *party_cols]
    return ledger.groupBy(*keys).agg(
        F.sum("qty").alias("qty"), F.count(F.lit(1)).alias("lines")
    )


PURCHASE_PARTIES = ["supplier_id", "supplier_name"]


def _doc_counts():
    inv = F.count_if(F.col("doc_kind") == "invoice")
    cn = F.count_if(F.col("doc_kind") == "credit_note")
    return inv, cn


def sales_metrics(item_docs: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Per item sales volume and document counts in the day-exact window."""
    inv, cn = _doc_counts()
    months = float(cfg.window_months)
    return (
        item_docs.filter(in_window(cfg))
        .groupBy("item_id")
        .agg(
            F.sum("qty").alias("units_window"),
            inv.alias("invoices"),
            cn.alias("credit_notes"),
            F.count_distinct("customer_id").alias("customers"),
        )
        .select(
            "item_id",
            "units_window",
            (F.col("units_window") / 2).alias("half_units"),
            "invoices",
            "credit_notes",
            (F.col("invoices") + F.col("credit_notes")).alias("documents"),
            (F.col("invoices") - F.col("credit_notes")).alias("net_invoices"),
            "customers",
            ((F.col("invoices") - F.col("credit_notes")) / months).alias("docs_per_month"),
        )
    )


def purchase_metrics(item_docs: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Per item purchase volume, supplier count and months between purchases."""
    inv, cn = _doc_counts()
    months = float(cfg.window_months)
    net = F.col("invoices") - F.col("credit_notes")
    return (
        item_docs.filter(in_window(cfg))
        .groupBy("item_id")
        .agg(
            F.sum("qty").alias("units"),
            inv.alias("invoices"),
            cn.alias("credit_notes"),
            F.count_distinct("supplier_id").alias("suppliers"),
        )
        .select(
            "item_id",
            "units",
            "invoices",
            "credit_notes",
            (F.col("invoices") + F.col("credit_notes")).alias("documents"),
            net.alias("net_docs"),
            "suppliers",
            (net / months).alias("docs_per_month"),
            F.when(net > 0, F.lit(months) / net).alias("months_between"),
        )
    )


def salesperson_ranking(item_docs: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Per item, salespeople ranked by net quantity sold in the window."""
    inv, cn = _doc_counts()
    grouped = (
        item_docs.filter(in_window(cfg))
        .groupBy("item_id", "salesperson_id")
        .agg(
            F.max("salesperson").alias("salesperson"),
            F.sum("qty").alias("net_qty"),
            (inv - cn).alias("net_docs"),
            F.max("doc_date").alias("last_date"),
        )
    )
    item_w = Window.partitionBy("item_id")
    # Quantities are compared at 9 decimals so float noise cannot reorder ties.
    rank_w = item_w.orderBy(
        round9(F.col("net_qty")).desc(), F.desc("net_docs"), F.desc("last_date"),
        F.asc_nulls_last("salesperson_id"),
    )
    total = F.sum("net_qty").over(item_w)
    return grouped.select(
        "item_id",
        "salesperson_id",
        "salesperson",
        "net_qty",
        "net_docs",
        "last_date",
        F.when(total != 0, F.col("net_qty") / total).alias("share"),
        F.row_number().over(rank_w).alias("rank"),
    )


def top_salespeople(ranking: DataFrame, n: int = 2) -> DataFrame:
    """Leading salespeople side by side, one row per item."""
    label = F.concat(
        F.coalesce(F.col("salesperson_id").cast("string"), F.lit("")),
        F.lit(" - "),
        F.col("salesperson"),
    )
    aggs = []
    for r in range(1, n + 1):
        hit = F.col("rank") == r
        aggs += [
            F.max(F.when(hit, label)).alias(f"seller_{r}"),
            F.max(F.when(hit, F.col("net_qty"))).alias(f"qty_{r}"),
            F.max(F.when(hit, F.col("share"))).alias(f"share_{r}"),
            F.max(F.when(hit, F.col("net_docs"))).alias(f"docs_{r}"),
        ]
    # Every ranked item has a rank 1 row, so the filtered pivot keeps all items.
    return ranking.filter(F.col("rank") <= n).groupBy("item_id").agg(*aggs)


def customer_ranking(item_docs: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Per item, customers (code and name as written) ranked by net quantity."""
    inv, cn = _doc_counts()
    grouped = (
        item_docs.filter(in_window(cfg))
        .groupBy("item_id", "customer_id", "customer_name")
        .agg(
            F.sum("qty").alias("net_qty"),
            (inv - cn).alias("net_docs"),
            F.max("doc_date").alias("last_date"),
        )
    )
    w = Window.partitionBy("item_id").orderBy(
        round9(F.col("net_qty")).desc(), F.desc("net_docs"), F.desc("last_date"),
        F.asc("customer_id"), F.asc("customer_name"),
    )
    return grouped.withColumn("rank", F.row_number().over(w))


def top_customers(ranking: DataFrame, n: int = 5) -> DataFrame:
    """The n leading customers of each item as ``code - name`` columns."""
    label = F.concat_ws(" - ", "customer_id", "customer_name")
    return (
        ranking.filter(F.col("rank") <= n)
        .groupBy("item_id")
        .agg(*[F.max(F.when(F.col("rank") == r, label)).alias(f"customer_{r}") for r in range(1, n + 1)])
    )


def purchase_order_stats(headers: DataFrame, lines: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Per item: orders in the window, total and mean quantity per order."""
    orders = headers.filter(
        (F.col("doc_kind") == "order") & ~flag_is("cancelled", "Y") & in_window(cfg)
    ).select(*DOC_KEY).dropDuplicates()
    per_order = (
        distinct_lines(lines.filter(F.col("doc_kind") == "order"))
        .join(orders, DOC_KEY)
        .groupBy(clean_key("item_id").alias("item_id"), "doc_id")
        .agg(F.sum("qty").alias("qty"))
    )
    return per_order.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("qty").alias("total_qty")
    ).withColumn("mean_qty", F.col("total_qty") / F.col("orders"))


def lead_time_stats(headers: DataFrame, lines: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Supplier lead time per item, from order creation to goods receipt."""
    live = headers.filter(~flag_is("cancelled", "Y"))
    receipts = live.filter((F.col("doc_kind") == "receipt") & in_window(cfg)).select(
        F.col("doc_id").alias("receipt_id"), F.col("doc_date").alias("receipt_date")
    ).dropDuplicates(["receipt_id"])
    orders = live.filter(F.col("doc_kind") == "order").select(
        F.col("doc_id").alias("order_id"), "created_date"
    ).dropDuplicates(["order_id"])
    plines = distinct_lines(lines.filter(F.col("doc_kind").isin("receipt", "order")))
    rlines = plines.filter(
        (F.col("doc_kind") == "receipt") & (F.col("base_type") == 22)
    ).select(
        F.col("doc_id").alias("receipt_id"),
        F.col("line_no").alias("receipt_line"),
        F.col("base_doc_id").alias("order_id"),
        F.col("base_line_no").alias("order_line"),
    )
    olines = plines.filter(F.col("doc_kind") == "order").select(
        F.col("doc_id").alias("order_id"),
        F.col("line_no").alias("order_line"),
        clean_key("item_id").alias("item_id"),
    )
    matched = (
        rlines.join(receipts, "receipt_id")
        .join(olines, ["order_id", "order_line"])
        .join(orders, "order_id")
        .withColumn("days", F.datediff("receipt_date", "created_date"))
        .filter(F.col("days") >= 0)
    )
    return matched.groupBy("item_id").agg(
        F.count_distinct("receipt_id").alias("receipts"),
        F.avg("days").alias("mean_days"),
        F.min("days").alias("min_days"),
        F.max("days").alias("max_days"),
        F.max("receipt_date").alias("last_receipt"),
    )
