"""Item-month net sales kept current from streams of lines and header revisions.

Lines and header revisions are stored as they arrive.  Each micro-batch then
computes the item-month sales of the ranges of documents it touches afresh,
with the same rules as the batch ledger: a late cancellation takes a
document's lines out again, and a line or header that arrives after the
other counts from then on.  The table holds one part per range of documents
and reading it adds the parts up, so a batch never rewrites the sales of
documents far from its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.config import PlanConfig
from stockwise.functions import clean_key
from stockwise.operators.ledger import DOC_KEY, distinct_lines, sales_documents, signed_quantity
from stockwise.sources.tables import SCHEMAS
from stockwise.streaming.ranges import SPAN, add_batch, document_range, replace_ranges


def monthly_parts(headers: DataFrame, lines: DataFrame, cfg: PlanConfig, span: int = SPAN) -> DataFrame:
    """Item-month sales per range of documents.

    Lines that do not count, such as those of cancelled documents, are
    summed under a null month, so every range with lines has rows and
    replaces what it held before.
    """
    months = sales_documents(headers, cfg).select(*DOC_KEY, F.last_day("doc_date").alias("month"))
    return (
        distinct_lines(lines).join(months, DOC_KEY, "left")
        .groupBy(document_range(span).alias("doc_range"), clean_key("item_id").alias("item_id"), "month")
        .agg(F.sum(signed_quantity()).alias("qty"), F.count("*").alias("lines"))
    )


def start_monthly_sales(spark: SparkSession, lines_dir: str, headers_dir: str, table_dir: str,
                        checkpoint_dir: str, cfg: PlanConfig, files_per_trigger: int = 1, span: int = SPAN):
    """Start the item-month sales stream; it processes what is available and stops."""

    def arriving(table: str, folder: str, name: str) -> DataFrame:
        rows = (
            spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)
        )
        return rows.select("doc_id", F.struct("*").alias(name))

    events = arriving("billing_lines", lines_dir, "line").unionByName(
        arriving("billing_headers", headers_dir, "header"), allowMissingColumns=True
    )

    def update(batch: DataFrame, batch_id: int) -> None:
        stored = add_batch(batch, batch_id, f"{table_dir}/events", span)
        if stored is not None:
            headers = stored.filter("header IS NOT NULL").select("header.*")
            lines = stored.filter("line IS NOT NULL").select("line.*")
            replace_ranges(monthly_parts(headers, lines, cfg, span), f"{table_dir}/parts")

    return (
        events.writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_monthly(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current item-month sales table."""
    parts = spark.read.parquet(f"{table_dir}/parts").filter("month IS NOT NULL")
    return parts.groupBy("item_id", "month").agg(F.sum("qty").alias("qty"), F.sum("lines").alias("lines"))
