"""Current document state from a stream of sales-header revisions.

Revisions are stored as they arrive.  Each micro-batch then brings the
current header table up to date for the ranges of documents it touches,
with the same rules as the batch ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwise.operators.ledger import header_state
from stockwise.sources.tables import SCHEMAS
from stockwise.streaming.ranges import SPAN, add_batch, document_range, replace_ranges

STATE_COLUMNS = ["doc_kind", "doc_id", "doc_date", "cancelled", "customer_id", "updated_at", "versions"]


def start_header_merge(spark: SparkSession, source_dir: str, table_dir: str,
                       checkpoint_dir: str, files_per_trigger: int = 1, span: int = SPAN):
    """Start the header-revision stream; it processes what is available and stops."""
    revisions = (
        spark.readStream.schema(SCHEMAS["billing_headers"])
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
    )

    def update(batch: DataFrame, batch_id: int) -> None:
        stored = add_batch(batch, batch_id, f"{table_dir}/revisions", span)
        if stored is not None:
            current = header_state(stored.drop("doc_range")).select(*STATE_COLUMNS)
            replace_ranges(current.withColumn("doc_range", document_range(span)), f"{table_dir}/current")

    return (
        revisions.writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_header_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current header table."""
    return spark.read.parquet(f"{table_dir}/current").select(*STATE_COLUMNS)
