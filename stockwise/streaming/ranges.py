"""Document rows stored as they arrive, in ranges of document numbers.

Documents are numbered in the order they are made, so what arrives in one
batch touches few ranges, and a growing history adds ranges instead of
making them larger.  Rows of a batch are added to the store under the
batch's number; what depends on them is then computed afresh for the ranges
touched, from all rows stored for these.  A batch replayed after a restart
replaces its own rows and results, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Document numbers per range.
SPAN = 50_000


def document_range(span: int = SPAN) -> Column:
    """The range of a document; those without a number share one."""
    return F.coalesce(F.floor(F.col("doc_id") / span), F.lit(-1)).cast("long")


def replace_ranges(rows: DataFrame, path: str, *within: str) -> None:
    """Write ``rows``, one file per ``doc_range``, in place of what these ranges held; others stay.

    With ``within``, only the parts of a range with the same values there are replaced.
    """
    (
        rows.repartition("doc_range").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("doc_range", *within).parquet(path)
    )


def add_batch(batch: DataFrame, batch_id: int, path: str, span: int = SPAN) -> DataFrame | None:
    """Store the rows of a batch; returns all rows of the ranges it touches, with ``doc_range``, or None."""
    ranged = batch.withColumn("doc_range", document_range(span))
    touched = [row.doc_range for row in ranged.select("doc_range").distinct().collect()]
    if not touched:
        return None
    replace_ranges(ranged.withColumn("batch", F.lit(batch_id)), path, "batch")
    return (
        batch.sparkSession.read.schema(ranged.schema).option("basePath", path)
        .parquet(*(f"{path}/doc_range={number}" for number in touched)).select(ranged.columns)
    )
