"""Customer-visit log ingestion as an append-only Structured Streaming job.

Each micro-batch splits visits into accepted rows (a comment with at
least one non-whitespace character) and quarantined rows with a reason;
a follow-up date is kept only when follow-up is flagged.  However late a
visit is entered, it is stored; a visit that an earlier batch stored is not
stored again.

The numbers of stored visits are the stream's keyed state: a batch looks up
its own visits there and reads nothing of the table, so it costs the same
however long the history is.  The state lives on the executors' disks and
only its changes go to the checkpoint.  Each batch writes to its own
``batch_id=N`` folder with overwrite, so a batch replayed after a restart
replaces its own output instead of appending twice; the checkpoint records
progress.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.functions import has_text
from stockwise.sources.tables import SCHEMAS

VISIT_COLUMNS = [f.name for f in SCHEMAS["visit_log"].fields]


_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in files instead of memory; the session's settings stay as they were."""
    before = {name: spark.conf.get(name, None) for name in _STATE_OPTIONS}
    for name, value in _STATE_OPTIONS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def split_visits(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted visits (follow-up date only when flagged) and rejected ones with a reason."""
    ok = has_text("comment")
    accepted = batch.filter(ok).withColumn(
        "follow_up_date",
        F.when(F.coalesce(F.col("needs_follow_up"), F.lit(False)), F.col("follow_up_date")),
    )
    rejected = batch.filter(~ok).withColumn(
        "reason",
        F.when(F.col("comment").isNull(), F.lit("missing_comment")).otherwise(F.lit("blank_comment")),
    )
    return accepted, rejected


def start_visit_ingest(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
):
    """Start the ingestion stream; it processes what is available and stops.

    Of rows with the same ``visit_id`` one is accepted and one quarantined at most.
    """
    stream = (
        spark.readStream.schema(SCHEMAS["visit_log"])
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
    )

    first = stream.withColumn("accepted", has_text("comment")).dropDuplicates(["visit_id", "accepted"]).drop("accepted")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Two writes read the batch; keep it so that the state is asked once.
        rows = batch.persist()
        try:
            for part, folder in zip(split_visits(rows), (table_dir, quarantine_dir), strict=True):
                part.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
        finally:
            rows.unpersist()

    with _state_on_disk(spark):
        return (
            first.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )


def read_visits(spark: SparkSession, table_dir: str) -> DataFrame:
    """The visit table as appended so far."""
    return spark.read.schema(SCHEMAS["visit_log"]).parquet(table_dir).select(*VISIT_COLUMNS)
