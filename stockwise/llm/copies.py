"""Exact copies of documents, found by partitioned hashing.

A document's text is compared whole, with runs of white space read as one
space.  Three steps keep memory bounded whatever the corpus holds:

1. Every task collapses the copies among its own rows, so a text that fills
   a third of the corpus leaves a task once, not once per document.
2. What is left is dealt into partitions by a hash of the text.  A task keeps
   the texts of its partition in a table of bounded size.  Texts that find
   the table full are spilled to files; a copy of a text in the table never is.
3. Spilled texts are dealt out again by another hash, until none is left.

The table is a ``dict``: open addressing by hash, with equality decided on the
complete text.  Spill files are Parquet tables in the session's shared folder,
so a lost executor costs its running tasks only.
"""

from __future__ import annotations

import hashlib
import math
from array import array
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.llm.tables import written

#: Memory for the texts of one table, and what an entry takes besides its text.
TABLE_BYTES = 24 << 20
ENTRY_BYTES = 300
#: Text sent back from a task at a time.
BATCH_BYTES = 4 << 20

#: A row is a document (``doc_id``, ``holder``) or the text that a task's equal documents share.
_COLLAPSED = "doc_id long, row long, holder long, first_id long, first_row long, n long, text binary"
#: A row is a settled holder, or one whose text was spilled (``text`` is not null).
_SETTLED = (
    "holder long, keep_id long, keep_row long, group_size long, text_sha256 string, "
    "first_id long, first_row long, n long, text binary"
)


def one_space(text: bytes) -> bytes:
    """``text`` with every run of space, tab and line-break characters replaced by one space."""
    words = text.split()
    if not words:
        return b" " if text else b""
    return b" " * text[:1].isspace() + b" ".join(words) + b" " * text[-1:].isspace()


def _older(a: tuple, b: tuple) -> tuple:
    """The row that stays of two ``(doc_id, row)``: the smaller id, null last, then the earlier row."""
    return min(a, b, key=lambda r: (r[0] is None, r[0] or 0, r[1]))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of about ``BATCH_BYTES``; a row's last value is its text."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += 100 + len(row[-1] or b"")
        if size >= BATCH_BYTES:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*batch), schema)], schema=schema)
            batch, size = [], 0
    if batch:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*batch), schema)], schema=schema)


def _collapse(batches: Iterator[pa.RecordBatch], table_bytes: int) -> Iterator[pa.RecordBatch]:
    """Let equal documents of a task share one text."""
    ids = pa.int64()
    schema = pa.schema([(c, ids) for c in ("doc_id", "row", "holder", "first_id", "first_row", "n")] + [("text", pa.binary())])

    def rows() -> Iterator[tuple]:
        row = TaskContext.get().partitionId() << 33
        table: dict[bytes, list] = {}
        used = 0

        def emptied() -> Iterator[tuple]:
            for text, (holder, first, n) in table.items():
                yield None, None, holder, *first, n, text
            table.clear()

        for batch in batches:
            for doc_id, value in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = one_space(value.as_py())
                entry = table.get(text)
                if entry is None:
                    if used >= table_bytes:
                        yield from emptied()
                        used = 0
                    entry = table[text] = [row, (doc_id, row), 0]
                    used += len(text) + ENTRY_BYTES
                entry[1] = _older(entry[1], (doc_id, row))
                entry[2] += 1
                yield doc_id, row, entry[0], None, None, None, None
                row += 1
        yield from emptied()

    return _batches(rows(), schema)


def _settle(batches: Iterator[pa.RecordBatch], table_bytes: int) -> Iterator[pa.RecordBatch]:
    """Find the groups of one partition's texts; texts beyond the table's memory are passed on."""
    ids = pa.int64()
    schema = pa.schema(
        [(c, ids) for c in ("holder", "keep_id", "keep_row", "group_size")] + [("text_sha256", pa.string())]
        + [(c, ids) for c in ("first_id", "first_row", "n")] + [("text", pa.binary())]
    )

    def rows() -> Iterator[tuple]:
        table: dict[bytes, int] = {}
        groups: list[list] = []
        holders, group_of = array("q"), array("q")
        used = 0
        for batch in batches:
            columns = (batch[c].to_pylist() for c in ("holder", "first_id", "first_row", "n"))
            for holder, first_id, first_row, n, value in zip(*columns, batch["text"]):
                text = value.as_py()
                group = table.get(text)
                if group is None:
                    if used >= table_bytes:
                        yield holder, None, None, None, None, first_id, first_row, n, text
                        continue
                    group = table[text] = len(groups)
                    groups.append([(first_id, first_row), 0, hashlib.sha256(text).hexdigest()])
                    used += len(text) + ENTRY_BYTES
                entry = groups[group]
                entry[0] = _older(entry[0], (first_id, first_row))
                entry[1] += n
                holders.append(holder)
                group_of.append(group)
        table.clear()
        for holder, group in zip(holders, group_of):
            first, n, digest = groups[group]
            yield holder, *first, n, digest, None, None, None, None

    return _batches(rows(), schema)


def exact_copies(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", table_bytes: int = TABLE_BYTES
) -> DataFrame:
    """For every document the one that stays of its equals.

    Returns one row per row of ``documents``: ``doc_id``, ``keep_id`` (the
    smallest id among equal texts), ``group_size``, ``kept`` and
    ``text_sha256`` of the text with single spaces.  A null text counts as
    empty.  Exactly one row of a group is kept: of rows that repeat the
    smallest id, the first read; a null id only where no row of the group has
    one.  Other columns are not read.  Ids are integers.  ``table_bytes``
    bounds the memory of a task's table and changes no result.
    """
    collapsed = written(
        documents.select(
            F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text")
        ).mapInArrow(partial(_collapse, table_bytes=table_bytes), _COLLAPSED),
        "collapsed_copies",
    )
    left = collapsed.filter("text IS NOT NULL").select("holder", "first_id", "first_row", "n", "text")
    spark = documents.sparkSession
    settled = []
    while size := left.agg(F.sum(F.octet_length("text") + ENTRY_BYTES)).first()[0]:
        parts = max(spark.sparkContext.defaultParallelism, math.ceil(1.5 * size / table_bytes))
        spread = F.xxhash64("text", F.lit(len(settled)))
        done = written(left.repartition(parts, spread).mapInArrow(
            partial(_settle, table_bytes=table_bytes), _SETTLED
        ), "settled_copies")
        settled.append(done.filter("text IS NULL").select("holder", "keep_id", "keep_row", "group_size", "text_sha256"))
        left = done.filter("text IS NOT NULL").select("holder", "first_id", "first_row", "n", "text")
    members = collapsed.filter("text IS NULL").select("doc_id", "row", "holder")
    groups = settled[0] if settled else spark.createDataFrame([], _SETTLED)
    for more in settled[1:]:
        groups = groups.unionByName(more)
    return members.join(groups, "holder").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"
    )
