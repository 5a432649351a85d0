"""Streams that keep tables current: late changes, restarts, replays, and which parts a batch rewrites."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from stockwise.config import DEFAULT
from stockwise.sources.tables import SCHEMAS
from stockwise.streaming import headers, monthly, ranges, visits

JULY = dt.date(2026, 7, 31)


def _rows(spark, table, rows):
    """Rows of a source table; columns that are not given are null."""
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema).coalesce(1)


def _header(number, hour, cancelled="N"):
    return {"doc_id": number, "doc_kind": "invoice", "doc_date": dt.date(2026, 7, 1), "cancelled": cancelled,
            "updated_at": dt.datetime(2026, 7, 1, hour)}


def _line(number, item, qty, line_no=1):
    return {"doc_id": number, "doc_kind": "invoice", "line_no": line_no, "item_id": item, "qty": qty}


def _files(folder):
    return {str(f.relative_to(folder)): f.stat().st_mtime_ns for f in Path(folder).rglob("*.parquet")}


def test_monthly_sales_follow_late_headers_lines_and_cancellations(spark, scratch_dir):
    def arrive(new_headers=(), new_lines=()):
        _rows(spark, "billing_headers", new_headers).write.mode("append").parquet(f"{scratch_dir}/headers")
        _rows(spark, "billing_lines", new_lines).write.mode("append").parquet(f"{scratch_dir}/lines")
        return sales()

    def sales():
        monthly.start_monthly_sales(
            spark, f"{scratch_dir}/lines", f"{scratch_dir}/headers", f"{scratch_dir}/sales", f"{scratch_dir}/state",
            DEFAULT, span=10,
        ).awaitTermination()
        return sorted(tuple(r) for r in monthly.read_monthly(spark, f"{scratch_dir}/sales").collect())

    assert arrive([_header(1, 8)], [_line(1, "A|1", 2.0), _line(1, "A|1", 2.0), _line(25, "B", 5.0)]) == [
        ("A|1", JULY, 2.0, 1)
    ]
    before = _files(f"{scratch_dir}/sales/parts")
    both = [("A|1", JULY, 2.0, 1), ("B", JULY, 5.0, 1)]
    assert arrive([_header(25, 9)]) == both
    after = _files(f"{scratch_dir}/sales/parts")
    assert {name.split("/")[0] for name in before.keys() & after.keys()} == {"doc_range=0"}
    assert sales() == both
    assert arrive([_header(1, 10, " y")], [_line(25, "A|1", 1.0, 2)]) == [("A|1", JULY, 1.0, 1), ("B", JULY, 5.0, 1)]


def test_header_stream_counts_versions_across_restarts(spark, scratch_dir):
    for arriving in ([_header(1, 8), _header(2, 8)], [_header(1, 9, "Y"), _header(2, 8)], [_header(1, 7)]):
        _rows(spark, "billing_headers", arriving).write.mode("append").parquet(f"{scratch_dir}/in")
        headers.start_header_merge(
            spark, f"{scratch_dir}/in", f"{scratch_dir}/table", f"{scratch_dir}/state"
        ).awaitTermination()
    found = headers.read_header_state(spark, f"{scratch_dir}/table").orderBy("doc_id")
    assert [(r.doc_id, r.cancelled, r.versions) for r in found.collect()] == [(1, True, 3), (2, False, 1)]


def test_replayed_batch_replaces_its_own_rows(spark, scratch_dir):
    def stored(batch_id, *numbers):
        rows = spark.createDataFrame([(n,) for n in numbers], "doc_id long")
        found = ranges.add_batch(rows, batch_id, scratch_dir, span=10)
        return found and sorted(((r.doc_range, r.doc_id) for r in found.collect()), key=str)

    assert stored(0, 1, 12, None) == [(-1, None), (0, 1), (1, 12)]
    assert stored(1, 2) == stored(1, 2) == [(0, 1), (0, 2)]
    assert stored(2) is None
    assert spark.read.parquet(scratch_dir).filter(F.col("batch") == 1).count() == 1


def _visit(number, comment="Seen.", day=1, follow_up=None):
    """A made-up visit."""
    return {"visit_id": number, "visit_date": dt.date(2026, 7, day), "salesperson": "S", "customer": "C", "visit_type": "V",
            "comment": comment, "needs_follow_up": follow_up is not None and follow_up.day > 15, "follow_up_date": follow_up,
            "entered_at": dt.datetime(2026, 7, day)}


def test_visits_are_stored_once_without_reading_the_table(spark, scratch_dir):
    settings = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)

    def arrive(target, *new):
        if new:
            _rows(spark, "visit_log", new).write.mode("append").parquet(f"{scratch_dir}/in")
        visits.start_visit_ingest(
            spark, f"{scratch_dir}/in", f"{scratch_dir}/{target}", f"{scratch_dir}/{target}-rejected", f"{scratch_dir}/state"
        ).awaitTermination()
        found = {}
        for folder in (target, f"{target}-rejected"):
            rows = spark.read.parquet(f"{scratch_dir}/{folder}").collect() if Path(scratch_dir, folder).exists() else []
            found[folder] = sorted((r.visit_id, r.follow_up_date) for r in rows)
        return tuple(found.values())

    sixteenth = dt.date(2026, 8, 16)
    stored, rejected = arrive("a", _visit(1), _visit(1), _visit(2, " \t"), _visit(3, follow_up=dt.date(2026, 8, 2)),
                              _visit(4, follow_up=sixteenth))
    assert (stored, rejected) == ([(1, None), (3, None), (4, sixteenth)], [(2, None)])
    assert arrive("a") == (stored, rejected)
    # Later batches go to another folder, so what they leave out they know from the state alone.
    # Visit 2 comes again with a comment, visit 5 weeks late.
    assert arrive("b", _visit(1), _visit(2, None), _visit(2, "Now with a comment."), _visit(5, day=1)) == (
        [(2, None), (5, None)], []
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) == settings
