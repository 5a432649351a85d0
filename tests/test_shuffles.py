"""How much work each task gets, and that lines are shuffled once."""

import datetime as dt

from stockwise.config import DEFAULT
from stockwise.operators import ledger as lg
from stockwise.sources import storage
from stockwise.sources.tables import SCHEMAS

PARTITIONS = "spark.sql.shuffle.partitions"


def _documents(spark):
    """Made-up documents: a repeated line, an item twice on one invoice, a late cancellation and a credit note."""
    day, early, late = dt.date(2026, 3, 2), dt.datetime(2026, 3, 2, 8), dt.datetime(2026, 3, 9, 8)

    def header(doc_id, kind, cancelled, updated, seller=1):
        return (doc_id, kind, doc_id, day, cancelled, f"C{doc_id}", "ACME", seller, 1.0, 0.0, "CLP", None, updated)

    headers = spark.createDataFrame(
        [header(1, "invoice", "N", early), header(1, "invoice", "N", early), header(2, "invoice", "N", early),
         header(2, "invoice", "Y", late), header(1, "credit_note", "N", early, None)], SCHEMAS["billing_headers"]
    )
    lines = spark.createDataFrame(
        [(1, "invoice", 0, " a-1", 5.0, 1.0), (1, "invoice", 0, " a-1", 5.0, 1.0), (1, "invoice", 1, "A-1", 2.0, 1.0),
         (2, "invoice", 0, "A-1", 9.0, 1.0), (1, "credit_note", 0, "A-1", 3.0, 1.0)], SCHEMAS["billing_lines"]
    )
    return headers, lines, spark.createDataFrame([(1, "Ana ")], SCHEMAS["salespeople"])


def test_item_documents_of_sales_add_up_the_ledger(spark):
    sources = _documents(spark)
    found = lg.sales_item_documents(*sources, DEFAULT)
    assert sorted((r.item_id, r.doc_uid, r.salesperson, r.qty, r["lines"]) for r in found.collect()) == [
        ("A-1", "credit_note-1", "Sin vendedor", -3.0, 1), ("A-1", "invoice-1", "Ana", 7.0, 2),
    ]
    whole = lg.item_documents(lg.sales_ledger(*sources, DEFAULT), lg.SALES_PARTIES)
    assert sorted(map(str, found.select(whole.columns).collect())) == sorted(map(str, whole.collect()))


def test_header_versions_count_repeats_once(spark):
    state = lg.header_state(_documents(spark)[0])
    assert {(r.doc_kind, r.doc_id): (r.cancelled, r.versions) for r in state.collect()} == {
        ("invoice", 1): (False, 1), ("invoice", 2): (True, 2), ("credit_note", 1): (False, 1),
    }


def test_large_sources_get_more_and_smaller_tasks(spark):
    before = spark.conf.get(PARTITIONS)
    with storage.small_tasks(spark, 400 << 20):
        assert int(spark.conf.get(PARTITIONS)) == 100
    with storage.small_tasks(spark, 0):
        assert spark.conf.get(PARTITIONS) == before
    assert spark.conf.get(PARTITIONS) == before
