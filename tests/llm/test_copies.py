import re
from collections import Counter

import pyarrow as pa
import pytest

from stockwise.llm import copies

#: Made-up texts: copies that differ in white space only, near misses, empty and null ones, repeated and missing ids.
ROWS = [
    (7, "a b"), (3, "a\t\n b"), (9, "a  b "), (4, "a b "), (5, None), (6, ""), (8, " \n"), (2, "a b"), (11, "ab"),
    (3, "a b"), (None, "a b"), (None, "only"), (None, "only"), (12, "x" * 5000), (1, "x" * 5000), (13, "x" * 4999 + "y"),
]


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[ \t-\r]+", " ", text or ""), []).append(doc_id)
    return Counter(
        (i, min((k for k in ids if k is not None), default=None), len(ids)) for ids in groups.values() for i in ids
    )


@pytest.mark.parametrize("table_bytes", [copies.TABLE_BYTES, 1000])
def test_copies_equal_a_plain_grouping_even_when_texts_spill(spark, table_bytes):
    source = spark.createDataFrame(ROWS * 3, "doc_id long, text string").selectExpr("*", "1 AS n", "'v' AS holder")
    found = copies.exact_copies(source.repartition(5), table_bytes=table_bytes).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in found) == expected(ROWS * 3)
    kept = [r for r in found if r.kept]
    assert len(kept) == len({r.text_sha256 for r in found}) == len({r.text_sha256 for r in kept})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_no_documents_no_copies(spark):
    assert copies.exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_table_full_of_texts_passes_the_rest_on():
    texts = [b"%d" % (i % 50) * 10 for i in range(200)]
    ids = list(range(200))
    batch = pa.record_batch({"holder": ids, "first_id": ids, "first_row": ids, "n": [1] * 200, "text": texts})
    rows = pa.Table.from_batches(copies._settle(iter([batch]), 5000)).to_pylist()
    spilled = {r["text"] for r in rows if r["text"] is not None}
    assert 0 < len(spilled) < 50
    settled = [r for r in rows if r["text"] is None]
    assert {r["group_size"] for r in settled} == {4}
    assert len(settled) + sum(t in spilled for t in texts) == 200
