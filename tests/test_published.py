"""Tables kept current by key: what an upsert rewrites, and what a stopped one leaves."""

from pathlib import Path

import pytest

from stockwise.sources import published, storage


def _rows(spark, *rows, schema="k string, a double, b string"):
    return spark.createDataFrame(rows, schema)


def _content(spark, path):
    return sorted((tuple(r) for r in published.read_published(spark, path).collect()), key=str)


def test_one_changed_row_rewrites_one_bucket(spark, scratch_dir):
    rows = [(f"k{i}", float(i), "x") for i in range(200)]
    first = published.upsert(spark, scratch_dir, _rows(spark, *rows), ["k"], buckets=16)
    assert first == {"version": 1, "rewritten": 16, "inserted": 200, "updated": 0, "kept": 0}
    rows[7] = ("k7", -1.0, None)
    second = published.upsert(spark, scratch_dir, _rows(spark, *rows[:50]), ["k"])
    assert second == {"version": 2, "rewritten": 1, "inserted": 0, "updated": 50, "kept": 150}
    assert len(list(Path(scratch_dir, "version=2").glob("bucket=*"))) == 1
    assert _content(spark, scratch_dir) == sorted(rows, key=str)
    again = published.upsert(spark, scratch_dir, _rows(spark, *rows[:50]), ["k"])
    assert (again["version"], again["rewritten"]) == (2, 0)


def test_stopped_run_leaves_the_old_table(spark, scratch_dir, monkeypatch):
    old, new = [("a", 1.0, "x"), ("b", 2.0, "y")], [("b", float("nan"), "z"), ("c", 3.0, "w")]
    published.upsert(spark, scratch_dir, _rows(spark, *old), ["k"])

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(storage, "publish_text", stop)
        with pytest.raises(KeyboardInterrupt):
            published.upsert(spark, scratch_dir, _rows(spark, *new), ["k"])
    assert _content(spark, scratch_dir) == old
    published.upsert(spark, scratch_dir, _rows(spark, *new), ["k"])
    assert _content(spark, scratch_dir) == [("a", 1.0, "x"), ("b", None, "z"), ("c", 3.0, "w")]


def test_new_and_missing_columns(spark, scratch_dir):
    published.upsert(spark, scratch_dir, _rows(spark, ("a", 1.0, "x"), ("b", 2.0, "y")), ["k"])
    published.upsert(spark, scratch_dir, _rows(spark, ("b", 5), schema="k string, c int"), ["k"])
    assert _content(spark, scratch_dir) == [("a", 1.0, "x", None), ("b", None, None, 5)]


def test_a_manifest_is_never_replaced(spark, scratch_dir):
    storage.publish_text(spark, f"{scratch_dir}/m.json", "1")
    with pytest.raises(FileExistsError):
        storage.publish_text(spark, f"{scratch_dir}/m.json", "2")
    assert storage.read_text(spark, f"{scratch_dir}/m.json") == "1" and storage.list_files(spark, scratch_dir) == ["m.json"]


def test_empty_table(spark, scratch_dir):
    assert published.read_published(spark, scratch_dir) is None
    published.upsert(spark, scratch_dir, _rows(spark), ["k"])
    assert _content(spark, scratch_dir) == []
