"""Language mixing, curve sharding and the pipeline's stages."""

import os
from itertools import product

import corpus_pipeline
from pyspark.sql import functions as F

from stockwise.llm import mixing, queries, sharding


def test_curve_visits_neighbours():
    for bits, n in ((2, 2), (3, 3), (4, 2)):
        cells = sorted(product(range(1 << bits), repeat=n), key=lambda cell: sharding.hilbert_position(cell, bits))
        assert len({sharding.hilbert_position(cell, bits) for cell in cells}) == len(cells)
        assert all(sum(abs(a - b) for a, b in zip(*pair)) == 1 for pair in zip(cells, cells[1:]))


def test_long_common_beginnings_keep_their_levels(spark):
    table = spark.range(1600).selectExpr("concat('https://example.org/', lpad(id % 16, 2, '0')) AS source")
    places = table.select("source", sharding.curve_position(table, ("source",)).alias("place")).distinct().orderBy("source")
    assert [r.place for r in places.collect()] == list(range(16))


def test_shards_are_even_gapless_and_keep_copies_together(spark):
    rows = [(n, f"text {n % 37}" if n % 3 else "the same", ["en", "de", None][n % 3], f"s{n % 5}") for n in range(403)]
    rows += [(None, None, None, None), (1, "text 1", "de", "s1"), (7, "", "de", "s1")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = sharding.assign_shards(queries.with_shard_keys(documents), 10).toPandas()
    assert len(found) == len(rows)
    slots = found.groupby("shard").slot
    assert slots.count().max() - slots.count().min() <= 1 and len(slots) == 10
    assert all(sorted(s) == list(range(len(s))) for _, s in slots)
    runs = found.sort_values(["shard", "slot"]).text_hash
    assert (runs != runs.shift()).sum() == runs.nunique()
    assert sharding.assign_shards(queries.with_shard_keys(documents.limit(0)), 10).count() == 0


def test_rates_meet_the_targets(spark):
    rows = [(n, (100, [0.9, 0.1] if n % 4 else [0.2, 0.8])) for n in range(400)] + [(None, (0, [0.5, 0.5]))]
    members = spark.createDataFrame(rows, "doc_id long, membership struct<n_words: long, domains: array<double>>")
    for least in (0.0, 1.0):
        rate = mixing.fit_rates(members, (0.5, 0.5), least=least)
        found = members.select("membership.*", rate.alias("rate")).toPandas()
        words = [(found.n_words * found.rate * found.domains.str[k]).sum() for k in (0, 1)]
        assert found.rate.min() >= least
        assert abs(words[0] / sum(words) - 0.5) < 0.05 and (least or abs(words[0] / sum(words) - 0.5) < 0.005)


def test_language_classifier_on_held_out_documents(spark):
    folder = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.01"
    documents = queries.corpus_table(spark, folder, "documents")
    languages = tuple(queries.LANGUAGE_SHARES)
    model = mixing.fit_domains(documents.filter("doc_id % 2 = 0"), languages)
    held_out = documents.filter("doc_id % 2 = 1 AND length(text) > 100")
    found = held_out.select("lang", mixing.domain_membership(F.col("text"), model).alias("m")).toPandas()
    guesses = [languages[max(range(4), key=m["domains"].__getitem__)] for m in found.m]
    assert (found.lang == guesses).mean() > 0.95


def test_stages_handle_odd_rows(spark):
    folder = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.001"
    text = "Some words make a text that is long enough to stay, since twenty words are what the rules ask for, not less. "
    rows = [
        (1, text + "One.", "en", "a", None, "clash"), (1, text + "One.", "en", "a", None, "clash"),
        (2, text + "One.", None, None, 5, None), (3, None, "de", "b", 0, "x"), (4, "", "fr", "c", 0, "x"),
        (None, text * 3, "xx", "", -1, "x"), (6, "word " * 50_000, "es", "d", 1, "x"),
    ]
    documents = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, slot string"
    )
    for _, stage in corpus_pipeline.STAGES:
        for docs in (documents, documents.limit(0)):
            found = stage(spark, docs, folder)
            assert set(found.columns) >= set(docs.columns) and len(set(found.columns)) == len(found.columns)
            assert found.count() <= 4 * docs.count()


def test_one_row_of_each_group_of_copies_stays(spark):
    first, second = (" ".join(f"{word}{n}" for n in range(60)) for word in ("tree", "lake"))
    rows = [(1, first, "a"), (1, first, "b"), (2, first, "c"), (2, second, "d"), (3, second.upper(), "e"), (3, None, "f"),
            (4, second, "g"), (None, first, "h"), (None, first, "i")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, (r.text or "")[:4]) for r in found) == [(0, "tree"), (0, "tree"), (1, "tree"), (2, "lake"), (3, "")]


def test_pipeline_keeps_the_first_of_equal_documents(spark):
    folder = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.001"
    found = corpus_pipeline.run(spark, folder).toPandas()
    assert len(found) and found.groupby("text").doc_id.nunique().max() == 1
    assert set(found.shard) <= set(range(queries.SHARDS))
