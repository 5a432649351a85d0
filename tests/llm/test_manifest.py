import hashlib

import pytest
from pyspark.sql import functions as F

from stockwise.llm import manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def folded(nodes):
    """The root of a list of digests, eight siblings to a parent."""
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0]


@pytest.mark.parametrize("levels", [manifest.BLOCK_LEVELS, 1, 2])
def test_roots_and_proofs_equal_a_tree_built_in_one_piece(spark, levels):
    # Groups of one leaf, of a whole run and one over, and of several blocks; one without a name, one outside ASCII.
    groups = {None: 9, "": 1, "a": 8, "b": 64, "c": 65, "z": 300, "é": 2}
    rows = [(i, lang, digest(f"{lang}{i}"), i) for lang, n in groups.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, size int").repartition(7)
    built = manifest.build_manifest(leaves, block_levels=levels)
    found = built.withColumn("again", manifest.root_from(F.col("leaf"), F.col("witness"))).collect()
    subroots = {lang: folded([digest(f"{lang}{i}") for i in range(n)]) for lang, n in groups.items()}
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    root = folded([subroots[g] for g in order])
    assert len(found) == len(rows)
    assert all(r.subroot == subroots[r.lang] and r.root == r.again == root and r.size == r.doc_id for r in found)


def test_a_changed_document_misses_the_root(spark):
    rows = [(1, "en", "One"), (2, "en", "Two"), (3, None, None), (3, None, None), (None, "en", "")]
    documents = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    leaves = documents.withColumn("leaf", manifest.leaf_digest([F.col("doc_id"), F.col("text")]))
    assert {r.leaf for r in leaves.filter("doc_id = 3").collect()} == {digest("1:3-")}
    proofs = manifest.build_manifest(leaves)
    changed = manifest.leaf_digest([F.col("doc_id"), F.concat("text", F.lit("!"))])
    seen = proofs.select("root", manifest.root_from(changed, F.col("witness")).alias("tried"), "text").collect()
    assert len(seen) == 5
    assert [r.tried == r.root for r in seen] == [r.text is None for r in seen]


def test_no_documents_no_manifest(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert manifest.build_manifest(empty).count() == 0
