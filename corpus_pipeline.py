"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage is a function of ``(spark, docs, data_dir)`` whose result is
written before the next one reads it.  All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm import contamination, mixing, quality, queries, sharding, simhash
from stockwise.llm.tables import corpus_table, written


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    measured = written(docs.withColumn("measures", quality.text_measures(F.col("text"))), "text_measures")
    return quality.judge_quality(measured).filter("kept").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Of rows that repeat this id within the group one stays.  Documents
    without an id are not compared and stay.
    """
    text_hash = F.xxhash64("text")
    prints = written(
        docs.filter("doc_id IS NOT NULL").select(
            "doc_id", text_hash.alias("_text_hash"), simhash.fingerprints(F.col("text")).alias("fingerprint")
        ),
        "document_fingerprints",
    )
    grouped = written(simhash.near_duplicates(prints).select("doc_id", "_text_hash", "component_id"), "document_groups")
    repeated = (
        grouped.filter("doc_id = component_id").groupBy("doc_id")
        .agg(F.min("_text_hash").alias("_first"), F.count("*").alias("n")).filter("n > 1")
    )
    left_out = grouped.filter("doc_id != component_id").select("doc_id", "_text_hash").unionByName(
        grouped.join(repeated, "doc_id").filter("doc_id = component_id").select("doc_id", "_text_hash")
    )
    hashed = docs.withColumn("_text_hash", text_hash)
    one_of_repeated = hashed.join(
        repeated.select("doc_id", F.col("_first").alias("_text_hash")), ["doc_id", "_text_hash"], "left_semi"
    ).dropDuplicates(["doc_id"])
    kept = hashed.join(left_out, ["doc_id", "_text_hash"], "left_anti").unionByName(one_of_repeated)
    return kept.select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not largely copied from the benchmark."""
    found = contamination.find_benchmark_text(docs, corpus_table(spark, data_dir, "benchmark"))
    return found.filter(~contamination.is_contaminated(F.col("benchmark_match"))).select(docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document, repeated as often as the target language shares ask."""
    members = written(queries.with_membership(docs), "domain_membership")
    rate = mixing.fit_rates(members, tuple(queries.LANGUAGE_SHARES.values()), least=queries.LEAST_RATE)
    copies = mixing.copies_of(rate, F.col("doc_id"))
    return members.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies))).select(docs.columns)


def cut_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document with its ``shard`` and its place in it, ``slot``; columns of these names are replaced."""
    columns = [name for name in docs.columns if name not in ("shard", "slot")]
    return sharding.assign_shards(queries.with_shard_keys(docs), queries.SHARDS).select(*columns, "shard", "slot")


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_text),
    ("mixing", mix_languages),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to what the one before it kept."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
