"""Corpus jobs: one per operator, each over its whole table.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds
``documents``, ``pages`` and ``benchmark`` as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm import (
    contamination,
    copies,
    credentials,
    html,
    lines,
    mixing,
    personal,
    quality,
    sharding,
    simhash,
    spans,
)
from stockwise.llm.tables import corpus_table, written


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page, without menus, adverts, comments and other furniture."""
    pages = corpus_table(spark, data_dir, "pages")
    text = html.extract_text(F.col("html"), html.fit_weights(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands verbatim in the benchmark, and which items."""
    documents = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination.find_benchmark_text(documents, corpus_table(spark, data_dir, "benchmark"))
    match = F.col("benchmark_match")
    return found.select(
        "doc_id",
        match["n_words"].alias("n_words"),
        match["n_hit"].alias("n_hit"),
        F.size(match["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(match["items"], ","), 256).alias("items_sha256"),
        contamination.is_contaminated(match).alias("contaminated"),
        match["longest_match"].alias("longest_match"),
        match["longest_at"].alias("longest_at"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is worth keeping."""
    documents = corpus_table(spark, data_dir, "documents")
    measured = written(
        documents.select("doc_id", quality.text_measures(F.col("text")).alias("measures")), "text_measures"
    )
    return quality.judge_quality(measured).select(
        "doc_id",
        "measures.words.n_words", "measures.words.word_chars", "measures.n_symbols",
        "measures.lines.n_dup_lines", "measures.words.n_repeat_words",
        "base_failed", "kept", "quality_probability",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    documents = corpus_table(spark, data_dir, "documents")
    candidates = written(
        documents.select("doc_id", personal.candidate_spans(F.col("text")).alias("candidates")), "personal_candidates"
    )
    found = F.col("personal")
    return personal.personal_spans(candidates).select(
        "doc_id",
        *(spans.count_of(found, kind).alias(f"n_{kind}") for kind in personal.BASE_KINDS),
        F.sha2(spans.joined(spans.of_kinds(found, personal.BASE_KINDS)), 256).alias("base_sha256"),
        spans.joined(found).alias("spans"),
    )


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds passwords, keys or signed tokens."""
    found = F.col("secrets")
    return (
        corpus_table(spark, data_dir, "documents")
        .select("doc_id", credentials.secret_spans(F.col("text")).alias("secrets"))
        .select(
            "doc_id",
            *(spans.count_of(found, kind).alias(f"n_{kind}") for kind in credentials.BASE_KINDS),
            F.sha2(spans.joined(spans.of_kinds(found, credentials.BASE_KINDS)), 256).alias("base_sha256"),
            spans.joined(found).alias("spans"),
        )
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    documents = corpus_table(spark, data_dir, "documents")
    prints = written(
        documents.select("doc_id", simhash.fingerprints(F.col("text")).alias("fingerprint")), "document_fingerprints"
    )
    return simhash.near_duplicates(prints).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays of every group of equal texts, for each document."""
    return copies.exact_copies(corpus_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of every document without the lines that appeared before, exactly or almost."""
    documents = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.remove_lines(documents, lines.repeated_lines(documents))


#: Shards of the corpus, and the metadata whose ranges they keep narrow.
SHARDS = 40
SHARD_COLUMNS = ("lang", "source", "size")


def with_shard_keys(documents: DataFrame) -> DataFrame:
    """Documents with their size in a shard, a checksum and the keys that order them.

    Columns already named ``size``, ``text_crc32``, ``text_hash`` or
    ``curve`` are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    sized = documents.withColumns({
        "size": F.octet_length(text).cast("long") + 16,
        "text_crc32": F.crc32(text.cast("binary")),
        "text_hash": F.xxhash64(text),
    })
    return sized.withColumn("curve", sharding.curve_position(sized, SHARD_COLUMNS))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document and its place in it, in runs along a curve through the metadata."""
    keyed = written(with_shard_keys(corpus_table(spark, data_dir, "documents")).drop("text"), "shard_keys")
    return sharding.assign_shards(keyed, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "lang", "source",
    )


#: Target shares of words per language, and the lowest rate: no document is left out.
LANGUAGE_SHARES = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}
LEAST_RATE = 1.0


def with_membership(documents: DataFrame) -> DataFrame:
    """Documents with their words and the probability of each language, learned from labelled ones."""
    model = mixing.fit_domains(documents, tuple(LANGUAGE_SHARES))
    return documents.withColumn("membership", mixing.domain_membership(F.col("text"), model))


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to repeat every document so that languages reach their target shares of words."""
    documents = corpus_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    members = written(with_membership(documents).drop("text", "lang"), "domain_membership")
    rate = mixing.fit_rates(members, tuple(LANGUAGE_SHARES.values()), least=LEAST_RATE)
    return members.select(
        "doc_id", "membership.n_words",
        *(F.col("membership.domains")[k].alias(f"p_{lang}") for k, lang in enumerate(LANGUAGE_SHARES)),
        rate.alias("rate"), mixing.copies_of(rate, F.col("doc_id")).alias("copies"),
    )
