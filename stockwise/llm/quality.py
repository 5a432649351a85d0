"""Quality filter: rules vote on each document, and their estimated reliabilities decide.

All measures are built-in column functions over the whole text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.llm.tables import bind
from stockwise.llm.weak_votes import VoteModel, fit_votes

#: Words in a window whose repetition counts as repeated text.
REPEAT_WINDOW = 8


def _repeated_words(words: Column) -> Column:
    """Words that lie in any window of ``REPEAT_WINDOW`` words occurring twice or more."""
    size = REPEAT_WINDOW

    def covered(places: Column) -> Column:
        return F.aggregate(
            F.transform(places, lambda at, k: F.least(F.lit(size), F.coalesce(F.get(places, k + 1) - at, F.lit(size)))),
            F.lit(0), lambda total, n: total + n,
        )

    def repeated_places(windows: Column) -> Column:
        hashed = F.array_sort(F.transform(windows, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
        return bind(hashed, lambda w: F.array_sort(F.transform(
            F.filter(w, lambda x, k: (x["h"] == F.get(w, k + 1)["h"]) | (x["h"] == F.get(w, k - 1)["h"])),
            lambda x: x["at"],
        )))

    def windows_of(hashes: Column) -> Column:
        return F.when(
            F.size(hashes) > size,
            F.transform(
                F.sequence(F.lit(0), F.size(hashes) - size),
                lambda at: F.xxhash64(*(F.get(hashes, at + j) for j in range(size))),
            ),
        ).otherwise(F.array().cast("array<bigint>"))

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return bind(hashes, lambda h: bind(windows_of(h), lambda w: F.when(
        F.size(F.array_distinct(w)) < F.size(w), bind(repeated_places(w), covered)
    ).otherwise(F.lit(0)))).cast("long")


def _count_of(text: Column, others: str) -> Column:
    """Characters of ``text`` left when all that match ``others`` are taken out."""
    return F.length(F.regexp_replace(text, others, "")).cast("long")


def text_measures(text: Column) -> Column:
    """Word, symbol, capital, line and repetition counts of a whole text; all 0 for null."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return F.struct(
        bind(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).alias("n_repeat_words"),
        )).alias("words"),
        bind(lines, lambda n: F.struct(
            F.size(n).cast("long").alias("n_lines"),
            (F.size(n) - F.size(F.array_distinct(n))).cast("long").alias("n_dup_lines"),
        )).alias("lines"),
        _count_of(text, r"[^#*$%&|<>]+").alias("n_symbols"),
        _count_of(text, r"\P{Lu}+").alias("n_capitals"),
        _count_of(text, r"[\p{L}\p{N}\s]+").alias("n_marks"),
    )


def base_failed(measures: Column) -> Column:
    """The two hard limits: fewer than 20 words, or over 30 % of the words in repeated windows."""
    words = measures["words"]
    return (words["n_words"] < 20) | (100 * words["n_repeat_words"] > 30 * words["n_words"])


def rule_votes(measures: Column) -> list[Column]:
    """One vote per rule: 1 speaks for the text, -1 against it, 0 abstains."""
    words, lines = measures["words"], measures["lines"]
    n, chars = words["n_words"], words["word_chars"]

    def vote(against: Column, in_favour: Column) -> Column:
        return F.when(against, -1).when(in_favour, 1).otherwise(0)

    return [
        vote(n < 20, n >= 50),
        vote(10 * words["n_repeat_words"] > 2 * n, words["n_repeat_words"] == 0),
        vote(10 * measures["n_symbols"] > 2 * n, 100 * measures["n_symbols"] <= 5 * n),
        vote((chars < 2 * n) | (chars > 15 * n), (chars >= 3 * n) & (chars <= 12 * n)),
        vote(10 * lines["n_dup_lines"] > 3 * lines["n_lines"], (lines["n_dup_lines"] == 0) & (lines["n_lines"] > 1)),
        vote(100 * measures["n_marks"] > 10 * chars, 100 * measures["n_marks"] <= 6 * chars),
        vote(10 * measures["n_capitals"] > 4 * chars, 100 * measures["n_capitals"] <= 15 * chars),
    ]


def fit_quality(measured: DataFrame, measures: str = "measures") -> VoteModel:
    """Estimate every rule's reliability from all documents' votes.

    Only the number of documents per pattern of votes reaches the driver,
    at most 729 rows.
    """
    votes = F.array(*rule_votes(F.col(measures)))
    counts = {tuple(r.votes): r.n for r in measured.groupBy(votes.alias("votes")).agg(F.count("*").alias("n")).collect()}
    return fit_votes(counts, rules=len(rule_votes(F.col(measures))))


def quality_probability(measures: Column, model: VoteModel) -> Column:
    """The probability that a text is good, from the votes of its rules."""
    parts = [
        F.when(vote == 1, F.lit(yes)).when(vote == -1, F.lit(no)).otherwise(F.lit(0.0))
        for vote, yes, no in zip(rule_votes(measures), model.yes, model.no, strict=True)
    ]
    return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, parts, F.lit(model.prior))))


def judge_quality(measured: DataFrame, measures: str = "measures") -> DataFrame:
    """Add ``quality_probability``, ``base_failed`` and ``kept`` to documents with ``text_measures``.

    A document is kept when it passes the hard limits and is probably good.
    Null and empty texts have no words and fail; equal texts get the same
    verdict; an empty table stays empty.  The measures are read twice, so
    pass a written table.
    """
    model = fit_quality(measured, measures)
    failed, probability = base_failed(F.col(measures)), quality_probability(F.col(measures), model)
    return measured.withColumns({
        "quality_probability": probability,
        "base_failed": failed,
        "kept": ~failed & (probability >= 0.5),
    })
