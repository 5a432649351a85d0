"""Line deduplication across documents, near copies included.

Lines may differ by a share of their length: one edit for every
``chars_per_edit`` characters of the shorter line, up to ``edits``.  Two lines
within k edits of each other share at least one of the k + 1 segments that
the shorter one is divided into, at almost the same place.  An index of segments, keyed by line length and segment number, is
probed with the few substrings that can match; candidate pairs are then
checked by their banded edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.llm.tables import bind, written
from stockwise.sources.broadcast import bounded_broadcast

#: Most edits within which lines count as copies, and the characters that each edit takes.
EDITS = 2
CHARS_PER_EDIT = 20
#: Lines that may share a segment before their pairs are checked within the join.
CROWD = 30


def _allowed(length: Column, edits: int, chars_per_edit: int) -> Column:
    """Edits within which a line counts as a copy of one with ``length`` characters."""
    return F.least(F.lit(edits), F.floor(length / chars_per_edit).cast("int"))


def _is_near(a: str, b: str, edits: int, chars_per_edit: int) -> Column:
    allowed = _allowed(F.least(F.length(a), F.length(b)), edits, chars_per_edit)
    return F.levenshtein(a, b, edits).between(F.lit(0), allowed)


def _places(edits: int) -> list[tuple[int, int, int, int]]:
    """Where lines up to ``edits`` edits apart can share a segment.

    Per number of edits k: by how much the other line is shorter, which of
    its segments, and how far it is shifted.  With the i-th segment as the
    first that matches, at most i edits lie before it and at most k - i after
    it, which bounds its shift.
    """
    return [
        (k, shorter, i, shift)
        for k in range(1, edits + 1) for shorter in range(k + 1) for i in range(k + 1)
        for shift in range(max(-i, shorter - (k - i)), min(i, shorter + (k - i)) + 1)
    ]


def _segment_keys(
    lines: DataFrame, places: list[tuple[int, int, int, int]], edits: int, chars_per_edit: int
) -> DataFrame:
    """``id, line, key`` per line and place; the key hashes line length, segment number and characters."""
    sized = lines.select(
        "line", F.xxhash64("line").alias("id"), F.length("line").alias("n"), F.encode("line", "UTF-32").alias("wide")
    )
    numbered = sized.select("*", F.inline(F.array(*(
        F.struct(*(F.lit(value).alias(name) for name, value in zip(("k", "shorter", "i", "shift"), place)))
        for place in places
    )))).withColumn("length", F.col("n") - F.col("shorter"))
    numbered = numbered.filter(F.col("k") == _allowed(F.col("length"), edits, chars_per_edit))
    first_longer = F.col("k") + 1 - F.col("length") % (F.col("k") + 1)  # from here on segments have one character more
    size = F.expr("int(length div (k + 1))")
    start = F.col("i") * size + F.greatest(F.lit(0), F.col("i") - first_longer) + F.col("shift")
    size = size + F.when(F.col("i") >= first_longer, 1).otherwise(0)
    return (
        numbered.withColumns({"start": start, "size": size}).filter("start >= 0 AND start + size <= n")
        .select("id", "line", F.xxhash64("i", "length", F.expr("substring(wide, 4 * start + 1, 4 * size)")).alias("key"))
    )


def candidate_pairs(
    lines: DataFrame, edits: int, chars_per_edit: int = CHARS_PER_EDIT, crowd: int = CROWD
) -> DataFrame:
    """Pairs ``a < b`` of line ids that share a segment closely enough to be near copies.

    Segments found more than ``crowd`` times, such as the common parts of a
    template, bring the lines' text along, and only near copies
    leave the join; other segments make at most ``crowd`` pairs per row.
    """
    segments = [(k, 0, i, 0) for k in range(1, edits + 1) for i in range(k + 1)]
    crowded = written(
        _segment_keys(lines, segments, edits, chars_per_edit).groupBy("key").agg(F.count("*").alias("n")).filter(F.col("n") > crowd)
        .select("key", F.lit(True).alias("crowded")),
        "crowded_segments",
    )
    distinct = lines.distinct()

    def side(name: str, places: list[tuple[int, int, int, int]]) -> DataFrame:
        return _segment_keys(distinct, places, edits, chars_per_edit).join(crowded, "key", "left").select(
            "key", F.col("id").alias(name), F.when(F.col("crowded"), F.col("line")).alias(f"line_{name}")
        )

    close = F.col("line_a").isNull() | F.col("line_b").isNull() | _is_near("line_a", "line_b", edits, chars_per_edit)
    return (
        side("a", segments).join(side("b", _places(edits)), "key").filter((F.col("a") != F.col("b")) & close)
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    )


def similar_lines(lines: DataFrame, edits: int = EDITS, chars_per_edit: int = CHARS_PER_EDIT) -> DataFrame:
    """Pairs ``a < b`` of line ids (``xxhash64`` of the line) whose lines are near copies.

    They differ by one edit for every ``chars_per_edit`` characters of the
    shorter line and by ``edits`` at most.  ``lines`` has a ``line`` column
    and may repeat lines.
    """
    if chars_per_edit < 2:
        raise ValueError("a line needs more characters than edits: chars_per_edit must be 2 or more")
    long_enough = lines.select("line").filter(F.length("line") >= chars_per_edit)  # others allow no edit
    candidates = written(candidate_pairs(long_enough, edits, chars_per_edit), "line_candidates")
    ids = candidates.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = written(
        long_enough.withColumn("id", F.xxhash64("line")).join(bounded_broadcast(ids), "id").distinct(), "line_texts"
    )
    return (
        candidates
        .join(texts.select(F.col("id").alias("a"), F.col("line").alias("line_a")), "a")
        .join(texts.select(F.col("id").alias("b"), F.col("line").alias("line_b")), "b")
        .filter(_is_near("line_a", "line_b", edits, chars_per_edit))
        .select("a", "b")
    )


def _place(doc_id: str) -> Column:
    """Where a document stands in reading order."""
    return F.coalesce(F.col(doc_id), F.lit((1 << 63) - 1))


def _lines(text: str) -> Column:
    """The distinct lines of a text in order, without surrounding white space and blank ones."""
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.trim(line))
    return F.array_remove(F.array_distinct(lines), "")


def repeated_lines(
    documents: DataFrame, text: str = "text", doc_id: str = "doc_id", edits: int = EDITS,
    chars_per_edit: int = CHARS_PER_EDIT,
) -> DataFrame:
    """The lines every document should lose: ``doc_id``, ``copies`` and ``near_copies`` as arrays of line ids.

    Documents are read in order of their id, those with a null id last.  A
    line is a copy if an earlier document has it, and a near copy if
    ``similar_lines`` pairs it with a line that appeared earlier.  Documents that
    lose nothing are left out.
    """
    split = documents.select(_place(doc_id).alias("_place"), _lines(text).alias("_lines"))
    pairs = similar_lines(split.select(F.explode("_lines").alias("line")), edits, chars_per_edit)
    numbered = split.select("_place", F.explode(F.transform("_lines", lambda line: F.xxhash64(line))).alias("id"))
    firsts = written(
        numbered.groupBy("id").agg(F.min("_place").alias("first"), F.count("*").alias("n_documents")), "first_lines"
    )
    later = F.when(F.struct("first_a", "a") > F.struct("first_b", "b"), F.col("a")).otherwise(F.col("b"))
    near = (
        pairs.join(firsts.select(F.col("id").alias("a"), F.col("first").alias("first_a")), "a")
        .join(firsts.select(F.col("id").alias("b"), F.col("first").alias("first_b")), "b")
        .select(later.alias("id"), F.lit(True).alias("near")).distinct()
    )
    unwanted = firsts.join(near, "id", "left").filter("near OR n_documents > 1").drop("n_documents")
    return (
        numbered.join(unwanted, "id").filter("near OR first < _place")
        .groupBy("_place").agg(
            F.collect_set(F.when(F.col("near").isNull(), F.col("id"))).alias("copies"),
            F.collect_set(F.when(F.col("near"), F.col("id"))).alias("near_copies"),
        )
        .select(F.nullif("_place", F.lit((1 << 63) - 1)).alias("doc_id"), "copies", "near_copies")
    )


def _without_repeats(text: Column, unwanted: Column) -> Column:
    """The lines of ``text`` as they are, less the unwanted ones and all but the first of equal ones."""
    marked = F.transform(
        F.split(text, "\n"), lambda line, i: F.struct(F.trim(line).alias("key"), i.alias("at"), line.alias("line"))
    )

    def rejoined(lines: Column) -> Column:
        wanted = F.filter(lines, lambda m: (m["key"] != "") & ~F.array_contains(unwanted, F.xxhash64(m["key"])))
        firsts = bind(F.array_sort(wanted), lambda equal_together: F.filter(
            equal_together, lambda m, k: (k == 0) | (F.get(equal_together, k - 1)["key"] != m["key"])
        ))
        stay = F.concat(firsts, F.filter(lines, lambda m: m["key"] == ""))
        in_order = F.array_sort(F.transform(stay, lambda m: F.struct(m["at"].alias("at"), m["line"].alias("line"))))
        return F.array_join(F.transform(in_order, lambda m: m["line"]), "\n")

    return bind(marked, rejoined)


def remove_lines(documents: DataFrame, repeated: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``documents`` with the result of ``repeated_lines`` taken out of their text.

    Repeats inside a document go too.  What stays is unchanged, blank lines
    and indentation included, so a text without repeats comes back as it was.
    A null text gives an empty one; rows that repeat an id each lose the same
    lines.
    """
    unwanted = repeated.select(_place("doc_id").alias("_place"), F.concat("copies", "near_copies").alias("_unwanted"))
    # Joined before they are split: whole texts take less room than arrays of lines.
    placed = documents.withColumn("_place", _place(doc_id)).join(unwanted, "_place", "left")
    whole = F.coalesce(text, F.lit(""))
    keys = F.filter(F.transform(F.split(whole, "\n"), lambda line: F.trim(line)), lambda key: key != "")
    unrepeated = F.col("_unwanted").isNull() & bind(keys, lambda k: F.size(F.array_distinct(k)) == F.size(k))
    return placed.withColumn(
        text, F.when(unrepeated, whole).otherwise(_without_repeats(whole, F.coalesce("_unwanted", F.array().cast("array<bigint>"))))
    ).select(documents.columns)
