"""Line deduplication against a brute-force search over made-up lines."""

import random

import pytest
from pyspark.sql import functions as F

from stockwise.llm import queries
from stockwise.llm.lines import candidate_pairs, remove_lines, repeated_lines, similar_lines


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def edited(line, rng, edits):
    line = list(line)
    for _ in range(edits):
        at = rng.randrange(len(line))
        rng.choice([
            lambda: line.insert(at, rng.choice("abé")),
            lambda: line.pop(at),
            lambda: line.__setitem__(at, rng.choice("abé")),
        ])()
    return "".join(line)


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_similar_lines_equal_brute_force(spark, edits):
    rng = random.Random(edits)
    lines = ["".join(rng.choice("abcdeé ") for _ in range(rng.randint(3, 22))) for _ in range(40)]
    lines += [edited(rng.choice(lines), rng, rng.randint(1, edits + 1)) for _ in range(120)]
    lines = sorted(set(lines))
    table = spark.createDataFrame([(line,) for line in lines + lines[:5]], "line string")
    ids = {r.id: r.line for r in table.select("line", F.xxhash64("line").alias("id")).collect()}
    found = {frozenset((ids[r.a], ids[r.b])) for r in similar_lines(table, edits, chars_per_edit=5).collect()}
    wanted = {
        frozenset((a, b)) for i, a in enumerate(lines) for b in lines[i + 1:]
        if edit_distance(a, b) <= min(edits, min(len(a), len(b)) // 5)
    }
    assert found == wanted and wanted


def test_crowded_segments_make_only_similar_pairs(spark):
    lines = [f"the common beginning of a template {n:04d}" for n in range(0, 400, 7)]
    table = spark.createDataFrame([(line,) for line in lines], "line string")
    wanted = sum(edit_distance(a[-4:], b[-4:]) <= 2 for i, a in enumerate(lines) for b in lines[i + 1:])
    assert candidate_pairs(table, edits=2, chars_per_edit=10, crowd=5).count() == wanted


def test_short_lines_differ_by_fewer_edits(spark):
    """Figures in made-up report lines are no typing errors; one letter in a short line may be."""
    lines = [
        "Total revenue for the year 2023: 10", "Total revenue for the year 2024: 11",
        "Read the whole article here", "Read the whole articel here", "Read the whole articl here",
        "Chapter 1", "Chapter 2",
    ]
    documents = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    texts = [r.text for r in remove_lines(documents, repeated_lines(documents)).orderBy("doc_id").collect()]
    assert texts == [*lines[:4], "", *lines[5:]]


def test_earlier_lines_stay_and_copies_go(spark):
    first = "The quick brown fox jumps over the lazy dog today"
    documents = spark.createDataFrame(
        [
            (2, f"{first}!\n\nshort", "x"),
            (1, f"{first}\nown line\nown line", "y"),
            (3, f"short\n  {first}  ", None),
            (4, None, "z"),
            (5, "", "z"),
            (None, "short\nlast", "z"),
        ],
        "doc_id long, text string, line string",
    )
    texts = {r.doc_id: r.text for r in remove_lines(documents, repeated_lines(documents)).collect()}
    assert texts == {1: f"{first}\nown line", 2: "\nshort", 3: "", 4: "", 5: "", None: "last"}


def test_lines_that_stay_are_unchanged(spark):
    """Indentation, blank lines, carriage returns and closing line breaks of made-up texts."""
    code = "def f():\n\n    return 1\n\n\ndef g():\r\n\treturn 2  \n"
    repeats = " a\n\nb\n  a\n \n\tc\nb \n\n"
    documents = spark.createDataFrame([(1, code), (2, repeats), (3, " \n\n")], "doc_id long, text string")
    texts = {r.doc_id: r.text for r in remove_lines(documents, repeated_lines(documents)).collect()}
    assert texts == {1: code, 2: " a\n\nb\n \n\tc\n\n", 3: " \n\n"}


def test_job_returns_texts_without_repeated_lines(spark, scratch_dir):
    line = "The quick brown fox jumps over the lazy dog today"
    rows = [(1, f"{line}\nfirst"), (2, f"{line}\nsecond\n{line}!"), (3, "third"), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = [tuple(r) for r in queries.repeated_lines(spark, scratch_dir).orderBy("doc_id").collect()]
    assert found == [(1, f"{line}\nfirst"), (2, "second"), (3, "third"), (4, "")]


def test_job_removes_repeats_inside_one_document(spark, scratch_dir):
    text = "\n".join(["only here", *["a line found in no other document"] * 100, "only here", "end"])
    spark.createDataFrame([(1, text)], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    assert queries.repeated_lines(spark, scratch_dir).first().text == "only here\na line found in no other document\nend"


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert remove_lines(documents, repeated_lines(documents)).count() == 0
