"""Benchmark matches against a brute-force search over made-up texts."""

import random
import re

from stockwise.llm.contamination import find_benchmark_text, is_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window):
    document, hit, found = words(text), set(), set()
    for item, item_text in items:
        item_words = words(item_text)
        size = min(window, len(item_words))
        for at in range(len(item_words) - size + 1 if size else 0):
            for start in range(len(document) - size + 1):
                if document[start:start + size] == item_words[at:at + size]:
                    hit |= set(range(start, start + size))
                    found.add(item or "")
    return len(document), len(hit), sorted(found)


def test_matches_equal_brute_force_in_one_block_and_in_many(spark):
    rng = random.Random(3)
    vocabulary = ["a", "the", "É", "ñu", "x1", "of", "Of", "w"]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))

    items = [(str(n), text(rng.randint(1, 12))) for n in range(12)] + [("twice", text(6))] * 2
    items += [("null", None), ("blank", " ,"), (None, text(7))]
    documents = [(n, text(rng.randint(0, 60)), "clash") for n in range(60)]
    documents += [(100, items[3][1] * 3, "x"), (101, None, "x"), (102, "", None), (103, items[0][1], "x"), (103, items[0][1], "x")]
    table = spark.createDataFrame(documents, "doc_id long, text string, benchmark_match string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    wanted = sorted((n, *brute_force(t, items, 5)) for n, t, _ in documents)
    assert any(hits for _, _, hits, _ in wanted)
    for block_bytes in (1 << 20, 40):
        found = find_benchmark_text(table, benchmark, window=5, block_bytes=block_bytes)
        rows = [(r.doc_id, m.n_words, m.n_hit, m["items"]) for r in found.collect() for m in [r.benchmark_match]]
        assert sorted(rows) == wanted


def test_contaminated_share_and_empty_tables(spark):
    item = " ".join(f"w{n}" for n in range(13))
    filler = " ".join(f"x{n}" for n in range(13 * 19))
    documents = spark.createDataFrame([(1, f"{item} {filler}"), (2, f"{item} {filler} y")], "doc_id long, text string")
    benchmark = spark.createDataFrame([("i", item)], "item_id string, text string")
    found = find_benchmark_text(documents, benchmark)
    verdicts = {r.doc_id: r.c for r in found.select("doc_id", is_contaminated(found.benchmark_match).alias("c")).collect()}
    assert verdicts == {1: True, 2: False}
    assert find_benchmark_text(documents.limit(0), benchmark).count() == 0
    empty = find_benchmark_text(documents, benchmark.limit(0)).first().benchmark_match
    assert (empty.n_words, empty.n_hit, empty.longest_at) == (260, 0, None)
