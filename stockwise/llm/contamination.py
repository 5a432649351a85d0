"""Benchmark decontamination with suffix arrays over the training text.

Each task turns the documents it holds into one array of word numbers,
sorts the suffixes of that array that could begin a benchmark window, and
finds every benchmark window by binary search.  The search yields the
places of all verbatim matches; a document whose words lie in such matches
to a large enough share is contaminated.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.llm.tables import slices, written

WINDOW = 13
#: Share of a document's words inside benchmark windows from which it counts as contaminated.
CONTAMINATED_SHARE = (1, 20)
#: Benchmark text searched in one pass over the documents; larger benchmarks take several.
BLOCK_BYTES = 2 << 20

# Bytes of a word: digits, lower-case letters and everything beyond ASCII; A-Z are lowered, the rest separates.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class BenchmarkIndex:
    """The windows of one block of benchmark items, as word numbers."""

    def __init__(self, items: list[tuple[str, str | None]], window: int = WINDOW):
        self.window = window
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text))
            for at in range(max(len(ids) - window + 1, min(len(ids), 1))):
                owners.setdefault(ids[at:at + window], set()).add(item)
        self.windows = sorted(owners)
        self.owners = [sorted(owners[w]) for w in self.windows]
        self.lengths = np.array([len(w) for w in self.windows], np.int64)
        padded = np.zeros((len(self.windows), window), ">u4")
        for row, w in zip(padded, self.windows, strict=True):
            row[:len(w)] = w
        self.lowest = self._keys(padded.copy())
        padded[np.arange(window) >= self.lengths[:, None]] = 0xFFFFFFFF
        self.highest = self._keys(padded)

    @staticmethod
    def _keys(rows: np.ndarray) -> np.ndarray:
        """Rows of big-endian numbers as byte strings, which sort like the rows."""
        return np.ascontiguousarray(rows).view(f"S{rows.shape[1] * 4}").ravel()

    def matches(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of a window in ``words``: which window, and at which word it begins.

        Word number 0 stands for words no benchmark item has.  Only suffixes
        that run over at least the shortest window without one are sorted.
        """
        if not len(self.windows) or not len(words):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        stops = np.flatnonzero(words == 0)
        padded = np.append(words, np.zeros(self.window, words.dtype))
        after = np.append(stops, len(words))[np.searchsorted(stops, np.arange(len(words)))]
        starts = np.flatnonzero(after - np.arange(len(words)) >= self.lengths.min())
        suffixes = self._keys(padded[starts[:, None] + np.arange(self.window)].astype(">u4"))
        order = np.argsort(suffixes, kind="stable")
        suffixes, starts = suffixes[order], starts[order]
        low = np.searchsorted(suffixes, self.lowest, "left")
        count = np.searchsorted(suffixes, self.highest, "right") - low
        which = np.repeat(np.arange(len(self.windows)), count)
        within = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
        return which, starts[np.repeat(low, count) + within]

    def search(self, texts: list[str | None]) -> Iterator[dict]:
        """Per text: its words, the runs of them that lie inside windows, and the items found."""
        documents = [words_of(text) for text in texts]
        bounds = np.cumsum([0] + [len(d) + 1 for d in documents])
        words = np.zeros(bounds[-1], np.uint32)
        for at, document in zip(bounds, documents, strict=False):
            words[at:at + len(document)] = np.fromiter(
                map(self.numbers.get, document, repeat(0)), np.uint32, len(document)
            )
        which, places = self.matches(words)
        order = np.argsort(places, kind="stable")
        which, places = which[order], places[order]
        per_document = np.searchsorted(places, bounds)
        for i, document in enumerate(documents):
            found = slice(per_document[i], per_document[i + 1])
            begins = places[found] - bounds[i]
            yield {
                "n_words": len(document),
                "runs": _union(zip(begins.tolist(), (begins + self.lengths[which[found]]).tolist(), strict=True)),
                "items": sorted(set().union(*(self.owners[w] for w in np.unique(which[found])))),
            }


def _union(runs: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Disjoint runs, in order, covering the same places as ``runs``."""
    merged: list[list[int]] = []
    for begin, end in sorted(runs):
        if merged and begin <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([begin, end])
    return merged


def _blocks(benchmark: DataFrame, item: str, text: str, block_bytes: int) -> Iterator[list[tuple[str, str | None]]]:
    """The benchmark in blocks of about ``block_bytes``, at least one; the driver holds one block at a time."""
    block, size, blocks = [], 0, 0
    rows = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("i"), F.col(text).alias("t"))
    for row in rows.toLocalIterator():
        block.append((row.i, row.t))
        size += len(row.t or "")
        if size >= block_bytes:
            yield block
            block, size, blocks = [], 0, blocks + 1
    if block or not blocks:
        yield block


_FOUND = "struct<n_words: long, runs: array<struct<begin: long, end: long>>, items: array<string>>"


def _search(index: BenchmarkIndex, text: Column, before: Column) -> Column:
    """What one block of the benchmark adds to the matches found ``before``."""

    @F.arrow_udf(_FOUND)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        rows = [row for part in slices(texts) for row in index.search(part)]
        for row, known in zip(rows, earlier.to_pylist(), strict=True):
            if known:
                row["runs"] = _union([*row["runs"], *([run["begin"], run["end"]] for run in known["runs"])])
                row["items"] = sorted({*row["items"], *known["items"]})
            row["runs"] = [{"begin": begin, "end": end} for begin, end in row["runs"]]
        return pa.array(rows, pa.struct({
            "n_words": pa.int64(),
            "runs": pa.list_(pa.struct({"begin": pa.int64(), "end": pa.int64()})),
            "items": pa.list_(pa.string()),
        }))

    return search(text, before)


def _summary(found: Column) -> Column:
    lengths = F.transform(found["runs"], lambda run: F.struct((run["end"] - run["begin"]).alias("n"), (-run["begin"]).alias("at")))
    longest = F.array_max(lengths)
    return F.struct(
        found["n_words"].alias("n_words"),
        F.aggregate(lengths, F.lit(0).cast("long"), lambda total, run: total + run["n"]).alias("n_hit"),
        F.coalesce(longest["n"], F.lit(0)).alias("longest_match"),
        (-longest["at"]).alias("longest_at"),
        found["items"].alias("items"),
    )


def find_benchmark_text(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``benchmark_match`` to each document: its words and what of them stands in the benchmark.

    A window is ``window`` consecutive words of an item, or the whole item if
    it is shorter; ``n_hit`` counts document words inside any occurrence of
    one.  ``items`` lists the items found, ``longest_match`` and
    ``longest_at`` the longest run of such words and the word it begins at.
    Null and empty texts have no words and match nothing; repeated rows are
    judged alike; items with a null id are listed with an empty one.  A
    column already named ``benchmark_match`` is replaced.
    """
    found = documents.withColumn("benchmark_match", F.lit(None).cast(_FOUND))
    for number, block in enumerate(_blocks(benchmark, item, item_text, block_bytes)):
        if number:
            found = written(found, "benchmark_matches")
        matches = _search(BenchmarkIndex(block, window), F.col(text), F.col("benchmark_match"))
        found = found.withColumn("benchmark_match", matches)
    return found.withColumn("benchmark_match", _summary(F.col("benchmark_match")))


def is_contaminated(match: Column, share: tuple[int, int] = CONTAMINATED_SHARE) -> Column:
    """Whether at least ``share`` of a document's words, and not none, stand in the benchmark."""
    part, whole = share
    return (match["n_hit"] > 0) & (whole * match["n_hit"] >= part * match["n_words"])
