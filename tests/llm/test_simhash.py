"""Fingerprints and their links against plain computations over made-up rows."""

import random

import numpy as np
import xxhash

from stockwise.llm import simhash
from stockwise.llm.components import connected_components


def test_fingerprint_counts_bits_of_shingle_hashes():
    text = "One two\tTHREE  two one two three É"
    words = "one two three two one two three É".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    wanted = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint_of(text) == wanted
    assert simhash.fingerprint_of("A b") == xxhash.xxh64_intdigest("a b", 42)
    assert simhash.fingerprint_of(None) == simhash.fingerprint_of(" \n") == 0


def components(prints, radius=2):
    """Smallest position reachable from each fingerprint, by comparing all pairs."""
    root = list(range(len(prints)))
    changed = True
    near = np.bitwise_count(prints[:, None] ^ prints) <= radius
    while changed:
        changed = False
        for i in range(len(prints)):
            least = min(root[j] for j in np.flatnonzero(near[i]))
            if least < root[i]:
                root[i], changed = least, True
    return root


def crowd(rng, n):
    """Fingerprints in a few tight clusters and some far from all others."""
    centres = [rng.getrandbits(64) for _ in range(5)]
    made = {rng.getrandbits(64) for _ in range(n // 4)} | {0, (1 << 64) - 1, 1 << 63}
    while len(made) < n:
        value = rng.choice(centres)
        for _ in range(rng.randint(0, 6)):
            value ^= 1 << rng.randrange(64)
        made.add(value)
    return np.array(sorted(made, key=lambda v: hash((v, 1))), np.uint64)


def test_components_equal_brute_force_by_shards_and_by_neighbours(spark):
    prints = crowd(random.Random(1), 700)
    wanted = components(prints)
    rows = [(n, int(p)) for n, p in enumerate(prints.view(np.int64).tolist())]
    table = spark.createDataFrame(rows, "first_id long, fingerprint long")
    for limits in ({"shard_rows": 60}, {"shard_rows": 60, "crowded_rows": 50}):
        roots = {r.node: r.component for r in connected_components(simhash.find_links(table, **limits)).collect()}
        assert [roots.get(n, n) for n in range(len(prints))] == wanted


def test_near_duplicates_with_repeated_and_null_ids(spark):
    rows = [(5, 7, "a"), (3, 7, None), (3, 7, "a"), (9, 6, "b"), (None, 6, "b"), (None, -1, "c"), (8, 0xFF0, "d")]
    table = spark.createDataFrame(rows, "doc_id long, fingerprint long, component_id string")
    found = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(table).collect()), key=str)
    assert found == sorted([(5, 3), (3, 3), (3, 3), (9, 3), (None, 3), (None, None), (8, 8)], key=str)
    assert simhash.near_duplicates(table.limit(0)).count() == 0


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(40)] + [(100, 101)], "a long, b long")
    assert {r.component for r in connected_components(links).collect()} == {0, 100}
