"""Fingerprints and their components against brute force over all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.llm import simhash


def fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(run.encode(), seed=42).intdigest() for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int]) -> dict[int, int]:
    """The smallest key reachable over values that differ in at most 4 bits."""
    label = {i: i for i in prints}
    near = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    changed = True
    while changed:
        changed = False
        for a, b in near:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_texts_equal_brute_force(spark):
    rng = random.Random(3)
    words = ["Ärger", "the", "Of", "straße", "x", "İ", " ", "river", "stone", "1"]
    texts = {i: " \t".join(rng.choices(words, k=rng.choice([0, 1, 2, 3, 4, 5, 9, 300]))) for i in range(80)}
    long = rng.choices(words, k=3000)
    for i in range(80, 100):  # invented near copies: one word differs
        copy = list(long)
        copy[rng.randrange(3000)] = "changed"
        texts[i] = "\n".join(copy)
    texts |= {100: None, 101: "", 102: texts[5], 103: " \n "}
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in texts.items()], "doc_id long, text string, print int, cell string")
    prints = {i: fingerprint(t) for i, t in texts.items()}
    label = components(prints)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_components(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", label[i]) for i in texts}
    assert len({label[i] for i in range(80, 100)}) < 20


@pytest.mark.parametrize("parts", [5, 6, 7])
def test_grid_finds_every_near_pair(parts):
    rng = np.random.default_rng(parts)
    for bits in range(5):
        for _ in range(200):
            a = int(rng.integers(0, 2**63)) * 2 + int(rng.integers(0, 2))
            b = a
            for bit in rng.choice(64, bits, replace=False):
                b ^= 1 << int(bit)
            counts = [sum([0, 1, 1, 3][x >> 2 * s & 3] << 2 * s for s in range(32)) for x in (a, b)]
            assert any((counts[0] ^ counts[1]) & (mask % 2**64) == 0 for mask in simhash.grid_masks(4, parts))


def test_segment_counts_bound_the_differing_bits(spark):
    rng = np.random.default_rng(1)
    pairs = [(int(a), int(b)) for a, b in rng.integers(-2**63, 2**63, (500, 2))]
    got = (spark.createDataFrame(pairs, "a long, b long")
           .select("a", "b", F.bit_count(simhash.segment_counts(F.col("a")).bitwiseXOR(simhash.segment_counts(F.col("b")))).alias("d"))
           .collect())
    for r in got:
        a, b = r.a % 2**64, r.b % 2**64
        ones = [[(x >> 2 * s & 3).bit_count() for s in range(32)] for x in (a, b)]
        assert r.d == sum(abs(x - y) for x, y in zip(*ones)) <= (a ^ b).bit_count()


def test_crowded_cells_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 8)
    rng = random.Random(8)
    base = rng.choices("abcdefghij", k=400)
    texts = []
    for i in range(60):  # invented near copies
        copy = list(base)
        copy[7 * i % 400] = "z"
        texts.append((i, " ".join(copy)))
    got = {r.doc_id: r.component_id for r in simhash.simhash_components(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got == components({i: fingerprint(t) for i, t in texts})


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(7, "one two"), (7, "one two"), (None, "one two"), (None, "alone here"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r.doc_id), str(r.component_id)) for r in simhash.simhash_components(docs).collect())
    assert got == [("3", "3"), ("7", "7"), ("7", "7"), ("None", "7"), ("None", "None")]
    assert simhash.simhash_components(docs.limit(0)).count() == 0
