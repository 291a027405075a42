"""The conversation trie against one built with dictionaries."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from tessera.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, digest string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected(chains: dict[int | None, list[tuple[str, str]]]) -> Counter:
    members = defaultdict(list)
    for conv, chain in chains.items():
        for depth in range(len(chain) + 1):
            members[tuple(chain[:depth])].append(conv)

    def least(convs):
        return min((c for c in convs if c is not None), default=None)

    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    rows = Counter()
    for node, convs in members.items():
        ends = ",".join(map(str, sorted(c for c in convs if c is not None and len(chains[c]) == len(node))))
        rows[(least(convs), len(node), least(members[node[:-1]]) if node else None, len(convs), len(children[node]),
              leaves[node], saved[node], sha256(ends.encode()).hexdigest())] += 1
    return rows


def rows_of(chains, rng):
    """Turn rows of invented conversations in random order, with columns of clashing names."""
    rows = [(conv, turn if turn else None, role or None, text or None, 1, "x")
            for conv, chain in chains.items() for turn, (role, text) in enumerate(chain)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("cells", [8, 1 << 22])
def test_trie_equals_dictionaries(spark, monkeypatch, cells):
    """With 8 cells, the sketch proves nothing and every beginning is grouped."""
    monkeypatch.setattr(prefix_trie, "IDS", 7)
    rng = random.Random(cells)
    chains = {}
    for conv in range(5, 155):
        turns = [(rng.choice(["user", "assistant", ""]), rng.choice(["a", "é" * 3, "", "hello"])) for _ in range(rng.randint(1, 6))]
        chains[conv * 3] = turns
    chains |= {1000 + i: chains[15] for i in range(40)}  # invented copies
    chains |= {None: chains[18] + [("user", "only here")], 2000: [("user", "x" * 9)] * 30}
    table = spark.createDataFrame(rows_of(chains, rng), SCHEMA).repartition(4)
    bare = spark.createDataFrame([(3000,), (3001,), (15,)], "conv_id long")
    got = prefix_trie.prefix_trie(table, bare, cells)
    assert got.columns == COLUMNS
    assert Counter(map(tuple, got.collect())) == expected(chains | {3000: [], 3001: []})


def test_no_rows_and_one_turn(spark):
    table = spark.createDataFrame([(7, 1, "user", "hi", 1, "x")], SCHEMA)
    assert Counter(map(tuple, prefix_trie.prefix_trie(table).collect())) == expected({7: [("user", "hi")]})
    assert prefix_trie.prefix_trie(table.limit(0)).count() == 0
