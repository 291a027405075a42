"""Importance draws against a plain reading of their definition."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from tessera.llm import importance


def features(text: str | None) -> list[str]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected(docs: list[tuple], target: list[str | None]) -> Counter:
    def bucket(feature: str) -> int:
        return zlib.crc32(feature.encode()) % 10000

    s = Counter(bucket(f) for _, text in docs for f in features(text))
    t = Counter(bucket(f) for text in target for f in features(text))
    all_s, all_t = s.total() + 10000, t.total() + 10000
    rows, able = [], []
    for doc_id, text in docs:
        own = features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in map(bucket, own))
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(own), weight, score, None])
        if (len(own) + 3) // 3 >= 20:  # n words have 3 n - 3 runs
            able.append(rows[-1])
    able.sort(key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(able[:5 * len(able) // 100], 1):
        row[4] = rank
    return Counter(map(tuple, rows))


def test_draws_equal_their_definition(spark):
    rng = random.Random(4)
    words = ["River", "stone", "İx", "straße", "été", "42", "a", "the", "of", "z9"]
    docs = [(i, "".join(w + rng.choice([" ", ", ", "\n", "\x00", "_", "-"]) for w in rng.choices(words, k=rng.choice([0, 1, 2, 19, 20, 60]))))
            for i in range(300)]
    docs += [(300, None), (301, ""), (302, "... !"), (5, docs[5][1]), (None, docs[3][1]), (303, " ".join(rng.choices(words, k=50_000)))]
    target = ["the river of stone", None, "été 42 a", ""]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, row int, rank string").repartition(5)
    got = importance.importance_draws(table, spark.createDataFrame([(t,) for t in target], "text string"))
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, got.collect())) == expected(docs, target)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(i, "one two three " * 10) for i in range(40)], "doc_id long, text string")
    assert importance.importance_draws(docs.limit(0), docs).count() == 0
    got = importance.importance_draws(docs, docs.limit(0)).where("rank IS NOT NULL").collect()
    assert sorted(r["rank"] for r in got) == [1, 2]
