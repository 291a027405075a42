"""All stages of the corpus pipeline, one behind the other, over a small table."""

from __future__ import annotations

import os
import random

import tiktoken

import corpus_pipeline
from tessera.llm import byte_bpe

COMMON = "the of and to in is that for it with".split()


def prose(rng: random.Random, words: int) -> str:
    """Invented words with English stop words among them."""
    return " ".join(rng.choice(COMMON) if rng.random() < 0.3 else "".join(rng.choices("abcdeghlmnorst", k=rng.randint(3, 8)))
                    for _ in range(words)) + "."


def test_every_stage_takes_effect_and_clean_texts_stay(spark, tmp_path):
    rng = random.Random(17)
    clean = {i: "\n".join(prose(rng, 30) for _ in range(4)) for i in range(20)}
    shared = "This made-up licence line is part of several documents"
    item = prose(rng, 40)
    near = prose(rng, 200)
    texts = clean | {
        30: f"{clean[0]} {item} {clean[1]}",  # holds a benchmark item
        31: near, 32: near.replace(near.split()[50], "changed", 1), 33: near,
        34: "too short", 35: None, 36: "", 37: "again and again " * 40,
        **{40 + k: f"{prose(rng, 80)}\n{shared}" for k in range(4)}}
    # other columns have names that stages use as well
    columns = "doc_id long, text string, n_chars long, _doc long, _text_hash string, _keep int, _key string, ids int, starts int, _hash int, line int"
    rows = [(i, t, len(t or ""), -i, "x", 1, "y", 2, 3, 4, 5) for i, t in texts.items()]
    spark.createDataFrame([*rows, rows[3]], columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, prose(rng, 25))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    got = corpus_pipeline.run(spark, str(tmp_path))
    assert got.columns == [c.split()[0] for c in columns.split(", ") if c.split()[0] not in ("text", "ids", "starts")] + ["ids", "starts"]
    ranks = byte_bpe.read_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    decoder = tiktoken.Encoding("ranks", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    left = [(r.doc_id, decoder.decode(list(r.ids)), r._doc) for r in got.collect()]
    expected = clean | {31: near} | {40 + k: texts[40 + k].removesuffix(f"\n{shared}") for k in range(3)} | {43: texts[43]}
    assert sorted(left) == sorted((i, t, -i) for i, t in expected.items())
