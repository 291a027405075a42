"""Byte-level BPE: encoding texts by a table of ranks, and decoding the ids."""

from __future__ import annotations

import base64
import hashlib
import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.tokens import PieceEncoder, byte_characters, slices
from tessera.sources.tables import read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token: lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def tokenizer_json(ranks: dict[bytes, int], pattern: str = PATTERN) -> str:
    """A tokenizers definition that merges, in each match of ``pattern``, the
    neighbours whose join has the lowest rank."""
    characters = byte_characters()

    def name(token: bytes) -> str:
        return "".join(characters[b] for b in token)

    merges = [[name(token[:i]), name(token[i:])] for token in sorted(ranks, key=ranks.get)
              for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
    split = {"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Isolated", "invert": False}
    level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False}
    return json.dumps({
        "version": "1.0", "added_tokens": [], "normalizer": None, "post_processor": None, "decoder": None,
        "pre_tokenizer": {"type": "Sequence", "pretokenizers": [split, level]},
        "model": {"type": "BPE", "vocab": {name(t): r for t, r in ranks.items()}, "merges": merges}})


@cache
def token_bytes(tokenizer: str) -> dict[int, bytes]:
    """The bytes of each id, by the reversed table of byte characters."""
    byte = {c: i for i, c in enumerate(byte_characters())}
    return {i: bytes(byte[c] for c in token) for token, i in json.loads(tokenizer)["model"]["vocab"].items()}


def decode(ids: list[int], tokenizer: str) -> bytes:
    """The UTF-8 bytes of ``ids``. A character split over several tokens is
    whole again once their bytes are joined."""
    return b"".join(map(token_bytes(tokenizer).__getitem__, ids))


def token_starts(ids: np.ndarray, tokenizer: str) -> np.ndarray:
    """The character in which each token begins; tokens inside one character share it."""
    table = token_bytes(tokenizer)
    parts = [table[i] for i in ids.tolist()]
    data = np.frombuffer(b"".join(parts), np.uint8)
    begin = np.cumsum([0, *map(len, parts)])[:-1]
    return (np.cumsum((data & 0xC0) != 0x80) - 1)[begin].astype(np.int32)


def encoded(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """``docs`` with ``ids`` and ``starts`` (see ``token_starts``) in place of ``text``
    and of columns that had these names.
    A null or empty text has no tokens. Strings that look like special tokens are ordinary text."""
    tokenizer = tokenizer_json(ranks, pattern)
    others = [c for c in docs.columns if c.lower() not in ("text", "ids", "starts")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(tokenizer, "kept")
        for batch in batches:
            for lo, texts in slices(batch.column("text")):
                ids, first = encoder.encode(texts)
                starts = [token_starts(ids[a:b], tokenizer) for a, b in zip(first[:-1], first[1:])]
                lists = [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(x, pa.int32()))
                         for x in (ids.astype(np.int32), np.concatenate(starts))]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(lo, len(texts)) for c in others), *lists], [*others, "ids", "starts"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(others).schema]
    return docs.select(*others, "text").mapInArrow(run, ", ".join([*fields, "ids array<int>", "starts array<int>"]))


def round_trip_report(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """Encodes and decodes every text: doc_id, n_tokens, and SHA-256 digests of
    the ids (decimal, one space between) and of the decoded bytes. A null text
    is empty; repeated rows are reported alike."""
    tokenizer = tokenizer_json(ranks, pattern)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(tokenizer, "kept")
        number = [str(i) for i in range(max(ranks.values()) + 1)]
        for batch in batches:
            for lo, texts in slices(batch.column("text")):
                ids, first = encoder.encode(texts)
                each = [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(lo, len(texts)), pa.array(np.diff(first)),
                     pa.array([hashlib.sha256(" ".join(map(number.__getitem__, x)).encode()).hexdigest() for x in each]),
                     pa.array([hashlib.sha256(decode(x, tokenizer)).hexdigest() for x in each])],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def round_trip_report_job(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """``tokenizers`` is the folder of tokenizer files, by default $TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return round_trip_report(read_table(spark, root, "documents"), read_ranks(f"{folder}/byte_bpe_50k.tiktoken"))
