"""Token ids in files: fixed-width packed blocks with random access.

A token file is a Parquet file whose rows are blocks. A block holds the ids
of consecutive documents, each id in the fewest bits that the vocabulary
needs, and says where its documents and its first id stand.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.tokens import PieceEncoder, slices
from tessera.session import checkpoint_dir
from tessera.sources.tables import read_table

BLOCK_SCHEMA = ("part int, part_start long, bits int, doc_ids array<long>, n_tokens array<int>, packed binary")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` with ``bits`` bits each, lowest bit first."""
    each = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(each[:, :bits], bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from the one at ``start`` on; only their bytes are touched."""
    first, skip = divmod(start * bits, 8)
    data = np.frombuffer(packed, np.uint8, count=(skip + count * bits + 7) // 8, offset=first)
    each = np.unpackbits(data, bitorder="little")[skip:skip + count * bits].reshape(count, bits)
    whole = np.zeros((count, 32), np.uint8)
    whole[:, :bits] = each
    return np.packbits(whole, axis=1, bitorder="little").view("<u4").ravel()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Writes the ids of every text, each closed by ``end_id``, to the new folder
    ``path`` in ascending order of doc_id (null first; equal ones by text).

    ``tokenizer`` is a tokenizers definition (JSON) that drops white space.
    A null or empty text is ``end_id`` alone. Columns beside doc_id and text are not written.
    """
    top = max(end_id, *(t["id"] for t in json.loads(tokenizer)["added_tokens"]),
              *json.loads(tokenizer)["model"]["vocab"].values())
    bits = int(top).bit_length()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, done = TaskContext.get().partitionId(), 0
        encoder = PieceEncoder(tokenizer, "dropped")
        for batch in batches:
            for lo, texts in slices(batch.column("text")):
                ids, first = encoder.encode(texts)
                ids = np.insert(ids, first[1:], end_id)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([done], pa.int64()), pa.array([bits], pa.int32()),
                     pa.array([batch.column("doc_id").slice(lo, len(texts)).to_pylist()], pa.list_(pa.int64())),
                     pa.array([np.diff(first) + 1], pa.list_(pa.int32())), pa.array([pack(ids, bits)], pa.binary())],
                    ["part", "part_start", "bits", "doc_ids", "n_tokens", "packed"])
                done += len(ids)

    order = [F.col("doc_id"), F.xxhash64("text")]
    (docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path))


def token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of token files with ``start``, the number of ids before each in all files."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    size = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)
    parts = (blocks.groupBy("part").agg(F.max(F.col("part_start") + size).alias("n"))
             .withColumn("before", F.sum("n").over(Window.orderBy("part")) - F.col("n")).drop("n"))
    return (blocks.join(F.broadcast(parts), "part")  # a row for each file written
            .withColumn("start", F.col("before") + F.col("part_start")).drop("before"))


def read_ids(spark: SparkSession, path: str, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start`` of all files on, from the blocks that hold them."""
    blocks = token_blocks(spark, path).withColumn("n", F.aggregate("n_tokens", F.lit(0), lambda a, n: a + n))
    found = blocks.where((F.col("start") < start + count) & (F.col("start") + F.col("n") > start)).orderBy("start")
    out = []
    for b in found.select("start", "n", "bits", "packed").collect():
        lo, hi = max(start, b["start"]), min(start + count, b["start"] + b["n"])
        out.append(unpack(bytes(b["packed"]), b["bits"], lo - b["start"], hi - lo))
    return np.concatenate(out) if out else np.empty(0, np.uint32)


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """What the files hold for each document: doc_id, start (ids of all documents
    before it), n_tokens, ids_crc32 (of its ids as little-endian 32-bit numbers)."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                first = np.cumsum([0, *b["n_tokens"]])
                data = memoryview(unpack(b["packed"], b["bits"], 0, int(first[-1])).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(b["doc_ids"], pa.int64()), pa.array(first[:-1] + b["start"]),
                     pa.array(b["n_tokens"], pa.int64()),
                     pa.array([zlib.crc32(data[4 * i:4 * j]) for i, j in zip(first[:-1], first[1:])], pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (token_blocks(spark, path).select("start", "bits", "doc_ids", "n_tokens", "packed")
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_file_index_job(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Writes the documents to a new folder beside the checkpoints and reads them back.
    ``tokenizers`` is the folder of tokenizer files, by default $TOKENIZER_DIR."""
    with open(f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as file:
        tokenizer = file.read()
    path = f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    write_token_files(read_table(spark, root, "documents"), path, tokenizer, end_id=1)
    return token_file_index(spark, path)
