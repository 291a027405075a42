"""Removing lines that many documents share.

Line digests are range-partitioned and sorted by digest, then document, then
position. A pass over each partition streams the occurrences of a line and
decides which go; a line that fills several partitions is settled by a few
witness rows of each. The result is a compressed bitmap for each document.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import stored
from tessera.sources.tables import read_table

BLANKS = b" \t\n\x0b\x0c\r"
NO_ID = -(2**63)  # stands for a null doc_id, which counts as the smallest


def _keyed(docs: DataFrame) -> DataFrame:
    """``doc`` and ``text_hash`` tell a document's text apart, also where ids repeat."""
    return docs.select("*", F.coalesce("doc_id", F.lit(NO_ID)).alias("_doc"), F.xxhash64("text").alias("_text_hash"))


def line_digests(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    """A row for every line whose key has at least ``shortest`` characters."""
    for batch in batches:
        digests, lines, counts = [], [], []
        for text in batch.column("text").cast(pa.binary()).to_pylist():
            before = len(digests)
            for i, line in enumerate((text or b"").lower().split(b"\n")):  # bytes.lower() changes A-Z only
                key = line.strip(BLANKS)
                if len(key) >= shortest and (len(key) >= 4 * shortest or len(key.decode()) >= shortest):
                    digests.append(xxhash.xxh3_128_digest(key))
                    lines.append(i)
            counts.append(len(digests) - before)
        row = np.repeat(np.arange(batch.num_rows), counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(digests, pa.binary()), batch.column("_doc").take(pa.array(row)),
             batch.column("_text_hash").take(pa.array(row)), pa.array(lines, pa.int32())],
            ["key", "doc", "text_hash", "line"])


def shared_lines(batches: Iterator[pa.RecordBatch], documents: int) -> Iterator[pa.RecordBatch]:
    """Lines to drop, from rows sorted by key, then by document from the largest.

    The partition's first key may have begun in an earlier partition, and its
    last key may go on in the next. Where that leaves a line open, it is
    returned with its key. For both keys, ``witness`` rows name up to
    ``documents`` documents that hold them.
    """
    key, doc, holders, waiting, opening = None, None, [], [], False

    def rows(found: list[tuple], witness: bool = False) -> pa.RecordBatch:
        keys, docs, hashes, lines = zip(*found) if found else ((), (), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.binary()), pa.array(docs, pa.int64()), pa.array(hashes, pa.int64()),
             pa.array(lines, pa.int32()), pa.array([witness] * len(found), pa.bool_())],
            ["key", "doc", "text_hash", "line", "witness"])

    for batch in batches:
        found = []
        for k, d, text_hash, line in zip(*(batch.column(c).to_pylist() for c in ("key", "doc", "text_hash", "line"))):
            if k != key:
                if opening:
                    yield rows([(key, holder, None, None) for holder in holders], witness=True)
                opening = key is None
                key, doc, holders, waiting = k, d, [d], []
            elif d != doc:
                doc = d
                if len(holders) < documents:
                    holders.append(d)
            if opening:
                found.append((k, d, text_hash, line))
            elif len(holders) == documents:
                found += waiting
                waiting = []
                found.append((None, d, text_hash, line))
            elif len(holders) > 1:
                waiting.append((None, d, text_hash, line))
        yield rows(found)
    if key is not None:
        yield rows([(key, *row[1:]) for row in waiting])
        yield rows([(key, holder, None, None) for holder in holders], witness=True)


def bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A compressed bit for each line, up to the byte of the last dropped one: 1 keeps the line."""
    for batch in batches:
        keep = []
        for dropped in batch.column("dropped").to_pylist():
            bits = np.ones(max(dropped) // 8 * 8 + 8, np.uint8)
            bits[dropped] = 0
            keep.append(zlib.compress(np.packbits(bits).tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("text_hash"), pa.array(keep, pa.binary())],
                                         ["doc", "text_hash", "keep"])


def keep_bitmaps(docs: DataFrame, shortest: int = 20, documents: int = 3) -> DataFrame:
    """Which lines stay, for each document that loses some.

    A line's key is the line without white space at both ends and with A-Z in
    lower case. A key of at least ``shortest`` characters that at least
    ``documents`` documents hold stays only in the largest doc_id; all its
    lines there stay. Rows with the same doc_id are one document; a null
    doc_id is the smallest. Columns: doc and text_hash (whose text it is),
    keep (see ``bitmaps``; what lies behind the last bit stays).
    """
    lines = _keyed(docs.select("doc_id", "text")).mapInArrow(
        lambda it: line_digests(it, shortest), "key binary, doc long, text_hash long, line int")
    order = [F.col("key"), F.col("doc").desc(), F.col("text_hash"), F.col("line")]
    found = stored(lines.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        lambda it: shared_lines(it, documents),
        "key binary, doc long, text_hash long, line int, witness boolean"), "shared-lines")
    # two keys a partition at most, with a few witnesses each
    split = (found.where("witness").groupBy("key").agg(F.max("doc").alias("stays"), F.count_distinct("doc").alias("n"))
             .where(F.col("n") >= documents).select("key", "stays"))
    open_lines = found.where("NOT witness AND key IS NOT NULL").join(F.broadcast(split), "key").where("doc != stays")
    dropped = found.where("NOT witness AND key IS NULL").select("doc", "text_hash", "line").unionByName(
        open_lines.select("doc", "text_hash", "line"))
    return (dropped.groupBy("doc", "text_hash").agg(F.collect_set("line").alias("dropped"))
            .mapInArrow(bitmaps, "doc long, text_hash long, keep binary"))


def kept_lines(text: str | None, keep: bytes | None) -> tuple[list[str], int]:
    """The lines that stay, and the number of lines before."""
    lines = (text or "").split("\n")
    if keep is None:
        return lines, len(lines)
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
    drop = set(np.flatnonzero(bits == 0).tolist())
    return [line for i, line in enumerate(lines) if i not in drop], len(lines)


def _with_bitmaps(docs: DataFrame, **options) -> DataFrame:
    keyed = _keyed(docs)
    keep = keep_bitmaps(docs, **options)
    return (keyed.join(keep.select(F.col("doc").alias("_doc"), F.col("text_hash").alias("_text_hash"),
                                   F.col("keep").alias("_keep")), ["_doc", "_text_hash"], "left")
            .drop("_doc", "_text_hash"))


def line_dedup_report(docs: DataFrame, **options) -> DataFrame:
    """doc_id, n_lines (before), n_dropped and kept_sha256 (of the remaining
    lines, joined by a line feed) of every document. A null or empty text is
    one empty line; repeated rows are reported alike."""
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, dropped, digest = [], [], []
            for text, keep in zip(batch.column("text").to_pylist(), batch.column("_keep").to_pylist()):
                lines, before = kept_lines(text, keep)
                n.append(before)
                dropped.append(before - len(lines))
                digest.append(hashlib.sha256("\n".join(lines).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()),
                                              pa.array(dropped, pa.int64()), pa.array(digest, pa.string())],
                                             ["doc_id", "n_lines", "n_dropped", "kept_sha256"])

    return _with_bitmaps(docs.select("doc_id", "text"), **options).mapInArrow(
        report, "doc_id long, n_lines long, n_dropped long, kept_sha256 string")


def line_dedup_report_job(spark: SparkSession, root: str) -> DataFrame:
    return line_dedup_report(read_table(spark, root, "documents"))


def without_shared_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with the dropped lines taken out of ``text``; other texts, and
    columns of any name, stay as they are. A null text stays null, and repeated rows lose the same lines."""
    names = docs.columns
    at = names.index("text")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = [text if keep is None else "\n".join(kept_lines(text, keep)[0])
                   for text, keep in zip(batch.column("text").to_pylist(), batch.column("_keep").to_pylist())]
            columns = batch.columns[:-1]
            columns[at] = pa.array(new, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    # numbered, as a column may have the name of one that is added meanwhile
    numbered = docs.toDF(*(c if c in ("doc_id", "text") else f"column{i}" for i, c in enumerate(names)))
    return _with_bitmaps(numbered, **options).mapInArrow(texts, docs.schema)
