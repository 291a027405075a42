"""Removing passages that repeat across a corpus.

Every run of several consecutive sentences is hashed and joined globally.
Sentences that any repeated run covers go, except where the run stands first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import stored
from tessera.llm.words import Words, chunks
from tessera.sources.tables import read_table

NO_ID = -(2**63)  # stands for a null doc_id, which comes first


def sentences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each sentence (one more entry closes the last), and
    each text's first sentence (likewise). A sentence ends with a word that ends in
    ``.``, ``!`` or ``?``, before a line feed, or with the text."""
    n = len(words.hash)
    if not n:
        return np.zeros(1, np.int64), np.zeros(len(words.first), np.int64)
    feeds = np.concatenate([[0], np.cumsum(words.data == 10)])
    ends = np.isin(words.data[words.end - 1], list(b".!?"))
    ends[:-1] |= feeds[words.start[1:]] > feeds[words.end[:-1]]
    ends[words.first[1:][words.first[1:] > 0] - 1] = True
    first = np.concatenate([[0], np.flatnonzero(ends) + 1])
    return first, np.searchsorted(first, words.first)


def runs(words: Words, length: int, least: int, enough: int) -> tuple[np.ndarray, ...]:
    """The runs from each sentence on and up to each sentence: (hash, text, first
    sentence in the text, sentences). A run is the shortest of ``length``
    sentences and ``least`` words, or of ``enough`` words. Those up to a
    sentence reach the end of a repeated passage where none from a sentence on does."""
    first, text_first = sentences(words)
    n = len(first) - 1
    text = np.repeat(np.arange(len(text_first) - 1), np.diff(text_first))
    each = np.arange(n)
    end = np.minimum(np.maximum(each + length, np.searchsorted(first, first[:-1] + least)),
                     np.searchsorted(first, first[:-1] + enough))
    begin = np.maximum(np.minimum(each + 1 - length, np.searchsorted(first, first[1:] - least, "right") - 1),
                       np.searchsorted(first, first[1:] - enough, "right") - 1)
    onward = end <= text_first[1:][text]
    # a run that is also the shortest from its first sentence on is there already
    upward = (begin >= text_first[:-1][text]) & (end[np.maximum(begin, 0)] != each + 1)
    begin, end = np.concatenate([each[onward], begin[upward]]), np.concatenate([end[onward], each[upward] + 1])
    text = np.concatenate([text[onward], text[upward]])
    return words.run_hashes(first[begin], first[end]), text, begin - text_first[text], end - begin


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("*", F.coalesce("doc_id", F.lit(NO_ID)).alias("_doc"), F.xxhash64("text").alias("_text_hash"))


def repeated_runs(docs: DataFrame, length: int = 2, least: int = 25, enough: int = 50) -> DataFrame:
    """Runs of sentences to remove: doc, text_hash, sentence, size, first_doc (where the run stays)."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, _, words in chunks(batch.column("text")):
                h, text, sentence, size = runs(words, length, least, enough)
                row = pa.array(text + lo)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(h.view(np.int64)), batch.column("_doc").take(row), batch.column("_text_hash").take(row),
                     pa.array(sentence, pa.int32()), pa.array(size, pa.int32())],
                    ["run", "doc", "text_hash", "sentence", "size"])

    found = stored(_keyed(docs.select("doc_id", "text")).mapInArrow(
        find, "run long, doc long, text_hash long, sentence int, size int"), "runs")
    place = F.struct("doc", "text_hash", "sentence")
    # written, as a join that aggregates one side is not split where a run is very frequent
    first = stored(found.groupBy("run").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first")).where("n > 1"), "firsts")
    return (found.join(first, "run").where(place != F.col("first"))
            .select("doc", "text_hash", "sentence", "size", F.col("first.doc").alias("first_doc")))


def without_repeated_passages(docs: DataFrame, length: int = 2, least: int = 25, enough: int = 50) -> DataFrame:
    """The documents that lose sentences.

    A run is at least ``length`` sentences and ``least`` words, or fewer
    sentences that have ``enough`` words. It stays where it comes first by
    doc_id (null: before all others) and position, and the sentences of its
    other occurrences are removed, within a document too. Rows with the same doc_id and text are treated alike.
    Null, empty and short texts hold no run.

    Columns: doc_id, n_sentences, n_removed, removed (spans of characters in
    the old text), first_docs (where the removed runs stay), text (what is left).
    """
    removed = (repeated_runs(docs, length, least, enough).groupBy("doc", "text_hash")
               .agg(F.collect_set(F.struct("sentence", "size")).alias("_runs"),
                    F.collect_set(F.when(F.col("first_doc") != NO_ID, F.col("first_doc"))).alias("first_docs")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            covered = batch.column("_runs").to_pylist()
            for lo, hi, words in chunks(batch.column("text")):
                first, text_first = sentences(words)
                count, gone, spans, left = [], [], [], []
                for i in range(hi - lo):
                    a, b = text_first[i], text_first[i + 1]
                    drop = np.zeros(b - a + 2, bool)
                    for run in covered[lo + i]:
                        drop[run["sentence"] + 1:run["sentence"] + run["size"] + 1] = True
                    data = words.data[words.offset[i]:words.offset[i + 1]]
                    edges = np.append(words.start[first[a:b]] - words.offset[i], len(data))
                    change = np.flatnonzero(drop[1:] != drop[:-1]).reshape(-1, 2)
                    bounds = edges[change]
                    keep = np.ones(len(data), bool)
                    for x, y in bounds:
                        keep[x:y] = False
                    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                    count.append(b - a)
                    gone.append(int(drop.sum()))
                    spans.append([{"start": int(x), "end": int(y)} for x, y in characters[bounds]])
                    left.append(data[keep].tobytes().decode())
                part = slice(lo, hi)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[part], pa.array(count, pa.int32()), pa.array(gone, pa.int32()),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                     batch.column("first_docs")[part], pa.array(left, pa.string())],
                    ["doc_id", "n_sentences", "n_removed", "removed", "first_docs", "text"])

    keyed = _keyed(docs.select("doc_id", "text"))
    return (keyed.join(removed, (F.col("doc") == F.col("_doc")) & (F.col("text_hash") == F.col("_text_hash")))
            .select("doc_id", "text", "_runs", "first_docs")
            .mapInArrow(cut, "doc_id long, n_sentences int, n_removed int, removed array<struct<start:int,end:int>>,"
                             " first_docs array<long>, text string"))


def without_repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    return without_repeated_passages(read_table(spark, root, "documents"))
