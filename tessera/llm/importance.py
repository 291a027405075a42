"""Drawing the documents that resemble a target corpus.

Runs of one to three words are hashed into buckets. A bucket's gain is the log
ratio of its share in the target and in the corpus, a document's weight the sum
of its gains. Adding Gumbel noise to the weights and taking the highest scores
draws without replacement in proportion to importance (Xie et al., "Data
selection for language models via importance resampling", 2023).
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.session import stored
from tessera.llm.tokens import slices
from tessera.sources.tables import read_table

LONGEST = 3  # words in a run
BUCKETS = 10_000
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # ASCII other than digits and lower-case letters


def run_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, 3 words: the bucket of every run, and where each
    text's runs begin (one more entry closes the last).

    Words are numbered by a dictionary. A run is the pair of the run without
    its last word and that word, so each distinct pair takes one CRC step.
    """
    lists = pc.split_pattern_regex(pc.ascii_lower(texts), BETWEEN)
    flat = pc.list_flatten(lists).dictionary_encode()
    spelled = [b" " + word.encode() for word in flat.dictionary.to_pylist()]
    full = np.array([len(word) > 1 for word in spelled], bool)[flat.indices.to_numpy()]
    word = flat.indices.to_numpy()[full].astype(np.int64)
    owner = pc.list_parent_indices(lists).to_numpy()[full]
    begin = np.arange(len(word))
    run, crc = word, np.array([crc32(word[1:]) for word in spelled], np.int64)
    for size in range(1, LONGEST + 1):
        if size > 1:
            last = begin + size - 1
            inside = last < len(word)
            inside[inside] = owner[begin[inside]] == owner[last[inside]]
            begin, last = begin[inside], last[inside]
            pairs = pa.array(run[inside] * len(spelled) + word[last]).dictionary_encode()
            before, after = np.divmod(pairs.dictionary.to_numpy(), max(1, len(spelled)))
            crc = np.fromiter(map(crc32, map(spelled.__getitem__, after.tolist()), crc[before].tolist()), np.int64, len(after))
            run = pairs.indices.to_numpy().astype(np.int64)
        yield (crc % BUCKETS).take(run), np.searchsorted(owner[begin], np.arange(len(texts) + 1))


def _task_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, texts in slices(batch.column("text")):
            for bucket, _ in run_buckets(texts):
                total += np.bincount(bucket, minlength=BUCKETS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of all texts lie in each bucket; a task returns one row a bucket."""
    rows = (texts.select("text").mapInArrow(_task_counts, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())  # at most BUCKETS rows
    counts = np.zeros(BUCKETS, np.int64)
    for row in rows:
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in target and corpus, rounded down."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([floor(1000 * log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weights(batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, features, weight = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
        for lo, texts in slices(batch.column("text")):
            rows = slice(lo, lo + len(texts))
            for size, (bucket, first) in enumerate(run_buckets(texts), 1):
                sums = np.concatenate([[0], np.cumsum(gains.take(bucket))])
                weight[rows] += np.diff(sums[first])
                features[rows] += np.diff(first)
                if size == 1:
                    words[rows] = np.diff(first)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (words, features, weight))],
                                         ["doc_id", "n_words", "n_features", "weight"])


def _ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with their place 1, 2, ... by falling score, then doc_id. They
    are sorted in ranges, and the rows of earlier ranges are added up."""
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("row")]
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("at", F.monotonically_increasing_id()), "placed")
    placed = placed.withColumns({"part": F.shiftright("at", 33), "at": F.col("at").bitwiseAND(F.lit((1 << 33) - 1))})
    before = (placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
              .select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before")))
    return placed.join(F.broadcast(before), "part").withColumn("rank", F.col("before") + F.col("at") + 1)  # a row a task


def importance_draws(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20,
                     seed: int = 42) -> DataFrame:
    """Weight, score and rank of every document for a draw that follows ``target``.

    Columns: ``doc_id``, ``n_features`` (runs of 1 to 3 words), ``weight``,
    ``score`` (weight plus noise fixed by seed and doc_id) and ``rank``: 1, 2,
    ... for the drawn documents, null for the others. Of the documents with at
    least ``least_words`` words, ``percent`` in a hundred are drawn, rounded
    down; equal scores go to the smaller doc_id.

    Both tables need a column ``text``. Words are runs of digits, letters and
    non-ASCII characters; A-Z count as a-z. Null, empty and wordless texts have
    no features and weight 0. Repeated rows take part as often as they occur; a
    null doc_id has the noise of an empty one and comes last among equal
    scores. An empty corpus gives no rows, an empty target counts as even.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    weighed = docs.select("doc_id", "text").mapInArrow(
        lambda batches: _weights(batches, gains), "doc_id long, n_words long, n_features long, weight long")
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8),
                  16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 2.0 ** 32)))
    scored = stored(weighed.withColumns({"score": F.col("weight") + noise, "row": F.monotonically_increasing_id()}), "scores")
    able = scored.where(F.col("n_words") >= least_words)
    drawn = able.count() * percent // 100
    ranks = _ranked(able).select("doc_id", "n_features", "weight", "score",
                                 F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
    rest = scored.where(F.col("n_words") < least_words)
    return ranks.unionByName(rest.select("doc_id", "n_features", "weight", "score", F.lit(None).cast("long").alias("rank")))


def importance_draws_job(spark: SparkSession, root: str) -> DataFrame:
    """The documents that resemble the benchmark's texts, drawn by importance."""
    return importance_draws(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
