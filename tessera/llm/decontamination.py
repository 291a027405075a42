"""Finding benchmark passages, also reworded ones, in training documents.

Latent semantic retrieval: a distributed randomised SVD of the benchmark's
TF-IDF passages gives a space of far fewer directions than passages, in which
windows of every document are compared with them. Candidates are confirmed by
the longest common subsequence of words; a reworded passage must also contain
the item's answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import stored
from tessera.llm.words import MARKS, chunks, words_of
from tessera.sources.tables import read_table

FEATURES = 1 << 16  # words share a feature by hash
RANK = 512  # directions of a latent space, at most
SLOTS = 2048  # words share a slot when a window's words are counted
PASSAGE, WINDOW, STRIDE = 48, 64, 16  # words
ONES = np.ones((1, WINDOW), np.float32)  # its products are sums, faster than numpy's own
ITEMS = 5000  # benchmark items that share a latent space and are searched for at a time


def _features(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(FEATURES - 1)).astype(np.int64)


def feature_weights(docs: DataFrame) -> np.ndarray:
    """Weight of each feature: the squared logarithm of its inverse frequency in
    all texts. Their number is fixed."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for _, _, words in chunks(batch.column("text"), MARKS):
                seen += np.bincount(_features(words.hash), minlength=FEATURES)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["feature", "n"])

    counts = np.zeros(FEATURES)
    for row in docs.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).collect():
        counts[row["feature"]] = row["n"]
    return np.log((counts.sum() + FEATURES) / (counts + 1)).astype(np.float32) ** 2


def _passages(text: str | None) -> list[np.ndarray]:
    """Features of each piece of at most ``PASSAGE`` words of a benchmark item."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    found = _features(words_of(data, np.array([0, len(data)]), MARKS).hash)
    pieces = max(1, -(-len(found) // PASSAGE))
    return [p for p in np.array_split(found, pieces) if len(p)]


def tfidf_passages(items: DataFrame, weights: np.ndarray) -> DataFrame:
    """A sparse unit vector for each passage: item (its ``number``), words (their features in
    order), feature, value. Items without words have none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for number, text in zip(batch.column("number").to_pylist(), batch.column("text").to_pylist()):
                for words in _passages(text):
                    feature, n = np.unique(words, return_counts=True)
                    rows.append((number, words, feature, _unit(weights[feature][None] * n)[0].astype(np.float32)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
                    (pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.float32())))],
                ["item", "words", "feature", "value"])

    return items.select("number", "text").mapInArrow(
        run, "item long, words array<int>, feature array<int>, value array<float>")


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """At most 1024 passages at a time, the features they use, and their matrix over these."""
    for batch in batches:
        for lo in range(0, batch.num_rows, 1024):
            part = batch.slice(lo, 1024)
            feature, value = (part.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("feature", "value"))
            used, column = np.unique(feature, return_inverse=True)
            matrix = np.zeros((part.num_rows, len(used)), np.float32)
            size = part.column("feature").value_lengths().to_numpy(zero_copy_only=False)
            matrix[np.repeat(np.arange(part.num_rows), size), column] = value
            yield part, used, matrix


def _whitening(rows: np.ndarray) -> np.ndarray:
    """Turns ``rows`` into orthonormal columns; directions without weight go."""
    size, vectors = np.linalg.eigh(rows.T.astype(np.float64) @ rows)
    used = size > 1e-6 * size[-1]
    return (vectors[:, used] / np.sqrt(size[used])).astype(np.float32)


def latent_space(passages: DataFrame, rank: int) -> tuple[np.ndarray, np.ndarray, list[tuple[int, list[int]]], np.ndarray]:
    """Randomised SVD of the passages' matrix A, whose rows stay on the executors.

    Random directions G give A'(A G), summed by feature in Spark; its
    orthonormal basis spans nearly all that the strongest ``rank`` directions
    do. In it every direction is scaled to the same weight (the left singular vectors), as
    subjects that many passages share would otherwise hide what tells them apart.
    Returns the features in use, the basis (features x directions), and each
    passage (item, features of its words) with its place in the space.
    """
    signs = np.random.default_rng(3).integers(0, 256, (FEATURES, -(-rank // 8)), np.uint8)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, used, matrix in _matrices(batches):
            random = np.unpackbits(signs[used], axis=1)[:, :rank].astype(np.float32) * 2 - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(used % 64, pa.int32()), pa.array(used, pa.int32()),
                 pa.array([row.tobytes() for row in matrix.T @ (matrix @ random)], pa.binary())], ["part", "feature", "row"])

    def total(table: pa.Table) -> pa.Table:
        used, place = np.unique(table.column("feature").to_numpy(), return_inverse=True)
        sums = np.zeros((len(used), rank), np.float32)
        for i, row in zip(place, table.column("row").to_pylist()):
            sums[i] += np.frombuffer(row, np.float32)
        return pa.table({"feature": pa.array(used, pa.int32()), "row": pa.array([row.tobytes() for row in sums], pa.binary())})

    # one row a feature, of which there is a fixed number
    rows = (passages.mapInArrow(products, "part int, feature int, row binary").groupBy("part")
            .applyInArrow(total, "feature int, row binary").orderBy("feature").collect())
    used = np.array([r["feature"] for r in rows])
    basis = np.frombuffer(b"".join(r["row"] for r in rows), np.float32).reshape(len(used), rank)
    basis = basis @ _whitening(basis)
    shared = passages.sparkSession.sparkContext.broadcast((used, basis))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, near, matrix in _matrices(batches):
            known, directions = shared.value
            latent = matrix @ directions[np.searchsorted(known, near)]
            yield pa.RecordBatch.from_arrays([part.column("item"), part.column("words"),
                                              pa.array([row.tobytes() for row in latent], pa.binary())], ["item", "words", "row"])

    found = passages.mapInArrow(places, "item long, words array<int>, row binary").collect()
    shared.destroy()
    latent = np.frombuffer(b"".join(r["row"] for r in found), np.float32).reshape(len(found), -1)
    scale = _whitening(latent)
    return used, basis @ scale, [(r["item"], r["words"]) for r in found], _unit(latent @ scale)


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, a bit for each element of ``a``."""
    where: dict[int, int] = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i
    every = (1 << len(a)) - 1
    row = every
    for x in b:
        match = row & where.get(x, 0)
        row = (row + match | row - match) & every
    return len(a) - row.bit_count()


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


class Search:
    """Some benchmark items, ready to be looked for in texts."""

    def __init__(self, items: list[tuple[int, int, str, str | None]], passages: DataFrame, weights: np.ndarray,
                 cosine: float, copied: float, reworded: float):
        """``items`` are (number, id, text, answer), ``passages`` their TF-IDF passages, at least one."""
        self.cosine, self.copied, self.reworded = cosine, copied, reworded
        self.ids, self.words, self.answers, place = [], [], [], {}
        for number, item, text, answer in items:
            hashes = self._words(text)
            rarest = hashes[np.argsort(-weights[_features(hashes)], kind="stable")[:max(1, len(hashes) // 4)]]
            place[number] = len(self.ids)
            self.ids.append(item)
            self.words.append(hashes.tolist())
            self.answers.append((set(self._words(answer).tolist()), 1.0) if answer else (set(rarest.tolist()), 0.5))
        n = passages.count()
        used, basis, found, self.latent = latent_space(passages, min(RANK, max(n // 2, min(n - 1, 64), 1)))
        self.row = np.full(FEATURES + 1, len(used), np.int32)  # the last for unknown features
        self.row[used] = np.arange(len(used))
        self.weighted = np.append(weights[used, None] * basis, np.zeros((1, basis.shape[1]), np.float32), axis=0)
        self.item = np.array([place[number] for number, _ in found])
        self.size = np.array([len(words) for _, words in found])
        self.slots = np.full((len(found), PASSAGE), SLOTS, np.int32)  # the last for no word
        for row, (_, words) in zip(self.slots, found):
            row[:len(words)] = np.array(words) % SLOTS

    @staticmethod
    def _words(text: str | None) -> np.ndarray:
        data = np.frombuffer((text or "").encode(), np.uint8)
        return words_of(data, np.array([0, len(data)]), MARKS).hash

    def candidates(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, window's first word, item) where the cosine reaches the threshold and
        the window has enough of the passage's words."""
        count = np.diff(first)
        steps = -(-count // STRIDE)  # a window is made of steps of STRIDE words
        first_step = np.concatenate([[0], np.cumsum(steps)])
        owner = np.repeat(np.arange(len(count)), steps)
        word = (first[owner] + STRIDE * (np.arange(len(owner)) - first_step[owner]))[:, None] + np.arange(STRIDE)
        feature = np.append(_features(hashes), FEATURES)[np.where(word < first[owner + 1][:, None], word, -1)]
        windows = np.where(count > 0, np.maximum(steps - WINDOW // STRIDE, 0) + 1, 0)
        text = np.repeat(np.arange(len(count)), windows)
        step = first_step[text] + np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
        for part in np.array_split(np.arange(len(text)), len(text) // 1000 + 1):
            if not len(part):
                continue
            lo, stop = step[part[0]], first_step[text[part] + 1]
            near = feature[lo:min(step[part[-1]] + WINDOW // STRIDE, stop[-1])]
            inside = step[part][:, None] + np.arange(WINDOW // STRIDE)
            inside = np.where(inside < stop[:, None], inside - lo, len(near))
            sums = np.zeros((len(near) + 1, self.weighted.shape[1]), np.float32)
            some = max(1, 8192 // self.weighted.shape[1])  # few enough to stay in the processor's cache
            for i in range(0, len(near), some):
                sums[i:i + some][:len(near) - i] = (ONES[:, :STRIDE] @ self.weighted.take(self.row[near[i:i + some]], 0))[:, 0]
            latent = _unit((ONES[:, :WINDOW // STRIDE] @ sums[inside])[:, 0])
            i, passage = np.nonzero(latent @ self.latent.T >= self.cosine)
            slot = np.append(np.where(near < FEATURES, near % SLOTS, SLOTS), np.full((1, STRIDE), SLOTS), axis=0)
            held = np.zeros((len(part), SLOTS + 1), bool)
            held[np.arange(len(part))[:, None], slot[inside].reshape(len(part), -1)] = True
            held[:, SLOTS] = False
            enough = held[i[:, None], self.slots[passage]].sum(axis=1) >= self.reworded * self.size[passage]
            for i, passage in zip(i[enough], passage[enough]):
                yield int(text[part[i]]), int(word[step[part[i]], 0]), int(self.item[passage])

    def confirmed(self, hashes: np.ndarray, lo: int, hi: int, item: int) -> tuple[float, str] | None:
        """Share of the item's words found in order in words lo .. hi - 1, and the kind of match."""
        near = hashes[lo:hi].tolist()
        if sum(map(set(near).__contains__, self.words[item])) < self.reworded * len(self.words[item]):
            return None
        share = common_subsequence(self.words[item], near) / len(self.words[item])
        if share >= self.copied:
            return share, "copy"
        answer, part = self.answers[item]
        if share >= self.reworded and len(answer & set(near)) >= part * len(answer):
            return share, "paraphrase"
        return None

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best: dict[tuple[int, int], tuple[float, str]] = {}
            for row, _, words in chunks(batch.column("text"), MARKS):
                for text, begin, item in set(self.candidates(words.hash, words.first)):
                    size = len(self.words[item])
                    match = self.confirmed(words.hash, max(begin - size, words.first[text]),
                                           min(begin + WINDOW + size, words.first[text + 1]), item)
                    if match:
                        key = (row + text, item)
                        best[key] = max(best.get(key, match), match)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array([k[0] for k in best], pa.int64())),
                 batch.column("_text_hash").take(pa.array([k[0] for k in best], pa.int64())),
                 pa.array([self.ids[k[1]] for k in best], pa.int64()),
                 pa.array([v[0] for v in best.values()], pa.float64()), pa.array([v[1] for v in best.values()], pa.string())],
                ["doc_id", "_text_hash", "item_id", "share", "kind"])


def _matches(docs: DataFrame, benchmark: DataFrame, cosine: float, copied: float, reworded: float) -> DataFrame:
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = stored(benchmark.select("item_id", "text", answer.alias("answer"))
                   .withColumn("number", F.monotonically_increasing_id()), "benchmark")
    weights = feature_weights(docs)
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("_text_hash"))
    schema = "doc_id long, _text_hash long, item_id long, share double, kind string"
    found, after = docs.sparkSession.createDataFrame([], schema), -1
    while True:
        block = items.where(F.col("number") > after).orderBy("number").limit(ITEMS).collect()
        if not block:
            return found
        first, after = block[0]["number"], block[-1]["number"]
        passages = stored(tfidf_passages(items.where(F.col("number").between(first, after)), weights), "passages")
        if passages.isEmpty():
            continue
        search = Search([(r["number"], r["item_id"], r["text"], r["answer"]) for r in block], passages, weights,
                        cosine, copied, reworded)
        shared = docs.sparkSession.sparkContext.broadcast(search)
        # written, so that one block of items at a time is on the executors
        found = found.unionByName(stored(keyed.mapInArrow(lambda it: shared.value.run(it), schema), "matches"))
        shared.destroy()


def contaminated(docs: DataFrame, benchmark: DataFrame, cosine: float = 0.3, copied: float = 0.7,
                 reworded: float = 0.5) -> DataFrame:
    """Documents that contain a benchmark item, one row for each document and item.

    Words are compared without case and punctuation. A window of a document
    is a candidate when its cosine with a passage is at least ``cosine`` and it
    has ``reworded`` of the passage's words. It is
    a ``copy`` when ``copied`` of the item's words occur there in order, and a
    ``paraphrase`` when ``reworded`` of them do and the answer is there: all
    words of column ``answer`` where the benchmark has one, else half of the
    item's rarest quarter. All documents are searched for every item, in
    blocks of ``ITEMS`` items. Null and blank texts and items match nothing; repeated rows match alike.

    Columns: doc_id, item_id, share (of the item's words), kind.
    """
    return _matches(docs, benchmark, cosine, copied, reworded).drop("_text_hash")


def contaminated_job(spark: SparkSession, root: str) -> DataFrame:
    return contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def without_contamination(docs: DataFrame, benchmark: DataFrame, **thresholds: float) -> DataFrame:
    """``docs`` without the documents in which a benchmark item was found. Null
    and blank texts stay; repeated rows stay or go together."""
    options = {"cosine": 0.3, "copied": 0.7, "reworded": 0.5} | thresholds
    found = stored(_matches(docs, benchmark, **options).select(
        F.col("doc_id").alias("_doc"), F.col("_text_hash").alias("_hash")).distinct(), "contaminated")
    same = docs["doc_id"].eqNullSafe(found["_doc"]) & (F.xxhash64(docs["text"]) == found["_hash"])
    return docs.join(found, same, "left_anti")
