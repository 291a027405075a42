"""Near-duplicate texts: a similarity join on word n-grams.

Texts are similar when the Jaccard index of their sets of five-word runs is
at least 0.8. MinHash bands propose pairs. Within a band's group, MinHash
values are compared a few at a time, and a pair is dropped as soon as the
posterior probability that it reaches the threshold falls below a tolerance
(Satuluri and Parthasarathy, "Bayesian locality sensitive hashing", 2012).
The rest is verified on the texts themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import stored
from tessera.llm.tiles import in_tiles, roots, whole_tiles
from tessera.llm.words import Words, chunks, mixed
from tessera.operators.graph import connected_components
from tessera.sources.tables import read_table

BANDS, ROWS = 24, 4
STEP = 16
SKETCH_TILE = 1024
TEXT_TILE = 512


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words, and where each text's runs begin.
    A text of fewer words is one run; one without words has none."""
    count = np.diff(words.first)
    runs = np.where(count > 0, np.maximum(count - n + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(runs)])
    begin = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], runs)
    end = np.minimum(begin + n, np.repeat(words.first[1:], runs))
    return words.run_hashes(begin, end), first


def sketches(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """MinHash values of each text (a byte each) and its band keys."""
    rng = np.random.default_rng(12)
    factor = rng.integers(0, 2**31, BANDS * ROWS).astype(np.uint32) * np.uint32(2) + np.uint32(1)
    shift = rng.integers(0, 2**32, BANDS * ROWS, dtype=np.uint64).astype(np.uint32)
    for batch in batches:
        sketch, keys = [None] * batch.num_rows, [None] * batch.num_rows
        for lo, _, words in chunks(batch.column("text")):
            h, first = shingles(words, n)
            rows = np.flatnonzero(np.diff(first))
            if not len(rows):
                continue
            low = h.astype(np.uint32)
            least = np.stack([np.minimum.reduceat(low * f + s, first[rows]) for f, s in zip(factor, shift)], axis=1)
            band = np.zeros((len(rows), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
            for k in range(ROWS):
                band = mixed(band * np.uint64(0x165667B19E3779F9) + least[:, k::ROWS])
            values = (mixed(least.astype(np.uint64)) & np.uint64(255)).astype(np.uint8)
            for r, v, b in zip(rows + lo, values, band.view(np.int64)):
                sketch[r], keys[r] = v.tobytes(), b
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(sketch, pa.binary()),
             pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "text_key", "sketch", "bands"])


def fewest_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """For 16, 32, ... compared values: the fewest matches with which the
    similarity still reaches ``threshold`` with probability ``tolerance``.
    The prior is uniform; unequal values agree in their byte once in 256."""
    grid = (np.arange(4000) + 0.5) / 4000
    match = grid + (1 - grid) / 256
    out = {}
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        for m in range(n + 1):
            weight = m * np.log(match) + (n - m) * np.log1p(-match)
            weight = np.exp(weight - weight.max())
            if weight[grid >= threshold].sum() >= tolerance * weight.sum():
                out[n] = m
                break
    return out


def likely_links(table: pa.Table, fewest: dict[int, int]) -> pa.RecordBatch:
    """Links (src, dst) that connect the texts whose sketches stay likely to be similar."""
    tile, node = table.column("tile").to_numpy(), table.column("node").to_numpy()
    sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(tile), -1)
    found, gap = [], 1
    left = np.flatnonzero(tile[1:] == tile[:-1])
    while len(left):  # all pairs of a tile, by the distance between their rows
        pair, matches = left, 0
        for n, least in fewest.items():
            matches = matches + (sketch[pair, n - STEP:n] == sketch[pair + gap, n - STEP:n]).sum(axis=1)
            keep = matches >= least
            pair, matches = pair[keep], matches[keep]
        found.append(np.stack([pair, pair + gap]))
        gap += 1
        left = left[left + gap < len(tile)]
        left = left[tile[left] == tile[left + gap]]
    a, b = np.concatenate(found, axis=1) if found else np.empty((2, 0), int)
    root = roots(len(tile), a, b)
    linked = root != np.arange(len(tile))
    return pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]])], ["src", "dst"])


def verified_links(table: pa.Table, n: int, threshold: float) -> pa.RecordBatch:
    """For each text of a tile: the copies of similar texts, and a text that it is connected with."""
    node, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
    side = table.column("side").to_numpy(zero_copy_only=False)
    tile = table.column("tile").to_numpy()
    own, row = [], []
    for lo, _, words in chunks(table.column("text").combine_chunks()):
        h, first = shingles(words, n)
        for i in range(len(first) - 1):
            own.append(np.unique(h[first[i]:first[i + 1]]))
            row.append(np.full(len(own[-1]), lo + i))
    size = np.array([len(x) for x in own])
    links, root = np.zeros(len(node), np.int64), np.arange(len(node))
    edges = np.flatnonzero(np.concatenate([[True], tile[1:] != tile[:-1], [True]]))
    for lo, hi in zip(edges[:-1], edges[1:]):
        if hi - lo < 2:
            continue
        _, code, often = np.unique(np.concatenate(own[lo:hi]), return_inverse=True, return_counts=True)
        common = often[code] > 1
        rank = np.cumsum(often > 1) - 1
        code, at = rank[code[common]], np.concatenate(row[lo:hi])[common] - lo
        order = np.argsort(code, kind="stable")
        code, at = code[order], at[order]
        both = np.zeros((hi - lo, hi - lo), np.float32)
        for c in range(0, int(code[-1]) + 1 if len(code) else 0, 4096):
            a, b = np.searchsorted(code, [c, c + 4096])
            has = np.zeros((hi - lo, 4096), np.float32)
            has[at[a:b], code[a:b] - c] = 1
            both += has @ has.T
        similar = both >= threshold * (size[lo:hi, None] + size[None, lo:hi] - both) - 1e-6
        np.fill_diagonal(similar, False)
        if not np.isnan(side[lo]):
            similar &= side[lo:hi, None] != side[None, lo:hi]
        links[lo:hi] = similar @ copies[lo:hi]
        root[lo:hi] = lo + roots(hi - lo, *np.nonzero(similar))
    return pa.RecordBatch.from_arrays([pa.array(node), pa.array(node[root]), pa.array(links)], ["src", "dst", "links"])


def _components(links: DataFrame) -> DataFrame:
    ends = links.select(F.col("src").alias("id")).unionByName(links.select(F.col("dst").alias("id")))
    return connected_components(ends, links)


def near_duplicate_classes(docs: DataFrame, n: int = 5, threshold: float = 0.8,
                           tolerance: float = 1e-4) -> DataFrame:
    """The class of every document, and how many other documents it is similar to.

    Columns: ``doc_id``, ``class_id`` (the smallest doc_id that chains of
    similar documents connect it with), ``n_links``. Equal texts are compared
    once and count as similar. A text of fewer than ``n`` words is similar to
    texts of the same words. Null, empty and blank texts are similar to none
    and classes of their own. A repeated row appears as often as in ``docs``;
    a null doc_id counts in its class but names none unless all are null.

    Each distinct text is compared with the others of its band groups, and
    verified within its cluster, in tiles of bounded size; no pair is written.
    """
    return _classified(docs, n, threshold, tolerance).select("doc_id", "class_id", "n_links")


def _text_key() -> Column:
    return F.md5(F.coalesce("text", F.lit(""))).alias("text_key")


def _classified(docs: DataFrame, n: int = 5, threshold: float = 0.8, tolerance: float = 1e-4) -> DataFrame:
    """``near_duplicate_classes`` with the text's digest ``text_key`` and the
    class's number ``component`` (null for a text without words)."""
    source = docs.select("doc_id", "text", _text_key())
    rows = stored(source.mapInArrow(lambda it: sketches(it, n),
                                    "doc_id long, text_key string, sketch binary, bands array<long>"), "sketches")
    texts = stored(rows.where("sketch IS NOT NULL").groupBy("text_key")
                   .agg(F.min("doc_id").alias("first_doc"), F.count(F.lit(1)).alias("copies"),
                        F.first("sketch").alias("sketch"), F.first("bands").alias("bands"))
                   .withColumn("node", F.monotonically_increasing_id()), "texts")

    keys = texts.select("node", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    crowded = keys.join(shared, "band").join(texts.select("node", "sketch"), "node")
    fewest = fewest_matches(threshold, tolerance)
    likely = stored(in_tiles(crowded, "band", "node", "size", SKETCH_TILE).select("tile", "node", "sketch")
                    .mapInArrow(lambda it: whole_tiles(it, lambda t: likely_links(t, fewest)), "src long, dst long")
                    .distinct(), "likely")

    clusters = stored(_components(likely), "clusters")
    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    wanted = (clusters.join(sizes, "component").withColumnRenamed("id", "node")
              .join(texts.select("node", "text_key", "first_doc", "copies"), "node"))
    full = _with_text(wanted, source)
    checked = stored(in_tiles(full, "component", "node", "size", TEXT_TILE)
                     .select("tile", "side", "node", "copies", "text")
                     .mapInArrow(lambda it: whole_tiles(it, lambda t: verified_links(t, n, threshold)),
                                 "src long, dst long, links long"), "checked")
    similar = _components(checked.where("src != dst").select("src", "dst"))
    links = checked.groupBy(F.col("src").alias("node")).agg(F.sum("links").alias("links"))

    labelled = stored(texts.select("node", "text_key", "first_doc", "copies")
                      .join(similar.withColumnRenamed("id", "node"), "node", "left")
                      .join(links, "node", "left")
                      .select("text_key", "first_doc", F.coalesce("component", "node").alias("component"),
                              (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "labelled")
    names = labelled.groupBy("component").agg(F.min("first_doc").alias("class_id"))
    return (rows.select("doc_id", "text_key", F.col("sketch").isNull().alias("blank"))
            .join(labelled.join(names, "component").select("text_key", "component", "class_id", "n_links"), "text_key", "left")
            .select("doc_id", "text_key", "component", F.when(F.col("blank"), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
                    F.when(F.col("blank"), F.lit(0)).otherwise(F.col("n_links")).cast("long").alias("n_links")))


def _with_text(wanted: DataFrame, source: DataFrame) -> DataFrame:
    """``wanted`` with the text of each node, taken from one of its documents."""
    texts = source.select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"), "text")
    return (wanted.join(texts, F.col("first_doc").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_key")))
            .drop("_doc", "_key").dropDuplicates(["node"]))


def near_duplicate_classes_job(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicate_classes(read_table(spark, root, "documents"))


def one_of_each_class(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without the near duplicates: of each class, the row with the
    smallest doc_id stays, null ids last. Texts without words are classes of
    their own. Of rows with the same doc_id and text, one stays."""
    # written first, as a join is not split for a frequent text while an aggregation uses its partitions
    rows = stored(stored(_classified(docs, **options), "classified").groupBy("doc_id", "text_key")
                  .agg(F.first("component").alias("component"), F.count(F.lit(1)).alias("n")), "members")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "n")
    first = rows.where("component IS NOT NULL").groupBy("component").agg(F.min(place).alias("first")).select("first.*")
    kept = stored(first.select("doc_id", "text_key", "n")
                  .unionByName(rows.where("component IS NULL").select("doc_id", "text_key", "n")), "kept")

    def rows_of(chosen: DataFrame) -> DataFrame:
        chosen = chosen.select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"))
        key = F.md5(F.coalesce(docs["text"], F.lit("")))
        return docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["_doc"]) & (key == chosen["_key"]), "left_semi")

    return rows_of(kept.where("n = 1")).unionByName(rows_of(kept.where("n > 1")).dropDuplicates(["doc_id", "text"]))
