"""Near-duplicate texts by SimHash fingerprints that differ in a few bits.

A fingerprint is embedded by the number of ones in each of its 32 two-bit
segments. The Manhattan distance of two such vectors is never above the
number of differing bits, so a range join under that distance loses no link.
The join runs on a grid: the segments are divided into parts, and as each
differing part costs at least one unit of distance, near vectors agree in all
but a few parts. Their cells are the counts of the parts that may agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.session import stored
from tessera.llm.tiles import in_tiles, roots, whole_tiles
from tessera.operators.graph import connected_components
from tessera.sources.tables import read_table

LOW_BITS = 0x5555555555555555  # the lower bit of each segment
SEGMENTS = 32
SLAB = 1 << 16  # hashes whose bits are counted at once
TILE = 2048


def shingle_hashes(text: str | None, n: int, seed: int) -> list[int]:
    """XXH64 of every run of ``n`` words, of all words if there are fewer. Words
    are separated by ASCII white space, A-Z count as a-z."""
    words = (text or "").encode().lower().split()
    joined = b" ".join(words)
    end = list(accumulate(map(len, words), lambda at, size: at + 1 + size))
    begin = [0, *(e + 1 for e in end)]
    return [xxh64_intdigest(joined[b:e], seed) for b, e in zip(begin, end[n - 1:] or end[-1:])]


def simhash(hashes: list[int]) -> int:
    """The bits that are set in over half of ``hashes``; zero without any."""
    ones = np.zeros(64, np.int64)
    for lo in range(0, len(hashes), SLAB):
        slab = np.array(hashes[lo:lo + SLAB], "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(slab, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], n: int, seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [simhash(shingle_hashes(text.as_py(), n, seed)) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "print"])


def segment_counts(fingerprint: Column) -> Column:
    """The ones of each segment in unary (00, 01, 11), so that the Manhattan
    distance of two vectors is the number of bits in which they differ here."""
    upper = F.shiftrightunsigned(fingerprint, 1)
    some = fingerprint.bitwiseOR(upper).bitwiseAND(F.lit(LOW_BITS))
    both = fingerprint.bitwiseAND(upper).bitwiseAND(F.lit(LOW_BITS))
    return some.bitwiseOR(F.shiftleft(both, 1))


def grid_masks(distance: int, parts: int) -> list[int]:
    """For each choice of ``parts - distance`` parts, the bits of their segments."""
    if not distance < parts <= SEGMENTS:
        raise ValueError(f"parts must lie above the distance of {distance} and be {SEGMENTS} at most")
    of_part = [sum(3 << 2 * s for s in range(p, SEGMENTS, parts)) for p in range(parts)]
    masks = [reduce(int.__or__, chosen) for chosen in combinations(of_part, parts - distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(table: pa.Table, distance: int) -> pa.RecordBatch:
    """Links (src, dst) that connect the fingerprints of each tile that differ in at most ``distance`` bits."""
    tile = table.column("tile").to_numpy()
    prints, counts = (table.column(c).to_numpy().view(np.uint64) for c in ("print", "counts"))
    found, gap = [np.empty((2, 0), int)], 1
    left = np.flatnonzero(tile[1:] == tile[:-1])
    while len(left):  # all pairs of a tile, by the distance between their rows
        near = left[np.bitwise_count(counts[left] ^ counts[left + gap]) <= distance]
        near = near[np.bitwise_count(prints[near] ^ prints[near + gap]) <= distance]
        found.append(np.stack([near, near + gap]))
        gap += 1
        left = left[left + gap < len(tile)]
        left = left[tile[left] == tile[left + gap]]
    root = roots(len(tile), *np.concatenate(found, axis=1))
    linked = root != np.arange(len(tile))
    ends = [pa.array(prints[rows].view(np.int64)) for rows in (linked, root[linked])]
    return pa.RecordBatch.from_arrays(ends, ["src", "dst"])


def simhash_components(docs: DataFrame, n: int = 4, distance: int = 4, seed: int = 42, parts: int = 6) -> DataFrame:
    """Fingerprint and component of every document.

    Columns: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest doc_id that chains of fingerprints with at
    most ``distance`` differing bits connect the document with, its own included.

    Texts without words, null and empty ones included, have fingerprint zero
    and link like any other. A repeated row appears as often as in ``docs``; a
    null doc_id belongs to its component but names none unless all are null.
    An empty table gives no rows.

    Equal fingerprints are compared once. ``parts`` sets the grid: more parts
    make smaller cells at the price of more rows a fingerprint (15 with 6, 35
    with 7), which pays from some hundred million different fingerprints on.
    """
    rows = stored(docs.select("doc_id", "text").mapInArrow(
        lambda batches: _fingerprints(batches, n, seed), "doc_id long, print long"), "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first_doc"))
                    .withColumn("counts", segment_counts(F.col("print"))), "prints")

    cells = F.array(*[F.struct(F.lit(i).alias("part"), F.col("counts").bitwiseAND(F.lit(mask)).alias("at"))
                      for i, mask in enumerate(grid_masks(distance, parts))])
    dealt = prints.select("print", "counts", F.explode(cells).alias("cell")).select("print", "counts", "cell.*")
    shared = dealt.groupBy("part", "at").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    crowded = (dealt.join(shared, ["part", "at"])
               .withColumn("cell", F.xxhash64("part", "at")))
    links = stored(in_tiles(crowded, "cell", "print", "size", TILE).select("tile", "print", "counts")
                   .mapInArrow(lambda batches: whole_tiles(batches, lambda t: near_links(t, distance)),
                               "src long, dst long").distinct(), "links")

    linked = connected_components(links.select(F.col("src").alias("id")).unionByName(links.select(F.col("dst").alias("id"))),
                                  links).withColumnRenamed("id", "print")
    labelled = stored(prints.join(linked, "print", "left")
                      .select("print", "first_doc", F.coalesce("component", "print").alias("component")), "labelled")
    names = labelled.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = stored(labelled.join(names, "component").select("print", "component_id"), "named")
    return rows.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                                            "component_id")


def simhash_components_job(spark: SparkSession, root: str) -> DataFrame:
    return simhash_components(read_table(spark, root, "documents"))
