"""Comparing all members of a group with one another, in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_tiles(members: DataFrame, group: str, member: str, size: str, most: int) -> DataFrame:
    """Rows of ``members`` dealt so that any two members of a group meet in one tile.

    A group of up to ``most`` members (their number is in column ``size``) is
    one tile. A larger one is cut into blocks of about ``most`` members by a
    hash of ``member``, and each pair of blocks is a tile. Added columns:
    ``tile``, and ``side`` (0 or 1 for the two blocks; null within one block).
    Rows of a tile lie in one partition, one behind the other.
    """
    blocks = F.ceil(F.col(size) / most)
    block = F.pmod(F.xxhash64(member, F.lit(1)), blocks)
    pairs = F.expr("transform(sequence(0L, _blocks - 1), o -> struct(least(_block, o) AS lo, greatest(_block, o) AS hi))")
    dealt = (members.withColumn("_blocks", blocks.cast("long")).withColumn("_block", block.cast("long"))
             .withColumn("_pair", F.explode(pairs))
             .withColumn("tile", F.xxhash64(group, "_pair.lo", "_pair.hi"))
             .withColumn("side", F.when(F.col("_pair.lo") != F.col("_pair.hi"),
                                        (F.col("_block") == F.col("_pair.hi")).cast("int")))
             .drop("_blocks", "_block", "_pair"))
    return dealt.repartition("tile").sortWithinPartitions("tile")


def whole_tiles(batches: Iterator[pa.RecordBatch],
                work: Callable[[pa.Table], pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``work`` on runs of complete tiles from batches sorted by ``tile``."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        tile = batch.column("tile").to_numpy()
        cut = int(np.flatnonzero(tile == tile[-1])[0])
        if rest and rest[-1].column("tile")[-1].as_py() != tile[0] or cut:
            done = [*rest, batch.slice(0, cut)]
            rest = []
            yield work(pa.Table.from_batches(done).combine_chunks())
        rest.append(batch.slice(cut))
    if rest:
        yield work(pa.Table.from_batches(rest).combine_chunks())


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For 0 .. n - 1, the smallest index that the links a[k]-b[k] connect it with."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new
