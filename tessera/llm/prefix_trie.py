"""The trie of conversation beginnings: what conversations share, and what sharing saves.

Each beginning of a conversation has a digest. A count-min sketch of all
digests proves most of them to occur once: with them, everything behind is the
conversation's own tail, which needs no grouping. Only beginnings that may be
shared are shuffled and counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.session import stored

ROOT = bytes(16)  # digest of the beginning without turns
HASHES = 3  # rows of the sketch
CELLS = 1 << 22  # cells of each row; a bit of each is broadcast, 1.5 MB
HOT = 1000  # a beginning with more than one in HOT of all rows is joined by broadcast
IDS = 4096  # conversation ids that are joined to one piece of text


def turn_chains(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each conversation: conv_id, the digests of its beginnings of
    1, 2, ... turns, and the characters of each turn."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    # the length keeps role and text apart
    key = F.unhex(F.md5(F.concat_ws(":", F.char_length(role).cast("string"), role, text)))
    own = turns.select("conv_id", F.struct("turn", key.alias("key"), F.char_length(text).cast("long").alias("chars")).alias("turn"))
    bare = conversations.select("conv_id", F.lit(None).cast(own.schema["turn"].dataType).alias("turn"))
    return (own.unionByName(bare).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.col("turns.key").alias("keys"), F.col("turns.chars").alias("chars"))
            .mapInArrow(_chained, "conv_id long, digests array<binary>, chars array<long>"))


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = []
        for keys in batch.column("keys").to_pylist():
            last, chain = ROOT, []
            for key in keys:
                last = blake2b(last + key, digest_size=16).digest()
                chain.append(last)
            digests.append(chain)
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(digests, pa.list_(pa.binary())),
                                          batch.column("chars")], ["conv_id", "digests", "chars"])


def _cells(digests: pa.ListArray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """A cell in each row of the sketch (``cells`` wide) for every digest, and where each list begins."""
    flat = b"".join(digests.flatten().to_pylist())
    a, b = np.frombuffer(flat, np.uint64).reshape(-1, 2).T
    first = np.concatenate([[0], np.cumsum(digests.value_lengths().to_numpy())])
    row = [(a + np.uint64(k) * b) % np.uint64(cells) + np.uint64(k * cells) for k in range(HASHES)]
    return np.stack(row).astype(np.int64), first


def _cell_counts(batches: Iterator[pa.RecordBatch], cells: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cell, n = np.unique(_cells(batch.column("digests"), cells)[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(n)], ["cell", "n"])


def crowded_cells(chains: DataFrame, cells: int) -> np.ndarray:
    """The count-min sketch of all digests, as far as it matters: a bit for each
    cell that counted more than one, packed in bytes."""
    counts = (chains.select("digests").mapInArrow(lambda batches: _cell_counts(batches, cells), "cell long, n long")
              .groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1"))
    words = (counts.groupBy(F.shiftright("cell", 5).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, CAST(cell & 31 AS INT))")).alias("bits"))).toArrow()
    bits = np.zeros(HASHES * cells // 32 + 1, np.uint32)  # at most so many rows arrive
    bits[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return bits.view(np.uint8)


def _screened(batches: Iterator[pa.RecordBatch], crowded: np.ndarray, cells: int) -> Iterator[pa.RecordBatch]:
    """How many leading digests of each conversation may be shared. A cell that
    counted one proves its digest, and all behind it, to be the conversation's own."""
    for batch in batches:
        cell, first = _cells(batch.column("digests"), cells)
        single = ~(crowded[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool).all(axis=0)
        at = np.concatenate([np.flatnonzero(single), [len(single)]])
        shared = np.minimum(at[np.searchsorted(at, first[:-1])], first[1:]) - first[:-1]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared)], [*batch.schema.names, "shared"])


def _with_nodes(prefixes: DataFrame, nodes: DataFrame) -> DataFrame:
    """``prefixes`` joined with their ``nodes``. Those that hold more than one in
    ``HOT`` of all rows, at most ``HOT`` nodes, are broadcast, so no task gets all rows of one."""
    total = nodes.agg(F.sum("n_convs")).first()[0] or 0
    hot = nodes.where(F.col("n_convs") * HOT > total)
    near = prefixes.join(F.broadcast(hot), "digest", "left")
    far = near.where("n_convs IS NULL").select(*prefixes.columns)
    return near.where("n_convs IS NOT NULL").unionByName(far.join(nodes.where(F.col("n_convs") * HOT <= total), "digest"))


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined pieces of each digest, from rows sorted by digest and piece."""
    last, state = None, None
    for batch in batches:
        done = []
        for digest, ids in zip(batch.column("digest").to_pylist(), batch.column("ids").to_pylist()):
            if digest == last:
                state.update(b",")
            else:
                if state:
                    done.append((last, state.hexdigest()))
                last, state = digest, sha256()
            state.update(ids.encode())
        yield _hash_rows(done)
    if state:
        yield _hash_rows([(last, state.hexdigest())])


def _hash_rows(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                                      ["digest", "ends_sha256"])


def _ends(rows: DataFrame) -> DataFrame:
    """For each digest at which conversations end, the hash of their ids in ascending order."""
    pieces = (rows.where("depth = size AND conv_id IS NOT NULL")
              .groupBy("digest", F.floor(F.col("conv_id") / IDS).alias("piece"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    return (pieces.repartition("digest").sortWithinPartitions("digest", "piece").select("digest", "ids")
            .mapInArrow(_hashed_ids, "digest binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, cells: int = CELLS) -> DataFrame:
    """A row for each distinct beginning of a conversation, from the one without turns on.

    ``turns`` has conv_id, turn, role and text. ``conversations`` (conv_id)
    names further conversations, for those without any turn. Columns:

    * ``conv_id``: smallest conversation that begins so; ``depth``: its number of turns
    * ``parent_conv_id``: conv_id of the beginning without the last turn (null at depth 0)
    * ``n_convs``: conversations that begin so; ``n_children``: different next turns
    * ``n_leaves``: beginnings that nothing continues, here and further on
    * ``saved_tokens``: characters that need not be stored or computed again when
      conversations share their beginnings, here and further on
    * ``ends_sha256``: hash of the ids, ascending and comma-joined, of the
      conversations that end here

    Turns are ordered by turn, nulls first, equal ones by their contents;
    repeated rows are turns of their own. A null role or text is empty. Rows with
    a null conv_id are one conversation, which counts but names no beginning
    that others have, and is left out of the hashed ids. No rows give no rows.

    ``cells`` is the width of the sketch. It changes no result; a sketch much
    smaller than the number of turns proves less, and more rows are shuffled.
    A conversation's digests (24 bytes a turn) are held in one row, its texts are not.
    """
    others = turns.select("conv_id").limit(0) if conversations is None else conversations
    chains = stored(turn_chains(turns, others), "chains")
    sketch = turns.sparkSession.sparkContext.broadcast(crowded_cells(chains, cells))
    screened = stored(chains.mapInArrow(lambda batches: _screened(batches, sketch.value, cells),
                                        "conv_id long, digests array<binary>, chars array<long>, shared long")
                      .withColumn("size", F.size("digests").cast("long")), "screened")

    begun = F.transform(F.slice("digests", F.lit(1), F.col("shared").cast("int")), lambda digest, i: F.struct(
        (i + 1).cast("long").alias("depth"), digest.alias("digest"), F.get("chars", i).alias("chars")))
    root = F.struct(F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("digest"), F.lit(0).cast("long").alias("chars"))
    prefixes = stored(screened.select("conv_id", "size", "shared", F.explode(F.concat(F.array(root), begun)).alias("at"))
                      .select("conv_id", "size", "shared", "at.*"), "prefixes")
    nodes = stored(prefixes.groupBy("digest").agg(F.min("conv_id").alias("first_conv"), F.count(F.lit(1)).alias("n_convs"),
                                                  F.max("size").alias("longest")), "nodes")

    # the first conversation of each node stands for it: what is counted once a node is counted with that one
    own = F.col("first_conv").eqNullSafe(F.col("conv_id"))
    chain = Window.partitionBy("conv_id")
    down = chain.orderBy("depth")
    saving = F.when(F.col("own"), (F.col("n_convs") - 1) * F.col("chars")).otherwise(0)
    tail = F.col("size") > F.col("shared")
    rows = stored(_with_nodes(prefixes, nodes).withColumn("own", own).withColumn("saving", saving).select(
        "conv_id", "digest", "depth", "size", "shared", "first_conv", "n_convs",
        F.lag("first_conv").over(down).alias("parent"),
        F.coalesce(F.lead("own").over(down), tail).cast("long").alias("child"),
        F.max(tail | ((F.col("depth") == F.col("size")) & (F.col("longest") == F.col("size")) & F.col("own")))
        .over(chain).cast("long").alias("leaf"),
        (F.sum("saving").over(chain) - F.sum("saving").over(down) + F.col("saving")).alias("saved")), "counted")
    shared = (rows.groupBy("digest").agg(
        F.min("first_conv").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent_conv_id"),
        F.max("n_convs").alias("n_convs"), F.sum("child").alias("n_children"), F.sum("leaf").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"))
        .join(_ends(rows), "digest", "left").drop("digest")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))))

    last = F.col("depth") == F.col("size")
    tails = (rows.where("depth = shared AND shared < size")
             .select("conv_id", "size", "shared", "first_conv", F.explode(F.sequence(F.col("shared") + 1, F.col("size"))).alias("depth"))
             .select("conv_id", "depth",
                     F.when(F.col("depth") == F.col("shared") + 1, F.col("first_conv")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
                     F.lit(1).cast("long").alias("n_convs"), (~last).cast("long").alias("n_children"),
                     F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
                     F.sha2(F.when(last & F.col("conv_id").isNotNull(), F.col("conv_id").cast("string")).otherwise(""), 256)
                     .alias("ends_sha256")))
    return shared.unionByName(tails)
