"""Cutting a corpus into shards of nearly equal bytes."""

from __future__ import annotations

from bisect import bisect_right
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.session import stored
from tessera.sources.tables import read_table

DETAIL = 2048  # summary rows a range of positions is first read in
CELLS = 256  # parts in which a shard's rows are numbered


def _summary(ends: DataFrame, ranges: list[tuple[int, int]], detail: int) -> list[tuple[int, int]]:
    """First and last group end in each small step of the given ranges, in order."""
    cell = F.lit(None).cast("struct<range:int,step:bigint>")
    for i, (lo, hi) in enumerate(ranges):
        step = F.floor((F.col("end") - lo) / max(1, (hi - lo) // detail)).cast("long")
        cell = F.when(F.col("end").between(lo, hi), F.struct(F.lit(i).alias("range"), step.alias("step"))).otherwise(cell)
    rows = (ends.withColumn("cell", cell).where("cell IS NOT NULL").groupBy("cell")
            .agg(F.min("end").alias("lo"), F.max("end").alias("hi")).collect())
    return sorted((r["lo"], r["hi"]) for r in rows)


def _greedy(known: list[tuple[int, int]], capacity: int, shards: int, hopeful: bool) -> list[int]:
    """Where shards end when each takes as many groups as fit. Where the
    summary does not tell the last group that fits, it is taken to be the
    earliest possible one or, if ``hopeful``, to fill the shard."""
    at, cuts = 0, []
    for _ in range(shards):
        i = bisect_right(known, (at + capacity, float("inf"))) - 1
        if i >= 0:
            lo, hi = known[i]
            at = max(at, hi if hi <= at + capacity else at + capacity if hopeful else lo)
        cuts.append(at)
    return cuts


def smallest_capacity(ends: DataFrame, total: int, largest: int, shards: int) -> tuple[int, list[int]]:
    """The smallest capacity with which consecutive groups fit into ``shards``
    shards, and the end of each shard.

    ``ends`` has the running total of sizes after each group. Each capacity
    of the binary search is checked by filling shards greedily. The check
    runs on a summary of bounded size; while that leaves a capacity open, the
    positions on which it depends are read in finer steps. Ranges that touch
    are read as one, so the number of steps doubles with every reading.
    """
    bad, good = max(-(-total // shards), largest) - 1, total
    detail = DETAIL
    known = _summary(ends, [(0, total)], detail)
    while True:
        def first(hopeful: bool) -> int:
            lo, hi = bad, good
            while hi - lo > 1:
                mid = (lo + hi) // 2
                if _greedy(known, mid, shards, hopeful)[-1] >= total:
                    hi = mid
                else:
                    lo = mid
            return hi

        good, bad = first(False), first(True) - 1
        if good - bad <= 1:
            return good, _greedy(known, good, shards, False)
        open_ = []
        for early, late in zip(_greedy(known, bad + 1, shards, False), _greedy(known, good, shards, True)):
            touched = [k for k in known if k[1] >= early and k[0] <= late and k[0] < k[1]]
            if touched and open_ and touched[0][0] <= open_[-1][1]:
                open_[-1] = (open_[-1][0], max(open_[-1][1], touched[-1][1]))
            elif touched:
                open_.append((touched[0][0], touched[-1][1]))
        detail *= 2
        known = sorted([k for k in known if not any(lo <= k[0] <= hi for lo, hi in open_)] + _summary(ends, open_, detail))


def _running_total(groups: DataFrame) -> DataFrame:
    """``groups`` with ``end``, the running total of ``bytes`` in the order of
    ``text_key``. Keys are digests, so their first digits deal them evenly."""
    part = F.substring("text_key", 1, 3)
    before = (groups.groupBy(part.alias("part")).agg(F.sum("bytes").alias("all"))
              .withColumn("before", F.sum("all").over(Window.orderBy("part")) - F.col("all")).drop("all"))
    within = Window.partitionBy("part").orderBy("text_key").rowsBetween(Window.unboundedPreceding, 0)
    return (groups.withColumn("part", part).join(F.broadcast(before), "part")  # at most 4,096 rows
            .select("text_key", (F.col("before") + F.sum("bytes").over(within)).alias("end")))


def _count_true(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, [c.cast("int") for c in conditions], F.lit(0))


def balanced_shards(docs: DataFrame, shards: int = 40, overhead: int = 16) -> DataFrame:
    """Documents dealt to shards 0 .. shards - 1 so that the largest shard is as small as possible.

    A document's size is its text's UTF-8 bytes plus ``overhead``; a null text
    has no bytes. Equal texts, null and empty included, are one group and stay
    together. Groups are ordered by digest and cut into consecutive shards.
    A group as large as an equal share of what is left gets a shard of its own,
    and the others are cut for the remaining shards. An empty table gives no
    rows; with few groups, shards stay empty. Every row is kept, repeated ones
    and those with a null doc_id included.

    Columns: doc_id, size, text_crc32 (of the UTF-8 bytes), law (``bytes``),
    shard, slot (0, 1, ... within the shard), grown_shard (null: under this
    law, a further shard moves all cuts).
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select("doc_id", (F.octet_length(text) + overhead).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"), F.md5(text).alias("text_key")), "sizes")
    groups = stored(rows.groupBy("text_key").agg(F.sum("size").alias("bytes")), "groups")
    left = groups.agg(F.sum("bytes")).first()[0] or 0
    alone: list[str] = []
    largest = 0
    for group in groups.orderBy(F.desc("bytes"), "text_key").limit(shards).collect():
        if len(alone) == shards - 1 or group["bytes"] * (shards - len(alone)) < left:
            largest = group["bytes"]
            break
        alone.append(group["text_key"])
        left -= group["bytes"]
    borders: list[str] = []
    if left:
        ends = stored(_running_total(groups.where(~F.col("text_key").isin(alone))), "ends")
        _, cuts = smallest_capacity(ends, left, largest, shards - len(alone))
        borders = [r["text_key"] for r in ends.where(F.col("end").isin(cuts[:-1])).select("text_key").collect()]
    shard = len(alone) + _count_true([F.col("text_key") > b for b in borders])
    for i, key in enumerate(alone):
        shard = F.when(F.col("text_key") == key, i).otherwise(shard)

    dealt = rows.withColumn("shard", shard.cast("int")).withColumn(
        "cell", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(CELLS)))
    before = (dealt.groupBy("shard", "cell").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("before", F.sum("n").over(Window.partitionBy("shard").orderBy("cell")) - F.col("n")).drop("n"))
    number = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "text_key"))
    return (dealt.withColumn("number", number)
            .join(F.broadcast(before), ["shard", "cell"])  # at most shards * CELLS rows
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("before") + F.col("number") - 1).cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))


def balanced_shards_job(spark: SparkSession, root: str) -> DataFrame:
    return balanced_shards(read_table(spark, root, "documents"))
