"""From raw documents to token ids: quality rules, shared lines, near
duplicates, benchmark passages, byte-level BPE.

Each stage takes (spark, docs, folder of the tables) and works on what the
stage before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.byte_bpe import encoded, read_ranks
from tessera.llm.decontamination import without_contamination
from tessera.llm.line_dedup import without_shared_lines
from tessera.llm.near_duplicates import one_of_each_class
from tessera.llm.quality import good_documents
from tessera.session import stored
from tessera.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that at least three of them share."""
    return without_shared_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return one_of_each_class(docs)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_contamination(docs, read_table(spark, root, "benchmark"))


def byte_bpe(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each text, by the ranks in $TOKENIZER_DIR."""
    return encoded(docs, read_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("byte-level BPE", byte_bpe),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` in ``root``; each result is stored for the next stage."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
