"""Helpers shared by the job wrappers: result locations and tables."""

from __future__ import annotations

import logging
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import input_tag, output_dir, stored

log = logging.getLogger("tessera")


def _new_run() -> str:
    return f"run={datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def result_path(spark: SparkSession, name: str, root: str) -> str:
    """A new folder for one run's result ``name`` computed from input ``root``:
    ``<output>/<name>/<input tag>/run=<time>-<id>``. Each run writes its own
    version, so a rerun never deletes or doubles earlier output; run folders
    sort by time, and the newest is the current result."""
    return f"{output_dir(spark)}/{name}/{input_tag(root)}/{_new_run()}"


def save_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at the new folder ``path`` and return the stored
    table, read under the same schema (so no rows give an empty table)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish(spark: SparkSession, name: str, path: str, schema: T.StructType,
            partition_by: list[str] | None = None) -> None:
    """Point external catalog table ``name`` at the complete run in ``path``.
    This changes only catalog metadata; no file is removed."""
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind != "EXTERNAL":
            raise ValueError(f"table {name} is {kind}; only external tables are re-pointed")
        spark.sql(f"DROP TABLE `{name}`")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    parts = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE `{name}` ({columns}) USING parquet {parts} LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(name)


def publish_run(df: DataFrame, place: str) -> None:
    """Write ``df`` as a run of its own under ``place`` and, once it is complete,
    make it what ``read_published`` finds there. A run that breaks off stays
    unseen, and readers of earlier runs keep their files."""
    run = _new_run()
    df.write.parquet(f"{place}/runs/{run}")
    finished = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    df.sparkSession.range(1).select(F.lit(finished).alias("finished")).write.parquet(f"{place}/complete/{run}")


def read_published(spark: SparkSession, place: str, schema: T.StructType) -> DataFrame:
    """The complete run that was finished last under ``place``; no rows before the first."""
    try:
        newest = (spark.read.schema("finished string, run string").parquet(f"{place}/complete")
                  .orderBy(F.desc("finished"), F.desc("run")).first())
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        newest = None
    if newest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{place}/runs/run={newest['run']}")


def report_count(df: DataFrame, label: str) -> int:
    """Count ``df`` and log the figure (the jobs that report a number)."""
    n = df.count()
    log.info("%s: %d", label, n)
    return n


def write_and_count(df: DataFrame, path: str, label: str, fmt: str = "parquet",
                    header: bool = True) -> int:
    """Write ``df`` to the new folder ``path`` and return its row count, taken
    from what was written (Parquet counts come from file metadata)."""
    spark = df.sparkSession
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", str(header).lower()).csv(path)
        n = spark.read.option("header", str(header).lower()).csv(path).count()
    else:
        writer.format(fmt).save(path)
        n = spark.read.format(fmt).load(path).count()
    log.info("%s: %d", label, n)
    return n


def report_rows(df: DataFrame, label: str) -> DataFrame:
    """``df`` stored once as Parquet in the checkpoint folder, its row count
    logged under ``label``, and the stored rows returned: one computing pass,
    and the count comes from the files' metadata. Rows keep no order."""
    rows = stored(df, label)
    log.info("%s: %d rows", label, rows.count())
    return rows
