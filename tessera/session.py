"""Spark session settings and the shared locations the jobs write to."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins from runtime
# sizes (broadcasting only sides it measured as small), coalesces small shuffle
# partitions and splits skewed ones; UTC keeps calendar fields of epoch
# seconds and streaming event time independent of the machine's zone.
DEFAULT_CONF = {
    # no web server: progress is read from explain() and event logs instead
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # streaming state off the JVM heap, checkpointed as changelogs
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "tessera", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def _beside_warehouse(spark: SparkSession, folder: str, key: str) -> str:
    """Where ``key`` is unset: a folder in the warehouse, if all executors see that."""
    warehouse = spark.sparkContext.getConf().get("spark.sql.warehouse.dir", None)
    if not warehouse and spark.sparkContext.master != "local" and not spark.sparkContext.master.startswith("local["):
        raise ValueError(f"set {key} to a folder that the driver and all executors share")
    return (warehouse or _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse").rstrip("/") + f"/{folder}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, taken from ``spark.checkpoint.dir``.

    When the session names none, a folder beside the table warehouse is used
    and registered as the context's checkpoint folder, so ``checkpoint()``
    and streaming progress land on the same shared storage as the tables.
    """
    configured = _conf(spark, "spark.checkpoint.dir") or spark.sparkContext.getCheckpointDir()
    if configured:
        current = spark.sparkContext.getCheckpointDir()
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    fallback = _beside_warehouse(spark, "_checkpoints", "spark.checkpoint.dir")
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def output_dir(spark: SparkSession) -> str:
    """Folder for the result files the jobs publish (CSV reports, text)."""
    configured = _conf(spark, "tessera.output.dir")
    if configured:
        return configured.rstrip("/")
    return _beside_warehouse(spark, "_results", "tessera.output.dir")


def input_tag(path: str) -> str:
    """Short stable tag of an input location, used to keep the outputs and
    streaming progress of different inputs apart."""
    norm = os.path.normpath(str(path))
    return hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to a new folder under the session's
    checkpoint folder, and read back. What follows neither repeats the work
    before it nor depends on the executors that did it."""
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from there.

    Used for intermediates read several times (so their inputs are scanned
    once) and for iterative jobs (so lineage stays short). The data lands
    on reliable storage, so a lost executor does not force a recomputation.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
