"""Streaming sources and sinks.

Sources are file streams with declared schemas: files appearing in a folder
become micro-batches. Two sinks give exactly-once results across restarts:

* ``run_append``: append-only output through Spark's file sink, whose
  commit log lists exactly the files of committed batches.
* ``run_changelog``: update-mode output of a stateful aggregation, appended
  by ``foreachBatch`` into one folder per batch id. A batch replayed after a
  failure recomputes the same rows from the same offsets and state, so any
  copies it leaves are identical; ``latest_versions`` reads one row, the
  newest value, of every key. Unlike append
  mode this also yields windows the watermark has not closed yet, so the
  final result of a bounded replay is complete.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.calendar import ntz_of_instant, utc_event_time
from tessera.operators.ranking import best_per_group
from tessera.session import checkpoint_dir, input_tag, output_dir
from tessera.sources.tables import SCHEMAS

EVENT_TIME = "event_time"


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None, header: bool = False) -> DataFrame:
    """Rows of the files arriving in ``folder`` (a path or path pattern), read
    under the declared ``schema``. ``header``: CSV files begin with a header line."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "csv":
        reader = reader.option("header", str(header).lower())
    return reader.load(folder)


def table_stream(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` under ``root`` as a stream: one file ``name.parquet`` or
    a folder of that name with part files. The pattern matches either."""
    return file_stream(spark, _table_files(root, name), SCHEMAS[name], max_files_per_trigger=max_files_per_trigger)


def _table_files(root: str, name: str) -> str:
    return f"{str(root).rstrip('/')}/{name}.parque[t]"


def with_event_time(df: DataFrame, ts: str = "ts", delay: str = "3 hours") -> DataFrame:
    """Add the UTC event-time column of wall-clock ``ts`` with a watermark of
    ``delay``: rows later than that behind the newest time seen are dropped
    and windows older than it leave the state store."""
    return df.withColumn(EVENT_TIME, utc_event_time(ts)).withWatermark(EVENT_TIME, delay)


def window_bounds(window_col: str = "window") -> list:
    """``window_start`` and ``window_end`` as wall-clock ``TIMESTAMP_NTZ``."""
    return [ntz_of_instant(F.col(f"{window_col}.start")).alias("window_start"),
            ntz_of_instant(F.col(f"{window_col}.end")).alias("window_end")]


FILES = "path string, modificationTime timestamp, length bigint"


def _known_files(spark: SparkSession, log: str) -> DataFrame | None:
    """The newest version in a log of input files, or None before the first run."""
    try:
        known = spark.read.schema(f"{FILES}, basis string, version string").parquet(log)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    newest = known.select(F.max("version")).first()[0]
    return known.where(F.col("version") == newest)


def input_version(spark: SparkSession, files: str, log: str, static: DataFrame | None = None) -> str:
    """The version of the input to which a stream's progress belongs.

    A file stream knows its files by path and reads each once, so it misses
    that a table was rewritten. The files seen by earlier runs are kept in
    ``log``. While all of them are unchanged, the version stays and new files
    continue the old state. Once one was replaced or removed, or the rows of
    the ``static`` table that the stream is joined with changed, a new version begins.
    """
    now = spark.read.format("binaryFile").load(files).select("path", "modificationTime", "length")
    basis = "" if static is None else str(static.select(
        F.struct(F.count(F.lit(1)), F.sum(F.xxhash64(*static.columns).cast("decimal(38,0)"))).cast("string")).first()[0])
    known = _known_files(spark, log)
    row = known.select("version", "basis").first() if known is not None else None
    same = ["path", "modificationTime", "length"]
    if row and row["basis"] == basis and known.join(now, same, "left_anti").isEmpty():
        version, new = row["version"], now.join(known, same, "left_anti")
    else:
        version, new = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}", now
    if not row or version != row["version"] or not new.isEmpty():
        new.withColumn("basis", F.lit(basis)).write.mode("append").parquet(f"{log}/version={version}")
    return version


def stream_locations(spark: SparkSession, name: str, root: str, table: str,
                     static: DataFrame | None = None, state: str = "") -> tuple[str, str]:
    """(output folder, checkpoint folder) of stream ``name`` over ``table`` under ``root``.

    Progress lives in the shared checkpoint folder, keyed by input and output,
    so a different input or sink never resumes another's progress, and by the
    input's version (see ``input_version``). ``state`` names the form of a stream's
    state: Spark cannot resume state of another form, so a new name begins anew."""
    output_root = output_dir(spark)
    progress = f"{checkpoint_dir(spark)}/streams/{name}/{input_tag(f'{root}|{output_root}')}{state and f'-{state}'}"
    version = input_version(spark, _table_files(root, table), f"{progress}/inputs", static)
    return f"{output_root}/{name}/{input_tag(root)}/version={version}", f"{progress}/{version}"


def run_append(df: DataFrame, path: str, checkpoint: str, available_now: bool = True,
               processing_time: str | None = None):
    """Append ``df`` to Parquet files at ``path``. With ``available_now`` the
    query processes everything present and stops; otherwise it runs with
    the given processing-time trigger and the handle is returned."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path))
    if available_now:
        writer.trigger(availableNow=True).start().awaitTermination()
        return df.sparkSession.read.schema(df.schema).parquet(path)
    return writer.trigger(processingTime=processing_time or "2 seconds").start()


def _write_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{path}/batch={batch_id}")
    return write


def run_changelog(df: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                  processing_time: str | None = None):
    """Write each batch's updated aggregate rows (update mode) under
    ``path/batch=<id>``; returns the handle when not ``available_now``."""
    writer = (df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_write_batch(path)))
    if available_now:
        writer.trigger(availableNow=True).start().awaitTermination()
        return None
    return writer.trigger(processingTime=processing_time or "2 seconds").start()


def latest_versions(spark: SparkSession, path: str, keys: Sequence[str],
                    schema: T.StructType) -> DataFrame:
    """The newest row of every key in a changelog folder."""
    try:
        log = spark.read.parquet(path)
    except AnalysisException as err:
        # no batch has been written yet: the result is empty
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return spark.createDataFrame([], schema)
        raise
    newest = best_per_group(log, keys, [F.col("batch").desc()])
    return newest.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
