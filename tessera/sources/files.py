"""Readers for line-oriented text inputs: raw lines, headerless delimited
records and CSV/TSV files with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """A file, or every file of a folder, as one row per line (column ``line``)."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def scan_delimited(spark: SparkSession, path: str, schema: T.StructType,
                   sep: str = ",", multiline: bool = False) -> DataFrame:
    """Headerless records split on ``sep`` into typed positional fields.

    A value that does not parse under the declared type fails the read, as a
    malformed input must not silently turn into nulls. ``multiline`` allows
    line breaks inside quotes; a file is then read by one task.
    """
    return (spark.read.schema(schema)
            .option("sep", sep).option("header", "false").option("mode", "FAILFAST")
            .option("escape", '"').option("multiLine", str(multiline).lower())
            .csv(path))


def scan_csv_header(spark: SparkSession, path: str, sep: str = ",",
                    schema: T.StructType | None = None, multiline: bool = False) -> DataFrame:
    """CSV or TSV with a header line; types from ``schema`` when given,
    otherwise inferred from the values. ``multiline`` as in ``scan_delimited``."""
    reader = (spark.read.option("header", "true").option("sep", sep).option("escape", '"')
              .option("multiLine", str(multiline).lower()))
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)
