"""Declared schemas of the analysed tables and a reader that applies them.

Every table is read with its schema declared up front, never inferred, so a
scan plans the same way on any input size and Parquet column pruning and
filter pushdown work from the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # bike sharing
    "stations": _schema(("station_id", L), ("name", S), ("longitude", D),
                        ("latitude", D), ("neighbours", S)),
    "register": _schema(("station_id", L), ("ts", TS), ("used_slots", I), ("free_slots", I)),
    # stock ticks
    "ticks": _schema(("stock_id", S), ("ts", TS), ("price", D)),
    # server load
    "servers": _schema(("server_id", S), ("cpu_version", S), ("datacenter_id", S),
                       ("city", S), ("country", S), ("os", S), ("model", S)),
    "perf": _schema(("date", S), ("time", S), ("server_id", S), ("cpu", D), ("ram", D)),
    "anomalies": _schema(("server_id", S), ("timestamp", S), ("value", D)),
    # robot failures
    "plants": _schema(("plant_id", S), ("city", S), ("country", S)),
    "robots": _schema(("robot_id", S), ("plant_id", S), ("ip", S)),
    "failures": _schema(("robot_id", S), ("failure_type", S), ("date", S), ("time", S)),
    # flights
    "airports": _schema(("airport_id", L), ("name", S), ("city", S), ("country", S),
                        ("iata", S), ("latitude", D), ("longitude", D)),
    "routes": _schema(("airline_id", L), ("src", L), ("dst", L)),
    # product reviews
    "reviews": _schema(("review_id", L), ("product_id", S), ("user_id", S),
                       ("profile_name", S), ("helpfulness_numerator", I),
                       ("helpfulness_denominator", I), ("score", I), ("time", L),
                       ("summary", S), ("text", S)),
    # web log: raw request lines
    "weblog": _schema(("line", S)),
    # social graph of users, topics and films
    "social_vertices": _schema(("id", L), ("name", S), ("age", I), ("entity_type", S), ("genres", T.ArrayType(S))),
    "social_edges": _schema(("src", L), ("dst", L), ("linktype", S)),
    # patches with the servers they were applied to
    "patches": _schema(("patch_id", L), ("release_date", S), ("os", S),
                       ("applied", T.ArrayType(_schema(("server_id", S), ("date", S))))),
    # chat transcripts (questions and answers)
    "conversations": _schema(("conv_id", L), ("turn", L), ("role", S), ("text", S)),
}


def table_path(root: str, name: str) -> str:
    return f"{str(root).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).register`` reads one table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
