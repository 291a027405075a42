"""Price monitoring over the stream of stock ticks.

Windows follow the tick's event time; ticks may arrive up to ten minutes
late, which is the watermark delay. Stocks are compared exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.calendar import ntz_literal, utc_event_time
from tessera.plans.common import result_path, save_table
from tessera.streaming.io import (
    EVENT_TIME, latest_versions, run_changelog, stream_locations, table_stream, window_bounds,
    with_event_time,
)
from tessera.sources.tables import Tables

LATENESS = "10 minutes"
VARIATION_PCT = 0.5
HISTORY_END = 2017


def window_ranges(ticks: DataFrame, size: str, slide: str | None = None,
                  delay: str = LATENESS) -> DataFrame:
    """Per event-time window and stock: lowest and highest non-null price.

    A window is grouped by its end alone: that is less to shuffle, and to keep as
    state, than its start and end. The newest window ends up to ``size``
    after the newest tick, so the watermark stays back by that much more."""
    timed = ticks.select(utc_event_time("ts").alias("at"), "stock_id", "price")
    ends = timed.select(F.window("at", size, slide)["end"].alias("window_end"), "stock_id", "price")
    window = F.struct((F.col(EVENT_TIME) - F.expr(f"INTERVAL '{size}'")).alias("start"), F.col(EVENT_TIME).alias("end"))
    return (with_event_time(ends, "window_end", f"{delay} {size}").groupBy(EVENT_TIME, "stock_id")
            .agg(F.min("price").alias("lo"), F.max("price").alias("hi")).withColumn("window", window)
            .select(*window_bounds(), "stock_id", "lo", "hi"))


def price_variation(ranges: DataFrame, pct: float = VARIATION_PCT) -> DataFrame:
    """Windows where 100 x (max - min) / max exceeds ``pct``."""
    variation = F.try_divide(F.lit(100.0) * (F.col("hi") - F.col("lo")), F.col("hi"))
    return (ranges.select("window_start", "window_end", "stock_id", variation.alias("pct"))
            .where(F.col("pct") > F.lit(pct)))


def price_history(ticks: DataFrame, end_year: int = HISTORY_END) -> DataFrame:
    """Per stock, lowest and highest non-null price before ``end_year``."""
    return (ticks.where(F.col("ts") < ntz_literal(end_year)).groupBy("stock_id")
            .agg(F.min("price").alias("hist_min"), F.max("price").alias("hist_max"))
            .where(F.col("hist_min").isNotNull()))


def breakout_ranges(ticks: DataFrame, history: DataFrame, size: str, slide: str | None = None,
                    start_year: int = HISTORY_END, delay: str = LATENESS) -> DataFrame:
    """Window ranges of ticks from ``start_year`` on with the stock's historical
    bounds, joined to the aggregated windows; stocks without history drop."""
    live = ticks.where(F.col("ts") >= ntz_literal(start_year))
    w = F.window(EVENT_TIME, size, slide) if slide else F.window(EVENT_TIME, size)
    return (with_event_time(live, delay=delay).groupBy(w, "stock_id")
            .agg(F.min("price").alias("lo"), F.max("price").alias("hi"))
            .select(*window_bounds(), "stock_id", "lo", "hi")
            .join(history, "stock_id")
            .select("window_start", "window_end", "stock_id", "lo", "hi", "hist_min", "hist_max"))


def breakouts(ranges: DataFrame) -> DataFrame:
    return (ranges.where((F.col("lo") < F.col("hist_min")) | (F.col("hi") > F.col("hist_max")))
            .select("window_start", "window_end", "stock_id"))


# ---------------------------------------------------------------- jobs

def _windows_job(spark: SparkSession, name: str, root: str, df: DataFrame, static: DataFrame | None = None,
                 state: str = "") -> DataFrame:
    """Qualifying windows as a changelog. Ranges only widen, so a window that
    qualifies once stays, and the others need not be written."""
    path, ckpt = stream_locations(spark, name, root, "ticks", static, state)
    run_changelog(df, path, ckpt)
    return latest_versions(spark, path, ["window_start", "stock_id"], df.schema)


def stream_price_variation_job(spark: SparkSession, root: str) -> DataFrame:
    ranges = window_ranges(table_stream(spark, root, "ticks"), "30 seconds")
    return _windows_job(spark, "stream_price_variation", root, price_variation(ranges), state="by_end")


def stream_price_variation_sliding_job(spark: SparkSession, root: str) -> DataFrame:
    ranges = window_ranges(table_stream(spark, root, "ticks"), "60 seconds", "30 seconds")
    return _windows_job(spark, "stream_price_variation_sliding", root, price_variation(ranges), state="by_end")


def _history(spark: SparkSession, root: str) -> DataFrame:
    """The historical bounds, computed once and stored as a static table."""
    return save_table(price_history(Tables(spark, root).ticks),
                      result_path(spark, "tick_history_bounds", root))


def stream_historical_breakout_job(spark: SparkSession, root: str) -> DataFrame:
    history = _history(spark, root)
    ranges = breakout_ranges(table_stream(spark, root, "ticks"), history, "10 seconds")
    return _windows_job(spark, "stream_historical_breakout", root, breakouts(ranges), history)


def stream_historical_breakout_sliding_job(spark: SparkSession, root: str) -> DataFrame:
    history = _history(spark, root)
    ranges = breakout_ranges(table_stream(spark, root, "ticks"), history, "60 seconds", "30 seconds")
    return _windows_job(spark, "stream_historical_breakout_sliding", root, breakouts(ranges), history)


# ---------------------------------- the same results as DuckDB statements

def _start(seconds: int, back: int = 0) -> str:
    return (f"make_timestamp(CAST((floor(epoch(ts) / {seconds}) * {seconds} - {back}) "
            f"* 1000000 AS BIGINT))")


def _variation(size: int, starts: list[int]) -> str:
    parts = [f"SELECT {_start(30 if size == 60 else size, b)} AS ws, stock_id, price FROM ticks"
             for b in starts]
    return f"""
SELECT ws AS window_start, ws + INTERVAL {size} SECOND AS window_end, stock_id,
       100.0 * (max(price) - min(price)) / max(price) AS pct
FROM ({' UNION ALL '.join(parts)}) t
GROUP BY ws, stock_id HAVING 100.0 * (max(price) - min(price)) / max(price) > 0.5
"""


STREAM_PRICE_VARIATION_SQL = _variation(30, [0])
STREAM_PRICE_VARIATION_SLIDING_SQL = _variation(60, [0, 30])


def _breakout(size: int, starts: list[int]) -> str:
    parts = [f"SELECT {_start(30 if size == 60 else size, b)} AS ws, stock_id, price FROM ticks "
             f"WHERE ts >= TIMESTAMP '2017-01-01'" for b in starts]
    return f"""
WITH h AS (SELECT stock_id, min(price) AS lo, max(price) AS hi FROM ticks
           WHERE ts < TIMESTAMP '2017-01-01' GROUP BY stock_id HAVING min(price) IS NOT NULL),
w AS (SELECT ws, stock_id, min(price) AS lo, max(price) AS hi
      FROM ({' UNION ALL '.join(parts)}) t GROUP BY ws, stock_id)
SELECT w.ws AS window_start, w.ws + INTERVAL {size} SECOND AS window_end, w.stock_id
FROM w JOIN h ON h.stock_id = w.stock_id WHERE w.lo < h.lo OR w.hi > h.hi
"""


STREAM_HISTORICAL_BREAKOUT_SQL = _breakout(10, [0])
STREAM_HISTORICAL_BREAKOUT_SLIDING_SQL = _breakout(60, [0, 30])
