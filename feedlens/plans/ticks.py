"""Tick jobs: sliding event-time windows under a watermark, and the audit of late ticks.

A tick is late for a window if the window ended ``DELAY_S`` or more before the highest event time among
the ticks that arrived earlier. Late ticks don't count, and only windows that the newest tick has closed
are reported. ``live.tick_window_stream`` is the streaming form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.operators import tables
from feedlens.sources import read_table

DELAY_S = 10


def load_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ticks")


def with_high(ticks: DataFrame) -> DataFrame:
    """Add ``high``: the highest event time among the ticks that arrived before, ties in order of value.

    The ticks are cut into runs of about equal size by order of arrival, so a backlog that arrives in one
    moment is split too. Each run is ordered by itself, and only its maximum is carried to later runs.
    """
    order = ["arrived_at", "value"]
    runs = ticks.select("value", "event_time", "arrived_at").repartitionByRange(*order).withColumn("run", F.spark_partition_id())
    runs = tables.write_version(ticks.sparkSession, runs, "tick-runs")
    inside, across = (w.rowsBetween(Window.unboundedPreceding, -1) for w in (Window.partitionBy("run").orderBy(*order), Window.orderBy("run")))
    highest = runs.groupBy("run").agg(F.max("event_time").alias("highest"))
    earlier = highest.select("run", F.max("highest").over(across).alias("earlier"))
    high = F.greatest("high", "earlier").alias("high")
    return runs.withColumn("high", F.max("event_time").over(inside)).join(earlier, "run").select("value", "event_time", "arrived_at", high)


def in_time(ticks: DataFrame, size_s: int = 10, slide_s: int = 5) -> DataFrame:
    """Each tick with each closed window that it was in time for."""
    delay = F.expr(f"INTERVAL {DELAY_S} SECONDS")
    known = with_high(ticks)
    newest = known.agg((F.max("event_time") - delay).alias("newest"))
    pairs = known.select("value", "high", F.window("event_time", f"{size_s} seconds", f"{slide_s} seconds").alias("w"))
    kept = pairs.where((F.col("high").isNull() | (F.col("w.end") > F.col("high") - delay)) & (F.col("w.end") <= newest.scalar()))
    return kept.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "value")


def tick_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks per closed 10 s window sliding by 5 s and tick value."""
    return in_time(load_ticks(spark, data_dir)).groupBy("window_start", "window_end", "value").agg(F.count("*").alias("count"))


def tick_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ticks per closed 10 s window sliding by 5 s."""
    return in_time(load_ticks(spark, data_dir)).groupBy("window_start", "window_end").agg(F.count("*").alias("count"))


def late(ticks: DataFrame, delay_s: int = DELAY_S) -> DataFrame:
    """Ticks whose event time is more than ``delay_s`` behind the highest one seen before them."""
    lag = (F.unix_micros("high") - F.unix_micros("event_time")) / 1_000_000
    return with_high(ticks).select("value", "event_time", "arrived_at", lag.alias("lag_seconds")).where(F.col("lag_seconds") > delay_s)


def late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The late-tick audit, written to a side table and read back."""
    return tables.write_version(spark, late(load_ticks(spark, data_dir)), "late_ticks")


# Reference SQL (DuckDB dialect) of the late-tick audit, used by the tests: the running maximum of
# event times over the ticks that arrived before each one, in (arrived_at, value) order.
LATE_TICKS_SQL = """
SELECT value, event_time, arrived_at, (epoch_us(high) - epoch_us(event_time)) / 1e6 AS lag_seconds
FROM (
    SELECT *, max(event_time) OVER (ORDER BY arrived_at, value ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
    FROM ticks
)
WHERE event_time < high - INTERVAL 10 SECOND
"""
