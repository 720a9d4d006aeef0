"""Time-window operators: tumbling volumes, sliding counts with a watermark, trailing counts.

Windows are aligned to the epoch. Trailing windows (90 s reported every 5 s) are counted in blocks as
long as a window: a row can only be in windows that end in its own block or in the next, and a key's
counts of all windows of a block are columns of one row. So rare keys cross the shuffle twice, not
once for each of the 18 windows that they are in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def batch_volume(df: DataFrame, ts: str, interval_s: int = 5, name: str = "messages") -> DataFrame:
    """Rows per ``[s, s + interval)`` interval of ``ts``; only intervals holding rows appear."""
    return (
        df.groupBy(F.window(ts, f"{interval_s} seconds").alias("w"))
        .agg(F.count(F.lit(1)).alias(name))
        .select(F.col("w.start").alias("interval_start"), name)
    )


def watermark(df: DataFrame, ts: str, delay: str = "10 seconds") -> DataFrame:
    """Close old windows, free their state and drop rows later than ``delay`` (streams only)."""
    return df.withWatermark(ts, delay) if df.isStreaming else df


def sliding_count(
    df: DataFrame,
    ts: str,
    keys: Sequence[str] = (),
    size_s: int = 10,
    slide_s: int = 5,
    delay: str | None = "10 seconds",
) -> DataFrame:
    """Count rows per sliding event-time window and key.

    On a stream the watermark bounds the state: a window is emitted once (append mode) when the
    watermark passes its end, and rows behind the watermark are dropped.
    """
    src = watermark(df, ts, delay) if delay else df
    w = F.window(ts, f"{size_s} seconds", f"{slide_s} seconds")
    return (
        src.groupBy(w.alias("window"), *keys)
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            *keys,
            "count",
        )
    )


def trailing_count(
    df: DataFrame,
    ts: str,
    keys: Sequence[str] = (),
    size_s: int = 90,
    slide_s: int = 5,
) -> DataFrame:
    """For every window end e (a multiple of ``slide_s``), rows per key with ts in [e - size, e).

    Only windows with a count above zero appear. ``size_s`` must be a multiple of ``slide_s``.
    """
    if size_s % slide_s:
        raise ValueError("size_s must be a multiple of slide_s")
    at, ends = F.unix_seconds(ts), range(slide_s, size_s + 1, slide_s)
    block = F.floor(at / size_s).cast("long")
    rows = df.where(F.col(ts).isNotNull()).select(*keys, at.alias("at"), F.explode(F.array(block, block + 1)).alias("block"))
    # Seconds from the start of the block: negative for rows of the block before.
    offset = F.col("at") - F.col("block") * size_s
    totals = [F.count_if((offset >= end - size_s) & (offset < end)).alias(f"until_{end}") for end in ends]
    per_block = rows.groupBy("block", *keys).agg(*totals)
    counts = [F.struct(F.timestamp_seconds(F.col("block") * size_s + end).alias("window_end"), F.col(f"until_{end}").alias("count")) for end in ends]
    found = per_block.select(*keys, F.inline(F.array(*counts))).where(F.col("count") > 0)
    return found.select("window_end", *keys, "count")


def pane_count(df: DataFrame, ts: str, keys: Sequence[str] = (), slide_s: int = 5, delay: str = "90 seconds") -> DataFrame:
    """Rows per key and ``slide_s`` seconds of ``ts``, the panes that trailing windows are made of.

    On a stream (update mode) the state has one row per open pane and key, and each row counts once.
    """
    pane = F.window(ts, f"{slide_s} seconds")
    counts = watermark(df, ts, delay).groupBy(pane.alias("pane"), *keys).agg(F.count("*").alias("count"))
    return counts.select(F.col("pane.end").alias("pane_end"), *keys, "count")


def add_panes(panes: DataFrame, keys: Sequence[str] = (), size_s: int = 90, slide_s: int = 5) -> DataFrame:
    """The trailing windows of ``trailing_count``, from the final counts of all panes."""
    ends = F.expr(f"sequence(pane_end, pane_end + interval {size_s - slide_s} seconds, interval {slide_s} seconds)")
    windows = panes.select(F.explode(ends).alias("window_end"), *keys, "count")
    return windows.groupBy("window_end", *keys).agg(F.sum("count").alias("count"))


def with_neighbour(df: DataFrame, key: str, bucket: str, order: str, value: str, name: str, ahead: bool = False) -> DataFrame:
    """Add ``name``: ``value`` (never null) of the same key's previous row in ``order``, or of its next one.

    ``bucket`` must grow with ``order``. Rows are ordered per key and bucket, and only one row per bucket
    is carried over to the next, so a key that holds a large share of all rows spreads over many tasks.
    """
    toward = F.desc if ahead else F.asc
    near = F.lag(value).over(Window.partitionBy(key, bucket).orderBy(toward(order)))
    edge = (F.min_by if ahead else F.max_by)(value, order).alias("edge")
    carried = F.lag("edge").over(Window.partitionBy(key).orderBy(toward(bucket))).alias("carried")
    edges = df.groupBy(key, bucket).agg(edge).select(key, bucket, carried)
    return df.withColumn(name, near).join(edges, [key, bucket]).withColumn(name, F.coalesce(name, "carried")).drop("carried")


def with_latest(df: DataFrame, key: str, bucket: str, order: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the latest ``value`` that isn't null among the same key's rows up to this one in ``order``.

    Rows with equal ``order`` see each other. Buckets are those of ``with_neighbour``.
    """
    near = F.last(value, ignorenulls=True).over(Window.partitionBy(key, bucket).orderBy(order))
    edge = F.max_by(value, F.when(F.col(value).isNotNull(), F.col(order))).alias("edge")
    before = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    edges = df.groupBy(key, bucket).agg(edge).select(key, bucket, F.last("edge", ignorenulls=True).over(before).alias("carried"))
    return df.withColumn(name, near).join(edges, [key, bucket]).withColumn(name, F.coalesce(name, "carried")).drop("carried")
