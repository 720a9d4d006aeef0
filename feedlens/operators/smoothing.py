"""Running per-key averages that move halfway toward each new batch's value.

Per key, batches are taken in time order; the first batch's value seeds the state and each later
batch sets ``state = (state + value) / 2``; the count is the number of batches the key appeared in.
Only the first row of a key in each batch is used (lowest ``order`` tuple).

Unrolled, the state after n batches is ``v_1 / 2^(n-1) + sum_{j>=2} v_j / 2^(n-j+1)``. A run of m
batches thus turns a state s into ``s / 2^m + b``, and two such runs in a row make one. The batch plan
first reduces the input to one row per (key, batch) by a map-side combined aggregate, then sums up
runs of ``BLOCK`` batch intervals in parallel, and last joins a key's runs, so no task orders all
batches of a key.

The streaming plan keeps each key's state in ``applyInPandasWithState``. Batches that the watermark has not
passed yet stay in the state one by one, so rows that come late, but within the watermark, still take
their place, and the result is that of the batch plan.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Batch intervals whose rows are ordered together.
BLOCK = 1000


def first_per_batch(
    df: DataFrame, key: str, values: Sequence[str], ts: str, order: Sequence[str], interval_s: int
) -> DataFrame:
    """One row per (key, batch): the values of the row with the lowest ``order`` tuple."""
    batch = F.floor(F.unix_micros(ts) / F.lit(interval_s * 1_000_000)).cast("long")
    return (
        df.select(key, batch.alias("batch"), F.struct(*values).alias("v"), F.struct(*order).alias("o"))
        .groupBy(key, "batch")
        .agg(F.min_by("v", "o").alias("v"))
    )


def smoothed(
    df: DataFrame,
    key: str,
    values: Sequence[str],
    ts: str,
    order: Sequence[str],
    interval_s: int = 5,
) -> DataFrame:
    """Batch plan: one row per key with the smoothed values and the batch count."""
    firsts = first_per_batch(df, key, values, ts, order, interval_s)
    firsts = firsts.withColumn("block", F.floor(F.col("batch") / BLOCK))
    newest_first = Window.partitionBy(key, "block").orderBy(F.col("batch").desc())
    ranked = firsts.withColumn("rank", F.row_number().over(newest_first))
    runs = ranked.groupBy(key, "block").agg(
        F.count("*").alias("n"),
        F.min_by("v", "batch").alias("oldest"),
        *[F.sum(F.col(f"v.{v}") * F.pow(F.lit(0.5), F.col("rank"))).alias(f"sum_{v}") for v in values],
    )
    later = Window.partitionBy(key).orderBy(F.col("block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("fade", F.pow(F.lit(0.5), F.coalesce(F.sum("n").over(later), F.lit(0))))
    whole = runs.groupBy(key).agg(
        F.sum("n").alias("count"),
        F.min_by("oldest", "block").alias("seed"),
        *[F.sum(F.col(f"sum_{v}") * F.col("fade")).alias(f"sum_{v}") for v in values],
    )
    # The first batch sets the state instead of moving it halfway, so it counts twice.
    return whole.select(
        key,
        *[(F.col(f"sum_{v}") + F.col(f"seed.{v}") * F.pow(F.lit(0.5), F.col("count"))).alias(v) for v in values],
        "count",
    )


def smoothed_stream(
    df: DataFrame,
    key: str,
    values: Sequence[str],
    ts: str,
    order: Sequence[str],
    interval_s: int = 5,
    delay: str = "90 seconds",
) -> DataFrame:
    """Streaming plan (update mode): emits the new state of every key seen in a micro-batch.

    Rows may come in any order, up to ``delay`` behind the newest; later ones are ignored. ``order``
    names whole numbers or timestamps.
    """
    batch = F.floor(F.unix_micros(ts) / F.lit(interval_s * 1_000_000)).cast("long")
    numbers = [F.unix_micros(o) if df.schema[o].dataType == T.TimestampType() else F.col(o).cast("long") for o in order]
    by_time = ["batch"] + [f"o{i}" for i in range(len(order))]
    scores = [f"v{i}" for i in range(len(values))]
    rows = df.withWatermark(ts, delay).select(
        F.col(key).alias("key"),
        F.col(ts).alias("at"),  # carries the watermark
        batch.alias("batch"),
        *[n.alias(name) for name, n in zip(by_time[1:], numbers)],
        *[F.col(v).cast("double").alias(name) for name, v in zip(scores, values)],
    )
    result = T.StructType([T.StructField(key, T.StringType()), *(T.StructField(v, T.DoubleType()) for v in values), T.StructField("count", T.LongType())])
    # What is settled, then the open batches column by column.
    settled = [T.StructField(f"s{i}", T.DoubleType()) for i in range(len(values))] + [T.StructField("count", T.LongType()), T.StructField("last", T.LongType())]
    opened = [T.StructField(c, T.ArrayType(T.LongType())) for c in by_time] + [T.StructField(c, T.ArrayType(T.DoubleType())) for c in scores]

    def firsts_of(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.sort_values(by_time, kind="mergesort").drop_duplicates("batch", keep="first")

    def fold(now: list, count: int, rows: pd.DataFrame) -> tuple[list, int]:
        for new in rows[scores].values.tolist():
            now = new if count == 0 else [(a + b) / 2 for a, b in zip(now, new)]
            count += 1
        return now, count

    def update(key_tuple, chunks, state):
        past, count, last, firsts = [0.0] * len(values), 0, None, None
        if state.exists:
            *past, count, last = state.get[: len(settled)]
            firsts = pd.DataFrame(dict(zip(by_time + scores, state.get[len(settled) :])))
        # One row per batch is kept of each chunk, so a hot key never has all its rows in memory.
        for chunk in chunks:
            part = firsts_of(chunk[by_time + scores])
            firsts = part if firsts is None or firsts.empty else firsts_of(pd.concat([firsts, part], ignore_index=True))
        if last is not None:
            firsts = firsts[firsts["batch"] > last]
        closed = (firsts["batch"] + 1) * interval_s * 1000 <= state.getCurrentWatermarkMs()
        if closed.any():
            past, count = fold(past, count, firsts[closed])
            last, firsts = int(firsts["batch"][closed].max()), firsts[~closed]
        state.update((*past, count, last, *(firsts[c].tolist() for c in by_time + scores)))
        now, batches = fold(past, count, firsts)
        if batches:
            yield pd.DataFrame([[key_tuple[0], *now, batches]], columns=result.fieldNames())

    return rows.groupBy("key").applyInPandasWithState(update, result, T.StructType(settled + opened), "update", "NoTimeout")
