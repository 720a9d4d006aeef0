"""Counting and ranking operators.

Counts are hash aggregates with a map-side partial step, so a hot key costs one partial row per
task before the shuffle. Rankings never sort a whole result to show a few rows: a global top-k is
planned as ``TakeOrderedAndProject``, and a top-k per group filters a ``row_number`` so that Spark
inserts a partial per-group limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Items that a summary of frequent items may hold: a count is then off by at most 0.03% of all rows.
SUMMARY_ITEMS = 10_000


def count_by(df: DataFrame, *keys: str | Column, name: str = "count") -> DataFrame:
    """Rows per key since the start; a null key is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def counts_above(counts: DataFrame, n: int = 5, name: str = "count") -> DataFrame:
    """HAVING count > n."""
    return counts.where(F.col(name) > F.lit(n))


def explode_count(df: DataFrame, array_col: Column, key: str, name: str = "count") -> DataFrame:
    """Count the elements of an array column over all rows, one row per distinct element."""
    return count_by(df.select(F.explode(array_col).alias(key)), key, name=name)


def sort_by_count(counts: DataFrame, key: str | Sequence[str], name: str = "count") -> DataFrame:
    """Descending count; ties by key ascending so the order is repeatable."""
    keys = [key] if isinstance(key, str) else list(key)
    return counts.orderBy(F.col(name).desc(), *[F.col(k).asc() for k in keys])


def top_k(counts: DataFrame, key: str | Sequence[str], k: int = 10, name: str = "count") -> DataFrame:
    """The k highest counts, ties by key ascending."""
    return sort_by_count(counts, key, name).limit(k)


def top_k_per_group(
    counts: DataFrame,
    group: str | Sequence[str],
    key: str,
    k: int = 10,
    name: str = "count",
    rank: str = "rank",
) -> DataFrame:
    """Rank keys within each group by count descending, then key ascending; keep ranks 1..k."""
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(F.col(name).desc(), F.col(key).asc())
    return counts.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def frequent(df: DataFrame, key: str, k: int = 10, name: str = "count") -> DataFrame:
    """About the ``k`` most frequent values with estimated counts, from summaries of bounded size.

    Each task keeps one summary of at most ``SUMMARY_ITEMS`` values, and the summaries are merged.
    """
    summary = F.expr(f"approx_top_k(`{key}`, {int(k)}, {SUMMARY_ITEMS})")
    found = df.agg(summary.alias("found")).select(F.inline("found"))
    return found.select(F.col("item").alias(key), F.col("count").cast("bigint").alias(name))


def medians(df: DataFrame, key: str, value: str, span: int, name: str = "median") -> DataFrame:
    """Per key, the rows (``rows``) and the exact median of integer column ``value``: the mean of the middle two if even.

    Equal values are counted first. Only the counts of the ``span``-wide ranges that hold the middle are
    put in order, so a key with a large share of all rows never meets in one task. Nulls don't count.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(key, F.col(value).alias("value")).agg(F.count("*").alias("n"))
    counted = counted.withColumn("range", F.floor(F.col("value") / span))
    ranges = counted.groupBy(key, "range").agg(F.sum("n").alias("in_range"))
    whole = Window.partitionBy(key)
    below = F.sum("in_range").over(whole.orderBy("range")) - F.col("in_range")
    ranges = ranges.select(key, "range", "in_range", below.alias("below"), F.sum("in_range").over(whole).alias("rows"))
    # Positions of the middle two, from 1; they are the same if the number of rows is odd.
    low, high = F.expr("(rows + 1) div 2"), F.expr("rows div 2 + 1")
    middle = ranges.where((F.col("below") < high) & (F.col("below") + F.col("in_range") >= low)).drop("in_range")
    until = F.col("below") + F.sum("n").over(Window.partitionBy(key, "range").orderBy("value"))
    placed = counted.join(middle, [key, "range"]).withColumn("until", until)
    held = placed.where((F.col("until") - F.col("n") < high) & (F.col("until") >= low))
    return held.groupBy(key).agg(F.first("rows").alias("rows"), ((F.min("value") + F.max("value")) / 2).alias(name))
