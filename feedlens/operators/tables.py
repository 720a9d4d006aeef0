"""Keyed tables: idempotent merges and versioned writes.

Without a transactional table format, a merge here reads the current version, combines it with the
new rows and writes a new version to a fresh folder; readers switch to the new folder only once it
is complete, so a failed merge leaves the previous version intact. Every merge is idempotent:
merging the same rows again, or the same rows split into other batches, gives the same table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens import storage

def latest_by_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (ties: any one of them).

    Planned as a hash aggregate with ``max_by``, so a hot key is reduced on the map side.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*others), F.struct(*order)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others])


def merge_latest(
    current: DataFrame | None, updates: DataFrame, key: str | Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``current`` keeping, per key, the row with the greatest order."""
    rows = updates if current is None else current.unionByName(updates)
    return latest_by_key(rows, key, order)


def write_version(spark: SparkSession, df: DataFrame, purpose: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a new parquet version under the shared root and return it read back.

    Reading back cuts the lineage, so later merges start from files, not from a growing plan.
    """
    path = storage.fresh_dir(spark, purpose)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def update(spark: SparkSession, path: str, merge: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
    """Merge into the table kept at ``path`` and return it.

    ``merge`` gets the newest complete version, or None the first time. What it returns is written as
    the next version beside it, so readers always find a whole table. One writer at a time.
    """
    versions = storage.complete_versions(spark, path)
    merged = merge(spark.read.parquet(versions[-1]) if versions else None)
    new = f"{path}/version={len(versions):08d}-{uuid.uuid4().hex}"
    merged.write.mode("errorifexists").parquet(new)
    return spark.read.schema(merged.schema).parquet(new)


def user_posts(p: DataFrame) -> DataFrame:
    """The merge state of author profiles: one row per post id with its author's figures, as first delivered."""
    authored = p.where(F.col("user.id").isNotNull()).select(
        F.col("user.id").alias("user_id"),
        "id",
        F.col("user.screen_name").alias("screen_name"),
        F.col("user.followers_count").alias("followers_count"),
        F.col("user.friends_count").alias("friends_count"),
        "received_at",
        "delivery_id",
    )
    return _first_delivered(authored)


def _first_delivered(authored: DataFrame) -> DataFrame:
    rest = [c for c in authored.columns if c not in ("user_id", "id")]
    first = F.min_by(F.struct(*rest), F.struct("received_at", "delivery_id")).alias("first")
    return authored.groupBy("user_id", "id").agg(first).select("user_id", "id", "first.*")


def profiles_from_state(state: DataFrame) -> DataFrame:
    return state.groupBy("user_id").agg(
        F.max_by(F.struct("screen_name", "followers_count", "friends_count"), "id").alias("latest"),
        F.max("id").alias("last_post_id"),
        F.count(F.lit(1)).alias("posts"),
    ).select(
        "user_id",
        "latest.screen_name",
        "latest.followers_count",
        "latest.friends_count",
        "last_post_id",
        "posts",
    )


def merge_user_state(state: DataFrame | None, p: DataFrame) -> DataFrame:
    new = user_posts(p)
    return new if state is None else _first_delivered(state.unionByName(new))
