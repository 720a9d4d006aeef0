"""The post archive: tracked original posts, slimmed to the archived fields, stored as JSON lines in
``year=/month=/day=/hour=`` folders by creation hour; reading it back by hour range; compaction.
Archives that change after they were written are kept by ``operators.snapshots``.

The layout makes hour ranges cheap to read: a range filter on the folder columns is evaluated
against folder names, so only the folders in range are listed and scanned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens import schemas, storage
from feedlens.functions import records
from feedlens.operators import posts as post_ops, snapshots
from feedlens.plans.posts import POSTS_SQL
from feedlens.sources import read_table, stream_table
from feedlens.streaming import run

PARTITIONS = ["year", "month", "day", "hour"]
ARCHIVE_FIELDS = [
    "created_at", "source", "lang", "filter_level", "user", "retweeted_status", "in_reply_to_screen_name"
]
SLIM_FIELDS = [f.name for f in schemas.POST.fields]
# The archive as text files: one JSON line per record, partition folders read as strings.
ARCHIVE_READ = T.StructType([T.StructField("value", T.StringType())] + list(schemas.ARCHIVE_PARTITIONS.fields))


def archive_rows(p: DataFrame, keywords: str | None = "", tz: str = "UTC") -> DataFrame:
    """Kept deliveries with their hour folder and archived JSON record.

    Keeps original posts matching ``keywords`` (a comma list; empty keeps all). Folders are the
    creation time in ``tz``, null when created_at does not parse.
    """
    kept = post_ops.original_posts(p)
    if keywords and keywords.strip():
        kept = post_ops.track_keywords(kept, keywords)
    return slim_rows(kept, tz)


def slim_rows(kept: DataFrame, tz: str = "UTC", hour: Sequence[str] = ()) -> DataFrame:
    """Each post's delivery, hour folder in ``tz`` and archived JSON record.

    ``hour`` names the columns that hold the hour folder, if it is known already.
    """
    return kept.select(
        "delivery_id",
        *(hour or records.hour_parts(records.post_time("created_at"), tz)),
        records.to_json_lines(records.slim_post(F.struct(*SLIM_FIELDS)))
        .alias("record"),
    )


def archive_posts(spark: SparkSession, data_dir: str, keywords: str | None = "", tz: str = "UTC") -> DataFrame:
    """Every kept delivery with its hour folder and JSON record."""
    p = post_ops.posts(read_table(spark, data_dir, "post_feed"), ARCHIVE_FIELDS)
    return archive_rows(p, keywords, tz)


def write_archive(
    rows: DataFrame, path: str, max_records_per_file: int | None = None, batch_id: int | None = None
) -> None:
    """Write archive rows as JSON lines under hour folders.

    Without ``batch_id`` the rows are appended. With it they go to a ``batch=<id>`` folder inside each
    hour folder, written with dynamic partition overwrite, so writing the same batch again (a replay
    after a failure) replaces exactly that batch's folders and never duplicates records.
    """
    cols, parts = ["record", *PARTITIONS], list(PARTITIONS)
    if batch_id is not None:
        rows = rows.withColumn("batch", F.lit(int(batch_id)))
        cols, parts = cols + ["batch"], parts + ["batch"]
    w = rows.select(*cols).write.partitionBy(*parts)
    if batch_id is None:
        w = w.mode("append")
    else:
        w = w.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", int(max_records_per_file))
    w.text(path)


def stream_archive(rows: DataFrame, path: str, checkpoint: str, max_records_per_file: int | None = None, trigger=None):
    """Append a stream of archive rows; the file sink log makes restarts lose and repeat nothing."""
    return run.to_files(
        rows.select(F.col("record").alias("value"), *PARTITIONS),
        path,
        checkpoint,
        "text",
        PARTITIONS,
        max_records_per_file,
        trigger,
    )


def ingest_archive(
    spark: SparkSession,
    data_dir: str,
    path: str,
    checkpoint: str,
    keywords: str | None = "",
    tz: str = "UTC",
    max_records_per_file: int | None = None,
    trigger: dict | None = None,
):
    """Archive the feed as it arrives. Called again with the same folders, it goes on where it stopped."""
    p = post_ops.posts(stream_table(spark, data_dir, "post_feed"), ARCHIVE_FIELDS)
    return stream_archive(archive_rows(p, keywords, tz), path, checkpoint, max_records_per_file, trigger)


def archive_feed(spark: SparkSession, data_dir: str, keywords: str | None = "", tz: str = "UTC") -> DataFrame:
    """Stream the feed into a new archive, and return every kept delivery with its folder and record."""
    root = storage.fresh_dir(spark, "archive")
    ingest_archive(spark, data_dir, f"{root}/posts", f"{root}/checkpoint", keywords, tz)
    return archive_posts(spark, data_dir, keywords, tz)


def read_archive(spark: SparkSession, path: str, from_hour: str | None = None, to_hour: str | None = None) -> DataFrame:
    """Archived records with their folder values, limited to hours ``from_hour``..``to_hour``
    ('yyyy-MM-dd HH', inclusive); the range prunes folders before any file is read."""
    df = spark.read.schema(ARCHIVE_READ).text(path)
    # Null for the folder of records without a creation time, which is in no range.
    key = F.concat("year", F.lit("-"), "month", F.lit("-"), "day", F.lit(" "), "hour")
    if from_hour:
        df = df.where(key >= F.lit(from_hour))
    if to_hour:
        df = df.where(key <= F.lit(to_hour))
    return df


def record_id() -> Column:
    """The post id of an archived record."""
    return F.get_json_object("value", "$.id").cast("bigint")


def hour_counts(archive: DataFrame) -> DataFrame:
    """Records and distinct post ids per hour folder (ids deduplicated per folder first)."""
    ids = archive.select(*PARTITIONS, record_id().alias("id"))
    per_id = ids.groupBy(*PARTITIONS, "id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy(*PARTITIONS).agg(
        F.sum("n").cast("bigint").alias("records"), F.count("id").alias("posts")
    )


def archive_hour_counts(
    spark: SparkSession, data_dir: str, from_hour: str | None = None, to_hour: str | None = None
) -> DataFrame:
    """Write the archive of the feed, then count records per hour folder in range."""
    path = storage.fresh_dir(spark, "archive")
    write_archive(archive_posts(spark, data_dir), path)
    return hour_counts(read_archive(spark, path, from_hour, to_hour))


def as_records(rows: DataFrame) -> DataFrame:
    """Archive rows in the form that ``snapshots`` keeps."""
    return rows.select(F.col("record").alias("value"), *PARTITIONS)


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the feed in one file per task and hour, merge these files in place, and count every hour's records."""
    root = storage.fresh_dir(spark, "archive")
    snapshots.change(spark, root, as_records(archive_posts(spark, data_dir)))
    snapshots.compact(spark, root)
    return snapshots.read(spark, root).groupBy(*PARTITIONS).agg(F.count(F.lit(1)).alias("records"))


# Reference SQL (DuckDB dialect) of what the archive holds per hour folder, used by the tests: the
# original posts by UTC hour of creation (null folders when created_at does not parse).
_ARCHIVED_SQL = f"""
SELECT id, {records.CREATED_AT_SQL}::TIMESTAMP AS ts FROM ({POSTS_SQL}) WHERE is_original
"""

ARCHIVE_HOUR_COUNTS_SQL = f"""
SELECT strftime(ts, '%Y') AS year, strftime(ts, '%m') AS month, strftime(ts, '%d') AS day, strftime(ts, '%H') AS hour,
       count(*) AS records, count(DISTINCT id) AS posts
FROM ({_ARCHIVED_SQL})
GROUP BY ALL
"""

COMPACT_ARCHIVE_SQL = f"SELECT year, month, day, hour, records FROM ({ARCHIVE_HOUR_COUNTS_SQL})"
