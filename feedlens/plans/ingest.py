"""The whole ingest as one stream, and the archive it keeps: ordered by post, free of deleted posts, compact.

Of a post that is delivered more than once, the earliest delivery counts, in whatever order the files
arrive. A batch looks up earlier deliveries only among posts of the same age: the log of outcomes lies in folders
by span of post ids, which ascend with time. If an earlier delivery turns up late, the batch corrects the log
and swaps the archived record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens import storage
from feedlens.functions import records
from feedlens.operators import posts as post_ops, snapshots, tables
from feedlens.plans import archive
from feedlens.plans.posts import load_feed
from feedlens.sources import stream_table
from feedlens.streaming import run

_ID = T.StructType([T.StructField("id", T.LongType())])
NOTICE = T.StructType([T.StructField("delete", T.StructType([T.StructField("status", _ID)]))])

#: ``about`` is the id of the post, or of the post that a notice deletes; ``folder`` the post's hour folder.
LOG = "delivery_id long, received_at timestamp, about long, outcome string, folder string"
LOG_COLUMNS = [field.split()[0] for field in LOG.split(", ")]
#: Post ids that agree above these bits share a folder of the log: about 35 minutes of posts.
SPAN_BITS = 43


def deleted_id(value: str = "value") -> Column:
    """The id that a delete notice names; null for other messages."""
    return records.parse_json(value, NOTICE)["delete"]["status"]["id"]


def sort_messages(feed: DataFrame) -> DataFrame:
    """The messages with their fields, hour, and the columns of the log.

    The outcome is ``malformed`` for all but one valid JSON document, ``notice`` for valid messages that
    are no posts, ``dropped`` for reposts and replies, and ``archived`` for every other post.
    """
    rows = post_ops.messages(feed, archive.ARCHIVE_FIELDS)
    outcome = (
        F.when(~records.is_valid_json("value"), "malformed")
        .when(~post_ops.is_post(), "notice")
        .when(post_ops.is_original(), "archived")
        .otherwise("dropped")
    )
    rows = rows.withColumn("outcome", outcome)
    about = F.when(F.col("outcome") == "notice", deleted_id()).when(F.col("outcome") != "malformed", F.col("id"))
    parts = dict(zip(snapshots.HOUR, records.hour_parts(records.post_time("created_at"))))
    return rows.withColumns({"about": about} | parts).withColumn("folder", snapshots.hour_folder())


def to_write(rows: DataFrame) -> DataFrame:
    """What is still needed of sorted messages: the text of malformed ones, and the archived fields of archived posts."""
    needed = {"value": "malformed"} | dict.fromkeys(archive.SLIM_FIELDS, "archived")
    fields = (F.when(F.col("outcome") == outcome, F.col(name)).alias(name) for name, outcome in needed.items())
    return rows.select(*LOG_COLUMNS, *snapshots.HOUR, *fields)


def _is_post() -> Column:
    return F.col("outcome").isin("archived", "dropped", "redelivery")


def _earlier(spark: SparkSession, root: str, batch: int, rows: DataFrame) -> DataFrame:
    """The posts logged before ``batch`` whose ids are near those in ``rows``."""
    paths = storage.existing(spark, [f"{root}/outcomes"])
    if paths:
        spans = rows.where(_is_post()).select(F.shiftright("about", SPAN_BITS).alias("span")).distinct().collect()
        paths = storage.existing(spark, (f"{root}/outcomes/span={r['span']}" for r in spans))
    if not paths:
        return spark.createDataFrame([], LOG)
    log = spark.read.schema(f"{LOG}, batch long").option("basePath", f"{root}/outcomes").parquet(*paths)
    return log.where((F.col("batch") < batch) & _is_post()).drop("batch", "span")


def ingest(spark: SparkSession, data_dir: str, root: str, max_files_per_trigger: int | None = None, trigger: dict | None = None):
    """Send every message of the feed to one place below ``root``, batch by batch.

    ``outcomes`` logs what became of each message, ``quarantine`` gets the malformed ones unchanged and
    ``posts`` is the archive, to be read with ``snapshots.read``. A batch that is repeated after a
    failure writes the same again. Called again with the same ``root``, the ingest goes on where it stopped.
    """

    def settle(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        # Kept once, in parts of even size however large the files are.
        rows = to_write(sort_messages(batch)).hint("rebalance", "delivery_id").persist()
        try:
            rows.where("outcome = 'malformed'").select("delivery_id", "received_at", "value").write.mode("overwrite").parquet(f"{root}/quarantine/batch={number}")
            delivery = F.struct("received_at", "delivery_id", "outcome", "folder")
            now = rows.where(_is_post()).groupBy("about").agg(F.min(delivery).alias("now"))
            before = _earlier(session, root, number, rows).groupBy("about").agg(F.min(delivery).alias("before"))
            # The posts whose earliest delivery so far is in this batch, and what they replace.
            first = now.join(before, "about", "left").where("before is null or now < before")
            first = first.select("about", F.col("now.delivery_id").alias("winner"), "before").persist()
            replaced = first.where("before is not null").select("about", "before.*")

            winners = first.select("winner")
            settled = rows.join(winners, F.col("delivery_id") == F.col("winner"), "left")
            settled = settled.withColumn("outcome", F.when(_is_post() & F.col("winner").isNull(), "redelivery").otherwise(F.col("outcome")))

            log = settled.select(*LOG_COLUMNS).unionByName(replaced.withColumn("outcome", F.lit("redelivery")).select(*LOG_COLUMNS))
            log = log.withColumns({"span": F.shiftright("about", SPAN_BITS), "batch": F.lit(number)}).hint("rebalance", "span")
            log.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("span", "batch").parquet(f"{root}/outcomes")

            new = archive.as_records(archive.slim_rows(settled.where("outcome = 'archived'"), hour=snapshots.HOUR))
            gone = replaced.where("outcome = 'archived'")
            hours = [r["folder"] for r in gone.select("folder").distinct().collect()]
            if hours:
                held = snapshots.read(session, f"{root}/posts", hours)
                new = held.join(gone, archive.record_id() == F.col("about"), "left_anti").unionByName(new)
            snapshots.change(session, f"{root}/posts", new, replace=hours, step=number)
            first.unpersist()
        finally:
            rows.unpersist()

    return run.each_batch(stream_table(spark, data_dir, "post_feed", max_files_per_trigger), settle, f"{root}/checkpoint", trigger=trigger)


def read_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What became of every message that ``ingest`` took in, by the latest word on it."""
    log = spark.read.schema(f"{LOG}, batch long").parquet(f"{root}/outcomes")
    latest = log.groupBy("delivery_id").agg(F.max_by(F.struct("received_at", "about", "outcome", "folder"), "batch").alias("last"))
    return latest.select("delivery_id", "last.*")


def ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest over the feed into new folders, and tell where each message went."""
    root = storage.fresh_dir(spark, "ingest")
    ingest(spark, data_dir, root)
    return read_outcomes(spark, root).select("delivery_id", "outcome")


def maintain(spark: SparkSession, data_dir: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the archive below ``root`` up to date with the feed, and return its records.

    Takes in what is new, removes posts that notices delete, whichever came first, and merges small
    files. Each step swaps whole hours, so readers of ``{root}/posts`` find a complete archive
    throughout, and a run that was stopped is made good by the next.
    """
    ingest(spark, data_dir, root, max_files_per_trigger)
    log = read_outcomes(spark, root)
    deleted = log.where("outcome = 'notice' and about is not null").select("about").distinct()
    held = log.where("outcome = 'archived'").join(deleted, "about", "left_semi").select("about", "folder")
    # Written, so that the log is read once for all that follows.
    gone = tables.write_version(spark, deleted.withColumn("folder", F.lit(None).cast("string")).unionByName(held), "deleted-posts")
    hours = [r["folder"] for r in gone.where("folder is not null").select("folder").distinct().collect()]
    snapshots.remove(spark, f"{root}/posts", gone.select("about"), archive.record_id(), hours=hours, merge=True)
    snapshots.compact(spark, f"{root}/posts")
    return snapshots.read(spark, f"{root}/posts")


def maintain_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep an archive of the feed from first to last, and return what a reader then finds in it."""
    found = maintain(spark, data_dir, storage.fresh_dir(spark, "maintained-archive"))
    return found.select(archive.record_id().alias("id"), *snapshots.HOUR, F.col("value").alias("record"))


def deleted_ids(feed: DataFrame) -> DataFrame:
    """The distinct ``post_id`` that delete notices name."""
    return feed.select(deleted_id().alias("post_id")).where("post_id is not null").distinct()


def purge(spark: SparkSession, root: str, deleted: DataFrame) -> DataFrame:
    """Remove the posts in ``deleted`` from the archive at ``root``; return how many records each of them had.

    Only the hours that hold such posts are written again. Purging twice changes nothing.
    """
    held = snapshots.read(spark, root).select(archive.record_id().alias("post_id"))
    counts = held.join(deleted, "post_id", "left_semi").groupBy("post_id").agg(F.count("*").alias("n"))
    removed = tables.write_version(spark, deleted.join(counts, "post_id", "left").select("post_id", F.coalesce("n", F.lit(0)).cast("long").alias("removed")), "removed-posts")
    snapshots.remove(spark, root, removed.where("removed > 0").select("post_id"), archive.record_id())
    return removed


def purge_deleted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the feed, remove the posts that its notices delete, and count the records removed of each."""
    root = storage.fresh_dir(spark, "archive")
    snapshots.change(spark, root, archive.as_records(archive.archive_posts(spark, data_dir)))
    return purge(spark, root, tables.write_version(spark, deleted_ids(load_feed(spark, data_dir)), "deleted-posts"))
