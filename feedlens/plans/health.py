"""The state of the post feed, interval by interval: good, malformed and repeated messages, and silence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens import storage
from feedlens.functions import records
from feedlens.operators import posts as post_ops, tables, windows
from feedlens.plans import ingest
from feedlens.sources import stream_counter, stream_table
from feedlens.streaming import run


def intervals(outcomes: DataFrame, interval_s: int = 5) -> DataFrame:
    """Per interval with messages, their outcomes and how long the feed was silent before.

    ``outcomes`` has what ``ingest.read_outcomes`` returns. The first interval has no silence before it.
    """
    at, kind = F.unix_seconds("received_at"), F.col("outcome")
    kinds = {"malformed": kind == "malformed", "notices": kind == "notice", "redeliveries": kind == "redelivery", "posts": kind.isin("dropped", "archived")}
    found = outcomes.groupBy((at - F.pmod(at, F.lit(interval_s))).alias("start")).agg(F.count("*").alias("messages"), *(F.count_if(c).alias(n) for n, c in kinds.items()))
    found = tables.write_version(outcomes.sparkSession, found, "feed-intervals").withColumns({"feed": F.lit(0), "day": F.expr("start div 86400")})
    silent = F.col("start") - F.col("before") - interval_s
    found = windows.with_neighbour(found, "feed", "day", "start", "start", "before")
    return found.select(F.timestamp_seconds("start").alias("interval_start"), "messages", *kinds, silent.alias("silent_seconds"))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in the feed, and report its health for every five seconds in which it sent something."""
    root = storage.fresh_dir(spark, "ingest")
    ingest.ingest(spark, data_dir, root)
    return intervals(ingest.read_outcomes(spark, root))


def watch(spark: SparkSession, data_dir: str, out: str, checkpoint: str, interval_s: int = 5, delay: str = "10 seconds", trigger: dict | None = None):
    """Report live on every interval, also on those in which the feed is silent.

    A live counter runs beside the feed: it gives each interval at least one row and closes the interval
    in time, though no message comes. Each is appended once to the files in ``out``: its messages, and how many
    of them are malformed or posts. Messages later than ``delay`` no longer count. Pass
    ``trigger={"processingTime": "5 seconds"}`` to run it until it is stopped; started again with the same
    folders, it also reports on the time in between.
    """
    feed = post_ops.messages(stream_table(spark, data_dir, "post_feed"), [])
    sent = feed.select("received_at", F.lit(1).alias("message"), (~records.is_valid_json("value")).alias("malformed"), post_ops.is_post().alias("post"))
    clock = stream_counter(spark).select("event_time", F.lit(0), F.lit(False), F.lit(False))
    per_interval = windows.watermark(sent.unionAll(clock), "received_at", delay).groupBy(F.window("received_at", f"{interval_s} seconds").alias("w"))
    report = per_interval.agg(F.sum("message").alias("messages"), F.count_if("malformed").alias("malformed"), F.count_if("post").alias("posts"))
    return run.to_files(report.select(F.col("w.start").alias("interval_start"), "messages", "malformed", "posts"), out, checkpoint, "parquet", trigger=trigger)
