"""Streaming forms of the jobs: the same operators fed by a file stream of a table, with sinks attached.

Each function starts its own query with its own checkpoint folder below the shared root, drains the
input with an ``availableNow`` trigger (or runs with the trigger the caller passes) and returns what
its sink holds, read back through Spark. Running the same function again on the same checkpoint
resumes where the previous run stopped, so totals neither reset nor double.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens import schemas, storage
from feedlens.operators import counts, posts as post_ops, smoothing, windows
from feedlens.plans import archive, flights, hashtags, posts, sentiment, words
from feedlens.plans.words import WORD_PIECES_SQL
from feedlens.sources import read_table, stream_table
from feedlens.streaming import run, totals

TRENDING = T.StructType([T.StructField("hashtag", T.StringType()), T.StructField("count", T.LongType())])


def complete_totals(result: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Run a streaming aggregate in complete mode, keeping each batch's whole result by batch id.

    The aggregate's state is checkpointed, so a restart resumes the totals; ``run.latest_batch_result``
    reads the current result.
    """
    return run.each_batch(result, run.write_batch_result(out), checkpoint, "complete", trigger)


def trending_totals_stream(
    spark: SparkSession,
    data_dir: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
):
    """Running token totals from a stream of the feed, to be read with ``totals.current``.

    A batch writes only the tokens that it holds. A per-trigger file limit sets the pace, and a paused
    query catches up file by file.
    """
    add = totals.add_to(out)

    def count(batch: DataFrame, batch_id: int) -> None:
        add(hashtags.hashtag_totals(post_ops.posts(batch, [])), batch_id)

    return run.each_batch(stream_table(spark, data_dir, "post_feed", max_files_per_trigger), count, checkpoint, trigger=trigger)


WORD_TOTALS = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])


def word_totals_stream(
    spark: SparkSession,
    data_dir: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
):
    """Running word totals from a stream of text lines, to be read with ``totals.current``.

    A batch writes only the words that it holds, and a restart neither resets nor doubles a total.
    ``counts.top_k`` over the totals gives the running top ten.
    """
    add = totals.add_to(out)

    def count(batch: DataFrame, batch_id: int) -> None:
        add(words.word_totals(batch), batch_id)

    return run.each_batch(stream_table(spark, data_dir, "text_lines", max_files_per_trigger), count, checkpoint, trigger=trigger)


def frequent_prefixed_words_stream(
    spark: SparkSession, data_dir: str, out: str, checkpoint: str, prefix: str = "A", n: int = 5, trigger=None
):
    """Words starting with ``prefix`` seen more than ``n`` times, the complete result every batch."""
    lines = stream_table(spark, data_dir, "text_lines")
    return complete_totals(words.prefixed_counts(lines, prefix, n), out, checkpoint, trigger)


def word_feed_stream(spark: SparkSession, data_dir: str, out: str, checkpoint: str, trigger: dict | None = None):
    """Every word occurrence of newly arrived lines, appended batch by batch (only new rows).

    Pass ``trigger={"processingTime": "5 seconds"}`` to run it live every five seconds.
    """
    lines = stream_table(spark, data_dir, "text_lines")
    return run.to_files(words.words(lines, None), out, checkpoint, "parquet", trigger=trigger)


def flight_lines_stream(
    spark: SparkSession,
    data_dir: str,
    out: str,
    checkpoint: str,
    parsed: bool = True,
    trigger: dict | None = None,
    show_schema=print,
):
    """Append the flight text stream, raw or parsed into typed records, after showing its schema."""
    lines = stream_table(spark, data_dir, "flight_lines").select("line_id", "value")
    df = flights.parse_flights(lines) if parsed else lines
    show_schema(df.schema.treeString())
    return run.to_files(df, out, checkpoint, "parquet", trigger=trigger)


def flights_by_country_stream(spark: SparkSession, data_dir: str, out: str, checkpoint: str, trigger=None):
    """Observations per country of the flight text stream, the complete result every batch."""
    lines = stream_table(spark, data_dir, "flight_lines").select("value")
    return complete_totals(counts.count_by(flights.parse_flights(lines), "country"), out, checkpoint, trigger)


def flights_by_state_stream(spark: SparkSession, data_dir: str, out: str, checkpoint: str, trigger=None):
    """Observations per climb state of the flight text stream, the complete result every batch."""
    lines = stream_table(spark, data_dir, "flight_lines").select("value")
    return complete_totals(flights.state_counts(flights.parse_flights(lines)), out, checkpoint, trigger)


def parsed_posts_stream(spark: SparkSession, data_dir: str, out: str, checkpoint: str, trigger: dict | None = None):
    """Parse the feed as a stream with the declared schema and append the typed posts to parquet."""
    feed = stream_table(spark, data_dir, "post_feed")
    return run.to_files(posts.typed_posts(post_ops.posts(feed)), out, checkpoint, "parquet", trigger=trigger)


HASHTAG_SCORES = T.StructType(
    [
        T.StructField("hashtag", T.StringType()),
        T.StructField("polarity", T.DoubleType()),
        T.StructField("subjectivity", T.DoubleType()),
        T.StructField("count", T.LongType()),
    ]
)


def hashtag_sentiment_stream(
    spark: SparkSession,
    data_dir: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    show: Callable[[DataFrame], None] | None = None,
    delay: str = "90 seconds",
):
    """The running per-hashtag sentiment as a stream (update mode).

    Posts may arrive up to ``delay`` behind the newest one and still count in their interval.

    Each non-empty micro-batch writes the new state of the hashtags it touched under
    ``out/batch_id=<id>``; empty batches write nothing. The per-hashtag state is checkpointed, so a
    restarted query continues the same averages. ``latest_hashtag_sentiment`` reads the current table.
    After each such batch, ``show`` (by default a print) gets the ten hashtags with the highest counts.
    """
    feed = stream_table(spark, data_dir, "post_feed", max_files_per_trigger)
    scores = sentiment.first_tag_scores(
        post_ops.english(post_ops.posts(feed, ["lang"])), sentiment.load_lexicon(spark, data_dir)
    )
    updates = smoothing.smoothed_stream(
        scores, "hashtag", ["polarity", "subjectivity"], "received_at", ["received_at", "delivery_id"], 5, delay
    )
    sink = run.write_batch_result(out)
    report = run.report_top("hashtag_scores", "SELECT * FROM hashtag_scores ORDER BY count DESC, hashtag", 10, show)

    def write_nonempty(batch_df: DataFrame, batch_id: int) -> None:
        if not batch_df.isEmpty():
            sink(batch_df, batch_id)
            report(latest_hashtag_sentiment(batch_df.sparkSession, out), batch_id)

    return run.each_batch(updates, write_nonempty, checkpoint, "update", trigger)


def latest_hashtag_sentiment(spark: SparkSession, out: str) -> DataFrame:
    """Per hashtag, the state written by the latest batch that touched it."""
    rows = spark.read.schema(HASHTAG_SCORES.add("batch_id", T.LongType())).parquet(out)
    latest = rows.groupBy("hashtag").agg(
        F.max_by(F.struct("polarity", "subjectivity", "count"), "batch_id").alias("s")
    )
    return latest.select("hashtag", "s.polarity", "s.subjectivity", "s.count")


def sentiment_window_stream(
    spark: SparkSession,
    data_dir: str,
    out: str,
    checkpoint: str,
    delay: str = "90 seconds",
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    show: Callable[[DataFrame], None] | None = None,
):
    """English posts per sentiment label over trailing 90 s windows every 5 s, as a stream.

    The stream counts each post once, in its five seconds; windows are sums of these counts. Each
    micro-batch writes the counts it changed under ``out/batch_id=<id>`` and hands the newest window,
    sorted by count descending, to ``show`` (by default a print). Counts are settled and leave the state once
    the watermark passes them. ``latest_window_counts`` reads all windows. Pass
    ``trigger={"processingTime": "5 seconds"}`` to report every five seconds.
    """
    feed = stream_table(spark, data_dir, "post_feed", max_files_per_trigger)
    scored = sentiment.scored(post_ops.english(post_ops.posts(feed, ["lang"])), sentiment.load_lexicon(spark, data_dir))
    sink = run.write_batch_result(out)
    newest = "SELECT * FROM windows WHERE window_end = (SELECT max(window_end) FROM windows) ORDER BY count DESC, sentiment"
    report = run.report_top("windows", newest, 10, show)

    def keep(batch: DataFrame, number: int) -> None:
        if not batch.isEmpty():
            sink(batch, number)
            last = batch.agg(F.max("pane_end")).first()[0]
            recent = latest_panes(batch.sparkSession, out).where(F.col("pane_end") > last - timedelta(seconds=90))
            report(windows.add_panes(recent, ["sentiment"]).where(F.col("window_end") <= last), number)

    return run.each_batch(windows.pane_count(scored, "received_at", ["sentiment"], delay=delay), keep, checkpoint, "update", trigger)


def latest_panes(spark: SparkSession, out: str) -> DataFrame:
    """Per five seconds and label, the count written by the latest batch that changed it."""
    rows = spark.read.schema("pane_end timestamp, sentiment string, count bigint, batch_id bigint").parquet(out)
    return rows.groupBy("pane_end", "sentiment").agg(F.max_by("count", "batch_id").alias("count"))


def latest_window_counts(spark: SparkSession, out: str) -> DataFrame:
    """Per window end and label, the posts of the 90 s before, as far as the stream has counted them."""
    return windows.add_panes(latest_panes(spark, out), ["sentiment"])


def first_deliveries_stream(
    spark: SparkSession,
    data_dir: str,
    out: str,
    checkpoint: str,
    horizon: str = "24 hours",
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
):
    """Append each post id's first delivery to parquet files, dropping later redeliveries.

    Seen ids live in the query's state store (checkpointed), so a restarted query still drops
    redeliveries of ids it emitted before the stop. A seen id is kept for ``horizon`` of arrival time
    past its first delivery, which bounds the state; a redelivery arriving later than that passes
    as new. Within one micro-batch, which of two copies is kept is not fixed; across batches the
    earlier batch wins.
    """
    feed = stream_table(spark, data_dir, "post_feed", max_files_per_trigger)
    firsts = (
        post_ops.posts(feed, [])
        .withWatermark("received_at", horizon)
        .dropDuplicatesWithinWatermark(["id"])
        .select("id", "delivery_id", "received_at")
    )
    return run.to_files(firsts, out, checkpoint, "parquet", trigger=trigger)


def trending_hashtags_throttled(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int = 1, k: int = 10
) -> DataFrame:
    """Trending hashtags over the whole feed, read at most ``max_files_per_trigger`` files per batch."""
    out = storage.fresh_dir(spark, "trending-totals")
    trending_totals_stream(spark, data_dir, out, storage.fresh_dir(spark, "checkpoint"), max_files_per_trigger)
    return counts.top_k(totals.current(spark, out, TRENDING), "hashtag", k)


def land_posts(spark: SparkSession, data_dir: str, root: str, max_files_per_trigger: int | None = None, trigger: dict | None = None):
    """Read and parse the feed once, and append its posts to ``root/parsed`` for any number of readers."""
    p = post_ops.posts(stream_table(spark, data_dir, "post_feed", max_files_per_trigger), archive.ARCHIVE_FIELDS)
    parsed = p.select("delivery_id", *archive.SLIM_FIELDS, post_ops.is_original().alias("original"))
    return run.to_files(parsed, f"{root}/parsed", f"{root}/checkpoints/parsed", "parquet", trigger=trigger)


def _landed(spark: SparkSession, root: str) -> DataFrame:
    schema = T.StructType([T.StructField("delivery_id", T.LongType()), *schemas.POST.fields, T.StructField("original", T.BooleanType())])
    return spark.readStream.schema(schema).parquet(f"{root}/parsed")


def archive_landed(spark: SparkSession, root: str, max_records_per_file: int | None = None, trigger: dict | None = None):
    """Archive the landed original posts under ``root/archive``."""
    rows = archive.slim_rows(_landed(spark, root).where("original"))
    return archive.stream_archive(rows, f"{root}/archive", f"{root}/checkpoints/archive", max_records_per_file, trigger)


def count_landed(spark: SparkSession, root: str, trigger: dict | None = None):
    """Count the trending tokens of each batch of landed posts under ``root/totals``."""
    add = totals.add_to(f"{root}/totals")

    def count(batch: DataFrame, batch_id: int) -> None:
        add(hashtags.hashtag_totals(batch), batch_id)

    return run.each_batch(_landed(spark, root), count, f"{root}/checkpoints/totals", trigger=trigger)


def landed_totals(spark: SparkSession, root: str) -> DataFrame:
    return totals.current(spark, f"{root}/totals", TRENDING)


def trending_with_archive(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """One read of the feed for both the trending report, which is returned, and the hourly archive.

    Report and archive are queries of their own over the landed posts, each with its own checkpoint:
    if one fails, the other goes on, and the failed one later catches up.
    """
    root = storage.fresh_dir(spark, "trending-with-archive")
    land_posts(spark, data_dir, root)
    count_landed(spark, root)
    archive_landed(spark, root)
    return counts.top_k(landed_totals(spark, root), "hashtag", k)


def first_originals_stream(
    spark: SparkSession, data_dir: str, out: str, checkpoint: str, n: int = 200, max_files_per_trigger: int | None = None, trigger: dict | None = None
) -> DataFrame:
    """Take the first ``n`` original posts as they arrive, then stop the query and return them.

    Started again with the same folders, it takes only what is still missing.
    """
    columns = "delivery_id long, id long"
    spark.createDataFrame([], columns).write.mode("ignore").parquet(f"{out}/batch_id=-1")
    taken, sink, full = spark.read.schema(f"{columns}, batch_id long"), run.write_batch_result(out), threading.Event()

    def take(batch: DataFrame, batch_id: int) -> None:
        missing = n - taken.parquet(out).where(F.col("batch_id") < batch_id).count()
        if missing > 0:
            p = post_ops.posts(batch, ["retweeted_status", "in_reply_to_screen_name"])
            sink(posts.first_originals(p, missing), batch_id)
        if taken.parquet(out).count() >= n:
            full.set()

    query = run.writer(stream_table(spark, data_dir, "post_feed", max_files_per_trigger), checkpoint, trigger=trigger).foreachBatch(take).start()
    while not query.awaitTermination(1):
        if full.is_set():
            query.stop()
    return taken.parquet(out).drop("batch_id")


def long_words_stream(
    spark: SparkSession,
    data_dir: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
):
    """Append words longer than three characters to text files as lines arrive.

    Called again with the same folders, it goes on where it stopped: no word is lost or repeated.
    Files are written with ``\\n`` as the only line separator, so a word with a carriage return in it
    (kept inside words) comes back whole.
    """
    lines = stream_table(spark, data_dir, "text_lines", max_files_per_trigger)
    long = words.longer_than(lines).select(F.col("word").alias("value"))
    return run.to_files(long, out, checkpoint, trigger=trigger, options={"lineSep": "\n"})


def long_words_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream words longer than three characters into text files, then read the files back."""
    path = storage.fresh_dir(spark, "long-words")
    long_words_stream(spark, data_dir, path, storage.fresh_dir(spark, "checkpoint"))
    return spark.read.format("text").option("lineSep", "\n").load(path)


# The lines the text files hold: every word piece longer than three characters.
LONG_WORDS_TO_TEXT_SQL = f"SELECT word AS value FROM ({WORD_PIECES_SQL}) WHERE length(word) > 3"


def tick_window_stream(ticks: DataFrame, size_s: int = 10, slide_s: int = 5, delay: str = "10 seconds") -> DataFrame:
    """The watermarked sliding count per window and tick value, for append output."""
    return windows.sliding_count(ticks, "event_time", ["value"], size_s, slide_s, delay)


#: Every batch saves the state of all partitions, however few ticks it brings.
MONITORED_BATCHES = 20


def monitored_tick_windows(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the tick window stream to a file sink and return its progress, one row per micro-batch.

    By default a batch takes one file, or an equal share of the files if there are more than
    ``MONITORED_BATCHES``, so the time goes by the number of ticks and not by that of files.
    """
    files = len(read_table(spark, data_dir, "ticks").inputFiles())
    ticks = stream_table(spark, data_dir, "ticks", max_files_per_trigger or max(1, -(-files // MONITORED_BATCHES)))
    with run.keeping_reports(spark):
        q = run.to_files(
            tick_window_stream(ticks),
            storage.fresh_dir(spark, "tick-windows"),
            storage.fresh_dir(spark, "checkpoint"),
            "parquet",
        )
    return run.progress_table(spark, q)
