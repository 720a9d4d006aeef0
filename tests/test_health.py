"""The report on the feed's health, and live reports that go on in silence. Messages are made up."""

import os
import time
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from feedlens.plans import health, ingest, live
from feedlens.sources import read_table, stream_counter
from feedlens.streaming import run

def wait_for(spark, path, enough, seconds=180):
    """The rows of a table that a running query appends to, as soon as there are enough."""
    rows = []
    for _ in range(2 * seconds):
        if os.path.exists(f"{path}/_spark_metadata/0"):
            rows = spark.read.parquet(path).collect()
        if enough(rows):
            break
        time.sleep(0.5)
    return rows


OUTCOMES = ("malformed", "notice", "redelivery", "dropped", "archived")


def test_intervals_equal_a_plain_count(spark, sf001):
    outcome = {r.delivery_id: r.outcome for r in ingest.ingest_feed(spark, sf001).collect()}
    seen = defaultdict(Counter)
    for r in read_table(spark, sf001, "post_feed").selectExpr("delivery_id", "unix_seconds(received_at) s").collect():
        seen[r.s // 5 * 5][outcome[r.delivery_id]] += 1
    want, last = {}, None
    for start in sorted(seen):
        malformed, notices, repeated, dropped, archived = (seen[start][o] for o in OUTCOMES)
        want[start] = (seen[start].total(), malformed, notices, repeated, dropped + archived, None if last is None else start - last - 5)
        last = start
    got = health.feed_health(spark, sf001).selectExpr("unix_seconds(interval_start)", "messages", "malformed", "notices", "redeliveries", "posts", "silent_seconds")
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == want


def test_silence_across_days(spark):
    start = datetime(2026, 1, 1, 23, 59, 58)
    rows = [(start + timedelta(seconds=s), "archived") for s in (0, 2, 1, 100_000)]
    got = health.intervals(spark.createDataFrame(rows, "received_at timestamp, outcome string")).orderBy("interval_start").collect()
    assert [(r.messages, r.silent_seconds) for r in got] == [(2, None), (1, 0), (1, 99_990)]


def test_counter_goes_on_over_a_restart(spark, scratch):
    ticks = live.tick_window_stream(stream_counter(spark, 5), delay="0 seconds", size_s=2, slide_s=1)
    for run_number in (1, 2, 3):
        query = run.to_files(ticks, f"{scratch}/out", f"{scratch}/checkpoint", "parquet", trigger={"processingTime": "1 second"})
        wait_for(spark, f"{scratch}/out", lambda rows: len(rows) > 30 * run_number)
        query.stop()
    found = Counter(r.value for r in spark.read.parquet(f"{scratch}/out").collect())
    # Every value is in two windows, of which the first and the last ones may still be open.
    assert sorted(found) == list(range(len(found))) and len(found) > 20
    assert {found[v] for v in range(len(found) - 5)} == {2} and max(found.values()) == 2


def test_watch_reports_silence_and_resumes(spark, scratch):
    def send(*values):
        now = datetime.now()
        spark.createDataFrame([(i, now, v) for i, v in enumerate(values)], "delivery_id long, received_at timestamp, value string").coalesce(1).write.mode("append").parquet(f"{scratch}/post_feed.parquet")

    sent = 0
    for values in (['{"id": 1, "text": "a"}', '{"id": 1, "te', "{}"], ['{"id": 2, "text": "b"}']):
        send(*values)
        sent += len(values)
        query = health.watch(spark, scratch, f"{scratch}/out", f"{scratch}/checkpoint", 1, "2 seconds", {"processingTime": "1 second"})
        rows = wait_for(spark, f"{scratch}/out", lambda rows: sum(r.messages for r in rows) >= sent and any(r.messages == 0 for r in rows))
        query.stop()
    assert len({r.interval_start for r in rows}) == len(rows)
    assert sorted((r.messages, r.malformed, r.posts) for r in rows if r.messages) == [(1, 0, 1), (3, 1, 1)]
    assert any(r.messages == 0 for r in rows)
