"""Estimates against exact figures, within the error that each job states; restarts of the archive."""

from collections import Counter

from feedlens import storage
from feedlens.plans import archive, flights, hashtags, live, posts, words
from feedlens.sources import read_table, stream_table
from feedlens.streaming import run


def check_frequent(estimates, exact, k=10):
    total, tenth = sum(exact.values()), sorted(exact.values(), reverse=True)[k - 1]
    assert len(estimates) == k
    for key, n in estimates.items():
        assert abs(n - exact[key]) <= 0.001 * total and exact[key] >= tenth - 0.002 * total
    assert {key for key, n in exact.items() if n > tenth + 0.002 * total} <= set(estimates)


def test_frequent_items(spark, sf01):
    check_frequent(dict(words.top_words_approx(spark, sf01).collect()), dict(words.word_counts(spark, sf01).collect()))
    check_frequent(dict(hashtags.top_hashtags_approx(spark, sf01).collect()), dict(hashtags.hashtag_counts(spark, sf01).collect()))


def test_distinct_counts(spark, sf01):
    exact = dict(hashtags.hashtag_distinct_users(spark, sf01).collect())
    got = dict(hashtags.hashtag_distinct_users_approx(spark, sf01).collect())
    assert got.keys() == exact.keys()
    assert all(abs(got[t] - n) <= 0.05 * n for t, n in exact.items())
    n_words = words.word_counts(spark, sf01).count()
    assert abs(words.distinct_words_approx(spark, sf01).first()[0] - n_words) <= 0.05 * n_words
    seen = {r.country: r for r in flights.aircraft_by_country(spark, sf01).collect()}
    for row in flights.aircraft_distinct_approx(spark, sf01).collect():
        exact_n = seen[row[0]].aircraft
        assert abs(row[1] - exact_n) <= max(1, 0.05 * exact_n)


def test_quantiles_have_a_bounded_rank_error(spark, sf01):
    delays = sorted(r[0] for r in posts.arrival_delays(posts.load_posts(spark, sf01, ["timestamp_ms"])).collect())
    for row in posts.feed_latency_quantiles(spark, sf01).collect():
        below, upto = sum(d < row.delay_seconds for d in delays), sum(d <= row.delay_seconds for d in delays)
        assert below - 0.001 * len(delays) - 1 <= row.q * len(delays) <= upto + 0.001 * len(delays) + 1


def test_archive_goes_on_after_a_stop(spark, sf01, scratch):
    feed = read_table(spark, sf01, "post_feed").repartition(4)
    feed.write.parquet(f"{scratch}/all")
    parts = sorted(spark.read.parquet(f"{scratch}/all").inputFiles())
    folders = [scratch + x for x in ("/post_feed.parquet", "/archive", "/checkpoint")]
    for part in parts:
        spark.read.parquet(part).write.mode("append").parquet(folders[0])
        archive.ingest_archive(spark, scratch, folders[1], folders[2])
    archive.ingest_archive(spark, scratch, folders[1], folders[2])
    got = Counter(r.value for r in archive.read_archive(spark, folders[1]).collect())
    assert got == Counter(r.record for r in archive.archive_posts(spark, sf01).collect())


def test_long_words_go_on_after_a_stop(spark, sf001, scratch):
    lines = read_table(spark, sf001, "text_lines")
    folders = [scratch + x for x in ("/text_lines.parquet", "/words", "/checkpoint")]
    for part in (0, 1, 2):
        lines.where(lines.line_id % 3 == part).write.mode("append").parquet(folders[0])
        live.long_words_stream(spark, scratch, folders[1], folders[2])
        live.long_words_stream(spark, scratch, folders[1], folders[2])
    got = Counter(r.value for r in spark.read.option("lineSep", "\n").text(folders[1]).collect())
    assert got == Counter(r.value for r in live.long_words_to_text(spark, sf001).collect()) and got


def test_progress_of_more_than_a_hundred_batches(spark, sf001, scratch):
    read_table(spark, sf001, "ticks").repartition(104).write.parquet(f"{scratch}/ticks.parquet")
    ticks = stream_table(spark, scratch, "ticks", 1)
    with run.keeping_reports(spark):
        query = run.each_batch(ticks, lambda batch, i: None, f"{scratch}/checkpoint")
    assert run.progress_table(spark, query).select("batch_id").distinct().count() >= 104


def test_only_own_folders_are_removed(spark, scratch):
    path = storage.fresh_dir(spark, "test")
    spark.range(3).write.parquet(path)
    spark.range(3).write.parquet(f"{scratch}/other")
    assert storage.is_file(spark, spark.read.parquet(path).inputFiles()[0]) and not storage.is_file(spark, path)
    assert storage.remove_written(spark) >= 1 and storage.remove_written(spark) == 0
    assert spark.read.parquet(f"{scratch}/other").count() == 3
    assert not storage._file_system(spark, path)[0].exists(storage._file_system(spark, path)[1])
