"""JSON bodies, post times and hour folders at their edges. Messages are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.functions import records
from feedlens.operators import posts as post_ops
from feedlens.operators.smoothing import smoothed
from feedlens.plans import archive, models, posts as plans

BODIES = [
    ('{"id":1,"text":"caf\\u00e9 \\"x\\"","lang":"en"}', (1, 'café "x"', "en"), True),
    ('{"id":2,"text":"t","lang":5} \n', (2, "t", None), True),
    ('{"id":3,"text":123}', None, True),
    ('{"id":3,"text":true}', None, True),
    ('{"id":3,"text":{"a":1}}', None, True),
    ('{"id":"3","text":"t"}', None, True),
    ('{"id":1.5,"text":"t"}', None, True),
    ('{"id":4,"id":5,"text":"last counts"}', (5, "last counts", None), True),
    ('{"id":6,"text":"t"} trailing', None, False),
    ('{"id":6,"text":"t"}{"id":7,"text":"t"}', None, False),
    ('{"id":6,"text":"t"},{"id":7,"text":"t"}', None, False),
    ('{"id":6,"text":"t"}] junk', None, False),
    ('{"id":6,"text":"t"', None, False),
    ("{'id':6,'text':'t'}", None, False),
    ('[{"id":6,"text":"t"}]', None, True),
    ("null", None, True),
    ("", None, False),
    ("  ", None, False),
]


def test_posts_and_valid_json(spark):
    feed = spark.createDataFrame([(i, b) for i, (b, _, _) in enumerate(BODIES)], "delivery_id long, value string")
    got = {r.delivery_id: (r.id, r.text, r.lang) for r in post_ops.posts(feed, ["lang"]).collect()}
    assert got == {i: p for i, (_, p, _) in enumerate(BODIES) if p}
    valid = {r.delivery_id for r in feed.where(records.is_valid_json("value")).collect()}
    assert valid == {i for i, (_, _, v) in enumerate(BODIES) if v}


def test_flights_keep_a_row_for_every_line(spark):
    lines = ['{"country":"ES","velocity":NaN,"longitude":"x"}', '{"country":5}', '{"country":"ES"} junk', "junk", "null", "[]"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    rows = df.select("i", F.inline(F.array(records.parse_flight("value")))).orderBy("i").collect()
    assert [r.country for r in rows] == ["ES", None, None, None, None, None]
    assert rows[0].velocity != rows[0].velocity and rows[0].longitude is None


def test_post_times_need_a_weekday_and_folders_ignore_the_session_zone(spark):
    texts = ["Wed Dec 31 20:44:56 +0000 2025", "??? Dec 31 20:44:56 +0000 2025", "Dec 31 20:44:56 +0000 2025", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for session in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", session)
            rows = df.select("i", *records.hour_parts(records.post_time("t"))).orderBy("i").collect()
            assert [tuple(r)[1:] for r in rows] == [("2025", "12", "31", "20")] + [(None,) * 4] * 3
            madrid = df.limit(1).select(*records.hour_parts(records.post_time("t"), "Europe/Madrid")).first()
            assert madrid.hour == "21"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_hour_ranges_leave_out_records_without_a_time(spark, scratch):
    rows = [("{}", "2025", "12", "31", "20"), ("{}", None, None, None, None)]
    archive.write_archive(spark.createDataFrame(rows, "record string, year string, month string, day string, hour string"), scratch + "/a")
    assert archive.read_archive(spark, scratch + "/a").count() == 2
    assert archive.read_archive(spark, scratch + "/a", to_hour="2026-01-01 00").count() == 1


def test_delays_survive_huge_clock_values(spark):
    at = dt.datetime(2026, 1, 1)
    df = spark.createDataFrame([(at, v) for v in ("999999999999999999", "9" * 30, "x", None, "0")], "received_at timestamp, timestamp_ms string")
    delays = [r[0] for r in plans.arrival_delays(df).collect()]
    assert len(delays) == 2 and max(delays) == pytest.approx(1767225600)


def test_many_rules_and_empty_ones(spark):
    rules = [(i, f"word{i} other, ,x{i}") for i in range(20_000)] + [(30_000, None), (30_001, " , ")]
    feed = spark.createDataFrame([(1, "Other WORD7 x9"), (2, "word8"), (3, "")], "delivery_id long, text string")
    found = plans.rule_matches(feed, spark.createDataFrame(rules, "rule_id long, keywords string")).collect()
    every = {(r, d) for r in (30_000, 30_001) for d in (1, 2, 3)}
    assert {tuple(r) for r in found} == every | {(7, 1), (9, 1)} and len(found) == 8


def test_running_average_over_thousands_of_batches(spark):
    start = dt.datetime(2026, 1, 1)
    values = {"busy": [(i * 37 % 101) / 7 for i in range(5000)], "rare": [4.0, 1.0]}
    rows = [(k, start + dt.timedelta(seconds=5 * i * (1 if k == "busy" else 9999)), v) for k, vs in values.items() for i, v in enumerate(vs)]
    got = {r.key: r for r in smoothed(spark.createDataFrame(rows, "key string, at timestamp, v double"), "key", ["v"], "at", ["at"]).collect()}
    for key, vs in values.items():
        state = vs[0]
        for v in vs[1:]:
            state = (state + v) / 2
        assert got[key].v == pytest.approx(state, rel=1e-12) and got[key]["count"] == len(vs)


def test_incremental_model_never_prefers_a_label_for_unseen_words(spark):
    from feedlens.plans import ratings

    training = spark.createDataFrame([(1, "positive", ["good"]), (2, "negative", ["bad"])], "id long, label string, tokens array<string>")
    model, vocabulary = models.model_from_counts(models.label_counts(training))
    assert vocabulary == 2
    texts = spark.createDataFrame([(1, ["good"]), (2, ["bad"]), (3, ["good", "good", "bad"])], "id long, tokens array<string>")
    assert dict(ratings.predict(texts, model).collect()) == {1: "positive", 2: "negative", 3: "positive"}
    labels = training.select(F.col("id").alias("post_id"), "label")
    whole = ratings.train(training.select("id", "tokens"), labels)
    rounded = [sorted((r.label, r.token or "", round(r.log_prob, 12)) for r in m.collect()) for m in (model, whole)]
    assert rounded[0] == rounded[1]
