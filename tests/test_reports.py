"""Answer times, impossible moves and the tracking report against plain Python. Small inputs are made up."""

import json
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from statistics import median

import pytest
from test_legs_and_evaluation import haversine

from feedlens.operators import counts, posts as post_ops
from feedlens.plans import accounts, flights, posts, sentiment, tracking
from feedlens.sources import read_table


def first_posts(spark, data_dir):
    """The first delivery of each post as its JSON object."""
    found = {}
    for row in sorted(read_table(spark, data_dir, "post_feed").collect(), key=lambda r: (r.received_at, r.delivery_id)):
        try:
            post = json.loads(row.value)
        except ValueError:
            continue
        if isinstance(post, dict) and type(post.get("id")) is int and isinstance(post.get("text"), str):
            found.setdefault(post["id"], (row.delivery_id, post))
    return found


def test_medians_equal_sorted_lists(spark):
    rng = random.Random(5)
    rows = [(key, rng.choice([rng.randrange(-500, 500), 7])) for key in range(40) for _ in range(rng.randrange(1, 60))]
    want = defaultdict(list)
    for key, value in rows:
        want[key].append(value)
    df = spark.createDataFrame(rows + [(1, None), (99, None)], "key int, value long")
    for span in (1, 50, 10_000):
        got = {r.key: (r.rows, r.median) for r in counts.medians(df, "key", "value", span).collect()}
        assert got == {key: (len(values), median(values)) for key, values in want.items()}


def test_answer_times_equal_a_plain_loop(spark, sf01):
    known = {i: post for i, (_, post) in first_posts(spark, sf01).items()}
    times = defaultdict(list)
    for post in known.values():
        asked = known.get(post.get("in_reply_to_status_id"))
        if asked and asked["user"]["id"] != post["user"]["id"]:
            times[post["user"]["id"]].append((int(post["timestamp_ms"]) - int(asked["timestamp_ms"])) / 1000)
    got = {r.user_id: (r.answers, r.median_seconds) for r in accounts.reply_times(spark, sf01).collect()}
    assert got == {user: (len(t), pytest.approx(median(t))) for user, t in times.items()} and got


def test_answers_that_do_not_count(spark):
    def post(i, user, ms, answers=None):
        return {"id": i, "text": "x", "user": {"id": user}, "timestamp_ms": ms, "in_reply_to_status_id": answers}

    sent = [
        post(3, 30, "1000", 1),  # comes before the post it answers
        post(1, 10, "5000"),
        post(4, 10, "9000", 1),  # answers itself
        post(5, 30, "12000", 1),
        post(5, 30, "99000", 1),  # delivered again, with other figures
        post(6, 30, None, 1),
        post(7, None, "6000", 1),
        post(8, 40, "6000", 77),  # answers a post that isn't there
        post(9, 50, "6000", "1"),  # not a number
    ]
    at = datetime(2026, 1, 1)
    feed = spark.createDataFrame([(i, at + timedelta(seconds=i), json.dumps(p)) for i, p in enumerate(sent)], "delivery_id long, received_at timestamp, value string")
    got = accounts.answer_times(post_ops.posts(feed)).collect()
    assert [tuple(r) for r in got] == [(30, 2, 1.5)]


def test_moves_equal_a_plain_walk(spark, sf01):
    seen = defaultdict(list)
    for e in flights.load_elements(spark, sf01).collect():
        if None not in (e.icao24, e.latitude, e.longitude):
            seen[e.icao24].append((e.polled_at, e.poll_id, e.latitude, e.longitude))
    want = {}
    for aircraft, points in seen.items():
        points.sort()
        for a, b in zip(points, points[1:]):
            if a[0] != b[0]:
                km = haversine(a[2:], b[2:])
                speed = km * 1000 / (b[0] - a[0]).total_seconds()
                if speed > 200:
                    want[aircraft, b[0]] = (a[0], pytest.approx(km), pytest.approx(speed))
    got = {(r.icao24, r.to_at): (r.from_at, r.distance_km, r.speed) for r in flights.too_fast(flights.load_elements(spark, sf01), 200.0).collect()}
    assert got == want and got


def test_a_wrong_position_gives_two_moves(spark):
    start = datetime(2026, 1, 1, 0, 59, 50)
    track = [(0, 40.0, 179.99), (10, 40.0, -179.99), (20, 50.0, 0.0), (20, 51.0, 0.0), (30, 40.0, -179.95), (40, float("nan"), 0.0), (50, None, 0.0)]
    rows = [("abc", start + timedelta(seconds=s), s, lat, lon) for s, lat, lon in track]
    el = spark.createDataFrame(rows + [(None, start, 1, 1.0, 1.0)], "icao24 string, polled_at timestamp, poll_id long, latitude double, longitude double")
    assert sorted((r.to_at - start).seconds for r in flights.too_fast(el).collect()) == [20, 30]
    assert flights.too_fast(el.limit(0)).count() == flights.legs(el.limit(0)).count() == 0


def test_tracking_report_equals_a_plain_count(spark, sf01):
    known = dict(first_posts(spark, sf01).values())
    labels = {r.delivery_id: r.sentiment for r in sentiment.post_sentiment(spark, sf01).collect()}
    want = defaultdict(lambda: [0, set(), 0, 0, 0])
    for rule, delivery in posts.track_keywords(spark, sf01).collect():
        if delivery in known:
            post = known[delivery]
            created = datetime.strptime(post["created_at"], "%a %b %d %H:%M:%S %z %Y").astimezone(timezone.utc)
            row = want[rule, int(created.timestamp()) // 3600 * 3600]
            row[0] += 1
            row[1].add(post["user"]["id"])
            if delivery in labels:
                row[2 + ["positive", "negative", "neutral"].index(labels[delivery])] += 1
    found = tracking.tracking_report(spark, sf01).selectExpr("rule_id", "unix_seconds(hour)", "posts", "accounts", "positive", "negative", "neutral")
    assert {tuple(r[:2]): list(r[2:]) for r in found.collect()} == {k: [v[0], len(v[1]), *v[2:]] for k, v in want.items()}
