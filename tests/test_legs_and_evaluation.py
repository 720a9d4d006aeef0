"""Flight legs and the evaluation of sentiment methods against plain Python. Posts are made up."""

import math
from collections import Counter, defaultdict

import pytest

from feedlens.plans import flights, ratings
from feedlens.sources import read_table


def haversine(a, b):
    (lat, lon), (lat2, lon2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_legs_equal_a_plain_walk(spark, sf001):
    seen = defaultdict(list)
    for poll in read_table(spark, sf001, "flight_polls").collect():
        for s in poll.states or []:
            if s and s.icao24 is not None and all(x is not None and math.isfinite(x) for x in (s.latitude, s.longitude)):
                seen[s.icao24].append((poll.polled_at, poll.poll_id, s.latitude, s.longitude))
    want = {}
    for aircraft, points in seen.items():
        points.sort()
        for i, p in enumerate(points):
            if i == 0 or (p[0] - points[i - 1][0]).total_seconds() > 1800:
                leg = want[aircraft, p[0]] = [p[0], 0, 0.0]
            else:
                leg[2] += haversine(points[i - 1][2:], p[2:])
            leg[0], leg[1] = p[0], leg[1] + 1
    got = {(r.icao24, r.leg_start): [r.leg_end, r.points, r.distance_km] for r in flights.flight_legs(spark, sf001).collect()}
    assert got.keys() == want.keys() and len(got) > 10
    for key, leg in want.items():
        assert got[key][:2] == leg[:2] and got[key][2] == pytest.approx(leg[2], abs=1e-6)


def test_distance_across_the_date_line(spark):
    lit = flights.F.lit
    km = spark.range(1).select(flights.great_circle_km(lit(0.0), lit(179.0), lit(0.0), lit(-179.0))).first()[0]
    assert km == pytest.approx(haversine((0, 179), (0, 181)))


def test_each_fold_is_judged_by_the_others(spark):
    texts = {0: ("good", "positive"), 5: ("good", "positive"), 1: ("good", "positive"), -4: ("bad", "negative"), 2: ("bad bad", "negative"), 3: ("odd", "neutral")}
    rated = spark.createDataFrame([(i, *v) for i, v in texts.items()], "id long, text string, label string")
    lexicon = spark.createDataFrame([("good", "term", 1.0, 1.0, None)], "word string, role string, polarity double, subjectivity double, factor double")
    lexicon = lexicon.selectExpr("word", "role", *(f"cast({c} as decimal(4,3)) {c}" for c in ("polarity", "subjectivity", "factor")))

    def guess(i):
        others = [(t.split(), label) for j, (t, label) in texts.items() if j % 5 != i % 5]
        vocabulary = {w for t, _ in others for w in t}
        scores = {}
        for label in {label for _, label in others}:
            own = [w for t, c in others for w in t if c == label]
            scores[label] = math.log(sum(c == label for _, c in others) / len(others)) + sum(math.log((own.count(w) + 1) / (len(own) + len(vocabulary))) for w in texts[i][0].split() if w in vocabulary)
        return min(label for label, s in scores.items() if s > max(scores.values()) - 1e-9)

    want = Counter(("bayes", label, guess(i)) for i, (_, label) in texts.items())
    want.update(("lexicon", label, "positive" if t == "good" else "neutral") for t, label in texts.values())
    rows = ratings.confusion(rated, lexicon).collect()
    assert {(r.method, r.actual, r.predicted): r.posts for r in rows} == dict(want)
    alone = ratings.confusion(rated.where("id = 3"), lexicon).where("method = 'bayes'").collect()
    assert [(r.predicted, r.posts) for r in alone] == [(None, 1)]


def test_evaluation_counts_every_rated_post_once_per_method(spark, sf001):
    rows = ratings.sentiment_evaluation(spark, sf001).collect()
    totals = Counter()
    for r in rows:
        totals[r.method] += r.posts
    assert totals["lexicon"] == totals["bayes"] > 0
