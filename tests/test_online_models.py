"""The models that learn batch by batch, against plain loops over the same rows."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from feedlens.plans import flights, models

START = dt.datetime(2025, 12, 31, 20, 0)


def _interval(at, seconds):
    return int(at.replace(tzinfo=dt.timezone.utc).timestamp()) // seconds


def test_position_clusters_follow_decayed_means(spark):
    # Made-up positions: two far-apart groups that drift; nobody is seen in the third half-hour.
    rows = []
    for batch in (0, 1, 3):
        for i in range(6):
            at = START + dt.timedelta(minutes=30 * batch + i)
            rows += [(at, 10.0 + batch + i / 10, 5.0), (at, -40.0, 100.0 + batch - i / 10)][: 1 if (batch, i) == (3, 0) else 2]
    odd = [(START, None, 5.0), (START, float("nan"), 5.0), (START, 10.0, None)]
    seen = spark.createDataFrame(rows + odd, "polled_at timestamp, latitude double, longitude double")
    found = models.streaming_kmeans(spark, models.positions(seen), k=2, half_life_batches=2.0).collect()

    expected, state = {}, {}
    for batch in (0, 1, 3):
        now = [r for r in rows if _interval(r[0], 1800) == _interval(START, 1800) + batch]
        for north in (True, False):
            mine = [r[1:] for r in now if (r[1] > 0) == north]
            lat, lon, weight = state.get(north, (0.0, 0.0, 0.0))
            kept = weight * 0.5**0.5
            total = kept + len(mine)
            state[north] = tuple((old * kept + sum(p[axis] for p in mine)) / total for axis, old in enumerate((lat, lon))) + (total,)
            expected[START + dt.timedelta(minutes=30 * batch), north] = (*state[north], len(mine))
    got = {(r.batch_start, r.latitude > 0): (r.latitude, r.longitude, r.weight, r.points) for r in found}
    assert len(found) == len(got) and got.keys() == expected.keys()
    for key, figures in expected.items():
        assert got[key] == pytest.approx(figures)


def test_climb_model_is_judged_before_it_learns(spark, sf001):
    examples = models.climb_examples(flights.load_elements(spark, sf001))
    found = models.online_climb_model(spark, examples).orderBy("batch_start").collect()

    batches = defaultdict(list)
    for r in examples.selectExpr("unix_seconds(polled_at) div 600 AS batch", "*").collect():
        batches[r.batch].append((r.state, [r[f] for f in models.CLIMB_FEATURES]))
    known, expected = defaultdict(list), []
    for batch in sorted(batches):
        fits = {}
        for state, points in known.items():
            means = [math.fsum(x) / len(points) for x in zip(*points)]
            fits[state] = len(points), means, [math.fsum((v - m) ** 2 for v in x) / len(points) for x, m in zip(zip(*points), means)]
        floor = max([1e-12] + [1e-9 * v for _, _, spreads in fits.values() for v in spreads])

        def chance(state, point):
            n, means, spreads = fits[state]
            return math.log(n) - sum(math.log(v + floor) / 2 + (x - m) ** 2 / (2 * (v + floor)) for x, m, v in zip(point, means, spreads))

        right = sum(max(sorted(fits), key=lambda s: chance(s, point)) == state for state, point in batches[batch]) if fits else None
        expected.append((len(batches[batch]), len(batches[batch]) if fits else 0, right))
        for state, point in batches[batch]:
            known[state].append(point)
    assert len(expected) > 1
    assert [(r.observations, r.predicted, r.correct) for r in found] == expected


def test_models_of_no_rows_are_empty(spark, sf001):
    none = spark.createDataFrame([], "polled_at timestamp, latitude double, longitude double")
    assert models.streaming_kmeans(spark, none).count() == 0
    unseen = flights.load_elements(spark, sf001).where("false")
    assert models.online_climb_model(spark, models.climb_examples(unseen)).count() == 0
