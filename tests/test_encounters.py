"""Close approaches against a comparison of all pairs. Positions are made up for the test."""

import math
import random
from datetime import datetime

import pytest

from feedlens import schemas
from feedlens.plans import encounters


def apart(a, b):
    (lat, lon), (lat2, lon2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_encounters_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    fields = [f.name for f in schemas.AIRCRAFT_STATE.fields]

    def state(icao, lat, lon, altitude=1000.0, ground=False):
        known = {"icao24": icao, "latitude": lat, "longitude": lon, "baro_altitude": altitude, "on_ground": ground}
        return tuple(known.get(f) for f in fields)

    polls = []
    for poll, (lat, lon) in enumerate([(40.0, 0.0), (0.0, 180.0), (89.97, 10.0), (-89.99, -170.0)]):
        states = []
        for i in range(60):
            east = lon + rng.uniform(-0.3, 0.3) / max(0.001, math.cos(math.radians(lat)))
            states.append(state(rng.choice("abcdefgh") + str(i // 2), max(-90.0, min(90.0, lat + rng.uniform(-0.3, 0.3))), (east + 180) % 360 - 180, rng.choice([None, 500.0, 900.0])))
        odd = [state(None, lat, lon), state("x1", None, lon), state("x2", math.nan, lon), state("x3", lat, math.inf), state("x4", lat, lon, ground=True), None]
        polls.append((poll, datetime(2026, 1, 1), states + odd + states[:3]))
    polls += [(90, datetime(2026, 1, 1), None), (91, datetime(2026, 1, 1), [])]

    want = {}
    at = {f: i for i, f in enumerate(fields)}
    for poll, _, states in polls[:4]:
        good = states[:60]
        for a in good:
            for b in good:
                if a[at["icao24"]] < b[at["icao24"]]:
                    km = apart(*((s[at["latitude"]], s[at["longitude"]]) for s in (a, b)))
                    heights = [s[at["baro_altitude"]] for s in (a, b)]
                    gap = None if None in heights else abs(heights[0] - heights[1])
                    key = poll, a[at["icao24"]], b[at["icao24"]]
                    if km <= 9.26 and km < want.get(key, (99,))[0]:
                        want[key] = km, gap
    rows = encounters.encounters(spark.createDataFrame(polls, schemas.FLIGHT_POLLS)).collect()
    got = {(r.poll_id, r.icao24_a, r.icao24_b): (r.distance_km, r.altitude_gap_m) for r in rows}
    assert len(got) == len(rows) and got.keys() == want.keys() and len({k[0] for k in got}) == 4
    for key, (km, gap) in want.items():
        assert got[key] == (pytest.approx(km, abs=1e-6), gap)
