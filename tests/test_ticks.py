"""Tick windows and the late-tick audit against a plain walk through the ticks."""

import bisect
import os
import random
from datetime import datetime, timedelta
from itertools import accumulate

import pandas as pd
import pytest

from feedlens.plans import ticks

DELAY = timedelta(seconds=10)


@pytest.fixture(scope="module")
def odd_ticks():
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd", "ticks.parquet")
    t = pd.read_parquet(path).sort_values(["arrived_at", "value"], kind="mergesort").reset_index(drop=True)
    for c in ("event_time", "arrived_at"):
        t[c] = t[c].dt.tz_localize(None) if t[c].dt.tz is not None else t[c]
    return t


def _naive(ts):
    ts = pd.Timestamp(ts)
    return ts.tz_localize(None) if ts.tz is not None else ts


def _bounds(t):
    """Per (window_start, value): 'sure' when every watermark timing keeps it, 'maybe' otherwise.

    M(r) is the highest event time of rows arriving before r, M10(r) that of rows arriving at least
    10 s before r; a pair is kept when its window ends after M(r) - 10 s and dropped when it ends at
    or before M10(r) - 10 s. Only windows ending at or before the final watermark are reported.
    """
    ev, arr = list(t["event_time"]), list(t["arrived_at"])
    upto = [None]  # upto[k]: highest event time among the first k rows in arrival order
    for e in ev:
        upto.append(e if upto[-1] is None else max(upto[-1], e))
    final = upto[-1] - DELAY
    sure, maybe = set(), set()
    for i, (e, a, v) in enumerate(zip(ev, arr, t["value"])):
        m, m10 = upto[i], upto[bisect.bisect_right(arr, a - DELAY)]
        start = pd.Timestamp(e).floor("5s")
        for s in (start - timedelta(seconds=5), start):
            end = s + timedelta(seconds=10)
            if end > final:
                continue
            if m is None or end > m - DELAY:
                sure.add((s, v))
            elif m10 is None or end > m10 - DELAY:
                maybe.add((s, v))
    return sure, maybe


def test_tick_windows_lie_between_the_watermark_bounds(spark, odd_ticks):
    sure, maybe = _bounds(odd_ticks)
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = ticks.tick_windows(spark, odd).collect()
    pairs = {(_naive(r["window_start"]), r["value"]) for r in got}
    assert all(r["count"] == 1 for r in got)
    assert sure <= pairs
    assert pairs <= sure | maybe
    assert len(sure) > 0

    totals = {}
    for s, _ in pairs:
        totals[s] = totals.get(s, 0) + 1
    got_totals = ticks.tick_window_totals(spark, odd).collect()
    assert {_naive(r["window_start"]): r["count"] for r in got_totals} == totals


def test_highest_earlier_time_in_any_number_of_runs(spark):
    # Half of these made-up ticks arrive in the same moment.
    start = datetime(2026, 1, 1)
    rng = random.Random(3)
    rows = [(v, start + timedelta(seconds=rng.randrange(900)), start + timedelta(seconds=max(300, v))) for v in range(600)]
    df = spark.createDataFrame(rows, "value long, event_time timestamp, arrived_at timestamp")
    seen = [None, *accumulate((r[1] for r in rows), max)]
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    for coalesce in ("true", "false"):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
        assert {r.value: r.high for r in ticks.with_high(df).collect()} == dict(enumerate(seen[:-1]))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert ticks.late(df.limit(0)).count() == ticks.in_time(df.limit(0)).count() == 0


def test_tick_stream_emits_each_closed_window_once_within_bounds(spark, odd_ticks, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from feedlens.plans import live
    from feedlens.sources import stream_table
    from feedlens.streaming import run

    # The ticks as a landing folder of files in arrival order, a few seconds of arrivals each.
    folder = tmp_path / "data" / "ticks.parquet"
    folder.mkdir(parents=True)
    table = pa.Table.from_pandas(odd_ticks, preserve_index=False)
    parts = 6
    for i in range(parts):
        lo, hi = len(odd_ticks) * i // parts, len(odd_ticks) * (i + 1) // parts
        path = folder / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(lo, hi - lo), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    out = str(tmp_path / "out")
    stream = stream_table(spark, str(tmp_path / "data"), "ticks", max_files_per_trigger=1)
    run.to_files(live.tick_window_stream(stream), out, str(tmp_path / "checkpoint"), "parquet")

    got = spark.read.parquet(out).collect()
    pairs = [(_naive(r["window_start"]), r["value"]) for r in got]
    assert len(pairs) == len(set(pairs))  # append mode: each window and value written once
    assert all(r["count"] == 1 for r in got)
    sure, _ = _bounds(odd_ticks)
    # These micro-batches are far longer than 5 s, so the watermark lags and more late rows are kept
    # than with 5 s triggers; still every pair kept under any batching must be there, and every
    # emitted pair must be a real (window, tick) pair of a closed window.
    final = odd_ticks["event_time"].max() - DELAY
    real = set()
    for e, v in zip(odd_ticks["event_time"], odd_ticks["value"]):
        start = pd.Timestamp(e).floor("5s")
        for w in (start - timedelta(seconds=5), start):
            if w + timedelta(seconds=10) <= final:
                real.add((w, v))
    assert sure <= set(pairs) <= real
