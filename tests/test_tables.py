"""Keyed merges: re-running or splitting the input into batches gives the same table."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from feedlens.operators import tables
from feedlens.plans import flights, posts


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_user_profiles_merge_is_idempotent_and_split_invariant(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    p = posts.load_posts(spark, odd, ["user"])
    whole = tables.merge_user_state(None, p)
    first, second = p.where(F.col("delivery_id") % 2 == 0), p.where(F.col("delivery_id") % 2 == 1)
    in_two = tables.merge_user_state(tables.write_version(spark, tables.merge_user_state(None, first), "t"), second)
    again = tables.merge_user_state(tables.write_version(spark, whole, "t"), p)
    expected = _rows(tables.profiles_from_state(whole))
    assert expected
    assert _rows(tables.profiles_from_state(in_two)) == expected
    assert _rows(tables.profiles_from_state(again)) == expected
    assert _rows(posts.upsert_user_profiles(spark, odd)) == expected


def test_copies_of_a_post_are_settled_by_first_delivery(spark):
    """Copies that differ, made up for the test, give the same profile in any split and order."""
    rows = [(d, datetime(2026, 1, 1, 0, 0, s), 7, (1, f"name {d}", d, d)) for d, s in [(3, 9), (5, 2), (4, 2), (9, 30)]]
    p = spark.createDataFrame(rows, "delivery_id long, received_at timestamp, id long, user struct<id: long, screen_name: string, followers_count: long, friends_count: long>")
    for order in ([3, 4, 5, 9], [9, 5, 4, 3], [4, 9, 3, 5]):
        state = None
        for delivery in order:
            state = tables.merge_user_state(state, p.where(F.col("delivery_id") == delivery))
        assert _rows(tables.profiles_from_state(state)) == [(1, "name 4", 4, 4, 7, 1)]


def test_latest_by_key_keeps_the_greatest_order(spark):
    # Made-up rows for the test: key 1 has a tie on the order column's first part.
    df = spark.createDataFrame(
        [(1, 5, 1, "a"), (1, 5, 2, "b"), (1, 3, 9, "c"), (2, None, 1, "d"), (2, 1, 0, "e")],
        "k int, t int, s int, v string",
    )
    got = {r["k"]: r["v"] for r in tables.latest_by_key(df, "k", ["t", "s"]).collect()}
    assert got == {1: "b", 2: "e"}


def test_latest_states_merge_is_idempotent_and_split_invariant(spark):

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    el = flights.load_elements(spark, odd)
    early, late = el.where(F.col("poll_id") % 2 == 0), el.where(F.col("poll_id") % 2 == 1)

    def keyed(df):
        # Within one poll an aircraft may appear twice and either copy may win, so compare the poll.
        return sorted(tuple(r) for r in df.select("icao24", "poll_id", "polled_at").collect())

    whole = flights.merge_latest_states(None, el)
    stored = tables.write_version(spark, flights.merge_latest_states(None, early), "t")
    assert keyed(flights.merge_latest_states(stored, late)) == keyed(whole)
    assert keyed(flights.merge_latest_states(tables.write_version(spark, whole, "t"), el)) == keyed(whole)
    assert keyed(flights.aircraft_latest_state(spark, odd)) == keyed(whole)


def test_kept_tables_grow_from_run_to_run(spark, sf001, scratch):
    once = posts.upsert_user_profiles(spark, sf001, f"{scratch}/profiles").collect()
    again = posts.upsert_user_profiles(spark, sf001, f"{scratch}/profiles").collect()
    assert sorted(again) == sorted(once) and len(once) > 0
    el = flights.load_elements(spark, sf001)
    early = tables.update(spark, f"{scratch}/states", lambda known: flights.merge_latest_states(known, el.where("poll_id % 2 = 0")))
    assert early.count() > 0
    merged = flights.aircraft_latest_state(spark, sf001, f"{scratch}/states")
    assert merged.exceptAll(flights.latest_states(el)).isEmpty() and merged.count() == flights.latest_states(el).count()


def test_flight_feed_files_are_flight_text(spark, sf001, scratch):
    lines = flights.feed_lines(flights.load_elements(spark, sf001))
    flights.write_feed(lines, f"{scratch}/feed")
    parsed = flights.parse_flights(spark.read.text(f"{scratch}/feed"))
    inside = flights.within_bbox(flights.load_elements(spark, sf001), **flights.BBOX).select(*parsed.columns)
    assert parsed.count() == inside.count() > 0 and parsed.exceptAll(inside).isEmpty()
