"""The ingest stream and the removal of deleted posts, on made-up messages."""

import json
from datetime import datetime, timedelta

import pytest

from feedlens import schemas
from feedlens.operators import snapshots
from feedlens.plans import archive, ingest
from feedlens.plans.posts import load_feed

CREATED = "Wed Dec 31 20:44:56 +0000 2025"


def post(id, **more):
    return json.dumps({"id": id, "text": f"post {id}", "created_at": CREATED} | more)


MESSAGES = [
    (post(1), "archived"),
    ("", "malformed"),
    ('{"id": 5, "te', "malformed"),
    (post(2) + " trailing", "malformed"),
    ('{"limit": {"track": 3}}', "notice"),
    ('{"id": 7, "text": 5}', "notice"),
    ("[1]", "notice"),
    (post(2, in_reply_to_screen_name="ann"), "dropped"),
    (post(3, retweeted_status={"id": 1}), "dropped"),
    (post(4, in_reply_to_screen_name=None, retweeted_status=None), "archived"),
    (post(8, retweeted_status="odd"), "dropped"),
    (post(1), "redelivery"),
    (post(2), "redelivery"),
    (post(6, created_at="no time"), "archived"),
    ('{"delete": {"status": {"id": 4}}}', "notice"),
    ('{"delete": {"status": {"id": 4}}}', "notice"),
    ('{"delete": {"status": {"id": 99}}}', "notice"),
    ('{"delete": {"status": {"id": "1"}}}', "notice"),
]


def write(spark, folder, rows):
    start = datetime(2026, 1, 1)
    rows = [(i, start + timedelta(seconds=i), value) for i, value in rows]
    spark.createDataFrame(rows, schemas.POST_FEED).coalesce(1).write.mode("append").parquet(f"{folder}/post_feed.parquet")


def outcomes(spark, root):
    return sorted(map(tuple, ingest.read_outcomes(spark, root).select("delivery_id", "outcome").collect()))


def archived(spark, root):
    """The records of an archive with their hours, in a fixed order."""
    return sorted((tuple(r) for r in snapshots.read(spark, root).collect()), key=str)


def test_each_message_goes_to_one_place_whatever_the_batches(spark, scratch):
    rows = [(i, value) for i, (value, _) in enumerate(MESSAGES)]
    want = [(i, outcome) for i, (_, outcome) in enumerate(MESSAGES)]
    for cuts in ([0, len(rows)], [0, 5, 12, len(rows)]):
        folder = f"{scratch}/{len(cuts)}"
        for low, high in zip(cuts, cuts[1:]):
            write(spark, folder, rows[low:high])
            ingest.ingest(spark, folder, f"{folder}/out", max_files_per_trigger=1)
        ingest.ingest(spark, folder, f"{folder}/out")
        assert outcomes(spark, f"{folder}/out") == want
        kept = snapshots.read(spark, f"{folder}/out/posts").select(archive.record_id(), "hour").collect()
        assert sorted(map(tuple, kept)) == [(1, "20"), (4, "20"), (6, None)]
        bad = spark.read.parquet(f"{folder}/out/quarantine").collect()
        assert {r.value for r in bad} == {value for value, outcome in MESSAGES if outcome == "malformed"}


def test_messages_of_one_file_are_settled_in_many_tasks(spark, scratch):
    write(spark, scratch, [(i, "cut off {") for i in range(100)])
    ingest.ingest(spark, scratch, f"{scratch}/out")
    bad = spark.read.parquet(f"{scratch}/out/quarantine")
    assert bad.count() == 100
    assert len(bad.inputFiles()) > 1


def test_only_what_is_written_is_kept(spark):
    """A batch holds no reposted posts, no text of dropped ones, and each hour is worked out once."""
    start = datetime(2026, 1, 1)
    feed = spark.createDataFrame([(i, start, value) for i, (value, _) in enumerate(MESSAGES)], schemas.POST_FEED)
    rows = ingest.sort_messages(feed)
    kept = ingest.to_write(rows)
    assert not {"retweeted_status", "in_reply_to_screen_name"} & set(kept.columns)
    for row in kept.collect():
        assert (row["value"] is not None, row["text"] is not None) == (row["outcome"] == "malformed", row["outcome"] == "archived")
    slim = archive.slim_rows(kept.where("outcome = 'archived'"), hour=snapshots.HOUR)
    assert sorted(slim.collect(), key=str) == sorted(archive.slim_rows(rows.where("outcome = 'archived'")).collect(), key=str)


#: Made-up copies of posts that differ in text, hour or kind, so that it shows which delivery was taken.
LATER = "Thu Jan 01 02:00:00 +0000 2026"
COPIES = [
    (post(1, text="first"), "archived"),
    (post(2, text="first", in_reply_to_screen_name="ann"), "dropped"),
    (post(3, text="first"), "archived"),
    (post(1, text="second", created_at=LATER), "redelivery"),
    (post(2, text="second"), "redelivery"),
    (post(3, text="second", retweeted_status={"id": 9}), "redelivery"),
    (post(1, text="third"), "redelivery"),
    (post(1 << 50, text="far away", created_at=LATER), "archived"),
]


@pytest.mark.parametrize("order", [range(8), reversed(range(8)), (5, 3, 1, 7, 0, 6, 4, 2)])
def test_order_of_files_does_not_matter(spark, scratch, order):
    for i in order:
        write(spark, scratch, [(i, COPIES[i][0])])
        ingest.ingest(spark, scratch, f"{scratch}/out")
    assert outcomes(spark, f"{scratch}/out") == [(i, outcome) for i, (_, outcome) in enumerate(COPIES)]
    held = [(json.loads(r[0])["id"], json.loads(r[0])["text"], r[4]) for r in archived(spark, f"{scratch}/out/posts")]
    assert sorted(held) == [(1, "first", "20"), (3, "first", "20"), (1 << 50, "far away", "02")]


def test_maintained_archive(spark, scratch):
    """Deleted posts go whether the notice came before or after, and running again changes nothing."""
    late = [(30, '{"delete": {"status": {"id": 31}}}'), (31, post(31)), (32, post(32)), (33, post(6))]
    root = f"{scratch}/out"
    for part in (late[:1], [(i, value) for i, (value, _) in enumerate(MESSAGES)], late[1:]):
        write(spark, scratch, part)
        found = ingest.maintain(spark, scratch, root, max_files_per_trigger=1)
    assert sorted(r[0] for r in found.select(archive.record_id()).collect()) == [1, 6, 32]
    state = snapshots.current(spark, f"{root}/posts")
    assert len({f.hour for f in state.folders}) == sum(f.files for f in state.folders)
    ingest.maintain(spark, scratch, root)
    assert snapshots.current(spark, f"{root}/posts") == state


def test_maintenance_rewrites_an_hour_once(spark, scratch):
    """Of the first hour, one post is deleted; the second only has too many files."""
    later = "Thu Jan 01 02:00:00 +0000 2026"
    write(spark, scratch, [(i, post(i, created_at=CREATED if i % 2 else later)) for i in range(40)])
    write(spark, scratch, [(40, '{"delete": {"status": {"id": 7}}}'), (41, '{"delete": {"status": {"id": 41}}}')])
    root = f"{scratch}/out"
    found = ingest.maintain(spark, scratch, root)
    assert sorted(r[0] for r in found.select(archive.record_id()).collect()) == [i for i in range(40) if i != 7]
    # The hour as it was taken in, and as it is now.
    hours = [path.split("/change=")[1].split("/", 1)[1] for path in snapshots.unused(spark, f"{root}/posts")]
    assert len(hours) == len(set(hours)) == 2


def test_maintained_feed_equals_ingested_less_deleted(spark, sf001):
    gone = {r.post_id for r in ingest.deleted_ids(load_feed(spark, sf001)).collect()}
    kept = {r.delivery_id for r in ingest.ingest_feed(spark, sf001).where("outcome = 'archived'").collect()}
    rows = [r for r in archive.archive_posts(spark, sf001).collect() if r.delivery_id in kept]
    want = sorted((r.year, r.month, r.day, r.hour, r.record) for r in rows if json.loads(r.record)["id"] not in gone)
    found = ingest.maintain_archive(spark, sf001).collect()
    assert sorted((r.year, r.month, r.day, r.hour, r.record) for r in found) == want and len(want) > 10


def test_purge_removes_deleted_posts_and_nothing_else(spark, scratch):
    write(spark, scratch, [(i, value) for i, (value, _) in enumerate(MESSAGES)] + [(50, post(4))])
    assert sorted(map(tuple, ingest.purge_deleted_posts(spark, scratch).collect())) == [(4, 2), (99, 0)]
    root = f"{scratch}/archive"
    snapshots.change(spark, root, archive.as_records(archive.archive_posts(spark, scratch)))
    before, state = archived(spark, root), snapshots.current(spark, root)
    deleted = spark.createDataFrame([(4,), (99,)], "post_id long")
    ingest.purge(spark, root, deleted)
    assert archived(spark, root) == [r for r in before if json.loads(r[0])["id"] != 4]
    after = snapshots.current(spark, root)
    assert [f for f in after.folders if f.hour.startswith("year=_")] == [f for f in state.folders if f.hour.startswith("year=_")]
    assert {r.removed for r in ingest.purge(spark, root, deleted).collect()} == {0}
    assert snapshots.current(spark, root) == after
