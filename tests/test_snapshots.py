"""Archives that change in whole steps: what readers see before, during and after a change."""

from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators import snapshots


def records(spark, values, hour="01"):
    return spark.createDataFrame([(v, "2026", "01", "01", hour) for v in values], snapshots.RECORDS)


def values(spark, root):
    return sorted(r.value for r in snapshots.read(spark, root).collect())


def test_steps_count_once(spark, scratch):
    assert values(spark, scratch) == []
    snapshots.change(spark, scratch, records(spark, "ab"), step=0)
    snapshots.change(spark, scratch, records(spark, "ab"), step=0)
    snapshots.change(spark, scratch, records(spark, "c", None), step=1)
    snapshots.change(spark, scratch, records(spark, ""), step=2)
    assert values(spark, scratch) == ["a", "b", "c"]
    assert snapshots.current(spark, scratch).step == 2


def test_compaction_rewrites_only_crowded_hours(spark, scratch):
    snapshots.change(spark, scratch, records(spark, ["lone"], "05").coalesce(1))
    for letters in ("abc", "def", "ghi"):
        snapshots.change(spark, scratch, records(spark, letters).repartition(3))
    reader = snapshots.read(spark, scratch)
    before = snapshots.current(spark, scratch)
    assert [hour[-2:] for hour in snapshots.compact(spark, scratch)] == ["01"]
    after = snapshots.current(spark, scratch)
    assert before.folders[0] in after.folders and [f.files for f in after.folders] == [1, 1]
    assert values(spark, scratch) == [*"abcdefghi", "lone"] == sorted(r.value for r in reader.collect())
    assert snapshots.compact(spark, scratch) == []
    assert len(snapshots.unused(spark, scratch)) == 3


def test_compaction_gives_every_file_a_task(spark, scratch, monkeypatch):
    monkeypatch.setattr(snapshots, "FILE_BYTES", 40)
    for letters in ("abcdefghij", "klmnopqrst", "uvwxyz"):
        rows = [records(spark, letters, "00"), *(records(spark, letters[:3], hour) for hour in ("01", "02", "03"))]
        snapshots.change(spark, scratch, reduce(DataFrame.unionByName, rows).coalesce(1))
    assert len(snapshots.compact(spark, scratch)) == 4
    assert sorted(f.files for f in snapshots.current(spark, scratch).folders) == [1, 1, 1, 2]
    files = snapshots.read(spark, scratch).select(F.input_file_name()).distinct().collect()
    assert len({name.rsplit("/", 1)[1].split("-")[1] for (name,) in files}) == 5  # "part-<task>-..."
    assert values(spark, scratch) == sorted("abcdefghijklmnopqrstuvwxyz" + 3 * "abcklmuvw")


def test_removal_can_merge_the_files_it_rewrites(spark, scratch):
    """Compaction then finds nothing to do, and each hour is written once instead of twice."""
    for hour in ("01", None):
        snapshots.change(spark, scratch, records(spark, ["a", "b", "b", "", "c", "d"], hour).repartition(3))
    snapshots.change(spark, scratch, records(spark, ["e"], "03").coalesce(1))
    ids = spark.createDataFrame([("b",), ("b",), (None,), ("e",), ("x",)], "id string")
    assert len(snapshots.remove(spark, scratch, ids, F.col("value"), merge=True)) == 3
    state = snapshots.current(spark, scratch)
    assert [f.files for f in state.folders] == [1, 1]
    assert values(spark, scratch) == sorted(["a", "", "c", "d"] * 2)
    assert snapshots.compact(spark, scratch) == [] == snapshots.remove(spark, scratch, ids, F.col("value"), merge=True)
    assert snapshots.current(spark, scratch) == state


def test_stopped_change_leaves_the_archive_whole(spark, scratch, monkeypatch):
    snapshots.change(spark, scratch, records(spark, "abc"))
    ids = spark.createDataFrame([("b",)], "id string")

    # Stopped while records are written.
    broken = records(spark, "xy").withColumn("value", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        snapshots.change(spark, scratch, broken, replace=[snapshots.current(spark, scratch).folders[0].hour])
    assert values(spark, scratch) == ["a", "b", "c"]

    # Stopped after the records were written, before the manifest was.
    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(snapshots.tables, "update", stop)
        with pytest.raises(RuntimeError):
            snapshots.remove(spark, scratch, ids, F.col("value"))
    assert values(spark, scratch) == ["a", "b", "c"]
    assert len(snapshots.unused(spark, scratch)) == 1
    snapshots.remove(spark, scratch, ids, F.col("value"))
    assert values(spark, scratch) == ["a", "c"]
