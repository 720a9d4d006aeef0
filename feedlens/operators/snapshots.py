"""Text records in hour folders that change in whole steps.

Each change writes the hour folders it touches below a folder of its own,
``change=<name>/year=/month=/day=/hour=``, and then a manifest that lists the folders which now make up
the archive. Readers go by the newest complete manifest, so at a fixed place they always find one whole
archive, and a change that is stopped halfway leaves it as it was. Folders that a change replaced stay
on disk for readers that still use them; ``unused`` lists them. One writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from dataclasses import astuple, dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens import storage
from feedlens.operators import tables

HOUR = ["year", "month", "day", "hour"]
#: What a folder is called when the value is null.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
#: Bytes of text per file after compaction.
FILE_BYTES = 128 << 20

RECORDS = T.StructType([T.StructField(name, T.StringType()) for name in ["value", *HOUR]])
MANIFEST = "step long, folders array<struct<path: string, files: long, bytes: long>>"


@dataclass(frozen=True)
class Folder:
    """One hour as one change wrote it."""

    path: str
    files: int
    bytes: int

    @property
    def hour(self) -> str:
        return self.path.split("/", 1)[1]


@dataclass(frozen=True)
class Snapshot:
    """All folders of the archive, and the last numbered step that went into it (-1: none)."""

    step: int = -1
    folders: list[Folder] = field(default_factory=list)


def hour_folder() -> Column:
    """The name of a record's hour folder, from its columns ``HOUR``."""
    return F.concat_ws("/", *(F.concat(F.lit(f"{name}="), F.coalesce(name, F.lit(NO_VALUE))) for name in HOUR))


def current(spark: SparkSession, root: str) -> Snapshot:
    """The newest complete state of the archive at ``root``; empty if there is none yet."""
    versions = storage.complete_versions(spark, f"{root}/_manifest")
    if not versions:
        return Snapshot()
    step, folders = spark.read.schema(MANIFEST).parquet(versions[-1]).first()
    return Snapshot(step, [Folder(*f) for f in folders])


def _records(spark: SparkSession, root: str, folders: Collection[Folder]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], RECORDS)
    return spark.read.schema(RECORDS).option("basePath", root).text([f"{root}/{f.path}" for f in folders]).select(*RECORDS.names)


def read(spark: SparkSession, root: str, hours: Collection[str] | None = None) -> DataFrame:
    """The archive's records: ``value`` and their hour. ``hours`` names the hour folders to read, if not all."""
    return _records(spark, root, [f for f in current(spark, root).folders if hours is None or f.hour in hours])


def change(spark: SparkSession, root: str, records: DataFrame, replace: Collection[str] = (), step: int | None = None) -> None:
    """Add ``records`` (``value`` and ``HOUR``), and drop what the hour folders ``replace`` held before.

    With ``step``, nothing happens if the archive has seen that step or a later one, so a batch can be repeated
    after a failure.
    """
    before = current(spark, root)
    if step is not None and step <= before.step:
        return
    name = f"change={uuid.uuid4().hex}"
    records.select("value", *HOUR).write.partitionBy(*HOUR).text(f"{root}/{name}")
    written = [Folder(f"{name}/{path}", files, size) for path, files, size in storage.folders(spark, f"{root}/{name}", len(HOUR))]
    kept = [f for f in before.folders if f.hour not in replace]
    now = [(before.step if step is None else step, [astuple(f) for f in kept + written])]
    tables.update(spark, f"{root}/_manifest", lambda _: spark.createDataFrame(now, MANIFEST).coalesce(1))


def _files_needed(folders: Collection[Folder]) -> dict[str, int]:
    """How many files the text of each hour needs."""
    sizes: dict[str, int] = {}
    for folder in folders:
        sizes[folder.hour] = sizes.get(folder.hour, 0) + folder.bytes
    return {hour: 1 + size // FILE_BYTES for hour, size in sizes.items()}


def _merged(records: DataFrame, parts: dict[str, int]) -> DataFrame:
    """The records dealt out so that each hour is written as so many files as ``parts`` gives it."""
    # One row per hour that is rewritten, from a list that the driver holds anyway.
    first = accumulate(parts.values(), initial=0)
    rows = [(hour, n, start) for (hour, n), start in zip(parts.items(), first)]
    needed = F.broadcast(records.sparkSession.createDataFrame(rows, "folder string, parts long, first long"))
    # Each file has a task of its own, so that no task holds more of a larger archive.
    part = F.col("first") + F.pmod(F.xxhash64("value"), "parts")
    return records.withColumn("folder", hour_folder()).join(needed, "folder").repartitionById(sum(parts.values()), part.cast("int"))


def compact(spark: SparkSession, root: str) -> list[str]:
    """Merge the files of every hour that has more than its size needs; return these hours."""
    folders = current(spark, root).folders
    files: dict[str, int] = {}
    for folder in folders:
        files[folder.hour] = files.get(folder.hour, 0) + folder.files
    crowded = {hour: parts for hour, parts in _files_needed(folders).items() if files[hour] > parts}
    if crowded:
        rows = _records(spark, root, [f for f in folders if f.hour in crowded])
        change(spark, root, _merged(rows, crowded), replace=crowded)
    return list(crowded)


def remove(spark: SparkSession, root: str, ids: DataFrame, record_id: Column, hours: Collection[str] | None = None, merge: bool = False) -> list[str]:
    """Take out all records whose ``record_id`` is in the only column of ``ids``; return the hours rewritten.

    ``hours`` names the hour folders to search, if not all. With ``merge``, the hours rewritten get no more files
    than their size needs, so that ``compact`` need not write them again.
    """
    gone = ids.toDF("gone").where("gone is not null").distinct()
    folders = [f for f in current(spark, root).folders if hours is None or f.hour in hours]
    held = _records(spark, root, folders).select(hour_folder().alias("folder"), record_id.alias("gone")).join(gone, "gone", "left_semi")
    touched = {r["folder"] for r in held.select("folder").distinct().collect()}
    if touched:
        folders = [f for f in folders if f.hour in touched]
        left = _records(spark, root, folders).join(gone, record_id == F.col("gone"), "left_anti")
        change(spark, root, _merged(left, _files_needed(folders)) if merge else left, replace=touched)
    return list(touched)


def unused(spark: SparkSession, root: str) -> list[str]:
    """Hour folders at ``root`` that the newest state no longer needs, or that a failed change left behind."""
    used = {f.path for f in current(spark, root).folders}
    return [f"{root}/{path}" for path, _, _ in storage.folders(spark, root, len(HOUR) + 1) if path not in used]
