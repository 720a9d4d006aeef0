"""Where jobs put the files and tables they write.

Jobs never pick a machine-local folder: they write below the shared folder the cluster names in
``spark.checkpoint.dir``. Each call gets a fresh sub-folder, so a job only ever overwrites or removes
what it created itself in the same run. ``remove_written`` takes these sub-folders away again once the
results that were read from them are no longer needed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
#: The folders that this process has handed out.
_written: set[str] = set()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session; raise if the session names none."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path for one run of one job (not created until written)."""
    path = f"{shared_root(spark)}/feedlens/{purpose}/{uuid.uuid4().hex}"
    _written.add(path)
    return path


def _file_system(spark: SparkSession, path: str):
    """Spark's own view of a path, whatever storage it is on."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def is_file(spark: SparkSession, path: str) -> bool:
    system, where = _file_system(spark, path)
    return system.exists(where) and system.getFileStatus(where).isFile()


def existing(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Those of ``paths`` that exist."""
    return [path for path in paths if (found := _file_system(spark, path))[0].exists(found[1])]


def complete_versions(spark: SparkSession, path: str) -> list[str]:
    """The folders ``version=...`` below ``path`` whose writing was finished, oldest first."""
    system, where = _file_system(spark, f"{path}/version=*/_SUCCESS")
    return sorted(str(found.getPath().getParent()) for found in system.globStatus(where) or [])


def folders(spark: SparkSession, path: str, depth: int) -> list[tuple[str, int, int]]:
    """The partition folders ``depth`` levels below ``path``: name, number of data files, and their bytes."""
    system, where = _file_system(spark, f"{path}/{'/'.join(['*=*'] * depth)}")
    found = []
    for folder in system.globStatus(where) or []:
        files = [f.getLen() for f in system.listStatus(folder.getPath()) if not f.getPath().getName().startswith(("_", "."))]
        found.append(("/".join(str(folder.getPath()).split("/")[-depth:]), len(files), sum(files)))
    return found


def remove_written(spark: SparkSession) -> int:
    """Remove every folder that ``fresh_dir`` named in this process; return how many there were.

    DataFrames that jobs returned may still read from them, so save what is needed first.
    """
    removed = 0
    while _written:
        system, where = _file_system(spark, _written.pop())
        removed += bool(system.delete(where, True))
    return removed
