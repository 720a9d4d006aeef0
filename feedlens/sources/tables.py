"""Batch and streaming reads of the raw parquet tables.

A table ``name`` lives at ``{data_dir}/{name}.parquet``, either one file or a folder of part files.
Reads use the declared schema, so column pruning and filter pushdown reach the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens import schemas
from feedlens.storage import is_file


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table as a batch DataFrame with its declared schema."""
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read one raw table as a stream of new files.

    A file source watches a folder. A table stored as a folder streams its part files; a table
    stored as a single file streams from its parent folder with a glob filter, since Spark cannot
    watch a single file. ``max_files_per_trigger`` lets the consumer set the pace: a paused query
    catches up file by file from its checkpoint without skipping any.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = table_path(data_dir, name)
    if is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of the plain text files in a folder, as a stream of new files.

    Columns are ``value``, ``file`` (the file's name) and ``arrived_at``, when the file was written. Only
    a line feed ends a line. A file is read once and whole, in one batch.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.text(folder).select("value", "_metadata.file_name", "_metadata.file_modification_time").toDF("value", "file", "arrived_at")


def stream_counter(spark: SparkSession, per_second: int = 1) -> DataFrame:
    """A live counter: ``value`` goes up from 0, ``per_second`` times a second of ``event_time``.

    It counts on while a query is stopped: started again on its checkpoint, the query gets every value it
    missed, and none twice.
    """
    rows = spark.readStream.format("rate").option("rowsPerSecond", per_second).load()
    return rows.select("value", "timestamp").toDF("value", "event_time")
