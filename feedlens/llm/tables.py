"""Intermediate tables and column names, shared by the corpus operations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedlens.storage import fresh_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table below the shared folder and read it back: computed once, safe from lost executors."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or the first of ``name_``, ``name__`` ... that the table does not use (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
