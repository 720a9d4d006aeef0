"""Running totals as a log of changes, for streams whose keys are many more than a batch touches.

Each micro-batch writes the counts of its own keys only. After every ``FOLD_EVERY`` batches, a block, the
changes are added to the totals as a new table. So a reader needs the newest totals and the changes
of one block, however long the stream has run. A batch that is repeated writes its own changes again.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens import storage

FOLD_EVERY = 50


def add_to(path: str, fold_every: int = FOLD_EVERY) -> Callable[[DataFrame, int], None]:
    """A sink for the counts of a micro-batch: key columns and ``count``, one row per key.

    ``fold_every`` must stay the same for a folder.
    """

    def add(counts: DataFrame, batch_id: int) -> None:
        block, place = divmod(batch_id, fold_every)
        counts.write.mode("overwrite").parquet(f"{path}/changes/block={block}/batch_id={batch_id}")
        if place == fold_every - 1:
            current(counts.sparkSession, path, counts.schema).write.parquet(f"{path}/totals/version={block:08d}-{uuid.uuid4().hex}")

    return add


def current(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The totals of all batches so far; ``schema`` is that of the counts."""
    totals = storage.complete_versions(spark, f"{path}/totals")[-1:]
    block = int(re.search(r"version=(\d+)-", totals[0])[1]) + 1 if totals else 0
    rows = spark.createDataFrame([], schema)
    for part in [*totals, *storage.existing(spark, [f"{path}/changes/block={block}"])]:
        rows = rows.unionAll(spark.read.schema(schema).parquet(part).select(*schema.names))
    return rows.groupBy(*(c for c in schema.names if c != "count")).agg(F.sum("count").alias("count"))
