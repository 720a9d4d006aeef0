"""Starting, running and watching streaming queries.

Every query gets its own checkpoint folder; two queries never share one. ``run_available_now``
processes everything the source holds (in as many micro-batches as its rate limits allow) and
stops, which is how stored tables are replayed through the same streaming plans and how tests
check a restart: run, add input, run again on the same checkpoint.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def writer(
    df: DataFrame,
    checkpoint: str,
    mode: str = "append",
    trigger: dict | None = None,
    name: str | None = None,
):
    """A configured ``DataStreamWriter``: output mode, checkpoint, trigger and query name."""
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    w = w.trigger(**(trigger or {"availableNow": True}))
    if name:
        w = w.queryName(name)
    return w


def run_available_now(w) -> StreamingQuery:
    """Start a writer whose trigger is ``availableNow`` and wait until it has drained its input."""
    q = w.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q


def to_files(
    df: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "text",
    partition_by: Sequence[str] = (),
    max_records_per_file: int | None = None,
    trigger: dict | None = None,
    options: dict | None = None,
) -> StreamingQuery:
    """Append a stream to files; the file sink's own log makes the output exactly-once."""
    w = writer(df, checkpoint, "append", trigger).format(fmt).option("path", path).options(**(options or {}))
    if partition_by:
        w = w.partitionBy(*partition_by)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", int(max_records_per_file))
    return run_available_now(w) if trigger is None else w.start()


def each_batch(
    df: DataFrame,
    fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str = "append",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Run ``fn(batch_df, batch_id)`` on every micro-batch (``foreachBatch``)."""
    w = writer(df, checkpoint, mode, trigger).foreachBatch(fn)
    return run_available_now(w) if trigger is None else w.start()


def write_batch_result(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink keeping each batch's result under ``batch_id=<id>``.

    Rewriting a batch after a failure replaces that batch's folder only, so replays are idempotent.
    """

    def sink(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")

    return sink


def latest_batch_result(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """The result the last completed batch wrote with ``write_batch_result``."""
    batches = spark.read.schema(T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())]))
    df = batches.format(fmt).load(path)
    last = df.agg(F.max("batch_id")).scalar()
    return df.where(F.col("batch_id") == last).drop("batch_id")


def report_top(view: str, sql: str, n: int = 10, show: Callable[[DataFrame], None] | None = None):
    """A ``foreachBatch`` function that skips empty batches and shows the first ``n`` rows of
    ``sql`` run over the batch registered as ``view``."""

    def report(batch_df: DataFrame, batch_id: int) -> None:
        if batch_df.isEmpty():
            return
        batch_df.createOrReplaceTempView(view)
        out = batch_df.sparkSession.sql(sql).limit(n)
        (show or (lambda d: d.show(n, truncate=False)))(out)

    return report


#: How many progress reports a query keeps; the default of 100 would lose the first batches of a long run.
KEPT_REPORTS = "spark.sql.streaming.numRecentProgressUpdates"


@contextmanager
def keeping_reports(spark: SparkSession, batches: int = 1_000_000):
    """Queries started inside keep the progress reports of so many batches."""
    before = spark.conf.get(KEPT_REPORTS)
    spark.conf.set(KEPT_REPORTS, batches)
    try:
        yield
    finally:
        spark.conf.set(KEPT_REPORTS, before)


PROGRESS = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("num_input_rows", T.LongType()),
        T.StructField("input_rows_per_second", T.DoubleType()),
        T.StructField("processed_rows_per_second", T.DoubleType()),
        T.StructField("batch_ms", T.LongType()),
        T.StructField("state_rows", T.LongType()),
        T.StructField("state_rows_updated", T.LongType()),
        T.StructField("rows_dropped_by_watermark", T.LongType()),
        T.StructField("watermark", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


def progress_table(spark: SparkSession, query: StreamingQuery) -> DataFrame:
    """One row per micro-batch: input, rates, batch time, state-store and watermark figures.

    Start the query within ``keeping_reports`` to have all batches of a long run, at a few hundred
    bytes each.
    """
    status = json.dumps(query.status)
    rows = []
    for p in query.recentProgress:
        ops = p.get("stateOperators") or []
        rows.append(
            (
                int(p.get("batchId", -1)),
                p.get("timestamp"),
                int(p.get("numInputRows", 0)),
                float(p.get("inputRowsPerSecond") or 0.0),
                float(p.get("processedRowsPerSecond") or 0.0),
                int((p.get("durationMs") or {}).get("triggerExecution", 0)),
                int(sum(o.get("numRowsTotal", 0) for o in ops)),
                int(sum(o.get("numRowsUpdated", 0) for o in ops)),
                int(sum(o.get("numRowsDroppedByWatermark", 0) for o in ops)),
                (p.get("eventTime") or {}).get("watermark"),
                status,
            )
        )
    return spark.createDataFrame(rows, PROGRESS)
