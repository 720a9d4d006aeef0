"""Mixing sources to target weights with an even, repeatable schedule.

Every source is shuffled and cut into ``BLOCKS`` blocks of equal length in words. The schedule is a
row of slots, each for one block. Slot ``i`` stands at the point ``i`` times the golden ratio, modulo
one, and belongs to the source whose share of the line from 0 to 1 covers that point. Such points
spread evenly, so any stretch of the schedule holds the sources close to their shares. The slots of a
source take its blocks in turn, starting over when all are taken. Documents come out with their
slots, so that ordering their parts by slot gives a mixture that is even from start to end.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.tables import stored
from feedlens.llm.text import word_count

BLOCKS = 1000
GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
#: Rows of a source that are put in order together.
ROWS_PER_BUCKET = 5_000


def targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per source: ``source`` and ``source_size``. Sources by code point, null
    last, get the weights in turn and divide ``share`` of all words by weight. No target exceeds
    ``most`` times its source's size; what is left over is divided among the others likewise.

    Sorted by the level at which it is full, each source is either full at the final level or gets
    the level times its weight, which running sums over the sources settle in one pass.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    rows = sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn + 1))
    rows = rows.withColumn("full", F.lit(float(most)) * F.col("source_size"))
    order = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("full").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / F.sum("weight").over(onward))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("full"), F.struct(F.col("full") / F.col("weight"), F.col("level").alias("level")))
    level = F.min(fits).over(everything)["level"]
    return rows.select("source", "source_size", F.least("full", F.coalesce(level * F.col("weight"), "full")).alias("target"))


def schedule(planned: DataFrame, most: float = 2.0, blocks: int = BLOCKS) -> DataFrame:
    """The slots: ``slot``, ``source``, ``block`` (from 0) and ``turn`` (how often it came before).

    ``planned`` is what ``targets`` returns. A source's blocks come at most ``most`` times each.
    """
    wanted = F.when(F.col("source_size") > 0, F.col("target") * blocks / F.col("source_size")).otherwise(0.0)
    lined = planned.select("source", wanted.alias("wanted"))
    total = lined.agg(F.sum("wanted"), F.count("*")).first()
    slots, cells = math.ceil(total[0] or 0), max(1, total[1])
    upto = F.sum("wanted").over(Window.orderBy(F.col("source").asc_nulls_last()))
    lined = lined.withColumns({"high": upto / (total[0] or 1.0), "low": (upto - F.col("wanted")) / (total[0] or 1.0)}).where("wanted > 0")
    # Points meet intervals cell by cell: an interval covers few cells, as there is one per source.
    reach = F.sequence(F.floor(F.col("low") * cells), F.floor(F.col("high") * cells))
    lined = lined.select("source", "low", "high", F.explode(reach).alias("cell"))
    point = F.col("id") * GOLDEN_RATIO % 1
    points = lined.sparkSession.range(slots).select(F.col("id").alias("slot"), point.alias("point"), F.floor(point * cells).alias("cell"))
    placed = points.join(lined, "cell").where("point >= low and point < high")
    rank = F.row_number().over(Window.partitionBy("source").orderBy("slot")) - 1
    return placed.select("slot", "source", (rank % blocks).alias("block"), F.floor(rank / blocks).alias("turn")).where(F.col("turn") < most)


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    id: str = "doc_id",
    source: str = "source",
    size: Column | None = None,
    blocks: int = BLOCKS,
) -> DataFrame:
    """The rows with ``size``, ``source_size``, ``target``, ``taken`` and ``slots`` added, sizes in words.

    ``slots`` lists when the schedule takes the document, and how many of its words each time (a document that
    reaches over several blocks is taken in parts). ``taken`` is their sum, repeats counted. ``size`` defaults
    to the words of column ``text``. Rows without a source form one of their own; rows without words
    stay with 0 taken. Columns that bear one of the added names are replaced.

    Words are numbered along each shuffled source in two steps, first over buckets of rows, then
    within a bucket, so a source of any size spreads over many tasks. Equal rows are interchangeable;
    all else about the order depends on ids alone, so a rerun gives the same mix.
    """
    size = word_count(F.col("text")) if size is None else size
    kept = [c for c in docs.columns if c.lower() not in ("size", "source_size", "target", "taken", "slots")]
    buckets = docs.count() // ROWS_PER_BUCKET + 1
    sized = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"),
        F.col(f"`{source}`").alias("source"),
        F.xxhash64(f"`{id}`").alias("place"),
        size.alias("size"),
    ).withColumn("bucket", F.pmod("place", F.lit(buckets)))
    sums = stored(sized.groupBy("source", "bucket").agg(F.sum("size").alias("words")), "mix-buckets")
    planned = stored(targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most), "mix-targets")
    uses = schedule(planned, most, blocks).groupBy("source", "block").agg(F.sort_array(F.collect_list("slot")).alias("uses"))
    uses = uses.groupBy("source").agg(F.map_from_entries(F.collect_list(F.struct("block", "uses"))).alias("uses"))
    begin = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
    plan = sums.select("source", "bucket", begin.alias("begin")).alias("s")
    for part in (planned, uses):
        plan = plan.join(part.withColumnRenamed("source", "its_source"), F.col("s.source").eqNullSafe(F.col("its_source")), "left").drop("its_source").alias("s")
    plan = plan.withColumnsRenamed({"source": "its_source", "bucket": "its_bucket"})
    within = Window.partitionBy("source", "bucket").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.withColumn("end", F.sum("size").over(within))
    placed = placed.join(plan, F.col("source").eqNullSafe(F.col("its_source")) & (F.col("bucket") == F.col("its_bucket")))
    placed = placed.withColumns({"low": F.expr("begin + end - size"), "high": F.expr("begin + end")})
    slots = F.expr(
        f"""if(size = 0, array(), array_sort(filter(flatten(transform(
          sequence(low * {blocks} div source_size, high * {blocks} div source_size),
          k -> transform(coalesce(uses[k], array()), slot -> struct(slot, greatest(0L,
            least(high, (k + 1) * source_size div {blocks}) - greatest(low, k * source_size div {blocks})) as words)))), part -> part.words > 0)))"""
    )
    mixed = placed.select("row", "size", "source_size", "target", slots.cast("array<struct<slot: long, words: long>>").alias("slots"))
    taken = F.aggregate("slots", F.lit(0).cast("long"), lambda sum, part: sum + part["words"])
    return mixed.select("row.*", "size", "source_size", "target", taken.alias("taken"), "slots")
