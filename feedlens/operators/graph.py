"""Graphs as tables of links: connected components and PageRank.

Both work in rounds of joins and sums. Each round's result is written below the shared folder, so plans
stay short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.tables import write_version

#: Steps of the PageRank walk between two writes.
STEPS_PER_ROUND = 4


def components(links: DataFrame) -> DataFrame:
    """The connected component of every linked node.

    ``links`` has two columns of node ids, in any order, with repeats and self-links allowed; links
    with a null end are ignored. Returns ``node`` and ``component``, the smallest id that links
    reach. The smallest node itself has no row, nor do nodes without a link to another node.

    Every round points each node's larger neighbours, then its smaller ones, at the smallest node
    seen; chains shrink by half or more, and the rounds end when nothing moves. Minima are combined
    before each shuffle, so one node with very many links is no burden.
    """
    spark = links.sparkSession
    one, other = (F.col(f"`{c}`") for c in links.columns)
    edges = links.select(F.greatest(one, other).alias("node"), F.least(one, other).alias("component"))
    edges = write_version(spark, edges.where(one.isNotNull() & other.isNotNull() & (one != other)).distinct(), "links")
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.min("component").alias("least")).select("node", F.least("node", "least").alias("least"))
        raised = both.join(least, "node").where("component > node").select(F.col("component").alias("node"), F.col("least").alias("component"))
        lowest = raised.groupBy("node").agg(F.min("component").alias("least"))
        down = F.array(F.struct("node", F.col("least").alias("component")), F.struct(F.col("component").alias("node"), F.col("least").alias("component")))
        lowered = raised.join(lowest, "node").select(F.inline(down))
        edges = write_version(spark, lowered.where("node != component").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now


def page_rank(links: DataFrame, damping: float = 0.85, precision: float = 1e-4) -> DataFrame:
    """``node``, ``rank`` (all ranks add up to 1) and ``links_in`` for every node of distinct links.

    ``links`` has columns ``source`` and ``target``. A walk follows a link of the current node with
    probability ``damping``, else, or from a node without links, it moves to any node. Such jumps
    reach all nodes alike, so they only scale the ranks: visits are summed without them and divided
    by their total at the end. Only nodes with links of their own pass visits on, so only these take
    part in the rounds, which end when what is still to come is below ``precision`` of each rank.

    All joins are merge joins. A table of nodes is small on disk, but many times larger in the memory of
    the driver, which would hold it for every step if it were broadcast.
    """
    spark = links.sparkSession
    out = links.groupBy("source").agg((damping / F.count("*")).alias("share"))
    shares = write_version(spark, links.join(out.hint("merge"), "source").select("source", "target", "share"), "rank-links")
    passing = write_version(spark, out.select("source"), "rank-nodes")
    inner = write_version(spark, shares.join(passing.withColumnRenamed("source", "target").hint("merge"), "target", "left_semi"), "rank-inner-links")
    ranks = passing.select(F.col("source").alias("node"), F.lit(1.0).alias("rank"))
    while True:
        for _ in range(STEPS_PER_ROUND):
            kept = ranks.select("node", F.lit(1 - damping).alias("part"), F.col("rank").alias("before"))
            flow = inner.join(ranks.hint("merge"), inner.source == ranks.node).select("target", F.col("rank") * F.col("share"), F.lit(None).cast("double"))
            ranks = kept.unionAll(flow).groupBy("node").agg(F.sum("part").alias("rank"), F.max("before").alias("before"))
        ranks = write_version(spark, ranks, "ranks")
        moved = ranks.agg(F.max(F.abs(F.col("rank") - F.col("before")) / F.col("rank"))).first()[0]
        if (moved or 0.0) * damping / (1 - damping) <= precision:
            break
    own = links.select(F.explode(F.array("source", "target")).alias("node")).distinct()
    flow = shares.join(ranks.hint("merge"), shares.source == ranks.node).select(F.col("target").alias("node"), (F.col("rank") * F.col("share")).alias("part"), F.lit(1).alias("link"))
    parts = own.select("node", F.lit(1 - damping).alias("part"), F.lit(0).alias("link")).unionAll(flow)
    visits = write_version(spark, parts.groupBy("node").agg(F.sum("part").alias("rank"), F.sum("link").alias("links_in")), "visits")
    total = visits.agg(F.sum("rank")).first()[0]
    return visits.select("node", (F.col("rank") / F.lit(total)).alias("rank"), "links_in")
