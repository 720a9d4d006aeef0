"""Jobs about people and conversations: reply threads and times, the history of profiles, and influence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens import storage
from feedlens.functions import text as text_fn
from feedlens.operators import counts, graph, tables, windows
from feedlens.plans.posts import load_posts, sent_ms

FIGURES = ("screen_name", "followers_count", "friends_count")
#: Post ids grow with time; a span of so many ids is a little over an hour.
IDS_PER_BUCKET = 1 << 44


def earliest(deliveries: DataFrame) -> DataFrame:
    """The first delivery of each post id."""
    others = [c for c in deliveries.columns if c != "id"]
    first = F.min_by(F.struct(*others), F.struct("received_at", "delivery_id")).alias("first")
    return deliveries.groupBy("id").agg(first).select("id", "first.*")


def threads(p: DataFrame) -> DataFrame:
    """Conversations of at least two posts: lowest id, posts in the feed, and distinct accounts.

    A post that is replied to but missing from the feed still holds its replies together.
    """
    known = earliest(p.select("id", "received_at", "delivery_id", F.col("in_reply_to_status_id").alias("answers"), F.col("user.id").alias("user_id")))
    known = tables.write_version(p.sparkSession, known.select("id", "answers", "user_id"), "thread-posts")
    found = graph.components(known.select("id", "answers"))
    members = found.unionAll(found.select("component", "component").distinct())
    joined = members.join(known, members.node == known.id, "left")
    return joined.groupBy(F.col("component").alias("thread_id")).agg(F.count("id").alias("posts"), F.count_distinct("user_id").alias("accounts"))


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts gathered into conversations over any number of replies."""
    return threads(load_posts(spark, data_dir, ["in_reply_to_status_id", "user"]))


def answer_times(p: DataFrame) -> DataFrame:
    """Per account, its answers to other accounts' posts and the median time they took, in seconds.

    It doesn't matter which of the two posts was delivered first, or how often. Posts without an account
    or a time of their own are left out.
    """
    known = earliest(p.select("id", "received_at", "delivery_id", F.col("in_reply_to_status_id").alias("answers"), F.col("user.id").alias("user_id"), sent_ms().alias("ms")))
    known = tables.write_version(p.sparkSession, known.where("user_id is not null and ms is not null").drop("received_at", "delivery_id"), "answer-posts")
    asked = known.select(F.col("id").alias("answers"), F.col("user_id").alias("asker"), F.col("ms").alias("asked_ms"))
    taken = known.join(asked, "answers").where("user_id != asker").select("user_id", (F.col("ms") - F.col("asked_ms")).alias("ms"))
    found = counts.medians(taken, "user_id", "ms", span=60_000)
    return found.select("user_id", F.col("rows").alias("answers"), (F.col("median").cast("double") / 1000).alias("median_seconds"))


def reply_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast each account answers other accounts."""
    return answer_times(load_posts(spark, data_dir, ["in_reply_to_status_id", "user", "timestamp_ms"]))


def merge_profile_posts(known: DataFrame | None, p: DataFrame) -> DataFrame:
    """Add a batch of posts to the figures known per post; posts merged before change nothing."""
    authored = p.where(F.col("user.id").isNotNull())
    new = authored.select("id", "received_at", "delivery_id", F.col("user.id").alias("user_id"), *(F.col(f"user.{c}").alias(c) for c in FIGURES))
    return earliest(new if known is None else known.unionByName(new))


def profile_versions(known: DataFrame) -> DataFrame:
    """One row per run of an author's posts, in order of id, that show the same figures."""
    figures = known.select("user_id", "id", F.struct(*FIGURES).alias("figures"), F.expr(f"id div {IDS_PER_BUCKET}").alias("bucket"))
    seen = windows.with_neighbour(figures, "user_id", "bucket", "id", "figures", "before")
    starts = seen.where(F.col("before").isNull() | (F.col("before") != F.col("figures"))).drop("before")
    starts = windows.with_neighbour(starts, "user_id", "bucket", "id", "id", "to_post_id", ahead=True)
    return starts.select("user_id", F.col("id").alias("from_post_id"), "to_post_id", "figures.*")


def profile_history(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the feed into the history of profile figures below folder ``table`` (by default a new one).

    What is merged batch by batch is the figures per post, so a late post may split or precede
    versions that were there before.
    """
    p = load_posts(spark, data_dir, ["user"])
    table = table or storage.fresh_dir(spark, "profile-history")
    known = tables.update(spark, f"{table}/posts", lambda known: merge_profile_posts(known, p))
    return tables.update(spark, f"{table}/versions", lambda _: profile_versions(known))


def mention_links(p: DataFrame) -> DataFrame:
    """Distinct links from an author to each other name that their posts mention."""
    named = p.select(F.col("user.screen_name").alias("source"), F.explode(F.array_distinct(text_fn.mentions("text"))).alias("target"))
    return named.where("source != target").distinct()


def account_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of all accounts in the network of who mentions whom."""
    links = tables.write_version(spark, mention_links(load_posts(spark, data_dir, ["user"])), "mention-links")
    return graph.page_rank(links).select(F.col("node").alias("account"), F.col("rank").alias("influence"), F.col("links_in").alias("mentioned_by"))
