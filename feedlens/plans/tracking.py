"""What the tracking rules caught, hour by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions import records
from feedlens.operators import tables
from feedlens.plans import sentiment
from feedlens.plans.accounts import earliest
from feedlens.plans.posts import load_posts, rule_matches
from feedlens.sources import read_table


def caught(p: DataFrame, rules: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per rule and hour of creation: distinct posts, their accounts, and the English ones by sentiment.

    Of a post that was delivered more than once, the first delivery counts. Posts without a valid
    creation time are left out.
    """
    at = F.unix_seconds(records.post_time("created_at"))
    first = earliest(p.select("id", "delivery_id", "received_at", "text", "lang", "created_at", F.col("user.id").alias("user_id")))
    first = first.select("delivery_id", "text", "lang", "user_id", F.timestamp_seconds(at - F.pmod(at, F.lit(3600))).alias("hour"))
    first = tables.write_version(p.sparkSession, first.where("hour is not null"), "tracked-posts")
    facts = ["delivery_id", "hour", "user_id"]
    scored = sentiment.scored(first.where("lang = 'en'"), lexicon).select(*facts, "sentiment")
    others = first.where("lang is null or lang != 'en'").select(*facts, F.lit(None).cast("string").alias("sentiment"))
    tracked = rule_matches(first, rules).join(scored.unionAll(others), "delivery_id")
    labels = [F.count_if(F.col("sentiment") == label).alias(label) for label in ("positive", "negative", "neutral")]
    return tracked.groupBy("rule_id", "hour").agg(F.count("*").alias("posts"), F.count_distinct("user_id").alias("accounts"), *labels)


def tracking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many posts and accounts each tracking rule caught in each hour, and how the posts sounded."""
    p = load_posts(spark, data_dir, ["lang", "created_at", "user"])
    return caught(p, read_table(spark, data_dir, "track_rules"), sentiment.load_lexicon(spark, data_dir))
