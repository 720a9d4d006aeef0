"""Hashtag jobs over the post feed: trending tokens, per-hour and per-window rankings, users, pairs.

Two definitions of a hashtag are in use and both are kept on purpose. The trending report counts
whole tokens of ASCII word characters and '#', so 'x#tag' is one key; the sentiment jobs list the
'#word' runs of the cleaned text (``extract_hashtags``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions import records
from feedlens.functions import text as text_fn
from feedlens.operators import counts, posts as post_ops, windows
from feedlens.plans.posts import POSTS_SQL
from feedlens.sources import read_table


def load_posts(spark: SparkSession, data_dir: str, fields=()) -> DataFrame:
    return post_ops.posts(read_table(spark, data_dir, "post_feed"), fields)


def hashtag_tokens(p: DataFrame) -> DataFrame:
    """One row per trending token occurrence, carrying the post's other columns."""
    return p.withColumn("hashtag", F.explode(text_fn.trending_tokens("text")))


def hashtag_totals(p: DataFrame) -> DataFrame:
    """Total occurrences of every trending token (works as a running count on a stream)."""
    return counts.explode_count(p, text_fn.trending_tokens("text"), "hashtag")


def trending(p: DataFrame, k: int = 10) -> DataFrame:
    return counts.top_k(hashtag_totals(p), "hashtag", k)


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most used hashtag tokens over the whole feed, ties by token."""
    return trending(load_posts(spark, data_dir))


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trending token with its total count."""
    return hashtag_totals(load_posts(spark, data_dir))


def extract_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's '#word' list after emoji, mentions and links are removed."""
    return load_posts(spark, data_dir).select(
        "delivery_id", text_fn.extract_hashtags("text").alias("hashtags")
    )


def hashtag_pairs(p: DataFrame) -> DataFrame:
    """Posts per unordered pair of different hashtags carried together.

    Pairs are formed inside each post from its distinct tags, which is bounded by the post's own
    length; no pairs are formed across posts.
    """
    tags = p.select(F.array_distinct(text_fn.extract_hashtags("text")).alias("tags")).where(
        F.size("tags") > 1
    )
    a = tags.select("tags", F.posexplode("tags").alias("i", "tag_a"))
    pairs = a.select(
        "tag_a",
        F.explode(F.slice("tags", F.col("i") + 2, F.lit(1 << 30))).alias("tag_b"),
    ).select(
        F.least("tag_a", "tag_b").alias("tag_a"), F.greatest("tag_a", "tag_b").alias("tag_b")
    )
    return counts.count_by(pairs, "tag_a", "tag_b", name="posts")


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return hashtag_pairs(load_posts(spark, data_dir))


def hourly_top(p: DataFrame, k: int = 10) -> DataFrame:
    hour = F.date_trunc("hour", records.post_time("created_at"))
    with_hour = p.select(hour.alias("hour"), "text").where(F.col("hour").isNotNull())
    per_hour = counts.count_by(
        with_hour.select("hour", F.explode(text_fn.trending_tokens("text")).alias("hashtag")),
        "hour",
        "hashtag",
    )
    return counts.top_k_per_group(per_hour, "hour", "hashtag", k).select(
        "hour", "hashtag", "count", F.col("rank").cast("int").alias("rank")
    )


def hourly_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most used tokens in each UTC hour of creation time."""
    return hourly_top(load_posts(spark, data_dir, ["created_at"]))


def trending_by_language(p: DataFrame, k: int = 10) -> DataFrame:
    """The k most used tokens within each post language code; a null language is its own group."""
    per_lang = counts.count_by(
        p.select("lang", F.explode(text_fn.trending_tokens("text")).alias("hashtag")), "lang", "hashtag"
    )
    return counts.top_k_per_group(per_lang, "lang", "hashtag", k).select(
        "lang", "hashtag", "count", F.col("rank").cast("int").alias("rank")
    )


def trending_hashtags_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most used hashtag tokens of each language of the feed, ties by token."""
    return trending_by_language(load_posts(spark, data_dir, ["lang"]))


def trending_window(p: DataFrame, k: int = 10, size_s: int = 90, slide_s: int = 5) -> DataFrame:
    occ = p.select("received_at", F.explode(text_fn.trending_tokens("text")).alias("hashtag"))
    per_window = windows.trailing_count(occ, "received_at", ["hashtag"], size_s, slide_s)
    return counts.top_k_per_group(per_window, "window_end", "hashtag", k).select(
        "window_end", "hashtag", "count", F.col("rank").cast("int").alias("rank")
    )


def trending_hashtags_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 5 s, the ten most used tokens of the last 90 s of arrivals."""
    return trending_window(load_posts(spark, data_dir))


def distinct_users(p: DataFrame) -> DataFrame:
    """Distinct non-null authors per trending token; every token gets a row."""
    occ = p.select(F.col("user.id").alias("user_id"), F.explode(text_fn.trending_tokens("text")).alias("hashtag"))
    # Deduplicate (token, user) first: the distinct count then shuffles each pair once, and a hot
    # token's rows are pre-reduced on the map side.
    pairs = occ.groupBy("hashtag", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("hashtag").agg(F.count("user_id").alias("users"))


def hashtag_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_users(load_posts(spark, data_dir, ["user"]))


def distinct_users_approx(p: DataFrame, log_size: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct non-null authors per trending token.

    A sketch lists users one by one until there are many, so the many rare tokens cost little; it never
    grows past 2^``log_size`` registers, which keeps the standard error near 0.8%.
    """
    occ = p.select(F.col("user.id").alias("user_id"), F.explode(text_fn.trending_tokens("text")).alias("hashtag"))
    return occ.groupBy("hashtag").agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(log_size))), F.lit(0)).cast("bigint").alias("users"))


def hashtag_distinct_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_users_approx(load_posts(spark, data_dir, ["user"]))


def top_hashtags_approx(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most used tokens from mergeable summaries of bounded size (see ``counts.frequent``)."""
    occ = load_posts(spark, data_dir, []).select(F.explode(text_fn.trending_tokens("text")).alias("hashtag"))
    return counts.frequent(occ, "hashtag", k)


# Reference SQL (DuckDB dialect) stating what the hashtag jobs return, used by the tests.
TRENDING_TOKENS_SQL = (
    "list_filter(regexp_extract_all(text, '[A-Za-z0-9#_]+'), lambda t: regexp_matches(t, '#[A-Za-z0-9_]'))"
)

# Post hashtags: emoji, mentions and links blanked in that order, then the '#word' runs.
_NO_LINKS_SQL = "text"
for _pattern in (text_fn.EMOJI_RUN, text_fn.MENTION, text_fn.HTTP_LINK, text_fn.WWW_LINK):
    _NO_LINKS_SQL = f"regexp_replace({_NO_LINKS_SQL}, '{_pattern}', ' ', 'g')"
EXTRACT_HASHTAGS_SQL = (
    f"SELECT delivery_id, regexp_extract_all({_NO_LINKS_SQL}, '{text_fn.HASHTAG}') AS hashtags FROM ({POSTS_SQL})"
)

HASHTAG_COUNTS_SQL = f"""
SELECT hashtag, count(*) AS count
FROM (SELECT unnest({TRENDING_TOKENS_SQL}) AS hashtag FROM ({POSTS_SQL}))
GROUP BY hashtag
"""

TRENDING_HASHTAGS_SQL = f"{HASHTAG_COUNTS_SQL} ORDER BY count DESC, hashtag LIMIT 10"

HASHTAG_DISTINCT_USERS_SQL = f"""
SELECT hashtag, count(DISTINCT user_id) AS users
FROM (SELECT user_id, unnest({TRENDING_TOKENS_SQL}) AS hashtag FROM ({POSTS_SQL}))
GROUP BY hashtag
"""

TRENDING_HASHTAGS_BY_LANGUAGE_SQL = f"""
SELECT lang, hashtag, count, rank::INT AS rank FROM (
    SELECT lang, hashtag, count, row_number() OVER (PARTITION BY lang ORDER BY count DESC, hashtag) AS rank
    FROM (
        SELECT lang, hashtag, count(*) AS count
        FROM (SELECT lang, unnest({TRENDING_TOKENS_SQL}) AS hashtag FROM ({POSTS_SQL}))
        GROUP BY lang, hashtag
    )
) WHERE rank <= 10
"""

TRENDING_HASHTAGS_WINDOW_SQL = f"""
SELECT window_end, hashtag, count, rank::INT AS rank FROM (
    SELECT window_end, hashtag, count,
           row_number() OVER (PARTITION BY window_end ORDER BY count DESC, hashtag) AS rank
    FROM (
        SELECT time_bucket(INTERVAL 5 SECOND, received_at) + INTERVAL 5 SECOND * (k + 1) AS window_end,
               hashtag, count(*) AS count
        FROM (SELECT received_at, unnest({TRENDING_TOKENS_SQL}) AS hashtag FROM ({POSTS_SQL})), range(18) AS t(k)
        GROUP BY window_end, hashtag
    )
) WHERE rank <= 10
"""

HASHTAG_COOCCURRENCE_SQL = f"""
WITH tags AS (SELECT delivery_id, list_distinct(hashtags) AS tags FROM ({EXTRACT_HASHTAGS_SQL})),
one AS (SELECT delivery_id, unnest(tags) AS tag FROM tags)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts
FROM one a JOIN one b ON a.delivery_id = b.delivery_id AND a.tag < b.tag
GROUP BY a.tag, b.tag
"""

HOURLY_TOP_HASHTAGS_SQL = f"""
SELECT hour, hashtag, count, rank::INT AS rank FROM (
    SELECT hour, hashtag, count,
           row_number() OVER (PARTITION BY hour ORDER BY count DESC, hashtag) AS rank
    FROM (
        SELECT hour, hashtag, count(*) AS count FROM (
            SELECT date_trunc('hour', try_strptime(substr(json_extract_string(value, '$.created_at'), 5),
                                                   '%b %d %H:%M:%S %z %Y'))::TIMESTAMP AS hour,
                   unnest({TRENDING_TOKENS_SQL}) AS hashtag
            FROM ({POSTS_SQL})
        ) WHERE hour IS NOT NULL GROUP BY hour, hashtag
    )
) WHERE rank <= 10
"""
