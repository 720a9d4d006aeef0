"""Post feed jobs: parsing, quarantine, originals, keyword tracking, the cap, de-duplication, profile
merges, feed profiling (languages, posters, mentions, reposts, apps, domains, lengths) and quantiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens import storage
from feedlens.functions import records
from feedlens.functions import text as text_fn
from feedlens.operators import counts, posts as post_ops, tables, windows
from feedlens.sources import read_table

ALL_FIELDS = None


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_feed")


def load_posts(spark: SparkSession, data_dir: str, fields=ALL_FIELDS) -> DataFrame:
    return post_ops.posts(load_feed(spark, data_dir), fields)


def typed_posts(p: DataFrame) -> DataFrame:
    return p.select(
        "delivery_id",
        "received_at",
        "created_at",
        "id",
        "text",
        "source",
        "lang",
        "filter_level",
        "user",
    )


def parse_post_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered post as a typed record of the declared post schema."""
    return typed_posts(load_posts(spark, data_dir))


def malformed(feed: DataFrame) -> DataFrame:
    """Rows whose body is not one complete JSON document (blank, cut off, junk)."""
    return feed.where(~records.is_valid_json("value"))


def quarantine_malformed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries whose body is not valid JSON, written to a quarantine table and read back."""
    bad = malformed(load_feed(spark, data_dir)).select("delivery_id", "received_at", "value")
    return tables.write_version(spark, bad, "quarantine_posts")


def original_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts that are neither reposts nor replies."""
    p = load_posts(spark, data_dir, ["retweeted_status", "in_reply_to_screen_name"])
    return post_ops.original_posts(p).select("delivery_id", "id", "text")


def rule_matches(p: DataFrame, rules: DataFrame) -> DataFrame:
    """(rule, delivery) pairs where the post matches one of the rule's keywords.

    Rules are indexed by word. A post's distinct words meet the rules that hold them, and a keyword
    matches when as many of its words were met as it has. Rules without keywords match every post.
    """
    parsed = rules.select("rule_id", post_ops.parse_keywords(F.col("keywords")).alias("keywords"))
    words = parsed.select("rule_id", F.posexplode("keywords").alias("keyword", "text"))
    words = words.select("rule_id", "keyword", F.array_distinct(text_fn.blank_tokens("text")).alias("words"))
    index = words.select("rule_id", "keyword", F.size("words").alias("needed"), F.explode("words").alias("word"))
    tokens = p.select("delivery_id", F.explode(F.array_distinct(text_fn.blank_tokens("text"))).alias("word"))
    met = tokens.join(index, "word").groupBy("delivery_id", "rule_id", "keyword", "needed").agg(F.count("*").alias("met"))
    matched = met.where("met = needed").select("rule_id", "delivery_id").distinct()
    open_rules = parsed.where(F.size("keywords") == 0).agg(F.collect_list("rule_id").alias("rules"), F.lit(True).alias("all"))
    every = p.select("delivery_id", F.lit(True).alias("all")).join(open_rules, "all")
    return matched.unionByName(every.select(F.explode("rules").alias("rule_id"), "delivery_id"))


def track_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each tracking rule, the deliveries whose text holds all words of one of its keywords."""
    return rule_matches(load_posts(spark, data_dir, []), read_table(spark, data_dir, "track_rules"))


def first_originals(p: DataFrame, n: int = 200) -> DataFrame:
    """The first ``n`` original posts in arrival order (a top-k, not a sort of the feed)."""
    return (
        post_ops.original_posts(p)
        .orderBy(F.col("received_at").asc(), F.col("delivery_id").asc())
        .limit(n)
        .select("delivery_id", "id")
    )


def cap_first_posts(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    p = load_posts(spark, data_dir, ["retweeted_status", "in_reply_to_screen_name"])
    return first_originals(p, n)


def first_deliveries(p: DataFrame) -> DataFrame:
    """One row per post id: its earliest delivery and the number of deliveries."""
    return p.groupBy("id").agg(
        F.min_by(
            F.struct("delivery_id", "received_at"), F.struct("received_at", "delivery_id")
        ).alias("first"),
        F.count(F.lit(1)).alias("deliveries"),
    ).select("id", "first.delivery_id", "first.received_at", "deliveries")


def dedupe_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_deliveries(load_posts(spark, data_dir, []))


def upsert_user_profiles(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the feed into the author table kept below folder ``table`` (by default a new one).

    What is merged is one row per author and post id, so that the count of distinct posts stays exact;
    the author table is its summary per author.
    """
    p = load_posts(spark, data_dir, ["user"])
    table = table or storage.fresh_dir(spark, "user-profiles")
    state = tables.update(spark, f"{table}/posts", lambda known: tables.merge_user_state(known, p))
    return tables.update(spark, f"{table}/profiles", lambda _: tables.profiles_from_state(state))


def posts_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_by(load_posts(spark, data_dir, ["lang"]), "lang", name="posts")


def top_authors(p: DataFrame, k: int = 10) -> DataFrame:
    per_user = (
        p.where(F.col("user.id").isNotNull())
        .select(F.col("user.id").alias("user_id"), "id")
        .groupBy("user_id")
        .agg(F.count_distinct("id").alias("posts"))
    )
    return counts.top_k(per_user, "user_id", k, name="posts")


def top_posters(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_authors(load_posts(spark, data_dir, ["user"]))


def mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    p = load_posts(spark, data_dir, [])
    return counts.explode_count(p, text_fn.mentions("text"), "name", name="mentions")


def reposted(p: DataFrame, k: int = 10) -> DataFrame:
    original = F.try_variant_get("retweeted_status", "$.id", "variant")
    whole = F.when(F.schema_of_variant(original) == "BIGINT", F.try_variant_get("retweeted_status", "$.id", "bigint"))
    reposts = (
        p.select(whole.alias("reposted_id"), "id")
        .where(F.col("reposted_id").isNotNull())
        .groupBy("reposted_id")
        .agg(F.count_distinct("id").alias("reposts"))
    )
    return counts.top_k(reposts, "reposted_id", k, name="reposts")


def most_reposted(spark: SparkSession, data_dir: str) -> DataFrame:
    return reposted(load_posts(spark, data_dir, ["retweeted_status"]))


def source_app_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    p = load_posts(spark, data_dir, ["source"])
    return counts.count_by(p.select(text_fn.source_app("source").alias("app")), "app", name="posts")


def url_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    p = load_posts(spark, data_dir, [])
    return counts.explode_count(p, text_fn.link_hosts("text"), "domain", name="links")


def text_lengths(p: DataFrame) -> DataFrame:
    n = F.length("text")
    return p.groupBy("lang").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg(n).alias("avg_chars"),
        F.max(n).cast("int").alias("max_chars"),
    )


def text_length_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_lengths(load_posts(spark, data_dir, ["lang"]))


def batch_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages delivered per 5 s interval of arrival, valid or not."""
    return windows.batch_volume(load_feed(spark, data_dir), "received_at", 5)


# Quantile sketches: Spark's percentile_approx keeps a Greenwald-Khanna summary whose rank error is
# at most 1/accuracy of the row count, so accuracy 10,000 meets a 0.001 n bound with room to spare.
QUANTILE_ACCURACY = 10000


def quantile_rows(df: DataFrame, col: str, qs: list[float], name: str, cast: str = "double") -> DataFrame:
    est = df.agg(F.percentile_approx(col, qs, QUANTILE_ACCURACY).alias("v"))
    return est.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias(name)))
    ).select(F.col("q").cast("double").alias("q"), F.col(name).cast(cast).alias(name))


def sent_ms() -> Column:
    """When a post was sent, in milliseconds since the epoch; null unless ``timestamp_ms`` holds an integer."""
    return F.when(F.col("timestamp_ms").rlike("^-?[0-9]+$"), F.col("timestamp_ms").try_cast("bigint")).cast("decimal(20,0)")


def arrival_delays(p: DataFrame) -> DataFrame:
    delay = (F.unix_micros("received_at") - sent_ms() * 1000).cast("double") / 1_000_000
    return p.select(delay.alias("delay_seconds")).where(F.col("delay_seconds").isNotNull())


def feed_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    p = load_posts(spark, data_dir, ["timestamp_ms"])
    return quantile_rows(arrival_delays(p), "delay_seconds", [0.5, 0.9, 0.99, 0.999], "delay_seconds")


def followers_per_post(p: DataFrame) -> DataFrame:
    return (
        p.where(F.col("user.followers_count").isNotNull())
        .groupBy("id")
        .agg(F.min("user.followers_count").alias("followers"))
    )


def followers_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    p = load_posts(spark, data_dir, ["user"])
    return quantile_rows(
        followers_per_post(p), "followers", [0.25, 0.5, 0.75, 0.9, 0.99], "followers", "bigint"
    )


def clean_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's text cleaned in both orders (hashtags before links, and links first)."""
    p = load_posts(spark, data_dir, [])
    return p.select(
        "delivery_id",
        text_fn.clean_text("text").alias("clean_text"),
        text_fn.clean_text("text", urls_first=True).alias("clean_text_urls_first"),
    )


# Reference SQL (DuckDB dialect) stating what the post jobs return, used by the tests. A post is a
# feed row whose body is a JSON object with an integer id and a string text.
POSTS_SQL = """
SELECT delivery_id, received_at, value,
       TRY_CAST(json_extract(j, '$.id') AS BIGINT) AS id,
       json_extract_string(j, '$.text') AS text,
       json_extract_string(j, '$.lang') AS lang,
       json_extract_string(j, '$.source') AS source,
       json_extract_string(j, '$.timestamp_ms') AS timestamp_ms,
       TRY_CAST(json_extract(j, '$.user.id') AS BIGINT) AS user_id,
       TRY_CAST(json_extract(j, '$.user.followers_count') AS BIGINT) AS followers_count,
       TRY_CAST(json_extract(j, '$.retweeted_status.id') AS BIGINT) AS reposted_id,
       coalesce(json_type(j, '$.retweeted_status'), 'NULL') = 'NULL'
           AND coalesce(json_type(j, '$.in_reply_to_screen_name'), 'NULL') = 'NULL' AS is_original
FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM post_feed)
WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')
  AND json_type(j, '$.text') = 'VARCHAR'
"""

POSTS_BY_LANGUAGE_SQL = f"SELECT lang, count(*) AS posts FROM ({POSTS_SQL}) GROUP BY lang"

TOP_POSTERS_SQL = f"""
SELECT user_id, count(DISTINCT id) AS posts FROM ({POSTS_SQL}) WHERE user_id IS NOT NULL
GROUP BY user_id ORDER BY posts DESC, user_id LIMIT 10
"""

MENTION_COUNTS_SQL = f"""
SELECT name, count(*) AS mentions
FROM (SELECT unnest(regexp_extract_all(text, '@([A-Za-z0-9_]+)', 1)) AS name FROM ({POSTS_SQL}))
GROUP BY name
"""

MOST_REPOSTED_SQL = f"""
SELECT reposted_id, count(DISTINCT id) AS reposts FROM ({POSTS_SQL}) WHERE reposted_id IS NOT NULL
GROUP BY reposted_id ORDER BY reposts DESC, reposted_id LIMIT 10
"""

SOURCE_APP_COUNTS_SQL = f"""
SELECT CASE WHEN regexp_matches(source, '^[^>]*>[^<]*<') THEN regexp_extract(source, '^[^>]*>([^<]*)<', 1) END AS app,
       count(*) AS posts
FROM ({POSTS_SQL}) GROUP BY app
"""

TEXT_LENGTH_BY_LANGUAGE_SQL = f"""
SELECT lang, count(*) AS posts, avg(length(text)) AS avg_chars, max(length(text))::INT AS max_chars
FROM ({POSTS_SQL}) GROUP BY lang
"""

# Tracking rules: a rule matches a post when its keyword list is empty or every blank-separated word
# of one keyword is among the post's lower-cased blank-separated tokens.
_BLANK_SPLIT_SQL = "list_filter(regexp_split_to_array(lower({}), '[{}]+'), lambda x: x <> '')"
TRACK_KEYWORDS_SQL = f"""
WITH p AS (SELECT delivery_id, {_BLANK_SPLIT_SQL.format("text", text_fn.WS)} AS toks FROM ({POSTS_SQL})),
r AS (
    SELECT rule_id,
           list_filter(
               list_transform(string_split(coalesce(keywords, ''), ','),
                              lambda k: regexp_replace(k, '^[{text_fn.WS}]+|[{text_fn.WS}]+$', '', 'g')),
               lambda k: k <> '') AS items
    FROM track_rules
)
SELECT r.rule_id, p.delivery_id
FROM p, r
WHERE len(r.items) = 0
   OR len(list_filter(r.items, lambda k: len(list_filter({_BLANK_SPLIT_SQL.format("k", text_fn.WS)},
                                                          lambda w: NOT list_contains(p.toks, w))) = 0)) > 0
"""

DEDUPE_POSTS_SQL = f"""
SELECT id, arg_min(delivery_id, (received_at, delivery_id)) AS delivery_id,
       min(received_at) AS received_at, count(*) AS deliveries
FROM ({POSTS_SQL}) GROUP BY id
"""

ORIGINAL_POSTS_SQL = f"SELECT delivery_id, id, text FROM ({POSTS_SQL}) WHERE is_original"

QUARANTINE_MALFORMED_POSTS_SQL = (
    "SELECT delivery_id, received_at, value FROM post_feed WHERE NOT coalesce(json_valid(value), false)"
)

CAP_FIRST_POSTS_SQL = f"""
SELECT delivery_id, id FROM ({POSTS_SQL}) WHERE is_original ORDER BY received_at, delivery_id LIMIT 200
"""

UPSERT_USER_PROFILES_SQL = f"""
SELECT user_id,
       arg_max_null(screen_name, id) AS screen_name,
       arg_max_null(followers_count, id) AS followers_count,
       arg_max_null(friends_count, id) AS friends_count,
       max(id) AS last_post_id,
       count(DISTINCT id) AS posts
FROM (
    SELECT user_id, id, followers_count,
           json_extract_string(value, '$.user.screen_name') AS screen_name,
           TRY_CAST(json_extract(value, '$.user.friends_count') AS BIGINT) AS friends_count
    FROM ({POSTS_SQL})
    WHERE user_id IS NOT NULL
)
GROUP BY user_id
"""

URL_DOMAIN_COUNTS_SQL = f"""
SELECT lower(host) AS domain, count(*) AS links
FROM (SELECT unnest(regexp_extract_all(text, 'https?://([^{text_fn.WS}/?#:@]*)', 1)) AS host FROM ({POSTS_SQL}))
WHERE host <> ''
GROUP BY domain
"""

BATCH_VOLUME_SQL = """
SELECT time_bucket(INTERVAL 5 SECOND, received_at) AS interval_start, count(*) AS messages
FROM post_feed GROUP BY interval_start
"""
