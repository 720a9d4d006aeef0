"""Sentiment jobs over English posts: per-post scores, trailing windows, per-hashtag sentiment (running,
exact and all-tags), per hour, per account, and lexicon term hits.

Scores come from ``feedlens.functions.sentiment``: a bounded lexicon is inlined as a map, so scoring
is one projection with no shuffle and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions import records, sentiment
from feedlens.functions import text as text_fn
from feedlens.operators import counts, posts as post_ops, smoothing, windows
from feedlens.plans.posts import POSTS_SQL
from feedlens.sources import read_table


def load_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon")


def english_posts(spark: SparkSession, data_dir: str, fields=()) -> DataFrame:
    feed = read_table(spark, data_dir, "post_feed")
    return post_ops.english(post_ops.posts(feed, ["lang", *fields]))


def scored(p: DataFrame, lexicon: DataFrame, urls_first: bool = False) -> DataFrame:
    """Posts with polarity, subjectivity and sentiment of their cleaned text."""
    return sentiment.clean_and_score(p, lexicon, urls_first=urls_first)


def post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    s = scored(english_posts(spark, data_dir), load_lexicon(spark, data_dir))
    return s.select("delivery_id", "polarity", "subjectivity", "sentiment")


def sentiment_windows(s: DataFrame, size_s: int = 90, slide_s: int = 5) -> DataFrame:
    return windows.trailing_count(s, "received_at", ["sentiment"], size_s, slide_s)


def sentiment_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 5 s, English posts per label over the last 90 s of arrivals, zero rows left out."""
    s = scored(english_posts(spark, data_dir), load_lexicon(spark, data_dir))
    return sentiment_windows(s)


def tagged(p: DataFrame) -> DataFrame:
    """Posts whose text has '#' and a Unicode word character, with their '#word' list."""
    return p.where(text_fn.has_unicode_hashtag("text")).withColumn(
        "tags", text_fn.extract_hashtags("text")
    )


def first_tag_scores(p: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Scores (links removed before hashtags) given to each post's first hashtag; untagged dropped."""
    t = tagged(p).withColumn("hashtag", F.get(F.col("tags"), 0)).where(F.col("hashtag").isNotNull())
    return scored(t, lexicon, urls_first=True)


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first hashtag, scores that move halfway to each 5 s batch's first score, and the batch count."""
    s = first_tag_scores(english_posts(spark, data_dir), load_lexicon(spark, data_dir))
    return smoothing.smoothed(
        s, "hashtag", ["polarity", "subjectivity"], "received_at", ["received_at", "delivery_id"], 5
    )


def hashtag_sentiment_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 5 s, tagged English posts per first hashtag and label over the last 90 s of arrivals.

    Counted per 5 s pane first and then added into windows, so a hot hashtag ships one partial
    count per pane and task.
    """
    s = first_tag_scores(english_posts(spark, data_dir), load_lexicon(spark, data_dir))
    return windows.trailing_count(s, "received_at", ["hashtag", "sentiment"])


def mean_scores(s: DataFrame, key: str = "hashtag") -> DataFrame:
    return s.groupBy(key).agg(
        F.avg("polarity").alias("polarity"),
        F.avg("subjectivity").alias("subjectivity"),
        F.count(F.lit(1)).alias("count"),
    )


def hashtag_sentiment_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    s = first_tag_scores(english_posts(spark, data_dir), load_lexicon(spark, data_dir))
    return mean_scores(s)


def hashtag_sentiment_all_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean scores per hashtag, each post's score going to every distinct tag it carries."""
    p = tagged(english_posts(spark, data_dir)).where(F.size("tags") > 0)
    s = scored(p, load_lexicon(spark, data_dir), urls_first=True)
    return mean_scores(s.select(F.explode(F.array_distinct("tags")).alias("hashtag"), "polarity", "subjectivity"))


def sentiment_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    p = english_posts(spark, data_dir, ["created_at"])
    s = scored(p, load_lexicon(spark, data_dir))
    hour = F.date_trunc("hour", records.post_time("created_at"))
    return (
        s.select(hour.alias("hour"), "sentiment", "polarity")
        .where(F.col("hour").isNotNull())
        .groupBy("hour", "sentiment")
        .agg(F.count(F.lit(1)).alias("posts"), F.avg("polarity").alias("avg_polarity"))
    )


def user_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean scores of each account's distinct English posts.

    Copies are reduced to one row per (user, post) before scoring, so redeliveries are scored once,
    and the per-user means are a second, partial-aggregated step.
    """
    p = english_posts(spark, data_dir, ["user"]).where(F.col("user.id").isNotNull())
    one = p.groupBy(F.col("user.id").alias("user_id"), "id").agg(
        F.min_by(F.struct("delivery_id", "text"), "delivery_id").alias("c")
    ).select("user_id", "id", "c.delivery_id", "c.text")
    s = scored(one, load_lexicon(spark, data_dir))
    return s.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("polarity").alias("avg_polarity"),
        F.avg("subjectivity").alias("avg_subjectivity"),
    )


def term_hits(p: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Occurrences of each lexicon term among the tokens of the cleaned texts, zeros included."""
    terms = lexicon.where(F.col("role") == "term").select("word").distinct()
    toks = p.select(F.explode(sentiment.tokens(text_fn.clean_text("text"))).alias("word"))
    # Count all tokens first: a frequent one is then one row per task, and the join meets distinct words.
    hits = counts.count_by(toks, "word", name="hits")
    return terms.join(hits, "word", "left").select(
        "word", F.coalesce(F.col("hits"), F.lit(0)).cast("bigint").alias("hits")
    )


def lexicon_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return term_hits(english_posts(spark, data_dir), load_lexicon(spark, data_dir))


# Reference SQL (DuckDB dialect) stating what the sentiment jobs return, used by the tests. The
# scorer is written as the join plan: tokens with their positions, joined to the lexicon, each hit
# joined to the entries one and two positions before it.
def _sql_quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _blanked_sql(col: str, patterns) -> str:
    for pattern in patterns:
        col = f"regexp_replace({col}, {_sql_quote(pattern)}, ' ', 'g')"
    return col


_FRONT = [text_fn.EMOJI_RUN, text_fn.MENTION]
CLEAN_TEXT_SQL = (
    f"trim(regexp_replace({_blanked_sql('text', _FRONT + [text_fn.HASHTAG, text_fn.HTTP_LINK, text_fn.WWW_LINK])}, "
    f"'[{text_fn.WS}]+', ' ', 'g'))"
)
CLEAN_TEXT_URLS_FIRST_SQL = (
    f"trim(regexp_replace({_blanked_sql('text', _FRONT + [text_fn.HTTP_LINK, text_fn.WWW_LINK, text_fn.HASHTAG])}, "
    f"'[{text_fn.WS}]+', ' ', 'g'))"
)
FIRST_HASHTAG_SQL = (
    f"regexp_extract_all({_blanked_sql('text', _FRONT + [text_fn.HTTP_LINK, text_fn.WWW_LINK])}, "
    f"{_sql_quote(text_fn.HASHTAG)})[1]"
)
CREATED_HOUR_SQL = f"date_trunc('hour', {records.CREATED_AT_SQL})::TIMESTAMP"


def scored_sql(posts_sql: str) -> str:
    """The rows of ``posts_sql`` (with a unique ``delivery_id`` and a ``clean`` text) plus polarity,
    subjectivity and sentiment."""
    return f"""
WITH src AS ({posts_sql}),
toks AS (
    SELECT delivery_id, unnest(t) AS tok, unnest(range(1, len(t) + 1)) AS pos
    FROM (SELECT delivery_id, regexp_extract_all(lower(clean), {_sql_quote(sentiment.TOKEN)}) AS t FROM src)
),
known AS (
    SELECT toks.delivery_id, toks.pos, l.role, l.polarity AS p, l.subjectivity AS s, l.factor AS f
    FROM toks JOIN lexicon l ON l.word = toks.tok
    WHERE l.role IN ('term', 'intensifier', 'negator')
),
hits AS (
    SELECT k.delivery_id,
           CASE WHEN p1.role = 'intensifier' THEN coalesce(p1.f, 1) ELSE 1 END AS factor,
           coalesce(p1.role = 'negator', false)
               OR coalesce(p1.role = 'intensifier' AND p2.role = 'negator', false) AS negated,
           coalesce(k.p, 0) AS p, coalesce(k.s, 0) AS s
    FROM known k
    LEFT JOIN known p1 ON p1.delivery_id = k.delivery_id AND p1.pos = k.pos - 1
    LEFT JOIN known p2 ON p2.delivery_id = k.delivery_id AND p2.pos = k.pos - 2
    WHERE k.role = 'term'
),
scores AS (
    SELECT delivery_id,
           sum(CASE WHEN negated THEN -0.5 * least(greatest(p * factor, -1), 1)
                    ELSE least(greatest(p * factor, -1), 1) END) AS ps,
           sum(least(greatest(s * factor, 0), 1)) AS ss,
           count(*) AS n
    FROM hits GROUP BY delivery_id
)
SELECT src.*,
       coalesce(ps::DOUBLE / n, 0.0) AS polarity,
       coalesce(ss::DOUBLE / n, 0.0) AS subjectivity,
       CASE WHEN ps < 0 THEN 'negative' WHEN ps > 0 THEN 'positive' ELSE 'neutral' END AS sentiment
FROM src LEFT JOIN scores USING (delivery_id)
"""


ENGLISH_POSTS_SQL = f"SELECT *, {CLEAN_TEXT_SQL} AS clean FROM ({POSTS_SQL}) WHERE lang = 'en'"

POST_SENTIMENT_SQL = (
    f"SELECT delivery_id, polarity, subjectivity, sentiment FROM ({scored_sql(ENGLISH_POSTS_SQL)})"
)

SENTIMENT_WINDOW_SQL = f"""
SELECT window_end, sentiment, count(*) AS count
FROM (
    SELECT time_bucket(INTERVAL 5 SECOND, received_at) + INTERVAL 5 SECOND * (k + 1) AS window_end, sentiment
    FROM ({scored_sql(ENGLISH_POSTS_SQL)}), range(18) AS t(k)
)
GROUP BY window_end, sentiment
"""

SENTIMENT_BY_HOUR_SQL = f"""
SELECT hour, sentiment, count(*) AS posts, avg(polarity) AS avg_polarity
FROM (SELECT {CREATED_HOUR_SQL} AS hour, sentiment, polarity FROM ({scored_sql(ENGLISH_POSTS_SQL)}))
WHERE hour IS NOT NULL
GROUP BY hour, sentiment
"""

USER_SENTIMENT_SQL = f"""
SELECT user_id, count(*) AS posts, avg(polarity) AS avg_polarity, avg(subjectivity) AS avg_subjectivity
FROM ({scored_sql(f'''
    SELECT e.* FROM ({ENGLISH_POSTS_SQL}) e
    JOIN (SELECT min(delivery_id) AS delivery_id FROM ({ENGLISH_POSTS_SQL}) WHERE user_id IS NOT NULL
          GROUP BY user_id, id) one USING (delivery_id)
''')})
GROUP BY user_id
"""

_FIRST_TAG_POSTS_SQL = f"""
SELECT * FROM (
    SELECT *, {FIRST_HASHTAG_SQL} AS hashtag, {CLEAN_TEXT_URLS_FIRST_SQL} AS clean
    FROM ({POSTS_SQL})
    WHERE lang = 'en' AND regexp_matches(text, {_sql_quote(text_fn.UNICODE_TAG)})
) WHERE hashtag IS NOT NULL
"""

HASHTAG_SENTIMENT_EXACT_SQL = f"""
SELECT hashtag, avg(polarity) AS polarity, avg(subjectivity) AS subjectivity, count(*) AS count
FROM ({scored_sql(_FIRST_TAG_POSTS_SQL)})
GROUP BY hashtag
"""

HASHTAG_SENTIMENT_ALL_TAGS_SQL = f"""
SELECT hashtag, avg(polarity) AS polarity, avg(subjectivity) AS subjectivity, count(*) AS count
FROM (
    SELECT unnest(tags) AS hashtag, polarity, subjectivity
    FROM ({scored_sql(f"""
        SELECT * FROM (
            SELECT *, list_distinct(regexp_extract_all({_blanked_sql('text', _FRONT + [text_fn.HTTP_LINK, text_fn.WWW_LINK])},
                                    {_sql_quote(text_fn.HASHTAG)})) AS tags,
                   {CLEAN_TEXT_URLS_FIRST_SQL} AS clean
            FROM ({POSTS_SQL})
            WHERE lang = 'en' AND regexp_matches(text, {_sql_quote(text_fn.UNICODE_TAG)})
        ) WHERE len(tags) > 0
    """)})
)
GROUP BY hashtag
"""

# The halving average in closed form: with a tag's batches ranked newest first (r = 1..n), the state
# is sum(v_r / 2^r) plus an extra v_n / 2^n for the oldest batch, which seeds the state.
HASHTAG_SENTIMENT_SQL = f"""
WITH firsts AS (
    SELECT hashtag, batch,
           arg_min(polarity, (received_at, delivery_id)) AS p,
           arg_min(subjectivity, (received_at, delivery_id)) AS s
    FROM (SELECT *, epoch_us(received_at) // 5000000 AS batch FROM ({scored_sql(_FIRST_TAG_POSTS_SQL)}))
    GROUP BY hashtag, batch
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY hashtag ORDER BY batch DESC) AS r,
           count(*) OVER (PARTITION BY hashtag) AS n
    FROM firsts
)
SELECT hashtag,
       sum(p * pow(0.5, r)) + sum(CASE WHEN r = n THEN p * pow(0.5, n) ELSE 0 END) AS polarity,
       sum(s * pow(0.5, r)) + sum(CASE WHEN r = n THEN s * pow(0.5, n) ELSE 0 END) AS subjectivity,
       max(n) AS count
FROM ranked
GROUP BY hashtag
"""

HASHTAG_SENTIMENT_WINDOW_SQL = f"""
SELECT window_end, hashtag, sentiment, count(*) AS count
FROM (
    SELECT time_bucket(INTERVAL 5 SECOND, received_at) + INTERVAL 5 SECOND * (k + 1) AS window_end, hashtag, sentiment
    FROM ({scored_sql(_FIRST_TAG_POSTS_SQL)}), range(18) AS t(k)
)
GROUP BY window_end, hashtag, sentiment
"""

LEXICON_HITS_SQL = f"""
SELECT l.word, count(t.tok) AS hits
FROM lexicon l
LEFT JOIN (
    SELECT unnest(regexp_extract_all(lower(clean), {_sql_quote(sentiment.TOKEN)})) AS tok FROM ({ENGLISH_POSTS_SQL})
) t ON t.tok = l.word
WHERE l.role = 'term'
GROUP BY l.word
"""

CLEAN_POST_TEXT_SQL = (
    f"SELECT delivery_id, {CLEAN_TEXT_SQL} AS clean_text, {CLEAN_TEXT_URLS_FIRST_SQL} AS clean_text_urls_first "
    f"FROM ({POSTS_SQL})"
)
