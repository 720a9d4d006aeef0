"""Rating jobs: label validation, consensus per post, and a multinomial naive Bayes classifier trained
on the rated English posts and applied to every English post.

The model is a table with one prior row per label (``token`` null) and one row per (label, token) of
the vocabulary. Training is three aggregates (posts per label, token counts per label, vocabulary
size); prediction joins token counts per post with the model, so no model is ever collected.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions import sentiment
from feedlens.functions import text as text_fn
from feedlens.operators import posts as post_ops, tables
from feedlens.plans.posts import POSTS_SQL
from feedlens.plans.sentiment import CLEAN_TEXT_SQL
from feedlens.sources import read_table

#: Label scores closer than this are equal.
TIE = 1e-9
LABELS = ["negative", "neutral", "positive"]


def normalized_label(label) -> Column:
    """The label trimmed of blanks and lower-cased, or null when it is not one of the three."""
    c = F.col(label) if isinstance(label, str) else label
    norm = F.lower(F.regexp_replace(c, f"^[{text_fn.WS}]+|[{text_fn.WS}]+$", ""))
    return F.when(norm.isin(*LABELS), norm)


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_ratings")


def invalid(ratings: DataFrame) -> DataFrame:
    return ratings.where(normalized_label("label").isNull()).select("rating_id", "post_id", "label")


def invalid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings whose label is null or not positive, negative or neutral after trimming and lower-casing,
    written to a quarantine table and read back."""
    return tables.write_version(spark, invalid(load_ratings(spark, data_dir)), "quarantine_ratings")


def consensus(ratings: DataFrame) -> DataFrame:
    """Per post: counted ratings and the most frequent label, null on a tie for most."""
    per_label = (
        ratings.select("post_id", normalized_label("label").alias("label"))
        .where(F.col("label").isNotNull())
        .groupBy("post_id", "label")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_post = per_label.groupBy("post_id").agg(
        F.sum("n").cast("bigint").alias("ratings"),
        F.max("n").alias("top"),
        F.max_by("label", "n").alias("best"),
        F.collect_list(F.struct("n", "label")).alias("all"),
    )
    ties = F.size(F.filter("all", lambda x: x["n"] == F.col("top")))
    return per_post.select("post_id", "ratings", F.when(ties == 1, F.col("best")).alias("label"))


def ratings_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    return consensus(load_ratings(spark, data_dir))


def first_english_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id and text of every English post, as first delivered."""
    p = post_ops.english(post_ops.posts(read_table(spark, data_dir, "post_feed"), ["lang"]))
    return p.groupBy("id").agg(F.min_by("text", "delivery_id").alias("text"))


def english_post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct English post id with the tokens of its cleaned text (repeats kept)."""
    return first_english_copies(spark, data_dir).select("id", sentiment.tokens(text_fn.clean_text("text")).alias("tokens"))


def train(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Multinomial naive Bayes with add-one smoothing over (id, tokens) posts and (post_id, label)."""
    training = posts.join(labels.where(F.col("label").isNotNull()), posts["id"] == labels["post_id"]).select(
        "id", "label", "tokens"
    )
    occ = training.select("label", F.explode("tokens").alias("token"))
    per_token = occ.groupBy("token").pivot("label", LABELS).agg(F.count(F.lit(1)))
    per_label = training.groupBy("label").agg(
        F.count(F.lit(1)).alias("posts"), F.sum(F.size("tokens")).alias("tokens")
    )
    # One small read: a row per label (the labels are a fixed set) and one with the vocabulary size.
    vocab_row = per_token.agg(F.count(F.lit(1)).alias("posts")).select(
        F.lit(None).cast("string").alias("label"), "posts", F.lit(None).cast("bigint").alias("tokens")
    )
    rows = per_label.select("label", "posts", F.col("tokens").cast("bigint")).unionByName(vocab_row).collect()
    stats = {r["label"]: (r["posts"], r["tokens"]) for r in rows if r["label"] is not None}
    vocab = next(r["posts"] for r in rows if r["label"] is None)
    total = sum(p for p, _ in stats.values())
    present = [c for c in LABELS if c in stats]
    if not present:
        return posts.sparkSession.createDataFrame([], "label string, token string, log_prob double")
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("label"),
                F.log((F.coalesce(F.col(f"`{c}`"), F.lit(0)) + 1) / (F.lit(stats[c][1]) + vocab)).alias("log_prob"),
            )
            for c in present
        ]
    )
    token_rows = per_token.select("token", F.inline(rows)).select("label", "token", "log_prob")
    priors = posts.sparkSession.createDataFrame(
        [(c, None, math.log(stats[c][0] / total)) for c in present],
        "label string, token string, log_prob double",
    )
    return priors.unionByName(token_rows)


def sentiment_bayes_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the rated English posts and store the model as a table version."""
    model = train(english_post_tokens(spark, data_dir), consensus(load_ratings(spark, data_dir)))
    return tables.write_version(spark, model, "sentiment_bayes_model")


def predict(posts: DataFrame, model: DataFrame) -> DataFrame:
    """The highest-scoring label per post (ties by label), priors plus token log-probabilities."""
    prior = {r["label"]: r["log_prob"] for r in model.where(F.col("token").isNull()).collect()}
    lp = model.where(F.col("token").isNotNull()).groupBy("token").pivot("label", LABELS).agg(F.first("log_prob"))
    # Count repeats per (post, token) first, so a frequent token is joined once per post.
    occ = posts.select("id", F.explode("tokens").alias("token")).groupBy("id", "token").agg(
        F.count(F.lit(1)).alias("n")
    )
    sums = occ.join(lp, "token").groupBy("id").agg(
        *[F.sum(F.col("n") * F.col(f"`{c}`")).alias(c) for c in LABELS]
    )
    present = [c for c in LABELS if c in prior]
    if not present:
        return posts.select("id", F.lit(None).cast("string").alias("label"))
    base = posts.select("id").join(sums, "id", "left")
    scores = F.array(
        *[
            F.struct((F.lit(prior[c]) + F.coalesce(F.col(c), F.lit(0.0))).alias("score"), F.lit(c).alias("label"))
            for c in present
        ]
    )
    # Sums in another order differ in their last digits, so scores this close are ties.
    top = F.array_max(F.transform(scores, lambda s: s["score"])) - TIE
    best = F.array_min(F.transform(F.filter(scores, lambda s: s["score"] > top), lambda s: s["label"]))
    return base.select("id", best.alias("label"))


def sentiment_bayes_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the rated English posts, then label every English post.

    The tokenised posts and the model are each written once below the shared folder and read back:
    training and prediction both read the posts, and the small driver-side steps (label totals,
    vocabulary size, broadcast check) would otherwise parse the whole feed again each time. The
    written copies also cut the lineage, so a lost executor recomputes from files, not the feed.
    """
    posts = tables.write_version(spark, english_post_tokens(spark, data_dir), "english_post_tokens")
    model = tables.write_version(spark, train(posts, consensus(load_ratings(spark, data_dir))), "sentiment_bayes_model")
    return predict(posts, model)


def confusion(rated: DataFrame, lexicon: DataFrame, folds: int = 5) -> DataFrame:
    """How often each method gives each label to posts of each rated label.

    ``rated`` has ``id``, ``text`` and ``label``. The lexicon scorer needs no training. The classifier
    labels each fold of posts, cut by id, after learning from the other folds only.
    """
    scored = sentiment.clean_and_score(rated, lexicon)
    results = [scored.select(F.lit("lexicon").alias("method"), "label", F.col("sentiment").alias("predicted"))]
    posts = rated.select("id", "label", sentiment.tokens(text_fn.clean_text("text")).alias("tokens"))
    fold = F.pmod("id", F.lit(folds))
    for i in range(folds):
        others, own = posts.where(fold != i), posts.where(fold == i)
        model = train(others.select("id", "tokens"), others.select(F.col("id").alias("post_id"), "label"))
        guessed = predict(own, model).withColumnRenamed("label", "predicted")
        results.append(own.join(guessed, "id").select(F.lit("bayes").alias("method"), "label", "predicted"))
    every = reduce(DataFrame.unionByName, results).withColumnRenamed("label", "actual")
    return every.groupBy("method", "actual", "predicted").agg(F.count("*").alias("posts"))


def sentiment_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of the lexicon scorer and of the classifier with human ratings."""
    labels = consensus(load_ratings(spark, data_dir)).where(F.col("label").isNotNull())
    posts = first_english_copies(spark, data_dir)
    rated = posts.join(labels, F.col("id") == F.col("post_id")).select("id", "text", "label")
    return confusion(tables.write_version(spark, rated, "rated-posts"), read_table(spark, data_dir, "lexicon"))


# Reference SQL (DuckDB dialect) stating what the rating jobs return, used by the tests.
_TRIMMED_LABEL_SQL = f"lower(regexp_replace(label, '^[{text_fn.WS}]+|[{text_fn.WS}]+$', '', 'g'))"
NORMALIZED_LABEL_SQL = (
    f"CASE WHEN {_TRIMMED_LABEL_SQL} IN ('negative', 'neutral', 'positive') THEN {_TRIMMED_LABEL_SQL} END"
)

INVALID_RATINGS_SQL = f"SELECT rating_id, post_id, label FROM post_ratings WHERE ({NORMALIZED_LABEL_SQL}) IS NULL"

RATINGS_CONSENSUS_SQL = f"""
WITH per_label AS (
    SELECT post_id, label, count(*) AS n
    FROM (SELECT post_id, {NORMALIZED_LABEL_SQL} AS label FROM post_ratings)
    WHERE label IS NOT NULL GROUP BY post_id, label
), per_post AS (
    SELECT post_id, sum(n)::BIGINT AS ratings, max(n) AS top FROM per_label GROUP BY post_id
)
SELECT p.post_id, p.ratings,
       CASE WHEN count(*) FILTER (WHERE l.n = p.top) = 1 THEN max(l.label) FILTER (WHERE l.n = p.top) END AS label
FROM per_post p JOIN per_label l ON l.post_id = p.post_id
GROUP BY p.post_id, p.ratings
"""

# The classifier as DuckDB SQL: one copy per English post id with its tokens, the labelled training
# set, then the model rows and the per-post argmax (ties by label ascending).
_ENGLISH_TOKENS_SQL = f"""
SELECT id, regexp_extract_all(lower({CLEAN_TEXT_SQL}), '{sentiment.TOKEN.replace("'", "''")}') AS tokens
FROM (SELECT id, arg_min(text, delivery_id) AS text FROM ({POSTS_SQL}) WHERE lang = 'en' GROUP BY id)
"""

SENTIMENT_BAYES_TRAIN_SQL = f"""
WITH training AS (
    SELECT p.id, c.label, p.tokens
    FROM ({_ENGLISH_TOKENS_SQL}) p JOIN ({RATINGS_CONSENSUS_SQL}) c ON c.post_id = p.id
    WHERE c.label IS NOT NULL
),
per_label AS (SELECT label, count(*) AS posts, sum(len(tokens)) AS n FROM training GROUP BY label),
occ AS (SELECT label, unnest(tokens) AS token FROM training),
vocab AS (SELECT DISTINCT token FROM occ),
per_token AS (SELECT label, token, count(*) AS k FROM occ GROUP BY label, token)
SELECT label, NULL::VARCHAR AS token, ln(posts / (SELECT sum(posts) FROM per_label)) AS log_prob FROM per_label
UNION ALL
SELECT l.label, v.token, ln((coalesce(t.k, 0) + 1) / (l.n + (SELECT count(*) FROM vocab))) AS log_prob
FROM per_label l CROSS JOIN vocab v LEFT JOIN per_token t ON t.label = l.label AND t.token = v.token
"""

SENTIMENT_BAYES_PREDICT_SQL = f"""
WITH model AS ({SENTIMENT_BAYES_TRAIN_SQL}),
posts AS ({_ENGLISH_TOKENS_SQL}),
occ AS (SELECT id, token, count(*) AS n FROM (SELECT id, unnest(tokens) AS token FROM posts) GROUP BY id, token),
sums AS (
    SELECT o.id, m.label, sum(o.n * m.log_prob) AS s
    FROM occ o JOIN model m ON m.token = o.token GROUP BY o.id, m.label
),
scores AS (
    SELECT p.id, pr.label, pr.log_prob + coalesce(s.s, 0) AS score
    FROM posts p CROSS JOIN (SELECT label, log_prob FROM model WHERE token IS NULL) pr
    LEFT JOIN sums s ON s.id = p.id AND s.label = pr.label
)
SELECT id, label FROM (
    SELECT id, label, row_number() OVER (PARTITION BY id ORDER BY score DESC, label) AS rn FROM scores
) WHERE rn = 1
"""
