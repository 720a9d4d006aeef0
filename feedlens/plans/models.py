"""Models that learn batch by batch: streaming k-means of aircraft positions, an online model of an
aircraft's climb state, and a sentiment classifier updated as ratings arrive.

Each job replays the stored rows in time intervals (see ``feedlens.operators.online``) and, per
interval, first uses the model in force (scoring, assignment) and then updates it with the
interval's rows, so every figure it reports is measured on rows the model had not yet seen.
The per-interval work is distributed; only per-class or per-cluster sums reach the driver.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions import records, sentiment
from feedlens.functions import text as text_fn
from feedlens.operators import online, posts as post_ops, tables
from feedlens.plans import flights, ratings
from feedlens.sources import read_table


def _start(interval: int, interval_s: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(interval * interval_s, tz=dt.timezone.utc).replace(tzinfo=None)


# --- streaming k-means ------------------------------------------------------------------------

POSITION = ["latitude", "longitude"]
KMEANS_OUT = T.StructType(
    [
        T.StructField("batch_start", T.TimestampNTZType()),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("points", T.LongType()),
    ]
)


def positions(el: DataFrame) -> DataFrame:
    ok = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ok = ok & ~F.isnan("latitude") & ~F.isnan("longitude")
    return el.where(ok).select("polled_at", *POSITION)


def streaming_kmeans(
    spark: SparkSession,
    points: DataFrame,
    k: int = 5,
    half_life_batches: float = 6.0,
    interval_s: int = 1800,
) -> DataFrame:
    """Cluster centres after every interval of ``polled_at``, with decay.

    A centre's weight halves every ``half_life_batches`` intervals, so old positions fade and the
    centres follow where aircraft are now. The first non-empty interval seeds the centres with
    k-means||.
    """
    decay = 0.5 ** (1.0 / half_life_batches)
    staged, intervals = online.stage_intervals(points, "polled_at", interval_s, "kmeans-batches")
    centers, weights, out = None, None, []
    for i in intervals:
        batch = online.read_interval(staged, i)
        if centers is None:
            centers = online.initial_centers(batch, POSITION, k)
            weights = [0.0] * len(centers)
        sums = online.kmeans_batch_sums(batch, POSITION, centers)
        centers, weights = online.kmeans_update(centers, weights, sums, decay)
        start = _start(i, interval_s)
        out += [
            (start, j, c[0], c[1], w, int(sums.get(j, (0,))[0])) for j, (c, w) in enumerate(zip(centers, weights))
        ]
    return spark.createDataFrame(out, KMEANS_OUT)


def streaming_kmeans_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decaying cluster centres of aircraft positions, one row per centre and half-hour of polls."""
    return streaming_kmeans(spark, positions(flights.load_elements(spark, data_dir)))


# --- online climb-state model ------------------------------------------------------------------

CLIMB_FEATURES = ["velocity", "baro_altitude", "latitude", "longitude"]
CLIMB_OUT = T.StructType(
    [
        T.StructField("batch_start", T.TimestampNTZType()),
        T.StructField("observations", T.LongType()),
        T.StructField("predicted", T.LongType()),
        T.StructField("correct", T.LongType()),
        T.StructField("accuracy", T.DoubleType()),
    ]
)


def climb_examples(el: DataFrame) -> DataFrame:
    """Observations with all four features and a vertical rate, labelled with their climb state."""
    cols = CLIMB_FEATURES + ["vertical_rate"]
    ok = F.lit(True)
    for c in cols:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(c)
    return el.where(ok).select(
        "polled_at", *CLIMB_FEATURES, records.vertical_state(F.col("vertical_rate")).alias("state")
    )


def online_climb_model(spark: SparkSession, examples: DataFrame, interval_s: int = 600) -> DataFrame:
    """Gaussian naive Bayes over the features, updated per interval of polls.

    Each interval is first predicted with the model learnt from earlier intervals (no prediction
    for the first), then its per-class sums are added to the model. The model is exact sufficient
    statistics, so the update order within an interval does not matter.
    """
    staged, intervals = online.stage_intervals(examples, "polled_at", interval_s, "climb-batches")
    stats, out = {}, []
    for i in intervals:
        batch = online.read_interval(staged, i)
        guess = online.gaussian_predict(stats, CLIMB_FEATURES)
        if guess is None:
            n, correct, predicted = batch.count(), None, 0
        else:
            r = batch.agg(
                F.count(F.lit(1)).alias("n"), F.sum((guess == F.col("state")).cast("long")).alias("correct")
            ).first()
            n, correct, predicted = r["n"], int(r["correct"] or 0), r["n"]
        stats = online.merge_gaussian_stats(stats, online.gaussian_stats(batch, "state", CLIMB_FEATURES))
        acc = correct / predicted if predicted else None
        out.append((_start(i, interval_s), int(n), int(predicted), correct, acc))
    return spark.createDataFrame(out, CLIMB_OUT)


def online_velocity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 10 minutes of polls: observations, how many the model so far predicted, and its accuracy."""
    return online_climb_model(spark, climb_examples(flights.load_elements(spark, data_dir)))


# --- incremental sentiment classifier -------------------------------------------------------------

SENTIMENT_OUT = T.StructType(
    [
        T.StructField("batch_start", T.TimestampNTZType()),
        T.StructField("ratings", T.LongType()),
        T.StructField("evaluated", T.LongType()),
        T.StructField("correct", T.LongType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("posts_scored", T.LongType()),
        T.StructField("positive", T.LongType()),
        T.StructField("negative", T.LongType()),
        T.StructField("neutral", T.LongType()),
        T.StructField("vocabulary", T.LongType()),
    ]
)


def label_counts(training: DataFrame) -> DataFrame:
    """(label, token, n) over (label, tokens) rows, plus one (label, null, posts) row per label."""
    tok = training.select("label", F.explode("tokens").alias("token")).groupBy("label", "token").agg(
        F.count(F.lit(1)).alias("n")
    )
    docs = training.groupBy("label").agg(F.count(F.lit(1)).alias("n")).select(
        "label", F.lit(None).cast("string").alias("token"), "n"
    )
    return tok.unionByName(docs)


def model_from_counts(counts: DataFrame) -> tuple[DataFrame, int]:
    """Naive Bayes log-probabilities (add-one smoothing) from accumulated counts, and the vocabulary."""
    labels = {r["label"]: r for r in counts.where(F.col("token").isNull()).collect()}
    per_label_tokens = {
        r["label"]: r["t"]
        for r in counts.where(F.col("token").isNotNull()).groupBy("label").agg(F.sum("n").alias("t")).collect()
    }
    vocab = counts.where(F.col("token").isNotNull()).select("token").distinct().count()
    total = sum(r["n"] for r in labels.values())
    spark = counts.sparkSession
    priors = spark.createDataFrame(
        [(c, None, math.log(labels[c]["n"] / total)) for c in sorted(labels)],
        "label string, token string, log_prob double",
    )
    # Every label has a chance for every token, also for those it was never seen with.
    per_token = counts.where(F.col("token").isNotNull()).groupBy("token").pivot("label", sorted(labels)).agg(F.sum("n"))
    chances = [
        F.struct(
            F.lit(c).alias("label"),
            F.log((F.coalesce(F.col(f"`{c}`"), F.lit(0)) + 1) / F.lit(float(per_label_tokens.get(c, 0) + vocab))).alias("log_prob"),
        )
        for c in sorted(labels)
    ]
    tok = per_token.select("token", F.inline(F.array(*chances))).select("label", "token", "log_prob")
    return priors.unionByName(tok), vocab


def rated_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.english_post_tokens(spark, data_dir)


def incremental_sentiment(spark: SparkSession, data_dir: str, interval_s: int = 3600) -> DataFrame:
    """Replay ratings and English posts on one clock, interval by interval.

    In each interval the model in force labels the arriving English posts and the posts rated in
    the interval (before the model has seen those ratings); then the interval's valid ratings, one
    per rating row, add their post's tokens to the label counts. Until the first rating arrives,
    the lexicon scorer labels posts. The counts are stored as a new table version per interval, so
    a lost executor costs one interval at most. Every call starts from the first interval.
    """
    lexicon = read_table(spark, data_dir, "lexicon")
    feed = post_ops.english(post_ops.posts(read_table(spark, data_dir, "post_feed"), ["lang"]))
    arriving = feed.select("received_at", "id", "text").withColumn(
        "tokens", sentiment.tokens(text_fn.clean_text("text"))
    )
    rates = ratings.load_ratings(spark, data_dir).select(
        "rated_at", "post_id", ratings.normalized_label("label").alias("label")
    ).where(F.col("label").isNotNull())
    # Only rated posts are learnt from: their tokens are taken from the feed once.
    rated_ids = rates.select(F.col("post_id").alias("id")).distinct()
    tokens = rated_tokens(spark, data_dir).join(rated_ids, "id", "left_semi")
    tokens = tables.write_version(spark, tokens, "rated-post-tokens")
    staged_posts, post_iv = online.stage_intervals(arriving, "received_at", interval_s, "sentiment-posts")
    staged_rates, rate_iv = online.stage_intervals(rates, "rated_at", interval_s, "sentiment-ratings")
    counts, model, vocab_now, out = None, None, 0, []
    for i in sorted(set(post_iv) | set(rate_iv)):
        new_posts = online.read_interval(staged_posts, i) if i in post_iv else None
        new_rates = online.read_interval(staged_rates, i) if i in rate_iv else None
        rated = (
            new_rates.join(tokens, new_rates["post_id"] == tokens["id"]).select("id", "tokens", "label")
            if new_rates is not None
            else None
        )

        def label_with_model(df: DataFrame, model: DataFrame | None = model) -> DataFrame:
            if model is None:
                scored = sentiment.score(df.withColumn("_t", F.concat_ws(" ", "tokens")), "_t", lexicon)
                return scored.select("id", F.col("sentiment").alias("predicted"))
            return ratings.predict(df.select("id", "tokens"), model).select("id", F.col("label").alias("predicted"))

        evaluated = correct = 0
        if rated is not None:
            guessed = label_with_model(rated.select("id", "tokens").distinct()).join(rated, "id")
            r = guessed.agg(
                F.count(F.lit(1)).alias("n"), F.sum((F.col("predicted") == F.col("label")).cast("long")).alias("ok")
            ).first()
            evaluated, correct = int(r["n"]), int(r["ok"] or 0)
        mix = {"positive": 0, "negative": 0, "neutral": 0}
        scored_n = 0
        if new_posts is not None:
            for row in label_with_model(new_posts).groupBy("predicted").count().collect():
                mix[row["predicted"]] = int(row["count"])
                scored_n += int(row["count"])
        n_ratings = new_rates.count() if new_rates is not None else 0
        if rated is not None:
            batch_counts = label_counts(rated)
            merged = batch_counts if counts is None else counts.unionByName(batch_counts)
            counts = tables.write_version(
                spark, merged.groupBy("label", "token").agg(F.sum("n").cast("bigint").alias("n")), "sentiment-counts"
            )
            if counts.limit(1).count():
                model, vocab_now = model_from_counts(counts)
                model = tables.write_version(spark, model, "sentiment-model")
        out.append(
            (
                _start(i, interval_s),
                int(n_ratings),
                evaluated,
                correct,
                correct / evaluated if evaluated else None,
                scored_n,
                mix["positive"],
                mix["negative"],
                mix["neutral"],
                int(vocab_now),
            )
        )
    return spark.createDataFrame(out, SENTIMENT_OUT)


def incremental_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: ratings learnt, accuracy on newly rated posts before learning them, and the labels
    the model in force gave to the English posts arriving in that hour."""
    return incremental_sentiment(spark, data_dir)
