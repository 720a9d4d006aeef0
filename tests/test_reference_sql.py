"""Each job against its reference SQL, run by DuckDB over the same parquet tables."""

import math
import os

import duckdb
import pytest

from feedlens.plans import archive, flights, hashtags, live, posts, ratings, sentiment, ticks, words

TABLES = ["post_feed", "post_ratings", "text_lines", "ticks", "flight_polls", "flight_lines", "lexicon", "track_rules"]

CASES = {
    "top_words": (words.top_words, words.TOP_WORDS_SQL),
    "word_counts": (words.word_counts, words.WORD_COUNTS_SQL),
    "frequent_prefixed_words": (words.frequent_prefixed_words, words.FREQUENT_PREFIXED_WORDS_SQL),
    "long_words": (words.long_words, words.LONG_WORDS_SQL),
    "long_words_to_text": (live.long_words_to_text, live.LONG_WORDS_TO_TEXT_SQL),
    "word_feed": (words.word_feed, words.WORD_FEED_SQL),
    "word_window_counts": (words.word_window_counts, words.WORD_WINDOW_COUNTS_SQL),
    "posts_by_language": (posts.posts_by_language, posts.POSTS_BY_LANGUAGE_SQL),
    "top_posters": (posts.top_posters, posts.TOP_POSTERS_SQL),
    "mention_counts": (posts.mention_counts, posts.MENTION_COUNTS_SQL),
    "most_reposted": (posts.most_reposted, posts.MOST_REPOSTED_SQL),
    "source_app_counts": (posts.source_app_counts, posts.SOURCE_APP_COUNTS_SQL),
    "text_length_by_language": (posts.text_length_by_language, posts.TEXT_LENGTH_BY_LANGUAGE_SQL),
    "dedupe_posts": (posts.dedupe_posts, posts.DEDUPE_POSTS_SQL),
    "original_posts": (posts.original_posts, posts.ORIGINAL_POSTS_SQL),
    "quarantine_malformed_posts": (posts.quarantine_malformed_posts, posts.QUARANTINE_MALFORMED_POSTS_SQL),
    "cap_first_posts": (posts.cap_first_posts, posts.CAP_FIRST_POSTS_SQL),
    "batch_volume": (posts.batch_volume, posts.BATCH_VOLUME_SQL),
    "trending_hashtags": (hashtags.trending_hashtags, hashtags.TRENDING_HASHTAGS_SQL),
    "hashtag_counts": (hashtags.hashtag_counts, hashtags.HASHTAG_COUNTS_SQL),
    "extract_hashtags": (hashtags.extract_hashtags, hashtags.EXTRACT_HASHTAGS_SQL),
    "url_domain_counts": (posts.url_domain_counts, posts.URL_DOMAIN_COUNTS_SQL),
    "track_keywords": (posts.track_keywords, posts.TRACK_KEYWORDS_SQL),
    "upsert_user_profiles": (posts.upsert_user_profiles, posts.UPSERT_USER_PROFILES_SQL),
    "invalid_ratings": (ratings.invalid_ratings, ratings.INVALID_RATINGS_SQL),
    "ratings_consensus": (ratings.ratings_consensus, ratings.RATINGS_CONSENSUS_SQL),
    "sentiment_bayes_train": (ratings.sentiment_bayes_train, ratings.SENTIMENT_BAYES_TRAIN_SQL),
    "sentiment_bayes_predict": (ratings.sentiment_bayes_predict, ratings.SENTIMENT_BAYES_PREDICT_SQL),
    "late_ticks": (ticks.late_ticks, ticks.LATE_TICKS_SQL),
    "trending_hashtags_window": (hashtags.trending_hashtags_window, hashtags.TRENDING_HASHTAGS_WINDOW_SQL),
    "hashtag_cooccurrence": (hashtags.hashtag_cooccurrence, hashtags.HASHTAG_COOCCURRENCE_SQL),
    "trending_hashtags_by_language": (hashtags.trending_hashtags_by_language, hashtags.TRENDING_HASHTAGS_BY_LANGUAGE_SQL),
    "word_window_top": (words.word_window_top, words.WORD_WINDOW_TOP_SQL),
    "aircraft_dwell_in_bbox": (flights.aircraft_dwell_in_bbox, flights.AIRCRAFT_DWELL_IN_BBOX_SQL),
    "aircraft_latest_state": (flights.aircraft_latest_state, flights.AIRCRAFT_LATEST_STATE_SQL),
    "post_sentiment": (sentiment.post_sentiment, sentiment.POST_SENTIMENT_SQL),
    "sentiment_window": (sentiment.sentiment_window, sentiment.SENTIMENT_WINDOW_SQL),
    "sentiment_by_hour": (sentiment.sentiment_by_hour, sentiment.SENTIMENT_BY_HOUR_SQL),
    "user_sentiment": (sentiment.user_sentiment, sentiment.USER_SENTIMENT_SQL),
    "hashtag_sentiment_exact": (sentiment.hashtag_sentiment_exact, sentiment.HASHTAG_SENTIMENT_EXACT_SQL),
    "lexicon_hits": (sentiment.lexicon_hits, sentiment.LEXICON_HITS_SQL),
    "hashtag_sentiment": (sentiment.hashtag_sentiment, sentiment.HASHTAG_SENTIMENT_SQL),
    "trending_hashtags_throttled": (live.trending_hashtags_throttled, hashtags.TRENDING_HASHTAGS_SQL),
    "trending_with_archive": (live.trending_with_archive, hashtags.TRENDING_HASHTAGS_SQL),
    "hashtag_sentiment_window": (sentiment.hashtag_sentiment_window, sentiment.HASHTAG_SENTIMENT_WINDOW_SQL),
    "clean_post_text": (posts.clean_post_text, sentiment.CLEAN_POST_TEXT_SQL),
    "hashtag_distinct_users": (hashtags.hashtag_distinct_users, hashtags.HASHTAG_DISTINCT_USERS_SQL),
    "hourly_top_hashtags": (hashtags.hourly_top_hashtags, hashtags.HOURLY_TOP_HASHTAGS_SQL),
    "flight_records": (flights.flight_records, flights.FLIGHT_RECORDS_SQL),
    "raw_flights": (flights.raw_flights, flights.RAW_FLIGHTS_SQL),
    "parsed_flights": (flights.parsed_flights, flights.PARSED_FLIGHTS_SQL),
    "flights_by_country": (flights.flights_by_country, flights.FLIGHTS_BY_COUNTRY_SQL),
    "flights_by_state": (flights.flights_by_state, flights.FLIGHTS_BY_STATE_SQL),
    "archive_hour_counts": (archive.archive_hour_counts, archive.ARCHIVE_HOUR_COUNTS_SQL),
    "compact_archive": (archive.compact_archive, archive.COMPACT_ARCHIVE_SQL),
    "hashtag_sentiment_all_tags": (sentiment.hashtag_sentiment_all_tags, sentiment.HASHTAG_SENTIMENT_ALL_TAGS_SQL),
    "aircraft_by_country": (flights.aircraft_by_country, flights.AIRCRAFT_BY_COUNTRY_SQL),
    "velocity_stats_by_country": (flights.velocity_stats_by_country, flights.VELOCITY_STATS_BY_COUNTRY_SQL),
    "flight_tracks": (flights.flight_tracks, flights.FLIGHT_TRACKS_SQL),
    "climb_transitions": (flights.climb_transitions, flights.CLIMB_TRANSITIONS_SQL),
}


def _norm(v):
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _coarse(v):
    """A sort key that ignores float noise: floats rounded to 4 places."""
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 4)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: repr(_coarse(r)))


def _same(a, b):
    """Equal, with floats equal up to 1e-9 (sums of doubles depend on the order of addition)."""
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def _duck(data_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, name):
    job, sql = CASES[name]
    got = _rows(job(spark, data_dir).collect())
    want = _rows(_duck(data_dir).sql(sql).fetchall())
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if not _same(g, w)]
    assert not bad, bad[:3]
