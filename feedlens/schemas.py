"""Declared schemas of every record the library reads or parses.

Nothing is inferred from data: declared schemas keep empty micro-batches and odd rows from changing a
job's result type, and they let Catalyst prune the JSON fields a job does not use.
"""

from __future__ import annotations

from pyspark.sql import types as T

# --- raw tables -----------------------------------------------------------------------------

POST_FEED = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

POST_RATINGS = T.StructType(
    [
        T.StructField("rating_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("rater_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("rated_at", T.TimestampType()),
    ]
)

TEXT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

TICKS = T.StructType(
    [
        T.StructField("value", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

AIRCRAFT_STATE = T.StructType(
    [
        T.StructField("icao24", T.StringType()),
        T.StructField("callsign", T.StringType()),
        T.StructField("origin_country", T.StringType()),
        T.StructField("time_position", T.LongType()),
        T.StructField("last_contact", T.LongType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("baro_altitude", T.DoubleType()),
        T.StructField("on_ground", T.BooleanType()),
        T.StructField("velocity", T.DoubleType()),
        T.StructField("true_track", T.DoubleType()),
        T.StructField("vertical_rate", T.DoubleType()),
    ]
)

FLIGHT_POLLS = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("states", T.ArrayType(AIRCRAFT_STATE)),
    ]
)

FLIGHT_LINES = TEXT_LINES

LEXICON = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("polarity", T.DecimalType(4, 3)),
        T.StructField("subjectivity", T.DecimalType(4, 3)),
        T.StructField("factor", T.DecimalType(4, 3)),
    ]
)

TRACK_RULES = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("keywords", T.StringType()),
        T.StructField("languages", T.StringType()),
    ]
)

TABLES = {
    "post_feed": POST_FEED,
    "post_ratings": POST_RATINGS,
    "text_lines": TEXT_LINES,
    "ticks": TICKS,
    "flight_polls": FLIGHT_POLLS,
    "flight_lines": FLIGHT_LINES,
    "lexicon": LEXICON,
    "track_rules": TRACK_RULES,
}

# --- parsed records ---------------------------------------------------------------------------

USER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("followers_count", T.LongType()),
        T.StructField("friends_count", T.LongType()),
    ]
)

# The fields of a delivered post message that jobs use. Integers are 64-bit and never pass through
# a double, since post ids exceed 2^53.
POST_MESSAGE = T.StructType(
    [
        T.StructField("created_at", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("filter_level", T.StringType()),
        T.StructField("in_reply_to_status_id", T.LongType()),
        # Any value but null marks a reply or a repost, so the type is left open.
        T.StructField("in_reply_to_screen_name", T.VariantType()),
        T.StructField("retweeted_status", T.VariantType()),
        T.StructField("timestamp_ms", T.StringType()),
        T.StructField("user", USER),
    ]
)

# The slim post that the archive keeps.
POST = T.StructType(
    [
        T.StructField("created_at", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("filter_level", T.StringType()),
        T.StructField("user", USER),
    ]
)

# One flight record as sent on the flight text feed.
FLIGHT = T.StructType(
    [
        T.StructField("longitude", T.DoubleType()),
        T.StructField("callsign", T.StringType()),
        T.StructField("vertical_rate", T.DoubleType()),
        T.StructField("velocity", T.DoubleType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
    ]
)

# Folders of the hourly archive read back as zero-padded strings, not integers.
ARCHIVE_PARTITIONS = T.StructType(
    [
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("hour", T.StringType()),
    ]
)
