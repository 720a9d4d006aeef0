"""Word jobs over the text line stream: running counts, top words, prefixed and long words, sliding
windows, and bounded-memory estimates of distinct and frequent words.

A word is a piece of a line split on the single space U+0020: empty pieces are words, tabs and
carriage returns stay inside words, and case and punctuation are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions import text as text_fn
from feedlens.operators import counts
from feedlens.sources import read_table


def load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def words(lines: DataFrame, ts: str | None = "received_at") -> DataFrame:
    """One row per word occurrence, carrying the line's arrival time as ``timestamp``."""
    cols = [F.col(ts).alias("timestamp")] if ts else []
    return lines.select(*cols, F.explode(text_fn.word_pieces("value")).alias("word"))


def word_totals(lines: DataFrame) -> DataFrame:
    return counts.count_by(words(lines, None), "word")


def top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent words, ties by word."""
    return counts.top_k(word_totals(load_lines(spark, data_dir)), "word", k)


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct word (the empty word included) with its number of occurrences."""
    return word_totals(load_lines(spark, data_dir))


def prefixed_counts(lines: DataFrame, prefix: str = "A", n: int = 5) -> DataFrame:
    w = words(lines, None).where(F.col("word").startswith(prefix))
    return counts.counts_above(counts.count_by(w, "word"), n)


def frequent_prefixed_words(spark: SparkSession, data_dir: str, prefix: str = "A", n: int = 5) -> DataFrame:
    """Words starting with ``prefix`` (case-sensitive) seen more than ``n`` times."""
    return prefixed_counts(load_lines(spark, data_dir), prefix, n)


def longer_than(lines: DataFrame, n: int = 3) -> DataFrame:
    """Word occurrences of more than ``n`` characters (code points), with their line's arrival time."""
    return words(lines).where(F.length("word") > F.lit(n)).select("word", "timestamp")


def long_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return longer_than(load_lines(spark, data_dir))


def word_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word occurrence, empty pieces included."""
    return words(load_lines(spark, data_dir), None)


def window_counts(lines: DataFrame, size_s: int = 10, slide_s: int = 5) -> DataFrame:
    w = F.window("timestamp", f"{size_s} seconds", f"{slide_s} seconds")
    return (
        words(lines)
        .groupBy(w.alias("w"), "word")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count"
        )
    )


def word_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words per 10 s window sliding by 5 s of line arrival time."""
    return window_counts(load_lines(spark, data_dir))


def window_top(lines: DataFrame, k: int = 10, size_s: int = 10, slide_s: int = 5) -> DataFrame:
    """The k most frequent words of each sliding window, ties by word."""
    return counts.top_k_per_group(window_counts(lines, size_s, slide_s), "window_start", "word", k).select(
        "window_start", "window_end", "word", "count", F.col("rank").cast("int").alias("rank")
    )


def word_window_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent words of every 10 s window sliding by 5 s of line arrival time."""
    return window_top(load_lines(spark, data_dir))


def distinct_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words (1% standard error)."""
    w = words(load_lines(spark, data_dir), None)
    return w.agg(F.approx_count_distinct("word", 0.01).cast("bigint").alias("distinct_words"))


def top_words_approx(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Frequent words from mergeable summaries of bounded size (see ``counts.frequent``)."""
    w = words(load_lines(spark, data_dir), None)
    return counts.frequent(w, "word", k)


# Reference SQL (DuckDB dialect) stating what the word jobs return, used by the tests.
WORD_PIECES_SQL = "SELECT line_id, received_at, unnest(string_split(value, ' ')) AS word FROM text_lines"

WORD_COUNTS_SQL = f"SELECT word, count(*) AS count FROM ({WORD_PIECES_SQL}) GROUP BY word"

TOP_WORDS_SQL = f"{WORD_COUNTS_SQL} ORDER BY count DESC, word LIMIT 10"

FREQUENT_PREFIXED_WORDS_SQL = (
    f"SELECT word, count(*) AS count FROM ({WORD_PIECES_SQL}) WHERE starts_with(word, 'A') "
    "GROUP BY word HAVING count(*) > 5"
)

LONG_WORDS_SQL = f"SELECT word, received_at AS timestamp FROM ({WORD_PIECES_SQL}) WHERE length(word) > 3"

WORD_FEED_SQL = f"SELECT word FROM ({WORD_PIECES_SQL})"

WORD_WINDOW_COUNTS_SQL = f"""
SELECT s AS window_start, s + INTERVAL 10 SECOND AS window_end, word, count(*) AS count
FROM (
    SELECT word, time_bucket(INTERVAL 5 SECOND, received_at) - INTERVAL 5 SECOND * k AS s
    FROM ({WORD_PIECES_SQL}), (VALUES (0), (1)) AS t(k)
)
GROUP BY s, word
"""

WORD_WINDOW_TOP_SQL = f"""
SELECT window_start, window_end, word, count, rank::INT AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word) AS rank
    FROM ({WORD_WINDOW_COUNTS_SQL})
) WHERE rank <= 10
"""
