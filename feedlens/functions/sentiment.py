"""Lexicon-based sentiment scoring.

A text is lower-cased and cut into tokens, the maximal runs of ``a-z`` and apostrophe. A token whose
lexicon role is ``term`` is a hit with the word's polarity (-1..1) and subjectivity (0..1). An
intensifier right before a hit multiplies both by its factor, clamped to their ranges; a negator
right before the hit, or right before its intensifier, multiplies the polarity by -0.5. A text
scores the mean over its hits, 0 and 0 without hits. A missing term score counts as 0 and a missing
intensifier factor as 1. Arithmetic is decimal, so the label (negative below 0, positive above 0,
else neutral) is judged exactly.

The scores are the library's own lexicon method (after Taboada et al., "Lexicon-Based Methods for
Sentiment Analysis", Computational Linguistics 37(2), 2011); they are not those of any other
sentiment package.

Two plans compute the same scores for every row. A lexicon of bounded size is looked up as a literal
map inside one projection, with no shuffle. A larger one is joined to the exploded tokens instead; on
a stream, which cannot put its rows together again, the map serves lexicons of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions import text as text_fn

TOKEN = r"[a-z']+"
# Lexicons up to this many entries are inlined as a map; beyond it the join plan is used.
MAX_MAP_ENTRIES = 5000

SUM_TYPE = T.DecimalType(30, 9)
HIT_TYPE = T.DecimalType(20, 9)


def _one() -> Column:
    return F.lit(1).cast(T.DecimalType(4, 3))


def tokens(text) -> Column:
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(c), F.lit(TOKEN), 0)


def sentiment_label(polarity: Column) -> Column:
    return (
        F.when(polarity < 0, F.lit("negative"))
        .when(polarity > 0, F.lit("positive"))
        .otherwise(F.lit("neutral"))
    )


def lexicon_entries(lexicon: DataFrame, max_entries: int | None = MAX_MAP_ENTRIES) -> list | None:
    """The lexicon rows when there are at most ``max_entries`` of them (None: any number), else None."""
    entries = (
        lexicon.select("word", "role", "polarity", "subjectivity", "factor")
        .where(F.col("word").isNotNull() & F.col("role").isin("term", "intensifier", "negator"))
    )
    rows = entries.collect() if max_entries is None else entries.limit(max_entries + 1).collect()
    if max_entries is not None and len(rows) > max_entries:
        return None
    # Of a repeated word the smallest entry counts, null first, as in ``score_with_join``.
    rows.sort(key=lambda r: [(v is not None, v) for v in r[1:]])
    return list({r["word"]: r for r in reversed(rows)}.values())


def _sql_string(v) -> str:
    if v is None:
        return "CAST(NULL AS STRING)"
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_decimal(v) -> str:
    if v is None:
        return "CAST(NULL AS DECIMAL(4,3))"
    return f"CAST('{format(v, 'f')}' AS DECIMAL(4,3))"


def lexicon_map(rows) -> Column:
    """A literal map from word to (role, polarity, subjectivity, factor).

    The map is written as one SQL expression, so building it costs one call into the JVM whatever
    the lexicon size; constant folding turns it into a single literal.
    """
    keys = ", ".join(_sql_string(r["word"]) for r in rows)
    vals = ", ".join(
        f"named_struct('role', {_sql_string(r['role'])}, 'p', {_sql_decimal(r['polarity'])}, "
        f"'s', {_sql_decimal(r['subjectivity'])}, 'f', {_sql_decimal(r['factor'])})"
        for r in rows
    )
    return F.expr(f"map_from_arrays(array({keys}), array({vals}))")


def _hit_scores(entry: Column, prev: Column, prev2: Column) -> Column:
    """Scores of one hit given the lexicon entries of the two tokens before it (null if none)."""
    # A term without a polarity or subjectivity scores 0 there; an intensifier without a factor
    # leaves the hit as it is. (``greatest`` skips nulls, so a null must not reach the clamp.)
    boosted = prev["role"] == F.lit("intensifier")
    factor = F.when(boosted, F.coalesce(prev["f"], _one())).otherwise(_one())
    zero = F.lit(0).cast(T.DecimalType(4, 3))
    pol = F.least(F.greatest(F.coalesce(entry["p"], zero) * factor, F.lit(-1)), F.lit(1))
    subj = F.least(F.greatest(F.coalesce(entry["s"], zero) * factor, F.lit(0)), F.lit(1))
    negated = F.coalesce(prev["role"] == F.lit("negator"), F.lit(False)) | F.coalesce(
        boosted & (prev2["role"] == F.lit("negator")), F.lit(False)
    )
    pol = F.when(negated, pol * F.lit(-0.5).cast(T.DecimalType(2, 1))).otherwise(pol)
    return F.struct(pol.cast(HIT_TYPE).alias("p"), subj.cast(HIT_TYPE).alias("s"))


def _finish(pol_sum: Column, subj_sum: Column, hits: Column) -> list[Column]:
    return [
        F.when(hits > 0, (pol_sum / hits).cast("double")).otherwise(F.lit(0.0)).alias("polarity"),
        F.when(hits > 0, (subj_sum / hits).cast("double")).otherwise(F.lit(0.0)).alias("subjectivity"),
        sentiment_label(F.coalesce(pol_sum, F.lit(0))).alias("sentiment"),
    ]


def score_with_map(df: DataFrame, text: str | Column, lex: Column) -> DataFrame:
    """Add polarity, subjectivity and sentiment using an inlined lexicon map."""
    out = df.withColumn("_roles", F.transform(tokens(text), lambda t: F.try_element_at(lex, t)))
    scored = F.transform(
        F.col("_roles"),
        lambda r, i: F.when(
            r["role"] == F.lit("term"),
            _hit_scores(r, F.get(F.col("_roles"), i - 1), F.get(F.col("_roles"), i - 2)),
        ),
    )
    return _mean_of_hits(out.withColumn("_hits", scored), df.columns)


def _mean_of_hits(df: DataFrame, columns: list[str]) -> DataFrame:
    """The columns and the scores, from array ``_hits`` of hit scores (null where there is no hit)."""
    out = df.withColumn("_hits", F.filter("_hits", lambda h: h.isNotNull()))
    zero = F.lit(0).cast(SUM_TYPE)
    pol_sum = F.aggregate(F.col("_hits"), zero, lambda a, h: (a + h["p"]).cast(SUM_TYPE))
    subj_sum = F.aggregate(F.col("_hits"), zero, lambda a, h: (a + h["s"]).cast(SUM_TYPE))
    return out.select(*columns, *_finish(pol_sum, subj_sum, F.size(F.col("_hits"))))


def score_with_join(df: DataFrame, text: str | Column, lexicon: DataFrame) -> DataFrame:
    """Add polarity, subjectivity and sentiment by joining exploded tokens to the lexicon.

    Every row gets a number of its own, under which its known tokens come together again, so equal
    rows are scored apart. Only tokens that the lexicon has are gathered, and one token carries the row.
    """
    entry = F.struct(
        F.col("role").alias("role"),
        F.col("polarity").cast(T.DecimalType(4, 3)).alias("p"),
        F.col("subjectivity").cast(T.DecimalType(4, 3)).alias("s"),
        F.col("factor").cast(T.DecimalType(4, 3)).alias("f"),
    )
    lex = lexicon.where(F.col("role").isin("term", "intensifier", "negator"))
    lex = lex.groupBy(F.col("word").alias("_word")).agg(F.min(entry).alias("_entry"))
    rows = df.select(F.struct(*df.columns).alias("_row"), F.monotonically_increasing_id().alias("_id"), tokens(text).alias("_tokens"))
    first = F.coalesce(F.col("_pos"), F.lit(0)) == 0
    toks = rows.select("_row", "_id", F.posexplode_outer("_tokens").alias("_pos", "_word")).withColumn("_row", F.when(first, F.col("_row")))
    known = F.when(F.col("_entry").isNotNull(), F.struct(F.col("_pos").alias("pos"), F.col("_entry").alias("entry")))
    whole = toks.join(lex, "_word", "left").where(first | F.col("_entry").isNotNull()).groupBy("_id").agg(
        F.any_value("_row", True).alias("_row"), F.array_sort(F.collect_list(known), lambda a, b: a["pos"] - b["pos"]).alias("_known")
    )

    def before(k: Column, i: Column, steps: int) -> Column:
        other = F.get(F.col("_known"), i - steps)
        return F.when(other["pos"] == k["pos"] - steps, other["entry"])

    hits = F.transform(
        F.col("_known"),
        lambda k, i: F.when(k["entry"]["role"] == "term", _hit_scores(k["entry"], before(k, i, 1), before(k, i, 2))),
    )
    return _mean_of_hits(whole.select("_row.*", hits.alias("_hits")), df.columns)


def score(
    df: DataFrame, text: str | Column, lexicon: DataFrame, max_map_entries: int = MAX_MAP_ENTRIES
) -> DataFrame:
    """Add ``polarity``, ``subjectivity`` and ``sentiment`` for the text column.

    A lexicon of at most ``max_map_entries`` words is inlined, a larger one is joined.
    """
    rows = lexicon_entries(lexicon, None if df.isStreaming else max_map_entries)
    if rows is not None:
        return score_with_map(df, text, lexicon_map(rows))
    return score_with_join(df, text, lexicon)


def clean_and_score(df: DataFrame, lexicon: DataFrame, urls_first: bool = False) -> DataFrame:
    """Score the cleaned ``text`` column of a post DataFrame."""
    return score(df, text_fn.clean_text("text", urls_first=urls_first), lexicon)
