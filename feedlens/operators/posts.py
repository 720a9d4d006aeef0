"""Operators over the delivered post messages.

``posts(feed)`` is the shared entry of every post job: it parses each message once against the
declared schema and keeps the rows that are posts (a JSON object with an integer ``id`` and a string
``text``). Empty keep-alives, cut-off bodies and service notices fall out here, so no later operator
ever fails on bad input. Redelivered copies stay: each delivery is a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens import schemas
from feedlens.functions import records, text


def message_schema(fields=None) -> T.StructType:
    """The declared message schema, pruned to ``fields`` (``id`` and ``text`` always kept)."""
    if fields is None:
        return schemas.POST_MESSAGE
    keep = set(fields) | {"id", "text"}
    return T.StructType([f for f in schemas.POST_MESSAGE.fields if f.name in keep])


def messages(feed: DataFrame, fields=None, value: str = "value") -> DataFrame:
    """One row per delivered message: the feed's columns plus the message's fields, null if it has none.

    The body is parsed once per row into all wanted fields (a generator keeps the optimizer from
    re-parsing it per field); ``fields`` prunes the parse to what a job needs.
    """
    return feed.select("*", F.inline(F.array(records.parse_json(value, message_schema(fields)))))


def is_post() -> Column:
    return F.col("id").isNotNull() & F.col("text").isNotNull()


def posts(feed: DataFrame, fields=None, value: str = "value") -> DataFrame:
    """One row per delivered post: the feed's other columns plus the message's fields."""
    return messages(feed, fields, value).drop(value).where(is_post())


def is_original() -> Column:
    """Neither a repost nor a reply: both fields are missing or null."""
    repost, reply = (F.coalesce(F.schema_of_variant(c), F.lit("VOID")) for c in ("retweeted_status", "in_reply_to_screen_name"))
    return (repost == "VOID") & (reply == "VOID")


def original_posts(p: DataFrame) -> DataFrame:
    return p.where(is_original())


def english(p: DataFrame, lang: str = "en") -> DataFrame:
    """Exact, case-sensitive match on the post's language code."""
    return p.where(F.col("lang") == F.lit(lang))


def parse_keywords(keywords) -> Column:
    """A comma list of keywords as an array of trimmed, non-empty items.

    Trimming uses the same blanks as the text tokenizer, so a keyword list made only of blanks is
    empty, which matches every post.
    """
    items = F.split(F.coalesce(keywords, F.lit("")), ",", -1)
    trimmed = F.transform(
        items, lambda k: F.regexp_replace(k, f"^[{text.WS}]+|[{text.WS}]+$", "")
    )
    return F.filter(trimmed, lambda k: k != "")


def keyword_match(tokens: Column, items: Column) -> Column:
    """True when some item has every blank-separated word (lower-cased) among the tokens.

    An empty item list matches everything.
    """
    return (F.size(items) == 0) | F.exists(
        items,
        lambda k: F.forall(text.blank_tokens(k), lambda w: F.array_contains(tokens, w)),
    )


def track_keywords(p: DataFrame, keywords: str | None) -> DataFrame:
    """Keep posts whose text holds all words of at least one keyword of a comma list."""
    items = parse_keywords(F.lit(keywords).cast("string"))
    return p.where(keyword_match(text.blank_tokens(F.col("text")), items))
