"""Text column expressions: word pieces, hashtag tokens, mentions, links and the post cleaner.

All are built-in Spark expressions (Java regular expressions), so they run inside whole-stage
codegen and a literal pattern is compiled once per task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's ``str.split()`` knows it, the 29 characters the feed's cleaning treats as
# blanks: U+0009 to U+000D, U+001C to U+0020, U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028,
# U+2029, U+202F, U+205F and U+3000. Java's ``\s`` covers only six of them.
WS = r"\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

# Emoji as the cleaner defines them: ZWJ, U+231A, U+23CF, U+23E9 and every code point from U+24C2
# up (the original ranges overlap to cover all of them, CJK included).
EMOJI_RUN = r"[\x{200d}\x{231a}\x{23cf}\x{23e9}\x{24c2}-\x{10ffff}]+"
MENTION = r"@[A-Za-z0-9_]+"
HASHTAG = r"#[A-Za-z0-9_]+"
HTTP_LINK = rf"http[^{WS}]+"
# 'www', any one character but a newline, then non-blanks; the dot is a wildcard on purpose.
WWW_LINK = rf"www[^\n][^{WS}]+"
# Characters that survive the trending tokenizer; everything else becomes a blank.
TOKEN_RUN = r"[A-Za-z0-9#_]+"
TRENDING_TAG = r"#[A-Za-z0-9_]"
# The prefilter of hashtag sentiment: '#' followed by any Unicode letter, digit or underscore.
UNICODE_TAG = r"#[\p{L}\p{N}_]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_pieces(value) -> Column:
    """Split a line on the single space U+0020: every piece is a word, empty pieces included."""
    return F.split(_col(value), " ", -1)


def trending_tokens(text) -> Column:
    """Hashtag tokens as the trending report counts them.

    Every character other than ASCII letters, digits, '#' and '_' is a blank; the remaining runs
    are tokens, and a token is kept when it holds '#' directly followed by a letter, digit or '_'.
    So 'x#tag' and '#a#b' stay whole, and '#España' yields '#Espa'.
    """
    runs = F.regexp_extract_all(_col(text), F.lit(TOKEN_RUN), 0)
    return F.filter(runs, lambda t: t.rlike(TRENDING_TAG))


def has_unicode_hashtag(text) -> Column:
    return _col(text).rlike(UNICODE_TAG)


def _blank(c: Column, pattern: str) -> Column:
    return F.regexp_replace(c, F.lit(pattern), F.lit(" "))


def strip_emoji(text) -> Column:
    return _blank(_col(text), EMOJI_RUN)


def strip_mentions(text) -> Column:
    return _blank(_col(text), MENTION)


def strip_hashtags(text) -> Column:
    return _blank(_col(text), HASHTAG)


def strip_urls(text) -> Column:
    return _blank(_blank(_col(text), HTTP_LINK), WWW_LINK)


def squeeze_whitespace(text) -> Column:
    """Collapse every run of blanks to one space and trim the ends."""
    return F.trim(_blank(_col(text), f"[{WS}]+"))


def clean_text(text, urls_first: bool = False) -> Column:
    """Remove emoji, mentions, hashtags and links, then squeeze blanks.

    The default order removes hashtags before links; ``urls_first`` removes links first, which
    differs when a link holds a '#'.
    """
    c = strip_mentions(strip_emoji(text))
    c = strip_hashtags(strip_urls(c)) if urls_first else strip_urls(strip_hashtags(c))
    return squeeze_whitespace(c)


def extract_hashtags(text) -> Column:
    """ASCII hashtags, in order with repeats, after removing emoji, mentions and links."""
    c = strip_urls(strip_mentions(strip_emoji(text)))
    return F.regexp_extract_all(c, F.lit(HASHTAG), 0)


def mentions(text) -> Column:
    """Account names mentioned in a text: '@' and the longest run of ASCII word characters."""
    return F.regexp_extract_all(_col(text), F.lit(r"@([A-Za-z0-9_]+)"), 1)


def link_hosts(text) -> Column:
    """Lower-cased hosts of 'http://' and 'https://' links; empty hosts are skipped."""
    hosts = F.regexp_extract_all(_col(text), F.lit(rf"https?://([^{WS}/?#:@]*)"), 1)
    return F.transform(F.filter(hosts, lambda h: h != ""), lambda h: F.lower(h))


def blank_tokens(text) -> Column:
    """Unicode-lower-cased pieces of a text split on blanks, empty pieces dropped."""
    parts = F.split(F.lower(_col(text)), f"[{WS}]+", -1)
    return F.filter(parts, lambda p: p != "")


def source_app(source) -> Column:
    """The application name between the first '>' and the next '<' of a source link, else null."""
    name = F.regexp_extract(_col(source), r"^[^>]*>([^<]*)<", 1)
    return F.when(_col(source).rlike(r"^[^>]*>[^<]*<"), name)
