"""Text expressions against small Python models, on texts generated by Hypothesis.

Each example is a batch of texts scored by one Spark job, so many texts are checked per job.
"""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlens.functions import text as T

# The blanks of the cleaner (Python's str.split() whitespace) in Python regex syntax.
WS = "\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
EMOJI = re.compile("[\u200d\u231a\u23cf\u23e9\u24c2-\U0010ffff]+")
MENTION = re.compile(r"@[A-Za-z0-9_]+")
HASHTAG = re.compile(r"#[A-Za-z0-9_]+")
HTTP = re.compile(f"http[^{WS}]+")
WWW = re.compile(f"www[^\n][^{WS}]+")


def model_word_pieces(s):
    return s.split(" ")


def model_trending_tokens(s):
    return [t for t in re.findall(r"[A-Za-z0-9#_]+", s) if re.search(r"#[A-Za-z0-9_]", t)]


def model_squeeze(s):
    return " ".join(s.split())


def _blank(s, *patterns):
    for p in patterns:
        s = p.sub(" ", s)
    return s


def model_extract_hashtags(s):
    return HASHTAG.findall(_blank(s, EMOJI, MENTION, HTTP, WWW))


def model_clean_text(s, urls_first=False):
    order = (EMOJI, MENTION, HTTP, WWW, HASHTAG) if urls_first else (EMOJI, MENTION, HASHTAG, HTTP, WWW)
    return model_squeeze(_blank(s, *order))


# Made-up text pieces for the test: blanks of every kind, emoji with joiners, tags, mentions, links.
PIECES = [
    " ", "  ", "\t", "\n", "\r", "\x1c", "\x85", "\xa0", "\u2003", "\u3000", "#", "@", "_", "/", ":", ".",
    "www", "http", "https://", "#tag", "x#y", "#a#b", "@user", "\u00e9", "\u00f1", "\u6f22", "\U0001f600",
    "\u200d", "\u24c2", "\u231a",
    "A", "b", "1", "&#039;", "RT",
]
texts = st.lists(
    st.lists(
        st.one_of(st.sampled_from(PIECES), st.characters(blacklist_categories=("Cs",))), max_size=25
    ).map("".join),
    min_size=1,
    max_size=40,
)


def _run(spark, values, **exprs):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", *[e(F.col("v")).alias(n) for n, e in exprs.items()]).orderBy("i").collect()
    return [r.asDict() for r in rows]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_text_expressions_match_python_models(spark, values):
    rows = _run(
        spark,
        values,
        pieces=T.word_pieces,
        tokens=T.trending_tokens,
        squeezed=T.squeeze_whitespace,
        tags=T.extract_hashtags,
        clean=T.clean_text,
        clean_urls_first=lambda c: T.clean_text(c, urls_first=True),
    )
    for v, r in zip(values, rows):
        assert r["pieces"] == model_word_pieces(v), v
        assert r["tokens"] == model_trending_tokens(v), v
        assert r["squeezed"] == model_squeeze(v), v
        assert r["tags"] == model_extract_hashtags(v), v
        assert r["clean"] == model_clean_text(v), v
        assert r["clean_urls_first"] == model_clean_text(v, urls_first=True), v
