"""Text expressions on small rows built here, edge cases included."""

from pyspark.sql import functions as F

from feedlens.functions import records
from feedlens.functions import text as T


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first()["r"]


def test_word_pieces_keep_empty_pieces_and_tabs(spark):
    assert one(spark, T.word_pieces, " a  b ") == ["", "a", "", "b", ""]
    assert one(spark, T.word_pieces, "x\ty\r") == ["x\ty\r"]


def test_trending_tokens_keep_glued_tags_and_cut_non_ascii(spark):
    got = one(spark, T.trending_tokens, "x#tag #a#b #España &#039; plain # #_ok")
    assert got == ["x#tag", "#a#b", "#Espa", "#039", "#_ok"]


def test_emoji_run_covers_cjk_and_zwj(spark):
    # ZWJ family sequence and CJK text, made up for the test.
    assert one(spark, T.strip_emoji, "hi 👨\u200d👩\u200d👧 漢字 ok") == "hi     ok"


def test_www_dot_is_a_wildcard_and_mentions_are_unanchored(spark):
    assert one(spark, lambda c: T.squeeze_whitespace(T.strip_urls(c)), "awww so cute") == "a cute"
    assert one(spark, T.strip_mentions, "a@b.test") == "a .test"


def test_squeeze_uses_python_blanks(spark):
    assert one(spark, T.squeeze_whitespace, "\xa0 a\u2003\u3000b \x1c") == "a b"


def test_clean_text_orders_differ_when_link_holds_hash(spark):
    text = "see http://x.test/#frag now #tag"
    assert one(spark, T.clean_text, text) == "see now"
    default = one(spark, lambda c: T.clean_text(c, urls_first=False), "go http://h.test/a#b")
    first = one(spark, lambda c: T.clean_text(c, urls_first=True), "go http://h.test/a#b")
    assert default == "go" and first == "go"
    assert one(spark, T.clean_text, "x www.y#z") == "x"


def test_extract_hashtags_after_cleaning(spark):
    got = one(spark, T.extract_hashtags, "@me #one http://u.test/#no #two #ñu #one")
    assert got == ["#one", "#two", "#one"]


def test_link_hosts_and_source_app(spark):
    assert one(spark, T.link_hosts, "a https://Ex.TEST/p http:// b http://h.test:80") == ["ex.test", "h.test"]
    assert one(spark, T.source_app, '<a href="x">Web App</a>') == "Web App"
    assert one(spark, T.source_app, "no link") is None


def test_vertical_state_null_falls_to_descending(spark):
    df = spark.createDataFrame([(0.0,), (2.5,), (-1.0,), (None,), (float("nan"),)], "r double")
    got = [r[0] for r in df.select(records.vertical_state(F.col("r"))).collect()]
    assert got == [0, 1, -1, -1, 1]
    kept = [r[0] for r in df.select(records.vertical_state(F.col("r"), keep_null=True)).collect()]
    assert kept == [0, 1, -1, None, 1]


def test_post_time_and_hour_parts(spark):
    df = spark.createDataFrame([("Wed Dec 31 23:44:56 +0000 2025",), ("junk",)], "c string")
    rows = df.select(records.post_time("c").alias("t")).select(*records.hour_parts("t")).collect()
    assert tuple(rows[0]) == ("2025", "12", "31", "23")
    assert tuple(rows[1]) == (None, None, None, None)
    madrid = df.limit(1).select(records.post_time("c").alias("t")).select(*records.hour_parts("t", "Europe/Madrid"))
    assert tuple(madrid.first()) == ("2026", "01", "01", "00")
