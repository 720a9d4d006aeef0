"""Lexicon scoring: the inlined-map plan, the join plan and a plain Python scorer agree."""

import os
import re
from decimal import Decimal

import pytest

from feedlens.functions import sentiment
from feedlens.plans import sentiment as plans

# A made-up lexicon for the test: words with quotes and backslashes check the literal map's escaping.
LEXICON = [
    ("good", "term", "0.500", "0.600", None),
    ("bad", "term", "-0.700", "0.667", None),
    ("don't", "term", "-0.250", "0.125", None),
    ("back\\slash", "term", "0.900", "0.900", None),
    ("very", "intensifier", None, None, "1.300"),
    ("extremely", "intensifier", None, None, "2.000"),
    ("not", "negator", None, None, None),
    ("never", "negator", None, None, None),
    ("ignored", "other", "0.999", "0.999", None),
    ("meh", "term", None, "0.400", None),
    ("so", "intensifier", None, None, None),
]

# Made-up texts for the test, with stray case, punctuation, repeats and no hits at all.
TEXTS = [
    (1, "Good"),
    (2, "not good"),
    (3, "not very good"),
    (4, "extremely bad, extremely BAD!"),
    (5, "never extremely good but bad"),
    (6, "nothing to see here"),
    (7, ""),
    (8, "I don't know; don't"),
    (9, "very not good very"),
    (10, "ignored good good bad"),
    (11, "back\\slash good"),
    (12, "not not not"),
    (13, "not so meh, so good"),
]


def _dec(v):
    return None if v is None else Decimal(v)


def lexicon_dict(rows):
    return {w: (role, _dec(p), _dec(s), _dec(f)) for w, role, p, s, f in rows if w is not None and role != "other"}


def brute_force(text, lex=None):
    lex = lexicon_dict(LEXICON) if lex is None else lex
    toks = re.findall(r"[a-z']+", text.lower())
    entries = [lex.get(t) for t in toks]
    hits = []
    for i, e in enumerate(entries):
        if e is None or e[0] != "term":
            continue
        prev = entries[i - 1] if i >= 1 else None
        prev2 = entries[i - 2] if i >= 2 else None
        boosted = prev is not None and prev[0] == "intensifier"
        factor = (prev[3] if prev[3] is not None else Decimal(1)) if boosted else Decimal(1)
        pol = min(max((e[1] or Decimal(0)) * factor, Decimal(-1)), Decimal(1))
        subj = min(max((e[2] or Decimal(0)) * factor, Decimal(0)), Decimal(1))
        negated = (prev is not None and prev[0] == "negator") or (
            boosted and prev2 is not None and prev2[0] == "negator"
        )
        if negated:
            pol = pol * Decimal("-0.5")
        hits.append((pol, subj))
    if not hits:
        return 0.0, 0.0, "neutral"
    ps = sum(h[0] for h in hits)
    ss = sum(h[1] for h in hits)
    label = "negative" if ps < 0 else "positive" if ps > 0 else "neutral"
    return float(ps / len(hits)), float(ss / len(hits)), label


@pytest.fixture()
def lexicon(spark):
    return spark.createDataFrame(
        [(w, r, _dec(p), _dec(s), _dec(f)) for w, r, p, s, f in LEXICON],
        "word string, role string, polarity decimal(4,3), subjectivity decimal(4,3), factor decimal(4,3)",
    )


def _scores(df):
    return {r["id"]: (r["polarity"], r["subjectivity"], r["sentiment"]) for r in df.collect()}


def _close(a, b):
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][0] == pytest.approx(b[k][0], abs=1e-9), k
        assert a[k][1] == pytest.approx(b[k][1], abs=1e-9), k
        assert a[k][2] == b[k][2], k


def test_map_and_join_plans_match_python_scorer(spark, lexicon):
    df = spark.createDataFrame(TEXTS, "id bigint, text string")
    expected = {i: brute_force(t) for i, t in TEXTS}
    by_map = _scores(sentiment.score(df, "text", lexicon))
    by_join = _scores(sentiment.score(df, "text", lexicon, max_map_entries=0))
    _close(by_map, expected)
    _close(by_join, expected)
    assert expected[2][2] == "negative" and expected[3][0] == pytest.approx(-0.325)


def test_post_sentiment_plans_agree_on_odd_tables(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    p = plans.english_posts(spark, odd)
    lex = plans.load_lexicon(spark, odd)
    cleaned = p.select("delivery_id", plans.text_fn.clean_text("text").alias("clean"))
    by_map = cleaned.transform(lambda d: sentiment.score(d, "clean", lex)).withColumnRenamed("delivery_id", "id")
    by_join = cleaned.transform(
        lambda d: sentiment.score(d, "clean", lex, max_map_entries=0)
    ).withColumnRenamed("delivery_id", "id")
    rows = [(r["word"], r["role"], r["polarity"], r["subjectivity"], r["factor"]) for r in lex.collect()]
    lex_dict = lexicon_dict([(w, r, *[None if v is None else str(v) for v in vals]) for w, r, *vals in rows])
    python = {r["delivery_id"]: brute_force(r["clean"], lex_dict) for r in cleaned.collect()}
    got_map, got_join = _scores(by_map), _scores(by_join)
    assert len(got_map) > 0
    _close(got_map, got_join)
    _close(got_map, python)



def test_redelivered_rows_score_alike_in_both_plans(spark, lexicon):
    df = spark.createDataFrame(TEXTS + TEXTS, "id bigint, text string")
    by_join = sentiment.score(df, "text", lexicon, max_map_entries=0).collect()
    assert sorted(map(str, by_join)) == sorted(map(str, sentiment.score(df, "text", lexicon).collect()))
    assert len(by_join) == 2 * len(TEXTS)


def test_a_lexicon_of_any_size(spark):
    words = [("".join(chr(97 + int(c)) for c in str(i)), "term", None, None, None) for i in range(20_000)]
    big = spark.createDataFrame(words, "word string, role string, polarity decimal(4,3), subjectivity decimal(4,3), factor decimal(4,3)")
    posts = spark.createDataFrame([(1, "b bcd b zzz"), (2, None)], "id bigint, text string")
    assert {r.id: r.sentiment for r in sentiment.score(posts, "text", big).collect()} == {1: "neutral", 2: "neutral"}
    hits = {r.word: r.hits for r in plans.term_hits(posts, big).where("hits > 0").collect()}
    assert hits == {"b": 2, "bcd": 1}


def test_repeated_lexicon_words(spark):
    """A word listed twice counts once, in the same way for small and large lexicons."""
    schema = "word string, role string, polarity decimal(4,3), subjectivity decimal(4,3), factor decimal(4,3)"
    half, one = Decimal("0.5"), Decimal("1")
    rows = [("good", "term", one, half, None), ("good", "term", half, half, None), ("very", "term", None, None, None), ("very", "intensifier", None, None, Decimal("1.5"))]
    lexicon = spark.createDataFrame(rows, schema)
    texts = spark.createDataFrame(list(enumerate(["good", "very good", "", None, "nothing known " * 3000 + "good"])), "id long, text string")
    small = _scores(sentiment.score(texts, "text", lexicon))
    assert small == _scores(sentiment.score(texts, "text", lexicon, max_map_entries=0))
    assert small[0][0] == 0.5
