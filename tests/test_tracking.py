"""Keyword tracking rules against a brute-force matcher written in plain Python."""

import os

from feedlens.plans import posts
from feedlens.sources import read_table


def brute_force(texts, rules):
    """(rule_id, delivery_id) pairs: a rule matches when it has no keywords or all words of one."""
    out = set()
    for delivery_id, text in texts:
        tokens = set(text.lower().split())
        for rule_id, keywords in rules:
            items = [k.strip() for k in (keywords or "").split(",")]
            items = [k for k in items if k]
            if not items or any(all(w in tokens for w in k.lower().split()) for k in items):
                out.add((rule_id, delivery_id))
    return out


# Made-up posts and rules for the test: odd blanks, case, empty and blank-only keyword lists.
TEXTS = [
    (1, "Storm warning tonight"),
    (2, "the POWER is out: power outage here"),
    (3, "train\xa0delay again, train  delay"),
    (4, "outage power"),
    (5, ""),
    (6, "   "),
    (7, "café y mañana"),
    (8, "Great deal!"),
    (9, "great deal"),
    (10, "#NowLive on stage"),
]
RULES = [
    (1, "storm, Power Outage ,,  train delay"),
    (2, "#NowLive"),
    (3, ""),
    (4, " , \u3000"),
    (5, "café, mañana"),
    (6, "great deal, awful"),
    (7, None),
]


def test_rules_match_brute_force_on_made_up_rows(spark):
    p = spark.createDataFrame(TEXTS, "delivery_id bigint, text string")
    rules = spark.createDataFrame(RULES, "rule_id bigint, keywords string")
    got = {(r["rule_id"], r["delivery_id"]) for r in posts.rule_matches(p, rules).collect()}
    assert got == brute_force(TEXTS, RULES)
    assert (1, 4) in got and (6, 8) not in got and (3, 5) in got


def test_rules_match_brute_force_on_odd_tables(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    p = posts.load_posts(spark, odd, [])
    texts = [(r["delivery_id"], r["text"]) for r in p.select("delivery_id", "text").collect()]
    rules = [(r["rule_id"], r["keywords"]) for r in read_table(spark, odd, "track_rules").collect()]
    got = posts.track_keywords(spark, odd).collect()
    assert len(got) == len({(r["rule_id"], r["delivery_id"]) for r in got})
    assert {(r["rule_id"], r["delivery_id"]) for r in got} == brute_force(texts, rules)
