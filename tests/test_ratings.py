"""Rating consensus and the naive Bayes classifier against plain Python versions."""

import math
from collections import Counter

import pytest

from feedlens.plans import ratings

# Made-up tokenised posts and labels for the test; post 6 is unlabelled, post 7 has a null label,
# post 8 holds only tokens outside the vocabulary.
POSTS = [
    (1, ["good", "great", "good"]),
    (2, ["bad", "awful"]),
    (3, ["ok", "fine", "good"]),
    (4, ["bad", "bad", "not", "good"]),
    (5, ["great", "fine"]),
    (6, ["good", "bad", "fine", "fine"]),
    (7, ["awful"]),
    (8, ["unseen", "words"]),
    (9, []),
]
LABELS = [(1, "positive"), (2, "negative"), (3, "neutral"), (4, "negative"), (5, "positive"), (7, None)]


def brute_force(posts, labels):
    labelled = {pid: lab for pid, lab in labels if lab is not None}
    train = [(lab, toks) for pid, toks in posts if (lab := labelled.get(pid))]
    vocab = {t for _, toks in train for t in toks}
    classes = sorted({lab for lab, _ in train})
    n_posts = Counter(lab for lab, _ in train)
    n_tokens = Counter()
    per = {c: Counter() for c in classes}
    for lab, toks in train:
        n_tokens[lab] += len(toks)
        per[lab].update(toks)
    total = sum(n_posts.values())
    out = {}
    for pid, toks in posts:
        scores = []
        for c in classes:
            s = math.log(n_posts[c] / total)
            for t, k in Counter(toks).items():
                if t in vocab:
                    s += k * math.log((per[c][t] + 1) / (n_tokens[c] + len(vocab)))
            scores.append((-s, c))
        out[pid] = min(scores)[1]
    return out


def test_bayes_matches_python_naive_bayes(spark):
    posts = spark.createDataFrame(POSTS, "id bigint, tokens array<string>")
    labels = spark.createDataFrame(LABELS, "post_id bigint, label string")
    got = {r["id"]: r["label"] for r in ratings.predict(posts, ratings.train(posts, labels)).collect()}
    assert got == brute_force(POSTS, LABELS)
    assert got[1] == "positive" and got[2] == "negative"


def test_consensus_ignores_bad_labels_and_nulls_ties(spark):
    # Made-up ratings for the test: stray case and blanks, a tie, and labels that do not count.
    rows = [
        (1, 10, " Positive "), (2, 10, "positive"), (3, 10, "negative"),
        (4, 11, "neutral"), (5, 11, "negative"),
        (6, 12, "great"), (7, 12, None),
        (8, 13, "NEUTRAL\t"),
    ]
    df = spark.createDataFrame(rows, "rating_id bigint, post_id bigint, label string")
    got = {r["post_id"]: (r["ratings"], r["label"]) for r in ratings.consensus(df).collect()}
    assert got == {10: (3, "positive"), 11: (2, None), 13: (1, "neutral")}
    assert sorted(r["rating_id"] for r in ratings.invalid(df).collect()) == [6, 7]


@pytest.mark.parametrize("label, expected", [("positive", "positive"), (" neutral\u3000", "neutral"), ("pos", None)])
def test_normalized_label(spark, label, expected):
    df = spark.createDataFrame([(label,)], "label string")
    assert df.select(ratings.normalized_label("label").alias("n")).first()["n"] == expected
