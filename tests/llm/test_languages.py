"""Language identification: the chain's chances against all labellings, and held-out accuracy."""

from itertools import product

import numpy as np

from feedlens.llm import languages, queries
from feedlens.sources.tables import read_table


def test_chances_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(2)
    scores, transitions, chains = rng.normal(size=(9, 3)) * 3, rng.normal(size=(3, 3)), np.array([0, 4, 5])
    want, moves = np.zeros((9, 3)), np.zeros((3, 3))
    for low, high in zip(chains, [*chains[1:], 9]):
        paths = list(product(range(3), repeat=high - low))
        weight = np.array([np.exp(sum(scores[low + i, s] for i, s in enumerate(p)) + sum(transitions[a, b] for a, b in zip(p, p[1:]))) for p in paths])
        for p, w in zip(paths, weight / weight.sum()):
            for i, s in enumerate(p):
                want[low + i, s] += w
            for a, b in zip(p, p[1:]):
                moves[a, b] += w
    got, got_moves = languages.posteriors(scores, transitions, chains)
    assert np.allclose(got, want) and np.allclose(got_moves, moves)


def test_held_out_accuracy(spark, sf01):
    known = dict(read_table(spark, sf01, "documents").select("doc_id", "lang").collect())
    rows = queries.document_languages(spark, sf01).collect()
    assert len(rows) == len(known)
    held = [r.lang_pred == known[r.doc_id] for r in rows if r.held_out and known[r.doc_id]]
    assert len(held) > 100 and np.mean(held) > 0.98


def test_odd_texts_and_switching_words(spark, sf01):
    model = languages.train(read_table(spark, sf01, "documents"))
    line = [("the", "en"), ("thing", "en"), ("of", "en"), ("and", "en"), ("las", "es"), ("esos", "es"), ("de", "es"), ("los", "es")]
    assert languages.word_languages(" ".join(w for w, _ in line), model) == line
    texts = [None, "", "12 !? 345", "\U0001f600 —", "THE thing of and", "the " * 60_000, "die\n\n\nund die und der"]
    docs = spark.createDataFrame([(i, t, "mine", 7) for i, t in enumerate(texts)], "doc_id long, text string, lang_pred string, has_letter int")
    got = {r.doc_id: r for r in languages.identify(docs, model).collect()}
    assert [got[i].lang_pred for i in range(7)] == ["und"] * 4 + ["en", "en", "de"]
    assert all(0 <= r.score <= 1 and r.has_letter == 7 for r in got.values())
    assert languages.identify(docs.limit(0), model).count() == 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in languages.identify(docs, languages.train(docs)).collect()] == ["und"]


def test_sample_takes_different_texts_and_long_ones_if_need_be(spark):
    rows = [("copied text", "en")] * 2000 + [(f"text {i}", "en") for i in range(90)] + [(f"mot {i} " * 5000, "fr") for i in range(4)]
    sample = languages.labelled_sample(spark.createDataFrame(rows, "text string, lang string")).collect()
    assert sorted((r.text, r.language) for r in sample) == sorted(set(rows))
