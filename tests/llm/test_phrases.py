"""Phrases against a plain count of every run of words."""

import random
import re
from collections import Counter

from feedlens.llm import phrases, queries
from feedlens.sources import read_table


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [re.findall(r"[^\x20\x09]+", piece) for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered)]


def expected(rows, top, least):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        found = counts.setdefault(lang, Counter())
        for piece in words(text):
            totals[lang] += len(piece)
            found.update(tuple(piece[i : i + k]) for k in range(1, 6) for i in range(len(piece) - k + 1))
    result = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        hidden = {longer[i : i + k] for longer, f in often.items() for k in range(2, len(longer)) for i in range(len(longer) - k + 1) if f >= found[longer[i : i + k]]}
        scored = []
        for phrase, a in often.items():
            if phrase not in hidden:
                cuts = [(1000 * a * totals[lang] // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


def test_random_texts(spark):
    random.seed(5)
    vocabulary = ["New", "new", "York", "É", "the", "of", "naïve", "b-c", "x"]
    joints = [" ", " ", " ", " ", "  ", "\t", ". ", "\n", ",", "\x0b", "\x1f"]
    rows = [(random.choice(["en", "fr", None, "und"]), "".join(random.choice(vocabulary) + random.choice(joints) for _ in range(random.choice([0, 1, 3, 40, 400])))) for _ in range(120)]
    rows += [("en", None), ("de", ""), ("de", " \t. "), ("en", "new york " * 3000), ("en", "new york city hall today " * 50)] + [("fr", "le chat noir dort ici")] * 40
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    for top, least in ((1000, 12), (7, 30)):
        found = sorted(tuple(r) for r in phrases.collocations(docs, top=top, least=least).collect())
        assert found == expected(rows, top, least)
        assert len(found) > 15


def test_split_stripes_and_long_ids(spark):
    """Hot prefixes have followers in many parts, which must add up."""
    rows = [("en", " ".join(f"the w{(i * j) % 90}" for j in range(60))) for i in range(60)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    assert sorted(tuple(r) for r in phrases.collocations(docs, least=5).collect()) == expected(rows, 2000, 5)


def test_rare_phrases_go_before_stripes_are_rebuilt(spark, monkeypatch):
    """Most longer phrases are rare; gathering them by prefix would cost as much as counting them."""
    written, stored = [], phrases.stored
    monkeypatch.setattr(phrases, "stored", lambda df, purpose: written.append(df) or stored(df, purpose))
    docs = spark.createDataFrame([("en", "to be or not to be")] * 3 + [(None, None), ("en", "to be rare")], "lang string, text string")
    assert sorted(tuple(r) for r in phrases.collocations(docs, least=3).collect()) == expected([tuple(r) for r in docs.collect()], 2000, 3)
    plans = [df._jdf.queryExecution().optimizedPlan().toString().splitlines() for df in written]
    assert len(plans) == 5
    for plan in plans[1:]:
        assert plan[0].startswith("Aggregate") and "Filter" in plan[1] and ">= 3" in plan[1]


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string, n long")).collect() == []


def test_documents(spark, sf01):
    rows = [tuple(r) for r in read_table(spark, sf01, "documents").select("lang", "text").collect()]
    assert sorted(tuple(r) for r in queries.top_phrases(spark, sf01).collect()) == expected(rows, 2000, 100)
