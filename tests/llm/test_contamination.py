"""Test passages in training texts against a plain search. Texts are made up."""

import hashlib
import random
import re

import pytest

from feedlens.llm import contamination, queries
from feedlens.sources.tables import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, window=13):
    """Per document: words, words inside test windows, items found."""
    windows = {}
    for name, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + window]), set()).add(name)
    sizes = {len(w) for w in windows}
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if (names := windows.get(tuple(w[i : i + size]))) is not None:
                    hit.update(range(i, i + size))
                    found |= {str(x) for x in names if x is not None}
        out[doc] = (len(w), len(hit), sorted(found))
    return out


@pytest.mark.parametrize("block_words", [contamination.BLOCK_WORDS, 60])
def test_phrases_equal_a_plain_search(spark, monkeypatch, block_words):
    monkeypatch.setattr(contamination, "BLOCK_WORDS", block_words)
    rng = random.Random(3)
    pool = ["the", "of", "The", "é", "x1", "a"] + [f"w{i}" for i in range(30)]
    items = [(i, " ".join(rng.choices(pool, k=rng.choice([1, 2, 12, 13, 14, 40])))) for i in range(30)]
    items += [(3, items[3][1]), (100, None), (None, "the of"), (101, ""), (102, "!?"), (103, "the " * 20)]
    docs = []
    for i in range(120):
        text = rng.choices(pool, k=rng.choice([0, 1, 5, 80]))
        for _ in range(rng.randrange(3)):
            part = words(rng.choice(items)[1])
            at, low = rng.randrange(len(text) + 1), rng.randrange(3)
            text[at:at] = part[low:]
        docs.append((i, rng.choice([" ", "-\n", "\x7f"]).join(text), "mine"))
    docs += [(200, None, "m"), (201, "THE " * 30, "m"), (202, "word " * 200_000 + items[4][1], "m"), (203, "", "m")]
    found = contamination.find_passages(spark.createDataFrame(docs, "doc_id long, text string, hits string"), spark.createDataFrame(items, "item_id long, text string"))
    rows = found.select("*", contamination.n_hit().alias("n_hit")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == plain([d[:2] for d in docs], items)
    assert all(set(r["items"]) <= set(r.near_items) for r in rows)


def test_proximity_ignores_order_but_not_distance(spark):
    items = spark.createDataFrame([(1, "a magnificent b crocodile c yesterday")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "yesterday the crocodile was magnificent"), (2, "yesterday crocodile" + " x" * 20 + " magnificent"), (3, "crocodile yesterday")], "doc_id long, text string")
    assert {r.doc_id: r.near_items for r in contamination.find_passages(docs, items).collect()} == {1: ["1"], 2: [], 3: []}


def test_no_tests_and_no_texts(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.hits, r["items"]) for r in contamination.find_passages(docs, items).collect()] == [(2, [], [])]
    assert contamination.find_passages(docs.limit(0), items).count() == 0


def test_query(spark, sf01):
    want = plain(read_table(spark, sf01, "documents").select("doc_id", "text").collect(), read_table(spark, sf01, "benchmark").collect())
    rows = queries.benchmark_passages(spark, sf01).collect()
    assert len(rows) == len(want)
    for r in rows:
        n, hit, items = want[r.doc_id]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n, hit, len(items), hit > 0 and 20 * hit >= n)
        assert r.items_sha256 == hashlib.sha256(",".join(items).encode()).hexdigest()
    assert any(r.contaminated for r in rows)
