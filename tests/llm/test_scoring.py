"""Text likelihoods against step-by-step versions. Texts are made up."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedlens.llm import queries, scoring
from feedlens.sources.tables import read_table


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def tokens(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", lower(text)) if w] + [None]


class Trie:
    """Prediction by partial matching, one byte at a time."""

    def __init__(self, texts):
        self.followed = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.places(text):
                for size in range(6):
                    self.followed[context[5 - size :]][symbol] += 1

    @staticmethod
    def places(text):
        data = b"\0" * 5 + re.sub(rb"[\x20\x09-\x0D]", b" ", lower(text).encode()) + b"\0"
        return [(data[i - 5 : i], data[i]) for i in range(5, len(data))]

    def chance(self, context, symbol):
        ruled_out, chance = set(), 1.0
        for size in (5, 4, 3, 2, 1, 0):
            counts = {s: n for s, n in self.followed[context[5 - size :]].items() if s not in ruled_out}
            if not counts:
                continue
            escapes = len(counts) if len(counts) + len(ruled_out) < 256 else 0
            if symbol in counts:
                return chance * counts[symbol] / (sum(counts.values()) + escapes)
            chance *= escapes / (sum(counts.values()) + escapes)
            ruled_out |= set(counts)
        return chance / (256 - len(ruled_out))

    def score(self, text):
        return sum(math.log10(self.chance(*place)) for place in self.places(text))


def plain(train, texts):
    counts = Counter(t for text in train for t in tokens(text))
    total, kinds = sum(counts.values()), len(counts)
    trie = Trie(train)
    return [(len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), total, sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in tokens(t)), trie.score(t)) for t in texts]


@pytest.mark.parametrize("common", [scoring.COMMON_WORDS, 3])
def test_scores_equal_a_step_by_step_version(spark, monkeypatch, common):
    monkeypatch.setattr(scoring, "COMMON_WORDS", common)
    monkeypatch.setattr(scoring, "COMMON_PLACES", 8 * common)
    monkeypatch.setattr(scoring, "GATHERED", 4)
    train = ["The cat sat\non the mat", "the dog  sat", None, "", "a" * 300 + " é", "the\x00end", "".join(map(chr, range(1, 128)))]
    texts = ["The cat", "zebra\tquiz", None, "", " \n ", "öl", "the dog sat " * 2000, "the\x00end", "THE CAT"]
    table = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)] + [(0, "the cat", 1.0)], "doc_id long, text string, score double")
    counts = scoring.count(spark.createDataFrame([(t,) for t in train], "text string"))
    rows = sorted(tuple(r) for r in scoring.score(table, counts).collect())
    want = sorted((i, *p) for i, p in zip([*range(len(texts)), 0], plain(train, [*texts, "the cat"])))
    assert len(rows) == len(want)
    for got, expected in zip(rows, want):
        assert got == pytest.approx(expected, rel=1e-6)


def test_chances_sum_to_one():
    places = np.array([0x616263646566, 0x616263646567, 0x626263646568, 0x646566616263, *range(0x616161616100, 0x616161616200)])
    trie = scoring.levels(range(6), places, np.arange(1, len(places) + 1), [])
    for context in {*(places >> 8).tolist(), 0x7A62636465, 0x7A7A7A7A7A}:
        assert (10 ** scoring.chances(trie, context << 8 | np.arange(256))).sum() == pytest.approx(1)


def test_longer_contexts_tell_what_follows(spark):
    alike = spark.createDataFrame([(1, "xabcdy"), (2, "xabcdz")], "doc_id long, text string")
    counts = scoring.count(spark.createDataFrame([("xabcdy",), ("wabcdz",)] * 50, "text string"))
    likely, unlikely = (r.score for r in scoring.score(alike, counts).orderBy("doc_id").collect())
    assert likely > unlikely + 1


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    counts = scoring.count(empty)
    (row,) = scoring.score(spark.createDataFrame([(1, "ab")], "doc_id long, text string"), counts).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (2, 0, 0, 0)
    assert row.score == pytest.approx(-3 * math.log10(256))
    assert scoring.score(empty, counts).count() == 0


def test_query_beats_a_uniform_guess_on_held_out_texts(spark, sf001):
    texts = dict(read_table(spark, sf001, "documents").select("doc_id", "text").collect())
    held = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    rows = queries.document_likelihood(spark, sf001).collect()
    assert len(rows) == len(texts) and {r.doc_id for r in rows if r.held_out} == held
    want = dict(zip(texts, plain([t for i, t in texts.items() if i not in held], texts.values())))
    for r in rows:
        assert (r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) == pytest.approx(want[r.doc_id], rel=1e-6)
    size = sum(len(texts[i].encode()) + 1 for i in held)
    assert sum(r.score for r in rows if r.held_out) > -0.45 * size * math.log10(256)
