"""The quality model: its measures against plain counts, its trees, and its accuracy on texts it has not seen."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feedlens.llm import quality, queries
from feedlens.sources import read_table


def plain(text):
    words, lines = (text or "").split(), [x for x in (text or "").split("\n") if x]
    if not words:
        return [0.0] * (len(quality.MEASURES) - 1) + [len(set(lines)) / max(1, len(lines))]
    size, raw = sum(len(w.encode()) for w in words), text.encode()
    kinds = [sum(bool(kind[b]) for b in raw) / size for kind in quality.KINDS.values()]
    again = sum(a == b for a, b in zip(words, words[1:]))
    most = max(Counter(words).values())
    return [np.log2(1 + len(words)), size / len(words), len(words) / len(lines), *kinds, len(set(words)) / len(words), most / len(words), again / len(words), len(set(lines)) / len(lines)]


def test_measures():
    texts = ["A b a a.\nx\nx\n", None, "", "   ", "é é é", "12 $$ !!", "word " * 50_000, "one\n\ntwo\tthree"]
    assert quality.measure(pa.array(texts)) == pytest.approx(np.array([plain(t) for t in texts]), rel=1e-5)


def test_interaction_is_learned():
    """Labels that no single measure tells: good where exactly one of two measures is high."""
    rng = np.random.default_rng(3)
    rows = rng.random((4000, len(quality.MEASURES)), np.float32)
    good = (rows[:, 2] > 0.5) != (rows[:, 7] > 0.5)
    model = quality.fit(rows[:3000], good[:3000])
    assert (2, 7) in model.pairs
    right = (model.score(rows[3000:]) > 0.5) == good[3000:]
    assert right.mean() > 0.9


def test_odd_labels(spark):
    one = [0.5] * len(quality.MEASURES)
    rows = [(1, one, None), (2, None, 1)]
    schema = "doc_id long, measures array<float>, quality int"
    nothing = quality.train(spark.createDataFrame(rows, schema))
    assert nothing.score(np.array([one])) == pytest.approx([0.5])
    copies = quality.train(spark.createDataFrame([(i, one, 1) for i in range(500)] + [(7, one, 0)], schema))
    assert copies.score(np.array([one])) == pytest.approx([0.5], abs=0.05)


def test_odd_documents(spark):
    rows = [(1, None, "x"), (1, "", "x"), (None, "some text", None), (4, "a " * 200_000, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, measures string")
    model = quality.fit(np.zeros((0, len(quality.MEASURES)), np.float32), np.zeros(0, bool))
    found = quality.score(quality.describe(docs), model)
    assert found.columns == ["doc_id", "measures", "score"]
    assert [r.score for r in found.collect()] == [0.5] * 4
    assert quality.describe(docs.limit(0)).collect() == []


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = {r.doc_id: r for r in queries.document_quality(spark, folder).collect()}
    assert len(found) == read_table(spark, folder, "documents").count()
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for i, r in found.items())
    labels = {r.doc_id: r.quality for r in read_table(spark, folder, "labels").where("quality is not null").collect()}
    unseen = [(labels[i], r.predicted) for i, r in found.items() if r.held_out and i in labels]
    for label in (0, 1):
        judged = [p == label for q, p in unseen if q == label]
        assert len(judged) > 100 and np.mean(judged) > 0.97
