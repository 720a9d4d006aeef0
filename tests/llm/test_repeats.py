"""Repeated passages against a count of every string. Texts are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from feedlens.llm import queries, repeats
from feedlens.sources.tables import read_table


def plain(docs, length, keep_first):
    """Kept bytes and number of removed runs of each document, from all strings of ``length`` bytes."""
    starts = defaultdict(list)
    texts = {i: (t or "").encode() for i, t in sorted(docs)}
    for i, text in texts.items():
        for p in range(len(text) - length + 1):
            starts[hashlib.blake2b(text[p : p + length], digest_size=12).digest()].append((i, p))
    gone = {i: bytearray(len(t)) for i, t in texts.items()}
    for places in starts.values():
        if len(places) > 1:
            for i, p in places[keep_first:]:
                gone[i][p : p + length] = b"\x01" * length
    out = {}
    for i, text in texts.items():
        runs = sum(g and not (p and gone[i][p - 1]) for p, g in enumerate(gone[i]))
        out[i] = (bytes(b for b, g in zip(text, gone[i]) if not g), runs)
    return out


def made_up_texts():
    rng = random.Random(8)

    def words(n):
        return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(n))

    shared = [words(n) for n in (10, 12, 14, 30, 90)]
    texts = [None, "", "short", "a" * 300, "a" * 39, "ab" * 100, words(3000), shared[1], shared[1]]
    for _ in range(60):
        parts = [words(rng.randrange(12))]
        for _ in range(rng.randrange(4)):
            part = rng.choice(shared)
            parts += [part[rng.randrange(5) : len(part) - rng.randrange(5)], words(rng.randrange(9))]
        texts.append("".join(parts))
    return list(enumerate(texts))


@pytest.mark.parametrize("most_sorted", [repeats.SORTED, 3])
@pytest.mark.parametrize("keep_first", [False, True])
def test_ranges_equal_a_count_of_every_string(spark, monkeypatch, keep_first, most_sorted):
    monkeypatch.setattr(repeats, "SORTED", most_sorted)
    docs = made_up_texts()
    table = spark.createDataFrame([(*d, b"mine") for d in docs], "doc_id long, text string, kept binary").repartition(5)
    got = {r.doc_id: (bytes(r.kept), len(r.removed) // 2) for r in repeats.cut_repeats(table, 40, keep_first).collect()}
    assert got == plain(docs, 40, keep_first)


def test_rows_that_repeat_whole_and_empty_tables(spark):
    text = "".join(random.Random(1).choices("abcdefgh ", k=900))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "x" + text[:399])], "doc_id long, text string")
    assert sorted(len(r.kept) for r in repeats.cut_repeats(docs, keep_first=False).collect()) == [0, 0, 400]
    assert repeats.cut_repeats(docs.limit(0)).count() == 0


def test_query(spark, sf001):
    docs = [tuple(r) for r in read_table(spark, sf001, "documents").select("doc_id", "text").collect()]
    want = plain(docs, 400, False)
    rows = queries.repeated_passages(spark, sf001).collect()
    assert len(rows) == len(docs) and any(r.n_removed for r in rows)
    sizes = {i: len((t or "").encode()) for i, t in docs}
    for r in rows:
        kept, runs = want[r.doc_id]
        assert (r.n_bytes, r.n_removed, r.n_spans) == (sizes[r.doc_id], sizes[r.doc_id] - len(kept), runs)
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()
