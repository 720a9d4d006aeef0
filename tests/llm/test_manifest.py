"""Manifests against a tree built step by step in plain Python."""

import hashlib
import zlib

from pyspark.sql import functions as F

from feedlens.llm import manifest, queries
from feedlens.sources import read_table

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def grow(nodes):
    """The root over a list of digests, and for each the siblings (left, right) on its way up."""
    ways, holds = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for at in run:
                beside = "".join(nodes[i] for i in run if i < at), "".join(nodes[i] for i in run if i > at)
                for one in holds[at]:
                    ways[one].append(beside)
        nodes, holds = [sha(*(nodes[i] for i in run)) for run in runs], [[x for i in run for x in holds[i]] for run in runs]
    return nodes[0], ways


def expected(rows):
    """Sorted (doc_id, leaf, subroot, root, proof) of all rows."""
    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append(row)
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    grown = []
    for name in names:
        ordered = sorted(trees[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        grown.append((ordered, *grow([leaf(r) for r in ordered])))
    root, above = grow([subroot for _, subroot, _ in grown])
    return [(r[0], leaf(r), subroot, root, way + top) for (ordered, subroot, ways), top in zip(grown, above) for r, way in zip(ordered, ways)]


def by_leaf(rows):
    return sorted(rows, key=lambda r: (r[1], r[4]))


def check(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = manifest.prove(docs, COLUMNS).withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).collect()
    assert by_leaf((r.doc_id, r.leaf, r.subroot, r.root, [tuple(x) for x in r.proof]) for r in found) == by_leaf(expected(rows))
    assert all(r.folded == r.root for r in found)


def test_odd_rows(spark):
    rows = [(i, "big", "en", i, f"text {i}") for i in range(740)]  # four blocks, and a second tier
    rows += [(i, s, None, None, "é\n" * i) for i in range(5) for s in (None, "", "é", "Z", "a")]
    rows += [(None, "a", None, None, None), (None, "a", "x", 3, ""), (7, "lone", "en", 1, "x"), (8, "twice", "en", 1, "x"), (8, "twice", "en", 1, "x")]
    check(spark, rows)


def test_many_trees(spark):
    check(spark, [(i, f"s{i % 250}", "en", i, "x" * (i % 5)) for i in range(300)])


def test_single_row_is_its_own_root(spark):
    check(spark, [(1, "a", None, 2, "x")])


def test_empty_table_and_clashing_names(spark):
    assert manifest.prove(spark.createDataFrame([], SCHEMA), COLUMNS).collect() == []
    named = spark.createDataFrame([(1, "s", "t", 5, 6)], "doc_id long, source string, text string, leaf long, ROOT long")
    found = manifest.prove(named, ["text"], keep=["leaf", "ROOT"])
    assert found.columns == ["leaf", "ROOT", "leaf_", "subroot", "root_", "proof"]
    assert found.first()[:3] == (5, 6, sha("1:t"))


def test_tampered_documents_fail(spark, sf001):
    docs = [tuple(r) for r in read_table(spark, sf001, "documents").select(*COLUMNS).collect()]
    found = {r.doc_id: r for r in queries.tampered_manifest(spark, sf001).collect()}
    assert len(found) == len(docs)
    for id, own, subroot, root, way in expected(docs):
        text = next(r[4] for r in docs if r[0] == id)
        harmed = zlib.crc32(str(id).encode()) % 2 == 0 and "\n" in (text or "")
        row = found[id]
        assert (row.leaf, row.subroot, row.root, row.proof_sha256) == (own, subroot, root, sha(*(a + b for a, b in way)))
        assert row.verified == (row.folded_root == root) == (not harmed)
