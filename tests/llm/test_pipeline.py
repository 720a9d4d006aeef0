"""The training-data pipeline: every stage acts, keeps clean documents and stands odd rows. Texts are made up."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from feedlens.sources.tables import read_table


def test_stages_pass_documents_on(spark, sf01):
    docs = read_table(spark, sf01, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf01).cache()
        assert docs.columns == columns, name
        after = docs.count()
        assert 0 < after <= before, name
        before = after
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, sf01)
    assert {"doc_id", "text", "taken"} <= set(mixed.columns) and 0 < mixed.count() <= before


def test_planted_documents(spark, tmp_path):
    rng = random.Random(6)

    def story(n):
        return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))

    item = story(30)
    clean = [(i, story(80) + "\n" + story(60)) for i in range(40)]
    copied = [(100 + i, clean[0][1]) for i in range(30)]
    menu = [(200 + i, "Home About Contact\n" + story(90)) for i in range(20)]
    odd = [(300, None), (301, ""), (302, "12 34 !?"), (303, "Home About Contact"), (304, story(40) + " " + item)]
    rows = [(i, t, "en", None if i % 2 else "site", len(t or "")) for i, t in clean + copied + menu + odd]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = read_table(spark, str(tmp_path), "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    kept = {r.doc_id: r for r in docs.collect()}
    assert set(kept) == {i for i, _ in clean + menu}
    assert all("Home" not in kept[i].text and kept[i].n_chars == len(kept[i].text) for i, _ in menu)
    assert all(kept[i].text == t for i, t in clean)
    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in mixed} <= set(kept) and sum(r["size"] for r in mixed) > 0


def test_empty_table(spark, tmp_path):
    for name, schema in (("documents", "doc_id long, text string, lang string, source string, n_chars long"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_languages_are_filled_in(spark, sf01):
    docs = read_table(spark, sf01, "documents").where("lang is not null and length(text) between 200 and 5000")
    hidden = docs.withColumn("lang", F.when(F.col("doc_id") % 3 != 0, F.col("lang")))
    settled = corpus_pipeline.STAGES[0][1](spark, hidden, sf01)
    known = dict(docs.select("doc_id", "lang").collect())
    found = dict(settled.select("doc_id", "lang").collect())
    assert set(found) == set(known)
    assert sum(found[i] == known[i] for i in known) > 0.99 * len(known)


def test_shared_ids_and_clashing_columns(spark, sf001):
    """Different texts with one id all stay, and columns named like those that stages add come out as they went in."""
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(60)) for _ in range(6)]
    rows = [(i // 3, t, None, "site", len(t), "own", i, -i, "x", "y") for i, t in enumerate(texts + texts[:1])]
    schema = "doc_id long, text string, lang string, source string, n_chars long, lang_pred string, score int, n_dropped int, text_key string, rest string"
    docs = spark.createDataFrame(rows, schema).withColumn("lang", F.lit("en"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
    found = docs.collect()
    assert sorted(r.text for r in found) == sorted(texts)
    assert all((r.lang_pred, r.n_dropped, r.text_key, r.rest) == ("own", -r.score, "x", "y") and rows[r.score][1] == r.text for r in found)
