"""The corpus operations applied to whole tables: each function takes ``(spark, data_dir)``.

They read ``documents``, ``embeddings``, ``pages`` and ``benchmark`` and return one row per input row,
in a compact form (counts, digests of spans) that is easy to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import boilerplate, contamination, embeddings, languages, manifest, mixing, personal_data, phrases, quality, repeats, scoring, simhash, urls
from feedlens.llm.text import word_count
from feedlens.llm.tables import stored
from feedlens.sources.tables import read_table

#: Which sites to take pages from: all of .com, but of example.com's foreign copies only the main one.
URL_RULES = {
    "com/": urls.ALLOW,
    "example.com/en/": urls.BLOCK,
    "www.example.com/en/": urls.ALLOW,
    "net/es/": urls.BLOCK,
    "net/fr/": urls.BLOCK,
}


def _held_out(one_in: int):
    """A fixed share of the documents that models do not learn from, by their id."""
    return F.crc32(F.col("doc_id").cast("string")) % one_in == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from a sample of the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", _held_out(4))
    model = languages.train(docs.where(~F.col("held_out")))
    return languages.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is, by models of all documents that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counts = scoring.count(docs.where(~_held_out(7)))
    return scoring.score(docs, counts).withColumn("held_out", _held_out(7))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: counts, all spans as ``kind:start:end``, and a digest of the base kinds."""
    found = personal_data.find(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = (F.expr(f"size(filter(spans, s -> s.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in personal_data.BASE_KINDS)
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (in hexadecimal) and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and a digest of the items found."""
    found = contamination.find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        contamination.n_hit().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contamination.contaminated().alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once all passages that occur more than once are cut out."""
    cut = repeats.cut_repeats(read_table(spark, data_dir, "documents"), keep_first=False)
    n_removed = F.expr("aggregate(removed, 0L, (sum, x) -> x - sum)")
    return cut.select(
        "doc_id",
        (F.octet_length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.expr("size(removed) div 2").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding, within its label."""
    return embeddings.near_duplicates(read_table(spark, data_dir, "embeddings"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to take each page, by its URL alone."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return urls.judge(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "block_score")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mixture of all sources takes, and when."""
    docs = read_table(spark, data_dir, "documents")
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("words")), "document-sizes")
    return mixing.mix(sizes, size=F.col("words")).select("doc_id", "size", "source_size", "target", "taken", "slots")


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on many pages."""
    docs = read_table(spark, data_dir, "documents")
    return boilerplate.drop_repeated_lines(docs).select("doc_id", "source", "text", "n_lines", "n_dropped")


def tampered_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proofs of all documents, checked against a copy in which half of them lost their line feeds."""
    docs = read_table(spark, data_dir, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    text = F.when(altered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    received = docs.withColumn("received", manifest.row_digest(*(F.col(c) for c in columns[:-1]), text))
    proven = manifest.prove(received, columns, keep=["doc_id", "received"])
    beside = F.transform("proof", lambda x: F.concat(x["left"], x["right"]))
    return proven.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join(beside, ""), 256).alias("proof_sha256"),
        manifest.fold(F.col("received"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases that stand out most in each language of the documents."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from the labelled ones that are not held out."""
    measured = stored(quality.describe(read_table(spark, data_dir, "documents")), "text-measures")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = quality.train(measured.where(~held_out).join(read_table(spark, data_dir, "labels"), "doc_id"))
    scored = quality.score(measured, model).withColumn("held_out", held_out)
    return scored.select("doc_id", "held_out", "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))
