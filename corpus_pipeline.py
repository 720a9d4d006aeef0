"""From raw documents to a training mixture, one stage at a time.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, data_dir)``, works on every document
that the one before it kept, and returns the documents it keeps with their columns unchanged; the last
one adds how many words of each document the mixture takes. ``run`` applies them all and writes what
each returns below the session's shared folder, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import boilerplate, contamination, languages, mixing, simhash
from feedlens.llm.tables import free_name, stored
from feedlens.sources.tables import read_table


def _packed(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that a stage works on, and all others as one, so that no name can clash with what the stage adds."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(*rest).alias("rest"))


def _unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, in their order."""
    own = {c.lower() for c in rows.columns} - {"rest"}
    return rows.select(*((F.col(c) if c.lower() in own else F.col("rest")[c]).alias(c) for c in docs.columns))


def settle_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fill in missing languages, and drop documents in which none can be recognised.

    The documents that name their language teach the others'. Given languages stay.
    """
    judged = languages.identify(_packed(docs, "text", "lang"), languages.train(docs))
    known = judged.where((F.col("lang_pred") != languages.UNKNOWN) | F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    return _unpacked(known.withColumn("lang", F.coalesce("lang", "lang_pred")).drop("lang_pred", "score"), docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that a source repeats on many documents; drop documents that held nothing else."""
    cut = boilerplate.drop_repeated_lines(_packed(docs, "text", "source"))
    left = cut.where((F.col("n_dropped") == 0) | (F.trim(F.replace(F.col("text"), F.lit("\n"), F.lit(""))) != ""))
    return _unpacked(left.drop("n_lines", "n_dropped").withColumn("n_chars", F.length("text").cast("long")), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.first_of_each_group(docs, shingle=3, max_distance=3).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    key = free_name(docs, "text_key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    found = contamination.find_passages(keyed, read_table(spark, data_dir, "benchmark"), id=key)
    bad = found.where(contamination.contaminated()).select(F.col("doc_id").alias(key))
    return keyed.join(bad, key, "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mixture of sources takes words from, and how many."""
    return mixing.mix(docs).where("taken > 0")


STAGES = [
    ("language identification", settle_languages),
    ("line de-duplication", drop_boilerplate),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
