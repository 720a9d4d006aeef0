"""URL filters: host and path rules, and a classifier for the URLs that no rule covers.

A rule is a host with a path prefix, such as ``example.com/en/``. It fits its host and all subdomains
when the path starts with the prefix; of several, the longest wins. For the rest, a logistic
regression on hashed character n-grams of host and path learns from a small table of labelled URLs.
Rules and scoring are column expressions; the model is Spark's own, so no Python runs on executors.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.tables import free_name
from feedlens.llm.text import UPPER

ALLOW, BLOCK = "allow", "block"
NGRAM = 4
FEATURES = 1 << 14
#: Labelled URLs that the classifier learns from, of each verdict.
LABELLED_ROWS = 5000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, UPPER.lower()), path


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    tests = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, start = rule.partition("/")
        tests.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*tests, F.lit(None).cast("string"))


def _ngrams(host: Column, path: Column) -> Column:
    """Runs of ``NGRAM`` characters, with marks around the host so that its ends count."""
    whole = F.concat(F.lit("^"), host, F.lit("$"), path)
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(whole) - NGRAM + 1, F.lit(1))), lambda i: whole.substr(i, F.lit(NGRAM)))


def train(labelled: DataFrame) -> tuple[HashingTF, object | None]:
    """Fit the classifier on rows of ``host``, ``path`` and ``verdict``.

    At most ``LABELLED_ROWS`` different rows of each verdict are used, chosen by hash. Without rows of
    both verdicts there is nothing to tell apart, and the model is None.
    """
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    sample = None
    for verdict in (ALLOW, BLOCK):
        some = labelled.where(F.col("verdict") == verdict).distinct().orderBy(F.xxhash64("host", "path")).limit(LABELLED_ROWS)
        sample = some if sample is None else sample.unionByName(some)
    rows = hashing.transform(sample.select(_ngrams(F.col("host"), F.col("path")).alias("grams"), (F.col("verdict") == BLOCK).cast("double").alias("label"))).cache()
    try:
        if rows.select("label").distinct().count() < 2:
            return hashing, None
        return hashing, LogisticRegression(regParam=0.01, maxIter=30).fit(rows)
    finally:
        rows.unpersist()


def judge(pages: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` to every row.

    ``rules`` maps each rule to its verdict. ``labelled`` has ``url`` and ``verdict``; without it, the
    classifier learns from the URLs of ``pages`` that a rule decides. The score is the classifier's
    and null where a rule decides. If there is nothing to learn from, such URLs are allowed.
    Columns of ``pages`` that bear one of the added names are replaced.
    """
    host, path = host_and_path(F.col(f"`{url}`"))
    deciding = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else F.lit(None).cast("map<string,string>")
    taken = {"host", "path", "rule", "verdict", "block_score"}
    kept = [c for c in pages.columns if c.lower() not in taken]
    parts = pages.select(*(F.col(f"`{c}`") for c in kept), host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("verdict", deciding[F.col("rule")])
    if labelled is None:
        examples = ruled.where("rule is not null").select("host", "path", "verdict")
    else:
        known_host, known_path = host_and_path(F.col("url"))
        examples = labelled.select(known_host.alias("host"), known_path.alias("path"), "verdict")
    hashing, model = train(examples)
    if model is None:
        return ruled.withColumns({"verdict": F.coalesce("verdict", F.lit(ALLOW)), "block_score": F.lit(None).cast("double")})
    names = {name: free_name(ruled, name) for name in ("grams", "features", "chances")}
    hashing = hashing.copy().setInputCol(names["grams"]).setOutputCol(names["features"])
    model = model.copy().setFeaturesCol(names["features"]).setProbabilityCol(names["chances"]).setRawPredictionCol("").setPredictionCol("")
    open_urls = F.when(F.col("rule").isNull(), _ngrams(F.col("host"), F.col("path"))).otherwise(F.array().cast("array<string>"))
    scored = model.transform(hashing.transform(ruled.withColumn(names["grams"], open_urls)))
    score = F.when(F.col("rule").isNull(), vector_to_array(names["chances"])[1])
    scored = scored.withColumn("block_score", score).drop(*names.values())
    return scored.withColumn("verdict", F.coalesce("verdict", F.when(F.col("block_score") >= 0.5, BLOCK).otherwise(ALLOW)))
