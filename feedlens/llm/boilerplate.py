"""Lines that a site repeats on its pages: navigation, notices and footers.

For every host, the share of its pages that contain a line tells boilerplate from content. Pages with
the same text count once, so a copied page does not turn its own content into boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A line on more than this share of a host's pages is boilerplate ...
RATIO = 0.1
#: ... if it stands on at least so many pages, or on half of them where that is less ...
LEAST_PAGES = 10
#: ... but never on fewer than these: two pages may share a line by chance.
FEWEST_PAGES = 3


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def repeated_lines(docs: DataFrame, host: str = "source", text: str = "text", ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """Per host with boilerplate: ``host`` and ``repeated``, the hashes of its boilerplate lines.

    A host has at most (mean lines per page / ratio) such lines, however many pages it has.
    """
    pages = docs.where(F.col(f"`{text}`").isNotNull()).select(F.col(f"`{host}`").alias("host"), F.xxhash64(f"`{text}`").alias("page"), F.col(f"`{text}`").alias("text"))
    # The page itself is counted as the line null.
    written = F.filter(_lines(F.col("text")), lambda x: F.trim(x) != "")
    keys = F.array_append(F.array_distinct(F.transform(written, _key)), F.lit(None).cast("long"))
    counts = pages.select("host", "page", F.explode(keys).alias("line")).distinct().groupBy("host", "line").agg(F.count("*").alias("pages"))
    totals = counts.where("line is null").select(F.col("host").alias("its_host"), F.col("pages").alias("total"))
    common = counts.where(F.col("line").isNotNull() & (F.col("pages") >= min(FEWEST_PAGES, least_pages))).join(totals, F.col("host").eqNullSafe(F.col("its_host")))
    least = F.least(F.lit(least_pages), F.greatest(F.lit(FEWEST_PAGES), F.col("total") / 2))
    return common.where((F.col("pages") > ratio * F.col("total")) & (F.col("pages") >= least)).groupBy("host").agg(F.collect_list("line").alias("repeated"))


def drop_repeated_lines(docs: DataFrame, host: str = "source", text: str = "text", ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """The rows with boilerplate lines taken out of ``text``, and ``n_lines`` and ``n_dropped`` added.

    Rows without a host form a site of their own. Blank lines stay. A null text stays null, with
    no lines. Columns that bear one of the added names are replaced.
    """
    known = repeated_lines(docs, host, text, ratio, least_pages)
    kept = [c for c in docs.columns if c == text or c.lower() not in ("n_lines", "n_dropped")]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.col(f"`{host}`").alias("its_host"))
    rows = rows.join(known, F.col("its_host").eqNullSafe(F.col("host")), "left")
    lines = F.coalesce(_lines(F.col("row")[text]), F.array().cast("array<string>"))
    rows = rows.select("row", "repeated", lines.alias("lines"))
    left = F.filter("lines", lambda x: (F.trim(x) == "") | ~F.array_contains("repeated", _key(x)))
    rows = rows.withColumn("left", F.when(F.col("repeated").isNull(), F.col("lines")).otherwise(left))
    cut = F.when(F.col("row")[text].isNotNull(), F.array_join("left", "\n"))
    columns = [cut.alias(c) if c == text else F.col("row")[c].alias(c) for c in kept]
    return rows.select(*columns, F.size("lines").alias("n_lines"), (F.size("lines") - F.size("left")).alias("n_dropped"))
