"""Phrases whose words stand together more often than chance, per language.

Phrases are counted as stripes: each prefix has a counter of the words that follow it. Tasks make a
stripe per prefix from a few megabytes of text, and stripes of one prefix are then added up word by
word. The empty prefix counts single words, and each longer prefix must itself be frequent: before a
pass, every task gets a bitmap of the frequent phrases one word shorter, and skips a phrase unless
both its ends are in it. A false hit of the bitmap costs a count, never a result. Prefixes that hold
more than a thousandth of all words, of which there are at most a thousand, have their stripes split.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedlens.llm.tables import stored
from feedlens.llm.text import pieces, text_bytes, word_bounds

#: The bitmap of frequent phrases has 2^27 bits, or 16 MB.
FILTER_BITS = 27
#: Bits of one row of ``bitmap_construct_agg``.
ROW_BITS = 32768
#: A prefix is hot if it holds more than one in so many words; its stripe is split in so many parts.
HOT_SHARE = 1000
PARTS = 256
#: Bytes of text whose phrases are counted at once.
TEXT_BYTES = 8 << 20

#: Bytes that end a stretch of words, and bytes that are part of words.
BREAK = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
IN_WORD = ~BREAK & ~np.isin(np.arange(256), [0x20, 0x09])

STRIPE = "lang string, prefix string, part int, next array<struct<word: string, n: long>>"


def _codes(texts: Iterable[bytes | str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, texts), np.uint64)


def _extend(codes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """64-bit codes of phrases that are one word longer."""
    codes = (codes ^ words) * np.uint64(0x9E3779B97F4A7C55)
    return codes ^ (codes >> np.uint64(29))


def _append(ids: np.ndarray, words: np.ndarray, size: int) -> np.ndarray:
    """Different numbers for different pairs of an id and a word below ``size``."""
    if len(ids) and int(ids.max()) >= (1 << 62) // size:
        ids = np.unique(ids, return_inverse=True)[1]
    return ids * size + words


class _Frequent:
    """What tasks need to know of the phrases found before: a bitmap of all, and the codes of the hot ones."""

    def __init__(self, bitmap: np.ndarray, hot: np.ndarray):
        self.bitmap, self.hot = bitmap, hot

    def has(self, codes: np.ndarray) -> np.ndarray:
        at = codes >> np.uint64(64 - FILTER_BITS)
        return (self.bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _stripes(piece: pa.RecordBatch, length: int, frequent: _Frequent | None) -> pa.RecordBatch:
    """The phrases of ``length`` words of some texts, as one stripe per language and prefix."""
    data, rows = text_bytes(piece.column("text"))
    starts, ends, first = word_bounds(data, rows, IN_WORD)
    letters = pa.py_buffer(data[IN_WORD[data]])
    offsets = pa.py_buffer(np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int64))
    coded = pa.Array.from_buffers(pa.large_string(), len(starts), [None, offsets, letters]).dictionary_encode()
    vocabulary, word = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    langs = piece.column("lang").dictionary_encode()
    lang = np.repeat(langs.indices.to_numpy().astype(np.int64), np.diff(first))
    word_codes, codes = _codes(vocabulary.to_pylist()), _codes(langs.dictionary.to_pylist())[lang]

    size = max(1, len(vocabulary))
    at = np.arange(max(0, len(word) - length + 1))
    stretch = np.cumsum(BREAK[data], dtype=np.int64)[starts]
    at = at[stretch[at] == stretch[at + length - 1]]
    for i in range(length - 1):
        codes = _extend(codes[: len(word) - i], word_codes[word[i:]])
    if length > 1:
        at = at[frequent.has(codes[at]) & frequent.has(codes[at + 1])]
    ids = lang[at]
    for i in range(length - 1):
        ids = _append(ids, word[at + i], size)
    if length > 1:
        ids = np.unique(ids, return_inverse=True)[1]
    found, seen, n = np.unique(_append(ids, word[at + length - 1], size), return_index=True, return_counts=True)
    at, prefix = at[seen], found // size
    following = word[at + length - 1]
    part = (word_codes[following] % np.uint64(PARTS)).astype(np.int32)
    if length > 1:
        part[~np.isin(codes[at], frequent.hot)] = 0
    order = np.lexsort((part, prefix))
    at, prefix, part, following, n = at[order], prefix[order], part[order], following[order], n[order]
    cuts = np.flatnonzero(np.diff(prefix, prepend=-1) | np.diff(part, prepend=-1))

    heads = [vocabulary.take(pa.array(word[at[cuts] + i])) for i in range(length - 1)]
    head = pc.binary_join_element_wise(*heads, pa.scalar(" ", pa.large_string())) if heads else pa.array([""] * len(cuts))
    counter = pa.StructArray.from_arrays([vocabulary.take(pa.array(following)).cast(pa.string()), pa.array(n)], ["word", "n"])
    spans = pa.array(np.append(cuts, len(at)).astype(np.int32))
    columns = [langs.dictionary.take(pa.array(lang[at[cuts]])), head.cast(pa.string()), pa.array(part[cuts]), pa.ListArray.from_arrays(spans, counter)]
    return pa.RecordBatch.from_arrays(columns, ["lang", "prefix", "part", "next"])


def _count(texts: DataFrame, length: int, least: int, frequent: _Frequent | None) -> DataFrame:
    """The added-up stripes of phrases of ``length`` words: ``next`` has those seen ``least`` times.

    Stripes of single words also have the ``total`` of all. Of longer phrases most are rare, and are dropped as soon as
    they are added up.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", TEXT_BYTES):
            yield _stripes(piece, length, shared.value)

    # All three groupings keep a prefix's part together, so stripes are shuffled once.
    stripes = texts.mapInArrow(run, STRIPE).repartition("lang", "prefix", "part")
    words = stripes.select("lang", "prefix", "part", F.inline("next")).groupBy("lang", "prefix", "part", "word").agg(F.sum("n").alias("n"))
    total = [F.sum("n").alias("total")] if length == 1 else []
    if length > 1:
        words = words.where(F.col("n") >= least)
    often = F.collect_list(F.when(F.col("n") >= least, F.struct("word", "n")))
    return stored(words.groupBy("lang", "prefix", "part").agg(*total, often.alias("next")), "phrase-stripes")


def _phrases(stripes: DataFrame) -> DataFrame:
    """``lang``, ``prefix``, ``phrase`` and ``n`` of every frequent phrase."""
    phrase = F.when(F.col("prefix") == "", F.col("word")).otherwise(F.concat_ws(" ", "prefix", "word"))
    return stripes.select("lang", "prefix", F.inline("next")).select("lang", "prefix", phrase.alias("phrase"), "n")


def _frequent(stripes: DataFrame, words: int) -> _Frequent:
    """The bitmap of the phrases in ``stripes``, and those that hold more than their share of all ``words``."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = _codes(batch.column("lang").to_pylist())
            for words_at in zip(*(phrase.split(" ") for phrase in batch.column("phrase").to_pylist())):
                codes = _extend(codes, _codes(words_at))
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), batch.column("n")], ["code", "n"])

    found = _phrases(stripes).select("lang", "phrase", "n").mapInArrow(coded, "code long, n long")
    place = F.shiftrightunsigned("code", 64 - FILTER_BITS)
    rows = found.groupBy((place / ROW_BITS).cast("int").alias("row")).agg(F.bitmap_construct_agg(place % ROW_BITS).alias("bits"))
    bitmap = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in rows.toLocalIterator():
        at = row["row"] * ROW_BITS // 8
        bitmap[at : at + ROW_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    hot = found.where(F.col("n") * HOT_SHARE > words).select("code").collect()
    return _Frequent(bitmap, np.array([r["code"] for r in hot], np.int64).view(np.uint64))


def count_phrases(docs: DataFrame, longest: int = 5, least: int = 100, lang: str = "lang", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times, and the number of words per language.

    The first table has ``lang``, ``prefix`` (all words but the last), ``phrase``, ``n`` and ``length``,
    the second ``lang`` and ``total``. The texts are read once for each length.
    """
    texts = docs.select(F.coalesce(F.col(f"`{lang}`"), F.lit("und")).alias("lang"), F.col(f"`{text}`").alias("text"))
    stripes = _count(texts, 1, least, None)
    totals = stripes.groupBy("lang").agg(F.sum("total").alias("total"))
    words = totals.agg(F.sum("total")).first()[0] or 0
    tables = [stripes]
    for length in range(2, longest + 1):
        tables.append(_count(texts, length, least, _frequent(tables[-1], words)))
    phrases = (_phrases(table).withColumn("length", F.lit(length)) for length, table in enumerate(tables, 1))
    return reduce(DataFrame.unionAll, phrases), totals


def collocations(docs: DataFrame, top: int = 2000, longest: int = 5, least: int = 100, lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts would by chance.

    A phrase has 2 to ``longest`` words with nothing but blanks between them, A-Z lower-cased, and occurs at least
    ``least`` times. It is cut into two parts where that makes it look most like chance (the first such
    place, if several do): with ``a``, ``l`` and ``r`` occurrences of the phrase and its parts among
    ``n`` words, ``score`` is ``1000 * a * n / (l * r)``, rounded down. Phrases that never occur outside a longer one are left
    out. Ties go to the more frequent phrase, then by name. A missing language counts as ``und``, a
    missing text as empty; copies of a text count each time.
    """
    phrases, totals = count_phrases(docs, longest, least, lang, text)
    candidates = phrases.where("length > 1")
    # An occurrence of a longer phrase is one of each phrase in it, so looking one word further suffices.
    tail = F.expr("substring_index(phrase, ' ', 1 - length)")
    inside = candidates.select("lang", "n", F.explode(F.array("prefix", tail)).alias("phrase"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("n").alias("within"))
    free = candidates.join(inside, ["lang", "phrase"], "left").where("within is null or within < n").select("lang", "phrase", "length", F.col("n").alias("a"))

    cut = free.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cut = cut.withColumns({"first": F.expr("substring_index(phrase, ' ', cut)"), "rest": F.expr("substring_index(phrase, ' ', cut - length)")})
    counts = phrases.select("lang", "phrase", "n")
    cut = cut.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cut = cut.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    cut = cut.join(totals.withColumnRenamed("total", "n"), "lang")
    score = F.expr("(1000 * cast(a as decimal(19,0)) * cast(n as decimal(14,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    scored = cut.groupBy("lang", "phrase", "a", "n").agg(weakest).select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
    # A language's best are among the best of its parts, so no task ranks a whole language.
    ranked = scored.withColumn("part", F.xxhash64("phrase") % PARTS)
    for group in (["lang", "part"], ["lang"]):
        best = Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
