"""How likely a text is: prediction by partial matching over bytes, beside a word-count baseline.

The byte model is a trie of contexts of up to five bytes, counted over all training texts. A byte is
predicted from the longest context that has been seen; if it never followed there, the model escapes
to the next shorter one, leaving out every byte already ruled out. How often a context escapes is
estimated from how many different bytes followed it.

The trie grows with the training texts, so it stays a table: one row for each different sequence of
five bytes and the one that follows. All shorter contexts are sums over it. Only the part for two bytes,
at most 2^24 counts, and the chances of the ``COMMON_PLACES`` most frequent sequences are sent to
the tasks. Other sequences are looked up by a join, and so are all but the ``COMMON_WORDS`` most
frequent words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.tables import stored
from feedlens.llm.text import NOT_BLANK, pieces, range_hashes, text_bytes, word_bounds

COMMON_WORDS = 1 << 17
COMMON_PLACES = 1 << 20
#: Rows that a task gathers before it works on them or passes them on.
GATHERED = 1 << 19
#: Stands for the end of a text among the word hashes.
END = 0
#: Ends a text, in the byte model.
STOP = 0
#: Bytes of context.
LONGEST = 5
#: Bytes of context up to which the whole trie is sent to the tasks.
SENT = 2


def _earlier(values: np.ndarray, rows: np.ndarray, by: int) -> np.ndarray:
    """The value ``by`` places before each one, or ``STOP`` where the text had not begun."""
    out = np.full_like(values, STOP)
    out[by:] = values[:-by]
    for offset in range(by):
        begins = rows[:-1] + offset
        out[begins[begins < len(out)]] = STOP
    return out


def _places(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Each symbol with the ``LONGEST`` before it, as a number below 2^48; the symbol is the lowest byte.

    Every blank is a space, every text ends with ``STOP`` and begins after as many as the context holds.
    """
    one = np.where(NOT_BLANK[data], data, 0x20).astype(np.int64)
    one[rows[1:] - 1] = STOP
    two = one | _earlier(one, rows, 1) << 8
    return two | _earlier(two, rows, 2) << 16 | _earlier(two, rows, 4) << 32


def _words(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, firsts = word_bounds(data, rows, NOT_BLANK)
    return range_hashes(data, starts, ends).view(np.int64), firsts


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, places = np.unique(keys, return_inverse=True)
    return keys, np.bincount(places, counts, len(keys)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and of symbols in their context, combined within the task."""
    gathered: dict[bool, list[tuple[np.ndarray, np.ndarray]]] = {True: [], False: []}

    def table(word: bool) -> pa.RecordBatch:
        keys, counts = _summed(*(np.concatenate(x) for x in zip(*gathered[word])))
        gathered[word].clear()
        return pa.RecordBatch.from_pydict({"word": pa.array(np.full(len(keys), word)), "key": pa.array(keys, pa.int64()), "n": pa.array(counts, pa.int64())})

    for piece in pieces(batches, "text"):
        data, rows = text_bytes(piece.column("text"))
        words = np.append(_words(data, rows)[0], np.full(piece.num_rows, END))
        for word, keys in ((True, words), (False, _places(data, rows))):
            gathered[word].append(np.unique(keys, return_counts=True))
            if sum(len(x) for x, _ in gathered[word]) > GATHERED:
                yield table(word)
    for word in gathered:
        if gathered[word]:
            yield table(word)


def count(docs: DataFrame, text: str = "text") -> DataFrame:
    """What the models need to know of the training texts: ``word``, ``key`` and ``n``.

    Rows with ``word`` count a word by its hash, others a symbol after the five before it.
    """
    rows = docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(_count, "word boolean, key long, n long")
    return stored(rows.groupBy("word", "key").agg(F.sum("n").alias("n")), "text-counts")


def _look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted number stands among the sorted keys, and whether it does."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class Level:
    """All contexts of one length: how often which symbol followed."""

    def __init__(self, size: int, places: np.ndarray, counts: np.ndarray, shorter: Level | None):
        self.symbol_mask, self.context_mask = (1 << 8 * (size + 1)) - 1, (1 << 8 * size) - 1
        self.places, self.counts = _summed(places & self.symbol_mask, counts)
        self.contexts, at = np.unique(self.places >> 8, return_inverse=True)
        self.totals, self.kinds = np.bincount(at, self.counts, len(self.contexts)), np.bincount(at, minlength=len(self.contexts))
        #: How often the symbols seen here followed the next shorter context.
        self.covered = np.bincount(at, shorter.count(self.places), len(self.contexts)) if shorter else np.zeros(len(self.contexts))

    def count(self, places: np.ndarray) -> np.ndarray:
        at, known = _look_up(self.places, places & self.symbol_mask)
        return np.where(known, self.counts[at], 0) if len(self.places) else np.zeros(len(places), np.int64)

    def context(self, places: np.ndarray) -> tuple[np.ndarray, ...]:
        """Total, kinds and covered for the context of each place; 0 if it was never seen."""
        at, known = _look_up(self.contexts, places >> 8 & self.context_mask)
        return tuple(np.where(known, x[at], 0) if len(x) else np.zeros(len(places)) for x in (self.totals, self.kinds, self.covered))


def levels(sizes: range, places: np.ndarray, counts: np.ndarray, shorter: list[Level]) -> list[Level]:
    """``shorter`` and the levels of the given context lengths, from short to long."""
    out = list(shorter)
    for size in sizes:
        out.append(Level(size, places, counts, out[-1] if out else None))
    return out


def chances(trie: list[Level], places: np.ndarray) -> np.ndarray:
    """Log10 of the chance of each place's symbol after its context."""
    logs, reach, open_ = np.zeros(len(places)), np.zeros(len(places)), np.ones(len(places), bool)
    out_total = out_kinds = np.zeros(len(places))
    for level in reversed(trie):
        n, (total, kinds, covered) = level.count(places), level.context(places)
        # Where all 256 symbols are known, there is nothing to escape to.
        escapes = np.where(kinds < 256, kinds - out_kinds, 0)
        whole = np.maximum(total - out_total + escapes, 1)
        here = open_ & (n > 0)
        logs[here] = reach[here] + np.log10(n[here] / whole[here])
        reach += np.log10(np.where(escapes > 0, escapes / whole, 1))
        open_ &= ~here
        out_total, out_kinds = covered, kinds
    logs[open_] = reach[open_] - np.log10(256 - out_kinds[open_])
    return logs


def _place_chances(places: DataFrame, short: list[Level]) -> DataFrame:
    """``key``, ``n`` and ``log``, the log10 chance, of the places that have a row with ``asked``.

    Places that end in the same ``SENT`` + 1 bytes of context meet in one task: whatever is counted
    for their longer contexts is among them. There are at most 2^24 of them, however long the texts.
    """
    group = F.col("key").bitwiseAND(F.lit((1 << 8 * (SENT + 2)) - 256))
    sent = places.sparkSession.sparkContext.broadcast(short)

    def judged(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        keys, counts, asked = (np.concatenate(x) for x in zip(*parts))
        seen = counts > 0
        trie = levels(range(SENT + 1, LONGEST + 1), keys[seen], counts[seen], sent.value)
        wanted = np.unique(keys[asked])
        return pa.RecordBatch.from_pydict({"key": pa.array(wanted, pa.int64()), "n": pa.array(trie[-1].count(wanted), pa.int64()), "log": pa.array(chances(trie, wanted), pa.float64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, ...]] = []
        held = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            part = tuple(batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "n", "asked"))
            if held > GATHERED:
                mask = (1 << 8 * (SENT + 2)) - 256
                others = np.flatnonzero((part[0] & mask) != (parts[-1][0][-1] & mask))
                if len(others):
                    yield judged([*parts, tuple(x[: others[0]] for x in part)])
                    parts, held, part = [], 0, tuple(x[others[0] :] for x in part)
            parts.append(part)
            held += len(part[0])
        if parts:
            yield judged(parts)

    return places.repartition(group).sortWithinPartitions(group).mapInArrow(run, "key long, n long, log double")


def _most_common(places: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys and chances of the most frequent places, at most ``COMMON_PLACES``, in order of the keys."""
    step = F.floor(8 * F.log2("n"))
    least, room = None, COMMON_PLACES
    for row in sorted(places.groupBy(step.alias("step")).count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            break
        least = row.step
    table = places.where(step >= least if least is not None else F.lit(False)).select("key", "log").toArrow().sort_by("key")
    return table.column("key").to_numpy(), table.column("log").to_numpy()


def score(docs: DataFrame, counts: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of every row.

    Tokens are the words and one end per text. The base score adds up log10((c + 1) / (N + V + 1)) over
    them: c counts a token in the training texts, N all tokens there and V the different ones. The
    score is the byte model's log10 probability of the whole text. A null text is empty: only its end
    is scored. Without training texts every byte is equally likely.
    """
    words = counts.where("word").select("key", "n")
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = words.orderBy(F.desc("n"), "key").limit(COMMON_WORDS).toArrow().sort_by("key")
    places = counts.where("not word").select("key", "n", F.lit(True).alias("asked"))
    short = places.groupBy(F.col("key").bitwiseAND(F.lit((1 << 8 * (SENT + 1)) - 1)).alias("key")).agg(F.sum("n").alias("n")).toArrow()
    trie = levels(range(SENT + 1), short.column("key").to_numpy(), short.column("n").to_numpy(), [])
    frequent = _most_common(stored(_place_chances(places, trie), "place-chances"))
    model = docs.sparkSession.sparkContext.broadcast((*frequent, common.column("key").to_numpy(), common.column("n").to_numpy()))

    def listed(row: np.ndarray, values: np.ndarray, rows: int) -> pa.ListArray:
        return pa.ListArray.from_arrays(np.searchsorted(row, np.arange(rows + 1)).astype(np.int32), pa.array(values, pa.int64()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, chance, keys, numbers = model.value
        logs = np.log10(numbers + 1.0)
        for piece in pieces(batches, "text"):
            data, rows = text_bytes(piece.column("text"))
            tokens, firsts = _words(data, rows)
            tokens = np.insert(tokens, firsts[1:], END)
            row = np.repeat(np.arange(piece.num_rows), np.diff(firsts) + 1)
            at, known = _look_up(keys, tokens)
            symbols = _places(data, rows)
            place, sent = _look_up(sequences, symbols)
            text = np.repeat(np.arange(piece.num_rows), np.diff(rows))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": piece.column("doc_id"),
                    "n_tokens": pa.array(np.bincount(row, minlength=piece.num_rows), pa.int64()),
                    "n_known": pa.array(np.bincount(row[known], minlength=piece.num_rows), pa.int64()),
                    "base": pa.array(np.bincount(row[known], logs[at[known]], piece.num_rows), pa.float64()),
                    "sent": pa.array(np.bincount(text[sent], chance[place[sent]], piece.num_rows), pa.float64()),
                    "rare": listed(row[~known], tokens[~known], piece.num_rows),
                    "rare_places": listed(text[~sent], symbols[~sent], piece.num_rows),
                }
            )

    rows = docs.select(F.col(f"`{id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long, n_known long, base double, sent double, rare array<long>, rare_places array<long>"
    marked = stored(rows.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = marked.select("row", F.explode("rare").alias("key")).join(words, "key")
    rare = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_base"))
    asked = marked.select("row", F.explode("rare_places").alias("key")).groupBy("row", "key").agg(F.count("*").alias("times"))
    wanted = asked.select("key").distinct().select("key", F.lit(0).cast("long").alias("n"), F.lit(True).alias("asked"))
    found = _place_chances(places.withColumn("asked", F.lit(False)).unionByName(wanted), trie).select("key", "log")
    unsent = asked.join(found, "key").groupBy("row").agg(F.sum(F.col("times") * F.col("log")).alias("more_sent"))

    def plus(column: str, more: str) -> Column:
        return F.col(column) + F.coalesce(more, F.lit(0))

    base = plus("base", "more_base") - F.col("n_tokens") * F.log10(F.lit(float(total + kinds + 1)))
    rows = marked.join(rare, "row", "left").join(unsent, "row", "left")
    total = F.lit(total).cast("long").alias("train_tokens")
    return rows.select("doc_id", "n_tokens", plus("n_known", "more").alias("n_known"), total, base.alias("base_score"), plus("sent", "more_sent").alias("score"))
