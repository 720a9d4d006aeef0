"""Test passages inside training texts, found with a positional inverted index.

The index is split by document: each piece of the training table lists, for every term of the tests,
the positions where it stands. A test passage is a window of ``WINDOW`` consecutive words. Its terms'
lists are shifted by their place in the window and intersected from the rarest term on, so common
words are only looked up where all rarer ones already fit. What is left are the exact phrases. A
proximity match is weaker: the window's three longest words stand, in any order, less than ``WINDOW``
words from the rarest of them.

Tests are read in blocks of ``BLOCK_WORDS`` words, each broadcast in turn, so memory does not follow
their number; training texts are never shuffled. Words are lower-cased runs of digits, letters and
non-ASCII characters, compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.text import pieces, range_hashes, text_bytes, word_bounds

WINDOW = 13
BLOCK_WORDS = 200_000
#: Positions looked up at once.
LOOKUPS = 1 << 19

IN_WORD = np.zeros(256, bool)
IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and length of every word of a text column, and the first word of each row (one more entry than rows)."""
    data, rows = text_bytes(column)
    starts, ends, firsts = word_bounds(data, rows, IN_WORD)
    return range_hashes(data, starts, ends), ends - starts, firsts


class Passages:
    """The windows of a block of tests, as places in the block's sorted vocabulary."""

    def __init__(self, names: list[str], texts: list[str], window: int):
        words, letters, firsts = terms(pa.array(texts, pa.string()))
        self.names, self.window = np.array(names, object), window
        self.vocabulary, places = np.unique(words, return_inverse=True)
        sizes = np.diff(firsts)
        starts = [np.arange(first, first + max(1, size - window + 1)) for first, size in zip(firsts, sizes) if size]
        starts = np.concatenate(starts) if starts else np.zeros(0, np.int64)
        self.item = np.searchsorted(firsts, starts, "right") - 1
        self.length = np.minimum(window, sizes[self.item]) if len(starts) else starts
        steps = np.arange(window)
        at = np.minimum(starts[:, None] + steps, len(words) - 1)
        inside = steps < self.length[:, None]
        self.terms = np.where(inside, places[at], -1) if len(words) else np.zeros((0, window), int)
        longest = np.argsort(np.where(inside, -letters[at], 1), axis=1, kind="stable")[:, :3] if len(words) else np.zeros((0, 3), int)
        few = np.column_stack([self.item, np.sort(np.take_along_axis(self.terms, longest, axis=1), axis=1)])
        few = np.unique(few, axis=0)
        self.near_item, self.near_terms = few[:, 0], few[:, 1:]


class Index:
    """Where each vocabulary term stands in a run of training texts."""

    def __init__(self, words: np.ndarray, firsts: np.ndarray, vocabulary: np.ndarray):
        term = np.searchsorted(vocabulary, words)
        known = np.flatnonzero(vocabulary[np.minimum(term, len(vocabulary) - 1)] == words)
        self.span = len(words) + 1
        self.postings = np.sort(term[known] * self.span + known)
        self.bounds = np.searchsorted(self.postings, np.arange(len(vocabulary) + 1) * self.span)
        self.row = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
        self.firsts = firsts

    def stands(self, term: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether each term stands anywhere from ``low`` to ``high``."""
        at = np.searchsorted(self.postings, term * self.span + low)
        return np.append(self.postings, np.iinfo(np.int64).max)[at] <= term * self.span + high


def _rarest(index: Index, terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Every place of the rarest term of each row of ``terms`` (-1 fills up short rows).

    Yields runs of (row of ``terms``, its columns from the rarest on, position). Rows with a term that
    stands nowhere are left out.
    """
    counts = np.append(np.diff(index.bounds), np.iinfo(np.int64).max)[terms]
    alive = np.flatnonzero(counts.min(axis=1, initial=np.iinfo(np.int64).max) > 0)
    by_rarity = np.argsort(counts[alive], axis=1, kind="stable")
    sizes = np.take_along_axis(counts[alive], by_rarity[:, :1], axis=1)[:, 0]
    for part in np.split(np.arange(len(alive)), np.flatnonzero(np.diff(np.cumsum(sizes) // LOOKUPS)) + 1):
        which = np.repeat(part, sizes[part])
        rank = np.arange(len(which)) - np.repeat(np.cumsum(sizes[part]) - sizes[part], sizes[part])
        term = terms[alive[which], by_rarity[which, 0]]
        yield alive[which], by_rarity[which], index.postings[index.bounds[term] + rank] - term * index.span


def phrases(index: Index, passages: Passages) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of exact matches: window and first word."""
    for window, order, position in _rarest(index, passages.terms):
        row, start = index.row[position], position - order[:, 0]
        left = np.flatnonzero((start >= index.firsts[row]) & (start + passages.length[window] <= index.firsts[row + 1]))
        for i in range(1, passages.window):
            term, place = passages.terms[window[left], order[left, i]], start[left] + order[left, i]
            left = left[(term < 0) | index.stands(np.maximum(term, 0), place, place)]
        yield window[left], start[left]


def neighbours(index: Index, passages: Passages) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of proximity matches: item and row of the text."""
    for few, order, position in _rarest(index, passages.near_terms):
        row = index.row[position]
        low = np.maximum(index.firsts[row], position - passages.window + 1)
        high = np.minimum(index.firsts[row + 1] - 1, position + passages.window - 1)
        near = np.ones(len(few), bool)
        for i in range(1, passages.near_terms.shape[1]):
            term = passages.near_terms[few, order[:, i]]
            near &= (term < 0) | index.stands(np.maximum(term, 0), low, high)
        yield passages.near_item[few[near]], row[near]


def _match_block(broadcast, window: int, keep_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = Passages(*broadcast.value, window)
        for piece in pieces(batches, "text"):
            words, _, firsts = terms(piece.column("text"))
            hit = np.zeros(len(words) + 1, np.int64)
            exact, near = set(), set()
            if len(passages.vocabulary) and len(words):
                index = Index(words, firsts, passages.vocabulary)
                for window_found, start in phrases(index, passages):
                    np.add.at(hit, start, 1)
                    np.add.at(hit, start + passages.length[window_found], -1)
                    exact.update(zip(index.row[start].tolist(), passages.item[window_found].tolist()))
                for item, row in neighbours(index, passages):
                    near.update(zip(row.tolist(), item.tolist()))
            covered = np.cumsum(hit)[:-1] > 0
            out = []
            for i, before in enumerate(piece.select(["hits", "items", "near_items"]).to_pylist()):
                own = covered[firsts[i] : firsts[i + 1]].copy()
                for low, high in zip(before["hits"][::2], before["hits"][1::2]):
                    own[low:high] = True
                out.append(np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]))).tolist())
            names = []
            for pairs, column in ((exact, "items"), (near, "near_items")):
                lists = [set(x) for x in piece.column(column).to_pylist()]
                for row, item in pairs:
                    if passages.names[item] is not None:
                        lists[row].add(passages.names[item])
                names.append([sorted(x) for x in lists])
            columns = {"doc_id": piece.column("doc_id"), "n_words": pa.array(np.diff(firsts), pa.int64()), "hits": pa.array(out, pa.list_(pa.int32()))}
            columns |= {"items": pa.array(names[0], pa.list_(pa.string())), "near_items": pa.array(names[1], pa.list_(pa.string()))}
            if keep_text:
                columns["text"] = piece.column("text")
            yield pa.RecordBatch.from_pydict(columns)

    return run


def _blocks(tests: DataFrame, id: str, text: str) -> Iterator[tuple[list[str], list[str]]]:
    rows = tests.where(F.col(f"`{text}`").isNotNull()).select(F.col(f"`{id}`").cast("string"), F.col(f"`{text}`")).toLocalIterator()
    names, texts, size = [], [], 0
    for name, value in rows:
        names.append(name)
        texts.append(value)
        size += len(value) // 4
        if size >= BLOCK_WORDS:
            yield names, texts
            names, texts, size = [], [], 0
    yield names, texts


def find_passages(docs: DataFrame, tests: DataFrame, window: int = WINDOW, id: str = "doc_id", text: str = "text", test_id: str = "item_id", test_text: str = "text") -> DataFrame:
    """For every row: ``doc_id``, ``n_words``, ``hits``, ``items`` and ``near_items``.

    ``hits`` lists the words inside any occurrence of a test window, as alternating starts and ends;
    ``items`` the ids of tests with an exact match, ``near_items`` those with at least a proximity
    match. A test of fewer words than the window is one window. Tests without an id
    add to ``hits`` only, tests without words match nothing, and a null text has no words.
    """
    context = docs.sparkSession.sparkContext
    blocks = [context.broadcast(block) for block in _blocks(tests, test_id, test_text)]
    rows = docs.select(F.col(f"`{id}`").alias("doc_id"), F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"), F.array().cast("array<string>").alias("near_items"), F.col(f"`{text}`").alias("text"))
    for i, block in enumerate(blocks, 1):
        rows = rows.mapInArrow(_match_block(block, window, i < len(blocks)), (rows if i < len(blocks) else rows.drop("text")).schema)
    return rows


def n_hit():
    """How many words ``hits`` covers."""
    return F.expr("aggregate(hits, 0L, (sum, x) -> x - sum)")


def contaminated():
    """Whether test passages cover at least a twentieth of a text."""
    return (n_hit() > 0) & (20 * n_hit() >= F.col("n_words"))
