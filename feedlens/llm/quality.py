"""Text quality by a generalised additive model with pairwise interactions.

A text is described by a few measures: how long it and its words and lines are, what kinds of characters
it has, and how much it repeats itself. Each measure is cut into bins and gets a table with one number
per bin; the pairs of measures that explain most of what is left get a table of bin pairs. The score is
the logistic function of the sum of all entries a text falls in, so every table can be read by itself.

Tables are learned by boosting: in turn, each gets a small step towards the labels, shaped by a tree of at
most four leaves over its bins. Training uses a bounded sample of labelled texts; scoring is a sum of look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.text import NOT_BLANK, map_pieces, range_hashes, text_bytes, word_bounds

#: Labelled texts to learn from, at most.
SAMPLE = 50_000
#: Bins of a measure by itself, and in a pair.
BINS, PAIR_BINS = 64, 12
PAIRS = 8
ROUNDS, PAIR_ROUNDS, RATE = 150, 50, 0.15
#: Added to the weight of every leaf, so that few texts move it little.
PRIOR = 3.0

_CODES = np.arange(256)
_LETTER = np.isin(_CODES, [*range(65, 91), *range(97, 123), *range(128, 256)])
#: Kinds of bytes whose share is measured. Bytes of other scripts count as letters.
KINDS = {
    "letters": _LETTER,
    "capitals": np.isin(_CODES, [*range(65, 91)]),
    "digits": np.isin(_CODES, [*b"0123456789"]),
    "sentence_marks": np.isin(_CODES, [*b".,;:'\"-()"]),
    "shouting": np.isin(_CODES, [*b"!?"]),
    "symbols": np.isin(_CODES, [*b"#$%&*+/<=>@[\\]^_`{|}~"]),
}
MEASURES = ["words", "word_length", "line_words", *KINDS, "distinct_words", "top_word", "word_pairs_repeated", "distinct_lines"]


def _variety(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, row: np.ndarray, rows: int) -> tuple[np.ndarray, ...]:
    """Per row, the different pieces, the occurrences of the most frequent one, and those equal to the one before."""
    codes = range_hashes(data, starts, ends) ^ (row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first, n = np.unique(codes, return_index=True, return_counts=True)
    most = np.zeros(rows, np.int64)
    np.maximum.at(most, row[first], n)
    again = row[1:][codes[1:] == codes[:-1]]
    return np.bincount(row[first], minlength=rows), most, np.bincount(again, minlength=rows)


def measure(texts: pa.Array) -> np.ndarray:
    """The measures of some texts, one row each; a null or empty text has zeros."""
    data, at = text_bytes(texts, lower=False)
    rows = len(texts)
    starts, ends, first = word_bounds(data, at, NOT_BLANK)
    words = np.diff(first)
    of = np.repeat(np.arange(rows), words)
    in_line = _CODES != 0x0A
    line_starts, line_ends, first_line = word_bounds(data, at, in_line)
    lines = np.diff(first_line)
    line_of = np.repeat(np.arange(rows), lines)
    size = np.bincount(of, ends - starts, rows)
    distinct, most, again = _variety(data, starts, ends, of, rows)
    distinct_lines, _, _ = _variety(data, line_starts, line_ends, line_of, rows)
    some, some_lines, some_bytes = np.maximum(words, 1), np.maximum(lines, 1), np.maximum(size, 1)
    shares = [np.add.reduceat(kind[data], at[:-1], dtype=np.int64) / some_bytes for kind in KINDS.values()]
    return np.column_stack([np.log2(1 + words), size / some, words / some_lines, *shares, distinct / some, most / some, again / some, distinct_lines / some_lines]).astype(np.float32)


def describe(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``measures`` (in the order of ``MEASURES``) of every row, from its whole text."""

    def of(piece: pa.RecordBatch) -> pa.RecordBatch:
        found = measure(piece.column("text"))
        spans = pa.array(np.arange(len(found) + 1, dtype=np.int32) * len(MEASURES))
        return pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.ListArray.from_arrays(spans, pa.array(found.ravel()))], ["doc_id", "measures"])

    rows = docs.select(F.col(f"`{id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(map_pieces("text", of), f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, measures array<float>")


@dataclass
class Model:
    """Bin edges per measure, and what each bin, or pair of bins, adds to the score."""

    start: float
    edges: list[np.ndarray]
    pair_edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, measures: np.ndarray) -> np.ndarray:
        """The probability of a good text, for rows of measures."""
        total = np.full(len(measures), self.start)
        for table, bins in zip(self.tables, _bins(measures, self.edges)):
            total += table[bins]
        coarse = _bins(measures, self.pair_edges)
        for (one, other), table in self.pairs.items():
            total += table[coarse[one], coarse[other]]
        return 1 / (1 + np.exp(-total))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, bins) / bins)) if len(values) else values


def _bins(measures: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [np.searchsorted(edge, column, side="right") for edge, column in zip(edges, measures.T)]


def _cut(pull: np.ndarray, weight: np.ndarray) -> int:
    """Where to cut a row of bins in two so that the sides differ most; 0 if nowhere."""
    left, left_weight = np.cumsum(pull), np.cumsum(weight) + PRIOR
    gain = left**2 / left_weight + (left[-1] - left) ** 2 / (left_weight[-1] - left_weight + 2 * PRIOR)
    best = int(np.argmax(gain[:-1])) if len(gain) > 1 else -1
    return best + 1 if best >= 0 and gain[best] > gain[-1] else 0


def _step(pull: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A tree over a row of bins: the step that each bin takes."""
    cut = _cut(pull, weight) if depth else 0
    if not cut:
        return np.full(len(pull), pull.sum() / (weight.sum() + PRIOR))
    return np.concatenate([_step(pull[:cut], weight[:cut], depth - 1), _step(pull[cut:], weight[cut:], depth - 1)])


def _pair_step(pull: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree over a grid of bins: a cut along one side, then one along the other on each half."""
    found = []
    for turn in (np.asarray, np.transpose):
        p, w = turn(pull), turn(weight)
        cut = _cut(p.sum(1), w.sum(1))
        halves = [np.tile(_step(p[part].sum(0), w[part].sum(0), 1), (len(p[part]), 1)) for part in (slice(cut), slice(cut, None))]
        found.append(turn(np.concatenate(halves)))
    return max(found, key=lambda step: _gain(step, pull, weight))


def _gain(step: np.ndarray, pull: np.ndarray, weight: np.ndarray) -> float:
    return float((step * pull - step**2 * weight / 2).sum())


def fit(measures: np.ndarray, good: np.ndarray) -> Model:
    """Learn a model from rows of measures and their labels (true or false)."""
    rate = (good.sum() + 1) / (len(good) + 2)
    edges, coarse_edges = ([_edges(column, bins) for column in measures.T] for bins in (BINS, PAIR_BINS))
    model = Model(float(np.log(rate / (1 - rate))), edges, coarse_edges, [np.zeros(len(e) + 1) for e in edges], {})
    if not len(good):
        return model
    total = np.full(len(good), model.start)

    def sums(at: np.ndarray, shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        """How far the texts of each bin are from their labels, and how much they can move."""
        chance = 1 / (1 + np.exp(-total))
        cells = int(np.prod(shape))
        return np.bincount(at, good - chance, cells).reshape(shape), np.bincount(at, chance * (1 - chance), cells).reshape(shape)

    bins = _bins(measures, edges)
    for _ in range(ROUNDS):
        for table, at in zip(model.tables, bins):
            step = RATE * _step(*sums(at, table.shape))
            table += step
            total += step[at]

    coarse = _bins(measures, coarse_edges)
    sizes = [len(e) + 1 for e in coarse_edges]
    cells = {(a, b): (coarse[a] * sizes[b] + coarse[b], (sizes[a], sizes[b])) for a, b in combinations(range(len(sizes)), 2)}
    left = {pair: sums(*where) for pair, where in cells.items()}
    chosen = sorted(cells, key=lambda pair: -_gain(_pair_step(*left[pair]), *left[pair]))[:PAIRS]
    model.pairs = {pair: np.zeros(cells[pair][1]) for pair in chosen}
    for _ in range(PAIR_ROUNDS):
        for pair, table in model.pairs.items():
            at, shape = cells[pair]
            step = RATE * _pair_step(*sums(at, shape))
            table += step
            total += step.ravel()[at]
    return model


def train(labelled: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from ``measures`` and ``quality`` (1 is good); rows without a label are left out.

    Takes ``sample`` rows at most, chosen by a hash of their measures. Texts that measure alike and have the same
    label count once, so copies can't fill the sample. Without any labelled row every text gets 0.5.
    """
    rows = labelled.where("quality is not null and measures is not null").select("measures", (F.col("quality") > 0).alias("good")).distinct()
    rows = rows.orderBy(F.xxhash64("measures"), "good").limit(sample).toArrow()
    measures = rows.column("measures").combine_chunks()
    flat = measures.flatten().to_numpy(zero_copy_only=False) if len(rows) else np.zeros(0, np.float32)
    return fit(flat.reshape(-1, len(MEASURES)), np.array(rows.column("good").to_pylist(), bool))


def score(described: DataFrame, model: Model) -> DataFrame:
    """Adds ``score``, from 0 to 1: how likely each text is a good one. Takes what ``describe`` returns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measures = batch.column("measures").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(measures))], [*batch.schema.names, "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in described.schema)
    return described.mapInArrow(run, f"{schema}, score double")
