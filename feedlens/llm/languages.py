"""Language identification word by word, with a linear-chain conditional random field.

Words are runs of letters; a line is a chain. A word's features are its byte trigrams with marks at
its ends, its first and last three bytes, and the word itself, which acts as a lexicon. Each feature
has a weight per language and each pair of languages a weight for one following the other, so a line
may change language midway. Forward and backward passes give every word's chance of each language,
and a text gets the language with most letters.

The passes run over all lines of a piece of the table at once, one word of each line per step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from feedlens.llm.tables import free_name
from feedlens.llm.text import pieces, range_hashes, text_bytes, word_bounds

UNKNOWN = "und"
#: Texts of each language that the model learns from, and the longest of them in characters.
TEXTS_PER_LANGUAGE = 150
LONG_TEXT = 10_000
FEATURES = 1 << 16
STEPS = 30

IN_LETTERS = np.zeros(256, bool)
IN_LETTERS[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = True


@dataclass
class Words:
    """The words of a run of texts: features, letters, and where texts and lines begin."""

    trigrams: np.ndarray
    trigram_starts: np.ndarray
    others: np.ndarray
    letters: np.ndarray
    row: np.ndarray
    chains: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Words:
        data, rows = text_bytes(column)
        starts, ends, firsts = word_bounds(data, rows, IN_LETTERS)
        letters = np.where(IN_LETTERS[data], data, 0).astype(np.uint32)
        padded = np.concatenate([[0], letters, [0]]).astype(np.uint32)
        codes = (padded[:-2] << 16) | (padded[1:-1] << 8) | padded[2:]
        # One trigram around each letter: those between words have no letter in the middle.
        codes = codes[letters > 0]
        codes = ((codes * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64)
        sizes = ends - starts
        marks = [range_hashes(data, starts, np.minimum(starts + 3, ends)), range_hashes(data, np.maximum(ends - 3, starts), ends), range_hashes(data, starts, ends)]
        others = np.array([((m + np.uint64(i)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48) for i, m in enumerate(marks)]).astype(np.int64)
        lines = np.unique(np.searchsorted(starts, np.flatnonzero(data == 0x0A)))
        chains = np.unique(np.concatenate([[0], lines]))
        return cls(codes, np.cumsum(sizes) - sizes, others, sizes, np.repeat(np.arange(len(firsts) - 1), np.diff(firsts)), chains[chains < len(starts)])

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """The weight sums of every word, one column per language."""
        out = np.empty((len(self.letters), len(weights)))
        for k, own in enumerate(weights):
            out[:, k] = np.add.reduceat(own[self.trigrams], self.trigram_starts) + own[self.others].sum(axis=0)
        return out


def _steps(chains: np.ndarray, n: int) -> Iterator[np.ndarray]:
    """The words at place 0, 1, 2 ... of all chains that reach so far, longest chain first."""
    sizes = np.diff(np.append(chains, n))
    order = np.argsort(-sizes, kind="stable")
    starts, reach = chains[order], np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")
    for step, alive in enumerate(reach):
        yield starts[:alive] + step


def posteriors(scores: np.ndarray, transitions: np.ndarray, chains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every word's chance of each language, and the expected number of each transition."""
    local = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf)) if len(scores) else scores
    follow = np.exp(transitions)
    steps = list(_steps(chains, len(scores)))
    forward, moves = np.empty_like(local), np.zeros_like(follow)
    for i, at in enumerate(steps):
        now = local[at] if i == 0 else (forward[at - 1] @ follow) * local[at]
        forward[at] = now / now.sum(axis=1, keepdims=True)
    backward = np.ones_like(local)
    for at in reversed(steps[1:]):
        ahead = local[at] * backward[at]
        before = ahead @ follow.T
        # Chances of the pair of languages at this word and the one before.
        scale = 1 / np.einsum("ij,ij->i", forward[at - 1], before)
        moves += follow * ((forward[at - 1] * scale[:, None]).T @ ahead)
        backward[at - 1] = before / before.sum(axis=1, keepdims=True)
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True), moves


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def fit(texts: list[str], languages: list[str], seed: int = 0) -> Model:
    """Learn from texts of one language each.

    Lines are shuffled and half of them joined to the next, so that chains change language and the
    transitions can be learned. Gradient steps use each weight's own rate.
    """
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    lines = [(line, names.index(lang)) for text, lang in zip(texts, languages) for line in text.split("\n") if line.strip()]
    lines = [lines[i] for i in rng.permutation(len(lines))]
    words = Words.of(pa.array([line for line, _ in lines], pa.string()))
    label = np.array([lang for _, lang in lines], int)[words.row]
    starts = words.chains
    chains = np.append(starts[:1], starts[1:][rng.random(max(0, len(starts) - 1)) < 0.5])
    model = Model(names, np.zeros((len(names), FEATURES)), np.zeros((len(names), len(names))))
    if not len(label):
        return model
    joined = np.ones(len(label), bool)
    joined[chains] = False
    seen = np.zeros_like(model.transitions)
    np.add.at(seen, (label[np.flatnonzero(joined) - 1], label[joined]), 1)
    own = np.repeat(np.arange(len(label)), words.letters)
    squares = [np.full_like(model.weights, 1e-8), np.full_like(model.transitions, 1e-8)]
    for _ in range(STEPS):
        chance, moves = posteriors(words.scores(model.weights), model.transitions, chains)
        missing = (label[:, None] == np.arange(len(names))) - chance
        gradient = np.array([np.bincount(words.trigrams, m[own], FEATURES) + sum(np.bincount(o, m, FEATURES) for o in words.others) for m in missing.T])
        for value, slope, square in zip((model.weights, model.transitions), (gradient / len(label) - 1e-6 * model.weights, (seen - moves) / len(label)), squares):
            square += slope**2
            value += 0.3 * slope / np.sqrt(square)
    return model


def labelled_sample(docs: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """Up to ``TEXTS_PER_LANGUAGE`` different whole texts of each language, chosen by hash.

    Texts above ``LONG_TEXT`` characters are taken only where a language has too few others.
    """
    rows = docs.select(F.col(f"`{text}`").alias("text"), F.col(f"`{language}`").cast("string").alias("language"))
    rows = rows.where(F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}")).withColumn("key", F.xxhash64("text"))
    keys = rows.select("language", "key", (F.length("text") > LONG_TEXT).alias("long")).distinct()
    # The first of a language are among the first of its parts, so no task ranks a whole language.
    keys = keys.withColumn("part", F.col("key") % 64)
    for group in (["language", "part"], ["language"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("long", "key"))
        keys = keys.withColumn("place", place).where(F.col("place") <= TEXTS_PER_LANGUAGE)
    # A few texts per language, each of which the model holds weights for: small enough to send to every task.
    chosen = F.broadcast(keys.select("language", "key"))
    return rows.join(chosen, ["language", "key"]).groupBy("language", "key").agg(F.min("text").alias("text")).select("text", "language")


def train(docs: DataFrame, text: str = "text", language: str = "lang") -> Model:
    """Learn from a bounded sample of the rows whose language is known."""
    rows = sorted(map(tuple, labelled_sample(docs, text, language).collect()))
    return fit([r[0] for r in rows], [r[1] for r in rows])


def word_languages(text: str, model: Model) -> list[tuple[str, str]]:
    """The words of one text, A-Z lower-cased, with the likeliest language of each."""
    column = pa.array([text], pa.string())
    data, rows = text_bytes(column)
    starts, ends, _ = word_bounds(data, rows, IN_LETTERS)
    words = Words.of(column)
    chance, _ = posteriors(words.scores(model.weights), model.transitions, words.chains)
    return [(bytes(data[a:b]).decode(), model.languages[k]) for a, b, k in zip(starts, ends, chance.argmax(axis=1))]


def identify(docs: DataFrame, model: Model, text: str = "text", prefix: str = "") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row (with ``prefix`` before their names).

    The score is the language's share of the letters, from 0 to 1. A text that is null or has no letter
    is ``und`` with score 0, and so is every text if the model knows no language. Columns that bear
    one of the added names are replaced.
    """
    added = [prefix + "lang_pred", prefix + "score"]
    kept = docs.drop(*added)
    judged = F.coalesce(F.col(f"`{text}`").rlike(r"\p{L}"), F.lit(False))
    flag = free_name(kept, "has_letter")
    names_out = [*kept.columns, *added]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(columns: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        weights = model.weights.astype(np.float32)
        for piece in pieces(columns, text):
            n, k = piece.num_rows, len(model.languages)
            mass = np.zeros((n, max(1, k)))
            words = Words.of(piece.column(text))
            if k and len(words.letters):
                chance, _ = posteriors(words.scores(weights), model.transitions, words.chains)
                mass = np.array([np.bincount(words.row, c * words.letters, n) for c in chance.T]).T
            total, best = mass.sum(axis=1), mass.argmax(axis=1)
            sure = piece.column(flag).to_numpy(zero_copy_only=False) & (total > 0)
            names = [model.languages[b] if s else UNKNOWN for b, s in zip(best, sure)]
            share = np.where(sure, np.minimum(1, mass.max(axis=1) / np.where(total > 0, total, 1)), 0.0)
            columns = [c for name, c in zip(piece.schema.names, piece.columns) if name != flag]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(names, pa.string()), pa.array(share)], names_out)

    schema = StructType([*kept.schema.fields, StructField(added[0], StringType()), StructField(added[1], DoubleType())])
    return kept.withColumn(flag, judged).mapInArrow(run, schema)
