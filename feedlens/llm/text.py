"""Arrow text columns as byte arrays, cut into words with array operations.

The helpers work on whole texts: a column is cut into pieces of whole rows, so memory follows the
piece size or the longest single text, never the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Lower-cases A-Z and leaves every other byte alone.
LOWER_BYTES = bytes.maketrans(UPPER.encode(), UPPER.lower().encode())
#: True for bytes that belong to a word: all but blank, tab, line feeds and carriage return.
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes of text taken at once.
PIECE_BYTES = 2 << 20

_MULTIPLIER = 0x9E3779B97F4A7C55
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def word_count(text: Column) -> Column:
    """Number of blank-separated words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def pieces(batches: Iterator[pa.RecordBatch], text: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of whole rows with about ``size`` bytes of text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for low, high in zip(cuts, cuts[1:]):
            yield batch.slice(low, high - low)


def text_bytes(column: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A text column as bytes, A-Z lower-cased if asked, with a line feed after each row; null is empty.

    Also returns where each row begins, and the end of the last (one more entry than rows).
    """
    texts = [b"" if x is None else x for x in column.cast(pa.binary()).to_pylist()]
    joined = b"\n".join([*texts, b""])
    return np.frombuffer(joined.translate(LOWER_BYTES) if lower else joined, np.uint8), np.cumsum([0, *(len(x) + 1 for x in texts)], dtype=np.int64)


def word_bounds(data: np.ndarray, rows: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the first word of each row (one more entry than rows).

    ``in_word`` says which bytes belong to words; a line feed must not.
    """
    edges = np.flatnonzero(np.diff(in_word[data], prepend=False))
    starts, ends = edges[::2], edges[1::2]
    return starts, ends, np.searchsorted(starts, rows)


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        steps = np.full(1 << bits, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return of(_MULTIPLIER), of(_INVERSE)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, from one running sum; equal bytes hash alike anywhere."""
    up, down = _powers(max(16, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    found = (sums[ends] - sums[starts]) * down[starts]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(32))


def map_pieces(text: str, make: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable:
    """A ``mapInArrow`` function that applies ``make`` to each piece of rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text):
            yield make(piece)

    return run
