"""Long passages that occur more than once, found by the hashes of what stands around shared anchors.

A byte belongs to a repeat if a string of ``LENGTH`` bytes over it also starts anywhere else. Such
strings are found as equal hashes; a string has an earlier match if its group has a smaller position.

Hashing every start would need many times the corpus, so starts are first told apart by anchors. Of
the ``CORE``-byte strings in every ``LENGTH`` bytes, the one with the least hash is an anchor; equal
strings have equal anchors. An anchor's surroundings are all bytes of the strings that hold its core.

* Surroundings that occur twice are repeats throughout, whatever their number.
* A core that occurs once is no part of a repeat.
* Only surroundings that differ around equal cores, at the ends of repeats, are sorted start by start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.tables import stored
from feedlens.llm.text import map_pieces, pieces, range_hashes, text_bytes

LENGTH = 400
#: Surroundings that one task sorts. Cores with more are counted by Spark instead.
SORTED = 10_000
_POSITION_BITS = np.uint64(28)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc, fill: int) -> np.ndarray:
    """``pick`` (minimum or maximum) of ``width`` values from each place on, in two passes over blocks."""
    blocks = -(-(len(values) + width) // width)
    padded = np.full(blocks * width, fill, np.uint64)
    padded[: len(values)] = values
    padded = padded.reshape(blocks, width)
    from_start = pick.accumulate(padded, axis=1).ravel()
    to_end = pick.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(to_end[: len(values)], from_start[width - 1 : width - 1 + len(values)])


def anchors(data: np.ndarray, rows: np.ndarray, length: int) -> np.ndarray:
    """Where anchors begin: each string of ``length`` bytes within a row holds at least one."""
    core = length // 2
    width = length - core + 1
    last = np.repeat(rows[1:] - 1, np.diff(rows))
    place = np.arange(len(data))
    rank = range_hashes(data, place, np.minimum(place + core, len(data))) >> _POSITION_BITS << _POSITION_BITS | place.astype(np.uint64)
    least = np.where(place + length <= last, _sliding(rank, width, np.minimum, np.iinfo(np.uint64).max), 0)
    # An anchor is the least of some string that holds it: the greatest of those strings' least ranks is its own.
    before = np.concatenate([np.zeros(width - 1, np.uint64), least])[: len(data)]
    return np.flatnonzero(_sliding(before, width, np.maximum, 0) == rank)


def _surroundings(data: np.ndarray, rows: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row of each anchor, and the first and last byte (exclusive) of the strings that hold its core."""
    row = np.searchsorted(rows, at, "right") - 1
    low = np.maximum(rows[row], at - (length - length // 2))
    return row, low, np.minimum(rows[row + 1] - 1, at + length)


def _find_anchors(length: int):
    def run(piece: pa.RecordBatch) -> pa.RecordBatch:
        data, rows = text_bytes(piece.column("text"), lower=False)
        at = anchors(data, rows, length)
        row, low, high = _surroundings(data, rows, at, length)
        around = range_hashes(data, low, high) ^ ((at - low).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        numbers = (range_hashes(data, at, at + length // 2).view(np.int64), around.view(np.int64))
        own = [piece.column(c).take(pa.array(row)) for c in ("doc_id", "text_key")]
        return pa.RecordBatch.from_arrays([*own, *(pa.array(x) for x in numbers), *(pa.array((x - rows[row]).astype(np.int32)) for x in (low, high))], ["doc_id", "text_key", "core", "around", "low", "high"])

    return map_pieces("text", run)


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the surroundings listed with each text."""
    for piece in pieces(batches, "text"):
        columns = {name: [] for name in ("core", "doc_id", "text_key", "low", "bytes")}
        for doc, key, text, places in zip(*(piece.column(c).to_pylist() for c in ("doc_id", "text_key", "text", "places"))):
            text = text.encode()
            for place in places:
                for name, value in zip(columns, (place["core"], doc, key, place["low"], text[place["low"] : place["high"]])):
                    columns[name].append(value)
        yield pa.RecordBatch.from_arrays([pa.array(v, piece.schema.field("doc_id").type if n == "doc_id" else pa.binary() if n == "bytes" else pa.int32() if n == "low" else pa.int64()) for n, v in columns.items()], list(columns))


def _starts(piece: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row of the piece and position in the text of every string of ``length`` bytes in the surroundings."""
    data, rows = text_bytes(piece.column("bytes"), lower=False)
    counts = np.maximum(np.diff(rows) - length, 0)
    row = np.repeat(np.arange(piece.num_rows), counts)
    step = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = rows[row] + step
    return range_hashes(data, start, start + length), row, piece.column("low").to_numpy()[row] + step


def _runs(text_key: np.ndarray, position: np.ndarray, length: int) -> pa.RecordBatch:
    """Join overlapping strings of one text to ranges."""
    order = np.lexsort((position, text_key))
    text_key, position = text_key[order], position[order]
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(text_key) != 0) | (np.diff(position) > length)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(order)) - 1 if len(order) else first
    return pa.RecordBatch.from_pydict({"text_key": pa.array(text_key[first], pa.int64()), "low": pa.array(position[first].astype(np.int32)), "high": pa.array((position[last] + length).astype(np.int32))})


def _sort_starts(length: int, keep_first: bool):
    """Ranges of strings that occur twice among the surroundings of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if b.num_rows]) else None
        if table is None:
            return
        # Positions follow the order of documents, so a smaller row is an earlier one.
        table = table.sort_by([("doc_id", "ascending"), ("text_key", "ascending"), ("low", "ascending")])
        keys = table.column("text_key").to_numpy()
        _, text = np.unique(keys, return_index=True)
        text = np.searchsorted(np.sort(text), np.arange(len(keys)), "right")
        found, seen = [], 0
        for piece in pieces(iter(table.to_batches()), "bytes"):
            hashes, row, position = _starts(piece, length)
            found.append((hashes, row + seen, position))
            seen += piece.num_rows
        hashes, row, position = (np.concatenate(x) for x in zip(*found))
        place = text[row].astype(np.int64) << 32 | position
        order = np.lexsort((place, hashes))
        hashes, place, row, position = hashes[order], place[order], row[order], position[order]
        edges = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.zeros(0, int)
        sizes = np.diff(np.append(edges, len(hashes)))
        first = np.repeat(place[edges], sizes)
        repeated = place != first
        if not keep_first:
            repeated |= np.repeat(place[np.append(edges[1:], len(hashes)) - 1] if len(edges) else place, sizes) != first
        yield _runs(keys[row[repeated]], position[repeated], length)

    return run


def _count_starts(surroundings: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """The same ranges, with one row per start, for cores that too many surroundings share."""

    def run(piece: pa.RecordBatch) -> pa.RecordBatch:
        hashes, row, position = _starts(piece, length)
        own = [piece.column(c).take(pa.array(row)) for c in ("doc_id", "text_key")]
        return pa.RecordBatch.from_arrays([*own, pa.array(position.astype(np.int32)), pa.array(hashes.view(np.int64))], ["doc_id", "text_key", "low", "string"])

    id_type = surroundings.schema["doc_id"].dataType.simpleString()
    starts = stored(surroundings.mapInArrow(map_pieces("bytes", run), f"doc_id {id_type}, text_key long, low int, string long"), "repeat-starts")
    place = F.struct("doc_id", "text_key", "low")
    ends = starts.groupBy("string").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    found = starts.join(ends, "string")
    return (found.where(place != F.col("first")) if keep_first else found).select("text_key", "low", (F.col("low") + length).alias("high"))


def repeated_ranges(docs: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """``text_key``, ``low`` and ``high`` of byte ranges that repeats cover; ranges may overlap.

    ``docs`` has ``doc_id``, ``text_key`` and ``text``.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = docs.where(F.octet_length("text") >= length).mapInArrow(_find_anchors(length), f"doc_id {id_type}, text_key long, core long, around long, low int, high int")
    found = stored(found, "repeat-anchors")
    place = F.struct("doc_id", "text_key", "low", "high")
    kinds = stored(found.groupBy("core", "around").agg(F.count("*").alias("n"), F.min(place).alias("first")), "repeat-surroundings")
    often = kinds.where("n > 1").select("core", "around", "first")
    whole = found.join(often, ["core", "around"])
    whole = (whole.where(place != F.col("first")) if keep_first else whole).select("text_key", "low", "high")
    varied = kinds.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1")
    unsure = kinds.join(varied, "core").select("core", "kinds", "first.*")
    places = unsure.groupBy("text_key").agg(F.collect_list(F.struct("core", "low", "high")).alias("places"))
    around = docs.join(places, "text_key").select("doc_id", "text_key", "text", "places")
    around = stored(around.mapInArrow(_cut_out, f"core long, doc_id {id_type}, text_key long, low int, bytes binary"), "repeat-bytes")
    crowded = unsure.where(F.col("kinds") > SORTED).select("core").distinct()
    tasks = around.count() // SORTED + 1
    ends = around.join(crowded, "core", "left_anti").repartition(tasks, "core").mapInArrow(_sort_starts(length, keep_first), "text_key long, low int, high int")
    return whole.unionByName(ends).unionByName(_count_starts(around.join(crowded, "core", "left_semi"), length, keep_first))


def cut_repeats(docs: DataFrame, length: int = LENGTH, keep_first: bool = True, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``kept`` (the bytes that remain) and ``removed`` (alternating starts and ends, in bytes).

    With ``keep_first``, the first of equal strings stays, by id and then by position; otherwise all
    copies go. Strings are judged on the input and never reach over two texts. A null text is empty.
    Rows equal in id and text repeat each other, and share one fate.
    """
    rows = docs.select(F.col(f"`{id}`").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    rows = rows.withColumn("text_key", F.xxhash64("doc_id", "text"))
    ranges = repeated_ranges(rows, length, keep_first).groupBy("text_key").agg(F.collect_set(F.struct("low", "high")).alias("ranges"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            kept, removed = [], []
            for value, found in zip(piece.column("text").to_pylist(), piece.column("ranges").to_pylist()):
                spans = []
                for low, high in sorted((r["low"], r["high"]) for r in found or []):
                    if spans and low <= spans[-1]:
                        spans[-1] = max(spans[-1], high)
                    else:
                        spans += [low, high]
                value = value.encode()
                kept.append(b"".join(value[a:b] for a, b in zip([0, *spans[1::2]], [*spans[::2], len(value)])))
                removed.append(spans)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(kept, pa.binary()), pa.array(removed, pa.list_(pa.int32()))], ["doc_id", "kept", "removed"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.join(ranges, "text_key", "left").select("doc_id", "text", "ranges").mapInArrow(run, f"doc_id {id_type}, kept binary, removed array<int>")
