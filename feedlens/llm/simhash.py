"""Near-duplicate texts by SimHash: fingerprints, the links between them, and their groups.

A text's words are the runs between blanks, A-Z lower-cased; its shingles are runs of ``shingle``
words. Bit by bit, the fingerprint holds what more than half of the shingles' hashes hold. Two texts
link when their fingerprints differ in at most ``max_distance`` (up to 3) of 64 bits.

Links are found by counting bits per segment. A fingerprint becomes a point with 32 coordinates, the
set bits of each two-bit segment. The Manhattan distance of two points never exceeds the distance in
bits, so points of linked texts lie at most 3 apart, and at most 1 apart in one half of the
coordinates. Each half is a grid with unit cells: a point meets those in its own cell and in the
cells one step away, and the bits then settle each meeting.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.tables import free_name, stored
from feedlens.llm.text import map_pieces
from feedlens.operators.graph import components

SEED = 42
#: Shingles whose bits are counted at once.
BLOCK = 1 << 15


def text_fingerprint(text: bytes | None, shingle: int) -> int:
    """The fingerprint of one text, as a signed 64-bit number; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        block = hashes[at : at + BLOCK].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row; a null text counts as empty."""

    def of(piece: pa.RecordBatch) -> pa.RecordBatch:
        texts = piece.column("text").cast(pa.binary()).to_pylist()
        found = pa.array((text_fingerprint(x, shingle) for x in texts), pa.int64())
        return pa.RecordBatch.from_arrays([piece.column("doc_id"), found], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(f"`{id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(map_pieces("text", of), f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _segment_counts(bits: Column) -> Column:
    """The set bits of each two-bit segment of 32 bits, side by side as base-4 digits."""
    odd = F.lit(0x55555555)
    return bits.bitwiseAND(odd) + F.shiftrightunsigned(bits, 1).bitwiseAND(odd)


def links(points: DataFrame, max_distance: int = 3) -> DataFrame:
    """Pairs of different fingerprints at most ``max_distance`` bits apart, by their ids.

    ``points`` has one row per fingerprint: ``fingerprint`` and ``id``. A pair may come twice.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be 0 to 3: the grid search looks one step around each half")
    halves = F.array(F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("fingerprint", 32))
    homes = points.select("fingerprint", "id", F.posexplode(halves).alias("half", "bits"))
    homes = homes.withColumn("cell", _segment_counts(F.col("bits")))

    def steps(at: Column) -> Column:
        unit = F.expr("shiftleft(1L, 2 * step)")
        digit = F.expr("shiftright(cell, 2 * step) & 3")
        return F.filter(F.array(F.when(digit > 0, F.col("cell") - unit), F.when(digit < 2, F.col("cell") + unit)), lambda x: x.isNotNull())

    # A step changes the sum of the counts by one, so only points with an even sum need to look around.
    around = homes.where(F.bit_count("bits") % 2 == 0).withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(15))))
    around = around.select("fingerprint", "id", "half", F.explode(steps(F.col("cell"))).alias("cell"), F.lit(False).alias("own"))
    probes = homes.select("fingerprint", "id", "half", "cell", F.lit(True).alias("own")).unionByName(around)
    near = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_distance
    once = ~F.col("b.own") | (F.col("a.fingerprint") < F.col("b.fingerprint"))
    same_cell = (F.col("a.half") == F.col("b.half")) & (F.col("a.cell") == F.col("b.cell"))
    return homes.alias("a").join(probes.alias("b"), same_cell & near & once).select(F.col("a.id").alias("one"), F.col("b.id").alias("other"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 3, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's id, fingerprint and group: the smallest id that links reach, its own included.

    Equal fingerprints are one point, so copies cost nothing beyond their fingerprint. Rows that
    share an id count as one document. Rows without an id are kept and grouped by their fingerprint,
    but link nothing by themselves. Empty and null texts have fingerprint 0 and link like any other.
    """
    marked = stored(fingerprints(docs, shingle, id, text), "fingerprints")
    points = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "fingerprint-points")
    groups = components(links(points, max_distance))
    found = points.join(groups, points.id == groups.node, "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return marked.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")


def first_of_each_group(docs: DataFrame, shingle: int = 3, max_distance: int = 3, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that remain when one of each near-duplicate group stays: the one with the smallest id.

    All columns are kept. Rows that share an id but not the text are documents of their own; of equal
    rows one stays. Rows without an id stay.
    """
    key = free_name(docs, "row_key")
    keyed = docs.where(F.col(f"`{id}`").isNotNull()).withColumn(key, F.xxhash64(f"`{id}`", f"`{text}`"))
    groups = near_duplicates(keyed, shingle, max_distance, key, text).select(F.col("doc_id").alias("key"), "component_id").distinct()
    ids = keyed.select(F.col(f"`{id}`").alias("id"), F.col(key).alias("key"))
    first = groups.join(ids, "key").groupBy("component_id").agg(F.min(F.struct("id", "key")).alias("first"))
    chosen = keyed.join(first.select(F.col("first.key").alias(key)), key, "left_semi")
    return chosen.dropDuplicates([key]).drop(key).unionByName(docs.where(F.col(f"`{id}`").isNull()))
