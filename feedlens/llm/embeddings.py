"""Near-duplicate vectors: all pairs within a group whose cosine reaches a threshold.

Unit vectors are turned to their principal axes, which changes no cosine but puts most of a product
into the leading coordinates. Ordered by the first one, they are cut into tiles. Two unit vectors of
cosine c lie sqrt(2 - 2c) apart, so tiles whose first coordinates are further apart never meet. Where
tiles meet, products are summed over the leading coordinates first; the norms of what is left bound
the rest, and a pair is dropped as soon as its cosine cannot reach the threshold.

Equal vectors are compared once. A pair of tiles reports how many links each vector has and, instead
of all links, a tree that holds the same vectors together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.tables import stored
from feedlens.operators.graph import components

THRESHOLD = 0.98
#: Vectors that the axes are taken from. Any axes give the same links; good ones are faster.
AXES_ROWS = 5000
#: Numbers in a tile.
TILE_VALUES = 1 << 17
#: Pairs whose cosine is this close to the threshold are computed again from the original numbers.
SLACK = 1e-9
TILE = "group string, dims int, tile string, low double, high double, ids binary, copies binary, axes binary, own binary"


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Principal axes as columns, largest variance first, for each length among a sample of vectors."""
    sample = vectors.orderBy(F.xxhash64("vector")).limit(AXES_ROWS).select("vector").collect()
    by_size: dict[int, list] = {}
    for row in sample:
        by_size.setdefault(len(row[0]), []).append(row[0])
    return {n: np.linalg.eigh(np.cov(_units(np.array(x, float)), rowvar=False, bias=True).reshape(n, n))[1][:, ::-1] for n, x in by_size.items()}


def _turn(axes: dict[int, np.ndarray]):
    """Add each vector's unit form on the principal axes, and its first coordinate."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = []
            for vector in batch.column("vector").to_pylist():
                unit = _units(np.array([vector], float))
                turned.append((unit @ axes[len(vector)])[0] if len(vector) in axes else unit[0])
            columns = [*batch.columns, pa.array([x[0] for x in turned], pa.float64()), pa.array(turned, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lead", "turned"])

    return run


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows that are ordered by group, length and first coordinate into tiles."""

    def packed(key: tuple, rows: list[dict]) -> pa.RecordBatch:
        ids, copies = (np.array([r[c] for r in rows], np.int64) for c in ("id", "copies"))
        turned, own = (np.array([r[c] for r in rows], float) for c in ("turned", "vector"))
        tile = [*key, str(ids[0]), rows[0]["lead"], rows[-1]["lead"], *(x.tobytes() for x in (ids, copies, turned, own))]
        names = [x.split()[0] for x in TILE.split(", ")]
        types = [pa.string(), pa.int32(), pa.string(), pa.float64(), pa.float64(), *[pa.binary()] * 4]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(tile, types)], names)

    key, rows = None, []
    for batch in batches:
        for row in batch.to_pylist():
            now = (row["group"], row["dims"])
            if rows and (now != key or len(rows) * now[1] >= TILE_VALUES):
                yield packed(key, rows)
                rows = []
            key = now
            rows.append(row)
    if rows:
        yield packed(key, rows)


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` whose product reaches the threshold, leading coordinates first."""
    dims = a.shape[1]
    cuts = sorted({max(1, dims // 4), max(1, dims // 2), dims})
    rest = [[np.linalg.norm(x[:, cut:], axis=1) for x in (a, b)] for cut in cuts]
    found = []
    for at in range(0, len(a), 256):
        strip = a[at : at + 256]
        product = strip[:, : cuts[0]] @ b[:, : cuts[0]].T
        i, j = np.nonzero(product + np.outer(rest[0][0][at : at + 256], rest[0][1]) >= threshold)
        product = product[i, j]
        for k in range(1, len(cuts)):
            part = slice(cuts[k - 1], cuts[k])
            product = product + np.einsum("ij,ij->i", strip[i, part], b[j, part])
            left = product + rest[k][0][i + at] * rest[k][1][j] >= threshold
            i, j, product = i[left], j[left], product[left]
        found.append((i + at, j))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _compare(threshold: float):
    """Links within a pair of tiles (or within one tile): per vector, how many, and its tree's root."""

    def run(group: pa.Table) -> pa.Table:
        tiles = []
        for t in group.sort_by("tile").to_pylist():
            ids, copies = (np.frombuffer(t[c], np.int64) for c in ("ids", "copies"))
            tiles.append((ids, copies, *(np.frombuffer(t[c], float).reshape(len(ids), -1) for c in ("axes", "own"))))
        (ids_a, copies_a, a, own_a), (ids_b, copies_b, b, own_b) = tiles[0], tiles[-1]
        i, j = close_pairs(a, b, threshold - SLACK)
        if len(tiles) == 1:
            i, j = i[i < j], j[i < j]
        sure = np.einsum("ij,ij->i", a[i], b[j]) >= threshold + SLACK
        x, y = own_a[i[~sure]], own_b[j[~sure]]
        sure[~sure] = np.einsum("ij,ij->i", x, y) / (np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1)) >= threshold
        i, j = i[sure], j[sure]
        ids, places = np.unique(np.concatenate([ids_a[i], ids_b[j]]), return_inverse=True)
        one, other = places[: len(i)], places[len(i) :]
        links = np.zeros(len(ids), np.int64)
        np.add.at(links, one, copies_b[j])
        np.add.at(links, other, copies_a[i])
        root = np.arange(len(ids))
        while True:
            before = root.copy()
            least = np.minimum(root[one], root[other])
            np.minimum.at(root, one, least)
            np.minimum.at(root, other, least)
            root = root[root]
            if (root == before).all():
                break
        return pa.table({"id": pa.array(ids, pa.int64()), "links": pa.array(links, pa.int64()), "root": pa.array(ids[root], pa.int64())})

    return run


def near_duplicates(vectors: DataFrame, threshold: float = THRESHOLD, id: str = "vec_id", vector: str = "embedding", group: str = "label") -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Rows link when their groups are equal and not null and their cosine reaches the threshold. The
    component is the smallest id that links reach, the row's own included, and ``kept`` marks the row
    that bears it. Vectors that are null, empty, zero, or hold a null or a number that is not finite
    link with nothing, nor do vectors of different lengths. Rows without an id are returned alone.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    rows = vectors.select(F.col(f"`{id}`").cast("long").alias("vec_id"), F.col(f"`{group}`").cast("string").alias("group"), F.col(f"`{vector}`").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.col("group").isNotNull() & F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("sound", F.coalesce(sound, F.lit(False)))
    distinct = stored(rows.where("sound").groupBy("group", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    source = distinct.select("id", "copies", "group", F.size("vector").alias("dims"), "vector")
    element = source.schema["vector"].dataType.simpleString()
    turned = source.mapInArrow(_turn(principal_axes(distinct)), f"id long, copies long, group string, dims int, vector {element}, lead double, turned array<double>")
    ordered = turned.repartitionByRange("group", "dims", "lead", "id").sortWithinPartitions("group", "dims", "lead")
    tiles = stored(ordered.mapInArrow(_tiles, TILE), "vector-tiles")
    ends = tiles.select("group", "dims", "tile", "low", "high")
    reach = math.sqrt(2 - 2 * threshold) + SLACK
    meet = (F.col("a.group") == F.col("b.group")) & (F.col("a.dims") == F.col("b.dims")) & (F.col("a.tile") <= F.col("b.tile"))
    meet &= (F.col("a.low") <= F.col("b.high") + reach) & (F.col("b.low") <= F.col("a.high") + reach)
    pairs = ends.alias("a").join(ends.alias("b"), meet).select(F.concat_ws("-", "a.tile", "b.tile").alias("pair"), F.array_distinct(F.array("a.tile", "b.tile")).alias("tiles"))
    pairs = stored(pairs, "tile-pairs")
    sides = pairs.select("pair", F.explode("tiles").alias("tile")).join(tiles, "tile").select("pair", "tile", "ids", "copies", "axes", "own")
    sides = sides.repartition(pairs.count() // 4 + 1, "pair")
    found = stored(sides.groupBy("pair").applyInArrow(_compare(threshold), "id long, links long, root long"), "vector-links")
    groups = components(found.select("id", "root"))
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = distinct.join(linked, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
    known = known.select(F.col("group").alias("its_group"), F.col("vector").alias("its_vector"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    own = F.col("sound") & (F.col("group") == F.col("its_group")) & (F.col("vector") == F.col("its_vector"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, own, "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
