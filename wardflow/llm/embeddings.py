"""Near-duplicate vectors by cosine, compared tile by tile.

Vectors are turned so that their principal components come first.  The product
of the leading components, plus the product of the norms of what follows, is the
most that a cosine can reach; one narrow matrix product thus rules out nearly
all pairs of a tile, and only the rest is computed in full.

Tiles are boxes in the leading components.  A vector belongs to one tile and
visits every other that a vector similar to it could lie in, so each tile finds
all links of its own vectors, whatever the tiling.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.components import connected_components, local_components
from wardflow.llm.tables import read_corpus_table, stored

SIMILARITY = 0.95
#: Components that are multiplied first.
LEADING = 16
#: Leading components by which tiles are cut.
TILED = 8
TILE_ROWS = 4096
#: Vectors from which the borders of the tiles are taken; any borders give the same links.
BORDER_SAMPLE = 20_000
#: Room for rounding when a bound is compared with the threshold.
SLACK = 1e-9


class Tiling(NamedTuple):
    basis: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def reached(self, turned: np.ndarray, radius: float) -> Iterator[tuple[int, np.ndarray]]:
        """For each tile the vectors within ``radius`` of its box."""
        for tile, (low, high) in enumerate(zip(self.low, self.high)):
            off = np.maximum(np.maximum(low - turned, turned - high), 0)
            yield tile, np.flatnonzero((off * off).sum(axis=1) <= radius * radius)

    def home(self, turned: np.ndarray) -> np.ndarray:
        home = np.zeros(len(turned), int)
        for tile, (low, high) in enumerate(zip(self.low, self.high)):
            home[((turned >= low) & (turned < high)).all(axis=1)] = tile
        return home


def units(column: pa.Array, dims: int) -> np.ndarray:
    """The vectors of an array column in double precision, scaled to length 1; short ones end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    if (lengths == dims).all():
        rows = values.reshape(-1, dims)
    else:
        rows = np.zeros((len(column), dims))
        rows[np.arange(dims) < lengths[:, None]] = values
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps tiny and huge values in range
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _basis(vectors: DataFrame, dims: int) -> np.ndarray:
    """Orthonormal directions, by how much of all vectors' squared length they carry."""

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            rows = units(batch.column(0), dims)
            total += rows.T @ rows
        yield pa.record_batch([pa.array([total.ravel()], pa.list_(pa.float64()))], ["products"])

    parts = vectors.select("embedding").mapInArrow(products, "products array<double>")
    total = parts.select(F.posexplode("products")).groupBy("pos").agg(F.sum("col").alias("sum"))
    flat = np.zeros(dims * dims)
    for row in total.collect():
        flat[row["pos"]] = row["sum"]
    return np.linalg.eigh(flat.reshape(dims, dims))[1][:, ::-1]


def _tiling(vectors: DataFrame, dims: int, rows: int, tile_rows: int) -> Tiling:
    basis = _basis(vectors, dims)
    sample = (vectors.select("embedding").orderBy(F.xxhash64("vec_id")).limit(BORDER_SAMPLE)
              .toArrow().column(0).combine_chunks())
    turned = units(sample, dims) @ basis[:, :TILED]
    boxes = [(np.full(turned.shape[1], -np.inf), np.full(turned.shape[1], np.inf), turned)]
    while len(boxes) * tile_rows < rows:
        halves = []
        for low, high, inside in boxes:
            if len(inside) < 2:
                halves.append((low, high, inside))
                continue
            dim = int(np.ptp(inside, axis=0).argmax())
            border = np.median(inside[:, dim])
            left, right = high.copy(), low.copy()
            left[dim] = right[dim] = border
            below = inside[:, dim] < border
            halves += [(low, left, inside[below]), (right, high, inside[~below])]
        if len(halves) == len(boxes):
            break
        boxes = halves
    return Tiling(basis, np.array([b[0] for b in boxes]), np.array([b[1] for b in boxes]))


class _Tile:
    """The vectors of one tile, with their links so far."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray, rows: np.ndarray, basis: np.ndarray,
                 similarity: float):
        self.ids, self.copies, self.rows, self.basis = ids, copies, rows, basis
        self.similarity, self.bounds = similarity, self._bounds(rows)
        self.links = np.zeros(len(ids), np.int64)
        a, b = self.linked(rows, copies)
        self.root = ids[local_components(len(ids), a, b)] if len(ids) else ids

    def _bounds(self, rows: np.ndarray) -> np.ndarray:
        leading = rows @ self.basis[:, :LEADING]
        rest = np.sqrt(np.maximum(1 - (leading * leading).sum(axis=1, keepdims=True), 0))
        return np.hstack([leading, rest])

    def linked(self, others: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (own, other) that are similar enough; counts them as links of the own vectors."""
        bounds, found = self._bounds(others), []
        for start in range(0, len(self.rows), 512):
            most = self.bounds[start:start + 512] @ bounds.T
            own, other = np.nonzero(most >= self.similarity - SLACK)
            own += start
            for part in range(0, len(own), 1 << 18):
                a, b = own[part:part + (1 << 18)], other[part:part + (1 << 18)]
                near = np.einsum("ij,ij->i", self.rows[a], others[b]) >= self.similarity
                found.append((a[near], b[near]))
        a, b = (np.concatenate(c) for c in zip(*found)) if found else (np.empty(0, int),) * 2
        self.links += np.bincount(a, copies[b], len(self.ids)).astype(np.int64)
        return a, b


def link_vectors(vectors: DataFrame, similarity: float = SIMILARITY,
                 tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links and components of all vectors with a cosine of ``similarity`` or more.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.
    Vectors that are null, zero or hold a null or non-finite component link with
    nothing.  Shorter vectors count as if they ended in zeros.  Equal vectors are
    compared once, and rows that repeat an id are vectors of their own.
    """
    vectors = vectors.select("vec_id", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.coalesce(
        finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    distinct = stored(vectors.filter(usable).groupBy("embedding")
                      .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
                      .withColumn("key", F.monotonically_increasing_id()), "distinct-vectors")
    rows, dims = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    alone = vectors.filter(~usable).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
        F.lit(True).alias("kept"))
    if not rows:
        return alone
    tiling = _tiling(distinct, dims, rows, tile_rows)
    radius = float(np.sqrt(2 - 2 * similarity)) + SLACK

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = units(batch.column("embedding"), dims) @ tiling.basis[:, :TILED]
            home = tiling.home(turned)
            for tile, near in tiling.reached(turned, radius):
                if len(near):
                    rows = batch.take(pa.array(near))
                    yield pa.record_batch(
                        [pa.array(np.full(len(near), tile), pa.int32()), pa.array(home[near] != tile),
                         *rows.columns], ["tile", "visiting", *rows.schema.names])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, tile, waiting = None, None, []
        for batch in batches:
            tiles = batch.column("tile").to_numpy()
            for part in np.split(np.arange(len(tiles)), np.flatnonzero(np.diff(tiles)) + 1):
                if not len(part):
                    continue
                if tiles[part[0]] != number:
                    yield from settled(tile, waiting)
                    number, tile, waiting = tiles[part[0]], None, []
                rows = batch.slice(part[0], len(part))
                own = int((~rows.column("visiting").to_numpy(zero_copy_only=False)).sum())
                if own:
                    waiting.append(rows.slice(0, own))
                if own < len(part):
                    tile = tile or opened(waiting)
                    ids, copies, others = columns(rows.slice(own))
                    a, b = tile.linked(others, copies)
                    pairs = np.unique(np.stack([ids[b], tile.root[a]]), axis=1)
                    yield result(pairs[0], pairs[1], np.zeros(pairs.shape[1], np.int64))
        yield from settled(tile, waiting)

    def columns(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (rows.column("key").to_numpy(), rows.column("copies").to_numpy(),
                units(rows.column("embedding"), dims))

    def opened(waiting: list[pa.RecordBatch]) -> _Tile:
        parts = [columns(rows) for rows in waiting] or [
            (np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, dims)))]
        return _Tile(*(np.concatenate(c) for c in zip(*parts)), tiling.basis, similarity)

    def settled(tile: _Tile | None, waiting: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if waiting:
            tile = tile or opened(waiting)
            yield result(tile.ids, tile.root, tile.links)

    def result(ids: np.ndarray, roots: np.ndarray, links: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(ids, pa.int64()), pa.array(roots, pa.int64()),
                                pa.array(links, pa.int64())], ["id", "root", "links"])

    columns_of = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in distinct.schema)
    dealt = distinct.mapInArrow(deal, f"tile int, visiting boolean, {columns_of}")
    found = stored(dealt.repartition("tile").sortWithinPartitions("tile", "visiting")
                   .mapInArrow(compare, "id long, root long, links long"), "vector-links")
    groups = connected_components(found.select("id", "root")).toDF("key", "component")
    linked = (distinct.join(found.groupBy(F.col("id").alias("key")).agg(F.sum("links").alias("links")), "key")
              .join(groups, "key", "left").withColumn("component", F.coalesce("component", "key")))
    lowest = linked.groupBy("component").agg(F.min("vec_id").alias("lowest"))
    summary = stored(linked.join(lowest, "component").select("embedding", "links", "lowest"),
                     "vector-groups")
    member = vectors.filter(usable).join(summary, "embedding").select(
        "vec_id", (F.col("links") - 1).alias("n_links"), F.col("lowest").alias("component_id"),
        (F.col("vec_id") == F.col("lowest")).alias("kept"))
    return member.union(alone)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings."""
    return link_vectors(read_corpus_table(spark, data_dir, "embeddings"))
