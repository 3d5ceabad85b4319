"""Clusters of vectors around centroids, with zone maps along a Hilbert curve.

Vectors are sorted along a space-filling curve and cut into blocks, so that a block holds
vectors near each other, and each block keeps the least and greatest value of every
component: its box.  The distance of a centroid to the nearest and the farthest point of a
box bounds its distance to every vector in the block.  Only centroids whose nearest point
is not farther than another's farthest can win there, and only those are compared with
the vectors, exactly and as whole matrices.

The blocks are written once and read in every round.  What a round brings back to the
caller are one count and one sum a centroid.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shopfloor.session import shared_dir

#: Vectors in a block, and bits of each component that place a vector on the curve.
BLOCK, BITS = 128, 2
#: Components from here on could overflow a squared distance.
LARGEST = 1 << 27
#: Products of smaller components add up exactly in doubles.
EXACT_IN_DOUBLES = 1 << 22


def integer_vectors(rows: DataFrame, dims: int, scale: int) -> DataFrame:
    """(vec_id, vector) with every component x of ``embedding`` as floor(scale * x).

    Vectors of another length, or with a component that is null, not finite or 2^27 or
    more after scaling, are left out.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST)
    return rows.filter((F.size("embedding") == dims) & F.forall("embedding", usable)).select("vec_id", scaled.alias("vector"))


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of ``cells`` (integers below 2^bits) on the Hilbert curve, as bytes that sort like it.

    Follows Skilling's transposition: undo the reflections and exchanges of axes from the
    highest bit down, then take Gray codes across the axes.
    """
    x = cells.T.astype(np.uint32).copy()
    for bit in range(bits - 1, 0, -1):
        low = np.uint32((1 << bit) - 1)
        for axis in range(len(x)):
            flip = (x[axis] >> np.uint32(bit)) & 1 == 1
            swap = np.where(flip, 0, (x[0] ^ x[axis]) & low).astype(np.uint32)
            x[0] = np.where(flip, x[0] ^ low, x[0] ^ swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turn = np.zeros(x.shape[1], np.uint32)
    for bit in range(bits - 1, 0, -1):
        turn = np.where((x[-1] >> np.uint32(bit)) & 1 == 1, turn ^ np.uint32((1 << bit) - 1), turn)
    x ^= turn
    planes = [(x >> np.uint32(bit)) & 1 for bit in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).astype(np.uint8), axis=0).T.copy()


def curve_blocks(vectors: DataFrame, dims: int) -> DataFrame:
    """(ids, vectors, low, high): blocks of neighbours on the curve, with their boxes; vectors are flattened."""
    ends = vectors.select(*(f(F.get("vector", F.lit(i))).alias(f"{f.__name__}{i}") for f in (F.min, F.max) for i in range(dims))).first()
    low = np.array([ends[i] or 0 for i in range(dims)])
    width = np.maximum(np.array([ends[dims + i] or 0 for i in range(dims)]) - low + 1, 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = ((_matrix(batch.column("vector"), dims) - low) << BITS) // width
            keys = pa.array([k.tobytes() for k in hilbert_keys(cells, BITS)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, keys], ["vec_id", "vector", "curve"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK):
                part = batch.slice(first, BLOCK)
                x = _matrix(part.column("vector"), dims)
                row = [part.column("vec_id").to_pylist(), x.ravel(), x.min(0), x.max(0)]
                kinds = [pa.list_(pa.int64()), *[pa.list_(pa.int32())] * 3]
                yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], ["ids", "vectors", "low", "high"])

    # Equal vectors are dealt by their ids, so that however many there are, they fill many ranges.
    placed = vectors.mapInArrow(place, "vec_id long, vector array<long>, curve binary").withColumn("tie", F.xxhash64("vec_id"))
    ordered = placed.repartitionByRange("curve", "tie").sortWithinPartitions("curve", "tie").select("vec_id", "vector")
    return ordered.mapInArrow(cut, "ids array<long>, vectors array<int>, low array<int>, high array<int>")


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, dims)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroids that may be nearest to some vector in the box."""
    nearest = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    farthest = np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    nearest, farthest = (nearest**2).sum(1), (farthest**2).sum(1)
    return np.flatnonzero(nearest <= farthest.min())


def assign(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(centroid, squared distance) of every vector; of equally near centroids the first."""
    largest = max(np.abs(x).max(initial=0), np.abs(centroids).max(initial=0))
    a, b = (x.astype(float), centroids.astype(float)) if largest < EXACT_IN_DOUBLES else (x, centroids)
    distances = (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)
    nearest = distances.argmin(1)
    return nearest, distances[np.arange(len(x)), nearest].astype(np.int64)


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, vectors, centroids, distances) of each block."""
    for i in range(batch.num_rows):
        ids, flat, low, high = (batch.column(c)[i].values for c in ("ids", "vectors", "low", "high"))
        x = flat.to_numpy().astype(np.int64).reshape(len(ids), -1)
        near = candidates(low.to_numpy().astype(np.int64), high.to_numpy().astype(np.int64), centroids)
        nearest, distances = assign(x, centroids[near])
        yield ids, x, near[nearest], distances


def _totals(blocks: DataFrame, centroids: np.ndarray) -> list[Row]:
    """(cluster, size, inertia, sums) of every cluster that has vectors, added up in Spark."""
    k, dims = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, inertia, sums = np.zeros(k, np.int64), np.zeros(k, np.int64), np.zeros((k, dims), np.int64)
        for _, x, cluster, distances in chain.from_iterable(_assigned(b, centroids) for b in batches):
            np.add.at(sizes, cluster, 1)
            np.add.at(inertia, cluster, distances)
            np.add.at(sums, cluster, x)
        used = np.flatnonzero(sizes)
        columns = [pa.array(used, pa.int32()), pa.array(sizes[used]), pa.array(inertia[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "size", "inertia", "sums"])

    parts = blocks.mapInArrow(add_up, "cluster int, size long, inertia long, sums array<long>")
    total = lambda c: F.sum(c.cast("decimal(38,0)"))
    each = F.array(*(total(F.get("sums", F.lit(i))) for i in range(dims))).alias("sums")
    return parts.groupBy("cluster").agg(total(F.col("size")).alias("size"), total(F.col("inertia")).alias("inertia"), each).collect()


def cluster(rows: DataFrame, dims: int, k: int, rounds: int, scale: int = 256, seed: int = 2) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid) for rows (vec_id, embedding).

    Vectors are those of ``integer_vectors``; others get no row.  The first centroids are the ``k`` vectors
    with the smallest SHA-256 of "seed:vec_id", null ids last and repeated ids by their
    vectors; fewer vectors make fewer clusters.  In each of the rounds every vector
    joins the nearest centroid by squared Euclidean distance, the first of equally near ones, and each
    centroid with vectors moves to the floor of their mean; then all are assigned once more.
    """
    shared_dir(rows.sparkSession)
    vectors = integer_vectors(rows, dims, scale)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.select(drawn.alias("drawn"), "vector").orderBy(F.col("drawn").asc_nulls_last(), "vector").limit(k).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, dims)
    columns = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
    if not first:
        return rows.sparkSession.createDataFrame([], columns)
    blocks = curve_blocks(vectors, dims).checkpoint()
    for _ in range(rounds):
        for row in _totals(blocks, centroids):
            centroids[row.cluster] = [int(s) // int(row.size) for s in row.sums]
    inertia = {row.cluster: int(row.inertia) for row in _totals(blocks, centroids)}

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, _, own, distances in _assigned(batch, centroids):
                numbers = [own.astype(np.int32), distances, np.array([inertia[c] for c in own]), np.full(len(own), sum(inertia.values()))]
                lists = pa.array(list(centroids[own]), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, numbers), lists], [c.split()[0] for c in columns.split(", ")])

    return blocks.mapInArrow(finish, columns)
