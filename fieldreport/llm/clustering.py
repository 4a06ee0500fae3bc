"""Clusters of embedding vectors around centroids, with zone maps along a space-filling curve.

Every component becomes a whole number, so that all sums and distances are exact. Each task puts its
vectors in the order of a Hilbert curve and packs neighbours into blocks, each with the smallest and
largest value of every component. The box of a block bounds how near and how far its vectors can be
to a centroid. Centroids that are farther than another one for certain are left out, and the
vectors of the block are compared with the rest.

Defined results: vectors of another length, and those with a null, infinite or undefined component,
are left out. Components count as -LARGEST or LARGEST beyond these, which keeps squared distances
within 64 bits. Repeated rows count each and give a row each. Of vectors with one vec_id or none, the
smaller comes first as a starting centroid. With fewer vectors than clusters each vector starts one.
An empty table gives an empty result. Columns other than vec_id and embedding are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldreport.session import materialize

#: Components are multiplied by this and rounded down.
SCALE = 64
LARGEST = 1 << 20
#: Vectors of a block.
BLOCK = 256
#: Bits of a component that count for the order along the curve.
CURVE_BITS = 8


def whole(vectors: np.ndarray) -> np.ndarray:
    """Components as whole numbers."""
    return np.clip(np.floor(SCALE * vectors.astype(np.float64)), -LARGEST, LARGEST).astype(np.int32)


def curve_places(vectors: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """The place of each vector along a Hilbert curve (by Skilling's transform), as bytes that sort like numbers.

    vectors: whole numbers, one row each; those that need more bits count as the nearest that do not.
    """
    half = 1 << bits - 1
    x = (np.clip(vectors, -half, half - 1) + half).T.astype(np.int64)
    bit = half
    while bit > 1:  # undo the turns and mirrorings of the cubes, from the largest down
        for row in x:
            flip = (row & bit) != 0
            swap = np.where(flip, 0, (x[0] ^ row) & (bit - 1))
            x[0] ^= np.where(flip, bit - 1, swap)
            row ^= swap
        bit >>= 1
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turns, bit = np.zeros_like(x[0]), half
    while bit > 1:
        turns ^= np.where(x[-1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= turns
    levels = [(x >> level & 1).astype(np.uint8) for level in reversed(range(bits))]
    return np.packbits(np.concatenate(levels).T, axis=1)


def nearest(vectors: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number and squared distance of each vector's nearest centroid, the first of equals, and how many centroids were compared.

    low, high: bounds of all components of the vectors.
    """
    least = (np.maximum(np.maximum(low - centroids, centroids - high), 0) ** 2).sum(axis=1)
    most = (np.maximum(np.abs(centroids - low), np.abs(high - centroids)) ** 2).sum(axis=1)
    some = np.flatnonzero(least <= most.min())
    near = centroids[some].astype(np.float64)
    points = vectors.astype(np.float64)
    # Exact: all terms are whole numbers below 2 ** 53.
    distances = (points**2).sum(axis=1)[:, None] - 2 * points @ near.T + (near**2).sum(axis=1)
    best = distances.argmin(axis=1)
    return some[best], distances[np.arange(len(best)), best].astype(np.int64), len(some)


def _kept(vectors: DataFrame, length: int) -> DataFrame:
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where((F.size("embedding") == length) & fine)


def blocks(kept: DataFrame, length: int) -> DataFrame:
    """Vectors packed into blocks: vec_ids, vectors (packed 32-bit integers), low and high.

    Every task orders its own vectors, so nothing is shuffled and no frequent vector gathers in one task.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = whole(batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, length))
            packed = [pa.array([row.tobytes() for row in rows], pa.binary()) for rows in (found, curve_places(found))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *packed], ["vec_id", "vector", "place"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_pylist()
            found = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.int32).reshape(-1, length)
            firsts = range(0, len(found), BLOCK)
            parts = [found[first : first + BLOCK] for first in firsts]
            packed = [[part.tobytes() for part in parts], [part.min(axis=0).tobytes() for part in parts], [part.max(axis=0).tobytes() for part in parts]]
            yield pa.RecordBatch.from_arrays([pa.array([keys[first : first + BLOCK] for first in firsts], pa.list_(pa.int64())), *[pa.array(p, pa.binary()) for p in packed]],
                                             ["vec_ids", "vectors", "low", "high"])

    ordered = kept.mapInArrow(place, "vec_id long, vector binary, place binary").sortWithinPartitions("place")
    return ordered.select("vec_id", "vector").mapInArrow(pack, "vec_ids array<long>, vectors binary, low binary, high binary")


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
    """The ids, vectors, clusters and distances of every block."""
    for keys, *packed in zip(*[column.to_pylist() for column in batch.columns]):
        found, low, high = [np.frombuffer(values, np.int32).astype(np.int64).reshape(-1, centroids.shape[1]) for values in packed]
        yield keys, found, *nearest(found, low, high, centroids)[:2]


def _moved(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round; a cluster without vectors keeps its own."""
    k, length = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, length + 1), np.int64)
        for batch in batches:
            for _, found, cluster, _ in _assigned(batch, centroids):
                total += (np.equal.outer(np.arange(k), cluster).astype(float) @ np.column_stack([found, np.ones(len(found))])).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(range(k), pa.int32()), pa.array(list(total), pa.list_(pa.int64()))], ["cluster", "sums"])

    sums = packed.mapInArrow(add, "cluster int, sums array<long>").select("cluster", F.posexplode("sums").alias("place", "value"))
    moved, count = np.zeros((k, length + 1), np.int64), slice(length, None)
    for cluster, place, value in sums.groupBy("cluster", "place").agg(F.sum("value")).collect():
        moved[cluster, place] = value
    return np.where(moved[:, count] > 0, moved[:, :length] // np.maximum(moved[:, count], 1), centroids)


def clustered(vectors: DataFrame, clusters: int = 16, rounds: int = 3, length: int = 64, seed: int = 1) -> DataFrame:
    """The cluster of every vector of the given length.

    The centroids start at the vectors whose vec_id has the smallest hash, and move to the mean of their
    vectors, rounded down, in each round. Columns: vec_id, cluster, distance (squared, to the
    centroid), cluster_inertia and inertia (distances summed over the cluster and over all) and
    centroid_sha256, of the centroid's components joined by commas.
    """
    kept = _kept(vectors, length)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.select(draw.alias("draw"), "embedding").orderBy("draw", "embedding").limit(clusters).collect()
    centroids = whole(np.array([row["embedding"] for row in first], float).reshape(-1, length)).astype(np.int64)
    schema = "vec_id long, cluster int, distance long"
    if not first:
        return kept.selectExpr("vec_id", "0 AS cluster", "0L AS distance", "0L AS cluster_inertia", "0L AS inertia", "'' AS centroid_sha256")
    packed = materialize(blocks(kept, length))
    for _ in range(rounds):
        centroids = _moved(packed, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, _, cluster, distance in _assigned(batch, centroids):
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], ["vec_id", "cluster", "distance"])

    found = materialize(packed.mapInArrow(assign, schema))
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]
    about = [(k, inertia.get(k, 0), sum(inertia.values()), digest) for k, digest in enumerate(digests)]
    about = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
