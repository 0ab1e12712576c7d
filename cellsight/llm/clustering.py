"""Exact k-means on integer vectors that skips vectors whose cluster cannot have changed."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors in a block, the unit that is kept and worked on.
BLOCK = 4096
#: Scaled components up to here have squared distances that doubles hold exactly.
EXACT = 1 << 22
#: Relative error that bounds are widened by.
SLACK = 1e-9
#: Parts that a centroid's way is cut into to bound how much nearer it comes.
WAY_PARTS = 8

STATE = "ids array<{id_type}>, vectors binary, clusters binary, upper binary, lower binary, totals array<long>, radii array<double>"


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every centroid."""
    if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) <= EXACT / np.sqrt(max(1, vectors.shape[1] / 16)):
        v, c = vectors.astype(np.float64), centroids.astype(np.float64)
        return ((v * v).sum(1)[:, None] - 2 * (v @ c.T) + (c * c).sum(1)).astype(np.int64)
    v, c = vectors.astype(object), centroids.astype(object)  # whole numbers of any size
    return np.stack([((v - each) ** 2).sum(1) for each in c], 1).astype(np.int64)


def approaches(centroids: np.ndarray, moved: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Most by which each other centroid can have come nearer to a vector of each cluster.

    A cluster's vectors lie in a sphere around its old centroid. In the plane through that
    centre and another centroid's way, the way runs at some angle past the sphere. Going a
    step brings a centroid nearer to a point by the step times the cosine of the angle between
    way and point, and no point of the sphere lies at a smaller angle than the centre's less
    the sphere's half-width as seen from there. So a centroid that passes by, or leaves,
    costs less than its full drift, or less than nothing. Row: cluster; column: centroid.
    """
    steps = (moved - centroids).astype(np.float64)
    drift = np.sqrt((steps * steps).sum(1))
    way = steps / np.where(drift, drift, 1)[:, None]
    apart = centroids[:, None, :].astype(np.float64) - centroids[None, :, :]  # from each centroid (column) to each centre (row)
    along = np.einsum("ijd,jd->ij", apart, way)
    aside = np.sqrt(np.maximum((apart * apart).sum(2) - along * along, 0))
    total = np.zeros_like(along)
    for part in range(WAY_PARTS):
        begin, end = drift * part / WAY_PARTS, drift * (part + 1) / WAY_PARTS
        angle = np.arctan2(aside, along - begin)  # grows on the way
        nearest = np.hypot(aside, along - np.clip(along, begin, end))
        inside = nearest <= radii[:, None] * (1 + SLACK)
        width = np.arcsin(np.minimum(radii[:, None] / np.where(inside, np.inf, nearest), 1))
        total += drift / WAY_PARTS * np.where(inside, 1.0, np.cos(np.maximum(angle - width, 0)))
    return total + SLACK * drift


def loosening(centroids: np.ndarray, moved: np.ndarray, radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By cluster: how far its own centroid went, and the most that any other came nearer."""
    near = approaches(centroids, moved, radii)
    np.fill_diagonal(near, -np.inf)
    drift = np.sqrt(((moved - centroids).astype(np.float64) ** 2).sum(1))
    return drift * (1 + SLACK), near.max(1)


class Block:
    """Vectors with their clusters, and bounds for their distances to the own and to any other centroid."""

    def __init__(self, vectors: np.ndarray, clusters: np.ndarray, upper: np.ndarray, lower: np.ndarray):
        self.vectors, self.clusters, self.upper, self.lower = vectors, clusters, upper, lower

    def assign(self, centroids: np.ndarray, own: np.ndarray | None = None, others: np.ndarray | None = None) -> int:
        """Clusters under new centroids; returns how many vectors had to be compared with all of them."""
        if own is None:
            unsure = np.arange(len(self.vectors))
        else:
            self.upper = self.upper + own[self.clusters]
            self.lower = self.lower - others[self.clusters]
            unsure = np.flatnonzero(self.upper >= self.lower)
        if len(unsure):
            squares = squared_distances(self.vectors[unsure], centroids)
            self.clusters[unsure] = nearest = squares.argmin(1)  # the smaller number on a tie
            self.upper[unsure] = np.sqrt(squares[np.arange(len(unsure)), nearest]) * (1 + SLACK)
            squares[np.arange(len(unsure)), nearest] = np.iinfo(np.int64).max
            self.lower[unsure] = np.sqrt(squares.min(1)) * (1 - SLACK)
        return len(unsure)

    def totals(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Per cluster, one after another: number of vectors and sum of each component; and the largest upper bound."""
        out, radii = np.zeros((k, self.vectors.shape[1] + 1), np.int64), np.zeros(k)
        out[:, 0] = np.bincount(self.clusters, minlength=k)
        for cluster in np.flatnonzero(out[:, 0]):
            own = self.clusters == cluster
            out[cluster, 1:] = self.vectors[own].sum(0, dtype=np.int64)
            radii[cluster] = self.upper[own].max()
        return out.ravel(), radii


def scaled(vectors: np.ndarray, scale: int) -> np.ndarray:
    whole = np.floor(vectors.astype(np.float64) * scale)
    if np.abs(whole).max(initial=0) >= 1 << 31:
        raise ValueError(f"components of {(1 << 31) // scale} or more are too large to cluster")
    return whole.astype(np.int32)


def usable(vector: Column, dim: int) -> Column:
    """Whether a vector has ``dim`` components, none null, infinite or not a number."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == dim) & sound, F.lit(False))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> list:
    """The ``k`` vectors that come first by the hash of seed and id."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    return [row["vector"] for row in vectors.orderBy(draw.asc_nulls_last(), "vector").limit(k).collect()]


def cluster_vectors(vectors: DataFrame, *, k: int = 8, rounds: int = 10, seed: int = 3, scale: int = 1024, dim: int = 64,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Cluster vectors around ``k`` centroids, as ``rounds`` full comparisons and a last one would.

    Components become whole numbers, floor(``scale`` * x), so that every sum and distance is
    exact and the result depends neither on partitions nor on retries. Centroids start as the
    vectors that come first by hash; each round assigns every vector to the nearest centroid
    (the smaller number on a tie) and moves each centroid to the floor of its vectors' mean;
    one without vectors stays.

    Each vector carries an upper bound for the distance to its own centroid and a lower bound
    for that to any other. When centroids move, the upper bound grows by the own one's drift,
    and the lower shrinks by what geometry lets another come nearer to the cluster's sphere (see
    ``approaches``). Only vectors whose bounds cross are compared with all centroids.

    Vectors are held in blocks between rounds, in executor memory and on disk; lost blocks are worked
    out again from the input. Per round, ``k`` sums come to the driver.

    Returns one row per vector: the id, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (its sum over the cluster and over all) and ``centroid_sha256``, a digest of the final
    centroid. Null vectors and those of another length or with null or non-finite components take no
    part. Repeated rows count each; null ids are kept. Fewer than ``k`` vectors make fewer
    clusters, and an empty table gives no rows. Components of 2^31 / ``scale`` or more raise an error.
    """
    source = vectors.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").alias("vector")).filter(usable(F.col("vector"), dim))
    id_type = source.schema["id"].dataType.simpleString()
    drawn = first_centroids(source, k, seed)
    centroids = scaled(np.array(drawn, np.float64).reshape(len(drawn), dim), scale).astype(np.int64)
    k = len(centroids)

    def row(ids: pa.Array, block: Block) -> pa.RecordBatch:
        totals, radii = block.totals(k)
        columns = [pa.array([ids]) if isinstance(ids, list) else pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                   *(pa.array([part.tobytes()], pa.binary()) for part in (block.vectors, block.clusters, block.upper, block.lower)),
                   pa.array([totals]), pa.array([np.repeat(radii, dim + 1)])]
        return pa.RecordBatch.from_arrays(columns, ["ids", "vectors", "clusters", "upper", "lower", "totals", "radii"])

    def begin(start: np.ndarray):
        def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, BLOCK):
                    part = batch.slice(at, BLOCK)
                    whole = scaled(part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dim), scale)
                    block = Block(whole, np.zeros(len(whole), np.int32), np.zeros(len(whole)), np.zeros(len(whole)))
                    block.assign(start)
                    yield row(part.column(0), block)
        return blocks

    def read(batch: pa.RecordBatch, at: int) -> tuple[pa.Array, Block]:
        held = [batch.column(name)[at].as_py() for name in ("vectors", "clusters", "upper", "lower")]
        parts = [np.frombuffer(data, kind) for data, kind in zip(held, (np.int32, np.int32, np.float64, np.float64), strict=True)]
        return batch.column("ids")[at].values, Block(parts[0].reshape(-1, dim), parts[1].copy(), parts[2].copy(), parts[3].copy())

    def advance(moved: np.ndarray, own: np.ndarray, others: np.ndarray):
        def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(batch.num_rows):
                    ids, block = read(batch, at)
                    block.assign(moved, own, others)
                    yield row(ids, block)
        return blocks

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                ids, block = read(batch, at)
                distances = np.zeros(len(block.vectors), np.int64)
                for cluster in np.unique(block.clusters):
                    own = block.clusters == cluster
                    distances[own] = squared_distances(block.vectors[own], centroids[cluster:cluster + 1])[:, 0]
                yield pa.RecordBatch.from_arrays([ids, pa.array(block.clusters), pa.array(distances)], ["id", "cluster", "distance"])

    schema = STATE.format(id_type=id_type)
    held = source.mapInArrow(begin(centroids), schema).persist(StorageLevel.MEMORY_AND_DISK)
    for _ in range(rounds if k else 0):
        cells = (held.select(F.posexplode(F.arrays_zip("totals", "radii")).alias("at", "cell")).groupBy("at")
                 .agg(F.sum("cell.totals").alias("total"), F.max("cell.radii").alias("radius")).toPandas().sort_values("at"))
        totals = cells["total"].to_numpy(np.int64).reshape(k, dim + 1)
        moved = np.where(totals[:, :1] > 0, totals[:, 1:] // np.maximum(totals[:, :1], 1), centroids)
        radii = cells["radius"].to_numpy().reshape(k, dim + 1)[:, 0]
        own, others = loosening(centroids, moved, radii)
        before, held = held, held.mapInArrow(advance(moved, own, others), schema).persist(StorageLevel.MEMORY_AND_DISK)
        centroids = moved
        held.count()
        before.unpersist()
    rows = held.mapInArrow(measured, f"id {id_type}, cluster int, distance long")
    inertia = dict(rows.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    sums = F.array(*[F.lit(inertia.get(cluster, 0)).cast("long") for cluster in range(k)]).cast("array<bigint>")
    return rows.select(F.col("id").alias(id_col), "cluster", "distance", F.get(sums, F.col("cluster")).alias("cluster_inertia"),
                       F.lit(sum(inertia.values())).cast("long").alias("inertia"),
                       F.get(F.array(*map(F.lit, digests)).cast("array<string>"), F.col("cluster")).alias("centroid_sha256"))
