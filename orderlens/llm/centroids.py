"""Clusters of vectors around centroids: exact k-means in whole numbers, by Shallot search.

Each vector remembers its nearest and second nearest centroid, an upper bound of
its distance to the first and a lower bound of its distance to all others. When
centroids move, the bounds move with them, and most vectors need no look at any
centroid. A vector whose bounds meet is measured against its two remembered
centroids and then searches around the closer one: that centroid's neighbours are
scanned from near to far, and the scan ends where the next one lies outside a ball
that shrinks with every better find. Bounds are only used to leave centroids out;
whatever is left is compared by exact integer distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sinks.scratch import RewrittenTable
from orderlens.sources.tables import read_table

CLUSTERS, ROUNDS, WIDTH, SCALE, SEED = 8, 10, 64, 1024, 3
#: Components end at this size, so that squared distances stay within 64 bits (up to 500 dimensions).
LARGEST = 1 << 26
#: Bounds are floating point numbers; a centroid is only left out beyond this relative margin.
MARGIN = 1e-9
_STATE = "vec_id long, vector array<int>, cluster int, second int, upper double, lower double"


@dataclass
class Centroids:
    """``points`` in whole numbers, and how far each moved since the last round."""

    points: np.ndarray
    moved: np.ndarray

    def __post_init__(self) -> None:
        apart = self.points[:, None] - self.points[None]
        self.distances = np.sqrt((apart * apart).sum(axis=2, dtype=np.int64))
        self.neighbours = np.argsort(self.distances, axis=1, kind="stable")
        others = self.distances + np.where(np.eye(len(self.points), dtype=bool), np.inf, 0)
        self.half_gap = others.min(axis=1, initial=np.inf) / 2
        far = np.sort(self.moved)[::-1]
        self.others_moved = np.where(np.arange(len(self.moved)) == np.argmax(self.moved), far[1] if len(far) > 1 else 0, far[0])


def _squared(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    apart = vectors - points
    return np.einsum("ij,ij->i", apart, apart)


def nearest(
    vectors: np.ndarray, centroids: Centroids, first: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
    """The remembered state of each vector after the centroids moved, and how many distances were computed.

    Equal distances go to the smaller centroid number.
    """
    points = centroids.points
    first, second = first.copy(), second.copy()
    upper, lower = upper + centroids.moved[first], lower - centroids.others_moved[first]
    safe = np.maximum(lower, centroids.half_gap[first]) * (1 - MARGIN)
    todo = np.flatnonzero(upper * (1 + MARGIN) >= safe)
    near = _squared(vectors[todo], points[first[todo]])
    measured = len(todo)
    upper[todo] = np.sqrt(near)
    unsure = upper[todo] * (1 + MARGIN) >= safe[todo]
    todo, near = todo[unsure], near[unsure]
    if not len(todo) or len(points) == 1:
        return first, second, upper, lower, measured

    mine, a, b = vectors[todo], first[todo], second[todo]
    far = _squared(mine, points[b])
    measured += len(todo)
    swap = (far < near) | (far == near) & (b < a)
    a, b, near, far = np.where(swap, b, a), np.where(swap, a, b), np.where(swap, far, near), np.where(swap, near, far)
    start, other, radius = a.copy(), b.copy(), np.sqrt(near)
    alive = np.arange(len(todo))
    for step in range(1, len(points)):
        candidate = centroids.neighbours[start[alive], step]
        inside = centroids.distances[start[alive], candidate] * (1 - MARGIN) <= radius[alive] + np.sqrt(far[alive])
        alive, candidate = alive[inside], candidate[inside]
        if not len(alive):
            break
        fresh = (candidate != other[alive]) & (candidate != start[alive])
        rows, candidate = alive[fresh], candidate[fresh]
        found = _squared(mine[rows], points[candidate])
        measured += len(rows)
        best = (found < near[rows]) | (found == near[rows]) & (candidate < a[rows])
        next_best = ~best & ((found < far[rows]) | (found == far[rows]) & (candidate < b[rows]))
        up = rows[best]
        b[up], far[up], a[up], near[up] = a[up], near[up], candidate[best], found[best]
        b[rows[next_best]], far[rows[next_best]] = candidate[next_best], found[next_best]
    first[todo], second[todo], upper[todo], lower[todo] = a, b, np.sqrt(near), np.sqrt(far)
    return first, second, upper, lower, measured


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, width).astype(np.int64)


def _assign(centroids: Centroids):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), centroids.points.shape[1])
            state = [batch.column(c).to_numpy() for c in ("cluster", "second", "upper", "lower")]
            *state, _ = nearest(vectors, centroids, *state)
            types = [pa.int32(), pa.int32(), pa.float64(), pa.float64()]
            columns = [*batch.columns[:2], *[pa.array(x, t) for x, t in zip(state, types)]]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return assign


def _add_up(clusters: int, width: int):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((clusters, width + 1), np.int64)
        for batch in batches:
            vectors, cluster = _matrix(batch.column("vector"), width), batch.column("cluster").to_numpy()
            for c in np.unique(cluster):
                held = cluster == c
                sums[c] += np.append(vectors[held].sum(axis=0), held.sum())
        yield pa.RecordBatch.from_arrays([pa.array(range(clusters), pa.int32()), pa.array(list(sums))], names=["cluster", "sums"])

    return add


def _measure(points: np.ndarray):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster = batch.column("cluster")
            distance = _squared(_matrix(batch.column("vector"), points.shape[1]), points[cluster.to_numpy()])
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), cluster, pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return measure


def _moved(assigned: DataFrame, points: np.ndarray) -> Centroids:
    """The centroids at the means of their vectors, rounded down; one without vectors stays."""
    clusters, width = points.shape
    parts = assigned.select("vector", "cluster").mapInArrow(_add_up(clusters, width), "cluster int, sums array<long>")
    totals = parts.groupBy("cluster").agg(*[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width + 1)]).collect()
    after = points.copy()
    for cluster, *sums, count in totals:
        if count:
            after[cluster] = [s // count for s in sums]
    return Centroids(after, np.sqrt(_squared(after, points)))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 of ``seed:vec_id``, in that order; ties by vector, null ids last."""
    drawn = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(F.col("vec_id").isNull(), drawn, "vector").limit(clusters).select("vector").collect()
    return np.array([r.vector for r in rows], np.int64)


def centroid_clusters(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """Assigns every row of ``vectors`` (``vec_id``, ``vector``: equally long lists of whole numbers) to a centroid.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances
    summed over the cluster and over all) and ``centroid_sha256`` (of the centroid's components, joined by
    commas). Repeated rows count each. With fewer vectors than ``clusters`` there is one centroid per vector.
    Each round reads the vectors with their state and writes them again; only centroids and sums reach the driver.
    """
    spark = vectors.sparkSession
    result = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    points = first_centroids(vectors, clusters, seed)
    if not len(points):
        return spark.createDataFrame([], result)
    # Infinite upper and no lower bounds: everything is measured in the first round.
    unknown = {"cluster": F.lit(0), "second": F.lit(min(1, len(points) - 1)), "upper": F.lit(float("inf")), "lower": F.lit(0.0)}
    state = vectors.select("vec_id", F.col("vector").cast("array<int>").alias("vector"), *[c.alias(n) for n, c in unknown.items()])
    table, centroids = RewrittenTable("clusters"), Centroids(points, np.zeros(len(points)))
    for _ in range(rounds):
        state = table.save(state.mapInArrow(_assign(centroids), _STATE))
        centroids = _moved(state, centroids.points)
    state = table.save(state.mapInArrow(_assign(centroids), _STATE))
    measured = state.mapInArrow(_measure(centroids.points), "vec_id long, cluster int, distance long")
    inertia = {r.cluster: r.inertia for r in measured.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    hashes = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in centroids.points.tolist()]
    rows = [(c, inertia.get(c, 0), sum(inertia.values()), h) for c, h in enumerate(hashes)]
    known = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return measured.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def whole_vectors(rows: DataFrame, column: str, width: int = WIDTH, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector``: each component as floor(scale * x), up to ``LARGEST``.

    Only vectors of ``width`` components, none null or non-finite, are kept.
    """
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(column, lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    return rows.where((F.size(column) == width) & finite).select("vec_id", scaled.alias("vector"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored vector with its cluster."""
    return centroid_clusters(whole_vectors(read_table(spark, folder, "embeddings"), "embedding"))
