"""Cluster embeddings around centroids, each vector finding its nearest centroid by Orchard's search.

Every centroid has a list of the others, nearest first. A vector starts at one centroid and walks down its
list. As soon as a closer centroid turns up, the walk goes on in that one's list; centroids already measured
are passed over. The walk ends at a centroid strictly more than twice as far from the current one as the
vector is: by the triangle inequality neither it nor any later one can be as close.

All arithmetic is on integers, so results don't depend on how Spark deals out the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgate.llm.blocks import saved

CLUSTERS, ROUNDS, SEED = 8, 10, 3
DIMENSIONS, SCALE = 64, 1024
#: Components must be smaller than this for a squared distance to fit a 64-bit integer.
MOST = 1 << 27
PORTION = 4096


def quantize(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """Vectors (vec_id, point) as integers floor(scale * x).

    Left out are null vectors, those with another number of components, a null or non-finite one, or one of 2^27
    or more after scaling, whose distances would not fit a 64-bit integer.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < MOST, F.lit(False)))
    return vectors.where((F.size("embedding") == dimensions) & usable).select("vec_id", scaled.alias("point"))


def first_centroids(points: DataFrame, count: int = CLUSTERS, seed: int = SEED) -> np.ndarray:
    """The points whose vec_ids have the smallest hashes; a null vec_id is hashed as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    chosen = points.select(digest.alias("digest"), "point").orderBy("digest", "point").limit(count).collect()
    return np.array([row.point for row in chosen], np.int64)


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    gap = a - b
    return np.einsum("...i,...i->...", gap, gap)


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of every point's nearest centroid; of equally near ones the smallest number."""
    gaps = _squared(centroids[:, None], centroids[None])
    lists = np.argsort(gaps, axis=1, kind="stable")
    current = np.zeros(len(points), np.int64)
    distance = _squared(points, centroids[0])
    visited = np.zeros((len(points), len(centroids)), bool)
    visited[:, 0] = True
    place = np.zeros(len(points), np.int64)
    walking = np.arange(len(points))
    while True:
        walking = walking[place[walking] < len(centroids)]
        candidate = lists[current[walking], place[walking]]
        # Strictly beyond twice the distance, on squares; the division keeps large ones from overflowing.
        near = -(-gaps[current[walking], candidate] // 4) <= distance[walking]
        walking, candidate = walking[near], candidate[near]
        if not len(walking):
            return current, distance
        place[walking] += 1
        fresh = ~visited[walking, candidate]
        asking, candidate = walking[fresh], candidate[fresh]
        visited[asking, candidate] = True
        found = _squared(points[asking], centroids[candidate])
        closer = (found < distance[asking]) | ((found == distance[asking]) & (candidate < current[asking]))
        moved = asking[closer]
        current[moved], distance[moved], place[moved] = candidate[closer], found[closer], 0


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, PORTION):
            part = batch.slice(at, PORTION)
            yield part, part["point"].flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def move_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids at the floored mean of the points nearest to each; one without points stays."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in _portions(batches):
            clusters, _ = nearest(block, centroids)
            filled = np.unique(clusters)
            sums = [block[clusters == c].sum(axis=0) for c in filled]
            yield pa.RecordBatch.from_pydict({
                "cluster": pa.array(filled, pa.int32()), "n": pa.array(np.bincount(clusters)[filled], pa.int64()),
                "sums": pa.array([s.tolist() for s in sums], pa.list_(pa.int64())),
            })

    # Decimals hold the sums of any number of points exactly.
    sums = [F.sum(F.col("sums")[i].cast("decimal(20,0)")).alias(f"s{i}") for i in range(centroids.shape[1])]
    totals = points.select("point").mapInArrow(total, "cluster int, n long, sums array<long>").groupBy("cluster").agg(F.sum("n").alias("n"), *sums)
    moved = centroids.copy()
    for cluster, n, *parts in totals.collect():
        moved[cluster] = [int(part) // n for part in parts]
    return moved


def assign(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Every point's vec_id with its `cluster` and squared `distance`."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in _portions(batches):
            clusters, distances = nearest(block, centroids)
            yield pa.RecordBatch.from_pydict({"vec_id": part["vec_id"], "cluster": pa.array(clusters, pa.int32()), "distance": pa.array(distances, pa.int64())})

    return points.mapInArrow(place, "vec_id long, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, count: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """Clusters (vec_id, cluster, distance) of all usable vectors, and the final centroids.

    Centroids start at `count` points drawn by hash, or at all points if there are fewer, and move `rounds` times to
    the mean of their clusters. Which vectors are usable is told by `quantize`. Repeated rows count again, and equal
    start points leave all but the first of their clusters empty. Null vec_ids keep their rows. Other columns are
    ignored. Without usable vectors there are no rows and no centroids. The driver holds only the centroids.
    """
    points = saved(quantize(vectors))
    centroids = first_centroids(points, count, seed)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long"), centroids
    for _ in range(rounds):
        centroids = move_centroids(points, centroids)
    return saved(assign(points, centroids)), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per embedding: its cluster and squared distance, with the inertia and a digest of the centroid of each cluster."""
    found, centroids = cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    rows = [(c, inertia.get(c, 0), sum(inertia.values()), sha256(",".join(map(str, point)).encode()).hexdigest()) for c, point in enumerate(centroids.tolist())]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
