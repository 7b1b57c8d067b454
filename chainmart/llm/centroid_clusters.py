"""K-means over whole-number vectors; the nearest centroid is found by the threshold algorithm.

For each dimension, the centroids stand in a list sorted by their value there. From a vector's own value
the lists are walked outward, all at once. A centroid met for the first time is compared exactly. Those
not met yet are at least as far as the frontiers of all lists together, so the walk ends as soon as that
sum exceeds the best distance found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmart.llm.tables import stage

#: Vectors walked together in a task.
WALKED_ROWS = 4096
#: A component must be smaller than this, so that squared distances fit into 64 bits.
LARGEST = 1 << 27


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid (of equally near ones the smallest) and the squared distance."""
    count, size = centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable")
    far = np.int64(4) * LARGEST  # stands past both ends of each list
    values = np.full((count + 2, size), far)
    values[0], values[1:-1] = -far, np.take_along_axis(centroids, order, axis=0)
    best, distance = np.full(len(vectors), count), np.full(len(vectors), np.iinfo(np.int64).max)
    met = np.zeros((len(vectors), count), bool)
    dims = np.arange(size)
    above = np.stack([np.searchsorted(values[1:-1, d], vectors[:, d]) for d in dims], axis=1) + 1
    below, rows = above - 1, np.arange(len(vectors))
    while len(rows):
        held = vectors[rows]
        up, down = values[above, dims] - held, held - values[below, dims]
        frontier = np.minimum(up, down)
        # Only centroids beyond every frontier are unmet, and a list that has ended has none.
        going = ((frontier**2).sum(axis=1) <= distance[rows]) & ~met[rows].all(axis=1)
        rows, above, below, up, down, held = (x[going] for x in (rows, above, below, up, down, held))
        if not len(rows):
            break
        upward = up <= down
        step = np.where(upward, above, below)
        seen = order[np.clip(step - 1, 0, count - 1), dims]
        fresh = np.zeros((len(rows), count), bool)
        fresh[np.arange(len(rows))[:, None], seen] = True
        fresh &= ~met[rows]
        met[rows] |= fresh
        row, centroid = np.nonzero(fresh)
        exact = np.full((len(rows), count), np.iinfo(np.int64).max)
        exact[row, centroid] = ((held[row] - centroids[centroid]) ** 2).sum(axis=1)
        least = exact.argmin(axis=1)
        found = exact[np.arange(len(rows)), least]
        better = (found < distance[rows]) | (found == distance[rows]) & (least < best[rows])
        best[rows[better]], distance[rows[better]] = least[better], found[better]
        above, below = above + upward, below - ~upward
    return best, distance


def whole_vectors(vectors: DataFrame, size: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``v``, the components times ``scale`` rounded down, of the vectors that can be clustered."""
    scaled = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.lit(float(scale)) * x)
    usable = (F.size("v") == size) & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    return (
        vectors.select(F.col(id_col).cast("long").alias("id"), scaled.alias("v")).filter(usable)
        .select("id", F.transform("v", lambda x: F.floor(x).cast("int")).alias("v"))
    )


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size).astype(np.int64)


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), WALKED_ROWS):
            piece = batch.slice(start, WALKED_ROWS)
            rows = _matrix(piece["v"], centroids.shape[1])
            yield piece, rows, *nearest(rows, centroids)


def moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the mean of their vectors rounded down; those without vectors stay."""
    count, size = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = np.zeros(count, np.int64), np.zeros((count, size), np.int64)
        for _, held, cluster, _ in _assigned(batches, centroids):
            n += np.bincount(cluster, minlength=count)
            np.add.at(sums, cluster, held)
        filled = np.flatnonzero(n)
        columns = [pa.array(filled), pa.array(n[filled]), pa.array(sums[filled].tolist(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "sums"])

    # At most one row for each task and centroid is shuffled, and one for each centroid comes back.
    parts = rows.select("v").mapInArrow(add_up, "cluster long, n long, sums array<long>").groupBy("cluster")
    total = parts.agg(F.sum("n").alias("n"), F.array(*(F.sum(F.get("sums", F.lit(i)).cast("decimal(38,0)")) for i in range(size))).alias("sums"))
    new = centroids.copy()
    for row in total.collect():
        new[row["cluster"]] = [int(x) // row["n"] for x in row["sums"]]
    return new


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Cluster the vectors of ``size`` components, each component times ``scale`` rounded down to a whole number.

    The first centroids are the vectors with the smallest SHA-256 of ``1:<id>``; each of ``rounds`` rounds
    assigns all vectors and moves the centroids to their means, rounded down. Returns the id, ``cluster``,
    ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (sums of distances) and ``centroid`` (array).
    Vectors that are null, of another size, or hold null, non-finite or huge components (2^27 after
    scaling) have no row. Repeated rows count and return as often as they stand; with fewer vectors than
    ``clusters``, each starts one.
    """
    rows = stage(whole_vectors(vectors, size, scale, id_col, vector_col), "whole_vectors")
    digest = F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(digest, "v").limit(clusters).collect()
    centroids = np.array([r["v"] for r in first], np.int64).reshape(-1, size)
    for _ in range(rounds if first else 0):
        centroids = moved(rows, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, _, cluster, distance in _assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([piece["id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    placed = stage(rows.mapInArrow(assign, "id long, cluster int, distance long"), "placed_vectors")
    sums = {r["cluster"]: r["s"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    held = F.array(*(F.struct(F.lit(sums.get(i, 0)).cast("long").alias("inertia"), F.array(*map(F.lit, c.tolist())).cast("array<long>").alias("centroid"))
                     for i, c in enumerate(centroids))) if first else F.lit(None).cast("array<struct<inertia:long,centroid:array<long>>>")
    own = F.get(held, F.col("cluster"))
    return placed.select(
        F.col("id").alias(id_col), "cluster", "distance", own["inertia"].alias("cluster_inertia"),
        F.lit(sum(sums.values())).cast("long").alias("inertia"), own["centroid"].alias("centroid"),
    )
