"""Clusters vectors around centroids, with n-simplex bounds in front of exact distances.

Vectors become integers, so that means and distances are exact and the result
does not depend on how rows are spread over tasks.  Distances to several pivot
vectors are measured once.  They fix a point of a low-dimensional space: its
place over the simplex of the pivots, and its height above it.  Between two such
points, the distance with both heights on one side of the simplex is never more
than the true distance, and with the heights on opposite sides never less.  A
centroid whose lower bound exceeds the least upper bound cannot be the nearest;
only the others are compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.llm.scratch import settle

#: Largest size of an integer component: 64 squared differences of such fit in 64 bits.
LIMIT = 1 << 27
#: Vectors compared at once.
ROWS = 4096
#: Share of a distance by which a bound may be off through rounding.
SLACK = 1e-5


def whole_vectors(column: pa.Array, width: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors can be clustered, and their components times ``scale``, rounded down."""
    sizes = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False)
    fit = np.flatnonzero(sizes == width)
    flat = column.take(pa.array(fit)).flatten().cast(pa.float64()).fill_null(np.nan)
    with np.errstate(all="ignore"):
        values = np.floor(flat.to_numpy(zero_copy_only=False).reshape(-1, width) * scale)
        good = (np.abs(values) <= LIMIT).all(axis=1)
    return fit[good], values[good].astype(np.int64)


@dataclass
class Simplex:
    """Pivot vectors and the triangular base that turns distances to them into a point."""

    pivots: np.ndarray
    base: np.ndarray

    @classmethod
    def over(cls, vectors: np.ndarray) -> Simplex:
        """The simplex of ``vectors``, leaving out those that (nearly) lie in the span of earlier ones."""
        chosen, rows = [0], np.zeros((0, 0))
        for at in range(1, len(vectors)):
            edge = (vectors[at] - vectors[0]).astype(float)
            inner = np.array([edge @ (vectors[p] - vectors[0]) for p in chosen[1:]])
            place = np.linalg.solve(rows, inner) if len(rows) else inner
            rest = edge @ edge - place @ place
            if rest > 1e-4 * (edge @ edge):
                rows = np.block([[rows, np.zeros((len(rows), 1))], [place, np.sqrt(rest)]])
                chosen.append(at)
        return cls(vectors[chosen], rows)

    def points(self, vectors: np.ndarray) -> np.ndarray:
        """Apex coordinates of vectors, from nothing but their distances to the pivots; the last is the height."""
        squares = np.stack([((vectors - p) ** 2).sum(axis=1) for p in self.pivots], axis=1).astype(float)
        inner = (squares[:, :1] + (self.base ** 2).sum(axis=1) - squares[:, 1:]) / 2
        place = np.linalg.solve(self.base, inner.T).T if len(self.base) else inner
        height = np.sqrt(np.maximum(0, squares[:, 0] - (place ** 2).sum(axis=1)))
        return np.column_stack([place, height])


def nearest(vectors: np.ndarray, points: np.ndarray, centroids: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number of each vector's nearest centroid (the smaller one of a tie), the squared distance, and pairs compared."""
    flat = ((points[:, None, :-1] - targets[None, :, :-1]) ** 2).sum(axis=2)
    heights, others = points[:, None, -1], targets[None, :, -1]
    least, most = np.sqrt(flat + (heights - others) ** 2), np.sqrt(flat + (heights + others) ** 2)
    bound = most.min(axis=1, keepdims=True)
    size = np.sqrt((points ** 2).sum(axis=1, keepdims=True)) + np.sqrt((targets ** 2).sum(axis=1).max()) + 1
    row, number = np.nonzero(least <= bound + SLACK * size)
    squares = np.full(flat.shape, np.iinfo(np.int64).max)
    squares[row, number] = ((vectors[row] - centroids[number]) ** 2).sum(axis=1)
    cluster = squares.argmin(axis=1)
    return cluster, squares[np.arange(len(cluster)), cluster], len(row)


def _stored(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids, integer vectors and apex coordinates of stored rows, ``ROWS`` at a time."""
    for whole in batches:
        for start in range(0, whole.num_rows, ROWS):
            batch = whole.slice(start, ROWS)
            vectors, points = (np.frombuffer(b"".join(batch.column(name).to_pylist()), kind).reshape(batch.num_rows, -1)
                               for name, kind in (("whole", np.int32), ("point", np.float64)))
            yield batch.column("vec_id"), vectors.astype(np.int64).reshape(-1, width), points


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, width: int = 64,
                    scale: int = 1024, seed: int = 3) -> DataFrame:
    """Assign every vector to the nearest of ``clusters`` centroids after ``rounds`` rounds.

    ``vectors`` holds ``vec_id`` and ``embedding``; other columns are ignored.
    Returns ``vec_id, cluster, distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all) and
    ``centroid_sha256``, a digest of the cluster's final centroid.

    The first centroids are the vectors with the smallest hashes of seed and id.
    A round moves each centroid to the mean of its vectors, rounded down; one
    without vectors stays.  Ties go to the smaller number.

    Left out are null vectors, those of another length than ``width``, with null or
    non-finite components, or with a component beyond 131,072 at the usual scale,
    where squares no longer fit in 64 bits.  Repeated rows count each; among rows of
    one id the smaller vector comes first.  With fewer vectors than clusters, each
    is a first centroid.  Without vectors the result is empty.
    """
    spark = vectors.sparkSession

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, whole = whole_vectors(batch.column("embedding"), width, scale)
            body = pa.array([v.tobytes() for v in whole.astype(np.int32)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").cast(pa.int64()).take(pa.array(at)), body], ["vec_id", "whole"])

    kept = vectors.select("vec_id", "embedding").mapInArrow(keep, "vec_id long, whole binary")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(draw, "whole").limit(clusters).collect()
    columns = "vec_id long, cluster int, distance long"
    if not first:
        return spark.createDataFrame([], f"{columns}, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = np.stack([np.frombuffer(r["whole"], np.int32) for r in first]).astype(np.int64)

    def place(simplex: Simplex) -> DataFrame:
        """All vectors with their points over a simplex."""

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, ROWS):
                    part = batch.slice(start, ROWS)
                    whole = np.frombuffer(b"".join(part.column("whole").to_pylist()), np.int32).reshape(-1, width).astype(np.int64)
                    points = pa.array([p.tobytes() for p in simplex.points(whole)], pa.binary())
                    yield pa.RecordBatch.from_arrays([*part.columns, points], ["vec_id", "whole", "point"])

        return settle(kept.mapInArrow(project, "vec_id long, whole binary, point binary"), "simplex-points")

    def totals(table: DataFrame, simplex: Simplex, now: np.ndarray) -> DataFrame:
        """Per cluster, the sum of each component, and as the last axis the number of its vectors."""
        targets = simplex.points(now)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(now), width + 1), np.int64)
            for _, whole, points in _stored(batches, width):
                cluster, _, _ = nearest(whole, points, now, targets)
                for number in np.unique(cluster):
                    mine = whole[cluster == number]
                    sums[number] += np.append(mine.sum(axis=0), len(mine))
            number, axis = np.indices(sums.shape)
            yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (number, axis, sums)], ["cluster", "axis", "total"])

        return (table.mapInArrow(add, "cluster long, axis long, total long")
                .groupBy("cluster", "axis").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))

    simplex = Simplex.over(centroids)
    table = place(simplex)
    for turn in range(rounds):
        if turn == 1:
            # The first means lie near all later ones, so bounds over them are tighter than over single vectors.
            simplex = Simplex.over(centroids)
            table = place(simplex)
        sums = {(r["cluster"], r["axis"]): int(r["total"])  # clusters x width numbers
                for r in totals(table, simplex, centroids).collect()}
        centroids = np.array([[sums[n, axis] // sums[n, width] for axis in range(width)] if sums[n, width] else old.tolist()
                              for n, old in enumerate(centroids)], np.int64)
    targets = simplex.points(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, whole, points in _stored(batches, width):
            cluster, squares, _ = nearest(whole, points, centroids, targets)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(squares)], ["vec_id", "cluster", "distance"])

    placed = settle(table.mapInArrow(assign, columns), "clusters")
    sums = {r["cluster"]: r["total"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    mine = lambda values: F.array(*map(F.lit, values))[F.col("cluster")]
    return placed.select("vec_id", "cluster", "distance",
                         mine([sums.get(n, 0) for n in range(len(centroids))]).cast("long").alias("cluster_inertia"),
                         F.lit(sum(sums.values())).cast("long").alias("inertia"), mine(digests).alias("centroid_sha256"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings in eight clusters."""
    return cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
