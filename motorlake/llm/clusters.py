"""Centroid clustering (k-means) in whole numbers, by an incremental distance matrix.

A squared distance is ``x.x - 2 x.c + c.c``.  The products ``x.c`` of each
vector with all centroids are stored beside it.  When centroids move, a stored
product changes by ``x`` times the centroid's change, and only components that
changed count.  All numbers are integers, so products stay exact however often
they are updated.  They are stored anew every ``STORED_EVERY`` rounds; rounds
between add the change since then.

Each round sends the driver one sum for each cluster and component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlake.session import scratch_path

STORED_EVERY = 4

_STATE = "vec_id long, vector array<int>, products array<long>"
Batches = Iterator[pa.RecordBatch]


def _rows(column: pa.Array, kind: type = np.int64) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return column.flatten().to_numpy().astype(kind).reshape(len(column), -1)


def _lists(matrix: np.ndarray, kind: pa.DataType) -> pa.Array:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel(), kind))


def _whole_numbers(components: int, scale: int, limit: int) -> Callable[[Batches], Batches]:
    """Vectors with each component x as ``floor(scale * x)``; other vectors are left out."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            vectors = batch.column("vector")
            batch = batch.filter(pa.array(vectors.value_lengths().fill_null(-1).to_numpy() == components))
            values = batch.column("vector").flatten().to_numpy(zero_copy_only=False)  # nulls become NaN
            values = np.floor(scale * values.astype(np.float64).reshape(len(batch), components))
            fits = (np.abs(values) <= limit).all(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").filter(pa.array(fits)), _lists(values[fits].astype(np.int32), pa.int32())], ["vec_id", "vector"])
    return run


class _Centroids:
    """Centroids as rows of integers, and how they differ from those that the stored products belong to."""

    def __init__(self, rows: np.ndarray, stored: np.ndarray):
        self.rows = rows
        self.squares = (rows * rows).sum(axis=1)
        self.changes = rows - stored

    def update(self, vectors: np.ndarray, products: np.ndarray) -> np.ndarray:
        products = products.copy()
        for number, change in enumerate(self.changes):
            moved = np.flatnonzero(change)
            if len(moved):
                products[:, number] += vectors[:, moved] @ change[moved]
        return products

    def nearest(self, vectors: np.ndarray, products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid, the first of equally near ones, and its squared distance."""
        distances = (vectors * vectors).sum(axis=1)[:, None] - 2 * products + self.squares
        clusters = distances.argmin(axis=1)
        return clusters, distances[np.arange(len(clusters)), clusters]


def _updated(centroids: _Centroids) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            products = centroids.update(_rows(batch.column("vector")), _rows(batch.column("products")))
            yield batch.set_column(2, "products", _lists(products, pa.int64()))
    return run


def _sums(centroids: _Centroids) -> Callable[[Batches], Batches]:
    """The task's sum of each cluster's components, followed by its number of vectors."""
    def run(batches: Batches) -> Batches:
        sums = np.zeros((len(centroids.rows), centroids.rows.shape[1] + 1), np.int64)
        for batch in batches:
            vectors = _rows(batch.column("vector"))
            clusters, _ = centroids.nearest(vectors, centroids.update(vectors, _rows(batch.column("products"))))
            for cluster in np.unique(clusters).tolist():
                members = vectors[clusters == cluster]
                sums[cluster] += np.append(members.sum(axis=0), len(members))
        cluster, part = np.indices(sums.shape)
        yield pa.RecordBatch.from_arrays([pa.array(a.ravel(), pa.int64()) for a in (cluster, part, sums)], ["cluster", "part", "total"])
    return run


def _assigned(centroids: _Centroids) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            vectors = _rows(batch.column("vector"))
            clusters, distances = centroids.nearest(vectors, centroids.update(vectors, _rows(batch.column("products"))))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(clusters, pa.int32()), pa.array(distances)],
                                             ["vec_id", "cluster", "distance"])
    return run


def _moved(state: DataFrame, centroids: _Centroids) -> np.ndarray:
    """Each centroid at the floor of its vectors' mean; one without vectors stays."""
    rows = centroids.rows.copy()
    sums = state.mapInArrow(_sums(centroids), "cluster long, part long, total long")
    totals = {(r["cluster"], r["part"]): int(r["total"]) for r in
              sums.groupBy("cluster", "part").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()}
    for cluster in range(len(rows)):
        members = totals.get((cluster, rows.shape[1]), 0)
        if members:
            rows[cluster] = [totals[cluster, part] // members for part in range(rows.shape[1])]
    return rows


def cluster_vectors(vectors: DataFrame, start_order: Column, clusters: int = 8, rounds: int = 10, components: int = 64,
                    scale: int = 1024, vector_col: str = "embedding") -> DataFrame:
    """Each vector's cluster after ``rounds`` rounds of k-means on ``floor(scale * x)``.

    ``vectors`` has ``vec_id`` (long) and lists of numbers; other columns are
    ignored.  Clusters start at the first ``clusters`` vectors by
    ``start_order``, equal ones by their components; with fewer vectors there
    are fewer clusters.  Equally near centroids: the one with the smaller
    number wins.  A centroid moves to the floor of its vectors' mean.

    Returns ``vec_id, cluster, distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all), and
    ``centroid_sha256``, of the centroid's components joined by commas.

    Vectors that are null, of another length, or hold a null or non-finite
    component give no row.  So do those with components so large that squared
    distances may not fit in 64 bits (beyond 131,072 with the values above).
    Repeated rows each count.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    # Differences of two components, squared and summed, have to stay below 2**62.
    limit = (1 << ((62 - (components - 1).bit_length()) // 2 - 1)) - 1
    numbers = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector")) \
        .mapInArrow(_whole_numbers(components, scale, limit), "vec_id long, vector array<int>")
    path = scratch_path(spark, "vectors")
    numbers.write.parquet(path)
    numbers = spark.read.schema("vec_id long, vector array<int>").parquet(path)
    first = np.array([r["vector"] for r in numbers.orderBy(start_order, "vector").limit(clusters).collect()], np.int64)
    if not len(first):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    # With all centroids at zero, all products are zero.
    stored = np.zeros_like(first)
    state = numbers.withColumn("products", F.array_repeat(F.lit(0).cast("long"), len(first)))
    centroids = _Centroids(first, stored)
    for number in range(rounds):
        if number % STORED_EVERY == 0:
            path = scratch_path(spark, "products")
            state.mapInArrow(_updated(centroids), _STATE).write.parquet(path)
            state, stored = spark.read.schema(_STATE).parquet(path), centroids.rows
            centroids = _Centroids(centroids.rows, stored)
        centroids = _Centroids(_moved(state, centroids), stored)
    assigned = state.mapInArrow(_assigned(centroids), "vec_id long, cluster int, distance long")
    sums = {r["cluster"]: r["total"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digest = lambda row: hashlib.sha256(",".join(map(str, row.tolist())).encode()).hexdigest()
    of_cluster = spark.createDataFrame(
        [(c, sums.get(c), sum(sums.values()), digest(row)) for c, row in enumerate(centroids.rows)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(of_cluster), "cluster") \
        .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
