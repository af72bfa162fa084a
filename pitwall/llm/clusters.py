"""K-means over whole-number vectors, with exact sums and bounds kept in heaps.

Vectors are packed into shards. For each cluster a shard keeps a heap of its vectors, ordered by how
much farther their second nearest centroid is than their own. Centroids that move use up that gap:
their drift is added up per cluster and compared with the top of the heap, so a pass pops and measures
only vectors whose gap may be gone, and all others keep their cluster without being looked at. Shards
never meet: a pass shuffles nothing but the sums of the vectors that changed cluster.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import materialize

#: Vectors in one shard.
SHARD = 4096
#: Largest size of a scaled component; squared distances then fit 64 bits.
LARGEST = 2**27
#: Gaps are lowered by this share of the two distances, which covers the rounding of their roots.
ROUNDING = 1e-12
STATE = "ids array<bigint>, points array<int>, labels array<int>, gaps array<double>, places array<int>, ends array<int>, moved array<bigint>"


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every point to every centroid."""
    return np.stack([((points - c) ** 2).sum(1) for c in centroids], axis=1)


@dataclass
class Centroids:
    """Centroids, and the sums and counts of the vectors assigned to them, all exact."""

    at: np.ndarray
    drift: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        k, size = self.at.shape
        self.drift, self.counts, self.sums = np.zeros(k), [0] * k, [[0] * size for _ in range(k)]

    def follow(self, moved: dict[int, int]) -> None:
        """Take in the vectors that changed cluster and put every non-empty centroid at the floor of its mean."""
        k, size = self.at.shape
        before = self.at
        self.at = before.copy()
        for c in range(k):
            self.counts[c] += moved.get(k * size + c, 0)
            self.sums[c] = [s + moved.get(c * size + i, 0) for i, s in enumerate(self.sums[c])]
            if self.counts[c]:
                self.at[c] = [s // self.counts[c] for s in self.sums[c]]
        way = np.sqrt(((self.at - before) ** 2).sum(1).astype(float))
        for c in range(k):  # its own centroid may have moved away and any other one nearer
            self.drift[c] += way[c] + max(np.delete(way, c), default=0)


class Shard:
    """Packed vectors with their clusters and one heap for each cluster."""

    def __init__(self, ids: pa.Array, points: np.ndarray, labels: np.ndarray, heaps: list[list[tuple[float, int]]]):
        self.ids, self.points, self.labels, self.heaps = ids, points, labels, heaps

    @classmethod
    def of(cls, row: dict[str, pa.Scalar], size: int) -> Shard:
        numbers = lambda name: row[name].values.to_numpy(zero_copy_only=False)
        entries, ends = list(zip(numbers("gaps").tolist(), numbers("places").tolist())), numbers("ends").tolist()
        return cls(row["ids"].values, numbers("points").astype(np.int64).reshape(-1, size), numbers("labels").copy(),
                   [entries[a:b] for a, b in zip([0, *ends], ends)])

    def assign(self, centroids: Centroids) -> np.ndarray:
        """Measure the vectors whose gap has expired. Returns the change in every cluster's sums, then counts."""
        k, size = centroids.at.shape
        expired = []
        for heap, drift in zip(self.heaps, centroids.drift.tolist()):
            while heap and heap[0][0] <= drift:
                expired.append(heapq.heappop(heap)[1])
        expired = np.array(expired, int)
        distances = squared_distances(self.points[expired], centroids.at)
        nearest = distances.argmin(1)  # the smaller number where two are level
        if k > 1:
            two = np.sqrt(np.partition(distances, 1, axis=1)[:, :2].astype(float))
            gaps = two[:, 1] - two[:, 0] - ROUNDING * two.sum(1)
        else:
            gaps = np.full(len(expired), np.inf)
        for place, c, gap in zip(expired.tolist(), nearest.tolist(), gaps.tolist()):
            heapq.heappush(self.heaps[c], (gap + centroids.drift[c], place))
        changed = self.labels[expired] != nearest
        at, old, new = self.points[expired[changed]], self.labels[expired[changed]], nearest[changed]
        sums, counts = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for c in range(k):
            sums[c] = at[new == c].sum(0) - at[old == c].sum(0)
            counts[c] = (new == c).sum() - (old == c).sum()
        self.labels[expired] = nearest
        return np.concatenate([sums.ravel(), counts])

    def row(self, moved: np.ndarray) -> pa.RecordBatch:
        entries = [e for heap in self.heaps for e in heap]
        values = [self.ids, self.points.ravel().astype(np.int32), self.labels.astype(np.int32), np.array([e[0] for e in entries], float),
                  np.array([e[1] for e in entries], np.int32), np.cumsum([len(h) for h in self.heaps], dtype=np.int32), moved]
        names = ["ids", "points", "labels", "gaps", "places", "ends", "moved"]
        return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(v)], pa.array(v)) for v in values], names)


def shards(batches: Iterator[pa.RecordBatch], size: int, clusters: int) -> Iterator[Shard]:
    """Pack rows of id and vector, none of them assigned yet: every vector's gap has expired."""
    for batch in batches:
        for start in range(0, len(batch), SHARD):
            part = batch.slice(start, SHARD)
            points = part.column(1).flatten().to_numpy().astype(np.int64).reshape(-1, size)
            heap = [(-math.inf, i) for i in range(len(part))]
            yield Shard(part.column(0), points, np.full(len(part), -1, np.int32), [heap, *[[] for _ in range(clusters - 1)]])


def whole_vectors(rows: DataFrame, key: str, vector: str, size: int, scale: int) -> DataFrame:
    """``id`` and ``point`` (components as whole numbers) of the rows that can be clustered."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = (F.size(vector) == size) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    return rows.where(F.coalesce(usable, F.lit(False))).select(F.col(key).cast("bigint").alias("id"), scaled.cast("array<int>").alias("point"))


def cluster_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", clusters: int = 16, rounds: int = 3,
                    size: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """Clusters after ``rounds`` moves of the centroids, the same however the rows are dealt out.

    Components become ``floor(scale * x)``. The first centroids are the vectors with the smallest
    SHA-256 of ``seed:key``; a centroid moves to the floor of its vectors' mean, and an empty one stays.
    One row per vector: ``key``, ``cluster`` (of two equally near the smaller number), ``distance``
    (squared), ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over all) and
    ``centroid_sha256`` (of the final centroid's components, joined by commas).

    Vectors that are NULL, of another length, or hold a component that is NULL, not finite or
    beyond 2**27 after scaling are left out. Repeated rows count as often as they occur. With fewer
    vectors than clusters each starts one; an empty table gives an empty result.
    """
    points = whole_vectors(rows, key, vector, size, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = points.orderBy(order, "point").limit(clusters).collect()
    centroids = Centroids(np.array([r.point for r in first], np.int64).reshape(-1, size))
    k = len(first)
    state = None
    for turn in range(rounds + 1 if k else 0):
        def assign(batches: Iterator[pa.RecordBatch], now: Centroids = centroids, packed: bool = state is not None) -> Iterator[pa.RecordBatch]:
            rows = (Shard.of({n: b.column(n)[i] for n in b.schema.names}, size) for b in batches for i in range(len(b)))
            for shard in rows if packed else shards(batches, size, k):
                yield shard.row(shard.assign(now))

        state = materialize((points if state is None else state).mapInArrow(assign, STATE), "clusters")
        if turn < rounds:
            moved = state.select(F.posexplode("moved").alias("at", "by")).where("by <> 0").groupBy("at").agg(
                F.sum(F.col("by").cast("decimal(38,0)")).alias("by"))
            centroids.follow({r["at"]: int(r["by"]) for r in moved.collect()})  # one row per component of a centroid

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                shard = Shard.of({n: batch.column(n)[i] for n in batch.schema.names}, size)
                distance = ((shard.points - centroids.at[shard.labels]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays([shard.ids, pa.array(shard.labels), pa.array(distance)], ["id", "cluster", "distance"])

    spark = rows.sparkSession
    schema = "id bigint, cluster int, distance bigint"
    placed = state.mapInArrow(measure, schema) if k else spark.createDataFrame([], schema)
    inertia = {r["cluster"]: int(r["sum"]) for r in placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum")).collect()}
    facts = [(c, inertia.get(c, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, at)).encode()).hexdigest())
             for c, at in enumerate(centroids.at.tolist())]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return placed.join(F.broadcast(facts), "cluster").select(  # one row per cluster
        F.col("id").cast(rows.schema[key].dataType).alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every embedding, see :func:`cluster_vectors`."""
    return cluster_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
