"""Nearest neighbours by cosine, through an inverted multi-index.

Vectors are scaled to length one and cut in halves; each half is quantised by a codebook of its own, and
the pairs of centroids form a grid of cells that list their vectors. A search takes cells from a heap, in
order of the summed distances of the query's halves to both centroids, and ranks the vectors found there by
their exact cosine. How many cells a search visits follows from a number of queries that are also
compared with every vector.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.session import materialize

#: Most centroids of one codebook. Below it their number is the cube root of the number of vectors, so
#: that both the cells and the vectors in each grow with the table.
MOST_CENTROIDS = 512
#: Vectors drawn for each centroid when codebooks are fitted.
DRAWN_PER_CENTROID = 64
#: Queries that are compared with every vector to learn how far searches must go.
TRIALS = 256
#: Share of the true neighbours of these queries that must lie in the cells visited.
RECALL = 0.96
#: Vectors, and queries, that one task compares; larger slices are copied less often and need more memory.
VECTORS, QUERIES = 65_536, 32_768
#: Queries compared at once.
STEP = 128
#: Rounding that two ways of computing one cosine may differ by.
SLACK = 1e-9


def unit_vectors(packed: pa.Array, size: int) -> np.ndarray:
    """Rows of length one from a column of equally long lists. Very large and very small components keep a finite length."""
    vectors = packed.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def gaps(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every centroid."""
    return np.maximum((points**2).sum(1)[:, None] + (centroids**2).sum(1) - 2 * points @ centroids.T, 0)


def fit_codebook(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """``count`` centroids (fewer when there are fewer points) by k-means from evenly spread points."""
    centroids = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = gaps(points, centroids).argmin(1)
        held = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        centroids[held > 0] = sums[held > 0] / held[held > 0, None]
    return centroids


@dataclass
class MultiIndex:
    """Codebooks for both halves of vectors with ``size`` components."""

    size: int
    left: np.ndarray
    right: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, count: int) -> MultiIndex:
        half = vectors.shape[1] // 2
        return cls(vectors.shape[1], fit_codebook(vectors[:, :half], count), fit_codebook(vectors[:, half:], count))

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.size // 2
        return gaps(vectors[:, :half], self.left), gaps(vectors[:, half:], self.right)

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The centroids that stand for each vector."""
        left, right = self.halves(vectors)
        return left.argmin(1), right.argmin(1)

    def traverse(self, vectors: np.ndarray) -> Iterator[Iterator[tuple[int, int]]]:
        """For each vector, all cells by the summed distance of its halves to their centroids."""
        left, right = self.halves(vectors)
        for costs in zip(left, right):
            yield self._by_cost(*costs)

    @staticmethod
    def _by_cost(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, int]]:
        lefts, rights = np.argsort(left, kind="stable").tolist(), np.argsort(right, kind="stable").tolist()
        a, b = left[lefts].tolist(), right[rights].tolist()
        # a cell is offered once all cells that are nearer on one side and level on the other are out
        taken, queue = [0] * len(a), [(a[0] + b[0], 0, 0)]
        while queue:
            _, i, j = heapq.heappop(queue)
            yield lefts[i], rights[j]
            taken[i] = j + 1
            if i + 1 < len(a) and taken[i + 1] == j:
                heapq.heappush(queue, (a[i + 1] + b[j], i + 1, j))
            if j + 1 < len(b) and (i == 0 or taken[i - 1] > j + 1):
                heapq.heappush(queue, (a[i] + b[j + 1], i, j + 1))


def best_matches(queries: np.ndarray, vectors: np.ndarray, visited: np.ndarray | None, groups: np.ndarray | None, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, the ``k`` best of ``vectors`` and all that tie with the last of them, with exact cosines.

    Only the groups that a query visits count (``visited``, a row per query): ``vectors`` come sorted by group.
    """
    if len(queries) > STEP:
        for i in range(0, len(queries), STEP):
            yield from best_matches(queries[i:i + STEP], vectors, None if visited is None else visited[i:i + STEP], groups, k)
        return
    if visited is None:
        near = queries @ vectors.T
    else:
        near = np.full((len(queries), len(vectors)), -np.inf)
        edges = np.searchsorted(groups, np.arange(visited.shape[1] + 1))
        for g in np.flatnonzero(np.diff(edges)):
            guests = np.flatnonzero(visited[:, g])
            near[guests, edges[g]:edges[g + 1]] = queries[guests] @ vectors[edges[g]:edges[g + 1]].T
    bar = np.partition(near, -k, axis=1)[:, -k] if len(vectors) > k else np.full(len(queries), -np.inf)
    for query, row, least in zip(queries, near, bar):
        found = np.flatnonzero((row >= least - SLACK) & (row > -np.inf))
        exact = (vectors[found] * query).sum(1)
        if len(found) > k:
            kept = exact >= np.partition(exact, -k)[-k]
            found, exact = found[kept], exact[kept]
        yield found, exact


def _usable(vector: str) -> Column:
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(whole & F.exists(vector, lambda x: x != 0), F.lit(False))


def _index(vectors: DataFrame) -> tuple[MultiIndex, DataFrame]:
    """Codebooks for the most common length of ``vectors``, and the vectors with their cells (``l``, ``r``).
    Those of another length share the cell 0, 0 of that length."""
    common = vectors.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    size, count = (common["size"], common["count"]) if common else (2, 0)
    centroids = min(MOST_CENTROIDS, max(1, round(count ** (1 / 3))))
    drawn = vectors.where(F.col("size") == size).orderBy(F.xxhash64("node"), "node").limit(DRAWN_PER_CENTROID * centroids).select("embedding").toArrow()
    sample = unit_vectors(drawn.column(0).combine_chunks(), size) if len(drawn) else np.eye(size)
    index = MultiIndex.fit(sample, centroids)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = np.zeros((2, len(batch)), np.int64)
            fits = np.flatnonzero(batch.column(1).to_numpy() == index.size)
            if len(fits):
                left[fits], right[fits] = index.cells(unit_vectors(batch.column(2).take(pa.array(fits)), index.size))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(left), pa.array(right)], [*batch.schema.names, "l", "r"])

    rows = vectors.select("node", "size", "embedding", "keys")
    kind = rows.schema["embedding"].dataType.simpleString()
    return index, materialize(rows.mapInArrow(place, f"node bigint, size int, embedding {kind}, keys array<bigint>, l bigint, r bigint"), "vector-cells")


def _cells_to_visit(index: MultiIndex, placed: DataFrame, asked: DataFrame, k: int) -> int:
    """Cells that searches must visit to meet enough of the true neighbours of a bounded number of queries."""
    fitting = F.col("size") == index.size
    drawn = asked.where(fitting).orderBy(F.xxhash64(F.lit(1), "node"), "node").limit(TRIALS).select("node", "embedding").toArrow()
    if not len(drawn):
        return 1
    nodes, queries = drawn.column(0).to_numpy(), unit_vectors(drawn.column(1).combine_chunks(), index.size)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best matches of every trial query in one partition."""
        best: list[list[tuple[float, int, int]]] = [[] for _ in queries]
        for batch in batches:
            others, left, right = (batch.column(i).to_numpy() for i in (0, 2, 3))
            for i, (found, cosines) in enumerate(best_matches(queries, unit_vectors(batch.column(1), index.size), None, None, k + 1)):
                rows = [(c, int(left[j]), int(right[j])) for j, c in zip(found, cosines) if others[j] != nodes[i]]
                best[i] = heapq.nlargest(k, best[i] + rows)
        rows = [(i, *row) for i, found in enumerate(best) for row in found]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["query", "cosine", "l", "r"])

    found = placed.where(fitting).select("node", "embedding", "l", "r").mapInArrow(compare, "query bigint, cosine double, l bigint, r bigint")
    order = Window.partitionBy("query").orderBy(F.desc("cosine"), "l", "r")
    wanted: dict[int, list[tuple[int, int]]] = {}
    for row in found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).collect():  # k rows per trial query
        wanted.setdefault(row.query, []).append((row.l, row.r))
    needed = []
    for i, cells in enumerate(index.traverse(queries)):
        left = wanted.get(i, [])
        for visits, cell in enumerate(cells, 1):
            if not left:
                break
            needed += [visits] * left.count(cell)
            left = [c for c in left if c != cell]
    return int(np.quantile(needed, RECALL, method="higher")) if needed else 1


def nearest_neighbours(rows: DataFrame, queries: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of every row that ``queries`` (a condition on ``key``) holds for.

    Nearness is the cosine in double precision. Columns: ``query_id``, ``rank`` (from 1; ties go to the
    smaller key), ``vec_id`` and ``score``. About 0.96 of the true neighbours are found; a query has
    fewer than ``k`` rows only where the table holds no more.

    Rows without a key, and vectors that are NULL, empty, zero or hold NULL or non-finite components,
    take no part. Vectors of different lengths are never compared. Rows repeated with key and vector count
    once. Copies of a vector are compared once, however many there are: only the smallest keys among them
    can be among the nearest.
    """
    named = rows.where(F.col(key).isNotNull() & _usable(vector)).select(
        F.col(key).cast("bigint").alias("key"), F.col(vector).alias("embedding"), F.coalesce(queries, F.lit(False)).alias("asks"),
        F.xxhash64(vector).alias("node"))
    smallest = Window.partitionBy("node").orderBy("key")
    keys = named.select("node", "key").distinct().withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= k + 1)
    vectors = named.groupBy("node").agg(F.first("embedding").alias("embedding")).withColumn("size", F.size("embedding"))
    vectors = vectors.join(keys.groupBy("node").agg(F.collect_list("key").alias("keys")), "node")
    index, placed = _index(materialize(vectors, "distinct-vectors"))
    asking = materialize(named.where("asks").select("key", "node").distinct(), "queries")
    asked = materialize(placed.select("node", "size", "embedding").join(asking.select("node").distinct(), "node"), "query-vectors")
    visits = _cells_to_visit(index, placed, asked, k)
    held = np.zeros((len(index.left), len(index.right)), np.int64)
    for cell in placed.where(F.col("size") == index.size).groupBy("l", "r").agg(F.sum(F.size("keys")).alias("n")).collect():  # at most MOST_CENTROIDS squared
        held[cell.l, cell.r] = cell.n

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The cells that each query visits, one row for each left centroid. A query goes on past ``visits`` cells until they list enough vectors."""
        for batch in batches:
            out: list[tuple[int, int, list[int]]] = []
            sizes, names = batch.column(1).to_numpy(), batch.column(0).to_pylist()
            fits = np.flatnonzero(sizes == index.size)
            out += [(names[i], 0, [0]) for i in np.flatnonzero(sizes != index.size)]
            if len(fits):
                for i, cells in zip(fits, index.traverse(unit_vectors(batch.column(2).take(pa.array(fits)), index.size))):
                    by_left: dict[int, list[int]] = {}
                    listed = 0
                    for n, (left, right) in enumerate(cells):
                        if n >= visits and listed > k:
                            break
                        if held[left, right]:
                            by_left.setdefault(left, []).append(right)
                            listed += held[left, right]
                    out += [(names[i], left, rights) for left, rights in by_left.items()]
            if out:
                node, left, rights = zip(*out)
                yield pa.RecordBatch.from_arrays([pa.array(node, pa.int64()), pa.array(left, pa.int64()), pa.array(rights, pa.list_(pa.int64()))], ["node", "l", "rights"])

    visiting = materialize(asked.select("node", "size", "embedding").mapInArrow(search, "node bigint, l bigint, rights array<bigint>"), "visits")
    visiting = visiting.join(asked, "node")
    # crowded lists are cut into slices, and every slice of vectors meets every slice of queries
    slices = lambda side, most, name: side.groupBy("size", "l").agg(F.ceil(F.count("*") / most).cast("int").alias(name))
    counts = slices(placed, VECTORS, "v_slices").join(slices(visiting, QUERIES, "q_slices"), ["size", "l"])
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    shelves = placed.join(counts, ["size", "l"]).select("size", "l", "r", "keys", "embedding", own("v_slices").alias("v"), every("q_slices").alias("q"))
    guests = visiting.join(counts, ["size", "l"]).select("size", "l", "rights", "node", "embedding", own("q_slices").alias("q"), every("v_slices").alias("v"))

    def compare(found: pa.Table, asked: pa.Table) -> pa.Table:
        nodes, matches, scores = [], [], []
        if len(found) and len(asked):
            size = found.column("size")[0].as_py()
            found = found.sort_by([("r", "ascending")])
            groups, names = found.column("r").to_numpy(), asked.column("node").to_numpy()
            visited = np.zeros((len(asked), int(groups[-1]) + 1), bool)
            for i, rights in enumerate(asked.column("rights").to_pylist()):
                visited[i, [r for r in rights if r < visited.shape[1]]] = True
            arrays = (unit_vectors(t.column("embedding").combine_chunks(), size) for t in (asked, found))
            for name, (at, cosines) in zip(names, best_matches(*arrays, visited, groups, k + 1)):
                nodes.append(np.full(len(at), name))
                matches.append(at)
                scores.append(cosines)
        flat = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts])
        keys = found.column("keys").take(pa.array(flat(matches, np.int64)))
        return pa.table({"node": flat(nodes, np.int64), "keys": keys, "score": flat(scores, float)})

    block = ["size", "l", "v", "q"]
    met = shelves.groupBy(*block).cogroup(guests.groupBy(*block)).applyInArrow(compare, "node bigint, keys array<bigint>, score double")
    listed = met.select("node", "score", F.explode("keys").alias("vec_id"))
    nearest = Window.partitionBy("node").orderBy(F.desc("score"), "vec_id")
    best = listed.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1).groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("best"))  # k + 1 rows
    others = F.slice(F.filter("best", lambda b: b.vec_id != F.col("key")), 1, k)
    return asking.join(best, "node").select(F.col("key").alias("query_id"), F.posexplode(others).alias("rank", "match")).select(
        "query_id", (F.col("rank") + 1).cast("int").alias("rank"), "match.vec_id", "match.score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, see :func:`nearest_neighbours`."""
    return nearest_neighbours(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
