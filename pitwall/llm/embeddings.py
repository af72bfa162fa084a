"""Near-duplicate embeddings through an inverted multi-index.

Two codebooks, one for each half of a vector, form a grid of cells, finer for larger tables. A
vector takes cells from a heap, in order of the summed distances of its halves to their centroids
(the multi-sequence order), until vectors just similar enough would have been met with the target
recall; candidates are then verified by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import materialize

from .components import components
from .neighbours import DRAWN_PER_CENTROID, MOST_CENTROIDS, MultiIndex, unit_vectors

#: Least cosine of a link.
COSINE = 0.93
#: Share of partners at exactly the least cosine that the visited cells must hold.
RECALL = 0.99
#: Vectors on either side of one task's comparison, and visitors compared at once.
BLOCK, STEP = 4000, 500


def search_reach(index: MultiIndex, vectors: np.ndarray) -> float:
    """How much farther than its nearest cell a vector must search, judged by made-up partners of unit
    ``vectors``: at exactly the least cosine, in random directions."""
    away = np.random.default_rng(0).normal(size=vectors.shape)
    away -= (away * vectors).sum(1)[:, None] * vectors
    away /= np.maximum(np.linalg.norm(away, axis=1), 1e-12)[:, None]
    cells = index.cells(COSINE * vectors + np.sqrt(1 - COSINE**2) * away)
    costs = (side[np.arange(len(side)), cell] - side.min(1) for side, cell in zip(index.halves(vectors), cells))
    return float(np.quantile(sum(costs), RECALL)) + 1e-9


def visits(index: MultiIndex, reach: float, vectors: np.ndarray) -> Iterator[list[tuple[int, int]]]:
    """For each vector, its own cell and then the others it visits. Of two cells that would visit each other
    only the lower one does, so each pair of vectors meets once."""
    for left, right, cells in zip(*index.halves(vectors), index.traverse(vectors)):
        home = next(cells)
        limit = left[home[0]] + right[home[1]] + reach
        near = takewhile(lambda c: left[c[0]] + right[c[1]] <= limit, cells)
        yield [home, *(c for c in near if c > home)]


def compare(table: pa.Table) -> pa.Table:
    """Links between the visitors of a block and the vectors at home in it: for each vector its number of
    linked vectors (``links``, copies counted), and pairs (``b`` not NULL) that connect all of them.

    A block holds cells with one left centroid, ``shelf``; ``rights`` names those that a visitor compares with.
    """
    nodes, copies, l, r = (table.column(c).to_numpy() for c in ("node", "copies", "l", "r"))
    shelf, at_home = table.column("shelf")[0].as_py(), table.column("at_home").to_numpy()
    vectors = unit_vectors(table.column("embedding").combine_chunks(), table.column("size")[0].as_py())
    home, guests = np.flatnonzero(at_home), np.flatnonzero(~at_home)
    home = home[np.argsort(r[home], kind="stable")]
    rights = table.column("rights").to_pylist()
    visitor = np.repeat(guests, [len(rights[g]) for g in guests])
    wanted = np.array([cell for g in guests for cell in rights[g]], np.int64)
    order = np.argsort(wanted, kind="stable")
    visitor, wanted = visitor[order], wanted[order]
    names, place = np.unique(nodes, return_inverse=True)
    links, classes, pairs = np.zeros(len(names), np.int64), np.arange(len(names)), []
    for cell in np.unique(r[home]):
        members = home[slice(*np.searchsorted(r[home], [cell, cell + 1]))]
        callers = visitor[slice(*np.searchsorted(wanted, [cell, cell + 1]))]
        for some in (callers[i:i + STEP] for i in range(0, len(callers), STEP)):
            near = vectors[some] @ vectors[members].T >= COSINE
            # a vector that visits its own cell meets each neighbour there once
            own = (l[some] == shelf) & (r[some] == cell)
            near &= ~own[:, None] | (nodes[some][:, None] < nodes[members])
            links[place[some]] += near @ copies[members]
            links[place[members]] += copies[some] @ near
            for i in np.flatnonzero(near.any(1)):
                g, found = place[some[i]], place[members[near[i]]]
                for c in np.unique(classes[found]):
                    if c != classes[g]:
                        pairs.append((names[g], names[found[classes[found] == c][0]]))
                        classes[classes == c] = classes[g]
    told = np.flatnonzero(links)
    a = np.concatenate([names[told], np.array([p[0] for p in pairs], np.int64)])
    b = pa.array([None] * len(told) + [int(p[1]) for p in pairs], pa.int64())
    return pa.table({"a": a, "b": b, "links": np.concatenate([links[told], np.zeros(len(pairs), np.int64)])})


def link_embeddings(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Links of cosine 0.93 or more between vectors with one label, found with a recall of about 0.99.

    One row per input row: ``key``, ``n_links`` (other rows linked directly), ``component_id``
    (smallest key reachable) and ``kept`` (it is the row's own). Rows without a label, and vectors
    that are NULL, empty, zero or hold NULL or non-finite components, link with nothing. Copies of a
    vector are compared once.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = F.coalesce(finite & F.exists(vector, lambda x: x != 0) & F.col(label).isNotNull(), F.lit(False))
    all_rows = rows.select(F.col(key).alias("key"), F.when(valid, F.xxhash64(label, vector)).alias("node"),
                           F.col(label).cast("string").alias("label"), F.col(vector).alias("embedding"))
    nodes = materialize(all_rows.where("node IS NOT NULL").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("key").alias("least"), F.first("label").alias("label"),
        F.first("embedding").alias("embedding")).withColumn("size", F.size("embedding")), "vectors")
    common = nodes.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    size, count = (common["size"], common["count"]) if common else (2, 0)
    centroids = min(MOST_CENTROIDS, max(1, round(count ** (1 / 3))))
    drawn = nodes.where(F.col("size") == size).orderBy(F.xxhash64("node"), "node").limit(DRAWN_PER_CENTROID * centroids).select("embedding").toArrow()
    sample = unit_vectors(drawn.column(0).combine_chunks(), size) if len(drawn) else np.eye(size)
    index = MultiIndex.fit(sample, centroids)
    reach = search_reach(index, sample)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector's own cell, and the right centroids it visits for each left one. Vectors of an uncommon size share one cell."""
        for batch in batches:
            cells = [[(0, 0)]] * len(batch)
            fits = np.flatnonzero(batch.column("size").to_numpy() == index.size)
            if len(fits):
                units = unit_vectors(batch.column("embedding").take(pa.array(fits)), index.size)
                for i, found in zip(fits, visits(index, reach, units)):
                    cells[i] = found
            shelves = []
            for found in cells:
                by_left: dict[int, list[int]] = {}
                for left, right in found:
                    by_left.setdefault(left, []).append(right)
                shelves.append([{"shelf": left, "rights": rights} for left, rights in by_left.items()])
            kind = pa.list_(pa.struct([("shelf", pa.int64()), ("rights", pa.list_(pa.int64()))]))
            home = np.array([found[0] for found in cells], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home[:, 0]), pa.array(home[:, 1]), pa.array(shelves, kind)],
                                             [*batch.schema.names, "l", "r", "visits"])

    kind = nodes.schema["embedding"].dataType.simpleString()
    placed = materialize(nodes.select("node", "copies", "label", "size", "embedding").mapInArrow(
        place, f"node bigint, copies bigint, label string, size int, embedding {kind}, l bigint, r bigint, "
               "visits array<struct<shelf: bigint, rights: array<bigint>>>"), "vector-cells")
    own = ["node", "copies", "label", "size", "embedding", "l", "r"]
    homes = placed.select(*own, F.col("l").alias("shelf"), F.lit(None).cast("array<bigint>").alias("rights"), F.lit(True).alias("at_home"))
    guests = placed.select(*own, F.explode("visits").alias("visit")).select(*own, "visit.*", F.lit(False).alias("at_home"))
    # crowded shelves are cut into slices, and every slice of vectors meets every slice of visitors
    block = ["label", "size", "shelf"]
    slices = lambda rows, name: rows.groupBy(*block).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    counts = slices(homes, "home_slices").join(slices(guests, "guest_slices"), block)
    one = lambda n: F.array(F.pmod(F.xxhash64("node"), F.col(n)).cast("int"))
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    blocks = homes.join(counts, block).withColumns({"h": one("home_slices"), "g": every("guest_slices")}).unionByName(
        guests.join(counts, block).withColumns({"h": every("home_slices"), "g": one("guest_slices")}))
    blocks = blocks.withColumn("h", F.explode("h")).withColumn("g", F.explode("g")).drop("home_slices", "guest_slices")
    # one key for each block: grouped by columns of the join above, all slices of a shelf would stay in its task
    found = materialize(blocks.withColumn("block", F.xxhash64(*block, "h", "g")).groupBy("block").applyInArrow(compare, "a bigint, b bigint, links bigint"), "vector-links")
    joined = components(found.where("b IS NOT NULL"))
    named = nodes.select("node", "copies", "least").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    ids = named.groupBy("component").agg(F.min("least").alias("component_id"))
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    facts = named.join(ids, "component").join(counts, "node", "left").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    linked = all_rows.where("node IS NOT NULL").select("key", "node").join(facts, "node").select("key", "n_links", "component_id")
    alone = all_rows.where("node IS NULL").select("key", F.lit(0).cast("bigint").alias("n_links"), F.col("key").alias("component_id"))
    return linked.unionByName(alone).select(
        F.col("key").alias(key), "n_links", "component_id", F.col("key").eqNullSafe(F.col("component_id")).alias("kept"))


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every embedding. Columns: ``vec_id``, ``n_links``, ``component_id``, ``kept``."""
    return link_embeddings(spark.read.parquet(f"{root}/embeddings.parquet"))
