"""Near-duplicate documents: an exact join by the Jaccard similarity of word shingles.

Jaccard distance is a metric, so pivots can divide documents: each belongs to the region of
its nearest pivot, and the triangle inequality bounds how far outside a region its partners
can be, so only documents within that window are copied across. Regions are divided again
until they are small. Most documents of a corpus are at distance 1 from every pivot and
would all share one region. They are set apart first by an exact bound: a document with a
partner has at least four fifths of its shingles in other documents too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import materialize

from .chunks import BLOCK, Lookup, Routes, deal, mix, once_or_twice, unpack, word_hashes
from .components import components

#: Words of a shingle.
SHINGLE = 5
#: Two documents link when WHOLE * shared shingles >= SHARE * all shingles of both.
SHARE, WHOLE = 80, 100
#: Largest distance of a link.
RADIUS = 1 - SHARE / WHOLE
#: Pivots that divide a region, and members below which it is compared pair by pair.
PIVOTS, LEAF = 8, 48
#: Members of a region above which Spark divides it before a task joins it.
REGION = 3000
#: Bytes of packed shingle sets in one chunk.
CHUNK_HASHES = 16_000_000


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the five-word shingles of a text, ASCII letters as lower case.

    A shorter text is one shingle; a text without words has none.
    """
    words = word_hashes(text.encode("utf-8", "replace").lower()) if text else np.zeros(0, np.uint64)
    size = min(len(words), SHINGLE)
    runs = len(words) - size + 1 if size else 0
    out = np.full(runs, size, np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + words[k:k + runs])
    return np.unique(out)


def linked(shared: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether sets of sizes ``a`` and ``b`` with so many shared members link."""
    return WHOLE * shared >= SHARE * (a + b - shared)


class Region:
    """Joins the shingle sets of one region. ``links`` gets pairs that connect every two documents
    which links between members connect, not every link."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        self.ends = np.cumsum(self.sizes)
        self.terms = np.unique(np.concatenate(sets), return_inverse=True)[1] if sets else np.zeros(0, np.int64)
        self.marks = np.zeros(int(self.terms.max(initial=-1)) + 1, bool)
        self.classes = np.arange(len(sets))
        self.links: list[tuple[int, int]] = []

    def compare(self, pivot: int, members: np.ndarray) -> np.ndarray:
        """Distances of ``members`` to a pivot; those near enough are linked with it."""
        own = self.terms[self.ends[pivot] - self.sizes[pivot]:self.ends[pivot]]
        self.marks[own] = True
        sizes = self.sizes[members]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.ends[members] - ends, sizes)
        hits = np.concatenate([[0], np.cumsum(self.marks[self.terms[at]])])
        self.marks[own] = False
        shared = hits[ends] - hits[ends - sizes]
        for i in members[linked(shared, sizes, self.sizes[pivot])]:
            if self.classes[i] != self.classes[pivot]:
                self.links.append((pivot, int(i)))
                self.classes[self.classes == self.classes[i]] = self.classes[pivot]
        return 1 - shared / (sizes + self.sizes[pivot] - shared)

    def join(self, members: np.ndarray) -> None:
        """Connect ``members``. Pairs that are connected already need no comparison."""
        if len(np.unique(self.classes[members])) < 2:
            return
        if len(members) > LEAF:
            # spread over sizes; the first pivot is the member most like the others
            counts = np.bincount(self.terms, minlength=len(self.marks))
            sums = np.concatenate([[0], np.cumsum(counts[self.terms])])
            typical = (sums[self.ends] - sums[self.ends - self.sizes])[members] / self.sizes[members]
            ranked = members[np.argsort(-typical, kind="stable")]
            pivots = ranked[np.linspace(0, len(ranked) - 1, PIVOTS).astype(int)]
            distances = np.stack([self.compare(int(p), members) for p in pivots], 1)
            nearest = distances.argmin(1)
            # x in the region of p, y in another: d(y, p) <= d(x, y) + d(x, p) <= d(y, nearest) + 2 * RADIUS
            window = distances <= distances.min(1)[:, None] + 2 * RADIUS + 1e-9
            parts = [members[window[:, k]] for k in range(PIVOTS) if (nearest == k).any()]
            if max(map(len, parts)) <= 0.8 * len(members):
                for part in parts:
                    self.join(part)
                return
        # too small or too dense to divide: each member not yet connected with all others meets them
        waiting = members
        while len(waiting) > 1:
            names, sizes = np.unique(self.classes[waiting], return_counts=True)
            if len(names) < 2:
                return
            next_one = waiting[self.classes[waiting] == names[sizes.argmin()]][0]
            waiting = waiting[waiting != next_one]
            self.compare(int(next_one), waiting)


def join_region(table: pa.Table) -> pa.Table:
    """Links that connect the members of one region (columns ``node`` and ``hashes``)."""
    nodes, first = np.unique(table.column("node").to_numpy(), return_index=True)
    packed = table.column("hashes").to_pylist()
    region = Region([np.frombuffer(packed[i], np.uint64) for i in first])
    region.join(np.arange(len(nodes)))
    pairs = np.array(region.links, np.int64).reshape(-1, 2)
    return pa.table({"a": nodes[pairs[:, 0]], "b": nodes[pairs[:, 1]]})


def _bounds(n: int) -> tuple[int, int]:
    """How many of its least hashes a set of ``n`` is judged by, and how many of those a partner shares.

    A partner lacks at most a fifth of the set, so of the first n/5 + m of either set's hashes both have m.
    """
    least = -(-SHARE * n // WHOLE)
    m = -(-n // 10)
    return n - least + m, min(m, -(-least // 10))


def shingle_sets(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row per document: ``key``, ``text_hash``, ``n_shingles``, and ``hashes`` (packed) unless it can have no partner."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    dealt, routes = deal(rows, "key", "text")

    def send(table: pa.Table) -> pa.Table:
        sets = [shingle_set(t) for t in table.column("text").to_pylist()]
        least = [s[:_bounds(len(s))[0]] for s in sets]
        owners = np.repeat(np.arange(len(sets)), [len(s) for s in least])
        return routes.ask(table.column("_chunk")[0].as_py(), once_or_twice(np.concatenate(least), owners))

    def keep(left: pa.Table, right: pa.Table) -> pa.Table:
        known = Lookup(unpack(right, "hashes")) if right.num_rows else None
        sizes, kept = [], []
        for t in left.column("text").to_pylist():
            own = shingle_set(t)
            judged, needed = _bounds(len(own))
            sizes.append(len(own))
            may = len(own) and known and len(known.find(own[:judged])[0]) >= needed
            kept.append(own.tobytes() if may else None)
        return pa.table({"key": left.column("key"), "text_hash": left.column("text_hash"),
                         "n_shingles": pa.array(sizes, pa.int64()), "hashes": pa.array(kept, pa.binary())})

    by_chunk = dealt.withColumn("text_hash", F.xxhash64("text")).groupBy("_chunk")
    shared = routes.shared(by_chunk.applyInArrow(send, BLOCK))
    kind = rows.schema["key"].dataType.simpleString()
    return by_chunk.cogroup(shared.groupBy("stop")).applyInArrow(
        keep, f"key {kind}, text_hash bigint, n_shingles bigint, hashes binary")


def candidate_sets(nodes: DataFrame) -> DataFrame:
    """Of distinct sets (``node``, ``hashes``), those with four fifths of their shingles in others.

    Adds ``rarest``, shared shingles of which every partner has one, and ``typical``, in how
    many sets its shingles are on average.
    """
    volume = nodes.agg(F.sum(F.octet_length("hashes"))).first()[0] or 0
    routes = Routes.between(-(-volume // CHUNK_HASHES))
    by_chunk = nodes.select(F.pmod("node", F.lit(routes.chunks)).cast("int").alias("_chunk"), "node", "hashes").groupBy("_chunk")

    def send(table: pa.Table) -> pa.Table:
        hashes = np.sort(unpack(table, "hashes"))
        return routes.ask(table.column("_chunk")[0].as_py(), hashes)

    def keep(left: pa.Table, right: pa.Table) -> pa.Table:
        out = {"node": [], "hashes": [], "rarest": [], "typical": []}
        if left.num_rows and right.num_rows:
            hashes, first = np.unique(unpack(right, "hashes"), return_index=True)
            counts = unpack(right, "counts", np.int64)[first]
            known = Lookup(hashes)
            for node, packed in zip(left.column("node").to_pylist(), left.column("hashes").to_pylist()):
                own = np.frombuffer(packed, np.uint64)
                hit, at = known.find(own)
                if WHOLE * len(hit) < SHARE * len(own):
                    continue
                held = np.ones(len(own), np.int64)
                held[hit] = counts[at]
                order = np.lexsort((own, held))[:len(own) - -(-SHARE * len(own) // WHOLE) + 1]
                out["node"].append(node)
                out["hashes"].append(packed)
                out["rarest"].append(own[order[held[order] > 1]].view(np.int64))
                out["typical"].append(float(held.mean()))
        return pa.table({k: pa.array(out[k], t) for k, t in zip(out, (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.float64()))})

    shared = routes.shared(by_chunk.applyInArrow(send, BLOCK))
    return by_chunk.cogroup(shared.groupBy("stop")).applyInArrow(
        keep, "node bigint, hashes binary, rarest array<bigint>, typical double")


def divide(members: DataFrame, size: int = REGION) -> tuple[DataFrame, DataFrame]:
    """Divide regions of more than ``size`` members around a pivot.

    ``members`` has ``region``, ``node``, ``hashes`` and ``typical``. Returns links with the pivots,
    and members of smaller regions (``part``) that together hold every other link between documents
    that the pivot doesn't connect: rings by distance to the pivot meet only the rings within reach.
    """
    pivots = members.groupBy("region").agg(F.max_by("node", F.struct("typical", "node")).alias("pivot"))
    pivots = pivots.join(members.select(F.col("node").alias("pivot"), F.col("hashes").alias("pivot_hashes")), "pivot")
    both = members.join(pivots, "region")

    def measure(batches):
        for batch in batches:
            t = pa.Table.from_batches([batch])
            near, distances = [], []
            for own, other in zip(t.column("hashes").to_pylist(), t.column("pivot_hashes").to_pylist()):
                a, b = np.frombuffer(own, np.uint64), np.frombuffer(other, np.uint64)
                shared = len(np.intersect1d(a, b, assume_unique=True))
                near.append(bool(linked(shared, len(a), len(b))))
                distances.append(1 - shared / (len(a) + len(b) - shared))
            t = t.select(["region", "node", "hashes", "pivot"])
            yield from t.append_column("near", pa.array(near)).append_column("distance", pa.array(distances)).to_batches()

    measured = materialize(both.select("region", "node", "hashes", "pivot", "pivot_hashes").mapInArrow(
        measure, "region bigint, node bigint, hashes binary, pivot bigint, near boolean, distance double"), "region-rings")
    ring = F.floor(F.col("distance") / (RADIUS / 4)).cast("int")
    counts = measured.groupBy("region", "near", ring.alias("ring")).count()
    slices = F.ceil(F.col("count") * 2 / size).cast("int")
    counts = counts.select("region", "near", "ring", slices.alias("slices"))
    placed = measured.withColumn("ring", ring).join(counts, ["region", "near", "ring"])
    placed = placed.withColumn("slice", F.pmod(F.xxhash64("node"), F.col("slices")).cast("int"))
    cells = counts.select("region", "near", "ring", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    cells = cells.withColumn("cell", F.struct("near", "ring", "slice"))
    a, b = cells.select("region", F.col("cell").alias("a")), cells.select("region", F.col("cell").alias("b"))
    meet = a.join(b, "region").where(
        (F.col("a") <= F.col("b")) & ~(F.col("a.near") & F.col("b.near")) & (F.abs(F.col("a.ring") - F.col("b.ring")) <= 5))
    meet = meet.withColumn("part", F.xxhash64("region", "a", "b"))
    visits = meet.select("region", "part", F.explode(F.array_distinct(F.array("a", "b"))).alias("cell"))
    visits = visits.select("region", "part", "cell.near", "cell.ring", "cell.slice")
    links = measured.where("near AND node <> pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b"))
    return links, placed.join(visits, ["region", "near", "ring", "slice"]).select("part", "node", "hashes")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", region_size: int = REGION) -> DataFrame:
    """Groups of documents that links of similarity 0.8 or more connect.

    One row per input row: ``key``, ``text_hash``, ``n_shingles`` and ``component_id``, the smallest
    key reachable by links, the row's own included. Texts without words link with nothing; a NULL
    key takes part but is never the smallest. Rows with one key and different texts are judged apart.
    """
    sets = materialize(shingle_sets(docs, key, text).withColumn("node", F.xxhash64("hashes", "n_shingles")), "shingle-sets")
    maybe = sets.where("hashes IS NOT NULL")
    # equal sets are one node of the graph
    nodes = maybe.groupBy("node").agg(F.min("key").alias("least"), F.max("hashes").alias("hashes"))
    near = materialize(candidate_sets(nodes), "near-sets")
    keys = near.select("node", "typical", F.explode("rarest").alias("shingle"))
    centres = keys.groupBy("shingle").agg(F.max_by("node", F.struct("typical", "node")).alias("centre"))
    touching = keys.join(centres, "shingle").where("node <> centre").select("node", "centre").distinct()
    regions = components(touching, "node", "centre").withColumnRenamed("component", "region")
    members = materialize(near.join(regions, "node").select("region", "node", "hashes", "typical"), "regions")
    sizes = members.groupBy("region").count()
    large = sizes.where(F.col("count") > region_size).select("region")
    links = members.join(large, "region", "left_anti").select("region", "node", "hashes").groupBy("region").applyInArrow(
        join_region, "a bigint, b bigint")
    if large.limit(1).count():
        with_pivot, parts = divide(members.join(large, "region", "left_semi"), region_size)
        links = links.unionByName(with_pivot).unionByName(parts.groupBy("part").applyInArrow(join_region, "a bigint, b bigint"))
    joined = components(links)
    least = maybe.groupBy("node").agg(F.min("key").alias("least"))
    named = least.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    ids = named.groupBy("component").agg(F.min("least").alias("component_id"))
    names = named.join(ids, "component").select("node", "component_id")
    columns = [F.col("key").alias(key), "text_hash", "n_shingles"]
    alone = sets.where("hashes IS NULL").select(*columns, F.col("key").alias("component_id"))
    return maybe.join(names, "node").select(*columns, "component_id").unionByName(alone)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document. Columns: ``doc_id``, ``n_shingles``, ``component_id``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return near_duplicate_groups(docs).select("doc_id", "n_shingles", "component_id")
