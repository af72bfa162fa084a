"""Which beginnings conversations share: a trie of turns, counted with vertical bitmaps.

Conversations are dealt into shards by ranges of their ids. A shard indexes its turns by position: for
each turn that occurs there, the set of conversations that have it, as the bits of one number. Walking
the trie depth first, a beginning's conversations are the bits left after intersecting its parent's
with the postings of its last turn, and their count is the number of bits.

Beginnings are then matched across shards by digest. What is summed over subtrees is counted in the
first shard that holds a beginning only, so every shard can sum its own part by itself and no
task sees more than one shard, however many conversations begin alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.session import materialize

#: Turns in one shard, about; a conversation is never divided.
SHARD_TURNS = 50_000
NODES = ("shard int, place int, size int, up int, node binary, parent binary, depth int, n_convs bigint, least bigint, chars bigint, ends string")


def turn_digest(role: Column, text: Column) -> Column:
    """16 bytes that tell turns apart."""
    return F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)))


def walk(convs: np.ndarray, starts: np.ndarray, turns: list[bytes], chars: np.ndarray) -> Iterator[tuple]:
    """Every distinct beginning of a shard's conversations, parents before children and those of smaller
    conversations first: how many nodes its subtree has (itself included), its parent's place, digest,
    parent's digest, depth, conversations, the smallest of them, length of its last text and, joined by
    commas, those that end there.

    ``turns[starts[i]:starts[i + 1]]`` are the turns of conversation ``i``; ``convs`` ascend.
    """
    lengths = np.diff(starts)
    postings: list[dict[bytes, int]] = [{} for _ in range(int(lengths.max(initial=0)))]
    ended = [0] * (len(postings) + 1)
    for i, (start, length) in enumerate(zip(starts.tolist(), lengths.tolist())):
        ended[length] |= 1 << i
        for depth in range(length):
            at, turn = postings[depth], turns[start + depth]
            at[turn] = at.get(turn, 0) | 1 << i
    nodes: list[list] = []
    # (conversations, depth, digest, parent's place); children go on the stack last to first
    stack = [((1 << len(convs)) - 1, 0, b"", -1)] if len(convs) else []
    while stack:
        members, depth, digest, up = stack.pop()
        first = (members & -members).bit_length() - 1
        done, names = members & ended[depth], []
        left = members ^ done
        while done:
            bit = done & -done
            names.append(str(convs[bit.bit_length() - 1]))
            done ^= bit
        place = len(nodes)
        length = int(chars[starts[first] + depth - 1]) if depth else 0
        nodes.append([1, up, digest, nodes[up][2] if depth else None, depth, members.bit_count(), int(convs[first]), length, ",".join(names) or None])
        children = []
        while left:
            lead = (left & -left).bit_length() - 1
            turn = turns[starts[lead] + depth]
            both = left & postings[depth][turn]
            children.append((both, depth + 1, hashlib.md5(digest + turn).digest(), place))
            left ^= both
        stack.extend(reversed(children))
    for node in reversed(nodes):
        if node[1] >= 0:
            nodes[node[1]][0] += node[0]
    return map(tuple, nodes)


def shard_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The trie of the shard that a partition holds, from rows sorted by conversation and turn.
    A conversation without turns has one row whose turn is NULL."""
    filled = [b for b in batches if len(b)]
    if not filled:
        return
    table = pa.Table.from_batches(filled)
    convs, digests = table.column("conv").to_numpy(), table.column("digest")
    there = digests.is_valid().to_numpy()
    names, first = np.unique(convs, return_index=True)
    starts = np.concatenate([[0], np.cumsum(np.add.reduceat(there.astype(np.int64), first))])
    kept = table.filter(pa.array(there))
    nodes = walk(names, starts, kept.column("digest").to_pylist(), kept.column("chars").to_numpy())
    size, up, node, parent, depth, n_convs, least, chars, ends = zip(*nodes)
    shard = table.column("shard")[0].as_py()
    columns = [pa.array([shard] * len(size), pa.int32()), pa.array(range(len(size)), pa.int32()), pa.array(size, pa.int32()), pa.array(up, pa.int32()),
               pa.array(node, pa.binary()), pa.array(parent, pa.binary()), pa.array(depth, pa.int32()), pa.array(n_convs, pa.int64()),
               pa.array(least, pa.int64()), pa.array(chars, pa.int64()), pa.array(ends, pa.string())]
    yield from pa.table(columns, ["shard", "place", "size", "up", "node", "parent", "depth", "n_convs", "least", "chars", "ends"]).to_batches(10_000)


def subtree_sums(table: pa.Table) -> pa.Table:
    """A shard's part of the sums over each subtree, and the conversation that names each node's parent."""
    table = table.sort_by("place")
    size, up, least = (table.column(n).to_numpy() for n in ("size", "up", "least"))
    place = np.arange(len(size))
    out = {"node": table.column("node"), "parent_conv_id": pa.array(least[up], pa.int64(), mask=up < 0)}
    for name in ("n_leaves", "saved_tokens"):
        before = np.concatenate([[0], np.cumsum(table.column(name).to_numpy())])
        out[name] = pa.array(before[place + size] - before[place])
    return pa.table(out)


def digests_of_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces joined by commas, from rows sorted by node and shard."""
    node, running, nodes, digests = None, None, [], []
    for batch in batches:
        for name, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if running is not None and name == node:
                running.update(b",")
            else:
                if running is not None:
                    nodes.append(node)
                    digests.append(running.hexdigest())
                node, running = name, hashlib.sha256()
            running.update(piece.encode())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "ends_sha256"])
        nodes, digests = [], []
    if running is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([running.hexdigest()])], ["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct beginning (``role`` and ``text`` of the first ``depth`` turns) of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name more
    ``conv_id``, which then count even without turns. Columns: ``conv_id`` (smallest conversation that
    begins so), ``depth``, ``parent_conv_id`` (that of the beginning one turn shorter), ``n_convs``,
    ``n_children``, ``n_leaves`` (beginnings in the subtree that nothing continues), ``saved_tokens`` (code
    points of text that a cache of shared beginnings saves in the subtree), ``ends_sha256`` (of the ids
    that end there, ascending, joined by commas). ``conv_id`` and ``depth`` identify a row.

    Turns are taken in order of ``turn``, NULL first; equal ones in an order that depends on their
    content alone, repeated rows included. A NULL role or text equals an empty one. Turns without a
    ``conv_id`` belong to no conversation. An empty table gives an empty result.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv"), "turn", turn_digest(role, text).alias("digest"), F.char_length(text).cast("bigint").alias("chars"))
    if conversations is not None:
        known = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint").alias("conv")).distinct()
        silent = known.join(rows.select("conv").distinct(), "conv", "left_anti")
        rows = rows.unionByName(silent, allowMissingColumns=True)
    rows = materialize(rows, "turn-digests")
    shards = max(1, -(-rows.count() // shard_turns))
    dealt = rows.repartitionByRange(shards, "conv").sortWithinPartitions("conv", F.col("turn").asc_nulls_first(), "digest")
    local = materialize(dealt.select(F.spark_partition_id().alias("shard"), "conv", "digest", "chars").mapInArrow(shard_tries, NODES), "shard-tries")

    nodes = local.groupBy("node").agg(F.sum("n_convs").alias("n_convs"), F.min("least").alias("least"), F.min("shard").alias("owner"),
                                      F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("chars").alias("chars"))
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = materialize(nodes.drop("parent").join(children, "node", "left").na.fill(0, ["n_children"]), "trie-nodes")
    # a node has at most one row per shard, so no join key is hot
    owned = F.col("shard") == F.col("owner")
    parts = local.select("shard", "place", "size", "up", "node").join(nodes, "node").select(
        "shard", "place", "size", "up", "node", "least",
        (owned & (F.col("n_children") == 0)).cast("bigint").alias("n_leaves"),
        F.when(owned, (F.col("n_convs") - 1) * F.col("chars")).otherwise(0).alias("saved_tokens"))
    sums = parts.groupBy("shard").applyInArrow(subtree_sums, "node binary, parent_conv_id bigint, n_leaves bigint, saved_tokens bigint").groupBy("node").agg(
        F.first("parent_conv_id").alias("parent_conv_id"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    ends = local.where("ends IS NOT NULL").select("node", "shard", "ends").repartition("node").sortWithinPartitions("node", "shard")
    ends = ends.select("node", "ends").mapInArrow(digests_of_ends, "node binary, ends_sha256 string")
    return nodes.join(sums, "node").join(ends, "node", "left").select(
        F.col("least").alias("conv_id"), F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
