"""The trie of shared beginnings against one counted in plain Python. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from pitwall.llm import prefixes

SCHEMA = "conv_id bigint, turn int, role string, text string, shard int, node string"


def counted(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children, leaves, saved = (defaultdict(x) for x in (list, set, int, int))
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    for path in members:
        if path:
            children[path[:-1]].add(path)
    for path, own in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(own) - 1) * len(path[-1][1]) if path else 0
    ends = {p: ",".join(str(c) for c in own if len(conversations[c]) == len(p)) for p, own in members.items()}
    return {(own[0], len(p), members[p[:-1]][0] if p else None, len(own), len(children[p]), leaves[p], saved[p],
             hashlib.sha256(ends[p].encode()).hexdigest()) for p, own in members.items()}


@pytest.mark.parametrize("shard_turns", [50_000, 25])
def test_trie_equals_plain_counts(spark, shard_turns):
    r = random.Random(1)
    talks = {c: [(r.choice(["user", "system"]), r.choice(["hi", "", "été 🙂", "1:user"])) for _ in range(r.randint(1, 6))] for c in range(-20, 90)}
    talks.update({c: [("user", "same"), ("assistant", "answer")] for c in range(100, 160)})  # a crowd of copies
    talks[500] = [("user", f"turn {k}") for k in range(700)]
    rows = [(c, k, role, text or None, 1, "x") for c, turns in talks.items() for k, (role, text) in enumerate(turns)]
    r.shuffle(rows)
    rows += [(None, 1, "user", "hi", 1, "x")]
    silent = spark.createDataFrame([(7,), (900,), (901,), (901,), (None,)], "conv_id bigint")
    got = prefixes.prefix_trie(spark.createDataFrame(rows, SCHEMA), silent, shard_turns).collect()
    expected = counted({**talks, 900: [], 901: []})
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_order_of_turns_and_empty_tables(spark):
    rows = [(1, 2, "a", "last", 0, ""), (1, None, "a", "first", 0, ""), (1, 1, None, "mid", 0, ""), (1, 1, None, "mid", 0, ""), (2, 5, "a", "first", 0, "")]
    got = {(r.conv_id, r.depth): r for r in prefixes.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {(1, d) for d in range(5)} and got[1, 1].n_convs == 2 and got[1, 0].saved_tokens == 5 and got[1, 0].n_leaves == 1
    assert prefixes.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
