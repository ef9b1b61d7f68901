"""The trie of conversations against a plain dictionary of prefixes. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetwatch.llm import conversation_trie as trie
from fleetwatch.llm.jobs import conversation_prefixes
from tests.conftest import data_dir

NODE = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def plain(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends, children = defaultdict(set), defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        path = tuple(turns)
        ends[path].append(conv)
        for d in range(len(path) + 1):
            members[path[:d]].add(conv)
            if d:
                children[path[: d - 1]].add(path[:d])
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        below = children[path]
        leaves[path] = sum(leaves[c] for c in below) or 1
        saved[path] = sum(saved[c] for c in below) + (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
    digest = lambda path: hashlib.sha256(",".join(map(str, sorted(ends.get(path, [])))).encode()).hexdigest()
    parent = lambda path: min(members[path[:-1]]) if path else None
    return sorted((min(m), len(p), parent(p), len(m), len(children[p]), leaves[p], saved[p], digest(p)) for p, m in members.items())


def made_up(n: int) -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(3)
    talk = {c: [(rng.choice(("user", "assistant")), rng.choice(("", "Hi", "Gärten?", "Yes " * 9))) for _ in range(rng.randint(1, 6))] for c in range(n)}
    return talk | {c: [("user", "Good morning"), ("assistant", "Hello")] for c in range(n, 2 * n)} | {-5: [("user", "Hi")] * 40}


@pytest.mark.parametrize("most", [5, 50, 5000])
def test_equals_a_dictionary_of_prefixes(spark, most):
    talk = made_up(300)
    rows = [(c, i, r, t, "x", 1) for c, turns in talk.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = trie.turn_lists(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, ids string, depth int"))
    got = trie.prefix_trie(turns, most)
    assert tuple(got.columns) == NODE
    assert sorted(map(tuple, got.collect()), key=lambda r: (r[0], r[1])) == plain(talk)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_conversations_that_continue_others(spark, folder):
    talk = defaultdict(list)
    for r in spark.read.parquet(f"{data_dir(folder)}/conversations.parquet").orderBy("conv_id", "turn").collect():
        talk[r.conv_id].append((r.role or "", r.text or ""))
    rebuilt = {}
    for conv, turns in talk.items():
        shared = zlib.crc32(str(conv).encode()) % 6
        rebuilt[conv] = talk.get(conv - conv % 100, [])[:shared] + turns[shared:]
    assert sorted(map(tuple, conversation_prefixes(spark, data_dir(folder)).collect()), key=lambda r: (r[0], r[1])) == plain(rebuilt)


def test_nulls_repeats_and_order(spark):
    rows = [(1, 1, "user", "b"), (1, None, None, "a"), (1, 2, "user", None), (1, 2, "user", None), (None, 1, "user", "lost"), (2, 0, "", "a"), (2, 1, "user", "b")]
    turns = trie.turn_lists(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    want = plain({1: [("", "a"), ("user", "b"), ("user", ""), ("user", "")], 2: [("", "a"), ("user", "b")]})
    assert sorted(map(tuple, trie.prefix_trie(turns).collect())) == want


def test_an_origin_may_be_short_or_missing(spark):
    turns = trie.turn_lists(spark.createDataFrame([(c, i, "user", f"{c}.{i}") for c in (0, 7, 108) for i in range(2 + (c > 0) * 2)], "conv_id long, turn long, role string, text string"))
    rebuilt = trie.continue_from(turns, F.col("conv_id") - F.col("conv_id") % 100, F.lit(3), 5)
    assert {r.conv_id: list(r.sizes) for r in rebuilt.collect()} == {0: [3, 3], 7: [3, 3, 3], 108: [5]}


def test_no_conversations(spark):
    assert trie.prefix_trie(trie.turn_lists(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0
