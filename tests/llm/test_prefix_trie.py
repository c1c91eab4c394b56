"""The tree of shared beginnings against one built turn by turn."""

import hashlib
import random
from collections import defaultdict

import pytest

from tapline.llm.prefix_trie import prefix_trie


def turn_by_turn(conversations):
    """Figures of every node from ``{conv_id: [(role, text), ...]}``."""
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
        ends[turns].append(conv_id)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].split()) if node else 0
    return {
        (min(c), len(n), min(members[n[:-1]]) if n else None, len(c), len(children[n]), leaves[n], saved[n], hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest())
        for n, c in members.items()
    }


@pytest.fixture(params=[3, 10_000])
def rows_in_a_block(spark, request):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield request.param
    spark.conf.set(name, before)


def test_every_node(spark, rows_in_a_block):
    rng = random.Random(2)
    # Made up for the test: few different turns, so that beginnings are shared.
    said = [("user", "hi there"), ("user", ""), ("assistant", "one two three"), ("", "hi there")]
    conversations = {c: tuple(rng.choice(said) for _ in range(rng.randint(0, 5))) for c in range(-40, 160)}
    conversations |= {c: (said[0], said[2]) for c in range(1000, 1100)}
    conversations[2000] = tuple(said[:3]) * 200
    rows = [(c, None if place == 0 else place, r or None, t or None, 1) for c, turns in conversations.items() for place, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 1)], "conv_id long, turn long, role string, text string, depth int")
    found = prefix_trie(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long")).collect()
    assert len(found) == len(turn_by_turn(conversations))
    assert set(map(tuple, found)) == turn_by_turn(conversations)


def test_repeated_rows_are_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a b"), (1, 0, "user", "a b"), (2, 0, "user", "a b")], "conv_id long, turn long, role string, text string")
    found = {r.depth: (r.conv_id, r.n_convs, r.saved_tokens) for r in prefix_trie(turns).collect()}
    assert found == {0: (1, 2, 2), 1: (1, 2, 2), 2: (1, 1, 0)}


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
