"""The conversation trie against a plain one.  All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from tractlens.llm import conversation_trie as trie

TURNS = "conv_id long, turn long, role string, text string, node string"


def plain_trie(conversations):
    """``conversations`` maps ids to lists of (role, text)."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id in sorted(conversations):
        turns = tuple(conversations[conv_id])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
        ends[turns].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node])
        saved[node] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
    return sorted(
        (ids[0], len(node), members[node[:-1]][0] if node else -1, len(ids), len(children[node]), leaves[node],
         saved[node], hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest())
        for node, ids in members.items())


def found_trie(df):
    return sorted(tuple(-1 if v is None else v for v in row) for row in df.collect())


@pytest.mark.parametrize("width", [1, 2048, trie.MAX_WIDTH])  # a useless sketch, a crowded one and a good one
def test_equals_a_plain_trie(spark, width):
    rng = random.Random(3)
    said = [("user", "hi"), ("assistant", "hello"), ("user", ""), ("", "é😀"), ("user", "a\nb")]
    conversations = {i: [rng.choice(said[:rng.randrange(1, 6)]) for _ in range(rng.randrange(6))]
                     for i in range(1, 300)}
    conversations |= {i: said for i in range(1000, 1200)}              # copies
    conversations[5000] = [said[i % 5] for i in range(3000)]           # far longer than a task's share
    conversations[5001] = conversations[5000][:2000] + [("user", "x" * 100_000)]
    rows = [(conv_id, turn or None, role or None, text or None, "clash")
            for conv_id, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "belongs to no conversation", None))
    ids = spark.createDataFrame([(i,) for i in [*conversations, 7, None]], "conv_id long")
    found = trie.prefix_trie(spark.createDataFrame(rows, TURNS).repartition(5), ids, max_width=width)
    assert found_trie(found) == plain_trie(conversations)


def test_one_conversation_and_none(spark):
    one = spark.createDataFrame([(4, 1, "user", "hi", None), (4, 1, "user", "hi", None)], TURNS)
    assert found_trie(trie.prefix_trie(one)) == plain_trie({4: [("user", "hi")] * 2})
    assert trie.prefix_trie(one.limit(0)).count() == 0
