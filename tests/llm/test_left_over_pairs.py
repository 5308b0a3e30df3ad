"""Comparing members of a group in blocks finds the pairs that comparing all of them finds."""

import random

import numpy as np
import pytest

from tractlens.llm import jaccard_join


@pytest.mark.parametrize("block", [3, 500])
def test_blocks_lose_no_pair(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    rng = random.Random(5)
    common = rng.sample(range(1 << 60), 60)  # a passage that all sets hold
    sets = {}
    for doc in range(24):
        own = rng.sample(range(1 << 60), 1500 if doc % 4 == 0 else 40)
        sets[doc] = common + own
        sets[100 + doc] = common + own[:-2] + rng.sample(range(1 << 60), 2)
    rows = [(doc, len(s), *jaccard_join.sketches(np.array(s, np.uint64)).values()) for doc, s in sets.items()]
    described = spark.createDataFrame(
        rows, "doc long, n_shingles long, sketch array<long>, long_sketch array<long>")
    groups = spark.createDataFrame([(7, len(sets), doc) for doc in sets], "members long, n long, doc long")
    linked = spark.createDataFrame([(0, 0), (100, 0), (1, 0)], "id long, component long")
    found = {tuple(r) for r in jaccard_join.left_over_pairs(groups, linked, described, 80).collect()}
    similar = {(a, b) for a in sets for b in sets if a < b
               and 100 * len(set(sets[a]) & set(sets[b])) >= 80 * len(set(sets[a]) | set(sets[b]))}
    assert similar - {(0, 100)} <= found
    assert (0, 100) not in found and (0, 1) not in found
    assert len(found) < 2 * len(similar)  # a common passage alone makes no candidates
