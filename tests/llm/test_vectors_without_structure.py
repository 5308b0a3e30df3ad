"""Vectors that could be near any other are linked without a copy for each block."""

import numpy as np

from tractlens.llm import vector_join


def test_unstructured_vectors_are_not_copied_to_every_block(spark, monkeypatch):
    monkeypatch.setattr(vector_join, "BLOCK", 50)
    placed, link_blocks = [], vector_join.link_blocks

    def watched(rows, *more):
        placed.append(rows.count())
        return link_blocks(rows, *more)

    monkeypatch.setattr(vector_join, "link_blocks", watched)
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(600, 32))
    vectors[300:360] = vectors[0] + rng.normal(size=(60, 32)) * 0.3  # near copies, linked partly
    vectors[360:400] = vectors[1]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = vector_join.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= vector_join.MIN_COSINE
    component = np.arange(len(vectors))
    for _ in vectors:
        component = np.where(linked, component, len(vectors)).min(1)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {
        i: (linked[i].sum() - 1, component[i]) for i in range(len(vectors))}
    assert placed[0] <= (1 + vector_join.MAX_COPIES) * len(vectors)
