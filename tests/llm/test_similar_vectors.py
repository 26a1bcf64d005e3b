"""Vector links against all pairs in double precision."""

import numpy as np
import pyarrow as pa
import pytest

from tradescope.llm import similar_vectors
from tradescope.llm.similar_vectors import link_blocks, link_vectors, pack


@pytest.mark.parametrize("block", [4096, 60])
def test_same_links_as_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(similar_vectors, "BLOCK", block)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 16))
    vectors = centres[rng.integers(0, 20, 300)] + rng.normal(size=(300, 16)) * rng.choice([0.02, 0.2, 0.3], (300, 1))
    rows = [v.astype(np.float32).tolist() for v in vectors]
    rows += [rows[0]] * 5 + [None, [], [0.0] * 16, [float("nan")] * 16, [None] + rows[1][1:], [1e30] * 16, [3e-30] * 16,
                             [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    sound = {k: np.array(r, float) for k, r in enumerate(rows) if r and None not in r and len(r) == 16
             and np.isfinite(r).all() and any(r)}
    ids = list(sound)
    units = np.array([v / np.linalg.norm(v) for v in sound.values()])
    near = units @ units.T >= 0.95
    label = {k: k for k in range(len(rows))}
    for _ in ids:
        for i, k in enumerate(ids):
            label[k] = min(label[ids[j]] for j in np.flatnonzero(near[i]))
    links = dict.fromkeys(range(len(rows)), 0) | {k: int(near[i].sum()) - 1 for i, k in enumerate(ids)}
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(table).collect()}
    assert found == {k: (links[k], label[k]) for k in range(len(rows))}


def test_empty_table(spark):
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


@pytest.mark.parametrize("found", [1, 1 << 20])
def test_a_task_returns_each_vector_once(monkeypatch, found):
    """However many pairs of blocks a task compares, what it returns grows with its vectors only."""
    monkeypatch.setattr(similar_vectors, "FOUND", found)
    blocks = [pack(pa.table({"size": [2, 2], "block": [k, k], "node": [2 * k, 2 * k + 1], "copies": [1, 1 + k],
                             "vector": [[1.0, 0.0], [1.0, 0.01 * k]]})).to_pylist()[0] for k in range(3)]
    pairs = [{**a, "other": b["block"], **{f"other_{x}": b[x] for x in ("ids", "copies", "vectors")}}
             for a in blocks for b in blocks if a["block"] <= b["block"]]
    rows = pa.Table.from_batches(link_blocks(pa.Table.from_pylist(pairs).to_batches(2))).to_pylist()
    assert [(r["node"], r["n"], r["other"]) for r in rows] == [(0, 8, 0), (1, 8, 0), (2, 8, 0), (3, 7, 0), (4, 8, 0), (5, 6, 0)]
