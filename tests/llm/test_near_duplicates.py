"""Near-duplicate classes against all pairs."""

import random
from itertools import combinations

import numpy as np
import pytest

from tradescope.llm import near_duplicates
from tradescope.llm.near_duplicates import near_duplicate_classes, similarity


def runs(text):
    own, seen, out = (text or "").lower().split(), {}, []
    for k in range(max(1, len(own) - 4) if own else 0):
        run = tuple(own[k:k + 5])
        seen[run] = seen.get(run, 0) + 1
        out.append((run, seen[run]))
    return out


def alike(a, b):
    """Longest common subsequence over all runs, by the plain table."""
    row = [0] * (len(b) + 1)
    for x in a:
        before = row[:]
        for k, y in enumerate(b):
            row[k + 1] = before[k] + 1 if x == y else max(row[k], before[k + 1])
    return row[-1] / max(1, len(a) + len(b) - row[-1])


def test_alignment_is_exact_from_the_threshold_on():
    rng = np.random.default_rng(1)
    for _ in range(300):
        a = rng.permutation(60).astype(np.uint64)
        b = np.delete(a, rng.integers(0, 60, rng.integers(0, 9)))
        for x in rng.integers(0, len(b) - 1, rng.integers(0, 4)):
            b[[x, x + 1]] = b[[x + 1, x]]
        true = alike(a.tolist(), b.tolist())
        assert similarity(a, b) == true if true >= 0.8 else similarity(a, b) < 0.8


def test_same_classes_as_all_pairs(spark):
    rng = random.Random(5)

    def prose(n):
        return [f"w{rng.randrange(3000)}" for _ in range(n)]

    texts = [None, "", "...", "one two", "One two!", "one two three", "Le " * 300, "le " * 310, "x" * 50_000]
    for _ in range(12):
        base = prose(rng.randrange(60, 200))
        texts.append(" ".join(base))
        for _ in range(6):
            copy = base[:]
            for _ in range(rng.choice([1, 1, 2, 2, 8])):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += [texts[20], " ".join(reversed(texts[20].split()))]
    clean = [(t or "").replace("!", "").replace(".", "") for t in texts]
    sequences = [runs(t) for t in clean]
    parent = list(range(len(texts)))

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in combinations(range(len(texts)), 2):
        if sequences[a] == sequences[b] or alike(sequences[a], sequences[b]) >= 0.8:
            low, high = sorted((top(a), top(b)))
            parent[high] = low
    rows = [(k, t, 0) for k, t in enumerate(texts)] + [(20, texts[20], 0), (None, texts[20], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component long")
    found = near_duplicate_classes(docs).collect()
    assert len(found) == len(texts) + 1
    assert {r.doc_id: r.class_id for r in found} == {k: top(k) for k in range(len(texts))}


def test_empty_table(spark):
    assert near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_crowded_buckets_lose_no_links(spark, monkeypatch):
    """Many different texts that share one passage, and copies of some of them."""
    monkeypatch.setattr(near_duplicates, "CROWDED", 8)
    rng = random.Random(8)
    passage = [f"p{k}" for k in range(120)]
    texts = []
    for _ in range(400):
        texts.append(passage + [f"w{rng.randrange(10 ** 6)}" for _ in range(60)])
    for k in range(100):
        texts.append(texts[k][:-3] + ["other"] * 3)
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert found == {k: k if k < 400 else k - 400 for k in range(500)}


def test_texts_that_share_one_crowded_bucket_are_compared(spark, monkeypatch):
    """A short text is similar to many longer ones, which are not similar to each other; few share many sketches with it."""
    monkeypatch.setattr(near_duplicates, "CROWDED", 8)
    texts = ["a b c d e f g h"] + [f"a b c d e f g h w{k}" for k in range(300)]  # made up
    data = "".join(texts).encode()
    offsets = np.cumsum([0] + [len(t) for t in texts])
    runs, begins, *_ = near_duplicates.runs_of_words(np.frombuffer(data, np.uint8), offsets)
    shared = (lambda x: (x == x[0]).sum(1))(near_duplicates.sketches(runs, begins))
    assert (shared == 1).any()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert {k for k in found if found[k] == 0} == set(np.flatnonzero(shared).tolist())


@pytest.mark.parametrize("crowded", [3, 16384])
def test_pairs_do_not_depend_on_the_size_of_tiles(spark, monkeypatch, crowded):
    monkeypatch.setattr(near_duplicates, "CROWDED", crowded)
    rows = [(k, 0 if k < 12 else k % 7, b) for b in (1, 2) for k in range(b, 30, b)]
    placed = spark.createDataFrame(rows, "node long, component long, bucket long")
    outlines = spark.range(30).selectExpr("id node", "10L n_runs", *(f"0L {name}" for name in near_duplicates.PARITIES))
    found = [tuple(sorted(r)) for r in near_duplicates.pairs_in_buckets(placed, outlines).collect()]
    assert sorted(found) == sorted((a[0], b[0]) for a, b in combinations(rows, 2) if a[2] == b[2] and a[1] != b[1])
