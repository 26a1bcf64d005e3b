"""Exact copies against a plain grouping, and filters against the fingerprints they were built from."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from tradescope.llm.exact_copies import build_filter, find_copies, merge_counts, read_filter


@pytest.mark.parametrize("bits", [3, 20, 60, 64])
def test_filters_keep_fingerprints_and_counts(bits):
    rng = np.random.default_rng(bits)
    for n in (0, 1, 2, 500):
        raw = rng.integers(0, 1 << bits, n, dtype=np.uint64, endpoint=False) if bits < 64 else rng.integers(
            0, 2 ** 64 - 1, n, dtype=np.uint64)
        values, counts = merge_counts(raw, rng.integers(1, 4, n))
        again = read_filter(**build_filter(values, counts, bits), bits=bits)
        assert (again[0] == values).all() and (again[1] == counts).all()


TEXTS = [None, "", "Same text", "same TEXT", "same text ", "É", "é", "long " * 40_000, "LONG " * 40_000, "alone"]


@pytest.mark.parametrize("bits", [2, 64])  # with two bits nearly all texts share a fingerprint
def test_same_groups_as_a_plain_comparison(spark, bits):
    rows = [(k, t, 0) for k, t in enumerate(TEXTS * 2 + ["once"])] + [(0, None, 1), (None, "alone", 1), (None, "no id", 1)]
    groups = defaultdict(list)
    for k, t, _ in rows:
        groups["".join(c.lower() if c.isascii() else c for c in t or "")].append(k)
    expected = []
    for text, ids in groups.items():
        keep = max((k for k in ids if k is not None), default=None)
        expected += [(k, keep, len(ids), k == keep, hashlib.sha256(text.encode()).hexdigest()) for k in ids]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest int").repartition(5)
    found = [tuple(r) for r in find_copies(docs, bits).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    assert find_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
