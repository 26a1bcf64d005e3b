"""Passage search against a plain search over all windows."""

import random
import re

import pytest

from tradescope.llm import decontamination
from tradescope.llm.decontamination import find_passages

PATTERN = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return PATTERN.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(text, items):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        there = words(passage)
        size = min(13, len(there))
        windows = {tuple(there[k:k + size]) for k in range(len(there) - size + 1)} if size else set()
        for k in range(len(own) - size + 1):
            if tuple(own[k:k + size]) in windows:
                hit.update(range(k, k + size))
                found.add(str(item))
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("part_chars", [8_000_000, 600])
def test_same_as_plain_search(spark, monkeypatch, part_chars):
    monkeypatch.setattr(decontamination, "PART_CHARS", part_chars)
    rng = random.Random(4)

    def prose(n):
        return " ".join(rng.choice(["un", "Deux", "três", "IV", "5", "x-y", "é,"]) for _ in range(n))

    items = [(k, prose(n)) for k, n in enumerate([40, 13, 12, 3, 14, 60])]
    items += [(9, None), (10, "..."), (11, items[0][1]), (0, items[0][1])]
    texts = [None, "", "...", prose(500), *(f"{prose(30)}. {t}! {prose(rng.randrange(20))}" for _, t in items),
             items[5][1][20:], items[1][1].upper(), "a" * 100_000]
    docs = spark.createDataFrame([(k, t, "own") for k, t in enumerate(texts)] + [(3, texts[3], "own")],
                                 "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items + [(None, texts[3])], "item_id long, text string")
    rows = find_passages(docs, benchmark).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert (r.n_words, r.n_hit, r["items"]) == expected(texts[r.doc_id], [x for x in items if x[1]]), r.doc_id


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in find_passages(docs, items).collect()] == [(1, 2, 0, [])]
    assert find_passages(docs.limit(0), items).count() == 0
