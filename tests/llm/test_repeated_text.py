"""Removal of repeated text against a plain count of all strings."""

import random
from collections import Counter
from hashlib import sha256

from tradescope.llm import repeated_text
from tradescope.llm.repeated_text import LENGTH, remove_repeated_text


def expected(texts):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[k:k + LENGTH] for d in data for k in range(len(d) - LENGTH + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for k in range(len(d) - LENGTH + 1):
            if counts[d[k:k + LENGTH]] > 1:
                gone[k:k + LENGTH] = [True] * LENGTH
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((len(d), sum(gone), spans, sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest()))
    return out


def test_same_as_plain_count(spark):
    rng = random.Random(8)

    def prose(n):
        return "".join(rng.choice("abcdefgh é\n") for _ in range(n))

    common, line = prose(700), prose(150)
    texts = [None, "", "short", "a" * 199, "a" * 200, "b" * 201, "c" * 450, "xy" * 300, prose(3000)]
    texts += [prose(rng.randrange(300)) + common[a:a + n] + prose(rng.randrange(300))
              for a, n in ((0, 700), (100, 199), (100, 200), (50, 300), (300, 201), (0, 150), (499, 201))]
    texts += [prose(rng.randrange(100)) + line + prose(rng.randrange(100)) + line for _ in range(30)]
    texts += [texts[8], texts[8][:1500] + "!" + texts[8][1500:], texts[8][1:], common + common]
    rows = [(k, t, 0) for k, t in enumerate(texts)] + [(8, texts[8], 0), (None, texts[9], 0)]
    found = remove_repeated_text(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    wanted = expected([r[1] for r in rows])
    got = sorted(((-1 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found))
    assert got == sorted((-1 if r[0] is None else r[0], *w) for r, w in zip(rows, wanted))


def test_empty_table(spark):
    assert remove_repeated_text(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_no_task_extends_all_copies_of_a_common_passage(spark, monkeypatch):
    most, extend = 20, repeated_text.extend

    def watched(batches):
        batches = list(batches)
        runs = Counter(x for batch in batches for x in batch.column("anchor").to_pylist())
        assert max(runs.values(), default=0) <= most
        return extend(iter(batches))

    monkeypatch.setattr(repeated_text, "MOST_RUNS", most, raising=False)
    monkeypatch.setattr(repeated_text, "extend", watched)
    rng = random.Random(3)

    def prose(n):
        return "".join(rng.choice("abcdefgh é\n") for _ in range(n))

    common, edges = prose(260), [prose(40) for _ in range(3)]
    texts = [prose(rng.randrange(150, 300)) + rng.choice(edges)[rng.randrange(40):] + common + rng.choice(edges)[:rng.randrange(40)]
             + prose(rng.randrange(150, 300)) for _ in range(80)]
    texts += texts[:3]
    rows = [(None if k > 78 else k, t) for k, t in enumerate(texts)]
    found = remove_repeated_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found) == sorted(expected(texts))
