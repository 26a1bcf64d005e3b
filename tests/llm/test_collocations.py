"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tradescope.llm import collocations
from tradescope.llm.collocations import DoubleArrayTrie, find_collocations


def brute_force(rows, least, most):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        best = []
        for p, a in candidates.items():
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            held = any(100 * b >= 80 * a and len(q) > len(p) and any(q[x:x + len(p)] == p for x in range(len(q)))
                       for q, b in candidates.items())
            if not held:
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:most], 1)]
    return sorted(out)


def texts():
    rng = random.Random(2)
    words = [f"w{k}" for k in range(12)] + ["É", "é", "New", "york", "\x00", "日本"]
    rows = [(None, None), ("en", ""), ("en", " \t.,"), ("de", "Zu Hause " * 3000), ("en", "one " + "x" * 50_000)]
    for k in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(rng.randrange(60)))
        rows.append((rng.choice(["en", "en", "de", None, "und"]), text + rng.choice(["", "new York city hall is far", "in New york city"])))
    return rows + rows[-5:]


def test_same_as_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(collocations, "TRIE_PHRASES", 100)  # several tries
    rows = texts()
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, words int").repartition(5)
    found = sorted(tuple(r) for r in find_collocations(docs, least=8, most=40).collect())
    assert found == brute_force(rows, 8, 40)


def test_trie_holds_its_phrases_only():
    rng = np.random.default_rng(4)
    words = rng.integers(0, 2 ** 63, 70_000, dtype=np.uint64)
    sizes = rng.integers(1, 5, 30_000)
    phrases = words[rng.integers(0, len(words), (30_000, 4))]
    phrases[:2000, 0] = words[0]
    phrases, sizes = np.concatenate([phrases, words[:, None].repeat(4, 1)]), np.append(sizes, np.ones(70_000, int))
    keys = {tuple(p[:n]) for p, n in zip(phrases.tolist(), sizes.tolist())}
    trie = DoubleArrayTrie(phrases, sizes)
    text = type("Text", (), {"keys": phrases.reshape(-1), "stretch": np.repeat(np.arange(len(phrases)), 4)})
    expected = Counter(tuple(p[a:b]) for p in phrases.tolist() for a in range(4) for b in range(a + 1, 5))
    ends = np.flatnonzero(trie.phrase >= 0)
    found = trie.count(text)
    for row in rng.choice(trie.phrase[ends], 3000).tolist():
        assert found[row] == expected[tuple(phrases[row, :sizes[row]].tolist())]
    assert found.sum() == sum(n for p, n in expected.items() if p in keys)


def test_empty_table(spark):
    assert find_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
