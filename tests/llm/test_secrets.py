"""Secret search against Python's own patterns. All credentials here are made up for the test."""

import random
import re

from pyspark.sql import functions as F

from tradescope.llm.secrets import find_secrets, labelled_tokens, mask_secrets, train_ratio, written

FORMS = {
    "assign": (r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]+)", 32),
}


def expected(text):
    found = [(m.start(), k, m.end(), kind) for k, (kind, (pattern, least)) in enumerate(FORMS.items())
             for m in re.finditer(pattern, text or "") if len(m[1]) >= least]
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found))


def test_known_forms_and_random_tokens(spark):
    rng = random.Random(1)
    odd = "".join(rng.choices("ABCDEFGHKLMNPQabcdefghkmnpqrstuvwxyz0123456789", k=40))
    hexed = "".join(rng.choices("0123456789abcdef", k=40))
    prose = "ordinary identifiers_like_this_one and some_other_longer_identifier_here " * 5
    texts = [None, "", prose, f"é𝄞 secret: token: abcdefgh {prose}", f"Password='{odd}' AKIA{'Z' * 12} AKIAB {hexed}",
             f"𝄞 api_key = {hexed}; passwd=short token==abcdefgh", f"look at {odd} here", "AKIAAKIA" * 4 + prose]
    texts += [f"{prose} token={''.join(rng.choices('ABCDEFGHKLMNPQabcdefghkmnpqrstuvwxyz0123456789', k=40))}"
              for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("found", F.lit(1))
    ratio = train_ratio(labelled_tokens(docs))
    rows = {r.doc_id: r for r in find_secrets(docs, ratio).select(
        "doc_id", written("base").alias("base"), written("found").alias("found")).collect()}
    assert {k: r.base for k, r in rows.items()} == {k: expected(t) for k, t in enumerate(texts)}
    assert rows[6].found == "random:8:48"
    assert rows[2].found == ""
    masked = {r.doc_id: r.text for r in mask_secrets(docs, ratio).collect()}
    assert masked[6] == "look at [secret] here" and masked[2] == texts[2] and masked[0] is None
    assert hexed not in masked[4] and odd not in masked[4]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_secrets(docs, train_ratio(labelled_tokens(docs))).count() == 0


def test_long_numbers_are_not_secrets(spark):
    rng = random.Random(2)
    texts = [f"order {rng.randrange(10 ** 11, 10 ** 12)} of customer_{rng.randrange(10 ** 6)} "
             f"token={''.join(rng.choices('0123456789abcdef', k=40))}" for _ in range(300)]
    number = "3141592653589793238462643"
    docs = spark.createDataFrame(list(enumerate([*texts, f"pi is {number} or so"])), "doc_id long, text string")
    found = find_secrets(docs, train_ratio(labelled_tokens(docs))).select("doc_id", written("found").alias("found"))
    assert found.where("doc_id = 300").first().found == ""


def test_long_text_of_many_matches(spark):
    rng = random.Random(3)
    parts = []
    for k in range(60_000):
        parts.append(f"some_longer_identifier_{k}é")
        if k % 3 == 0:
            parts.append(f"token={''.join(rng.choices('0123456789abcdef', k=40))}")
    text = " ".join(parts)
    docs = spark.createDataFrame([(1, text), (1, text), (2, "token=abcdefgh")], "doc_id long, text string")
    ratio = train_ratio(labelled_tokens(docs))
    found = find_secrets(docs, ratio).select("doc_id", written("base").alias("base")).collect()
    assert sorted((r.doc_id, r.base) for r in found) == [(1, expected(text)), (1, expected(text)), (2, "assign:0:14")]
    masked = {r.doc_id: r.text for r in mask_secrets(docs, ratio).collect()}
    assert masked == {1: re.sub("token=[0-9a-f]+", "[secret]", text), 2: "[secret]"}
