"""Repaired conversations against a search over all edits. All messages are made up for the tests."""

import hashlib
import random
from functools import lru_cache
from itertools import groupby

from tradescope.llm.conversation_repair import apply_repairs, cheapest_edits, repair_summary


def searched(rows):
    """Cost, edits and result of the best repair of (role, text, fault) rows, by trying every edit at every place."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def best(k, last, inserted):
        found = [(0, "", ())] if k == len(rows) and last in ("", "a") else []
        if inserted < 4:
            for role in {"user", "assistant"}:
                if role[0] in follows[last]:
                    cost, edits, rest = best(k, role[0], inserted + 1)
                    found.append((cost + 2, "I" + edits, (f"{role}:",) + rest))
        if k < len(rows):
            role, text, fault = rows[k]
            cost, edits, rest = best(k + 1, last, 0)
            found.append((cost + 3, "D" + edits, rest))
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                for new, price, letter in ((role, 0, "K"), ("user", 2, "R"), ("assistant", 2, "R")):
                    if new[:1] and new[0] in follows[last]:
                        cost, edits, rest = best(k + 1, new[0], 0)
                        found.append((cost + price + more, letter + edits, (f"{new}:{text}",) + rest))
        return min(found, default=(10 ** 9, "", ()))

    return best(0, "", 0)


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        shown = text.strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not shown else "duplicate" if (role, text) in seen else
                   "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def test_same_repairs_as_a_search(spark):
    rng = random.Random(3)
    rows = []
    for conversation in [None, *range(60)]:
        for turn in sorted(rng.sample(range(12), rng.randrange(1, 9))):
            message = (rng.choice(["user", "assistant", "system", "user", "assistant", None, "", "tool"]),
                       rng.choice(["Yes.", "No!", "cut", None, " \n", "", "Why?  ", f"n{turn}.", f"m{turn}."]))
            rows += [(conversation, turn if turn else None, *message, "x")] * rng.choice([1, 1, 1, 2])
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(7)
    found = {r.conv_id: r for r in repair_summary(table).collect()}
    assert len(found) == 61
    for name, group in groupby(rows, lambda r: r[0]):
        own = [(t, " " if role is None else role, " " if text is None else text) for _, t, role, text, _ in group]
        kinds = faults(own)
        cost, audit, lines = searched(tuple((role, text, fault) for (_, role, text), fault in zip(own, kinds)))
        turns = {t for t, *_ in own if t is not None}
        initials = [role[:1] for _, role, _ in own]
        r = found[name]
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
        assert (r.blank, r.duplicate, r.truncated) == tuple(kinds.count(k) for k in ("blank", "duplicate", "truncated"))
        assert r.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_long_conversation_repeats_its_costs_between_points():
    codes = bytes(random.Random(1).choices([1, 2, 3, 2, 3, 6, 7, 10, 14], k=5000))
    cost, audit = cheapest_edits(codes)
    assert len(audit.replace("I", "")) == 5000
    paid = sum({"D": 3, "I": 2, "R": 2, "K": 0}[x] for x in audit)
    cut = [code // 4 == 1 for code in codes]
    assert cost == paid + sum(c for c, edit in zip(cut, audit.replace("I", "")) if edit != "D")
    assert cheapest_edits(b"") == (0, "")


def test_messages_come_back_in_order(spark):
    rows = [(1, 2, "assistant", "Fine."), (1, 1, "user", "How are you?"), (1, 3, "user", "Good.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    plan = spark.createDataFrame([(1, "KKKI")], "conv_id long, audit string")
    assert [tuple(r) for r in apply_repairs(table, plan).collect()] == [
        (1, 0, "K", "user", "How are you?"), (1, 1, "K", "assistant", "Fine."), (1, 2, "K", "user", "Good."),
        (1, 3, "I", "assistant", "")]


def test_empty_table(spark):
    assert repair_summary(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
