"""Repair of conversations whose messages are blank, repeated, cut short or in the wrong order.

A repaired conversation is empty or has an optional system message and then pairs of a user and an assistant
message. The cheapest edits lead there: keep a message (free), change its role (2), delete it (3), or insert an
empty one (2); keeping a message that is cut short costs 1 more. What is left to pay from a message on depends
only on the last role so far. These costs are worked out backward, but held only at every square root of the
conversation's length; walking forward, each stretch between two such points is worked out again. A conversation
so takes one byte for each of its messages, while texts stream past in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradescope.memory import frees_memory
from tradescope.session import stored

DELETE, INSERT, REROLE, CUT_SHORT = 3, 2, 2, 1
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: The last role so far: none, system, user or assistant; and the one that an insertion or a new role gives next.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = USER, USER, ASSISTANT, USER
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Where a message leads that is kept, by the initial of its role and the last role so far.
KEPT = {1: {START: SYSTEM}, 2: {START: USER, SYSTEM: USER, ASSISTANT: USER}, 3: {USER: ASSISTANT}}
#: What is left to pay after the last message.
END = 0, 2 * INSERT, INSERT, 0
LEGAL = {(1, 2), (2, 3), (3, 2)}
#: Messages are coded as the place of their role's initial in " sua" plus four times their fault.
FAULTS = {"cut": 1, "duplicate": 2, "blank": 3}


@lru_cache(maxsize=100_000)
def step(after: tuple, code: int) -> tuple[tuple, int, tuple]:
    """One message backward: costs before it (less their minimum), that minimum, and the edits from each role.

    Edits are the letters D, I, K and R up to this message, the least in alphabetical order among the cheapest.
    """
    initial, fault = code % 4, code // 4
    extra = CUT_SHORT * (fault == FAULTS["cut"])
    choices = []
    for role in range(4):
        ways = [("D", DELETE + after[role], role)]
        if fault < FAULTS["duplicate"]:
            if role in KEPT.get(initial, {}):
                to = KEPT[initial][role]
                ways.append(("K", extra + after[to], to))
            ways.append(("R", REROLE + extra + after[NEXT[role]], NEXT[role]))
        choices.append(ways)
    costs = [min(cost for _, cost, _ in ways) for ways in choices]
    for _ in range(3):
        costs = [min(cost, INSERT + costs[NEXT[role]]) for role, cost in enumerate(costs)]
    moves = []
    for role in range(4):
        edits = ""
        while True:
            tight = [(letter, to) for letter, cost, to in choices[role] if cost == costs[role]]
            if INSERT + costs[NEXT[role]] == costs[role]:
                tight.append(("I", NEXT[role]))
            letter, role = min(tight)
            edits += letter
            if letter != "I":
                break
        moves.append((edits, role))
    least = min(costs)
    return tuple(cost - least for cost in costs), least, tuple(moves)


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """The cost of repairing a conversation, and its edits: the first in alphabetical order of the cheapest."""
    stride = isqrt(len(codes)) + 1
    costs, total, points = END, 0, {len(codes): END}
    for k in range(len(codes) - 1, -1, -1):
        costs, least, _ = step(costs, codes[k])
        total += least
        if k % stride == 0:
            points[k] = costs
    total += costs[START]
    role, edits = START, []
    for begin in range(0, len(codes), stride):
        end = min(begin + stride, len(codes))
        costs, moves = points[end], []
        for code in reversed(codes[begin:end]):
            costs, _, ways = step(costs, code)
            moves.append(ways)
        for ways in reversed(moves):
            letters, role = ways[role]
            edits.append(letters)
    return total, "".join(edits) + "I" * (END[role] // INSERT)


def plan_repairs(messages: DataFrame) -> DataFrame:
    """One row per conversation of ``messages``: conv_id, the numbers of its faults, the cost and the edits (audit).

    Messages are ordered by turn, those without one first, then by role and text. ``blank`` counts messages without
    any visible character, ``duplicate`` those whose role and text came before, ``truncated`` those that don't end
    in a full stop, exclamation or question mark; a message counts for the first of these only. ``gaps`` counts missing
    turns, ``illegal`` neighbours whose roles must not follow each other. A null role or text counts as one space, a null
    conv_id is a conversation of its own. Other columns are ignored. An empty table gives no rows.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    shown = F.rtrim(text, F.lit(WHITE_SPACE))
    marked = messages.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), F.xxhash64(role, text).alias("one"),
        F.xxhash64(F.lit("two"), role, text).alias("two"), (shown == "").alias("blank"),
        (~F.substring(shown, -1, 1).isin(".", "!", "?")).alias("cut"))
    marked = marked.withColumn("seen", F.row_number().over(
        Window.partitionBy("conv_id", "one", "two").orderBy("turn")))
    fault = (F.when(F.col("blank"), FAULTS["blank"]).when(F.col("seen") > 1, FAULTS["duplicate"])
             .when(F.col("cut"), FAULTS["cut"]).otherwise(0))
    # A role whose initial is none of s, u and a can't stay.
    initial = F.when(F.col("role") == "", 0).otherwise(F.instr(F.lit("sua"), F.substring("role", 1, 1)))
    ordered = marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "one", "two", "seen").select(
        "conv_id", "turn", (initial + 4 * fault).cast("int").alias("code"))
    kind = messages.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]

    @frees_memory
    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summary() -> tuple:
            faults = [sum(codes.count(4 * fault + k) for k in range(4)) for fault in (3, 2, 1)]
            illegal = sum(n for pair, n in pairs.items() if pair not in LEGAL)
            cost, audit = cheapest_edits(bytes(codes))
            return conversation, last - first + 1 - turns if turns else 0, *faults, illegal, cost, audit

        def rows(found: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*found)) or [()] * len(names)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [key_type] + [pa.int64()] * 6 + [pa.string()])], names)

        conversation, codes, key_type = None, bytearray(), None
        first = last = None
        turns, pairs = 0, {}
        for batch in batches:
            done, key_type = [], batch.schema.field("conv_id").type
            for name, turn, code in zip(*(column.to_pylist() for column in batch.columns)):
                if codes and name != conversation:
                    done.append(summary())
                    codes, first, last, turns, pairs = bytearray(), None, None, 0, {}
                conversation = name
                if codes:
                    pair = codes[-1] % 4, code % 4
                    pairs[pair] = pairs.get(pair, 0) + 1
                codes.append(code)
                if turn is not None and turn != last:
                    first, last, turns = turn if first is None else first, turn, turns + 1
            yield rows(done)
        if codes:
            yield rows([summary()])

    return ordered.mapInArrow(plan, f"conv_id {kind}, " + ", ".join(f"{n} long" for n in names[1:7]) + ", audit string")


def apply_repairs(messages: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, place (from 0), edit (K, R or I), role and text.

    ``repairs`` is what ``plan_repairs`` returns for the same messages. The messages of a conversation lie in one
    partition and in order.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    lines = messages.select("conv_id", F.lit(None).cast("string").alias("audit"), F.col("turn").cast("long").alias("turn"),
                            role.alias("role"), text.alias("text"))
    plans = repairs.select("conv_id", "audit", *(F.lit(None).cast(kind).alias(name) for name, kind in
                                                 (("turn", "long"), ("role", "string"), ("text", "string"))))
    # The plan has no role, so it comes first.
    ordered = lines.union(plans).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), "turn", "role", F.xxhash64("role", "text"), F.xxhash64(F.lit("two"), "role", "text"))
    kind = messages.schema["conv_id"].dataType.simpleString()

    @frees_memory
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, audit, at, place, last = None, "", 0, 0, START
        for batch in batches:
            out: list[tuple] = []

            def insert() -> None:
                """All insertions that come next."""
                nonlocal at, place, last
                while audit[at:at + 1] == "I":
                    last = NEXT[last]
                    out.append((conversation, place, "I", ROLES[last], ""))
                    at, place = at + 1, place + 1

            for name, plan, own_role, own_text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
                if plan is not None:
                    conversation, audit, at, place, last = name, plan, 0, 0, START
                    insert()
                    continue
                edit = audit[at]
                at += 1
                if edit != "D":
                    last = NEXT[last] if edit == "R" else KEPT["sua".index(own_role[0]) + 1][last]
                    out.append((name, place, edit, ROLES[last] if edit == "R" else own_role, own_text))
                    place += 1
                insert()
            columns = list(zip(*out)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (batch.schema.field("conv_id").type, pa.int64(), pa.string(),
                                                          pa.string(), pa.string()))],
                ["conv_id", "place", "edit", "role", "text"])

    return ordered.mapInArrow(repair, f"conv_id {kind}, place long, edit string, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of the ``role:text`` lines of each conversation that ``apply_repairs`` returned."""
    @frees_memory
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation = state = kind = None

        def rows(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([x for x, _ in found], kind), pa.array([x for _, x in found], pa.string())], ["conv_id", "sha256"])

        for batch in batches:
            done, kind = [], batch.schema.field("conv_id").type
            for name, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if state is None or name != conversation:
                    if state is not None:
                        done.append((conversation, state.hexdigest()))
                    conversation, state = name, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            yield rows(done)
        if state is not None:
            yield rows([(conversation, state.hexdigest())])

    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.select("conv_id", "role", "text").mapInArrow(digest, f"conv_id {kind}, sha256 string")


def repair_summary(messages: DataFrame) -> DataFrame:
    """``plan_repairs`` with the SHA-256 of each repaired conversation (repaired_sha256); an empty one hashes no bytes."""
    repairs = stored(plan_repairs(messages), "repairs")
    digests = conversation_digests(apply_repairs(messages, repairs)).withColumnRenamed("conv_id", "_conv")
    return repairs.join(digests, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").select(
        *repairs.columns, F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
