"""Remove text that occurs more than once, however documents are cut.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts anywhere else. Such strings are
found as in a suffix array: the starts of all texts that go on alike form an interval, and intervals are
extended backward, all at once, by the bytes that stand before them, as a Burrows-Wheeler transform
lists them. Intervals with a single start are dropped, and the extension ends at ``LENGTH`` bytes, so
what is left are the repeated strings.

One index over all texts would need one machine. Instead each string is filed under its anchor, the part
of ``ANCHOR`` bytes with the smallest hash, which equal strings share. Neighbouring strings with one
anchor form a run. Runs whose anchor is unique are dropped, runs that are equal as a whole are counted,
and only what differs around a common anchor is extended.

A passage that very many texts hold gives anchors with too many runs for one task. These runs are filed
again under longer anchors, which tell more surroundings apart. An anchor of ``LENGTH`` bytes is the
string itself, so in the end counting is enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradescope.llm.flat import BYTE_CODES, MULTIPLIER, hash_values, leftmost_minimum, mix, pieces
from tradescope.memory import frees_memory
from tradescope.session import stored
from tradescope.sources.tables import read_table

LENGTH = 200
ANCHOR = 64
#: Anchors for runs that are too many for one task; each leaves half as many places in a string as the one before.
LONGER_ANCHORS = (132, 166, 183, LENGTH)
#: Different runs around one anchor that a task extends at most.
MOST_RUNS = 1000
#: Bytes by which intervals grow at a time.
SYMBOL = 8


def runs_of_strings(data: np.ndarray, offsets: np.ndarray, size: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """Runs of starts whose strings share an anchor of ``size`` bytes: row, start in it, how many, bytes before the anchor,
    a hash of the anchor, and one of all bytes that the run's strings cover."""
    starts = np.arange(max(0, len(data) - size + 1))
    grams = hash_values(BYTE_CODES[data], starts, starts + size)
    anchors = leftmost_minimum(grams, LENGTH - size + 1)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchors)]
    whole = starts[:len(anchors)] + LENGTH <= offsets[1:][owner]
    first = np.ones(len(anchors), bool)
    first[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])
    begins = np.flatnonzero(first & whole)
    ends = np.append(np.flatnonzero(first), len(anchors))
    ends = ends[np.searchsorted(ends, begins, "right")] if len(begins) else begins
    many = np.minimum(ends, offsets[1:][owner[begins]] - LENGTH + 1) - begins
    covered = hash_values(BYTE_CODES[data], begins, begins + many - 1 + LENGTH)
    row, before = owner[begins], anchors[begins] - begins
    return (row, begins - offsets[row], many, before, grams[anchors[begins]],
            mix(covered + before.astype(np.uint64) * MULTIPLIER))


def repeated_starts(data: np.ndarray, starts: np.ndarray, interval: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Which starts begin a string of ``LENGTH`` bytes that others of their interval begin too.

    A start of weight 2 stands for several. Each turn extends all intervals by the bytes before them.
    """
    padded = np.concatenate([data, np.zeros(SYMBOL, np.uint8)])
    symbols = np.zeros(len(data), np.uint64)
    for k in range(SYMBOL):
        symbols |= padded[k:k + len(data)].astype(np.uint64) << np.uint64(8 * k)
    left, at = np.arange(len(starts)), LENGTH
    while at and len(left):
        size = min(SYMBOL, at)
        at -= size
        symbol = symbols[starts[left] + at] & np.uint64((1 << 8 * size) - 1)
        _, interval, = np.unique(mix(interval.astype(np.uint64) * MULTIPLIER + mix(symbol)), return_inverse=True)
        keep = np.bincount(interval, weight[left])[interval] >= 2
        left, interval = left[keep], interval[keep]
    found = np.zeros(len(starts), bool)
    found[left] = True
    return found


RUNS = "id long, mark long, at int, many int, before int, anchor long, covered long"


def run_batch(batch: pa.RecordBatch, rows: np.ndarray, at: np.ndarray, many: np.ndarray, before: np.ndarray,
              anchor: np.ndarray, covered: np.ndarray) -> pa.RecordBatch:
    """Runs with the id and mark of the rows of ``batch`` that they are in."""
    where = pa.array(rows)
    return pa.RecordBatch.from_arrays(
        [batch.column("id").take(where), batch.column("mark").take(where),
         *(pa.array(x.astype(np.int32)) for x in (at, many, before)),
         *(pa.array(x.view(np.int64)) for x in (anchor, covered))],
        ["id", "mark", "at", "many", "before", "anchor", "covered"])


def find_runs(docs: DataFrame) -> DataFrame:
    @frees_memory
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in pieces(batch.column("text"), 1 << 17):
                row, *run = runs_of_strings(data, offsets)
                yield run_batch(batch, row + first, *run)

    return docs.mapInArrow(find, RUNS)


def file_again(docs: DataFrame, size: int) -> DataFrame:
    """The strings of each text's listed ``runs``, as runs that share an anchor of ``size`` bytes."""
    @frees_memory
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, owner, begin = [], [], []
            for row, (text, runs) in enumerate(zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist())):
                data = text.encode()
                blocks += [data[run["at"]:run["at"] + run["many"] - 1 + LENGTH] for run in runs]
                owner += [row] * len(runs)
                begin += [run["at"] for run in runs]
            owner, begin = np.array(owner, np.int64), np.array(begin, np.int64)
            for first, data, offsets in pieces(pa.array(blocks, pa.large_binary()), 1 << 17):
                block, at, *run = runs_of_strings(data, offsets, size)
                yield run_batch(batch, owner[block + first], begin[block + first] + at, *run)

    return docs.select("id", "mark", "text", "runs").mapInArrow(find, RUNS)


def shared_runs(runs: DataFrame) -> DataFrame:
    """Runs whose anchor others have too, how many (``n``), and whether these differ (``mixed``)."""
    anchors = stored(runs.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), (F.min("covered") != F.max("covered")).alias("mixed")).where("n > 1"), "anchors")
    return stored(runs.join(anchors, "anchor"), "shared-runs")


def crowded_anchors(shared: DataFrame) -> DataFrame:
    """Anchors with more different runs than a task extends."""
    different = shared.where(F.col("mixed") & (F.col("n") > MOST_RUNS)).select("anchor", "covered").distinct()
    return stored(different.groupBy("anchor").count().where(F.col("count") > MOST_RUNS).select("anchor"), "crowded")


@frees_memory
def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes that each listed run of a text covers."""
    for batch in batches:
        for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
            data = (text or "").encode()
            yield pa.RecordBatch.from_pylist(
                [{**run, "data": data[run["at"]:run["at"] + run["many"] - 1 + LENGTH]} for run in runs], schema=CUT)


CUT = pa.schema([("anchor", pa.int64()), ("covered", pa.int64()), ("at", pa.int32()), ("many", pa.int32()),
                 ("before", pa.int32()), ("copies", pa.int64()), ("data", pa.binary())])


@frees_memory
def whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches sorted by anchor, cut anew so that the runs of an anchor stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        anchors = batch.column("anchor").to_numpy()
        last = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)], schema=CUT)
            held = []
        held.append(batch.slice(last))
    if any(map(len, held)):
        yield pa.Table.from_batches(held, schema=CUT)


@frees_memory
def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For runs sorted by anchor, in a partition with all that share one: which starts are repeated."""
    for table in whole_anchors(batches):
        yield extend_runs(table)


def extend_runs(table: pa.Table) -> pa.RecordBatch:
    blocks = table.column("data").to_pylist()
    many, before, copies, anchor = (table.column(x).to_numpy() for x in ("many", "before", "copies", "anchor"))
    sizes = np.fromiter(map(len, blocks), np.int64, len(blocks))
    owner = np.repeat(np.arange(len(blocks)), many)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)
    # Equal strings have their anchor at the same place, so intervals begin apart for each place.
    interval = anchor[owner].view(np.uint64) + (before[owner] - within).astype(np.uint64) * MULTIPLIER
    found = repeated_starts(np.frombuffer(b"".join(blocks), np.uint8), (np.cumsum(sizes) - sizes)[owner] + within,
                            interval, np.minimum(copies, 2)[owner])
    ends = np.cumsum(many)
    masks = [np.packbits(found[a:b]).tobytes() for a, b in zip(ends - many, ends)]
    return pa.RecordBatch.from_arrays([table.column("anchor").combine_chunks(), table.column("covered").combine_chunks(),
                                       pa.array(masks, pa.binary())], ["anchor", "covered", "mask"])


@frees_memory
def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its repeated strings."""
    for batch in batches:
        out = []
        for doc_id, text, runs in zip(*(batch.column(x).to_pylist() for x in ("doc_id", "text", "runs"))):
            data = np.frombuffer((text or "").encode(), np.uint8)
            edge = np.zeros(len(data) + 1, np.int32)
            for run in runs or ():
                if run["mask"] is None:  # all strings of the run are repeated
                    edge[run["at"]] += 1
                    edge[run["at"] + run["many"] - 1 + LENGTH] -= 1
                else:
                    starts = run["at"] + np.flatnonzero(np.unpackbits(np.frombuffer(run["mask"], np.uint8), count=run["many"]))
                    edge[starts] += 1
                    edge[starts + LENGTH] -= 1
            gone = np.cumsum(edge[:-1]) > 0
            kept = data[~gone].tobytes()
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append((doc_id, len(data), int(gone.sum()), spans, sha256(kept).hexdigest(), kept))
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in out], kind) for k, kind in enumerate(kinds)], names)


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and the kept bytes of every row.

    Texts count as UTF-8, null ones as empty, and rows that repeat count as copies. Kept bytes may begin or
    end inside a character.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumns({"id": F.coalesce("doc_id", F.lit(-1)), "mark": F.xxhash64("text")})
    found, parts = shared_runs(find_runs(docs.select("id", "mark", "text"))), []
    for size in LONGER_ANCHORS:
        crowded = crowded_anchors(found)
        if crowded.isEmpty():
            break
        parts.append(found.join(crowded, "anchor", "left_anti"))
        listed = stored(found.join(crowded, "anchor").select("id", "mark", "at", "many").distinct().groupBy(
            "id", "mark").agg(F.collect_list(F.struct("at", "many")).alias("runs")), "crowded-runs")
        found = shared_runs(stored(file_again(docs.join(listed, ["id", "mark"]), size), "runs"))
    shared = reduce(DataFrame.union, parts, found)
    mixed = shared.where("mixed").groupBy("anchor", "covered").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "mark", "at", "many", "before")).alias("run"))
    fields = F.struct("anchor", "covered", "run.at", "run.many", "run.before", "copies")
    listed = stored(mixed.groupBy("run.id", "run.mark").agg(F.collect_list(fields).alias("runs")), "mixed-runs")
    blocks = docs.join(listed, ["id", "mark"]).select("text", "runs").mapInArrow(
        cut_out, "anchor long, covered long, at int, many int, before int, copies long, data binary")
    masks = stored(blocks.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        extend, "anchor long, covered long, mask binary"), "masks")
    whole = shared.where("not mixed").select("id", "mark", F.struct("at", "many", F.lit(None).cast("binary").alias("mask")).alias("run"))
    part = shared.where("mixed").join(masks, ["anchor", "covered"]).select("id", "mark", F.struct("at", "many", "mask").alias("run"))
    spans = stored(whole.union(part).distinct().groupBy("id", "mark").agg(F.collect_list("run").alias("runs")), "repeated-runs")
    return docs.join(spans, ["id", "mark"], "left").select("doc_id", "text", "runs").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def repeated_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is repeated text, and a digest of what is left."""
    return remove_repeated_text(read_table(spark, sf_dir, "documents")).drop("kept")
