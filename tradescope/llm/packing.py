"""Pack tokenized documents into sequences of a fixed length with little padding.

Only a histogram of piece lengths decides how sequences are filled, so that the decision costs the
same for any number of documents. Lengths are placed longest first, each into the pack with the most
free space; packs with the same content are counted, not listed. The resulting patterns are then
joined back to the pieces by their rank among pieces of equal length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradescope.llm.flat import pieces
from tradescope.memory import frees_memory
from tradescope.llm.tokens import PIECE_BYTES, read_definition, word_tokenizer
from tradescope.session import stored
from tradescope.sources.tables import read_table

#: A rank and a length share one 64-bit key: this many bits are for the rank.
RANK_BITS = 48
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, task long, "
          "task_rank long")


def cut_documents(docs: DataFrame, definition: str, end_id: int, most: int) -> DataFrame:
    """Tokenize whole texts and cut each into full sequences and a rest.

    ``task_rank`` numbers the pieces of one length within the task that made them.
    """
    @frees_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, seen = word_tokenizer(definition), np.zeros(most + 1, np.int64)
        task = TaskContext.get().partitionId()
        for batch in batches:
            for row, data, offsets in pieces(batch.column("text"), PIECE_BYTES):
                ids, counts = tokenizer.encode(data, offsets)
                upto = np.concatenate([[0], np.cumsum(counts)])
                ids = np.insert(ids, upto[1:], end_id).astype("<u4")
                counts = counts + 1
                parts = -(-counts // most)
                owner = np.repeat(np.arange(len(counts)), parts)
                start = (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)) * most
                length = np.minimum(most, counts[owner] - start)
                at = (np.cumsum(counts) - counts)[owner] + start
                checks = [zlib.crc32(ids[a:b]) for a, b in zip(at.tolist(), (at + length).tolist())]
                order = np.argsort(length, kind="stable")
                of, first, n = np.unique(length[order], return_index=True, return_counts=True)
                rank = np.empty(len(length), np.int64)
                rank[order] = np.arange(len(length)) - np.repeat(first - seen[of], n)
                seen[of] += n
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(owner + row)), pa.array(start), pa.array(length),
                     pa.array(checks, pa.int64()), pa.array(counts[owner]),
                     pa.array(np.full(len(owner), task)), pa.array(rank)],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "task_rank"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def plan_packs(histogram: dict[int, int], most: int) -> list[tuple[int, tuple[int, ...]]]:
    """How many sequences get which lengths, as (count, lengths)."""
    packs: list[list[tuple[int, tuple[int, ...]]]] = [[] for _ in range(most + 1)]  # by free space
    for length in sorted(histogram, reverse=True):
        left, free = histogram[length], most
        while left and free >= length:
            if not packs[free]:
                free -= 1
                continue
            count, pattern = packs[free].pop()
            used = min(count, left)
            if count > used:
                packs[free].append((count - used, pattern))
            packs[free - length].append((used, (*pattern, length)))
            left -= used
        if left:
            per_pack = most // length
            if full := left // per_pack:
                packs[most - per_pack * length].append((full, (length,) * per_pack))
            if rest := left % per_pack:
                packs[most - rest * length].append((1, (length,) * rest))
    return [pack for packed in packs for pack in packed]


def places(packs: list[tuple[int, tuple[int, ...]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For pieces by length and rank: the first key of each run, its first sequence, and the offset."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for count, pattern in packs:
        offset = 0
        for length in pattern:
            rank = taken.get(length, 0)
            rows.append(((length << RANK_BITS) + rank, sequence, offset))
            taken[length] = rank + count
            offset += length
        sequence += count
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 3).T)


def pack_documents(docs: DataFrame, definition: str, end_id: int = 1, most: int = 2048) -> DataFrame:
    """Where each piece of each document lies in the packed sequences.

    ``docs`` needs doc_id and text; other columns are ignored. A null text counts as empty, and every
    document, repeated ones and those without an id included, ends with ``end_id``. The result has one
    row for each piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset. An empty
    table gives an empty result.
    """
    cut = stored(cut_documents(docs, definition, end_id, most), "pieces")
    by_task = stored(cut.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "lengths")
    histogram = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    keys, sequences, offsets = places(plan_packs(histogram, most))

    @frees_memory
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = (batch.column("length").to_numpy() << RANK_BITS) + batch.column("rank").to_numpy()
            at = np.searchsorted(keys, key, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequences[at] + key - keys[at]), pa.array(offsets[at])],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = cut.join(before, ["length", "task"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("before") + F.col("task_rank")).alias("rank"))
    return ranked.mapInArrow(place, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                                    "sequence_id long, offset long")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"), read_definition(os.environ["TOKENIZER_DIR"]))
