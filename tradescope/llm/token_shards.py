"""Token ids of all documents in compressed shards that many readers can decode at once.

A shard holds whole documents in ascending order of doc_id. Its ids are coded with a range variant of
an asymmetric numeral system. One static frequency table serves all blocks of a shard. A block is coded
by itself, over many interleaved states, one for each lane; the blocks list where their words begin,
so a reader can start at any block, and carries a checksum of each block's ids.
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

SHARD_TOKENS = 1 << 22
BLOCK_TOKENS = 1 << 19
#: Ids that one lane codes in a full block.
LANE_TOKENS = 256
#: Frequencies of a table add up to 2 ** TABLE_BITS.
TABLE_BITS = 20
LOWEST = np.uint64(1 << 31)
WORD = np.uint64(32)
SLOT = np.uint64((1 << TABLE_BITS) - 1)
SHIFT = np.uint64(TABLE_BITS)

SHARDS = ("part int, start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, symbols binary, "
          "frequencies binary, block_tokens array<long>, block_words array<long>, block_checks array<long>, "
          "states binary, words binary")


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their frequencies, at least 1 each, scaled to 2 ** TABLE_BITS in all."""
    symbols, counts = np.unique(ids, return_counts=True)
    total = 1 << TABLE_BITS
    if len(symbols) > total:
        raise ValueError(f"{len(symbols)} distinct ids do not fit a table of {total} slots")
    scaled = 1 + counts * (total - len(symbols)) // counts.sum()
    scaled[np.argmax(counts)] += total - scaled.sum()
    return symbols.astype("<u4"), scaled.astype("<u4")


def encode_block(index: np.ndarray, freq: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code positions in a frequency table; returns the lanes' last states and the words to refill them."""
    lanes = -(-len(index) // LANE_TOKENS)
    states, out = np.full(lanes, LOWEST, np.uint64), []
    for at in range((len(index) - 1) // lanes * lanes, -1, -lanes):
        now = index[at:at + lanes]
        f, x = freq[now], states[:len(now)]
        if (over := x >= f << np.uint64(63 - TABLE_BITS)).any():
            out.append(x[over].astype("<u4"))
            x = np.where(over, x >> WORD, x)
        q = x // f
        states[:len(now)] = (q << SHIFT) + (x - q * f) + begin[now]
    return states, np.concatenate(out[::-1]) if out else np.zeros(0, "<u4")


def decode_block(n: int, states: np.ndarray, words: np.ndarray, freq: np.ndarray, begin: np.ndarray,
                 owner: np.ndarray) -> np.ndarray:
    """The positions that ``encode_block`` was given; ``owner`` maps each slot to its position."""
    out, states, read = np.empty(n, np.int64), states.copy(), 0
    for at in range(0, n, len(states)):
        x = states[:n - at]
        slot = x & SLOT
        now = owner[slot.astype(np.int64)]
        out[at:at + len(x)] = now
        x = freq[now] * (x >> SHIFT) + slot - begin[now]
        if k := int((low := x < LOWEST).sum()):
            x[low] = (x[low] << WORD) | words[read:read + k]
            read += k
        states[:len(x)] = x
    return out


def encode_shard(part: int, start: int, doc_ids: list, lengths: np.ndarray, ids: np.ndarray) -> dict:
    """One row of the shard table."""
    symbols, frequencies = frequency_table(ids)
    freq = frequencies.astype(np.uint64)
    begin = np.cumsum(freq) - freq
    blocks = [ids[a:a + BLOCK_TOKENS] for a in range(0, len(ids), BLOCK_TOKENS)]
    coded = [encode_block(np.searchsorted(symbols, b), freq, begin) for b in blocks]
    return {"part": part, "start": start, "n_tokens": len(ids), "doc_ids": doc_ids, "doc_tokens": lengths.tolist(),
            "symbols": symbols.tobytes(), "frequencies": frequencies.tobytes(),
            "block_tokens": [len(b) for b in blocks], "block_words": [len(w) for _, w in coded],
            "block_checks": [zlib.crc32(b.astype("<u4")) for b in blocks],
            "states": b"".join(s.astype("<u8").tobytes() for s, _ in coded),
            "words": b"".join(w.tobytes() for _, w in coded)}


def decode_shard(shard: dict, blocks: range | None = None) -> np.ndarray:
    """The ids of the given blocks, or of all; raises ValueError where a checksum differs."""
    symbols = np.frombuffer(shard["symbols"], "<u4")
    freq = np.frombuffer(shard["frequencies"], "<u4").astype(np.uint64)
    begin, owner = np.cumsum(freq) - freq, np.repeat(np.arange(len(freq)), freq.astype(np.int64))
    lanes = [-(-n // LANE_TOKENS) for n in shard["block_tokens"]]
    state_at, word_at = np.cumsum([0, *lanes]), np.cumsum([0, *shard["block_words"]])
    out = [np.zeros(0, "<u4")]
    for k in range(len(lanes)) if blocks is None else blocks:
        states = np.frombuffer(shard["states"], "<u8", lanes[k], 8 * int(state_at[k]))
        words = np.frombuffer(shard["words"], "<u4", shard["block_words"][k], 4 * int(word_at[k]))
        ids = symbols[decode_block(shard["block_tokens"][k], states, words, freq, begin, owner)]
        if zlib.crc32(ids) != shard["block_checks"][k]:
            raise ValueError(f"block {k} of the shard at {shard['start']} in part {shard['part']} is damaged")
        out.append(ids)
    return np.concatenate(out)


def write_shards(docs: DataFrame, definition: str, end_id: int = 2) -> DataFrame:
    """Tokenize whole texts and store them as shards; returns the stored table.

    A null text counts as empty. Every document ends with ``end_id``. Documents without an id come first;
    those that share an id stand next to each other. Parts are ranges of doc_id, and ``start`` counts
    the ids before a shard within its part.
    """
    @frees_memory
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, start = word_tokenizer(definition), TaskContext.get().partitionId(), 0
        names, lengths, ids, held = [], [], [], 0

        def shard() -> pa.RecordBatch:
            row = encode_shard(part, start, names, np.concatenate(lengths), np.concatenate(ids))
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        for batch in batches:
            for row, data, offsets in pieces(batch.column("text"), PIECE_BYTES):
                found, counts = tokenizer.encode(data, offsets)
                ids.append(np.insert(found, np.cumsum(counts), end_id).astype("<u4"))
                lengths.append(counts + 1)
                names += batch.column("doc_id").slice(row, len(counts)).to_pylist()
                held += len(ids[-1])
                if held >= SHARD_TOKENS:
                    yield shard()
                    start += held
                    names, lengths, ids, held = [], [], [], 0
        if held:
            yield shard()

    long, blob = pa.int64(), pa.binary()
    kinds = {"int": pa.int32(), "long": long, "array<long>": pa.list_(long), "binary": blob}
    arrow = pa.schema([(name, kinds[kind]) for name, kind in (x.split(" ") for x in SHARDS.split(", "))])
    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return stored(ordered.mapInArrow(encode, SHARDS), "token-shards")


def read_documents(shards: DataFrame) -> DataFrame:
    """Decode shards into one row for each document: where its ids start in all, how many, and their checksum."""
    @frees_memory
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                ids, lengths = decode_shard(shard), np.array(shard["doc_tokens"], np.int64)
                ends = np.cumsum(lengths)
                starts = ends - lengths
                checks = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard["doc_ids"], pa.int64()), pa.array(starts + shard["start"] + shard["before"]),
                     pa.array(lengths), pa.array(checks, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    before = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return shards.join(F.broadcast(before), "part").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token shards and report each document as read back from them."""
    docs = read_table(spark, sf_dir, "documents")
    return read_documents(write_shards(docs, read_definition(os.environ["TOKENIZER_DIR"])))
