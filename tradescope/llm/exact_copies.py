"""Exact copies of texts, found with counting quotient filters.

Every text gets a fingerprint: the leading bits of its SHA-256. Each partition counts its fingerprints in a
counting quotient filter: the upper bits of a fingerprint (the quotient) tell where it stands, so only the
lower bits (the remainder) are stored, in ascending order. Filters therefore merge without loss, section by
section, like sorted lists. Only texts whose fingerprint counts more than one are then compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradescope.llm.bit_table import bit_table, may_hold
from tradescope.llm.flat import LOWER, pieces
from tradescope.memory import frees_memory
from tradescope.session import stored
from tradescope.sources.tables import read_table

BITS = 64
#: Most fingerprints that a section of the merged filter is planned for, and the least number of sections.
SECTION_ROWS = 1 << 21
LEAST_SECTIONS = 16
#: Fingerprints that a task counts in one filter; a partition with more rows gives several filters.
FILTER_ROWS = 1 << 20


def leading_bits(digests: np.ndarray, bits: int) -> np.ndarray:
    """The first ``bits`` bits of 32-byte digests, one digest a row, as numbers."""
    first = np.ascontiguousarray(digests.reshape(-1, 32)[:, :8]).view(">u8").reshape(-1).astype(np.uint64)
    return first >> np.uint64(64 - bits)


def build_filter(fingerprints: np.ndarray, counts: np.ndarray, bits: int) -> dict[str, bytes]:
    """A filter of ascending, distinct fingerprints of ``bits`` bits with their counts.

    ``runs`` has one bit for each remainder and a zero after the last one of each quotient; ``remainders`` has as
    many bytes for each as it needs; ``counted`` holds place and count of those that count more than one.
    """
    n = len(fingerprints)
    quotient_bits = min(bits, int(n).bit_length())
    rest = np.uint64(bits - quotient_bits)
    quotients = (fingerprints >> rest).astype(np.int64) if rest < 64 else np.zeros(n, np.int64)
    runs = np.zeros(n + (1 << quotient_bits), bool)
    runs[quotients + np.arange(n)] = True
    width = (int(rest) + 7) // 8
    remainders = fingerprints & np.uint64((1 << int(rest)) - 1)
    more = np.flatnonzero(counts > 1)
    return {"runs": np.packbits(runs).tobytes(),
            "remainders": remainders.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes(),
            "counted": np.stack([more, counts[more]]).astype(np.int64).tobytes()}


def read_filter(runs: bytes, remainders: bytes, counted: bytes, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints of a filter in ascending order, and how often each was counted."""
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(runs, np.uint8)))
    n = len(ones)
    rest = bits - min(bits, n.bit_length())
    width = (rest + 7) // 8
    low = np.zeros((n, 8), np.uint8)
    low[:, :width] = np.frombuffer(remainders, np.uint8).reshape(n, width)
    quotients = (ones - np.arange(n)).astype(np.uint64)
    high = quotients << np.uint64(rest) if rest < 64 else np.uint64(0)
    counts = np.ones(n, np.int64)
    places, more = np.frombuffer(counted, np.int64).reshape(2, -1)
    counts[places] = more
    return high | low.view("<u8").reshape(-1), counts


def merge_counts(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints in ascending order with the sums of their counts; sorted runs merge quickly."""
    order = np.argsort(fingerprints, kind="stable")
    ordered = fingerprints[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(ordered)])
    return ordered[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id and the SHA-256 of each text with A-Z lower-cased; a null text counts as empty."""
    @frees_memory
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, data, offsets in pieces(batch.column("text")):
                folded = memoryview(data.tobytes().translate(LOWER))
                found += [hashlib.sha256(folded[a:b]).digest() for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], ["doc_id", "digest"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        digest, "doc_id long, digest binary")


def digest_rows(column: pa.Array) -> np.ndarray:
    """A column of 32-byte digests as a table of bytes."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 32)


def repeated_fingerprints(digests: DataFrame, bits: int = BITS) -> DataFrame:
    """The fingerprints that more than one row of ``digests`` has, and how many rows (columns fingerprint and n)."""
    sections = max(LEAST_SECTIONS, digests.count() // SECTION_ROWS)
    section_bits = min(bits, (sections - 1).bit_length())
    rest = bits - section_bits

    def split(counted: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        together = np.concatenate(counted)
        values, counts = merge_counts(together, np.ones(len(together), np.int64))
        section = (values >> np.uint64(rest)).astype(np.int64) if rest < 64 else np.zeros(len(values), np.int64)
        begins = np.flatnonzero(np.diff(section, prepend=-1))
        within = values & np.uint64((1 << rest) - 1)
        filters = [{"section": int(section[a]), **build_filter(within[a:b], counts[a:b], rest)}
                   for a, b in zip(begins, [*begins[1:], len(values)])]
        yield from pa.Table.from_pylist(filters, pa.schema([
            ("section", pa.int64()), ("runs", pa.binary()), ("remainders", pa.binary()), ("counted", pa.binary())])).to_batches()

    @frees_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(leading_bits(digest_rows(batch.column(0)), bits))
            if sum(map(len, held)) >= FILTER_ROWS:
                yield from split(held)
                held = []
        if held:
            yield from split(held)

    def merge(filters: pa.Table) -> pa.Table:
        read = [read_filter(f["runs"], f["remainders"], f["counted"], rest) for f in filters.to_pylist()]
        values, counts = merge_counts(np.concatenate([v for v, _ in read]), np.concatenate([c for _, c in read]))
        values |= np.uint64(filters.column("section")[0].as_py() << rest)
        return pa.table({"fingerprint": values[counts > 1].view(np.int64), "n": counts[counts > 1]})

    filters = digests.select("digest").mapInArrow(
        count, "section long, runs binary, remainders binary, counted binary")
    return filters.groupBy("section").applyInArrow(merge, "fingerprint long, n long")


def possibly_repeated(docs: DataFrame, known: np.ndarray, bits: int = BITS) -> DataFrame:
    """doc_id, digest and lower-cased text of the rows whose fingerprint ``known`` may hold."""
    @frees_memory
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in pieces(batch.column("text")):
                folded = data.tobytes().translate(LOWER)
                ends = list(zip(offsets.tolist(), offsets[1:].tolist()))
                found = [hashlib.sha256(folded[a:b]).digest() for a, b in ends]
                fingerprints = leading_bits(np.frombuffer(b"".join(found), np.uint8), bits)
                chosen = np.flatnonzero(may_hold(known, fingerprints, bits))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(found)).take(pa.array(chosen)),
                     pa.array([found[k] for k in chosen], pa.binary()),
                     pa.array([folded[slice(*ends[k])] for k in chosen], pa.binary())], ["doc_id", "digest", "text"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        choose, "doc_id long, digest binary, text binary")


def find_copies(docs: DataFrame, bits: int = BITS) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are copies if they are identical after lower-casing A-Z; a null text counts as empty. Of each group the
    row with the largest doc_id stays. Rows without an id stay only in groups where no row has one. Rows that
    repeat an id share its decision, and an empty table gives an empty result. Other columns are ignored.

    Copies are counted before texts are shuffled, so a text that makes up much of the table is sent once by each task.
    """
    digests = stored(text_digests(docs), "digests")
    repeated = stored(repeated_fingerprints(digests, bits), "repeated-fingerprints")
    groups = possibly_repeated(docs, bit_table(repeated, "fingerprint", bits), bits).groupBy("digest", "text").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    groups = stored(groups.select("digest", "keep_id", "group_size"), "copies")
    size = F.coalesce("group_size", F.lit(1))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return digests.join(groups, "digest", "left").select(
        "doc_id", keep.alias("keep_id"), size.cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which copies of each document's text exist, and which of them stays."""
    return find_copies(read_table(spark, sf_dir, "documents"))
