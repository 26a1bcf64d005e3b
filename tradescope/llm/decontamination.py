"""Find benchmark passages in documents by winnowed fingerprints of word runs.

Documents and benchmark items are fingerprinted alike: of the hashes of ``GRAM`` neighbouring words,
the smallest in each window of ``WINDOW`` words is kept. A passage of ``WINDOW`` words that both share
therefore always shares a kept fingerprint. Fingerprints of documents that a benchmark also has are
extended to the whole windows around them, and only equal windows count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from tradescope.llm.flat import hash_runs, leftmost_minimum, pieces, sums_between, words
from tradescope.memory import frees_memory
from tradescope.session import stored
from tradescope.sources.tables import read_table

#: Words in a row that count as a copied passage.
WINDOW = 13
#: Words of a fingerprint.
GRAM = 7
#: Benchmark text, in characters, that tasks hold at once; a larger benchmark is matched part by part.
PART_CHARS = 8_000_000

def within(starts: np.ndarray, size: int, rows: np.ndarray) -> np.ndarray:
    """Whether ``size`` words from each start on lie in one row."""
    row = np.searchsorted(rows, starts, "right") - 1
    return starts + size <= rows[row + 1]


class Fingerprints:
    """The windows of one part of a benchmark, by length, with the items that hold them."""

    def __init__(self, ids: list[str], texts: list[str]):
        self.ids = ids
        found: dict[int, list] = {}
        kept = [np.zeros(0, np.uint64)]
        for first, data, offsets in pieces(pa.array(texts, pa.string())):
            hashes, rows = words(data, offsets)
            for k, (a, b) in enumerate(zip(rows, rows[1:])):
                size = min(WINDOW, int(b - a))
                if not size:
                    continue
                windows = np.unique(hash_runs(hashes[a:b], size))
                found.setdefault(size, []).append((windows, np.full(len(windows), first + k)))
                if size == WINDOW:
                    grams = hash_runs(hashes[a:b], GRAM)
                    kept.append(grams[leftmost_minimum(grams, WINDOW - GRAM + 1)])
        self.grams = np.unique(np.concatenate(kept))
        self.windows = {}
        for size, groups in found.items():
            hashes, items = (np.concatenate(x) for x in zip(*groups))
            order = np.argsort(hashes, kind="stable")
            self.windows[size] = hashes[order], items[order]

    @staticmethod
    def known(values: np.ndarray, among: np.ndarray) -> np.ndarray:
        if not len(among):
            return np.zeros(len(values), bool)
        return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values

    def match(self, hashes: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each window length: the starts that match, each with one item that has the window."""
        for size, (windows, items) in self.windows.items():
            if size > len(hashes):
                continue
            runs = hash_runs(hashes, size)
            if size == WINDOW:
                grams = hash_runs(hashes, GRAM)
                kept = np.unique(leftmost_minimum(grams, WINDOW - GRAM + 1))
                hits = kept[self.known(grams[kept], self.grams)]
                starts = np.unique((hits[:, None] - np.arange(WINDOW - GRAM + 1)).reshape(-1))
                starts = starts[(starts >= 0) & (starts < len(runs))]
            else:
                starts = np.arange(len(runs))
            starts = starts[self.known(runs[starts], windows)]
            starts = starts[within(starts, size, rows)]
            low, high = (np.searchsorted(windows, runs[starts], side) for side in ("left", "right"))
            many = high - low
            at = np.repeat(low - (np.cumsum(many) - many), many) + np.arange(many.sum())
            yield size, np.repeat(starts, many), items[at]


def benchmark_parts(benchmark: DataFrame) -> Iterator[Fingerprints]:
    """The benchmark in parts of bounded size; items without an id or text are left out."""
    items = (benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string"))
             .where("item_id is not null and text is not null").distinct())
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + chars // PART_CHARS
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        yield Fingerprints([r["item_id"] for r in rows], [r["text"] for r in rows])


def mark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``row`` (all columns but the text), text, n_words, n_hit and the sorted ids of the items with a window in it.

    A window is 13 words in a row of an item, or the whole item if it is shorter; a document's words in
    any such window are hit. A null text has no words. Every row of ``docs`` gives one row.
    """
    def marked(found: DataFrame, part: Fingerprints) -> DataFrame:
        @frees_memory
        def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts, hits, names = [], [], []
                for first, data, offsets in pieces(batch.column("text")):
                    hashes, rows = words(data, offsets)
                    cover, pairs = np.zeros(len(hashes) + 1, np.int64), [np.zeros((0, 2), np.int64)]
                    for size, starts, items in part.match(hashes, rows):
                        np.add.at(cover, starts, 1)
                        np.add.at(cover, starts + size, -1)
                        pairs.append(np.stack([np.searchsorted(rows, starts, "right") - 1, items], 1))
                    hit = np.cumsum(cover[:-1]) > 0
                    items = [set() for _ in range(len(rows) - 1)]
                    for row, item in np.unique(np.concatenate(pairs), axis=0).tolist():
                        items[row].add(part.ids[item])
                    for k, (earlier_hits, earlier_items) in enumerate(zip(
                            batch.column("hit").slice(first, len(items)).to_pylist(),
                            batch.column("items").slice(first, len(items)).to_pylist())):
                        if earlier_hits:
                            hit[rows[k]:rows[k + 1]] |= np.unpackbits(
                                np.frombuffer(earlier_hits, np.uint8), count=int(rows[k + 1] - rows[k])).astype(bool)
                        names.append(sorted(items[k] | set(earlier_items or ())))
                    hits += [np.packbits(hit[a:b]).tobytes() if n else None
                             for a, b, n in zip(rows, rows[1:], sums_between(hit, rows))]
                    counts.append(np.stack([np.diff(rows), sums_between(hit, rows)], 1))
                counts = np.concatenate([np.zeros((0, 2), np.int64), *counts])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), batch.column("text"), pa.array(counts[:, 0]), pa.array(counts[:, 1]),
                     pa.array(hits, pa.binary()), pa.array(names, pa.list_(pa.string()))],
                    ["row", "text", "n_words", "n_hit", "hit", "items"])

        schema = StructType().add("row", found.schema["row"].dataType).add("text", "string").add("n_words", "long")
        return found.mapInArrow(mark, schema.add("n_hit", "long").add("hit", "binary").add("items", ArrayType(StringType())))

    found = docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("row"), F.col("text").cast("string"),
                        F.lit(None).cast("binary").alias("hit"), F.lit(None).cast("array<string>").alias("items"))
    first, *others = benchmark_parts(benchmark)
    found = reduce(lambda done, part: marked(stored(done, "matched"), part), others, marked(found, first))
    return found.drop("hit")


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, n_words, n_hit and items of every row, as ``mark_passages`` finds them."""
    found = mark_passages(docs.select(F.col("doc_id").cast("long"), "text"), benchmark)
    return found.select("row.doc_id", "n_words", "n_hit", "items")


def is_contaminated() -> Column:
    """Whether a twentieth or more of a document's words are hit."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document comes from benchmark items, and a digest of which ones."""
    found = find_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))
