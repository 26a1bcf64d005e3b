"""Groups of documents that are nearly the same, by order-sensitive minimum hashing.

A text is the sequence of its runs of five words; a run that occurs again is told apart by its number.
Each sketch takes the four runs with the smallest hashes and keeps them in text order, so texts share a
sketch where they share runs in the same order. Texts with a common sketch are candidates, and a
candidate pair is linked if aligning both sequences finds a similarity of 0.8 or more: the runs
aligned, over all runs of both texts. An alignment that similar stays close to the diagonal, so only a
band around it is searched.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradescope.llm.flat import MULTIPLIER, hash_runs, hash_values, mix, pieces, words
from tradescope.memory import frees_memory
from tradescope.operators.graph import connected_components
from tradescope.session import stored
from tradescope.sources.tables import read_table

RUN = 5
SIMILARITY = 0.8
#: Runs that a sketch joins, and sketches of a text. Two texts of the least similarity share a sketch with
#: a chance of about 0.8 ** PICKED each; texts that share only a passage hardly ever do.
PICKED = 4
SKETCHES = 24
#: Rounds in which every bucket compares its texts with one of them, before texts still apart are compared with each other.
ROUNDS = 2
#: Texts on each side of a task that compares parities. Larger buckets are dealt into tiles of so many; this changes no result.
CROWDED = 16384
#: Bits, in words of 64, that tell for each of so many bins whether an odd number of a text's runs falls in it. With
#: fewer, long texts that share a common passage would pass for similar and be compared in vain.
PARITY_WORDS = 32
#: Each word has a column, as code that looks into arrays gets too long for the JVM to compile it.
PARITIES = [f"parity_{k}" for k in range(PARITY_WORDS)]
#: Names of a text's columns where it is the second of a pair.
AS_OTHER = {"node": "other", "component": "other_component", "n_runs": "other_runs"} | {name: f"other_{name}" for name in PARITIES}
LAST = np.uint64(2 ** 64 - 1)


def runs_of_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each row's runs, numbered where they repeat, where rows begin in them, and two row hashes.

    A text of one to four words is a single run.
    """
    hashes, rows = words(data, offsets)
    counts = np.diff(rows)
    same = hash_values(hashes, rows[:-1], rows[1:]), hash_values(mix(hashes), rows[:-1], rows[1:])
    many = np.where(counts >= RUN, counts - RUN + 1, np.minimum(counts, 1))
    begins = np.concatenate([[0], np.cumsum(many)])
    owner = np.repeat(np.arange(len(many)), many)
    at = rows[owner] + np.arange(len(owner)) - begins[owner]
    whole = hash_runs(hashes, RUN)
    runs = np.where(counts[owner] >= RUN, whole[np.minimum(at, len(whole) - 1)] if len(whole) else LAST, same[0][owner])
    keys = runs ^ mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(order)])
    number = np.empty(len(order), np.uint64)
    number[order] = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    return np.where(number > 0, mix(runs + number * MULTIPLIER), runs), begins, *same


def sketches(runs: np.ndarray, begins: np.ndarray, n: int = SKETCHES) -> np.ndarray:
    """``n`` hashes for each row that has runs; each joins its smallest runs in text order."""
    lengths = np.diff(begins)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    # Only runs under this limit are sorted; it lets about 16 of each row through.
    limit = np.repeat(np.where(lengths > 16, (2.0 ** 64 - 2048) * 16 / np.maximum(lengths, 16), 2.0 ** 64 - 2048)
                      .astype(np.uint64) | np.where(lengths > 16, np.uint64(0), LAST), lengths)
    out = np.zeros((len(lengths), n), np.uint64)
    padded = np.append(runs, np.uint64(0))
    for k in range(n if len(lengths) else 0):
        hashes = mix(runs * np.uint64(2 * k + 3) + MULTIPLIER)
        under = np.flatnonzero(hashes <= limit)
        few = np.diff(np.searchsorted(under, begins)) < np.minimum(lengths, PICKED)
        if few.any():
            under = np.flatnonzero((hashes <= limit) | few[owner])
        of = owner[under]
        under = under[np.lexsort((hashes[under], of))]
        rank = np.arange(len(of)) - np.searchsorted(of, np.arange(len(lengths)))[of]
        picked = np.full((len(lengths), PICKED), len(runs))
        picked[of[rank < PICKED], rank[rank < PICKED]] = under[rank < PICKED]
        picked.sort(axis=1)
        for place in picked.T:
            out[:, k] = mix(out[:, k] * MULTIPLIER + padded[place] + np.uint64(1))
    return out


def parities(runs: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """``PARITY_WORDS`` words for each row: which bins hold an odd number of its runs."""
    bins, rows = 64 * PARITY_WORDS, len(begins) - 1
    owner = np.repeat(np.arange(rows), np.diff(begins))
    odd = np.bincount(owner * bins + (runs % np.uint64(bins)).astype(np.int64), minlength=rows * bins) & 1
    return np.packbits(odd.astype(bool)).view(np.int64).reshape(rows, PARITY_WORDS)


def may_be_similar() -> Column:
    """Whether the texts of a pair can reach ``SIMILARITY``; it is never false for a pair that does.

    Each bin with different parities stands for a run that only one of the texts has, and similar texts
    have few of these.
    """
    single = sum((F.bit_count(F.col(name).bitwiseXOR(F.col(f"other_{name}"))) for name in PARITIES), F.lit(0))
    most = (F.col("n_runs") + F.col("other_runs")) * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-6
    return (F.abs(F.col("n_runs") - F.col("other_runs")) <= most) & (single <= most)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Aligned runs over all runs of both, or 0 where it is certain to be under ``SIMILARITY``."""
    total = len(a) + len(b)
    least = SIMILARITY * total / (1 + SIMILARITY)  # runs that must be aligned
    if min(len(a), len(b)) < least - 1e-9:
        return 0.0
    _, left, right = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(left - right) <= total - 2 * least + 1e-9
    order = np.argsort(left[near])
    path = right[near][order]
    if len(path) < least - 1e-9:
        return 0.0
    if (np.diff(path) > 0).all():
        aligned = len(path)
    else:
        ends: list[int] = []  # the lowest end of an alignment of each length
        for x in path.tolist():
            k = bisect_left(ends, x)
            ends[k:k + 1] = [x]
        aligned = len(ends)
    return aligned / (total - aligned) if total > aligned else 1.0


def sketch_documents(docs: DataFrame, n: int = SKETCHES) -> DataFrame:
    """doc_id, two hashes of all words, the number of runs, sketches and parities of each document."""
    @frees_memory
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in pieces(batch.column("text")):
                runs, begins, one, two = runs_of_words(data, offsets)
                lengths = np.diff(begins)
                full = lengths > 0
                some = np.append(begins[:-1][full], begins[-1])
                lists = [pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(full * x.shape[1])]).astype(np.int32)), pa.array(x.reshape(-1)))
                    for x in (sketches(runs, some, n).view(np.int64), parities(runs, some))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(lengths)), pa.array(one.view(np.int64)),
                     pa.array(two.view(np.int64)), pa.array(lengths), *lists],
                    ["doc_id", "one", "two", "n_runs", "sketches", "parity"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sketch, "doc_id long, one long, two long, n_runs long, sketches array<long>, parity array<long>")


def compare(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (src, dst) whose texts are similar enough."""
    @frees_memory
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = []
            for name in ("text", "other"):
                runs = []
                for _, data, offsets in pieces(batch.column(name)):
                    found, begins, *_ = runs_of_words(data, offsets)
                    runs += [found[a:b] for a, b in zip(begins, begins[1:])]
                both.append(runs)
            yield batch.select(["src", "dst"]).filter(
                pa.array([similarity(a, b) >= SIMILARITY for a, b in zip(*both)], pa.bool_()))

    first = pairs.join(texts.withColumnRenamed("doc_id", "src"), "src")
    both = first.join(texts.withColumnsRenamed({"doc_id": "dst", "text": "other"}), "dst")
    return both.select("src", "dst", "text", "other").mapInArrow(align, "src long, dst long")


def bucket_sizes(placed: DataFrame) -> DataFrame:
    """``bucket``, its largest class ``main``, and the numbers of tiles for its other texts and for all of them."""
    classes = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    sizes = classes.groupBy("bucket").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("main"))
    return sizes.select("bucket", F.col("main.component").alias("main"), F.ceil((F.col("n") - F.col("main.n")) / CROWDED).alias("tiles"),
                        F.ceil(F.col("n") / CROWDED).alias("other_tiles"))


def pairs_in_buckets(placed: DataFrame, outlines: DataFrame) -> DataFrame:
    """All pairs (node, other) of texts that share a bucket, are in different classes and can be similar.

    The texts outside the largest class of their bucket are held against all texts there. Both sides are dealt into
    tiles, so that no task has to compare a whole crowded bucket.
    """
    mixed = stored(placed.join(bucket_sizes(placed), "bucket").join(outlines, "node"), "mixed")

    def tile(count: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(count))

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    some = mixed.where("component != main").withColumn("tile", tile("tiles")).withColumn("other_tile", every("other_tiles"))
    others = mixed.where("tiles > 0").withColumn("other_tile", tile("other_tiles")).withColumn("tile", every("tiles")).drop(
        "main", "tiles", "other_tiles").withColumnsRenamed(AS_OTHER)
    once = (F.col("other_component") == F.col("main")) | (F.col("node") < F.col("other"))
    return some.join(others, ["bucket", "tile", "other_tile"]).where(
        (F.col("component") != F.col("other_component")) & once & may_be_similar()).select("node", "other")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """doc_id and class_id, the smallest doc_id that similar texts lead to, for every row with an id.

    Texts with the same words are one class, texts without words among them; null texts count as empty.
    In each bucket of texts that share a sketch, all are first compared with one of them; texts that are
    then still in different classes are compared with each other, however many they are. Only pairs that can be similar by their parities ever meet their texts.
    """
    sketched = stored(sketch_documents(docs.where("doc_id is not null")), "sketches")
    same = sketched.groupBy("one", "two")
    texts = stored(same.agg(F.min_by(F.struct("doc_id", "n_runs", "sketches", "parity"), "doc_id").alias("text")).select(
        "one", "two", F.col("text.doc_id").alias("node"), "text.n_runs", "text.sketches", "text.parity"), "distinct-texts")
    members = texts.select("node", F.posexplode("sketches").alias("k", "sketch"))
    shared = members.groupBy("k", "sketch").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    members = stored(members.join(stored(shared, "buckets"), ["k", "sketch"]), "members")
    needed = stored(members.select("node").distinct(), "needed")
    outlines = stored(texts.select("node", "n_runs", *(F.col("parity")[k].alias(name) for k, name in enumerate(PARITIES))).join(
        needed, "node"), "outlines")
    others = outlines.withColumnsRenamed(AS_OTHER)
    whole = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(
        needed.toDF("doc_id"), "doc_id"), "texts").dropDuplicates(["doc_id"])
    classes = needed.withColumn("component", F.col("node"))
    links = None
    for turn in range(ROUNDS + 1):
        placed = stored(members.join(classes, "node"), "placed")
        leads = placed.groupBy("k", "sketch").agg(
            F.min_by(F.struct("node", "component"), F.xxhash64("node", "k", F.lit(turn))).alias("lead"),
            F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        leads = stored(leads.select("k", "sketch", F.col("lead.node").alias("other"),
                                    F.col("lead.component").alias("other_component")), "leads")
        apart = F.col("component") != F.col("other_component")
        if turn < ROUNDS:
            pairs = placed.join(leads, ["k", "sketch"]).where(apart).select("node", "other").distinct().join(
                outlines, "node").join(others, "other").where(may_be_similar())
        else:  # all texts of the buckets that still hold several classes
            mixed = placed.join(leads.select("k", "sketch"), ["k", "sketch"]).select(
                "node", "component", F.xxhash64("k", "sketch").alias("bucket"))
            pairs = pairs_in_buckets(mixed, outlines)
        pairs = pairs.select(F.least("node", "other").alias("src"), F.greatest("node", "other").alias("dst")).distinct()
        found = stored(compare(stored(pairs, "pairs"), whole), "links")
        links = found if links is None else links.union(found)
        classes = stored(needed.join(connected_components(links), "node", "left").select(
            "node", F.coalesce("component", "node").alias("component")), "classes")
    named = texts.join(classes, "node", "left").select(
        "one", "two", F.coalesce("component", "node").alias("class_id"))
    return sketched.join(named, ["one", "two"]).select("doc_id", "class_id")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of nearly equal texts of each document, and whether it is the one to keep."""
    classes = near_duplicate_classes(read_table(spark, sf_dir, "documents"))
    return classes.select("doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept"))
