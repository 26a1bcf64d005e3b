"""Vectors that point the same way: exact cosine links, found with eight-bit products.

Vectors are scaled to length one and rounded to eight-bit steps. The rounding error of each vector
bounds how far the product of two rounded vectors can be from their cosine, so only pairs that may
reach the threshold are computed in double precision. Distinct vectors are dealt into blocks, which are
stored once; tasks read the blocks that they compare from there, so that no copies of them are shuffled.
Copies of a vector are counted, not compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradescope.memory import frees_memory
from tradescope.operators.graph import connected_components
from tradescope.session import stored
from tradescope.sources.tables import read_table

COSINE = 0.95
BLOCK = 4096
#: Rows of a block multiplied at once, to bound memory.
STRIP = 256
#: Linked vectors after which a task adds up what it found for each of them.
FOUND = 1 << 20


def rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Eight-bit steps of unit vectors, the size of each vector's step, and the length of its error."""
    step = np.abs(vectors).max(1) / 127
    steps = np.rint(vectors / step[:, None])
    return steps.astype(np.int8), step, np.linalg.norm(vectors - steps * step[:, None], axis=1)


def linked(a: np.ndarray, b: np.ndarray, least: float = COSINE) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of unit vectors, one from each side, with a cosine of ``least`` or more."""
    (left, left_step, left_error), (right, right_step, right_error) = rounded(a), rounded(b)
    # Products of bytes are whole numbers that single precision holds exactly up to this many components.
    kind = np.float32 if a.shape[1] * 127 * 127 < 1 << 24 else np.float64
    right, rows, columns = right.T.astype(kind), [], []
    for at in range(0, len(a), STRIP):
        some = slice(at, at + STRIP)
        product = left[some].astype(kind) @ right
        # |ab - a'b'| <= |a - a'| |b| + |a'| |b - b'|; the last term covers the arithmetic itself.
        bound = left_error[some].max() + (1 + left_error[some].max()) * right_error + 1e-6
        row, column = np.nonzero(product >= ((least - bound) / right_step) / left_step[some].max())
        row += at
        for k in range(0, len(row), 1 << 16):
            r, c = row[k:k + (1 << 16)], column[k:k + (1 << 16)]
            true = np.einsum("ij,ij->i", a[r], b[c]) >= least
            rows.append(r[true])
            columns.append(c[true])
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *rows]), np.concatenate([none, *columns])


def spanning(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For links between numbered nodes, the smallest node that each node leads to."""
    label = np.arange(max(a.max(initial=-1), b.max(initial=-1)) + 1)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def pack(table: pa.Table) -> pa.Table:
    """All vectors of one block as one row."""
    size = table.column("size")[0].as_py()
    flat = table.column("vector").combine_chunks().flatten().to_numpy().astype("<f8").reshape(-1, size)
    # A first scaling keeps squares of very large or small components within range.
    flat /= np.abs(flat).max(1)[:, None]
    flat /= np.linalg.norm(flat, axis=1)[:, None]
    return pa.table({"size": [size], "block": [table.column("block")[0].as_py()],
                     "ids": [table.column("node").to_numpy().astype("<i8").tobytes()],
                     "copies": [table.column("copies").to_numpy().astype("<i8").tobytes()],
                     "vectors": [flat.tobytes()]})


def link_pair(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For two blocks: the linked vectors, how many vectors each links to there, and one that it leads to."""
    ids, copies, vectors = ([np.frombuffer(row[side + name], kind) for side in ("", "other_")]
                            for name, kind in (("ids", "<i8"), ("copies", "<i8"), ("vectors", "<f8")))
    a, b = linked(*(x.reshape(-1, row["size"]) for x in vectors))
    n = len(ids[0])
    if row["block"] == row["other"]:
        a, b = a[a != b], b[a != b]
        count = np.bincount(a, copies[0][b], n)
        every = ids[0]
    else:
        count = np.concatenate([np.bincount(a, copies[1][b], n), np.bincount(b, copies[0][a], len(ids[1]))])
        every, b = np.concatenate(ids), b + n
    some = np.flatnonzero(count)
    return every[some], count[some].astype(np.int64), every[spanning(a, b)[some]]


def added_up(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One entry for each vector of ``found``: its links in all, and the smallest vector that it leads to."""
    nodes, counts, others = map(np.concatenate, zip(*found))
    every, at = np.unique(np.concatenate([nodes, others]), return_inverse=True)
    a, b = at[:len(nodes)], at[len(nodes):]
    total = np.zeros(len(every), np.int64)
    np.add.at(total, a, counts)
    return every, total, every[spanning(a, b)]


@frees_memory
def link_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each vector of a task's pairs of blocks that has links there: their number, and a vector that it leads to."""
    found, size = [], 0
    for batch in batches:
        for k in range(batch.num_rows):
            found.append(link_pair(batch.slice(k, 1).to_pylist()[0]))
            size += len(found[-1][0])
            if size >= FOUND:
                found, size = [added_up(found)], 0
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in added_up(found)], ["node", "n", "other"])


def link_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, n_links and component_id of every row.

    ``n_links`` counts the other rows with a cosine of 0.95 or more, and ``component_id`` is the smallest
    vec_id that links lead to. Vectors that are null, empty, zero, or hold a null or non-finite component
    link with nothing, nor do rows without an id or vectors of different sizes.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    sound = (F.col("vec_id").isNotNull() & F.exists("vector", lambda x: x != 0) & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    named = stored(rows.select("vec_id", F.when(sound, F.col("vector")).alias("vector"),
                               F.when(sound, F.sha2(F.to_json(F.struct("vector")), 256)).alias("same")), "vectors")
    nodes = named.where("same is not null").groupBy("same").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"))
    nodes = stored(nodes, "distinct-vectors")
    n_blocks = 1 + nodes.count() // BLOCK
    blocks = stored(nodes.select(F.size("vector").alias("size"), "node", "copies", "vector", F.pmod(
        F.xxhash64("node"), F.lit(n_blocks)).cast("int").alias("block")).groupBy("size", "block").applyInArrow(
        pack, "size long, block long, ids binary, copies binary, vectors binary"), "blocks")
    others = blocks.withColumnsRenamed({name: f"other_{name}" for name in ("size", "ids", "copies", "vectors")} | {"block": "other"})
    # This join reads the other side's files for each part of one side; any other would write a copy of a block for each pair.
    pairs = blocks.hint("shuffle_replicate_nl").join(
        others, (F.col("size") == F.col("other_size")) & (F.col("block") <= F.col("other")))
    links = stored(pairs.mapInArrow(link_blocks, "node long, n long, other long"), "links")
    components = connected_components(links.select(F.col("node").alias("src"), F.col("other").alias("dst")))
    found = (nodes.join(links.groupBy("node").agg(F.sum("n").alias("n")), "node", "left").join(components, "node", "left")
             .select("same", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    return named.join(found, "same", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))


def vector_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many near copies each embedding has, its group, and whether it stands for the group."""
    return link_vectors(read_table(spark, sf_dir, "embeddings")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
