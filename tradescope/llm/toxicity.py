"""Toxicity scores from subword embeddings averaged into a linear softmax.

A text is the bag of the byte n-grams of its words, so a misspelt word shares most of its vectors with
the word it stands for. The vectors and the softmax are trained together on labelled texts. As the
softmax is linear, each n-gram adds one number to a text's score, and scoring is a table look-up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradescope.llm.flat import BYTE_CODES, pieces
from tradescope.llm.labelled import id_remainder, labelled_sample
from tradescope.memory import frees_memory
from tradescope.sources.tables import read_table

#: Most labelled texts that the model is trained on, half of each label.
TRAINING_ROWS = 3400
SIZES = (3, 4, 5)
BUCKET_BITS = 18
DIMENSIONS = 8
#: Share of a text below which an n-gram's usual share counts as this much.
RARE = 3e-3
GAP = 32
#: Letters and digits in lower case; everything else is a gap between words.
FOLD = bytes(c if c >= 128 or chr(c).isalnum() else GAP for c in bytes(range(256)).lower())
CODES = (BYTE_CODES >> np.uint64(32)).astype(np.uint32)


def subwords(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: the bucket of the n-gram at each byte, and whether it lies in one word.

    A word's n-grams may begin or end with the gap beside it, which marks its beginning and end.
    """
    folded = np.frombuffer(data.tobytes().translate(FOLD), np.uint8)
    gap, code = folded == GAP, CODES[folded]
    hashes, inner = code, np.zeros(len(data), bool)
    for n in range(2, max(SIZES) + 1):
        size = len(data) - n + 1
        if size <= 0:
            return
        hashes = hashes[:size] * np.uint32(0x01000193) + code[n - 1:]
        if n > 2:
            inner = inner[:size] | gap[n - 2:n - 2 + size]
        if n in SIZES:
            mixed = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x9E3779B1)
            yield mixed >> np.uint32(32 - BUCKET_BITS), ~inner[:size]


@dataclass
class ToxicityModel:
    """What each n-gram adds to the log-odds of a text, and the log-odds of an empty text."""

    weights: np.ndarray
    bias: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of toxicity for each row; n-grams never cross rows, and a gap stands around each row."""
        rows = np.arange(len(offsets) - 1)
        spaced = np.full(len(data) + len(offsets), GAP, np.uint8)
        spaced[np.arange(len(data)) + np.repeat(rows, np.diff(offsets)) + 1] = data
        begins, limits = offsets[:-1] + rows, offsets[1:] + rows + 2
        total, count = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
        for n, (bucket, valid) in zip(SIZES, subwords(spaced)):
            ends = np.maximum(begins, limits - n + 1)
            add = np.concatenate([[0], np.cumsum(np.where(valid, self.weights[bucket], 0), dtype=np.float64)])
            many = np.concatenate([[0], np.cumsum(valid)])
            starts, ends = np.minimum(begins, len(valid)), np.minimum(ends, len(valid))
            total += add[ends] - add[starts]
            count += many[ends] - many[starts]
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -500, 500)))


def train(texts: list[str], labels: np.ndarray, steps: int = 80, rate: float = 3.0, seed: int = 7) -> ToxicityModel:
    """Fit vectors and softmax together by accelerated gradient steps on the logistic loss.

    N-grams count by their share of the text over their usual share, so that common ones don't drown
    the others; ``RARE`` keeps n-grams of a few texts from being learned by heart.
    """
    size = 1 << BUCKET_BITS
    labels = np.asarray(labels, np.float64)
    if not len(labels) or labels.min() == labels.max():
        even = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
        return ToxicityModel(np.zeros(size, np.float32), float(np.log(even / (1 - even))))
    rows, buckets, shares = [], [], []
    for k, text in enumerate(texts):
        found = [b[v] for b, v in subwords(np.frombuffer(f" {text} ".encode(), np.uint8))]
        unique, n = np.unique(np.concatenate([np.zeros(0, np.uint32), *found]), return_counts=True)
        rows.append(np.full(len(unique), k))
        buckets.append(unique.astype(np.int64))
        shares.append(n / max(1, n.sum()))
    rows, buckets, shares = map(np.concatenate, (rows, buckets, shares))
    scale = (np.bincount(buckets, shares * shares, size) / len(labels) + RARE ** 2) ** -0.5
    shares *= scale[buckets]
    balance = np.where(labels > 0, 0.35 / labels.sum(), 0.65 / (len(labels) - labels.sum()))
    rate *= 16 / max(1e-9, np.bincount(rows, shares * shares, len(labels)).mean())
    random = np.random.default_rng(seed)
    vectors, softmax = random.normal(0, 1e-3, (size, DIMENSIONS)), random.normal(0, 1, DIMENSIONS)
    softmax /= np.linalg.norm(softmax)
    before, bias = vectors, 0.0
    for step in range(1, steps + 1):
        ahead = vectors + (step - 1) / (step + 2) * (vectors - before)
        logits = np.bincount(rows, shares * (ahead @ softmax)[buckets], len(labels)) + bias
        error = balance * (1 / (1 + np.exp(-np.clip(logits, -500, 500))) - labels)
        pull = np.bincount(buckets, shares * error[rows], size)
        before, vectors = vectors, ahead - rate * pull[:, None] * softmax
        softmax = softmax - 0.01 * (pull @ ahead)
        softmax /= np.linalg.norm(softmax)
        bias -= 0.5 * error.sum()
    return ToxicityModel((vectors @ softmax * scale).astype(np.float32), float(bias))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and the probability of toxicity of each row; a null text counts as empty."""
    @frees_memory
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.scores(data, offsets) for _, data, offsets in pieces(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate([np.zeros(0), *found]))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents by a model that never saw the held-out fifth's labels."""
    docs, held_out = read_table(spark, sf_dir, "documents"), id_remainder("doc_id", 5) == 0
    sample = labelled_sample(docs, read_table(spark, sf_dir, "labels"), "toxic", ~held_out, TRAINING_ROWS)
    model = train(sample["text"].tolist(), sample["label"].to_numpy())
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
