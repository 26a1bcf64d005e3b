"""Document quality by a small convolutional network over bytes.

Every document is covered by overlapping chunks of bytes. Learned filters look at each chunk, the
strongest answer of each filter over all chunks is kept, and these answers are combined into one
probability. The network is written in numpy; the driver trains it on a bounded sample of labelled
documents, and tasks score whole texts with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from tradescope.llm.flat import pieces
from tradescope.llm.labelled import id_remainder, labelled_sample
from tradescope.memory import frees_memory
from tradescope.sources.tables import read_table

#: Most labelled texts that the network is trained on, half of each label.
TRAINING_ROWS = 4000
CHUNK, STRIDE = 24, 12
EMBEDDING, FILTERS = 6, 24
#: A document is kept from this probability on.
KEEP_FROM = 0.7


class QualityNetwork:
    """Byte embedding, one layer of filters, a maximum over the document, and a logistic output."""

    def __init__(self, seed: int = 3):
        random = np.random.default_rng(seed)

        def weights(*shape: int, scale: float) -> np.ndarray:
            return random.normal(0, scale, shape).astype(np.float32)

        self.embedding = weights(256, EMBEDDING, scale=0.5)
        self.filters = weights(CHUNK * EMBEDDING, FILTERS, scale=(CHUNK * EMBEDDING) ** -0.5)
        self.shifts = np.zeros(FILTERS, np.float32)
        self.output = weights(FILTERS, scale=FILTERS ** -0.5)
        self.bias = np.zeros(1, np.float32)

    @staticmethod
    def chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chunks of all rows as a view, and where each row's begin; zeros fill up a row's end."""
        lengths = np.diff(offsets)
        counts = np.maximum(1, -(-(lengths - CHUNK + STRIDE) // STRIDE))
        # A row also gets room for the chunks that would reach into the next row; they are skipped below.
        room = (counts + CHUNK // STRIDE - 1) * STRIDE
        begins = np.cumsum(room) - room
        padded = np.zeros(int(room.sum()), np.uint8)
        padded[np.repeat(begins - offsets[:-1], lengths) + np.arange(len(data))] = data
        return padded, begins // STRIDE

    def answers(self, padded: np.ndarray) -> np.ndarray:
        """What each filter says to the chunk at each step."""
        seen = self.embedding[padded].reshape(-1)
        steps = len(padded) // STRIDE - CHUNK // STRIDE + 1
        view = np.lib.stride_tricks.as_strided(
            seen, (steps, CHUNK * EMBEDDING), (STRIDE * EMBEDDING * 4, 4), writeable=False)
        return view @ self.filters

    def pooled(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        padded, begins = self.chunks(data, offsets)
        answers = self.answers(padded)
        between = np.concatenate([begins[1:] - k for k in range(1, CHUNK // STRIDE)] or [begins[:0]])
        answers[between] = -np.inf
        return np.maximum.reduceat(answers, begins, axis=0), answers, padded, begins

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability of good quality for each row."""
        best = np.tanh(self.pooled(data, offsets)[0] + self.shifts)
        return 1 / (1 + np.exp(-np.clip((best @ self.output + self.bias).astype(np.float64), -60, 60)))

    def train(self, texts: list[str], labels: np.ndarray, epochs: int = 12, rate: float = 0.005, seed: int = 5) -> None:
        """Adam on the logistic loss; only the chunk that won a maximum passes its slope on."""
        if not len(labels):
            return
        labels = np.asarray(labels, np.float32)
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        balance = np.where(labels > 0, 0.6 / share, 0.4 / (1 - share)).astype(np.float32)
        coded = [np.frombuffer(t.encode(), np.uint8) for t in texts]
        random, step = np.random.default_rng(seed), 0
        values = [self.embedding, self.filters, self.shifts, self.output, self.bias]
        state = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
        for _ in range(epochs):
            order = random.permutation(len(coded))
            for rows in np.array_split(order, -(-len(order) // 32)):
                step += 1
                data = np.concatenate([coded[k] for k in rows])
                offsets = np.cumsum([0, *(len(coded[k]) for k in rows)])
                top, answers, padded, begins = self.pooled(data, offsets)
                best = np.tanh(top + self.shifts)
                odds = np.clip(best @ self.output + self.bias, -60, 60)
                error = balance[rows] * (1 / (1 + np.exp(-odds)) - labels[rows]) / len(rows)
                inner = error[:, None] * self.output * (1 - best * best)
                ends = np.append(begins[1:], len(answers))
                won = np.stack([a + answers[a:b].argmax(0) for a, b in zip(begins, ends)])
                seen = padded[(won * STRIDE)[..., None] + np.arange(CHUNK)]  # row, filter, byte
                inputs = self.embedding[seen].reshape(len(rows), FILTERS, -1)
                filters = np.einsum("rf,rfi->if", inner, inputs)
                back = (inner[..., None] * self.filters.T).reshape(-1, EMBEDDING)
                flat = seen.reshape(-1)
                embedding = np.stack([np.bincount(flat, back[:, k], 256) for k in range(EMBEDDING)], 1)
                slopes = embedding, filters, inner.sum(0), error @ best, error.sum(keepdims=True)
                for value, (mean, square), slope in zip(values, state, slopes):
                    mean += 0.1 * (slope - mean)
                    square += 0.01 * (slope * slope - square)
                    value -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)


def train_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
                  most: int = TRAINING_ROWS) -> QualityNetwork:
    """A network trained on at most about ``most`` documents whose ``quality`` label is usable."""
    sample = labelled_sample(docs, labels, "quality", F.lit(True) if usable is None else usable, most)
    network = QualityNetwork()
    network.train(sample["text"].tolist(), sample["label"].to_numpy())
    return network


def score_quality(docs: DataFrame, network: QualityNetwork, column: str = "score") -> DataFrame:
    """Add the probability of good quality to every row; a null text counts as empty.

    All columns stay, repeated rows too; a column that already has the new name is replaced.
    """
    docs = docs.drop(column)
    text = next(k for k, name in enumerate(docs.columns) if name.lower() == "text")

    @frees_memory
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [network.scores(data, offsets) for _, data, offsets in pieces(batch.column(text))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate([np.zeros(0), *found]))], [*batch.schema.names, column])

    return docs.mapInArrow(score, StructType([*docs.schema.fields]).add(column, DoubleType()))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents by a network that never saw the held-out quarter's labels."""
    docs, held_out = read_table(spark, sf_dir, "documents"), id_remainder("doc_id", 4) == 2
    network = train_quality(docs, read_table(spark, sf_dir, "labels"), ~held_out)
    return score_quality(docs.select("doc_id", "text"), network).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
