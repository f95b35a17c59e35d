"""Score the quality of texts with word vectors and a small neural network.

Word vectors come from random indexing: every word has a fixed random direction, and a word's
vector is the sum of its neighbours' directions over the whole corpus. Words fall into a fixed
number of hash buckets, so the vectors have one size whatever the corpus. A document is the mean
and the spread of its words' vectors. A network with one hidden layer learns from labelled documents; a temperature, fitted on some of them
held back for it, makes its outputs probabilities.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import annotate, lowest, map_batches, texts_of, written
from .shingles import mix

#: Words, and runs of signs between them.
TOKEN = re.compile(r"\w+|[^\w\s]+")
BUCKETS = 1 << 13
DIMENSIONS = 32
BATCH_TOKENS = 1 << 18
REMEMBERED_WORDS = 300_000


class _Buckets(dict):
    """The bucket of each word, remembered for a bounded number of words."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = bucket = zlib.crc32(word.encode()) % BUCKETS
        return bucket


def _directions() -> np.ndarray:
    """A fixed random direction of +1 and -1 for each bucket."""
    bits = mix(np.arange(1, BUCKETS * DIMENSIONS + 1, dtype=np.uint64)) >> np.uint64(63)
    return (2.0 * bits - 1).astype(np.float32).reshape(BUCKETS, DIMENSIONS)


def _token_batches(texts: list[str], buckets: _Buckets):
    """Bucket numbers of the tokens of consecutive texts, and each text's number of tokens."""
    tokens, counts = [], []
    for text in texts:
        found = [buckets[w] for w in TOKEN.findall(text)]
        if counts and len(tokens) + len(found) > BATCH_TOKENS:
            yield np.array(tokens, np.int64), np.array(counts)
            tokens, counts = [], []
        tokens += found
        counts.append(len(found))
    if counts:
        yield np.array(tokens, np.int64), np.array(counts)


def fit_word_vectors(docs: DataFrame, *, text: str = "text") -> np.ndarray:
    """A vector of length 1 for each bucket of words, from the neighbours of its words in all texts."""

    def count(batches):
        buckets, pairs = _Buckets(), np.zeros((BUCKETS, DIMENSIONS), np.float64)
        directions = _directions()
        for batch in batches:
            for tokens, counts in _token_batches(texts_of(batch, text), buckets):
                text_of = np.repeat(np.arange(len(counts)), counts)
                together = text_of[1:] == text_of[:-1]
                left, right = tokens[:-1][together], tokens[1:][together]
                for word, beside in ((left, right), (right, left)):
                    for axis in range(DIMENSIONS):
                        pairs[:, axis] += np.bincount(word, directions[beside, axis], BUCKETS)
        for i in range(0, BUCKETS, BUCKETS // 8):
            yield pa.RecordBatch.from_pydict({"segment": pa.array([i], pa.int32()), "sums": [zlib.compress(pairs[i : i + BUCKETS // 8].astype(np.int64).tobytes(), 1)]})

    def total(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                totals[row["segment"]] = totals.get(row["segment"], 0) + np.frombuffer(zlib.decompress(row["sums"]), np.int64)
        for i, sums in totals.items():
            yield pa.RecordBatch.from_pydict({"segment": pa.array([i], pa.int32()), "sums": [sums.tobytes()]})

    schema = "segment int, sums binary"
    vectors = np.zeros((BUCKETS, DIMENSIONS), np.float64)
    for row in map_batches(map_batches(docs.select(text), count, schema).repartition(8, "segment"), total, schema).collect():
        vectors[row["segment"] :][: BUCKETS // 8] = np.frombuffer(row["sums"], np.int64).reshape(-1, DIMENSIONS)
    return (vectors / np.maximum(np.sqrt((vectors**2).sum(1, keepdims=True)), 1)).astype(np.float32)


def document_vectors(docs: DataFrame, word_vectors: np.ndarray, *, text: str = "text", into: str = "vector") -> DataFrame:
    """Add the mean and the standard deviation of each text's word vectors; zeros for a text without words."""
    kept = docs.sparkSession.sparkContext.broadcast(word_vectors)

    def start():
        buckets, vectors = _Buckets(), kept.value

        def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
            pooled = []
            for tokens, counts in _token_batches(texts_of(batch, text), buckets):
                made, some = np.zeros((len(counts), 2 * DIMENSIONS), np.float32), counts > 0
                if some.any():
                    starts, n = (np.cumsum(counts) - counts)[some], counts[some, None]
                    own = vectors[tokens]
                    mean = np.add.reduceat(own, starts) / n
                    spread = np.add.reduceat(own**2, starts) / n - mean**2
                    made[some] = np.hstack([mean, np.sqrt(np.maximum(spread, 0))])
                pooled.append(made)
            flat = np.concatenate(pooled).ravel()
            return {into: pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * 2 * DIMENSIONS), pa.array(flat))}

        return compute

    return annotate(docs, f"`{into}` array<float>", start)


@dataclass
class QualityModel:
    """Weights of the network, the scale of its inputs and the temperature of its output."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((x - self.centre) / self.scale @ w1 + b1, 0) @ w2 + b2[0]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1."""
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))


def fit_network(x: np.ndarray, y: np.ndarray, *, hidden: int = 32, epochs: int = 40, seed: int = 11) -> QualityModel:
    """Train on vectors ``x`` with labels ``y`` of 0 and 1; every eighth row only serves to fit the temperature.

    With one label only, or none, every text gets the share of label 1 (0.5 without labels).
    """
    if len(np.unique(y)) < 2:
        share = (y.sum() + 0.5) / (len(y) + 1)
        width = x.shape[1] if x.ndim == 2 else 2 * DIMENSIONS
        return QualityModel(np.zeros(width), np.ones(width), [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.array([np.log(share / (1 - share))])])
    random = np.random.default_rng(seed)
    held = np.arange(len(y)) % 8 == 7
    x_fit, y_fit = x[~held].astype(np.float64), y[~held].astype(np.float64)
    model = QualityModel(x_fit.mean(0), x_fit.std(0) + 1e-6, [random.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)), np.zeros(hidden), random.normal(0, hidden**-0.5, hidden), np.zeros(1)])
    x_fit = (x_fit - model.centre) / model.scale
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.layers]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(y_fit))
        for rows in np.array_split(order, max(1, len(order) // 128)):
            w1, b1, w2, b2 = model.layers
            inner = np.maximum(x_fit[rows] @ w1 + b1, 0)
            error = (1 / (1 + np.exp(-np.clip(inner @ w2 + b2[0], -50, 50))) - y_fit[rows]) / len(rows)
            back = np.outer(error, w2) * (inner > 0)
            slopes = [x_fit[rows].T @ back + 1e-4 * w1, back.sum(0), inner.T @ error + 1e-4 * w2, np.array([error.sum()])]
            step += 1
            for w, slope, (first, second) in zip(model.layers, slopes, moments):
                first += 0.1 * (slope - first)
                second += 0.001 * (slope**2 - second)
                w -= 0.003 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    if held.any():
        raw, truth = model.logits(x[held]), y[held]
        loss = lambda t: np.mean(np.logaddexp(0, raw / t) - truth * raw / t)
        model.temperature = float(min(np.geomspace(0.25, 8, 60), key=loss))
    return model


def score_quality(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text", label: str = "quality", train_rows: int = 20_000) -> DataFrame:
    """The probability that a document is of good quality: its id and ``score``, one row for each row of ``docs``.

    Word vectors are counted over all texts. The network learns from at most ``train_rows`` of the
    rows in ``labels`` whose label is 0 or 1, chosen by a hash of the id; labels without a document
    have no effect. NULL and empty texts are scored as texts without words; equal texts score the same.
    """
    rows = docs.select(F.col(doc_id).alias("owner"), F.col(text).alias("text"))
    vectors = written(document_vectors(rows, fit_word_vectors(rows)).select("owner", "vector"), "document-vectors")
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("labelled"), F.col(label).cast("int").alias("label"))
    matched = vectors.join(known, F.col("owner") == F.col("labelled"))
    told = lowest(matched, train_rows, matched.count(), F.xxhash64("owner"), "owner", "label").select("vector", "label").toArrow()
    x = np.array(told.column("vector").combine_chunks().flatten(), np.float32).reshape(-1, 2 * DIMENSIONS)
    model = fit_network(x, np.array(told.column("label"), np.int64))

    def start():
        def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
            x = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, 2 * DIMENSIONS)
            return {"score": pa.array(model.scores(x), pa.float64())}

        return compute

    return annotate(vectors, "score double", start).select(F.col("owner").alias(doc_id), "score")


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of all documents by a model that sees labels of two thirds of them; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = score_quality(docs, labels.where(~held_out))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
