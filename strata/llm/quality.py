"""Quality classifier on random-indexing word vectors.

Every word has a fixed random index vector. A word's own vector is the sum of the index vectors of its neighbours
over the whole corpus, so words used in similar surroundings end up close. A document is described by the mean and
the spread of its words' vectors, and a two-layer network turns that into a probability.

Words fall into ``BUCKETS`` hash buckets, so the table of word vectors has one size for any corpus. It is summed up
in a tree over the executors and sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import as_features, documents, held_out, labelled_texts
from strata.llm.words import PIECES, word_hashes
from strata.sources.tables import table_path

BUCKETS = 1 << 14
DIMENSIONS = 32
NONZERO = 2  # entries of an index vector, each 1 or -1
WINDOW = 2  # neighbours on either side
LEARN_FROM = 20_000  # most labelled documents that the network is fitted on
HIDDEN = 32
THRESHOLD = 0.7


def word_ids(text: str | None) -> np.ndarray:
    """Hash buckets of a text's words and symbol runs, in order."""
    return (word_hashes(text, PIECES) % np.uint64(BUCKETS)).astype(np.int64)


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the nonzero entries of each bucket's index vector."""
    random = np.random.default_rng(42)
    return random.integers(0, DIMENSIONS, (BUCKETS, NONZERO)), random.choice([-1.0, 1.0], (BUCKETS, NONZERO))


def neighbour_sums(texts: Iterator[str | None]) -> np.ndarray:
    """Sum of the neighbours' index vectors for each bucket, over some texts."""
    places, signs = index_vectors()
    total = np.zeros(BUCKETS * DIMENSIONS)

    def add(ids: np.ndarray) -> None:
        for gap in range(1, WINDOW + 1):
            left, right = ids[:-gap], ids[gap:]
            real = (left >= 0) & (right >= 0)
            left, right = left[real], right[real]
            for word, other in ((left, right), (right, left)):
                for k in range(NONZERO):
                    total[:] += np.bincount(word * DIMENSIONS + places[other, k], signs[other, k], len(total))

    waiting, size, gap = [], 0, np.full(WINDOW, -1)
    for text in texts:
        ids = word_ids(text)
        waiting += [ids, gap]  # words of different texts aren't neighbours
        size += len(ids)
        if size > 1 << 20:
            add(np.concatenate(waiting))
            waiting, size = [], 0
    if waiting:
        add(np.concatenate(waiting))
    return total.reshape(BUCKETS, DIMENSIONS)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit-length vector of every bucket, learned from all texts of ``docs``."""

    def sums(rows: Iterator) -> Iterator[np.ndarray]:
        yield neighbour_sums(row.text for row in rows)

    texts = docs.select("text").rdd
    total = texts.mapPartitions(sums).treeReduce(np.add, depth=3) if texts.getNumPartitions() else neighbour_sums(iter([]))
    return (total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """What the network sees of a text: the mean of its word vectors, and how much they change from word to word."""
    found = vectors[word_ids(text)]
    if len(found) < 2:
        return np.concatenate([found.sum(axis=0), np.zeros(DIMENSIONS)]).astype(np.float32)
    return np.concatenate([found.mean(axis=0), np.abs(found[1:] - found[:-1]).mean(axis=0)])


class Network:
    """Two dense layers and a temperature, trained with Adam on log loss.

    A quarter of the rows stays out of the training and sets the temperature: the one that makes the
    probabilities fit those rows best.
    """

    def __init__(self, features: np.ndarray, labels: np.ndarray, hidden: int = HIDDEN, passes: int = 30):
        random = np.random.default_rng(7)
        self.temperature = 1.0
        self.centre, self.scale = np.zeros(features.shape[1]), np.ones(features.shape[1])
        self.weights = [
            random.normal(0, features.shape[1] ** -0.5, (features.shape[1], hidden)), np.zeros(hidden), np.zeros(hidden), np.zeros(1)
        ]
        if len(set(labels)) < 2:  # nothing to tell apart: the one label there is, or even odds
            self.weights[3] += 0.0 if not len(labels) else 6.0 if labels[0] else -6.0
            return
        self.weights[2] = random.normal(0, hidden**-0.5, hidden)
        self.centre, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-6
        order = random.permutation(len(labels))
        apart, train = order[: len(order) // 4], order[len(order) // 4 :]
        inputs = (features - self.centre) / self.scale
        first, second, step = [0 * w for w in self.weights], [0 * w for w in self.weights], 0
        for _ in range(passes):
            random.shuffle(train)
            for rows in np.array_split(train, max(1, len(train) // 128)):
                step += 1
                for i, slope in enumerate(self._slopes(inputs[rows], labels[rows])):
                    first[i] = 0.9 * first[i] + 0.1 * slope
                    second[i] = 0.999 * second[i] + 0.001 * slope**2
                    size = np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8
                    self.weights[i] = self.weights[i] - 0.003 * first[i] / (1 - 0.9**step) / size
        if len(apart):
            margins = self.margin(features[apart]) * np.where(labels[apart] == 1, 1, -1)
            self.temperature = min(np.geomspace(0.25, 8, 41), key=lambda t: np.logaddexp(0, -margins / t).mean())

    def _slopes(self, inputs: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        inner = np.maximum(inputs @ self.weights[0] + self.weights[1], 0)
        error = (1 / (1 + np.exp(-(inner @ self.weights[2] + self.weights[3]))) - labels) / len(labels)
        back = np.outer(error, self.weights[2]) * (inner > 0)
        return [inputs.T @ back, back.sum(axis=0), inner.T @ error, error.sum(keepdims=True)]

    def margin(self, features: np.ndarray) -> np.ndarray:
        inner = np.maximum((features - self.centre) / self.scale @ self.weights[0] + self.weights[1], 0)
        return inner @ self.weights[2] + self.weights[3]

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(features) / self.temperature, -30, 30)))


def quality_model(docs: DataFrame, labels: DataFrame, learn_from: int = LEARN_FROM) -> tuple[np.ndarray, Network]:
    """Word vectors learned from all texts of ``docs``, and a network fitted on labelled ones.

    ``labels`` (doc_id, quality) has 1 for good documents. Without labels every score is 0.5.
    """
    vectors = word_vectors(docs)

    @F.arrow_udf("array<float>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([pooled(value.as_py(), vectors) for value in texts], pa.list_(pa.float32()))

    known = labelled_texts(docs, labels, "quality", learn_from)
    rows = known.select(features("text").alias("features"), "label").collect()
    return vectors, Network(*as_features(sorted(rows), 2 * DIMENSIONS))


def quality_score(text: Column, model: tuple[np.ndarray, Network]) -> Column:
    """Probability, from 0 to 1, that a text is a good document. Null texts score as empty ones."""
    vectors, network = model

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        if not len(texts):
            return pa.array([], pa.float64())
        return pa.array(network.probability(np.array([pooled(value.as_py(), vectors) for value in texts])))

    return of(text)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, held_out, score, predicted), one row for each row of ``docs``.

    ``predicted`` is 1 from ``threshold`` on. ``held_out`` marks the documents whose labels were not used.
    Only the text decides the score; other columns are ignored.
    """
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return scored.select(
        "doc_id", "held_out", quality_score(F.col("text"), quality_model(docs, labels)).alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(documents(spark, tables_dir, "doc_id", "text"), spark.read.parquet(table_path(tables_dir, "labels")))
