"""Toxicity by compression distance: which dictionary makes a word shorter?

One zstandard dictionary is trained on ordinary text, another on toxic text. A window that toxic wording fills takes fewer
bytes if the toxic dictionary is at hand as well. How many of a document's windows save how much, calibrated on labelled
documents that the dictionaries haven't seen, gives its probability.

A window is one word: next to other words, a single insult hardly changes the compressed length. Windows are compressed as
UTF-16, whose two bytes a letter let savings of a letter or two show in whole bytes.

Labels mark whole documents, most of which is ordinary text even in toxic ones. So toxic text is what toxic documents
repeat and others don't: their words that begin in a way that is ``LIFT`` times as common among toxic documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import documents, held_out, labelled_texts
from strata.sources.tables import table_path

WINDOW_BYTES = 64  # longer words make several windows
SAVINGS = range(1, 13)  # bytes; windows that save at least so many are counted
ORDINARY_BYTES = 16 << 10
TOXIC_BYTES = 4 << 10
REMEMBERED = 1 << 18  # windows whose savings a task remembers; this saves time only
LEARN_FROM = 12_000  # most labelled documents that are learned from
LEARN_CHARS = 50_000  # labelled texts longer than this aren't learned from, so that the sample fits the driver
LIFT = 5
COMMON = 0.02  # least share of the toxic documents that use a wording
STEM = 5  # bytes that tell how a word begins
THRESHOLD = 0.3


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def windows(text: str | None) -> list[bytes]:
    """The whole text word by word, in lower case."""
    return [b" " + word[i : i + WINDOW_BYTES] + b" " for word in _words(text) for i in range(0, len(word), WINDOW_BYTES)]


def _wide(text: bytes) -> bytes:
    return text.decode("utf-8", "replace").encode("utf-16-le")


def _dictionary(size: int, samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves if they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def toxic_passages(toxic: list[str], ordinary: list[str]) -> list[bytes]:
    """What makes the toxic texts toxic: for each, its words that toxic texts use markedly more often."""
    uses = [Counter(), Counter()]
    prefixes: Counter = Counter()
    for kind, texts in enumerate((ordinary, toxic)):
        for text in texts:
            words = set(_words(text))
            uses[kind].update({word[:STEM] for word in words})
            if kind:
                prefixes.update({word[:n] for word in words for n in range(STEM, min(len(word), 3 * STEM) + 1)})
    least = max(3, COMMON * len(toxic))
    marked = {
        stem for stem, n in uses[1].items() if n >= least and n * (len(ordinary) + 1) >= LIFT * (uses[0][stem] + 1) * len(toxic)
    }

    def common_part(word: bytes) -> bytes:
        return next((word[:n] for n in range(3 * STEM, STEM, -1) if len(word) >= n and prefixes[word[:n]] >= least), word[:STEM])

    found = [[common_part(word) for word in _words(text) if word[:STEM] in marked] for text in toxic]
    return [b" " + b" ".join(words) + b" " for words in found if words]


class ToxicityModel:
    """Both dictionaries and the calibration, learned from (text, label) pairs with label 1 for toxic ones."""

    def __init__(self, labelled: list[tuple[str, int]]):
        half = len(labelled) // 2
        toxic = [text for text, label in labelled[:half] if label]
        ordinary = [text for text, label in labelled[:half] if not label]
        self.toxic = _wide(_dictionary(TOXIC_BYTES, toxic_passages(toxic, ordinary) * 3))
        self.ordinary = _wide(_dictionary(ORDINARY_BYTES, [piece for text in ordinary for piece in windows(text)]))
        self.saved = None
        features = np.array([self.features(text) for text, _ in labelled[half:]]).reshape(-1, len(SAVINGS) + 3)
        self.weights = _logistic(features, np.array([label for _, label in labelled[half:]], float))

    def __getstate__(self) -> dict:
        return self.__dict__ | {"saved": None}  # it is made anew in each task

    def _savings(self) -> Callable[[bytes], int]:
        """A function that tells how many bytes the toxic dictionary saves in a window."""
        settings = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_BTOPT, min_match=6, search_log=8, hash_log=18, chain_log=18, window_log=20,
            write_content_size=False, write_dict_id=False,
        )
        # The ordinary part comes last in both, so that ordinary text takes the same bytes with either.
        plain, with_toxic = (
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                compression_params=settings,
            ).compress
            for content in (self.ordinary, self.toxic + self.ordinary)
        )

        @lru_cache(REMEMBERED)
        def saved(window: bytes) -> int:
            wide = _wide(window)
            return len(plain(wide)) - len(with_toxic(wide))

        return saved

    def features(self, text: str | None) -> list[float]:
        """Logarithms of how many windows save each of ``SAVINGS`` and of how many there are; the mean and largest saving."""
        if self.saved is None:
            self.saved = self._savings()
        saved = np.array([self.saved(window) for window in windows(text)] or [0])
        counts = [np.count_nonzero(saved >= least) for least in SAVINGS]
        return [*np.log1p([*counts, len(saved)]), saved.mean(), saved.max()]

    def probability(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.weights, (*self.features(text), 1.0)), -30, 30))))


def _logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, the constant last, by a few Newton steps with a little shrinkage."""
    inputs = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(inputs.shape[1])
    for _ in range(25):
        expected = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        curve = (inputs * (expected * (1 - expected))[:, None]).T @ inputs + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(curve, inputs.T @ (labels - expected) - 0.1 * weights)
    return weights


def toxicity_model(docs: DataFrame, labels: DataFrame, learn_from: int = LEARN_FROM) -> ToxicityModel:
    """Model learned from a bounded sample of the documents that ``labels`` (doc_id, toxic) marks."""
    known = docs.where(F.length("text") <= LEARN_CHARS)
    rows = labelled_texts(known, labels, "toxic", learn_from).collect()
    return ToxicityModel(sorted(((row.text, row.label) for row in rows), key=lambda pair: hash_order(pair[0])))


def hash_order(text: str) -> int:
    """A fixed order of texts that has nothing to do with what they say; copies stay together."""
    return int.from_bytes(sha256(text.encode("utf-8", "surrogatepass")).digest()[:8], "big")


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability, from 0 to 1, that a text is toxic. Null texts score as empty ones."""

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([model.probability(value.as_py()) for value in texts], pa.float64())

    return of(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, held_out, score, predicted), one row for each row of ``docs``.

    ``predicted`` is 1 from ``threshold`` on. ``held_out`` marks the documents whose labels were not used.
    Only the text decides the score; other columns are ignored. Without labels every score is 0.5.
    """
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return scored.select(
        "doc_id", "held_out", toxicity_score(F.col("text"), toxicity_model(docs, labels)).alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_toxicity(documents(spark, tables_dir, "doc_id", "text"), spark.read.parquet(table_path(tables_dir, "labels")))
