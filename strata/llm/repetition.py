"""Quality rule: documents that repeat themselves, measured with a suffix array.

The suffix array of a document's words puts equal runs of words next to each other. Each interval of
it whose neighbours share a prefix of at least ``MIN_REPEAT`` words is a maximal repeated run. The rule
looks at the share of the words that such runs cover and at the longest of them.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import documents

MIN_WORDS = 50
MAX_REPEATED_WINDOWS = 50  # percent of the words
MIN_REPEAT = 5
MAX_COVERED = 0.3
MAX_LONGEST = 0.2
MIN_LONGEST = 50

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "covered_words", "longest_repeat"]

_SYMBOL = re.compile(r"[#*$%&|<>]")
_HAS_WORD = re.compile(r"[^ \t\n\x0b\x0c\r]")


def suffix_order(ids: np.ndarray, depth: int = 1 << 62) -> np.ndarray:
    """Starts of the suffixes of ``ids`` (integers from 0) in sorted order, by prefix doubling."""
    n = len(ids)
    rank, step = ids.astype(np.int64), 1
    while True:
        after = np.zeros(n, np.int64)
        after[: n - step] = rank[step:] + 1
        key = rank * (int(rank.max()) + 2) + after
        order = np.argsort(key, kind="stable")
        changes = np.diff(key[order]) != 0
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(changes)))
        step *= 2
        if changes.all() or step >= n or step >= depth:
            return order


def common_prefixes(ids: list[int], order: list[int]) -> list[int]:
    """For each place of the suffix order, how many leading items it shares with the place before it."""
    n = len(ids)
    place, shared, h = [0] * n, [0] * n, 0
    for i, start in enumerate(order):
        place[start] = i
    for start in range(n):
        i = place[start]
        if i:
            other = order[i - 1]
            end = n - max(start, other)
            while h < end and ids[start + h] == ids[other + h]:
                h += 1
            shared[i] = h
            h -= h > 0
        else:
            h = 0
    return shared


def repeated_runs(ids: list[int], at_least: int = MIN_REPEAT) -> tuple[int, int]:
    """Items covered by runs of ``at_least`` items or more that occur twice, and the longest such run."""
    if len(ids) <= at_least:
        return 0, 0
    # A document without one repeated window of this length has no repeated run: no need to sort it.
    windows = list(zip(*(ids[i:] for i in range(at_least))))
    if len(set(windows)) == len(windows):
        return 0, 0
    order = suffix_order(np.array(ids))
    shared = np.array([*common_prefixes(ids, order.tolist()), 0])
    longest = np.empty(len(ids), np.int64)
    longest[order] = np.maximum(shared[:-1], shared[1:])  # longest repeat that starts here
    starts = np.flatnonzero(longest >= at_least)
    edges = np.zeros(len(ids) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + longest[starts], -1)
    return int((np.cumsum(edges) > 0).sum()), int(longest.max())


def measure(text: str | None) -> tuple[int, ...]:
    """The figures of ``MEASURES`` for one whole text; a null text counts as an empty one."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()  # bytes split at exactly the six white-space characters
    if not words:
        return (0, 0, len(_SYMBOL.findall(text)), 0, 0, 0, 0)
    number: dict[bytes, int] = {}
    ids = [number.setdefault(word, len(number)) for word in words]
    lines = [line for line in text.split("\n") if _HAS_WORD.search(line)]
    windows = list(zip(ids, ids[1:], ids[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times = Counter(windows)
        covered = np.zeros(len(ids), bool)
        hits = np.array([i for i, window in enumerate(windows) if times[window] > 1])
        for k in range(3):
            covered[hits + k] = True
        repeated = int(covered.sum())
    return (
        len(words),
        len(text) - sum(map(text.count, " \t\n\x0b\x0c\r")),
        len(_SYMBOL.findall(text)),
        len(lines) - len(set(lines)),
        repeated,
        *repeated_runs(ids),
    )


def repetition_measures(text: Column) -> Column:
    """Struct of ``MEASURES`` for a text column."""

    @F.arrow_udf(", ".join(f"{name} long" for name in MEASURES))
    def of(texts: pa.Array) -> pa.Array:
        rows = [measure(value.as_py()) for value in texts]
        columns = zip(*rows) if rows else [[]] * len(MEASURES)
        return pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns], MEASURES)

    return of(text)


def score_repetition(docs: DataFrame) -> DataFrame:
    """(doc_id, the measures, base_failed, kept), one row for each row of ``docs``.

    ``base_failed``: fewer than ``MIN_WORDS`` words, or over half of the words lie in repeated three-word
    windows. ``kept`` also needs repeated runs to cover at most ``MAX_COVERED`` of the words, and the longest
    to stay within ``MAX_LONGEST`` of them (``MIN_LONGEST`` words are always allowed). Null and empty texts
    fail. Repeated rows each get their own result, and other columns of ``docs`` are ignored.
    """
    measured = docs.select("doc_id", repetition_measures(F.col("text")).alias("m")).select("doc_id", "m.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_WINDOWS * F.col("n_words"))
    repeats = (F.col("covered_words") > MAX_COVERED * F.col("n_words")) | (
        F.col("longest_repeat") > F.greatest(F.lit(MIN_LONGEST), MAX_LONGEST * F.col("n_words"))
    )
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & ~repeats)


def repetition_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return score_repetition(documents(spark, tables_dir, "doc_id", "text"))
