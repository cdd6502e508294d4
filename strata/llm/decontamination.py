"""Finds benchmark items inside documents, with MinHash over windows of about the items' size.

An item is a sliver of a long document, so the two sets of word shingles have almost no similarity as a whole. Hence
items are partitioned by size, and each size class has its own windows over the documents: two neighbouring blocks, each
as long as the largest item of the class. Any copy lies within one window and makes up at least a quarter of
it. One equal minimum among ``HASHES`` makes a candidate, and the exact share of the item's shingles decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import documents
from strata.llm.words import LETTERS, mixed, shingle_hashes, word_hashes
from strata.sources.tables import table_path

SHINGLE_WORDS = 5
CONTAINED = 0.8
HASHES = 48  # a copy that keeps 80 % of the shingles goes unseen once in 25,000 times, an exact one once in a million
BLOCK_BYTES = 32 << 20  # text of the items that are searched for in one pass over the documents

_FACTORS = np.random.default_rng(5).integers(1 << 62, (1 << 63) - 1, HASHES, dtype=np.uint64) | np.uint64(1)
_SIEVE = 1 << 20
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def text_shingles(text: str | None) -> np.ndarray:
    """Hashes of a text's word shingles, in order. Case and anything but letters and digits don't matter."""
    data = (text or "").lower().encode("utf-8", "surrogatepass")
    return shingle_hashes(word_hashes(data, LETTERS, only=1), SHINGLE_WORDS)


def block_minima(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Smallest value of each hash function (rows) over each block of shingles (columns)."""
    minima = np.empty((HASHES, len(starts)), np.uint64)
    for row, factor in zip(minima, _FACTORS):
        np.minimum.reduceat(shingles * factor, starts, out=row)
    return minima


def _keys(minima: np.ndarray, function: np.ndarray | int) -> np.ndarray:
    return mixed(minima + np.asarray(function, np.uint64))


class ItemIndex:
    """MinHash signatures of some benchmark items, by size class."""

    def __init__(self, items: list[tuple[int, str | None]]):
        self.shingles, classes = {}, defaultdict(list)
        for item_id, text in items:
            found = text_shingles(text)
            if len(found):
                self.shingles[item_id] = np.unique(found)
                classes[int(len(found) - 1).bit_length()].append(item_id)
        self.classes = {}
        for size, members in sorted(classes.items()):
            minima = [block_minima(self.shingles[item_id], np.zeros(1, np.int64))[:, 0] for item_id in members]
            keys = _keys(np.array(minima), np.arange(HASHES)).ravel()
            order = np.argsort(keys)
            sieve = np.zeros(_SIEVE, bool)
            sieve[keys % np.uint64(_SIEVE)] = True
            self.classes[1 << size] = (keys[order], np.repeat(members, HASHES)[order], sieve)

    def candidates(self, shingles: np.ndarray, lengths: np.ndarray) -> set[tuple[int, int]]:
        """(document number, item) for documents of ``lengths`` shingles each, laid end to end."""
        found = set()
        ends = np.cumsum(lengths)
        minima, owner, covers = None, None, 1
        for block, (keys, items, sieve) in self.classes.items():
            if minima is None:
                counts = -(-lengths // block)
                owner = np.repeat(np.arange(len(lengths)), counts)
                place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                minima = block_minima(shingles, (ends - lengths)[owner] + place * block)
            else:  # larger blocks are made of smaller ones
                group = block // covers
                counts = np.bincount(owner, minlength=len(lengths))
                place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                starts = np.flatnonzero(place % group == 0)
                minima, owner = np.minimum.reduceat(minima, starts, axis=1), owner[starts]
            covers = block
            next_one = np.full_like(minima, _NONE)
            next_one[:, :-1] = np.where(owner[1:] == owner[:-1], minima[:, 1:], _NONE)
            windows = np.minimum(minima, next_one)
            for function in range(HASHES):
                seen = _keys(windows[function], function)
                for at in np.flatnonzero(sieve[seen % np.uint64(_SIEVE)]):
                    left, right = np.searchsorted(keys, seen[at]), np.searchsorted(keys, seen[at], "right")
                    found.update((int(owner[at]), int(item)) for item in items[left:right])
        return found

    def matches(self, texts: list[str | None], contained: float = CONTAINED) -> Iterator[tuple[int, int, float]]:
        """(document number, item, share of the item's shingles that the document has), from ``contained`` on."""
        shingles = [text_shingles(text) for text in texts]
        lengths = np.array([len(own) for own in shingles], np.int64)
        if not lengths.any() or not self.classes:
            return
        for document, item in sorted(self.candidates(np.concatenate(shingles), lengths)):
            share = float(np.isin(self.shingles[item], shingles[document]).mean())
            if share >= contained:
                yield document, item, share


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[int, str | None]]]:
    """The items in lists of about ``block_bytes`` of text, streamed through the driver one by one."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where("item_id IS NOT NULL").toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text or "")
        if size >= block_bytes:
            yield block
            block, size = [], 0
    yield block


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, contained: float = CONTAINED, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """(doc_id, item_id, containment): documents that hold at least ``contained`` of an item's five-word shingles.

    The benchmark (item_id, text) is a query set: it is searched for in blocks of bounded size, each with one pass
    over the documents and no shuffle. Items and documents of fewer than five words, null and empty ones match
    nothing. Repeated rows of either table give repeated matches; rows without an id are left out. Other columns are ignored.
    """
    known = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    found = None
    for block in _blocks(benchmark, block_bytes):
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(block))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), 256):
                    part = batch.slice(start, 256)
                    rows = list(index.value.matches(part.column(1).to_pylist()))
                    at, items, shares = zip(*rows) if rows else ([], [], [])
                    ids = part.column(0).take(pa.array(at, pa.int64()))
                    columns = [ids, pa.array(items, pa.int64()), pa.array(shares, pa.float64())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "containment"])

        one = known.mapInArrow(search, "doc_id long, item_id long, containment double")
        found = one if found is None else found.union(one)
    return found


def decontamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return benchmark_matches(
        documents(spark, tables_dir, "doc_id", "text"), spark.read.parquet(table_path(tables_dir, "benchmark"))
    )
