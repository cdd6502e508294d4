"""Drops lines that many documents share, by probing a compact index of repeated lines.

Lines are counted by a 128-bit hash. The repeated ones go into minimal perfect hashes, one for each shard of the
hash space: a few bits for each line tell its place in plain arrays of fingerprints, counts and keepers. Every task
gets the arrays and looks its documents' lines up there, so no line is shuffled a second time.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import WHITE_SPACE, documents, stored

MIN_CHARS = 20
MIN_DOCUMENTS = 3
SHARD_LINES = 1 << 17  # lines of one shard, about
LINE_BYTES = 24  # what one line takes in the index, at most
MAX_INDEX_BYTES = 128 << 20  # a larger index isn't sent to the tasks; see ``drop_repeated_lines``

RESULT = "text string, n_lines long, n_dropped long"


class PerfectHash:
    """Gives each of n known 64-bit keys its own number below n, in about three bits a key.

    Each level has a bitmap of one and a half places for every key left. Keys alone at their place stay, the others
    go to the next level. A key's number is how many bits are set before its own.
    """

    GROW = 1.5

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        before = 0
        while len(keys):
            size = int(len(keys) * self.GROW) + 1
            places = self._places(keys, len(self.levels), size)
            alone = np.bincount(places, minlength=size) == 1
            words = np.zeros(-(-size // 64) * 64, np.uint8)
            words[:size] = alone
            bits = np.packbits(words, bitorder="little").view("<u8")
            ranks = before + np.concatenate(([0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)))
            self.levels.append((size, bits, ranks[:-1].astype(np.int32)))
            before = int(ranks[-1])
            keys = keys[~alone[places]]

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys ^ np.uint64(0x9E3779B97F4A7C15 * (level + 1) & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Number of each key. Unknown keys get -1 or the number of some known one."""
        found, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (size, bits, ranks) in enumerate(self.levels):
            places = self._places(keys[left], level, size)
            word, bit = bits[places >> 6], (places & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[hit]] = (ranks[places >> 6] + below)[hit]
            left = left[~hit]
        return found


def build_shard(lines: pd.DataFrame) -> tuple[PerfectHash, np.ndarray, np.ndarray, np.ndarray]:
    """Perfect hash of some lines (key, print, n, keeper), and their prints, counts and keepers in its order."""
    keys = lines["key"].to_numpy(np.int64).view(np.uint64)
    places = PerfectHash(keys)
    order = np.argsort(places.find(keys))
    counts = np.minimum(lines["n"].to_numpy(np.int64), 2**32 - 1).astype(np.uint32)
    return places, lines["print"].to_numpy(np.int64)[order], counts[order], lines["keeper"].to_numpy(np.int64)[order]


def look_up(shards: dict[int, tuple], n_shards: int, keys: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many documents hold each line (0: not an indexed line), and the document that keeps it."""
    counts, keepers = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    shard_of = keys % n_shards
    for shard in set(shard_of.tolist()) & shards.keys():
        places, known, n, keeper = shards[shard]
        rows = np.flatnonzero(shard_of == shard)
        at = places.find(keys[rows].view(np.uint64))
        same = (at >= 0) & (known[at] == prints[rows])
        counts[rows[same]], keepers[rows[same]] = n[at[same]], keeper[at[same]]
    return counts, keepers


def line_hashes(lines: list[str], min_chars: int = MIN_CHARS) -> tuple[np.ndarray, np.ndarray]:
    """Places of the lines that are long enough to count, and their 128-bit hashes as rows (key, print).

    Lines are compared without white space at their ends and with A-Z as a-z.
    """
    keys = [line.strip(WHITE_SPACE) for line in lines]
    places = [i for i, key in enumerate(keys) if len(key) >= min_chars]
    digests = b"".join(xxhash.xxh3_128_digest(keys[i].encode("utf-8", "surrogatepass").lower()) for i in places)
    return np.array(places, np.int64), np.frombuffer(digests, "<i8").reshape(-1, 2)


def _without(text: str | None, drop) -> tuple[str, int, int]:
    """The text without the lines that ``drop`` picks by their hashes; lines before and lines dropped."""
    lines = (text or "").split("\n")
    places, hashes = line_hashes(lines)
    gone = set(places[drop(hashes)].tolist()) if len(places) else set()
    kept = text or "" if not gone else "\n".join(line for i, line in enumerate(lines) if i not in gone)
    return kept, len(lines), len(gone)


def _results(rows: list[tuple[str, int, int]]) -> pa.Array:
    texts, lines, dropped = zip(*rows) if rows else ([], [], [])
    columns = [pa.array(texts, pa.string()), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())]
    return pa.StructArray.from_arrays(columns, ["text", "n_lines", "n_dropped"])


def document_lines(docs: DataFrame) -> DataFrame:
    """(key, print, doc_id): the hashes of each document's different lines."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [np.zeros(0, np.int64)], [np.zeros((0, 2), np.int64)]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = line_hashes((text.as_py() or "").split("\n"))[1]
                found.append(own[np.unique(own[:, 0], return_index=True)[1]])
                ids.append(np.full(len(found[-1]), doc_id))
            pairs = np.concatenate(found)
            columns = [pairs[:, 0], pairs[:, 1], np.concatenate(ids)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["key", "print", "doc_id"])

    known = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    return known.mapInArrow(hashes, "key long, print long, doc_id long")


def repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(key, print, n, keeper): lines found in ``min_documents`` documents or more, and the largest doc_id of those."""
    counted = document_lines(docs).groupBy("key", "print").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
    return counted.where(F.col("n") >= min_documents)


def drop_repeated_lines(
    docs: DataFrame, result: str, min_documents: int = MIN_DOCUMENTS, max_index_bytes: int = MAX_INDEX_BYTES
) -> DataFrame:
    """``docs`` with a struct column ``result`` (text, n_lines, n_dropped) that holds the text without repeated lines.

    Lines of ``MIN_CHARS`` characters or more that ``min_documents`` documents hold are dropped everywhere but in the one
    with the largest doc_id. A null or empty text is one empty line. Repeated rows count as documents of their own; rows
    without an id don't count, and lose nothing. A column already called ``result`` is replaced, all others stay.

    The index is sent to the tasks only if it takes at most ``max_index_bytes``. A larger set of repeated lines is joined
    to the documents' line hashes instead, with the same outcome.
    """
    repeated = stored(repeated_lines(docs, min_documents), "repeated-lines")
    n = repeated.count()
    if n * LINE_BYTES > max_index_bytes:
        return _drop_by_join(docs, result, repeated)
    n_shards = n // SHARD_LINES + 1

    def build(lines: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"shard": [int(lines["key"].iloc[0]) % n_shards], "arrays": [pickle.dumps(build_shard(lines))]})

    built = repeated.groupBy(F.pmod("key", F.lit(n_shards))).applyInPandas(build, "shard long, arrays binary").collect()
    index = docs.sparkSession.sparkContext.broadcast({row.shard: pickle.loads(row.arrays) for row in built})

    @F.arrow_udf(RESULT)
    def probed(ids: pa.Array, texts: pa.Array) -> pa.Array:
        def one(doc_id: int | None, text: str | None) -> tuple[str, int, int]:
            def drop(hashes: np.ndarray) -> np.ndarray:
                counts, keepers = look_up(index.value, n_shards, hashes[:, 0], hashes[:, 1])
                return (counts > 0) & (doc_id is not None) & (keepers != doc_id)

            return _without(text, drop)

        return _results([one(doc_id.as_py(), text.as_py()) for doc_id, text in zip(ids, texts)])

    return docs.withColumn(result, probed(F.col("doc_id").cast("long"), F.col("text")))


def _drop_by_join(docs: DataFrame, result: str, repeated: DataFrame) -> DataFrame:
    """What ``drop_repeated_lines`` returns, with each document's lines to drop found by a join."""

    @F.arrow_udf(RESULT)
    def dropped(texts: pa.Array, keys: pa.Array) -> pa.Array:
        return _results(
            [_without(text.as_py(), lambda hashes, own=own.as_py(): np.isin(hashes[:, 0], own or [])) for text, own in zip(texts, keys)]
        )

    gone = document_lines(docs).join(repeated, ["key", "print"]).where("doc_id != keeper")
    gone = gone.groupBy("doc_id").agg(F.collect_set("key").alias("keys")).toDF("of_document", "keys_to_drop")
    joined = docs.withColumn(result, F.struct("text")).join(gone, docs["doc_id"].cast("long") == gone["of_document"], "left")
    return joined.withColumn(result, dropped(F.col("text"), F.col("keys_to_drop"))).drop(gone["of_document"], gone["keys_to_drop"])


def line_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts of every document, and a SHA-256 of what is left of its text."""
    cleaned = drop_repeated_lines(documents(spark, tables_dir, "doc_id", "text"), "lines")
    return cleaned.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.text", 256).alias("kept_sha256"))
