"""Short codes for vectors: each part of a vector is replaced by the number of the most similar codebook entry.

The codebooks are fitted by k-means in whole numbers, with adaptive distance bounds in the manner of Drake and Hamerly. Every part keeps
its few closest entries in order, a lower bound on the distance to each of them, and one outer bound for all other entries. When
the entries move, the bounds shrink by as much. As long as the present entry is closer than all bounds, nothing has to be searched; if
only some tracked entry may be closer, those few are compared, and all entries only if the outer bound is reached. How many
entries are tracked follows how many the searches needed. Bounds only save work: whatever they leave open is decided by
exact whole-number distances.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.common import discard, stored
from strata.sources.tables import table_path

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024  # components are rounded down to multiples of 1 / SCALE
MOST_TRACKED, LEAST_TRACKED = 16, 4  # entries that a part keeps bounds for
RARE = 0.01  # share of vectors whose searches may go beyond the tracked entries when their number is lowered
MARGIN = 1e-6  # by which bounds are kept on the safe side of rounding
FAR = 1e30  # bound where no entry is left
BROADCAST_LABELS = 1_000_000


def usable(vector: Column) -> Column:
    """Whether a vector is there and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def squared_distances(vectors: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all vectors to all entries, both in whole numbers."""
    largest = max(int(np.abs(vectors).max(initial=0)), int(np.abs(entries).max(initial=0)))
    room = 4 * vectors.shape[1] * largest**2
    if room >= 1 << 63:
        raise ValueError(f"components up to {largest / SCALE} are too large for exact distances")
    kind = np.float64 if room < 1 << 53 else np.int64  # whole numbers below 2^53 are exact in floating point, and faster
    a, b = vectors.astype(kind), entries.astype(kind)
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


def _search_all(vectors: np.ndarray, entries: np.ndarray, tracked: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Closest entries of each vector in order, lower bounds for all but the first and for the rest, and the least distance."""
    squares = squared_distances(vectors, entries)
    rows = np.arange(len(vectors))
    best = squares.argmin(axis=1)  # of equal distances the first
    least = squares[rows, best]
    squares[rows, best] = -1
    near = np.argpartition(squares, min(tracked, len(entries) - 1), axis=1)[:, : tracked + 1]
    near = np.take_along_axis(near, np.take_along_axis(squares, near, 1).argsort(axis=1), 1)
    bounds = np.sqrt(np.take_along_axis(squares, near, 1)[:, 1:]) * (1 - MARGIN)
    if near.shape[1] <= tracked:  # every entry is tracked
        bounds = np.column_stack([bounds, np.full(len(vectors), FAR)])
    return near[:, :tracked], bounds, least


def search(
    vectors: np.ndarray, entries: np.ndarray, moved: np.ndarray, near: np.ndarray, bounds: np.ndarray, tracked: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What ``_search_all`` finds, from its earlier result and how far each entry has ``moved`` since; and how many entries were needed."""
    bounds = bounds - MARGIN * np.abs(bounds) - np.column_stack([moved[near[:, 1:]], np.full(len(near), moved.max())])
    if near.shape[1] > tracked:
        bounds = np.column_stack([bounds[:, : tracked - 1], bounds[:, tracked - 1 :].min(axis=1)])
        near = near[:, :tracked]
    near = near.copy()
    own = vectors - entries[near[:, 0]]
    least = (own * own).sum(axis=1)
    needed = np.ones(len(vectors), np.int64)

    open_ = np.flatnonzero(np.sqrt(least) * (1 + MARGIN) >= bounds.min(axis=1))
    ahead = vectors[open_, None, :] - entries[near[open_]]
    squares = (ahead * ahead).sum(axis=2)
    order = np.lexsort((near[open_], squares), axis=1)  # by distance, then by number
    squares = np.take_along_axis(squares, order, 1)
    near[open_] = np.take_along_axis(near[open_], order, 1)
    bounds[open_, :-1] = np.sqrt(squares[:, 1:]) * (1 - MARGIN)
    least[open_], needed[open_] = squares[:, 0], order[:, 0] + 1

    beyond = open_[np.sqrt(squares[:, 0]) * (1 + MARGIN) >= bounds[open_, -1]]
    if len(beyond):
        near[beyond], bounds[beyond], least[beyond] = _search_all(vectors[beyond], entries, near.shape[1])
        needed[beyond] = near.shape[1] + 1
    return near, bounds, least, needed


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _packed(values: np.ndarray) -> pa.Array:
    """One binary for each row."""
    return pa.array([row.tobytes() for row in np.ascontiguousarray(values)], pa.binary())


def _assign(state: DataFrame, books: np.ndarray, moved: np.ndarray, tracked: int) -> DataFrame:
    """``state`` with each part's closest entries and bounds brought up to date with ``books``.

    ``near`` and ``bounds`` hold those of all parts of a vector, ``error`` the sum of the squared distances.
    """
    parts, entries, width = books.shape
    sent = state.sparkSession.sparkContext.broadcast((books, moved))

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, moved = sent.value
        for batch in batches:
            rows, vectors = len(batch), _matrix(batch["vector"], parts * width).reshape(-1, parts, width)
            if not rows:
                continue
            if batch["near"].null_count:
                found = [(*_search_all(vectors[:, p], books[p], tracked), np.full(rows, tracked)) for p in range(parts)]
            else:
                near = np.frombuffer(b"".join(batch["near"].to_pylist()), np.uint8).reshape(rows, parts, -1)
                bounds = np.frombuffer(b"".join(batch["bounds"].to_pylist()), np.float32).reshape(rows, parts, -1)
                found = [search(vectors[:, p], books[p], moved[p], near[:, p], bounds[:, p].astype(np.float64), tracked) for p in range(parts)]
            near, bounds, least, needed = (np.stack(values, axis=1) for values in zip(*found))
            columns = {
                "row": batch["row"], "vector": batch["vector"], "near": _packed(near.astype(np.uint8)), "bounds": _packed(bounds.astype(np.float32)),
                "error": pa.array(least.sum(axis=1), pa.int64()), "needed": pa.array(needed.max(axis=1), pa.int64()),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return stored(state.mapInArrow(assigned, state.schema), "vector-state")


def _means(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """``books`` with each entry replaced by the mean, rounded down, of the parts that it is closest to."""
    parts, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), np.int64)  # the last place counts
        for batch in batches:
            if not len(batch):
                continue
            vectors = _matrix(batch["vector"], parts * width).reshape(-1, parts, width)
            codes = np.frombuffer(b"".join(batch["near"].to_pylist()), np.uint8).reshape(len(batch), parts, -1)[:, :, 0]
            for part in range(parts):
                order = np.argsort(codes[:, part])
                used, starts, counts = np.unique(codes[order, part], return_index=True, return_counts=True)
                totals[part, used, :width] += np.add.reduceat(vectors[order, part], starts)
                totals[part, used, width] += counts
        places = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(totals.ravel()[places])], ["place", "total"])

    summed = state.select("vector", "near").mapInArrow(sums, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    totals = np.zeros(parts * entries * (width + 1), np.int64)  # as many rows as the codebooks have components, at most
    totals[summed["place"].to_numpy()] = summed["total"].to_numpy()
    totals = totals.reshape(parts, entries, width + 1)
    counts = totals[:, :, width:]
    return np.where(counts > 0, totals[:, :, :width] // np.maximum(counts, 1), books)


def _tracked_next(state: DataFrame, tracked: int) -> int:
    """The fewest entries to track that all but a ``RARE`` share of the last searches would have found enough."""
    counts = dict(state.groupBy("needed").count().collect())
    left = sum(counts.values()) * RARE
    while tracked > LEAST_TRACKED and sum(n for needed, n in counts.items() if needed >= tracked) <= left:
        tracked -= 1
    return tracked


def compress_vectors(
    vectors: DataFrame, vector: str, order: str, result: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with a struct column ``result`` (code, error) in place of ``vector``, and the codebooks (part, entry, component).

    ``code`` has a byte for each part: the number of its closest codebook entry, of equally close ones the first. ``error`` is the
    sum of squared distances to these entries, in units of 1 / ``SCALE``. The codebooks start as the parts of the first
    vectors by ``order``, null last, and are fitted in ``rounds`` rounds; with fewer than ``entries`` vectors they are shorter.

    Vectors that are null, hold null or infinite components or NaN, or are of another length than the first one are left out. Repeated
    rows stay and count. An empty table gives no rows and codebooks without entries.
    """
    if entries > 256:
        raise ValueError("a code has one byte for each part, so codebooks have 256 entries at most")
    columns = [F.col(f"`{name}`") for name in vectors.columns if name not in (vector, result)]
    kept = vectors.where(usable(F.col(vector))).select(
        F.struct(*columns).alias("row"), F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)).alias("vector")
    )
    first = [row.vector for row in kept.orderBy(F.col(f"row.{order}").asc_nulls_last(), "vector").limit(entries).collect()]
    first = [values for values in first if len(values) == len(first[0])]
    length = len(first[0]) if first else 0
    if length % parts:
        raise ValueError(f"vectors of length {length} cannot be cut into {parts} equal parts")
    books = np.array(first, np.int64).reshape(len(first), parts, length // parts).transpose(1, 0, 2)
    shape = T.StructType([*kept.schema.fields]).add("near", "binary").add("bounds", "binary").add("error", "long").add("needed", "long")
    state = kept.where(F.size("vector") == length) if length else kept.limit(0)
    state = state.select("row", "vector", *[F.lit(None).cast(f.dataType).alias(f.name) for f in shape.fields[2:]])
    if length:
        tracked, moved = min(MOST_TRACKED, len(first)), np.zeros(books.shape[:2])
        state = _assign(state, books, moved, tracked)
        for _ in range(rounds):
            means = _means(state, books)
            moved = np.sqrt(((means - books).astype(np.float64) ** 2).sum(axis=2)) * (1 + MARGIN)
            books, before = means, state
            state = _assign(before, books, moved, tracked)
            discard(before)
            tracked = _tracked_next(state, tracked)
        # What is stored of a part begins with its closest entry.
    stride = F.when(F.octet_length("near") > 0, F.octet_length("near") / parts).cast("int")
    code = F.concat(*[F.substring("near", F.lit(1) + stride * part, F.lit(1)) for part in range(parts)])
    return state.select("row.*", F.struct(code.alias("code"), "error").alias(result)), books


def vector_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every usable row of ``embeddings``, the error summed over its label, and a SHA-256 of the codebooks."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings")).select("vec_id", "embedding", "label")
    codes, books = compress_vectors(vectors, "embedding", "vec_id", "found")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    label = F.struct(F.col("label")).alias("of_label")  # equal for two null labels
    sums = codes.groupBy(label).agg(F.sum("found.error").alias("label_error"))
    few = sums.count() <= BROADCAST_LABELS
    joined = codes.withColumn("of_label", label).join(F.broadcast(sums) if few else sums, "of_label")
    return joined.select(
        "vec_id", F.lower(F.hex("found.code")).alias("code"), F.col("found.error").alias("error"), "label_error", F.lit(digest).alias("codebooks_sha256")
    )
