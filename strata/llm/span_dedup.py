"""Removes passages that occur more than once in a corpus, byte by byte.

A byte goes if some string of ``LENGTH`` bytes that covers it also starts elsewhere. Comparing all such strings would
move the corpus many times over, so only a few places of a text are looked at: anchors, where a hash of the next
``GRAM`` bytes is the smallest of its surroundings. Every string of ``LENGTH`` bytes holds an anchor that depends on nothing but the
string, so two equal strings always have an anchor in common.

1. Anchors are counted by their hash. Most are unique and need nothing more.
2. The others are compared by their context, the bytes that a string around the anchor may reach. Copies of one
   context are counted, not moved.
3. Different contexts of one anchor meet in one task. There, all contexts are put in order twice, once reading away
   from the anchor to the right and once to the left, by deep-shallow sorting. How far neighbours agree then tells which
   contexts share a string. Anchors with very many contexts are settled by counting their strings instead.
4. The strings found become spans of bytes, joined to the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import documents, stored
from strata.llm.words import inverses, powers, mixed

LENGTH = 200
GRAM = 48
BEFORE = LENGTH - GRAM  # how far a string can begin before its anchor
PIECE = 1 << 17  # bytes of text looked at together
SHALLOW = 64  # bytes sorted word by word before tries take over
LEAST_SIEVE_BITS, MOST_SIEVE_BITS = 22, 30  # a sieve takes 128 MB at most
BUCKET_CONTEXTS = 30_000  # contexts that one task sorts at a time, about
CROWDED = 20_000  # an anchor with more different contexts than this is settled by counting
REMEMBERED = 1 << 19  # contexts that a task remembers, so as not to write their bytes again


# ---------------------------------------------------------------------------------------
# Anchors
# ---------------------------------------------------------------------------------------


def _sliding(function: np.ufunc, values: np.ndarray, width: int, fill: int) -> np.ndarray:
    """``function`` over each run of ``width`` values; shorter by ``width`` - 1."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, fill, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = function.accumulate(blocks, axis=1).ravel()
    behind = function.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return function(behind[:n], ahead[width - 1 : width - 1 + n])


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of a text's anchors, the hashes of the bytes that follow them, and the hashes of their contexts.

    Long texts are read in overlapping pieces; each anchor counts in the one where all that matters to it lies.
    """
    found = []
    for start in range(0, max(len(data) - 2 * LENGTH, 1), PIECE):
        end = min(start + PIECE + 2 * LENGTH, len(data))
        if end - start < LENGTH:
            break
        letters = np.frombuffer(data, np.uint8, end - start, start)
        sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum((letters + np.uint64(1)) * powers[: len(letters)], out=sums[1:])
        grams = mixed((sums[GRAM:] - sums[:-GRAM]) * inverses[: len(letters) - GRAM + 1])
        # An anchor is the smallest of some window: no less than the greatest minimum of the windows around it.
        width = BEFORE + 1
        lowest = _sliding(np.minimum, grams, width, 0xFFFFFFFFFFFFFFFF)
        padded = np.concatenate([np.zeros(BEFORE, np.uint64), lowest, np.zeros(BEFORE, np.uint64)])
        places = np.flatnonzero(grams == _sliding(np.maximum, padded, width, 0))
        first, last = (0 if start == 0 else LENGTH), (len(letters) if end == len(data) else PIECE + LENGTH)
        places = places[(places >= first) & (places < last)]
        left, right = np.maximum(places - BEFORE, 0), np.minimum(places + LENGTH, len(letters))
        contexts = mixed((sums[right] - sums[left]) * inverses[left] + (places - left).astype(np.uint64))
        found.append((places + start, grams[places], contexts))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(column) for column in zip(*found))


# ---------------------------------------------------------------------------------------
# Deep-shallow sorting
# ---------------------------------------------------------------------------------------


def _agree(a: bytes, b: bytes) -> int:
    """How many leading bytes two strings share."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return size - (differ.bit_length() + 7) // 8


def _trie_order(strings: list[bytes], members: list[int]) -> Iterator[tuple[int, int]]:
    """(member, bytes shared with the one before) in sorted order, by a blind trie.

    A node knows how deep it lies and which byte leads to which child, not the bytes in between. So a string runs down
    blindly to some leaf, and one comparison with that leaf tells where it really branches off. The end of a string counts
    as a byte before all others. A leaf lists equal strings.
    """

    def byte(string: bytes, depth: int) -> int:
        return string[depth] if depth < len(string) else -1

    root: list | tuple = [members[0]]
    for member in members[1:]:
        string, node = strings[member], root
        while isinstance(node, tuple):
            node = node[1].get(byte(string, node[0])) or next(iter(node[1].values()))
        other = strings[node[0]]
        shared = _agree(string, other)
        if shared == len(string) == len(other):
            node.append(member)
            continue
        node, parent = root, None
        while isinstance(node, tuple) and node[0] < shared:
            parent, node = node, node[1][byte(string, node[0])]
        if isinstance(node, tuple) and node[0] == shared:
            node[1][byte(string, shared)] = [member]
            continue
        split = (shared, {byte(other, shared): node, byte(string, shared): [member]})
        if parent is None:
            root = split
        else:
            parent[1][byte(string, parent[0])] = split
    waiting = [(root, 0)]
    while waiting:
        node, shared = waiting.pop()
        if isinstance(node, tuple):
            children = sorted(node[1].items(), reverse=True)
            waiting += [(child, node[0]) for _, child in children[:-1]] + [(children[-1][1], shared)]
        else:
            for member in node:
                yield member, shared
                shared = len(strings[member])


def deep_shallow(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of some strings, and how many bytes each shares with the one before it.

    The first ``SHALLOW`` bytes are sorted eight at a time, each round only where strings still tie. Blind tries order what
    ties beyond that, so long common beginnings aren't compared over and over.
    """
    n = len(strings)
    table = np.frombuffer(b"".join(s[:SHALLOW].ljust(SHALLOW, b"\0") for s in strings), np.uint8).reshape(n, SHALLOW)
    keys = np.ascontiguousarray(table).view(">u8").astype(np.uint64)
    order, first = np.arange(n), np.zeros(n, np.int64)  # ``first``: where the group of strings that tie begins
    for column in range(SHALLOW // 8):
        tied = np.flatnonzero(np.bincount(first, minlength=n)[first] > 1)
        rows = order[tied]
        again = np.lexsort((keys[rows, column], first[tied]))
        order[tied] = rows = rows[again]
        new = np.concatenate(([True], (first[tied][1:] != first[tied][:-1]) | (keys[rows[1:], column] != keys[rows[:-1], column])))[: len(rows)]
        first[tied] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
    shared = np.zeros(n, np.int64)
    differ = table[order[1:]] != table[order[:-1]]
    shared[1:] = np.where(differ.any(axis=1), differ.argmax(axis=1), SHALLOW)
    starts, sizes = np.unique(first, return_counts=True)
    for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
        ordered = list(_trie_order(strings, order[start : start + size].tolist()))
        order[start : start + size] = [member for member, _ in ordered]
        shared[start + 1 : start + size] = [length for _, length in ordered[1:]]
    return order, shared


def repeated_around(bodies: list[bytes], left: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes before and after each anchor that strings found elsewhere cover; -1 where there are none.

    ``bodies`` are different contexts with their anchor at ``left``, each found ``times`` times.
    """
    n = len(bodies)
    sides = [[b[a:] for a, b in zip(left.tolist(), bodies)], [b[:a][::-1] for a, b in zip(left.tolist(), bodies)]]
    (right_order, right_shared), (left_order, left_shared) = map(deep_shallow, sides)
    right_size, left_size = (np.array([len(s) for s in side]) for side in sides)
    before, after = np.full(n, -1), np.full(n, -1)
    rights, lefts = np.empty(n, np.int64), np.empty(n, np.int64)
    for back in range(BEFORE + 1):
        fits = np.flatnonzero((left_size >= back) & (right_size >= LENGTH - back))
        if not len(fits):
            continue
        # Strings that begin ``back`` bytes before the anchor are equal if both of their parts are.
        rights[right_order] = np.cumsum(right_shared < LENGTH - back)
        lefts[left_order] = np.cumsum(left_shared < back)
        same = rights[fits] * (n + 1) + lefts[fits]
        order = np.argsort(same)
        equal = same[order[1:]] == same[order[:-1]]
        twice = times[fits] > 1
        twice[order[1:][equal]] = twice[order[:-1][equal]] = True
        found = fits[twice]
        before[found] = back
        after[found] = np.maximum(after[found], LENGTH - back)
    return before, after


# ---------------------------------------------------------------------------------------
# The corpus
# ---------------------------------------------------------------------------------------


def _sieve(values: DataFrame) -> np.ndarray:
    """Bitmap that has the bits of all hashes in the only column of ``values`` set: 16 bits or more for each, up to a fixed size."""
    size = min(max((16 * values.count()).bit_length(), LEAST_SIEVE_BITS), MOST_SIEVE_BITS)
    places = values.select(F.col(values.columns[0]).bitwiseAND(F.lit((1 << size) - 1)).alias("place"))
    words = places.select(F.shiftright("place", 6).alias("word"), F.expr("shiftleft(1L, CAST(place & 63 AS INT))").alias("bit"))
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (size - 6), np.int64)
    bitmap[found["word"].to_numpy()] = found["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _in_sieve(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    places = hashes & np.uint64(64 * len(bitmap) - 1)
    return (bitmap[places >> np.uint64(6)] >> (places & np.uint64(63))) & np.uint64(1) == 1


def _batch(columns: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _all_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text in batch.column(1):
            _, grams, contexts = anchors((text.as_py() or "").encode("utf-8", "surrogatepass"))
            yield _batch({"gram": pa.array(grams.view(np.int64)), "context": pa.array(contexts.view(np.int64))})


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, start, stop): spans of bytes that strings found elsewhere cover. They may overlap."""
    spark = docs.sparkSession
    known = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    counted = known.mapInArrow(_all_anchors, "gram long, context long").groupBy("gram").agg(
        F.count("*").alias("n"), (F.min("context") != F.max("context")).alias("mixed")
    )
    counted = stored(counted.where("n > 1").select("gram", "mixed"), "repeated-anchors")
    sieves = spark.sparkContext.broadcast((_sieve(counted.select("gram")), _sieve(counted.where("mixed").select("gram"))))

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written: set[int] = set()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = (text.as_py() or "").encode("utf-8", "surrogatepass")
                places, grams, contexts = anchors(data)
                hit = _in_sieve(sieves.value[0], grams)
                if not hit.any():
                    continue
                places, grams, contexts = places[hit], grams[hit], contexts[hit]
                starts, stops = np.maximum(places - BEFORE, 0), np.minimum(places + LENGTH, len(data))
                rival = _in_sieve(sieves.value[1], grams)
                bodies = [None] * len(places)
                for k in np.flatnonzero(rival).tolist():
                    if (context := int(contexts[k])) not in written:
                        bodies[k] = data[starts[k] : stops[k]]
                        written.add(context)
                if len(written) > REMEMBERED:
                    written.clear()
                yield _batch({
                    "gram": pa.array(grams.view(np.int64)), "context": pa.array(contexts.view(np.int64)),
                    "doc_id": pa.array(np.full(len(places), doc_id)), "place": pa.array(places),
                    "start": pa.array(starts), "stop": pa.array(stops), "rival": pa.array(rival), "body": pa.array(bodies, pa.binary()),
                })

    found = stored(
        known.mapInArrow(
            repeated, "gram long, context long, doc_id long, place long, start long, stop long, rival boolean, body binary"
        ),
        "anchors",
    )
    contexts = stored(found.groupBy("gram", "context").agg(F.count("*").alias("n"), F.first("rival").alias("rival")), "contexts")
    # Copies of one context: all of it is repeated.
    whole = contexts.where("n > 1").select("gram", "context", F.lit(BEFORE).alias("before"), F.lit(LENGTH).alias("after"))
    # Different contexts of one anchor: look for the strings that they share.
    rivals = contexts.groupBy("gram").agg(F.count("*").alias("rivals"))
    crowded = stored(rivals.where(F.col("rivals") > CROWDED).select("gram"), "crowded-anchors")
    bodies = found.where("body IS NOT NULL").select("gram", "context", (F.col("place") - F.col("start")).alias("left"), "body")
    counts = contexts.where("rival").select("gram", "context", "n")
    buckets = counts.count() // BUCKET_CONTEXTS + 1

    def rival_contexts(how: str, *keys: str) -> DataFrame:
        # Bodies and counts meet where they are needed next, so each body is shuffled once. Tasks wrote a context once each.
        both = bodies.unionByName(counts, allowMissingColumns=True).join(crowded, "gram", how)
        dealt = both.withColumn("bucket", F.pmod("gram", F.lit(buckets))).repartition(*keys)
        return dealt.groupBy("bucket", "gram", "context").agg(
            F.max("n").alias("n"), F.first("left", ignorenulls=True).alias("left"), F.first("body", ignorenulls=True).alias("body")
        )

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        before, after = repeated_around(rows["body"].tolist(), rows["left"].to_numpy(), rows["n"].to_numpy())
        return rows[["gram", "context"]].assign(before=before, after=after)[(before >= 0) & (rows["n"] == 1).to_numpy()]

    columns = "gram long, context long, before long, after long"
    shared = rival_contexts("left_anti", "bucket").groupBy("bucket").applyInPandas(settle, columns)
    if not crowded.isEmpty():
        shared = shared.union(_settle_by_counting(rival_contexts("left_semi", "bucket", "gram", "context")).where("n = 1").drop("n"))
    spans = found.drop("body").join(whole.union(shared), ["gram", "context"])
    start = F.greatest("start", F.col("place") - F.col("before"))
    stop = F.least("stop", F.col("place") + F.col("after"))
    return spans.select("doc_id", start.alias("start"), stop.alias("stop")).where(F.col("stop") - F.col("start") >= LENGTH)


def _settle_by_counting(contexts: DataFrame) -> DataFrame:
    """What ``repeated_around`` finds, by counting every string of the contexts; no task gets all contexts of an anchor."""
    back = F.explode(F.sequence(F.lit(0), F.lit(BEFORE)))
    strings = (
        contexts.select("gram", "context", "n", "left", "body", back.alias("back"))
        .where((F.col("back") <= F.col("left")) & (F.length("body") >= F.col("left") - F.col("back") + LENGTH))
        .withColumn("string", F.col("body").substr(F.col("left") - F.col("back") + 1, F.lit(LENGTH)))
        .select("gram", "context", "n", "back", F.xxhash64("string").alias("string"), F.xxhash64(F.lit(1), "string").alias("check"))
    )
    twice = strings.groupBy("gram", "back", "string", "check").agg(F.sum("n").alias("times")).where("times > 1")
    found = strings.join(twice, ["gram", "back", "string", "check"])
    return found.groupBy("gram", "context").agg(
        F.max("back").cast("long").alias("before"), (LENGTH - F.min("back")).cast("long").alias("after"), F.max("n").alias("n")
    )


def cut(data: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """``data`` without the bytes that ``spans`` cover, how many those are and in how many runs."""
    kept, at, runs = [], 0, 0
    for start, stop in sorted(spans):
        if start > at or not runs:
            kept.append(data[at:start])
            runs += 1
        at = max(at, stop)
    kept = b"".join([*kept, data[at:]])
    return kept, len(data) - len(kept), runs


def drop_repeated_spans(docs: DataFrame, result: str) -> DataFrame:
    """``docs`` with a struct column ``result`` (kept, n_bytes, n_removed, n_spans).

    ``kept`` is the text's UTF-8 bytes without those that a string of ``LENGTH`` bytes covers which also starts anywhere
    else, in this or another document. Strings are judged on the input. Null texts count as empty. Rows without an id lose
    nothing and aren't searched; rows that share an id are taken for copies of one document. A column already called
    ``result`` is replaced, all others stay.
    """
    own = F.col("doc_id").cast("long")
    spans = stored(repeated_spans(docs).groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("spans")), "spans")
    sieve = docs.sparkSession.sparkContext.broadcast(_sieve(spans.select(F.xxhash64("doc_id"))))

    @F.arrow_udf("boolean")
    def may_have_spans(ids: pa.Array) -> pa.Array:
        return pa.array(_in_sieve(sieve.value, ids.to_numpy(zero_copy_only=False).view(np.uint64)))

    @F.arrow_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def without(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        for text, cuts in zip(texts, found):
            data = (text.as_py() or "").encode("utf-8", "surrogatepass")
            rows.append((len(data), *cut(data, [(s["start"], s["stop"]) for s in cuts.as_py() or []])))
        sizes, kept, removed, runs = zip(*rows) if rows else ([], [], [], [])
        columns = [pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in (sizes, removed, runs))]
        return pa.StructArray.from_arrays(columns, ["kept", "n_bytes", "n_removed", "n_spans"])

    # Documents without spans don't take part in the join, so their texts aren't shuffled.
    columns = [F.col(f"`{name}`") for name in docs.columns if name != result]
    rows = docs.select(own.alias("doc_id"), F.struct(*columns).alias("row"), F.col("text"), may_have_spans(F.xxhash64(own)).alias("cut"))
    joined = rows.where("cut").join(spans, "doc_id", "left").select("row", "text", "spans")
    alone = rows.where("NOT cut").select("row", "text", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans"))
    return joined.unionByName(alone).select("row.*", without(F.col("text"), F.col("spans")).alias(result))


def span_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes removed from every document, and a SHA-256 of what is left."""
    cleaned = drop_repeated_spans(documents(spark, tables_dir, "doc_id", "text"), "spans")
    return cleaned.select(
        "doc_id", "spans.n_bytes", "spans.n_removed", "spans.n_spans", F.sha2("spans.kept", 256).alias("kept_sha256")
    )
