"""Near-duplicate documents by SimHash, found with meet-in-the-middle ball hashing.

Two fingerprints within ``radius`` bits of each other have a common value about half-way between them. So each
fingerprint emits all variants within half the radius, the variants are shuffled, and fingerprints that meet at
a variant are linked. For an odd radius, one side has to go a bit further than the other; which side is settled by
the parity of the fingerprint, as an odd distance always joins an even and an odd one.

At one variant, everything links to the member with the fewest changed bits. That star has one link for each member,
not one for each pair, and all of its links are within the radius: 1 + 2 bits for a radius of 3. Distinct
fingerprints within half a radius of a variant are at most as many as the ball has points, so no group grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import documents, stored
from strata.llm.components import smallest_reachable

BITS = 64
SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a text; 0 when it has no words.

    A-Z count as a-z. Shingles are ``shingle_words`` successive words joined by spaces, repeats included, or
    the whole text if it has fewer. A bit is set if over half of the shingles' XXH64 values have it set.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z change
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(word) + 1 for word in words)]
    starts = [0, *(end + 1 for end in ends[:-1])]
    hashes = np.array(
        [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[min(shingle_words, len(words)) - 1 :])],
        dtype="<u8",
    )
    ones = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 1 << 16):  # bounded memory for very long texts
        piece = hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(piece, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash fingerprint of a text column, as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(value.as_py(), shingle_words) for value in texts], pa.int64())

    return of(text)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(places: Iterable[int], most: int) -> Column:
    """Array of the numbers that have at most ``most`` bits set, all of them at ``places``."""
    places = list(places)
    return F.lit([_signed(sum(1 << b for b in bits)) for k in range(most + 1) for bits in combinations(places, k)])


def _half_radius_flips(value: Column, places: Iterable[int], radius: int) -> Column:
    """The flips that ``value`` goes half-way with: one bit further if the radius and the value's parity are odd."""
    near = _flips(places, radius // 2)
    if radius % 2 == 0:
        return near
    return F.when(F.bit_count(value) % 2 == 0, near).otherwise(_flips(places, radius // 2 + 1))


# Two ways to cut a fingerprint in halves that have little to do with each other.
SPLITS = ((range(BITS // 2), range(BITS // 2, BITS)), (range(0, BITS, 2), range(1, BITS, 2)))


def _with_neighbours(prints: DataFrame, radius: int, halves: tuple[Iterable[int], Iterable[int]]) -> DataFrame:
    """Fingerprints that may have another one within ``radius``: a cheap sieve that loses none.

    Two fingerprints within the radius are within half of it in one of their ``halves``, so the half-way variants of each half are
    enough to tell which ones meet anything at all.
    """
    keys = []
    for half, places in enumerate(halves):
        part = F.col("print").bitwiseAND(F.lit(_signed(sum(1 << b for b in places))))
        flips = _half_radius_flips(part, places, radius // 2)
        keys.append(prints.select("print", F.lit(half).alias("half"), part.alias("part"), F.explode(flips).alias("flip")))
    met = keys[0].union(keys[1]).select("print", "half", F.col("part").bitwiseXOR(F.col("flip")).alias("variant"))
    shared = met.groupBy("half", "variant").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return met.join(shared, ["half", "variant"], "left_semi").select("print").distinct()


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect all values of ``print`` within ``radius`` bits of each other.

    ``prints`` holds distinct fingerprints. Not every pair within the radius is listed, but each is joined by a path of
    listed links, and each listed link is within the radius.
    """
    value = F.col("print")
    # The more fingerprints there are, the more pass one sieve by chance. A second one leaves few of those.
    close = prints
    for halves in SPLITS:
        close = stored(_with_neighbours(close, radius, halves), "close-fingerprints")
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = (
        close.repartition(tasks)  # each row becomes up to thousands
        .select("print", F.explode(_half_radius_flips(value, range(BITS), radius)).alias("flip"))
        .select("print", value.bitwiseXOR(F.col("flip")).alias("variant"), F.bit_count("flip").alias("bits"))
    )
    centre = F.min(F.struct("bits", "print")).over(Window.partitionBy("variant"))
    return (
        met.withColumn("centre", centre)
        .select(F.col("centre.print").alias("a"), value.alias("b"))
        .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius))
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint, component_id), one row for each row of ``docs`` that has an id.

    ``fingerprint`` is 16 hex digits. Documents are linked if their fingerprints differ in at most ``radius`` bits, and
    ``component_id`` is the smallest doc_id that links lead to. Null, empty and blank texts have fingerprint zero, which
    links like any other. Repeated rows stay, rows without an id are left out, other columns are ignored.
    """
    found = stored(
        docs.where(F.col("doc_id").isNotNull()).select("doc_id", simhash(F.col("text"), shingle_words).alias("print")), "fingerprints"
    )
    # One row for each distinct fingerprint from here on: exact copies cost nothing more.
    first = found.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = smallest_reachable(near_links(first.select("print"), radius))
    rooted = first.join(roots, first["print"] == roots["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = rooted.join(smallest, "root").select("print", "component_id")
    return found.join(components, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def simhash_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(documents(spark, tables_dir, "doc_id", "text"))
