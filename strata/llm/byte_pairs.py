"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

Every prefix of a piece of text has exactly one valid encoding, so it has one last token. A token is that one if it ends the
prefix and the last token of what is left before it accepts it as its neighbour: merging the two tokens' bytes gives
these two tokens again. So one pass finds the last token of every prefix, and reading them from the end gives the encoding.

What is stored for a prefix never changes when text follows. ``EncodedText`` uses this to append to texts and to encode
them anew only near an edit.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, bisect_right
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import documents

RANKS = "byte_bpe_multi_50k.tiktoken"
# How text is split before it is encoded; part of the vocabulary's definition.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
AHEAD = 2  # characters behind a piece that can matter to where it ends
LONG_TEXT = 1 << 20  # characters split at a time
REMEMBERED_PIECES, REMEMBERED_PAIRS = 1 << 19, 1 << 19  # some 130 MB in all
SHORT_PIECE = 64  # characters; longer pieces aren't remembered

_split = regex.compile(PATTERN)
_word_end = regex.compile(r"\S(?=\s)")  # no piece reaches from here into the white space


class _Remembered(dict):
    """What ``find`` returns for each key. The first ``most`` keys are kept; as common ones come early, few searches are repeated."""

    def __init__(self, find, most: int):
        self.find, self.most = find, most

    def __missing__(self, key):
        value = self.find(key)
        if len(self) < self.most:
            self[key] = value
        return value


class Encoder:
    """Encodes with the tokens of ``ranks``: their bytes, and the order in which pairs are merged."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.names = {token: name for name, token in ranks.items()}
        self.longest = max(map(len, ranks))
        self.endings = ahocorasick.Automaton()  # finds all tokens that end at each byte
        for name, token in ranks.items():
            self.endings.add_word(name.decode("latin-1"), (len(name), token))
        self.endings.make_automaton()
        self.neighbours = _Remembered(self._are_neighbours, REMEMBERED_PAIRS)  # by first token * size + second token
        self.size = max(self.names) + 1
        self.pieces = _Remembered(self._packed, REMEMBERED_PIECES)

    def _are_neighbours(self, pair: int) -> bool:
        """Whether merging the bytes of two tokens ends with these two tokens."""
        before, after = self.names[pair // self.size], self.names[pair % self.size]
        if before + after in self.ranks:
            return False
        parts = [bytes([byte]) for byte in before + after]
        while True:
            merged = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
            lowest = min(merged, default=len(self.ranks))
            if lowest == len(self.ranks):
                return parts == [before, after]
            at = merged.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def last_tokens(self, piece: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of each prefix of ``piece``; ``known`` holds those of the first prefixes."""
        last = list(known or [])
        done = len(last)
        last += [-1] * (len(piece) - done)
        first = max(done - self.longest, 0)
        neighbours, tokens = self.neighbours, self.size
        for end, (size, token) in self.endings.iter(piece[first:].decode("latin-1")):
            end += first
            if last[end] < 0:
                start = end - size
                if start < 0 or (last[start] >= 0 and neighbours[last[start] * tokens + token]):
                    last[end] = token
        return last

    def tokens(self, last: list[int]) -> list[int]:
        """The encoding that the last tokens of all prefixes spell."""
        found, at = [], len(last) - 1
        while at >= 0:
            found.append(last[at])
            at -= len(self.names[last[at]])
        return found[::-1]

    def _packed(self, piece: str) -> bytes:
        return np.array(self.tokens(self.last_tokens(piece.encode())), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids of a text, as little-endian unsigned 32-bit integers."""
        found, at = [], 0
        while at < len(text):
            space = _word_end.search(text, at + LONG_TEXT) if len(text) > at + LONG_TEXT else None
            end = space.end() if space else len(text)
            pieces = _split.findall(text, at, end)
            if len(pieces) * SHORT_PIECE < end - at or max(map(len, pieces)) > SHORT_PIECE:
                found += [self.pieces[piece] if len(piece) <= SHORT_PIECE else self._packed(piece) for piece in pieces]
            else:
                found.append(b"".join(map(self.pieces.__getitem__, pieces)))
            at = end
        return b"".join(found)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class EncodedText:
    """A text that stays encoded while it is edited.

    Keeps the last token of every prefix of every piece. An edit splits text anew from just before it up to where old and new pieces
    begin at the same place again. Of a piece that only got longer, just the added bytes are encoded.
    """

    def __init__(self, encoder: Encoder, text: str = ""):
        self.encoder, self.text = encoder, ""
        self.starts: list[int] = []
        self.last: list[list[int]] = []
        self.append(text)

    def append(self, more: str) -> None:
        self.replace(len(self.text), len(self.text), more)

    def replace(self, start: int, stop: int, new: str) -> None:
        """Puts ``new`` in place of the characters from ``start`` up to ``stop``."""
        old, grown = self.text, len(new) - (stop - start)
        self.text = old[:start] + new + old[stop:]
        bounds = [*self.starts, len(old)]
        first = max(bisect_right(self.starts, start - AHEAD) - 1, 0)
        starts, last, rest, reused = [], [], len(self.starts), first
        for match in _split.finditer(self.text, bounds[first]):
            same = bisect_left(self.starts, match.start() - grown)
            if match.start() - grown >= stop and same < len(self.starts) and self.starts[same] == match.start() - grown:
                rest = same
                break
            piece = match[0].encode()
            known = []
            if reused < len(self.starts) and self.starts[reused] == match.start():
                before = old[match.start() : bounds[reused + 1]].encode()
                known = self.last[reused][: len(os.path.commonprefix([before, piece]))]
                reused += 1
            starts.append(match.start())
            last.append(self.encoder.last_tokens(piece, known))
        self.starts[first:] = [*starts, *(begin + grown for begin in self.starts[rest:])]
        self.last[first:] = [*last, *self.last[rest:]]

    def tokens(self) -> list[int]:
        return [token for last in self.last for token in self.encoder.tokens(last)]


# ---------------------------------------------------------------------------------------
# Columns
# ---------------------------------------------------------------------------------------


def ranks_of(listing: bytes) -> dict[bytes, int]:
    """Tokens of a vocabulary file: on each line a token in base 64 and its rank."""
    return {base64.b64decode(name): int(rank) for name, rank in map(bytes.split, listing.splitlines()) if name}


@lru_cache(2)
def _encoder(listing: bytes) -> Encoder:
    return Encoder(ranks_of(listing))


class Vocabulary:
    """A vocabulary file, read once and sent to the tasks, where each Python worker builds one encoder from it."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as file:
            self.listing = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """Token ids of a text column, as binary of little-endian unsigned 32-bit integers. Null counts as empty."""
        listing = self.listing

        def of(texts: pa.Array) -> pa.Array:
            encode = _encoder(listing.value).encode
            return pa.array([encode(text.as_py() or "") for text in texts], pa.binary())

        # Marked as not deterministic so that the optimizer never evaluates it once for each use of its result.
        return F.arrow_udf(of, "binary").asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that ids as ``encode`` returns them stand for. Null counts as no ids."""
        listing = self.listing

        def of(encoded: pa.Array) -> pa.Array:
            decode = _encoder(listing.value).decode
            return pa.array([decode(ids.as_py() or b"") for ids in encoded], pa.binary())

        return F.arrow_udf(of, "binary")(ids)

    def round_trip(self, text: Column) -> Column:
        """Struct (ids, decoded) of what ``encode`` returns and ``decode`` makes of it, by one Python worker instead of two."""
        listing = self.listing

        def of(texts: pa.Array) -> pa.Array:
            encoder = _encoder(listing.value)
            ids = [encoder.encode(text.as_py() or "") for text in texts]
            return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.binary())], ["ids", "decoded"])

        return F.arrow_udf(of, "ids binary, decoded binary").asNondeterministic()(text)


def byte_pairs_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document, with SHA-256 digests of its token ids and of the bytes decoded from them.

    ``tokenizer_dir`` holds the vocabulary file; the environment variable TOKENIZER_DIR names it by default.
    """
    vocabulary = Vocabulary(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS))
    encoded = documents(spark, tables_dir, "doc_id", "text").select("doc_id", vocabulary.round_trip(F.col("text")).alias("found"))
    return encoded.select(
        "doc_id",
        (F.octet_length("found.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("found.ids", 256).alias("ids_sha256"),
        F.sha2("found.decoded", 256).alias("decoded_sha256"),
    )
