"""Byte-pair encoding against the tiktoken library, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from strata.llm import byte_pairs

PARTS = ["it's", " we'll", "'", "s", "ll", " ", "  ", "\n", "\t ", "été", "über", " 12", "3½", "!?", "...", "漢字", "🙂", "á", " the", "ing", "　", "\x00"]
ODD = [None, "", " ", "\n\n \n", "x" * 3000, "aé" * 700, "a   b", "<|endoftext|>", " " * 500 + "a"]


@pytest.fixture(scope="module")
def listing():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def library(listing):
    return tiktoken.Encoding("made", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.ranks_of(listing), special_tokens={})


@pytest.fixture(scope="module")
def encoder(listing):
    return byte_pairs.Encoder(byte_pairs.ranks_of(listing))


def mixture(draw: random.Random, parts: int) -> str:
    return "".join(draw.choice(PARTS) for _ in range(parts))


def ids_of(packed: bytes) -> list[int]:
    return [int.from_bytes(packed[i : i + 4], "little") for i in range(0, len(packed), 4)]


def test_same_tokens_as_the_library(encoder, library):
    draw = random.Random(1)
    for text in [*ODD[1:], *(mixture(draw, draw.randrange(60)) for _ in range(600))]:
        packed = encoder.encode(text)
        assert ids_of(packed) == library.encode_ordinary(text)
        assert encoder.decode(packed) == text.encode()


def test_long_texts_are_split_where_nothing_changes(encoder, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "LONG_TEXT", 7)
    draw = random.Random(2)
    for _ in range(200):
        text = mixture(draw, 80)
        assert ids_of(encoder.encode(text)) == library.encode_ordinary(text)


def test_edits_give_the_encoding_of_the_edited_text(encoder, library):
    draw = random.Random(3)
    for _ in range(60):
        edited, text = byte_pairs.EncodedText(encoder, start := mixture(draw, 20)), start
        for _ in range(12):
            start = draw.choice([len(text), draw.randint(0, len(text))])
            stop = draw.choice([start, min(start + draw.randrange(9), len(text))])
            new = mixture(draw, draw.randrange(4))
            text = text[:start] + new + text[stop:]
            edited.replace(start, stop, new)
            assert edited.text == text and edited.tokens() == library.encode_ordinary(text)


def test_appending_encodes_only_what_is_new(encoder, monkeypatch):
    edited = byte_pairs.EncodedText(encoder, "word " * 200 + "begin")
    seen = []
    plain = encoder.last_tokens
    monkeypatch.setattr(encoder, "last_tokens", lambda piece, known=None: seen.append(len(piece) - len(known or [])) or plain(piece, known))
    edited.append("ning")
    assert sum(seen) <= len("ning")
    assert edited.tokens() == ids_of(encoder.encode("word " * 200 + "beginning"))


def test_digests_of_a_table(spark, library, tmp_path):
    rows = [(i, text, 5) for i, text in enumerate([*ODD, "same", "same", "It's a test."])] + [(None, "no id", 5), (1, "twice", 5)]
    spark.createDataFrame(rows, "doc_id long, text string, ids long").write.parquet(str(tmp_path / "documents.parquet"))
    found = sorted(map(tuple, byte_pairs.byte_pairs_job(spark, str(tmp_path)).collect()), key=str)
    sha = lambda data: hashlib.sha256(data).hexdigest()
    wanted = []
    for doc_id, text, _ in rows:
        ids = library.encode_ordinary(text or "")
        wanted.append((doc_id, len(ids), sha(b"".join(i.to_bytes(4, "little") for i in ids)), sha((text or "").encode())))
    assert found == sorted(wanted, key=str)


def test_columns_of_ids_and_bytes(spark, listing, library, tmp_path):
    (tmp_path / "ranks").write_bytes(listing)
    vocabulary = byte_pairs.Vocabulary(spark, str(tmp_path / "ranks"))
    texts = spark.createDataFrame([(text,) for text in ODD], "text string")
    encoded = texts.select("text", vocabulary.encode(F.col("text")).alias("ids"))
    for row in encoded.select("text", "ids", vocabulary.decode(F.col("ids")).alias("bytes")).collect():
        assert ids_of(row.ids) == library.encode_ordinary(row.text or "") and row.bytes.decode() == (row.text or "")


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert byte_pairs.byte_pairs_job(spark, str(tmp_path)).count() == 0
