"""Proofs of the dataset manifest against trees built row by row, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from strata.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf int, row string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc_id, text, lang, source, n_chars):
    fields = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)]
    return sha(*fields)


def grow(hashes):
    """Root of some nodes, and the runs of siblings around each of them on the way up."""
    proofs, below = [[] for _ in hashes], [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        runs = [range(i, min(i + 8, len(hashes))) for i in range(0, len(hashes), 8)]
        for run in runs:
            for own in run:
                step = ([hashes[k] for k in run if k < own], [hashes[k] for k in run if k > own])
                for member in below[own]:
                    proofs[member].append(step)
        below = [sum((below[k] for k in run), []) for run in runs]
        hashes = [sha(*[hashes[k] for k in run]) for run in runs]
    return hashes[0], proofs


def plain(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append((row[0] is not None, row[0] or 0, leaf_of(*row[:5]), row))
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: grow([member[2] for member in sorted(groups[lang], key=lambda m: m[:3])]) for lang in langs}
    root, above = grow([trees[lang][0] for lang in langs])
    for lang, way in zip(langs, above):
        for (_, _, leaf, row), proof in zip(sorted(groups[lang], key=lambda m: m[:3]), trees[lang][1]):
            steps = proof + way
            changed = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0
            text = "".join(c.lower() if c.isascii() else c for c in row[1]) if changed and row[1] is not None else row[1]
            folded = leaf_of(row[0], text, *row[2:5])
            for before, after in steps:
                folded = sha(*before, folded, *after)
            yield (row[0], leaf, trees[lang][0], root, sha(*[h for step in steps for side in step for h in side]), folded, folded == root)


def table(langs, seed=1):
    draw, rows = random.Random(seed), []
    for lang, count in langs.items():
        for _ in range(count):
            doc_id = len(rows) * 7 % 1000
            text = draw.choice([None, "", f"Text {doc_id}", f"text {doc_id}", "ÆØÅ Æ", "x" * 300_000 if not rows else "X:1"])
            rows.append((doc_id, text, lang, draw.choice([None, "web"]), draw.choice([None, 3]), 1, "x"))
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("langs", [
    {"en": 600, None: 9, "de": 65, "": 1, "Ω": 8}, {"en": 70}, {"en": 1}, {None: 1, "a": 1}, {f"l{i}": 1 + i % 10 for i in range(20)},
])
@pytest.mark.parametrize("limit", [manifest.BROADCAST_BYTES, 0])
def test_proofs_match_a_tree_built_by_hand(spark, tmp_path, monkeypatch, langs, limit):
    monkeypatch.setattr(manifest, "BROADCAST_BYTES", limit)
    rows = table(langs)
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    found = manifest.manifest_job(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == sorted(plain(rows))
    assert any(row.verified for row in found) or len(rows) < 3


def test_repeated_rows_and_missing_ids(spark, tmp_path):
    rows = [(None, "No id", "en", None, 5, 1, "x")] * 2 + [(3, "Same", "en", None, 4, 1, "x")] * 10 + [(3, "Other", "en", None, 4, 1, "x"), (None,) * 7]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(map(str, map(tuple, manifest.manifest_job(spark, str(tmp_path)).collect()))) == sorted(map(str, plain(rows)))


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert manifest.manifest_job(spark, str(tmp_path)).count() == 0


def test_other_columns_stay(spark):
    leaves = spark.createDataFrame([(i, "g", f"{i:064x}", 1, 2) for i in range(9)], "id long, grp string, hash string, at long, tree long")
    found = manifest.prove(leaves, "grp", ["id"], "hash", "at")
    assert found.columns == ["id", "grp", "hash", "tree", "at"]
    assert len({row.at.root for row in found.collect()}) == 1
