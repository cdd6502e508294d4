"""Corpus operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import (
    components, decontamination, licences, line_dedup, mixing, quality, repetition, simhash, span_dedup, toxicity, url_filter
)

SYLLABLES = ["ka", "lo", "mir", "te", "sun", "dra", "pel", "io", "va", "nek", "ost", "ü"]


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words))


ODD = [None, "", " \t\n ", "one", "x" * 5000, "a\x1cb c\x85d", "Ha " * 300, prose(99, 4000)]


def docs_of(spark, texts):
    """Documents with an extra column for each name that an operator might use itself."""
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n long")


@pytest.fixture(scope="module")
def texts():
    base = [prose(i, 120) for i in range(12)]
    near = [base[0] + " end", base[0].replace(" ", "  ", 3), base[1], base[1], prose(50, 20) + "\n" + base[2] + "\n" + prose(51, 30)]
    return base + near + ODD


# ----------------------------------------------------------------------------- url filter


def test_url_parts_and_longest_rule(spark):
    urls = {
        "https://A.Example.NET/en/1?q=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de/1": ("example.net", "/de/1", "net/", "block"),
        "http://x.example.com/de/9#a": ("x.example.com", "/de/9", "example.com/de/", "block"),
        "http://notexample.com/de/9": ("notexample.com", "/de/9", None, None),
        "ftp://b.org/fr/x://y": ("b.org", "/fr/x://y", "org/fr/", "allow"),
        "no scheme": ("", "", None, None), None: ("", "", None, None), "": ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)], "page_id long, url string, host string")
    found = {row.page_id: row for row in url_filter.judge_urls(pages).collect()}
    assert len(found) == len(urls)
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == verdict or verdict is None and found[i].verdict in ("allow", "block")


def test_url_models_follow_the_rules_examples(spark):
    good = [f"http://a{i}.example.org/fr/story/{i}" for i in range(60)]
    bad = [f"http://b{i}.shop.net/cheap-pills/{i}" for i in range(60)]
    new = ["http://q.example.org/en/story/5", "http://q.shop.biz/cheap-pills/5"]
    pages = spark.createDataFrame(list(enumerate(good + bad + new)), "page_id long, url string")
    found = {row.page_id: row.verdict for row in url_filter.judge_urls(pages).where("rule IS NULL").collect()}
    assert found == {120: "allow", 121: "block"}


def test_url_models_read_queries_and_urls_without_scheme(spark):
    good = [f"http://a{i}.example.org/fr/{i}?topic=story" for i in range(60)]
    bad = [f"http://b{i}.shop.net/{i}?buy=cheap-pills" for i in range(60)]
    new = ["http://a7.example.org/en/5?topic=story", "http://a7.example.org/en/5?buy=cheap-pills", "q.shop.biz/5?buy=cheap-pills"]
    pages = spark.createDataFrame(list(enumerate(good + bad + new)), "page_id long, url string")
    found = {row.page_id: row.verdict for row in url_filter.judge_urls(pages).where("rule IS NULL").collect()}
    assert found == {120: "allow", 121: "block", 122: "block"}


@pytest.mark.parametrize("few", [url_filter.BROADCAST_RUNS, 0])
def test_each_page_is_judged_once(spark, monkeypatch, few):
    monkeypatch.setattr(url_filter, "BROADCAST_RUNS", few)
    urls = ["http://a.test/x", "a.test/x", "http://a.test/x", "https://A.test/x", None, "", "://", "http://b.net/", "http://c.example.org/fr/1"]
    pages = spark.createDataFrame([(i, url) for i, url in enumerate(urls)] + [(0, urls[0]), (None, urls[1])], "page_id long, url string")
    found = [row.page_id for row in url_filter.judge_urls(pages).collect()]
    assert sorted(found, key=str) == sorted([*range(len(urls)), 0, None], key=str)


def test_run_scores_match_the_recursion(spark):
    runs = {"abc": (3, 1), "xbc": (0, 2), "abd": (1, 0), "zzz": (0, 0)}
    rows = spark.createDataFrame([(r, *n) for r, n in runs.items()], "run string, good long, bad long")
    found = {row.run: row.ratio for row in url_filter.run_scores(rows, 2, 2.0).collect()}

    def probability(run, kind):
        p = 1 / 256
        for n in (1, 2, 3):
            seen = sum(c[kind] for r, c in runs.items() if r[-n:] == run[-n:])
            context = sum(c[kind] for r, c in runs.items() if r[3 - n : 2] == run[3 - n : 2])
            p = (seen + 2 * p) / (context + 2)
        return p

    for run in runs:
        assert found[run] == pytest.approx(np.log(probability(run, 0) / probability(run, 1)))


# ----------------------------------------------------------------------------- repetition


def test_repetition_measures(texts):
    for text in [*texts, "a b c a b c", "# a\n# a\n\n$x", "l\nl\n l"]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        assert repetition.measure(text)[:5] == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)
        )


def test_repeated_runs_match_brute_force():
    draw = random.Random(3)
    for _ in range(150):
        ids = [draw.randrange(3) for _ in range(draw.randrange(40))]
        covered, longest = set(), 0
        for size in range(3, len(ids)):
            seen = Counter(tuple(ids[i : i + size]) for i in range(len(ids) - size + 1))
            for i in range(len(ids) - size + 1):
                if seen[tuple(ids[i : i + size])] > 1:
                    covered.update(range(i, i + size))
                    longest = size
        assert repetition.repeated_runs(ids, 3) == (len(covered), longest)


def test_repetition_verdicts(spark):
    stuck = prose(7, 60) + " " + prose(8, 90) + " mid " + prose(8, 90)
    found = {r.doc_id: (r.base_failed, r.kept) for r in repetition.score_repetition(docs_of(spark, [prose(1, 80), stuck, None])).collect()}
    assert found == {0: (False, True), 1: (True, False), 2: (True, False)}


# ----------------------------------------------------------------------------- near duplicates


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, radius):
    root = list(range(len(prints)))
    for i, a in enumerate(prints):
        for k in range(i):
            if (a ^ prints[k]).bit_count() <= radius:
                low, high = sorted((root[i], root[k]))
                root = [low if r == high else r for r in root]
    return root


def test_near_duplicates_match_brute_force(spark, texts):
    prints = [plain_fingerprint(text) for text in texts]
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs_of(spark, texts)).collect()}
    assert found == {i: (f"{p:016x}", root) for i, (p, root) in enumerate(zip(prints, groups(prints, 3)))}


@pytest.mark.parametrize("radius", [2, 3])
def test_links_join_all_close_fingerprints(spark, radius):
    draw = random.Random(radius)
    prints = {0, (1 << 64) - 1}
    for _ in range(12):
        start = draw.getrandbits(64)
        for _ in range(6):
            start ^= sum(1 << b for b in draw.sample(range(64), draw.randint(1, 4)))
            prints.add(start)
    prints = sorted(prints)
    signed = [simhash._signed(p) for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "print long"), radius)
    roots = {r.node: r.root for r in components.smallest_reachable(links).collect()}
    assert all(bin((r.a ^ r.b) & (1 << 64) - 1).count("1") <= radius for r in links.collect())
    wanted = groups(prints, radius)
    members = defaultdict(set)
    for p, w in zip(signed, wanted):
        members[w].add(roots.get(p, p))
    assert all(len(own) == 1 for own in members.values())
    assert len({r for own in members.values() for r in own}) == len(members)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 90), (70, 70)], "a long, b long")
    found = {r.node: r.root for r in components.smallest_reachable(links).collect()}
    assert {found[i] for i in range(41)} == {0} and found[90] == found[80] == 80


# ----------------------------------------------------------------------------- benchmark items


def test_benchmark_items_in_long_documents(spark):
    items = [prose(200 + i, n) for i, n in enumerate((5, 9, 33, 64, 150))]
    long = prose(1, 700) + " " + items[2].upper() + ", " + items[4] + " " + prose(2, 900)
    most = items[3].split()[:58]
    table = spark.createDataFrame([*enumerate([*items, None, "too short"])], "item_id long, text string")
    found = decontamination.benchmark_matches(
        docs_of(spark, [long, " ".join(most) + " " + prose(3, 300), prose(4, 500), items[0], items[1] + "!", None, ""]), table, block_bytes=200
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 2), (0, 4), (1, 3), (3, 0), (4, 1)}


# ----------------------------------------------------------------------------- lines


@pytest.mark.parametrize("limit", [1 << 20, 0])
def test_repeated_lines_match_brute_force(spark, texts, limit):
    shared = ["A line that many documents share", "an Ünusual line to be shared by documents", "short"]
    draw = random.Random(1)
    texts = [*texts, *("\n".join(draw.choices([*shared, " \t" + shared[0].upper(), prose(draw.randrange(5), 6), ""], k=5)) for _ in range(15))]
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    cleaned = line_dedup.drop_repeated_lines(docs_of(spark, texts), "n", max_index_bytes=limit)
    assert cleaned.columns == ["doc_id", "text", "score", "n"]
    found = {r.doc_id: tuple(r.n) for r in cleaned.collect()}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        assert found[i] == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 5000, dtype=np.uint64))
    assert sorted(line_dedup.PerfectHash(keys).find(keys).tolist()) == list(range(len(keys)))


# ----------------------------------------------------------------------------- repeated passages


def plain_cut(texts, length=span_dedup.LENGTH):
    data = [(text or "").encode() for text in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = True
        runs = int((gone & ~np.concatenate(([False], gone[:-1]))).sum()) if len(d) else 0
        yield len(d), int(gone.sum()), runs, hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest()


@pytest.mark.parametrize("crowded", [20_000, 1])
def test_repeated_spans_match_brute_force(spark, texts, crowded, monkeypatch):
    monkeypatch.setattr(span_dedup, "CROWDED", crowded)
    passage, draw = prose(300, 60), random.Random(5)
    mixed = [prose(310 + i, 20) + passage[draw.randrange(80) : -draw.randrange(1, 80)] + prose(330 + i, 20) for i in range(12)]
    texts = [*texts, *mixed, "z" * 199, "q" * 200, passage + passage]
    found = span_dedup.drop_repeated_spans(docs_of(spark, texts), "spans").orderBy("doc_id").select("spans.*").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in found] == list(plain_cut(texts))


def test_deep_shallow_sorts():
    draw = random.Random(2)
    start = bytes(draw.choices(b"ab", k=90))
    strings = [start[: draw.randrange(91)] + bytes(draw.choices(b"ab\0", k=draw.randrange(6))) for _ in range(300)]
    order, shared = span_dedup.deep_shallow(strings)
    ordered = [strings[i] for i in order]
    assert ordered == sorted(strings, key=lambda s: (s.ljust(64, b"\0")[:64], s))
    for before, own, n in zip(ordered, ordered[1:], shared[1:]):
        same = next((i for i, (a, b) in enumerate(zip(before, own)) if a != b), min(len(before), len(own)))
        assert n == same or n > same == min(len(before), len(own))


# ----------------------------------------------------------------------------- classifiers


@pytest.fixture(scope="module")
def labelled(spark):
    """Good, noisy and insulting documents; "grumbleface" stands for an insult."""
    draw, rows = random.Random(4), []
    for i in range(360):
        text, kind = prose(1000 + i, 60), i % 3
        if kind == 1:
            text = " ".join(word + "***" for word in text.split())
        if kind == 2:
            words = text.split()
            for at in draw.sample(range(60), 4):
                words[at] = "grumbleface"
            text = " ".join(words)
        rows.append((i, text, int(kind != 1), int(kind == 2)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    return table.select("doc_id", "text").cache(), table.select("doc_id", "quality", "toxic").cache()


@pytest.mark.parametrize("score, label", [(quality.score_quality, "quality"), (toxicity.score_toxicity, "toxic")])
def test_held_out_accuracy(labelled, score, label):
    found = score(*labelled).join(labelled[1], "doc_id").where("held_out").collect()
    assert len(found) > 50
    assert np.mean([row.predicted == row[label] for row in found]) > 0.93


def test_scores_of_odd_texts_and_without_labels(spark, labelled):
    odd = docs_of(spark, ODD)
    for score in (quality.score_quality, toxicity.score_toxicity):
        rows = score(odd, labelled[1].limit(0)).collect()
        assert len(rows) == len(ODD) and all(row.score == pytest.approx(0.5) for row in rows)
        assert score(odd.limit(0), labelled[1]).count() == 0


def test_mixture_meets_its_targets(spark, labelled):
    mixed = mixing.mix(*labelled, "mix").join(labelled[1], "doc_id").select("mix.*", "quality", F.col("toxic").alias("label")).collect()
    total = sum(r.tokens * r.rate for r in mixed)
    for name in mixing.DOMAINS:
        assert sum(r.tokens * r.rate * r[name] for r in mixed) / total == pytest.approx(mixing.TARGETS[name], abs=2 * mixing.STEADY)
    assert all(r.copies >= 1 for r in mixed if r.clean > 0.99)
    assert mixing.mix(docs_of(spark, ODD), labelled[1], "mix").count() == len(ODD)


def members_of(spark, *counts):
    """Equally long documents, so many of each domain."""
    rows = [(100.0, *(float(k == domain) for k in range(3))) for domain, count in enumerate(counts) for _ in range(count)]
    return spark.createDataFrame(rows, "tokens double, clean double, toxic double, poor double")


@pytest.mark.parametrize("counts", [(98, 1, 1), (10, 45, 45), (40, 59, 1)])
def test_scarce_domains_are_raised_to_their_targets(spark, counts):
    targets = {"clean": 0.5, "toxic": 0.25, "poor": 0.25}
    assert mixing.fit_rates(members_of(spark, *counts), targets)[1] == pytest.approx(targets, abs=0.01)


def test_domains_without_tokens_are_reported(spark, labelled, caplog):
    shares = mixing.fit_rates(members_of(spark, 90, 10, 0), {"clean": 0.5, "toxic": 0.25, "poor": 0.25})[1]
    assert shares == pytest.approx({"clean": 2 / 3, "toxic": 1 / 3, "poor": 0.0}, abs=0.01)
    docs = labelled[0].join(labelled[1].where("quality = 1"), "doc_id", "left_semi")
    mixing.mix(docs, labelled[1].where("quality = 1"), "mix")
    assert "poor 0.0% of 3.0%" in caplog.text


# ----------------------------------------------------------------------------- licences


def test_licences(spark):
    mit = next(text for name, text in licences.TEMPLATES if name == "MIT" and len(text) > 500)
    carried = [
        prose(1, 50) + "\nReleased under the MIT License.\n" + prose(2, 50), prose(3, 30) + "\n\n" + mit.replace("  ", "") + "\n\nend",
        "licensed under  CC BY-NC 4.0", prose(4, 100) + " released under a tree", *ODD,
    ]
    found = {(r.doc_id, r.licence) for r in licences.scan_licences(docs_of(spark, carried)).collect()}
    assert found == {(0, "MIT"), (1, "MIT"), (2, "CC-BY-NC-4.0")}


def test_licences_inside_paragraphs_and_across_them():
    """Texts with their usual blank lines inside a long document, and notices inside a sentence."""
    known, texts = licences.Templates(), {name: text for name, text in licences.TEMPLATES if 500 < len(text) < 2000}
    mit = texts["MIT"].replace("The above", "\n\nThe above").replace("THE\n        SOFTWARE IS", "\n\nTHE SOFTWARE IS")
    gpl = texts["GPL-3.0"].replace("This program is distributed", "\n\nThis program is distributed").replace("You should", "\n\nYou should")
    assert mit.count("\n\n") == gpl.count("\n\n") == 2
    for name, carried in {"MIT": mit, "GPL-3.0": gpl}.items():
        assert known.search(f"{prose(1, 900)} {carried} {prose(2, 900)}") == {name: 1.0}
        assert known.search(f"{prose(1, 900)}\n\n{carried}\n\n{prose(2, 900)}") == {name: 1.0}
    assert set(known.search(f"{prose(1, 90)}\n\n{mit}\n\n{prose(2, 9)}\n\n{gpl}")) == {"MIT", "GPL-3.0"}
    assert set(known.search("Code in this repository is released under the MIT License.")) == {"MIT"}
    assert not known.search("A report released under the MIT Press imprint.")
    assert set(known.search("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.")) == {"CC-BY-SA-4.0"}


@pytest.mark.parametrize("name", sorted({name for name, _ in licences.TEMPLATES}))
def test_each_licence_is_told_from_its_relatives(name):
    known = licences.Templates()
    for text in [text for own, text in licences.TEMPLATES if own == name]:
        assert set(known.search(f"{prose(1, 50)}\n\n{text}\n\n{prose(2, 50)}")) == {name}


def test_common_licences_are_known():
    full = {name for name, text in licences.TEMPLATES if len(text) > 900}
    assert full >= {
        "AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0", "Unlicense",
    }
    known = licences.Templates()
    assert set(known.search("This library is distributed under the BSD 3-Clause License.")) == {"BSD-3-Clause"}
    assert set(known.search("It is licensed under the GNU Lesser General Public License v3.0, as before.")) == {"LGPL-3.0"}
    assert not known.search("It is licensed under the Apache License, Version 1.1.")


@pytest.mark.parametrize("seed", range(40))
def test_best_passage_matches_brute_force(seed):
    draw = random.Random(seed)
    template = licences.Template("x", " ".join(draw.choices("abcdefgh", k=12)) + draw.choice(["", " {a b}"]), 0.6)
    text = " ".join(draw.choices("abcdefghijk", k=60))
    pairs, own = licences._pairs(text), set(template.pairs.tolist())
    best = 0.0
    for start in range(len(pairs)):
        for end in range(start + 1, len(pairs) + 1):
            inside = set(pairs[start:end].tolist())
            if inside >= set(template.needed.tolist()):
                best = max(best, 2 * len(inside & own) / (len(inside) + len(own)))
    found = template.passages(pairs)
    assert max((dice for dice, _, _ in found), default=0.0) == pytest.approx(best if best >= 0.6 else 0.0)


# ----------------------------------------------------------------------------- pipeline


def test_pipeline_on_a_small_corpus(spark, labelled, tmp_path):
    texts, labels = labelled
    item = prose(5000, 30)
    extra = [(1000, prose(6000, 80)), (1001, prose(6000, 80)), (1002, prose(6001, 40) + " " + item), (1003, None), (1004, "")]
    docs = texts.union(spark.createDataFrame(extra, "doc_id long, text string")).withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.run(spark, str(tmp_path))
    assert kept.columns == ["doc_id", "text", "n_chars", "rate", "copies"]
    ids = {row.doc_id for row in kept.collect()}
    assert 1000 in ids and not ids & {1001, 1002}
    assert len([i for i in range(0, 360, 3) if i in ids]) > 110 and not [i for i in range(1, 360, 3) if i in ids]


def test_stages_with_missing_and_repeated_ids(spark, tmp_path):
    item, text = prose(70, 40), prose(71, 90)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(5, text), (5, text), (None, text), (3, text), (None, prose(72, 90)), (None, prose(73, 50) + " " + item), (8, prose(74, 90))]
    docs = spark.createDataFrame([(i, t, 1, 1.0) for i, t in rows], "doc_id long, text string, copies int, rate double")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.where("doc_id IS NOT NULL").collect()) == [(3, text), (8, rows[6][1])]
    assert kept.where("doc_id IS NULL").count() == 2
    clean = corpus_pipeline.drop_benchmark_copies(spark, docs, str(tmp_path))
    assert clean.count() == 6 and clean.where(F.col("text").contains(item)).count() == 0


def test_stages_without_documents_and_with_clashing_names(spark, labelled, tmp_path):
    spark.createDataFrame([(1, prose(70, 40))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    labelled[1].write.parquet(str(tmp_path / "labels.parquet"))
    docs = docs_of(spark, [prose(75, 60)]).withColumns({"rate": F.lit("x"), "copies": F.lit("y"), "keys_to_drop": F.lit(1)})
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
        assert set(stage(spark, docs, str(tmp_path)).columns) == set(docs.columns)
