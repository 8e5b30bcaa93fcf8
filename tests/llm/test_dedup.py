"""Exact, near and line duplicates against brute-force versions on small rows."""

from __future__ import annotations

import hashlib
import os
import re
import time

import numpy as np
import pytest
import xxhash

from tallyhouse.llm import exact_dedup, line_dedup, simhash
from tallyhouse.session import shared_root

SCHEMA = "doc_id long, text string, digest string, line string"
LONG = " ".join(f"word{i % 97}x{i % 89}" for i in range(3000))
SENTENCE = "the quick brown fox jumps over the lazy dog near the old river bank this morning"


def rows():
    texts = [None, "", " \t\n", "a b c", "a  b\nc", "A b c", "one", LONG, LONG + " end",
             SENTENCE, SENTENCE + "\n" + SENTENCE.upper(), SENTENCE + " again", "x\n\nx\ny", "x",
             " ".join(["same"] * 50), "déjà vu é", "déjà vu é"]
    return [(i * 3 % 17, t, "other", None) for i, t in enumerate(texts)] + [(None, "x", None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


def test_exact_duplicates_match_brute_force(docs):
    groups = {}
    for doc_id, text, *_ in rows():
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", text or ""), []).append((doc_id, text or ""))
    want = set()
    for plain, members in groups.items():
        best = min(members, key=lambda m: (-len(m[1]), m[0] is None, m[0] or 0))
        digest = hashlib.sha256(plain.encode()).hexdigest()
        want |= {(i, best[0], len(members), (i, len(t)) == (best[0], len(best[1])), digest)
                 for i, t in members}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs, fan_in=2).collect()} == want


def test_exact_duplicates_of_an_empty_table(docs):
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def brute_fingerprint(text: str) -> int:
    words = re.findall(rb"[^\x20\x09-\x0d]+", re.sub(
        rb"[A-Z]", lambda m: m[0].lower(), text.encode()))
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def reachable(prints: dict, max_bits: int) -> dict:
    groups = {key: {key} for key in prints}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= max_bits and groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for key in groups[a]:
                    groups[key] = groups[a]
    return {key: min(group) for key, group in groups.items()}


def test_near_duplicates_match_brute_force(docs):
    want = {i: brute_fingerprint(t or "") for i, t, *_ in rows() if i is not None}
    labels = reachable(want, 2)
    found = simhash.near_duplicates(docs).filter("doc_id is not null").collect()
    assert {r.doc_id: (r.bits % 2 ** 64, r.component_id) for r in found} == {
        i: (want[i], labels[i]) for i in want}


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_fingerprint_links_reach_all_close_pairs(spark, max_bits):
    base = [0, 2 ** 63, 0x0123456789ABCDEF]
    values = {b ^ sum(1 << i for i in flips) for b in base
              for flips in [(), (0,), (0, 63), (5, 17, 40), (5, 17), (1, 2, 3, 4), (13, 26)]}
    signed = [v - 2 ** 64 if v >= 2 ** 63 else v for v in values]
    distinct = spark.createDataFrame([(v,) for v in signed], "bits long")
    links = simhash.link_fingerprints(simhash.chain_candidates(distinct, max_bits), max_bits)
    found = {r.node: r.label for r in simhash.connected_components(links).collect()}
    want = reachable({s: s % 2 ** 64 for s in signed}, max_bits)
    assert {s: found.get(s, s) for s in signed} == want


def brute_repeated(pairs, min_jaccard=0.8):
    seen, gone = [], set()
    order = sorted(pairs, key=lambda p: (p[0] is None, p[0] or 0))
    for doc_id, text, *_ in order:
        for number, line in enumerate((text or "").split("\n")):
            words = line.lower().split()
            if not words:
                continue
            own = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}
            if any(len(own & s) >= min_jaccard * len(own | s) - 1e-9 for s in seen):
                gone.add((doc_id, number))
            seen.append(own)
    return gone


def test_repeated_lines_match_brute_force(docs):
    found = line_dedup.repeated_lines(docs)
    assert {(r.doc_id, r.line_no) for r in found.collect()} == brute_repeated(rows())


def test_variants_of_one_line_each_find_an_earlier_match(spark):
    words = [f"w{i}" for i in range(70)]
    made = [(i, " ".join(words[:i] + [f"new{i}"] + words[i + 1:])) for i in range(60)]
    made += [(100, " ".join(words)), (101, " ".join(words)), (102, " ".join(words[:60]))]
    found = line_dedup.repeated_lines(spark.createDataFrame(made, "doc_id long, text string"))
    assert {(r.doc_id, r.line_no) for r in found.collect()} == brute_repeated(made)


def test_listing_tokens_in_several_passes_finds_the_same_lines(docs, monkeypatch):
    monkeypatch.setattr(line_dedup, "FILTER_VALUES", 300)
    found = line_dedup.repeated_lines(docs)
    assert {(r.doc_id, r.line_no) for r in found.collect()} == brute_repeated(rows())


def test_repeated_lines_keep_no_working_tables(spark, docs):
    def files():
        return {folder for folder, _, names in os.walk(shared_root(spark).removeprefix("file:"))
                if any(n.startswith("part-") for n in names)}

    before = files()
    found = line_dedup.repeated_lines(docs)
    assert len(files() - before) == 1 and found.count()


def test_repeated_lines_keep_no_shuffle_files(spark, docs):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def files():
        found = disk.getAllFiles()
        names = (found.apply(i).getName() for i in range(found.size()))
        return {name for name in names if name.startswith("shuffle_")}

    before = files()
    line_dedup.repeated_lines(docs)
    # Spark removes the files in the background.
    for _ in range(50):
        if not (left := files() - before):
            break
        time.sleep(0.1)
    assert not left
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    assert spark.conf.get(setting) == "false"


def test_bit_filters_grow_with_their_values(spark):
    values = spark.range(0, 40_000).selectExpr("xxhash64(id) AS value")
    found = line_dedup._bit_filter(values, 40_000)
    members = values.toPandas()["value"].to_numpy()
    others = spark.range(40_000, 80_000).selectExpr("xxhash64(id)").toPandas().to_numpy().ravel()
    assert len(found) < 100_000 and line_dedup._has_bits(found, members).all()
    assert line_dedup._has_bits(found, others).mean() < 0.03


def test_sketches_never_differ_more_than_their_sets():
    sets = [set(range(i, i + 5 * i + 1, 1 + i % 3)) for i in range(40)]
    bounds = np.cumsum([0, *map(len, sets)])
    found = line_dedup.sketches(np.array([t for s in sets for t in s], np.uint64), bounds)
    bits = [int(v) % 2 ** 64 for v in found]
    assert all((x ^ y).bit_count() <= len(a ^ b) for x, a in zip(bits, sets) for y, b in zip(bits, sets))


def test_removing_repeated_lines_keeps_documents_and_columns(docs):
    out = line_dedup.without_repeated_lines(docs)
    assert out.columns == docs.columns and out.count() == docs.count()
    gone = brute_repeated(rows())
    want = {i: None if t is None else "\n".join(
        line for n, line in enumerate(t.split("\n")) if (i, n) not in gone) for i, t, *_ in rows()}
    assert {r.doc_id: r.text for r in out.collect()} == want
