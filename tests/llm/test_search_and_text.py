"""Vector search, tokenizing, licences and mixing on small rows."""

from __future__ import annotations

import os
import random
import re
import textwrap

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tallyhouse.llm import byte_bpe, licences, mixing, top_k


def test_top_k_matches_brute_force(spark):
    draw = random.Random(2)
    made = [(i, [draw.randrange(-64, 64) for _ in range(6)]) for i in range(300)]
    made += [(300 + i, [9, 9, 9, 9, 9, 9]) for i in range(80)]
    odd = [(500, None), (501, [1, None, 1, 1, 1, 1]), (502, []), (None, [1] * 6), (503, [1, 2])]
    vectors = spark.createDataFrame(made + odd, "vec_id long, vector array<int>")
    found = top_k.top_k(vectors, F.col("vec_id") % 20 == 0, 7, pivots=4, block=64).collect()
    want = set()
    for q, v in made:
        if q % 20 == 0:
            best = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in made if i != q)[:7]
            want |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    assert {tuple(r) for r in found} == want


def test_top_k_with_few_or_no_vectors(spark):
    two = spark.createDataFrame([(0, [1, 2]), (1, [3, 4])], "vec_id long, vector array<int>")
    assert [tuple(r) for r in top_k.top_k(two, F.col("vec_id") == 0, 5).collect()] == [(0, 1, 1, 11)]
    assert top_k.top_k(two.limit(0), F.lit(True), 5).count() == 0
    assert top_k.top_k(two, F.lit(False), 5).count() == 0


def test_top_k_with_one_large_and_one_tiny_group_of_queries(spark):
    # Every distinct vector is a pivot: 40 queries share one group, the last is alone in its own.
    made = [(i, [1, 1]) for i in range(40)] + [(40, [-9, 2])]
    vectors = spark.createDataFrame(made, "vec_id long, vector array<int>")
    found = top_k.top_k(vectors, F.lit(True), 2, pivots=41, block=8).collect()
    want = {(40, 1, 0, -7), (40, 2, 1, -7), (0, 1, 1, 2), (0, 2, 2, 2), (1, 1, 0, 2), (1, 2, 2, 2)}
    want |= {(q, rank + 1, rank, 2) for q in range(2, 40) for rank in range(2)}
    assert {tuple(r) for r in found} == want


def test_groups_that_need_the_same_vectors_are_served_together():
    needed = np.array([[1, 1, 1, 0], [0, 0, 0, 1], [1, 1, 1, 0], [1, 1, 1, 1]], bool)
    counts = np.array([5, 5, 9, 1])
    assert top_k.serve_together(needed, counts, np.array([90, 90, 90, 2])).tolist() == [0, 1, 0, 0]


def test_far_clusters_are_searched_apart(spark):
    # Four clusters that point in opposite directions, so that each query's best lie in its own.
    draw = random.Random(9)
    made = [(i, [draw.randrange(-3, 4) + 1000 * a for a in ((1, 0), (-1, 0), (0, 1), (0, -1))[i % 4]])
            for i in range(400)]
    vectors = spark.createDataFrame(made, "vec_id long, vector array<int>")
    found = top_k.top_k(vectors, F.col("vec_id") < 40, 3, pivots=40, block=64).collect()
    want = set()
    for q, v in made[:40]:
        best = sorted((-v[0] * w[0] - v[1] * w[1], i) for i, w in made if i != q)[:3]
        want |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    assert {tuple(r) for r in found} == want


TEXTS = [None, "", " ", "Hello, world's  end\n\n  x", "ÄÖÜ 日本語 😀😀 ٣٤", "a\x1cb \x85   q",
         "\x00\x01", "z" * 20_000, " " * 5_000, "don't\r\n\tstop 123abc!!", "don't"]


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_token_ids_match_the_reference_encoder_and_decode_to_the_text(spark, rank_file):
    tokens = byte_bpe.load_ranks(rank_file)
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks={t: i for i, t in enumerate(tokens)})
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for r in byte_bpe.encode_documents(docs, rank_file).collect():
        text = TEXTS[r.doc_id] or ""
        ids = [int.from_bytes(r.ids[i:i + 4], "little") for i in range(0, len(r.ids), 4)]
        assert ids == known.encode_ordinary(text) and bytes(r.decoded) == text.encode()


def test_licence_notices_and_texts_are_found(spark):
    texts = ["Intro line\nReleased under the MIT license\nmore text here",
             "LICENSED under CC-BY-NC 4.0", licences.TEXTS["MIT"].replace(" merge,", "\nmerge,"),
             "the licence of this house is unknown", None, "", "license", "all rights reserved"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.line_no, r.licence) for r in licences.scan_licences(docs).collect()}
    assert found == {(0, 1, "MIT"), (1, 0, "CC-BY-NC-4.0"), (2, -1, "MIT"),
                     (7, 0, "All-Rights-Reserved")}


def test_licences_are_found_across_lines_and_beside_other_words(spark):
    wrapped = "\n".join(textwrap.wrap(licences.TEXTS["MIT"], 78))
    texts = ["A story of a house.\n" * 50 + wrapped + "\nThe story goes on here." * 50,
             "Copyright (c) 2021 Foo. Released under the MIT License.",
             "Made by Foo and others, released under\nthe ISC License",
             "All rights reserved.\nAll rights reserved."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.line_no, r.licence) for r in licences.scan_licences(docs).collect()}
    assert found >= {(0, 50, "MIT"), (1, 0, "MIT"), (3, 0, "All-Rights-Reserved"),
                     (3, 1, "All-Rights-Reserved")}
    assert "ISC" in {licence for doc_id, _, licence in found if doc_id == 2}


def test_whole_licence_texts_headers_and_other_phrasings_are_found(spark):
    mit = dict(licences.LONG_TEXTS)["MIT"]
    wrapped = "\n".join(textwrap.wrap(mit, 78))
    texts = [f"MIT License\n\nCopyright (c) 2021 Foo\n\n{wrapped}\n",
             "A story of a house.\n" * 50 + wrapped + "\nThe story goes on here." * 50,
             "Copyright (c) 2021 Foo. Released under the MIT License.",
             "Distributed under the MIT License", "Made by Foo and released\nunder the ISC\nLicense",
             "All rights reserved.\nAll rights reserved.",
             "\n".join(" * " + line for line in textwrap.wrap(dict(licences.LONG_TEXTS)["GPL-3.0"], 60)),
             "Copyright Foo\n" + "\n".join(textwrap.wrap(dict(licences.LONG_TEXTS)["BSD-3-Clause"], 70))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((r.doc_id, r.line_no, r.licence) for r in licences.scan_licences(docs).collect())
    assert found == [(0, -1, "MIT"), (1, 50, "MIT"), (2, 0, "MIT"), (3, 0, "MIT"), (4, 0, "ISC"),
                     (5, 0, "All-Rights-Reserved"), (5, 1, "All-Rights-Reserved"),
                     (6, -1, "GPL-3.0"), (7, -1, "BSD-3-Clause")]


def test_every_template_finds_itself_despite_the_word_filter(spark):
    templates = licences.default_templates()
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(templates)],
                                 "doc_id long, text string")
    found = {r.doc_id: r.dice for r in licences.scan_licences(docs).collect()}
    assert found == {i: 1.0 for i in range(len(templates))}


def test_licences_are_not_taken_for_other_licences_or_versions(spark):
    header = licences.GNU_HEADER.replace("program is free software:", "library is free software;")
    texts = {header.format("Lesser General Public License", "2.1"): "LGPL-2.1",
             header.format("General Public License", 1): "GPL-1.0",
             header.format("General Public License", 7): None,
             "Licensed under the Apache License, Version 1.1": "Apache-1.1",
             "Licensed under the Apache License, Version 5.1": None,
             "This work is licensed under the Mozilla Public License, version 1.0": None,
             "This work is licensed under the Artistic License": None,
             "SPDX-License-Identifier: Zlib": None,
             "This work is licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.licence for r in licences.scan_licences(docs).collect()}
    assert [found.get(i) for i in range(len(texts))] == list(texts.values())


def pairs_of(text: str) -> list[tuple[str, str]]:
    found = re.findall(r"[^\W_]+", text.lower())
    return list(zip(found, found[1:]))


def best_spans(text: str, templates: list[tuple[str, str]]) -> dict[str, float]:
    """Each licence's highest Dice coefficient with any run of words, where its telling words stand."""
    own, best = pairs_of(text), {}
    for licence, template in templates:
        known, telling = set(pairs_of(template)), licences.telling_pair(licence, template)
        for first in range(len(own)):
            for end in range(first + 1, len(own) + 1):
                span = set(own[first:end])
                if telling is None or telling in span:
                    dice = 2 * len(span & known) / (len(span) + len(known))
                    best[licence] = max(best.get(licence, 0), dice)
    return best


def test_licence_matches_agree_with_all_runs_of_words(spark):
    draw = random.Random(4)
    templates = [t for t in licences.default_templates() if len(t[1].split()) < 14]
    texts = []
    for _ in range(40):
        words = draw.choice(templates)[1].split()
        for _ in range(draw.randrange(4)):
            words[draw.randrange(len(words))] = draw.choice(["house", "2", "the", "River"])
        texts.append(" ".join(["Once", "upon"] + words + ["and", "so", "on"]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in licences.scan_licences(docs, templates).collect()}
    for i, text in enumerate(texts):
        best = best_spans(text, templates)
        top = max(best.values(), default=0)
        assert (i in found) == (top >= 0.8 - 1e-9), text
        assert i not in found or best[found[i].licence] >= 0.8 - 1e-9


def test_mix_meets_the_weights_and_keeps_every_document(spark):
    made = [(i, "w " * 9, "big" if i < 900 else "mid" if i < 1200 else None) for i in range(1300)]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string")
    out = mixing.mix_sources(docs, max_passes=3.0)
    assert out.select("doc_id").distinct().count() == 1300
    rows = {r.source: r["count"] for r in out.groupBy("source").count().collect()}
    assert rows["big"] == 900 and abs(rows[None] - 300) <= 10
    # The middle source's passes follow from the exponent that gives the smallest one three.
    passes = 3 ** (1 - mixing.math.log(3) / mixing.math.log(9))
    assert abs(rows["mid"] - 300 * passes) <= 10
    assert out.agg(F.min("mix_position"), F.max("mix_position")).first()[1] < 1


def test_mix_of_an_empty_table_and_entropy_target(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_sources(docs).count() == 0
    shares = spark.createDataFrame([(0.7,), (0.2,), (0.1,)], "share double")
    exponent = mixing.find_exponent(shares, target_entropy=0.9)
    total, weighted = mixing._sums(shares, [exponent])[0]
    assert abs(mixing.math.log(total) - exponent * weighted / total - 0.9) < 1e-6
