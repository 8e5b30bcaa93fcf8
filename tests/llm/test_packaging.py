"""Manifest, fill-in-the-middle and sharding against brute-force versions on small rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import fill_in_middle, manifest, queries, sharding

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string"


def rows():
    draw = random.Random(8)
    odd = [None, "", " ", "A", "ab<M>c", "<", "don't STOP", "ÄÖ z日本語😀😀 Q", "\n\r\n\x00x", "z" * 9000,
           "<P", "S><S", ">" * 5, "One two\tthree, four"]
    texts = odd + ["".join(draw.choices("aB é<P>S日", k=draw.randrange(60))) for _ in range(250)]
    texts += ["Copied text, copied text. " * 9] * 120
    langs = ["en"] * 5 + ["de", None, "", "zz", "日"]
    return [(i * 7 % len(texts), None if i % 9 == 0 else f"s{i % 3}",
             "lone" if i == 5 else langs[draw.randrange(10)], None if i % 11 == 0 else len(t or ""),
             t, "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(rows(), SCHEMA).repartition(5).write.parquet(f"{path}/documents.parquet")
    return str(path)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[tuple[str, list]]) -> str:
    """The top digest; adds every node's siblings to the paths of the leaves below it."""
    while len(nodes) > 1:
        above = []
        for start in range(0, len(nodes), 8):
            run = nodes[start:start + 8]
            for place, (_, paths) in enumerate(run):
                for path in paths:
                    path.append(("".join(d for d, _ in run[:place]),
                                 "".join(d for d, _ in run[place + 1:])))
            above.append((sha("".join(d for d, _ in run)), sum((paths for _, paths in run), [])))
        nodes = above
    return nodes[0][0]


def test_manifest_matches_brute_force(spark, folder):
    table, parts, paths, subroots = sorted(rows()), {}, {}, {}
    for doc_id, source, lang, n_chars, text, _ in table:
        paths[doc_id] = []
        parts.setdefault(lang, []).append((leaf(doc_id, source, lang, n_chars, text),
                                           [paths[doc_id]]))
    order = sorted(parts, key=lambda lang: (lang is not None, (lang or "").encode()))
    for lang in order:
        subroots[lang] = climb(parts[lang])
    root = climb([(subroots[lang], [p for _, ps in parts[lang] for p in ps]) for lang in order])
    want = set()
    for doc_id, source, lang, n_chars, text, _ in table:
        shown = text
        if text is not None and zlib.crc32(str(doc_id).encode()) % 3 == 0:
            shown = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        digest = leaf(doc_id, source, lang, n_chars, shown)
        for left, right in paths[doc_id]:
            digest = sha(left + digest + right)
        want.add((doc_id, leaf(doc_id, source, lang, n_chars, text), subroots[lang], root,
                  sha("".join(a + b for a, b in paths[doc_id])), digest, digest == root))
    got = queries.row_proofs(spark, folder).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert 0 < sum(not r.verified for r in got) < len(got)


def test_manifest_of_none_one_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, "a.b")], "doc_id int, `x.y` string")

    def found(table):
        return manifest.dataset_manifest(table, ["doc_id", "x.y"], part_col="`x.y`").collect()

    assert found(docs.limit(0)) == []
    only = found(docs.filter("doc_id is null"))[0]
    assert only.leaf == only.subroot == only.root == leaf(None, "a.b") and only.steps == []
    assert len(found(docs)) == 3 and len({r.root for r in found(docs)}) == 1


def infilled(doc_id: int, text: str | None) -> tuple:
    text, digest = text or "", sha(f"1:{doc_id}")
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    n = len(tokens)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    spm = h4 % 100 < 20
    output = (f"<S>{suffix}<P>{prefix}<M>{middle}" if spm
              else f"<P>{prefix}<S>{suffix}<M>{middle}")
    return doc_id, n, "spm" if spm else "psm", len(prefix), len(middle), output


def test_fill_in_middle_matches_brute_force(spark, folder):
    want = {infilled(r[0], r[4]) for r in rows()}
    docs = spark.createDataFrame(rows(), SCHEMA)
    assert {tuple(r) for r in fill_in_middle.fill_in_middle(docs).collect()} == want
    assert {w[2] for w in want} == {"plain", "spm", "psm"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0
    texts = {r[0]: sha(r[4] or "") for r in rows()}
    digests = {w[0]: sha(w[5]) for w in want}
    for r in queries.infilled_texts(spark, folder).collect():
        assert (r.restored_sha256, r.output_sha256) == (texts[r.doc_id], digests[r.doc_id])


def test_wavelet_matrix_counts_symbols():
    symbols = np.random.default_rng(1).integers(0, 4, 1000).astype(np.uint8)
    matrix, at = fill_in_middle.WaveletMatrix(symbols), np.array([0, 1, 63, 64, 65, 500, 1000])
    for symbol in range(4):
        assert matrix.rank(symbol, at).tolist() == [(symbols[:p] == symbol).sum() for p in at]


def test_shards_are_even_and_gapless(spark, folder):
    found = queries.document_shards(spark, folder).collect()
    texts = {r[0]: (r[4] or "").encode() for r in rows()}
    assert {r.doc_id: (r["size"], r.text_crc32) for r in found} == {
        i: (len(t) + 1, zlib.crc32(t)) for i, t in texts.items()} and len(found) == len(texts)
    largest, even = max(r["size"] for r in found), sum(r["size"] for r in found) / 16
    for shard in range(16):
        inside = [r for r in found if r.shard == shard]
        assert sorted(r.slot for r in inside) == list(range(len(inside)))
        assert abs(sum(r["size"] for r in inside) - even) <= largest
    assert {r.shard for r in found} <= set(range(16))


def test_a_text_with_most_rows_is_spread_over_shards(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "copy")
                                    .otherwise(F.col("id").cast("string")).alias("text"))
    counts = sharding.assign_shards(docs, 6).groupBy("shard").agg(F.sum("size").alias("n")).collect()
    assert len(counts) == 6 and max(r.n for r in counts) - min(r.n for r in counts) <= 10
    same = sharding.assign_shards(docs.withColumn("doc_id", F.lit(1)), 6)
    assert same.count() == 3000
    assert sharding.assign_shards(docs.limit(0)).count() == 0
    assert sharding.assign_shards(docs.limit(2)).count() == 2
