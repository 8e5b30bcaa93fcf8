"""The corpus pipeline on small made-up documents with awkward columns."""

from __future__ import annotations

import os
import random
from collections import Counter

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F
from tiktoken.load import load_tiktoken_bpe

from tallyhouse.llm import mixing

WORDS = [f"{a}{b}" for a in "the of and with from their would about".split() for b in
         ("", "re", "ing", "ly", "s")]
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, `a.b` int, "
          "kept string, log_weight int, mix_pass int")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw = random.Random(11)
    texts = [" ".join(draw.choices(WORDS, k=40)) for _ in range(120)]
    texts += [texts[3], texts[3] + " end", None, "", "junk %% " * 50]
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), i, "own", i, i) for i, t in enumerate(texts)]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, 0) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    return str(path)


def test_stages_keep_the_columns_and_their_values(spark, folder):
    docs = before = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        assert docs.columns == before.columns
        assert all((r["a.b"], r.kept, r.log_weight, r.mix_pass) == (r.doc_id, "own", r.doc_id, r.doc_id)
                   for r in docs.collect())
    ids = {r.doc_id for r in docs.collect()}
    # Junk is rejected; of the texts that are or became empty, one stays.
    assert {3, 5, 80, 119} <= ids and ids & {120, 121, 122, 123, 124} <= {120, 121}


def test_the_pipeline_returns_the_tokens_of_its_texts(spark, folder):
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    pieces = {rank: piece for piece, rank in load_tiktoken_bpe(path).items()}
    ids = np.frombuffer(found[7].ids, "<u4")
    assert b"".join(pieces[i] for i in ids.tolist()).decode() == texts[7]
    assert found[7].n_tokens == len(ids)


def test_the_pipeline_on_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_every_stretch_of_a_mix_meets_the_weights(spark):
    rows = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.lit("a few words").alias("text"),
        F.when(F.col("id") < 24_000, "large").when(F.col("id") < 36_000, "mid").otherwise("small")
        .alias("source"))
    mixed = mixing.in_order(mixing.mix_sources(rows, max_passes=1.5))
    sources = [r.source for r in mixed.select("source", "mix_position").collect()]
    positions = [r.mix_position for r in mixed.select("mix_position").collect()]
    assert positions == sorted(positions) and 0 <= positions[0] and positions[-1] < 1
    whole, size = Counter(sources), len(sources) // 100
    for start in range(0, len(sources) - size, size):
        part = Counter(sources[start:start + size])
        # Four standard deviations of a random draw of this size.
        assert all(abs(part[s] / size - n / len(sources)) < 4 * (0.25 / size) ** 0.5
                   for s, n in whole.items())
