"""A corpus made ready for training, stage by stage.

Each stage takes the documents that the one before kept and returns those it keeps, with the same
columns; the last returns token ids, in the order of the mix within each file. Stages are written as Parquet and read again, so a lost
executor never sets the run back by more than a stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import byte_bpe, line_dedup, mixing, quality, queries, simhash
from tallyhouse.llm.batches import columns_of
from tallyhouse.session import new_workspace


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    ratio = queries.quality_ratio(spark, docs, sf_dir)
    names = "__log_weight", "__kept"
    return quality.sampled(docs, ratio, names=names).filter(names[1]).select(*columns_of(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that repeat an earlier line."""
    cleaned = line_dedup.without_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies."""
    groups = simhash.near_duplicates(docs, shingle_words=3, max_bits=2)
    dropped = groups.filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*columns_of(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in proportion to their sources' weights; those of small sources can repeat. They
    are written in the order of the mix, so every file is a stretch of it."""
    names = "__pass", "__position"
    mixed = mixing.mix_sources(docs, max_passes=1.5, names=names)
    return mixing.in_order(mixed, names[1]).select(*columns_of(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode_documents(docs, rank_file).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_copies),
    ("source mixing", mix),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
