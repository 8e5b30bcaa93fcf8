"""The corpus operators applied to the tables of one folder, with production parameters."""

from __future__ import annotations

import os
import string

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    byte_bpe,
    exact_dedup,
    fill_in_middle,
    hmm,
    language,
    licences,
    line_dedup,
    manifest,
    mixing,
    quality,
    sharding,
    simhash,
    top_k,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The document kept for every group of documents with equal text."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near copies."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3,
                                    max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                        "component_id")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their token ids and of the decoded text."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    found = byte_bpe.encode_documents(_table(spark, folder, "documents"), rank_file)
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from about two thirds of them."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.train_languages(docs.filter(~held_out))
    return language.predict_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_ratio(spark: SparkSession, docs: DataFrame, folder: str) -> np.ndarray:
    """The quality model, its target being the documents labelled good and not toxic."""
    good = _table(spark, folder, "labels").filter("quality = 1 and toxic = 0").select("doc_id")
    return quality.fit_ratio(docs, good)


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's importance weight and whether it is kept."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return quality.sampled(docs, quality_ratio(spark, docs, folder)).drop("text")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The order in which documents are read so that no source is overly dominant.

    The largest source is read once and smaller ones up to one and a half times.
    """
    docs = _table(spark, folder, "documents")
    return mixing.mix_sources(docs, max_passes=1.5).select(
        "doc_id", "source", "mix_pass", "mix_position")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice or licence text found in the documents."""
    return licences.scan_licences(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors most similar to every twentieth one, on embeddings in steps of 1/64."""
    vectors = _table(spark, folder, "embeddings")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    vectors = vectors.select("vec_id", F.when(usable, steps).alias("vector"))
    return top_k.top_k(vectors, F.col("vec_id") % 20 == 0, k=20)


def scored_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability, learned from about four fifths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    found = hmm.score_texts(_table(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known",
                        "train_tokens", "base_score", "score")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the documents that repeats an earlier one, exactly or nearly."""
    return line_dedup.repeated_lines(_table(spark, folder, "documents")).select(
        "doc_id", "line_no")


def row_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the manifest of the table, and whether its text still fits.

    The check is shown a text in lower case for about a third of the documents, as if it had been
    changed after the manifest was made.
    """
    docs = _table(spark, folder, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    shown = manifest.row_digest(*map(F.col, columns[:-1]), F.when(changed, lowered)
                                .otherwise(F.col("text")))
    found = manifest.dataset_manifest(docs, columns, carry={"shown": shown})
    return found.select(
        "doc_id", "leaf", "subroot", "root", manifest.sibling_digest(F.col("steps"))
        .alias("proof_sha256"), manifest.folded(F.col("shown"), F.col("steps"))
        .alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def infilled_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is reordered for fill-in-the-middle training, with digests of the new
    text and of the text restored from it."""
    found = fill_in_middle.fill_in_middle(_table(spark, folder, "documents"))
    text = fill_in_middle.restored(F.col("output"), F.col("form"))
    return found.select("doc_id", F.col("n_tokens").alias("n"), "form", "prefix_chars",
                        "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(text, 256).alias("restored_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of 16 shards of nearly equal size in bytes."""
    found = sharding.assign_shards(_table(spark, folder, "documents"), shards=16)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                        "slot", F.lit(None).cast("int").alias("grown_shard"))
