"""Quality classifier by importance resampling over hashed n-grams.

Two generative models are fitted: one on target documents, known to be good, one on all raw
documents. The log ratio of their probabilities is a document's importance weight. Adding Gumbel
noise to the log weights and keeping the highest sums draws documents without replacement in
proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import columns_of, map_batches, slices, stored, word_hashes
from tallyhouse.llm.language import log_probabilities, ngram_windows
from tallyhouse.operators.loads import materialize

BUCKETS = 1 << 15
ORDERS = (2, 3)
# Steps per unit of the sampling keys when they are ranked.
KEY_STEPS = 1 << 16


def features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashed n-grams of a text column as ``buckets, rows, starts``.

    Character pairs and triples fill the first ``BUCKETS`` buckets. Word pairs fill two more: one
    for a word that repeats the word before it, one for all others.
    """
    yield from ngram_windows(column.to_pylist(), ORDERS, BUCKETS)
    words, bounds, _ = word_hashes(column, lower=False)
    rows = np.repeat(np.arange(len(column)), np.diff(bounds))
    pair = rows[1:] == rows[:-1]
    found, owner = BUCKETS + (words[1:] != words[:-1])[pair], rows[1:][pair]
    if len(owner):
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        yield found, owner[starts], starts


def fit_ratio(docs: DataFrame, good: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              max_good: int = 50_000) -> np.ndarray:
    """Log ratio of each bucket's probability in good documents to that in all documents.

    ``good`` lists ids of good documents in its first column; at most ``max_good`` of them, in a
    fixed random order, form the target. The raw model counts every document. Copies of one text
    share a weight of one in both models, so a text does not look common for being repeated; it
    is good if any copy is. Without any good document all ratios are 0.
    """
    ids = good.select(F.col(good.columns[0]).alias("good_id")).dropna().distinct()
    target = ids.orderBy(F.xxhash64("good_id"), "good_id").limit(max_good)
    rows = docs.select(F.col(id_col).alias("good_id"), F.col(text_col).alias("text")).join(
        F.broadcast(target.withColumn("good", F.lit(True))), "good_id", "left").select(
        F.coalesce("good", F.lit(False)).alias("good"),
        F.coalesce("text", F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    # As a stored table its size is known: a small one is sent to the tasks, and texts stay in place.
    copied = stored(rows.groupBy("hash").agg(F.count("*").alias("n"), F.max("good").alias("any_good"))
                    .filter("n > 1"))
    rows = rows.join(copied, "hash", "left").select(
        F.coalesce("any_good", "good").alias("good"), "text",
        (1 / F.coalesce("n", F.lit(1))).alias("weight"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS + 2))
        for batch in slices(batches, "text"):
            good_rows = batch.column(0).to_numpy(zero_copy_only=False)
            weights = batch.column(2).to_numpy()
            for number, chosen in enumerate((~good_rows, good_rows)):
                for found, owners, starts in features(batch.column(1).filter(pa.array(chosen))):
                    each = np.repeat(weights[chosen][owners], np.diff(starts, append=len(found)))
                    counts[number] += np.bincount(found, each, BUCKETS + 2)
        used = np.flatnonzero(counts.sum(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), pa.array(counts[1, used]),
             pa.array(counts[:, used].sum(axis=0))], ["bucket", "target", "raw"])

    found = (map_batches(rows, run, "bucket int, target double, raw double").groupBy("bucket")
             .agg(F.sum("target").alias("target"), F.sum("raw").alias("raw")).toPandas())
    counts = np.zeros((2, BUCKETS + 2))
    counts[:, found["bucket"]] = found[["target", "raw"]].to_numpy().T
    if not counts[0].any():
        return np.zeros(BUCKETS + 2)
    # Characters and words are two models, each with probabilities that add up to 1.
    logs = np.hstack([log_probabilities(counts[:, :BUCKETS]),
                      log_probabilities(counts[:, BUCKETS:])])
    return logs[0] - logs[1]


def with_log_weight(docs: DataFrame, ratio: np.ndarray, text_col: str = "text",
                    name: str = "log_weight") -> DataFrame:
    """``docs`` with each text's log importance weight per n-gram.

    The mean over n-grams is used, as a sum would favour long texts. Character and word n-grams
    each give a mean, and the two are added. A null or empty text has weight 0. A column of ``docs``
    with the new column's ``name`` is replaced.
    """
    docs = docs.select(*columns_of(docs, without=[name]))
    table = docs.sparkSession.sparkContext.broadcast(ratio)
    names = [*docs.columns, name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "__text"):
            sums, sizes = np.zeros((2, batch.num_rows)), np.zeros((2, batch.num_rows))
            for found, owners, starts in features(batch.column(batch.num_columns - 1)):
                kind = int(found[0] >= BUCKETS)
                sums[kind, owners] += np.add.reduceat(table.value[found], starts)
                sizes[kind, owners] += np.diff(starts, append=len(found))
            weights = (sums / np.maximum(sizes, 1)).sum(axis=0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(weights)], names)

    rows = docs.withColumn("__text", F.coalesce(F.col(text_col), F.lit("")))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return map_batches(rows, run, f"{schema}, `{name}` double")


def sampled(docs: DataFrame, ratio: np.ndarray, id_col: str = "doc_id", text_col: str = "text",
            min_log_weight: float = -0.5, sharpness: float = 100.0, seed: int = 0,
            names: tuple[str, str] = ("log_weight", "kept")) -> DataFrame:
    """``docs`` with ``log_weight`` and ``kept``, drawn by Gumbel top-k.

    k is the number of documents whose log weight per n-gram is at least ``min_log_weight``.
    Each document's key is ``sharpness`` times its log weight plus Gumbel noise made from its id;
    the k highest keys are kept, together with any that tie with the last of them. Texts near
    the border can trade places, texts far from it cannot. ``names`` are those of the two new columns,
    which replace any that the table has; its other columns pass through unchanged.
    """
    weighted = with_log_weight(docs, ratio, text_col, names[0])
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) + 0.5) / 2.0 ** 53
    key = F.round((F.lit(sharpness) * F.col(names[0]) - F.log(-F.log(uniform)))
                  * KEY_STEPS).cast("long")
    keys = materialize(weighted.select(
        key.alias("key"), (F.col(names[0]) >= min_log_weight).alias("good")))
    cut = nth_highest(keys, "key", keys.filter("good").count())
    return weighted.withColumn(names[1], key >= (F.lit(cut) if cut is not None else F.lit(2**62)))


def nth_highest(rows: DataFrame, column: str, n: int) -> int | None:
    """The exact n-th highest value of a column of longs within +-2**35; None for n = 0.

    Each pass counts the rows per value of the next 12 bits, so no pass sends more than 4,096
    counts to the driver and nothing is sorted.
    """
    if n < 1:
        return None
    value, prefix = F.col(column) + F.lit(1 << 35), 0
    for shift in (24, 12, 0):
        digit = F.shiftright(value, shift)
        inside = rows.filter(F.shiftright(value, shift + 12) == prefix)
        for row in inside.groupBy(digit.alias("digit")).count().orderBy(F.desc("digit")).collect():
            if n <= row["count"]:
                prefix = row["digit"]
                break
            n -= row["count"]
    return prefix - (1 << 35)
