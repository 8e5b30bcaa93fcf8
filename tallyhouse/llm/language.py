"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_batches, mix, slices

BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
# Characters whose n-grams are hashed at once.
SPAN = 1 << 18


def ngram_windows(texts: list[str], orders: tuple[int, ...] = ORDERS, buckets: int = BUCKETS,
                  ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hash every character n-gram of the texts, window by window.

    Yields the n-grams' buckets, the numbers of the texts they belong to, and where each of
    these texts starts among the buckets.
    """
    lengths = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(lengths)
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32)
    for at in range(0, len(codes), SPAN):
        piece = codes[at:at + SPAN + max(orders) - 1].astype(np.uint64)
        last = min(at + SPAN, len(codes))
        rows = np.repeat(np.arange(len(texts)), np.diff(np.clip(ends, at, last), prepend=at))
        room = ends[rows] - np.arange(at, last)
        value = np.zeros(last - at, np.uint64)
        for order in range(1, max(orders) + 1):
            value = value[:len(piece) - order + 1]
            value = value * np.uint64(0x100000001B3) + piece[order - 1:order - 1 + len(value)]
            if order not in orders:
                continue
            whole = room[:len(value)] >= order
            found = mix(value[whole] + np.uint64(order)) % np.uint64(buckets)
            owner = rows[:len(value)][whole]
            if len(owner):
                starts = np.flatnonzero(np.diff(owner, prepend=-1))
                yield found.astype(np.int64), owner[starts], starts


def ngram_counts(docs: DataFrame, group: Column, text: Column, orders: tuple[int, ...] = ORDERS,
                 buckets: int = BUCKETS) -> DataFrame:
    """How often each bucket's n-grams occur in the texts of each group: ``name, bucket, n``.

    Each task adds up its own texts first, so at most groups x buckets rows leave it.
    """
    rows = docs.select(group.cast("string").alias("name"), text.alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches, "text"):
            names, numbers = np.unique(np.array(batch.column(0).to_pylist(), object),
                                       return_inverse=True)
            for name in names:
                totals.setdefault(name, np.zeros(buckets, np.int64))
            for number, name in enumerate(names):
                texts = batch.column(1).filter(pa.array(numbers == number)).to_pylist()
                for found, _, _ in ngram_windows(texts, orders, buckets):
                    totals[name] += np.bincount(found, minlength=buckets)
        for name, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used.astype(np.int32)),
                 pa.array(counts[used])], ["name", "bucket", "n"])

    return (map_batches(rows, run, "name string, bucket int, n long")
            .groupBy("name", "bucket").agg(F.sum("n").alias("n")))


def log_probabilities(counts: np.ndarray, smoothing: float = 0.5) -> np.ndarray:
    """Smoothed log probability of every bucket, per row of ``counts``."""
    smooth = counts + smoothing
    return np.log(smooth / smooth.sum(axis=1, keepdims=True))


def train_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text",
                    ) -> tuple[list[str], np.ndarray]:
    """Languages in sort order and the log probability of every bucket in each.

    Learns from all rows with a language and a text. What reaches the driver is one number per
    language and bucket.
    """
    known = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    found = ngram_counts(known, F.col(lang_col), F.lower(F.col(text_col))).toPandas()
    names = sorted(set(found["name"]))
    counts = np.zeros((len(names), BUCKETS))
    counts[np.searchsorted(names, found["name"]) if names else [], found["bucket"]] = found["n"]
    return names, log_probabilities(counts)


def predict_languages(docs: DataFrame, model: tuple[list[str], np.ndarray],
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` per document; the score is the language's posterior.

    A text that is null or has no letter is ``und`` with score 0, as is every text when the
    model knows no language.
    """
    names, logs = model
    table = docs.sparkSession.sparkContext.broadcast(np.ascontiguousarray(logs.T, np.float32))
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.lower(text).alias("text"),
                       text.rlike(r"\p{L}").alias("has_letter"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            totals = np.zeros((batch.num_rows, max(len(names), 1)))
            if names:
                for found, owners, starts in ngram_windows(batch.column(1).to_pylist()):
                    totals[owners] += np.add.reduceat(table.value[found], starts, axis=0,
                                                      dtype=np.float64)
            best = totals.argmax(axis=1)
            score = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
            known = batch.column(2).to_numpy(zero_copy_only=False) & bool(names)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0),
                 pa.array([names[b] if k else "und" for b, k in zip(best, known)], pa.string()),
                 pa.array(np.where(known, score, 0.0))], ["doc_id", "lang_pred", "score"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return map_batches(rows, run, f"doc_id {id_type}, lang_pred string, score double")
