"""Shards of nearly equal size by sampled splitters.

Documents are ordered by a hash of their text, then of their id, so copies of a text lie together
and no order of the source shows. A sample of keys, drawn in proportion to document size, gives
the quantiles that cut this order into many ranges of about equal size. Ranges that come out
overfull are cut again by a sample of their own. Each range then sums its documents' sizes, the
ranges before it are added, and the running size tells every document its shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_batches, stored

# Sampled keys per range: its size is then within about a quarter of what was aimed at.
SAMPLES = 16
# Ranges per task of a shuffle, so that no task has much more work than the others.
RANGES_PER_TASK = 4
# The lower bits of a key tell copies of one text apart.
ID_BITS = (1 << 24) - 1


def order_key(text: Column, row_id: Column) -> Column:
    """A 64-bit key by which equal texts are neighbours."""
    return (F.xxhash64(text).bitwiseAND(F.lit(~ID_BITS))
            .bitwiseOR(F.xxhash64(row_id).bitwiseAND(F.lit(ID_BITS))))


def assign_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id",
                  text_col: str = "text", seed: int = 0) -> DataFrame:
    """Every document's ``shard`` and its ``slot`` there: ``doc_id, size, text_crc32, shard, slot``.

    A document's ``size`` is its text's UTF-8 bytes and one more; null counts as empty. Shards
    differ from equal sizes by no more than the documents on their borders. Copies of a text share
    a shard unless a border falls between them. Slots count from 0 without gaps. Repeated rows are
    documents of their own. With fewer documents than shards, some shards stay empty.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), order_key(text, F.col(id_col)).alias("key")))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    splitters, ranges = find_ranges(rows, max(shards, RANGES_PER_TASK * tasks), seed)
    total = sum(size for size, _ in ranges.values())
    starts, size_before, rows_before = [], 0, 0
    for number, (size, count) in sorted(ranges.items()):
        starts.append((number, size_before, rows_before))
        size_before, rows_before = size_before + size, rows_before + count
    before = docs.sparkSession.createDataFrame(
        starts, "range int, size_before long, rows_before long")

    order = (Window.partitionBy("range").orderBy("key", "doc_id", "size", "text_crc32")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    middle = (2 * (F.col("size_before") + F.sum("size").over(order)) - F.col("size")).alias("middle")
    place = F.col("rows_before") + F.row_number().over(order) - 1
    laid = in_ranges(rows, splitters).join(F.broadcast(before), "range").select(
        "doc_id", "size", "text_crc32", middle, place.alias("place"))
    # The shard in which the middle of the document falls.
    shard = F.floor(F.col("middle") / F.lit(2 * max(total, 1)) * shards).cast("int")
    laid = stored(laid.withColumn("shard", F.least(shard, F.lit(shards - 1))).drop("middle"))
    first = laid.groupBy("shard").agg(F.min("place").alias("first"))
    return laid.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))


def in_ranges(rows: DataFrame, splitters: np.ndarray) -> DataFrame:
    """``rows`` with the ``range`` of their key: the number of splitters up to it."""
    shared = rows.sparkSession.sparkContext.broadcast(splitters)
    names = [*rows.columns, "range"]
    at = rows.columns.index("key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.searchsorted(shared.value, batch.column(at).to_numpy(), "right")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found.astype(np.int32))],
                                             names)

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return map_batches(rows, run, f"{schema}, range int")


def find_ranges(rows: DataFrame, ranges: int,
                seed: int = 0) -> tuple[np.ndarray, dict[int, tuple[int, int]]]:
    """Splitters that cut ``rows`` (``key, size``) into at least ``ranges`` ranges, if there are
    as many keys, and each range's size and number of rows.

    The driver sees about ``SAMPLES`` keys and one sum per range. A range is cut again while it has
    more than twice its share of all bytes or rows and more than one key.
    """
    splitters = np.zeros(0, np.int64)
    while True:
        sums = in_ranges(rows, splitters).groupBy("range").agg(
            F.sum("size"), F.count("*"), F.min("key") < F.max("key")).collect()
        found = {number: (size, count) for number, size, count, _ in sums}
        total, count = (sum(column) for column in zip(*found.values())) if found else (0, 0)
        pieces = {number: int(np.ceil(ranges * max(size / total, n / count)))
                  for number, size, n, several in sums if several}
        overfull = {number: n for number, n in pieces.items() if n > 2}
        if not overfull:
            return splitters, found
        rates = {number: SAMPLES * n / found[number][0] for number, n in overfull.items()}
        added = _quantiles(_sample(rows, splitters, rates, seed), overfull)
        cut = np.union1d(splitters, added)
        if len(cut) == len(splitters):
            return splitters, found
        splitters, seed = cut, seed + 1


def _sample(rows: DataFrame, splitters: np.ndarray, rates: dict[int, float],
            seed: int) -> dict[int, np.ndarray]:
    """Keys of the given ranges, each drawn ``rate * size`` times on average."""
    wanted = rows.sparkSession.createDataFrame(list(rates.items()), "range int, rate double")
    luck = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key", "size"), 11) / 2.0 ** 53
    drawn = (in_ranges(rows, splitters).join(F.broadcast(wanted), "range")
             .select("range", "key", F.floor(F.col("rate") * F.col("size") + luck).alias("times"))
             .filter("times > 0").toPandas())
    return {number: np.sort(np.repeat(part["key"].to_numpy(), part["times"].to_numpy()))
            for number, part in drawn.groupby("range")}


def _quantiles(samples: dict[int, np.ndarray], pieces: dict[int, int]) -> np.ndarray:
    """The keys that cut each range's sample into pieces. A key that fills a whole piece becomes a
    range of its own."""
    found = [np.zeros(0, np.int64)]
    for number, keys in samples.items():
        at = np.arange(1, pieces[number]) * len(keys) // pieces[number]
        chosen, times = np.unique(keys[at], return_counts=True)
        found += [chosen, chosen[times > 1] + 1]
    return np.concatenate(found)
