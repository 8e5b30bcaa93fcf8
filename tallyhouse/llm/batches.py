"""Shared pieces of the text operators: Arrow batch functions and vectorised word hashes."""

from __future__ import annotations

import sys
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.session import new_workspace

WORD_BASE = np.uint64(0x9E3779B97F4A7C15)
SPACES = b" \t\n\x0b\x0c\r"
# Bytes hashed at once; keeps the 8-byte working arrays in the processor's cache.
SPAN = 1 << 15


def map_batches(df: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """Run ``function`` over each partition's Arrow batches. The library travels inside the
    task, so executors need no installed copy. ``schema`` names the columns of the result; input
    columns with dots or backticks in their names are to be told by their place."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])
    # Spark cannot hand over columns with these signs in their names.
    df = df.toDF(*[f"column {n}" if set(name) & set(".`") else name
                   for n, name in enumerate(df.columns)])
    return df.mapInArrow(function, schema)


def columns_of(df: DataFrame, without: Collection[str] = ()) -> list[Column]:
    """The table's columns but for some, safe for names that hold dots or backticks."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns if name not in without]


def stored(df: DataFrame, path: str = "") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared work folder, or at a new ``path``, and return the
    table. Takes less disk than a checkpoint and lets later scans skip columns."""
    path = path or new_workspace(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Remove each query's shuffle files as soon as it ends. Otherwise Spark keeps them until the
    driver collects garbage, so those of a long row of queries pile up on the executors' disks."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def slices(batches: Iterator[pa.RecordBatch], column: str,
           size: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``size`` bytes of text in each; a longer text
    is a slice of its own."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(batch.schema.get_field_index(column)))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def slices_by_length(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 22,
                     long: int = 1 << 13) -> Iterator[pa.RecordBatch]:
    """Like :func:`slices`, but texts over ``long`` bytes are held back until they fill slices of
    their own. For work that goes through all texts of a slice side by side, so that the many
    steps of a long text are not taken for it alone. Rows change their order."""
    held, waiting = [], 0
    for batch in slices(batches, column, size):
        texts = batch.column(batch.schema.get_field_index(column))
        is_long = pc.greater(pc.binary_length(texts), long)
        if short := batch.filter(pc.invert(is_long)):
            yield short
        held.append(batch.filter(is_long))
        waiting += pc.sum(pc.binary_length(texts.filter(is_long))).as_py() or 0
        if waiting >= size:
            yield from slices(_joined(held), column, size)
            held, waiting = [], 0
    if waiting:
        yield from slices(_joined(held), column, size)


def _joined(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from pa.Table.from_batches(batches).combine_chunks().to_batches()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column without nulls, and where each row starts and ends."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def _lookup(lower: bool) -> tuple[np.ndarray, np.ndarray]:
    letters = np.arange(256, dtype=np.uint64)
    if lower:
        letters[65:91] += np.uint64(32)
    space = np.zeros(256, bool)
    space[list(SPACES)] = True
    return letters + np.uint64(1), space


def word_hashes(column: pa.Array,
                lower: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of all words of a text column.

    Words are runs of bytes other than white space. Returns the hashes in text order, the bounds
    of each row's words within them, and for each word its start byte. With ``lower`` the
    letters A-Z count as a-z.

    A word's hash is a polynomial of its bytes modulo 2**64, taken from running sums over the
    text, so no word becomes a Python object.
    """
    raw, bounds = text_bytes(column)
    letters, space = _lookup(lower)
    gap = space[raw]
    begins = ~gap
    begins[1:] &= gap[:-1]
    cuts = bounds[1:-1][(bounds[1:-1] < len(raw)) & (bounds[1:-1] > 0)]
    begins[cuts] = ~gap[cuts]
    ends = ~gap
    ends[:-1] &= gap[1:]
    ends[cuts - 1] = ~gap[cuts - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.empty(len(starts), np.uint64)
    size = min(len(raw), SPAN)
    powers = np.cumprod(np.full(size + 1, WORD_BASE)) if size else np.zeros(1, np.uint64)
    inverse = np.cumprod(np.full(size + 1, np.uint64(pow(int(WORD_BASE), -1, 1 << 64))))
    i = 0
    while i < len(starts):
        j = max(int(np.searchsorted(stops, starts[i] + size, "right")), i + 1)
        if stops[i] - starts[i] > size:
            hashes[i] = _long_word(raw[starts[i]:stops[i]], letters, powers)
        else:
            piece = letters[raw[starts[i]:stops[j - 1]]]
            sums = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(piece * powers[:len(piece)], out=sums[1:])
            first = starts[i:j] - starts[i]
            hashes[i:j] = (sums[stops[i:j] - starts[i]] - sums[first]) * inverse[first]
        i = j
    return mix(hashes), np.searchsorted(starts, bounds), starts


def _long_word(raw: np.ndarray, letters: np.ndarray, powers: np.ndarray) -> np.uint64:
    total, size = 0, len(powers) - 1
    for at in range(0, len(raw), size):
        piece = letters[raw[at:at + size]]
        part = int((piece * powers[:len(piece)]).sum(dtype=np.uint64))
        total += part * pow(int(WORD_BASE), at, 1 << 64)
    # The first power is the base itself, not one.
    return np.uint64(total * int(pow(int(WORD_BASE), -1, 1 << 64)) % (1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))
