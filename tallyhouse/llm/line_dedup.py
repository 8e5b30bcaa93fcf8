"""Removal of lines that repeat an earlier line, by an exact set-similarity join.

A line is the set of its five-word shingles, and two lines match at a Jaccard similarity of at
least ``min_jaccard``. Lines with the same set are collapsed first. The tokens of each distinct
line are then put in one order, rarest first, and only a short prefix is listed: two lines that
match share a token of their prefixes. Lines whose prefix tokens no other line lists leave at once.

Each remaining line looks for an earlier match in two steps. First it is compared with one line
per shared token, the most copied one, which settles nearly all lines of a large group. Lines
still without a match are then joined with every earlier line. In both steps, lengths, the place of
the shared token and a sketch of each set rule out pairs that cannot match, so that only the few
candidates left are verified on the whole sets.

Shuffle files are removed after each step, working tables as soon as the result is stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (brief_shuffles, columns_of, map_batches, mix, slices, stored,
                                     text_bytes, word_hashes)
from tallyhouse.operators.loads import materialize, remove_made
from tallyhouse.session import new_workspace

SHINGLE_WORDS = 5
# Cells of the table that tells common tokens from rare ones. Its size is fixed, so a token counts
# as common when it makes up a visible share of the corpus, whatever the corpus size.
CELLS = 1 << 16
# Bits of a token's hash, of its rarity level, and of a line's number while lines are sorted.
TOKEN_BITS, LEVEL_BITS, LINE_BITS = 40, 6, 18
# Bits per value of the filters that keep lines without a partner out of the joins, and the number
# of values that one filter of prefix tokens holds at most; more tokens are listed in several passes.
FILTER_BITS, FILTER_VALUES = 16, 1 << 23


def line_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The shingles of every line that has words, as tokens of ``TOKEN_BITS`` bits.

    Returns the tokens in text order, the bounds of each line's tokens, the text each line is in,
    and its number there. A line of fewer words than a shingle is a single shingle.
    """
    raw, bounds = text_bytes(column)
    words, _, starts = word_hashes(column)
    breaks = np.sort(np.concatenate((np.flatnonzero(raw == 10) + 1, bounds[:-1])))
    # Empty texts share their start with the next text: the last of equal breaks is taken.
    lines, first, sizes = np.unique(np.searchsorted(breaks, starts, "right") - 1,
                                    return_index=True, return_counts=True)
    row = np.searchsorted(bounds, breaks[lines], "right") - 1
    number = lines - np.searchsorted(breaks, bounds[row], "right") + 1

    factors = [np.uint64(f) for f in (3, 5, 7, 11, 13)]
    ahead = np.concatenate((words, np.zeros(SHINGLE_WORDS, np.uint64)))
    hashed = sum(ahead[i:i + len(words)] * factors[i] for i in range(SHINGLE_WORDS))
    whole = np.repeat(first + sizes, sizes) - np.arange(len(words)) >= SHINGLE_WORDS
    short = np.flatnonzero(sizes < SHINGLE_WORDS)
    if len(short):
        inside = np.arange(SHINGLE_WORDS) < sizes[short, None]
        near = ahead[first[short, None] + np.arange(SHINGLE_WORDS)] * np.array(factors)
        hashed[first[short]] = (near * inside).sum(axis=1, dtype=np.uint64)
        whole[first[short]] = True
    counts = np.maximum(sizes - SHINGLE_WORDS + 1, 1)
    return (mix(hashed[whole]) >> np.uint64(64 - TOKEN_BITS),
            np.concatenate(([0], np.cumsum(counts))), row, number)


def line_names(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit hash per line, equal for lines with the same tokens in any order."""
    if len(bounds) < 2:
        return np.zeros(0, np.int64)
    spread = mix((tokens + np.uint64(1)) * np.uint64(0x5851F42D4C957F2D))
    return mix(np.add.reduceat(spread, bounds[:-1])
               + np.diff(bounds).astype(np.uint64)).view(np.int64)


def ranked_sets(tokens: np.ndarray, bounds: np.ndarray,
                levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's distinct tokens, rarest first, and their bounds.

    The order is by rarity level, then by token: the same for all lines. Line, level and token
    share one integer, so a single sort does it.
    """
    out, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for at in range(0, len(bounds) - 1, 1 << LINE_BITS):
        part = bounds[at:at + (1 << LINE_BITS) + 1]
        own = tokens[part[0]:part[-1]]
        line = np.repeat(np.arange(len(part) - 1, dtype=np.uint64), np.diff(part))
        key = ((line << np.uint64(LEVEL_BITS) | levels[own >> np.uint64(TOKEN_BITS - 16)])
               << np.uint64(TOKEN_BITS) | own)
        key.sort()
        key = key[np.concatenate(([True], key[1:] != key[:-1]))]
        out.append(key & np.uint64((1 << TOKEN_BITS) - 1))
        sizes.append(np.bincount((key >> np.uint64(TOKEN_BITS + LEVEL_BITS)).astype(np.int64),
                                 minlength=len(part) - 1))
    return np.concatenate(out), np.concatenate(([0], np.cumsum(np.concatenate(sizes))))


def prefix_length(size: np.ndarray, min_jaccard: float) -> np.ndarray:
    return size - np.ceil(size * min_jaccard - 1e-9).astype(np.int64) + 1


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.xxhash64(text).alias("text_key"), text.alias("text"))


def rarity_levels(texts: DataFrame) -> np.ndarray:
    """Each cell's rarity level: how often its tokens occur in all lines, in half octaves."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in slices(batches, "text", 1 << 22):
            tokens = line_tokens(batch.column(0))[0]
            total += np.bincount((tokens >> np.uint64(TOKEN_BITS - 16)).astype(np.int64),
                                 minlength=CELLS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CELLS, dtype=np.int32)),
                                          pa.array(total)], ["cell", "n"])

    found = (map_batches(texts.select("text"), run, "cell int, n long").groupBy("cell")
             .agg(F.sum("n").alias("n")).toPandas())
    cells = np.zeros(CELLS, np.int64)
    cells[found["cell"]] = found["n"]
    return np.minimum(np.log2(cells + 1) * 2, (1 << LEVEL_BITS) - 1).astype(np.uint64)


def packed(tokens: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Lists of tokens as binary values of ``TOKEN_BITS`` bits a token."""
    width = TOKEN_BITS // 8
    raw = np.ascontiguousarray(tokens.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width])
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.py_buffer((bounds * width).astype(np.int32)), pa.py_buffer(raw)])


def unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of a column of :func:`packed` lists, and how many each row has."""
    width, column = TOKEN_BITS // 8, column.cast(pa.binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]].reshape(-1, width)
    tokens = np.zeros((len(raw), 8), np.uint8)
    tokens[:, :width] = raw
    return tokens.view("<i8").ravel(), np.diff(bounds) // width


def sketches(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit sketch per set: each token flips one bit. Two sets differ in at least as many tokens
    as their sketches differ in bits."""
    if len(bounds) < 2:
        return np.zeros(0, np.int64)
    return np.bitwise_xor.reduceat(np.uint64(1) << (tokens & np.uint64(63)),
                                   bounds[:-1]).view(np.int64)


def list_lines(texts: DataFrame, levels: np.ndarray, min_jaccard: float) -> DataFrame:
    """All lines with words: ``doc_id, text_key, line_no, line, size, sketch, prefix``.

    ``line`` identifies the line's shingles, ``prefix`` holds the rarest ones in order.
    """
    shared = texts.sparkSession.sparkContext.broadcast(levels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 22):
            tokens, bounds, row, number = line_tokens(batch.column(2))
            names = line_names(tokens, bounds)
            tokens, bounds = ranked_sets(tokens, bounds, shared.value)
            size = np.diff(bounds)
            length = prefix_length(size, min_jaccard)
            kept = np.arange(len(tokens)) < np.repeat(bounds[:-1] + length, size)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)),
                 pa.array(number.astype(np.int32)),
                 pa.array(names), pa.array(size.astype(np.int32)), pa.array(sketches(tokens, bounds)),
                 packed(tokens[kept], np.concatenate(([0], np.cumsum(length))))],
                ["doc_id", "text_key", "line_no", "line", "size", "sketch", "prefix"])

    return map_batches(texts, run, "doc_id long, text_key long, line_no int, line long, size int, "
                                   "sketch long, prefix binary")


def _bit_filter(values: DataFrame, count: int) -> np.ndarray:
    """A bit set with two bits of every value, sized for ``count`` values: ``values`` holds one
    long column."""
    value = F.col(values.columns[0])
    chunks = -(-max(count, 1) * FILTER_BITS // (1 << 15))
    bits = chunks << 15
    # Bitmap functions count from one.
    bit = F.explode(F.array(*[F.pmod(value, F.lit(n)) + 1 for n in (bits, bits - 1)])).alias("bit")
    found = (values.select(bit).select("bit", F.bitmap_bucket_number("bit").alias("chunk"))
             .repartition("chunk").groupBy("chunk")
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("set")).toPandas())
    out = np.zeros((chunks, 1 << 12), np.uint8)
    for chunk, members in zip(found["chunk"], found["set"]):
        out[chunk - 1] = np.frombuffer(members, np.uint8)
    return out.ravel()


def _has_bits(found: np.ndarray, values: np.ndarray) -> np.ndarray:
    hit = np.ones(len(values), bool)
    for size in (len(found) * 8, len(found) * 8 - 1):
        bit = values % size
        hit &= (found[bit >> 3] >> (bit & 7).astype(np.uint8)) & np.uint8(1) == 1
    return hit


def likely_rows(rows: DataFrame, values: DataFrame) -> DataFrame:
    """The rows whose ``line`` is among the values' and a few others, so that a join with the values
    does not shuffle the rest."""
    bits = rows.sparkSession.sparkContext.broadcast(
        _bit_filter(values.select("line"), values.count()))
    at = rows.columns.index("line")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_has_bits(bits.value, batch.column(at).to_numpy())))

    return map_batches(rows, run, rows.schema)


def _prefix_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(unpacked(batch.column(0))[0])], ["token"])


def shared_prefixes(lines: DataFrame, work: str) -> DataFrame:
    """Prefix tokens that at least two distinct lines list, with the lines that list them.

    Returns ``token, place, line, size, sketch, id, line_no, copies``. Bit filters drop most of the
    other tokens before the join that drops the rest.
    """
    shared = stored(map_batches(lines.select("prefix"), _prefix_tokens, "token long")
                    .groupBy("token").agg(F.count("*").alias("n")).filter("n > 1").select("token"),
                    f"{work}/shared")
    count = shared.count()
    parts = -(-max(count, 1) // FILTER_VALUES)
    # Null ids count as last.
    rows = lines.select("line", "size", "sketch", F.coalesce("first.doc_id", F.lit((1 << 63) - 1))
                        .alias("id"), "first.line_no", "copies", "prefix")

    def listed(part: int) -> DataFrame:
        own = shared.filter(F.shiftright("token", 20) % parts == part)
        bits = lines.sparkSession.sparkContext.broadcast(_bit_filter(own, count // parts))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                flat, sizes = unpacked(batch.column(6))
                hit = np.flatnonzero(((flat >> 20) % parts == part) & _has_bits(bits.value, flat))
                row = np.repeat(np.arange(len(sizes)), sizes)[hit]
                place = hit - (np.cumsum(sizes) - sizes)[row]
                at = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(flat[hit]), pa.array(place.astype(np.int32)),
                     *[batch.column(i).take(at) for i in range(6)]],
                    ["token", "place", "line", "size", "sketch", "id", "line_no", "copies"])

        return map_batches(rows, run, "token long, place int, line long, size int, sketch long, "
                                      "id long, line_no int, copies long")

    return reduce(DataFrame.union, map(listed, range(parts))).join(shared, "token", "left_semi")


def token_sets(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The tokens' lower halves of the wanted lines: ``line, first, tokens``.

    ``wanted`` has the columns ``line`` and ``first``, the latter naming one text with the line.
    Only these texts are cut into lines again.
    """
    count = wanted.count()
    bits = texts.sparkSession.sparkContext.broadcast(
        [_bit_filter(wanted.select(name), count) for name in ("first.text_key", "line")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_bits, line_bits = bits.value
        holders = (batch.filter(pa.array(_has_bits(text_bits, batch.column(0).to_numpy())))
                   for batch in batches)
        seen = np.zeros(0, np.int64)
        for batch in slices(holders, "text", 1 << 22):
            tokens, bounds, _, _ = line_tokens(batch.column(1))
            names = line_names(tokens, bounds)
            hit = np.flatnonzero(_has_bits(line_bits, names))
            hit = hit[np.unique(names[hit], return_index=True)[1]]
            hit = hit[~np.isin(names[hit], seen)]
            seen = np.concatenate((seen, names[hit]))
            sets = pa.LargeListArray.from_arrays(
                pa.array(bounds), pa.array(tokens.astype(np.uint32).view(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[hit]), sets.take(pa.array(hit)).cast(pa.list_(pa.int32()))],
                ["line", "tokens"])

    found = map_batches(texts.select("text_key", "text"), run, "line long, tokens array<int>")
    return found.join(wanted, "line").groupBy("line").agg(
        F.first("first").alias("first"), F.first("tokens").alias("tokens"))


def verified(pairs: DataFrame, sets: DataFrame, min_jaccard: float) -> DataFrame:
    """The pairs ``line, earlier`` that are in this order and whose sets are similar enough."""
    both = pairs.join(sets, "line").join(sets.select(
        F.col("line").alias("earlier"), F.col("first").alias("before"),
        F.col("tokens").alias("others")), "earlier")
    shared, either = (F.size(f("tokens", "others")) for f in (F.array_intersect, F.array_union))
    return both.filter((F.col("before") < F.col("first"))
                       & (shared >= F.lit(min_jaccard) * either - 1e-9)).select("line", "earlier")


def find_matches(texts: DataFrame, distinct: DataFrame, listed: DataFrame, min_jaccard: float,
                 work: str) -> DataFrame:
    """The lines among ``listed`` that match an earlier one.

    ``distinct`` holds all distinct lines, each with the place of its first copy.
    """
    # A pair's first shared token bounds how many tokens the two can share, their sketches how many
    # they cannot.
    left = F.least(F.col("size") - F.col("place"), F.col("other.size") - F.col("other.place"))
    both = F.col("size") + F.col("other.size")
    apart = F.bit_count(F.col("sketch").bitwiseXOR(F.col("other.sketch")))
    possible = ((F.col("other.id") <= F.col("id")) & (F.col("other.line") != F.col("line"))
                & (F.col("size") >= F.lit(min_jaccard) * F.col("other.size") - 1e-9)
                & (F.col("other.size") >= F.lit(min_jaccard) * F.col("size") - 1e-9)
                & (left >= F.lit(min_jaccard / (1 + min_jaccard)) * both - 1e-9)
                & (apart <= F.lit((1 - min_jaccard) / (1 + min_jaccard)) * both + 1e-9))
    other = F.struct("id", "line_no", "line", "size", "place", "sketch").alias("other")

    def matched(candidates: DataFrame, step: str) -> DataFrame:
        pairs = stored(candidates.filter(possible).select(
            "line", F.col("other.line").alias("earlier")).distinct(), f"{work}/{step}-pairs")
        paired = pairs.select(F.explode(F.array("line", "earlier")).alias("line"))
        wanted = stored(likely_rows(distinct.select("line", "first"), paired)
                        .join(paired.distinct(), "line", "left_semi"), f"{work}/{step}-wanted")
        sets = stored(token_sets(texts, wanted), f"{work}/{step}-sets")
        return stored(verified(pairs, sets, min_jaccard).select("line").distinct(),
                      f"{work}/{step}-matched")

    leaders = listed.groupBy("token").agg(F.array_distinct(F.array(
        F.min(other), F.max_by(other, F.struct("copies", -F.col("line"))))).alias("others"))
    settled = matched(listed.join(leaders, "token").withColumn("other", F.explode("others")), "first")
    rest = listed.join(settled, "line", "left_anti")
    return settled.union(matched(rest.join(listed.select("token", other), "token"), "second"))


def repeated_lines(docs: DataFrame, min_jaccard: float = 0.8, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The lines to remove: ``doc_id, text_key, line_no``.

    A line is removed if an earlier line of the corpus, in order of id and line, has a Jaccard
    similarity of at least ``min_jaccard`` on sets of five-word shingles, with A-Z as a-z. Lines
    without words are never removed. Null ids count as last. Rows that repeat both id and text
    are treated as one document; ``text_key`` tells rows apart that repeat only the id.
    """
    work = new_workspace(docs.sparkSession, "lines")
    try:
        with brief_shuffles(docs.sparkSession):
            return stored(_repeated_lines(_texts(docs, id_col, text_col), min_jaccard, work))
    finally:
        remove_made(docs.sparkSession, work)


def _repeated_lines(texts: DataFrame, min_jaccard: float, work: str) -> DataFrame:
    lines = stored(list_lines(texts, rarity_levels(texts), min_jaccard), f"{work}/lines")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key", "line_no")
    distinct = stored(lines.groupBy("line", "size", "sketch").agg(
        F.min(place).alias("first"), F.count("*").alias("copies"),
        F.min("prefix").alias("prefix")), f"{work}/distinct")
    listed = stored(shared_prefixes(distinct, work), f"{work}/listed")
    later = find_matches(texts, distinct, listed, min_jaccard, work)
    # All copies of a line with an earlier match go, and all but the first copy of other lines.
    copied = distinct.filter("copies > 1").select("line", "first").join(later, "line", "left_anti")
    gone = stored(copied.unionByName(later, allowMissingColumns=True), f"{work}/gone")
    rows = likely_rows(lines.select("doc_id", "text_key", "line_no", "line"), gone)
    return (rows.join(gone, "line")
            .filter(F.col("first").isNull() | (place != F.col("first")))
            .select("doc_id", "text_key", "line_no"))


def without_repeated_lines(docs: DataFrame, min_jaccard: float = 0.8, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """``docs`` with the lines found by :func:`repeated_lines` taken out of their texts.

    Every document stays; one whose lines all repeat earlier ones keeps an empty text.
    """
    gone = repeated_lines(docs, min_jaccard, id_col, text_col).groupBy("doc_id", "text_key").agg(
        F.collect_set("line_no").alias("__gone")).select(
        F.col("doc_id").alias("__doc"), F.col("text_key").alias("__key"), "__gone")
    text = F.col(text_col)
    key = F.xxhash64(F.coalesce(text, F.lit("")))
    lines = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__gone"))
    # Binding the lines to a lambda variable splits the text once.
    clean = F.transform(F.array(lines), lambda all_lines: F.array_join(
        F.transform(kept, lambda i: all_lines[i]), "\n"))[0]
    return (docs.join(materialize(gone), F.col(id_col).cast("long").eqNullSafe(F.col("__doc"))
                      & (key == F.col("__key")), "left")
            .withColumn(text_col, F.when(F.col("__gone").isNull(), text).otherwise(clean))
            .select(*columns_of(docs)))
