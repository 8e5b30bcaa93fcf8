"""Fill-in-the-middle: texts cut into prefix, middle and suffix and put in a new order.

A model trained on such texts learns to write what belongs between two pieces. Texts are cut at
token borders only. Where these lie is asked of a wavelet matrix over the classes of all bytes of
a batch: the ranks of two classes add up to the number of tokens begun before any place, and
bisection on these ranks finds every cut of the batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_batches, slices, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Classes of bytes. A token is a run of letters A-Z and a-z or any other single character, so one
# begins at every SIGN and every WORD.
TRAILING = 0  # any byte of a character but its first
SIGN = 1      # first byte of a character that is no letter
WORD = 2      # first letter of a run
LETTER = 3    # any other letter


class Bits:
    """A bit vector that knows how many of its bits are set before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, "<u8")
        self.words.view(np.uint8)[:len(packed)] = packed
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(below)


class WaveletMatrix:
    """Counts any symbol before any position, with one bit vector per bit of the symbols."""

    def __init__(self, symbols: np.ndarray, depth: int = 2):
        self.levels = []
        for bit in reversed(range(depth)):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, Bits(ones), int(np.count_nonzero(~ones))))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def rank(self, symbol: int, at: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before each position in ``at``."""
        start = np.zeros_like(at)
        for bit, ones, zeros in self.levels:
            if symbol >> bit & 1:
                start, at = zeros + ones.ones(start), zeros + ones.ones(at)
            else:
                start, at = start - ones.ones(start), at - ones.ones(at)
        return at - start


def byte_classes(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The class of every byte of texts that lie one after another."""
    letter = (raw | 32) - np.uint8(97) < 26
    classes = np.where((raw & 0xC0) == 0x80, np.uint8(TRAILING), np.uint8(SIGN))
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    begins = bounds[:-1][np.diff(bounds) > 0]
    first[begins] = letter[begins]
    classes[letter] = LETTER
    classes[first] = WORD
    return classes


def cut_texts(column: pa.Array, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Cut every text of a column without nulls in three.

    ``draws`` holds two random numbers a text; taken modulo its number of tokens and one more,
    they say after how many tokens it is cut. Returns each text's token count, the code points of
    its three pieces, and all pieces one after another.
    """
    raw, bounds = text_bytes(column)
    matrix = WaveletMatrix(byte_classes(raw, bounds))

    def tokens(at: np.ndarray) -> np.ndarray:
        return matrix.rank(SIGN, at) + matrix.rank(WORD, at)

    begun = tokens(bounds)
    counts = np.diff(begun)
    wanted = begun[:-1, None] + np.sort(draws % (counts[:, None] + 1), axis=1)
    # The last place with no more than the wanted number of tokens before it.
    low, high = np.repeat(bounds[:-1, None], 2, axis=1), np.repeat(bounds[1:, None], 2, axis=1)
    while (low < high).any():
        middle = (low + high + 1) >> 1
        fits = tokens(middle) <= wanted
        low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
    places = np.hstack([bounds[:-1, None], low, bounds[1:, None]])
    chars = np.diff(places - matrix.rank(TRAILING, places), axis=1)
    offsets = np.append(places[:, :-1].ravel(), bounds[-1:]).astype(np.int32)
    pieces = pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets),
                                         pa.py_buffer(np.ascontiguousarray(raw)))
    return counts, chars, pieces


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   percent: int = 90, suffix_first_percent: int = 20, seed: int = 1) -> DataFrame:
    """Every text with its pieces reordered: ``doc_id, n_tokens, form, prefix_chars,
    middle_chars, output``.

    ``percent`` of the texts are reordered, and ``suffix_first_percent`` of these begin with the
    suffix (form ``spm``), the others with the prefix (``psm``). The rest keep their text (form
    ``plain``), and so do empty texts and those that contain one of the three marks. A null text
    counts as empty. All choices follow from ``seed`` and the id, so repeated rows get equal
    results; a null id draws like the text ``null``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    number = F.coalesce(F.col(id_col).cast("string"), F.lit("null"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), number), 256)

    def draw(place: int) -> Column:
        return F.conv(F.substring("digest", 8 * place + 1, 8), 16, 10).cast("long")

    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains("text", F.lit(mark))
    plain = (F.col("text") == "") | marked | (draw(2) % 100 >= percent)
    form = (F.when(plain, "plain").when(draw(3) % 100 < suffix_first_percent, "spm")
            .otherwise("psm"))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), digest.alias("digest")) \
        .select("doc_id", "text", draw(0).alias("one"), draw(1).alias("two"), form.alias("form"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            draws = np.stack([batch.column(2).to_numpy(), batch.column(3).to_numpy()], axis=1)
            counts, chars, pieces = cut_texts(batch.column(1), draws)
            parts = [pieces.take(pa.array(np.arange(n, len(pieces), 3))) for n in range(3)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts), batch.column(4), pa.array(chars[:, 0]),
                 pa.array(chars[:, 1]), *parts],
                ["doc_id", "n_tokens", "form", "prefix_chars", "middle_chars", "prefix", "middle",
                 "suffix"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    cut = map_batches(rows, run, f"doc_id {id_type}, n_tokens long, form string, prefix_chars long, "
                                 "middle_chars long, prefix string, middle string, suffix string")
    output = (F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), "prefix", F.lit(SUFFIX),
                                                      "suffix", F.lit(MIDDLE), "middle"))
              .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), "suffix", F.lit(PREFIX),
                                                     "prefix", F.lit(MIDDLE), "middle"))
              .otherwise(F.concat("prefix", "middle", "suffix")))
    moved = F.col("form") != "plain"
    return cut.select("doc_id", "n_tokens", "form",
                      F.when(moved, F.col("prefix_chars")).alias("prefix_chars"),
                      F.when(moved, F.col("middle_chars")).alias("middle_chars"),
                      output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The original text. Reordered texts hold each mark exactly once."""
    pieces = F.split(output, "<[PSM]>", -1)
    return (F.when(form == "psm", F.concat(pieces[1], pieces[3], pieces[2]))
            .when(form == "spm", F.concat(pieces[2], pieces[3], pieces[1])).otherwise(output))
