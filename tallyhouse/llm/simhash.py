"""Near-duplicate documents by SimHash, with candidates pruned by chains of segments.

A fingerprint is cut into ``2 * max_bits + 1`` segments laid out in a ring. If two fingerprints
differ in at most ``max_bits`` bits, then from some segment on, every chain of consecutive
segments holds no more than its proportional share of the differences. The budgets of the first
two segments are below one bit, so a partner must agree in both: fingerprints that share no such
pair of segments with another one leave at once.

The full distance check needs no pairs either. Two fingerprints differ in at most two bits
exactly when some value lies within one bit of both. Every remaining fingerprint is therefore
listed under itself and its 64 one-bit neighbours, and those listed under one value are linked.
At most 65 fingerprints can meet there, however many documents or variants a group has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_batches
from tallyhouse.llm.components import connected_components
from tallyhouse.operators.loads import materialize

BITS = 64


def fingerprint(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of a text's word shingles; 0 for a text without words.

    Words are runs of bytes other than white space, with A-Z as a-z. A text of fewer words than
    a shingle is one shingle. A bit is set if more than half of the shingle hashes set it.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], seed) for a, b in
                       zip(starts[:len(starts) - span].tolist(), ends[span:].tolist())], np.uint64)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[at:at + (1 << 14)].astype(">u8").view(np.uint8))
        counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``doc_id, bits`` per document, ``bits`` being the fingerprint as a signed long."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)],
                             np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             ["doc_id", "bits"])

    return map_batches(rows, run, "doc_id long, bits long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns one row per document: ``doc_id, bits, component_id``, the last being the smallest id
    reachable, itself included. Null and empty texts have fingerprint 0 and are linked like any
    other. Ids that are null stay null and never name a component, unless it has no other id.
    ``max_bits`` may be 0, 1 or 2.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    links = link_fingerprints(chain_candidates(distinct.select("bits"), max_bits), max_bits)
    labels = connected_components(links)
    named = distinct.join(labels, distinct["bits"] == labels["node"], "left").select(
        "bits", "first_id", F.coalesce("label", "bits").alias("label"))
    named = materialize(named)
    smallest = materialize(named.groupBy("label").agg(F.min("first_id").alias("component_id")))
    components = materialize(named.join(smallest, "label").select("bits", "component_id"))
    return prints.join(components, "bits").select("doc_id", "bits", "component_id")


def segment_masks(max_bits: int) -> list[int]:
    """For each start in the ring, the bits of the segments whose chain budget is below one."""
    count = 2 * max_bits + 1
    cuts = [BITS * i // count for i in range(count + 1)]
    segments = [(1 << cuts[i + 1]) - (1 << cuts[i]) for i in range(count)]
    exact = [n for n in range(1, count + 1) if n * max_bits < count]
    return [sum(segments[(start + i) % count] for i in range(len(exact)))
            for start in range(count)] if max_bits else [(1 << BITS) - 1]


def chain_candidates(distinct: DataFrame, max_bits: int) -> DataFrame:
    """The fingerprints that start a chain within its budgets together with another one."""
    keys = distinct.select("bits", F.posexplode(F.array(*[
        F.col("bits").bitwiseAND(F.lit(_signed(m))) for m in segment_masks(max_bits)])
    ).alias("start", "segments"))
    shared = materialize(keys.groupBy("start", "segments").agg(F.count("*").alias("n"))
                         .filter("n > 1").select("start", "segments"))
    return keys.join(shared, ["start", "segments"], "left_semi").select("bits").distinct()


def link_fingerprints(candidates: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints at most ``max_bits`` bits apart."""
    flips = [0] + ([1 << i for i in range(BITS)] if max_bits == 2 else [])
    if max_bits == 1:
        # A pair one bit apart meets at the value that has this bit cleared.
        near = F.array(*[F.col("bits").bitwiseAND(F.lit(_signed(~(1 << i) & ((1 << BITS) - 1))))
                         for i in range(BITS)])
        listed = candidates.select("bits", F.posexplode(near).alias("bit", "meeting"))
    else:
        near = F.array(*[F.col("bits").bitwiseXOR(F.lit(_signed(f))) for f in flips])
        listed = candidates.select("bits", F.lit(0).alias("bit"), F.explode(near).alias("meeting"))
    met = (listed.groupBy("bit", "meeting").agg(F.collect_list("bits").alias("members"))
           .filter(F.size("members") > 1))
    return met.select(F.array_min("members").alias("a"), F.explode("members").alias("b"))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value
