"""Mixing document sources to target weights.

A source's weight is its share of all tokens raised to an exponent (the inverse temperature) and
normalized: 1 keeps the corpus as it is, 0 weighs all sources alike. The exponent is bisected to
meet a target entropy or a limit on repetition. Each source then plays its documents in blocks:
every pass over a source is a new permutation of its blocks, and the last pass ends where the
source's token budget does.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import columns_of, stored
from tallyhouse.operators.loads import materialize

# Blocks per source: what the plan of a mix is made of.
BLOCKS = 256
# Exponents tried in one pass over the source table; each pass narrows the range 16-fold.
PROBES = 15


def token_count(text: Column) -> Column:
    """The text's words and one end mark."""
    words = F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return words.cast("long") + 1


def _sums(shares: DataFrame, exponents: list[float]) -> list[tuple[float, float]]:
    """For each exponent, the sums of share**exponent and of share**exponent * ln(share)."""
    power = [F.pow("share", F.lit(e)) for e in exponents]
    row = shares.agg(*[F.sum(p) for p in power],
                     *[F.sum(p * F.log("share")) for p in power]).first()
    return list(zip(row[:len(exponents)], row[len(exponents):]))


def find_exponent(shares: DataFrame, target_entropy: float | None = None,
                  max_passes: float | None = None) -> float:
    """The smallest exponent in 0..1 that meets the given limits.

    ``target_entropy`` (in nats) is the most the weights' entropy may be. ``max_passes`` is how
    often a source may be played while the source played least is played once. The source table
    stays distributed: each pass returns a few sums.
    """
    low_share, high_share = shares.agg(F.min("share"), F.max("share")).first()

    def meets(exponent: float, total: float, weighted: float) -> bool:
        entropy = math.log(total) - exponent * weighted / total
        passes = (high_share / low_share) ** (1 - exponent)
        return ((target_entropy is None or entropy <= target_entropy)
                and (max_passes is None or passes <= max_passes))

    low, high = 0.0, 1.0
    if meets(0.0, *_sums(shares, [0.0])[0]):
        return 0.0
    while high - low > 1e-9:
        tried = [low + (high - low) * (i + 1) / (PROBES + 1) for i in range(PROBES)]
        for exponent, sums in zip(tried, _sums(shares, tried)):
            if meets(exponent, *sums):
                high = exponent
                break
            low = exponent
    return high


def mix_sources(docs: DataFrame, target_entropy: float | None = None,
                max_passes: float | None = None, budget_tokens: float | None = None,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 0, names: tuple[str, str] = ("mix_pass", "mix_position")) -> DataFrame:
    """``docs`` repeated and ordered so that each source's tokens meet its weight.

    ``budget_tokens`` is the size of the mix; by default it is the smallest that plays every
    document at least once. Adds ``mix_pass`` (from 1) and ``mix_position`` (0 up to 1): reading
    rows by position (see :func:`in_order`) gives every stretch of the mix the target weights. A
    null source is a source of its own; a null or empty text counts one token. ``names`` are those
    of the two new columns, which replace any that ``docs`` has.
    """
    rest = columns_of(docs, without=names)
    keyed = docs.withColumn("__source", F.to_json(F.struct(F.col(source_col).alias("s")))) \
        .withColumn("__block", F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(BLOCKS)))
    blocks = materialize(keyed.groupBy("__source", "__block").agg(
        F.sum(token_count(F.col(text_col))).alias("tokens")))
    total = blocks.agg(F.sum("tokens")).first()[0]
    if total is None:
        return docs.select(*rest, F.lit(1).alias(names[0]), F.lit(0.0).alias(names[1]))
    shares = materialize(blocks.groupBy("__source").agg(F.sum("tokens").alias("size"))
                         .withColumn("share", F.col("size") / F.lit(total)))
    exponent = find_exponent(shares, target_entropy, max_passes)
    norm = _sums(shares, [exponent])[0][0]
    weight = F.pow("share", F.lit(exponent)) / F.lit(norm)
    if budget_tokens is None:
        budget_tokens = shares.agg(F.max(F.col("size") / weight)).first()[0]
    budgets = shares.select("__source", "size", (weight * F.lit(budget_tokens)).alias("budget"))
    # As a stored table its size is known: a small plan is sent to the tasks, and texts stay in place.
    plan = stored(play_blocks(blocks.join(budgets, "__source"), seed))
    # Documents lie spread over the stretch that their block takes up.
    luck = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "__pass", F.col(id_col)), 11) / 2.0 ** 53
    position = (F.col("__before") + luck * F.col("__tokens")) / F.col("__budget")
    whole = F.col("__before") + F.col("__tokens") < F.col("__budget") + 0.5
    return (keyed.join(plan, ["__source", "__block"]).withColumn("__position", position)
            .filter(whole | (F.col("__position") < 1))
            .select(*rest, F.col("__pass").alias(names[0]), F.col("__position").alias(names[1])))


def in_order(mixed: DataFrame, position: str = "mix_position") -> DataFrame:
    """The rows of a mix in the order of their positions, cut into partitions of about equal size.
    Each file written from it is a stretch of the mix."""
    parts = int(mixed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.least((F.col(position) * parts).cast("int"), F.lit(parts - 1))
    return mixed.repartitionById(parts, part).sortWithinPartitions(position)


def play_blocks(blocks: DataFrame, seed: int) -> DataFrame:
    """Lay out each source's blocks pass after pass until its budget is spent.

    Returns ``__source, __block, __pass, __before, __tokens, __budget``, where ``__before`` counts the
    source's tokens played before the block. A pass orders at most ``BLOCKS`` rows.
    """
    passes = F.greatest(F.ceil(F.round(F.col("budget") / F.col("size"), 6)), F.lit(1)).cast("int")
    laid = blocks.withColumn("__pass", F.explode(F.sequence(F.lit(1), passes)))
    order = Window.partitionBy("__source", "__pass").orderBy(
        F.xxhash64(F.lit(seed), "__pass", "__block"), "__block")
    before = (F.col("__pass") - 1) * F.col("size") + F.sum("tokens").over(order) - F.col("tokens")
    # Half a token of slack keeps rounding from adding a block to a budget of whole passes.
    return laid.withColumn("__before", before).filter("__before < budget - 0.5").select(
        "__source", "__block", "__pass", "__before", F.col("tokens").alias("__tokens"),
        F.col("budget").alias("__budget"))
