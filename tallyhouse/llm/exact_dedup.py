"""Exact duplicates by a tree merge of digest runs.

Each input partition becomes a run of digests, one row per digest with the best document seen
and a count. Runs then merge in rounds: every round joins ``fan_in`` neighbouring runs into one,
keeping the best document of each digest, until one run is left. A run's rows are spread over
all tasks by digest, so no task ever holds a whole run, and copies of one text shrink to a single
row per run before the first exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.loads import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"


def normalized(text: Column) -> Column:
    """The text without its white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     fan_in: int = 8) -> DataFrame:
    """One row per document with the document kept of all those with equal text.

    Texts are equal when their normalized forms agree in SHA-256 digest and in length. The row
    with the longest original text stays; among these the smallest id, null last. Returns
    ``doc_id, keep_id, group_size, kept, text_sha256``. Rows that repeat the kept row's id and
    length are all marked as kept; an empty table gives an empty result.
    """
    plain = normalized(F.col(text_col))
    digests = materialize(docs.select(
        F.col(id_col).alias("doc_id"),
        F.char_length(F.coalesce(F.col(text_col), F.lit(""))).alias("n_chars"),
        F.unhex(F.sha2(plain, 256)).alias("digest"),
        F.char_length(plain).alias("n_plain")))
    groups = materialize(merge_runs(digests, fan_in).filter("group_size > 1"))
    kept = F.coalesce(F.col("best.doc_id").eqNullSafe(F.col("doc_id"))
                      & (-F.col("best.rank") == F.col("n_chars")), F.lit(True))
    return digests.join(groups, ["digest", "n_plain"], "left").select(
        "doc_id",
        F.when(F.col("best").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id"))
        .alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.when(F.col("best").isNull(), F.lit(True)).otherwise(kept).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def merge_runs(digests: DataFrame, fan_in: int) -> DataFrame:
    """Merge the partitions' runs until one is left: ``digest, n_plain, best, group_size``."""
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    best = F.struct((-F.col("n_chars")).alias("rank"), F.col("doc_id").isNull().alias("no_id"),
                    F.col("doc_id"))
    runs = digests.select("digest", "n_plain", F.spark_partition_id().alias("run"),
                          best.alias("best"), F.lit(1).cast("long").alias("group_size"))
    left = (runs.agg(F.max("run")).first()[0] or 0) + 1
    while True:
        left = -(-left // fan_in)
        runs = (runs.withColumn("run", F.floor(F.col("run") / fan_in))
                .groupBy("run", "digest", "n_plain")
                .agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size")))
        if left == 1:
            return runs.drop("run")
