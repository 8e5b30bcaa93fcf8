"""A Merkle manifest of a dataset: one digest that fixes every row, and a proof for each.

The rows of each part of the dataset (such as a language) are the leaves of a tree, in order of
their ids. Runs of ``fan_out`` neighbouring nodes are hashed into their parent until one node, the
part's subroot, is left. The subroots form one more tree, whose top is the root.

Nodes are labelled with nested intervals: ``lo`` and ``hi`` are the ranks of the leaves they
cover. A node's parent is the one of the next level whose interval contains its own, and only one
bucket of that level can hold it, so ancestors are attached with joins on (part, bucket) that
match at most ``fan_out`` rows to one. The children of a parent whose intervals lie before or
after the node's own are its siblings.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import stored
from tallyhouse.operators.numbering import number_rows

FAN_OUT = 8
# One step of a proof: the digests of the siblings on either side, joined.
STEPS = "array<struct<left: string, right: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row in hex. Every value goes in as ``-`` if null, else as its length in UTF-8
    bytes, a colon and its text, so that no two rows read alike."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                                        F.lit("-")) for t in texts]), 256)


def folded(digest: Column, steps: Column) -> Column:
    """The root that a leaf's digest leads to by way of its siblings."""
    return F.aggregate(steps, digest, lambda below, step: F.sha2(
        F.concat(step["left"], below, step["right"]), 256))


def sibling_digest(steps: Column) -> Column:
    """SHA-256 of all siblings of a leaf's path, from the leaf to the root and left to right."""
    return F.sha2(F.concat_ws("", F.transform(
        steps, lambda step: F.concat(step["left"], step["right"]))), 256)


def dataset_manifest(docs: DataFrame, columns: Sequence[str], id_col: str = "doc_id",
                     part_col: str = "lang", fan_out: int = FAN_OUT,
                     carry: Mapping[str, Column] | None = None) -> DataFrame:
    """Every row's ``leaf`` digest, its ``subroot``, the ``root`` and the ``steps`` between.

    ``columns`` go into the leaf. Parts and ids are in ascending order, null first; rows with one
    id are in order of their leaves, so the root does not depend on how the table is stored. A
    null part is a part of its own, and a part with one row has its leaf as subroot. ``carry``
    adds further columns to the result, computed from ``docs``; other columns do not matter. An
    empty table gives an empty result.
    """
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    quoted = [F.col(f"`{c}`") for c in columns]
    # A leading colon tells an empty text from null and keeps the order.
    part = F.coalesce(F.concat(F.lit(":"), F.col(part_col).cast("string")), F.lit(""))
    leaves = stored(docs.select(F.col(id_col).alias("doc_id"), part.alias("part"),
                                row_digest(*quoted).alias("digest"),
                                F.struct(F.lit(0), *[value.alias(name) for name, value in
                                                     (carry or {}).items()]).alias("carried")))
    leaves = _ranked(leaves, ["part", "doc_id", "digest"])
    levels = _levels(leaves, fan_out)
    tops = _ranked(stored(_subroots([leaves, *levels], fan_out)).withColumnRenamed("part", "of")
                   .withColumn("part", F.lit("")), ["of"])
    crowns = stored(_attached(tops, _levels(tops, fan_out), fan_out).select(
        F.col("of").alias("part"), F.col("top").alias("root"), F.col("steps").alias("above")))
    found = _attached(leaves, levels, fan_out, crowns)
    return found.select("doc_id", F.col("digest").alias("leaf"), F.col("top").alias("subroot"),
                        "root", "steps", *[F.col("carried")[name].alias(name)
                                           for name in carry or {}])


def _ranked(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Leaves with their intervals, and the size ``n`` of their part."""
    rows = number_rows(leaves, [F.col(c) for c in order], "place")
    # Few rows: Spark sends them to the tasks if they are small, else splits large parts.
    parts = stored(rows.groupBy("part").agg(F.min("place").alias("first"), F.count("*").alias("n")))
    lo = F.col("place") - F.col("first")
    return rows.join(parts, "part").select(*leaves.columns, "n", lo.alias("lo"),
                                           (lo + 1).alias("hi"))


def _bucket(size: int) -> Column:
    return F.floor(F.col("lo") / size)


def _levels(leaves: DataFrame, fan_out: int) -> list[DataFrame]:
    """The nodes above the leaves, level by level, each with its children."""
    largest, size, levels, below = leaves.agg(F.max("n")).first()[0] or 0, 1, [], leaves
    while size < largest:
        nodes = below.filter(F.col("n") > size)
        size *= fan_out
        children = F.sort_array(F.collect_list(F.struct("lo", "hi", "digest")))
        below = stored(nodes.groupBy("part", "n", _bucket(size).alias("bucket")).agg(
            children.alias("children")).select(
            "part", "n", "bucket", F.col("children")[0]["lo"].alias("lo"),
            F.element_at("children", -1)["hi"].alias("hi"),
            F.sha2(F.concat_ws("", "children.digest"), 256).alias("digest"), "children"))
        levels.append(below)
    return levels


def _subroots(levels: list[DataFrame], fan_out: int) -> DataFrame:
    """The last node of every part: ``part, digest``."""
    found = levels[0].filter("n = 1").select("part", "digest")
    for number, nodes in enumerate(levels[1:], 1):
        top = nodes.filter((F.col("n") > fan_out ** (number - 1)) & (F.col("n") <= fan_out ** number))
        found = found.unionByName(top.select("part", "digest"))
    return found


def _attached(leaves: DataFrame, levels: list[DataFrame], fan_out: int,
              crowns: DataFrame | None = None) -> DataFrame:
    """Leaves with the ``top`` of their part and the ``steps`` that lead there and, by way of
    their part's row in ``crowns``, on to the ``root``."""
    parents = None
    for number, nodes in reversed(list(enumerate([leaves, *levels]))):
        size = fan_out ** number
        last = nodes.filter(F.col("n") <= size)
        if crowns is None:
            last = last.withColumns({"root": F.col("digest"), "steps": F.array().cast(STEPS)})
        else:
            last = last.join(crowns, "part").withColumnRenamed("above", "steps")
        last = last.withColumn("top", F.col("digest"))
        if parents is not None:
            last = last.unionByName(_below(nodes.filter(F.col("n") > size), parents,
                                           size * fan_out))
        parents = last
    return parents


def _below(nodes: DataFrame, parents: DataFrame, size: int) -> DataFrame:
    above = parents.select(
        F.col("part").alias("p_part"), F.col("bucket").alias("p_bucket"), F.col("lo").alias("p_lo"),
        F.col("hi").alias("p_hi"), F.col("children").alias("p_children"),
        F.col("steps").alias("p_steps"), "top", "root")
    inside = ((F.col("part") == F.col("p_part")) & (_bucket(size) == F.col("p_bucket"))
              & (F.col("lo") >= F.col("p_lo")) & (F.col("hi") <= F.col("p_hi")))

    def joined(side: Column) -> Column:
        return F.concat_ws("", F.transform(side, lambda child: child["digest"]))

    left = joined(F.filter("p_children", lambda child: child["hi"] <= F.col("lo")))
    right = joined(F.filter("p_children", lambda child: child["lo"] >= F.col("hi")))
    step = F.array(F.struct(left.alias("left"), right.alias("right")))
    return nodes.join(above, inside).select(
        *nodes.columns, "top", "root", F.concat(step, "p_steps").alias("steps"))
