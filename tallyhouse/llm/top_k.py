"""Exact highest inner products by a Voronoi join.

Vectors are grouped by their nearest pivot. Each group is summarized by counts per ring of
distance from its pivot. From the summaries follows, for every group of queries, a score that at
least ``k`` vectors are sure to reach, and for every ring the best score it could hold. Only rings
that can reach the sure score are sent to a group of queries, where blocks of vectors are scored
by matrix products. Groups that need nearly the same rings are served together, so their vectors
are sent once. Large groups are dealt over several blocks, so a common vector or a
crowded pivot does not land in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_batches
from tallyhouse.operators.loads import materialize

PIVOTS = 16
RINGS = 32
# Most vectors scored by one task at a time, on either side.
BLOCK = 8192
# Groups of queries are served together if that adds at most this share of scores.
EXTRA_SCORES = 0.1


def assign_pivots(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each vector's nearest pivot, its distance and its bytes: ``vec_id, is_query, pivot,
    distance, norm, packed``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(2).flatten().to_numpy().reshape(-1, pivots.shape[1])
            for at in range(0, batch.num_rows, BLOCK):
                part, own = batch.slice(at, BLOCK), values[at:at + BLOCK].astype(float)
                apart = np.sqrt(np.maximum(((own ** 2).sum(1)[:, None] - 2 * own @ pivots.T
                                            + (pivots ** 2).sum(1)), 0))
                near = apart.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(near.astype(np.int32)),
                     pa.array(apart[np.arange(len(near)), near]),
                     pa.array(np.sqrt((own ** 2).sum(1))),
                     pa.array([row.tobytes() for row in own.astype("<i8")], pa.binary())],
                    ["vec_id", "is_query", "pivot", "distance", "norm", "packed"])

    return map_batches(vectors, run, "vec_id long, is_query boolean, pivot int, distance double, "
                                     "norm double, packed binary")


def route(queries: pd.DataFrame, rings: pd.DataFrame, pivots: np.ndarray, k: int) -> np.ndarray:
    """Which rings each group of queries needs: a row per group, a column per ring.

    A query ``q`` of a group with pivot ``p`` and radius ``u``, and a vector ``x`` at distance
    ``r`` from its pivot ``c``, have an inner product within ``u * |c| + |q| * r`` of ``p * c``.
    """
    needed = []
    centre = pivots[rings["pivot"]]
    counts = rings["n"].to_numpy()
    for group in queries.itertuples():
        middle = centre @ pivots[group.pivot]
        spread = (group.radius * np.sqrt((centre ** 2).sum(1))
                  + group.norm * rings["radius"].to_numpy())
        slack = 1e-6 * (1 + np.abs(middle) + spread)
        order = np.argsort(-(middle - spread))
        # One more than k, as a query is no candidate of its own.
        reached = np.searchsorted(np.cumsum(counts[order]), k + 1)
        sure = (middle - spread - slack)[order[reached]] if reached < len(order) else -np.inf
        needed.append(middle + spread + slack >= sure)
    return np.array(needed)


def serve_together(needed: np.ndarray, queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Put groups of queries into sets that are sent the same vectors: the number of each one's set.

    ``needed`` is the result of :func:`route`, ``queries`` counts each group's queries and ``data``
    each ring's vectors. A group joins the first set with which it shares enough rings.
    """
    sets: list[tuple[np.ndarray, int]] = []
    chosen = []
    for rings, count in zip(needed, queries.tolist()):
        for number, (known, size) in enumerate(sets):
            both = known | rings
            apart = int(data[known].sum()) * size + int(data[rings].sum()) * count
            if int(data[both].sum()) * (size + count) <= apart * (1 + EXTRA_SCORES):
                sets[number] = both, size + count
                break
        else:
            number = len(sets)
            sets.append((rings, count))
        chosen.append(number)
    return np.array(chosen)


def best_of_block(queries: pd.DataFrame, data: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` best scores within one block, ties to the smaller id. Small groups can
    leave a block without queries or without vectors; it has no scores."""
    if queries.empty or data.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
    data = data.sort_values("vec_id")
    ids = data["vec_id"].to_numpy()
    unpack = [np.frombuffer(b"".join(side["packed"]), "<i8").reshape(len(side), -1).astype(float)
              for side in (queries, data)]
    out = []
    for at in range(0, len(queries), 512):
        scores = unpack[0][at:at + 512] @ unpack[1].T
        for query, row in zip(queries["vec_id"].to_numpy()[at:at + 512], scores):
            row[ids == query] = -np.inf
            limit = np.partition(row, -k)[-k] if len(row) > k else -np.inf
            chosen = np.flatnonzero((row >= limit) & (row > -np.inf))
            chosen = chosen[np.argsort(-row[chosen], kind="stable")[:k]]
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[chosen],
                                     "score": row[chosen].astype(np.int64)}))
    return pd.concat(out)


def top_k(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id",
          vector_col: str = "vector", pivots: int = PIVOTS, block: int = BLOCK) -> DataFrame:
    """The ``k`` highest inner products of every query with all other vectors.

    ``vector_col`` is an array of integers whose inner products stay below 2**53. Returns
    ``query_id, rank, vec_id, score``; ties go to the smaller id, and a query with fewer than
    ``k`` partners gets all of them. Null ids, null or empty vectors and vectors with a null take
    no part, nor do vectors of another length than the most common one. Of rows that repeat an
    id, the smallest vector counts.
    """
    whole = vectors.select(F.col(id_col).cast("long").alias("vec_id"),
                           F.coalesce(is_query, F.lit(False)).alias("is_query"),
                           F.col(vector_col).cast("array<long>").alias("vector"))
    whole = whole.filter("vec_id is not null and size(vector) > 0 "
                         "and not exists(vector, x -> x is null)")
    whole = materialize(whole.groupBy("vec_id").agg(F.max("is_query").alias("is_query"),
                                                    F.min("vector").alias("vector")))
    common = whole.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    empty = "query_id long, rank int, vec_id long, score long"
    if common is None:
        return vectors.sparkSession.createDataFrame([], empty)
    whole = whole.filter(F.size("vector") == common["n"])
    centres = np.array([row[0] for row in whole.orderBy(F.xxhash64("vec_id"), "vec_id")
                        .select("vector").limit(pivots).collect()], float)
    placed = materialize(assign_pivots(whole, centres))

    widest = placed.agg(F.max("distance")).first()[0] or 1.0
    ring = F.least(F.floor(F.col("distance") * RINGS / widest), F.lit(RINGS - 1)).cast("int")
    rings = (placed.groupBy("pivot", ring.alias("ring"))
             .agg(F.count("*").alias("n"), F.max("distance").alias("radius")).toPandas())
    groups = (placed.filter("is_query").groupBy("pivot")
              .agg(F.count("*").alias("n"), F.max("distance").alias("radius"),
                   F.max("norm").alias("norm")).toPandas())
    if groups.empty:
        return vectors.sparkSession.createDataFrame([], empty)
    needed = route(groups, rings, centres, k)
    groups["served"] = serve_together(needed, groups["n"].to_numpy(), rings["n"].to_numpy())
    routes = vectors.sparkSession.createDataFrame(
        [(int(number), int(ring.pivot), int(ring.ring)) for number in groups["served"].unique()
         for ring in rings[needed[groups["served"] == number].any(axis=0)].itertuples()],
        "served int, pivot int, ring int")
    sets = vectors.sparkSession.createDataFrame(
        [(int(group.pivot), int(group.served)) for group in groups.itertuples()],
        "pivot int, served int")
    data_blocks = -(-int(rings["n"].sum()) // block)
    query_blocks = -(-int(groups.groupby("served")["n"].sum().max()) // block)

    def dealt(count: int, salt: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(salt), "vec_id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    data = (placed.withColumn("ring", ring).join(F.broadcast(routes), ["pivot", "ring"])
            .select("served", dealt(data_blocks, 1).alias("data_block"),
                    every(query_blocks).alias("query_block"), "vec_id", "packed"))
    queries = placed.filter("is_query").join(F.broadcast(sets), "pivot").select(
        "served", every(data_blocks).alias("data_block"),
        dealt(query_blocks, 2).alias("query_block"), F.col("vec_id").alias("vec_id"),
        F.col("packed").alias("packed"))
    keys = ["served", "data_block", "query_block"]
    cloudpickle.register_pickle_by_value(__import__(__name__.split(".")[0]))
    best = queries.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInPandas(
        lambda q, d: best_of_block(q, d, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
