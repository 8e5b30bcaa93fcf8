"""Pick the latest stored reply per request key.

Stored API replies hold one row per fetch attempt. The reply that counts for a request is the one
with the latest ``fetched_at``; rows stored twice are identical copies, so taking the maximum of
a struct led by ``fetched_at`` is deterministic. The aggregate combines map-side, so a request
with many attempts never gathers its rows in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str],
                   attempts: str | None = None) -> DataFrame:
    """One row per ``keys``: the ``values`` of the row with the greatest ``order``.

    With ``attempts`` set, also count the distinct ``order`` values of the key under that name.
    """
    latest = F.max(F.struct(F.col(order).alias(order), *[F.col(v) for v in values])).alias("_latest")
    aggs = [latest]
    if attempts:
        aggs.append(F.count_distinct(order).alias(attempts))
    grouped = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_latest.{order}").alias(order)]
    cols += [F.col(f"_latest.{v}").alias(v) for v in values]
    if attempts:
        cols.append(F.col(attempts))
    return grouped.select(*cols)
