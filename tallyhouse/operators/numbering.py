"""Exact row numbers without gathering rows in one task.

A window over a whole table sorts it in a single task. Here rows are dealt to tasks by ranges of
the sort key, each task numbers its own range, and the rows of all earlier ranges are added.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.loads import materialize


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "row_no") -> DataFrame:
    """``df`` with each row's position in ``order``, from 0 without gaps, as column ``name``.

    The sort key is computed twice (once to find the ranges), so store costly inputs first. Rows
    that are equal in the whole key share a task and are numbered in any order. The driver only
    sees one count per task. The numbered rows are written to the shared checkpoint folder, as the
    ranges could come out differently if they were computed again.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # Task number in the upper bits, position within the task in the lower 33.
    rows = materialize(ranged.withColumn(name, F.monotonically_increasing_id()))
    task = F.shiftright(name, 33)
    counts = sorted(rows.groupBy(task.alias("task")).count().collect())
    if not counts:
        return rows
    before = accumulate((count for _, count in counts[:-1]), initial=0)
    shifts = df.sparkSession.createDataFrame(
        [(number, start - (number << 33)) for (number, _), start in zip(counts, before)],
        "__task long, __shift long")
    return rows.join(F.broadcast(shifts), task == F.col("__task")).select(
        *[rows[f"`{c}`"] for c in df.columns], (F.col(name) + F.col("__shift")).alias(name))
